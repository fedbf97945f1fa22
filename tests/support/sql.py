"""Helpers for validating report results against reference SQL."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from importlib.resources import files
from statistics import fmean

import duckdb
import pyarrow as pa

from footfall.plain_sql import load_statement, with_views
from footfall.reports import Report
from footfall.sources.dataset import SCHEMAS

Check = Callable[[Sequence, Sequence], None]


def has_sql(report: Report) -> bool:
    """Return whether the report has a reference SQL file in its package."""
    return files(_package(report)).joinpath(f"{report.__name__}.sql").is_file()


def run_statement(sql: str, dataset_dir: str) -> list[dict]:
    """Run a complete SQL statement on a dataset in DuckDB and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{dataset_dir}/{name}.parquet'"
            )
        relation = connection.sql(sql)
        return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def run_report_sql(report: Report, dataset_dir: str) -> list[dict]:
    """Run a report's reference SQL on a dataset."""
    return run_statement(load_statement(_package(report), report.__name__), dataset_dir)


def query(dataset_dir: str, sql: str) -> list[tuple]:
    """Run a query on a dataset's cleaned views and return the rows as tuples."""
    return [tuple(row.values()) for row in run_statement(with_views(sql), dataset_dir)]


def assert_same_rows(
    result: pa.Table, expected: list[dict], checks: Mapping[str, Check]
) -> None:
    """Assert that the rows match, ignoring order.

    Columns in `checks` use their custom check. Other float columns are compared approximately,
    and the rest exactly.
    """
    assert expected, "the dataset gives this report nothing to find"
    columns = [name for name in result.column_names if name != "hll"]
    assert columns == list(expected[0]), f"the columns are {columns}"
    float_checks = {
        field.name: close for field in result.schema if pa.types.is_floating(field.type)
    }
    checks = {**float_checks, **checks}

    def row_key(row: dict) -> str:
        return repr([row[name] for name in columns if name not in checks])

    actual, expected = sorted(result.to_pylist(), key=row_key), sorted(
        expected, key=row_key
    )
    unmatched = set(map(row_key, actual)) ^ set(map(row_key, expected))
    assert not unmatched, f"only one side has {sorted(unmatched)[:6]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name, check in checks.items():
        check([row[name] for row in actual], [row[name] for row in expected])


def close(values: Sequence, truths: Sequence) -> None:
    """Assert approximate equality, allowing for differences in floating-point operation order."""
    for value, expected in zip(values, truths):
        assert value == expected or math.isclose(
            value, expected
        ), f"{value} instead of {expected}"


def estimated(values: Sequence[int], truths: Sequence[int]) -> None:
    """Assert default sketch accuracy: 95% of values within 5%, all within 10% or two visitors."""
    errors = [(abs(value - exact), exact) for value, exact in zip(values, truths)]
    assert all(error <= max(2, 0.1 * exact) for error, exact in errors)
    assert fmean(error <= 0.05 * exact for error, exact in errors) >= 0.95


def roughly_estimated(values: Sequence[int], truths: Sequence[int]) -> None:
    """Assert 32-register sketch accuracy: 95% of values within three standard errors, no bias."""
    pairs = list(zip(values, truths))
    assert all(value == 1 for value, exact in pairs if exact == 1)
    assert (
        fmean(abs(value - exact) <= max(1, 0.55 * exact) for value, exact in pairs)
        >= 0.95
    )
    assert 0.8 <= fmean(value / exact for value, exact in pairs) <= 1.2


def _package(report: Report) -> str:
    return report.__module__.rpartition(".")[0]

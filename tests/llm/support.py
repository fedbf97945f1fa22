"""Helpers for building small test corpora. All texts, labels and benchmark items are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession

from footfall.llm.corpus import read_reference_sql
from tests.support.samples import make_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

_SYLLABLES = "ba de fi go ku la me ni po ra su te".split()


def generate_text(seed: object, num_words: int = 80) -> str:
    """Generate deterministic synthetic text with one sentence of up to ten words per line."""
    rng = Random(str(seed))
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    lines = (" ".join(words[start : start + 10]) for start in range(0, num_words, 10))
    return "\n".join(f"{line.capitalize()}." for line in lines)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "One",
    "one TWO\x0bthree",
    "İstanbul ÄÖÜ ǅ ß \N{KELVIN SIGN} no\xa0break\x1cno\x85split here",
    "😀 🎉 𝒳 \x00 nul",
    "a b c a b c a b\r\na b c a b c a b\r\n\r\n \n \n#$%&|<>*",
    "x" * 70_000,
    "again " * 3000,
    generate_text("long", 60_000),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) tuples."""
    return make_df(spark, "doc_id bigint, text string", rows)


def run_sql_file(name: str, corpus_dir: str) -> list[dict]:
    """Run a packaged reference SQL file against a corpus in DuckDB and return rows as dicts."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'")
        relation = conn.sql(read_reference_sql(name))
        return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()

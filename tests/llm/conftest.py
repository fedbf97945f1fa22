"""Shared corpus fixtures for the LLM tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, SCHEMAS, generate_text
from tests.support.samples import DatasetFolders, make_arrow_table


@pytest.fixture(scope="session")
def folders(spark, tmp_path_factory):
    """Return paths to the provided `sample` and generated `odd` (edge case) and `empty` corpora."""
    shared_line = "  A Line that Many documents share. "
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:9], *[generate_text("copied")] * 3]
    texts += [
        f"{shared_line}\n{generate_text(i)}\n{shared_line.upper().strip()}"
        for i in range(20)
    ]
    rows_by_table = {
        "documents": [(i - 3, text, None, None, None) for i, text in enumerate(texts)],
        "labels": [(i, [1, 1, 0, None][i % 4], [0, 1, None][i % 3]) for i in range(50)],
        "benchmark": [(1, generate_text(5, 20)), (2, None), (3, ""), (None, "One")],
        "pages": [(i, None, text) for i, text in enumerate([*texts, *EDGE_CASE_TEXTS])],
    }
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table[name]),
            edge_case_dir / f"{name}.parquet",
        )
        pq.write_table(make_arrow_table(schema, []), empty_dir / f"{name}.parquet")
    return DatasetFolders(odd=str(edge_case_dir), empty=str(empty_dir))

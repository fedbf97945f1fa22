"""Tests line deduplication against a Python reference across partition and batch boundaries."""

from collections import defaultdict
from random import Random

import pytest

from footfall.llm.line_dedup import drop_duplicate_lines, build_keep_bitmaps
from tests.llm.support import documents
from tests.support.samples import make_df, collect_sorted

SHARED_LINE = "a made-up line that is long enough"


def reference_deduplicate(texts, min_documents):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(line, doc_id):
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 20
            or len(doc_ids) < min_documents
            or doc_id == max(doc_ids)
        )

    return [
        (
            doc_id,
            "\n".join(line for line in text.split("\n") if should_keep(line, doc_id)),
        )
        for doc_id, text in texts.items()
    ]


@pytest.mark.parametrize(
    "ranges, batch_rows, min_documents", [(1, 3, 3), (40, 2, 3), (7, 50, 5)]
)
def test_result_is_independent_of_partitioning_and_batch_size(
    spark, setting, ranges, batch_rows, min_documents
):
    setting("spark.sql.shuffle.partitions", str(ranges))
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    rng = Random(3)
    lines = [f"{SHARED_LINE} {i}" for i in range(60)] + [
        SHARED_LINE,
        f" {SHARED_LINE.upper()}\r",
    ] * 9
    lines += ["", "short", "é" * 19, "é" * 20, "É" * 20] * 2
    texts = {
        n: "\n".join(rng.choices(lines, k=rng.randint(0, 12))) for n in range(-5, 40)
    }
    actual = drop_duplicate_lines(
        documents(spark, texts.items()), min_documents=min_documents
    )
    assert collect_sorted(actual) == reference_deduplicate(texts, min_documents)


def test_bitmaps_store_only_run_boundaries(spark):
    long_text = "\n".join(["own"] * 500 + [SHARED_LINE] * 500 + ["own", SHARED_LINE])
    bitmaps = build_keep_bitmaps(
        documents(spark, [(1, long_text), (2, SHARED_LINE), (3, SHARED_LINE)])
    )
    assert collect_sorted(bitmaps, "doc_id", "flips") == [
        (1, [500, 1000, 1001, 1002]),
        (2, [0, 1]),
    ]


def test_handles_nulls_duplicate_rows_and_column_name_collisions(spark):
    rare_line = f"{SHARED_LINE} in two documents"
    rows = [
        (None, SHARED_LINE),
        (0, None),
        (1, SHARED_LINE),
        (1, SHARED_LINE),
        (2, SHARED_LINE),
        (3, SHARED_LINE),
    ]
    rows += [(4, rare_line), (4, rare_line), (5, rare_line)]
    docs = make_df(
        spark, "doc_id bigint, text string, flips int", [(*row, 7) for row in rows]
    )
    expected = [(doc_id, "" if doc_id in (1, 2) else text, 7) for doc_id, text in rows]
    assert collect_sorted(drop_duplicate_lines(docs)) == expected


def test_removes_lines_per_text_when_doc_ids_collide(spark):
    rows = [
        (1, f"{SHARED_LINE}\nown"),
        (1, f"other\n{SHARED_LINE}"),
        (1, "clean"),
        (2, SHARED_LINE),
        (3, SHARED_LINE),
    ]
    actual = collect_sorted(drop_duplicate_lines(documents(spark, rows)))
    assert actual == [(1, "clean"), (1, "other"), (1, "own"), (2, ""), (3, SHARED_LINE)]

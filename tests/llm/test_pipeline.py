"""End-to-end pipeline tests, using a synthetic corpus that exercises every stage."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from footfall.sinks.scratch import materialize
from tests.llm.support import SCHEMAS, generate_text
from tests.support.samples import make_arrow_table, collect_sorted

FOOTER = "A footer that several documents have."
ITEM = generate_text("item", 30)


def test_each_stage_produces_expected_output(spark, tmp_path):
    texts = {
        n: generate_text(n).replace(" ", "### ") if n < 20 else generate_text(n)
        for n in range(100)
    }
    texts |= {n: f"{generate_text(n)}\n{FOOTER}" for n in (100, 101, 102)}
    texts |= {
        103: generate_text("copied"),
        104: generate_text("copied"),
        105: f"{generate_text(105)} {ITEM}",
    }
    tables = {
        "documents": [(n, text, "xx", None, len(text)) for n, text in texts.items()],
        "labels": [(n, int(n >= 20), 0) for n in range(10, 90)],
        "benchmark": [(1, ITEM)],
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), tmp_path / f"{name}.parquet"
        )

    colliding_cols = dict.fromkeys(
        ["score", "flips", "copy", "key", "n_tokens", "a.b"], lit("x")
    )
    docs = spark.read.parquet(str(tmp_path / "documents.parquet")).withColumns(
        colliding_cols
    )
    results = [docs.union(docs.filter("doc_id = 50"))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    _, quality_filtered, line_deduped, doc_deduped, decontaminated, packed = results

    def collect_ids(df):
        return [doc_id for (doc_id,) in collect_sorted(df, "doc_id")]

    assert all(df.dtypes == docs.dtypes for df in results[:-1])
    assert (
        collect_ids(quality_filtered)
        == collect_ids(line_deduped)
        == sorted([*range(20, 106), 50])
    )
    assert collect_ids(line_deduped.filter(col("text").contains(FOOTER))) == [102]
    assert line_deduped.filter(col("n_chars") != length("text")).isEmpty()
    assert collect_ids(doc_deduped) == [*range(20, 104), 105]
    assert collect_ids(decontaminated) == collect_ids(packed) == list(range(20, 104))


def test_empty_corpus_produces_no_batches(spark, folders):
    batches = corpus_pipeline.run(spark, folders["empty"])
    assert "batch_id" in batches.columns and batches.isEmpty()


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, folders, tmp_path, monkeypatch
):
    input_counts = []

    def flaky_stage(spark, docs, sf_dir):
        input_counts.append(docs.count())
        if len(input_counts) == 2:
            raise InterruptedError
        return docs.limit(3)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", flaky_stage), ("second", flaky_stage)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.write_stages(spark, folders["odd"], str(tmp_path))
    assert (
        corpus_pipeline.write_stages(spark, folders["odd"], str(tmp_path)).count() == 3
    )
    assert input_counts[1:] == [3, 3]


def test_does_not_overwrite_incomplete_stage_directory(
    spark, folders, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", lambda _, docs, __: docs.limit(3))]
    )
    (tmp_path / "first").mkdir()
    (tmp_path / "first" / "notes.txt").write_text("someone's own")
    for _ in range(2):
        assert (
            corpus_pipeline.write_stages(spark, folders["odd"], str(tmp_path)).count()
            == 3
        )
    assert (tmp_path / "first" / "notes.txt").exists()
    assert sorted(path.name for path in tmp_path.iterdir()) == ["first", "first.2"]

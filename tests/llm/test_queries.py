"""End-to-end corpus query tests: output rows, reference SQL parity and held-out accuracy."""

import zlib

import pyarrow.parquet as pq
import pytest

from footfall.llm.decontamination import benchmark_leaks
from footfall.llm.licenses import license_scan
from footfall.llm.line_dedup import line_dedup_digests
from footfall.llm.packing import packed_batches
from footfall.llm.page_archive import warc_round_trip
from footfall.llm.quality_classifier import quality_scores
from footfall.llm.quality_rules import quality_rule_verdicts
from footfall.llm.simhash import simhash_groups
from footfall.llm.token_counts import document_token_counts
from footfall.llm.toxicity import toxicity_scores
from tests.llm.support import run_sql_file
from tests.llm.test_simhash import reference_components, reference_fingerprint
from tests.support.sql import assert_same_rows

DOCUMENT_QUERIES = [
    license_scan,
    simhash_groups,
    toxicity_scores,
    benchmark_leaks,
    document_token_counts,
    quality_rule_verdicts,
    line_dedup_digests,
    quality_scores,
    packed_batches,
]


def column_by_id(dataset_dir, table, column):
    columns = pq.read_table(f"{dataset_dir}/{table}.parquet").to_pydict()
    return dict(zip(next(iter(columns.values())), columns[column]))


@pytest.mark.parametrize("dataset", ["odd", "empty"])
@pytest.mark.parametrize("report", DOCUMENT_QUERIES)
def test_every_document_has_non_null_result(result, report, dataset, folders):
    doc_ids = result["doc_id"].to_pylist()
    assert set(doc_ids) == set(column_by_id(folders[dataset], "documents", "text"))
    if report is not packed_batches:
        assert len(doc_ids) == len(set(doc_ids)) == result.drop_null().num_rows


@pytest.mark.parametrize("dataset", ["sample", "odd"])
@pytest.mark.parametrize(
    "report, name",
    [
        (quality_rule_verdicts, "rule_statistics"),
        (line_dedup_digests, "line_dedup_digests"),
        (warc_round_trip, "warc_round_trip"),
    ],
)
def test_query_matches_reference_sql(result, report, name, dataset, folders):
    expected = run_sql_file(name, folders[dataset])
    assert_same_rows(result.select(range(len(expected[0]))), expected, {})


@pytest.mark.parametrize("dataset", ["empty"])
@pytest.mark.parametrize("report", [warc_round_trip])
def test_empty_pages_table_returns_no_records(result):
    assert result.num_rows == 0


@pytest.mark.parametrize("dataset", ["sample", "odd"])
@pytest.mark.parametrize("report", [simhash_groups])
def test_near_duplicate_groups_match_brute_force(result, dataset, folders):
    texts = column_by_id(folders[dataset], "documents", "text")
    hashes = {doc_id: reference_fingerprint(text) for doc_id, text in texts.items()}
    components = reference_components(hashes, 4)
    actual = {
        row["doc_id"]: (row["fingerprint"], row["component_id"])
        for row in result.to_pylist()
    }
    assert actual == {
        doc_id: (f"{hashes[doc_id]:016x}", components[doc_id]) for doc_id in hashes
    }


@pytest.mark.parametrize("dataset", ["sample"])
@pytest.mark.parametrize(
    "report, label, folds, fold, accuracy",
    [(quality_scores, "quality", 3, 1, 0.98), (toxicity_scores, "toxic", 4, 2, 0.97)],
)
def test_scores_predict_held_out_labels(
    result, dataset, folders, label, folds, fold, accuracy
):
    labels = column_by_id(folders[dataset], "labels", label)
    rows = result.to_pylist()
    for row in rows:
        assert row["held_out"] == (
            zlib.crc32(str(row["doc_id"]).encode()) % folds == fold
        )
        assert 0 <= row["score"] <= 1
    held_out = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    num_correct = sum(row["predicted"] == labels[row["doc_id"]] for row in held_out)
    assert num_correct >= accuracy * len(held_out) > 0


@pytest.mark.parametrize("dataset", ["sample"])
@pytest.mark.parametrize("report", [quality_rule_verdicts])
def test_forest_rejects_low_quality_documents_that_pass_base_rules(
    result, dataset, folders
):
    labels = column_by_id(folders[dataset], "labels", "quality")
    rows = [row for row in result.to_pylist() if row["doc_id"] in labels]
    assert all(
        row["kept"] == (labels[row["doc_id"]] and not row["base_failed"])
        for row in rows
    )


@pytest.mark.parametrize("dataset", ["sample", "odd"])
@pytest.mark.parametrize("report", [benchmark_leaks])
def test_benchmark_contamination_matches_substring_search(result, dataset, folders):
    texts = column_by_id(folders[dataset], "documents", "text")
    items = column_by_id(folders[dataset], "benchmark", "text")
    normalized = {
        key: text.casefold() for key, text in items.items() if key is not None and text
    }
    assert any(result["contaminated"].to_pylist())
    for row in result.to_pylist():
        text = (texts[row["doc_id"]] or "").casefold()
        assert row["item_ids"] == [
            item_id for item_id, item in normalized.items() if item in text
        ]

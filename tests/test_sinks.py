"""Tests for table storage, updates and recovery from interrupted writes."""

import pytest

from footfall.functions.labels import CALENDAR, Grain
from footfall.jobs.rollup import build_rollups
from footfall.operators.rollups import sketch_cells
from footfall.sinks import database, files, scratch
from footfall.sinks.rollups import RollupStore
from footfall.sinks.tables import DatedTable, months_later
from footfall.sources.dataset import Dataset
from tests.support.samples import ACME, data_files, make_df, collect_sorted, visits

SCHEMA = "day string, total bigint"
STORED = [("2017-05-31", 1), ("2017-06-01", 2), ("2017-06-02", 3)]


@pytest.fixture(params=[False, True], ids=["by month", "by day"])
def table(spark, tmp_path, request):
    table = DatedTable(
        spark, str(tmp_path), SCHEMA, ["day"], "day", by_day=request.param
    )
    assert table.overwrite(make_df(spark, SCHEMA, STORED)) == 3
    return table


def test_upsert_rewrites_only_affected_months(spark, table, tmp_path):
    may_files = data_files(tmp_path / "month=201705")
    changes = [("2017-06-02", 30), ("2017-07-01", 4)]
    assert table.upsert(make_df(spark, SCHEMA, changes)) == [201706, 201707]
    assert collect_sorted(table.read()) == [*STORED[:2], *changes]
    assert data_files(tmp_path / "month=201705") == may_files


def test_replace_months_clears_month_without_new_rows(spark, table):
    table.replace_months(make_df(spark, SCHEMA, [("2017-05-01", 9)]), [201706])
    assert collect_sorted(table.read()) == STORED[:1]


def test_interrupted_upsert_recovers_without_data_loss(spark, table):
    def fail_after_delete(df, partitions):
        for partition in partitions:
            for path in data_files(table._folder(partition)):
                path.unlink()
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, "_put", fail_after_delete)
        table.upsert(make_df(spark, SCHEMA, [STORED[1], ("2017-06-03", 4)]))
    table.upsert(make_df(spark, SCHEMA, [("2017-06-04", 5)]))
    assert collect_sorted(table.read()) == [
        *STORED,
        ("2017-06-03", 4),
        ("2017-06-04", 5),
    ]


def test_overwrite_ignores_session_partition_overwrite_mode(spark, table, setting):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    table.overwrite(make_df(spark, SCHEMA, STORED[:1]))
    assert collect_sorted(table.read()) == STORED[:1]


def test_month_arithmetic():
    assert [months_later(201701, offset) for offset in (-1, 11, 12)] == [
        201612,
        201712,
        201801,
    ]


def test_truncated_control_file_is_treated_as_missing(spark, tmp_path):
    files.write_json(spark, str(tmp_path / "whole.json"), [1, 2])
    (tmp_path / "cut.json").write_text("[1, ")
    assert files.read_json(spark, str(tmp_path / "whole.json")) == [1, 2]
    assert files.read_json(spark, str(tmp_path / "cut.json")) is None


def test_store_persists_and_enforces_layout(spark, tmp_path):
    visits_df = visits(spark, [("2017-06-05 12:00", ACME, "a")])
    build_rollups(
        visits_df, RollupStore(spark, str(tmp_path), 6, CALENDAR), [Grain.DAILY]
    )
    store = RollupStore.open(spark, str(tmp_path))
    assert (store.lg_k, store.labelling, store.grains()) == (6, CALENDAR, [Grain.DAILY])
    with pytest.raises(FileNotFoundError, match="no hourly rollup"):
        store.read(Grain.HOURLY)

    incompatible_store = RollupStore(spark, str(tmp_path))
    with pytest.raises(ValueError, match="layout"):
        incompatible_store.unite(Grain.DAILY, sketch_cells(visits_df, Grain.DAILY))


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    paths = scratch.materialize(spark.range(3)).inputFiles()
    assert paths and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )


def test_release_deletes_only_intermediate_tables(spark, table):
    scratch_df = scratch.materialize(spark.range(3))
    stored_df = table.read()
    paths = scratch_df.inputFiles()
    scratch.release(scratch_df, stored_df, scratch_df)
    assert not any(files.exists(spark, path) for path in paths)
    assert collect_sorted(stored_df) == STORED


def test_job_preserves_session_config(spark, folders, tmp_path):
    for session in (spark, spark.newSession()):
        original_conf = session.conf.getAll
        visits_df = Dataset(session, folders["odd"]).tracked_visits()
        build_rollups(
            visits_df, RollupStore(session, str(tmp_path), lg_k=5), [Grain.MONTHLY]
        )
        assert session.conf.getAll == original_conf


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(spark)


def test_embedded_database_is_rejected_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="shared database"), database.embedded_database(
        spark
    ):
        pass


def test_database_options_are_loaded_from_config(spark, setting, monkeypatch):
    assert database.Database.configured(spark) is None
    # The URL and password are dummy values; no connection is opened.
    setting(
        "spark.footfall.database.url", "jdbc:postgresql://example.invalid/dashboard"
    )
    monkeypatch.setenv("FOOTFALL_DATABASE_PASSWORD", "made-up")
    db = database.Database.configured(spark)
    assert db.options["url"].endswith("/dashboard")
    assert db.options["password"] == "made-up"
    assert "made-up" not in repr(db)

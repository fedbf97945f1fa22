"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from footfall.session import build_session
from footfall.sources.dataset import SCHEMAS
from tests.support.odd_dataset import write_edge_case_dataset
from tests.support.samples import DatasetFolders, make_arrow_table

_MAX_CONCURRENT_REPORTS = 6


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone, so run in one with daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def folders(spark, tmp_path_factory):
    """Return paths to the provided `sample` and generated `odd` (edge case) and `empty` datasets."""
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_dataset(edge_case_dir)
    for name, schema in SCHEMAS.items():
        pq.write_table(make_arrow_table(schema, []), empty_dir / f"{name}.parquet")
    return DatasetFolders(odd=str(edge_case_dir), empty=str(empty_dir))


@pytest.fixture
def result(running_reports, report, dataset):
    """Return the output of the test's `report` on its `dataset` as an Arrow table."""
    return running_reports[report, dataset].result()


@pytest.fixture(scope="module")
def running_reports(request, spark, folders):
    """Run the module's selected reports concurrently, as a single one leaves most cores idle."""
    cases = [
        (item.callspec.params["report"], item.callspec.params["dataset"])
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]

    def run_report(report, dataset):
        return report(spark, folders[dataset]).toArrow()

    pool = ThreadPoolExecutor(_MAX_CONCURRENT_REPORTS)
    yield {case: pool.submit(run_report, *case) for case in dict.fromkeys(cases)}
    pool.shutdown(cancel_futures=True)

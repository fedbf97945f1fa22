"""Compare each streaming job with a pure Python reference under several batching strategies.

The synthetic log has visits around two month boundaries and a bot polling continuously across both.
"""

from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from itertools import product
from random import Random
from typing import NamedTuple

import pytest

from footfall.sinks.rollups import RollupStore
from footfall.streaming.counts import FirstVisits, MonthlyTopLists, SurgeAlerts
from footfall.streaming.ingest import HourlyBytes
from footfall.streaming.sessions import VisitorSessions
from footfall.streaming.sketches import ClosedHours, LiveRollups, SlidingVisitors
from tests.support.feed import Feed
from tests.support.samples import (
    ACME,
    BOLT,
    UNLISTED,
    at,
    make_df,
    make_keys_df,
    make_log_line,
    collect_sorted,
)

HOUR, DAY = timedelta(hours=1), timedelta(days=1)
CUTS = [at("2017-05-01"), at("2017-06-01"), at("2017-06-01 02:00")]


class Request(NamedTuple):
    time: datetime
    cik: str
    ip: str
    accession: str


def generate_log():
    rng = Random(12)

    def make_request(time, cik, ip):
        return Request(time, cik, ip, f"{cik}-17-00000{rng.randrange(3)}")

    start = at("2017-04-30 20:00")
    step = timedelta(minutes=30)
    log = [make_request(start + i * step, UNLISTED, "robot") for i in range(32 * 48)]
    for month_start, _ in product(CUTS[:2], range(150)):
        time = month_start + timedelta(minutes=5 * rng.randint(-170, 80))
        log.append(make_request(time, rng.choice([ACME, BOLT]), rng.choice("abcdefgh")))
    return log + log[-10:]


LOG = generate_log()
TRACKED = [request for request in LOG if request.cik != UNLISTED]


def split_into_batches(delay_fn):
    rng, batches = Random(13), defaultdict(list)
    for request in LOG:
        on_time_batch_id = sum(request.time >= boundary for boundary in CUTS)
        batches[min(on_time_batch_id + delay_fn(rng), len(CUTS))].append(request)
    return [batches[batch_id] for batch_id in sorted(batches)]


BATCHING_STRATEGIES = {
    "in order": split_into_batches(lambda rng: 0),
    "with late rows": split_into_batches(lambda rng: rng.choice([0, 0, 0, 0, 1, 3])),
    "reversed": split_into_batches(lambda rng: 0)[::-1],
}


def floor_timestamp(time, interval):
    return time - (time - datetime(1970, 1, 1)) % interval


def hour_of(request):
    return floor_timestamp(request.time + HOUR / 2, HOUR)


def day_of(request):
    return floor_timestamp(request.time + 12.5 * HOUR, DAY)


def month_of(request):
    return day_of(request).replace(day=1)


def visitors(label_fn):
    distinct_visits = {
        (label_fn(request), request.cik, request.ip) for request in TRACKED
    }
    return Counter(visit[:2] for visit in distinct_visits)


def hourly_bytes():
    return [
        (hour, count, 100.0 * count)
        for hour, count in Counter(map(hour_of, LOG)).items()
    ]


def rollups():
    label_fns = {"hourly": hour_of, "daily": day_of, "monthly": month_of}
    return [
        (grain, *cell, n)
        for grain in label_fns
        for cell, n in visitors(label_fns[grain]).items()
    ]


def sliding_visitors():
    distinct_visits = {
        (
            floor_timestamp(request.time, 6 * HOUR) - offset * 6 * HOUR,
            request.cik,
            request.ip,
        )
        for request, offset in product(TRACKED, range(4))
    }
    counts = Counter(visit[:2] for visit in distinct_visits)
    return [(start, cik, start + DAY, count) for (start, cik), count in counts.items()]


def top_lists():
    monthly_totals = defaultdict(Counter)
    for (day, cik), count in visitors(day_of).items():
        monthly_totals[day.date().replace(day=1)][cik] += count
    top_ciks = {
        month: min(totals, key=lambda cik: (-totals[cik], cik))
        for month, totals in monthly_totals.items()
    }
    return [
        (month, 1, cik, cik, monthly_totals[month][cik])
        for month, cik in top_ciks.items()
    ]


def surge_alerts():
    counts = visitors(hour_of)
    cells = [
        (hour, cik, count, counts[hour - HOUR, cik])
        for (hour, cik), count in counts.items()
    ]
    return [cell for cell in cells if cell[2] >= max(3, 3 * cell[3])]


def first_visits():
    first_seen = {
        (request.cik, request.ip): day_of(request)
        for request in sorted(TRACKED, reverse=True)
    }
    new_visitors = Counter((day, cik) for (cik, _), day in first_seen.items())
    counts = visitors(day_of).items()
    return [
        (day.date(), cik, new_visitors[day, cik], n - new_visitors[day, cik])
        for (day, cik), n in counts
    ]


def sessions():
    session_groups = []
    for request in sorted(LOG, key=lambda request: (request.ip, request.time)):
        previous = session_groups[-1][-1] if session_groups else None
        if (
            not previous
            or previous.ip != request.ip
            or request.time - previous.time > HOUR / 2
        ):
            session_groups.append([])
        session_groups[-1].append(request)
    return [
        (
            group[0].ip,
            group[0].time,
            group[-1].time,
            len(group),
            len({request.accession for request in group}),
        )
        for group in session_groups
    ]


EXPECTED_OUTPUT_BUILDERS = {
    VisitorSessions: sessions,
    LiveRollups: rollups,
    SlidingVisitors: sliding_visitors,
    MonthlyTopLists: top_lists,
    SurgeAlerts: surge_alerts,
    FirstVisits: first_visits,
    HourlyBytes: hourly_bytes,
}


def closed_hours(batches):
    """Return unique visitor counts for closed hours and the number of dropped late requests."""
    watermark, distinct_visits, late_count = datetime.min, set(), 0
    for batch in (
        [request for request in batch if request.cik != UNLISTED] for batch in batches
    ):
        on_time = [request for request in batch if hour_of(request) >= watermark]
        distinct_visits.update(
            (hour_of(request), request.cik, request.ip) for request in on_time
        )
        late_count += len(batch) - len(on_time)
        watermark = max(
            [watermark, *(hour_of(request) - 2 * HOUR for request in batch)]
        )
    counts = Counter(
        (hour, cik) for hour, cik, _ in distinct_visits if hour < watermark
    )
    return sorted((*cell, count) for cell, count in counts.items()), late_count


def create_job(job_class, spark, root):
    tracked_df = make_keys_df(spark, ACME, BOLT)
    if job_class in (HourlyBytes, VisitorSessions):
        return job_class(spark, root)
    if job_class is LiveRollups:
        return job_class(RollupStore(spark, root, by_day=True), tracked_df)
    if job_class is MonthlyTopLists:
        names_df = make_df(
            spark, "cik string, company_name string", [(ACME, ACME), (BOLT, BOLT)]
        )
        return job_class(spark, root, tracked_df, names_df, n=1)
    return job_class(spark, root, tracked_df)


@pytest.fixture(scope="module")
def running_streams(request, spark, tmp_path_factory):
    """Run the selected test cases concurrently, since a single stream leaves most cores idle."""

    def run_stream(job_class, batching, work_dir):
        feed = Feed(spark, work_dir)
        job = create_job(job_class, spark, feed.root)
        for batch_id, batch in enumerate(BATCHING_STRATEGIES[batching], 1):
            lines = [
                make_log_line(str(time), cik, ip, accession=accession)
                for time, cik, ip, accession in batch
            ]
            feed.deliver(job, f"2017070{batch_id}", *lines)
        return job

    cases = [
        (item.callspec.params["kind"], item.callspec.params["batching"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(run_stream, *case, tmp_path_factory.mktemp("stream"))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("batching", BATCHING_STRATEGIES)
@pytest.mark.parametrize("kind", EXPECTED_OUTPUT_BUILDERS)
def test_stream_output_is_independent_of_batching(running_streams, kind, batching):
    job = running_streams[kind, batching].result()
    expected = sorted(EXPECTED_OUTPUT_BUILDERS[kind]())
    assert expected and collect_sorted(job.result().drop("hll")) == expected


@pytest.mark.parametrize("batching", BATCHING_STRATEGIES)
@pytest.mark.parametrize("kind", [ClosedHours])
def test_closed_hours_drops_and_counts_only_late_rows(running_streams, kind, batching):
    job = running_streams[kind, batching].result()
    late_count = sum(
        requests for (requests,) in collect_sorted(job.too_late.read(), "requests")
    )
    assert (collect_sorted(job.result().drop("hll")), late_count) == closed_hours(
        BATCHING_STRATEGIES[batching]
    )

"""Tests for approximate and ML reports: error bounds and accuracy on held-out data."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from footfall.analytics.traffic import response_size_quantiles
from footfall.audiences.flows import company_pagerank, company_transitions
from footfall.audiences.peers import co_viewed_peers, peer_communities
from footfall.learning.crawlers import crawler_classifier
from footfall.learning.embeddings import company_embeddings
from footfall.learning.forecast import popularity_forecast
from footfall.learning.recommendations import company_recommendations
from footfall.learning.rhythms import daily_rhythm_clusters
from footfall.quality.rollups import sketch_precision_audit
from tests.support.sql import run_report_sql, query


def on(report, *datasets):
    """Parametrize a test with a report and its datasets (both datasets by default)."""
    cases = [(report, dataset) for dataset in datasets or ("sample", "odd")]
    return pytest.mark.parametrize(("report", "dataset"), cases)


@pytest.fixture
def folder(folders, dataset):
    return folders[dataset]


@on(response_size_quantiles)
def test_quantiles_are_within_rank_error_bound(result, folder):
    sizes = dict(
        query(
            folder, "SELECT day_label, list_sort(list(size)) FROM requests GROUP BY 1"
        )
    )
    assert result.num_rows == len(sizes)
    for row in result.to_pylist():
        day_sizes = sizes[row["day_label"]]
        assert (row["requests"], row["max_size"]) == (len(day_sizes), day_sizes[-1])
        for column, quantile in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            ranks = np.flatnonzero(np.array(day_sizes) == row[column]) + 1
            assert min(abs(ranks - quantile * len(day_sizes))) <= 1 + 0.005 * len(
                day_sizes
            )


@on(sketch_precision_audit)
def test_larger_sketches_are_more_precise(result, folder):
    sql = "SELECT count(*), sum(unique_requests) FROM cells WHERE grain = 'monthly'"
    [exact] = query(folder, sql)
    small, large = result.to_pylist()
    for row, registers, tolerance in [(small, 32, 0.25), (large, 4096, 0.03)]:
        assert (row["registers"], row["cells"], row["exact_total"]) == (
            registers,
            *exact,
        )
        assert row["mean_error"] <= min(tolerance, row["max_error"])
        assert row["estimated_total"] == pytest.approx(
            row["exact_total"], rel=tolerance
        )
    assert 0 < small["sketch_bytes"] < large["sketch_bytes"]


@on(company_pagerank)
def test_pagerank_scores_match_exact_solution(result, folder):
    index = {cik: i for i, cik in enumerate(result["cik"].to_pylist())}
    n = len(index)
    transitions = np.zeros((n, n))
    for row in run_report_sql(company_transitions, folder):
        transitions[index[row["from_cik"]], index[row["to_cik"]]] = row["share"]
    assert (transitions + transitions.T).any(axis=1).all()
    transitions[~transitions.any(axis=1)] = 1 / n
    expected = np.linalg.solve(np.eye(n) - 0.85 * transitions.T, np.full(n, 0.15 / n))
    np.testing.assert_allclose(result["score"], expected, rtol=1e-3)


@on(peer_communities)
def test_communities_are_labelled_by_most_visited_company(result, folder):
    companies = result.to_pandas()
    audience_sizes = query(folder, "SELECT DISTINCT cik, audience FROM readings")
    assert sorted(zip(companies.cik, companies.visitors)) == sorted(audience_sizes)
    for community_cik, members in companies.groupby("community_cik"):
        assert min(zip(-members.visitors, members.cik))[1] == community_cik
        assert set(members.community_size) == {len(members)}


@on(peer_communities, "sample")
def test_close_peers_share_a_community(result, folder):
    community = dict(
        zip(result["cik"].to_pylist(), result["community_cik"].to_pylist())
    )
    peers = [
        row
        for row in run_report_sql(co_viewed_peers, folder)
        if row["shared_visitors"] > 2
    ]
    match_rate = np.mean(
        [community[row["cik"]] == community[row["peer_cik"]] for row in peers]
    )
    chance_rate = np.mean(result["community_size"].to_numpy()) / result.num_rows
    assert match_rate > max(0.5, 3 * chance_rate)


@on(company_embeddings)
def test_companies_with_contexts_have_unit_norm_embeddings(result, folder):
    visited_ciks = query(folder, "SELECT DISTINCT cik FROM readings")
    assert sorted(result["cik"].to_pylist()) == sorted(cik for (cik,) in visited_ciks)
    assert np.array_equal(
        result["embedding"].is_valid(), result["contexts"].to_numpy() > 0
    )
    vectors = np.array(result["embedding"].drop_null().to_pylist())
    assert vectors.shape[1] == 32
    np.testing.assert_allclose(np.linalg.norm(vectors, axis=1), 1, rtol=1e-4)


@on(crawler_classifier)
def test_crawler_classifier_scores_every_ip(result, folder):
    scored = result.to_pandas()
    expected = query(
        folder,
        "SELECT ip, bool_or(declared), ip[-1] BETWEEN 'a' AND 'g' FROM visits GROUP BY ip",
    )
    assert sorted(zip(scored.ip, scored.declared, scored.held_out)) == sorted(expected)
    assert scored.score.between(0, 1).all()


@on(crawler_classifier, "sample")
def test_crawler_classifier_meets_held_out_auc_threshold(result):
    held_out = result.to_pandas().query("held_out")
    crawlers, others = (
        held_out.score[held_out.declared == flag].values for flag in (True, False)
    )
    assert min(len(crawlers), len(others)) >= 10
    assert np.greater.outer(crawlers, others).mean() >= 0.8


def daily_counts(folder):
    sql = "SELECT cik, day_label, count(DISTINCT ip) FROM tracked_visits GROUP BY ALL"
    return Counter({(cik, day): visitors for cik, day, visitors in query(folder, sql)})


@on(popularity_forecast)
def test_every_known_company_has_a_forecast_for_each_day(result, folder):
    counts = daily_counts(folder)
    forecasts = result.to_pandas()
    known_ciks = {cik for cik, day in counts if str(day) < "2017-06-01"}
    keys = list(zip(forecasts.cik, forecasts.day_label))
    assert set(forecasts.cik) == known_ciks and len(set(keys)) == len(keys) == 30 * len(
        known_ciks
    )
    assert list(forecasts.actual) == [counts[key] for key in keys]
    assert (np.isfinite(forecasts.predicted) & (forecasts.predicted >= 0)).all()


@on(popularity_forecast, "sample")
def test_forecast_beats_seasonal_naive_baseline(result, folder):
    counts = daily_counts(folder)
    forecasts = result.to_pandas()
    baseline = [
        counts[row.cik, row.day_label - timedelta(7)] for row in forecasts.itertuples()
    ]
    model_error = sum((forecasts.actual - forecasts.predicted) ** 2)
    assert model_error <= 0.85 * sum((forecasts.actual - baseline) ** 2)


def companies_by_reader(folder, time_filter):
    """Return the CIKs visited by each IP, excluding visits from declared crawlers.

    `time_filter` is a SQL comparison applied to `request_time`.
    """
    ciks_by_ip = defaultdict(set)
    sql = f"SELECT ip, cik FROM tracked_visits WHERE NOT declared AND request_time {time_filter}"
    for ip, cik in query(folder, sql):
        ciks_by_ip[ip].add(cik)
    return ciks_by_ip


@on(company_recommendations)
def test_recommendations_contain_only_known_unvisited_companies(result, folder):
    train = companies_by_reader(folder, "< '2017-06-01'")
    known_ciks = set().union(*train.values())
    recommendations = result.to_pandas().sort_values("rank").groupby("ip").agg(list)
    assert set(recommendations.index) == {
        ip for ip, seen in train.items() if seen != known_ciks
    }
    for ip, ranks, ciks in recommendations.itertuples():
        unseen = known_ciks - train[ip]
        assert ranks == list(range(1, min(5, len(unseen)) + 1))
        assert len(unseen.intersection(ciks)) == len(ciks)


@on(company_recommendations, "sample")
def test_recommendations_beat_popularity_baseline(result, folder):
    train = companies_by_reader(folder, "< '2017-06-01'")
    held_out = companies_by_reader(folder, ">= '2017-06-01'")
    audience_sizes = Counter(cik for seen in train.values() for cik in seen)
    popular = sorted(audience_sizes, key=lambda cik: (-audience_sizes[cik], cik))
    baseline = {
        ip: [cik for cik in popular if cik not in seen][:5]
        for ip, seen in train.items()
    }
    hits = sum(row["cik"] in held_out[row["ip"]] for row in result.to_pylist())
    assert hits > sum(
        len(held_out[ip].intersection(ciks)) for ip, ciks in baseline.items()
    )


def hourly_profiles(folder, ciks):
    """Return each company's normalized visitor counts, with one column per hour of the day."""
    counts = defaultdict(lambda: np.zeros(24))
    sql = (
        "SELECT cik, hour(date_time), unique_requests FROM cells WHERE grain = 'hourly'"
    )
    for cik, hour, visitors in query(folder, sql):
        counts[cik][hour] += visitors
    assert sorted(ciks) == sorted(
        cik for cik, hourly in counts.items() if hourly.sum() >= 20
    )
    return np.array([counts[cik] / counts[cik].sum() for cik in ciks])


@on(daily_rhythm_clusters)
def test_companies_are_assigned_to_nearest_centroid(result, folder):
    profiles = hourly_profiles(folder, result["cik"].to_pylist())
    clusters = result["cluster"].to_numpy()
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(clusters)), clusters]
    np.testing.assert_allclose(result["distance"], assigned_distances, atol=1e-9)
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.95
    assert np.sum(assigned_distances**2) <= 0.9 * np.sum(
        (profiles - profiles.mean(axis=0)) ** 2
    )

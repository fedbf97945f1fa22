"""Tests that models recover known patterns from synthetic logs without data leakage."""

from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from footfall.audiences.peers import detect_company_communities
from footfall.learning.crawlers import build_behaviour_features, score_crawlers
from footfall.learning.embeddings import embed_companies
from footfall.learning.forecast import forecast_visitors
from footfall.learning.recommendations import recommend, recommend_as_of
from footfall.learning.rhythms import rhythm_clusters
from footfall.operators.overlap import Audiences
from footfall.sources.access_log import parse_requests
from tests.support.samples import ACME, at, make_log_df, request, collect_sorted, visits


@pytest.fixture
def sector_visits(spark):
    """Return visits in which each visitor views three of the six companies in one sector."""
    rng = Random(9)
    rows = [
        (f"2017-05-05 09:0{minute}", f"{sector}{company}", f"{sector}-reader-{visitor}")
        for sector in "abc"
        for visitor in range(40)
        for minute, company in enumerate(rng.sample(range(6), 3))
    ]
    return visits(spark, rows)


def test_recommendations_stay_in_sector_regardless_of_block_size(sector_visits):
    audiences = Audiences.of(sector_visits)
    recommendations = collect_sorted(recommend(audiences, n=3))
    assert len(recommendations) == 360 and all(
        ip[0] == cik[0] for ip, _, cik in recommendations
    )
    assert (
        collect_sorted(recommend(audiences, n=3, cells_per_block=120))
        == recommendations
    )


def test_recommendations_match_numpy_reference(spark):
    visited = (
        np.random.default_rng(3).random((60, 14)) < np.linspace(0.1, 1, 60)[:, None]
    )
    rows = [
        ("2017-05-05", f"{cik:02}", f"{ip:02}") for ip, cik in zip(*visited.nonzero())
    ]
    counts = visited.sum(axis=0)
    scores = (
        visited @ (visited.T.astype(int) @ visited / counts[:, None])
        + counts / counts.sum()
    )
    actual = defaultdict(list)
    for ip, _, cik in collect_sorted(recommend(Audiences.of(visits(spark, rows)))):
        assert not visited[int(ip), int(cik)]
        actual[int(ip)].append(scores[int(ip), int(cik)])
    for ip in np.flatnonzero(visited.any(axis=1)):
        assert actual[ip] == pytest.approx(
            sorted(scores[ip][~visited[ip]], reverse=True)[:5]
        )


def test_communities_use_single_visitor_edges_and_are_robust_to_a_crawler(
    spark, sector_visits
):
    companies = [f"{sector}{i}" for sector in "abc" for i in range(6)] + ["d0", "d1"]
    extra_rows = [("2017-05-05", cik, "robot") for cik in companies]
    extra_rows += [
        ("2017-05-05", cik, f"{cik[0]}-only-reader") for cik in ("d0", "d1", "e0", "e1")
    ]
    communities_df, _ = detect_company_communities(
        sector_visits.union(visits(spark, extra_rows))
    )
    members = collect_sorted(communities_df, "cik", "community_cik")
    assert all(cik[0] == community_cik[0] for cik, community_cik in members)
    assert len({community_cik for _, community_cik in members}) == 5


def test_recommend_as_of_counts_model_and_baseline_hits(spark):
    train = {"p": "xy", "q": "x", "r": "z", "s": "z", "t": "z"}
    rows = [("2017-05-05", cik, ip) for ip, ciks in train.items() for cik in ciks]
    rows += [("2017-06-05", cik, ip) for ip, cik in ["qy", "qx", "rx", "sy", "nz"]]
    _, hits = recommend_as_of(visits(spark, rows), at("2017-06-01"), n=1)
    assert hits == {"model": 2, "most_visited_guess": 1}


def test_embeddings_are_more_similar_within_sectors(sector_visits):
    vectors = dict(
        collect_sorted(embed_companies(sector_visits, dimensions=4), "cik", "embedding")
    )
    similarities = {
        (a, b): np.dot(vectors[a], vectors[b]) for a, b in combinations(vectors, 2)
    }
    within_sector = [value for (a, b), value in similarities.items() if a[0] == b[0]]
    cross_sector = [value for (a, b), value in similarities.items() if a[0] != b[0]]
    assert len(vectors) == 18 and min(within_sector) > max(cross_sector)


def test_forecast_does_not_leak_same_day_or_future_data(spark):
    def predict(rows):
        forecast_df, _ = forecast_visitors(
            visits(spark, rows), date(2017, 6, 1), date(2017, 6, 7)
        )
        return [
            predicted
            for _, predicted in collect_sorted(forecast_df, "day_label", "predicted")
        ]

    days = [date(2017, 3, 1) + timedelta(offset) for offset in range(99)]
    baseline_rows = [
        (str(day), ACME, ip) for day in days if day.weekday() < 5 for ip in "abcdefgh"
    ]
    baseline = predict(baseline_rows)
    assert baseline == pytest.approx([8, 8, 0, 0, 8, 8, 8], abs=1)
    with_spike = predict(
        baseline_rows + [("2017-06-05", ACME, str(i)) for i in range(50)]
    )
    assert with_spike[:5] == pytest.approx(baseline[:5]) and with_spike[5] > baseline[5]


def test_held_out_labels_do_not_change_the_scores(spark):
    def train_and_score(use_true_labels):
        rows = []
        for i in range(40):
            is_crawler, held_out = i % 2 == 0, i >= 30
            declared = is_crawler if use_true_labels or not held_out else not is_crawler
            fields = {
                "crawler": str(float(declared)),
                "noagent": str(float(is_crawler)),
            }
            rows += [request("2017-06-05 09:00:00", ACME, f"{i:02}", **fields)] * (
                1 + is_crawler
            )
        requests_df = parse_requests(make_log_df(spark, {"log20170605.csv": rows}))
        scores_df, auc = score_crawlers(requests_df, held_out=col("ip") >= "30")
        return dict(collect_sorted(scores_df, "ip", "score")), auc

    (scores, auc), (flipped_scores, flipped_auc) = train_and_score(
        True
    ), train_and_score(False)
    assert scores == pytest.approx(flipped_scores)
    assert (auc, flipped_auc) == (1, 0)


def test_document_count_feature_is_accurate_at_high_cardinality(spark):
    rows = [request("2017-06-05 09:00:00", ACME, ip) for ip in ("1000", "100000")]
    documents = sequence(lit(1), col("ip").cast("int")).cast("array<string>")
    log_df = make_log_df(spark, {"log20170605.csv": rows}).withColumn(
        "accession", explode(documents)
    )
    for ip, features in collect_sorted(
        build_behaviour_features(parse_requests(log_df)), "ip", "features"
    ):
        assert np.exp(features[2]) == pytest.approx(int(ip), rel=0.3)


def test_scores_are_zero_without_declared_crawlers(spark):
    log_df = make_log_df(
        spark, {"log20170605.csv": [request("2017-06-05 09:00:00", ACME, "a")]}
    )
    scores_df, auc = score_crawlers(parse_requests(log_df), lit(False))
    assert (collect_sorted(scores_df), auc) == ([("a", False, False, 0.0)], None)


def test_companies_with_similar_hourly_profiles_share_a_cluster(spark):
    rng = Random(10)
    rows = [
        (
            f"2017-06-05 {6 * group + rng.randrange(4):02}:00",
            f"{group}.{company}",
            str(ip),
        )
        for group in range(4)
        for company in range(6)
        for ip in range(40)
    ]
    clusters = collect_sorted(rhythm_clusters(visits(spark, rows)), "cik", "cluster")
    assert len({(cik[0], cluster) for cik, cluster in clusters}) == 4
    assert {cluster for _, cluster in clusters} == {0, 1, 2, 3}


def test_single_visit_produces_no_cluster_or_embedding(spark):
    visits_df = visits(spark, [("2017-06-05", ACME, "a")])
    assert rhythm_clusters(visits_df).isEmpty()
    assert collect_sorted(embed_companies(visits_df)) == [(ACME, 0, None)]

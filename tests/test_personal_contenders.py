"""Candidates that cannot make a device's top N are pruned early, and results remain exact."""

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import make_play, make_catalog_rows, write_tables
from viewrank.plans.inputs import read_views
from viewrank.plans.models import personal


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    rng = Random(3)
    weights = [1 / (show + 1) for show in range(25)]
    log = [
        make_play(
            f"d{device}",
            show,
            "2024-01-02",
            dma_id=rng.choice([501, 501, 502, 600 + device]),
        )
        for device in range(60)
        for show in rng.choices(range(25), weights, k=5)
    ]
    tmp_dir = tmp_path_factory.mktemp("tastes")
    data_dir = write_tables(
        tmp_dir, playback_log=log, show_catalog=make_catalog_rows(*range(25))
    )
    return personal.ItemNeighbourhoodRecommender(
        read_views(spark, data_dir), neighbours=5
    )


def _best_scores(model, limit):
    support = {}
    prior = {}
    market_totals = Counter()
    seen = defaultdict(set)
    for row in model.charts.collect():
        support[row.market, row.show_id], prior[row.show_id] = row.support, row.prior
        market_totals[row.market] += row.viewers
    for device, show in model.seen.collect():
        seen[device].add(show)
    affinities = {
        (show, neighbour): weight
        for show, neighbours, weights in model.neighbours.collect()
        for neighbour, weight in zip(neighbours, weights, strict=True)
    }

    def compute_score(device, market, show):
        viewers = market_totals[market] + personal.MARKET_PRIOR_VIEWERS
        mean_affinity = sum(
            affinities.get((seen_show, show), 0) for seen_show in seen[device]
        ) / len(seen[device])
        return (
            support.get((market, show), prior[show]) / viewers
            + personal.PERSONALIZATION_WEIGHT * mean_affinity
        )

    top_scores = {}
    for device, market, _ in model.devices.collect():
        scores = [
            compute_score(device, market, show) for show in prior.keys() - seen[device]
        ]
        for rank, score in enumerate(sorted(scores, reverse=True)[:limit], 1):
            top_scores[device, rank] = score
    return top_scores


@pytest.mark.parametrize("head", [2, 6, 200])
def test_recommendations_match_brute_force_scoring(model, monkeypatch, head):
    monkeypatch.setattr(personal, "CHART_HEAD", head)
    recommendations = model.recommend(model.popular(3), 3).collect()
    scores = {(row.device_id, row.rank): row.score for row in recommendations}
    assert scores == pytest.approx(_best_scores(model, 3), rel=1e-12)


def test_prunes_candidates_that_cannot_reach_top_n(model):
    affinities_df = model.global_chart.select(
        "show_id", (F.col("show_id") * 100.0).alias("pull")
    )
    candidates_df = model.devices.select("device_id").crossJoin(affinities_df)
    assert model.contenders(candidates_df, 3).count() == 3 * 60

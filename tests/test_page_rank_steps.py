"""PageRank keeps its scores on the executors and salts the edges of high-degree nodes."""

import re

import pytest

from tests.recording import recorded_writes
from viewrank.operators import graphs


def test_scores_reach_every_salt_bucket_of_a_hub_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(graphs, "EDGES_PER_LANE", 2, raising=False)
    star_edges_df = spark.range(1, 10).selectExpr(
        "0L AS source", "id AS target", "1L AS weight"
    )
    with recorded_writes() as writes:
        scores = dict(graphs.page_rank(star_edges_df).collect())
    iteration_plans = [write.plan for write in writes if "previous" in write.columns]
    assert iteration_plans and not any(
        re.search("Broadcast", plan) for plan in iteration_plans
    )
    leaf_scores = dict.fromkeys(range(1, 10), (1 + 0.85 / 9) / 10.85)
    assert scores == pytest.approx({0: 1 / 10.85, **leaf_scores}, rel=1e-3)

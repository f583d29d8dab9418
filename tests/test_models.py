"""ML jobs outperform their naive baselines on the holdout week and never train on that week."""

from collections import defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest

from tests.awkward import generate_edge_case_tables
from tests.builders import (
    parse_timestamp,
    make_dataframe,
    make_play,
    make_catalog_rows,
    write_tables,
)
from tests.comparison import query_duckdb, assert_same_rows
from tests.sessions import run_concurrently, get_selected_names
from viewrank.jobs import JOBS
from viewrank.plans import models
from viewrank.plans.inputs import read_plays
from viewrank.plans.models import personal, segments
from viewrank.plans.models.context import SignalTables, rank_context_requests
from viewrank.plans.models.embeddings import find_similar_shows
from viewrank.plans.models.positions import market_model_table, predict_markets
from viewrank.plans.models.training import DEFAULT_CUTOFF, report_table
from viewrank.plans.serving.context_lists import TYPED_SHOW_KEYS

TRAIN_FILTER = f"play_day < '{DEFAULT_CUTOFF}'"
TEST_WEEK_FILTER = f"play_day BETWEEN '{DEFAULT_CUTOFF}' AND '2024-02-11'"
# For each job, the key columns followed by the prediction column.
PREDICTIONS = {
    "personal_recommendations": ("device_id", "rank", "score"),
    "forecast_show_viewers": ("show_id", "predicted_viewers"),
    "predict_device_return": ("device_id", "probability"),
    "context_ranker": ("request_id", "item_type", "rank", "score"),
}


def read_report(spark, output_dir):
    return dict(report_table(spark, output_dir).read().collect())


def shows_by_device(data_dir, condition):
    query = f"SELECT device_id, list(show_id) FROM views WHERE {condition} GROUP BY ALL"
    return {device: set(show_ids) for device, show_ids in query_duckdb(data_dir, query)}


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_recommendations_are_complete_unseen_and_beat_popularity(
    spark, request, output_dir, folder
):
    data_dir = request.getfixturevalue(folder)
    recommendations = defaultdict(list)
    result_df = models.personal_recommendations(spark, data_dir, output_dir=output_dir)
    for row in sorted(result_df.collect()):
        recommendations[row.device_id].append(row)
    train_shows = shows_by_device(data_dir, TRAIN_FILTER)
    test_shows = shows_by_device(data_dir, f"NOT {TRAIN_FILTER}")
    popularity_query = f"""
        SELECT list(show_id ORDER BY viewers DESC, show_id)
        FROM (
            SELECT show_id, count(DISTINCT device_id) AS viewers
            FROM views WHERE {TRAIN_FILTER} GROUP BY ALL
        )
    """
    [(ranking,)] = query_duckdb(data_dir, popularity_query)
    known_shows, hits = set(ranking), []
    for device, history in train_shows.items():
        rows = recommendations.pop(device, [])
        recommended = {row.show_id for row in rows}
        scores = [row.score for row in rows]
        assert len(rows) == len(recommended) == min(10, len(ranking) - len(history))
        assert recommended <= known_shows and not recommended & history
        assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)
        if relevant := (test_shows.get(device, set()) & known_shows) - history:
            popular = [
                show for show in ranking[: len(history) + 10] if show not in history
            ][:10]
            hits.append((bool(relevant & recommended), bool(relevant & set(popular))))
    assert not recommendations

    model_rate, popularity_rate = np.mean(hits, axis=0)
    hit_rates = {"model_hit_rate": model_rate, "popularity_hit_rate": popularity_rate}
    assert read_report(spark, output_dir) == pytest.approx(
        {"test_devices": len(hits), **hit_rates}
    )
    assert folder == "awkward_dir" or model_rate > 1.1 * popularity_rate


def test_recommendations_match_brute_force_scoring(spark, tiny_dir):
    query = f"""
        WITH past AS (SELECT * FROM market_views WHERE {TRAIN_FILTER}),
        seen AS (SELECT DISTINCT device_id, show_id FROM past),
        charts AS (SELECT market, show_id, count(DISTINCT device_id) AS n FROM past GROUP BY ALL),
        totals AS (SELECT market, sum(n) AS total FROM charts GROUP BY ALL),
        sizes AS (SELECT show_id, count(*) AS size FROM seen GROUP BY ALL),
        homes AS (
            SELECT device_id, market FROM past GROUP BY device_id, market
            QUALIFY row_number() OVER (
                PARTITION BY device_id
                ORDER BY market = 'global', count(DISTINCT play_day) DESC, min(dma_id)
            ) = 1
        ),
        neighbours AS (
            SELECT a.show_id, b.show_id AS other, count(*) AS shared, a.size
            FROM (FROM seen JOIN sizes USING (show_id)) AS a
            JOIN (FROM seen JOIN sizes USING (show_id)) AS b USING (device_id)
            WHERE a.show_id <> b.show_id
            GROUP BY a.show_id, b.show_id, a.size, b.size HAVING shared >= 2
            QUALIFY row_number() OVER (
                PARTITION BY a.show_id ORDER BY shared / (a.size + b.size - shared) DESC, other
            ) <= 2
        ),
        pulls AS (
            SELECT
                device_id,
                other AS show_id,
                sum(shared / (size + {personal.SHOW_PRIOR_VIEWERS}) / history) AS pull
            FROM (SELECT *, count(*) OVER (PARTITION BY device_id) AS history FROM seen)
            JOIN neighbours USING (show_id)
            GROUP BY device_id, other
        )
        SELECT device_id, list_reverse_sort(list(
            (coalesce(n, 0) + {personal.MARKET_PRIOR_VIEWERS} * size / (SELECT count(*) FROM seen))
                / (total + {personal.MARKET_PRIOR_VIEWERS})
            + {personal.PERSONALIZATION_WEIGHT} * coalesce(pull, 0)
        ))[:3]
        FROM (FROM homes JOIN sizes ON true)
        ANTI JOIN seen USING (device_id, show_id)
        JOIN totals USING (market)
        LEFT JOIN charts USING (market, show_id)
        LEFT JOIN pulls USING (device_id, show_id)
        GROUP BY device_id
    """
    top_scores = query_duckdb(tiny_dir, query)
    expected = [
        (device, *ranked)
        for device, scores in top_scores
        for ranked in enumerate(scores, 1)
    ]
    recommendations_df = models.personal_recommendations(
        spark, tiny_dir, limit=3, neighbours=2
    )
    assert_same_rows(recommendations_df.select("device_id", "rank", "score"), expected)


def test_forecast_beats_last_week_baseline(spark, large_dir):
    rows = models.forecast_show_viewers(spark, large_dir).collect()
    query = f"""
        SELECT
            show_id,
            count(DISTINCT device_id) FILTER (play_day BETWEEN '2024-01-29' AND '2024-02-04'),
            count(DISTINCT device_id) FILTER ({TEST_WEEK_FILTER})
        FROM views GROUP BY show_id HAVING bool_or({TRAIN_FILTER})
    """
    assert_same_rows([row[:3] for row in rows], query_duckdb(large_dir, query))
    last_week, actual, predicted = np.log1p([row[1:] for row in rows]).T
    assert predicted.min() >= 0
    assert np.mean((predicted - actual) ** 2) < 0.9 * np.mean((last_week - actual) ** 2)


def test_return_probabilities_beat_best_constant_baseline(spark, small_dir):
    rows = models.predict_device_return(spark, small_dir).collect()
    query = f"""
        SELECT
            device_id,
            DATE '{DEFAULT_CUTOFF}' - max(play_day) FILTER ({TRAIN_FILTER}),
            bool_or({TEST_WEEK_FILTER})
        FROM counted_rows WHERE device_id IS NOT NULL GROUP BY device_id HAVING bool_or({TRAIN_FILTER})
    """
    assert_same_rows([row[:3] for row in rows], query_duckdb(small_dir, query))
    labels, probabilities = np.array([row[2:] for row in rows], float).T
    assert 0 <= probabilities.min() and probabilities.max() <= 1
    assert np.mean((probabilities - labels) ** 2) <= 0.85 * labels.var()


def test_market_prediction_is_as_accurate_as_nearest_median_baseline(spark, large_dir):
    rows = models.market_from_position(spark, large_dir).collect()
    query = f"""
        WITH located AS (
            SELECT *, coalesce(dma_id <> 0, false) AND requested_at < '{DEFAULT_CUTOFF}' AS learned
            FROM context_requests
            WHERE is_localized AND abs(latitude) <= 90 AND abs(longitude) <= 180
              AND (latitude <> 0 OR longitude <> 0)
        ),
        centres AS (
            SELECT dma_id AS market, median(latitude) AS north, median(longitude) AS east
            FROM located WHERE learned GROUP BY ALL
        )
        SELECT request_id, dma_id, (
            SELECT arg_min(market, (north - latitude) ** 2 + (east - longitude) ** 2) FROM centres
        )
        FROM located WHERE NOT learned
    """
    baseline_rows = query_duckdb(large_dir, query)
    assert_same_rows([row[:2] for row in rows], [row[:2] for row in baseline_rows])
    model_accuracy, baseline_accuracy = (
        np.mean([r[1] == r[2] for r in predictions if r[1]])
        for predictions in (rows, baseline_rows)
    )
    assert model_accuracy >= baseline_accuracy - 0.01


def test_saved_market_model_classifies_distant_positions(spark, tmp_path, output_dir):
    def make_requests(*locations):
        return [
            (n, parse_timestamp("2024-01-01"), "tv", True, *location, None)
            for n, location in enumerate(locations)
        ]

    train_requests = make_requests(
        (40.0, -100.0, 501), (41.0, -99.0, 502), (-30.0, 150.0, 503)
    )
    data_dir = write_tables(tmp_path, context_requests=train_requests)
    assert models.market_from_position(spark, data_dir, output_dir=output_dir).isEmpty()
    test_requests = make_requests(
        (39.9, -100.1, 501), (50.0, -90.0, 502), (-90.0, 180.0, 503), (0.0, 0.0, None)
    )
    centres_df = market_model_table(spark, output_dir).read()
    predictions = predict_markets(
        make_dataframe(spark, "context_requests", test_requests), centres_df
    ).collect()
    assert [row.predicted_dma_id for row in predictions] == [
        row.dma_id for row in predictions
    ]


def test_segments_are_compact_and_match_saved_summary(spark, small_dir, output_dir):
    rows = models.audience_segments(spark, small_dir, output_dir=output_dir).collect()
    type_conditions = [
        f"item_type = '{item_type}'"
        for item_type in ("channel", "show", "vod", "clip", "live_event")
    ]
    conditions = type_conditions + [
        f"hour(playback_start) // 6 = {daypart}" for daypart in range(4)
    ]
    query = f"""
        SELECT device_id, count(*), [{", ".join(f"avg(if({condition}, 1, 0))" for condition in conditions)}]
        FROM plays WHERE device_id IS NOT NULL AND playback_start IS NOT NULL GROUP BY device_id
    """
    features = {
        (device, plays): shares
        for device, plays, shares in query_duckdb(small_dir, query)
    }
    assert sorted(row[:2] for row in rows) == sorted(features)
    points = np.array([features[row[:2]] for row in rows])
    labels = np.array([row.segment for row in rows])
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(1, 7)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = np.array([row.distance for row in rows])

    assert assigned_distances == pytest.approx(
        distances[np.arange(len(rows)), labels - 1]
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.95
    assert (assigned_distances**2).sum() <= 0.7 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    expected_summary = [
        (n, int((labels == n).sum()), centroid.tolist())
        for n, centroid in enumerate(centroids, 1)
    ]
    assert_same_rows(segments.segment_table(spark, output_dir).read(), expected_summary)


@pytest.mark.parametrize("distinct", [1, 3, 6])
def test_rare_feature_vectors_get_separate_segments(spark, distinct):
    rare_rows = [(f"rare{n}", [0.5 + 0.01**n] + [0.5] * 8) for n in range(1, distinct)]
    rows = [(f"same{n}", [0.5] * 9) for n in range(500)] + rare_rows
    features_df = spark.createDataFrame(rows, "device_id string, shares array<double>")
    assignments = (
        segments.cluster_devices(features_df)
        .select("shares", "segment")
        .distinct()
        .collect()
    )
    assert len(assignments) == len({row.segment for row in assignments}) == distinct


def test_context_ranker_beats_market_popularity_baseline(spark, small_dir, output_dir):
    rankings = defaultdict(list)
    for row in sorted(
        models.context_ranker(spark, small_dir, output_dir=output_dir).collect()
    ):
        rankings[row.request_id, row.item_type].append(row)
    holdout_query = f"SELECT request_id FROM context_requests WHERE requested_at >= '{DEFAULT_CUTOFF}'"
    assert {key[:1] for key in rankings} == set(query_duckdb(small_dir, holdout_query))
    for rows in rankings.values():
        assert [row.rank for row in rows] == list(
            range(1, len({row.show_id for row in rows}) + 1)
        )
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
    metrics = read_report(spark, output_dir)
    assert metrics["model_precision"] > 1.1 * metrics["popularity_precision"]

    # The saved model ranks every request, and a lower limit returns a prefix of the same ranking.
    top_rows = rank_context_requests(spark, small_dir, output_dir, limit=1).collect()
    holdout_top_rows = [
        row for row in top_rows if (row.request_id, row.item_type) in rankings
    ]
    assert_same_rows(holdout_top_rows, [rows[0] for rows in rankings.values()])
    assert len(top_rows) > 4 * len(holdout_top_rows)


def test_every_watched_show_gets_a_positive_label(spark, tmp_path):
    log = [
        make_play("a", show, day)
        for show in range(12)
        for day in ("2024-01-02", "2024-01-09")
    ]
    data_dir = write_tables(
        tmp_path, playback_log=log, show_catalog=make_catalog_rows(*range(12))
    )
    context_df = spark.sql(
        "SELECT DATE '2024-01-08' AS week_start, 'a' AS device_id, 1L AS dma_id, 1L AS platform_id"
    )
    examples_df = SignalTables(read_plays(spark, data_dir, TYPED_SHOW_KEYS)).examples(
        context_df, per_source=1
    )
    assert_same_rows(
        examples_df.select("device", "everyone", "watched"), [(1, 1, True)] * 12
    )


def test_forecast_trains_on_older_weeks(spark, tmp_path):
    # The only training example, ten weeks back, is a show that went from one viewer to three.
    log = [
        make_play("a", 1, "2023-11-21"),
        *(make_play(device, 1, "2023-11-28") for device in "abc"),
    ]
    data_dir = write_tables(
        tmp_path, playback_log=log, show_catalog=make_catalog_rows(1)
    )
    assert_same_rows(models.forecast_show_viewers(spark, data_dir), [(1, 0, 0, 3.0)])


def test_embeddings_recover_synthetic_genres(spark, tmp_path):
    rng = Random(5)
    start_time = parse_timestamp("2024-01-01")
    log = [
        make_play(
            f"d{device}",
            device % 3 * 10 + rng.randrange(8),
            str(start_time + timedelta(hours=n)),
        )
        for device in range(60)
        for n in range(12)
    ]
    data_dir = write_tables(
        tmp_path, playback_log=log, show_catalog=make_catalog_rows(*range(30))
    )
    embeddings_df = models.show_embeddings(spark, data_dir, dimensions=4, collections=3)
    rows = embeddings_df.collect()
    assert np.linalg.norm([row.embedding for row in rows], axis=1) == pytest.approx(
        [1] * 24
    )
    assert len({(row.show_id // 10, row.collection) for row in rows}) == 3
    assert {row.collection for row in rows} == {1, 2, 3}
    assert {
        row.show_id for row in find_similar_shows(embeddings_df, 10, 7).collect()
    } == set(range(11, 18))


@pytest.fixture(scope="module")
def with_and_without_later_plays(spark, request, tmp_path_factory):
    tables = generate_edge_case_tables()
    cutoff = parse_timestamp(DEFAULT_CUTOFF)
    # Drop requests after the holdout week, since they can legitimately use it as history.
    week_end = cutoff + timedelta(days=7)
    tables["context_requests"] = [
        row for row in tables["context_requests"] if row[1] < week_end
    ]
    full_dir = write_tables(tmp_path_factory.mktemp("whole"), **tables)
    tables["playback_log"] = [
        row for row in tables["playback_log"] if row[4] and row[4] < cutoff
    ]
    truncated_dir = write_tables(tmp_path_factory.mktemp("cut"), **tables)

    def predict(name):
        results = [
            JOBS[name](spark, data_dir) for data_dir in (full_dir, truncated_dir)
        ]
        predictions = [df.select(*PREDICTIONS[name]).collect() for df in results]
        return [{row[:-1]: row[-1] for row in rows} for rows in predictions]

    return run_concurrently(predict, get_selected_names(request))


@pytest.mark.parametrize("name", PREDICTIONS)
def test_plays_after_cutoff_do_not_leak_into_predictions(
    name, with_and_without_later_plays
):
    full, truncated = with_and_without_later_plays[name].result()
    assert full and full == pytest.approx(truncated, rel=1e-4)

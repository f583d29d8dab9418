"""Related shows based on audience overlap and show-to-show transitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.payloads import DEFAULT_ITEM_LIMIT
from viewrank.operators.graphs import page_rank
from viewrank.operators.ranks import top_n
from viewrank.operators.sequences import count_transitions
from viewrank.operators.similarity import jaccard, find_similar_items
from viewrank.plans.inputs import read_views
from viewrank.sources.scratch import materialize

# A single shared device is likely noise: a coincidence, or a test device that plays every show.
MIN_SHARED_VIEWERS = 2


def rank_shows_by_jaccard(
    views: DataFrame, limit: int = DEFAULT_ITEM_LIMIT
) -> DataFrame:
    """Rank each show's nearest neighbours by Jaccard similarity of their audiences."""
    audience = views.select(
        F.col("show_id").alias("item"), F.col("device_id").alias("feature")
    )
    vectors = audience.distinct().withColumn("weight", F.lit(1))
    neighbours = find_similar_items(vectors, jaccard, limit, MIN_SHARED_VIEWERS)
    return neighbours.toDF(
        "show_id", "rank", "other_show_id", "shared_viewers", "jaccard"
    )


def rank_next_shows(transitions: DataFrame, limit: int = 5) -> DataFrame:
    """Rank each show's most frequent next shows, with their share of its outgoing transitions."""
    outgoing_totals = transitions.groupBy("show_id").agg(
        F.sum("moves").alias("leaving")
    )
    ranked = top_n(transitions, ["show_id"], [F.desc("moves"), "next_show_id"], limit)
    share = (F.col("moves") / F.col("leaving")).alias("move_share")
    return ranked.join(outgoing_totals, "show_id").select(
        "show_id", "rank", "next_show_id", "moves", share
    )


def compute_show_page_rank(transitions: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each show's PageRank in the transition graph and its incoming transition count."""
    edges = transitions.select("show_id", "next_show_id", "moves").toDF(
        "source", "target", "weight"
    )
    incoming_totals = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("moves_in")
    )
    scored = (
        page_rank(edges, damping)
        .join(incoming_totals, "node", "left")
        .fillna(0, ["moves_in"])
    )
    return scored.withColumnRenamed("node", "show_id")


def also_watched_shows(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_ITEM_LIMIT
) -> DataFrame:
    """List the shows with the highest audience overlap for each show."""
    return rank_shows_by_jaccard(read_views(spark, data_dir), limit)


def next_show_transitions(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """List the shows that viewers most often switch to after each show."""
    return rank_next_shows(
        materialize(count_transitions(read_views(spark, data_dir))), limit
    )


def show_flow_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Score shows by PageRank over viewers' show-to-show transitions."""
    return compute_show_page_rank(
        materialize(count_transitions(read_views(spark, data_dir))), damping
    )

"""Audience segmentation: cluster devices by the content types they watch and time of day."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.payloads import ITEM_TYPES
from viewrank.operators.joins import join_lookup
from viewrank.operators.plays import filter_identified_rows
from viewrank.plans.inputs import read_plays
from viewrank.plans.models.training import with_cluster
from viewrank.sources.scratch import materialize, new_scratch_path
from viewrank.sources.tables import Table

# Inclusive hour ranges for night, morning, afternoon and evening.
DAY_PARTS = ((0, 5), (6, 11), (12, 17), (18, 23))
DIMENSIONS = range(len(ITEM_TYPES) + len(DAY_PARTS))


def build_viewing_features(plays: DataFrame) -> DataFrame:
    """Compute each device's total `plays` and their `shares` by content type and daypart."""
    conditions = [F.col("item_type") == item_type for item_type in ITEM_TYPES]
    conditions += [F.hour("playback_start").between(*hours) for hours in DAY_PARTS]
    copies = F.col("copies")
    shares = [
        F.sum(F.when(cond, copies).otherwise(0)) / F.sum(copies) for cond in conditions
    ]
    agg_exprs = F.sum(copies).alias("plays"), F.array(*shares).alias("shares")
    return filter_identified_rows(plays).groupBy("device_id").agg(*agg_exprs)


def summarize_segments(members: DataFrame) -> DataFrame:
    """Compute each segment's size (`devices`), centroid (`mean`) and `mixed` flag.

    A segment is mixed if it contains more than one distinct feature vector.
    """
    return members.groupBy("segment").agg(
        F.count("*").alias("devices"),
        F.array(*[F.avg(F.col("shares")[index]) for index in DIMENSIONS]).alias("mean"),
        (F.min("shares") != F.max("shares")).alias("mixed"),
    )


def with_centroid_distance(members: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add each device's Euclidean `distance` from its segment centroid."""
    squared_diffs = [
        (F.col("shares")[index] - F.col("mean")[index]) ** 2 for index in DIMENSIONS
    ]
    joined = join_lookup(members, centroids, ["segment"], spread_by=["device_id"])
    return joined.withColumn("distance", F.sqrt(reduce(add, squared_diffs)))


def _fill_empty_segment(members: DataFrame, segment: int) -> DataFrame:
    """Reassign devices with the feature vector farthest from its centroid to an empty segment.

    Only mixed segments are considered, so this is a no-op if there are none.
    """
    candidates = with_centroid_distance(
        members, materialize(summarize_segments(members))
    ).filter("mixed")
    farthest_vector = candidates.agg(
        F.max(F.struct("distance", "shares"))["shares"]
    ).scalar()
    new_segment = F.when(F.col("shares") == farthest_vector, segment).otherwise(
        F.col("segment")
    )
    return materialize(members.withColumn("segment", new_segment))


def cluster_devices(features: DataFrame, num_segments: int = 6) -> DataFrame:
    """Add a 1-based k-means `segment`.

    No segment is left empty if there are at least `num_segments` distinct feature vectors.
    """
    members = materialize(with_cluster(features, "shares", "segment", num_segments))
    used_ids = {
        segment for (segment,) in members.select("segment").distinct().collect()
    }
    return reduce(
        _fill_empty_segment, sorted(set(range(1, num_segments + 1)) - used_ids), members
    )


def segment_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of segment sizes and centroids under `output_dir`."""
    return Table(
        spark,
        f"{output_dir}/segments",
        "segment int, devices bigint, mean array<double>",
    )


def audience_segments(
    spark: SparkSession, data_dir: str, segments: int = 6, output_dir: str | None = None
) -> DataFrame:
    """Cluster devices by content type and viewing time, and write the segment summaries."""
    features = materialize(
        build_viewing_features(read_plays(spark, data_dir, ["item_type"]))
    )
    members = cluster_devices(features, segments)
    table = segment_table(spark, output_dir or new_scratch_path(spark, "segments"))
    table.replace(summarize_segments(members))
    return with_centroid_distance(members, table.read()).select(
        "device_id", "plays", "segment", "distance"
    )

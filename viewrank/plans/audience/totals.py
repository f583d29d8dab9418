"""Exact audience totals by week, market and platform, and audience concentration across shows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewrank.functions.columns import floor_divide
from viewrank.functions.times import week_of
from viewrank.operators.audience import (
    AUDIENCE_ID_COLUMNS,
    count_viewers,
    deduplicate_ids,
    id_count_aggregates,
)
from viewrank.operators.tasks import repartition_by_size
from viewrank.plans.inputs import read_external_plays, read_views
from viewrank.sources.files import read_table

# Maps each cube dimension to the bit set in `rolled_up` when that dimension is aggregated out.
DIMENSION_BITS = {"week_start": 4, "dma_id": 2, "platform_id": 1}


def cube_audience(plays: DataFrame) -> DataFrame:
    """Count plays, viewers and sessions for every grouping set of the three dimensions.

    A plain cube with two distinct counts would shuffle 24 copies of the log. Instead, the
    deduplicated cells are partitioned by ID, and each ID's eight subtotals are computed locally.
    """
    weekly_plays = plays.withColumns(
        {"week_start": week_of("playback_start"), "plays": F.lit(1)}
    )
    cells = deduplicate_ids(
        weekly_plays, list(DIMENSION_BITS), AUDIENCE_ID_COLUMNS, ["plays"]
    )
    grouping_ids = F.explode(F.lit(list(range(2 ** len(DIMENSION_BITS)))))
    masked_dimensions = {
        name: F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in DIMENSION_BITS.items()
    }
    return (
        repartition_by_size(cells, "kind", "id", growth=2 ** len(DIMENSION_BITS))
        .withColumn("rolled_up", grouping_ids)
        .withColumns(masked_dimensions)
        .groupBy("kind", "id", "rolled_up", *DIMENSION_BITS)
        .agg(F.sum("plays").alias("plays"))
        .groupBy("rolled_up", *DIMENSION_BITS)
        .agg(F.sum("plays").alias("plays"), *id_count_aggregates(AUDIENCE_ID_COLUMNS))
    )


def compute_audience_concentration(views: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the weekly top-ten share, show count covering 80% of viewers, and Gini coefficient.

    Shows with equal viewer counts are interchangeable, so the windows run over the distinct
    audience sizes, whose number grows only with the square root of the weekly total.
    """
    viewers = F.col("viewers")
    tie_count = F.col("tied")
    week_window = Window.partitionBy("week_start")
    preceding_window = week_window.orderBy(viewers.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    size_histogram = (
        count_viewers(views, week_of("playback_start").alias("week_start"), "show_id")
        .groupBy("week_start", viewers)
        .agg(F.count("*").alias("tied"))
        .select(
            "*",
            F.zeroifnull(F.sum(tie_count).over(preceding_window)).alias("ahead"),
            F.zeroifnull(F.sum(tie_count * viewers).over(preceding_window)).alias(
                "held"
            ),
            F.sum(tie_count).over(week_window).alias("shows"),
            F.sum(tie_count * viewers).over(week_window).alias("total"),
        )
    )
    preceding_shows, preceding_viewers, shows, total = map(
        F.col, ("ahead", "held", "shows", "total")
    )
    shows_in_top_ten = F.least(F.greatest(10 - preceding_shows, F.lit(0)), tie_count)
    shows_to_reach_80 = -floor_divide(5 * preceding_viewers - 4 * total, 5 * viewers)
    # Within a tie, the mean of 2i - n - 1 is the count of smaller shows minus that of larger shows.
    gini_term = (
        (shows - tie_count - 2 * preceding_shows).cast("double") * tie_count * viewers
    )
    catalog_size = catalog.agg(F.count_distinct("show_id")).scalar()
    return (
        size_histogram.groupBy("week_start", shows, total)
        .agg(
            (F.sum(shows_in_top_ten * viewers) / total).alias("top_ten_share"),
            F.sum(F.least(F.greatest(shows_to_reach_80, F.lit(0)), tie_count)).alias(
                "shows_for_80"
            ),
            (F.sum(gini_term) / (shows.cast("double") * total)).alias("gini"),
        )
        .withColumn("catalog_share", shows / catalog_size)
        .select(
            "week_start",
            shows,
            "catalog_share",
            "top_ten_share",
            "shows_for_80",
            "gini",
        )
    )


def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the audience for every combination of week, market and platform, with subtotals."""
    return cube_audience(read_external_plays(spark, data_dir))


def audience_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how weekly viewing is split between the top shows and the long tail."""
    return compute_audience_concentration(
        read_views(spark, data_dir), read_table(spark, data_dir, "show_catalog")
    )

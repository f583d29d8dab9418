"""Predict a request's market from its coordinates, training on requests that have both."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.keys import normalize_market_id
from viewrank.functions.times import TimestampLike, timestamp_literal
from viewrank.operators.joins import join_lookup
from viewrank.plans.models.training import DEFAULT_CUTOFF
from viewrank.sources.files import read_table
from viewrank.sources.scratch import materialize, new_scratch_path
from viewrank.sources.tables import Table

# Search radii in degrees, tried in order until a market is found. The last covers the globe.
SEARCH_DEGREES = (2, 16, 512)


def has_valid_coordinates() -> Column:
    """Check that a request has valid coordinates. Devices without a location send (0, 0)."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    in_bounds = latitude.between(-90, 90) & longitude.between(-180, 180)
    is_valid = F.col("is_localized") & in_bounds & ((latitude != 0) | (longitude != 0))
    return is_valid.eqNullSafe(True)


def is_training_request(cutoff: TimestampLike) -> Column:
    """Check that a request has valid coordinates and a market, and was made before `cutoff`."""
    has_market = normalize_market_id("dma_id").isNotNull()
    return (
        has_valid_coordinates()
        & has_market
        & (F.col("requested_at") < timestamp_literal(cutoff))
    )


def _squared_distance(centre_lat: Column, centre_lon: Column) -> Column:
    return (F.col("latitude") - centre_lat) ** 2 + (
        F.col("longitude") - centre_lon
    ) ** 2


def fit_market_centres(training_df: DataFrame) -> DataFrame:
    """Estimate each market's centre (`north`, `east`) and scaled log prior (`pull`).

    Markets are modelled as Gaussians with a shared variance, so the most likely market minimizes
    the squared distance minus a prior term that grows with market size. Medians make the centres
    and variance robust to swapped coordinates and mislabelled markets.
    """
    labelled = training_df.withColumnRenamed("dma_id", "market")
    centres = materialize(
        labelled.groupBy("market").agg(
            F.percentile_approx("latitude", 0.5).alias("north"),
            F.percentile_approx("longitude", 0.5).alias("east"),
            F.count("*").alias("requests"),
        )
    )
    with_centres = join_lookup(labelled, centres, ["market"], spread_by=["request_id"])
    # The density of an isotropic 2D Gaussian is half its peak at the median squared distance.
    squared_distance = _squared_distance(F.col("north"), F.col("east"))
    median_squared_distance = with_centres.agg(
        F.percentile_approx(squared_distance, 0.5)
    )
    prior_term = (median_squared_distance.scalar() * F.log2("requests")).alias("pull")
    return centres.select("market", "north", "east", prior_term)


def _index_centres_by_cell(centres: DataFrame, cell_degrees: int) -> DataFrame:
    """Build a grid index where `nearby` lists the centres in each cell and its eight neighbours."""

    def explode_adjacent_cells(coordinate: str) -> Column:
        cell = F.floor(F.col(coordinate) / cell_degrees)
        return F.explode(F.sequence(cell - 1, cell + 1))

    return (
        centres.withColumn("row", explode_adjacent_cells("north"))
        .withColumn("column", explode_adjacent_cells("east"))
        .groupBy("row", "column")
        .agg(F.collect_list(F.struct(*centres.columns)).alias("nearby"))
    )


def _most_likely_market_within(radius_degrees: int) -> Column:
    def squared_distance_to(centre: Column) -> Column:
        return _squared_distance(centre["north"], centre["east"])

    def cost(centre: Column) -> Column:
        return F.struct(
            squared_distance_to(centre) - centre["pull"],
            centre["market"].alias("market"),
        )

    any_in_radius = F.exists(
        "nearby", lambda centre: squared_distance_to(centre) <= radius_degrees**2
    )
    return F.when(any_in_radius, F.array_min(F.transform("nearby", cost))["market"])


def predict_markets(requests: DataFrame, centres: DataFrame) -> DataFrame:
    """Add `predicted_dma_id`, which is null without valid coordinates or if `centres` is empty."""
    prediction = F.col("predicted_dma_id")
    df = requests.withColumn("predicted_dma_id", F.lit(None).cast("bigint"))
    for degrees in SEARCH_DEGREES:
        needs_prediction = has_valid_coordinates() & prediction.isNull()
        cell_keys = {
            "row": F.when(needs_prediction, F.floor(F.col("latitude") / degrees)),
            "column": F.when(needs_prediction, F.floor(F.col("longitude") / degrees)),
        }
        grid = _index_centres_by_cell(centres, degrees)
        df = (
            join_lookup(
                df.withColumns(cell_keys),
                grid,
                list(cell_keys),
                "left",
                spread_by=["request_id"],
            )
            .withColumn(
                "predicted_dma_id",
                F.coalesce(prediction, _most_likely_market_within(degrees)),
            )
            .drop(*cell_keys, "nearby")
        )
    return df


def market_model_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table in `output_dir` that stores the market centres for `predict_markets`."""
    schema = "market bigint, north double, east double, pull double"
    return Table(spark, f"{output_dir}/market_centres", schema)


def market_from_position(
    spark: SparkSession,
    data_dir: str,
    cutoff: TimestampLike = DEFAULT_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save market centres, then predict markets for geolocated non-training requests."""
    requests = read_table(spark, data_dir, "context_requests")
    model_table = market_model_table(
        spark, output_dir or new_scratch_path(spark, "markets")
    )
    model_table.replace(
        fit_market_centres(requests.filter(is_training_request(cutoff)))
    )
    inference_df = requests.filter(
        has_valid_coordinates() & ~is_training_request(cutoff)
    )
    return predict_markets(inference_df, model_table.read()).select(
        "request_id", "dma_id", "predicted_dma_id"
    )

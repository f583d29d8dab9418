"""Forecast next week's viewers per show and return probability per device.

Both models train on rolling weekly cutoffs: features come from the data before each earlier
cutoff, and the label from the week after it. `shift` is the number of weeks the cutoff is moved
back, so shift 0 is the forecast itself and its label is never used for training.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.columns import floor_divide
from viewrank.functions.times import TimestampLike, day_of, timestamp_literal
from viewrank.operators.audience import count_viewers
from viewrank.operators.plays import filter_identified_rows
from viewrank.plans.inputs import read_external_plays, read_views
from viewrank.plans.models.training import DEFAULT_CUTOFF, fit_linear, fit_logistic
from viewrank.sources.scratch import materialize

# Default lookback window for the baseline activity level of a show or device.
LEVEL_WEEKS = 4


def _days_before(cutoff: TimestampLike) -> Column:
    """Return the days from playback to `cutoff`: 1 the day before, 0 on the day, negative after."""
    return F.datediff(day_of(timestamp_literal(cutoff)), day_of("playback_start"))


def _weeks_before(days: Column) -> Column:
    return floor_divide(days + 6, 7)


def _expand_rolling_cutoffs(df: DataFrame, weeks_before: Column) -> DataFrame:
    """Explode rows by `shift`: 0, plus each earlier week where it and the prior week have data."""
    df = materialize(df)
    weeks = {week for (week,) in df.select(weeks_before).distinct().collect()}
    shifts = [0, *sorted(week for week in weeks if week > 0 and week + 1 in weeks)]
    shifted = df.withColumn("shift", F.explode(F.lit(shifts)))
    return shifted.filter(F.col("shift") <= weeks_before)


def forecast_viewers(
    views: DataFrame, cutoff: TimestampLike, level_weeks: int = LEVEL_WEEKS
) -> DataFrame:
    """Return a log-linear forecast of viewers in the next 7 days per show seen before `cutoff`."""
    weeks_before = _weeks_before(_days_before(cutoff)).alias("weeks_before")
    lag_weeks = F.col("weeks_before") - F.col("shift")

    def sum_viewers(min_lag: int, max_lag: int) -> Column:
        return F.sum(
            F.when(lag_weeks.between(min_lag, max_lag), F.col("viewers")).otherwise(0)
        )

    histories = materialize(
        _expand_rolling_cutoffs(
            count_viewers(views, "show_id", weeks_before), F.col("weeks_before")
        )
        .groupBy("show_id", "shift")
        .agg(
            sum_viewers(0, 0).alias("actual_viewers"),
            sum_viewers(1, 1).alias("last_week_viewers"),
            sum_viewers(2, 2).alias("week_before"),
            sum_viewers(1, level_weeks).alias("recent"),
            F.least(F.max(lag_weeks), F.lit(level_weeks)).alias("weeks_known"),
        )
        .filter(F.col("weeks_known") >= 1)
    )
    features = {
        "last_week": F.log1p("last_week_viewers"),
        "week_before": F.log1p("week_before"),
        "level": F.log1p(F.col("recent") / F.col("weeks_known")),
        "is_new": (F.col("weeks_known") == 1).cast("int"),
    }
    training_df = histories.filter(F.col("shift") > 0)
    log_prediction = fit_linear(
        training_df, features, F.log1p("actual_viewers"), features["last_week"]
    )
    prediction = F.greatest(F.expm1(log_prediction), F.lit(0.0)).alias(
        "predicted_viewers"
    )
    forecasts = histories.filter(F.col("shift") == 0)
    return forecasts.select(
        "show_id", "last_week_viewers", "actual_viewers", prediction
    )


def predict_return_probabilities(
    plays: DataFrame, cutoff: TimestampLike, level_weeks: int = LEVEL_WEEKS
) -> DataFrame:
    """Predict the probability of a play in the next 7 days for each device seen before `cutoff`."""
    active_days = (
        filter_identified_rows(plays)
        .select("device_id", _days_before(cutoff).alias("days"))
        .distinct()
    )
    lag_days = F.col("days") - 7 * F.col("shift")
    level_days = 7 * level_weeks
    histories = materialize(
        _expand_rolling_cutoffs(active_days, _weeks_before(F.col("days")))
        .groupBy("device_id", "shift")
        .agg(
            F.max(lag_days.between(-6, 0)).alias("returned"),
            F.min(F.when(lag_days >= 1, lag_days)).alias("idle_days"),
            F.count_if(lag_days.between(1, 7)).alias("days_last_week"),
            F.count_if(lag_days.between(1, level_days)).alias("days_recently"),
            F.least(F.max(lag_days), F.lit(level_days)).alias("days_known"),
        )
        .filter(F.col("idle_days").isNotNull())
    )
    activity_rate = F.col("days_recently") / F.col("days_known")
    features = {
        "idle": F.log(F.least("idle_days", F.lit(level_days))),
        "last_week": F.log1p("days_last_week"),
        "recently": F.log1p("days_recently"),
        "known": F.log("days_known"),
        "habit": activity_rate,
        "habit_broken": activity_rate * F.least("idle_days", F.lit(level_days)),
    }
    training_df = histories.filter(F.col("shift") > 0)
    recency_fallback = F.pow(0.5, F.col("idle_days") / 7)
    probability = fit_logistic(
        training_df, features, F.col("returned"), recency_fallback
    ).alias("probability")
    return histories.filter(F.col("shift") == 0).select(
        "device_id", "idle_days", "returned", probability
    )


def forecast_show_viewers(
    spark: SparkSession,
    data_dir: str,
    cutoff: TimestampLike = DEFAULT_CUTOFF,
    level_weeks: int = LEVEL_WEEKS,
) -> DataFrame:
    """Forecast each show's viewers for the coming week, so that shows can be ranked in advance."""
    return forecast_viewers(read_views(spark, data_dir), cutoff, level_weeks)


def predict_device_return(
    spark: SparkSession,
    data_dir: str,
    cutoff: TimestampLike = DEFAULT_CUTOFF,
    level_weeks: int = LEVEL_WEEKS,
) -> DataFrame:
    """Predict which devices will watch again in the coming week."""
    return predict_return_probabilities(
        read_external_plays(spark, data_dir), cutoff, level_weeks
    )

"""Hourly forecast of the number of posts that mention each country."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    floor,
    lit,
    median,
    pmod,
    sequence,
    try_divide,
    unix_date,
)

from postwharf.functions.clock import HOUR_SECONDS, periods_since_epoch, period_start
from postwharf.operators.vocabulary import Vocabulary
from postwharf.sources.inputs import STAGED_POSTS
from postwharf.sources.scratch import materialize

__all__ = ["country_volume_forecast"]


def country_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2024, 1, 5),
    history_days: int = 9,
) -> DataFrame:
    """Forecast hourly post counts per country for ``day`` from the preceding days, alongside the actual counts.

    The forecast distributes the country's median daily volume over an hourly seasonality profile shared by all
    countries. Both use medians to be robust to news spikes and outages.
    """
    first_hour = unix_date(lit(day)).cast("long") * 24
    history_start = first_hour - history_days * 24
    last_hour = first_hour + 23
    in_range = (col("created_at") >= period_start(history_start, HOUR_SECONDS)) & (
        col("created_at") < period_start(last_hour + 1, HOUR_SECONDS)
    )
    records = (
        STAGED_POSTS.read(spark, data_dir)
        .filter(in_range)
        .select("tweet_id", "created_at", "text")
    )
    countries = Vocabulary.of_countries(spark, data_dir)
    counts = (
        countries.phrase_matches(records)
        .groupBy(
            "country",
            periods_since_epoch("created_at", HOUR_SECONDS).alias("hour_number"),
        )
        .agg(count_distinct("tweet_id").alias("actual"))
    )
    time_spine = countries.terms.withColumn(
        "hour_number", explode(sequence(history_start, last_hour))
    )
    volumes = materialize(
        time_spine.join(counts, ["country", "hour_number"], "left").fillna(0, "actual")
    ).withColumns(
        {
            "day_number": floor(col("hour_number") / 24),
            "hour": pmod("hour_number", lit(24)),
        }
    )

    history = volumes.filter(col("hour_number") < first_hour)
    levels = _median_daily_volume(history, "country").toDF("country", "level")
    seasonality = _median_daily_volume(history, "hour").toDF("hour", "pace")
    hourly_share = coalesce(
        try_divide("pace", F.sum("pace").over(Window.partitionBy("country"))),
        lit(1 / 24),
    )
    forecast_hours = (
        volumes.filter(col("hour_number") >= first_hour)
        .join(seasonality, "hour")
        .join(levels, "country")
    )
    return forecast_hours.select(
        "country",
        period_start(col("hour_number"), HOUR_SECONDS).alias("hour_start"),
        "actual",
        (col("level") * hourly_share).alias("forecast"),
    )


def _median_daily_volume(history: DataFrame, key: str) -> DataFrame:
    """Return the median daily volume per key, using one total for each day in ``history``."""
    return (
        history.groupBy(key, "day_number")
        .agg(F.sum("actual").alias("volume"))
        .groupBy(key)
        .agg(median("volume"))
    )

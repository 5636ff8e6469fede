"""Aggregate hourly forecasts from the landing zone into a table of daily temperatures per location."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, count, posexplode, to_date

from spokehouse.functions.money import mean
from spokehouse.operators.dedupe import get_latest_per_key
from spokehouse.plans.materialize import cached, create_work_folder
from spokehouse.plans.parallel import run_concurrently
from spokehouse.sources.feeds import FILE_ORDER
from spokehouse.sources.landing import (
    LandingZone,
    archived_files,
    landing_date,
    restore_zone,
)
from spokehouse.sources.raw_text_sql import FORECASTS_SQL
from spokehouse.sources.records import (
    unusable,
    filter_valid_records,
    with_validation_errors,
)
from spokehouse.sources.stored import StoredTable


def load_weather(
    zone: LandingZone, warehouse: str, landing_dates: Sequence[date] = ()
) -> DataFrame:
    """Load the forecasts for the given landing dates (all by default) and return the daily table.

    Forecasts overlap, so the latest reading for each hour is also stored, along with its source
    file. This makes loads idempotent and order-independent. Only the day partitions affected by
    a load are overwritten.
    """
    spark = zone.spark
    rejected_table = StoredTable(
        spark, f"{warehouse}/rejected_forecasts", partition_by="landing_date"
    )
    hourly_table = StoredTable(spark, f"{warehouse}/hourly_weather", partition_by="day")
    daily_table = StoredTable(spark, f"{warehouse}/daily_weather", partition_by="day")

    landed_files = zone.arrivals("weather")
    if landing_dates:
        landed_files = landed_files.where(landing_date().isin(*landing_dates))
    with cached(
        with_validation_errors(zone.records("weather", landed_files))
    ) as forecasts:
        rejected_df = unusable(forecasts, "file_path").withColumn(
            "landing_date", landing_date()
        )
        affected_days, _ = run_concurrently(
            spark,
            lambda: hourly_table.upsert(
                _explode_readings(filter_valid_records(forecasts)), _get_latest_readings
            ),
            lambda: rejected_table.upsert(rejected_df, DataFrame.distinct),
        )
    daily_table.replace_partitions(
        affected_days,
        _aggregate_daily_stats(hourly_table.read_partitions(affected_days)),
    )
    return daily_table.read()


def _explode_readings(forecasts: DataFrame) -> DataFrame:
    exploded_readings = posexplode(
        arrays_zip("hourly.time", "hourly.temperature")
    ).alias("slot", "reading")
    return (
        forecasts.select("location", *FILE_ORDER, exploded_readings)
        .select(
            "location",
            *FILE_ORDER,
            "slot",
            "reading.*",
            to_date("reading.time").alias("day"),
        )
        .dropna(subset=["time", "temperature"])
    )


def _get_latest_readings(readings: DataFrame) -> DataFrame:
    return get_latest_per_key(readings, ["location", "time"], [*FILE_ORDER, "slot"])


def _aggregate_daily_stats(readings: DataFrame) -> DataFrame:
    return readings.groupBy("location", "day").agg(
        count("*").alias("hours"),
        F.min("temperature").alias("min_temperature"),
        mean("temperature").alias("mean_temperature"),
        F.max("temperature").alias("max_temperature"),
    )


def weather_daily_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all archived forecasts and return the daily temperature statistics."""
    zone = restore_zone(archived_files(spark, data_dir, "weather"))
    return load_weather(zone, create_work_folder(spark, "weather"))


WEATHER_DAILY_ETL_SQL = f"""
    SELECT location, time::DATE AS day, count(*) AS hours, min(temperature) AS min_temperature,
        avg(temperature) AS mean_temperature, max(temperature) AS max_temperature
    FROM (
        SELECT location, times[slot] AS time, temperatures[slot] AS temperature
        FROM (SELECT *, generate_subscripts(times, 1) AS slot FROM ({FORECASTS_SQL}))
        WHERE location IS NOT NULL AND time IS NOT NULL AND temperature IS NOT NULL
        QUALIFY row_number()
            OVER (PARTITION BY location, time ORDER BY landed_at DESC, file_path DESC, slot DESC) = 1
    ) GROUP BY ALL
"""

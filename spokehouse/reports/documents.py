"""Reports that parse stored documents. Each works row by row and requires no shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    col,
    explode,
    lit,
    posexplode_outer,
    try_element_at,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

from spokehouse.functions.arrays import (
    array_sum,
    count_matching_pairs,
    count_non_null,
    max_adjacent_diff,
)
from spokehouse.functions.html import (
    extract_hrefs,
    decode_href,
    extract_title,
    strip_non_content_markup,
)
from spokehouse.functions.money import mean_from_total
from spokehouse.plans.materialize import with_columns_evaluated_once
from spokehouse.sources.feeds import feed_records
from spokehouse.sources.landing import archived_files
from spokehouse.sources.raw_text_sql import FORECASTS_SQL, RATE_ENTRIES_SQL
from spokehouse.sources.tables import read_table


def weather_array_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each forecast's hourly arrays: first-day high, mean, largest hourly change and icy hours."""
    forecasts = feed_records(archived_files(spark, data_dir, "weather"), "weather")
    celsius = col("hourly.temperature")
    precipitation = col("hourly.precipitation")
    reading_count = count_non_null(celsius)
    fahrenheit_sum_x5 = array_sum(celsius, DecimalType(18, 1)) * 9 + reading_count * 160
    return forecasts.where(celsius.isNotNull()).select(
        "file_path",
        array_size(celsius).alias("slots"),
        reading_count.alias("readings"),
        array_max(F.slice(celsius, 1, 24)).alias("first_day_max"),
        mean_from_total(fahrenheit_sum_x5, reading_count * 5).alias("mean_fahrenheit"),
        max_adjacent_diff(celsius).alias("largest_jump"),
        count_matching_pairs(
            celsius,
            precipitation,
            lambda temp_c, precip_mm: (temp_c <= 0) & (precip_mm > 0),
        ).alias("icy_hours"),
    )


WEATHER_ARRAY_STATS_SQL = f"""
    SELECT file_path, len(temperatures)::INT AS slots, list_count(temperatures)::INT AS readings,
        list_max(temperatures[:24]) AS first_day_max,
        list_avg([t * 1.8 + 32 FOR t IN temperatures]) AS mean_fahrenheit,
        list_max([abs(temperatures[i + 1] - temperatures[i]) FOR i IN range(1, len(temperatures))])
            ::DECIMAL(6, 1) AS largest_jump,
        len([i FOR i IN range(1, len(temperatures) + 1) IF temperatures[i] <= 0 AND precipitation[i] > 0])::INT
            AS icy_hours
    FROM ({FORECASTS_SQL}) WHERE temperatures IS NOT NULL
"""


def fx_cross_rates(
    spark: SparkSession, data_dir: str, currency: str = "EUR"
) -> DataFrame:
    """Return each exchange rate with its cross rate per unit of ``currency``, computed from the same snapshot."""
    snapshots = feed_records(archived_files(spark, data_dir, "fx_rates"), "fx_rates")
    rate = col("rate")
    reference_rate = col("unit")
    return (
        snapshots.withColumn("unit", try_element_at("rates", lit(currency)))
        .where(reference_rate > 0)
        .select(
            "file_path",
            "base",
            reference_rate,
            explode("rates").alias("currency", "rate"),
        )
        .where(rate > 0)
        .select(
            "file_path",
            "currency",
            "base",
            rate,
            (rate.cast("double") / reference_rate.cast("double")).alias(
                f"per_{currency.lower()}"
            ),
        )
    )


FX_CROSS_RATES_SQL = f"""
    SELECT file_path, currency, base, rate,
        rate::DOUBLE / (max(rate) FILTER (currency = 'EUR') OVER (PARTITION BY file_path))::DOUBLE AS per_eur
    FROM ({RATE_ENTRIES_SQL}) WHERE rate > 0 QUALIFY per_eur IS NOT NULL
"""


def scrape_links(pages: DataFrame) -> DataFrame:
    """Extract one row per link on each page, with the page title. A page without links gets ``link_no`` 0."""
    markup = col("markup")
    cleaned_df = with_columns_evaluated_once(
        pages.select("page_id", "html"), markup=strip_non_content_markup(col("html"))
    )
    parsed_df = with_columns_evaluated_once(
        cleaned_df, title=extract_title(markup), links=extract_hrefs(markup)
    )
    return parsed_df.select(
        "page_id", "title", posexplode_outer("links").alias("place", "link")
    ).select(
        "page_id",
        zeroifnull(col("place") + 1).alias("link_no"),
        "title",
        decode_href(col("link")).alias("href"),
    )


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles and links of the stored web pages."""
    return scrape_links(read_table(spark, data_dir, "pages"))

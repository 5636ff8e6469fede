"""Compute daily stock turnover in reporting currencies, converting each tick at the rate as of its trade time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_trunc,
    explode,
    lit,
    timestamp_seconds,
    to_date,
    unix_seconds,
    when,
    zeroifnull,
)

from spokehouse.operators.as_of import as_of_join
from spokehouse.operators.dedupe import get_latest_per_key
from spokehouse.plans.materialize import cached, create_work_folder
from spokehouse.sources.feeds import FILE_ORDER, JSON_LAYOUTS
from spokehouse.sources.landing import archived_files
from spokehouse.sources.raw_text_sql import EVENTS_SQL, RATE_ENTRIES_SQL
from spokehouse.sources.records import parse_json, filter_valid_records
from spokehouse.sources.stored import StoredTable
from spokehouse.sources.topics import POSITION_COLUMNS, TICKS

TRADING_CURRENCY = "USD"
CURRENCIES = ("EUR", "GBP")


def store_turnover(
    records: DataFrame,
    rate_files: DataFrame,
    table: str,
    currencies: Sequence[str] = CURRENCIES,
) -> DataFrame:
    """Overwrite the table of turnover per symbol, day and reporting currency, and return it.

    ``records`` holds the tick topic's records and ``rate_files`` the landed exchange rate snapshots. Ticks from
    before a currency's first quote are counted as ``unconverted``.
    """
    ticks = filter_valid_records(
        TICKS.decode(records.dropDuplicates(list(POSITION_COLUMNS)))
    )
    # Quote timestamps have second precision, so ticks in the same second share a rate and can be pre-aggregated.
    epoch_second = unix_seconds(date_trunc("second", "ts")).alias("second")
    per_second_df = ticks.groupBy("symbol", epoch_second).agg(
        count("*").alias("ticks"),
        F.sum(col("price") * zeroifnull("volume")).alias("amount"),
    )
    turnover_table = StoredTable(records.sparkSession, table, partition_by="trade_date")
    rate = col("rate")
    with cached(per_second_df):
        per_currency_df = per_second_df.withColumn(
            "currency", explode(lit(sorted(set(currencies))).cast("array<string>"))
        )
        with_rates_df = as_of_join(
            per_currency_df,
            _get_latest_rates(rate_files, currencies),
            ["currency"],
            "second",
            "rate",
        )
        trade_date = to_date(timestamp_seconds("second")).alias("trade_date")
        turnover_df = with_rates_df.groupBy("symbol", trade_date, "currency").agg(
            F.sum("ticks").alias("ticks"),
            F.sum(when(rate.isNull(), col("ticks")).otherwise(0)).alias("unconverted"),
            F.sum(col("amount").cast("double") * rate).alias("turnover"),
        )
        turnover_table.replace(turnover_df)
    return turnover_table.read()


def _get_latest_rates(files: DataFrame, currencies: Sequence[str]) -> DataFrame:
    """Return one positive ``rate`` per ``currency`` and ``second``, from the latest file that contains it."""
    snapshots = parse_json(
        files.where(col("feed") == "fx_rates"), "body", JSON_LAYOUTS["fx_rates"]
    )
    rates = snapshots.where(col("document.base") == TRADING_CURRENCY).select(
        col("document.timestamp").alias("second"),
        explode("document.rates").alias("currency", "rate"),
        *FILE_ORDER,
    )
    valid_rates = rates.where(
        col("currency").isin(*currencies)
        & (col("rate") > 0)
        & col("second").isNotNull()
    )
    return get_latest_per_key(valid_rates, ["currency", "second"], FILE_ORDER)


def stock_turnover_by_currency(
    spark: SparkSession, data_dir: str, currencies: Sequence[str] = CURRENCIES
) -> DataFrame:
    """Return the daily turnover of the recorded ticks, converted at the archived exchange rates."""
    records = TICKS.recorded(spark, data_dir)
    rate_files = archived_files(spark, data_dir, "fx_rates")
    return store_turnover(
        records, rate_files, create_work_folder(spark, "turnover"), currencies
    )


STOCK_TURNOVER_BY_CURRENCY_SQL = f"""
    WITH quotes AS MATERIALIZED (
        SELECT currency, seconds, rate FROM ({RATE_ENTRIES_SQL})
        WHERE base = 'USD' AND rate > 0 AND seconds IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY currency, seconds ORDER BY landed_at DESC, file_path DESC) = 1
    ), trades AS MATERIALIZED (
        SELECT symbol, ts::DATE AS trade_date, floor(epoch(ts))::BIGINT AS seconds,
            price::DOUBLE * coalesce(volume, 0) AS amount, unnest(['EUR', 'GBP']) AS currency
        FROM ({EVENTS_SQL}) WHERE topic = 'stock_ticks' AND symbol IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL
    )
    SELECT symbol, trade_date, currency, count(*) AS ticks, count(*) - count(rate) AS unconverted,
        sum(amount * rate) AS turnover
    FROM trades ASOF LEFT JOIN quotes USING (currency, seconds) GROUP BY ALL
"""

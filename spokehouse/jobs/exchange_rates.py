"""Load raw exchange rate files into a daily rates table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, to_date

from spokehouse.operators.batches import split_by_time
from spokehouse.operators.dedupe import get_latest_per_key
from spokehouse.plans.materialize import cached, create_work_folder
from spokehouse.sources.feeds import FILE_ORDER, feed_records
from spokehouse.sources.landing import LandingZone, archived_files
from spokehouse.sources.ledger import FileLedger
from spokehouse.sources.raw_text_sql import RATE_ENTRIES_SQL
from spokehouse.sources.records import (
    unusable,
    filter_valid_records,
    with_validation_errors,
)
from spokehouse.sources.stored import StoredTable

RATE_KEY = ("rate_date", "base", "currency")


def load_exchange_rates(zone: LandingZone, warehouse: str) -> DataFrame:
    """Ingest the files that have landed since the last run and return the daily rates table.

    Each rate keeps its quote timestamp and source file, so a late-arriving file cannot overwrite a newer quote.
    """
    spark = zone.spark
    raw = StoredTable(spark, f"{warehouse}/raw_rate_pulls")
    rejected = StoredTable(spark, f"{warehouse}/rejected_rates")
    rates = StoredTable(spark, f"{warehouse}/daily_rates", partition_by="rate_date")

    ledger = FileLedger(spark, f"{warehouse}/rate_files")
    for run, new_files in ledger.open_runs(zone.arrivals("fx_rates"), last_table=rates):
        raw.append(zone.read(new_files), run)
        with cached(
            with_validation_errors(feed_records(raw.read_batch(run), "fx_rates"))
        ) as records:
            entries = _explode_rates(filter_valid_records(records))
            is_valid_rate = (col("rate") > 0).eqNullSafe(True)
            invalid_rates = entries.where(~is_valid_rate).select(
                "file_path", "currency", lit("no_rate").alias("problem")
            )
            rejected.append(
                unusable(records, "file_path").unionByName(
                    invalid_rates, allowMissingColumns=True
                ),
                run,
            )
            rates.upsert(entries.where(is_valid_rate), _get_latest_quotes, run)
    return rates.read().drop(*FILE_ORDER)


def _explode_rates(records: DataFrame) -> DataFrame:
    entry = explode("rates").alias("currency", "rate")
    return records.select(
        to_date("quoted_at").alias("rate_date"), "base", entry, "quoted_at", *FILE_ORDER
    )


def _get_latest_quotes(quotes: DataFrame) -> DataFrame:
    return get_latest_per_key(quotes, RATE_KEY, ["quoted_at", *FILE_ORDER])


def fx_rates_etl(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Replay the archived files in landing order over several runs and return the daily rates."""
    folder = create_work_folder(spark, "rates")
    zone = LandingZone(spark, f"{folder}/landing")
    for files in split_by_time(
        archived_files(spark, data_dir, "fx_rates"), "landed_at", runs
    ):
        zone.land(files)
        rates = load_exchange_rates(zone, folder)
    return rates


FX_RATES_ETL_SQL = f"""
    SELECT quoted_at::DATE AS rate_date, base, currency, rate, quoted_at
    FROM (SELECT *, try(make_timestamp(seconds * 1000000)) AS quoted_at FROM ({RATE_ENTRIES_SQL}))
    WHERE rate > 0 AND base IS NOT NULL AND year(quoted_at) BETWEEN 1 AND 9999
    QUALIFY row_number() OVER (
        PARTITION BY rate_date, base, currency ORDER BY quoted_at DESC, landed_at DESC, file_path DESC) = 1
"""

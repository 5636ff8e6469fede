"""Event-driven warehouse: each batch of file arrivals triggers the pipeline, from catalog updates to notifications."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, format_string, to_date, when

from spokehouse.functions.text import normalize_ticker
from spokehouse.jobs.bulk_load import CSV_VERDICTS_SQL, BulkLoader
from spokehouse.jobs.market import closing_prices, current_listings, sector_summary
from spokehouse.operators.joins import full_outer_join_as_structs, semi_join, anti_join
from spokehouse.plans.materialize import cached, create_work_folder
from spokehouse.plans.parallel import run_concurrently
from spokehouse.sources.catalog import create_namespace
from spokehouse.sources.feeds import FEEDS
from spokehouse.sources.landing import LandingZone, archived_files, landing_date
from spokehouse.sources.raw_text_sql import (
    FORECASTS_SQL,
    PROFILES_SQL,
    json_feed,
    json_number,
    json_text,
)
from spokehouse.sources.stored import StoredTable, distinct_values
from spokehouse.streaming.runner import replay_files, run_micro_batches

_DAILY_KEY_COLUMNS = ("feed", "landing_date")
_COUNT_COLUMNS = ("files", "bytes", "loaded", "rejected", "notices")


class EventDrivenWarehouse:
    """Register raw partitions, load all feeds, refresh the analytics and write notices to an outbox table."""

    def __init__(self, zone: LandingZone, warehouse: str, namespace: str):
        self.zone = zone
        self.spark = zone.spark
        self.namespace = namespace
        self.loader = BulkLoader(
            zone, warehouse, FEEDS, partition_by={"stock_prices": "trade_date"}
        )
        self.sectors = StoredTable(
            self.spark, f"{warehouse}/sector_summary", partition_by="trade_date"
        )
        self.activity = StoredTable(
            self.spark, f"{warehouse}/feed_activity", partition_by="landing_date"
        )
        self.outbox = StoredTable(self.spark, f"{warehouse}/notices")
        create_namespace(self.spark, namespace, warehouse)

    def apply(self, arrivals: DataFrame, batch_id: str) -> None:
        run_concurrently(
            self.spark,
            partial(self._catalogue, arrivals),
            partial(self.loader.load, arrivals, batch_id),
        )
        load_results = self.loader.history.read_batch(batch_id).withColumn(
            "notice", _build_notice()
        )
        notices = load_results.select(
            "file_path", "feed", "landed_at", "notice"
        ).dropna()
        run_concurrently(
            self.spark,
            partial(self._refresh_sectors, batch_id),
            partial(
                self.activity.upsert,
                _aggregate_daily_activity(load_results),
                _sum_activity_counts,
                batch_id,
            ),
            partial(self.outbox.append, notices, batch_id),
        )

    def _catalogue(self, arrivals: DataFrame) -> None:
        dates_by_feed = dict(
            arrivals.groupBy("feed").agg(collect_set(landing_date())).collect()
        )
        for feed in FEEDS:
            self.zone.register(
                feed, f"{self.namespace}.raw_{feed}", dates_by_feed.get(feed, [])
            )

    def _refresh_sectors(self, batch_id: str) -> None:
        """Recompute the sector summary for dates with new prices or with prices for a symbol that changed sector."""
        prices = self.loader.tables["stock_prices"]
        listings = self.loader.tables["company_list"]
        affected_dates = set(distinct_values(prices.read_batch(batch_id), "trade_date"))
        with cached(
            _find_symbols_with_changed_sector(
                listings.read(), listings.read_batch(batch_id)
            )
        ) as changed_symbols:
            if not changed_symbols.isEmpty():
                affected_dates.update(
                    distinct_values(
                        semi_join(
                            _standardize_symbols(prices.read()),
                            changed_symbols,
                            "symbol",
                        ),
                        "trade_date",
                    )
                )
        daily_closes = closing_prices(prices.read_partitions(affected_dates))
        self.sectors.replace_partitions(
            affected_dates,
            sector_summary(daily_closes, current_listings(listings.read())),
            batch_id,
        )


def _standardize_symbols(records: DataFrame) -> DataFrame:
    return records.withColumn("symbol", normalize_ticker(col("symbol")))


def _find_symbols_with_changed_sector(
    listings: DataFrame, new_listings: DataFrame
) -> DataFrame:
    """Return the symbols whose current sector is changed by ``new_listings``."""
    affected_listings = semi_join(
        _standardize_symbols(listings), _standardize_symbols(new_listings), "symbol"
    )
    previous_listings = current_listings(
        anti_join(affected_listings, new_listings, "file_path")
    )
    joined = full_outer_join_as_structs(
        ["symbol"], before=previous_listings, after=current_listings(affected_listings)
    )
    return joined.where(~col("before.sector").eqNullSafe(col("after.sector"))).select(
        "symbol"
    )


def _build_notice() -> Column:
    rejected = col("rejected")
    rejection_message = format_string(
        "%d of %d records rejected", rejected, rejected + col("loaded")
    )
    return when(rejected > 0, rejection_message).when(col("loaded") == 0, "no records")


def _aggregate_daily_activity(load_results: DataFrame) -> DataFrame:
    return load_results.groupBy("feed", to_date("landed_at").alias("landing_date")).agg(
        count("*").alias("files"),
        F.sum("size").alias("bytes"),
        F.sum("loaded").alias("loaded"),
        F.sum("rejected").alias("rejected"),
        count("notice").alias("notices"),
    )


def _sum_activity_counts(activity: DataFrame) -> DataFrame:
    return activity.groupBy(*_DAILY_KEY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def react_to_arrivals(
    zone: LandingZone, warehouse: str, namespace: str = "lake", every: str | None = None
) -> DataFrame:
    """Process new events in the landing zone's arrival log and return the activity per feed and day."""
    job = EventDrivenWarehouse(zone, warehouse, namespace)
    run_micro_batches(zone.stream_log(), job.apply, f"{warehouse}/checkpoint", every)
    return job.activity.read()


def event_driven_capstone(
    spark: SparkSession, data_dir: str, waves: int = 2
) -> DataFrame:
    """Replay all archived files and return file, byte, loaded, rejected and notice counts per feed and day."""
    warehouse = create_work_folder(spark, "lake")
    return replay_files(
        archived_files(spark, data_dir),
        lambda zone: react_to_arrivals(zone, warehouse),
        waves,
    )


EVENT_DRIVEN_CAPSTONE_SQL = f"""
    WITH verdicts AS (
        {CSV_VERDICTS_SQL}
        UNION ALL SELECT file_path, location IS NOT NULL AND times IS NOT NULL FROM ({FORECASTS_SQL})
        UNION ALL SELECT file_path, true FROM ({PROFILES_SQL})
        UNION ALL SELECT file_path, false FROM ({json_feed("company_profiles")})
        WHERE json_type(doc) IS DISTINCT FROM 'ARRAY'
        UNION ALL SELECT file_path, coalesce(
            {json_number("doc['timestamp']", "bigint")} BETWEEN -62135596800 AND 253402300799
            AND {json_text("doc['base']")} IS NOT NULL AND json_type(doc['rates']) = 'OBJECT', false)
        FROM ({json_feed("fx_rates")})
    ), outcomes AS (
        SELECT feed, timezone('UTC', landed_at)::DATE AS landing_date, strlen(body) AS size, file_path,
            count(*) FILTER (well_formed) AS good, count(*) FILTER (NOT well_formed) AS bad
        FROM landed_files LEFT JOIN verdicts USING (file_path) WHERE feed IN {FEEDS} GROUP BY ALL
    )
    SELECT feed, landing_date, count(*) AS files, sum(size)::BIGINT AS bytes, sum(good)::BIGINT AS loaded,
        sum(bad)::BIGINT AS rejected, count(*) FILTER (bad > 0 OR good = 0) AS notices
    FROM outcomes GROUP BY ALL
"""

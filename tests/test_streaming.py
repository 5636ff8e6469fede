"""Test streaming jobs with interruptions, redelivery and out-of-order data."""

import json
import os
import time
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from spokehouse.sources import catalog
from spokehouse.sources.stored import COMPACTION_THRESHOLD
from spokehouse.sources.tables import SCHEMAS, read_table
from spokehouse.streaming import arrivals, prices, sensors, ticks
from tests.awkward_tables import utc_datetime
from tests.expected import assert_matches_sql
from tests.helpers import sort_rows, stopped_at, unreadable


def split_into_overlapping_waves(df, column):
    """Split rows by hash into two batches that ignore time order and share about a third of the rows."""
    bucket = pmod(F.hash(column), lit(3))
    return df.where(bucket <= 1), df.where(bucket >= 1)


def make_sensor_messages(table, *minutes: tuple[int, int]):
    """Build synthetic messages for one sensor from (event time, arrival time) pairs, in minutes after midnight."""
    midnight = utc_datetime(2020, 1, 6)

    def make_record(event_minute: int, arrival_minute: int) -> tuple:
        ts = f"{midnight + timedelta(minutes=event_minute):%Y-%m-%dT%H:%M}:00.000Z"
        value = json.dumps({"sensor_id": "s", "district": "d", "ts": ts})
        return (
            "city_sensors",
            0,
            event_minute,
            "s",
            value,
            midnight + timedelta(minutes=arrival_minute),
        )

    return table(SCHEMAS["topic_records"], *(make_record(*pair) for pair in minutes))


def test_hourly_window_is_written_after_allowed_lateness(spark, table, folder):
    consumer = sensors.HourlyCountConsumer(spark, folder)
    inbox = f"{folder}/inbox"

    def consume_and_get_closed_hours(*minutes):
        make_sensor_messages(table, *minutes).write.mode("append").parquet(inbox)
        consumer.consume(inbox)
        return sort_rows(
            consumer.closed_hours.read().select(F.hour("window_start"), "on_time")
        )

    assert consume_and_get_closed_hours((10, 10), (600, 20), (70, 118)) == []
    assert consume_and_get_closed_hours((59, 119), (20, 120)) == [(0, 2)]
    assert consume_and_get_closed_hours((30, 130), (5, 6)) == [(0, 2)]

    with stopped_at("closed_hours"):
        consumer.close_hours(ended=True)
    make_sensor_messages(table, (700, 700)).write.mode("append").parquet(inbox)
    counts_df = sensors.count_sensor_messages(spark, inbox, folder, ended=True)
    expected = [(0, 3, 2), (1, 1, 0), (10, 1, 0), (11, 1, 0)]
    assert sort_rows(
        counts_df.select(F.hour("window_start"), "on_time", "too_late")
    ) == sort_rows(expected)


def test_windows_stay_open_until_all_available_files_are_consumed(spark, table, folder):
    consumer = sensors.HourlyCountConsumer(spark, folder)
    inbox = f"{folder}/inbox"
    for minutes in ([(10, 10), (130, 130)], [(20, 20)]):
        make_sensor_messages(table, *minutes).coalesce(1).write.mode("append").parquet(
            inbox
        )
    consumer.consume(inbox, max_files=1)
    assert sort_rows(
        consumer.closed_hours.read().select(F.hour("window_start"), "on_time")
    ) == [(0, 2)]
    assert consumer.stragglers.read().isEmpty()


@pytest.mark.parametrize("waves", [1, 6])
def test_district_counts_are_independent_of_batching(spark, sample_dir, waves):
    counts_df = sensors.stream_district_counts(spark, sample_dir, waves)
    assert_matches_sql(
        counts_df.toArrow(), sensors.STREAM_DISTRICT_COUNTS_SQL, sample_dir
    )


def make_tick(table, offset: int, hour: int, price: int):
    """Build a DataFrame containing one synthetic stock tick."""
    value = json.dumps(
        {
            "symbol": "A",
            "ts": f"2020-01-06T{hour:02d}:01:00.000Z",
            "price": price,
            "volume": 1,
        }
    )
    return table(
        SCHEMAS["topic_records"],
        ("stock_ticks", 0, offset, "A", value, utc_datetime(2020, 1, 7)),
    )


def test_late_tick_rewrites_only_its_hourly_partition(spark, table, folder):
    consumer = ticks.PriceBarConsumer(spark, folder)
    consumer.apply(
        make_tick(table, 0, 9, 5)
        .union(make_tick(table, 1, 10, 6))
        .union(make_tick(table, 2, 11, 7)),
        "a",
    )
    paths_before = set(consumer.bars.folders())
    with unreadable(consumer.bars, partition="_11"):
        consumer.apply(make_tick(table, 3, 9, 8), "b")
    assert [
        path.rpartition("=")[2] for path in set(consumer.bars.folders()) - paths_before
    ] == ["2020-01-06_09"]
    assert sort_rows(consumer.result().select("high_price", "ticks")) == [
        (6, 1),
        (7, 1),
        (8, 2),
    ]


def test_compacted_journal_keeps_only_offsets_and_still_deduplicates(
    spark, table, folder
):
    consumer = ticks.TickConsumer(spark, folder)
    for batch_id, offset in enumerate([*range(COMPACTION_THRESHOLD + 1), 0]):
        consumer.apply(make_tick(table, offset, 9, 5), f"stream#{batch_id}")
    assert (
        consumer.result().count()
        == consumer.journal.read().count()
        == COMPACTION_THRESHOLD + 1
    )
    assert consumer.journal.read().where("price IS NOT NULL").count() == 1
    assert (
        max(
            len(stored.folders())
            for stored in (consumer.journal, consumer.ticks, consumer.dead_letters)
        )
        <= 3
    )


def test_file_with_old_modification_time_is_consumed(spark, table, tmp_path):
    inbox = tmp_path / "inbox"
    make_tick(table, 0, 9, 5).write.parquet(str(inbox))
    ticks.consume_ticks(spark, str(inbox), str(tmp_path))
    existing_files = set(inbox.iterdir())
    make_tick(table, 1, 9, 5).write.mode("append").parquet(str(inbox))
    for file in set(inbox.iterdir()) - existing_files:
        os.utime(file, (1000, 1000))
    assert ticks.consume_ticks(spark, str(inbox), str(tmp_path)).count() == 2

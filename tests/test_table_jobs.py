"""Test side outputs, reruns and failure recovery of the retail and banking table jobs."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import day

from spokehouse.jobs import (
    banking,
    customer_files,
    layouts,
    loyalty,
    maintenance,
    retail_warehouse,
)
from spokehouse.operators.changes import get_states_to_replay
from spokehouse.operators.constraints import ConstraintViolation
from spokehouse.sources.dimensions import Scd2Dimension
from spokehouse.sources.stored import StoredTable
from spokehouse.sources.tables import SCHEMAS, read_table
from tests.awkward_tables import utc_datetime, write_tables
from tests.helpers import sort_rows, get_final_plan, settings, stopped_at


def test_load_aborts_on_duplicate_key_or_schema_mismatch(spark, tmp_path):
    source_dir = write_tables(tmp_path, {"stores": [(1, "a", None), (1, "b", None)]})
    with pytest.raises(ConstraintViolation, match="stores_key"):
        retail_warehouse.load_retail_warehouse(
            spark, source_dir, str(tmp_path / "warehouse")
        )
    pq.write_table(
        pq.read_table(tmp_path / "stocks.parquet"), tmp_path / "stores.parquet"
    )
    with pytest.raises(ConstraintViolation, match="stores has the columns"):
        retail_warehouse.load_retail_warehouse(
            spark, source_dir, str(tmp_path / "warehouse")
        )
    assert not (tmp_path / "warehouse").exists()


def test_late_arriving_change_replays_only_subsequent_history(table, folder):
    def make_changes(*changes):
        rows = (
            (1, seq, utc_datetime(2020, 1, seq), "D" if city is None else "U", city)
            for seq, city in changes
        )
        return table(
            "id bigint, change_seq bigint, changed_at timestamp, op string, city string",
            *rows,
        )

    late_df = make_changes((7, "E"))
    dimension = Scd2Dimension(late_df.sparkSession, folder, "id", ["city"])
    dimension.start(table("id bigint, city string", (1, "A")))
    dimension.apply(make_changes((1, "B"), (2, "C"), (3, None)), "first")
    dimension.apply(make_changes((5, "C"), (8, "C")), "second")
    dimension.record(late_df, "late")
    assert (
        get_states_to_replay(
            dimension.table.read(), dimension.log.read(), late_df, "id", ["city"]
        ).count()
        == 3
    )
    dimension.repair("late")
    versions_df = dimension.read().select(
        "version_no", "city", day("valid_from"), day("valid_to")
    )
    assert sort_rows(versions_df)[2:] == [
        (3, "C", 2, 3),
        (4, "C", 5, 7),
        (5, "E", 7, 8),
        (6, "C", 8, None),
    ]


def test_standardize_customers_uses_unicode_case_mapping(table):
    raw_df = table(
        SCHEMAS["retail_customers"],
        (1, " Zoë\r\n", None, "555-010-0000", "É@X.example", "Gießen", "ı"),
    )
    expected = (
        1,
        "Zoë",
        "é@x.example",
        "x.example",
        "5550100000",
        "555",
        "GIESSEN",
        "I",
    )
    assert sort_rows(customer_files.standardize_customers(raw_df)) == [expected]


def test_interrupted_cascade_delete_completes_on_rerun_without_orphans(table, folder):
    maintenance.store_table(
        table("customer_id bigint", (1,), (2,), (3,)), f"{folder}/customers"
    )
    cards_df = table(
        "card_number bigint, customer_id bigint, tier string",
        (10, 1, "Gold"),
        (20, 2, "Gold"),
    )
    maintenance.store_table(cards_df, f"{folder}/cards")
    delete_keys_df = table("customer_id bigint", (1,), (None,))
    with stopped_at("customers"):
        loyalty.delete_customers(delete_keys_df, folder)
    assert sort_rows(loyalty.delete_customers(delete_keys_df, folder)) == [
        (2, 20, "Gold"),
        (3, None, None),
    ]


def test_sorted_layout_enables_file_skipping_for_date_range(spark, sample_dir, folder):
    start_date = date(2018, 1, 1)
    end_date = date(2018, 3, 31)
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.maxMetadataStringLength": 1000,
        },
    ):
        layouts.arrange_by_date(read_table(spark, sample_dir, "retail_orders"), folder)
        result_df = layouts.look_up_dates(spark, folder, start_date, end_date)
        assert "GreaterThanOrEqual(order_date" in get_final_plan(result_df)
    assert all("/order_year=2018/" in path for path in result_df.inputFiles())
    dates_per_file = [
        pq.read_table(file)["order_date"].to_pylist()
        for file in Path(folder).rglob("*.parquet")
    ]
    assert len(dates_per_file) >= 8 and all(
        dates == sorted(dates) for dates in dates_per_file
    )
    assert (
        sum(
            dates[0] <= end_date and dates[-1] >= start_date for dates in dates_per_file
        )
        <= 2
    )


def test_brand_lookup_reads_single_partition(spark, sample_dir, folder):
    products_df = read_table(spark, sample_dir, "products")
    layouts.arrange_by_brand(products_df, folder)
    stored = StoredTable(spark, folder)
    assert stored.read().count() == products_df.count() and len(stored.folders()) > 10
    assert (
        len(
            {
                path.rpartition("/")[0]
                for path in layouts.look_up_brand(spark, folder, 3).inputFiles()
            }
        )
        == 1
    )

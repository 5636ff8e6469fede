"""Test behavior the SQL comparison cannot cover: estimates, non-default parameters and query plans."""

import re
from unittest import mock

import pytest
from pyspark.sql.functions import spark_partition_id

from spokehouse.operators.dedupe import find_duplicates
from spokehouse.operators.joins import (
    TASK_ROWS_SETTING,
    repartition_by_row_count,
    left_join_skewed,
    anti_join,
)
from spokehouse.plans.materialize import cached, materialize, get_shared_folder
from spokehouse.reports import customers, orders, products, revenue, stock, trends
from spokehouse.sources.tables import read_table
from tests.helpers import get_final_plan, settings


@pytest.mark.parametrize(
    ("report", "wanted", "unwanted"),
    [
        (customers.reachable_customers, "EqualTo(state,CA)", "email"),
        (
            orders.stores_without_orders,
            "GreaterThanOrEqual(order_date,2018-01-01)",
            "customer_id",
        ),
        (
            trends.monthly_revenue_change,
            "LessThanOrEqual(order_date,2017-12-31)",
            "product_id",
        ),
        (products.product_pages, "TakeOrderedAndProject", "Exchange"),
        (products.unsold_products, "ReadSchema: struct<product_id:bigint>", "order_id"),
        (stock.store_best_sellers, "WindowGroupLimit", "list_price"),
        (revenue.sales_totals, "ReadSchema: struct<order_id:bigint>", "Expand"),
        (trends.top_spenders, "partial_max", "memo"),
    ],
)
def test_plans_use_pushdown_and_column_pruning(
    spark, sample_dir, report, wanted, unwanted
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_final_plan(report(spark, sample_dir))
    assert wanted in plan and unwanted not in plan


def test_skew_join_splits_hot_key_when_broadcast_is_disabled(spark):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "nullif(if(id % 3 = 0, 7, id div 2), -1) AS key"
    )
    parents_df = spark.range(0, 45_000, 1, 8).selectExpr("id AS key")
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_final_plan(
            find_duplicates(skewed_df, ["key"], "id", "original")
        )
        assert "skew=true" in get_final_plan(
            left_join_skewed(parents_df, skewed_df, "key")
        )
        assert "skew=true" in get_final_plan(anti_join(skewed_df, parents_df, "key"))


@pytest.mark.parametrize("parent_count", [10_000, 30_000])
def test_join_task_size_stays_bounded_as_row_count_grows(spark, parent_count):
    parents_df = spark.range(parent_count).selectExpr("id AS key")
    children_df = spark.range(3 * parent_count).selectExpr("id div 3 AS key")
    with settings(
        spark, {TASK_ROWS_SETTING: 4_000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        parents_df, children_df = repartition_by_row_count(
            parents_df, children_df, "key"
        )
        sizes = [
            size
            for _, size in children_df.join(parents_df, "key")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(sizes) == 3 * parent_count and max(sizes) < 4_000


def test_small_join_inputs_are_not_shuffled(spark):
    left_df, right_df = repartition_by_row_count(spark.range(10), spark.range(30), "id")
    assert "hashpartitioning" not in get_final_plan(left_df.join(right_df, "id"))


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialize(spark.range(5)).inputFiles()
    )


def test_nested_cached_block_does_not_unpersist_outer_cache(spark):
    df = spark.range(7)
    with cached(df):
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_shared_folder_must_be_configured_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared"
    assert get_shared_folder(mock_spark) == "hdfs:///shared"

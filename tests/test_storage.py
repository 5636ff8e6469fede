"""Test stored tables, constraints, the catalog, landing files and databases."""

import os
import re
import shutil
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    sort_array,
    spark_partition_id,
    xxhash64,
)

from spokehouse.operators.constraints import (
    Check,
    ConstraintViolation,
    ForeignKey,
    NotNull,
    PrimaryKey,
    Unique,
    count_violations,
    find_violations,
)
from spokehouse.plans.materialize import scratch, create_work_folder
from spokehouse.plans.parallel import run_concurrently
from spokehouse.sources.catalog import create_table, register
from spokehouse.sources.checked import ChangeRejected, ConstrainedTable
from spokehouse.sources.database import work_database
from spokehouse.sources.files import extract_csv_records, read_lines
from spokehouse.sources.folders import Folder
from spokehouse.sources.formats import FORMATS
from spokehouse.sources.keyed import KeyedTable, read_rows
from spokehouse.sources.related import DeleteRestricted, RelatedTables
from spokehouse.sources.stored import COMPACTION_THRESHOLD, StoredTable
from tests.awkward_tables import NAMES, utc_datetime
from tests.helpers import sort_rows, settings, stopped_at

MONDAY = date(2020, 1, 6)
TUESDAY = date(2020, 1, 7)


def test_failed_write_leaves_table_unchanged(spark, table, folder):
    stored = StoredTable(spark, folder)
    stored.replace(table("n bigint", (1,)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        stored.replace(spark.range(100).selectExpr("1 div (id - 99) AS n"))
    assert sort_rows(StoredTable(spark, folder).read()) == [(1,)]
    assert len(stored.unused_paths()) == 1


def test_append_with_batch_id_is_idempotent_even_after_compaction(spark, table, folder):
    for batch_id, n in [("a", 1), ("b", 2), ("a", 3)]:
        StoredTable(spark, folder).append(table("n int", (n,)), batch_id)
    stored = StoredTable(spark, folder)
    assert sort_rows(stored.read_batch("b")) == [(2,)]
    stored.compact()
    stored.append(table("n int", (4,)), "b")
    assert sort_rows(stored.read()) == [(1,), (2,)]
    assert len(stored.folders()) == 1


def test_table_is_readable_without_unused_paths_or_old_stream_batches(
    spark, table, tmp_path
):
    stored = StoredTable(spark, str(tmp_path / "all"))
    for batch_id in range(3):
        stored.replace(table("n int", (batch_id,)), f"stream#{batch_id}")
    assert stored.batches == ["stream#2"]
    unused = [path.rpartition("/")[2] for path in stored.unused_paths()]
    shutil.copytree(
        tmp_path / "all", tmp_path / "kept", ignore=shutil.ignore_patterns(*unused)
    )
    assert len(unused) == 4 and sort_rows(
        StoredTable(spark, str(tmp_path / "kept")).read()
    ) == [(2,)]


def test_replace_partitions_leaves_other_partitions_unchanged(spark, table, folder):
    stored = StoredTable(spark, folder, partition_by="day")
    stored.replace(table("day date, n int", (MONDAY, 1), (TUESDAY, 2), (None, 3)))
    monday_paths = [path for path in stored.folders() if path.endswith(str(MONDAY))]
    stored.replace_partitions([TUESDAY, None], table("day date, n int", (None, 4)))
    assert sort_rows(stored.read()) == sort_rows([(MONDAY, 1), (None, 4)])
    assert set(monday_paths) < set(stored.folders())
    register(stored, "days_by_name")
    assert sort_rows(spark.sql("SELECT day, n FROM days_by_name")) == sort_rows(
        stored.read()
    )
    with pytest.raises(ValueError, match="outside the partitions"):
        stored.replace_partitions([TUESDAY], table("day date, n int", (MONDAY, 5)))


def test_compaction_preserves_partitions(spark, table, folder):
    stored = StoredTable(spark, folder, partition_by="day")
    for n in range(2):
        stored.append(table("day date, n int", (MONDAY, n), (TUESDAY, n)))
    StoredTable(spark, folder).compact()
    assert len(stored.folders()) == 2 and sort_rows(
        stored.read_partitions([MONDAY])
    ) == [(MONDAY, 0), (MONDAY, 1)]


def test_append_rejects_schema_mismatch(spark, table, folder):
    stored = StoredTable(spark, folder)
    stored.append(table("n int", (1,)))
    with pytest.raises(ValueError, match="has the columns"):
        stored.append(table("n string", ("1",)))


@pytest.mark.parametrize("file_format", FORMATS)
def test_every_format_round_trips(spark, table, folder, file_format):
    texts = [
        *NAMES,
        "\r",
        "a\r",
        '"',
        '\\"',
        "\\N",
        "#x",
        "\x00",
        "﻿x",
        "null",
        "x" * 100_000,
    ]
    rows = [
        (text, Decimal("-0.01"), MONDAY, utc_datetime(2020, 1, 6, 1, 2, 3, 456789))
        for text in texts
    ]
    df = table(
        "text string, price decimal(10,2), day date, time timestamp", *rows, (None,) * 4
    )
    stored = StoredTable(spark, folder, file_format=FORMATS[file_format])
    stored.replace(df)
    assert sort_rows(stored.read()) == sort_rows(df)


def test_small_upserts_do_not_rewrite_keyed_table(spark, table, folder):
    keyed = KeyedTable(spark, folder, ["id"])
    keyed.start(spark.range(20_000).withColumn("v", xxhash64("id")))
    (base_path,) = keyed.stored.folders()
    keyed.put(table("id bigint, v bigint", (1, 0), (2, 0)))
    keyed.put(table("id bigint, v bigint", (1, 5)))
    assert base_path in keyed.stored.folders()
    assert sort_rows(keyed.lookup(table("id bigint", (1,), (2,)))) == [(1, 5), (2, 0)]

    rows_before = sort_rows(read_rows(spark, folder))
    KeyedTable(spark, folder, ["id"], fold_at=0).put(table("id bigint, v bigint"))
    assert len(keyed.stored.folders()) == 1 and base_path not in keyed.stored.folders()
    assert sort_rows(keyed.read()) == rows_before and len(rows_before) == 20_000


def test_lookup_filters_both_layers_before_anti_join(spark, table, folder):
    keyed = KeyedTable(spark, folder, ["id", "version"])
    keyed.start(
        spark.range(2000).selectExpr(
            "(id * 7) % 1000 AS id", "id DIV 1000 AS version", "'old' AS state"
        )
    )
    keyed.put(
        table("id bigint, version bigint, state string", (5, 1, "new"), (900, 0, "new"))
    )
    result_df = keyed.lookup(table("id bigint", (5,), (6,)))
    assert sort_rows(result_df) == [
        (5, 0, "old"),
        (5, 1, "new"),
        (6, 0, "old"),
        (6, 1, "old"),
    ]

    plan = result_df._jdf.queryExecution().optimizedPlan().toString()
    assert re.findall(r"Join (Left\w+)", plan) == [
        "LeftAnti",
        "LeftSemi",
        "LeftSemi",
        "LeftSemi",
    ]
    ids_per_file = [
        pq.read_table(file)["id"].to_pylist()
        for file in sorted(Path(folder).rglob("layer=base/*.parquet"))
    ]
    assert sum(ids_per_file, []) == sorted(sum(ids_per_file, []))


def test_streaming_appends_are_compacted_automatically(spark, table, folder):
    stored = StoredTable(spark, folder, partition_by="part")
    stored.append(
        spark.range(50_000).selectExpr("xxhash64(id) AS n", "0 AS part"), "stream#0"
    )
    (large_batch_path,) = stored.folders()
    for batch_id in range(1, 20):
        stored.append(table("n bigint, part int", (batch_id, 0)), f"stream#{batch_id}")
        assert len(stored.folders()) <= COMPACTION_THRESHOLD + 1
    assert large_batch_path in stored.folders() and stored.read().count() == 50_019
    assert sort_rows(stored.read_batch("stream#19")) == [(19, 0)]


def test_scratch_block_cleans_up_only_its_own_folders(spark):
    outer_path = create_work_folder(spark, "lasting")
    with scratch(spark):
        (scratch_path,) = run_concurrently(
            spark, lambda: create_work_folder(spark, "passing")
        )
        assert Folder(spark, scratch_path).exists()
    assert (
        Folder(spark, outer_path).exists() and not Folder(spark, scratch_path).exists()
    )


def test_changes_violating_constraints_are_rejected_atomically(spark, table, folder):
    cards = ConstrainedTable(
        StoredTable(spark, folder), {"owners": table("id int", (1,), (2,))}
    )
    constraints = [
        PrimaryKey("key", ["id"]),
        Check("positive", "n >= 0"),
        ForeignKey("owned", "owner", "owners", "id"),
    ]
    cards.declare("id int, n int, owner int", constraints)
    cards.insert_all(table("id int, n int, owner int", (1, 5, 1), (2, 50, 1)))

    with pytest.raises(ChangeRejected) as exc_info:
        cards.update(lit(True), {"id": col("owner"), "n": col("n") - 10})
    assert (exc_info.value.rows, exc_info.value.failures) == (
        2,
        {"key": 2, "positive": 1},
    )
    with pytest.raises(ChangeRejected, match="1 rows would break owned"):
        cards.merge(table("id int, n int, owner int", (1, 6, 2), (3, 0, 9)), ["id"])
    assert sort_rows(cards.stored.read()) == [(1, 5, 1), (2, 50, 1)]

    cards.merge(table("id int, n int, owner int", (1, 6, 2), (3, 0, None)), ["id"])
    for _ in range(2):
        cards.update(col("n") > 10, {"n": col("n") - 10}, batch="once")
    cards.delete(col("owner") == 2)
    assert sort_rows(cards.stored.read()) == [(2, 40, 1), (3, 0, None)]


@pytest.mark.parametrize("stop", ["plan", "notes", "folders"])
def test_delete_cascades_recursively_unless_restricted(spark, table, folder, stop):
    related = RelatedTables(spark, folder)
    schema = "id int, parent int"
    initial_rows = {
        "folders": [(1, None), (2, 1), (3, 2), (4, 3), (5, None), (6, 5)],
        "files": [(10, 4), (11, 6), (12, None), (13, 99)],
        "notes": [(20, 10), (21, 11)],
        "locks": [(30, 11), (31, 11), (32, 98)],
    }
    for name, rows in initial_rows.items():
        related.table(name).replace(table(schema, *rows))
    for child, parent in [
        ("folders", "folders"),
        ("files", "folders"),
        ("notes", "files"),
        ("locks", "files"),
    ]:
        related.relate(
            child,
            ForeignKey("known", "parent", parent, "id", cascades=child != "locks"),
        )

    def read_all_tables():
        return {name: sort_rows(related.table(name).read()) for name in initial_rows}

    with pytest.raises(DeleteRestricted) as exc_info:
        related.delete("folders", col("id") == 5)
    assert exc_info.value.blocking == {"locks": 2} and read_all_tables() == initial_rows

    with stopped_at(stop):
        related.delete("folders", col("id") == 1)
    RelatedTables(spark, folder).delete("folders", col("id") == 1)
    assert read_all_tables() == initial_rows | {
        "folders": [(5, None), (6, 5)],
        "files": initial_rows["files"][1:],
        "notes": [(21, 11)],
    }


def test_each_constraint_type_detects_violations(table):
    df = table("id int, n int", (1, 1), (2, 1), (3, None), (4, None), (5, -1))
    constraints = [
        Check("positive", "n > 0"),
        NotNull("filled", ["n"]),
        Unique("once", ["n"]),
        Unique("once_if_filled", ["n"], nulls_equal=False),
        PrimaryKey("key", ["n"]),
        ForeignKey("known", "n", "itself", "id"),
    ]
    expected = {
        "positive": [5],
        "filled": [3, 4],
        "once": [1, 2, 3, 4],
        "once_if_filled": [1, 2],
    }
    expected |= {"key": [1, 2, 3, 4], "known": [5]}
    violations_df = (
        find_violations(df, constraints, {"itself": df})
        .groupBy("rule")
        .agg(sort_array(collect_list("id")))
    )
    assert dict(violations_df.collect()) == expected
    assert count_violations(df, constraints, {"itself": df}) == {
        name: len(ids) for name, ids in expected.items()
    }


def test_constraints_persist_when_table_is_reopened(spark, table, folder):
    def open_table() -> ConstrainedTable:
        return ConstrainedTable(StoredTable(spark, folder))

    open_table().declare("id int, n int", [PrimaryKey("key", ["id"])])
    open_table().insert_all(table("id int, n int", (1, 5), (2, None)))
    with pytest.raises(ConstraintViolation, match="large"):
        open_table().add_rule(Check("large", "n > 10"))
    open_table().add_rule(Check("positive", "n > 0"))
    for invalid_row, constraint_name in [
        ((4, -1), "positive"),
        ((1, 1), "key"),
        ((3, 1), "key"),
        ((None, 1), "key"),
    ]:
        with pytest.raises(ConstraintViolation, match=constraint_name):
            open_table().insert_all(table("id int, n int", (3, 7), invalid_row))
    assert sort_rows(open_table().stored.read()) == [(1, 5), (2, None)]


def test_create_table_does_not_replace_managed_table(spark, folder):
    spark.range(2).write.saveAsTable("kept_by_spark")
    with pytest.raises(ValueError, match="not an external table"):
        create_table(spark, "kept_by_spark", "id bigint", folder)
    assert spark.table("kept_by_spark").count() == 2


def test_large_csv_file_is_split_across_tasks(spark, tmp_path):
    lines = [f'"{n}, x", é {n} \\' for n in range(3000)] + ['"open', "#1", "a,b"]
    Path(tmp_path, "big+ 1.csv").write_bytes(
        "\r\n".join(["a,b", *lines, "", ""]).encode()
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 5000}):
        lines_df = read_lines(spark, [str(tmp_path)])
        assert lines_df.select(spark_partition_id()).distinct().count() > 5
        assert sort_rows(extract_csv_records(lines_df).drop("path")) == sort_rows(
            enumerate(lines, 2)
        )


@pytest.fixture(scope="module")
def database(spark):
    with work_database(spark) as db:
        yield db


def test_partitioned_jdbc_read_returns_each_row_once_and_splits_hot_key(
    spark, database
):
    df = spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 11 WHEN 1 THEN id - 450 END AS owner"
    )
    database.replace_table(df, "owned", chunk_size=7)
    for num_slices, bounds, secondary_column in [
        (1, None, None),
        (5, (100, 102), None),
        (3, (-(10**6), 0), "id"),
        (9, None, "id"),
    ]:
        result_df = database.read_slices(
            "owned", "owner", num_slices, bounds, secondary_column
        )
        assert sort_rows(result_df) == sort_rows(df)
    assert (
        result_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 110
    )


def test_jdbc_load_is_retried_after_duplicate_write(spark, database):
    original_jdbc, calls = DataFrameWriter.jdbc, []

    def duplicate_first_write(writer, url, name, mode):
        original_jdbc(writer, url, name, mode)
        calls.append(name)
        if len(calls) == 1:
            original_jdbc(writer, url, name, "append")

    with mock.patch.object(DataFrameWriter, "jdbc", duplicate_first_write):
        assert database.replace_table(spark.range(10), "retried") == 10
    assert len(calls) == 2 and database.count("retried") == 10

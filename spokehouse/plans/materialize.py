"""Utilities for computing a result once and reusing it. All of them tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

from spokehouse.sources.folders import Folder

_SCRATCH_PROPERTY = "spokehouse.scratch"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokehouse-"))
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession, label: str) -> str:
    """Create a folder on shared storage, scoped to the enclosing ``scratch`` block or else to the application."""
    if scratch_dir := spark.sparkContext.getLocalProperty(_SCRATCH_PROPERTY):
        folder = Folder(spark, f"{scratch_dir}/{label}-{uuid.uuid4().hex}")
        folder.create()
        return folder.path
    return Folder(spark, get_shared_folder(spark)).new_scratch(label)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's materialized data and work folders on exit. Results must be stored elsewhere."""
    sc = spark.sparkContext
    previous_dir = sc.getLocalProperty(_SCRATCH_PROPERTY)
    with Folder(spark, get_shared_folder(spark)).passing_scratch(
        "block"
    ) as scratch_dir:
        sc.setLocalProperty(_SCRATCH_PROPERTY, scratch_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCRATCH_PROPERTY, previous_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate the lineage by writing ``rows`` to shared storage.

    The result is a Parquet scan, so later steps can prune columns and plan joins using its actual size.
    """
    spark = rows.sparkSession
    path = f"{create_work_folder(spark, 'pinned')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage, preserving the partitions and the row order within them."""
    spark = rows.sparkSession
    checkpoint_dir = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block, unless already cached. Lost partitions are recomputed."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def with_columns_evaluated_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a plain projection into every filter pushed down through it, which would re-parse
    a document for each field tested. Filters on a generator's output are not pushed down.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    struct_expr = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(*passthrough_cols, struct_expr.alias("_packed")).select(
        *passthrough_cols, inline(array("_packed"))
    )

"""Partition a corpus into size-bounded shards with extendible hashing, using only DataFrame operations.

A bucket holds the rows that share a hash prefix. Only buckets over the size limit are split on the next
bit, so as the corpus grows, only rows in oversized shards are reassigned. The directory maps hash prefixes
to buckets. It has multiple levels, each covering the prefixes left unresolved by the previous one, so a
single deep bucket does not double the size of the whole directory.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    lit,
    lpad,
    octet_length,
    rpad,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from spokehouse.llm.columns import unused_column_name, text_or_empty
from spokehouse.operators.joins import join_null_safe
from spokehouse.plans.materialize import materialize
from spokehouse.session import configure_session, get_shuffle_partitions

SHARD_BYTES = 16 << 20

_HASH_BITS = 62
_LEAST_LEVEL_BITS, _MOST_LEVEL_BITS = 4, 10
_MAX_BROADCAST_SLOTS = 200_000
_ID_BYTES = 8


@dataclass(frozen=True)
class _DirectoryLevel:
    """Maps each non-empty ``slot`` (a prefix of length ``bits``) to its ``bucket``, or null if a deeper level does."""

    bits: int
    slots: DataFrame
    has_overflow: bool


def document_bytes() -> Column:
    """Return the size in bytes of a document's ID plus its UTF-8 text."""
    return octet_length(text_or_empty()).cast("bigint") + _ID_BYTES


def assign_shards(
    docs: DataFrame,
    max_bytes: int = SHARD_BYTES,
    keys: Sequence[str] = ("doc_id",),
    size: Column | None = None,
) -> DataFrame:
    """Add ``shard`` (``h`` followed by the row's hash prefix) and ``shard_depth`` (the prefix length).

    The total ``size`` of a shard's rows (default: ``document_bytes``) is at most ``max_bytes``. The only
    exception is a single row over the limit, which gets its own shard. A null size counts as 0.

    Rows with equal ``keys``, including nulls, hash to the same shard. If they exceed the limit, splitting cannot
    separate them, so they go to numbered overflow shards under their prefix, assigned per Spark partition.
    """
    if max_bytes < 2:
        raise ValueError(
            f"A shard must be able to hold 2 bytes or more, not {max_bytes}"
        )
    configure_session(docs.sparkSession)
    key_hash = shiftrightunsigned(xxhash64(*keys), 64 - _HASH_BITS)
    size = document_bytes() if size is None else coalesce(size.cast("bigint"), lit(0))
    levels = _build_directory(
        materialize(docs.select(key_hash.alias("hash"), size.alias("bytes"))), max_bytes
    )

    bucket_col, slot_col, entry_col = (
        unused_column_name(docs, base_name) for base_name in ("bucket", "slot", "entry")
    )
    bucketed_df = docs.withColumn(bucket_col, lit(None))
    bucket = col(bucket_col)
    for level in levels:
        lookup_df = level.slots.select(
            col("slot").alias(slot_col), col("bucket").alias(entry_col)
        )
        bucketed_df = bucketed_df.join(
            lookup_df,
            shiftright(key_hash, _HASH_BITS - level.bits) == col(slot_col),
            "left",
        )
        bucketed_df = bucketed_df.withColumn(
            bucket_col, coalesce(bucket, col(entry_col))
        ).drop(slot_col, entry_col)

    def add_shard_columns(df: DataFrame, *suffix: Column) -> DataFrame:
        prefix_bits = lpad(F.bin(bucket["prefix"]), bucket["depth"], lit("0"))
        shard = concat_ws("-", concat(lit("h"), prefix_bits), *suffix)
        return df.withColumns({"shard": shard, "shard_depth": bucket["depth"]}).drop(
            bucket_col
        )

    if not any(level.has_overflow for level in levels):
        return add_shard_columns(bucketed_df)
    overflow_df = bucketed_df.where(bucket["overflows"]).withColumn(
        bucket_col, bucket.withField("task", spark_partition_id())
    )
    # Materialize because a retried task could assign rows of equal size to different overflow pages.
    paged_df = materialize(
        add_shard_columns(overflow_df, *_overflow_page(bucket_col, size, max_bytes))
    )
    return add_shard_columns(bucketed_df.where(~bucket["overflows"])).union(paged_df)


def _build_directory(sizes: DataFrame, max_bytes: int) -> list[_DirectoryLevel]:
    levels: list[_DirectoryLevel] = []
    start_depth, level_bits = 0, _MOST_LEVEL_BITS
    while True:
        end_depth = min(start_depth + level_bits, _HASH_BITS)
        slots = materialize(_split_buckets(sizes, start_depth, end_depth, max_bytes))
        is_unresolved = col("bucket").isNull()
        n_slots, has_overflow, max_unresolved_bytes = slots.agg(
            count("*"),
            bool_or("bucket.overflows"),
            F.max(when(is_unresolved, col("bytes"))),
        ).first()
        slots = broadcast(slots) if n_slots <= _MAX_BROADCAST_SLOTS else slots
        levels.append(_DirectoryLevel(end_depth, slots, bool(has_overflow)))
        if max_unresolved_bytes is None:
            return levels
        in_slot = shiftright("hash", _HASH_BITS - end_depth) == col("slot")
        sizes = materialize(
            sizes.join(slots.where(is_unresolved).select("slot"), in_slot, "semi")
        )
        required_bits = math.ceil(math.log2(max_unresolved_bytes / max_bytes)) + 1
        start_depth = end_depth
        level_bits = min(max(required_bits, _LEAST_LEVEL_BITS), _MOST_LEVEL_BITS)


def _split_buckets(
    sizes: DataFrame, start_depth: int, end_depth: int, max_bytes: int
) -> DataFrame:
    """Compute all splits in the depth range in one pass, mapping each slot to its shallowest unsplit ancestor."""
    slots = sizes.groupBy(shiftright("hash", _HASH_BITS - end_depth).alias("slot")).agg(
        F.sum("bytes").alias("bytes"),
        count("*").alias("rows"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    ancestors = slots.withColumn(
        "depth", explode(sequence(lit(start_depth), lit(end_depth)))
    )
    ancestors = ancestors.withColumn(
        "prefix", call_function("shiftright", col("slot"), end_depth - col("depth"))
    )
    is_oversized = F.sum("bytes") > max_bytes
    buckets = ancestors.groupBy("depth", "prefix").agg(
        (is_oversized & (F.min("low") < F.max("high"))).alias("splits"),
        (is_oversized & (F.sum("rows") > 1)).alias("overflows"),
    )
    flagged_ancestors = join_null_safe(ancestors, buckets, ["depth", "prefix"])
    unsplit_bucket = when(~col("splits"), struct("depth", "prefix", "overflows"))
    return flagged_ancestors.groupBy("slot", "bytes").agg(
        F.min(unsplit_bucket).alias("bucket")
    )


def _overflow_page(bucket_col: str, size: Column, max_bytes: int) -> tuple[Column, ...]:
    """Assign overflow pages by starting byte offset, in steps of half the limit. Larger rows get their own page."""
    half_limit = max_bytes // 2
    is_large = (size > half_limit).cast("int")
    running_window = (
        Window.partitionBy(bucket_col, is_large)
        .orderBy(size)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        col(bucket_col)["task"],
        is_large,
        call_function("div", F.sum(size).over(running_window) - size, lit(half_limit)),
    )


def write_shards(
    docs: DataFrame,
    path: str,
    max_bytes: int = SHARD_BYTES,
    keys: Sequence[str] = ("doc_id",),
    size: Column | None = None,
) -> DataFrame:
    """Write each shard from ``assign_shards`` as one Parquet file in ``<path>/shard=<name>`` and read them back.

    The path must not already exist.
    """
    sharded_df = assign_shards(docs, max_bytes, keys, size)
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    sharded_df.repartitionById(
        n_partitions, _write_partition_id(n_partitions)
    ).write.partitionBy("shard").parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _write_partition_id(n_partitions: int) -> Column:
    """Give each partition an equal range of hash prefixes, since hashing every shard name would cause skew."""
    range_start = conv(rpad(substring("shard", 2, _HASH_BITS), 31, "0"), 2, 10).cast(
        "bigint"
    )
    is_overflow = col("shard").contains("-")
    return (
        when(is_overflow, F.hash("shard"))
        .otherwise(shiftright(range_start * n_partitions, 31))
        .cast("int")
    )

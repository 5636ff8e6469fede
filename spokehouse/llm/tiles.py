"""Tiled pairwise comparison within hash buckets, without materializing all pairs or sending a hot bucket to one task.

Each member is an *anchor* or a *guest* (non-anchor), and every pair with at least one anchor is compared. Both
are hash-partitioned into blocks of bounded load. A tile holds one block of anchors and the members of one block
to compare them with. A typical bucket is a single tile, while a hot bucket is split into many that run in parallel.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    concat,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from spokehouse.llm.workers import initialize_executors
from spokehouse.operators.joins import join_null_safe
from spokehouse.plans.materialize import materialize
from spokehouse.sources.literals import to_struct_type


@dataclass(frozen=True)
class Tile:
    """Members sorted by node ID, with the row indices of the left and right sides of the comparison."""

    members: pa.Table
    left: np.ndarray
    right: np.ndarray

    def pairs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the pairs selected by a left-by-right mask, without duplicates or self-pairs."""
        is_left = np.isin(self.right, self.left)
        rows, columns = np.nonzero(
            mask & (~is_left | (self.left[:, None] < self.right))
        )
        return self.left[rows], self.right[columns]


def assign_node_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``node`` ID and materialize the result so the IDs stay stable after executor loss."""
    return materialize(df.withColumn("node", monotonically_increasing_id()))


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node in ``range(n_nodes)`` with the smallest node in its component, given edges ``left[i], right[i]``."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def compare_in_tiles(
    members: DataFrame,
    bucket_cols: Sequence[str],
    payloads: DataFrame,
    compare: Callable[[Tile], pa.Table],
    schema: str,
    block_load: int,
) -> DataFrame:
    """Apply ``compare`` to tiles that cover each candidate pair in each bucket exactly once.

    ``members`` must have ``bucket_cols``, ``node``, ``is_anchor`` and a positive ``load``. ``payloads`` has
    one row of comparison inputs per ``node``; these are sent to tiles only for buckets with a candidate pair.
    Buckets with identical anchors and guests are deduplicated, keeping the one with the smallest key.
    """
    initialize_executors(members.sparkSession)
    empty_result = to_arrow_schema(to_struct_type(schema)).empty_table()

    def compare_tile(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        left, right = (
            np.flatnonzero(table[side].to_numpy()) for side in ("is_left", "is_right")
        )
        # Members are hash-partitioned, so a block sized for only a few members may be empty.
        return (
            compare(Tile(table, left, right))
            if len(left) and len(right)
            else empty_result
        )

    return (
        join_null_safe(
            members,
            _split_buckets_into_blocks(members, bucket_cols, block_load),
            bucket_cols,
        )
        .join(payloads, "node")
        .select(*bucket_cols, *payloads.columns, inline(_assign_tiles()))
        .groupBy(*bucket_cols, "left_block", "right_block")
        .applyInArrow(compare_tile, schema)
    )


def _split_buckets_into_blocks(
    members: DataFrame, bucket_cols: Sequence[str], block_load: int
) -> DataFrame:
    def count_blocks(condition: Column) -> Column:
        total_load = F.sum(when(condition, col("load")).otherwise(0))
        return least(ceil(total_load / block_load), count_if(condition)).cast("int")

    buckets = members.groupBy(*bucket_cols).agg(
        count_blocks(col("is_anchor")).alias("anchor_blocks"),
        count_blocks(~col("is_anchor")).alias("guest_blocks"),
        count("*").alias("size"),
        F.min("node").alias("first_node"),
        bit_xor(xxhash64("node", "is_anchor")).alias("roster"),
    )
    return (
        buckets.where("anchor_blocks > 0 AND size > 1")
        .groupBy("anchor_blocks", "guest_blocks", "first_node", "roster")
        .agg(F.min(struct(*bucket_cols)).alias("key"))
        .select("key.*", "anchor_blocks", "guest_blocks")
    )


def _assign_tiles() -> Column:
    """Return each member's tiles. Tile (i, j) compares block i's anchors with block j's guests and, if j >= i, anchors."""
    n_anchor_blocks = col("anchor_blocks")
    n_guest_blocks = col("guest_blocks")
    is_anchor = col("is_anchor")
    own_block = pmod(
        F.hash("node"), when(is_anchor, n_anchor_blocks).otherwise(n_guest_blocks)
    )

    def make_tile(
        left: Column, right: Column, is_left: Column, is_right: Column
    ) -> Column:
        names = "left_block", "right_block", "is_left", "is_right"
        return struct(
            *(
                value.alias(name)
                for value, name in zip((left, right, is_left, is_right), names)
            )
        )

    def filter_blocks(
        n_blocks: Column, predicate: Callable[[Column], Column]
    ) -> Column:
        return F.filter(sequence(lit(0), n_blocks - 1), predicate)

    right_blocks = filter_blocks(
        when(is_anchor, greatest(n_anchor_blocks, n_guest_blocks)),
        lambda block: (block >= own_block) | (block < n_guest_blocks),
    )
    left_blocks = filter_blocks(
        n_anchor_blocks, lambda block: ~is_anchor | (block < own_block)
    )
    tiles_as_left = transform(
        right_blocks,
        lambda block: make_tile(own_block, block, lit(True), block == own_block),
    )
    tiles_as_right = transform(
        left_blocks, lambda block: make_tile(block, own_block, lit(False), lit(True))
    )
    return when(is_anchor, concat(tiles_as_left, tiles_as_right)).otherwise(
        tiles_as_right
    )

"""Greedy, all-or-nothing allocation of items to claimants in priority order.

Claimants are processed in ascending order. A claimant loses if an earlier winner holds any of its items.
Losers hold no items, so outcomes can form dependency chains of any length.

Each iteration has two steps. First, claimants with top priority for all their items win and their competitors
lose, which resolves most claims and most hot items. The rest are grouped into connected components of the conflict
graph. Components are processed in parallel, each in claimant order and one size-bounded block per iteration.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import cycle, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from spokehouse.operators.components import connected_components, with_roots
from spokehouse.operators.joins import join_null_safe, semi_join, anti_join
from spokehouse.operators.running import KeyedWindow, running_sum
from spokehouse.plans.materialize import materialize
from spokehouse.session import get_shuffle_partitions

MAX_CLAIMS_PER_BLOCK = 1_000_000


def find_losing_claimants(
    claims: DataFrame,
    claimant_col: str,
    item_col: str,
    block_claims: int = MAX_CLAIMS_PER_BLOCK,
) -> DataFrame:
    """Return the losing claimants. ``claims`` must contain distinct pairs of a bigint claimant and a non-null item."""
    pending = claims.select(
        col(claimant_col).alias("claimant"), col(item_col).alias("item")
    )
    contested_items = pending.groupBy("item").count().where(col("count") > 1)
    pending = materialize(semi_join(pending, contested_items, "item"))
    loser_dfs = [pending.select("claimant").limit(0)]
    steps = cycle(
        (
            _find_top_priority_claims,
            partial(_resolve_claims_by_group, block_claims=block_claims),
        )
    )
    while not pending.isEmpty():
        losers, pending = _apply_winning_claims(pending, next(steps)(pending))
        loser_dfs.append(losers)
    return reduce(DataFrame.union, loser_dfs).toDF(claimant_col)


def _with_earliest_claimant(pending: DataFrame) -> DataFrame:
    return join_null_safe(
        pending, pending.groupBy("item").agg(F.min("claimant").alias("first")), ["item"]
    )


def _find_top_priority_claims(pending: DataFrame) -> DataFrame:
    """Return the claims of claimants that have top priority for all their items."""
    return anti_join(
        pending, _with_earliest_claimant(pending).where("claimant > first"), "claimant"
    )


def _apply_winning_claims(
    pending: DataFrame, winning_claims: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Allocate the items in ``winning_claims`` and return the resulting losers and the unresolved claims."""
    holders = winning_claims.select("item", col("claimant").alias("holder"))
    joined_df = materialize(join_null_safe(pending, holders, ["item"], "left"))
    losers = (
        joined_df.where(col("holder") != col("claimant")).select("claimant").distinct()
    )
    resolved_claims = joined_df.where(col("holder").isNotNull())
    return losers, materialize(
        anti_join(joined_df.drop("holder"), resolved_claims, "claimant")
    )


def _resolve_claims_by_group(pending: DataFrame, block_claims: int) -> DataFrame:
    """Return the winning claims in each component's first block, which no claim outside the block can affect."""
    conflict_edges = _with_earliest_claimant(pending).select(
        col("claimant").alias("node"), col("first").alias("root")
    )
    claim_counts = pending.groupBy(col("claimant").alias("node")).count()
    window = KeyedWindow.of(
        materialize(with_roots(claim_counts, connected_components(conflict_edges))),
        ["root"],
        ["node"],
    )
    earliest_claimants = window.with_columns(so_far=running_sum("count")).rows.where(
        col("so_far") <= block_claims
    )
    blocks = earliest_claimants.select("root", col("node").alias("claimant")).join(
        pending, "claimant"
    )

    def select_winners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, component_rows in groupby(rows, itemgetter(0)):
            allocated_items, winners = set(), []
            for claimant, claimant_rows in groupby(component_rows, itemgetter(1)):
                items = [item for _, _, item in claimant_rows]
                if allocated_items.isdisjoint(items):
                    allocated_items.update(items)
                    winners.append(claimant)
            yield pa.record_batch({"claimant": pa.array(winners, pa.int64())})

    # Partition by a hash of the root. Otherwise Spark reuses the window's shuffle, which it may coalesce to one partition.
    num_partitions = get_shuffle_partitions(pending.sparkSession)
    partitioned_df = blocks.select("root", "claimant", "item").repartition(
        num_partitions, xxhash64("root")
    )
    return pending.join(
        partitioned_df.sortWithinPartitions("root", "claimant").mapInArrow(
            select_winners, "claimant bigint"
        ),
        "claimant",
    )

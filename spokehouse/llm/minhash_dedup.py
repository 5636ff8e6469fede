"""Near-duplicate document detection using DartMinHash (Christiani, 2020).

Each text is represented as a set of word shingles weighted by frequency. Two texts match if their weighted
Jaccard similarity (sum of minimum weights / sum of maximum weights) is at least the threshold. LSH banding
generates candidate pairs, and every match is verified by computing the exact similarity.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    isnull,
    lit,
    octet_length,
    struct,
    when,
)

from spokehouse.llm.columns import (
    fingerprint,
    row_key,
    unused_column_name,
    text_or_empty,
    with_struct_fields,
)
from spokehouse.llm.hashing import (
    random_at_index,
    tokenize_words,
    combine_hashes,
    hash_windows,
    hash_words,
    mix64,
    expand_counts,
)
from spokehouse.llm.tiles import (
    Tile,
    assign_node_ids,
    compare_in_tiles,
    local_connected_components,
)
from spokehouse.llm.workers import make_batched_text_udf
from spokehouse.operators.components import connected_components, with_roots
from spokehouse.operators.joins import join_null_safe
from spokehouse.plans.materialize import materialize

# CDF of Poisson(1) scaled to the uint64 range, for inverse transform sampling from a 64-bit hash.
_POISSON_BOUNDS = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(15)]) * 2.0**64
).astype(np.uint64)

# Minimum size in bytes counted per text, so that the block size limit also caps the number of texts per block.
_LEAST_LOAD = 4096
# Each text is replicated to one tile per block in its bucket. Above this many blocks, counting its shingles
# shuffles less data.
_CROWDED_BLOCKS = 8


class WeightedSet(NamedTuple):
    elements: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class DartMinHash:
    """Computes signatures of length ``bands * band_width`` over shingles of ``shingle_words`` words.

    With the defaults, a pair collides in at least one band with probability 99.98% at similarity 0.8,
    and about 2% at similarity 0.3.
    """

    shingle_words: int = 5
    bands: int = 28
    band_width: int = 6

    def shingles(self, text: str | None) -> WeightedSet:
        """Return shingle hashes and their counts. A text shorter than ``shingle_words`` forms a single shingle."""
        word_hashes = hash_words(tokenize_words(text))
        width = max(1, min(self.shingle_words, len(word_hashes)))
        return WeightedSet(
            *np.unique(hash_windows(word_hashes, width), return_counts=True)
        )

    def signatures(self, sets: Sequence[WeightedSet]) -> np.ndarray:
        """Compute the signature of each non-empty set: the minimum dart rank per coordinate.

        The initial rank limit is high enough that every coordinate is likely to receive a dart. The few sets
        left with an empty coordinate are retried with the limit doubled.
        """
        size = self.bands * self.band_width
        min_ranks = np.full((len(sets), size), np.inf)
        rank_limits = (
            size
            * (math.log(size) + 2)
            / np.array([weights.sum() for _, weights in sets])
        )
        while len(pending := np.flatnonzero(np.isinf(min_ranks).any(axis=1))):
            elements, weights = map(
                np.concatenate, zip(*(sets[index] for index in pending))
            )
            set_idx = np.repeat(
                pending, [len(sets[index].elements) for index in pending]
            )
            element_idx, ranks, coordinates = _generate_darts(
                elements, weights, rank_limits[set_idx], size
            )
            np.minimum.at(
                min_ranks.reshape(-1), set_idx[element_idx] * size + coordinates, ranks
            )
            rank_limits *= 2
        return min_ranks

    def band_keys(self, texts: Sequence[str | None]) -> list[np.ndarray | None]:
        """Return one LSH key per band for each text, or None for a text with no words."""
        sets = [self.shingles(text) for text in texts]
        signatures = self.signatures(
            [shingle_set for shingle_set in sets if len(shingle_set.elements)]
        )
        band_values = (
            signatures.view(np.uint64)
            .reshape(-1, self.band_width, self.bands)
            .swapaxes(0, 1)
        )
        keys = iter(combine_hashes(band_values).view(np.int64))
        return [
            next(keys) if len(shingle_set.elements) else None for shingle_set in sets
        ]


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Return the element index, rank and coordinate of each dart below its element's weight and rank limit.

    Each element defines a unit-rate Poisson process of darts on the (weight, rank) plane. Region r covers
    weights from 2**r - 1 to 2**(r + 1) - 1 and is split along the rank axis into cells of unit area. A cell's
    darts depend only on its hash, so they are consistent across sets. Weights are integer counts, so no region
    narrower than the first is needed.
    """
    element_idx, region = expand_counts(np.frexp(weights)[1])
    width = np.ldexp(1.0, region)
    coverage = (weights[element_idx] + 1) / width - 1
    height = rank_limits[element_idx] * width
    strip_idx, cell = expand_counts(np.ceil(height).astype(np.int64))
    cell_seeds = random_at_index(
        random_at_index(elements[element_idx], region)[strip_idx], cell
    )
    cell_idx, dart_idx = expand_counts(np.searchsorted(_POISSON_BOUNDS, cell_seeds))
    darts = random_at_index(cell_seeds[cell_idx], dart_idx)
    strip_idx = strip_idx[cell_idx]
    scaled_ranks = cell[cell_idx] + (darts >> 11) * 2.0**-53
    extra_bits = mix64(darts)
    hits = np.flatnonzero(
        (scaled_ranks < height[strip_idx])
        & ((extra_bits >> 32) * 2.0**-32 < coverage[strip_idx])
    )
    coordinates = ((extra_bits[hits] & 0xFFFFFFFF) * size >> 32).astype(np.int64)
    strip_idx = strip_idx[hits]
    return element_idx[strip_idx], scaled_ranks[hits] / width[strip_idx], coordinates


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    minhash: DartMinHash = DartMinHash(),
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Assign each row to a near-duplicate cluster.

    Returns ``doc_id``, ``class_id``, ``class_size`` (row count) and ``kept`` (true if the two ids are equal).

    A cluster is a connected component of matching texts, identified by its minimum id. Texts are tokenized on
    ASCII punctuation and whitespace, with ASCII case folding. Identical texts always share a cluster. Null text
    is treated as empty, and a text with no words matches only identical texts. Rows with duplicate ids are
    clustered by their own text. A null id is never the minimum and is never kept. Other columns are ignored.
    """
    clusters = _cluster_distinct_texts(docs, threshold, minhash, block_bytes)
    clustered_docs = docs.select(
        "doc_id", fingerprint(text_or_empty()).alias("content")
    ).join(clusters, "content")
    class_id = col("leader.doc_id")
    is_kept = coalesce(col("doc_id") == class_id, lit(False))
    return clustered_docs.select(
        "doc_id", class_id.alias("class_id"), "class_size", is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    minhash: DartMinHash = DartMinHash(),
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_classes`` cluster, with all columns unchanged.

    The retained row has the cluster's minimum id, or a null id if all ids in the cluster are null.
    """
    join_key = unused_column_name(docs, "key")
    clusters = _cluster_distinct_texts(docs, threshold, minhash, block_bytes)
    representatives = clusters.where(col("first_row") == col("leader")).select(
        col("leader").alias(join_key)
    )
    # An inner join preserves partitioning on the join key. A semi join would make Spark shuffle the texts again.
    return (
        docs.withColumn(join_key, row_key())
        .join(representatives, join_key)
        .dropDuplicates([join_key])
        .drop(join_key)
    )


def _cluster_distinct_texts(
    docs: DataFrame, threshold: float, minhash: DartMinHash, block_bytes: int
) -> DataFrame:
    """Return ``content`` and ``first_row`` per distinct text, with its cluster's ``leader`` row and ``class_size``."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    hashed_docs = docs.select(
        row_key().alias("row"),
        fingerprint(text_or_empty()).alias("content"),
        greatest(octet_length("text"), lit(_LEAST_LOAD)).alias("load"),
        make_batched_text_udf(docs.sparkSession, minhash.band_keys, "array<bigint>")(
            "text"
        ).alias("bands"),
    )
    distinct_texts = hashed_docs.groupBy("content", "row.text_hash", "load", "bands")
    distinct_texts = distinct_texts.agg(
        F.min("row.doc_id").alias("doc_id"), count("*").alias("copies")
    )
    nodes = assign_node_ids(distinct_texts).withColumn(
        "first_row", struct("doc_id", "text_hash")
    )

    clustered_nodes = with_roots(
        nodes, _find_text_components(docs, nodes, threshold, minhash, block_bytes)
    )
    representatives = clustered_nodes.groupBy("root").agg(
        F.min(struct(isnull("doc_id"), "first_row"))["first_row"].alias("leader"),
        F.sum("copies").alias("class_size"),
    )
    return join_null_safe(
        clustered_nodes.select("root", "content", "first_row"),
        representatives,
        ["root"],
    )


def _find_text_components(
    docs: DataFrame,
    nodes: DataFrame,
    threshold: float,
    minhash: DartMinHash,
    block_bytes: int,
) -> DataFrame:
    """Find the same connected components as an all-pairs comparison within each bucket, at much lower cost.

    Each text is first compared with the pivots of its buckets, which connects a group of near duplicates of any
    size in linear time. Buckets that remain oversized (e.g. pages sharing a template) are pruned of members that
    provably cannot match and assigned a better pivot. Finally, only texts still outside their bucket's largest
    component are compared with every member of the bucket.
    """
    bucket_entries = nodes.select("node", "load", explode("bands").alias("bucket"))
    buckets = bucket_entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.max("node").alias("last")
    )
    members = materialize(
        join_null_safe(
            bucket_entries, buckets.where("pivot < last").drop("last"), ["bucket"]
        )
    )
    candidate_nodes = nodes.join(members.select("node").distinct(), "node").select(
        "node", "first_row"
    )
    texts = docs.select(row_key().alias("first_row"), "text").join(
        candidate_nodes, "first_row"
    )
    texts = materialize(texts.dropDuplicates(["first_row"]).select("node", "text"))
    verify = partial(_verify, minhash=minhash, threshold=threshold)

    def find_edges(
        df: DataFrame, bucket_col: str, max_block_bytes: int = block_bytes
    ) -> DataFrame:
        return compare_in_tiles(
            df, [bucket_col], texts, verify, "node bigint, root bigint", max_block_bytes
        )

    def find_pivot_edges(df: DataFrame) -> DataFrame:
        pivot_pairs = df.select(
            "pivot", "node", "load", _is_pivot().alias("is_anchor")
        ).distinct()
        # Only the pivot is replicated across these tiles, so smaller tiles are cheap and balance the load better.
        return find_edges(pivot_pairs, "pivot", max(block_bytes // 8, 1))

    components = connected_components(find_pivot_edges(members))
    unresolved = materialize(_select_anchors(members, components))
    max_outside_load = unresolved.agg(F.max("outside_load")).first()[0]
    if max_outside_load is None:
        return components
    if max_outside_load > (load_limit := _CROWDED_BLOCKS * block_bytes):
        is_oversized = col("outside_load") > load_limit
        candidates = materialize(
            _prune_candidates(unresolved.where(is_oversized), texts, threshold, minhash)
        )
        components = connected_components(
            components.unionByName(find_pivot_edges(candidates))
        )
        unresolved = unresolved.where(~is_oversized).unionByName(
            materialize(_select_anchors(candidates, components))
        )
    return connected_components(
        components.unionByName(find_edges(unresolved, "bucket"))
    )


def _is_pivot() -> Column:
    return col("node") == col("pivot")


def _select_anchors(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of buckets that span multiple components, flagging those outside the largest as anchors.

    Pivots are excluded because they have already been compared with every member. ``outside_load`` is the
    total load of a bucket's anchors.
    """
    members = with_roots(
        members.where(~_is_pivot()).select("bucket", "node", "load"), components
    )
    component_stats = members.groupBy("bucket", "root").agg(
        count("*").alias("size"), F.sum("load").alias("load")
    )
    largest = F.max(struct("size", "root", "load"))
    outside_load = F.sum("load") - largest["load"]
    bucket_stats = component_stats.groupBy("bucket").agg(
        largest["root"].alias("main"), outside_load.alias("outside_load")
    )
    members = join_null_safe(
        members, bucket_stats.where("outside_load > 0"), ["bucket"]
    )
    return members.withColumn("is_anchor", col("root") != col("main")).drop("main")


def _prune_candidates(
    members: DataFrame, texts: DataFrame, threshold: float, minhash: DartMinHash
) -> DataFrame:
    """Keep members that could match another component in their bucket, and choose a new ``pivot`` per bucket.

    The pivot is the text with the lowest exclusive weight. The intersection of two texts is at most the weight
    that one shares with other components, and their union is at least that text's total weight plus the other's
    exclusive weight. This gives an upper bound on similarity, so pruning never drops a match.
    """
    weights = _compute_exclusive_weights(
        texts.join(members.select("node", "root").distinct(), "node"), minhash
    )
    weighted_members = materialize(
        members.select("bucket", "node", "load").join(weights, "node")
    )
    pivot = F.min(struct("own", "node"))
    pivots = weighted_members.groupBy("bucket").agg(
        pivot["node"].alias("pivot"), pivot["own"].alias("least_own")
    )
    upper_bound = (col("total") - col("own")) / (col("total") + col("least_own"))
    candidates = join_null_safe(weighted_members, pivots, ["bucket"]).where(
        (upper_bound >= threshold) | _is_pivot()
    )
    return candidates.select("bucket", "node", "load", "pivot")


def _compute_exclusive_weights(texts: DataFrame, minhash: DartMinHash) -> DataFrame:
    """Compute each ``node``'s ``total`` weight and the weight of its shingles exclusive to its ``root`` (``own``)."""

    def shingle_batch(batch: list[str]) -> list[tuple]:
        return [
            (elements.view(np.int64), weights)
            for elements, weights in map(minhash.shingles, batch)
        ]

    shingle_udf = make_batched_text_udf(
        texts.sparkSession, shingle_batch, "element array<bigint>, weight array<bigint>"
    )
    shingles = with_struct_fields(texts, shingle_udf("text")).select(
        "node", "root", inline(arrays_zip("element", "weight"))
    )
    shared_flags = shingles.groupBy("element").agg(
        (F.min("root") < F.max("root")).alias("is_shared")
    )
    flagged_shingles = shingles.join(
        materialize(shared_flags.where("is_shared")), "element", "left"
    )
    exclusive_weight = when(col("is_shared"), 0).otherwise(col("weight"))
    return flagged_shingles.groupBy("node").agg(
        F.sum("weight").alias("total"), F.sum(exclusive_weight).alias("own")
    )


def _verify(tile: Tile, minhash: DartMinHash, threshold: float) -> pa.Table:
    """Verify a tile's candidate pairs and return an edge from each non-root node to its component's minimum node."""
    sets = [minhash.shingles(text) for text in tile.members["text"].to_pylist()]
    left, right = tile.pairs(
        pairwise_weighted_jaccard(
            [sets[i] for i in tile.left], [sets[i] for i in tile.right]
        )
        >= threshold
    )
    nodes = tile.members["node"].to_numpy()
    roots = nodes[local_connected_components(len(nodes), left, right)]
    return pa.table({"node": nodes[nodes != roots], "root": roots[nodes != roots]})


def pairwise_weighted_jaccard(
    left: Sequence[WeightedSet], right: Sequence[WeightedSet]
) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity matrix between two sequences of non-empty sets."""
    elements, weights = map(np.concatenate, zip(*right))
    set_idx = np.repeat(
        np.arange(len(right)), [len(right_set.elements) for right_set in right]
    )
    right_totals = np.bincount(set_idx, weights)
    order = np.argsort(elements)
    elements = elements[order]
    weights = weights[order]
    set_idx = set_idx[order]
    similarities = np.empty((len(left), len(right)))
    for row, left_set in enumerate(left):
        starts = np.searchsorted(elements, left_set.elements)
        left_idx, offsets = expand_counts(
            np.searchsorted(elements, left_set.elements, "right") - starts
        )
        right_idx = starts[left_idx] + offsets
        intersection = np.bincount(
            set_idx[right_idx],
            np.minimum(weights[right_idx], left_set.weights[left_idx]),
            len(right),
        )
        similarities[row] = intersection / (
            right_totals + left_set.weights.sum() - intersection
        )
    return similarities

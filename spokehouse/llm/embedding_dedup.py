"""Near-duplicate detection for embeddings using multiprobe cross-polytope LSH (Andoni et al., 2015).

Each vector is randomly rotated and hashed to the nearest signed axis. Several such hashes are concatenated
to give its *home* (primary) bucket in a table, and the next-nearest axes give additional buckets to probe.
Two vectors are a candidate pair if one probes the other's home bucket in any table.

Near-duplicates of one vector cause bucket skew. Those within half the threshold angle of their centroid
form a clique (the ``crowd`` column): by the triangle inequality every pair meets the threshold, so their
links are counted without pairwise comparison.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    forall,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from spokehouse.llm.hashing import random_at_index
from spokehouse.llm.tiles import (
    Tile,
    assign_node_ids,
    compare_in_tiles,
    local_connected_components,
)
from spokehouse.llm.workers import initialize_executors
from spokehouse.operators.components import connected_components, with_roots
from spokehouse.operators.joins import join_null_safe
from spokehouse.plans.materialize import materialize

# Only this many axes of a rotated vector are used, which makes recall independent of the dimension.
_AXES = 64
_VERTEX_BITS = 7
_RUNNERS_UP = 3
_VALUES_AT_ONCE = 1 << 19

_BUCKET = ["label", "bucket"]
# Well above the rounding error of a cosine, so no clique contains a pair below the threshold.
_MARGIN = 1e-9


def hadamard_transform(values: np.ndarray) -> None:
    """Apply the unscaled fast Walsh-Hadamard transform in place along the first axis."""
    size, stride = len(values), 1
    while stride < size:
        upper, lower = values.reshape(size // (2 * stride), 2, -1).swapaxes(0, 1)
        upper[:], lower[:] = upper + lower, upper - lower
        stride *= 2


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Cross-polytope LSH with ``tables`` hash tables, using ``rotations`` hashes and ``probes`` probes per table.

    The defaults give over 99% recall at a cosine similarity of 0.93 and near-perfect recall for closer pairs,
    with two million buckets per table and label. Above 100 million vectors per label, add a rotation and
    more tables.
    """

    tables: int = 10
    rotations: int = 3
    probes: int = 4
    seed: int = 1

    def __post_init__(self):
        if not (1 <= self.tables <= 256 and 1 <= self.rotations <= 5):
            raise ValueError(
                "A bucket number has room for 1 to 256 tables of 1 to 5 rotations"
            )
        if not 1 <= self.probes <= (1 + _RUNNERS_UP) ** self.rotations:
            raise ValueError(
                f"{self.rotations} rotations do not offer {self.probes} buckets to probe"
            )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket ids indexed by (vector, table, probe). Probe 0 is the home bucket; ids increase by table."""
        chunk_size = max(
            1,
            _VALUES_AT_ONCE
            // (max(vectors.shape[1], _AXES) * self.tables * self.rotations),
        )
        codes = [
            self._probe(self._rotate(vectors[start : start + chunk_size]))
            for start in range(0, len(vectors), chunk_size)
        ]
        prefix = vectors.shape[1] * self.tables + np.arange(self.tables)[:, None]
        return prefix << (_VERTEX_BITS * self.rotations) | np.concatenate(codes)

    def _rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Approximate each random rotation with three rounds of random sign flips and Hadamard transforms."""
        n_vectors, n_dims = vectors.shape
        padded_dims = max(_AXES, 1 << (n_dims - 1).bit_length())
        total_rotations = self.tables * self.rotations
        sign_bits = (
            random_at_index(
                np.uint64([self.seed]), np.arange(3 * padded_dims * total_rotations)
            )
            & 1
        )
        rotated = np.zeros((padded_dims, total_rotations, n_vectors), np.float32)
        rotated[:n_dims] = vectors.T[:, None]
        for signs in np.float32([1, -1])[sign_bits].reshape(
            3, padded_dims, total_rotations, 1
        ):
            rotated *= signs
            hadamard_transform(rotated)
        return rotated[:_AXES].T.reshape(n_vectors, self.tables, self.rotations, _AXES)

    def _probe(self, rotated: np.ndarray) -> np.ndarray:
        """Return the hash codes to probe, nearest first. Each code combines one vertex per polytope."""
        axes = np.argsort(-np.abs(rotated), kind="stable")[..., : 1 + _RUNNERS_UP]
        coords = np.take_along_axis(rotated, axes, -1)
        vertices = 2 * axes + (coords < 0)
        vertex_costs = (np.abs(coords[..., :1]) - np.abs(coords)) ** 2
        shape = (*rotated.shape[:2], -1)
        codes = vertices[:, :, 0]
        costs = vertex_costs[:, :, 0]
        for polytope in range(1, self.rotations):
            codes = (
                codes[..., None] << _VERTEX_BITS | vertices[:, :, polytope, None]
            ).reshape(shape)
            costs = (costs[..., None] + vertex_costs[:, :, polytope, None]).reshape(
                shape
            )
            best_indices = np.argsort(costs, kind="stable")[..., : self.probes]
            codes = np.take_along_axis(codes, best_indices, -1)
            costs = np.take_along_axis(costs, best_indices, -1)
        return codes[..., : self.probes]


def link_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    hashing: CrossPolytopeHash = CrossPolytopeHash(),
    block_vectors: int = 512,
    crowd_vectors: int = 32,
) -> DataFrame:
    """Cluster vectors by linking pairs with a cosine similarity of at least ``threshold``.

    Expects ``vec_id``, ``embedding`` and ``label`` columns; others are ignored. Returns one row per input
    row with ``vec_id``, ``n_links`` (number of other rows directly linked), ``component_id`` (smallest id in
    the connected component) and ``kept`` (whether ``vec_id`` equals ``component_id``). Only vectors with the
    same label and dimension are compared. Every link is verified in double precision; ``hashing``
    controls recall.

    A row has no links if its label is null, or if its vector is null, empty, all zeros or contains a null or
    non-finite value. Duplicate rows link to each other. A null id is never selected as the smallest and is
    never kept.

    Identical vectors are deduplicated before comparison. Clique detection runs on buckets that are the home
    bucket of at least ``crowd_vectors`` vectors, and cliques are processed in linear time. Other large
    buckets are compared in blocks of ``block_vectors`` without materializing their edge lists.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    initialize_executors(vectors.sparkSession)
    keyed_df = vectors.select(
        "vec_id",
        "label",
        "embedding",
        when(_is_valid_vector(), _content_key()).alias("content"),
    )
    distinct_vectors = keyed_df.where(col("content").isNotNull()).groupBy(
        "content", "label", "embedding"
    )
    distinct_vectors = distinct_vectors.agg(
        F.min("vec_id").alias("first_id"), count("*").alias("copies")
    )
    nodes_df = assign_node_ids(
        distinct_vectors.withColumn("buckets", _hash_to_buckets(hashing))
    )

    members_df = _assign_buckets(nodes_df, hashing)
    candidates_df = materialize(
        nodes_df.select("node", "embedding", "copies").join(
            members_df.select("node").distinct(), "node"
        )
    )
    cliques_df = _find_cliques(
        candidates_df, members_df.where(col("homes") >= crowd_vectors), threshold
    )
    verified_df = _links_in_buckets(
        candidates_df,
        members_df,
        cliques_df.drop("copies"),
        hashing,
        threshold,
        block_vectors,
    )
    links_df = materialize(verified_df.unionByName(_links_in_cliques(cliques_df)))

    degrees_df = links_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    roots_df = with_roots(
        nodes_df.join(degrees_df, "node", "left"), connected_components(links_df)
    )
    roots_df = materialize(
        roots_df.select("content", "root", "first_id", "copies", "n_links")
    )
    components_df = join_null_safe(
        roots_df,
        roots_df.groupBy("root").agg(F.min("first_id").alias("smallest_id")),
        ["root"],
    )
    component_id = coalesce("smallest_id", "vec_id").cast("bigint")
    return keyed_df.join(components_df, "content", "left").select(
        "vec_id",
        (coalesce(col("copies") - 1, lit(0)) + coalesce("n_links", lit(0))).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _assign_buckets(nodes_df: DataFrame, hashing: CrossPolytopeHash) -> DataFrame:
    """Return one row per node and bucket in which it collides with another node, with an ``is_home`` flag.

    ``homes`` counts the nodes that have this home bucket, and ``host`` is the smallest of them. A bucket has a
    candidate pair only if a node other than ``host`` probes it, so all other probes are shuffled once and
    never materialized.
    """
    probes_df = nodes_df.select(
        "label", "node", posexplode("buckets").alias("probe", "bucket")
    )
    probes_df = probes_df.withColumn(
        "is_home", col("probe") % hashing.probes == 0
    ).drop("probe")
    bucket_stats_df = (
        probes_df.where("is_home")
        .groupBy(*_BUCKET)
        .agg(F.min("node").alias("host"), count("*").alias("homes"))
    )
    collisions_df = materialize(
        join_null_safe(probes_df, bucket_stats_df, _BUCKET).where(
            col("node") != col("host")
        )
    )
    representatives_df = collisions_df.withColumns(
        {"node": col("host"), "is_home": lit(True)}
    ).distinct()
    return collisions_df.unionByName(representatives_df)


def _find_cliques(
    nodes_df: DataFrame, hot_buckets_df: DataFrame, threshold: float
) -> DataFrame:
    """Find disjoint cliques in the hot buckets. Return each member's ``node``, ``copies`` and clique id (``crowd``)."""
    candidates_df = nodes_df.join(
        hot_buckets_df.groupBy("node").agg(F.min("host").alias("crowd")), "node"
    )
    candidates_df = materialize(
        candidates_df.select(
            "node", "copies", "crowd", _normalize_embedding().alias("direction")
        )
    )

    coords_df = candidates_df.select(
        "crowd", posexplode("direction").alias("axis", "value")
    )
    axis_sums_df = coords_df.groupBy("crowd", "axis").agg(F.sum("value").alias("total"))
    centroid = sort_array(collect_list(struct("axis", "total")))["total"]
    with_centroid_df = join_null_safe(
        candidates_df,
        axis_sums_df.groupBy("crowd").agg(centroid.alias("centre")),
        ["crowd"],
    )
    min_cosine = math.sqrt((1 + threshold) / 2) + _MARGIN
    in_clique = _dot("direction", "centre") > min_cosine * sqrt(
        _dot("centre", "centre")
    )
    return materialize(
        with_centroid_df.where(in_clique).select("node", "copies", "crowd")
    )


def _links_in_cliques(cliques_df: DataFrame) -> DataFrame:
    sizes_df = cliques_df.groupBy("crowd").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    n_links = col("rows") - col("copies")
    return join_null_safe(cliques_df, sizes_df, ["crowd"]).select(
        "node", "root", n_links.alias("n_links")
    )


def _links_in_buckets(
    nodes_df: DataFrame,
    members_df: DataFrame,
    cliques_df: DataFrame,
    hashing: CrossPolytopeHash,
    threshold: float,
    block_vectors: int,
) -> DataFrame:
    """Verify all candidate pairs except those within the same clique.

    Members of a bucket's largest clique are never anchors. The first set of tiles compares the home nodes
    outside that clique with all bucket members. The second compares the probe-only nodes outside that clique
    with the home nodes inside it.
    """
    members_df = members_df.select(
        *_BUCKET, "node", "is_home", lit(1).alias("load")
    ).join(cliques_df, "node", "left")
    clique_sizes_df = (
        members_df.where(col("crowd").isNotNull()).groupBy(*_BUCKET, "crowd").count()
    )
    largest_clique_df = clique_sizes_df.groupBy(*_BUCKET).agg(
        F.max(struct("count", "crowd"))["crowd"].alias("largest")
    )
    members_df = materialize(
        join_null_safe(members_df, largest_clique_df, _BUCKET, "left")
    )
    is_home = col("is_home")
    in_largest_clique = coalesce(col("crowd") == col("largest"), lit(False))

    group_id = coalesce("crowd", -1 - col("node")).alias("party")
    payloads_df = nodes_df.join(cliques_df, "node", "left").select(
        "node", "embedding", "copies", group_id
    )
    verify = partial(_verify, hashing=hashing, threshold=threshold)
    schema = "node bigint, root bigint, n_links bigint"

    def compare_with_anchors(df: DataFrame, is_anchor: Column) -> DataFrame:
        df = df.withColumn("is_anchor", is_anchor)
        return compare_in_tiles(df, _BUCKET, payloads_df, verify, schema, block_vectors)

    second_pass_df = members_df.where(
        col("largest").isNotNull() & (is_home == in_largest_clique)
    )
    return compare_with_anchors(members_df, is_home & ~in_largest_clique).union(
        compare_with_anchors(second_pass_df, ~in_largest_clique)
    )


def _dot(left: str, right: str) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def _normalize_embedding() -> Column:
    """Scale ``embedding`` to unit L2 norm."""

    def normalize_batch(vectors: pa.Array) -> pa.Array:
        scaled = (_to_scaled_matrix(vectors[i : i + 1])[0] for i in range(len(vectors)))
        return pa.array(
            [vector / np.linalg.norm(vector) for vector in scaled],
            pa.list_(pa.float64()),
        )

    return arrow_udf(normalize_batch, "array<double>")("embedding")


def _is_valid_vector() -> Column:
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def _content_key() -> Column:
    return struct(
        *(
            xxhash64(lit(half), "label", "embedding").alias(half)
            for half in ("high", "low")
        )
    )


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors into a float64 matrix, scaling each row by a power of two so squares cannot overflow."""
    values = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _hash_to_buckets(hashing: CrossPolytopeHash) -> Column:
    def hash_batch(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).to_numpy()
        width = hashing.tables * hashing.probes
        buckets = np.empty((len(vectors), width), np.int64)
        for length in np.unique(lengths):
            buckets[lengths == length] = hashing.buckets(
                _to_scaled_matrix(vectors.filter(lengths == length))
            ).reshape(-1, width)
        return pa.ListArray.from_arrays(
            np.arange(0, buckets.size + 1, width), buckets.ravel()
        )

    return arrow_udf(hash_batch, "array<bigint>")("embedding")


def _verify(tile: Tile, hashing: CrossPolytopeHash, threshold: float) -> pa.Table:
    """Verify a tile's pairs and return each linked node with its link count and its local component's smallest node."""
    vectors = _to_scaled_matrix(tile.members["embedding"])
    norms = np.linalg.norm(vectors, axis=1)
    cosines = (
        vectors[tile.left]
        @ vectors[tile.right].T
        / np.outer(norms[tile.left], norms[tile.right])
    )
    group_ids = tile.members["party"].to_numpy()
    left, right = tile.pairs(
        (cosines >= threshold) & (group_ids[tile.left, None] != group_ids[tile.right])
    )
    if len(left):
        left, right = _filter_first_collisions(
            left, right, hashing.buckets(vectors), tile.members["bucket"][0].as_py()
        )
    nodes = tile.members["node"].to_numpy()
    row_counts = tile.members["copies"].to_numpy()
    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, left, row_counts[right])
    np.add.at(n_links, right, row_counts[left])
    roots = nodes[local_connected_components(len(nodes), left, right)]
    is_linked = n_links > 0
    return pa.table(
        {
            "node": nodes[is_linked],
            "root": roots[is_linked],
            "n_links": n_links[is_linked],
        }
    )


def _filter_first_collisions(
    left: np.ndarray, right: np.ndarray, buckets: np.ndarray, current_bucket: int
) -> tuple[np.ndarray, ...]:
    """Keep the pairs that collide in ``current_bucket`` and in no lower bucket id, so each link is counted once."""
    is_home = (buckets[..., 0] == current_bucket).any(axis=1)
    collides = is_home[left] | is_home[right]
    left, right = left[collides], right[collides]
    for table in buckets.swapaxes(0, 1):
        if not len(left) or table.min() >= current_bucket:
            break
        collided_earlier = np.zeros(len(left), bool)
        for home_side, probe_side in ((left, right), (right, left)):
            home_buckets = table[home_side, 0]
            collided_earlier |= (home_buckets < current_bucket) & (
                table[probe_side] == home_buckets[:, None]
            ).any(axis=1)
        left = left[~collided_earlier]
        right = right[~collided_earlier]
    return left, right

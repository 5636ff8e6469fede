"""Tests for tiled comparison and embedding and MinHash deduplication against brute-force all-pairs references."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from spokehouse.llm import embedding_dedup, minhash_dedup, queries
from spokehouse.llm.embedding_dedup import (
    CrossPolytopeHash,
    hadamard_transform,
    link_similar_vectors,
)
from spokehouse.llm.minhash_dedup import (
    DartMinHash,
    WeightedSet,
    drop_near_duplicates,
    near_duplicate_classes,
)
from spokehouse.llm.tiles import compare_in_tiles
from spokehouse.plans.materialize import materialize
from tests.helpers import sort_rows, get_final_plan, settings
from tests.llm.corpus import (
    SCHEMAS,
    replace_random_words,
    find_connected_components,
    generate_text,
    read_rows,
    min_non_null,
    read_document_texts,
)


def test_tiles_cover_each_candidate_pair_once_with_bounded_size(spark, table):
    shapes = {
        0: (70, 0),
        1: (45, 20),
        2: (12, 90),
        3: (1, 60),
        4: (0, 9),
        5: (1, 0),
        6: (2, 1),
    }
    members = [
        (key, node, node < shape[0], 1)
        for key, shape in shapes.items()
        for node in range(sum(shape))
    ]
    members += [(7, *member[1:]) for member in members[-3:]]

    def list_pairs(tile):
        nodes, (left, right) = tile.members["node"].to_numpy(), tile.pairs(True)
        tile_metadata = {
            "bucket": tile.members["bucket"][0].as_py(),
            "size": len(nodes),
        }
        endpoints = {
            "low": np.minimum(nodes[left], nodes[right]),
            "high": np.maximum(nodes[left], nodes[right]),
        }
        return pa.table(
            {name: np.full(len(left), value) for name, value in tile_metadata.items()}
            | endpoints
        )

    members_df = table(
        "bucket bigint, node bigint, is_anchor boolean, load int", *members
    )
    schema = "bucket bigint, size bigint, low bigint, high bigint"
    pairs = compare_in_tiles(
        members_df, ["bucket"], spark.range(200).toDF("node"), list_pairs, schema, 10
    ).collect()
    all_pairs = [
        (key, *pair)
        for key, shape in shapes.items()
        for pair in combinations(range(sum(shape)), 2)
    ]
    expected = [
        (key, low, high) for key, low, high in all_pairs if low < shapes[key][0]
    ]
    assert sort_rows((pair.bucket, pair.low, pair.high) for pair in pairs) == sort_rows(
        expected
    )
    assert max(pair.size for pair in pairs) < 40


def make_vectors_at_cosine(vectors: np.ndarray, cosine: float, seed: int) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = np.random.default_rng(seed).normal(size=vectors.shape)
    orthogonal -= unit_vectors * (unit_vectors * orthogonal).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + (
        1 - cosine**2
    ) ** 0.5 * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def brute_force_components(rows: list[tuple]) -> list[tuple]:
    def normalize(vector, label):
        if (
            label is None
            or not vector
            or None in vector
            or not any(vector)
            or not np.isfinite(vector).all()
        ):
            return None
        return np.array(vector) / np.linalg.norm(vector)

    normalized = [
        ((label, len(vector or [])), normalize(vector, label))
        for _, vector, label in rows
    ]
    valid = [
        (i, group_key, vector)
        for i, (group_key, vector) in enumerate(normalized)
        if vector is not None
    ]
    adjacency = defaultdict(list)
    for (left, left_key, left_vector), (right, right_key, right_vector) in combinations(
        valid, 2
    ):
        if left_key == right_key and left_vector @ right_vector >= 0.93:
            adjacency[left].append(right)
            adjacency[right].append(left)
    min_ids = [
        min_non_null(rows[i][0] for i in component)
        for component in find_connected_components(len(rows), adjacency.__getitem__)
    ]
    assignments = (
        (row[0], len(adjacency[i]), min_ids[i]) for i, row in enumerate(rows)
    )
    return [
        (vec_id, degree, min_id, vec_id is not None and vec_id == min_id)
        for vec_id, degree, min_id in assignments
    ]


def test_fast_transform_matches_hadamard_matrix():
    transformed = np.eye(16)
    hadamard_transform(transformed)
    assert transformed.tolist() == [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]


@pytest.mark.parametrize("dimensions", [3, 64, 300])
def test_multiprobe_lsh_has_high_recall_at_threshold(dimensions):
    vectors = np.random.default_rng(1).normal(size=(1500, dimensions))
    left, right = (
        CrossPolytopeHash().buckets(batch)
        for batch in (vectors, make_vectors_at_cosine(vectors, 0.93, 2))
    )
    collisions = (left[..., :1] == right).any(axis=(1, 2)) | (
        right[..., :1] == left
    ).any(axis=(1, 2))
    assert (
        collisions.mean() > 0.99
        and collisions.mean() > (left[..., 0] == right[..., 0]).any(axis=1).mean()
    )


def test_embedding_components_match_brute_force(spark, corpus_dir):
    result_df = queries.embedding_components(spark, corpus_dir)
    assert (
        result_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    rows = read_rows(corpus_dir, "embeddings", "vec_id", "embedding", "label")
    assert sort_rows(result_df) == sort_rows(brute_force_components(rows))


@pytest.mark.parametrize("crowd_vectors", [3, 1000])
def test_counts_each_edge_once_in_dense_clusters_and_chains(table, crowd_vectors):
    centers = np.random.default_rng(3).normal(size=(40, 64))
    cluster = make_vectors_at_cosine(np.repeat(centers[:1], 90, axis=0), 0.99, 4)
    border_points = make_vectors_at_cosine(np.repeat(centers[:1], 8, axis=0), 0.975, 7)
    angles = np.arange(12)[:, None] * 0.22
    chain = np.cos(angles) * make_vectors_at_cosine(centers[1:2], 1, 0) + np.sin(
        angles
    ) * make_vectors_at_cosine(centers[1:2], 0, 5)
    near_misses = make_vectors_at_cosine(centers[2:], 0.929, 6)
    vectors = np.vstack(
        [
            centers,
            cluster,
            cluster[:5].repeat(8, axis=0),
            border_points,
            chain,
            near_misses,
        ]
    ).astype(np.float32)
    rows = [
        (1000 - i, vector, int(i % 17 == 0))
        for i, vector in enumerate(vectors.tolist())
    ]
    result_df = link_similar_vectors(
        table(SCHEMAS["embeddings"], *rows),
        block_vectors=25,
        crowd_vectors=crowd_vectors,
    )
    assert sort_rows(result_df) == sort_rows(brute_force_components(rows))


def test_bucket_assignment_prunes_probes_without_candidates(table):
    # Each node lists its home bucket, then one probe. Bucket 30 is only probed, and node 5 has a different label.
    rows = [
        (0, 1, [10, 30]),
        (0, 2, [10, 20]),
        (0, 3, [20, 30]),
        (0, 4, [40, 50]),
        (1, 5, [10, 20]),
    ]
    nodes_df = table("label int, node bigint, buckets array<bigint>", *rows)
    members_df = embedding_dedup._assign_buckets(
        nodes_df, CrossPolytopeHash(tables=1, probes=2)
    )
    expected = [(10, 1, True, 2), (10, 2, True, 2), (20, 2, False, 1), (20, 3, True, 1)]
    assert sort_rows(
        members_df.select("bucket", "node", "is_home", "homes")
    ) == sort_rows(expected)


def test_links_dense_cluster_without_pairwise_comparison(spark):
    def fail_if_called(tile, **_):
        raise AssertionError("A tile was compared")

    near_duplicates = make_vectors_at_cosine(np.ones((3000, 64)), 0.99, 1).tolist()
    df = spark.createDataFrame(
        pa.table(
            {"vec_id": range(3000), "embedding": near_duplicates, "label": [1] * 3000}
        )
    )
    with mock.patch.object(embedding_dedup, "_verify", fail_if_called):
        assert sort_rows(
            link_similar_vectors(df).select("n_links", "component_id").distinct()
        ) == [(2999, 0)]


def brute_force_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    def count_shingles(text: str) -> Counter:
        lowercased = text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
        return Counter(
            [tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))]
            if words
            else [text]
        )

    shingle_counts = [count_shingles(text or "") for _, text in rows]
    totals = [counts.total() for counts in shingle_counts]
    inverted_index = defaultdict(dict)
    for i, counts in enumerate(shingle_counts):
        for shingle, count in counts.items():
            inverted_index[shingle][i] = count

    def find_neighbours(i: int) -> list[int]:
        overlaps = Counter()
        for shingle, count in shingle_counts[i].items():
            for j, other_count in inverted_index[shingle].items():
                overlaps[j] += min(count, other_count)
        return [
            j
            for j, overlap in overlaps.items()
            if 5 * overlap >= 4 * (totals[i] + totals[j] - overlap)
        ]

    components = find_connected_components(len(rows), find_neighbours)
    assignments = (
        (doc_id, min_non_null(rows[i][0] for i in component), len(component))
        for (doc_id, _), component in zip(rows, components)
    )
    return [
        (doc_id, min_id, size, doc_id is not None and doc_id == min_id)
        for doc_id, min_id, size in assignments
    ]


@pytest.mark.parametrize(
    ("elements", "heaviest"), [(1, 9), (6, 1000), (400, 4), (30_000, 2)]
)
def test_signature_match_rate_approximates_weighted_jaccard(elements, heaviest):
    rng = np.random.default_rng(elements)
    element_ids = rng.integers(0, 2**63, elements).astype(np.uint64)
    weights_a, weights_b = rng.integers(1, heaviest + 1, (2, elements))
    minhash = DartMinHash(bands=500, band_width=4)
    sets = [
        WeightedSet(element_ids, weights_a),
        WeightedSet(element_ids, weights_b + 1),
    ]
    signatures = minhash.signatures(sets)
    similarity = (
        np.minimum(weights_a, weights_b + 1).sum()
        / np.maximum(weights_a, weights_b + 1).sum()
    )
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        similarity, abs=0.04
    )
    assert (minhash.signatures(sets[1:])[0] == signatures[1]).all()


def test_document_clusters_match_brute_force(spark, corpus_dir):
    assert sort_rows(queries.document_classes(spark, corpus_dir)) == sort_rows(
        brute_force_duplicate_groups(read_document_texts(corpus_dir))
    )


def test_preserves_near_threshold_edges_in_dense_cluster(docs):
    base = generate_text(150, 1)
    repeated = "one two three four five six "
    variants = [replace_random_words(base, 2 + seed % 4, seed) for seed in range(60)]
    near_duplicates = [
        replace_random_words(text, 1, 100 + seed)
        for seed, text in enumerate(variants[::3])
    ]
    forty_shingles, fifty_shingles = (
        " ".join(f"w{i}" for i in range(count + 4)) for count in (40, 50)
    )
    rows = list(
        enumerate(
            [
                *variants,
                *near_duplicates,
                *variants[:1] * 30,
                repeated * 10,
                repeated * 11,
                repeated * 30,
                forty_shingles,
                fifty_shingles,
            ]
        )
    )
    expected = brute_force_duplicate_groups(rows)
    assert sort_rows(
        near_duplicate_classes(docs(*rows), block_bytes=8 * 4096)
    ) == sort_rows(expected)
    assert [size for _, _, size, _ in expected[-5:]] == [2, 2, 1, 2, 2]


def make_unique_text(text_id: int, num_words: int) -> str:
    return " ".join(f"d{text_id}w{i}" for i in range(num_words))


def test_clusters_templated_pages_without_all_pairs_comparison(spark, docs):
    template = make_unique_text(9999, 204)
    comparison_count = spark.sparkContext.accumulator(0)
    original_verify = minhash_dedup._verify

    def count_and_verify(tile, **options):
        comparison_count.add(len(tile.left) * len(tile.right))
        return original_verify(tile, **options)

    # Two pages match if they have at most 50 unique words combined, so pages with 30 are exactly at the threshold.
    pages = [
        f"{template} {make_unique_text(page_id, 20 + page_id % 50)}"
        for page_id in range(400)
    ]
    rows = list(enumerate([*pages, *(f"{page} again" for page in pages[::7])]))
    with mock.patch.object(minhash_dedup, "_verify", count_and_verify):
        actual = sort_rows(near_duplicate_classes(docs(*rows), block_bytes=4 * 4096))
    assert actual == sort_rows(brute_force_duplicate_groups(rows))
    assert 0 < comparison_count.value < 40 * len(rows)


def test_preserves_non_pivot_edges_in_hot_buckets(docs):
    # The texts have almost no unique shingles, so few are pruned. They match by sharing two of three passages.
    template = make_unique_text(9999, 150)
    passages = [make_unique_text(passage_id, 14) for passage_id in range(60)]
    samples = [
        np.random.default_rng(seed).choice(60, 3, replace=False) for seed in range(120)
    ]
    rows = list(
        enumerate(
            " ".join([template, *(passages[i] for i in sorted(sample))])
            for sample in samples
        )
    )
    expected = brute_force_duplicate_groups(rows)
    assert sort_rows(
        near_duplicate_classes(docs(*rows), block_bytes=2 * 4096)
    ) == sort_rows(expected)
    assert len({size for _, _, size, _ in expected}) > 2


def test_block_sized_near_duplicates_form_one_cluster(docs):
    docs_df = docs(
        *(
            (seed, replace_random_words(generate_text(1000, 1), 1, seed))
            for seed in range(20)
        )
    )
    assert (
        sort_rows(
            near_duplicate_classes(docs_df, block_bytes=4096).select(
                "class_id", "class_size"
            )
        )
        == [(0, 20)] * 20
    )


def count_text_shuffles(plan) -> int:
    child_shuffles = sum(
        count_text_shuffles(plan.children().apply(i))
        for i in range(plan.children().size())
    )
    return child_shuffles + (
        plan.nodeName() == "Exchange" and "text" in list(plan.schema().fieldNames())
    )


def test_keeps_one_row_per_cluster_and_shuffles_text_once(spark, docs):
    base_text = generate_text(100, 1)
    unique_text = generate_text(100, 2)
    null_id_text = generate_text(100, 3)
    rows = [
        (5, base_text),
        (3, replace_random_words(base_text, 1, 1)),
        (3, replace_random_words(base_text, 1, 1)),
        (None, base_text),
        (5, unique_text),
    ]
    rows += [(None, null_id_text), (None, null_id_text), (8, None), (9, "")]
    deduped_df = drop_near_duplicates(materialize(docs(*rows)))
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        assert sort_rows(deduped_df) == sort_rows(
            [rows[1], (5, unique_text), (None, null_id_text), (8, None)]
        )
        assert (
            count_text_shuffles(deduped_df._jdf.queryExecution().executedPlan()) == 1
        ), get_final_plan(deduped_df)

"""Test the reusable operators against brute-force reference implementations."""

import math
import operator
import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import combinations_with_replacement
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dense_rank,
    desc,
    expr,
    first,
    lag,
    last,
    lead,
    rank,
    spark_partition_id,
)

from spokehouse.functions.money import mean_price
from spokehouse.operators import running
from spokehouse.operators.as_of import as_of_join
from spokehouse.operators.claims import find_losing_claimants
from spokehouse.operators.components import connected_components
from spokehouse.operators.constraints import ConstraintViolation
from spokehouse.operators.dedupe import find_duplicates
from spokehouse.operators.modify import delete_rows, merge_rows, update_rows
from spokehouse.operators.ordering import (
    TOP_K_ROWS,
    paginate,
    top_percent,
    with_global_row_number,
)
from spokehouse.operators.python_steps import (
    pandas_step,
    apply_per_batch,
    apply_per_group,
)
from spokehouse.operators.quantified import compare_any_all
from spokehouse.operators.ranking import nth_highest, nth_per_group, top_per_group
from spokehouse.plans.slices import MIN_ROWS_SETTING, SLICE_COLUMN, slice_hot_keys
from spokehouse.sources.tables import read_table
from tests.helpers import sort_rows, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.fixture
def skewed(table):
    """Return skewed data: about half the rows have key 1, a quarter have a null key, and ``sparse`` is mostly null."""
    rng = random.Random(3)
    rows = [
        (rng.choice([1, 1, None, rng.randrange(2, 40)]), position, rng.randrange(-5, 9))
        + (position if rng.random() < 0.01 else None,)
        for position in range(1500)
    ]
    return table(
        "key int, place int, value bigint, sparse int", *rng.sample(rows, len(rows))
    )


def test_hot_keys_are_split_into_balanced_contiguous_slices(skewed):
    slices = (
        slice_hot_keys(skewed, ["key"], ["place"])
        .where("key = 1")
        .groupBy(SLICE_COLUMN)
    )
    slice_stats = sorted(
        slices.agg(F.min("place"), F.max("place"), count("*")).collect()
    )
    assert len(slice_stats) >= 6
    assert all(
        previous[2] < current[1]
        for previous, current in zip(slice_stats, slice_stats[1:])
    )
    assert max(stats[3] for stats in slice_stats) < 1500 / 8


def test_uniformly_distributed_keys_are_not_sliced(skewed):
    assert slice_hot_keys(skewed, ["place"], ["value"]) is None


@pytest.mark.parametrize("kept", ["true", "place % 97 = 0"])
def test_running_functions_match_native_window_functions(skewed, kept):
    window = Window.partitionBy("key").orderBy("place")
    pairs = {
        "total": (running.running_sum("sparse"), F.sum("sparse").over(window)),
        "peak": (running.running_max("sparse"), F.max("sparse").over(window)),
        "whole": (
            running.key_total("value"),
            F.sum("value").over(Window.partitionBy("key")),
        ),
        "first": (running.first_value("sparse"), first("sparse").over(window)),
        "filled": (running.last_non_null("sparse"), last("sparse", True).over(window)),
        "before": (running.previous_value("sparse"), lag("sparse").over(window)),
        "after": (running.next_value("value"), lead("value").over(window)),
        "recent": (
            running.moving_mean("value", 4),
            avg("value").over(window.rowsBetween(-3, 0)),
        ),
    }
    keyed_window = running.KeyedWindow.of(skewed, ["key"], ["place"]).where(expr(kept))
    actual_df = keyed_window.with_columns(
        **{name: pair[0] for name, pair in pairs.items()}
    ).rows
    assert sort_rows(actual_df) == sort_rows(
        skewed.where(kept).withColumns({name: pair[1] for name, pair in pairs.items()})
    )


def test_global_row_numbers_are_consecutive_across_partitions(spark, skewed):
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = with_global_row_number(
            skewed, [desc("value"), "place"], "position"
        )
        assert numbered_df.rdd.getNumPartitions() > 1
        rows = numbered_df.collect()
    assert [row.position for row in rows] == list(range(1, 1501))
    assert rows == sorted(rows, key=lambda row: (-row.value, row.place))


@pytest.mark.parametrize("first_page", [1, 3, TOP_K_ROWS // 7 + 5, 215, 900])
def test_pagination_has_no_overlaps_or_gaps(skewed, first_page):
    places = [row.place for row in skewed.orderBy("value", "place").collect()]
    expected = [
        (index // 7 + 1, index + 1, place) for index, place in enumerate(places)
    ]
    pages_df = paginate(skewed, ["value", "place"], first_page, 2, 7).select(
        "page_no", "sort_position", "place"
    )
    assert list(map(tuple, pages_df.collect())) == expected[(first_page - 1) * 7 :][:14]


@pytest.mark.parametrize("column", ["value", "sparse"])
@pytest.mark.parametrize(
    ("percent", "descending"),
    [(0, False), (0.1, False), (7, True), (99.5, False), (100, True)],
)
def test_top_percent_is_exact(skewed, column, percent, descending):
    sorted_rows = skewed.orderBy(
        desc(column) if descending else column, "place"
    ).collect()
    expected_count = math.ceil(Fraction(str(percent)) * 15)
    assert (
        top_percent(skewed, column, percent, ["place"], descending).collect()
        == sorted_rows[:expected_count]
    )


def test_top_percent_rounds_row_count_up(spark):
    assert top_percent(spark.range(321), "id", 5, ties=[]).count() == 17


@pytest.mark.parametrize("n", [1, 3])
def test_ranking_matches_native_rank_and_dense_rank(skewed, n):
    desc_window = Window.partitionBy("key").orderBy(desc("value"))
    rank_df, dense_rank_df = (
        skewed.withColumn("rank", rank_fn().over(desc_window))
        for rank_fn in (rank, dense_rank)
    )
    assert sort_rows(top_per_group(skewed, ["key"], "value", n, "rank")) == sort_rows(
        rank_df.where(f"rank <= {n}")
    )
    assert sort_rows(nth_per_group(skewed, ["key"], "value", n, "rank")) == sort_rows(
        dense_rank_df.where(f"rank = {n}")
    )


def test_second_highest_is_null_when_values_are_tied(table):
    assert sort_rows(nth_highest(table("v int", (5,), (5,), (None,)), "v", 2)) == [
        (None,)
    ]


def test_find_duplicates_returns_all_but_first_row_per_key(table):
    people_df = table(
        "id int, name string", *enumerate(["a", None, "a", "b", None, None, "c"], 1)
    )
    assert sort_rows(
        find_duplicates(people_df, ["name"], "id", "original").drop("name")
    ) == [(3, 1), (5, 2), (6, 2)]


def test_mean_price_is_rounded_only_once(table):
    cases = [
        (Decimal("0.01"), 2),
        (Decimal("-0.01"), 2),
        (Decimal("4999.99"), 1_000_000),
        (Decimal("10"), 3),
    ]
    means_df = table("total decimal(20,2), n bigint", *cases).select(
        mean_price(col("total"), col("n"))
    )
    expected = [
        (total / n).quantize(Decimal("0.01"), ROUND_HALF_UP) for total, n in cases
    ]
    assert [row[0] for row in means_df.collect()] == expected


_COMPARISONS = {
    ">": operator.gt,
    ">=": operator.ge,
    "<": operator.lt,
    "<=": operator.le,
}
_COMPARISONS |= {"=": operator.eq, "<>": operator.ne}


def _evaluate_any_and_all(comparison, left, right_values):
    results = [
        None if None in (left, right) else _COMPARISONS[comparison](left, right)
        for right in right_values
    ]
    has_null = None in results
    return True in results or (None if has_null else False), False not in results and (
        None if has_null else True
    )


@pytest.mark.parametrize("comparison", _COMPARISONS)
def test_any_and_all_follow_three_valued_logic(table, comparison):
    groups = [
        group
        for size in range(4)
        for group in combinations_with_replacement([None, 1, 3], size)
    ]
    left_rows = [
        (key, left) for key in range(len(groups)) for left in (None, 0, 1, 2, 3, 4)
    ]
    right_df = table(
        "key int, v int",
        (None, 1),
        *((key, v) for key, group in enumerate(groups) for v in group),
    )
    actual_df = compare_any_all(
        table("key int, v int", (None, 1), *left_rows),
        right_df,
        ["key"],
        "v",
        comparison,
    )
    expected = [
        (key, left, *_evaluate_any_and_all(comparison, left, groups[key]))
        for key, left in left_rows
    ]
    assert sort_rows(actual_df) == sort_rows([(None, 1, False, True), *expected])


def test_not_in_matches_no_rows_when_subquery_contains_null(table):
    actual_df = compare_any_all(
        table("v int", (1,), (2,)), table("v int", (1,), (None,)), [], "v", "<>"
    )
    assert sort_rows(actual_df.select("v", "all")) == [(1, False), (2, None)]


def _get_ancestor_chain(parents, node):
    chain = [node]
    while parents[chain[-1]] in parents and parents[chain[-1]] not in chain:
        chain.append(parents[chain[-1]])
    return chain


HIERARCHIES = {
    "long_chain": {node: node + 1 for node in range(130)},
    "long_ring_with_tail": {node: (node * 7 + 1) % 36 for node in range(36)}
    | {n: n - 1 for n in range(36, 41)},
    "one_ring": {node: (node + 1) % 23 for node in range(23)},
    "random": {
        node: random.Random(node).choice([None, *range(90)]) for node in range(80)
    },
}


@pytest.mark.parametrize("block_claims", [150, 10_000])
def test_claim_resolution_matches_sequential_processing(table, block_claims):
    rng = random.Random(5)
    requests = {
        claimant: {1000 + claimant, 1002 + claimant} for claimant in range(0, 400, 2)
    }
    requests |= {
        claimant: set(rng.sample(range(120), 3)) for claimant in range(1, 200, 2)
    }
    allocated, expected_losers = set(), []
    for claimant, items in sorted(requests.items()):
        expected_losers += [(claimant,)] if allocated & items else []
        allocated |= set() if allocated & items else items
    claims_df = table(
        "who bigint, what int",
        *(
            (claimant_id, item)
            for claimant_id, items in requests.items()
            for item in items
        ),
    )
    assert sort_rows(
        find_losing_claimants(claims_df, "who", "what", block_claims)
    ) == sort_rows(expected_losers)


def test_update_uses_original_values_and_delete_skips_null_predicates(table):
    df = table("a int, b int", (1, 2), (5, 6), (None, 7))
    assert sort_rows(update_rows(df, col("a") < 3, {"a": col("b"), "b": col("a")})) == [
        (2, 1),
        (5, 6),
        (None, 7),
    ]
    assert sort_rows(delete_rows(df, col("a") < 3)) == [(5, 6), (None, 7)]


def test_merge_rejects_duplicate_source_keys(table):
    with pytest.raises(ConstraintViolation):
        merge_rows(
            table("k int, v int", (1, 1)),
            table("k int, v int", (2, 1), (2, 2)),
            ["k"],
            {},
            {},
        )


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_python_steps_receive_complete_groups_at_any_batch_size(
    spark, skewed, batch_rows
):
    def double_values(pdf):
        return pdf[["key", "place"]].assign(value=pdf["value"] * 2)

    def summarize(group):
        assert group["place"].is_monotonic_increasing
        return group.head(1).assign(value=group["value"].sum())

    schema = "key int, place int, value bigint"
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        doubled_df = apply_per_batch(skewed, pandas_step(double_values, schema))
        summaries = sort_rows(
            apply_per_group(
                doubled_df, ["key"], pandas_step(summarize, schema), ["place"]
            )
        )
    assert summaries == sort_rows(
        skewed.groupBy("key").agg(F.min("place"), F.sum("value") * 2)
    )


def test_separate_chains_of_claims_are_walked_in_several_tasks(spark):
    chains_df = spark.range(20 * 60).selectExpr(
        "id AS who", "explode(array(id, id + 1)) AS link", "id DIV 60 AS chain"
    )
    claims_df = chains_df.selectExpr("who", "link + chain AS what")
    partition_counts = []
    map_in_arrow = type(claims_df).mapInArrow

    def map_in_arrow_spy(df, *args):
        partition_counts.append(df.select(spark_partition_id()).distinct().count())
        return map_in_arrow(df, *args)

    with mock.patch.object(type(claims_df), "mapInArrow", map_in_arrow_spy):
        assert sort_rows(find_losing_claimants(claims_df, "who", "what")) == sort_rows(
            (claimant,) for claimant in range(1, 20 * 60, 2)
        )
    assert len(partition_counts) == 1 and partition_counts[0] > 3


def test_claim_chains_are_distributed_even_below_slicing_threshold(spark):
    with settings(spark, {MIN_ROWS_SETTING: 20_000}):
        test_separate_chains_of_claims_are_walked_in_several_tasks(spark)


def test_connected_components_are_labeled_by_minimum_node_id(table):
    nodes = random.Random(5).sample(range(1000), 300)
    components = [nodes[:200], nodes[200:298], nodes[298:]]
    edges = [
        edge for component in components for edge in zip(component, component[1:])
    ] + [(1001, 1001), (nodes[1], nodes[0])]
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    assert sort_rows(
        connected_components(table("node bigint, root bigint", *edges))
    ) == sort_rows(expected)


def test_as_of_join_returns_latest_value_at_or_before_each_time(table):
    history = {("a", 10): 1, ("a", 30): 3, ("a", 31): 4, ("b", 20): 2, ("c", 0): 9}
    rows = [(key, time) for key in ("a", "a", "b", "d") for time in range(0, 60, 2)]

    def get_value_as_of(key: str, time: int) -> int | None:
        return next(
            (history[key, ts] for ts in range(time, -1, -1) if (key, ts) in history),
            None,
        )

    expected = [(*row, get_value_as_of(*row)) for row in rows]
    versions_df = table(
        "key string, time int, value int",
        *((*version_key, value) for version_key, value in history.items()),
    )
    assert sort_rows(
        as_of_join(
            table("key string, time int", *rows), versions_df, ["key"], "time", "value"
        )
    ) == sort_rows(expected)

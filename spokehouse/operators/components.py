"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from spokehouse.operators.joins import join_null_safe
from spokehouse.plans.materialize import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (``node``, ``root``) edges, return each connected node with its component's smallest node as ``root``.

    The smallest node of a component has no output row. Alternates large-star and small-star steps (Kiveris
    et al., 2014), which never increases the edge count and in practice takes a logarithmic number of iterations.
    """
    edges = materialize(_normalize_edges(edges))
    while not _is_star_forest(edges):
        min_roots = _get_min_roots(edges).withColumnRenamed("node", "root")
        large_star = join_null_safe(edges, min_roots, ["root"], "left").select(
            "node", coalesce("lowest", "root").alias("root")
        )
        neighbors = join_null_safe(large_star, _get_min_roots(large_star), ["node"])
        relinked_node = when(col("root") == col("lowest"), col("node")).otherwise(
            col("root")
        )
        edges = materialize(
            neighbors.select(
                relinked_node.alias("node"), col("lowest").alias("root")
            ).distinct()
        )
    return edges


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("node", "root").alias("node"), least("node", "root").alias(
        "root"
    )
    return edges.where(col("node") != col("root")).select(*endpoints).distinct()


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a root has exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("degree")
    )
    return degrees.where("has_root = 1 AND degree > 1").count() == 0


def with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component ``root`` of each row's ``node``. An isolated node is its own root."""
    return df.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )

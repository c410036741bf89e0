"""Distributed connected components using iterative graph contraction."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from pulselake.llm.lookup import Lookup, materialize


def relabel_by_component(
    nodes: DataFrame, edges: DataFrame, spread_by: str
) -> DataFrame:
    """Assign the same ``label`` to all rows of ``nodes`` in the same connected component.

    ``edges`` holds pairs of labels in the long columns ``a`` and ``b``. Each iteration maps every
    label to the lowest-ranked among itself and its neighbours, then drops the resulting self-loops.
    Two iterations with the same ordering contract any star. The ordering is then re-randomised, so
    the expected number of iterations is logarithmic in the graph size (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). ``spread_by`` names a column that
    distinguishes rows with the same label.
    """
    edges = materialize(edges.filter(col("a") != col("b")))
    for step in count():
        if edges.isEmpty():
            return nodes
        endpoints = explode(array("a", "b"))
        neighbours = edges.withColumn("label", endpoints).withColumn(
            "neighbour", endpoints
        )
        sort_key = (
            xxhash64("neighbour", lit(step // 2)) if step >= 2 else col("neighbour")
        )
        mapping = Lookup(
            neighbours.groupBy("label").agg(
                min_by("neighbour", sort_key).alias("_name")
            )
        )
        nodes = materialize(_apply_label_mapping(nodes, "label", mapping, spread_by))
        edges = edges.withColumn("link", xxhash64("a", "b"))
        edges = _apply_label_mapping(
            _apply_label_mapping(edges, "a", mapping, "link"), "b", mapping, "link"
        )
        edges = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        edges = materialize(edges.filter(col("a") != col("b")).distinct())


def _apply_label_mapping(
    df: DataFrame, column: str, mapping: Lookup, spread_by: str
) -> DataFrame:
    joined = mapping.join(df, column, "left", spread_by)
    return joined.withColumn(column, coalesce("_name", column)).drop("_name")

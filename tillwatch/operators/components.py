"""Connected components by randomised contraction.

In each iteration every node selects the neighbour with the smallest hash, itself included, and is
mapped to that neighbour's own selection. Edges are then remapped to the resulting groups. The node
count shrinks by a constant factor per iteration regardless of topology, so even long chains
converge quickly. Based on Bögeholz, Brand and Todor, "In-database connected component analysis",
ICDE 2020.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tillwatch.operators.joins import lookup
from tillwatch.workspace import stash


def with_component(nodes: DataFrame, edges: DataFrame, node: str) -> DataFrame:
    """Add ``component``, the id of a representative node of each connected component.

    ``edges`` has the 64-bit node ids ``a`` and ``b``. An isolated node is its own component.
    """
    mappings = []
    edges = stash(_normalise_edges(edges))
    while not edges.isEmpty():
        representatives = _choose_groups(edges, seed=len(mappings))
        mapping = stash(_remap_nodes(representatives, "group", representatives))
        mappings.append(mapping)
        edges = stash(
            _normalise_edges(
                _remap_nodes(_remap_nodes(edges, "a", mapping), "b", mapping)
            )
        )

    labelled = nodes.withColumn("component", col(node))
    if not mappings:
        return labelled
    # Compose the mappings in reverse order so the smallest tables are joined first.
    composed_mapping = mappings.pop()
    while mappings:
        composed_mapping = _remap_nodes(mappings.pop(), "group", composed_mapping)
    return stash(_remap_nodes(labelled, "component", composed_mapping))


def _normalise_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.where(col("a") != col("b")).select(*endpoints).distinct()


def _choose_groups(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        # For a fixed seed this hash permutes the 64-bit integers, so there are no ties.
        return xxhash64(lit(seed), column)

    min_hash_node = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    return (
        edges.select(
            explode(array("a", "b")).alias("member"), min_hash_node.alias("better")
        )
        .groupBy("member")
        .agg(min_by("better", hash_node("better")).alias("group"))
    )


def _remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace node ids in ``column`` with their group ids, leaving unmapped nodes unchanged."""
    group_lookup = mapping.select(
        col("member").alias(column), col("group").alias("_group")
    )
    joined = lookup(df, group_lookup, [column])
    return joined.withColumn(column, coalesce("_group", column)).drop("_group")

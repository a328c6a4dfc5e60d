"""Near-duplicate clustering using an exact Jaccard similarity self-join on word shingles.

The join uses prefix filtering: two sets can be similar only if their *prefixes*, the rarest few
tokens of each, overlap.

1. Documents with the same profile, such as exact duplicates, are collapsed into a single *node*.
2. Nodes are joined on prefix tokens. Each token is assigned to a bucket (``home``), keyed by the
   smallest node with that token in its prefix, so a set is shuffled per bucket, not per token.
3. Buckets are split into *tiles* of bounded size to spread large clusters across many tasks.
4. Each tile filters and verifies its candidate pairs and emits one row per linked node. The full
   list of pairs is never materialized.
5. Connected components are computed on the executors by graph contraction.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    when,
    zeroifnull,
)

from tillwatch.llm.prefix_filter import link_tile
from tillwatch.llm.selection import filter_by_decisions, dedup_priority, row_key
from tillwatch.llm.shingles import build_shingle_sets
from tillwatch.llm.tasks import map_groups
from tillwatch.operators.components import with_component
from tillwatch.operators.joins import lookup
from tillwatch.workspace import stash

# Approximate number of sets on each side of a tile. Large sets are weighted as multiple sets.
SETS_PER_TILE = 128
_TOKENS_PER_SET = 4096


def jaccard_join(
    docs: DataFrame, width: int = 5, percent: int = 80, tile_sets: int = SETS_PER_TILE
) -> DataFrame:
    """Link documents whose ``width``-word shingle sets have Jaccard similarity >= ``percent`` %.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component, including the document's own), ``n_links`` (the number of other similar rows),
    ``is_first`` (whether the row is the component's representative) and ``row_key``. A text with no
    words has no shingles and no links. Rows with duplicate ids are compared by text like any
    others, and null ids sort last. Shingles are compared by their 56-bit hashes. ``tile_sets``
    never affects the result.
    """
    if width < 1 or not 1 <= percent <= 100:
        raise ValueError(
            f"need width >= 1 and percent in 1..100, got {width} and {percent}"
        )
    shingle_sets_df = stash(build_shingle_sets(docs, width, percent))
    nodes_df = stash(_build_nodes(shingle_sets_df))
    tiles_df = _assign_tiles(
        _assign_prefix_buckets(nodes_df, percent), nodes_df, tile_sets
    )
    verify_tile = partial(link_tile, percent=percent)
    links_df = stash(
        map_groups(
            tiles_df, ["home", "tile"], verify_tile, "node long, root long, links long"
        )
    )

    profiles_df = shingle_sets_df.drop("shared")
    matched_df = lookup(
        profiles_df.where("profile IS NOT NULL"),
        _find_duplicate_groups(nodes_df, links_df, percent),
        ["profile"],
    )
    representative = coalesce("first", dedup_priority())
    return matched_df.unionByName(
        profiles_df.where("profile IS NULL"), allowMissingColumns=True
    ).select(
        "doc_id",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        (representative == dedup_priority()).alias("is_first"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per component and preserving all columns."""
    duplicates_df = jaccard_join(docs, width, percent).where("n_links > 0")
    return filter_by_decisions(
        docs, duplicates_df.withColumnRenamed("is_first", "stays"), row_key()
    )


def _build_nodes(shingle_sets_df: DataFrame) -> DataFrame:
    return (
        shingle_sets_df.where("profile IS NOT NULL")
        .groupBy("profile", "n_shingles")
        .agg(
            count("*").alias("copies"),
            F.min(dedup_priority()).alias("first"),
            first("shared").alias("shared"),
        )
        .withColumns(
            {"n_shared": size("shared"), "node": monotonically_increasing_id()}
        )
    )


def _prefix_length(numerator: int, denominator: int) -> Column:
    """Return the length of the ``shared`` prefix guaranteed to contain a matching token.

    Assumes the overlap is at least ``numerator / denominator`` of the set.
    """
    min_overlap = expr(
        f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}"
    )
    return (col("n_shared") - min_overlap + 1).cast("int")


def _assign_prefix_buckets(nodes_df: DataFrame, percent: int) -> DataFrame:
    """Return the positions of the prefix tokens used as join keys for each bucket and node.

    The overlap is a larger fraction of a pair's smaller set, so the ``indexed`` prefix can be
    shorter than the ``probing`` prefix.
    """
    postings_df = nodes_df.select(
        "node",
        (1 + col("n_shared") / _TOKENS_PER_SET).alias("weight"),
        _prefix_length(2 * percent, 100 + percent).alias("n_indexed"),
        posexplode(F.slice("shared", 1, _prefix_length(percent, 100))).alias(
            "place", "token"
        ),
    )
    is_indexed = col("place") < col("n_indexed")
    token_buckets_df = (
        postings_df.groupBy("token")
        .agg(
            F.min("node").alias("home"),
            ((count("*") > 1) & F.max(is_indexed)).alias("joins"),
        )
        .where("joins")
    )
    return (
        lookup(postings_df, token_buckets_df, ["token"], "inner")
        .groupBy("home", "node", "weight")
        .agg(
            sort_array(collect_list("place")).alias("probing"),
            collect_list(when(is_indexed, col("place"))).alias("indexed"),
        )
    )


def _assign_tiles(
    bucket_members_df: DataFrame, nodes_df: DataFrame, tile_sets: int
) -> DataFrame:
    """Split each bucket into a tile grid. Each set is indexed in one row and probes one column."""
    bucket_members_df = stash(bucket_members_df)
    tile_fraction = least(col("weight") / tile_sets, lit(0.5)).cast("decimal(10, 9)")
    grid_sizes_df = bucket_members_df.groupBy("home").agg(
        ceil(F.sum(when(size("indexed") > 0, tile_fraction)))
        .cast("long")
        .alias("n_rows"),
        ceil(F.sum(tile_fraction)).cast("long").alias("n_columns"),
    )
    row_tiles_expr = (
        "if(size(indexed) > 0, sequence(row_start, row_start + n_columns - 1), array())"
    )
    column_tiles_expr = "sequence(own_column, n_rows * n_columns - 1, n_columns)"
    assignments_df = (
        lookup(bucket_members_df, grid_sizes_df, ["home"], "inner")
        .selectExpr(
            "*",
            "pmod(xxhash64(node), n_rows) * n_columns AS row_start",
            "pmod(xxhash64(node), n_columns) AS own_column",
        )
        .selectExpr(
            "*", f"explode(array_union({row_tiles_expr}, {column_tiles_expr})) AS tile"
        )
        .selectExpr(
            "home",
            "tile",
            "node",
            "if(tile - tile % n_columns = row_start, indexed, array()) AS indexed",
            "if(tile % n_columns = own_column, probing, array()) AS probing",
        )
    )
    return lookup(
        assignments_df,
        nodes_df.select("node", "n_shingles", "copies", "shared"),
        ["node"],
        "inner",
    )


def _find_duplicate_groups(
    nodes_df: DataFrame, links_df: DataFrame, percent: int
) -> DataFrame:
    """Return ``n_links`` and the component representative (``first``) for each linked profile."""
    # Two documents with the same profile overlap only in that profile's shared tokens.
    intra_node_links = expr(
        f"if(100L * n_shared >= {percent} * (2 * n_shingles - n_shared), copies - 1, 0)"
    )
    inter_node_links_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    linked_df = (
        nodes_df.join(inter_node_links_df, "node", "left")
        .select(
            "node",
            "profile",
            "first",
            (intra_node_links + zeroifnull("links")).alias("n_links"),
        )
        .where("n_links > 0")
    )
    components_df = with_component(
        linked_df, links_df.selectExpr("node AS a", "root AS b"), "node"
    )
    representatives_df = components_df.groupBy("component").agg(
        F.min("first").alias("first")
    )
    return lookup(
        components_df.drop("first", "node"), representatives_df, ["component"], "inner"
    ).drop("component")

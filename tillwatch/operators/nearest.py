"""Exact k-nearest-neighbour search from cardholder homes to terminals, with no distance limit.

A branch-and-bound search traverses a bounding-box tree for all homes at once, one level per step.
Each box is subdivided within its own bounds, so the tree adapts to local terminal density.

The search makes two passes. The first greedily descends to a single leaf, whose terminals give an
upper bound on the search distance. The second visits every box within that bound, typically one per
level. Query points are repartitioned at every step: their rows are so small that Spark, which sizes
tasks by bytes, would otherwise run all the comparisons in a few tasks.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    floor,
    get,
    inline,
    least,
    lit,
    min_by,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from tillwatch.functions import geometry
from tillwatch.functions.geometry import box_from_columns, point_from_columns
from tillwatch.functions.numbers import null_to_zero
from tillwatch.operators.joins import BROADCAST_ROWS, lookup, repartition_by
from tillwatch.operators.keys import top_per_group
from tillwatch.operators.spatial import get_home_locations, sites
from tillwatch.operators.tiles import tiled_join
from tillwatch.workspace import stash

# A box with more than `LEAF_SIZE` terminals is split into `SPLITS_PER_AXIS` bins along each axis.
LEAF_SIZE = 512
SPLITS_PER_AXIS = 8

_COORDINATE_COLUMNS = ["x", "y"]
_DISTANCE_ORDER = ["distance", "terminal_id"]


def find_nearest_terminals(
    cardholders: DataFrame, terminals: DataFrame, count: int = 3
) -> DataFrame:
    """Return each home's ``count`` nearest terminals, ranked in ``place`` by distance, then id."""
    if count < 1:
        raise ValueError(f"count must be at least 1, got {count}")
    levels, leaves = _build_spatial_tree(sites(terminals), count)
    query_points = stash(
        get_home_locations(cardholders).select(*_COORDINATE_COLUMNS).distinct()
    )

    frontier = _with_root_node(
        stash(_init_distance_bounds(query_points, levels, leaves, count))
    )
    leaf_visits = []
    for boxes in levels:
        visits = stash(_expand_and_prune(frontier, boxes, count))
        leaf_visits.append(visits.where("is_leaf"))
        frontier = visits.where(~col("is_leaf"))

    candidates = (
        _join_leaf_sites(leaf_visits, leaves)
        .select(*_COORDINATE_COLUMNS, "cap", inline("sites"))
        .withColumn(
            "distance",
            geometry.distance(point_from_columns(), point_from_columns("to_")),
        )
        .where(col("distance") <= col("cap"))
    )
    nearest = top_per_group(
        candidates, _COORDINATE_COLUMNS, _DISTANCE_ORDER, count, "place"
    )
    # Force a sort-merge join: broadcasting the homes would put all co-located homes in one task.
    nearest_lookup = nearest.select(*_COORDINATE_COLUMNS, *_DISTANCE_ORDER).hint(
        "merge"
    )
    client_candidates = lookup(
        get_home_locations(cardholders), nearest_lookup, _COORDINATE_COLUMNS, "inner"
    )
    # Re-rank so that a client with multiple cardholder rows still gets each rank only once.
    ranked = top_per_group(
        client_candidates, ["client_id"], _DISTANCE_ORDER, count, "place"
    )
    return ranked.select("client_id", "place", "terminal_id", "distance")


def _with_root_node(points: DataFrame) -> DataFrame:
    return points.withColumn("node", lit(""))


def _child() -> Column:
    """Build a child node id from ``parent`` and ``slot``. A node's id is its path from the root."""
    return concat_ws(".", "parent", "slot").alias("node")


def _build_spatial_tree(
    terminal_sites: DataFrame, count: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return the bounding boxes of each level, top down, and each leaf's ``sites`` array."""
    # Keep only `count` terminals per location: the rest can never rank and could not be split.
    candidates = top_per_group(
        terminal_sites, _COORDINATE_COLUMNS, ["terminal_id"], count, "place"
    )
    extent = terminal_sites.agg(*geometry.bounding_box_aggs()).first().asDict()
    pending = _with_root_node(candidates).withColumns(
        {bound: lit(value).cast("double") for bound, value in extent.items()}
    )

    levels, leaf_members = [], []
    while True:
        members = stash(_split_nodes(pending))
        boxes = stash(
            members.groupBy("parent", "slot", "node")
            .agg(*geometry.bounding_box_aggs(), F.count("*").alias("size"))
            .withColumn("is_leaf", col("size") <= max(LEAF_SIZE, count))
        )
        internal_nodes = boxes.where(~col("is_leaf")).select(
            "node", *geometry.Box._fields
        )
        levels.append(boxes)
        leaf_members.append(lookup(members, internal_nodes, ["node"], "left_anti"))
        if internal_nodes.isEmpty():
            break
        pending = lookup(members, internal_nodes, ["node"], "inner")

    site = struct("terminal_id", col("x").alias("to_x"), col("y").alias("to_y"))
    by_leaf = reduce(DataFrame.unionByName, leaf_members).groupBy("node")
    return levels, stash(by_leaf.agg(collect_list(site).alias("sites")))


def _split_nodes(members: DataFrame) -> DataFrame:
    """Assign each terminal to a child of its current node."""

    def get_bin_index(axis: str) -> Column:
        value = col(axis)
        low = col(f"{axis}_low")
        high = col(f"{axis}_high")
        # Halve before subtracting so the width cannot overflow for extreme coordinates.
        fraction = null_to_zero(try_divide(value / 2 - low / 2, high / 2 - low / 2))
        bin_index = least(floor(fraction * SPLITS_PER_AXIS), lit(SPLITS_PER_AXIS - 1))
        return when(value == high, SPLITS_PER_AXIS - 1).otherwise(bin_index)

    slot = get_bin_index("x") * SPLITS_PER_AXIS + get_bin_index("y")
    assigned = members.withColumns({"parent": col("node"), "slot": slot})
    return assigned.select(
        "terminal_id", *_COORDINATE_COLUMNS, "parent", "slot", _child()
    )


def _join_child_nodes(
    frontier: DataFrame, boxes: DataFrame, condition: Column
) -> DataFrame:
    """Join each frontier row to the child boxes of its node that satisfy ``condition``.

    Use a broadcast join if there are few enough boxes, and a tiled join otherwise.
    """
    parents = frontier.withColumnRenamed("node", "parent")
    if boxes.count() <= BROADCAST_ROWS:
        return lookup(
            repartition_by(parents, *_COORDINATE_COLUMNS),
            broadcast(boxes),
            ["parent"],
            "inner",
            condition,
        )
    return tiled_join(parents, boxes, ["parent"], condition)


def _join_leaf_sites(visits: list[DataFrame], leaves: DataFrame) -> DataFrame:
    """Join visited leaf nodes to their ``sites``, dropping visits to internal nodes."""
    return tiled_join(
        reduce(DataFrame.unionByName, visits), leaves, ["node"], lit(True)
    )


def _init_distance_bounds(
    query_points: DataFrame, levels: list[DataFrame], leaves: DataFrame, count: int
) -> DataFrame:
    """Compute ``cap``, the initial upper bound on each query point's search distance.

    The bound is the distance to the ``count``-th nearest terminal in a greedily chosen leaf. Boxes
    with fewer terminals are chosen only as a fallback, and give an infinite bound.
    """
    box_distance = when(
        col("size") >= count, geometry.gap(point_from_columns(), box_from_columns())
    ).otherwise(math.inf)
    frontier = _with_root_node(query_points)
    visits = []
    for boxes in levels:
        frontier = stash(
            _join_child_nodes(frontier, boxes, lit(True))
            .groupBy(*_COORDINATE_COLUMNS, "parent")
            .agg(min_by("slot", box_distance).alias("slot"))
            .select(*_COORDINATE_COLUMNS, _child())
        )
        visits.append(frontier)

    def distance_to(site: Column) -> Column:
        x, y = site["to_x"], site["to_y"]
        return geometry.distance(point_from_columns(), geometry.Box(x, x, y, y))

    kth_distance = get(sort_array(transform("sites", distance_to)), count - 1)
    upper_bound = coalesce(kth_distance, lit(math.inf))
    return _join_leaf_sites(visits, leaves).select(
        *_COORDINATE_COLUMNS, upper_bound.alias("cap")
    )


def _expand_and_prune(frontier: DataFrame, boxes: DataFrame, count: int) -> DataFrame:
    """Tighten each query point's distance bound using the child boxes, and prune those beyond it.

    An initial bound from a sparse leaf may cover a whole dense cluster, whose boxes then reduce it.
    """
    lower_bound = geometry.gap(point_from_columns(), box_from_columns())
    upper_bound = when(
        col("size") >= count, geometry.span(point_from_columns(), box_from_columns())
    )
    return (
        _join_child_nodes(
            frontier.select(*_COORDINATE_COLUMNS, "cap", "node"),
            boxes,
            lower_bound <= col("cap"),
        )
        .select(
            *_COORDINATE_COLUMNS,
            "node",
            "is_leaf",
            lower_bound.alias("gap"),
            least("cap", upper_bound).alias("cap"),
        )
        .withColumn("cap", F.min("cap").over(Window.partitionBy(*_COORDINATE_COLUMNS)))
        .where(col("gap") <= col("cap"))
        .drop("gap")
    )

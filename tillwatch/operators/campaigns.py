"""Spatiotemporal clustering of terminal watchlist entries (listings) into campaigns.

Listings are bucketed into space-time grid cells (*clusters*) small enough that all listings in a
cell are linked. The graph is built over clusters to avoid a quadratic edge count in dense areas.
"""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    monotonically_increasing_id,
    rint,
    struct,
)

from tillwatch.functions import geometry
from tillwatch.functions.geometry import Box, box_from_columns, point_from_columns
from tillwatch.functions.numbers import floor_div, integer_array
from tillwatch.operators.components import with_component
from tillwatch.operators.joins import lookup
from tillwatch.operators.spatial import HOME_RADIUS, validate_radius, sites
from tillwatch.operators.tiles import tiled_join
from tillwatch.operators.watchlists import entries
from tillwatch.workspace import stash

_CLUSTER_KEYS = ["cell_x", "cell_y", "period"]
_NEIGHBOUR_KEYS = [f"to_{name}" for name in _CLUSTER_KEYS]

# At this grid resolution, a cell's diagonal is shorter than the radius, and linked listings are
# at most two cells apart. The offsets cover each pair of neighbours in one direction only.
_CELLS_PER_RADIUS = 1.5
_NEIGHBOUR_OFFSETS = [
    offset
    for offset in product(range(-2, 3), range(-2, 3), range(-1, 2))
    if offset > (0, 0, 0)
]


@dataclass(frozen=True)
class _ProximityConditions:
    """Join conditions on distance and time, where right-side columns are prefixed with ``to_``."""

    radius: float
    days: int

    def linked(self) -> Column:
        """Return whether two listings are within the distance and time thresholds."""
        return self._close(
            point_from_columns(), "start_day", point_from_columns("to_"), "to_start_day"
        )

    def clusters_may_link(self) -> Column:
        """Return whether the bounds of two clusters are close enough for a possible link."""
        return self._close(
            box_from_columns(), "last_day", box_from_columns("to_"), "to_last_day"
        )

    def listing_may_link(self) -> Column:
        """Return whether a listing is close enough to a cluster's bounds for a possible link."""
        return self._close(
            point_from_columns(), "start_day", box_from_columns("to_"), "to_last_day"
        )

    def _close(
        self, left_box: Box, left_last_day: str, right_box: Box, right_last_day: str
    ) -> Column:
        days_after = col("start_day").cast("bigint") - col(right_last_day)
        days_before = col("to_start_day").cast("bigint") - col(left_last_day)
        is_close_in_time = greatest(days_after, days_before) <= self.days
        return (geometry.gap(left_box, right_box) < self.radius) & is_close_in_time


def detect_skimming_campaigns(
    watchlist: DataFrame,
    terminals: DataFrame,
    radius: float = HOME_RADIUS,
    max_gap_days: int = 7,
) -> DataFrame:
    """Label each listing with the earliest listing and size of its campaign (connected component)."""
    validate_radius(radius)
    cell_size = radius / _CELLS_PER_RADIUS
    listings = stash(
        lookup(
            entries(watchlist, "terminal_id"),
            sites(terminals),
            ["terminal_id"],
            "inner",
        )
        .withColumns({f"cell_{axis}": rint(col(axis) / cell_size) for axis in "xy"})
        .withColumn("period", floor_div("start_day", max_gap_days + 1))
    )
    clusters = stash(
        listings.groupBy(*_CLUSTER_KEYS)
        .agg(
            *geometry.bounding_box_aggs(),
            F.min(struct("start_day", "terminal_id", "x", "y")).alias("earliest"),
            F.max("start_day").alias("last_day"),
            count("*").alias("size"),
        )
        .select("*", "earliest.*", monotonically_increasing_id().alias("cluster"))
    )
    edges = _build_cluster_edges(
        listings, clusters, _ProximityConditions(radius, max_gap_days)
    )
    members = with_component(clusters, edges, "cluster")
    campaigns = members.groupBy("component").agg(
        F.min("earliest").alias("first"), F.sum("size").alias("campaign_size")
    )
    cluster_campaigns = lookup(
        members.select(*_CLUSTER_KEYS, "component"), campaigns, ["component"]
    )
    return lookup(listings, cluster_campaigns, _CLUSTER_KEYS).select(
        "terminal_id",
        "start_day",
        col("first.start_day").alias("campaign_day"),
        col("first.terminal_id").alias("campaign_terminal_id"),
        "campaign_size",
    )


def _build_cluster_edges(
    listings: DataFrame, clusters: DataFrame, proximity: _ProximityConditions
) -> DataFrame:
    """Return the edges (``a``, ``b``) between linked clusters.

    Bounds checks prune most neighbouring pairs, and comparing earliest listings confirms many more.
    Only the rest need a listing-level semi join, which stops at each listing's first match in a tile.
    """
    offsets = explode(integer_array(_NEIGHBOUR_OFFSETS, "array<int>"))
    with_neighbour_keys = clusters.withColumn("step", offsets).withColumns(
        {
            f"to_{name}": col(name) + col("step")[axis]
            for axis, name in enumerate(_CLUSTER_KEYS)
        }
    )
    candidates = lookup(
        with_neighbour_keys,
        _prefix_neighbour_columns(clusters),
        _NEIGHBOUR_KEYS,
        "inner",
        proximity.clusters_may_link(),
    )
    pairs = stash(
        candidates.select(
            col("cluster").alias("a"),
            col("to_cluster").alias("b"),
            proximity.linked().alias("settled"),
            *_CLUSTER_KEYS,
            *_NEIGHBOUR_KEYS,
            *box_from_columns("to_"),
            "to_start_day",
            "to_last_day",
        )
    )
    unresolved_pairs = pairs.where(~col("settled"))
    probes = lookup(
        listings, unresolved_pairs, _CLUSTER_KEYS, "inner", proximity.listing_may_link()
    )
    probes = probes.select("a", "b", "x", "y", "start_day", *_NEIGHBOUR_KEYS)
    matches = tiled_join(
        probes,
        _prefix_neighbour_columns(listings),
        _NEIGHBOUR_KEYS,
        proximity.linked(),
        "left_semi",
    )
    return pairs.where("settled").select("a", "b").union(matches.select("a", "b"))


def _prefix_neighbour_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[f"to_{name}" for name in df.columns])

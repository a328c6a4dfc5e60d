"""Radius joins between cardholder home locations and terminals.

The plane is divided into square grid cells as wide as the radius, which turns the distance join
into an equi-join on the cell. To handle skew, dense cells are split further into *tiles* with a
bounded number of homes and terminals, so a dense area is spread across many tasks.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from tillwatch.functions import geometry
from tillwatch.functions.geometry import box_from_columns, point_from_columns
from tillwatch.functions.numbers import finite, floor_div
from tillwatch.operators.joins import lookup
from tillwatch.operators.layout import with_computed
from tillwatch.operators.sampling import candidate_position, pick_candidate
from tillwatch.operators.tiles import with_range_block, tiled_join
from tillwatch.operators.watchlists import entries
from tillwatch.workspace import checkpoint, stash

# A terminal is near a home if their distance is strictly less than this radius.
HOME_RADIUS = 5.0

_CELL_KEYS = ["cell_x", "cell_y"]
_COORDINATE_COLUMNS = ["x", "y"]


def get_home_locations(cardholders: DataFrame) -> DataFrame:
    """Return ``client_id``, ``x`` and ``y`` for cardholders whose coordinates are both finite."""
    return _select_points(cardholders, "client")


def sites(terminals: DataFrame) -> DataFrame:
    """Return ``terminal_id``, ``x`` and ``y`` for terminals whose coordinates are both finite."""
    return _select_points(terminals, "terminal")


def _select_points(table: DataFrame, kind: str) -> DataFrame:
    coordinates = [
        finite(f"{axis}_{kind}_coordinate").alias(axis) for axis in _COORDINATE_COLUMNS
    ]
    return table.select(f"{kind}_id", *coordinates).dropna()


def validate_radius(radius: float) -> None:
    """Raise ``ValueError`` unless the radius is a valid grid cell size (positive and finite)."""
    if not 0 < radius < math.inf:
        raise ValueError(f"radius must be positive and finite, got {radius}")


def with_home_distance(
    transactions: DataFrame, cardholders: DataFrame, terminals: DataFrame
) -> DataFrame:
    """Add the home-to-terminal ``distance`` and the cardholder's declared spending profile."""
    profile_columns = ["average_amount", "amount_std_dev"]
    profiles = cardholders.select(
        "client_id",
        *[
            finite(f"{axis}_client_coordinate").alias(f"home_{axis}")
            for axis in _COORDINATE_COLUMNS
        ],
        *[finite(name).alias(name) for name in profile_columns],
    )
    enriched = lookup(transactions, profiles, ["client_id"])
    enriched = lookup(enriched, sites(terminals), ["terminal_id"])
    home_distance = geometry.distance(point_from_columns("home_"), point_from_columns())
    return enriched.select(
        *transactions.columns, *profile_columns, home_distance.alias("distance")
    )


def _with_grid_cell(points: DataFrame, radius: float) -> DataFrame:
    return points.withColumns(
        {
            f"cell_{axis}": geometry.grid_cell_index(col(axis), radius)
            for axis in _COORDINATE_COLUMNS
        }
    )


def _explode_nearby_cells(points: DataFrame, radius: float) -> DataFrame:
    for axis in _COORDINATE_COLUMNS:
        cells = geometry.grid_cells_within_radius(col(axis), radius)
        points = points.withColumn(f"cell_{axis}", explode(cells))
    return points


def _replicate_targets_to_cells(targets: DataFrame, radius: float) -> DataFrame:
    """Replicate each target to every cell in range, with its coordinates as ``to_x``, ``to_y``."""
    validate_radius(radius)
    return _explode_nearby_cells(targets, radius).withColumnsRenamed(
        {"x": "to_x", "y": "to_y"}
    )


def _join_within_radius(
    origins: DataFrame, targets: DataFrame, radius: float, how: str = "inner"
) -> DataFrame:
    """Join origin points to the target points less than ``radius`` away."""
    target_cells = _replicate_targets_to_cells(targets, radius)
    return tiled_join(
        _with_grid_cell(origins, radius),
        target_cells,
        _CELL_KEYS,
        _distance_to_target() < radius,
        how,
    )


def _distance_to_target() -> Column:
    return geometry.distance(point_from_columns(), point_from_columns("to_"))


def radius_join(
    cardholders: DataFrame, terminals: DataFrame, radius: float = HOME_RADIUS
) -> DataFrame:
    """Return every cardholder-terminal pair within ``radius``, with its ``distance``."""
    pairs = _join_within_radius(
        get_home_locations(cardholders), sites(terminals), radius
    )
    return pairs.select(
        "client_id", "terminal_id", _distance_to_target().alias("distance")
    )


def near_terminals(
    cardholders: DataFrame, terminals: DataFrame, radius: float = HOME_RADIUS
) -> DataFrame:
    """Return each cardholder's nearby terminal IDs as an ascending array, empty if none exist."""
    terminals_by_client = (
        radius_join(cardholders, terminals, radius)
        .groupBy("client_id")
        .agg(sort_array(collect_list("terminal_id")).alias("ids"))
    )
    terminal_ids = coalesce("ids", array().cast("array<bigint>"))
    return (
        cardholders.select("client_id")
        .join(terminals_by_client, "client_id", "left")
        .select(
            "client_id",
            terminal_ids.alias("near_terminals"),
            size(terminal_ids).alias("terminal_count"),
        )
    )


def flag_reachable_clients(
    cardholders: DataFrame, terminals: DataFrame, radius: float = HOME_RADIUS
) -> DataFrame:
    """Flag whether each cardholder has a nearby terminal, avoiding most pairwise comparisons.

    The terminals in each cell quadrant are aggregated into a bounding box. A box entirely within
    the radius guarantees a match; only homes whose boxes are merely partly in range are compared
    with individual terminals.
    """
    validate_radius(radius)
    terminal_points = sites(terminals).select(*_COORDINATE_COLUMNS)
    quadrant_keys = [
        geometry.grid_cell_index(col(axis), radius / 2) for axis in _COORDINATE_COLUMNS
    ]
    bounding_boxes = (
        _with_grid_cell(terminal_points, radius)
        .groupBy(*_CELL_KEYS, *quadrant_keys)
        .agg(*geometry.bounding_box_aggs())
    )
    box_matches = lookup(
        _explode_nearby_cells(get_home_locations(cardholders), radius),
        bounding_boxes,
        _CELL_KEYS,
        "inner",
        where=geometry.gap(point_from_columns(), box_from_columns()) < radius,
    )
    candidate_homes = checkpoint(
        box_matches.groupBy("client_id", *_COORDINATE_COLUMNS).agg(
            F.max(
                geometry.span(point_from_columns(), box_from_columns()) < radius
            ).alias("settled")
        )
    )
    pairwise_matches = _join_within_radius(
        candidate_homes.where(~col("settled")),
        terminal_points.distinct(),
        radius,
        "left_semi",
    )
    reachable_clients = (
        candidate_homes.where("settled")
        .select("client_id")
        .union(pairwise_matches.select("client_id"))
    )
    return (
        cardholders.select("client_id", lit(False).alias("reachable"))
        .union(reachable_clients.withColumn("reachable", lit(True)))
        .groupBy("client_id")
        .agg(F.max("reachable").alias("reachable"))
    )


def assign_near_terminal(
    drafts: DataFrame,
    cardholders: DataFrame,
    terminals: DataFrame,
    radius: float = HOME_RADIUS,
) -> DataFrame:
    """Assign each draft a ``terminal_id`` sampled from its cardholder's nearby terminals.

    ``candidates`` is the number of nearby terminals; drafts with none are dropped. Home-terminal
    pairs are never materialised. For each home with drafts, nearby terminals are counted per block
    of its cell, so a draft only has to search the block containing its sampled position.
    """
    terminal_cells = _replicate_targets_to_cells(sites(terminals), radius)
    located_drafts = _with_grid_cell(
        lookup(drafts, get_home_locations(cardholders), ["client_id"], "inner"), radius
    )
    home_points = stash(
        located_drafts.select(*_CELL_KEYS, *_COORDINATE_COLUMNS).distinct()
    )
    candidate_terminals = lookup(
        terminal_cells,
        home_points.select(*_CELL_KEYS).distinct(),
        _CELL_KEYS,
        "left_semi",
    )
    terminals_with_block = stash(
        with_range_block(candidate_terminals, _CELL_KEYS, "terminal_id")
    )

    home_window = Window.partitionBy(*_COORDINATE_COLUMNS)
    block_counts = (
        tiled_join(
            home_points,
            terminals_with_block,
            _CELL_KEYS,
            _distance_to_target() < radius,
        )
        .groupBy(*_CELL_KEYS, "lane", "block", *_COORDINATE_COLUMNS)
        .agg(count("*").alias("length"))
        .select(
            *_COORDINATE_COLUMNS,
            "block",
            "length",
            (F.sum("length").over(home_window.orderBy("block")) - col("length")).alias(
                "skipped"
            ),
            F.sum("length").over(home_window).cast("int").alias("candidates"),
        )
    )
    index_in_block = candidate_position("draft_id", col("candidates")) - col("skipped")
    drafts_with_block = lookup(
        located_drafts,
        block_counts,
        _COORDINATE_COLUMNS,
        "inner",
        where=index_in_block.between(0, col("length") - 1),
    )

    def is_within_radius(terminal: Column) -> Column:
        x, y = terminal["to_x"], terminal["to_y"]
        return (
            geometry.distance(point_from_columns(), geometry.Box(x, x, y, y)) < radius
        )

    sorted_terminals = sort_array(collect_list(struct("terminal_id", "to_x", "to_y")))
    blocks = terminals_with_block.groupBy(*_CELL_KEYS, "block").agg(
        sorted_terminals.alias("sites")
    )
    drafts_with_candidates = lookup(drafts_with_block, blocks, [*_CELL_KEYS, "block"])
    drafts_with_candidates = with_computed(
        drafts_with_candidates,
        {"sites": F.filter("sites", is_within_radius)["terminal_id"]},
    )
    assigned = pick_candidate(
        drafts_with_candidates,
        "sites",
        "draft_id",
        "terminal_id",
        "skipped",
        "candidates",
    )
    return assigned.select(*drafts.columns, "terminal_id", "candidates")


def find_clients_near_listed_terminals(
    cardholders: DataFrame,
    terminals: DataFrame,
    watchlist: DataFrame,
    days: int,
    radius: float = HOME_RADIUS,
) -> DataFrame:
    """Summarise the exposure of each cardholder who lives near a watchlisted terminal.

    Returns the terminal count, nearest distance, first exposed day and number of exposed days.
    The join runs on distinct coordinates, so homes or terminals sharing a location are joined
    once. Each location's entries are first merged into day bitmaps to avoid join fan-out.
    """
    homes = get_home_locations(cardholders)
    listed = lookup(
        entries(watchlist, "terminal_id"), sites(terminals), ["terminal_id"], "inner"
    )
    exposure = (
        _join_within_radius(
            homes.select(*_COORDINATE_COLUMNS).distinct(),
            stash(_build_watched_day_bitmaps(listed, days)),
            radius,
        )
        .groupBy(*_COORDINATE_COLUMNS, "page")
        .agg(
            F.sum("terminals").alias("terminals"),
            F.min(_distance_to_target()).alias("distance"),
            F.min("first_day").alias("first_day"),
            bit_or("watched").alias("watched"),
        )
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(
            F.sum("terminals").alias("listed_terminals"),
            F.min("distance").alias("nearest_distance"),
            F.min("first_day").alias("first_day"),
            F.sum(bit_count("watched")).alias("exposed_days"),
        )
    )
    return lookup(homes, exposure, _COORDINATE_COLUMNS, "inner").drop(
        *_COORDINATE_COLUMNS
    )


def _build_watched_day_bitmaps(listed: DataFrame, days: int) -> DataFrame:
    """Return a bitmap of ``watched`` days and the ``first_day`` per location and 64-day ``page``.

    ``terminals`` counts each of the location's terminals only on the first page it appears on.
    """
    start_day = col("start_day").cast("bigint")
    pages = sequence(floor_div(start_day, 64), floor_div(start_day + (days - 1), 64))
    start_mask = "shiftleft(-1L, int(greatest(start_day - 64 * page, 0)))"
    end_mask = f"shiftrightunsigned(-1L, int(greatest(64 * page + 64 - start_day - {days}, 0)))"
    # Each window partition has one row per page, so its size is bounded by the date range.
    is_first_page = col("page") == F.min("page").over(Window.partitionBy("terminal_id"))
    return (
        listed.withColumn("page", explode(pages))
        .groupBy("terminal_id", *_COORDINATE_COLUMNS, "page")
        .agg(
            bit_or(expr(f"{start_mask} & {end_mask}")).alias("watched"),
            F.min("start_day").alias("first_day"),
        )
        .withColumn("is_first", is_first_page)
        .groupBy(*_COORDINATE_COLUMNS, "page")
        .agg(
            count_if("is_first").alias("terminals"),
            bit_or("watched").alias("watched"),
            F.min("first_day").alias("first_day"),
        )
    )

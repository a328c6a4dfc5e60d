"""2D Euclidean distances between points and between bounding boxes.

All three distances share one formula, so ``gap <= distance <= span`` holds in floating point too.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, sequence, sqrt

from tillwatch.functions.numbers import clip

# Cell indices are clipped to this magnitude so that neighbouring indices cannot overflow.
_MAX_CELL_INDEX = 2**62


class Box(NamedTuple):
    """An axis-aligned bounding box. A point is a box with zero width and height."""

    x_low: Column
    x_high: Column
    y_low: Column
    y_high: Column


def point_from_columns(prefix: str = "") -> Box:
    """Build a point from the columns ``<prefix>x`` and ``<prefix>y``."""
    x, y = col(f"{prefix}x"), col(f"{prefix}y")
    return Box(x, x, y, y)


def box_from_columns(prefix: str = "") -> Box:
    """Build a box from the ``bounding_box_aggs`` columns, each prefixed with ``prefix``."""
    return Box(*(col(prefix + name) for name in Box._fields))


def bounding_box_aggs() -> list[Column]:
    """Return aggregate expressions for the bounding box of a group's ``x``, ``y`` points."""
    bounds = Box(F.min("x"), F.max("x"), F.min("y"), F.max("y"))
    return [bound.alias(name) for name, bound in bounds._asdict().items()]


def _euclidean_norm(dx: Column, dy: Column) -> Column:
    return sqrt(dx * dx + dy * dy)


def distance(a: Box, b: Box) -> Column:
    """Return the Euclidean distance between two points."""
    return _euclidean_norm(a.x_low - b.x_low, a.y_low - b.y_low)


def gap(a: Box, b: Box) -> Column:
    """Return the minimum distance between a point in ``a`` and a point in ``b``."""
    return _euclidean_norm(
        greatest(a.x_low - b.x_high, b.x_low - a.x_high, lit(0.0)),
        greatest(a.y_low - b.y_high, b.y_low - a.y_high, lit(0.0)),
    )


def span(a: Box, b: Box) -> Column:
    """Return the maximum distance between a point in ``a`` and a point in ``b``."""
    return _euclidean_norm(
        greatest(a.x_high - b.x_low, b.x_high - a.x_low),
        greatest(a.y_high - b.y_low, b.y_high - a.y_low),
    )


def grid_cell_index(coordinate: Column, cell_size: float) -> Column:
    """Return the index of the grid cell containing a coordinate."""
    return clip(floor(coordinate / cell_size), -_MAX_CELL_INDEX, _MAX_CELL_INDEX)


def grid_cells_within_radius(coordinate: Column, radius: float) -> Column:
    """Return the indices of the cells of size ``radius`` within that distance of a coordinate."""
    return sequence(
        grid_cell_index(coordinate - radius, radius),
        grid_cell_index(coordinate + radius, radius),
    )

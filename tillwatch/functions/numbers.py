"""Numeric column helpers for data that may contain nulls, NaNs or infinities."""

import json
import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    from_json,
    lit,
    log1p,
    signum,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def integer_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal from one JSON string, avoiding ``lit``'s JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, as_column(value))


def null_to_false(condition: Column) -> Column:
    """Replace null with false in a boolean column."""
    return coalesce(condition, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip the value to the range ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Floor-divide by a positive integer using exact 64-bit arithmetic."""
    value = as_column(value).cast("bigint")
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast("int")


def finite_sum(value: ColumnOrName) -> Column:
    """Sum the finite values in a group, returning 0 if there are none."""
    return null_to_zero(F.sum(finite(value)))


def signed_log(value: ColumnOrName) -> Column:
    """Apply a signed ``log1p`` transform, which supports zero and negative amounts (refunds)."""
    return signum(value) * log1p(F.abs(value))

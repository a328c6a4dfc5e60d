"""Exact fixed-point encoding of doubles, so running totals subtract without rounding error.

Every finite double is an integer multiple of ``2 ** -1074``. That integer is split into 24-bit
*limbs*, which are summed as 64-bit integers. Each double has only a few nonzero limbs.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, log2, when

from tillwatch.functions.numbers import finite

_LIMB_BITS = 24
_MIN_EXPONENT = -1074
_PRECISION = 53
_MAX_LIMB_INDEX = (1023 - _MIN_EXPONENT) // _LIMB_BITS


def find_used_limbs(df: DataFrame, column: str) -> list[int]:
    """Return the limb indices spanned by the column's finite values.

    Typical monetary amounts need four limbs; the maximum is 88.
    """
    exponent = floor(log2(F.abs(finite(column)))) - _MIN_EXPONENT
    exponents = df.select(exponent.alias("exponent")).dropna().distinct().collect()
    # The logarithm may round across a power of two, so allow one extra bit at each end.
    bit_positions = (
        bit for (msb,) in exponents for bit in range(max(msb - _PRECISION, 0), msb + 2)
    )
    return sorted({min(bit // _LIMB_BITS, _MAX_LIMB_INDEX) for bit in bit_positions})


def limb(value: Column, index: int) -> Column:
    """Extract the limb at ``index`` from a finite value, preserving its sign."""
    return (value % (_limb_scale(index) * 2**_LIMB_BITS) / _limb_scale(index)).cast(
        "bigint"
    )


def mean_of_limbs(limb_sums: Mapping[int, Column], count: Column) -> Column:
    """Compute the mean of ``count`` values from their per-limb sums; null if ``count`` is 0."""

    def sum_limbs(divisor: Column) -> Column:
        terms = (
            limb_sums[index] / divisor * _limb_scale(index)
            for index in sorted(limb_sums, reverse=True)
        )
        return sum(terms, lit(0.0))

    # Dividing last is more accurate, but the sum may overflow when the mean does not.
    return when(
        count > 0, coalesce(finite(sum_limbs(lit(1))) / count, sum_limbs(count))
    )


def _limb_scale(index: int) -> float:
    return math.ldexp(1, _MIN_EXPONENT + _LIMB_BITS * index)

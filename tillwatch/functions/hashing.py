"""Deterministic, hash-based pseudorandom values.

For a given tag and seed, each value depends only on the row's key. Unlike ``rand(seed)``, it is
stable across repartitioning and task retries, and any engine with MD5 can reproduce it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, lit, md5, substring

from tillwatch.functions.numbers import ColumnOrName


def digest(tag: str, seed: ColumnOrName, key: ColumnOrName) -> Column:
    """Return the MD5 hex digest of ``tag:seed:key``, usable as a pseudorandom sort key."""
    return md5(concat_ws(":", lit(tag), seed, key))


def uniform_hash(tag: str, seed: ColumnOrName, key: ColumnOrName) -> Column:
    """Return a uniformly distributed 52-bit integer from the first 13 hex digits of ``digest``."""
    return conv(substring(digest(tag, seed, key), 1, 13), 16, 10).cast("bigint")

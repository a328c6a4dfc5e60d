"""Convert records between the schemas and column names used by each pipeline stage."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct, unix_millis, when

from tillwatch.functions.numbers import finite
from tillwatch.operators.enrich import with_night_flag
from tillwatch.schemas import (
    INTERNAL_COLUMNS,
    MASKED_FIELD_NAMES,
    RECORD_SCHEMA,
    SERVED_SCHEMA,
    ColumnTypes,
)


def conform_to_schema(df: DataFrame, schema: ColumnTypes) -> DataFrame:
    """Select only the schema's columns, in order, and cast them to its types."""
    return df.selectExpr(
        *[f"CAST(`{name}` AS {dtype}) `{name}`" for name, dtype in schema.items()]
    )


def with_computed(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression only once per row.

    Catalyst inlines a column's expression into every filter on it, which would repeat the parsing.
    A single-row generator acts as an optimisation barrier that prevents this.
    """
    passthrough_columns = [name for name in df.columns if name not in columns]
    values = struct(*[value.alias(name) for name, value in columns.items()])
    return df.select(*passthrough_columns, inline(array(values)))


def drop_internal_columns(
    df: DataFrame, columns: Iterable[str] = INTERNAL_COLUMNS
) -> DataFrame:
    """Drop columns that must not be exposed externally or used as model inputs."""
    return df.drop(*columns)


def mask_columns(
    df: DataFrame, name_mapping: Mapping[str, str] = MASKED_FIELD_NAMES
) -> DataFrame:
    """Rename columns to their wire-format names. Values are not masked."""
    return df.withColumnsRenamed(dict(name_mapping))


def restore_columns(
    df: DataFrame, name_mapping: Mapping[str, str] = MASKED_FIELD_NAMES
) -> DataFrame:
    """Reverse ``mask_columns``. Pass ``LEGACY_FIELD_NAMES`` to migrate legacy column names."""
    return df.withColumnsRenamed(
        {wire_name: field for field, wire_name in name_mapping.items()}
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return df.withColumns(
        {name: finite(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def to_wire_records(labelled: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert labelled transactions to masked records, followed by ``extra_columns``.

    The night flag is recomputed because producers set it using their local time.
    """
    records = with_night_flag(drop_internal_columns(labelled)).withColumns(
        {
            "trx_datetime": unix_millis("trx_datetime"),
            "trx_amount": finite("trx_amount"),
            "is_fraud": when(
                col("is_fraud").isin(0, 1), col("is_fraud").try_cast("int")
            ),
        }
    )
    return mask_columns(records.select(*RECORD_SCHEMA, *extra_columns))


def select_serving_columns(scored: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the serving and extra columns, dropping the label, features and probabilities."""
    return scored.select(*SERVED_SCHEMA, *extra_columns)


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Union feeds by column name, filling missing columns with null and keeping duplicates."""
    return reduce(
        lambda acc, feed: acc.unionByName(feed, allowMissingColumns=True), feeds
    )

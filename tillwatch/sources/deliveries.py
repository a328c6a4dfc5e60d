"""Export labelled transactions as masked JSON records."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds

from tillwatch.functions.times import SECONDS_PER_DAY, date_to_epoch_seconds, utc_date
from tillwatch.operators.layout import to_wire_records
from tillwatch.schemas import MASKED_FIELD_NAMES, RECORD_SCHEMA, to_ddl
from tillwatch.session import limit_listing_parallelism, get_shuffle_partitions
from tillwatch.sources.feeds import write_json_records
from tillwatch.sources.storage import Folder
from tillwatch.sources.tables import read_parts, save_table

# Schema of an exported record. The label is an integer here, unlike in downstream tables.
DELIVERY_SCHEMA = {
    MASKED_FIELD_NAMES[field]: data_type
    for field, data_type in {**RECORD_SCHEMA, "is_fraud": "int"}.items()
}

_DATE_PARTITION_PREFIX = "trx_date="

# Maximum number of already exported date ranges to push down to the scan for data skipping.
_MAX_SKIPPED_RANGES = 16


def run_daily_export(labelled_df: DataFrame, export_dir: str, delivery_id: str) -> bool:
    """Export all rows under ``delivery_id``. Return False if that delivery already exists."""
    write_fn = partial(write_json_records, to_wire_records(labelled_df))
    return Folder(labelled_df.sparkSession, export_dir).publish(
        f"delivery={delivery_id}", write_fn
    )


def read_deliveries(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the records of all deliveries in ``export_dir``."""
    return read_parts(spark, export_dir, to_ddl(DELIVERY_SCHEMA), "json")


def export_new_dates(
    labelled_df: DataFrame, export_dir: str, rejects: str, cutoff: date | None = None
) -> list[date]:
    """Export each UTC date through ``cutoff`` that has no partition yet, and return those dates.

    Each partition is published atomically, so an interrupted date is retried on the next run.
    Rows with a null timestamp are written to the ``rejects`` table.
    """
    export_folder = Folder(labelled_df.sparkSession, export_dir)
    event_time = col("trx_datetime")
    save_table(labelled_df.where(event_time.isNull()), rejects)

    pending_df = labelled_df.where(event_time.isNotNull()).withColumn(
        "trx_date", utc_date(event_time)
    )
    if cutoff:
        pending_df = pending_df.where(
            event_time < _midnight_timestamp(cutoff, days_later=1)
        )
    pending_df = pending_df.where(
        _is_undelivered(_parse_partition_dates(export_folder.names()))
    )
    # Range partitioning writes a low-volume date to one file and splits a large one across tasks.
    num_partitions = get_shuffle_partitions(labelled_df.sparkSession)
    records_df = to_wire_records(
        pending_df.repartitionByRange(num_partitions, "trx_date", "trx_id"), "trx_date"
    )
    published_partitions = export_folder.publish_partitions(
        lambda path: write_json_records(records_df, path, "trx_date")
    )
    return _parse_partition_dates(published_partitions)


def read_partitioned_deliveries(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the output of ``export_new_dates``, including the ``trx_date`` partition column."""
    with limit_listing_parallelism(spark):
        return spark.read.json(
            export_dir, to_ddl({**DELIVERY_SCHEMA, "trx_date": "date"})
        )


def _parse_partition_dates(names: Sequence[str]) -> list[date]:
    return [
        date.fromisoformat(name.removeprefix(_DATE_PARTITION_PREFIX))
        for name in names
        if name.startswith(_DATE_PARTITION_PREFIX)
    ]


def _midnight_timestamp(day: date, days_later: int = 0) -> Column:
    return timestamp_seconds(
        lit(date_to_epoch_seconds(day) + days_later * SECONDS_PER_DAY)
    )


def _is_undelivered(exported_dates: Sequence[date]) -> Column:
    """Build a Parquet pushdown filter that excludes ``exported_dates``, which must be sorted."""
    consecutive_groups = groupby(
        enumerate(exported_dates), key=lambda pair: pair[1] - timedelta(days=pair[0])
    )
    date_ranges = sorted(
        ([day for _, day in group] for _, group in consecutive_groups),
        key=len,
        reverse=True,
    )
    event_time = col("trx_datetime")
    predicate = ~col("trx_date").isin(
        [day for date_range in date_ranges[_MAX_SKIPPED_RANGES:] for day in date_range]
    )
    for date_range in date_ranges[:_MAX_SKIPPED_RANGES]:
        predicate &= (event_time < _midnight_timestamp(date_range[0])) | (
            event_time >= _midnight_timestamp(date_range[-1], days_later=1)
        )
    return predicate

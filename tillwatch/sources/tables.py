"""Batch and streaming readers for Parquet tables, and versioned table overwrites."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillwatch.schemas import TABLES, ColumnTypes, to_ddl
from tillwatch.sources.storage import Folder

# Default input limit per core for each micro-batch when processing a backlog.
_BATCH_BYTES_PER_CORE = 256 * 2**20

# Typical size of a Parquet row group, the smallest unit that can be assigned to a scan task.
_ROW_GROUP_BYTES = 128 * 2**20

_VERSION = re.compile(r"v\d{6}")


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming query.

    Without ``interval`` the query processes the available data and stops; with one, such as
    ``"1 minute"``, it keeps running. ``files_per_batch`` replaces the default per-batch byte limit.
    """

    interval: str | None = None
    files_per_batch: int | None = None


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``, either a Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def current_version_path(spark: SparkSession, path: str) -> str:
    """Return the latest version directory under ``path``, or ``path`` itself if unversioned."""
    versions = [
        name for name in Folder(spark, path).names() if _VERSION.fullmatch(name)
    ]
    return f"{path}/{versions[-1]}" if versions else path


def publish_version(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> str:
    """Publish the next version under ``path`` with ``write_fn`` and return its directory."""
    current_path = current_version_path(spark, path)
    next_version = f"v{1 if current_path == path else int(current_path[-6:]) + 1:06d}"
    Folder(spark, path).publish(next_version, write_fn)
    return f"{path}/{next_version}"


def save_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Replace the table at ``path`` and return it. A failed run leaves the old version current."""
    version_path = publish_version(
        df.sparkSession, path, df.write.partitionBy(*partition_by).parquet
    )
    return df.sparkSession.read.schema(df.schema).parquet(version_path)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``save_table``."""
    return spark.read.parquet(current_version_path(spark, path))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir``. Timestamps without a time zone are treated as UTC."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(table_path(data_dir, name))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimiser prune dependent plan nodes."""
    return spark.createDataFrame([], schema).limit(0)


def read_parts(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read all parts published under ``path``, returning an empty DataFrame if there are none."""
    if not Folder(spark, path).exists():
        return create_empty_df(spark, schema)
    return spark.read.load(path, file_format, schema, recursiveFileLookup=True)


def file_stream_reader(spark: SparkSession, trigger: TriggerConfig) -> DataStreamReader:
    """Create a file stream reader with a bounded micro-batch size."""
    # By default Spark would skip a late file that is a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if trigger.files_per_batch:
        return reader.option("maxFilesPerTrigger", trigger.files_per_batch)
    max_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    return reader.option("maxBytesPerTrigger", max_bytes)


def stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single file's path to a glob, as file streams require; leave other paths as is."""
    return f"{path[:-1]}[{path[-1]}]" if Folder(spark, path).is_file() else path


def stream_parquet(
    spark: SparkSession, path: str, schema: ColumnTypes, trigger: TriggerConfig
) -> DataFrame:
    """Read a Parquet table as a file stream."""
    return (
        file_stream_reader(spark, trigger)
        .schema(to_ddl(schema))
        .parquet(stream_path(spark, path))
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Read an input table from ``data_dir`` as a stream."""
    return stream_parquet(spark, table_path(data_dir, name), TABLES[name], trigger)


def repartition_if_small_file(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` across all cores if its source ``path`` is a single small file.

    A small file yields too few scan tasks for expensive parsing. Large tables are not shuffled.
    """
    source = Folder(df.sparkSession, path)
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small_file = source.is_file() and source.size() < cores * _ROW_GROUP_BYTES
    return df.repartition(cores) if is_small_file else df


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, repartitioning a small file to parallelise expensive per-row work."""
    return repartition_if_small_file(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )

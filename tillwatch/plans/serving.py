"""Jobs that maintain and audit the served table."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import served
from tillwatch.sources.served_store import WriteLogTable
from tillwatch.sources.tables import read_table, save_table
from tillwatch.workspace import new_workspace_path


def upsert_served_table(
    spark: SparkSession, data_dir: str, output: str | None = None, increments: int = 3
) -> DataFrame:
    """Incrementally upsert the write log into a keyed table and compact the new data."""
    table = WriteLogTable(spark, output or new_workspace_path(spark, "served"))
    table.catch_up(read_table(spark, data_dir, "served_log"), increments)
    return table.read()


def served_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an audit trail of transaction versions, each with its ``write_seq`` validity range."""
    versions = served.build_version_history(read_table(spark, data_dir, "served_log"))
    return save_table(
        versions, f"{output or new_workspace_path(spark, 'audit')}/versions"
    )


def reconcile_served_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the served table with the history; return missing, extra and mismatched rows."""
    latest = served.get_latest_records(read_table(spark, data_dir, "served_log"))
    return served.reconcile(latest, read_table(spark, data_dir, "labelled_history"))

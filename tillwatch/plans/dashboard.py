"""Reports on served predictions.

They read either ``served_log``, with last-write-wins semantics, or a scorer's target table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tillwatch.operators import reports, statistics
from tillwatch.operators.served import get_latest_records
from tillwatch.schemas import SERVED_SCHEMA
from tillwatch.sources.feeds import preview
from tillwatch.sources.served_store import open_served_table
from tillwatch.sources.tables import read_table
from tillwatch.workspace import checkpoint


def _read_latest_served(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_records(read_table(spark, data_dir, "served_log"))


def avg_prediction_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each client's transactions predicted to be fraud."""
    return reports.avg_prediction_by_client(_read_latest_served(spark, data_dir))


def max_amount_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum transaction amount per client."""
    return reports.max_amount_by_client(_read_latest_served(spark, data_dir))


def avg_amount_by_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean transaction amount per terminal."""
    return reports.avg_amount_by_terminal(_read_latest_served(spark, data_dir))


def night_count_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of night transactions per client."""
    return reports.night_count_by_client(_read_latest_served(spark, data_dir))


def scoped_dashboard(
    spark: SparkSession,
    data_dir: str,
    where: str | None = None,
    limits: Sequence[int | None] | None = reports.SAVED_PANEL_LIMITS,
) -> DataFrame:
    """Build the saved dashboard's four panels by filtering, limiting rows, then aggregating."""
    return reports.build_dashboard(_read_latest_served(spark, data_dir), where, limits)


def read_panel_metrics(
    spark: SparkSession,
    target: str,
    where: str | None = None,
    target_format: str = "parquet",
) -> DataFrame:
    """Compute the four panels' metrics per client and terminal from a scorer's target table."""
    served = open_served_table(spark, target, SERVED_SCHEMA, target_format).read()
    return reports.compute_panel_metrics(reports.apply_report_scope(served, where))


def read_dashboard(
    spark: SparkSession,
    target: str,
    where: str | None = None,
    limits: Sequence[int | None] | None = reports.SAVED_PANEL_LIMITS,
    target_format: str = "parquet",
) -> DataFrame:
    """Build the saved dashboard from a scorer's target table, applying the filter and row limits."""
    served = open_served_table(spark, target, SERVED_SCHEMA, target_format).read()
    return reports.build_dashboard(served, where, limits)


def preview_latest_writes(
    spark: SparkSession, data_dir: str, rows: int = 20
) -> DataFrame:
    """Print and return the most recent writes as a quick serving health check."""
    served_log = read_table(spark, data_dir, "served_log").select(
        "write_seq", *SERVED_SCHEMA
    )
    latest = checkpoint(served_log.orderBy(desc("write_seq")).limit(rows))
    preview(latest, rows)
    return latest


def batch_summary(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("trx_amount", "trx_seconds", "on_night", "prediction"),
) -> DataFrame:
    """Compute summary statistics for the numeric columns of every scored batch."""
    return statistics.summarise_batches(
        read_table(spark, data_dir, "served_log"), columns
    )


def daily_review_queue(
    spark: SparkSession, data_dir: str, length: int = 10
) -> DataFrame:
    """Return each day's most suspicious cards for manual review."""
    return reports.build_review_queue(_read_latest_served(spark, data_dir), length)


def fraud_loss_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predicted fraud counts and amounts by month and night or day, with subtotals."""
    return reports.compute_loss_rollup(_read_latest_served(spark, data_dir))

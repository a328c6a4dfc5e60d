"""Test physical plan properties that affect cluster performance but are not visible in results."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.classic.dataframe import DataFrame

from tests.support import assert_matches_sql, get_executed_plan
from tillwatch.operators import joins
from tillwatch.plans import (
    backtesting,
    backtesting_sql,
    dashboard,
    delivery,
    detection,
    detection_sql,
    ingestion,
    investigation,
    labelling,
    labelling_sql,
    preparation,
    proximity,
    proximity_sql,
)
from tillwatch.session import temporary_settings
from tillwatch.sources.tables import table_path
from tillwatch.streaming.watch import BatchMonitor

# Simulate cluster-scale data: no table is auto-broadcast, and a hot partition counts as skewed.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    ids_df = spark.range(0, 50_000, 1, 8)
    fact_df = ids_df.selectExpr("if(id % 10 = 0, id, 3) AS key", "hash(id) AS n")
    dimension_df = spark.range(100).groupBy(col("id").alias("key")).count()
    with temporary_settings(spark, LARGE_TABLE_CONF):
        joined_df = joins.lookup(fact_df, dimension_df, ["key"])
        assert "skew=true" in get_executed_plan(
            joined_df.groupBy("key").agg(F.max("n"), F.max("count"))
        )


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (proximity.radius_join, proximity_sql.RADIUS_JOIN),
        (labelling.cards_to_reissue, labelling_sql.CARDS_TO_REISSUE),
        (labelling.flag_terminal_watchlist, labelling_sql.FLAG_TERMINAL_WATCHLIST),
        (labelling.join_client_watchlist, labelling_sql.JOIN_CLIENT_WATCHLIST),
        (detection.off_profile_transactions, detection_sql.OFF_PROFILE_TRANSACTIONS),
        (
            backtesting.common_points_of_purchase,
            backtesting_sql.COMMON_POINTS_OF_PURCHASE,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_large_tables_avoid_broadcast_and_cartesian_joins(
    spark, awkward_dir, monkeypatch, plan, statement
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    with temporary_settings(spark, LARGE_TABLE_CONF):
        result_df = plan(spark, awkward_dir)
        assert not re.search(
            "Broadcast|Cartesian|SinglePartition", get_executed_plan(result_df)
        )
        assert_matches_sql(result_df, awkward_dir, statement)


def test_panel_prunes_columns_and_partially_aggregates_before_shuffle(
    spark, awkward_dir
):
    plan = get_executed_plan(dashboard.avg_prediction_by_client(spark, awkward_dir))
    assert (
        "struct<write_seq:bigint,trx_id:bigint,client_id:bigint,prediction:double>"
        in plan
    )
    assert "partial_max_by" in plan and "Sort" not in plan


def test_time_filter_is_pushed_down_to_scan(spark, awkward_dir):
    plan = get_executed_plan(preparation.filter_time_of_day(spark, awkward_dir))
    assert "GreaterThan(second_of_day,0), LessThan(second_of_day,86400)" in plan


def test_filtering_parsed_records_does_not_parse_them_again(spark, awkward_dir):
    plan = get_executed_plan(ingestion.feed_resend_audit(spark, awkward_dir))
    assert plan.count(" split(") == 1
    assert plan.count("FileScan") == 2


@pytest.fixture
def piece_shuffle(capsys):
    """Return a helper that gets the input columns and origin of a plan's only ``_scatter`` shuffle."""

    def find_shuffle(df):
        df.explain("formatted")
        exchange_pattern = (
            r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: .*_scatter.*\), (\w+),"
        )
        [(columns, origin)] = re.findall(exchange_pattern, capsys.readouterr().out)
        return re.findall(r"(\w+)#", columns), origin

    return find_shuffle


def test_rolling_spend_shuffles_and_sorts_each_amount_once(
    spark, awkward_dir, piece_shuffle
):
    result_df = detection.client_rolling_spend(spark, awkward_dir)
    columns, origin = piece_shuffle(result_df)
    payload = {
        name for name in columns if not re.match("_piece|_scatter|_order|micros", name)
    }
    assert payload == {"trx_id", "client_id", "trx_amount"}
    assert origin == "REPARTITION_BY_NUM"
    assert len(re.findall(r"Sort \[.*_scatter", get_executed_plan(result_df))) == 1


def test_exact_sample_shuffles_ids_without_digests(spark, awkward_dir, piece_shuffle):
    columns, origin = piece_shuffle(labelling.sample_exact_third(spark, awkward_dir))
    payload = {name for name in columns if not re.match("_piece|_scatter", name)}
    assert payload == {"trx_id", "terminal_id"}
    assert origin == "REPARTITION_BY_NUM"


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written or checkpointed during the test."""
    plans = []
    original_write = DataFrame.write.fget
    original_checkpoint = DataFrame.checkpoint

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(
        DataFrame, "write", property(lambda df: original_write(capture_plan(df)))
    )
    monkeypatch.setattr(
        DataFrame, "checkpoint", lambda df: original_checkpoint(capture_plan(df))
    )
    return plans


def test_saved_dashboard_reads_only_panel_columns(spark, awkward_dir, stored_plans):
    dashboard.scoped_dashboard(spark, awkward_dir)
    assert not re.search("trx_datetime|ingested_at|SortAggregate", stored_plans[0])


@pytest.mark.parametrize(
    "plan", [ingestion.assemble_multiline_records, ingestion.recover_multiline_records]
)
def test_multiline_assembly_scans_lines_once(spark, awkward_dir, stored_plans, plan):
    final_plan = get_executed_plan(plan(spark, awkward_dir))
    assert (
        len(
            re.findall(
                r"FileScan parquet \[\S*line_text", "".join([final_plan, *stored_plans])
            )
        )
        == 1
    )


def test_labelled_dataset_is_written_once(spark, awkward_dir, stored_plans):
    labelling.build_labelled_dataset(spark, awkward_dir)
    assert sum("trx_seconds" in plan for plan in stored_plans) == 1


def test_batch_logging_does_not_rescan_input(
    spark, awkward_dir, tmp_path, stored_plans
):
    landing_dir = table_path(awkward_dir, "wire_payloads")
    monitor = BatchMonitor(str(tmp_path / "log"))
    delivery.ingest_and_score(
        spark, awkward_dir, landing_dir, str(tmp_path), "parquet", watch=monitor
    )
    summary_plans = [plan for plan in stored_plans if "stddev_amount" in plan]
    assert len(summary_plans) == 2
    assert not re.search("Scan|Exchange", "".join(summary_plans))


def test_small_frontier_is_pushed_down_to_edge_scan(spark, awkward_dir, stored_plans):
    assert "Union" not in get_executed_plan(
        investigation.exposure_hops(spark, awkward_dir)
    )
    assert all("PushedFilters: [In(" in plan for plan in stored_plans[2:])

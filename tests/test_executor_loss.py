"""Test that results stay correct after losing an executor's shuffle output and cached blocks."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.support import assert_matches_sql
from tillwatch.plans import (
    detection,
    detection_sql,
    investigation,
    investigation_sql,
    labelling,
    labelling_sql,
    live,
    live_sql,
)


def simulate_executor_loss(spark):
    sc = spark.sparkContext
    spark_env = sc._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(sc._jsc.getPersistentRDDs().keys()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (labelling.build_labelled_dataset, labelling_sql.BUILD_LABELLED_DATASET),
        (detection.client_rolling_spend, detection_sql.CLIENT_ROLLING_SPEND),
        (investigation.skimming_campaigns, investigation_sql.SKIMMING_CAMPAIGNS),
        (live.stream_terminal_hourly, live_sql.STREAM_TERMINAL_HOURLY),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_plan_recovers_from_executor_loss_before_each_write(
    spark, awkward_dir, monkeypatch, plan, statement
):
    original_write = DataFrame.write.fget
    monkeypatch.setattr(
        DataFrame,
        "write",
        property(lambda df: simulate_executor_loss(spark) or original_write(df)),
    )
    result = plan(spark, awkward_dir)
    for _ in range(2):
        simulate_executor_loss(spark)
        assert_matches_sql(result, awkward_dir, statement)

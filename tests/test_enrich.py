from datetime import datetime
from math import nan

from pyspark.sql.functions import lit

from tests.support import assert_rows_equal, create_df, rows
from tests.tables import at
from tillwatch.operators import enrich, layout
from tillwatch.schemas import (
    HISTORY_SCHEMA,
    LEGACY_FIELD_NAMES,
    MASKED_FIELD_NAMES,
    RECORD_SCHEMA,
    to_ddl,
)


def test_time_of_day_filter_excludes_both_bounds(spark):
    seconds = create_df(
        spark, "second_of_day int", [(0,), (1,), (86399,), (86400,), (-5,), (None,)]
    )
    assert_rows_equal(enrich.filter_time_of_day(seconds), [(1,), (86399,)])


def test_event_time_rolls_over_and_does_not_overflow(spark):
    times = [(182, 86399), (0, -1), (2**31 - 1, 0)]
    drafts = create_df(spark, "trx_days int, second_of_day int", times)
    expected = [
        (182, 86399, 15811199, datetime(2024, 12, 31, 23, 59, 59)),
        (0, -1, -1, datetime(2024, 7, 1, 23, 59, 59)),
        (2**31 - 1, 0, (2**31 - 1) * 86400, None),
    ]
    assert_rows_equal(enrich.with_event_time(drafts), expected)


def test_relative_time_rounds_down_before_origin(spark):
    df = create_df(
        spark, "trx_datetime timestamp", [(at(-0.5),), (at(86400),), (None,)]
    )
    result = enrich.with_relative_time(df).drop("trx_datetime")
    assert_rows_equal(result, [(-1, -1), (86400, 1), (None, None)])


def test_clean_amounts_replaces_negatives_and_rounds_half_to_even(spark):
    expected = [
        (-1.0, 20.0, True),
        (0.0, 0.0, False),
        (12.346, 12.35, False),
        (0.125, 0.12, False),
        (2.675, 2.68, False),
        (nan, None, False),
        (None, None, False),
    ]
    drafts = create_df(spark, "raw double", [row[:1] for row in expected])
    assert_rows_equal(enrich.clean_amounts(drafts, "raw", lit(20.0)), expected)


def test_ingest_time_defaults_to_current_timestamp(spark):
    df = spark.range(1)
    assert_rows_equal(enrich.with_ingest_time(df, at(5)), [(0, at(5))])
    assert rows(enrich.with_ingest_time(df))[0][1] > datetime(2025, 1, 1)


def test_masked_and_legacy_column_names_round_trip(spark):
    record = create_df(spark, to_ddl(RECORD_SCHEMA), [(1, 2, 3, 4, 5.0, 6, 1.0, 0)])
    for field_mapping in (MASKED_FIELD_NAMES, LEGACY_FIELD_NAMES):
        renamed = layout.mask_columns(record, field_mapping)
        assert renamed.columns == list(field_mapping.values())
        assert (
            layout.restore_columns(renamed, field_mapping).first().asDict()
            == record.first().asDict()
        )


def test_wire_records_recompute_night_flag_and_drop_internal_columns(spark):
    history = create_df(
        spark,
        to_ddl(HISTORY_SCHEMA),
        [(0, at(25199), 7, 42, 300.01, 25199, 0, 1.0, 1, None, 0)],
    )
    assert_rows_equal(
        layout.to_wire_records(history),
        [(0, 1719903599000, 7, 42, 300.01, 25199, 1, 1)],
    )


def test_union_feeds_keeps_duplicates_and_matches_columns_by_name(spark):
    first = create_df(spark, "a int, b int", [(1, 2), (1, 2)])
    second = create_df(spark, "c int, a int", [(3, 1)])
    assert_rows_equal(
        layout.union_feeds(first, second), [(1, 2, None), (1, 2, None), (1, None, 3)]
    )

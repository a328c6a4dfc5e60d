"""Boundary value tests for the column functions. The malformed strings are synthetic."""

import hashlib
from datetime import datetime
from math import inf, nan

from pyspark.sql.functions import col, lit

from tests.support import assert_rows_equal, create_df
from tests.tables import at
from tillwatch.functions import hashing, numbers, text, times


def check(spark, data_type, column_fn, expected):
    """Assert that ``column_fn`` maps each key of ``expected`` to its value."""
    input_df = create_df(spark, f"value {data_type}", [(value,) for value in expected])
    assert_rows_equal(
        input_df.withColumn("result", column_fn(col("value"))), expected.items()
    )


def test_finite_returns_null_for_nan_and_infinity(spark):
    check(
        spark,
        "double",
        numbers.finite,
        {1.5: 1.5, nan: None, inf: None, -inf: None, None: None},
    )


def test_floor_div_is_exact_across_bigint_range(spark):
    values = [0, 6, 7, -1, -7, -8, 2**63 - 1, -(2**63)]
    check(
        spark,
        "bigint",
        lambda value: numbers.floor_div(value, 7),
        {n: n // 7 for n in values},
    )


def test_night_flag_covers_midnight_until_7am(spark):
    expected = {
        at(0): 1,
        at(25199.999): 1,
        at(25200): 0,
        at(86399): 0,
        at(-1): 0,
        None: None,
    }
    check(spark, "timestamp", times.night_flag, expected)


def test_format_millis_truncates_to_seconds(spark):
    expected = {
        1719903599999: "2024-07-02 06:59:59",
        1710037800000: "2024-03-10 02:30:00",
        -1: "1969-12-31 23:59:59",
        253402300800000: None,
        -(2**63): None,
    }
    check(spark, "bigint", times.format_millis, expected)


def test_parse_time_rejects_incomplete_and_invalid_timestamps(spark):
    invalid = [
        "2024-02-30 00:00:00",
        "2024-7-2 00:00:00",
        "2024-07-02",
        "2024-07-02 00:00:00\n",
        "",
    ]
    valid = {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)}
    check(spark, "string", times.parse_time, valid | dict.fromkeys(invalid))


def test_parse_iso_time_applies_offsets_and_defaults_to_utc(spark):
    noon = datetime(2024, 7, 2, 12)
    expected = {
        "2024-07-02T12:00:00.000123Z": noon.replace(microsecond=123),
        "2024-07-02T14:00:00+02:00": noon,
        "2024-07-02T09:30:00,0-0230": noon,
        "2024-07-02T12:00:00": noon,
        "2024-07-02T12:00Z": noon,
        "20240702T120000Z": noon,
        "20240702T1400+02": noon,
        "2024-07-02": datetime(2024, 7, 2),
    }
    invalid = [
        "unknown",
        "2024",
        "12:00:00",
        "2024-07-02T25:00:00Z",
        "2024-07-02T12:00:00 CET",
    ]
    check(spark, "string", times.parse_iso_time, expected | dict.fromkeys(invalid))


def test_lenient_integer_parsing_truncates_toward_zero_without_precision_loss(spark):
    expected = {
        "12": 12,
        " +12 ": 12,
        "012": 12,
        "-12.7": -12,
        "12.": 12,
        "-.9": 0,
        "1.27e2": 127,
        "1e-999999999": 0,
        "0.99999999999999999999": 0,
        "9007199254740993.7": 9007199254740993,
        "9.007199254740993e15": 9007199254740993,
        "-9223372036854775808.5": -(2**63),
    }
    invalid = [
        "9223372036854775808",
        "1e19",
        "1e999999999",
        "",
        ".",
        "-",
        "1 2",
        "\t1",
        "1\n",
        "١٢",
    ]
    check(
        spark,
        "string",
        lambda value: text.parse_number_lenient(value, "bigint"),
        expected | dict.fromkeys(invalid),
    )


def test_lenient_double_parsing_rejects_java_specific_literals(spark):
    invalid = ["NaN", "Infinity", "inf", "1d", "1f", "0x1p3", "1e999", "1,5", "\t1.5"]
    expected = {" -1.5 ": -1.5, "1E2": 100.0, ".5": 0.5} | dict.fromkeys(invalid)
    check(
        spark,
        "string",
        lambda value: text.parse_number_lenient(value, "double"),
        expected,
    )


def test_strict_integer_parsing_accepts_only_digits_with_optional_sign(spark):
    expected = {"+7": 7, "-07": -7} | dict.fromkeys([" 7", "7.0", "7e0", "2147483648"])
    check(
        spark, "string", lambda value: text.parse_value_strict(value, "int"), expected
    )


def test_uniform_hash_is_reproducible_outside_spark(spark):
    expected = {
        key: int(hashlib.md5(f"near:0:{key}".encode()).hexdigest()[:13], 16)
        for key in (7, -1, 2**62)
    }
    check(
        spark, "bigint", lambda key: hashing.uniform_hash("near", lit(0), key), expected
    )

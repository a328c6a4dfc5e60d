"""Tests for decoding raw input. All data, including malformed lines and bytes, is synthetic."""

import json

from pyspark.sql.functions import spark_partition_id

from tests.support import assert_rows_equal, create_df, rows, table
from tests.tables import at
from tillwatch.operators import decode
from tillwatch.schemas import RECORD_SCHEMA
from tillwatch.sources.feeds import read_training_csv

CSV_LINE = "1,1719903599000,7,42,300.01,25199,1.0,1"
VALUES = (1, 1719903599000, 7, 42, 300.01, 25199, 1.0, 1)


def feed(spark, texts):
    lines = [
        (1, line_no, "http", at(0), text) for line_no, text in enumerate(texts, start=1)
    ]
    return table(spark, "feed_lines", lines)


def test_detects_json_only_when_enclosed_in_braces(spark):
    expected = {
        '{"a":1}': "json",
        "{\n}": "json",
        '[{"a":1}]': "csv",
        "{} ": "csv",
        None: "csv",
    }
    result = decode.detect_format(feed(spark, expected))
    assert_rows_equal(result.select("line_text", "line_format"), expected.items())


def test_appends_continuation_lines_to_preceding_record(spark):
    lines = feed(spark, ["x", None, '{"a":', " {1}", '{"a":2}'])
    expected = [
        (1, 1, 2, "x\n", "csv"),
        (1, 3, 2, '{"a":\n {1}', "json"),
        (1, 5, 1, '{"a":2}', "json"),
    ]
    assert_rows_equal(decode.assemble_records(lines), expected)


def test_assembles_record_spanning_multiple_chunks_in_order(spark):
    texts = [str(i) for i in range(10_000)]
    records = decode.assemble_records(feed(spark, texts).repartition(5))
    assert_rows_equal(records, [(1, 1, 10_000, "\n".join(texts), "csv")])


def test_csv_and_json_variants_parse_to_same_values(spark):
    texts = [
        CSV_LINE,
        ",".join(f'"{field}"' for field in CSV_LINE.split(",")),
        CSV_LINE.replace(",", " , "),
        json.dumps({f"V{position}": value for position, value in enumerate(VALUES)}),
        json.dumps(
            {"V0": None}
            | {f.upper(): str(v) for f, v in zip(RECORD_SCHEMA, VALUES, strict=True)}
        ),
    ]
    assert_rows_equal(
        decode.feed_records(feed(spark, texts)).select(*RECORD_SCHEMA),
        [VALUES] * len(texts),
    )


def test_invalid_lines_include_raw_text_and_rejection_reason(spark):
    expected = {
        None: "missing_line",
        "": "wrong_field_count",
        CSV_LINE + ",": "wrong_field_count",
        "1," * 50_000: "wrong_field_count",
        '{"V0":1}{"V0":2}': "invalid_json",
        '{"V0":1},{"V0":2}': "invalid_json",
        '{"V0":1,}': "invalid_json",
        '{"V0":1,"V4":NaN}': "invalid_json",
        '{"V0":1,1e5:2}': "invalid_json",
        '{"V0":01e5}': "invalid_json",
        '{"V0":"\\x"}': "invalid_json",
        '{"V0":1}],"pair":[{"V0":2}': "invalid_json",
        '{"V0":1,"a":' + "[" * 100_000 + "}": "invalid_json",
        '{"V0":1,"a":"\\x"}': "invalid_json",
        '{"v0":1}': "missing_id",
        "V0,V1,V2,V3,V4,V5,V6,V7": "missing_id",
    }
    records = decode.feed_records(feed(spark, expected))
    assert_rows_equal(records.select("raw_text", "problem"), expected.items())


def test_parses_valid_lines_with_edge_case_content(spark):
    expected = {
        '{"V0":1,"V0":2}': 2,
        '{"V0":3,"a":{"b":1,"b":2},"V1":{"c":[{"d":1,"d":2}]}}': 3,
        '{"V0":4,"a":' + "9" * 1200 + "}": 4,
        '{"a":' + "[" * 1100 + "]" * 1100 + ',"V0":5}': 5,
        '{"a":"' + "x" * 21_000_000 + '","V0":6}': 6,
        '7,"' + "," * 30_000 + '",,,,,,': 7,
        '{"a":"1e5,\\"","b":true,"V0":9.007199254740993e15}': 9007199254740993,
        '{"V0":0.99999999999999999999}': 0,
    }
    ids = decode.feed_records(feed(spark, expected)).select("line_no", "trx_id")
    assert_rows_equal(ids, enumerate(expected.values(), start=1))


def test_rejected_record_preserves_original_text(spark):
    rejected_text = '{ "V4": 1.50, "z": {"a": "}"},\n "V1": 1e999, "V4": "\\u0041" }'
    body = f'[{{"V0":1,"note":1,"note":2}}, {rejected_text} ,{{"V0":2}}]'
    records = decode.payload_records(table(spark, "wire_payloads", [(1, at(0), body)]))
    assert_rows_equal(
        records.select("trx_id", "raw_text"),
        [(1, None), (None, rejected_text), (2, None)],
    )


def test_payload_is_split_into_records_or_rejected_entirely(spark):
    bodies = [
        '[{"V0":1},\n{"V0":"x"}]',
        '{"V0":2}',
        "[]",
        '[{"V0":3},4]',
        '[{"V0":5}',
        None,
    ]
    bodies += ['[{"V0":6}],[{"V0":7}]', '[{"V0":8},{"V0":}]', '[{"V0":9},null]']
    payloads = table(
        spark, "wire_payloads", [(n, at(0), body) for n, body in enumerate(bodies)]
    )
    expected = [
        (0, 1, None, None),
        (0, None, "missing_id", '{"V0":"x"}'),
        (1, 2, None, None),
        *[
            (source_id, None, "invalid_body", bodies[source_id])
            for source_id in range(3, 9)
        ],
    ]
    records = decode.payload_records(payloads)
    assert_rows_equal(
        records.select("source_id", "trx_id", "problem", "raw_text"), expected
    )


def test_large_payload_is_fully_parsed_and_distributed_across_partitions(spark):
    body = json.dumps([{"V0": trx_id, "note": "x" * 50} for trx_id in range(40_000)])
    records = decode.payload_records(table(spark, "wire_payloads", [(1, at(0), body)]))
    ids, partition_ids = zip(
        *rows(records.select("trx_id", spark_partition_id())), strict=True
    )
    assert sorted(ids) == list(range(40_000))
    assert len(set(partition_ids)) == 8


def test_type_mismatch_nulls_only_affected_field(spark):
    expected = {
        b' {"TRX_AMOUNT": 2, "TRX_ID": 1}\n': ("ok", 1, 2.0),
        b'{"TRX_ID": "x", "TRX_ID": 1, "a": {"b": ":", "b": 2}, "TRX_AMOUNT": 2}': (
            "ok",
            1,
            2.0,
        ),
        b'{"TRX_ID": 1.0, "TRX_AMOUNT": 2e0}': ("incomplete", None, 2.0),
        b'{"TRX_ID": "1", "TRX_AMOUNT": 2.5}': ("incomplete", None, 2.5),
        b'{"TRX_ID": 9223372036854775808, "TRX_AMOUNT": 2}': ("incomplete", None, 2.0),
        b'{"TRX_AMOUNT": {"TRX_ID": 5}, "TRX_ID": 1}': ("incomplete", 1, None),
        b'{"TRX_ID": 1, "TRX_AMOUNT": 1e999}': ("incomplete", 1, None),
        b'{"TRX_ID": 1, "TRX_AMOUNT": "2"}': ("incomplete", 1, None),
        b'{"trx_id": 1, "TRX_AMOUNT": true}': ("incomplete", None, None),
    }
    malformed = [None, b"", b"null", b'[{"TRX_ID": 1}]', b'{"TRX_ID": 1} x']
    malformed.append(b'{"TRX_ID": 1, "a": "\xff"}')
    expected |= dict.fromkeys(malformed, ("unreadable", None, None))
    decoded = decode.decode_messages(
        create_df(spark, "msg_value binary", [(v,) for v in expected])
    )
    status = decode.message_status(["trx_id", "trx_amount"])
    assert_rows_equal(
        decoded.select("msg_value", status, "trx_id", "trx_amount"),
        [(value, *fields) for value, fields in expected.items()],
    )


def test_training_csv_maps_columns_by_position_and_flags_malformed_lines(
    spark, tmp_path
):
    valid_line = '1,2024-07-02 06:59:59,7,42,"300.01",25199,0,1.0,1,,1'
    lines = [
        "any,names",
        valid_line,
        "",
        "any,names",
        f"2{valid_line[1:]},extra",
        "3,noon,7",
        "4," * 30_000,
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    (tmp_path / "b.csv").write_bytes(f"{valid_line}\r\n5{valid_line[1:]}\r\n".encode())
    history = read_training_csv(spark, str(tmp_path))
    assert_rows_equal(
        history.select("trx_id", "client_id", "malformed"),
        [(1, 7, False), (5, 7, False)]
        + [(None, None, True), (2, 7, True), (3, 7, True), (4, 4, True)],
    )
    assert_rows_equal(
        history.where("trx_id = 5"),
        [(5, at(25199), 7, 42, 300.01, 25199, 0, 1.0, 1, None, 1, False, True)],
    )


def test_invalid_character_affects_only_its_own_field(spark, tmp_path):
    def make_line(trx_id, client_id):
        return f"{trx_id},,{client_id},42,,,,,,,1"

    lines = [
        "header",
        make_line(1, "7\ufffe"),
        make_line(2, "7\r7"),
        make_line(3, 7) + "\ufffe,12",
        make_line("\0", 7),
    ]
    (tmp_path / "a.csv").write_bytes("\n".join(lines).encode())
    history = read_training_csv(spark, str(tmp_path))
    assert_rows_equal(
        history.select("trx_id", "client_id", "terminal_id", "right_width"),
        [
            (1, None, 42, True),
            (2, None, 42, True),
            (3, 7, 42, False),
            (None, 7, 42, True),
        ],
    )

"""Ingestion tests using files on disk. All contents, including malformed lines, are synthetic."""

import json
import os
from dataclasses import replace
from datetime import UTC, datetime
from math import inf, nan
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.support import assert_rows_equal, rows
from tests.tables import at, write_tables
from tillwatch.ml.classifier import AMOUNT_AND_LABEL
from tillwatch.plans import dashboard, delivery, ingestion
from tillwatch.schemas import CURRENT_FIELD_NAMES, SERVED_SCHEMA
from tillwatch.session import temporary_settings
from tillwatch.sources.served_store import open_served_table
from tillwatch.sources.topic import scan_topic
from tillwatch.streaming import ingest, replay, scoring
from tillwatch.streaming.watch import BatchMonitor, read_batch_log


def line(trx_id, amount=9.5):
    return f"{trx_id},1719903599000,7,42,{amount},25199,1.0,1"


def write_landing_file(
    directory: Path, name: str, text: str, modified: int = 1_800_000_000
) -> str:
    directory.mkdir(exist_ok=True)
    (directory / name).write_text(text)
    os.utime(directory / name, (modified, modified))
    return str(directory)


@pytest.fixture
def outputs(tmp_path):
    dir_names = ("topic", "quarantine", "checkpoint", "staging", "manifest")
    return ingest.IngestOutputs(**{name: str(tmp_path / name) for name in dir_names})


def test_json_array_payload_is_staged_and_published(spark, tmp_path, outputs):
    record = dict(
        zip([f"V{n}" for n in range(8)], json.loads(f"[{line(1)}]"), strict=True)
    )
    landing_dir = write_landing_file(
        tmp_path / "in", "body.json", json.dumps([record, {"V0": 2}], indent=2)
    )
    ingest.ingest_payloads(spark, landing_dir, outputs)

    staged_lines = [
        text for file in Path(outputs.staging).rglob("*.csv") for text in file.open()
    ]
    assert sorted(staged_lines) == [line(1) + "\n", "2,,,,,,,\n"]
    for (value,) in rows(scan_topic(spark, outputs.topic).select("msg_value")):
        message = json.loads(value)
        assert list(message) == [*CURRENT_FIELD_NAMES.values(), "@timestamp"]
        assert message["@timestamp"] == "2027-01-15T08:00:00.000000Z"


def test_restart_reads_only_new_files_regardless_of_modification_time(
    spark, tmp_path, outputs
):
    source_dir = write_landing_file(
        tmp_path / "in", "a.csv", f"{line(1)}\n{line(1)}\n\nné\n"
    )
    ingest.publish_staged(spark, source_dir, outputs)
    write_landing_file(
        tmp_path / "in", "b.csv", f'{line(2)}\n{{"V0":3}}', modified=1_000_000_000
    )
    ingest.publish_staged(spark, source_dir, outputs)

    assert_rows_equal(
        ingest.read_published_records(spark, outputs.topic).select("trx_id"),
        [(1,), (1,), (2,)],
    )
    quarantined_df = ingest.read_quarantine(spark, outputs.quarantine).select(
        "raw_text"
    )
    assert_rows_equal(quarantined_df, [("",), ("né",), ('{"V0":3}',)])
    manifest = rows(ingest.read_manifest(spark, outputs.manifest))
    file_stats = {Path(row[0]).name: row[1:] for row in manifest}
    assert file_stats == {
        "a.csv": (4, 1, 2 * len(line(1)) + 3),
        "b.csv": (2, 0, len(line(2)) + 8),
    }


def test_multiline_records_are_assembled_across_file_splits(spark, tmp_path, outputs):
    records = [
        json.dumps({"V0": trx_id, "V4": trx_id / 2}, indent=2) for trx_id in range(300)
    ]
    source_dir = write_landing_file(
        tmp_path / "in", "a.txt", "# made-up preamble\n" + "\n\n".join(records)
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        ingest.ingest_feed(spark, source_dir, outputs, multiline=True)
    published_df = ingest.read_published_records(spark, outputs.topic).select(
        "trx_id", "trx_amount"
    )
    assert_rows_equal(published_df, [(trx_id, trx_id / 2) for trx_id in range(300)])
    assert ingest.read_quarantine(spark, outputs.quarantine).count() == 1


def test_audit_lists_each_file_once(spark, tmp_path, outputs):
    for name in ("a.csv", "b.csv"):
        source_dir = write_landing_file(tmp_path / "in", name, "x\n \n")
        ingest.audit_staged(spark, source_dir, outputs.manifest, outputs.checkpoint)
    assert_rows_equal(
        ingest.read_manifest(spark, outputs.manifest).drop("file_path"), [(2, 0, 2)] * 2
    )


def test_manifest_includes_empty_files_and_does_not_split_on_bare_cr(
    spark, tmp_path, outputs
):
    # This setting makes the stream compact its file source log on the second batch.
    with temporary_settings(
        spark, {"spark.sql.streaming.fileSource.log.compactInterval": "2"}
    ):
        ingest.publish_staged(
            spark, write_landing_file(tmp_path / "in", "a.csv", ""), outputs
        )
        write_landing_file(tmp_path / "in", "b.csv", "")
        ingest.publish_staged(
            spark,
            write_landing_file(tmp_path / "in", "c d.csv", "a\rb\r\ncd\n"),
            outputs,
        )
    manifest = rows(ingest.read_manifest(spark, outputs.manifest))
    file_stats = sorted((Path(row[0]).name, *row[1:]) for row in manifest)
    assert file_stats == [
        ("a.csv", 0, 0, 0),
        ("b.csv", 0, 0, 0),
        ("c%20d.csv", 2, 0, 5),
    ]


def test_replay_publishes_each_line_exactly_once_after_failure(
    spark, tmp_path, monkeypatch
):
    raw_texts = [line(1), line(2).replace(",", ";"), ' [{"V0":3}] ', "cut", "lost"]
    lines = [
        (9, line_no, "http", at(0), text)
        for line_no, text in enumerate(raw_texts, start=1)
    ]
    fixes = [(1, line(91)), (4, line(94)), (4, line(4)), (4, None)]
    input_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "out")

    def write_sender_fixes(first_id, fixes, **tables):
        fix_rows = [
            (fix_id, at(1), 9, *fix) for fix_id, fix in enumerate(fixes, first_id)
        ]
        write_tables(input_dir, sender_fixes=fix_rows, **tables)

    write_sender_fixes(0, fixes, feed_lines=lines)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            replay, "write_topic", Mock(side_effect=OSError("made-up failure"))
        )
        ingestion.replay_quarantine(spark, input_dir, output_dir)
    write_sender_fixes(10, [(2, line(92))])
    recovered_df = ingestion.replay_quarantine(spark, input_dir, output_dir).select(
        "line_no", "repair", "trx_id"
    )
    assert_rows_equal(
        recovered_df, [(2, "parser", 2), (3, "parser", 3), (4, "sender", 4)]
    )
    quarantined_df = replay.still_quarantined(spark, f"{output_dir}/quarantine")
    assert_rows_equal(quarantined_df.select("raw_text"), [("lost",)])


def test_monitored_streams_log_each_batch_and_populate_dashboard(
    spark, tmp_path, capsys, caplog
):
    history = [{"trx_id": n, "trx_amount": 5.0, "is_fraud": float(n)} for n in (0, 1)]
    input_dir = write_tables(tmp_path, labelled_history=history)
    output_dir = str(tmp_path / "out")
    payload = [
        {"V0": 4711, "V2": 7, "V3": 8, "V4": 2, "V6": 1},
        {"V0": 2, "V4": 4},
        {"V4": 100},
    ]
    landing_dir = write_landing_file(tmp_path / "in", "a.json", json.dumps(payload))
    monitor = BatchMonitor(str(tmp_path / "log"), preview_rows=5)
    with caplog.at_level("INFO", "tillwatch"):
        for _ in range(2):
            delivery.ingest_and_score(
                spark, input_dir, landing_dir, output_dir, watch=monitor
            )

    batch_log_df = read_batch_log(spark, monitor.batch_log).select(
        "stage", "rows_in", "passed", "mean_amount"
    )
    assert_rows_equal(batch_log_df, [("ingest", 3, 2, 3.0), ("score", 2, 1, 2.0)])
    assert "score batch 0: 1 passed, 1 rejected" in caplog.text
    assert capsys.readouterr().out.count("|4711") == 2
    expected = [
        ("client", 7, 1, 1.0, 2.0, 0, None),
        ("terminal", 8, 1, None, None, None, 2.0),
    ]
    assert_rows_equal(
        dashboard.read_panel_metrics(spark, f"{output_dir}/served"), expected
    )
    assert not rows(
        dashboard.read_dashboard(spark, f"{output_dir}/served", where="client_id <> 7")
    )


def test_batch_log_is_exact_for_empty_and_edge_case_batches(spark, tmp_path, outputs):
    monitor = BatchMonitor(str(tmp_path / "log"))
    # Both timestamps are 01:30 in the session time zone, on the night daylight saving time ends.
    early, late = (datetime(2026, 11, 1, hour, 30, tzinfo=UTC) for hour in (5, 6))
    batches = [
        {early: []},
        {early: ["no record"]},
        {
            early: [line(1, 1), line(1, 2), line(2, "")],
            late: [line(1, 3), line("", 50)],
        },
        {late: [line(3, 0.1 + 0.2)]},
        {late: [line(4, 1.7e308)] * 2},
    ]
    for batch_id, files in enumerate(batches):
        for mtime, lines in files.items():
            write_landing_file(
                tmp_path / "in",
                f"{batch_id}-{mtime.hour}.csv",
                "\n".join(lines),
                mtime.timestamp(),
            )
        ingest.publish_staged(spark, str(tmp_path / "in"), outputs, watch=monitor)
    expected = [
        ("ingest", 0, None, None, 0, 0, 0, None, None, None, None),
        ("ingest", 1, early, early, 1, 0, 1, None, None, None, None),
        ("ingest", 2, early, late, 5, 4, 1, 2.0, 1.0, 1.0, 3.0),
        ("ingest", 3, late, late, 1, 1, 0, 0.1 + 0.2, None, 0.1 + 0.2, 0.1 + 0.2),
        # Spark's mean and standard deviation overflow; the log stores the results unchanged.
        ("ingest", 4, late, late, 2, 2, 0, inf, nan, 1.7e308, 1.7e308),
    ]
    assert_rows_equal(read_batch_log(spark, monitor.batch_log), expected, tolerance=0)


def test_ingest_rejects_staging_dir_inside_source_dir(spark, tmp_path, outputs):
    source_dir = write_landing_file(tmp_path / "in", "a.txt", line(1))
    with pytest.raises(ValueError, match="staging folder"):
        ingest.ingest_feed(
            spark, source_dir, replace(outputs, staging=f"file:{source_dir}/staged")
        )


def test_upsert_keeps_latest_correction_across_lines_files_and_streams(
    spark, tmp_path, outputs
):
    initial_content = "\n".join([line(1, 1), line(2, 1), line(3, 1), line(1, 2)])
    write_landing_file(tmp_path / "lines", "z.txt", initial_content, 100)
    ingest.ingest_feed(
        spark, write_landing_file(tmp_path / "lines", "a.txt", line(2, 3), 200), outputs
    )
    payload_dir = write_landing_file(
        tmp_path / "bodies", "b.json", '{"V0": 3, "V4": 4, "V6": 0}', 300
    )
    ingest.ingest_payloads(
        spark, payload_dir, replace(outputs, checkpoint=str(tmp_path / "other"))
    )

    history_dir = write_landing_file(
        tmp_path / "history", "h.csv", "header\n1,,,,5,,,1,,,\n2,,,,5,,,0,,,"
    )
    paths = [str(tmp_path / name) for name in ("served", "rejects", "state")]
    endpoints = scoring.ScoringEndpoints(outputs.topic, *paths)
    scoring.train_and_score(
        spark, history_dir, endpoints, AMOUNT_AND_LABEL, history_format="csv"
    )
    served_df = open_served_table(spark, endpoints.target, SERVED_SCHEMA).read()
    expected = [(1, 2.0, 1.0), (2, 3.0, 1.0), (3, 4.0, 0.0)]
    assert_rows_equal(served_df.select("trx_id", "trx_amount", "prediction"), expected)

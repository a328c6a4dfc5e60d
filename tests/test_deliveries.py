import json
from datetime import date

import pytest

from tests.support import assert_rows_equal, table
from tests.tables import at
from tillwatch.sources import deliveries
from tillwatch.sources.storage import Folder
from tillwatch.sources.tables import load_table


@pytest.fixture
def history(spark):
    purchases = [
        (0, None),
        (1, at(0)),
        (2, at(86399)),
        (3, at(86400)),
        (4, at(3 * 86400)),
    ]
    return table(spark, "labelled_history", purchases)


def get_file_mtimes(output_dir):
    return {file: file.stat().st_mtime_ns for file in output_dir.glob("*=*/*.json")}


def test_daily_export_writes_exactly_the_masked_fields_and_is_idempotent(
    history, tmp_path
):
    assert deliveries.run_daily_export(history, str(tmp_path), "monday")
    assert not deliveries.run_daily_export(history, str(tmp_path), "monday")
    records = [
        json.loads(line) for file in get_file_mtimes(tmp_path) for line in file.open()
    ]
    assert [list(record) for record in records] == [[f"V{n}" for n in range(8)]] * 5


def test_backfills_missing_dates_without_rewriting_existing_partitions(
    spark, history, tmp_path
):
    output_dir = tmp_path / "dates"
    rejects_dir = str(tmp_path / "rejects")
    partial_history = history.where("trx_id <> 3")
    cutoff = date(2024, 7, 4)
    assert deliveries.export_new_dates(
        partial_history, str(output_dir), rejects_dir, cutoff
    ) == [date(2024, 7, 2)]
    assert deliveries.export_new_dates(
        partial_history, str(output_dir), rejects_dir
    ) == [date(2024, 7, 5)]
    mtimes_before = get_file_mtimes(output_dir)
    assert deliveries.export_new_dates(history, str(output_dir), rejects_dir) == [
        date(2024, 7, 3)
    ]
    assert mtimes_before.items() < get_file_mtimes(output_dir).items()
    assert_rows_equal(load_table(spark, rejects_dir).select("trx_id"), [(0,)])


def test_rerun_completes_partially_failed_export(spark, history, tmp_path):
    output_dir = str(tmp_path / "dates")
    rejects_dir = str(tmp_path / "rejects")
    original_rename = Folder._rename

    def fail_on_second_date(self, src, dst):
        if dst.endswith("2024-07-03"):
            raise OSError("made-up failure")
        original_rename(self, src, dst)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "_rename", fail_on_second_date)
        deliveries.export_new_dates(history, output_dir, rejects_dir)
    deliveries.export_new_dates(history, output_dir, rejects_dir)
    exported_df = deliveries.read_partitioned_deliveries(spark, output_dir)
    assert_rows_equal(exported_df.select("V0"), [(1,), (2,), (3,), (4,)])

import os
from functools import partial
from types import SimpleNamespace

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    create_df,
    rows,
)
from tests.tables import make_edge_case_tables, write_tables
from tillwatch import workspace
from tillwatch.operators.keys import sum_per_key
from tillwatch.plans import preparation, serving, serving_sql
from tillwatch.sources import merge_table
from tillwatch.sources.merge_table import UpsertTable, MergeTable, upsert_by_key
from tillwatch.sources.storage import Folder
from tillwatch.sources.tables import load_table, publish_version, save_table

TABLE_SCHEMA = {"id": "int", "value": "int", "version": "int"}


def list_visible_files(path):
    return sorted(name for name in os.listdir(path) if name[0] not in "._")


def make_incremental_batch(spark, *values):
    return create_df(spark, "id int, value int, version int", values)


def test_failed_write_keeps_previous_table_version(spark, tmp_path):
    path = str(tmp_path)

    def write_then_fail(staging_path):
        spark.range(2).write.parquet(staging_path)
        raise OSError("made-up failure")

    save_table(spark.range(1), path)
    with pytest.raises(OSError):
        publish_version(spark, path, write_then_fail)
    assert load_table(spark, path).count() == 1
    save_table(spark.range(3), path)
    assert load_table(spark, path).count() == 3


def test_folder_discards_only_paths_it_created(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    folder = Folder(spark, str(tmp_path))
    folder.publish("ours", os.mkdir)
    for name in ("theirs", "ours", "", ".."):
        folder.discard_own(name)
    assert list_visible_files(tmp_path) == ["theirs"]


def test_upsert_replaces_whole_rows_and_is_idempotent(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path / "table"), TABLE_SCHEMA, "id", "version")
    rejects = UpsertTable(
        spark, str(tmp_path / "rejects"), TABLE_SCHEMA, "version", "value"
    )
    upsert = partial(upsert_by_key, table=table, rejects=rejects)
    assert not rows(table.read())
    upsert(
        make_incremental_batch(spark, (1, 10, 1), (2, 20, 2), (None, 30, 3)), number=0
    )
    for _ in range(2):
        upsert(
            make_incremental_batch(spark, (1, None, 5), (1, 11, 4), (None, 31, 6)),
            number=1,
        )
    assert_rows_equal(table.read(), [(1, None, 5), (2, 20, 2)])
    assert_rows_equal(rejects.read().select("value"), [(30,), (31,)])


def test_compaction_preserves_data_and_parts_from_earlier_runs(spark, tmp_path):
    UpsertTable(spark, str(tmp_path), TABLE_SCHEMA, "id", "version").add(
        make_incremental_batch(spark, (1, 10, 1)), 0
    )
    table = UpsertTable(spark, str(tmp_path), TABLE_SCHEMA, "id", "version")
    table.add(make_incremental_batch(spark, (1, 11, 2)), 1)
    table.compact()
    table.vacuum()
    table.add(make_incremental_batch(spark, (1, 99, 9)), 1)
    assert_rows_equal(table.increments(), [(1, 11, 2)])
    assert list_visible_files(tmp_path) == ["increments_0_0", "increments_0_1"]


def test_auto_compaction_does_not_double_count_sums(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merge_table, "MAX_PARTS", 2)
    table = MergeTable(
        spark, str(tmp_path), TABLE_SCHEMA, partial(sum_per_key, keys=["id"]), "orc"
    )
    for batch_id in range(7):
        table.add(make_incremental_batch(spark, (1, batch_id, 1)), batch_id)
    assert_rows_equal(table.read(), [(1, 21, 7)])
    assert table.increments().count() <= 2


def test_key_lookup_uses_predicate_pushdown(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), TABLE_SCHEMA, "id", "version")
    table.add(
        make_incremental_batch(
            spark, (None, 0, 0), *[(key, 0, 0) for key in range(1000)]
        ),
        0,
    )
    table.add(make_incremental_batch(spark, (7, 1, 1)), 1)
    result = table.rows_for(
        make_incremental_batch(spark, (7,), (999,), (None,), (5000,))
    )
    assert_rows_equal(result, [(7, 1, 1), (999, 0, 0), (None, 0, 0)])
    assert "PushedFilters: [Or(" in get_executed_plan(result)


def test_table_rejects_claim_from_second_stream(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), TABLE_SCHEMA, "id", "version")
    table.claim("first")
    table.claim("first")
    with pytest.raises(ValueError, match="another stream"):
        table.claim("second")


def test_served_table_upserts_new_log_rows_incrementally(spark, tmp_path):
    log = sorted(
        make_edge_case_tables()["served_log"], key=lambda row: row["write_seq"]
    )
    split_index = next(
        index for index in range(400, 800) if log[index - 1]["trx_id"] is None
    )
    for batch in (log[:split_index], log[split_index:]):
        data_dir = write_tables(tmp_path, served_log=batch)
        served = serving.upsert_served_table(
            spark, data_dir, str(tmp_path / "out"), increments=2
        )
    assert_matches_sql(served, data_dir, serving_sql.UPSERT_SERVED_TABLE)
    rejects = spark.read.parquet(f"{tmp_path}/out/rejects/increments*").select(
        "write_seq"
    )
    assert_rows_equal(
        rejects, [(row["write_seq"],) for row in log if row["trx_id"] is None]
    )


def test_small_increments_do_not_rewrite_whole_served_table(spark, tmp_path):
    for write_seqs in (range(3000), range(3000, 3002), range(3002, 3004)):
        data_dir = write_tables(
            tmp_path, served_log=[(n, 0, n * 7919 % 3001) for n in write_seqs]
        )
        served = serving.upsert_served_table(
            spark, data_dir, str(tmp_path / "out"), increments=2
        )
    assert served.count() == 3001
    assert spark.read.parquet(f"{tmp_path}/out/served/increments*").count() < 3010
    superseded = merge_table.superseded_parts(spark, f"{tmp_path}/out/served").collect()
    assert all("increments_300" in part_path for (part_path,) in superseded)


def test_scratch_space_cleans_up_only_its_own_files(spark):
    root = workspace.shared_root(spark).removeprefix("file:")
    outer_df = workspace.stash(spark.range(2))
    entries_before = os.listdir(root)
    with workspace.scratch_space():
        assert workspace.stash(outer_df).count() == 2
    assert os.listdir(root) == entries_before


def test_profile_merge_is_idempotent(spark, awkward_dir, tmp_path):
    first = rows(preparation.refresh_client_profiles(spark, awkward_dir, str(tmp_path)))
    second = preparation.refresh_client_profiles(spark, awkward_dir, str(tmp_path))
    assert_rows_equal(second, first, tolerance=0)


def test_every_transaction_is_either_clean_or_quarantined(spark, awkward_dir, tmp_path):
    problems = rows(
        preparation.validate_transactions(spark, awkward_dir, str(tmp_path))
    )
    invalid_ids = {trx_id for trx_id, problem, _ in problems if problem != "repeated"}
    all_ids = {row["trx_id"] for row in make_edge_case_tables()["card_transactions"]}
    for verdict, expected in (
        ("clean", all_ids - invalid_ids),
        ("quarantine", invalid_ids),
    ):
        partition_df = spark.read.parquet(
            f"{tmp_path}/transactions/v000001/verdict={verdict}"
        )
        assert_rows_equal(
            partition_df.select("trx_id"), [(trx_id,) for trx_id in expected]
        )


def make_mock_session(master, settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_workspace_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert workspace.new_workspace_path(session, "stash").startswith(
        "hdfs:///shared/stash-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_workspace_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(make_mock_session(master, {}))

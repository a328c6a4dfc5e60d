import hashlib
from collections import Counter

import pytest

from tests.support import assert_rows_equal, create_df, rows, table
from tests.tables import write_tables
from tillwatch.operators import rules, sampling, watchlists
from tillwatch.operators.rules import RuleConfig
from tillwatch.plans import labelling
from tillwatch.sources.tables import load_table


def test_large_amount_threshold_is_exclusive(spark):
    amounts_df = create_df(
        spark, "trx_amount double", [(300.0,), (300.01,), (float("nan"),), (None,)]
    )
    flagged_df = rules.flag_large_amount(amounts_df).select("large_amount")
    assert rows(flagged_df) == [(False,), (True,), (False,), (False,)]


def test_overlapping_terminal_entries_flag_each_row_once(spark):
    watchlist_df = table(
        spark, "terminal_watchlist", [(5, 1), (6, 1), (6, 1), (None, 1), (4, None)]
    )
    transactions_df = create_df(
        spark, "terminal_id bigint, trx_days int", [(1, d) for d in (4, 5, 6, 33, 34)]
    )
    flagged_df = watchlists.flag_terminal_watchlist(
        transactions_df, watchlist_df, 28
    ).drop("terminal_id")
    assert_rows_equal(
        flagged_df, [(4, False), (5, True), (6, True), (33, True), (34, False)]
    )


def test_overlapping_client_entries_yield_one_row_per_distinct_match(spark):
    watchlist_df = table(spark, "client_watchlist", [(5, 1), (6, 1), (6, 1)])
    transactions_df = create_df(
        spark, "client_id bigint, trx_days int", [(1, d) for d in (4, 5, 6, 19, 20)]
    )
    joined_df = watchlists.join_client_watchlist(
        transactions_df, watchlist_df, 14
    ).drop("client_id")
    assert_rows_equal(joined_df, [(5, 5), (5, 6), (6, 6), (6, 19)])


def test_watchlist_duration_must_be_at_least_one_day(spark):
    empty_df = table(spark, "card_transactions", [])
    with pytest.raises(ValueError, match="at least one day"):
        watchlists.flag_terminal_watchlist(
            empty_df, table(spark, "terminal_watchlist", []), 0
        )


def test_sample_size_is_exact_regardless_of_partitioning(spark):
    input_rows = [(size, key) for size in (2, 3, 5, 6, 1000) for key in range(size)]
    df = create_df(spark, "size int, key int", input_rows)
    samples = [
        sorted(
            rows(
                sampling.sample_exact_fraction(
                    df.repartition(num_partitions), "size", "key"
                )
            )
        )
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1]
    assert Counter(size for size, _, _ in samples[0]) == {3: 1, 5: 1, 6: 2, 1000: 333}


def expected_one_third_sample(group, keys):
    def compute_digest(key):
        parts = [str(part) for part in ("pick", group, key) if part is not None]
        return hashlib.md5(":".join(parts).encode()).digest()

    return [
        (key, group, len(keys))
        for key in sorted(keys, key=compute_digest)[: len(keys) // 3]
    ]


def test_sample_selects_smallest_digests_in_large_small_and_null_groups(spark):
    groups = {
        None: range(400),
        -1: [None, *range(900)],
        **{n: range(n % 8) for n in range(200)},
    }
    input_rows = [(key, group) for group, keys in groups.items() for key in keys]
    df = create_df(spark, "key int, pool int", input_rows)
    sampled_df = sampling.sample_exact_fraction(df, "pool", "key")
    assert_rows_equal(
        sampled_df,
        [
            row
            for group, keys in groups.items()
            for row in expected_one_third_sample(group, keys)
        ],
    )


def test_audit_sample_deduplicates_and_skips_null_ids(spark, tmp_path):
    def sample_transactions(id_pairs):
        transactions = [
            {"trx_id": trx_id, "terminal_id": terminal} for trx_id, terminal in id_pairs
        ]
        return labelling.sample_exact_third(
            spark, write_tables(tmp_path, card_transactions=transactions)
        )

    assert_rows_equal(sample_transactions([]), [])
    id_pairs = [
        (trx_id, terminal) for trx_id in range(7) for terminal in (1, 1, 2, None)
    ]
    expected = expected_one_third_sample(1, range(7)) + expected_one_third_sample(
        2, range(7)
    )
    assert_rows_equal(
        sample_transactions([*id_pairs, (None, 1), *[(9, 3)] * 3]), expected
    )


def test_daily_sample_is_exact_when_prefilter_is_too_selective(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_SIFT_MARGIN", 0.5)
    monkeypatch.setattr("tillwatch.operators.tiles.TILE_ROWS", 8)

    def get_expected_keys(day):
        digests = {
            key: hashlib.md5(f"t:{day}:{key}".encode()).digest() for key in range(500)
        }
        return sorted(digests, key=digests.get)[:2]

    expected = [
        (day, rank, key)
        for day in range(20)
        for rank, key in enumerate(get_expected_keys(day), 1)
    ]
    sampled_df = sampling.sample_keys_per_day(
        spark.range(500), "id", spark.range(20), 2, "t"
    )
    assert_rows_equal(sampled_df, expected)


def test_daily_sample_returns_all_keys_when_fewer_than_requested(spark):
    sampled_df = sampling.sample_keys_per_day(
        spark.range(1), "id", spark.range(2), 3, "t"
    )
    assert_rows_equal(sampled_df, [(0, 1, 0), (1, 1, 0)])


def test_pick_candidate_is_uniform_and_drops_rows_without_candidates(spark):
    input_rows = [(key, [10, 20, 30]) for key in range(3000)] + [(-1, []), (-2, None)]
    df = create_df(spark, "key bigint, options array<bigint>", input_rows)
    selection_counts = Counter(
        rows(sampling.pick_candidate(df, "options", "key", "pick").select("pick"))
    )
    assert sum(selection_counts.values()) == 3000
    assert len(selection_counts) == 3 and min(selection_counts.values()) > 900


def test_amount_is_scaled_once_per_selection(spark):
    amounts_df = create_df(
        spark, "trx_id bigint, trx_amount double", [(n, 10.0) for n in range(3)]
    )
    selected_df = create_df(spark, "trx_id bigint", [(1,), (2,), (2,)])
    scaled_df = rules.scale_selected_amounts(amounts_df, selected_df)
    assert_rows_equal(scaled_df, [(0, 10.0, 0), (1, 50.0, 1), (2, 250.0, 2)])


def test_last_matching_rule_sets_scenario_and_first_counts_as_new_hit(spark):
    schema = "trx_id bigint, client_id bigint, terminal_id bigint, trx_amount double, trx_days int"
    transactions = [(0, 1, 1, 9.0, 0), (1, 1, 1, 400.0, 0), (2, 1, 2, 400.0, 0)]
    transactions += [(3, 3, 2, 9.0, 0), (4, 3, 1, 100.0, 0)]
    labelled_df = rules.label_transactions(
        create_df(spark, schema, transactions),
        table(spark, "terminal_watchlist", [(0, 2)]),
        table(spark, "client_watchlist", [(0, 3)]),
        RuleConfig(pick_denominator=1),
    )
    assert_rows_equal(
        labelled_df.select("trx_id", "fraud_scenario"), enumerate([0, 1, 2, 3, 3])
    )
    assert_rows_equal(
        rules.count_rule_hits(labelled_df), [(1, 2, 2), (2, 2, 1), (3, 2, 1)]
    )


def test_labelled_dataset_is_reproducible_and_stored_chronologically(
    spark, awkward_dir, tmp_path
):
    first_run = rows(
        labelling.build_labelled_dataset(spark, awkward_dir, str(tmp_path))
    )
    assert_rows_equal(
        labelling.build_labelled_dataset(spark, awkward_dir, str(tmp_path)), first_run
    )

    part_files = sorted((tmp_path / "labelled" / "v000002").glob("part-*"))
    stored_ids = [
        row
        for file in part_files
        for row in rows(spark.read.parquet(str(file)).select("trx_id"))
    ]
    assert stored_ids == [(position,) for position in range(len(first_run))]
    report = rows(load_table(spark, str(tmp_path / "rule_hits")))
    assert sum(new_hits for _, _, new_hits in report) == sum(
        row[-2] for row in first_run
    )


def test_relabel_after_watchlist_update_is_idempotent(spark, awkward_dir, tmp_path):
    assert rows(
        labelling.relabel_after_watchlist_update(spark, awkward_dir, str(tmp_path))
    )
    assert not rows(
        labelling.relabel_after_watchlist_update(spark, awkward_dir, str(tmp_path))
    )

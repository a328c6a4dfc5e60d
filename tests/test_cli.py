import pytest

from tests.support import assert_rows_equal, fetch_sql_rows
from tests.tables import write_tables
from tillwatch import cli
from tillwatch.plans.sql_fragments import LATEST_SERVED_ROWS
from tillwatch.sources.tables import load_table


def run(spark, *args):
    cli.run(spark, cli.build_parser().parse_args([str(arg) for arg in args]))


@pytest.mark.parametrize("command", [[], ["label-transactions"], ["ingest-feed"]])
def test_help_prints_usage(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.build_parser().parse_args([*command, "--help"])
    assert "usage: tillwatch" in capsys.readouterr().out


def test_cli_options_set_rule_parameters(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, terminal_watchlist=[(1, 7), (5, 7)], client_watchlist=[]
    )
    options = [
        "--data-dir",
        input_dir,
        "--terminal-watch-days",
        3,
        "--save",
        tmp_path / "periods",
    ]
    run(spark, "merge-watchlist-periods", *options)
    periods = load_table(spark, str(tmp_path / "periods"))
    assert_rows_equal(periods, [("terminal", 7, 1, 3, 1), ("terminal", 7, 5, 7, 1)])


def test_dashboard_applies_filter_before_limits(spark, awkward_dir, tmp_path):
    options = [
        "--where",
        "client_id = 3",
        "--limits",
        1,
        1,
        "none",
        1,
        "--save",
        tmp_path,
    ]
    run(spark, "scoped-dashboard", "--data-dir", awkward_dir, *options)
    query = (
        f"SELECT DISTINCT 3, terminal_id FROM {LATEST_SERVED_ROWS} WHERE client_id = 3"
    )
    expected = [(1, 3), (2, 3), (4, 3), *fetch_sql_rows(awkward_dir, query)]
    assert_rows_equal(
        load_table(spark, str(tmp_path)).select("panel", "group_id"), expected
    )


def test_prints_result_without_save_option(spark, tmp_path, capsys):
    input_dir = write_tables(tmp_path, card_transactions=[{"trx_id": 1, "trx_days": 1}])
    run(spark, "day-spine", "--data-dir", input_dir, "--origin", "2030-01-31")
    assert "2030-02-01" in capsys.readouterr().out

import random
from itertools import pairwise
from unittest.mock import Mock

from tests.support import assert_matches_sql, assert_rows_equal, create_df, rows, table
from tests.tables import write_tables
from tillwatch.operators import components, networks
from tillwatch.plans import investigation, investigation_sql

EDGE_SCHEMA = "client_id bigint, terminal_id bigint, trx_days int"


def test_connected_components_converge_quickly_on_chain_and_star_graphs(
    spark, monkeypatch
):
    choose_groups_spy = Mock(wraps=components._choose_groups)
    monkeypatch.setattr(components, "_choose_groups", choose_groups_spy)
    chain, star = range(2000), range(2000, 4000)
    edges = [*pairwise(chain), *[(star[-1], leaf) for leaf in star], (0, 1)]
    components_df = components.with_component(
        spark.range(4001),
        create_df(spark, "a bigint, b bigint", edges).repartition(8),
        "id",
    )
    nodes_by_component = {}
    for node, component in rows(components_df):
        nodes_by_component.setdefault(component, set()).add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(chain),
        set(star),
        {4000},
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    assert choose_groups_spy.call_count < 15


def test_fraud_rings_match_sql_on_sparse_random_graph(spark, tmp_path):
    rng = random.Random(2)
    fraud_rows = [
        {
            "trx_id": trx_id,
            "client_id": rng.randrange(300),
            "terminal_id": rng.randrange(100),
            "trx_days": rng.randrange(3),
            "is_fraud": 1.0,
        }
        for trx_id in range(330)
    ]
    input_dir = write_tables(tmp_path, labelled_history=fraud_rows)
    rings_df = investigation.fraud_rings(spark, input_dir)
    assert_matches_sql(rings_df, input_dir, investigation_sql.FRAUD_RINGS)


def test_exposure_hops_use_shortest_path_and_break_ties_by_lowest_source_id(spark):
    # Card n paid at terminals n and n + 1. Terminals 0 and 5 are watchlisted; card 9's edge is too old.
    edges = [(card, card + offset, 40) for card in range(5) for offset in (0, 1)] + [
        (9, 0, 12)
    ]
    watchlist_df = table(
        spark, "terminal_watchlist", [(13, 0), (40, 5), (12, 2), (41, 3)]
    )
    hops_df = networks.compute_exposure_hops(
        create_df(spark, EDGE_SCHEMA, edges), watchlist_df, 28
    )
    assert_rows_equal(hops_df, [(0, 1, 0), (1, 3, 0), (2, 5, 0), (3, 3, 5), (4, 1, 5)])


def test_risk_propagates_one_hop_per_step_in_bipartite_graph(spark):
    edges_df = create_df(spark, EDGE_SCHEMA, [(1, 1), (1, 2), (1, 2)])
    risk_df = networks.propagate_risk(
        edges_df, table(spark, "terminal_watchlist", [(None, 1)]), steps=1
    )
    assert_rows_equal(
        risk_df, [("client", 1, 0.425), ("terminal", 1, 0.15), ("terminal", 2, 0.0)]
    )

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_matches_sql, assert_rows_equal, rows, table
from tests.tables import write_tables
from tillwatch.operators import nearest, spatial, tiles
from tillwatch.operators.keys import top_per_group
from tillwatch.plans import investigation, investigation_sql, proximity, proximity_sql
from tillwatch.workspace import stash


def test_near_terminals_excludes_radius_boundary(spark):
    cardholders = table(
        spark, "cardholders", [(0, 0.0, 0.0), (1, 50.0, 50.0), (2, None, 0.0)]
    )
    points = [(10, 3.0, 4.0), (13, -1.0, -1.0), (11, 3.0, 3.9), (12, 0.0, 0.0)]
    result = spatial.near_terminals(cardholders, table(spark, "terminals", points))
    assert_rows_equal(result, [(0, [11, 12, 13], 3), (1, [], 0), (2, [], 0)])


def test_radius_join_handles_extreme_coordinates(spark):
    points = [(1, 1e300, -1e300), (2, 2e300, -1e300), (3, -1.7e308, 1.7e308)]
    cardholders = table(spark, "cardholders", points)
    terminals = table(spark, "terminals", points)
    pairs = spatial.radius_join(cardholders, terminals)
    assert_rows_equal(pairs, [(1, 1, 0.0), (2, 2, 0.0), (3, 3, 0.0)])


@pytest.mark.parametrize("radius", [0, -1, float("nan"), float("inf")])
def test_radius_join_rejects_invalid_radius(spark, radius):
    with pytest.raises(ValueError, match="radius"):
        spatial.radius_join(
            table(spark, "cardholders", []), table(spark, "terminals", []), radius
        )


def test_nearest_terminals_returns_all_when_fewer_than_requested(spark):
    cardholders = table(spark, "cardholders", [(1, 0.0, 0.0)])
    terminals = table(spark, "terminals", [(9, 3.0, 4.0), (8, -4.0, 3.0)])
    assert_rows_equal(
        nearest.find_nearest_terminals(cardholders, terminals),
        [(1, 1, 8, 5.0), (1, 2, 9, 5.0)],
    )


@pytest.fixture(scope="module")
def towns_dir(tmp_path_factory):
    """Write skewed data: two dense clusters barely in range of each other, a hotspot and outliers."""
    rng = random.Random(3)

    def sample_point():
        clustered = (rng.choice([0, 5.4]) + rng.random() / 2, rng.random() / 2)
        scattered = (rng.uniform(-90, 90), rng.uniform(-90, 90))
        outlier = (rng.choice([-1, 1]) * 10.0 ** rng.randrange(3, 12), rng.random())
        return rng.choices(
            [clustered, scattered, (-20.0, 20.0), outlier], weights=[5, 5, 2, 1]
        )[0]

    return write_tables(
        tmp_path_factory.mktemp("towns"),
        cardholders=[(client_id, *sample_point()) for client_id in range(250)],
        terminals=[(terminal_id, *sample_point()) for terminal_id in range(700)],
        purchase_drafts=[
            (draft_id, rng.choice([0, rng.randrange(250)])) for draft_id in range(800)
        ],
        terminal_watchlist=[
            (rng.randrange(6) * 5 + rng.randrange(2), n) for n in range(700)
        ],
    )


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (proximity.radius_join, proximity_sql.RADIUS_JOIN),
        (proximity.reachable_clients, proximity_sql.REACHABLE_CLIENTS),
        (proximity.assign_near_terminal, proximity_sql.ASSIGN_NEAR_TERMINAL),
        (proximity.nearest_terminals, proximity_sql.NEAREST_TERMINALS),
        (
            proximity.clients_near_listed_terminals,
            proximity_sql.CLIENTS_NEAR_LISTED_TERMINALS,
        ),
        (investigation.skimming_campaigns, investigation_sql.SKIMMING_CAMPAIGNS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_splitting_dense_cells_preserves_results(
    spark, towns_dir, monkeypatch, plan, statement
):
    monkeypatch.setattr(tiles, "TILE_ROWS", 16)
    monkeypatch.setattr(nearest, "LEAF_SIZE", 16)
    assert_matches_sql(plan(spark, towns_dir), towns_dir, statement)


def test_radius_join_spreads_skewed_cell_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_ROWS", 32)
    points = [(i, 2.0 + i / 1000, 2.0) for i in range(400)]
    pairs = spatial.radius_join(
        table(spark, "cardholders", points), table(spark, "terminals", points)
    )
    partition_sizes = [
        size for _, size in rows(pairs.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 400 * 400
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_terminal_assignment_materializes_pairs_only_for_clients_with_drafts(
    spark, monkeypatch
):
    stashed_dfs = []
    monkeypatch.setattr(
        spatial, "stash", lambda df: stashed_dfs.append(stash(df)) or stashed_dfs[-1]
    )
    points = [(i, 2.0 + i / 10_000, 2.0) for i in range(3000)]
    drafts = table(spark, "purchase_drafts", [(1, 5)])
    cardholders = table(spark, "cardholders", points)
    terminals = table(spark, "terminals", points)
    assert_rows_equal(
        spatial.assign_near_terminal(drafts, cardholders, terminals).select(
            "candidates"
        ),
        [(3000,)],
    )
    assert [df.count() for df in stashed_dfs] == [1, 3000]


def test_nearest_terminals_prunes_candidates_and_balances_partitions(
    spark, monkeypatch
):
    ranking_inputs = []
    monkeypatch.setattr(tiles, "TILE_ROWS", 32)
    monkeypatch.setattr(
        nearest,
        "top_per_group",
        lambda df, *args: ranking_inputs.append(df) or top_per_group(df, *args),
    )
    rng = random.Random(5)
    client_rows = [(i, rng.uniform(4, 6), rng.uniform(4, 6)) for i in range(2000)]
    terminal_rows = [(i, rng.uniform(0, 80), rng.uniform(0, 80)) for i in range(10_000)]
    cardholders = table(spark, "cardholders", client_rows)
    terminals = table(spark, "terminals", terminal_rows)
    nearest.find_nearest_terminals(cardholders, terminals)
    pairs = next(df for df in ranking_inputs if "distance" in df.columns)
    partition_sizes = [
        size for _, size in rows(pairs.groupBy(spark_partition_id()).count())
    ]
    assert 3 * len(client_rows) <= sum(partition_sizes) < 5 * len(client_rows)
    assert max(partition_sizes) < sum(partition_sizes) / 3


@pytest.mark.parametrize(("count", "broadcast_rows"), [(3, 0), (20, 1000)])
def test_nearest_terminals_are_exact_with_ties_and_duplicate_ids(
    spark, tmp_path, monkeypatch, count, broadcast_rows
):
    monkeypatch.setattr(nearest, "LEAF_SIZE", 16)
    monkeypatch.setattr(nearest, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(7)

    def make_points(size, extent):
        """Generate grid points, about half clustered; IDs repeat at the same or other locations."""
        spans = rng.choices([range(-4, 5), range(-extent, extent)], k=size)
        points = [
            (rng.randrange(size), *map(float, rng.choices(span, k=2))) for span in spans
        ]
        return [*points, *points[:20], (size, -0.0, 0.0), (size + 1, None, 1.0)]

    data_dir = write_tables(
        tmp_path, cardholders=make_points(300, 200), terminals=make_points(600, 60)
    )
    statement = proximity_sql.NEAREST_TERMINALS.replace(
        "place <= 3", f"place <= {count}"
    )
    assert_matches_sql(
        proximity.nearest_terminals(spark, data_dir, count), data_dir, statement
    )

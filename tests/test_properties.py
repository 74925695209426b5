"""Plan checks and laws that hold for any data."""

from __future__ import annotations

import pytest

from touchline import jobs, model
from touchline.plans import listings

from .conftest import as_bag, data_dir

ANALYTIC = [
    "head_to_head",
    "games_between_clubs",
    "last_meetings",
    "biggest_win",
    "top_transfer_between",
    "squad_values",
    "club_game_record",
    "players_with_club",
    "games_with_clubs",
    "transfers_with_player",
    "search_players",
    "filter_players",
    "filter_games",
    "search_transfers",
    "listing_totals",
    "player_facets",
    "lookup_by_key",
    "player_ages",
    "player_status",
    "league_peers",
    "league_age",
    "club_active_value",
    "league_active_value",
    "player_benchmark",
    "benchmark_labels",
    "market_value_quantiles",
    "club_spending",
    "deal_values",
    "club_sides",
    "club_ledger",
    "recent_ledger",
    "season_balance",
    "season_balance_full",
    "ledger_display",
    "distinct_signings",
    "stale_name_copies",
    "match_names",
    "resolve_refs",
    "suggest_names",
    "transfer_history",
    "integrity_audit",
    "list_players",
    "list_games",
    "list_transfers",
    "entity_directory",
    "clubs_with_competition",
    "sub_positions",
    "top_spenders",
    "recent_deals",
    "rivalry_report",
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


@pytest.mark.parametrize("name", ANALYTIC)
def test_plans_have_no_nested_loops_or_python(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_listing_ranks_do_not_depend_on_partitioning(spark):
    db = model.load_tables(spark, data_dir("sf0.01"))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            ranked = listings.list_players(db, order_by="club_name", direction="desc")
            results.append(as_bag(ranked.select("player_id", "rank", "page").collect(), ["player_id", "rank", "page"]))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]
    ranks = sorted(r[1] for r in results[0])
    assert ranks == list(range(1, len(ranks) + 1))

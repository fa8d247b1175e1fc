"""Test ratings, teammate paths, forecasts and approximations against brute force or held-out races."""

from __future__ import annotations

from collections import defaultdict
from itertools import permutations
from unittest.mock import Mock

import numpy as np
import pytest

from chicane.operators import teammates
from chicane.operators.dashboard import approx_season_counts
from chicane.operators.podium import podium_probability
from chicane.operators.staging import dedupe_results
from chicane.queries import dashboard, history, laps, telemetry
from chicane.queries.definitions import build_sql_definition
from chicane.sources.tables import read_table
from tests.builders import make_df, result, collect_sorted, standing_row
from tests.compare import connect
from tests.exchanges import get_exchanged_columns


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_teammate_groups(data_dir):
    groups = defaultdict(dict)
    for row in (
        connect(data_dir)
        .sql(build_sql_definition("dedupe_results"))
        .to_arrow_table()
        .to_pylist()
    ):
        group_key = row["season_year"], row["round_number"], row["constructor_id"]
        groups[group_key][row["driver_id"]] = row["finish_position"]
    return list(groups.values())


def expected_ratings(data_dir):
    matchups = defaultdict(list)
    for group in get_teammate_groups(data_dir):
        for (driver, position), (rival, rival_position) in permutations(
            group.items(), 2
        ):
            if None not in (position, rival_position) and position != rival_position:
                matchups[driver].append((rival, position < rival_position))
    wins = {
        driver: sum(won for _, won in outcomes) for driver, outcomes in matchups.items()
    }
    strength = dict.fromkeys(matchups, 1.0)
    for _ in range(20):
        strength = {
            d: (wins[d] + 1)
            / (
                2 / (strength[d] + 1)
                + sum(1 / (strength[d] + strength[r]) for r, _ in matchups[d])
            )
            for d in matchups
        }
    return [
        (d, len(matchups[d]), wins[d], pytest.approx(strength[d], rel=1e-10))
        for d in sorted(matchups)
    ]


def expected_links(data_dir):
    adjacency = defaultdict(set)
    for group in get_teammate_groups(data_dir):
        for driver in group:
            adjacency[driver].update(group)
    champions_sql = "SELECT driver_id FROM raw_standings WHERE championship = 'driver' AND position = 1"
    distances = defaultdict(list)
    for champion in {
        row[0] for row in connect(data_dir).sql(champions_sql).fetchall()
    } & set(adjacency):
        visited, frontier, depth = set(), {champion}, 0
        while frontier:
            for driver in frontier:
                distances[driver].append((depth, champion))
            visited |= frontier
            frontier, depth = (
                set().union(*(adjacency[d] for d in frontier)) - visited,
                depth + 1,
            )
    return [(d, *min(distances[d], default=(None, None))) for d in sorted(adjacency)]


def test_ratings_match_reference_implementation(spark, data_dir):
    assert collect_sorted(
        history.teammate_strength_ratings(spark, data_dir)
    ) == expected_ratings(data_dir)


def test_ratings_match_reference_with_skewed_driver_keys(spark, odd_dir, crowded):
    assert collect_sorted(
        history.teammate_strength_ratings(spark, odd_dir)
    ) == expected_ratings(odd_dir)


def test_broadcast_limit_is_shared_across_iterations(
    spark, odd_dir, monkeypatch, writes
):
    expected = expected_ratings(odd_dir)
    monkeypatch.setattr("chicane.operators.skew.MOST_BROADCAST_ROWS", 2 * len(expected))
    assert collect_sorted(history.teammate_strength_ratings(spark, odd_dir)) == expected
    broadcast_columns = get_exchanged_columns(*writes, kind="BroadcastExchange")
    assert not [
        column
        for column in broadcast_columns
        if column.startswith(("strength", "opposed"))
    ]


def test_links_match_bfs_from_each_champion(spark, data_dir):
    assert collect_sorted(
        history.teammate_links_to_champion(spark, data_dir)
    ) == expected_links(data_dir)


def test_links_handle_long_paths_and_large_teammate_groups(spark, folder, monkeypatch):
    monkeypatch.setattr("chicane.operators.teammates._LEVELS_PER_UNION", 3)
    long_path = [result(f"d{n + offset}", 1, n) for n in range(7) for offset in (0, 1)]
    large_group = [result(driver, 1, 50) for driver in ("d2", *"abcdefghijkl")]
    data_dir = folder(
        raw_results=[*long_path, *large_group, result("alone", 1, 60)],
        raw_standings=[standing_row("d0", 1), standing_row("never_raced", 1)],
    )
    actual = collect_sorted(history.teammate_links_to_champion(spark, data_dir))
    assert actual == expected_links(data_dir)
    assert {("d7", 7, "d0"), ("l", 3, "d0"), ("alone", None, None)} <= set(actual)


def test_bfs_deduplicates_repeated_teammate_pairs(
    spark, folder, monkeypatch, either_way
):
    pair_rows = [
        result(driver, 1, round_number)
        for round_number in range(100)
        for driver in "ab"
    ]
    trio_rows = [
        result(d, 1, round_number)
        for round_number, drivers in ((200, "bcz"), (201, "bdz"))
        for d in drivers
    ]
    data_dir = folder(
        raw_results=[*pair_rows, *trio_rows], raw_standings=[standing_row("a", 1)]
    )
    monkeypatch.setattr(teammates, "lookup_join", Mock(wraps=teammates.lookup_join))

    actual = collect_sorted(
        history.teammate_links_to_champion(spark, data_dir), "driver_id", "links"
    )

    assert actual == [("a", 0), ("b", 1), ("c", 2), ("d", 2), ("z", 2)]
    assert (
        max(call.args[0].count() for call in teammates.lookup_join.call_args_list) == 8
    )


def area_under_curve(scores, labels):
    num_positive = labels.sum()
    num_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir"])
def test_podium_forecasts_generalise_to_held_out_seasons(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    results = dedupe_results(read_table(spark, data_dir, "raw_results")).toPandas()
    scored = history.podium_probability(spark, data_dir).toPandas().merge(results)
    base_rate = (results[results.season_year < 2010].finish_position <= 3).mean()
    grid_baseline = -scored.grid_position.where(scored.grid_position >= 1, np.inf)
    labels = scored.is_podium

    assert len(scored) == (results.season_year >= 2010).sum()
    assert scored.probability.between(0, 1).all()
    assert ((scored.probability - labels) ** 2).mean() <= 0.9 * (
        (base_rate - labels) ** 2
    ).mean()
    assert (
        area_under_curve(scored.probability, labels)
        >= area_under_curve(grid_baseline, labels) - 0.02
    )


def test_forecasts_do_not_leak_current_or_future_outcomes(spark, odd_dir):
    results = dedupe_results(read_table(spark, odd_dir, "raw_results"))
    modified_results = results.selectExpr(
        *results.drop("finish_position").columns,
        "IF(100 * season_year + round_number < 202002, finish_position, 9) AS finish_position",
    )
    before, after = (
        collect_sorted(
            podium_probability(df).where("100 * season_year + round_number <= 202002"),
            *("season_year", "round_number", "driver_id", "round(probability, 7)"),
        )
        for df in (results, modified_results)
    )
    assert before and before == after


def test_forecasts_fall_back_to_grid_position_without_earlier_seasons(spark):
    entries = [
        result(d, None, season=2010, grid=slot) for d, slot in zip("abc", (1, None, 0))
    ]
    scored = podium_probability(dedupe_results(make_df(spark, "raw_results", entries)))
    probabilities = dict(collect_sorted(scored, "driver_id", "probability"))
    assert 1 > probabilities["a"] > probabilities["b"] > probabilities["c"] > 0


def assert_within_one_percent_in_rank(estimates, groups, quantiles):
    assert len(estimates) == len(groups) > 0
    for row, (*key, values) in zip(estimates, sorted(groups)):
        values, n = np.array(values), len(values)
        assert row[: -len(quantiles)] == (*key, n)
        for quantile, estimate in zip(quantiles, row[-len(quantiles) :]):
            assert (values < estimate).sum() <= (quantile + 0.01) * n + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * n - 1


def test_speed_quantiles_are_within_rank_tolerance(spark, data_dir):
    speeds_sql = """SELECT session_id, list(speed) FROM (SELECT DISTINCT * FROM car_samples)
        WHERE isfinite(speed) AND speed > 0 GROUP BY ALL"""
    assert_within_one_percent_in_rank(
        collect_sorted(telemetry.approx_speed_quantiles(spark, data_dir)),
        connect(data_dir).sql(speeds_sql).fetchall(),
        [0.05, 0.25, 0.5, 0.75, 0.95],
    )


def test_pace_quartiles_are_within_rank_tolerance(spark, data_dir):
    paces_sql = f"""SELECT year, driver, list(lap_time_ms / session_best_ms)
        FROM ({build_sql_definition("timed_laps")}) JOIN race_sessions USING (session_id)
        WHERE session_quick AND session_type = 'R' AND round >= 1 GROUP BY ALL"""
    assert_within_one_percent_in_rank(
        collect_sorted(laps.approx_pace_quartiles(spark, data_dir)),
        connect(data_dir).sql(paces_sql).fetchall(),
        [0.25, 0.5, 0.75],
    )


def test_small_distinct_counts_are_exact(spark, data_dir):
    exact_counts_sql = """SELECT level, period, count(*), count(DISTINCT (season, round)),
                      count(DISTINCT driver_id), count(DISTINCT constructor_id)
        FROM (SELECT *, unnest(['season', 'decade', 'all']) AS level,
                     unnest([season, season // 10 * 10, 0]) AS period FROM raw_results)
        GROUP BY ALL ORDER BY ALL"""
    estimates = collect_sorted(dashboard.approx_season_counts(spark, data_dir))
    assert estimates == connect(data_dir).sql(exact_counts_sql).fetchall()


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    results = spark.range(200_000).selectExpr(
        "2000 + id % 3 AS season",
        "id AS round",
        "string(id) AS driver_id",
        "'' AS constructor_id",
    )
    counts, counts_with_duplicates = (
        collect_sorted(approx_season_counts(df).drop("result_rows"))
        for df in (results, results.union(results).repartition(5))
    )
    expected_count = pytest.approx(200_000, rel=0.05)
    assert counts == counts_with_duplicates and counts[0] == (
        "all",
        0,
        expected_count,
        expected_count,
        1,
    )

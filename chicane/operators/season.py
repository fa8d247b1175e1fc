"""Season analysis: the tidy season dataset, standings, points progression and teammate battles."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from chicane.functions.numbers import stable_sum
from chicane.functions.parsing import parse_decimal
from chicane.operators.classification import join_sessions
from chicane.operators.ranking import (
    row_number_in_group,
    with_running_totals,
    top_n_per_group,
)
from chicane.operators.skew import skew_join

TEAM = ["year", "team"]
_MAX_DRIVERS_PER_YEAR = 100


def championship_sessions(
    sessions: DataFrame,
    session_types: Sequence[str] = ("R",),
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Return sessions of the given types that count towards a championship (round 1 onwards)."""
    filtered_df = sessions.filter(col("session_type").isin(*session_types)).filter(
        "round >= 1"
    )
    return (
        filtered_df if years is None else filtered_df.filter(col("year").isin(*years))
    )


def season_dataset(sessions: DataFrame, session_results: DataFrame) -> DataFrame:
    """Return one row per driver and session, with event details and parsed numeric columns."""
    event_columns = ["year", "session_type", "round", "event_name", "country"]
    if session_results.isStreaming:
        joined_df = session_results.join(sessions, "session_id")
    else:
        joined_df = join_sessions(session_results, sessions, *event_columns)
    return joined_df.select(
        *event_columns,
        "driver",
        "full_name",
        "team",
        *(
            parse_decimal(column).alias(column)
            for column in ("grid", "position", "points")
        ),
        "status",
    )


def skipped_rounds(sessions: DataFrame, session_results: DataFrame) -> DataFrame:
    """Return scheduled sessions that have no results yet."""
    completed_df = session_results.select("session_id").distinct()
    return sessions.join(completed_df, "session_id", "left_anti").select(
        "year", "session_type", "round", "event_name"
    )


def _compute_standings(dataset: DataFrame, *competitor_keys: str) -> DataFrame:
    """Rank competitors by yearly points, aggregating first so the window sees one row for each."""
    totals_df = (
        dataset.filter("team IS NOT NULL")
        .groupBy("year", *competitor_keys)
        .agg(stable_sum("points").alias("points"))
    )
    return totals_df.withColumn(
        "rank", row_number_in_group(["year"], [desc("points"), *competitor_keys])
    )


def driver_standings(dataset: DataFrame) -> DataFrame:
    """Return the driver standings for each year. A driver who changes team has a row per team."""
    return _compute_standings(dataset, "driver", "team")


def constructor_standings(dataset: DataFrame) -> DataFrame:
    """Return the constructor standings for each year."""
    return _compute_standings(dataset, "team")


def _cumulative_points_by_round(dataset: DataFrame, drivers: DataFrame) -> DataFrame:
    """Accumulate points for ``drivers`` over all rounds held that year. Missed rounds score 0."""
    driver_round_keys = ["year", "round", "driver"]
    rounds_df = dataset.select("year", "round").distinct()
    round_points_df = dataset.groupBy(*driver_round_keys).agg(
        F.expr("sum(points) AS round_points")
    )
    driver_rounds_df = (
        skew_join(rounds_df, drivers, ["year"], ["round"], weight=_MAX_DRIVERS_PER_YEAR)
        .join(round_points_df, driver_round_keys, "left")
        .fillna(0, ["round_points"])
    )
    return with_running_totals(
        driver_rounds_df,
        ["year", "driver"],
        ["round"],
        cumulative_points="round_points",
    )


def cumulative_points(dataset: DataFrame) -> DataFrame:
    """Return each driver's points and running total for every round of the year."""
    return _cumulative_points_by_round(
        dataset, dataset.select("year", "driver").distinct()
    )


def _unique_column_names(drivers: Sequence[str]) -> Iterator[str]:
    """Yield sanitized column names, distinct from each other and ``round`` ignoring case."""
    used_names = {"round"}
    for driver in drivers:
        base_name = re.sub("[^A-Za-z0-9]+", "_", driver) or "_"
        suffixed_names = (f"{base_name}_{suffix}" for suffix in count(2))
        name = next(
            name
            for name in chain([base_name], suffixed_names)
            if name.lower() not in used_names
        )
        used_names.add(name.lower())
        yield name


def cumulative_points_wide(
    totals_df: DataFrame, year: int, drivers: Sequence[str]
) -> DataFrame:
    """Pivot one year of :func:`cumulative_points` to a row per round and a column per given driver.

    Column names are sanitized driver names. The original name is stored in each column's metadata
    under ``driver``.
    """
    points_map_sql = (
        "map_from_entries(collect_list(struct(driver, cumulative_points))) AS cells"
    )
    driver_columns = (
        col("cells")[driver].alias(name, metadata={"driver": driver})
        for driver, name in zip(drivers, _unique_column_names(drivers))
    )
    rounds_df = (
        totals_df.filter(col("year") == year)
        .groupBy("round")
        .agg(F.expr(points_map_sql))
    )
    return rounds_df.select("round", *driver_columns)


def championship_progression(dataset: DataFrame, leaders: int = 8) -> DataFrame:
    """Return running totals for each year's top drivers, labelled with their first team."""
    totals_df = dataset.groupBy("year", "driver").agg(
        stable_sum("points").alias("final_points"),
        F.expr("min_by(team, round) AS team"),
    )
    top_drivers_df = top_n_per_group(
        totals_df, ["year"], [desc("final_points"), "driver"], leaders
    )
    return _cumulative_points_by_round(dataset, top_drivers_df).select(
        "year", "driver", "round", "team", "rank", "cumulative_points", "final_points"
    )


def teammate_battles(dataset: DataFrame) -> DataFrame:
    """Return head-to-head records for teams that ran exactly two drivers in a year.

    ``driver1`` is the driver who appears first. The qualifying score compares grid positions, so a
    pit-lane start (0) counts as ahead. Points are truncated to integers.
    """
    entries_df = dataset.filter("team IS NOT NULL")
    lineups_df = (
        entries_df.groupBy(*TEAM, "driver")
        .agg(
            F.expr("min(struct(round, position IS NULL, position, driver)) AS debut"),
            stable_sum("points").try_cast("bigint").alias("points"),
        )
        .groupBy(*TEAM)
        .agg(
            F.expr("count(*) AS drivers"),
            F.expr("min_by(struct(driver, points), debut) AS d1"),
            F.expr("max_by(struct(driver, points), debut) AS d2"),
        )
        .filter("drivers = 2")
    )
    round_winners_df = entries_df.groupBy(*TEAM, "round").agg(
        F.expr(
            "IF(min(position) < max(position), min_by(driver, position), NULL) AS race"
        ),
        F.expr("IF(min(grid) < max(grid), min_by(driver, grid), NULL) AS quali"),
    )
    score_exprs = {
        f"{winner_col}_{driver_col}": f"count_if({winner_col} = {driver_col}.driver)"
        for winner_col in ("race", "quali")
        for driver_col in ("d1", "d2")
    }
    return (
        skew_join(round_winners_df, lineups_df, TEAM, ["round"])
        .groupBy(*TEAM, "d1", "d2")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in score_exprs.items()))
        .selectExpr(
            *TEAM,
            "d1.driver AS driver1",
            "d2.driver AS driver2",
            *score_exprs,
            "d1.points AS points_d1",
            "d2.points AS points_d2",
        )
    )


def season_headline(
    dataset: DataFrame,
    driver_standings_df: DataFrame,
    constructor_standings_df: DataFrame,
    battles_df: DataFrame,
) -> DataFrame:
    """Summarize each year: rounds held, leading driver and team, and teammate battle count."""
    top_drivers_df = driver_standings_df.filter("rank = 1").selectExpr(
        "year", "driver AS leader", "team AS leader_team", "points AS leader_points"
    )
    top_teams_df = constructor_standings_df.filter("rank = 1").selectExpr(
        "year", "team AS top_team", "points AS top_team_points"
    )
    return (
        dataset.groupBy("year")
        .agg(F.expr("count(DISTINCT round) AS rounds"))
        .join(top_drivers_df, "year", "left")
        .join(top_teams_df, "year", "left")
        .join(
            battles_df.groupBy("year").agg(F.expr("count(*) AS battles")),
            "year",
            "left",
        )
        .fillna(0, ["battles"])
    )

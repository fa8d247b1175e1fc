"""Build the five fact tables. Each is an enriched staging table without its natural keys.

Pass ``ids=True`` to retain the natural keys temporarily, so that the fact table can be shuffled
without its surrogate keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, least, lit

from chicane.functions.keys import surrogate_key
from chicane.functions.parsing import parse_duration_seconds
from chicane.functions.racing import LAPPED_STATUS_PATTERN, is_lapped
from chicane.operators.skew import enable_aqe_skew_join
from chicane.operators.staging import RACE, apply_and_rebuild_keys

UNCLASSIFIED_ORDER = 999
NATURAL_KEYS = ("constructor_id", "driver_id", "status_text")

_STORAGE_SORT_COLUMNS = ("season_year", "constructor_id", "driver_id", "round_number")


def _finalize_fact(df: DataFrame, ids: bool) -> DataFrame:
    return df if ids else df.drop(*NATURAL_KEYS)


def partition_by_season(fact: DataFrame) -> DataFrame:
    """Prepare a fact built with ``ids`` for a season-partitioned write and drop its natural keys.

    Surrogate keys are rebuilt after the shuffle and sort. Rows are clustered by constructor and
    driver so that the key columns compress well.
    """
    sort_columns = [
        column for column in _STORAGE_SORT_COLUMNS if column in fact.columns
    ]
    return apply_and_rebuild_keys(
        fact,
        lambda df: df.hint("rebalance", "season_year").sortWithinPartitions(
            *sort_columns
        ),
    ).drop(*NATURAL_KEYS)


def flag_results(results: DataFrame, lapped: str = LAPPED_STATUS_PATTERN) -> DataFrame:
    """Add outcome flags to staged results.

    A flag is null when its input is null, except that null points count as not scoring and a null
    status counts as a DNF. Pole means grid position 1, regardless of who qualified fastest.
    """
    finished_race = expr("status_text = 'Finished'") | is_lapped("status_text", lapped)
    return results.withColumns(
        {
            "position_order": expr(f"coalesce(finish_position, {UNCLASSIFIED_ORDER})"),
            "is_classified_finish": expr("status_text = 'Finished'"),
            "is_win": expr("finish_position = 1"),
            "is_podium": expr("finish_position <= 3"),
            "is_points_scorer": expr("coalesce(points > 0, false)"),
            "is_pole": expr("grid_position = 1"),
            "is_dnf": ~coalesce(finished_race, lit(False)),
        }
    )


def results_enriched(
    results: DataFrame, races: DataFrame, lapped: str = LAPPED_STATUS_PATTERN
) -> DataFrame:
    """Add outcome flags, circuit and race date. The last two are null for races not in the calendar.

    Surrogate keys and flags are computed after the join to keep them out of the shuffle. The
    calendar grows with the results and Spark underestimates its size, so it is never broadcast.
    """
    race_columns = ["circuit_key", "race_date"]
    calendar = enable_aqe_skew_join(
        races.select(col("race_key").alias("_race"), *race_columns)
    ).hint("merge")
    join_condition = surrogate_key(*RACE) == col("_race")
    joined = apply_and_rebuild_keys(
        results, lambda df: df.join(calendar, join_condition, "left").drop("_race")
    )
    flagged = flag_results(joined, lapped)
    return flagged.select(
        "race_key", *flagged.drop("race_key", *race_columns).columns, *race_columns
    )


def fct_race_results(
    results: DataFrame,
    races: DataFrame,
    lapped: str = LAPPED_STATUS_PATTERN,
    ids: bool = False,
) -> DataFrame:
    """Build the main fact table, with one row per driver and race."""
    return results_enriched(results, races, lapped).selectExpr(
        "result_key",
        "race_key",
        "driver_key",
        "constructor_key",
        "circuit_key",
        "status_key",
        "season_year",
        "round_number",
        "race_date",
        "car_number",
        "grid_position",
        "finish_position",
        "position_order",
        "position_text",
        "points",
        "laps_completed",
        "race_time_millis",
        "fastest_lap_rank",
        "fastest_lap_number",
        "fastest_lap_time",
        "is_classified_finish",
        "is_win",
        "is_podium",
        "is_points_scorer",
        "is_pole",
        "is_dnf",
        *(NATURAL_KEYS if ids else ()),
    )


def add_qualifying_seconds(qualifying: DataFrame) -> DataFrame:
    """Add the Q1, Q2 and Q3 times in seconds, and the best of the three, to staged qualifying."""
    seconds_columns = {
        f"q{n}_seconds": parse_duration_seconds(f"q{n}_time") for n in (1, 2, 3)
    }
    return qualifying.withColumns(seconds_columns).withColumn(
        "best_qualifying_seconds", least(*seconds_columns)
    )


def fct_qualifying(qualifying: DataFrame, ids: bool = False) -> DataFrame:
    return _finalize_fact(add_qualifying_seconds(qualifying), ids)


def fct_pit_stops(pit_stops: DataFrame, ids: bool = False) -> DataFrame:
    return _finalize_fact(pit_stops, ids)


def mark_champions(standings: DataFrame) -> DataFrame:
    """Flag first place in staged standings as champion, even if the season is still in progress."""
    return standings.selectExpr("*", "championship_position = 1 AS is_champion")


def fct_driver_standings(standings: DataFrame, ids: bool = False) -> DataFrame:
    return _finalize_fact(mark_champions(standings), ids)


def fct_constructor_standings(standings: DataFrame, ids: bool = False) -> DataFrame:
    return _finalize_fact(mark_champions(standings), ids)

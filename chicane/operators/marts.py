"""Reporting marts and the leaderboards derived from them.

Each fact table is aggregated to the mart's grain before any join, to avoid fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, expr, lit

from chicane.functions.numbers import rounded_ratio
from chicane.operators.ranking import top_n_overall

LEADERBOARD_SIZE = 15
LEADERBOARD_SCHEMA = """
    board STRING, rank INT, entity_id STRING, name STRING, nationality STRING,
    championships BIGINT, wins BIGINT, podiums BIGINT, poles BIGINT, entries BIGINT,
    career_points DOUBLE, first_season BIGINT, last_season BIGINT"""

_SEASON_SPAN_COLUMNS = ("first_season", "last_season", "seasons_contested")


def _aggregate_careers(
    season_totals: DataFrame, standings: DataFrame, key: str
) -> DataFrame:
    """Roll season totals up to career totals per ``key``, and count the championships won."""
    metrics = [
        column for column in season_totals.columns if column not in (key, "season_year")
    ]
    careers = season_totals.groupBy(key).agg(
        expr("min(season_year) AS first_season"),
        expr("max(season_year) AS last_season"),
        expr("count(season_year) AS seasons_contested"),
        *(expr(f"sum({metric}) AS {metric}") for metric in metrics),
    )
    titles = (
        standings.filter("is_champion")
        .groupBy(key)
        .agg(expr("count(*) AS championships"))
    )
    return careers.join(titles, key, "left").fillna(0, ["championships"])


def mart_driver_career(
    results: DataFrame, standings: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Build career statistics, with one row per driver in ``drivers`` who has raced."""
    season_totals = results.groupBy("driver_key", "season_year").agg(
        expr("count(*) AS race_entries"),
        expr("count_if(is_win) AS wins"),
        expr("count_if(is_podium) AS podiums"),
        expr("count_if(is_pole) AS poles"),
        expr("count_if(is_points_scorer) AS points_finishes"),
        expr("count_if(is_dnf) AS dnfs"),
        expr("sum(points) AS career_points"),
    )
    return drivers.join(
        _aggregate_careers(season_totals, standings, "driver_key"), "driver_key"
    ).select(
        "driver_key",
        "driver_id",
        "full_name",
        "driver_code",
        "nationality",
        *_SEASON_SPAN_COLUMNS,
        "race_entries",
        "championships",
        "wins",
        "podiums",
        "poles",
        "points_finishes",
        "dnfs",
        "career_points",
        rounded_ratio("wins", "race_entries", 4).alias("win_rate"),
        rounded_ratio("podiums", "race_entries", 4).alias("podium_rate"),
    )


def _count_rounds_sql(condition: str) -> str:
    """Build SQL to count distinct rounds matching ``condition``. Null counts as one round."""
    non_null_count_sql = f"size(collect_set(IF({condition}, round_number, NULL)))"
    return f"{non_null_count_sql} + least(count_if({condition} AND round_number IS NULL), 1)"


def mart_constructor_career(
    results: DataFrame, standings: DataFrame, constructors: DataFrame
) -> DataFrame:
    """Build career statistics, with one row per constructor in ``constructors`` that has raced.

    Entries and wins are counted per race, while podiums and poles are counted per car.
    """
    season_totals = results.groupBy("constructor_key", "season_year").agg(
        expr(f"{_count_rounds_sql('true')} AS races_entered"),
        expr(f"{_count_rounds_sql('is_win')} AS wins"),
        expr("count_if(is_podium) AS podium_finishes"),
        expr("count_if(is_pole) AS poles"),
        expr("sum(points) AS career_points"),
    )
    careers = _aggregate_careers(season_totals, standings, "constructor_key")
    return constructors.join(careers, "constructor_key").select(
        "constructor_key",
        "constructor_id",
        "constructor_name",
        "nationality",
        *_SEASON_SPAN_COLUMNS,
        "races_entered",
        "championships",
        "wins",
        "podium_finishes",
        "poles",
        "career_points",
    )


def mart_season_summary(
    results: DataFrame,
    driver_standings: DataFrame,
    constructor_standings: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
) -> DataFrame:
    """Summarise each season's race, driver and constructor counts and its champions.

    A season with multiple champion rows is duplicated, which the uniqueness check then reports.
    """
    season_counts = results.groupBy("season_year").agg(
        expr("count(DISTINCT race_key) AS races"),
        expr("count(DISTINCT driver_key) AS drivers"),
        expr("count(DISTINCT constructor_key) AS constructors"),
    )
    champion_drivers = (
        driver_standings.filter("is_champion")
        .join(drivers, "driver_key")
        .selectExpr("season_year", "full_name AS champion_driver")
    )
    champion_teams = (
        constructor_standings.filter("is_champion")
        .join(constructors, "constructor_key")
        .selectExpr("season_year", "constructor_name AS champion_constructor")
    )
    return season_counts.join(champion_drivers, "season_year", "left").join(
        champion_teams, "season_year", "left"
    )


def recent_champions(season_summary: DataFrame, count: int = 20) -> DataFrame:
    """Return the latest ``count`` seasons with their champions."""
    champion_columns = ["champion_driver", "champion_constructor"]
    sort_order = [desc("season_year"), *map(asc_nulls_last, champion_columns)]
    return top_n_overall(season_summary, sort_order, count).select(
        "rank", "season_year", *champion_columns, "races", "drivers"
    )


def _build_leaderboard(
    careers: DataFrame, board: str, rank_by: list[str], count: int
) -> DataFrame:
    entities = careers.withColumnsRenamed(
        {
            "driver_id": "entity_id",
            "full_name": "name",
            "race_entries": "entries",
            "constructor_id": "entity_id",
            "constructor_name": "name",
            "races_entered": "entries",
            "podium_finishes": "podiums",
        }
    )
    leaders = top_n_overall(entities, [*map(desc, rank_by), "entity_id"], count)
    columns = [field.split()[0] for field in LEADERBOARD_SCHEMA.split(",")]
    return leaders.withColumn("board", lit(board)).select(*columns)


def top_drivers_by_wins(
    driver_careers: DataFrame, count: int = LEADERBOARD_SIZE
) -> DataFrame:
    return _build_leaderboard(driver_careers, "driver_wins", ["wins"], count)


def top_drivers_by_titles(
    driver_careers: DataFrame, count: int = LEADERBOARD_SIZE
) -> DataFrame:
    champions = driver_careers.filter("championships > 0")
    return _build_leaderboard(
        champions, "driver_titles", ["championships", "wins"], count
    )


def top_constructors(
    constructor_careers: DataFrame, count: int = LEADERBOARD_SIZE
) -> DataFrame:
    return _build_leaderboard(constructor_careers, "constructor_wins", ["wins"], count)

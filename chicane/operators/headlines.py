"""Aggregate report tables into one summary row per session or weekend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from chicane.operators.classification import EVENT_KEY, SESSION_KEY
from chicane.operators.frames import union_all
from chicane.operators.ranking import first_per_group


def _value_where(value: str, condition: str, alias: str) -> Column:
    """Return an aggregate that takes ``value`` from the group's single row matching ``condition``."""
    return expr(f"max(IF({condition}, {value}, NULL)) AS {alias}")


def race_headline(
    sessions: DataFrame,
    classification: DataFrame,
    compared_drivers: DataFrame,
    compared_laps: DataFrame,
    counted: dict[str, DataFrame],
) -> DataFrame:
    """Summarize each classified session: podium, the two compared drivers and their lap gap.

    Each table in ``counted`` adds a column, named after its key, with its row count per session.
    """
    combined = union_all(
        [
            classification.filter("rank <= 3").select(
                "session_id", "rank", "full_name"
            ),
            compared_drivers.selectExpr("session_id", "rank AS slot", "driver"),
            compared_laps.select("session_id", "lap_gap_s"),
            *(
                df.selectExpr("session_id", f"'{name}' AS source")
                for name, df in counted.items()
            ),
        ]
    )
    summary = combined.groupBy("session_id").agg(
        *(_value_where("full_name", f"rank = {n}", f"p{n}_name") for n in (1, 2, 3)),
        *(_value_where("driver", f"slot = {n}", f"driver{n}") for n in (1, 2)),
        expr("max(lap_gap_s) AS lap_gap_s"),
        *(expr(f"count_if(source = '{name}') AS {name}") for name in counted),
        expr("count(rank) > 0 AS classified"),
    )
    event_names = sessions.select("session_id", "event_name")
    return event_names.join(
        summary.filter("classified").drop("classified"), "session_id"
    )


def weekend_headline(
    sessions: DataFrame,
    classification: DataFrame,
    qualifying: DataFrame,
    position_changes: DataFrame,
) -> DataFrame:
    """Summarize each event with a classified race: podium, poles, sprint winner, biggest mover."""
    poles = qualifying.filter("rank = 1")
    biggest_movers = first_per_group(
        position_changes, SESSION_KEY, [desc("gained"), "driver"]
    )
    combined = union_all(
        [
            classification.filter("rank <= 3").select(
                "session_id", "rank", "full_name"
            ),
            poles.selectExpr("session_id", "full_name AS pole", "lap_time_s"),
            biggest_movers.select("session_id", "driver", "gained"),
        ]
    )
    is_race = "session_type = 'R'"
    return (
        combined.join(sessions, "session_id")
        .groupBy(*EVENT_KEY)
        .agg(
            _value_where("event_name", is_race, "event_name"),
            *(
                _value_where("full_name", f"{is_race} AND rank = {n}", f"p{n}_name")
                for n in (1, 2, 3)
            ),
            _value_where("pole", "session_type = 'Q'", "pole_name"),
            _value_where("lap_time_s", "session_type = 'Q'", "pole_time_s"),
            _value_where("pole", "session_type = 'SQ'", "sprint_pole_name"),
            _value_where(
                "full_name", "session_type = 'S' AND rank = 1", "sprint_winner_name"
            ),
            _value_where("driver", is_race, "biggest_mover"),
            _value_where("gained", is_race, "places_gained"),
            expr(f"bool_or({is_race} AND rank = 1) AS classified"),
        )
        .filter("classified")
        .drop("classified")
    )


def session_headline(
    laps: DataFrame, pace: DataFrame, degradation: DataFrame, dominance: DataFrame
) -> DataFrame:
    """Summarize each timed session: best median pace, lowest tyre wear, most mini-sectors won."""
    minisector_wins = dominance.groupBy("session_id", "fastest_driver").count()
    combined = union_all(
        [
            laps.filter("lap_time_ms IS NOT NULL").select("session_id").distinct(),
            pace.filter("pace_rank = 1").select("session_id", "driver", "median_s"),
            degradation.filter("deg_rate_s_per_lap IS NOT NULL").selectExpr(
                "session_id", "struct(deg_rate_s_per_lap AS rate, compound) AS wear"
            ),
            minisector_wins.selectExpr(
                "session_id", "struct(-count, fastest_driver, count) AS won"
            ),
        ]
    )
    return combined.groupBy("session_id").agg(
        expr("max(driver) AS pace_driver"),
        expr("max(median_s) AS pace_median_s"),
        expr("min(wear).compound AS kindest_compound"),
        expr("min(wear).rate AS deg_rate_s_per_lap"),
        expr("min(won).fastest_driver AS dominant_driver"),
        expr("min(won).count AS minisectors_won"),
    )

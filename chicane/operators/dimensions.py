"""Build the six dimension tables by deduplicating each staged lookup to one row per id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from chicane.functions.numbers import decade_of
from chicane.functions.racing import LAPPED_STATUS_PATTERN, era_of, is_lapped
from chicane.operators.staging import SURROGATE_KEY_COLUMNS


def _get_latest_records(staged: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return the latest record for each key, dropping records with a null natural key.

    Grouping tells the optimizer that the key is unique, so Spark can eliminate a left join to the
    dimension when none of the dimension's columns is used.
    """
    latest_expr = (
        f"max_by(struct({', '.join(columns)}), struct(fetched_at, fetch_id, place))"
    )
    return (
        staged.dropna(subset=SURROGATE_KEY_COLUMNS[key])
        .groupBy(key)
        .agg(expr(f"{latest_expr} AS listing"))
        .select(key, "listing.*")
    )


def dim_driver(drivers: DataFrame) -> DataFrame:
    return _get_latest_records(
        drivers,
        "driver_key",
        "driver_id",
        "driver_code",
        "permanent_number",
        "given_name",
        "family_name",
        "full_name",
        "date_of_birth",
        "nationality",
        "wikipedia_url",
    )


def dim_constructor(constructors: DataFrame) -> DataFrame:
    return _get_latest_records(
        constructors,
        "constructor_key",
        "constructor_id",
        "constructor_name",
        "nationality",
        "wikipedia_url",
    )


def dim_circuit(circuits: DataFrame) -> DataFrame:
    return _get_latest_records(
        circuits,
        "circuit_key",
        "circuit_id",
        "circuit_name",
        "locality",
        "country",
        "latitude",
        "longitude",
        "wikipedia_url",
    )


def dim_race(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Build the race dimension with circuit name and location, keeping races at unknown circuits."""
    race_columns = [
        "season_key",
        "circuit_key",
        "season_year",
        "round_number",
        "race_name",
        "race_date",
    ]
    circuit_locations = circuits.select(
        "circuit_key", "circuit_name", "locality", "country"
    )
    return (
        _get_latest_records(races, "race_key", *race_columns, "wikipedia_url")
        .join(circuit_locations, "circuit_key", "left")
        .selectExpr(
            "race_key",
            *race_columns,
            "month(race_date) AS race_month",
            "circuit_name",
            "locality",
            "country",
            "wikipedia_url",
        )
    )


def dim_season(seasons: DataFrame) -> DataFrame:
    return _get_latest_records(
        seasons, "season_key", "season_year", "wikipedia_url"
    ).select(
        "season_key",
        "season_year",
        decade_of("season_year").alias("decade"),
        era_of("season_year").alias("era"),
        "wikipedia_url",
    )


def dim_status(
    status: DataFrame, status_groups: DataFrame, lapped: str = LAPPED_STATUS_PATTERN
) -> DataFrame:
    """Build the status dimension, assigning each finishing status to a group.

    Statuses matching the ``lapped`` pattern are always Lapped. Unmapped statuses default to Other.
    """
    status_columns = ["status_key", "status_id", "status_text", "occurrence_count"]
    status_group = when(is_lapped("status_text", lapped), "Lapped").otherwise(
        expr("coalesce(status_group, 'Other')")
    )
    return (
        _get_latest_records(status, *status_columns)
        .join(status_groups, expr("status_text = status"), "left")
        .select(*status_columns, status_group.alias("status_group"))
    )

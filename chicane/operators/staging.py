"""Stage raw tables with warehouse column names, proper types and surrogate keys.

Staged lookup tables keep every source row so that checks can detect duplicates and missing ids.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from chicane.functions.keys import surrogate_key
from chicane.functions.numbers import nan_to_null
from chicane.functions.parsing import parse_date
from chicane.operators.ranking import first_per_group
from chicane.operators.sieve import build_bitmap, find_duplicate_hashes, probe_bitmap

RACE = ["season_year", "round_number"]
RESULT_KEY = [*RACE, "driver_id"]

# The staged columns that each surrogate key is derived from.
SURROGATE_KEY_COLUMNS = {
    "season_key": ["season_year"],
    "circuit_key": ["circuit_id"],
    "driver_key": ["driver_id"],
    "constructor_key": ["constructor_id"],
    "status_key": ["status_text"],
    "race_key": RACE,
    "result_key": RESULT_KEY,
    "qualifying_key": RESULT_KEY,
    "pit_stop_key": [*RESULT_KEY, "stop_number"],
    "driver_standing_key": ["season_year", "driver_id"],
    "constructor_standing_key": ["season_year", "constructor_id"],
}

# Deduplication keeps the first row per driver and race by these columns (ascending, nulls last).
_RESULT_DEDUPE_ORDER = [
    "finish_position",
    "position_text",
    "car_number",
    "constructor_id",
    "grid_position",
    "points",
    "laps_completed",
    "status_text",
    "race_time_millis",
    "fastest_lap_rank",
    "fastest_lap_number",
    "fastest_lap_time",
]


def with_surrogate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Prepend the named surrogate key columns to a staged table."""
    return df.select(
        *(surrogate_key(*SURROGATE_KEY_COLUMNS[key]).alias(key) for key in keys), "*"
    )


def apply_and_rebuild_keys(
    staged_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Drop surrogate keys, apply ``transform`` (a shuffle or write), then recompute the keys.

    The keys are larger than all other columns combined and compress poorly. A key whose source
    columns are missing is passed through unchanged. Column order is preserved, and any columns
    added by ``transform`` come last.
    """
    input_columns = staged_df.columns
    keys = [
        key
        for key in input_columns
        if key in SURROGATE_KEY_COLUMNS
        and set(SURROGATE_KEY_COLUMNS[key]) <= set(input_columns)
    ]
    transformed_df = transform(staged_df.drop(*keys))
    added_columns = [
        column for column in transformed_df.columns if column not in input_columns
    ]
    return with_surrogate_keys(transformed_df, *keys).select(
        *input_columns, *added_columns
    )


def _rename_raw_columns(raw_df: DataFrame, **renames: str) -> DataFrame:
    common_renames = {
        "season": "season_year",
        "round": "round_number",
        "url": "wikipedia_url",
    }
    return raw_df.withColumnsRenamed({**common_renames, **renames})


def stg_seasons(seasons: DataFrame) -> DataFrame:
    return with_surrogate_keys(_rename_raw_columns(seasons), "season_key")


def stg_circuits(circuits: DataFrame) -> DataFrame:
    return with_surrogate_keys(
        _rename_raw_columns(circuits, lat="latitude", lng="longitude"), "circuit_key"
    )


def stg_drivers(drivers: DataFrame) -> DataFrame:
    typed_df = _rename_raw_columns(drivers, code="driver_code").withColumns(
        {
            "date_of_birth": parse_date("date_of_birth"),
            "full_name": expr("concat(given_name, ' ', family_name)"),
        }
    )
    return with_surrogate_keys(typed_df, "driver_key")


def stg_constructors(constructors: DataFrame) -> DataFrame:
    return with_surrogate_keys(
        _rename_raw_columns(constructors, name="constructor_name"), "constructor_key"
    )


def stg_status(status: DataFrame) -> DataFrame:
    """Stage statuses, keyed by status text because results reference the text and not the id."""
    renamed_df = _rename_raw_columns(
        status, status="status_text", count="occurrence_count"
    )
    return with_surrogate_keys(renamed_df, "status_key")


def stg_races(races: DataFrame) -> DataFrame:
    renamed_df = _rename_raw_columns(races, date="race_date", time="race_time_utc")
    typed_df = renamed_df.withColumn("race_date", parse_date("race_date"))
    return with_surrogate_keys(typed_df, "race_key", "season_key", "circuit_key")


def dedupe_results(
    results: DataFrame, columns: Sequence[str] | None = None, sifted: bool = False
) -> DataFrame:
    """Deduplicate results to one row per driver and race, keeping the best classification.

    Duplicates come from shared drives or repeated records. Rows are not merged, so a dropped row's
    points are lost. Pass the ``columns`` needed besides the race and driver to avoid reading
    tie-breaker columns that cannot affect them.

    If ``sifted`` is true, a bitmap prefilter limits the sort and shuffle to possible duplicates.
    This costs two extra scans and pays off when all columns are needed.
    """
    staged_df = _rename_raw_columns(
        results,
        grid="grid_position",
        position="finish_position",
        laps="laps_completed",
        status="status_text",
        time_millis="race_time_millis",
    ).withColumn("points", nan_to_null("points"))
    num_sort_columns = (
        max(map(_RESULT_DEDUPE_ORDER.index, columns or _RESULT_DEDUPE_ORDER)) + 1
    )
    order_by = [
        asc_nulls_last(column) for column in _RESULT_DEDUPE_ORDER[:num_sort_columns]
    ]
    if sifted:
        staged_df = probe_bitmap(
            staged_df,
            RESULT_KEY,
            build_bitmap(find_duplicate_hashes(staged_df, RESULT_KEY)),
            "_may_recur",
        )
        best_results_df = first_per_group(
            staged_df.filter("_may_recur"), RESULT_KEY, order_by
        )
        deduped_df = (
            staged_df.filter("NOT _may_recur").union(best_results_df).drop("_may_recur")
        )
    else:
        deduped_df = first_per_group(staged_df, RESULT_KEY, order_by)
    return deduped_df.select(*RESULT_KEY, *columns) if columns else deduped_df


def stg_results(results: DataFrame) -> DataFrame:
    keys = ("result_key", "race_key", "driver_key", "constructor_key", "status_key")
    return with_surrogate_keys(dedupe_results(results, sifted=True), *keys)


def stg_qualifying(qualifying: DataFrame) -> DataFrame:
    renamed_df = _rename_raw_columns(
        qualifying,
        position="qualifying_position",
        q1="q1_time",
        q2="q2_time",
        q3="q3_time",
    )
    return with_surrogate_keys(
        renamed_df, "qualifying_key", "race_key", "driver_key", "constructor_key"
    )


def stg_pit_stops(pit_stops: DataFrame) -> DataFrame:
    renamed_df = _rename_raw_columns(
        pit_stops, stop="stop_number", lap="lap_number", duration_s="duration_seconds"
    )
    typed_df = renamed_df.withColumn(
        "duration_seconds", nan_to_null("duration_seconds")
    )
    return with_surrogate_keys(typed_df, "pit_stop_key", "race_key", "driver_key")


def _stage_standings(standings: DataFrame, *keys: str) -> DataFrame:
    renamed_df = _rename_raw_columns(
        standings, round="final_round", position="championship_position"
    )
    return with_surrogate_keys(
        renamed_df.withColumn("points", nan_to_null("points")), *keys
    )


def stg_driver_standings(standings: DataFrame) -> DataFrame:
    return _stage_standings(
        standings, "driver_standing_key", "season_key", "driver_key", "constructor_key"
    )


def stg_constructor_standings(standings: DataFrame) -> DataFrame:
    return _stage_standings(
        standings, "constructor_standing_key", "season_key", "constructor_key"
    )

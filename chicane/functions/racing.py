"""Motorsport constants and expressions: eras, statuses, tyres, the 107% rule and time formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

FIRST_SEASON = 1950
FIRST_PIT_STOP_SEASON = 2011
QUICK_LAP_PERCENT = 107

# Matches the status of cars that finished one or more laps down, such as "+2 Laps".
LAPPED_STATUS_PATTERN = r"(?s)\A\+.*Lap"

# Maps each era label to its first season.
ERAS = {
    "Early (1950–1979)": 1950,
    "Turbo & V10 (1980–1999)": 1980,
    "V8/V10 modern (2000–2013)": 2000,
    "Hybrid era (2014–)": 2014,
}

# Allowed categories for a finishing status.
STATUS_GROUPS = (
    "Finished",
    "Lapped",
    "Collision",
    "Mechanical",
    "Disqualified",
    "Did Not Start",
    "Not Classified",
    "Other",
)

# Tyre compounds, as spelled in the timing feed.
COMPOUNDS = ("SOFT", "MEDIUM", "HARD", "INTERMEDIATE", "WET")


def era_of(season: str) -> Column:
    """Return the season's era. Seasons before the first championship map to the earliest era."""
    earliest_era, *later_eras = ERAS
    when_clauses = " ".join(
        f"WHEN {season} >= {ERAS[era]} THEN '{era}'" for era in reversed(later_eras)
    )
    return expr(
        f"CASE {when_clauses} WHEN {season} IS NOT NULL THEN '{earliest_era}' END"
    )


def is_lapped(status: str, pattern: str = LAPPED_STATUS_PATTERN) -> Column:
    """Check whether the status matches the regular expression for lapped cars."""
    return col(status).rlike(pattern)


def is_quick(time_ms: str, best_ms: str, percent: float = QUICK_LAP_PERCENT) -> Column:
    """Check whether a lap time is strictly under ``percent`` of the best lap time.

    Cross-multiplies to avoid division and rounding.
    """
    return expr(f"100D * {time_ms} < {percent}D * {best_ms}")


def gap_label(gap_ms: str, leader_label: str, unit: str = "") -> Column:
    """Format a gap as a string such as ``+0.257``, or return ``leader_label`` if it is zero."""
    formatted_gap = (
        f"format_string('+%d.%03d{unit}', {gap_ms} div 1000, {gap_ms} % 1000)"
    )
    return expr(f"IF({gap_ms} = 0, '{leader_label}', {formatted_gap})")


def format_lap_time(time_ms: str) -> Column:
    """Format a lap time as a string such as ``1:20.122``."""
    return expr(
        f"format_string('%d:%02d.%03d', {time_ms} div 60000, {time_ms} % 60000 div 1000,"
        f" {time_ms} % 1000)"
    )

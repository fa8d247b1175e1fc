"""Data quality check definitions for the warehouse."""

from __future__ import annotations

from dataclasses import KW_ONLY, dataclass
from typing import ClassVar

from chicane.functions.racing import ERAS, STATUS_GROUPS


@dataclass(frozen=True)
class Check:
    """A data quality check on ``column`` of ``table``, reported under ``label`` if one is set."""

    kind: ClassVar[str]
    table: str
    column: str
    _: KW_ONLY
    label: str | None = None
    severity: str = "error"

    @property
    def subject(self) -> str:
        return self.label or self.column

    @property
    def reads(self) -> tuple[str, ...]:
        return (self.table,)


@dataclass(frozen=True)
class Unique(Check):
    """Check that the column has no duplicate values. Nulls are ignored."""

    kind = "unique"


@dataclass(frozen=True)
class NotNull(Check):
    """Check that the column has no nulls. Violation counts are grouped by ``found_in``."""

    kind = "not_null"
    found_in: str = "NULL"


@dataclass(frozen=True)
class Relationship(Check):
    """Check referential integrity: every foreign key ``X_key`` has a matching row in ``dim_X``."""

    kind = "relationships"

    @property
    def parent(self) -> str:
        return f"dim_{self.column.removesuffix('_key')}"

    @property
    def reads(self) -> tuple[str, ...]:
        return (self.table, self.parent)


@dataclass(frozen=True)
class Between(Check):
    """Check that every value is between ``low`` and ``high``, inclusive."""

    kind = "values"
    low: float
    high: float


@dataclass(frozen=True)
class OneOf(Check):
    """Check that every value is one of the ``accepted`` strings."""

    kind = "values"
    accepted: tuple[str, ...]


@dataclass(frozen=True)
class ChampionRule(Check):
    """Check that no season matches ``broken_if``, a predicate on its champion rows and points."""

    kind = "champions"
    broken_if: str


# The key columns of each stored table, primary key first.
KEY_COLUMNS = {
    "dim_driver": ("driver_key", "driver_id"),
    "dim_constructor": ("constructor_key", "constructor_id"),
    "dim_circuit": ("circuit_key", "circuit_id"),
    "dim_race": ("race_key", "season_key", "circuit_key"),
    "dim_season": ("season_key", "season_year"),
    "dim_status": ("status_key", "status_text"),
    "fct_race_results": (
        "result_key",
        "race_key",
        "driver_key",
        "constructor_key",
        "circuit_key",
        "status_key",
    ),
    "fct_qualifying": ("qualifying_key", "race_key", "driver_key", "constructor_key"),
    "fct_pit_stops": ("pit_stop_key", "race_key", "driver_key"),
    "fct_driver_standings": (
        "driver_standing_key",
        "season_key",
        "driver_key",
        "constructor_key",
    ),
    "fct_constructor_standings": (
        "constructor_standing_key",
        "season_key",
        "constructor_key",
    ),
    "mart_driver_career": ("driver_key",),
    "mart_constructor_career": ("constructor_key",),
    "mart_season_summary": ("season_year",),
}
PRIMARY_KEYS = {table: columns[0] for table, columns in KEY_COLUMNS.items()}

_FOREIGN_KEYS = {
    "dim_race": ("season_key", "circuit_key"),
    "fct_race_results": (
        "race_key",
        "driver_key",
        "constructor_key",
        "circuit_key",
        "status_key",
    ),
    "fct_qualifying": ("race_key", "driver_key"),
    "fct_pit_stops": ("race_key", "driver_key"),
    "fct_driver_standings": ("season_key", "driver_key"),
    "fct_constructor_standings": ("season_key", "constructor_key"),
}

UNIQUE_CHECKS = (
    Unique("seasons", "season", label="key"),
    Unique("circuits", "circuit_id", label="key"),
    Unique("drivers", "driver_id", label="key"),
    Unique("constructors", "constructor_id", label="key"),
    Unique("status", "status", label="key"),
    Unique("races", "concat(season, '-', round)", label="key"),
    *(
        Unique(table, key, label="key")
        for table, key in PRIMARY_KEYS.items()
        if not table.startswith("dim_")
    ),
)

# Lookup columns are reported by their field names in the source pages, where they must be fixed.
NOT_NULL_CHECKS = (
    NotNull("seasons", "season", "file_name"),
    NotNull("circuits", "circuit_id", "file_name", label="circuitId"),
    NotNull("drivers", "driver_id", "file_name", label="driverId"),
    NotNull("constructors", "constructor_id", "file_name", label="constructorId"),
    NotNull("status", "status", "file_name"),
    NotNull("races", "season", "file_name"),
    NotNull("races", "round", "file_name"),
    NotNull("dim_driver", "full_name", "driver_id"),
    NotNull("mart_driver_career", "full_name", "driver_id"),
    NotNull("dim_constructor", "constructor_name", "constructor_id"),
    NotNull("mart_constructor_career", "constructor_name", "constructor_id"),
)

RELATIONSHIP_CHECKS = tuple(
    Relationship(table, column)
    for table, columns in _FOREIGN_KEYS.items()
    for column in columns
)

# Red flags and repairs can cause legitimately long pit stops, so that check only warns.
VALUE_CHECKS = (
    Between("dim_circuit", "latitude", -90, 90),
    Between("dim_circuit", "longitude", -180, 180),
    Between("fct_race_results", "points", 0, 50),
    Between("fct_race_results", "grid_position", 0, 40),
    Between("fct_pit_stops", "duration_seconds", 0, 600, severity="warn"),
    Between("mart_driver_career", "wins", 0, 200),
    Between("mart_driver_career", "win_rate", 0, 1),
    OneOf("dim_season", "era", tuple(ERAS)),
    OneOf("dim_status", "status_group", STATUS_GROUPS),
)

CHAMPION_CHECKS = (
    ChampionRule("fct_driver_standings", "one_champion", "champion_rows <> 1"),
    ChampionRule(
        "fct_driver_standings", "champion_max_points", "champion_points < max_points"
    ),
)

# Quality checks on the source data.
DATA_CHECKS = (
    *UNIQUE_CHECKS,
    *NOT_NULL_CHECKS,
    *RELATIONSHIP_CHECKS,
    *VALUE_CHECKS,
    *CHAMPION_CHECKS,
)

# Structural checks on the stored tables: keys are non-null, and dimensions have one row per key.
STRUCTURE_CHECKS = (
    *(
        NotNull(table, column)
        for table, columns in KEY_COLUMNS.items()
        for column in columns
    ),
    NotNull("dim_status", "status_group"),
    NotNull("mart_season_summary", "races"),
    *(
        Unique(table, column)
        for table, columns in KEY_COLUMNS.items()
        for column in columns
        if table.startswith("dim_") and column not in _FOREIGN_KEYS.get(table, ())
    ),
)

ALL_CHECKS = (*DATA_CHECKS, *STRUCTURE_CHECKS)

"""Generate small synthetic test tables with ties, missing values, duplicates and malformed text."""

from __future__ import annotations

from itertools import product
from random import Random

from chicane.sources.pages import FACT_FEEDS
from tests import builders as make

NAN, INF = float("nan"), float("inf")
IDS = ["ana", "Ana", "ana ", "bo", "zoë", "zoë", "", "Ａ", "\U0001f3c1"]
TEAMS = ["red", "RED", "blue"]
STATUSES = [
    "Finished",
    "finished",
    "+1 Lap",
    "+2 laps",
    "Lapped",
    "Engine",
    "Withdrew",
    None,
]
NUMBERS = [
    "1",
    "1",
    "2",
    " 3 ",
    "02",
    "+1",
    "-1",
    "0",
    "1.0",
    "2.5",
    ".5",
    "nan",
    "PL",
    "",
    "1,5",
]
TEXTS = ["Plain", " padded ", 'a "quote", a comma', "two\nlines", "Ødé", "", None]
SEASONS = [1979, 1980, 2009, 2010, 2020, 2021]


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _drop_random_fields(rng: Random, **members: object) -> dict:
    return {k: v for k, v in members.items() if v is not None and rng.random() > 0.08}


def _generate_lookup_items(rng: Random) -> dict[str, list[dict]]:
    choice = rng.choice
    dates = ["2020-02-29", "2021-02-29", "2021-1-1", "1999-12-31"]
    location_values = {
        "country": TEXTS,
        "lat": ["91", "-12.5", ""],
        "long": ["181.5", "7"],
    }
    return {
        "seasons": [
            _drop_random_fields(rng, season=choice([str(s), f"0{s}", f"{s}.0"]))
            for s in SEASONS
        ],
        "circuits": [
            _drop_random_fields(
                rng,
                circuitId=c,
                Location={k: choice(v) for k, v in location_values.items()},
            )
            for c in TEAMS
        ],
        "drivers": [
            _drop_random_fields(
                rng,
                driverId=d,
                givenName=choice(TEXTS),
                familyName=d,
                dateOfBirth=choice(dates),
            )
            for d in IDS[1:]
        ],
        "constructors": [
            _drop_random_fields(rng, constructorId=t, name=choice(TEXTS))
            for t in TEAMS[:2]
        ],
        "status": [
            _drop_random_fields(rng, status=s, count=choice(NUMBERS))
            for s in STATUSES[1:]
        ],
        "races": [
            _drop_random_fields(
                rng,
                **make.race(s, n, choice(dates))
                | {"Circuit": {"circuitId": choice(TEAMS)}},
            )
            for s, n in product(SEASONS, (1, 2))
        ],
    }


def _generate_pages(rng: Random) -> list[dict]:
    pages = [
        make.lookup_landing(feed, *items, digest=digest, minute=rng.randrange(2))
        for digest in "aab"
        for feed, items in _generate_lookup_items(rng).items()
    ]
    for feed, season, round_number in product(FACT_FEEDS, SEASONS[3:], (1, 2, 2, 3)):
        entries = []
        for driver in rng.choices(IDS, k=4):
            numeric_fields = {
                field: rng.choice(NUMBERS) for field in ("points", "stop", "duration")
            }
            fields = make.entry(
                driver, rng.choice(NUMBERS), rng.choice(TEAMS), **numeric_fields
            )
            entries.append(_drop_random_fields(rng, driverId=driver, **fields))
        page = make.fact_landing(
            feed, season, round_number, *entries, digest=str(round_number)
        )
        body = page["body"]
        malformed_bodies = [
            None,
            "",
            body[:-1],
            body[:90],
            body + "}",
            f"[{body}]",
            '{"MRData": {}}',
        ]
        pages.append(
            page | {"body": rng.choice(malformed_bodies)}
            if rng.random() < 0.2
            else page
        )
    header = {"total": "250", "offset": "100", "series": "s"}
    return [
        *pages,
        make.landing_row(
            "2021_sprint_results__a.json", make.page_body("results", [], **header)
        ),
    ]


def _generate_raw_facts(rng: Random) -> dict[str, list[dict]]:
    choice = rng.choice
    positions = [1, 1, 2, 3, 4, 0, 41, None]
    points = [0.0, 0.5, 25.0, 60.0, -2.0, NAN, None]
    times = [
        "1:29.179",
        "1:29.179",
        " 59.812 ",
        "1:5",
        "",
        "no time",
        "-1.0",
        "1:2:3",
        None,
    ]

    def make_fact_row(**columns: object) -> dict:
        keys = {"season": choice(SEASONS), "constructor_id": choice(TEAMS)}
        return (
            make.result(choice(IDS), choice(positions), choice([1, 2, 3]), **keys)
            | columns
        )

    def make_standing_row() -> dict:
        championship = choice(["driver", "driver", "constructor", "Driver"])
        totals = {"points": choice(points), "wins": choice(positions)}
        return make_fact_row(
            championship=championship, driver_id=choice([*IDS, None]), **totals
        )

    row_factories = {
        "raw_results": lambda: make_fact_row(
            grid=choice(positions),
            points=choice(points),
            status=choice(STATUSES),
            car_number=choice(positions),
        ),
        "raw_qualifying": lambda: make_fact_row(
            q1=choice(times), q2=choice(times), q3=choice(times)
        ),
        "raw_pit_stops": lambda: make_fact_row(
            driver_id=choice([*IDS, None]),
            stop=choice(positions),
            duration_s=choice([*points, 700.0]),
        ),
        "raw_standings": make_standing_row,
    }
    return {
        name: _with_duplicates(rng, [factory() for _ in range(200)])
        for name, factory in row_factories.items()
    }


def _add_car_data(
    rng: Random, session_id: int, driver: str, tables: dict[str, list[dict]]
) -> None:
    """Append one car's laps (with overlaps and gaps) and telemetry (with dropouts and zero speeds)."""
    choice = rng.choice
    session_key = {"session_id": session_id}
    start_ms = current_ms = choice([-40_000, 0, 600_000])
    for lap_number in range(1, rng.randrange(2, 14)):
        typical_times = rng.sample(range(60_000, 63_000), 5)
        time_ms = choice([60_000, 60_000, 64_199, 64_200, None, *typical_times])
        tyres = {
            "compound": choice(["SOFT"] * 5 + ["HARD", "soft", None]),
            "stint": choice([1, 2, None]),
        }
        sectors = {f"sector{n}_ms": choice([20_000, 20_042, None]) for n in (1, 2, 3)}
        lap_fields = {
            "lap_start_ms": choice([current_ms] * 9 + [None]),
            "tyre_life": choice([lap_number, 3, None]),
        }
        tables["laps"].append(
            make.lap(
                driver,
                lap_number,
                time_ms,
                **session_key,
                **tyres,
                **sectors,
                **lap_fields,
            )
        )
        current_ms += (time_ms or 60_000) + choice([0, 0, 0, -30_000, 400_000])
    edge_case_speeds = [0.0, 0.0, 0.0, 180.0, -1.0, NAN, INF, None]
    for sample_ms in (
        range(start_ms - 5_000, current_ms, 5_000) if rng.random() < 0.85 else ()
    ):
        speed = choice(edge_case_speeds) if rng.random() < 0.4 else rng.uniform(60, 320)
        pedals = {
            "throttle": choice([0.0, 100.0, 104.0, NAN, None]),
            "brake": choice([True, False, None]),
        }
        tables["car_samples"].append(
            make.sample(driver, sample_ms, speed, **session_key, **pedals)
        )
    for sample_ms in range(
        start_ms + 20_000, current_ms - 50_000, choice([7_500, 7_500, 410_000, 10**9])
    ):
        x = choice([rng.uniform(-900, 900)] * 6 + [NAN, None])
        tables["position_samples"].append(
            make.sample(driver, sample_ms, x=x, y=rng.random(), **session_key)
        )


def _generate_timing_tables(rng: Random) -> dict[str, list[dict]]:
    choice = rng.choice
    tables_with_duplicates = ("laps", "car_samples", "position_samples")
    tables = {
        name: []
        for name in (
            "race_sessions",
            "session_results",
            "lap_pairs",
            *tables_with_duplicates,
        )
    }
    calendar = product((2025, 2026), (0, 2, 10), ("R", "Q", "S", "SQ"))
    for session_id, (year, round_number, session_type) in enumerate(calendar):
        corners = [
            {
                "number": choice([n, n, n, None]),
                "letter": choice(["A", "", None]),
                "distance": distance,
            }
            for n, distance in enumerate(
                rng.choices([0.0, 400.0, 900.5, 9e3, NAN, None], k=6)
            )
        ]
        track = {
            "corners": choice([corners] * 6 + [[], None]),
            "rotation_deg": choice([33.0, NAN, None]),
        }
        event = {
            "year": year,
            "round": round_number,
            "event_name": choice(TEXTS),
            "country": choice(TEXTS),
        }
        if rng.random() < 0.93:
            tables["race_sessions"].append(
                make.session(session_id, session_type, **event, **track)
            )
        drivers = rng.sample(IDS, choice([0, 1, 4, 6, 6, 7]))
        for driver in drivers:
            numeric_fields = {
                column: choice([*NUMBERS, None]) for column in ("grid", "points")
            }
            names = {"full_name": choice(TEXTS), "team": choice([*TEXTS, *TEAMS])}
            if rng.random() < 0.9:
                row = make.session_result_row(
                    driver, choice(NUMBERS), session_id, **numeric_fields, **names
                )
                tables["session_results"].append(row)
            _add_car_data(rng, session_id, driver, tables)
            pair = {"ref_driver": choice([*drivers, "nobody"]), "comp_driver": driver}
            pair |= {
                column: choice([None, None, 1, 2, 99])
                for column in ("ref_lap", "comp_lap")
            }
            pair |= {"pair_id": len(tables["lap_pairs"]), "session_id": session_id}
            tables["lap_pairs"].append(pair)
    return tables | {
        name: _with_duplicates(rng, tables[name]) for name in tables_with_duplicates
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    status_groups = {
        "Engine": "Weather",
        "Withdrew": "Did Not Start",
        "+1 Lap": "Other",
        "Lapped": None,
    }
    return {
        "api_pages": _generate_pages(rng),
        "status_groups": [
            {"status": status, "status_group": g} for status, g in status_groups.items()
        ],
        **_generate_raw_facts(rng),
        **_generate_timing_tables(rng),
    }

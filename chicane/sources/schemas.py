"""Explicit schemas for the input tables, so that reads never rely on schema inference."""

INPUT_SCHEMAS = {
    "api_pages": "fetch_id BIGINT, file_name STRING, fetched_at TIMESTAMP, body STRING",
    "raw_results": """
        season BIGINT, round BIGINT, driver_id STRING, constructor_id STRING, car_number BIGINT,
        grid BIGINT, position BIGINT, position_text STRING, points DOUBLE, laps BIGINT,
        status STRING, time_millis BIGINT, fastest_lap_rank BIGINT, fastest_lap_number BIGINT,
        fastest_lap_time STRING""",
    "raw_qualifying": """
        season BIGINT, round BIGINT, driver_id STRING, constructor_id STRING, position BIGINT,
        q1 STRING, q2 STRING, q3 STRING""",
    "raw_pit_stops": """
        season BIGINT, round BIGINT, driver_id STRING, stop BIGINT, lap BIGINT,
        time_of_day STRING, duration_s DOUBLE""",
    "raw_standings": """
        championship STRING, season BIGINT, round BIGINT, driver_id STRING,
        constructor_id STRING, position BIGINT, points DOUBLE, wins BIGINT""",
    "status_groups": "status STRING, status_group STRING",
    "race_sessions": """
        session_id BIGINT, year INT, round BIGINT, session_type STRING, event_name STRING,
        country STRING, starts_at TIMESTAMP, rotation_deg DOUBLE,
        corners ARRAY<STRUCT<number INT, letter STRING, distance DOUBLE>>""",
    "session_results": """
        session_id BIGINT, driver STRING, full_name STRING, team STRING, grid STRING,
        position STRING, points STRING, status STRING, time_ms BIGINT""",
    "laps": """
        session_id BIGINT, driver STRING, lap_number INT, lap_start_ms BIGINT,
        lap_time_ms BIGINT, sector1_ms BIGINT, sector2_ms BIGINT, sector3_ms BIGINT,
        compound STRING, stint INT, tyre_life INT""",
    "car_samples": """
        session_id BIGINT, driver STRING, session_time_ms BIGINT, speed DOUBLE, throttle DOUBLE,
        brake BOOLEAN, gear INT""",
    "position_samples": """
        session_id BIGINT, driver STRING, session_time_ms BIGINT, x DOUBLE, y DOUBLE""",
    "lap_pairs": """
        pair_id BIGINT, session_id BIGINT, ref_driver STRING, ref_lap INT, comp_driver STRING,
        comp_lap INT""",
}

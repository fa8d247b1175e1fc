"""Check that streams match batch results regardless of micro-batch boundaries, failures or replays."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chicane.cli import main
from chicane.queries import laps, pages, season, telemetry
from chicane.sources.tables import read_tables
from chicane.streaming import boards, lap_summaries, results
from chicane.streaming.live_table import LiveTable
from tests.builders import (
    make_arrow_table,
    session_result_row,
    lap,
    collect_sorted,
    sample,
    session,
)
from tests.compare import assert_same_rows

NUM_BATCHES = 3


@pytest.fixture
def streamed(spark, odd_dir, tmp_path, monkeypatch):
    """Return a function that runs a command per input batch, failing one run right after its upsert."""
    original_upsert = LiveTable.upsert

    def upsert_then_fail(table, df, batch_id):
        original_upsert(table, df, batch_id)
        raise RuntimeError("stopped")

    def run(command, *table_names):
        args = [command, "--data", str(tmp_path), "--out", str(tmp_path / "out")]
        (tmp_path / "race_sessions.parquet").symlink_to(
            f"{odd_dir}/race_sessions.parquet"
        )
        for batch_id in range(NUM_BATCHES):
            for name in table_names:
                table = pq.read_table(f"{odd_dir}/{name}.parquet")
                (tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
                pq.write_table(
                    table[batch_id::NUM_BATCHES],
                    tmp_path / f"{name}.parquet/{batch_id}.parquet",
                )
            if batch_id == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(LiveTable, "upsert", upsert_then_fail)
                    main(args, spark)
            else:
                assert main(args, spark) == 0
        return str(tmp_path / "out")

    return run


def assert_df_equal(actual, expected):
    assert_same_rows(actual.select(*expected.columns).toArrow(), expected.toArrow())


def test_streamed_results_reflect_latest_landings(spark, odd_dir, streamed):
    output_dir = streamed("stream-results", "api_pages")
    assert_df_equal(
        results.read_results(spark, output_dir), pages.ingest_results(spark, odd_dir)
    )
    unreadable_df = pages.scan_pages(spark, odd_dir).filter(
        "feed = 'results' AND state = 'unreadable'"
    )
    quarantined_ids = collect_sorted(
        results.read_unreadable_pages(spark, output_dir), "fetch_id"
    )
    assert len(set(quarantined_ids)) == len(quarantined_ids) > 0
    assert set(collect_sorted(unreadable_df, "fetch_id")) <= set(quarantined_ids)


def test_streamed_standings_match_batch_standings(spark, odd_dir, streamed):
    output_dir = streamed("stream-standings", "session_results")
    assert_df_equal(
        boards.read_driver_standings(spark, output_dir),
        season.driver_standings(spark, odd_dir),
    )


def test_streamed_best_laps_match_batch_fastest_laps(
    spark, odd_dir, streamed, either_way
):
    leaderboard = boards.read_best_laps(spark, streamed("stream-best-laps", "laps"))
    expected_df = laps.fastest_laps(spark, odd_dir).selectExpr(
        "session_id",
        "driver",
        "lap_number AS best_lap",
        "lap_time_ms AS best_lap_ms",
        "rank",
    )
    assert_df_equal(leaderboard.filter("rank IS NOT NULL"), expected_df)
    (all_laps,) = read_tables(spark, odd_dir, "laps")
    assert collect_sorted(leaderboard, "sum(laps_seen)") == [
        (all_laps.distinct().count(),)
    ]


def test_lap_summaries_handle_early_late_and_duplicate_samples(
    spark, odd_dir, streamed
):
    output_dir = streamed("stream-lap-summaries", "laps", "car_samples")
    expected_df = spark.sql(
        """SELECT session_id, driver, lap_number, count(*) AS samples, min(speed) AS min_speed,
            max(speed) AS top_speed, avg(speed) AS mean_speed FROM {samples} GROUP BY ALL""",
        samples=telemetry.lap_telemetry(spark, odd_dir),
    )
    assert_df_equal(lap_summaries.read_lap_summaries(spark, output_dir), expected_df)


def test_live_table_compacts_old_batches_and_ignores_uncommitted_ones(spark, tmp_path):
    table = LiveTable(str(tmp_path), "k BIGINT, v BIGINT", ["k"], fold=2)
    expected = {}
    assert collect_sorted(table.read(spark)) == []
    for batch_id in range(9):
        updates = {batch_id: batch_id, batch_id // 3: batch_id}
        updates_df = spark.createDataFrame(list(updates.items()), table.schema)
        table.upsert(updates_df.coalesce(1), batch_id)
        expected |= updates
        assert collect_sorted(table.read(spark)) == sorted(expected.items())
    assert len(table.read(spark).inputFiles()) == 2
    assert sorted(int(path.name[6:]) for path in tmp_path.iterdir()) == [3, 5, 6, 7, 8]
    uncommitted_df = spark.sql("SELECT 0L AS k, -1L AS v, 9L AS batch_id")
    uncommitted_df.write.parquet(f"{tmp_path}/batch-{9:012}")
    assert collect_sorted(table.read(spark)) == sorted(expected.items())


@pytest.fixture
def arriving(spark, tmp_path):
    """Return a function that runs a command once per batch of tables and returns the output path."""

    def run(command, *batches):
        for batch_id, tables in enumerate(batches):
            for name, rows in tables.items():
                (tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
                path = tmp_path / f"{name}.parquet/{batch_id}.parquet"
                pq.write_table(make_arrow_table(name, rows), path)
            assert (
                main(
                    [command, "--data", str(tmp_path), "--out", f"{tmp_path}/out"],
                    spark,
                )
                == 0
            )
        return f"{tmp_path}/out"

    return run


def test_standings_match_expected_values(spark, arriving, crowded):
    initial_results = [
        session_result_row("A", 1, 7, points="25"),
        session_result_row("B", 2, 7, points="18"),
    ]
    late_results = [
        session_result_row("B", 1, 3, points="25"),
        session_result_row("C", "NC", 3),
    ]
    calendar = {"race_sessions": [session(3), session(7)]}
    batches = {"session_results": initial_results, **calendar}, {
        "session_results": late_results
    }
    output_dir = arriving("stream-standings", *batches)
    assert collect_sorted(
        boards.read_driver_standings(spark, output_dir).drop("year", "team")
    ) == [
        ("A", 1, 1, 25, 7, 2),
        ("B", 2, 1, 43, 7, 1),
        ("C", 1, 0, 0, 3, 3),
    ]


def test_best_laps_match_expected_values_and_only_changed_rows_are_written(
    spark, arriving
):
    initial_laps = [
        lap("A", 1, 900),
        lap("B", 1, 950),
        lap("C", 3, 990, compound="WET"),
    ]
    initial_laps.append(lap("D", 1, None))
    late_laps = [lap("C", 2, 920, compound="SOFT")] * 2
    output_dir = arriving(
        "stream-best-laps", {"laps": initial_laps}, {"laps": late_laps}
    )
    assert collect_sorted(
        boards.read_best_laps(spark, output_dir).drop("session_id")
    ) == [
        ("A", 1, 1, None, 1, 900, 0, 1),
        ("B", 1, 1, None, 1, 950, 50, 3),
        ("C", 2, 3, "WET", 2, 920, 20, 2),
        ("D", 1, 1, None, None, None, None, None),
    ]
    assert collect_sorted(
        spark.read.parquet(f"{output_dir}/board/batch-{1:012}"), "driver"
    ) == [("B",), ("C",)]


def test_lap_summaries_match_expected_values(spark, arriving, crowded):
    early_samples = [
        sample("A", 0, 100.0, throttle=100.0),
        sample("A", 1000, 999.0, brake=True),
    ]
    late_samples = [
        early_samples[0],
        sample("A", 5, 40.0, throttle=float("inf"), brake=True),
        sample("A", 6, -1.0),
    ]
    late_samples.append(sample("A", 999, 10.0, throttle=104.0, brake=False))
    first_batch = {
        "laps": [lap("A", 1, 1000, lap_start_ms=0)],
        "car_samples": early_samples,
    }
    output_dir = arriving(
        "stream-lap-summaries", first_batch, {"car_samples": late_samples}
    )
    summaries = lap_summaries.read_lap_summaries(spark, output_dir)
    assert collect_sorted(summaries) == [(1, "A", 1, 3, 10, 100, 50, 1, 2)]


def test_clustering_key_lookup_scan_size_does_not_grow_with_history(spark, tmp_path):
    table = LiveTable(
        str(tmp_path), "id BIGINT, slot BIGINT", ["id"], clustered_by=["slot"]
    )
    for batch_id in range(12):
        ids = spark.range(100 * batch_id, 100 * batch_id + 100, numPartitions=1)
        table.upsert(ids.selectExpr("id", "id div 100 AS slot"), batch_id)
    for last_batch_id in (1, 11):
        pruned_df = table.versions(
            spark,
            last_batch_id,
            spark.sql(f"SELECT explode(array(0L, {last_batch_id})) AS slot"),
        )
        assert len(pruned_df.collect()) == 200
        scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() == 200

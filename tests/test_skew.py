"""Compare the skew-handling operators with pure-Python reference results."""

from __future__ import annotations

import statistics
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last

from chicane.operators import ranking, skew
from tests.builders import collect_sorted

RNG = Random(3)
ROWS = [
    (RNG.choice("hhhhabc"), n, RNG.choice([0, 0, 0, 1, 2, n, None])) for n in range(600)
]


@pytest.fixture
def rows(spark):
    """Yield a skewed DataFrame, with AQE partition coalescing disabled so groups span tasks."""
    coalesce_conf = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce_conf, False)
    yield spark.createDataFrame(ROWS, "k string, id int, v int")
    spark.conf.unset(coalesce_conf)


def test_ranks_are_consecutive_across_partitions(rows):
    counts, expected = Counter(), []
    for key, row_id, _ in sorted(
        ROWS, key=lambda r: (r[2] is None, -(r[2] or 0), r[1])
    ):
        counts[key] += 1
        expected.append((row_id, counts[key]))
    ranked_df = ranking.rank_within_groups(rows, ["k"], [desc_nulls_last("v"), "id"])
    assert collect_sorted(ranked_df, "id", "rank") == sorted(expected)
    assert dict(ranked_df.dtypes)["rank"] == "int"


def test_running_totals_accumulate_across_partitions(rows):
    totals, expected = Counter(), []
    for key, row_id, value in ROWS:
        totals[key] += value or 0
        expected.append((row_id, totals[key]))
    totals_df = ranking.with_running_totals(rows, ["k"], ["id"], total="v")
    assert collect_sorted(totals_df, "id", "coalesce(total, 0)") == expected


@pytest.mark.parametrize("value", ["id", "v"])
def test_medians_are_exact(rows, either_way, value):
    non_null_rows = rows.dropna().collect()
    expected = [
        (k, statistics.median(r[value] for r in non_null_rows if r.k == k))
        for k in "abch"
    ]
    assert (
        collect_sorted(ranking.aggregate_with_median(rows.dropna(), ["k"], value, "m"))
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_regular_join(spark, rows, crowded, how):
    lookup_df = spark.createDataFrame(
        [("h", 1), ("h", 2), ("a", 3), ("z", 4)], "k string, w int"
    )
    assert collect_sorted(
        skew.skew_join(rows, lookup_df, ["k"], ["id"], how)
    ) == collect_sorted(rows.join(lookup_df, "k", how))


@pytest.mark.parametrize("most_broadcast", [0, 100])
def test_skew_semi_join_matches_left_semi_join(
    spark, rows, crowded, monkeypatch, most_broadcast
):
    monkeypatch.setattr(skew, "MOST_BROADCAST_ROWS", most_broadcast)
    keys_df = spark.createDataFrame([("h",), ("h",), ("a",), ("z",)], "k string")
    matched_df = skew.skew_semi_join(rows, keys_df, ["k"], ["id"])
    assert collect_sorted(matched_df) == collect_sorted(
        rows.join(keys_df, "k", "left_semi")
    )


def test_hot_key_join_is_spread_across_partitions(rows, crowded, shuffled):
    joined_df = skew.with_group_aggregates(
        rows, ["k"], ["id"], F.min("v").alias("least")
    )
    partition_sizes = Counter(
        collect_sorted(joined_df.filter("k = 'h'"), "spark_partition_id()", "least")
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


def test_only_keys_above_the_hot_share_threshold_are_salted(
    rows, crowded, shuffled, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_SHARE", 0.3)
    lookup_df = rows.select("k").distinct()
    key_partitions = set(
        collect_sorted(
            skew.skew_join(rows, lookup_df, ["k"], ["id"]), "k", "spark_partition_id()"
        )
    )
    partition_counts = Counter(key for key, _ in key_partitions)
    assert (
        partition_counts["h"]
        > 1
        == partition_counts["a"]
        == partition_counts["b"]
        == partition_counts["c"]
    )


def test_running_minimum_propagates_across_partitions(rows):
    min_id_by_key = {key: min(n for k, n, _ in ROWS if k == key) for key in "abch"}
    ranked_df = ranking.rank_within_groups(rows, ["k"], ["id"], lead="id")
    assert set(collect_sorted(ranked_df, "k", "lead")) == set(min_id_by_key.items())


def test_lookup_above_the_row_limit_is_not_broadcast(rows, monkeypatch):
    def has_broadcast_hint():
        lookup_df = skew.broadcast_if_small(rows)
        return "broadcast" in lookup_df._jdf.queryExecution().analyzed().toString()

    assert has_broadcast_hint()
    monkeypatch.setattr(skew, "MOST_BROADCAST_ROWS", len(ROWS) - 1)
    assert not has_broadcast_hint()

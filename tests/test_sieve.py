"""Test the bitmap filter, which may return false positives but never false negatives."""

from __future__ import annotations

import pytest

from chicane.operators import sieve


@pytest.mark.parametrize("words, most_picked", [(1, 1000), (sieve.WORDS, 105)])
def test_bitmap_flags_every_duplicate_value(spark, monkeypatch, words, most_picked):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = spark.range(1000).selectExpr("id", "string(nullif(id % 950, 0)) AS value")
    bitmap = sieve.build_bitmap(sieve.find_duplicate_hashes(df, ["value"]))
    probed_rows = sieve.probe_bitmap(df, ["value"], bitmap, "picked").collect()
    flagged_ids = {row.id for row in probed_rows if row.picked}

    assert bitmap.count() <= words and len(probed_rows) == 1000
    assert {*range(50), *range(950, 1000)} <= flagged_ids and len(
        flagged_ids
    ) <= most_picked

"""Tables are compared by fingerprints of their rows, and loaded without moving rows that need no choice."""

from __future__ import annotations

from salesline.operators import warehouse as wh
from salesline.plans.warehouse import enriched_lines, stage_tables


def test_the_first_of_several_rows_stays(spark):
    rows = spark.createDataFrame([(1, "b", 5), (1, "a", 2), (2, "c", 3), (None, "d", 1)], "k int, v string, first_pos int")
    assert sorted(map(tuple, wh.keep_first_per_key(rows, ["k"]).collect())) == [(1, "a", 2), (2, "c", 3)]

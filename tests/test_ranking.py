"""Distributed ordering helpers against brute force on generated rows."""

import random

from pyspark.sql import functions as F

from faultline.operators.ranking import position_within, previous_within, top_per_group


def _rows(n=600, seed=7):
    rnd = random.Random(seed)
    # One group holds most rows, as a very large repository would.
    return [("big" if rnd.random() < 0.6 else f"g{rnd.randint(0, 9)}", rnd.randint(0, 20), f"k{i:05d}") for i in range(n)]


def test_position_within_matches_sorting(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v int, k string").repartition(7)
    got = {(r["g"], r["k"]): r["pos"] for r in position_within(df, ["g"], [F.col("v").desc(), F.col("k")], "pos").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        ordered = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[1], r[2]))
        want.update({(g, r[2]): i + 1 for i, r in enumerate(ordered)})
    assert got == want


def test_previous_within_matches_sorting(spark):
    rows = _rows(400, 3)
    df = spark.createDataFrame(rows, "g string, v int, k string").repartition(5)
    got = {(r["g"], r["k"]): r["prev_v"] for r in previous_within(df, ["g"], [F.col("v"), F.col("k")], ["v"]).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        ordered = sorted([r for r in rows if r[0] == g], key=lambda r: (r[1], r[2]))
        want.update({(g, r[2]): (ordered[i - 1][1] if i else None) for i, r in enumerate(ordered)})
    assert got == want


def test_top_per_group(spark):
    rows = _rows(300, 11)
    df = spark.createDataFrame(rows, "g string, v int, k string")
    got = {(r["g"], r["k"]) for r in top_per_group(df, ["g"], [F.col("v").desc(), F.col("k")], 3).collect()}
    want = set()
    for g in {r[0] for r in rows}:
        want.update((g, r[2]) for r in sorted([r for r in rows if r[0] == g], key=lambda r: (-r[1], r[2]))[:3])
    assert got == want


def test_rows_stay_in_place_when_they_get_positions(spark, capsys):
    df = spark.createDataFrame(_rows(50), "g string, v int, k string")
    for found in (position_within(df, ["g"], [F.col("k")]), previous_within(df, ["g"], [F.col("k")], ["v"])):
        found.explain()
        plan = capsys.readouterr().out
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan

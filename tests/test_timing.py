"""Lap and session time parsing, pole gaps and pace labels on hand-worked values."""

from __future__ import annotations

from pitwall.operators import timing
from pitwall.sources.tables import read_table
from tests.conftest import assert_same_rows, duck_for


def test_time_parsing_and_labels(spark):
    texts = ["1:23.456", "59.9", " 1:31.205 ", None, "", "abc", "1:", "1:02:03.4", "DNF", "60", "119.9996"]
    df = spark.createDataFrame([("s", 2024, 1, i + 1, "d", t) for i, t in enumerate(texts)],
                               "series string, season int, round int, lap int, driver_id string, time string")
    got = {r["lap"]: (r["time_seconds"], r["label"]) for r in timing.race_pace(df).collect()}
    assert abs(got[1][0] - 83.456) < 1e-12 and got[1][1] == "1:23.456"
    assert got[2] == (59.9, "59.900s")
    assert abs(got[3][0] - 91.205) < 1e-12
    for lap in (4, 5, 6, 7, 8, 9):
        assert got[lap] == (None, "N/A")
    assert got[10] == (60.0, "1:00.000")
    assert got[11][1] == "1:60.000"


def test_gap_to_pole(spark):
    rows = [("a", "1:21.0", "1:20.0", "1:20.5"), ("b", "1:22.5", None, None), ("c", None, None, None)]
    df = spark.createDataFrame([("s", 2024, 1, d, q1, q2, q3) for d, q1, q2, q3 in rows],
                               "series string, season int, round int, driver_id string, q1 string, q2 string, q3 string")
    got = {r["driver_id"]: (r["best_qual_time"], r["pole_time"], r["gap_to_pole"]) for r in timing.gap_to_pole(df).collect()}
    assert got["a"] == (80.0, 80.0, 0.0)
    assert got["b"] == (82.5, 80.0, 2.5)
    assert got["c"] == (None, 80.0, None)


def test_overtakes_by_hand(spark, sf001):
    """a and b swap twice, b during a's pit stop; c has no place on lap 2, and a row repeats."""
    laps = [(1, "a", 1, "60"), (1, "b", 2, "60"), (1, "c", 3, "60"), (2, "a", 2, "85"), (2, "b", 1, "60"), (2, "c", None, "60"),
            (3, "a", 1, "60"), (3, "b", 3, "60"), (3, "c", 2, "60"), (3, "c", 2, "60"), (4, "a", 1, "60"), (4, "b", 2, "60"), (4, "c", 3, "60")]
    rows = [("s", 2024, 1, n, d, p, t) for n, d, p, t in laps]
    table = spark.createDataFrame(rows, "series string, season int, round int, lap int, driver_id string, position int, time string")
    found = sorted(tuple(r)[3:] for r in timing.race_overtakes(table).collect())
    assert found == [(2, "b", "a", True), (3, "a", "b", False), (4, "b", "c", False)]
    assert_same_rows(timing.race_overtakes(read_table(spark, sf001, "lap_times")).collect(), duck_for(sf001).execute(timing.RACE_OVERTAKES_SQL).fetchall())

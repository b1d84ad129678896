"""Hand-worked feature values on a small made-up season (two teams, three drivers)."""

from __future__ import annotations

import datetime as dt

import pytest

from pitwall.operators import cleaning, reports

D = dt.date
ROWS = [
    # series, season, round, circuit, date, driver, team, grid, position, points, status
    ("s", 2020, 1, "north", D(2020, 12, 6), "a", "x", "2", "1", "25", "Finished"),
    ("s", 2020, 1, "north", D(2020, 12, 6), "b", "x", "1", "2", "18", "Finished"),
    ("s", 2020, 2, "east", D(2020, 12, 13), "a", "x", "1", "1", "25", "Finished"),
    ("s", 2020, 2, "east", D(2020, 12, 13), "b", "x", "3", "R", None, "Collision damage"),
    ("s", 2020, 3, "north", D(2021, 1, 3), "a", "x", "0", "4", "12", "Engine"),
    ("s", 2020, 3, "north", D(2021, 1, 3), "b", "x", "2", "3", "15", None),
    ("s", 2021, 1, "east", D(2021, 3, 28), "a", "x", "3", "1", "25", "Finished"),
    ("s", 2021, 1, "east", D(2021, 3, 28), "b", "y", "1", "9", "2", "retired"),
    ("s", 2021, 1, "east", D(2021, 3, 28), "c", "y", "2", "2", "18", "Finished"),
]


@pytest.fixture(scope="module")
def results(spark):
    landed = spark.createDataFrame(
        [
            (s, se, r, f"GP {r}", c, d, "land", p, drv, f"Driver {drv}", team, f"Team {team}", g, "50", st, pts,
             None, None, dt.datetime(2021, 4, 1))
            for (s, se, r, c, d, drv, team, g, p, pts, st) in ROWS
        ],
        "series string, season int, round int, race_name string, circuit string, date date, country string, "
        "position string, driver_id string, driver_name string, constructor_id string, constructor_name string, "
        "grid string, laps string, status string, points string, fastest_lap_rank string, "
        "fastest_lap_time string, ingested_at timestamp",
    )
    return cleaning.coerce_results(cleaning.current_results(landed), keep_ingested_at=False)


EXPECTED = {
    # (driver, race_index): career_wins, career_points, rolling_avg_position_5, rolling_std_position_5,
    # constructor_rolling_points_5, driver_circuit_avg_pos, days_since_last_race, week_of_year,
    # positions_gained, prev_race_position, form_last_3_races, podium_streak, races_since_dnf
    ("a", 0): (1, 25, 1, None, 25, 2.5, 14, 49, 1, None, 25, 1, 0),
    ("a", 1): (2, 50, 1, 0, 22.6667, 1, 7, 50, 0, 1, 50, 2, 0),
    ("a", 2): (2, 62, 2, 1.7321, 16, 2.5, 21, 53, -4, 1, 62, 0, 0),
    ("a", 3): (3, 87, 1.75, 1.5, 25, 1, 84, 12, 2, 4, 62, 1, 0),
    ("b", 0): (0, 18, 2, None, 21.5, 2.5, 14, 49, -1, None, 18, 1, 2),
    ("b", 1): (0, 18, 2, None, 17, 9, 7, 50, 0, 2, 18, 0, 2),
    ("b", 2): (0, 33, 2.5, 0.7071, 14, 2.5, 21, 53, -1, None, 33, 1, 1),
    ("b", 3): (0, 35, 4.6667, 3.7859, 2, 9, 84, 12, -8, 3, 17, 0, 1),
    ("c", 0): (0, 18, 2, None, 10, 2, 14, 12, 0, None, 18, 1, 0),
}
COLUMNS = [
    "career_wins", "career_points", "rolling_avg_position_5", "rolling_std_position_5",
    "constructor_rolling_points_5", "driver_circuit_avg_pos", "days_since_last_race", "week_of_year",
    "positions_gained", "prev_race_position", "form_last_3_races", "podium_streak", "races_since_dnf",
]


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) < 5e-5


def test_reports_on_small_season(results):
    champs = {(r["season"]): (r["champion"], r["constructor_champion"]) for r in reports.season_champions(results).collect()}
    assert champs == {2020: ("a", "x"), 2021: ("a", "x")}
    stats = {r["driver_id"]: r for r in reports.driver_statistics(results).collect()}
    assert stats["c"]["consistency"] == 0.0
    form = {r["driver_id"]: r for r in reports.recent_form(results).collect()}
    assert form["c"]["trend"] == "unknown"


def test_five_race_sample_statistics(spark):
    rows = [("d", 1.0, 25.0, "Finished"), ("d", 2.0, 18.0, "Finished"), ("d", 3.0, 15.0, "Finished"),
            ("d", 1.0, 25.0, "Finished"), ("d", 5.0, 10.0, "Retired")]
    df = spark.createDataFrame(rows, "driver_id string, position double, points double, status string")
    s = reports.driver_statistics(df).first()
    assert (s["total_races"], s["total_points"], s["median_position"], s["wins"], s["podiums"]) == (5, 93.0, 2.0, 2, 4)
    assert (s["top_5"], s["best_finish"], s["worst_finish"], s["dnfs"]) == (5, 1.0, 5.0, 1)
    assert abs(s["avg_position"] - 2.4) < 1e-12 and abs(s["consistency"] - 1.6733) < 1e-4
    assert abs(s["points_per_race"] - 18.6) < 1e-12
    assert abs(s["win_rate"] - 0.4) < 1e-12 and abs(s["podium_rate"] - 0.8) < 1e-12

"""Jobs over several sources, against SQL and hand-worked rows made up for the test."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest

from pitwall.operators import championship, profiles, race_order, race_preview, standings_check
from pitwall.plans import insights, jobs
from pitwall.sources.tables import read_table
from tests.conftest import assert_same_rows, duck_for


@pytest.mark.parametrize("job, sql", [
    (insights.reconcile_standings, standings_check.RECONCILE_STANDINGS_SQL), (insights.driver_profiles, profiles.DRIVER_PROFILES_SQL),
    (insights.race_preview, race_preview.RACE_PREVIEW_SQL),
])
def test_jobs_match_sql(spark, data_root, job, sql):
    path = os.path.join(data_root, "sf0.001")
    found, expected = job(spark, path), duck_for(path).execute(sql)
    assert found.columns == [d[0] for d in expected.description]
    assert_same_rows(found.collect(), expected.fetchall())


def test_standings_of_either_side_stay(spark):
    columns = "series string, season int, position int, driver_id string, points double, wins int"
    given = spark.createDataFrame([
        ("s", 2024, 1, "both", 30.1, 1), ("s", 2024, 1, "both", 30.1, 1), ("s", 2024, 2, "listed", 5.0, 0), ("s", 2024, 3, None, None, None),
    ], columns)
    results = spark.createDataFrame([
        ("s", 2024, "both", 10.1, 1.0), ("s", 2024, "both", 20.0, 1.0), ("s", 2024, "scorer", 3.0, None), ("s", 2023, "scorer", 9.0, 1.0),
    ], "series string, season int, driver_id string, points double, position double")
    assert_same_rows(standings_check.reconcile_standings(given, results).collect(), [
        ("s", 2024, "both", 30.1, 30.1, 0.0, 1, 2), ("s", 2024, "listed", 5.0, None, None, 0, None),
        ("s", 2024, None, None, None, None, None, None), ("s", 2024, "scorer", None, 3.0, None, None, 0),
    ])


def test_order_of_coming_races(spark, sf001):
    qualifying = read_table(spark, sf001, "qualifying_results")
    results = jobs.current_typed_results(spark, sf001)
    found = race_order.predict_race_order(results, qualifying.union(qualifying)).collect()
    expected = duck_for(sf001).execute(
        "SELECT DISTINCT series, season, round, driver_id FROM qualifying_results q WHERE NOT EXISTS "
        "(SELECT 1 FROM race_results r WHERE r.series = q.series AND r.season = q.season AND r.round = q.round)"
    ).fetchall()
    assert sorted(tuple(r)[:4] for r in found) == sorted(expected)
    races = {}
    for r in found:
        races.setdefault(tuple(r)[:3], []).append(r)
    for rows in races.values():
        rows.sort(key=lambda r: (r.predicted_position, r.driver_id))
        assert [r.predicted_order for r in rows] == list(range(1, len(rows) + 1)) and rows[0].predicted_position >= 1
    places = {tuple(r)[:4]: r.position for r in qualifying.select("series", "season", "round", "driver_id", "position").collect()}
    known = [(r.predicted_position, places[tuple(r)[:4]]) for r in found if places[tuple(r)[:4]] is not None]
    assert np.corrcoef(*zip(*known))[0, 1] > 0.5


def test_order_without_history(spark):
    """Two drivers never seen before, one of them without a time or position, in the only race."""
    rows = [("s", 2024, 1, "GP", d, d, "t", p, q, None, None) for d, p, q in (("a", 2, "1:21.0"), ("b", 1, "1:20.0"), ("c", None, None))]
    names = "series string, season int, round int, race_name string, driver_id string, driver_name string, constructor_id string"
    qualifying = spark.createDataFrame(rows, f"{names}, position int, q1 string, q2 string, q3 string")
    results = spark.createDataFrame([], f"{names}, position double, points double")
    found = {r.driver_id: (r.predicted_order, r.predicted_position) for r in race_order.predict_race_order(results, qualifying).collect()}
    assert found == {"b": (1, 1.0), "a": (2, 2.0), "c": (3, 2.0)}


def test_entries_of_past_and_coming_races(spark):
    """Repeated qualifying counts once, and a driver without a name counts only for the pole."""
    names = "series string, season int, round int, driver_id string, constructor_id string"
    qualifying = spark.createDataFrame([
        ("s", 2024, 1, "a", "t", 2, "1:21.0", None, None), ("s", 2024, 1, "a", "t", 1, "1:22.0", None, None),
        ("s", 2024, 1, None, "t", 3, "1:20.0", None, None), ("s", 2024, 2, "b", "u", None, None, None, None),
    ], f"{names}, position int, q1 string, q2 string, q3 string")
    results = spark.createDataFrame([("s", 2024, 1, "a", "v", 3.0), ("s", 2024, 1, "b", "v", None)], f"{names}, position double")
    columns = ["round", "driver_id", "constructor_id", "qualified", "gap", "place", "ran", "places", "placed", "middle", "run"]
    assert_same_rows(race_order.history_entries(results, qualifying).select(*columns).collect(), [
        (1, "a", "v", 1, 1.0, 3.0, True, 3.0, 1, 1.5, True), (1, "b", "v", None, None, None, True, 3.0, 1, 1.5, True),
        (2, "b", "u", None, None, None, False, None, 0, 1.0, False),
    ])
    shuffles = race_order.history_entries(results, qualifying)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    assert shuffles == 1


def test_title_shares_match_all_ways_a_season_can_end():
    scores = np.array([[10.0, 6.0, 0.0, 0.0], [0.0, 10.0, 6.0, 0.0], [6.0, 0.0, 10.0, 0.0]])
    wins = np.zeros(4)
    for drawn in itertools.product(range(3), repeat=2):
        wins[np.argmax(scores.sum(axis=0) + scores[list(drawn)].sum(axis=0))] += 1
    found = championship.title_shares(scores, 2, seed=1)
    assert np.abs(found - wins / 9).max() < 0.02 and found[3] == 0


def test_championship_odds(spark):
    """Two seasons made up for the test; only the first has a race to come, listed twice."""
    results = spark.createDataFrame([
        ("s", 2024, 1, "a", 10.0), ("s", 2024, 1, "b", 5.0), ("s", 2024, 2, "b", 5.0), ("s", 2024, 2, "c", 0.0), ("s", 2023, 1, "a", 10.0),
    ], "series string, season int, round int, driver_id string, points double")
    qualifying = spark.createDataFrame([("s", 2024, 3), ("s", 2024, 3), ("s", 2024, 2), ("s", 2025, 1)], "series string, season int, round int")
    found = {r.driver_id: tuple(r) for r in championship.championship_odds(results, qualifying).collect()}
    assert {k: v[:5] for k, v in found.items()} == {
        "a": ("s", 2024, "a", 10.0, 1), "b": ("s", 2024, "b", 10.0, 1), "c": ("s", 2024, "c", 0.0, 1),
    }
    assert abs(found["a"][5] - 0.5) < 0.02 and found["c"][5] == 0 and sum(v[5] for v in found.values()) == pytest.approx(1)


def test_only_team_effects_are_fitted_by_the_regression(spark, monkeypatch):
    rows = [(f"d{i}", f"t{i % 3}", float(i % 5)) for i in range(40)]
    sizes, fit = [], championship.LinearRegression.fit
    monkeypatch.setattr(championship.LinearRegression, "fit", lambda self, df: sizes.append(df.first()["features"].size) or fit(self, df))
    found = {}
    for direct in (0, 512):  # in steps, and at once
        monkeypatch.setattr(championship, "DIRECT", direct)
        effects = championship.driver_team_effects(spark.createDataFrame(rows, "driver_id string, constructor_id string, points double"))
        found[direct] = [v for r in effects.orderBy("kind", "id").collect() for v in (r.effect, r.expected_points)]
    assert max(sizes) <= 5 and len(found[0]) == 2 * 43
    assert found[0] == pytest.approx(found[512], abs=1e-3)


def test_effects_solve_the_normal_equations(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    rows = jobs.current_typed_results(spark, path).select("driver_id", "constructor_id", "points").collect()
    ids = sorted({("driver", r[0]) for r in rows} | {("team", r[1]) for r in rows})
    place = {x: i + 1 for i, x in enumerate(ids)}
    inputs = np.zeros((len(rows), len(ids) + 1))
    inputs[:, 0] = 1
    for i, r in enumerate(rows):
        inputs[i, [place["driver", r[0]], place["team", r[1]]]] = 1
    held_back = np.diag([0.0] + [10.0] * len(ids))
    exact = np.linalg.solve(inputs.T @ inputs + held_back, inputs.T @ np.array([r.points for r in rows]))
    found = {(r.kind, r.id): r for r in insights.driver_team_effects(spark, path).collect()}
    assert sorted(found) == ids
    for x, r in found.items():
        assert r.races == inputs[:, place[x]].sum()
        assert (r.effect, r.expected_points) == pytest.approx((exact[place[x]], exact[0] + exact[place[x]]), abs=1e-6)


def test_a_preview_writes_only_the_result_columns_it_uses(spark, sf001, monkeypatch):
    written = {}
    monkeypatch.setattr(insights, "materialize", lambda df, name: written.setdefault(name, df))
    insights.race_preview(spark, sf001)
    assert written["current_typed"].columns == ["series", "season", "round", "driver_id", "race_name", "points", "position"]

"""Jobs without SQL of their own, held against plain queries of the stored tables."""

from __future__ import annotations

import os

import pytest

from pitwall.operators.cleaning import CURRENT_RESULTS_CTE
from pitwall.plans import jobs
from pitwall.sources import store
from tests.conftest import duck_for


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_team_race_matrix_holds_the_summed_points(spark, small):
    found = jobs.team_race_matrix(spark, small)
    duck = duck_for(small)
    series, season = duck.execute(
        CURRENT_RESULTS_CTE + "SELECT series, season FROM R GROUP BY ALL ORDER BY count(*) DESC, series, season LIMIT 1"
    ).fetchone()
    expected = duck.execute(
        CURRENT_RESULTS_CTE + "SELECT constructor_id, race_name, sum(points) FROM R WHERE series = ? AND season = ? GROUP BY ALL", [series, season]
    ).fetchall()
    team = found.columns[0]
    cells = {(r[team], race): r[race] for r in found.collect() for race in found.columns[1:]}
    names = dict(duck.execute(CURRENT_RESULTS_CTE + "SELECT constructor_id, max(constructor_name) FROM R GROUP BY 1").fetchall())
    for constructor, race, points in expected:
        assert cells.get((constructor, race), cells.get((names[constructor], race))) == pytest.approx(points)
    assert sum(v or 0 for v in cells.values()) == pytest.approx(sum(p for *_, p in expected))


def test_driver_history_is_in_race_order(spark, small):
    rows = jobs.read_driver_history(spark, small).collect()
    driver, n = duck_for(small).execute(
        f"SELECT driver_id, count(*) FROM ({store.CURRENT_LANDED_SQL}) GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1"
    ).fetchone()
    assert {r.driver_id for r in rows} == {driver} and len(rows) == n
    order = [(r.season, r.round, r.series) for r in rows]
    assert order == sorted(order)


def test_approximate_medians_are_near_the_exact_ones(spark, small):
    key = ["series", "season", "round", "driver_id"]
    exact, near = (job(spark, small).toPandas().set_index(key).sort_index() for job in (jobs.impute_median, jobs.impute_median_approx))
    assert not near.isna().any().any() and list(near.columns) == list(exact.columns)
    assert ((near - exact).abs() <= 1).all().all()


def test_model_forecasts_are_explained_for_every_driver(spark, small):
    rows = jobs.explain_model_forecasts(spark, small).collect()
    eligible = jobs.eligible_drivers(spark, small).count()
    assert len(rows) == len({r.driver_id for r in rows}) == eligible
    assert all(r.explanation and len(r.sources) == r.num_documents_retrieved for r in rows)

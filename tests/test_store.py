"""Stored tables: current-results merges, slice appends and CSV round trips (made-up rows)."""

from __future__ import annotations

import datetime as dt

import pytest

from pitwall.schemas import LANDED_RESULTS
from pitwall.sources import store
from pitwall.storage import new_folder

T = dt.datetime(2024, 1, 1, 10, 0, 0, 123456)


def _row(rnd, driver, points, at, name="Ann  Lee ", race="GP, \"North\"\nEdition"):
    return ("s", 2024, rnd, race, "Ring", dt.date(2024, 3, rnd), "Land", " 1", driver, name, "t", None,
            "0", "50", "Finished", points, None, "", at)


def test_merge_is_idempotent_and_order_free(spark):
    first = spark.createDataFrame([_row(1, "a", "25", T), _row(1, "b", "18", T)], LANDED_RESULTS)
    later = spark.createDataFrame([_row(1, "a", "0", T + dt.timedelta(days=30)), _row(2, "a", "10", T)], LANDED_RESULTS)
    t1, t2 = new_folder(spark, "test_current"), new_folder(spark, "test_current")
    store.merge_current_results(spark, first, t1)
    store.merge_current_results(spark, later, t1)
    out1 = store.merge_current_results(spark, later, t1).collect()
    store.merge_current_results(spark, later, t2)
    out2 = store.merge_current_results(spark, first, t2).collect()
    assert sorted(map(tuple, out1)) == sorted(map(tuple, out2))
    got = {(r["round"], r["driver_id"]): r["points"] for r in out1}
    assert got == {(1, "a"): "0", (1, "b"): "18", (2, "a"): "10"}


def test_csv_round_trip_keeps_text(spark):
    df = spark.createDataFrame([_row(1, "a", "25", T), _row(2, "b", "12.5", T, name="Zoë  Ödegård")], LANDED_RESULTS)
    folder = new_folder(spark, "test_csv")
    store.write_csv(df, folder)
    store.write_csv(df, folder)
    back = sorted(store.read_csv(spark, folder).collect(), key=lambda r: r["round"])
    assert [r["driver_name"] for r in back] == ["Ann  Lee ", "Zoë  Ödegård"]
    assert back[0]["race_name"] == "GP, \"North\"\nEdition"
    assert back[0]["position"] == " 1" and back[0]["fastest_lap_time"] is None
    assert back[0]["ingested_at"] == T
    assert len(back) == 2


def test_missing_export_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        store.read_csv(spark, new_folder(spark, "nothing_here"))


def test_slice_append_runs_once(spark):
    folder = new_folder(spark, "test_store")
    spark.createDataFrame([_row(1, "a", "25", T)], LANDED_RESULTS).write.parquet(folder)
    incoming = spark.createDataFrame([_row(1, "z", "1", T), _row(2, "a", "3", T)], LANDED_RESULTS)
    added = store.append_missing_slices(spark, incoming, folder).collect()
    assert [(r["round"], r["driver_id"]) for r in added] == [(2, "a")]
    assert store.append_missing_slices(spark, incoming, folder).count() == 0
    assert spark.read.parquet(folder).count() == 2


def test_a_merge_writes_only_the_seasons_it_touches(spark):
    path = new_folder(spark, "test_current")
    old = _row(1, "a", "1", T)
    spark_rows = lambda *rows: spark.createDataFrame(rows, LANDED_RESULTS)
    store.merge_current_results(spark, spark_rows(("s", 2023, *old[2:]), old), path)
    table = store.current_results_table(spark, path)
    assert table.holders() == {2023: 1, 2024: 1}
    touched = table.merge(spark_rows(_row(1, "a", "2", T + dt.timedelta(days=1))))
    assert table.holders() == {2023: 1, 2024: 2}
    assert [(r.season, r.points) for r in touched.collect()] == [(2024, "2")]
    assert sorted((r.season, r.points) for r in table.read().collect()) == [(2023, "1"), (2024, "2")]
    assert table.merge(spark_rows()).count() == 0


def test_a_stopped_merge_is_not_seen(spark):
    path = new_folder(spark, "test_current")
    store.merge_current_results(spark, spark.createDataFrame([_row(1, "a", "1", T)], LANDED_RESULTS), path)
    spark.createDataFrame([_row(1, "a", "9", T)], LANDED_RESULTS).write.parquet(f"{path}/version-00000002/part=2024")
    later = store.merge_current_results(spark, spark.createDataFrame([_row(2, "a", "3", T)], LANDED_RESULTS), path)
    assert sorted((r["round"], r.points) for r in later.collect()) == [(1, "1"), (2, "3")]


def test_results_merged_again_are_not_written_again(spark):
    path = new_folder(spark, "test_current")
    rows = spark.createDataFrame([_row(1, "a", "1", T), _row(1, None, "2", T)], LANDED_RESULTS)
    store.merge_current_results(spark, rows, path)
    table = store.current_results_table(spark, path)
    assert sorted(r.points for r in table.merge(rows).collect()) == ["1", "2"]
    assert table.holders() == {2024: 1}
    table.merge(spark.createDataFrame([_row(1, None, "3", T + dt.timedelta(days=1))], LANDED_RESULTS))
    assert sorted(r.points for r in table.read().collect()) == ["1", "3"]

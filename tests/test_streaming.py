"""Landing streams: files arriving in steps, and restarts from the checkpoint."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pitwall.plans import jobs
from pitwall.sources.tables import read_table
from pitwall.storage import new_folder
from pitwall.streaming import current, landing
from tests.conftest import assert_same_rows, duck_for


def test_feed_stream_lands_each_payload_once(spark, sf001):
    payloads = read_table(spark, sf001, "feed_payloads")
    root = new_folder(spark, "test_stream")
    landed = f"{root}/landing"
    first, second = payloads.randomSplit([0.5, 0.5], seed=7)
    def start():
        return landing.stream_feed_payloads(
            spark, landed, payloads.schema, f"{root}/rows", f"{root}/bad", f"{root}/ck"
        )

    first.write.mode("append").parquet(landed)
    landing.await_all(start())
    second.write.mode("append").parquet(landed)
    first.write.mode("append").parquet(landed)  # the same payloads landing again
    landing.await_all(start())
    landing.await_all(start())
    out = spark.read.parquet(f"{root}/rows")
    batch = jobs.stream_feed_payloads(spark, sf001)
    assert sorted(map(tuple, out.select(*batch.columns).collect())) == sorted(map(tuple, batch.collect()))


def test_telemetry_landing_keeps_copies_and_restarts_cleanly(spark, sf001):
    samples = read_table(spark, sf001, "car_samples")
    root = new_folder(spark, "test_telemetry")
    landed = f"{root}/landing"
    first, second = samples.randomSplit([0.3, 0.7], seed=11)

    def start():
        return [landing.land_rows(spark, landed, samples.schema, f"{root}/sink", f"{root}/ck", ["session_key"])]

    first.write.mode("append").parquet(landed)
    landing.await_all(start())
    second.write.mode("append").parquet(landed)
    landing.await_all(start())
    landing.await_all(start())
    out = spark.read.schema(samples.schema).parquet(f"{root}/sink").select(*samples.columns)
    assert out.count() == samples.count()
    assert out.exceptAll(samples).count() == 0 and samples.exceptAll(out).count() == 0


def _land_in_pieces(rows, folder, weights, seed):
    """Write rows as files that a stream takes one by one, with one piece landing twice."""
    pieces = rows.randomSplit(weights, seed=seed)
    for piece in [*pieces, pieces[0]]:
        piece.coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_running_order_is_the_same_for_every_arrival_order(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    records = read_table(spark, path, "session_positions").where("session_key is not null and driver_number is not null")
    expected = duck_for(path).execute(
        f"SELECT * FROM ({current.RUNNING_ORDER_SQL}) WHERE session_key IS NOT NULL AND driver_number IS NOT NULL"
    ).fetchall()
    middle = records.selectExpr("percentile_approx(date, 0.5)").first()[0]
    for newest_first in (False, True):
        root = new_folder(spark, "test_order")
        if newest_first:
            for piece in (F.col("date") >= F.lit(middle), F.col("date") < F.lit(middle)):
                records.where(piece).coalesce(1).write.mode("append").parquet(f"{root}/in")
        else:
            _land_in_pieces(records, f"{root}/in", [0.2, 0.5, 0.3], 1)
        for _ in range(2):
            landing.await_all([current.stream_running_order(spark, f"{root}/in", f"{root}/order", f"{root}/ck", max_files_per_trigger=1)])
        assert_same_rows(current.running_order_table(spark, f"{root}/order").read().collect(), expected)


def test_late_and_equal_records_of_a_car(spark):
    at = [dt.datetime(2024, 1, 1, 12, m) for m in range(3)]
    root = new_folder(spark, "test_order")
    batches = [[(7, 1, at[1], 4), (7, 2, at[2], 9)], [(7, 1, at[1], 3), (7, 1, at[0], 1), (7, 2, at[2], 9)], [(99, 1, at[0], 2)]]
    for rows in batches:
        spark.createDataFrame(rows, current.SESSION_POSITIONS).coalesce(1).write.mode("append").parquet(f"{root}/in")
        landing.await_all([current.stream_running_order(spark, f"{root}/in", f"{root}/order", f"{root}/ck")])
    table = current.running_order_table(spark, f"{root}/order")
    assert sorted(map(tuple, table.read().collect())) == [(7, 1, 3, at[1]), (7, 2, 9, at[2]), (99, 1, 2, at[0])]
    assert table.holders() == {0: 2, 3: 3}  # the last batch left the first part alone


def test_standings_follow_corrections(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    root = new_folder(spark, "test_standings")
    _land_in_pieces(read_table(spark, path, "race_results"), f"{root}/in", [0.4, 0.6], 5)
    for _ in range(2):
        landing.await_all([current.stream_standings(spark, f"{root}/in", f"{root}/results", f"{root}/standings", f"{root}/ck", max_files_per_trigger=1)])
    expected = duck_for(path).execute(current.STANDINGS_SQL).fetchall()
    assert_same_rows(current.standings_table(spark, f"{root}/standings").read().collect(), expected)


def test_a_batch_that_runs_again_finds_the_same_payloads_new(spark):
    payloads = spark.createDataFrame([("s", 2024, 1, "a"), ("s", 2024, 1, "a"), ("s", None, 1, "a")], "series string, season int, round int, body string")
    seen = landing.seen_payloads(spark, new_folder(spark, "test_seen"))
    assert landing.new_payloads(payloads, seen, 4).count() == 2
    assert landing.new_payloads(payloads, seen, 4).count() == 2
    assert landing.new_payloads(payloads, seen, 5).count() == 0

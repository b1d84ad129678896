"""Live-timing readers, and which columns a report on current results reads."""

from __future__ import annotations

import re

from pitwall.plans import jobs
from pitwall.sources import live
from tests.conftest import assert_same_rows, duck_for


def test_session_records_come_from_their_own_session(spark, sf001):
    con = duck_for(sf001)
    for job, sql in ((jobs.read_session_laps, live.READ_SESSION_LAPS_SQL), (jobs.read_positions, live.READ_POSITIONS_SQL)):
        rows = job(spark, sf001).collect()
        assert rows
        assert_same_rows(rows, con.execute(sql).fetchall())


def test_one_car(spark):
    laps = spark.createDataFrame([(1, 4, 1), (1, 5, 1), (2, 4, 1)], "session_key long, driver_number int, lap_number int")
    assert [tuple(r) for r in live.read_session_laps(laps, 1, 4).collect()] == [(1, 4, 1)]


def test_season_counts_reads_only_its_columns(spark, sf001):
    plan = jobs.season_counts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    read = re.search(r"FileScan parquet \[([^\]]*)\]", plan)[1]
    assert {c.split("#")[0] for c in read.split(",")} <= {"series", "season", "round", "driver_id", "constructor_id", "ingested_at"}

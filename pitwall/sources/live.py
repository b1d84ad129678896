"""Live-timing tables: sessions, car telemetry, session laps and running order.

Readers are plain filters on stored tables so the predicates reach the
Parquet scan (and partition folders, when the table is partitioned by
``session_key`` as the telemetry landing job writes it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_sessions(sessions: DataFrame, year: int | None = None, session_type: str | None = None) -> DataFrame:
    """Sessions of a year and session type; an absent filter filters nothing."""
    if year is not None:
        sessions = sessions.where(F.col("year") == year)
    if session_type is not None:
        sessions = sessions.where(F.col("session_type") == session_type)
    return sessions


def read_telemetry(samples: DataFrame, session_key: int, driver_number: int) -> DataFrame:
    """Car samples of one car in one session, as stored (copies and late samples stay)."""
    return samples.where((F.col("session_key") == session_key) & (F.col("driver_number") == driver_number))


def read_session_laps(laps: DataFrame, session_key: int, driver_number: int | None = None) -> DataFrame:
    """Lap records of one session, optionally of one car, as stored (copies and late rows stay)."""
    rows = laps.where(F.col("session_key") == session_key)
    return rows if driver_number is None else rows.where(F.col("driver_number") == driver_number)


def read_positions(positions: DataFrame, session_key: int) -> DataFrame:
    """Running-order records of one session, as stored."""
    return positions.where(F.col("session_key") == session_key)


# DuckDB statements of what the readers return on the stored tables, used to test them.

READ_SESSIONS_SQL = "SELECT * FROM race_sessions WHERE year = 2024 AND session_type = 'Race'"

# The car with the most samples, ties to the smallest session key and car number.
READ_TELEMETRY_SQL = """
WITH pick AS (
  SELECT session_key, driver_number FROM car_samples GROUP BY ALL
  ORDER BY count(*) DESC, session_key, driver_number LIMIT 1
)
SELECT c.* FROM car_samples c JOIN pick USING (session_key, driver_number)
"""


def telemetry_session_stats(samples: DataFrame, full_throttle: int = 98) -> DataFrame:
    """Per session and car: samples, top and mean speed, full-throttle and braking shares.

    Exact repeats of a sample count once; samples that arrived out of order
    are kept (order does not matter for these statistics).  One map-side
    combined aggregation by (session_key, driver_number).
    """
    unique = samples.dropDuplicates()
    return unique.groupBy("session_key", "driver_number").agg(
        F.count(F.lit(1)).alias("samples"),
        F.max("speed").alias("top_speed"),
        F.avg("speed").alias("mean_speed"),
        F.avg(F.when(F.col("throttle") >= full_throttle, 1.0).otherwise(0.0)).alias("full_throttle_share"),
        F.avg(F.when(F.col("brake") > 0, 1.0).otherwise(0.0)).alias("braking_share"),
        F.min("date").alias("first_sample"),
        F.max("date").alias("last_sample"),
    )


TELEMETRY_SESSION_STATS_SQL = """
SELECT session_key, driver_number, count(*) AS samples, max(speed) AS top_speed, avg(speed) AS mean_speed,
       avg(CASE WHEN throttle >= 98 THEN 1.0 ELSE 0.0 END) AS full_throttle_share,
       avg(CASE WHEN brake > 0 THEN 1.0 ELSE 0.0 END) AS braking_share,
       min(date) AS first_sample, max(date) AS last_sample
FROM (SELECT DISTINCT * FROM car_samples) GROUP BY session_key, driver_number
"""

# The first session with laps, and the first with running-order records.
READ_SESSION_LAPS_SQL = "SELECT * FROM session_laps WHERE session_key = (SELECT min(session_key) FROM session_laps)"
READ_POSITIONS_SQL = "SELECT * FROM session_positions WHERE session_key = (SELECT min(session_key) FROM session_positions)"


def lap_telemetry(laps: DataFrame, samples: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per lap record: its driver, and speed, throttle and braking of the samples that fall in it.

    A sample belongs to every lap of its car and session that started at or
    before it and had not ended.  Laps without a start, a finite duration or
    samples stay, with NULL figures.  Exact repeats count once in all tables.
    """
    laps = laps.dropDuplicates().alias("lap")
    sample = samples.dropDuplicates().withColumn("_sample", F.lit(1)).alias("sample")
    since = F.unix_micros("sample.date") - F.unix_micros("lap.date_start")
    length = F.when(F.col("lap.lap_duration") < float("inf"), F.round(F.col("lap.lap_duration") * 1_000_000))
    same_car = [F.col(f"lap.{c}") == F.col(f"sample.{c}") for c in ("session_key", "driver_number")]
    seen = F.col("_sample").isNotNull()
    figures = laps.join(sample, [*same_car, since >= 0, since < length], "left")
    figures = figures.groupBy(*[F.col(f"lap.{c}") for c in laps.columns]).agg(
        F.count("_sample").alias("samples"),
        F.max("speed").alias("top_speed"),
        F.avg("speed").alias("mean_speed"),
        F.avg(F.when(F.col("throttle") >= 100, 1.0).when(seen, 0.0)).alias("full_throttle_share"),
        F.avg(F.when(F.col("brake") > 0, 1.0).when(seen, 0.0)).alias("braking_share"),
    )
    at_wheel = drivers.groupBy("session_key", "driver_number").agg(F.min("driver_id").alias("driver_id"))
    return figures.join(at_wheel, ["session_key", "driver_number"], "left").select(
        "session_key", "driver_number", "lap_number", "date_start", "lap_duration", "driver_id",
        "samples", "top_speed", "mean_speed", "full_throttle_share", "braking_share",
    )


LAP_TELEMETRY_SQL = """
WITH l AS (SELECT row_number() OVER () AS n, * FROM (SELECT DISTINCT * FROM session_laps)),
c AS (SELECT DISTINCT * FROM car_samples),
f AS (
  SELECT n, count(*) AS samples, max(speed) AS top_speed, avg(speed) AS mean_speed,
         avg(CASE WHEN throttle >= 100 THEN 1.0 ELSE 0.0 END) AS full_throttle_share,
         avg(CASE WHEN brake > 0 THEN 1.0 ELSE 0.0 END) AS braking_share
  FROM l JOIN c USING (session_key, driver_number)
  WHERE isfinite(lap_duration) AND date >= date_start
    AND epoch_us(date) - epoch_us(date_start) < round(lap_duration * 1000000)
  GROUP BY n
), d AS (SELECT session_key, driver_number, min(driver_id) AS driver_id FROM session_drivers GROUP BY ALL)
SELECT session_key, driver_number, lap_number, date_start, lap_duration, driver_id, coalesce(samples, 0) AS samples,
       top_speed, mean_speed, full_throttle_share, braking_share
FROM l LEFT JOIN f USING (n) LEFT JOIN d USING (session_key, driver_number)
"""

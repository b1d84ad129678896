"""Qualifying and lap timing: session times in seconds, gaps to pole, pace labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.parsing import parse_time_seconds
from pitwall.functions.text import lap_label
from pitwall.operators.cleaning import CURRENT_RESULTS_CTE


def qualifying_times(qualifying: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Q1-Q3 times in seconds and each qualifier's best (NULL-skipping minimum); columns ``keep`` stay."""
    secs = {f"{q}_seconds": parse_time_seconds(F.col(q)) for q in ("q1", "q2", "q3")}
    df = qualifying.select("series", "season", "round", "driver_id", *keep, *[c.alias(n) for n, c in secs.items()])
    return df.withColumn("best_qual_time", F.least("q1_seconds", "q2_seconds", "q3_seconds"))


def gap_to_pole(qualifying: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Each qualifier's gap to the race's pole time, whoever set it; no imputation.  Columns ``keep`` stay."""
    best = qualifying_times(qualifying, keep)
    pole = F.min("best_qual_time").over(Window.partitionBy("series", "season", "round"))
    return best.select(
        "series", "season", "round", "driver_id", "best_qual_time",
        pole.alias("pole_time"), (F.col("best_qual_time") - pole).alias("gap_to_pole"), *keep,
    )


def race_pace(laps: DataFrame, drivers: list[str] | None = None) -> DataFrame:
    """Lap times in seconds with display labels, for all or the chosen drivers."""
    if drivers is not None:
        laps = laps.where(F.col("driver_id").isin(drivers))
    secs = parse_time_seconds(F.col("time"))
    df = laps.select("series", "season", "round", "lap", "driver_id", secs.alias("time_seconds"))
    return df.withColumn("label", lap_label(F.col("time_seconds")))


# DuckDB statements of what these operators return, used to test them.


def _seconds_sql(col: str) -> str:
    part = "regexp_replace(string_split({c}, ':')[{i}], '^\\s+|\\s+$', '', 'g')"
    ok = "regexp_full_match(" + part + ", '[+-]?[0-9]+(\\.[0-9]+)?')"
    p1, p2 = part.format(c=col, i=1), part.format(c=col, i=2)
    ok1, ok2 = ok.format(c=col, i=1), ok.format(c=col, i=2)
    n = f"len(string_split({col}, ':'))"
    return (
        f"CASE WHEN {col} IS NULL OR {col} = '' THEN NULL "
        f"WHEN {n} = 1 AND {ok1} THEN CAST({p1} AS DOUBLE) "
        f"WHEN {n} = 2 AND {ok1} AND {ok2} THEN 60 * CAST({p1} AS DOUBLE) + CAST({p2} AS DOUBLE) END"
    )


QUALIFYING_TIMES_SQL = f"""
SELECT series, season, round, driver_id, {_seconds_sql('q1')} AS q1_seconds, {_seconds_sql('q2')} AS q2_seconds,
       {_seconds_sql('q3')} AS q3_seconds,
       least({_seconds_sql('q1')}, {_seconds_sql('q2')}, {_seconds_sql('q3')}) AS best_qual_time
FROM qualifying_results
"""

GAP_TO_POLE_SQL = f"""
WITH b AS (
  SELECT series, season, round, driver_id,
         least({_seconds_sql('q1')}, {_seconds_sql('q2')}, {_seconds_sql('q3')}) AS best_qual_time
  FROM qualifying_results
)
SELECT series, season, round, driver_id, best_qual_time,
       min(best_qual_time) OVER (PARTITION BY series, season, round) AS pole_time,
       best_qual_time - min(best_qual_time) OVER (PARTITION BY series, season, round) AS gap_to_pole
FROM b
"""

RACE_PACE_SQL = f"""
WITH s AS (SELECT series, season, round, lap, driver_id, {_seconds_sql('time')} AS t FROM lap_times)
SELECT series, season, round, lap, driver_id, t AS time_seconds,
       CASE WHEN t IS NULL THEN 'N/A' WHEN t < 60 THEN printf('%.3f', t) || 's'
            ELSE CAST(CAST(floor(t / 60) AS BIGINT) AS VARCHAR) || ':' || lpad(printf('%.3f', t - 60 * floor(t / 60)), 6, '0')
       END AS label
FROM s
"""


def lap_pace_summary(laps: DataFrame, slow_margin: float = 10.0) -> DataFrame:
    """Per race and driver: timed laps, exact median and best lap, and laps much slower than the median.

    Exact repeats of a lap record count once.  A lap more than ``slow_margin``
    seconds over the driver's median in that race is counted as slow (pit
    stops, incidents).  Groups are one driver's laps of one race, so their size
    is bounded by the race distance.
    """
    timed = laps.dropDuplicates().withColumn("t", parse_time_seconds(F.col("time"))).where(F.col("t").isNotNull())
    per = timed.groupBy("series", "season", "round", "driver_id").agg(
        F.count(F.lit(1)).alias("timed_laps"),
        F.median("t").alias("median_lap"),
        F.min("t").alias("best_lap"),
        F.collect_list("t").alias("_t"),
    )
    slow = F.size(F.filter(F.col("_t"), lambda x: x > F.col("median_lap") + slow_margin))
    return per.select(
        "series", "season", "round", "driver_id", "timed_laps", "median_lap", "best_lap",
        slow.cast("long").alias("slow_laps"),
    )


LAP_PACE_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM lap_times),
t AS (SELECT series, season, round, driver_id, {_seconds_sql('time')} AS t FROM d),
g AS (
  SELECT series, season, round, driver_id, count(*) AS timed_laps, median(t) AS median_lap, min(t) AS best_lap
  FROM t WHERE t IS NOT NULL GROUP BY ALL
)
SELECT g.series, g.season, g.round, g.driver_id, timed_laps, median_lap, best_lap,
       (SELECT count(*) FROM t WHERE t.series = g.series AND t.season = g.season AND t.round = g.round
          AND t.driver_id = g.driver_id AND t.t > g.median_lap + 10) AS slow_laps
FROM g
"""


# Times are compared to this many decimals: sums of minutes and seconds differ by less.
TIME_DECIMALS = 9


def fastest_lap_report(results: DataFrame) -> DataFrame:
    """Per result: the driver's fastest lap, who holds the race's fastest lap, and the gap to it.

    Equal times go to the smallest driver id.  A driver without a time has no
    gap, and a race without any time has no holder.
    """
    secs = parse_time_seconds(F.col("fastest_lap_time"))
    timed = results.select("series", "season", "round", "driver_id", secs.alias("fastest_lap_seconds"))
    entry = F.struct(F.round("fastest_lap_seconds", TIME_DECIMALS), "driver_id", "fastest_lap_seconds")
    best = F.min(F.when(F.col("fastest_lap_seconds").isNotNull(), entry))
    held = timed.withColumn("_best", best.over(Window.partitionBy("series", "season", "round")))
    return held.select(
        *timed.columns, F.col("_best.driver_id").alias("holder_id"),
        (F.col("fastest_lap_seconds") - F.col("_best.fastest_lap_seconds")).alias("gap_seconds"),
    )


def pit_stop_estimates(laps: DataFrame, threshold_seconds: float = 10.0) -> DataFrame:
    """Per race and driver: laps that look like pit stops, their number and the time lost.

    Such a lap takes more than ``threshold_seconds`` over the driver's median
    lap of the race.  Exact repeats of a lap record count once.  A group is one
    driver's laps of one race, so its size is bounded by the race distance.
    """
    lap = laps.dropDuplicates().withColumn("t", parse_time_seconds(F.col("time")))
    per = lap.groupBy("series", "season", "round", "driver_id").agg(
        F.median("t").alias("median_lap"),
        F.collect_list(F.when(F.col("t").isNotNull(), F.struct("lap", "t"))).alias("_laps"),
    )
    over = per.withColumn("_slow", F.filter(
        "_laps", lambda x: F.round(x["t"] - F.col("median_lap") - threshold_seconds, TIME_DECIMALS) > 0
    ))
    return over.select(
        "series", "season", "round", "driver_id", "median_lap",
        F.size("_slow").cast("long").alias("stops"),
        F.sort_array(F.transform("_slow", lambda x: x["lap"])).alias("pit_laps"),
        F.aggregate("_slow", F.lit(0.0), lambda total, x: total + x["t"] - F.col("median_lap")).alias("time_lost"),
    )


def race_overtakes(laps: DataFrame) -> DataFrame:
    """Who passed whom on which lap, and whether the passed driver was making a pit stop.

    A driver passes another when they were behind after the lap before and are
    ahead after this one; both need a place after both laps.  Drivers meet per
    lap of a race, so a group is one field of cars.
    """
    race = ["series", "season", "round"]
    places = laps.where("position is not null").groupBy(*race, "lap", "driver_id").agg(F.min("position").alias("after"))
    earlier = Window.partitionBy(*race, "driver_id").orderBy("lap")
    moves = places.withColumns({"before": F.lag("after").over(earlier), "last_lap": F.lag("lap").over(earlier)})
    moves = moves.where("last_lap = lap - 1").drop("last_lap")
    passed = moves.toDF(*race, "lap", "passed_id", "passed_after", "passed_before")
    pairs = moves.join(passed, [*race, "lap"]).where("before > passed_before and after < passed_after")
    stops = pit_stop_estimates(laps).where("stops > 0").select(*race, F.col("driver_id").alias("passed_id"), "pit_laps")
    pit_stop = F.coalesce(F.array_contains("pit_laps", F.col("lap")), F.lit(False))
    return pairs.join(stops, [*race, "passed_id"], "left").select(*race, "lap", "driver_id", "passed_id", pit_stop.alias("pit_stop"))


FASTEST_LAP_REPORT_SQL = CURRENT_RESULTS_CTE + f"""
, t AS (SELECT series, season, round, driver_id, {_seconds_sql('fastest_lap_time')} AS s FROM r)
, h AS (
  SELECT series, season, round, driver_id AS holder_id, s AS best FROM t WHERE s IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY series, season, round ORDER BY round(s, 9), driver_id) = 1
)
SELECT series, season, round, driver_id, s AS fastest_lap_seconds, holder_id, s - best AS gap_seconds
FROM t LEFT JOIN h USING (series, season, round)
"""

PIT_STOP_ESTIMATES_SQL = f"""
WITH t AS (SELECT series, season, round, driver_id, lap, {_seconds_sql('time')} AS t FROM (SELECT DISTINCT * FROM lap_times)),
m AS (SELECT *, median(t) OVER (PARTITION BY series, season, round, driver_id) AS m FROM t),
s AS (SELECT *, coalesce(round(t - m - 10, 9) > 0, false) AS slow FROM m)
SELECT series, season, round, driver_id, any_value(m) AS median_lap, count(*) FILTER (slow) AS stops,
       coalesce(list(lap ORDER BY lap) FILTER (slow), []) AS pit_laps, coalesce(sum(t - m) FILTER (slow), 0) AS time_lost
FROM s GROUP BY series, season, round, driver_id
"""

RACE_OVERTAKES_SQL = f"""
WITH l AS (
  SELECT series, season, round, lap, driver_id, min(position) AS place FROM lap_times WHERE position IS NOT NULL GROUP BY ALL
), m AS (
  SELECT b.series, b.season, b.round, b.lap, b.driver_id, a.place AS was, b.place AS now
  FROM l a JOIN l b ON a.series = b.series AND a.season = b.season AND a.round = b.round AND a.driver_id = b.driver_id AND a.lap + 1 = b.lap
), s AS ({PIT_STOP_ESTIMATES_SQL})
SELECT m.series, m.season, m.round, m.lap, m.driver_id, o.driver_id AS passed_id,
       coalesce(list_contains(s.pit_laps, m.lap), false) AS pit_stop
FROM m JOIN m o ON m.series = o.series AND m.season = o.season AND m.round = o.round AND m.lap = o.lap AND m.was > o.was AND m.now < o.now
LEFT JOIN s ON s.series = o.series AND s.season = o.season AND s.round = o.round AND s.driver_id = o.driver_id
"""

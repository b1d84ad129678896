"""Driver profiles: what results, qualifying, laps, telemetry and news say about each driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.parsing import parse_time_seconds
from pitwall.operators import reports, timing
from pitwall.operators.cleaning import CURRENT_RESULTS_CTE
from pitwall.operators.mentions import DRIVER_NEWS_MENTIONS_SQL
from pitwall.schemas import RACE_KEY


def relative_race_pace(laps: DataFrame) -> DataFrame:
    """Each driver's median lap over the race's lowest median, as a mean over races.

    A group is one driver's laps of one race, bounded by the race distance.
    """
    timed = laps.distinct().withColumn("seconds", parse_time_seconds(F.col("time"))).where("seconds > 0")
    medians = timed.groupBy(*RACE_KEY, "driver_id").agg(F.median("seconds").alias("median"))
    fastest = medians.groupBy(*RACE_KEY).agg(F.min("median").alias("fastest"))
    quotient = F.avg(F.col("median") / F.col("fastest"))
    return medians.join(fastest, RACE_KEY).groupBy("driver_id").agg(quotient.alias("race_pace"))


def top_speeds(samples: DataFrame, entries: DataFrame) -> DataFrame:
    """The highest speed of each driver's cars; the samples of a car collapse before its driver is looked up."""
    cars = samples.groupBy("session_key", "driver_number").agg(F.max("speed").alias("speed"))
    drivers = entries.where("driver_id is not null").select("session_key", "driver_number", "driver_id").distinct()
    return cars.join(drivers, ["session_key", "driver_number"]).groupBy("driver_id").agg(F.max("speed").alias("top_speed"))


def driver_profiles(
    results: DataFrame, qualifying: DataFrame, laps: DataFrame, entries: DataFrame, samples: DataFrame, mentions: DataFrame
) -> DataFrame:
    """One row per driver of the typed current results; sources that lack a driver leave NULLs, and no articles 0.

    Every source is brought to one row per driver before it is joined.
    """
    career = reports.driver_statistics(results).select("driver_id", F.col("total_races").alias("races"), "points_per_race")
    form = reports.recent_form(results).select("driver_id", F.col("avg_points").alias("recent_points"), "trend")
    gaps = timing.gap_to_pole(qualifying.distinct()).groupBy("driver_id").agg(F.avg("gap_to_pole").alias("qualifying_gap"))
    articles = mentions.groupBy("driver_id").agg(F.count(F.lit(1)).alias("articles"))
    found = career
    for side in (form, gaps, relative_race_pace(laps), top_speeds(samples, entries), articles):
        found = found.join(side, "driver_id", "left")
    return found.withColumn("articles", F.coalesce("articles", F.lit(0).cast("bigint")))


# DuckDB statement of the profiles, used to test them.
DRIVER_PROFILES_SQL = f"""
WITH s AS ({reports.DRIVER_STATISTICS_SQL}), f AS ({reports.RECENT_FORM_SQL}
), q AS (
  SELECT driver_id, avg(gap_to_pole) AS qualifying_gap
  FROM ({timing.GAP_TO_POLE_SQL.replace('qualifying_results', '(SELECT DISTINCT * FROM qualifying_results)')}) GROUP BY 1
), m AS (
  SELECT series, season, round, driver_id, median(t) AS t
  FROM (SELECT *, {timing._seconds_sql('time')} AS t FROM (SELECT DISTINCT * FROM lap_times)) WHERE t > 0 GROUP BY ALL
), p AS (
  SELECT driver_id, avg(x) AS race_pace
  FROM (SELECT driver_id, t / min(t) OVER (PARTITION BY series, season, round) AS x FROM m) GROUP BY 1
), c AS (
  SELECT driver_id, max(speed) AS top_speed FROM car_samples JOIN session_drivers USING (session_key, driver_number) GROUP BY 1
), n AS (SELECT driver_id, count(*) AS articles FROM ({DRIVER_NEWS_MENTIONS_SQL}) GROUP BY 1)
SELECT s.driver_id, total_races AS races, points_per_race, avg_points AS recent_points, trend, qualifying_gap, race_pace,
       top_speed, coalesce(articles, 0) AS articles
FROM s JOIN f USING (driver_id) LEFT JOIN q USING (driver_id) LEFT JOIN p USING (driver_id)
LEFT JOIN c USING (driver_id) LEFT JOIN n USING (driver_id)
"""

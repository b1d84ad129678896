"""What is known about each driver before a race that has qualifying but no results yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.cleaning import CURRENT_RESULTS_CTE
from pitwall.operators.mentions import DRIVER_NEWS_MENTIONS_SQL
from pitwall.operators.race_order import coming_races, race_entries
from pitwall.operators.timing import GAP_TO_POLE_SQL
from pitwall.operators.windows import history
from pitwall.schemas import HISTORY_ORDER, RACE_KEY, RESULT_KEY

# Columns of the results that a preview is made from.
RESULT_COLUMNS = [*RESULT_KEY, "race_name", "points", "position"]
RECENT = 5
HEADLINES = 3


def season_and_form(entries: DataFrame, results: DataFrame) -> DataFrame:
    """Add to each entry the driver's points in that season and their form, both from results before the race.

    Entries and results lie in one history per driver, so that each entry reads what
    comes before it and no entry meets all results of its driver.
    """
    raced = results.join(entries.select("driver_id").distinct(), "driver_id", "left_semi")
    raced = raced.select(*RESULT_KEY, "points", "position", F.lit(True).alias("ran"))
    rows = entries.withColumn("ran", F.lit(False)).unionByName(raced, allowMissingColumns=True).repartition("driver_id")
    last = Window.partitionBy("driver_id", "ran").orderBy(*HISTORY_ORDER).rowsBetween(1 - RECENT, 0)
    trend = (
        F.when(F.count(F.lit(1)).over(last) < 2, "unknown")
        .when(F.col("position") < F.first("position").over(last), "improving")
        .otherwise("declining")
    )
    form = F.struct(F.avg("position").over(last).alias("recent_position"), trend.alias("trend"))
    rows = rows.withColumn("form", F.when(F.col("ran"), form))
    before = history().rowsBetween(Window.unboundedPreceding, -1)
    season = Window.partitionBy("driver_id", "series", "season").orderBy("round").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({
        "form": F.last("form", ignorenulls=True).over(before), "season_points": F.coalesce(F.sum("points").over(season), F.lit(0.0)),
    })
    return rows.where(~F.col("ran")).select(
        *entries.columns, "season_points", "form.recent_position", F.coalesce("form.trend", F.lit("unknown")).alias("trend")
    )


def venue_record(entries: DataFrame, results: DataFrame, names: DataFrame) -> DataFrame:
    """Starts and best place of each entry's driver in earlier races that bore a name of this race."""
    past = results.select("driver_id", "race_name", "position", F.struct(*HISTORY_ORDER).alias("raced"))
    visits = entries.select(*RESULT_KEY).join(names, RACE_KEY).join(past, ["driver_id", "race_name"])
    visits = visits.where(F.col("raced") < F.struct(*HISTORY_ORDER))
    return visits.groupBy(*RESULT_KEY).agg(F.count(F.lit(1)).alias("venue_starts"), F.min("position").alias("venue_best"))


def latest_headlines(mentioned: DataFrame) -> DataFrame:
    """Each driver's latest titles, newest first."""
    newest = Window.partitionBy("driver_id").orderBy(F.col("published_at").desc(), "url")
    latest = mentioned.withColumn("place", F.row_number().over(newest)).where(F.col("place") <= HEADLINES)
    titles = F.array_sort(F.collect_list(F.struct("place", "title")))
    return latest.groupBy("driver_id").agg(titles.getField("title").alias("headlines"))


def race_preview(results: DataFrame, qualifying: DataFrame, mentioned: DataFrame) -> DataFrame:
    """One row per coming race and driver in its qualifying.

    ``results`` are typed current results, ``mentioned`` the articles that name each
    driver.  Drivers without earlier results or news stay, with no points or starts,
    form ``unknown`` and no headlines.  Repeated qualifying rows count once.
    """
    coming = race_entries(qualifying).join(coming_races(results, qualifying), RACE_KEY, "left_semi")
    entries = coming.select(*RESULT_KEY, F.col("qualified").alias("qualifying_position"), F.col("gap").alias("gap_to_pole"))
    names = qualifying.select(*RACE_KEY, "race_name").distinct()
    found = season_and_form(entries, results).join(venue_record(entries, results, names), RESULT_KEY, "left")
    found = found.join(latest_headlines(mentioned), "driver_id", "left")
    return found.select(
        *RESULT_KEY, "qualifying_position", "gap_to_pole", "season_points", "recent_position", "trend",
        F.coalesce("venue_starts", F.lit(0)).alias("venue_starts"), "venue_best",
        F.coalesce("headlines", F.array().cast("array<string>")).alias("headlines"),
    )


# DuckDB statement of the preview, used to test it: every entry meets all earlier results of its driver.
RACE_PREVIEW_SQL = CURRENT_RESULTS_CTE + f"""
, Q AS (
  SELECT series, season, round, driver_id, min(position) AS qualifying_position FROM qualifying_results q
  WHERE NOT EXISTS (SELECT 1 FROM race_results r WHERE r.series = q.series AND r.season = q.season AND r.round = q.round)
  GROUP BY ALL
), G AS (SELECT series, season, round, driver_id, min(gap_to_pole) AS gap_to_pole FROM ({GAP_TO_POLE_SQL}) GROUP BY ALL
), E AS (
  SELECT Q.series, Q.season, Q.round, Q.driver_id, R.points, R.position, R.series = Q.series AND R.season = Q.season AS same_season,
         (Q.series, Q.season, Q.round, R.race_name) IN (SELECT (series, season, round, race_name) FROM qualifying_results) AS same_name,
         row_number() OVER (PARTITION BY Q.series, Q.season, Q.round, Q.driver_id ORDER BY R.season DESC, R.round DESC, R.series DESC) AS back
  FROM Q JOIN R ON R.driver_id = Q.driver_id AND (R.season, R.round, R.series) < (Q.season, Q.round, Q.series)
), P AS (
  SELECT series, season, round, driver_id, sum(points) FILTER (same_season) AS season_points,
         avg(position) FILTER (back <= {RECENT}) AS recent_position,
         CASE WHEN count(*) < 2 THEN 'unknown'
              WHEN arg_min_null(position, back) < arg_max_null(position, back) FILTER (back <= {RECENT}) THEN 'improving'
              ELSE 'declining' END AS trend,
         count(*) FILTER (same_name) AS venue_starts, min(position) FILTER (same_name) AS venue_best
  FROM E GROUP BY ALL
), H AS (
  SELECT driver_id, list(title ORDER BY published_at DESC, url)[:{HEADLINES}] AS headlines FROM ({DRIVER_NEWS_MENTIONS_SQL}) GROUP BY driver_id
)
SELECT series, season, round, driver_id, qualifying_position, gap_to_pole, coalesce(season_points, 0) AS season_points,
       recent_position, coalesce(trend, 'unknown') AS trend, coalesce(venue_starts, 0) AS venue_starts, venue_best,
       coalesce(headlines, []) AS headlines
FROM Q LEFT JOIN G USING (series, season, round, driver_id) LEFT JOIN P USING (series, season, round, driver_id) LEFT JOIN H USING (driver_id)
"""

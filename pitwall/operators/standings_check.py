"""Delivered championship standings against what the race results add up to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.cleaning import CURRENT_RESULTS_CTE
from pitwall.sources import feed


def reconcile_standings(standings: DataFrame, results: DataFrame) -> DataFrame:
    """One row per standings row and per driver with results but without one, with both sides' points and wins.

    Only series seasons with standings count.  The side that lacks a driver is
    NULL, and so is the difference; drivers on whom both sides agree stay.
    """
    season = ["series", "season"]
    given = standings.select(
        *season, F.col("driver_id").alias("listed"), F.col("points").alias("feed_points"), F.col("wins").alias("feed_wins"), *[
            c for c in standings.columns if c not in (*season, "driver_id", "points", "wins")
        ]
    ).distinct()
    scored = results.groupBy(*season, "driver_id").agg(
        F.sum("points").alias("result_points"), F.count_if(F.col("position") == 1).alias("result_wins")
    )
    scored = scored.join(given.select(*season).distinct(), season, "left_semi").toDF("s", "y", "scorer", "result_points", "result_wins")
    same = (F.col("series") == F.col("s")) & (F.col("season") == F.col("y")) & (F.col("listed") == F.col("scorer"))
    both = given.join(scored, same, "full")
    return both.select(
        F.coalesce("series", "s").alias("series"), F.coalesce("season", "y").alias("season"),
        F.coalesce("listed", "scorer").alias("driver_id"), "feed_points", "result_points",
        F.round(F.col("feed_points") - F.col("result_points"), 6).alias("points_difference"), "feed_wins", "result_wins",
    )


# DuckDB statement of the comparison, used to test it.  Races that only the feed holds count too.
RECONCILE_STANDINGS_SQL = f"""
WITH T AS (
  SELECT series, season, round, driver_id, points, position FROM ({CURRENT_RESULTS_CTE} SELECT * FROM R)
  UNION ALL
  SELECT series, season, round, driver_id, points, position FROM ({feed.INGEST_RACE_RESULTS_SQL}) f
  WHERE NOT EXISTS (SELECT 1 FROM race_results r WHERE r.series = f.series AND r.season = f.season AND r.round = f.round)
), S AS (SELECT DISTINCT * FROM ({feed.INGEST_STANDINGS_SQL})
), D AS (
  SELECT series, season, driver_id, sum(points) AS result_points, count(*) FILTER (position = 1) AS result_wins
  FROM T WHERE (series, season) IN (SELECT (series, season) FROM S) GROUP BY ALL
)
SELECT coalesce(S.series, D.series) AS series, coalesce(S.season, D.season) AS season,
       coalesce(S.driver_id, D.driver_id) AS driver_id, S.points AS feed_points, result_points,
       round(S.points - result_points, 6) AS points_difference, S.wins AS feed_wins, result_wins
FROM S FULL JOIN D ON S.series = D.series AND S.season = D.season AND S.driver_id = D.driver_id
"""

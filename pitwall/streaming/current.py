"""Streams that keep a stored state up to date: the live running order and the championship standings.

Every batch is merged into a stored table that keeps the latest record per key, so
rows may arrive late, twice or in any order, and a restart from the checkpoint
changes nothing.  The streams keep no state of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pitwall.operators.cleaning import CURRENT_RESULTS_CTE, coerce_results
from pitwall.schemas import LANDED_RESULTS
from pitwall.sources.merged import MergedTable
from pitwall.sources.store import current_results_table
from pitwall.streaming.landing import for_each_batch, read_landed

SESSION_POSITIONS = T.StructType([
    T.StructField("session_key", T.LongType()),
    T.StructField("driver_number", T.IntegerType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("position", T.IntegerType()),
])
RUNNING_ORDER = T.StructType([
    T.StructField("session_key", T.LongType()),
    T.StructField("driver_number", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("updated_at", T.TimestampType()),
])
STANDINGS = T.StructType([
    T.StructField("series", T.StringType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("place", T.IntegerType()),
    T.StructField("points", T.DoubleType()),
    T.StructField("wins", T.LongType()),
])
# Sessions with neighbouring keys run at about the same time, so a batch touches few parts.
SESSIONS_PER_PART = 32


def latest_positions(records: DataFrame) -> DataFrame:
    """Each car's position at its latest time; the lowest of several at that time."""
    latest = F.max(F.struct("updated_at", (-F.col("position")).alias("behind"))).alias("latest")
    found = records.groupBy("session_key", "driver_number").agg(latest)
    return found.select(
        "session_key", "driver_number", (-F.col("latest.behind")).alias("position"), F.col("latest.updated_at").alias("updated_at")
    )


def running_order_table(spark: SparkSession, path: str) -> MergedTable:
    """The stored running order, one row per session and car."""
    return MergedTable(spark, path, RUNNING_ORDER, F.floor(F.col("session_key") / SESSIONS_PER_PART), latest_positions)


def stream_running_order(
    spark: SparkSession, source: str, table_path: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Merge position records into the running order at ``table_path`` as they land."""
    table = running_order_table(spark, table_path)
    records = read_landed(spark, source, SESSION_POSITIONS, max_files_per_trigger).withColumnRenamed("date", "updated_at")
    return for_each_batch(records, lambda batch, _: table.merge(batch), checkpoint, available_now)


def standings(results: DataFrame) -> DataFrame:
    """Points, wins and place of every driver and team in each series season of typed current results.

    Places run from 1 without gaps; ties go to the smaller id.
    """
    sides = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(c).alias("id")) for k, c in (("driver", "driver_id"), ("team", "constructor_id"))])
    rows = results.select("series", "season", "points", "position", F.explode(sides).alias("side"))
    totals = rows.groupBy("series", "season", "side.kind", "side.id").agg(
        F.round(F.sum("points"), 6).alias("points"), F.count_if(F.col("position") == 1).alias("wins")
    )
    place = F.row_number().over(Window.partitionBy("series", "season", "kind").orderBy(F.col("points").desc(), "id"))
    return totals.withColumn("place", place).select(*STANDINGS.names)


def standings_table(spark: SparkSession, path: str) -> MergedTable:
    """The stored standings, in one part per season; each season is replaced as a whole."""
    return MergedTable(spark, path, STANDINGS, F.col("season"), lambda rows: rows)


def stream_standings(
    spark: SparkSession, source: str, results_path: str, standings_path: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Merge results and corrections as they land, and count the seasons that they touch anew."""
    results, table = current_results_table(spark, results_path), standings_table(spark, standings_path)

    def count(batch: DataFrame, _: int) -> None:
        table.replace(standings(coerce_results(results.merge(batch), keep_ingested_at=False)))

    landed = read_landed(spark, source, LANDED_RESULTS, max_files_per_trigger)
    return for_each_batch(landed, count, checkpoint, available_now)


# DuckDB statements of both states once everything has landed, used to test them.

RUNNING_ORDER_SQL = """
SELECT session_key, driver_number, position, date AS updated_at FROM session_positions
QUALIFY row_number() OVER (PARTITION BY session_key, driver_number ORDER BY date DESC, position) = 1
"""

STANDINGS_SQL = CURRENT_RESULTS_CTE + """
, S AS (
  SELECT series, season, 'driver' AS kind, driver_id AS id, points, position FROM R
  UNION ALL SELECT series, season, 'team', constructor_id, points, position FROM R
), P AS (
  SELECT series, season, kind, id, round(sum(points), 6) AS points, count(*) FILTER (position = 1) AS wins
  FROM S GROUP BY ALL
)
SELECT series, season, kind, id,
       CAST(row_number() OVER (PARTITION BY series, season, kind ORDER BY points DESC, id) AS INT) AS place, points, wins
FROM P
"""

"""Declared schemas and column lists of the racing tables.

Sources read with these schemas instead of inferring types, so a column never
changes type between runs or across a save.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Key of one race result, and of one race (a "slice" of the archive).
RESULT_KEY = ["series", "season", "round", "driver_id"]
RACE_KEY = ["series", "season", "round"]

# Order of a driver's history: season, round, then series.
HISTORY_ORDER = ["season", "round", "series"]

# Results as landed from the feed: every feed value is text.
LANDED_RESULTS = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("race_name", T.StringType()),
        T.StructField("circuit", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("country", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("driver_id", T.StringType()),
        T.StructField("driver_name", T.StringType()),
        T.StructField("constructor_id", T.StringType()),
        T.StructField("constructor_name", T.StringType()),
        T.StructField("grid", T.StringType()),
        T.StructField("laps", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("points", T.StringType()),
        T.StructField("fastest_lap_rank", T.StringType()),
        T.StructField("fastest_lap_time", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# Numeric fields of a result that arrive as text.
RESULT_NUMBERS = ["position", "grid", "laps", "fastest_lap_rank"]

# Typed results, as produced by coerce_results (ingested_at dropped).
TYPED_RESULT_COLUMNS = [
    "series", "season", "round", "race_name", "circuit", "date", "country", "position",
    "driver_id", "driver_name", "constructor_id", "constructor_name", "grid", "laps",
    "status", "points", "fastest_lap_rank", "fastest_lap_time",
]

TYPED_RESULTS = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("race_name", T.StringType()),
        T.StructField("circuit", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("country", T.StringType()),
        T.StructField("position", T.DoubleType()),
        T.StructField("driver_id", T.StringType()),
        T.StructField("driver_name", T.StringType()),
        T.StructField("constructor_id", T.StringType()),
        T.StructField("constructor_name", T.StringType()),
        T.StructField("grid", T.DoubleType()),
        T.StructField("laps", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("points", T.DoubleType()),
        T.StructField("fastest_lap_rank", T.DoubleType()),
        T.StructField("fastest_lap_time", T.StringType()),
    ]
)

FEED_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("series", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

NEWS_ARTICLES = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

CORPUS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
    ]
)

CAR_SAMPLES = T.StructType(
    [
        T.StructField("session_key", T.LongType()),
        T.StructField("driver_number", T.IntegerType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("speed", T.IntegerType()),
        T.StructField("rpm", T.IntegerType()),
        T.StructField("n_gear", T.IntegerType()),
        T.StructField("throttle", T.IntegerType()),
        T.StructField("brake", T.IntegerType()),
        T.StructField("drs", T.IntegerType()),
    ]
)

# One retrieved source of an explanation.
SOURCE = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("relevance_score", T.DoubleType()),
        T.StructField("url", T.StringType()),
    ]
)

# The forecast levels: 95% and 80% bands around the median.
QUANTILES = [0.025, 0.1, 0.25, 0.5, 0.75, 0.9, 0.975]

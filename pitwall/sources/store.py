"""Stored results tables: the current-results table, slice appends and CSV exports.

The current-results table keeps the latest version of every result, in one part
per season; a merge writes only the seasons that it has rows of (``merged``).
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.cleaning import current_results
from pitwall.schemas import LANDED_RESULTS, RACE_KEY, RESULT_KEY
from pitwall.sources.merged import MergedTable
from pitwall.storage import materialize, path_exists

# Options that make a CSV round trip keep text exactly: quotes are doubled,
# surrounding spaces kept, line breaks allowed inside quoted fields, and
# timestamps written with microseconds.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def current_results_table(spark: SparkSession, table_path: str) -> MergedTable:
    """The stored current results, in one part per season."""
    return MergedTable(spark, table_path, LANDED_RESULTS, F.col("season"), current_results, newer_results)


def newer_results(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows of ``batch`` whose result is not stored yet, or only in an older version.

    Keys and times alone are compared, so that results delivered again cost little.
    """
    latest = batch.groupBy(*RESULT_KEY).agg(F.max("ingested_at").alias("latest")).alias("b")
    known = stored.select(*RESULT_KEY, "ingested_at").alias("s")
    same = [F.col(f"b.{c}").eqNullSafe(F.col(f"s.{c}")) for c in RESULT_KEY]
    held = F.col("latest").isNull() | (F.col("s.ingested_at") >= F.col("latest"))
    newer = materialize(latest.join(known, reduce(and_, same, held), "left_anti"), "newer_results").alias("n")
    return batch.alias("b").join(newer, reduce(and_, [F.col(f"b.{c}").eqNullSafe(F.col(f"n.{c}")) for c in RESULT_KEY]), "left_semi")


def merge_current_results(spark: SparkSession, batch: DataFrame, table_path: str) -> DataFrame:
    """Merge landed result rows into the current-results table at ``table_path``, and return the table.

    Older versions of a result are replaced, new keys inserted.  The outcome
    depends only on the set of rows ever merged, so merging the same batch
    twice, or batches in any order, gives the same table.  Seasons that the
    batch has no newer row of keep their files.
    """
    table = current_results_table(spark, table_path)
    table.merge(batch)
    return table.read()


def append_missing_slices(spark: SparkSession, landed_rows: DataFrame, store_path: str) -> DataFrame:
    """Append the rows of races (series, season, round) the store has no row of.

    Races already stored contribute nothing, even if their rows differ.  The
    new rows are written aside first and then appended, so the returned table
    does not change once the store holds them, and a re-run appends nothing.
    """
    stored = spark.read.schema(LANDED_RESULTS).parquet(store_path)
    stored_races = stored.select(*RACE_KEY).distinct()
    missing = landed_rows.join(stored_races, RACE_KEY, "left_anti")
    staged = materialize(missing.select(*[f.name for f in LANDED_RESULTS.fields]), "missing_slices")
    staged.write.mode("append").parquet(store_path)
    return staged


def write_tables(tables: dict[str, DataFrame], folder: str, fmt: str = "parquet") -> dict[str, str]:
    """Write a bundle of named tables, one dataset each under ``folder``, replacing earlier content.

    ``fmt`` is ``"parquet"`` or ``"csv"`` (with header and the text-preserving
    options).  Returns the path of each table.
    """
    paths = {}
    for name, df in tables.items():
        path = f"{folder}/{name}"
        if fmt == "csv":
            write_csv(df, path)
        elif fmt == "parquet":
            df.write.mode("overwrite").parquet(path)
        else:
            raise ValueError(f"unsupported format {fmt!r}")
        paths[name] = path
    return paths


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as one CSV dataset with a header, replacing the folder's content."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema=LANDED_RESULTS) -> DataFrame:
    """Read a CSV dataset written by ``write_csv`` with declared column types.

    Empty text reads back as NULL.  A missing folder is an error.
    """
    if not path_exists(spark, folder):
        raise FileNotFoundError(f"no CSV dataset at {folder}")
    options = {k: v for k, v in CSV_OPTIONS.items() if k not in ("emptyValue",)}
    return spark.read.schema(schema).options(mode="FAILFAST", **options).csv(folder)


def read_driver_history(spark: SparkSession, folder: str, driver_id: str) -> DataFrame:
    """One driver's rows of a CSV export, in race order (season, round, series)."""
    rows = read_csv(spark, folder).where(F.col("driver_id") == driver_id)
    return rows.orderBy("season", "round", "series")


# DuckDB statements of what the store jobs return on race_results, used to test them.

CURRENT_LANDED_SQL = """
SELECT * FROM race_results
QUALIFY row_number() OVER (PARTITION BY series, season, round, driver_id ORDER BY ingested_at DESC, race_name, circuit, date, country, position, driver_name, constructor_id, constructor_name, grid, laps, status, points, fastest_lap_rank, fastest_lap_time NULLS LAST) = 1
"""

EXPORT_RACE_TABLES_SQL = """
SELECT series, season, round, nullif(race_name, '') AS race_name, nullif(circuit, '') AS circuit, date,
       nullif(country, '') AS country, nullif(position, '') AS position, nullif(driver_id, '') AS driver_id,
       nullif(driver_name, '') AS driver_name, nullif(constructor_id, '') AS constructor_id,
       nullif(constructor_name, '') AS constructor_name, nullif(grid, '') AS grid, nullif(laps, '') AS laps,
       nullif(status, '') AS status, nullif(points, '') AS points, nullif(fastest_lap_rank, '') AS fastest_lap_rank,
       nullif(fastest_lap_time, '') AS fastest_lap_time, ingested_at
FROM (""" + CURRENT_LANDED_SQL + ")"

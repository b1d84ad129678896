"""Current rows, typing and per-result flags.

The results archive receives re-deliveries and re-issued results (penalties,
disqualifications).  ``current_results`` keeps the latest version of each
result; ``coerce_results`` types the feed's text.  Jobs call the outcome of
both "the current rows" and build everything else on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.parsing import parse_decimal
from pitwall.schemas import RESULT_KEY, RESULT_NUMBERS, TYPED_RESULT_COLUMNS
from pitwall.sources.tables import require_columns

# Failure statuses that count as "did not finish": retirements, accidents, collisions.
DNF_PATTERN = "(?i)(retired|accident|collision)"


def current_results(landed: DataFrame, key: list[str] | None = None, by_date: bool = False) -> DataFrame:
    """Latest version of every result: the row with the greatest ``ingested_at``.

    Exact copies count once; of different rows that share the greatest
    ``ingested_at`` any one is kept.  Only the key and ``ingested_at`` take part
    in the choice, so a job reads no other columns than it uses.  With ``by_date`` one
    of the latest ``date`` is kept, so that keys and dates are the same in every reading.
    ``row_number() == 1`` is planned with a partial group limit
    before the shuffle: each map task keeps one row per key, so a result
    re-delivered any number of times sends one row per task across the
    network, never a hot group to a single reducer.
    """
    key = key or RESULT_KEY
    require_columns(landed, key + ["ingested_at"], "current_results")
    dates = [F.col("date").desc_nulls_last()] if by_date else []
    w = Window.partitionBy(*key).orderBy(F.col("ingested_at").desc_nulls_last(), *dates)
    return landed.withColumn("_version", F.row_number().over(w)).where("_version = 1").drop("_version")


def coerce_results(landed: DataFrame, keep_ingested_at: bool = True) -> DataFrame:
    """Type the text fields of results.

    ``position``, ``grid``, ``laps`` and ``fastest_lap_rank`` become doubles when
    the stripped text is a plain decimal, else NULL (``'R'``, ``'D'``, ``''``,
    ``'n/a'``).  ``points`` is read the same way but defaults to 0.  Other
    columns are unchanged.
    """
    require_columns(landed, TYPED_RESULT_COLUMNS, "coerce_results")
    typed = {c: parse_decimal(F.col(c)).alias(c) for c in RESULT_NUMBERS}
    typed["points"] = F.coalesce(parse_decimal(F.col("points")), F.lit(0.0)).alias("points")
    cols = [typed.get(c, F.col(c)) for c in TYPED_RESULT_COLUMNS]
    if keep_ingested_at and "ingested_at" in landed.columns:
        cols.append(F.col("ingested_at"))
    return landed.select(*cols)


def flag(cond: Column) -> Column:
    """1 where ``cond`` holds, 0 otherwise (NULL included)."""
    return F.when(cond, 1).otherwise(0)


def win_flag() -> Column:
    return flag(F.col("position") == 1)


def podium_flag() -> Column:
    return flag(F.col("position") <= 3)


def dnf_expr(pattern: str = DNF_PATTERN) -> Column:
    return flag(F.col("status").rlike(pattern))


def outcome_flags(results: DataFrame) -> DataFrame:
    """``is_win`` (position 1) and ``is_podium`` (position <= 3); NULL gives 0."""
    return results.select(*RESULT_KEY, win_flag().alias("is_win"), podium_flag().alias("is_podium"))


def dnf_flag(results: DataFrame, pattern: str = DNF_PATTERN) -> DataFrame:
    """``is_dnf``: status mentions a retirement, accident or collision, any case."""
    return results.select(*RESULT_KEY, dnf_expr(pattern).alias("is_dnf"))


def positions_gained_expr() -> Column:
    return F.coalesce(F.col("grid") - F.col("position"), F.lit(0.0))


def positions_gained(results: DataFrame) -> DataFrame:
    """``grid - position``, or 0 when either is NULL; a pit-lane start (grid 0) is 0."""
    return results.select(*RESULT_KEY, positions_gained_expr().alias("positions_gained"))


def calendar_features(results: DataFrame) -> DataFrame:
    """ISO-8601 ``week_of_year`` and calendar ``month`` of the race date."""
    return results.select(
        *RESULT_KEY,
        F.weekofyear("date").cast("int").alias("week_of_year"),
        F.month("date").cast("int").alias("month"),
    )


def eligible_drivers(results: DataFrame, min_races: int = 5) -> DataFrame:
    """Drivers with at least ``min_races`` results, with their count."""
    return (
        results.groupBy("driver_id")
        .agg(F.count(F.lit(1)).alias("races"))
        .where(F.col("races") >= min_races)
    )


# DuckDB statements of what these operators return, used to test them.


def numeric_text_sql(col: str) -> str:
    stripped = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({stripped}, '[+-]?[0-9]+(\\.[0-9]+)?') "
        f"THEN CAST({stripped} AS DOUBLE) END"
    )


COERCE_RESULTS_SQL = f"""
SELECT series, season, round, race_name, circuit, date, country, {numeric_text_sql('position')} AS position,
       driver_id, driver_name, constructor_id, constructor_name, {numeric_text_sql('grid')} AS grid,
       {numeric_text_sql('laps')} AS laps, status, coalesce({numeric_text_sql('points')}, 0) AS points,
       {numeric_text_sql('fastest_lap_rank')} AS fastest_lap_rank, fastest_lap_time, ingested_at
FROM race_results
"""

# The current typed results as a view named R, to prefix other statements.
CURRENT_RESULTS_CTE = f"""
WITH landed AS (
  SELECT * FROM race_results
  QUALIFY row_number() OVER (PARTITION BY series, season, round, driver_id ORDER BY ingested_at DESC, race_name, circuit, date, country, position, driver_name, constructor_id, constructor_name, grid, laps, status, points, fastest_lap_rank, fastest_lap_time NULLS LAST) = 1
), R AS (
  SELECT series, season, round, race_name, circuit, date, country, {numeric_text_sql('position')} AS position,
         driver_id, driver_name, constructor_id, constructor_name, {numeric_text_sql('grid')} AS grid,
         {numeric_text_sql('laps')} AS laps, status, coalesce({numeric_text_sql('points')}, 0) AS points,
         {numeric_text_sql('fastest_lap_rank')} AS fastest_lap_rank, fastest_lap_time
  FROM landed
)
"""

OUTCOME_FLAGS_SQL = CURRENT_RESULTS_CTE + """
SELECT series, season, round, driver_id,
       CASE WHEN position = 1 THEN 1 ELSE 0 END AS is_win,
       CASE WHEN position <= 3 THEN 1 ELSE 0 END AS is_podium
FROM R
"""

DNF_FLAG_SQL = CURRENT_RESULTS_CTE + """
SELECT series, season, round, driver_id,
       CASE WHEN lower(status) LIKE '%retired%' OR lower(status) LIKE '%accident%'
                 OR lower(status) LIKE '%collision%' THEN 1 ELSE 0 END AS is_dnf
FROM R
"""

POSITIONS_GAINED_SQL = CURRENT_RESULTS_CTE + """
SELECT series, season, round, driver_id, coalesce(grid - position, 0) AS positions_gained FROM R
"""

CALENDAR_FEATURES_SQL = CURRENT_RESULTS_CTE + """
SELECT series, season, round, driver_id, CAST(weekofyear(date) AS INT) AS week_of_year,
       CAST(month(date) AS INT) AS month
FROM R
"""

ELIGIBLE_DRIVERS_SQL = CURRENT_RESULTS_CTE + """
SELECT driver_id, count(*) AS races FROM R GROUP BY driver_id HAVING count(*) >= 5
"""

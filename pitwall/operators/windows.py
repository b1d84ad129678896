"""Per-driver, per-team and per-circuit window features.

All driver windows share the partitioning ``driver_id``, so Spark plans them
with one shuffle and only re-sorts between frames.  Team windows share
``(series, constructor_id, season)``; the per-race team mean is planned on
top of that partitioning because its keys contain those columns.  Frames
count rows and include the current row; a NULL takes a slot in a frame but is
left out of its aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pitwall.operators.cleaning import CURRENT_RESULTS_CTE, dnf_expr, podium_flag, win_flag
from pitwall.schemas import HISTORY_ORDER, RESULT_KEY

UNBOUNDED = Window.unboundedPreceding


def history(order: list[str] | None = None) -> WindowSpec:
    """A driver's results in history order (season, round, series)."""
    return Window.partitionBy("driver_id").orderBy(*(order or HISTORY_ORDER))


def running() -> WindowSpec:
    """From the driver's first result up to and including the current one."""
    return history().rowsBetween(UNBOUNDED, 0)


def last_rows(n: int) -> WindowSpec:
    """The current result and up to ``n - 1`` results before it."""
    return history().rowsBetween(-(n - 1), 0)


def whole_career() -> WindowSpec:
    return Window.partitionBy("driver_id")


def race_index_expr() -> Column:
    return (F.row_number().over(history()) - 1).cast("int")


def race_index(results: DataFrame) -> DataFrame:
    """Zero-based ordinal of each result in its driver's history; ``career_races`` equals it."""
    idx = race_index_expr()
    return results.select(*RESULT_KEY, idx.alias("race_index"), idx.alias("career_races"))


def career_totals_columns() -> dict[str, Column]:
    return {
        "career_wins": F.sum(win_flag()).over(running()).cast("int"),
        "career_podiums": F.sum(podium_flag()).over(running()).cast("int"),
        "career_points": F.sum("points").over(running()),
    }


def career_totals(results: DataFrame) -> DataFrame:
    """Running career wins, podiums and points, current race included."""
    cols = career_totals_columns()
    return results.select(*RESULT_KEY, *[c.alias(n) for n, c in cols.items()])


def experience_columns() -> dict[str, Column]:
    first = F.min("date").over(whole_career())
    return {
        "first_race_date": first,
        "driver_experience_years": F.datediff("date", first) / F.lit(365.25),
    }


def driver_experience(results: DataFrame) -> DataFrame:
    """First race date over the whole career, and whole days since it / 365.25."""
    cols = experience_columns()
    return results.select(*RESULT_KEY, *[c.alias(n) for n, c in cols.items()])


def rolling_mean_columns(lookback: int = 5) -> dict[str, Column]:
    return {
        "rolling_avg_position_5": F.avg("position").over(last_rows(lookback)),
        "rolling_avg_position_10": F.avg("position").over(last_rows(10)),
        "rolling_avg_points_5": F.avg("points").over(last_rows(lookback)),
        "rolling_avg_points_10": F.avg("points").over(last_rows(10)),
    }


def rolling_means(results: DataFrame, lookback: int = 5) -> DataFrame:
    """Mean position and points over the last ``lookback`` and the last 10 results."""
    cols = rolling_mean_columns(lookback)
    return results.select(*RESULT_KEY, *[c.alias(n) for n, c in cols.items()])


def rolling_std_expr(lookback: int = 5) -> Column:
    return F.stddev_samp("position").over(last_rows(lookback))


def rolling_consistency(results: DataFrame, lookback: int = 5) -> DataFrame:
    """Sample deviation of position over the last results; NULL under two values."""
    return results.select(*RESULT_KEY, rolling_std_expr(lookback).alias("rolling_std_position_5"))


def rolling_best_expr(lookback: int = 5) -> Column:
    return F.min("position").over(last_rows(lookback))


def rolling_best(results: DataFrame, lookback: int = 5) -> DataFrame:
    """Lowest position over the last results."""
    return results.select(*RESULT_KEY, rolling_best_expr(lookback).alias("rolling_best_position_5"))


def team_rolling_expr() -> Column:
    w = (
        Window.partitionBy("series", "constructor_id", "season")
        .orderBy("round", "driver_id")
        .rowsBetween(-4, 0)
    )
    return F.avg("points").over(w)


def team_rolling_points(results: DataFrame) -> DataFrame:
    """Mean points of the team's last five result rows in the series season.

    Windows count result rows, not races, so teammates in one round differ.
    """
    return results.select(*RESULT_KEY, team_rolling_expr().alias("constructor_rolling_points_5"))


def team_race_expr() -> Column:
    return F.avg("points").over(Window.partitionBy("series", "constructor_id", "season", "round"))


def team_race_average(results: DataFrame) -> DataFrame:
    """Mean points of the team's drivers in the same race (not the season)."""
    return results.select(*RESULT_KEY, team_race_expr().alias("constructor_avg_points"))


def circuit_history_columns(earlier_only: bool = False) -> dict[str, Column]:
    """Over all visits of the driver to the circuit, or only those before the row."""
    w = Window.partitionBy("driver_id", "circuit")
    if earlier_only:
        w = w.orderBy(*HISTORY_ORDER).rowsBetween(UNBOUNDED, -1)
    return {
        "driver_circuit_avg_pos": F.avg("position").over(w),
        "driver_circuit_best_pos": F.min("position").over(w),
        "driver_circuit_avg_points": F.avg("points").over(w),
    }


def driver_circuit_history(results: DataFrame) -> DataFrame:
    """Average and best finish and average points at the circuit, over all visits."""
    cols = circuit_history_columns()
    return results.select(*RESULT_KEY, *[c.alias(n) for n, c in cols.items()])


def circuit_codes(results: DataFrame) -> DataFrame:
    """Dense zero-based code per distinct circuit name, in code-point order.

    The ranking window runs over the distinct names only, never the fact rows.
    """
    names = results.select("circuit").where(F.col("circuit").isNotNull()).distinct()
    return names.select(
        "circuit", (F.row_number().over(Window.orderBy("circuit")) - 1).cast("int").alias("circuit_encoded")
    )


def days_since_expr(default: int = 14) -> Column:
    w = history(["date", "season", "round", "series"])
    return F.coalesce(F.datediff("date", F.lag("date").over(w)), F.lit(default)).cast("int")


def days_since_last_race(results: DataFrame, default: int = 14) -> DataFrame:
    """Days since the driver's previous race in date order; ``default`` for the first."""
    return results.select(*RESULT_KEY, days_since_expr(default).alias("days_since_last_race"))


def position_change_columns() -> dict[str, Column]:
    prev = F.lag("position").over(history())
    return {"prev_race_position": prev, "position_change_from_prev": prev - F.col("position")}


def position_change(results: DataFrame) -> DataFrame:
    """Previous result's position (NULLs not skipped) and previous minus current."""
    cols = position_change_columns()
    return results.select(*RESULT_KEY, *[c.alias(n) for n, c in cols.items()])


def recent_points_expr(n: int = 3) -> Column:
    return F.sum("points").over(last_rows(n))


def recent_points(results: DataFrame, n: int = 3) -> DataFrame:
    """Points summed over the current and up to ``n - 1`` previous results."""
    return results.select(*RESULT_KEY, recent_points_expr(n).alias("form_last_3_races"))


def add_streaks(df: DataFrame) -> DataFrame:
    """Add ``winning_streak`` and ``podium_streak`` from ``is_win`` and ``is_podium``.

    The run of 1s ending at a row starts after the last 0 seen so far, so its
    length is ``rn - max(rn where flag = 0)`` with ``rn`` the 1-based place in
    history; 0 where the flag is 0.
    """
    df = df.withColumn("_rn", F.row_number().over(history()))
    for flag_col, name in (("is_win", "winning_streak"), ("is_podium", "podium_streak")):
        last_zero = F.max(F.when(F.col(flag_col) == 0, F.col("_rn"))).over(running())
        streak = F.col("_rn") - F.coalesce(last_zero, F.lit(0))
        df = df.withColumn(name, F.when(F.col(flag_col) == 1, streak).otherwise(0).cast("int"))
    return df.drop("_rn")


def streaks(results: DataFrame) -> DataFrame:
    """Winning and podium streak lengths ending at each result, across seasons and series."""
    df = results.select(*RESULT_KEY, win_flag().alias("is_win"), podium_flag().alias("is_podium"))
    return add_streaks(df).select(*RESULT_KEY, "is_win", "winning_streak", "is_podium", "podium_streak")


def dnf_counter_expr() -> Column:
    """DNFs from this result to the end of the career, both ends included.

    Written as total minus running sum plus the current flag, which avoids a
    frame ending at unbounded following.
    """
    total = F.sum("is_dnf").over(whole_career())
    run = F.sum("is_dnf").over(running())
    return (total - run + F.col("is_dnf")).cast("int")


def dnf_counters(results: DataFrame) -> DataFrame:
    """``is_dnf`` and ``races_since_dnf``, the forward-looking count of DNFs."""
    df = results.select(*RESULT_KEY, dnf_expr().alias("is_dnf"))
    return df.select(*RESULT_KEY, "is_dnf", dnf_counter_expr().alias("races_since_dnf"))


def performance_timeline(results: DataFrame, metric: str = "points", min_races: int = 5) -> DataFrame:
    """A metric per race with its five-result moving mean.

    The mean appears only for drivers with at least ``min_races`` results.
    """
    enough = F.count(F.lit(1)).over(whole_career()) >= min_races
    return results.select(
        *RESULT_KEY,
        race_index_expr().alias("race_index"),
        F.col(metric).cast("double").alias("value"),
        F.when(enough, F.avg(metric).over(last_rows(5))).alias("moving_avg_5"),
    )


# DuckDB statements of what these operators return on the current results, used to test them.

_H = "PARTITION BY driver_id ORDER BY season, round, series"

RACE_INDEX_SQL = CURRENT_RESULTS_CTE + f"""
SELECT series, season, round, driver_id, CAST(row_number() OVER ({_H}) - 1 AS INT) AS race_index,
       CAST(row_number() OVER ({_H}) - 1 AS INT) AS career_races
FROM R
"""

CAREER_TOTALS_SQL = CURRENT_RESULTS_CTE + f"""
SELECT series, season, round, driver_id,
       CAST(count(*) FILTER (WHERE position = 1) OVER ({_H} ROWS UNBOUNDED PRECEDING) AS INT) AS career_wins,
       CAST(count(*) FILTER (WHERE position <= 3) OVER ({_H} ROWS UNBOUNDED PRECEDING) AS INT) AS career_podiums,
       sum(points) OVER ({_H} ROWS UNBOUNDED PRECEDING) AS career_points
FROM R
"""

DRIVER_EXPERIENCE_SQL = CURRENT_RESULTS_CTE + """
SELECT series, season, round, driver_id, min(date) OVER (PARTITION BY driver_id) AS first_race_date,
       (date - min(date) OVER (PARTITION BY driver_id)) / 365.25 AS driver_experience_years
FROM R
"""

ROLLING_MEANS_SQL = CURRENT_RESULTS_CTE + f"""
SELECT series, season, round, driver_id,
       avg(position) OVER ({_H} ROWS 4 PRECEDING) AS rolling_avg_position_5,
       avg(position) OVER ({_H} ROWS 9 PRECEDING) AS rolling_avg_position_10,
       avg(points) OVER ({_H} ROWS 4 PRECEDING) AS rolling_avg_points_5,
       avg(points) OVER ({_H} ROWS 9 PRECEDING) AS rolling_avg_points_10
FROM R
"""

ROLLING_CONSISTENCY_SQL = CURRENT_RESULTS_CTE + f"""
SELECT series, season, round, driver_id, stddev_samp(position) OVER ({_H} ROWS 4 PRECEDING) AS rolling_std_position_5
FROM R
"""

ROLLING_BEST_SQL = CURRENT_RESULTS_CTE + f"""
SELECT series, season, round, driver_id, min(position) OVER ({_H} ROWS 4 PRECEDING) AS rolling_best_position_5
FROM R
"""

TEAM_ROLLING_POINTS_SQL = CURRENT_RESULTS_CTE + """
SELECT series, season, round, driver_id,
       avg(points) OVER (PARTITION BY series, constructor_id, season ORDER BY round, driver_id ROWS 4 PRECEDING)
         AS constructor_rolling_points_5
FROM R
"""

TEAM_RACE_AVERAGE_SQL = CURRENT_RESULTS_CTE + """
SELECT series, season, round, driver_id,
       avg(points) OVER (PARTITION BY series, season, round, constructor_id) AS constructor_avg_points
FROM R
"""

DRIVER_CIRCUIT_HISTORY_SQL = CURRENT_RESULTS_CTE + """
SELECT series, season, round, driver_id,
       avg(position) OVER (PARTITION BY driver_id, circuit) AS driver_circuit_avg_pos,
       min(position) OVER (PARTITION BY driver_id, circuit) AS driver_circuit_best_pos,
       avg(points) OVER (PARTITION BY driver_id, circuit) AS driver_circuit_avg_points
FROM R
"""

ENCODE_CIRCUIT_SQL = CURRENT_RESULTS_CTE + """
SELECT circuit, CAST(dense_rank() OVER (ORDER BY circuit) - 1 AS INT) AS circuit_encoded
FROM (SELECT DISTINCT circuit FROM R WHERE circuit IS NOT NULL)
"""

DAYS_SINCE_LAST_RACE_SQL = CURRENT_RESULTS_CTE + """
SELECT series, season, round, driver_id,
       CAST(coalesce(date - lag(date) OVER (PARTITION BY driver_id ORDER BY date, season, round, series), 14) AS INT)
         AS days_since_last_race
FROM R
"""

POSITION_CHANGE_SQL = CURRENT_RESULTS_CTE + f"""
SELECT series, season, round, driver_id, lag(position) OVER ({_H}) AS prev_race_position,
       lag(position) OVER ({_H}) - position AS position_change_from_prev
FROM R
"""

RECENT_POINTS_SQL = CURRENT_RESULTS_CTE + f"""
SELECT series, season, round, driver_id, sum(points) OVER ({_H} ROWS 2 PRECEDING) AS form_last_3_races FROM R
"""

# Streaks as gaps and islands: consecutive equal flags share (rn - rn within flag).
STREAKS_SQL = CURRENT_RESULTS_CTE + f"""
, F AS (
  SELECT series, season, round, driver_id,
         CASE WHEN position = 1 THEN 1 ELSE 0 END AS is_win,
         CASE WHEN position <= 3 THEN 1 ELSE 0 END AS is_podium,
         row_number() OVER ({_H}) AS rn
  FROM R
), G AS (
  SELECT *, rn - row_number() OVER (PARTITION BY driver_id, is_win ORDER BY rn) AS gw,
            rn - row_number() OVER (PARTITION BY driver_id, is_podium ORDER BY rn) AS gp
  FROM F
)
SELECT series, season, round, driver_id, is_win,
       CAST(CASE WHEN is_win = 1 THEN row_number() OVER (PARTITION BY driver_id, is_win, gw ORDER BY rn) ELSE 0 END AS INT)
         AS winning_streak,
       is_podium,
       CAST(CASE WHEN is_podium = 1 THEN row_number() OVER (PARTITION BY driver_id, is_podium, gp ORDER BY rn) ELSE 0 END
         AS INT) AS podium_streak
FROM G
"""

DNF_COUNTERS_SQL = CURRENT_RESULTS_CTE + f"""
, F AS (
  SELECT *, CASE WHEN regexp_matches(status, '(?i)(retired|accident|collision)') THEN 1 ELSE 0 END AS is_dnf FROM R
)
SELECT series, season, round, driver_id, is_dnf,
       CAST(sum(is_dnf) OVER ({_H} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS INT) AS races_since_dnf
FROM F
"""

PERFORMANCE_TIMELINE_SQL = CURRENT_RESULTS_CTE + f"""
SELECT series, season, round, driver_id, CAST(row_number() OVER ({_H}) - 1 AS INT) AS race_index,
       points AS value,
       CASE WHEN count(*) OVER (PARTITION BY driver_id) >= 5 THEN avg(points) OVER ({_H} ROWS 4 PRECEDING) END
         AS moving_avg_5
FROM R
"""

"""Driver, season and team reports, and the tables behind charts.

Every report covers all groups in one pass: one row per driver, per series
season or per chart point.  Group-bys aggregate partially before the shuffle,
so a team or series holding many rows costs no more than its partial sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.text import fixed_decimals
from pitwall.operators import windows
from pitwall.operators.cleaning import CURRENT_RESULTS_CTE, dnf_expr, podium_flag, win_flag
from pitwall.schemas import RESULT_KEY


def driver_latest_form(results: DataFrame, lookback: int = 5) -> DataFrame:
    """Career totals, five-result form and streaks on each driver's latest result."""
    df = results.select(*RESULT_KEY, "position", "points")
    df = df.withColumn("race_index", windows.race_index_expr())
    for name, col in windows.career_totals_columns().items():
        df = df.withColumn(name, col)
    df = df.withColumn("rolling_avg_position_5", F.avg("position").over(windows.last_rows(lookback)))
    df = df.withColumn("rolling_avg_points_5", F.avg("points").over(windows.last_rows(lookback)))
    df = df.withColumn("is_win", win_flag()).withColumn("is_podium", podium_flag())
    df = windows.add_streaks(df)
    df = df.withColumn("_last", F.count(F.lit(1)).over(windows.whole_career()) - 1 == F.col("race_index"))
    return df.where("_last").select(
        "driver_id", "series", "season", "round", "race_index", "career_wins", "career_podiums",
        "career_points", "rolling_avg_position_5", "rolling_avg_points_5", "winning_streak", "podium_streak",
    )


def driver_statistics(results: DataFrame) -> DataFrame:
    """Career summary per driver: 14 metrics over all of the driver's results.

    Position statistics skip NULL positions and are NULL without any;
    ``consistency`` is the sample deviation, 0 for a single position.
    """
    pos = F.col("position")
    n_pos = F.count(pos)
    total = F.count(F.lit(1))
    agg = results.groupBy("driver_id").agg(
        total.alias("total_races"),
        F.sum("points").alias("total_points"),
        F.avg(pos).alias("avg_position"),
        F.median(pos).alias("median_position"),
        F.count_if(pos == 1).alias("wins"),
        F.count_if(pos <= 3).alias("podiums"),
        F.count_if(pos <= 5).alias("top_5"),
        F.min(pos).alias("best_finish"),
        F.max(pos).alias("worst_finish"),
        F.sum(dnf_expr()).cast("long").alias("dnfs"),
        F.when(n_pos >= 2, F.stddev_samp(pos)).when(n_pos == 1, F.lit(0.0)).alias("consistency"),
    )
    return agg.select(
        "driver_id", "total_races", "total_points", "avg_position", "median_position", "wins", "podiums",
        "top_5", (F.col("total_points") / F.col("total_races")).alias("points_per_race"),
        "best_finish", "worst_finish", "dnfs", "consistency",
        (F.col("wins") / F.col("total_races")).alias("win_rate"),
        (F.col("podiums") / F.col("total_races")).alias("podium_rate"),
    )


def recent_form(results: DataFrame, n_races: int = 5) -> DataFrame:
    """Form over each driver's last ``n_races`` results, with a trend label.

    ``improving`` when the newest position is lower than the oldest one in the
    window, ``declining`` otherwise (ties and NULLs too), ``unknown`` under two
    results.  The row-number filter is planned as a partial group limit, so
    only the last results of each driver cross the shuffle.
    """
    newest_first = Window.partitionBy("driver_id").orderBy(*[F.col(c).desc() for c in ("season", "round", "series")])
    last = results.withColumn("_back", F.row_number().over(newest_first)).where(F.col("_back") <= n_races)
    agg = last.groupBy("driver_id").agg(
        F.avg("position").alias("avg_position"),
        F.avg("points").alias("avg_points"),
        F.sum("points").alias("total_points"),
        F.min("position").alias("best_position"),
        F.count(F.lit(1)).alias("_n"),
        F.min_by("position", "_back").alias("_newest"),
        F.max_by("position", "_back").alias("_oldest"),
    )
    trend = (
        F.when(F.col("_n") < 2, "unknown")
        .when(F.col("_newest") < F.col("_oldest"), "improving")
        .otherwise("declining")
    )
    return agg.select("driver_id", "avg_position", "avg_points", "total_points", "best_position", trend.alias("trend"))


def season_counts(results: DataFrame) -> DataFrame:
    """Exact distinct rounds, drivers and teams per series season."""
    return results.groupBy("series", "season").agg(
        F.count_distinct("round").alias("total_races"),
        F.count_distinct("driver_id").alias("drivers"),
        F.count_distinct("constructor_id").alias("constructors"),
    )


def _season_leader(results: DataFrame, who: str, name: str, points_name: str) -> DataFrame:
    sums = results.groupBy("series", "season", who).agg(F.sum("points").alias(points_name))
    w = Window.partitionBy("series", "season").orderBy(F.col(points_name).desc(), F.col(who).asc())
    top = sums.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    return top.select("series", "season", F.col(who).alias(name), points_name)


def season_champions(results: DataFrame) -> DataFrame:
    """Drivers' and teams' champion of each series season; ties go to the smallest id."""
    drivers = _season_leader(results, "driver_id", "champion", "champion_points")
    teams = _season_leader(results, "constructor_id", "constructor_champion", "constructor_points")
    return drivers.join(teams, ["series", "season"], "full").select(
        "series", "season", "champion", "champion_points", "constructor_champion", "constructor_points"
    )


def team_race_matrix(results: DataFrame, series: str, season: int, race_names: list[str] | None = None) -> DataFrame:
    """Summed points, one row per team and one column per race name (alphabetical).

    Pass ``race_names`` when known to save the job that finds them.  Absent
    cells are NULL.
    """
    one = results.where((F.col("series") == series) & (F.col("season") == season))
    if race_names is None:
        race_names = sorted(r[0] for r in one.select("race_name").distinct().collect() if r[0] is not None)
    return one.groupBy("constructor_id").pivot("race_name", sorted(race_names)).agg(F.sum("points"))


def position_histogram(results: DataFrame, bins: int = 20) -> DataFrame:
    """Counts of finishing positions per driver in equal-width bins over the driver's range.

    The last bin is closed; a driver whose positions are all equal gets one bin.
    """
    known = results.select("driver_id", "position").where(F.col("position").isNotNull())
    w = Window.partitionBy("driver_id")
    known = known.withColumn("lo", F.min("position").over(w)).withColumn("hi", F.max("position").over(w))
    width = F.col("hi") - F.col("lo")
    bin_no = F.when(width == 0, F.lit(1)).otherwise(
        F.least(F.lit(bins), (F.floor((F.col("position") - F.col("lo")) * bins / width) + 1).cast("int"))
    )
    counted = known.withColumn("bin", bin_no.cast("int")).groupBy("driver_id", "bin").agg(
        F.count(F.lit(1)).alias("count"), F.first("lo").alias("lo"), F.first("hi").alias("hi")
    )
    width = F.col("hi") - F.col("lo")
    start = F.col("lo") + (F.col("bin") - 1) * width / bins
    end = F.col("lo") + F.col("bin") * width / bins
    return counted.select(
        "driver_id", "bin", start.cast("double").alias("bin_start"), end.cast("double").alias("bin_end"), "count"
    )


def points_progression(results: DataFrame, top_n: int = 5) -> DataFrame:
    """Running points of each series season's top ``top_n`` drivers, round by round.

    Drivers rank by their largest running total (ties to the smallest id); the
    label is the driver's name on their earliest round of the season.  All
    windows share the partitioning by series season, so there is one shuffle.
    """
    df = results.select("series", "season", "round", "driver_id", "driver_name", "points").repartition(
        "series", "season"
    )
    per_driver = Window.partitionBy("series", "season", "driver_id")
    running = per_driver.orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("cumulative_points", F.sum("points").over(running))
    df = df.withColumn("_best", F.max("cumulative_points").over(per_driver))
    df = df.withColumn("label", F.min_by("driver_name", "round").over(per_driver))
    ranking = Window.partitionBy("series", "season").orderBy(F.col("_best").desc(), F.col("driver_id").asc())
    df = df.withColumn("rank", F.dense_rank().over(ranking).cast("int")).where(F.col("rank") <= top_n)
    return df.select("series", "season", "driver_id", "round", "cumulative_points", "rank", "label")


def compare_drivers(results: DataFrame, driver_a: str, driver_b: str, metric: str = "points") -> DataFrame:
    """One metric of two drivers aligned race by race; NULL where a driver is absent."""
    two = results.where(F.col("driver_id").isin(driver_a, driver_b))
    return two.groupBy("series", "season", "round").agg(
        F.max(F.when(F.col("driver_id") == driver_a, F.col(metric))).cast("double").alias("value_a"),
        F.max(F.when(F.col("driver_id") == driver_b, F.col(metric))).cast("double").alias("value_b"),
    )


def grid_vs_finish(results: DataFrame) -> DataFrame:
    """Grid, position and points per result, with the table-wide largest rank on every row.

    The largest rank is one global partial aggregate; its single value is
    applied as a literal, so the rows are never joined to it.
    """
    top = results.agg(F.greatest(F.max("grid"), F.max("position")).alias("max_rank")).first()["max_rank"]
    return results.select(*RESULT_KEY, "grid", "position", "points", F.lit(top).cast("double").alias("max_rank"))


def _pct(rate):
    return F.concat(fixed_decimals(F.coalesce(rate, F.lit(0.0)) * 100, 1), F.lit("%"))


def form_report(statistics: DataFrame, form: DataFrame, better_lower: bool = True) -> DataFrame:
    """Career rates as percentage text, and recent minus career mean position as a signed delta."""
    joined = statistics.select("driver_id", "win_rate", "podium_rate", F.col("avg_position").alias("career")).join(
        form.select("driver_id", F.col("avg_position").alias("recent")), "driver_id", "left"
    )
    delta = F.col("recent") - F.col("career")
    text = (
        F.when(F.col("delta") == 0, F.lit("→ 0"))
        .when(F.col("delta") > 0, F.concat(F.lit("↑ "), fixed_decimals(F.abs("delta"), 1)))
        .when(F.col("delta") < 0, F.concat(F.lit("↓ "), fixed_decimals(F.abs("delta"), 1)))
    )
    better = (F.col("delta") < 0) if better_lower else (F.col("delta") > 0)
    return joined.withColumn("delta", delta).select(
        "driver_id",
        _pct(F.col("win_rate")).alias("win_rate_pct"),
        _pct(F.col("podium_rate")).alias("podium_rate_pct"),
        "delta",
        text.alias("delta_text"),
        F.when(F.col("delta").isNotNull(), better).alias("is_better"),
    )


# DuckDB statements of what these operators return on the current results, used to test them.

_H = "PARTITION BY driver_id ORDER BY season, round, series"

DRIVER_LATEST_FORM_SQL = CURRENT_RESULTS_CTE + f"""
, F AS (
  SELECT driver_id, series, season, round,
         CAST(row_number() OVER ({_H}) - 1 AS INT) AS race_index,
         count(*) OVER (PARTITION BY driver_id) AS n,
         CAST(count(*) FILTER (WHERE position = 1) OVER ({_H} ROWS UNBOUNDED PRECEDING) AS INT) AS career_wins,
         CAST(count(*) FILTER (WHERE position <= 3) OVER ({_H} ROWS UNBOUNDED PRECEDING) AS INT) AS career_podiums,
         sum(points) OVER ({_H} ROWS UNBOUNDED PRECEDING) AS career_points,
         avg(position) OVER ({_H} ROWS 4 PRECEDING) AS rolling_avg_position_5,
         avg(points) OVER ({_H} ROWS 4 PRECEDING) AS rolling_avg_points_5,
         CASE WHEN position = 1 THEN 1 ELSE 0 END AS is_win,
         CASE WHEN position <= 3 THEN 1 ELSE 0 END AS is_podium
  FROM R
), L AS (
  SELECT *,
    (SELECT count(*) FROM F AS g WHERE g.driver_id = f.driver_id AND g.race_index <= f.race_index
       AND g.race_index > coalesce((SELECT max(h.race_index) FROM F AS h
                                    WHERE h.driver_id = f.driver_id AND h.is_win = 0), -1)) AS w_run,
    (SELECT count(*) FROM F AS g WHERE g.driver_id = f.driver_id AND g.race_index <= f.race_index
       AND g.race_index > coalesce((SELECT max(h.race_index) FROM F AS h
                                    WHERE h.driver_id = f.driver_id AND h.is_podium = 0), -1)) AS p_run
  FROM F AS f WHERE race_index = n - 1
)
SELECT driver_id, series, season, round, race_index, career_wins, career_podiums, career_points,
       rolling_avg_position_5, rolling_avg_points_5,
       CAST(CASE WHEN is_win = 1 THEN w_run ELSE 0 END AS INT) AS winning_streak,
       CAST(CASE WHEN is_podium = 1 THEN p_run ELSE 0 END AS INT) AS podium_streak
FROM L
"""

DRIVER_STATISTICS_SQL = CURRENT_RESULTS_CTE + """
SELECT driver_id, count(*) AS total_races, sum(points) AS total_points, avg(position) AS avg_position,
       median(position) AS median_position, count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE position <= 3) AS podiums, count(*) FILTER (WHERE position <= 5) AS top_5,
       sum(points) / count(*) AS points_per_race, min(position) AS best_finish, max(position) AS worst_finish,
       count(*) FILTER (WHERE regexp_matches(status, '(?i)(retired|accident|collision)')) AS dnfs,
       CASE WHEN count(position) = 0 THEN NULL WHEN count(position) = 1 THEN 0.0 ELSE stddev_samp(position) END
         AS consistency,
       count(*) FILTER (WHERE position = 1) / count(*) AS win_rate,
       count(*) FILTER (WHERE position <= 3) / count(*) AS podium_rate
FROM R GROUP BY driver_id
"""

RECENT_FORM_SQL = CURRENT_RESULTS_CTE + """
, W AS (
  SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY season DESC, round DESC, series DESC) AS back
  FROM R QUALIFY back <= 5
)
SELECT driver_id, avg(position) AS avg_position, avg(points) AS avg_points, sum(points) AS total_points,
       min(position) AS best_position,
       CASE WHEN count(*) < 2 THEN 'unknown'
            WHEN arg_min_null(position, back) < arg_max_null(position, back) THEN 'improving'
            ELSE 'declining' END AS trend
FROM W GROUP BY driver_id
"""

SEASON_COUNTS_SQL = CURRENT_RESULTS_CTE + """
SELECT series, season, count(DISTINCT round) AS total_races, count(DISTINCT driver_id) AS drivers,
       count(DISTINCT constructor_id) AS constructors
FROM R GROUP BY series, season
"""

SEASON_CHAMPIONS_SQL = CURRENT_RESULTS_CTE + """
, D AS (
  SELECT series, season, driver_id AS champion, sum(points) AS champion_points FROM R
  GROUP BY series, season, driver_id QUALIFY row_number() OVER (PARTITION BY series, season ORDER BY sum(points) DESC, driver_id) = 1
), T AS (
  SELECT series, season, constructor_id AS constructor_champion, sum(points) AS constructor_points FROM R
  GROUP BY series, season, constructor_id QUALIFY row_number() OVER (PARTITION BY series, season ORDER BY sum(points) DESC, constructor_id) = 1
)
SELECT D.series, D.season, champion, champion_points, constructor_champion, constructor_points
FROM D JOIN T USING (series, season)
"""

POSITION_HISTOGRAM_SQL = CURRENT_RESULTS_CTE + """
, P AS (
  SELECT driver_id, position, min(position) OVER (PARTITION BY driver_id) AS lo,
         max(position) OVER (PARTITION BY driver_id) AS hi
  FROM R WHERE position IS NOT NULL
), B AS (
  SELECT *, CASE WHEN lo = hi THEN 1 ELSE least(20, CAST(floor((position - lo) * 20 / (hi - lo)) AS INT) + 1) END AS bin
  FROM P
)
SELECT driver_id, CAST(bin AS INT) AS bin, lo + (bin - 1) * (hi - lo) / 20 AS bin_start,
       lo + bin * (hi - lo) / 20 AS bin_end, count(*) AS count
FROM B GROUP BY driver_id, bin, lo, hi
"""

POINTS_PROGRESSION_SQL = CURRENT_RESULTS_CTE + """
, C AS (
  SELECT series, season, driver_id, round, driver_name,
         sum(points) OVER (PARTITION BY series, season, driver_id ORDER BY round) AS cumulative_points
  FROM R
), T AS (
  SELECT series, season, driver_id, max(cumulative_points) AS best, arg_min_null(driver_name, round) AS label
  FROM C GROUP BY ALL
), K AS (
  SELECT *, row_number() OVER (PARTITION BY series, season ORDER BY best DESC, driver_id) AS rank FROM T
)
SELECT C.series, C.season, C.driver_id, C.round, C.cumulative_points, CAST(K.rank AS INT) AS rank, K.label
FROM C JOIN K USING (series, season, driver_id) WHERE K.rank <= 5
"""

# The two drivers compared are those with the most results (ties to the smallest id).
COMPARE_DRIVERS_SQL = CURRENT_RESULTS_CTE + """
, P AS (
  SELECT driver_id, row_number() OVER (ORDER BY count(*) DESC, driver_id) AS k FROM R GROUP BY driver_id
)
SELECT series, season, round,
       max(points) FILTER (WHERE driver_id = (SELECT driver_id FROM P WHERE k = 1)) AS value_a,
       max(points) FILTER (WHERE driver_id = (SELECT driver_id FROM P WHERE k = 2)) AS value_b
FROM R WHERE driver_id IN (SELECT driver_id FROM P WHERE k <= 2)
GROUP BY series, season, round
"""

GRID_VS_FINISH_SQL = CURRENT_RESULTS_CTE + """
SELECT series, season, round, driver_id, grid, position, points,
       greatest((SELECT max(grid) FROM R), (SELECT max(position) FROM R)) AS max_rank
FROM R
"""

FORM_REPORT_SQL = CURRENT_RESULTS_CTE + """
, S AS (
  SELECT driver_id, count(*) FILTER (WHERE position = 1) / count(*) AS win_rate,
         count(*) FILTER (WHERE position <= 3) / count(*) AS podium_rate, avg(position) AS career
  FROM R GROUP BY driver_id
), W AS (
  SELECT driver_id, avg(position) AS recent FROM (
    SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY season DESC, round DESC, series DESC) AS back FROM R
  ) WHERE back <= 5 GROUP BY driver_id
), D AS (SELECT S.*, recent - career AS delta FROM S JOIN W USING (driver_id))
SELECT driver_id, printf('%.1f', win_rate * 100) || '%' AS win_rate_pct,
       printf('%.1f', podium_rate * 100) || '%' AS podium_rate_pct, delta,
       CASE WHEN delta = 0 THEN '→ 0' WHEN delta > 0 THEN '↑ ' || printf('%.1f', abs(delta))
            WHEN delta < 0 THEN '↓ ' || printf('%.1f', abs(delta)) END AS delta_text,
       CASE WHEN delta IS NULL THEN NULL ELSE delta < 0 END AS is_better
FROM D
"""


def qualifying_to_race_gain(qualifying: DataFrame, results: DataFrame) -> DataFrame:
    """Per driver: races with both a qualifying and a finishing position, and the mean places gained.

    Qualifying rows repeated exactly count once; the results are the current
    rows.  Both sides are shuffled once on the result key for the join.
    """
    q = qualifying.select("series", "season", "round", "driver_id", F.col("position").alias("qual_position"))
    q = q.where(F.col("qual_position").isNotNull()).dropDuplicates(["series", "season", "round", "driver_id", "qual_position"])
    r = results.select(*RESULT_KEY, F.col("position").alias("race_position")).where(F.col("race_position").isNotNull())
    both = q.join(r, RESULT_KEY, "inner")
    return both.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("races"),
        F.avg(F.col("qual_position") - F.col("race_position")).alias("avg_places_gained"),
        F.max(F.col("qual_position") - F.col("race_position")).alias("best_places_gained"),
    )


QUALIFYING_TO_RACE_GAIN_SQL = CURRENT_RESULTS_CTE + """
, Q AS (SELECT DISTINCT series, season, round, driver_id, position AS qual_position FROM qualifying_results
        WHERE position IS NOT NULL)
, B AS (SELECT Q.driver_id, qual_position - R.position AS gain FROM Q JOIN R USING (series, season, round, driver_id)
        WHERE R.position IS NOT NULL)
SELECT driver_id, count(*) AS races, avg(gain) AS avg_places_gained, max(gain) AS best_places_gained
FROM B GROUP BY driver_id
"""


def team_season_form(results: DataFrame) -> DataFrame:
    """Per team and round of a series season: round points, running points, wins and podiums, and rank.

    ``rank`` orders the teams with a result in that round by running points
    (ties to the smaller team id); ``rank_change`` is the previous round's rank
    minus this one (positive when the team climbed), NULL in the team's first
    round.  Rounds are first summed per team (map-side combined), then all
    windows share one shuffle by series season.
    """
    per_round = results.groupBy("series", "season", "constructor_id", "round").agg(
        F.sum("points").alias("round_points"),
        F.count_if(F.col("position") == 1).alias("_wins"),
        F.count_if(F.col("position") <= 3).alias("_podiums"),
    ).repartition("series", "season")
    team = Window.partitionBy("series", "season", "constructor_id").orderBy("round")
    upto = team.rowsBetween(Window.unboundedPreceding, 0)
    df = per_round.select(
        "series", "season", "constructor_id", "round", "round_points",
        F.sum("round_points").over(upto).alias("cumulative_points"),
        F.sum("_wins").over(upto).cast("long").alias("cumulative_wins"),
        F.sum("_podiums").over(upto).cast("long").alias("cumulative_podiums"),
    )
    standing = Window.partitionBy("series", "season", "round").orderBy(F.col("cumulative_points").desc(), "constructor_id")
    df = df.withColumn("rank", F.row_number().over(standing).cast("int"))
    df = df.withColumn("rank_change", (F.lag("rank").over(team) - F.col("rank")).cast("int"))
    return df


TEAM_SEASON_FORM_SQL = CURRENT_RESULTS_CTE + """
, P AS (
  SELECT series, season, constructor_id, round, sum(points) AS round_points,
         count(*) FILTER (WHERE position = 1) AS wins, count(*) FILTER (WHERE position <= 3) AS podiums
  FROM R GROUP BY series, season, constructor_id, round
), C AS (
  SELECT series, season, constructor_id, round, round_points,
         sum(round_points) OVER (PARTITION BY series, season, constructor_id ORDER BY round) AS cumulative_points,
         sum(wins) OVER (PARTITION BY series, season, constructor_id ORDER BY round) AS cumulative_wins,
         sum(podiums) OVER (PARTITION BY series, season, constructor_id ORDER BY round) AS cumulative_podiums
  FROM P
), K AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY series, season, round ORDER BY cumulative_points DESC, constructor_id)
                 AS INT) AS rank
  FROM C
)
SELECT series, season, constructor_id, round, round_points, cumulative_points, CAST(cumulative_wins AS BIGINT)
       AS cumulative_wins, CAST(cumulative_podiums AS BIGINT) AS cumulative_podiums, rank,
       CAST(lag(rank) OVER (PARTITION BY series, season, constructor_id ORDER BY round) - rank AS INT) AS rank_change
FROM K
"""


def teammate_battles(results: DataFrame) -> DataFrame:
    """Per driver and series season: races against teammates and the share finished ahead of all of them.

    Within each race and team, classified results (non-NULL position) are
    ranked by position (ties to the smaller driver id); a race counts when the
    team classified at least two drivers.  The window groups one team in one
    race, so their size is the team's entry count; no driver pairs are formed.
    """
    classified = results.where(F.col("position").isNotNull())
    team_race = Window.partitionBy("series", "season", "round", "constructor_id")
    ranked = classified.select(
        "driver_id", "series", "season",
        F.row_number().over(team_race.orderBy("position", "driver_id")).alias("_team_rank"),
        F.count(F.lit(1)).over(team_race).alias("_team_size"),
    )
    with_mate = F.col("_team_size") >= 2
    out = ranked.groupBy("driver_id", "series", "season").agg(
        F.count_if(with_mate).alias("races_with_teammate"),
        F.count_if(with_mate & (F.col("_team_rank") == 1)).alias("races_ahead"),
    )
    share = F.when(F.col("races_with_teammate") > 0, F.col("races_ahead") / F.col("races_with_teammate"))
    return out.withColumn("ahead_share", share)


TEAMMATE_BATTLES_SQL = CURRENT_RESULTS_CTE + """
, K AS (
  SELECT driver_id, series, season,
         row_number() OVER (PARTITION BY series, season, round, constructor_id ORDER BY position, driver_id) AS team_rank,
         count(*) OVER (PARTITION BY series, season, round, constructor_id) AS team_size
  FROM R WHERE position IS NOT NULL
)
SELECT driver_id, series, season, count(*) FILTER (WHERE team_size >= 2) AS races_with_teammate,
       count(*) FILTER (WHERE team_size >= 2 AND team_rank = 1) AS races_ahead,
       CASE WHEN count(*) FILTER (WHERE team_size >= 2) > 0
            THEN count(*) FILTER (WHERE team_size >= 2 AND team_rank = 1) / count(*) FILTER (WHERE team_size >= 2)
       END AS ahead_share
FROM K GROUP BY driver_id, series, season
"""

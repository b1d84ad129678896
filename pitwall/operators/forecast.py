"""Baseline forecasts, forecasting samples and forecast scoring.

The baseline forecasts each driver's next races from empirical quantiles of
their recent points.  Quantiles interpolate linearly between sorted values at
0-based rank ``(m - 1) p``, which is Spark's exact ``percentile``.  Windows are
per driver, so all of this runs in one shuffle by ``driver_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators import windows
from pitwall.operators.cleaning import CURRENT_RESULTS_CTE
from pitwall.schemas import QUANTILES, RESULT_KEY

# Quantile levels behind the median and the 80% and 95% bands.
BAND_LEVELS = {
    "predicted_points": 0.5,
    "confidence_80_lower": 0.1,
    "confidence_80_upper": 0.9,
    "confidence_95_lower": 0.025,
    "confidence_95_upper": 0.975,
}
FORECAST_COLUMNS = ["driver_id", "race_number", *BAND_LEVELS]


def _newest_first() -> Window:
    return Window.partitionBy("driver_id").orderBy(*[F.col(c).desc() for c in ("season", "round", "series")])


def last_results(results: DataFrame, n: int) -> DataFrame:
    """Each driver's last ``n`` results, with ``back`` = 1 for the newest."""
    return results.withColumn("back", F.row_number().over(_newest_first())).where(F.col("back") <= n)


def empirical_quantile_forecast(
    results: DataFrame, n_races: int = 3, window: int = 10, min_races: int = 5
) -> DataFrame:
    """Quantiles of each eligible driver's last ``window`` points, repeated for races 1..n_races."""
    counted = results.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("driver_id")))
    recent = last_results(counted.where(F.col("_n") >= min_races), window)
    levels = list(BAND_LEVELS.values())
    q = recent.groupBy("driver_id").agg(F.percentile(F.col("points"), levels).alias("_q"))
    bands = [F.get(F.col("_q"), i).alias(name) for i, name in enumerate(BAND_LEVELS)]
    steps = F.explode(F.sequence(F.lit(1), F.lit(n_races))).alias("race_number")
    return q.select("driver_id", steps, *bands).select(*FORECAST_COLUMNS)


def scored_history(results: DataFrame, window: int = 10, levels: list[float] | None = None) -> DataFrame:
    """Rows with at least ``window`` earlier results, predicted by quantiles of those results.

    ``_q`` holds the predictions at ``levels`` (default the seven forecast
    levels), from the ``window`` rows immediately before each row.
    """
    levels = levels or QUANTILES
    before = windows.history().rowsBetween(-window, -1)
    df = results.withColumn("race_index", windows.race_index_expr())
    df = df.withColumn("_q", F.percentile(F.col("points"), levels).over(before))
    return df.where(F.col("race_index") >= window)


def quantile_loss(scored: DataFrame, levels: list[float] | None = None) -> DataFrame:
    """Mean pinball loss per level: ``max(q e, (q - 1) e)`` with e = actual - prediction."""
    levels = levels or QUANTILES
    per_level = F.explode(
        F.arrays_zip(F.array(*[F.lit(q) for q in levels]).alias("quantile"), F.col("_q").alias("pred"))
    ).alias("z")
    long = scored.select("points", per_level)
    e = F.col("points") - F.col("z.pred")
    loss = F.greatest(F.col("z.quantile") * e, (F.col("z.quantile") - 1) * e)
    return long.groupBy(F.col("z.quantile").alias("quantile")).agg(
        F.avg(loss).alias("mean_loss"), F.count(F.lit(1)).alias("n")
    )


def forecast_metrics(scored: DataFrame, actual: str = "points", predicted: str = "predicted") -> DataFrame:
    """MAE, RMSE, MAPE (zero actuals left out, as a fraction) and R-squared, in one pass."""
    e = F.col(actual) - F.col(predicted)
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.when(F.col(actual) != 0, F.abs(e) / F.abs(F.col(actual)))).alias("mape"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop(actual) * F.count(F.lit(1))).alias("_sst"),
    )
    r2 = F.when(F.col("_sst") != 0, F.lit(1.0) - F.col("_sse") / F.col("_sst"))
    return agg.select("n", "mae", "rmse", "mape", r2.alias("r2"))


def accuracy_at_k(results: DataFrame, ks: tuple[int, ...] = (1, 3, 5), window: int = 10) -> DataFrame:
    """Share of each race's actual top k found in the predicted top k, averaged over races.

    The prediction is the mean points of the driver's previous ``window``
    results (0 with none).  Races without a finishing position are skipped.
    """
    before = windows.history().rowsBetween(-window, -1)
    df = results.withColumn("_pred", F.coalesce(F.avg("points").over(before), F.lit(0.0)))
    race = Window.partitionBy("series", "season", "round")
    df = df.withColumn(
        "_actual_rank",
        F.when(F.col("position").isNotNull(), F.row_number().over(race.orderBy(F.col("position").asc_nulls_last(), "driver_id"))),
    )
    df = df.withColumn("_pred_rank", F.row_number().over(race.orderBy(F.col("_pred").desc(), "driver_id")))
    ks_col = F.explode(F.array(*[F.lit(k) for k in ks])).alias("k")
    per_race = (
        df.select("series", "season", "round", "_actual_rank", "_pred_rank", ks_col)
        .groupBy("series", "season", "round", "k")
        .agg(
            F.count_if(F.col("_actual_rank") <= F.col("k")).alias("_actual"),
            F.count_if((F.col("_actual_rank") <= F.col("k")) & (F.col("_pred_rank") <= F.col("k"))).alias("_hit"),
        )
        .where(F.col("_actual") > 0)
    )
    return per_race.groupBy("k").agg(
        F.avg(F.col("_hit") / F.col("_actual")).alias("accuracy"), F.count(F.lit(1)).alias("races")
    ).select(F.col("k").cast("int").alias("k"), "accuracy", "races")


def history_with_forecast(results: DataFrame, forecast: DataFrame, window: int = 10) -> DataFrame:
    """One series per forecast driver: last results at steps -(n-1)..0, forecasts at 1..h with bands."""
    drivers = forecast.select("driver_id").distinct()
    recent = last_results(results.join(drivers, "driver_id", "left_semi"), window)
    history = recent.select(
        "driver_id",
        (F.lit(1) - F.col("back")).cast("int").alias("step"),
        F.lit("history").alias("kind"),
        F.col("points").alias("value"),
    )
    ahead = forecast.select(
        "driver_id",
        F.col("race_number").cast("int").alias("step"),
        F.lit("forecast").alias("kind"),
        F.col("predicted_points").alias("value"),
        F.col("confidence_80_lower").alias("lower_80"),
        F.col("confidence_80_upper").alias("upper_80"),
        F.col("confidence_95_lower").alias("lower_95"),
        F.col("confidence_95_upper").alias("upper_95"),
    )
    return history.unionByName(ahead, allowMissingColumns=True).select(
        "driver_id", "step", "kind", "value", "lower_80", "upper_80", "lower_95", "upper_95"
    )


def normalize_target(results: DataFrame, floor: float = 0.001) -> DataFrame:
    """Inverse-softplus points, with per-driver centre and scale and the scaled target.

    ``y = max(points, floor)``; ``target = y + ln(1 - e^-y)``.  The scale is
    the sample deviation, 1 when undefined or 0.
    """
    y = F.greatest(F.col("points"), F.lit(floor))
    df = results.select(*RESULT_KEY, (y + F.log(F.lit(1.0) - F.exp(-y))).alias("target_transformed"))
    w = Window.partitionBy("driver_id")
    sd = F.stddev_samp("target_transformed").over(w)
    df = df.withColumn("center", F.avg("target_transformed").over(w))
    df = df.withColumn("scale", F.when(sd.isNull() | (sd == 0) | F.isnan(sd), F.lit(1.0)).otherwise(sd))
    return df.withColumn("target_scaled", (F.col("target_transformed") - F.col("center")) / F.col("scale"))


# The features that samples hold.
SAMPLE_COLUMNS = [
    "driver_id", "race_index", "points", "position", "grid", "circuit_encoded", "days_since_last_race",
    "constructor_id", "driver_experience_years", "career_wins", "career_podiums",
]


def sequence_samples(features: DataFrame, max_encoder_length: int = 10, max_prediction_length: int = 3) -> DataFrame:
    """Per driver and origin t: history rows with race_index in [t-9, t], future rows in [t+1, t+3].

    Kept when the history has at least ``max_encoder_length // 2`` rows and the
    future at least one.  Frames are ranges on ``race_index`` within the
    driver's partition; lists are sorted explicitly.
    """
    by_index = Window.partitionBy("driver_id").orderBy("race_index")
    past = by_index.rangeBetween(-(max_encoder_length - 1), 0)
    ahead = by_index.rangeBetween(1, max_prediction_length)
    step = F.struct(
        F.col("race_index").cast("int").alias("race_index"), F.col("points").cast("double").alias("points"),
        F.col("position").cast("double").alias("position"), F.col("grid").cast("double").alias("grid"),
        F.col("circuit_encoded").cast("int").alias("circuit_encoded"),
        F.col("days_since_last_race").cast("int").alias("days_since_last_race"),
    )
    df = features.withColumn("history", F.array_sort(F.collect_list(step).over(past)))
    df = df.withColumn(
        "_future", F.array_sort(F.collect_list(F.struct("race_index", F.col("points").cast("double").alias("points"))).over(ahead))
    )
    future = F.transform(
        F.col("_future"),
        lambda f: F.struct((f["race_index"] - F.col("race_index")).cast("int").alias("step"), f["points"].alias("points")),
    )
    df = df.withColumn("future", future)
    df = df.withColumn("history_length", F.size("history")).withColumn("future_length", F.size("future"))
    df = df.where((F.col("history_length") >= max_encoder_length // 2) & (F.col("future_length") >= 1))
    return df.select(
        "driver_id", F.col("race_index").cast("int").alias("origin_index"), "history_length", "future_length",
        "history", "future", "constructor_id", "driver_experience_years", "career_wins", "career_podiums",
    )


# DuckDB statements of what these operators return on the current results, used to test them.

_H = "PARTITION BY driver_id ORDER BY season, round, series"
_BANDS = "[0.5, 0.1, 0.9, 0.025, 0.975]"
_LEVELS = "[0.025, 0.1, 0.25, 0.5, 0.75, 0.9, 0.975]"

EMPIRICAL_QUANTILE_FORECAST_SQL = CURRENT_RESULTS_CTE + f"""
, W AS (
  SELECT driver_id, points, count(*) OVER (PARTITION BY driver_id) AS n,
         row_number() OVER (PARTITION BY driver_id ORDER BY season DESC, round DESC, series DESC) AS back
  FROM R
), Q AS (
  SELECT driver_id, quantile_cont(points, {_BANDS}) AS q FROM W WHERE n >= 5 AND back <= 10 GROUP BY driver_id
)
SELECT driver_id, CAST(k AS INT) AS race_number, q[1] AS predicted_points, q[2] AS confidence_80_lower,
       q[3] AS confidence_80_upper, q[4] AS confidence_95_lower, q[5] AS confidence_95_upper
FROM Q, range(1, 4) AS t(k)
"""

_SCORED = CURRENT_RESULTS_CTE + f"""
, S AS (
  SELECT points, row_number() OVER ({_H}) - 1 AS race_index,
         quantile_cont(points, {_LEVELS}) OVER ({_H} ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS q
  FROM R
), T AS (SELECT * FROM S WHERE race_index >= 10)
"""

QUANTILE_LOSS_SQL = _SCORED + f"""
, L AS (SELECT points, unnest({_LEVELS}) AS quantile, unnest(q) AS pred FROM T)
SELECT quantile, avg(greatest(quantile * (points - pred), (quantile - 1) * (points - pred))) AS mean_loss,
       count(*) AS n
FROM L GROUP BY quantile
"""

FORECAST_METRICS_SQL = _SCORED + """
, E AS (SELECT points, points - q[4] AS e FROM T)
SELECT count(*) AS n, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
       avg(CASE WHEN points <> 0 THEN abs(e) / abs(points) END) AS mape,
       CASE WHEN sum((points - (SELECT avg(points) FROM E)) ^ 2) <> 0
            THEN 1 - sum(e * e) / sum((points - (SELECT avg(points) FROM E)) ^ 2) END AS r2
FROM E
"""

ACCURACY_AT_K_SQL = CURRENT_RESULTS_CTE + f"""
, P AS (
  SELECT series, season, round, driver_id, position,
         coalesce(avg(points) OVER ({_H} ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING), 0) AS pred
  FROM R
), K AS (
  SELECT *, CASE WHEN position IS NOT NULL THEN row_number() OVER (PARTITION BY series, season, round
              ORDER BY position NULLS LAST, driver_id) END AS ar,
         row_number() OVER (PARTITION BY series, season, round ORDER BY pred DESC, driver_id) AS pr
  FROM P
), H AS (
  SELECT k, series, season, round, count(*) FILTER (WHERE ar <= k) AS actual,
         count(*) FILTER (WHERE ar <= k AND pr <= k) AS hit
  FROM K, (VALUES (1), (3), (5)) AS v(k) GROUP BY k, series, season, round
)
SELECT CAST(k AS INT) AS k, avg(hit / actual) AS accuracy, count(*) AS races FROM H WHERE actual > 0 GROUP BY k
"""

HISTORY_WITH_FORECAST_SQL = "WITH FC AS (" + EMPIRICAL_QUANTILE_FORECAST_SQL + ")," + CURRENT_RESULTS_CTE.replace(
    "WITH landed", "landed", 1
) + """
, B AS (
  SELECT driver_id, points,
         row_number() OVER (PARTITION BY driver_id ORDER BY season DESC, round DESC, series DESC) AS back
  FROM R WHERE driver_id IN (SELECT driver_id FROM FC)
)
SELECT driver_id, CAST(1 - back AS INT) AS step, 'history' AS kind, points AS value, NULL::DOUBLE AS lower_80,
       NULL::DOUBLE AS upper_80, NULL::DOUBLE AS lower_95, NULL::DOUBLE AS upper_95
FROM B WHERE back <= 10
UNION ALL
SELECT driver_id, race_number, 'forecast', predicted_points, confidence_80_lower, confidence_80_upper,
       confidence_95_lower, confidence_95_upper
FROM FC
"""

NORMALIZE_TARGET_SQL = CURRENT_RESULTS_CTE + """
, Y AS (
  SELECT series, season, round, driver_id, greatest(points, 0.001) AS y FROM R
), T AS (SELECT series, season, round, driver_id, y + ln(1 - exp(-y)) AS target_transformed FROM Y)
, C AS (
  SELECT *, avg(target_transformed) OVER (PARTITION BY driver_id) AS center,
         stddev_samp(target_transformed) OVER (PARTITION BY driver_id) AS sd
  FROM T
)
SELECT series, season, round, driver_id, target_transformed, center,
       CASE WHEN sd IS NULL OR sd = 0 OR isnan(sd) THEN 1.0 ELSE sd END AS scale,
       (target_transformed - center) / CASE WHEN sd IS NULL OR sd = 0 OR isnan(sd) THEN 1.0 ELSE sd END
         AS target_scaled
FROM C
"""

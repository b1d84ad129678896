"""Chances of winning a championship, and what drivers and teams contribute to points."""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.feature import StringIndexer
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.race_order import coming_races
from pitwall.schemas import RACE_KEY
from pitwall.storage import materialize

# Ways in which the rest of a season may go, drawn at random.
DRAWS = 20_000
# Totals (draws x drivers) held at once.
TOTALS = 1 << 22
# Up to this many teams their effects are solved at once, from a square of sums; more are fitted in steps.
DIRECT = 512


def title_shares(scores: np.ndarray, coming: int, seed: int, draws: int = DRAWS) -> np.ndarray:
    """How often each driver (column) wins if ``coming`` more races repeat races (rows) drawn at random.

    The first driver wins a tie.
    """
    rng = np.random.default_rng(seed)
    races, drivers = scores.shape
    wins = np.zeros(drivers, dtype=np.int64)
    step = max(1, TOTALS // drivers)
    for start in range(0, draws, step):
        repeats = rng.multinomial(coming, np.full(races, 1 / races), size=min(step, draws - start))
        totals = np.round((repeats + 1) @ scores, 6)
        wins += np.bincount(totals.argmax(axis=1), minlength=drivers)
    return wins / draws


def _season_odds(draws: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def odds(season: pd.DataFrame) -> pd.DataFrame:
        scores = season.pivot(index="round", columns="driver_id", values="points").fillna(0.0).sort_index(axis=1)
        series, year, coming = season[["series", "season", "upcoming_races"]].iloc[0]
        shares = title_shares(scores.to_numpy(), coming, zlib.crc32(f"{series}:{year}".encode()), draws)
        return pd.DataFrame({
            "series": series, "season": year, "driver_id": scores.columns, "points": scores.sum().to_numpy(),
            "upcoming_races": coming, "title_probability": shares,
        })

    return odds


def championship_odds(results: DataFrame, qualifying: DataFrame, draws: int = DRAWS) -> DataFrame:
    """Each driver's chance of the title in seasons with races that have qualifying but no results yet.

    Every coming race is taken to repeat one of the season's races so far, drawn at
    random; equal totals go to the smaller ``driver_id``.  A group holds one season:
    one row per race and driver.  The same results give the same chances.
    """
    coming = coming_races(results, qualifying).groupBy("series", "season").agg(F.count(F.lit(1)).alias("upcoming_races"))
    scored = results.select(*RACE_KEY, "driver_id", "points").join(coming, ["series", "season"])
    schema = "series string, season int, driver_id string, points double, upcoming_races long, title_probability double"
    return scored.groupBy("series", "season").applyInPandas(_season_odds(draws), schema)


def driver_team_effects(results: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Split points into a base, a driver's effect and a team's effect, fitted together by ridge regression.

    Squared errors over all results plus ``penalty`` times the squared effects are
    minimal; the base is free.  For given team effects a driver's best effect is the sum
    of their errors over ``races + penalty``.  Put in, it takes a share of the driver's mean
    from each of their rows, so only the base and the teams are fitted, with the same
    solution.  The penalty of a team enters as one more observation: its effect alone, of 0
    points.  Results are summed per driver and team first.
    """
    pairs = materialize(
        results.groupBy("driver_id", "constructor_id").agg(F.count(F.lit(1)).alias("races"), F.avg("points").alias("points")), "pairs"
    )
    numbers = StringIndexer(inputCol="constructor_id", outputCol="number", handleInvalid="keep").fit(pairs)
    base = len(numbers.labels) + 1  # its place among the inputs, after all teams and NULL
    team = F.struct(F.col("number").cast("int").alias("number"), "races", "points")
    drivers = numbers.transform(pairs).groupBy("driver_id").agg(
        F.sum("races").alias("races"), (F.sum(F.col("races") * F.col("points")) / F.sum("races")).alias("points"),
        F.sort_array(F.collect_list(team)).alias("teams"),
    )
    teams = numbers.transform(pairs.groupBy("constructor_id").agg(F.sum("races").alias("races")))
    inputs = F.udf(lambda places, values: Vectors.sparse(base + 1, places, values), VectorUDT())
    places = F.concat(F.col("teams.number"), F.array(F.lit(base)))
    shares = F.transform("teams", lambda t: t["races"] / F.col("races"))
    alone = inputs(F.array(F.col("number").cast("int")), F.array(F.lit(1.0))).alias("features")

    kept = F.sqrt(penalty / (F.col("races") + penalty))  # of the driver's mean
    rows = drivers.select("*", kept.alias("kept"), F.explode("teams").alias("own"))
    own = F.transform("teams", lambda t: (t["number"] == F.col("own.number")).cast("double") - (1 - F.col("kept")) * t["races"] / F.col("races"))
    observed = rows.select(
        inputs(places, F.concat(own, F.array("kept"))).alias("features"), F.col("own.races").cast("double").alias("weight"),
        (F.col("own.points") - (1 - F.col("kept")) * F.col("points")).alias("points"),
    )
    held_back = teams.select(alone, F.lit(float(penalty)).alias("weight"), F.lit(0.0).alias("points"))
    fit = LinearRegression(
        labelCol="points", weightCol="weight", fitIntercept=False, tol=1e-10, maxIter=1000, predictionCol="fitted",
        solver="normal" if base < DIRECT else "l-bfgs",
    )
    model = fit.fit(materialize(observed.union(held_back), "observed"))
    free = float(model.coefficients[base])
    of_drivers = model.transform(drivers.select("driver_id", "races", "points", inputs(places, F.concat(shares, F.array(F.lit(1.0)))).alias("features")))
    error = F.col("races") * (F.col("points") - F.col("fitted")) / (F.col("races") + penalty)
    effects = of_drivers.select(F.lit("driver").alias("kind"), F.col("driver_id").alias("id"), "races", error.alias("effect")).union(
        model.transform(teams.select("constructor_id", "races", alone)).select(F.lit("team"), "constructor_id", "races", "fitted")
    )
    return effects.select("*", (F.col("effect") + free).alias("expected_points"))

"""The expected finishing order of races that have qualifying but no results yet.

A linear model learns finishing places from what is known before a start: the
race's own qualifying, and the driver's and the team's earlier results.  Drivers
without earlier results are placed by qualifying and their team, or by the middle
of the field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators import timing
from pitwall.operators.linear import product_sums, solve, vector
from pitwall.operators.windows import history
from pitwall.schemas import HISTORY_ORDER, RACE_KEY, RESULT_KEY
from pitwall.storage import materialize

RECENT = 10
# Slower qualifiers count as this many seconds off pole.
LARGEST_GAP = 10.0
INPUTS = ["grid_place", "gap", "driver_recent", "driver_last", "team_recent"]


def coming_races(results: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Races with qualifying but no results."""
    return qualifying.select(*RACE_KEY).distinct().join(results.select(*RACE_KEY).distinct(), RACE_KEY, "left_anti")


def race_entries(qualifying: DataFrame) -> DataFrame:
    """One row per race and driver in qualifying, with the best position and gap to pole and a team."""
    rows = qualifying.select(*RESULT_KEY, "constructor_id", "position").groupBy(*RESULT_KEY).agg(
        F.min("position").alias("qualified"), F.min("constructor_id").alias("constructor_id")
    )
    gaps = timing.gap_to_pole(qualifying).groupBy(*RESULT_KEY).agg(F.min("gap_to_pole").alias("gap"))
    return rows.join(gaps, RESULT_KEY)


def history_entries(results: DataFrame, qualifying: DataFrame) -> DataFrame:
    """One row per race and driver of either table, with what is known of its race and of its team there.

    ``qualified``, ``gap`` (to pole) and ``constructor_id`` are the best and first of
    repeated qualifying rows; ``run`` tells whether the race has results, ``middle`` is the middle of its
    field, and ``places`` sums the team's ``placed`` finishers, marked once per team by ``of_team``.
    Both tables are shuffled by race together, which serves all of this.
    """
    finished = results.select(*RESULT_KEY, F.col("constructor_id").alias("team"), F.col("position").alias("place"), F.lit(True).alias("ran"))
    timed = qualifying.select(*RESULT_KEY, "constructor_id", "position", "q1", "q2", "q3")
    rows = timing.gap_to_pole(timed.unionByName(finished, True), ["constructor_id", "position", "team", "place", "ran"])
    named = " and ".join(f"{c} is not null" for c in RESULT_KEY)
    rows = rows.where(f"ran or ({named})").groupBy(*RESULT_KEY).agg(
        F.min("position").alias("qualified"), F.coalesce(F.max("team"), F.min("constructor_id")).alias("constructor_id"),
        F.min("gap_to_pole").alias("gap"), F.max("place").alias("place"), F.coalesce(F.max("ran"), F.lit(False)).alias("ran"),
    )
    field, team = Window.partitionBy(*RACE_KEY), Window.partitionBy(*RACE_KEY, "constructor_id")
    return rows.withColumns({
        "of_team": F.row_number().over(team.orderBy("driver_id")) == 1, "places": F.sum("place").over(team), "placed": F.count("place").over(team),
        "middle": (F.count(F.lit(1)).over(field) + 1) / 2, "run": F.max("ran").over(field),
    })


def starts(results: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Every entry of a race with its inputs and, if the race was run, its place ``y``.

    History is taken in order of season, round and series.  A team's recent
    places are summed per race first, so that a team with many entries stays small.
    The entries are written once, as the histories of drivers and of teams both read them.
    """
    rows = materialize(history_entries(results, qualifying), "entries")
    before = Window.partitionBy("constructor_id").orderBy(*HISTORY_ORDER).rowsBetween(-RECENT, -1)
    team = F.sum("places").over(before) / F.nullif(F.sum("placed").over(before), F.lit(0))
    teams = rows.where("of_team").select("constructor_id", *RACE_KEY, team.alias("team_recent"))
    earlier = history().rowsBetween(-RECENT, -1)
    rows = rows.drop("of_team", "places", "placed").withColumns({
        "driver_recent": F.avg("place").over(earlier), "driver_last": F.last("place", ignorenulls=True).over(earlier),
    })
    entered = rows.where("qualified is not null or gap is not null or not ran").join(teams, ["constructor_id", *RACE_KEY], "left")
    grid = F.coalesce("qualified", "team_recent", "middle")
    return entered.select(
        *RESULT_KEY, "run", F.col("place").alias("y"), grid.cast("double").alias("grid_place"),
        F.least(F.coalesce("gap", F.lit(LARGEST_GAP)), F.lit(LARGEST_GAP)).alias("gap"),
        F.coalesce("driver_recent", grid).alias("driver_recent"), F.coalesce("driver_last", "driver_recent", grid).alias("driver_last"),
        F.coalesce("team_recent", grid).alias("team_recent"),
    )


def predict_race_order(results: DataFrame, qualifying: DataFrame) -> DataFrame:
    """The expected place of every driver in qualifying of each race without results, and 1..n in that order.

    ``results`` are typed current results.  Repeated qualifying rows count once.
    Before any race was run, the grid decides.
    """
    rows = materialize(starts(results, qualifying), "starts")
    learned = rows.where("run").select(F.lit(0).alias("all"), vector(INPUTS).alias("x"), vector(["y"]).alias("y"))
    sums = product_sums(learned, ["all"])
    weights = solve(sums[0, 0]).tolist() if sums else [0.0, 1.0, *[0.0] * (len(INPUTS) - 1)]
    place = sum((F.col(c) * w for c, w in zip(INPUTS, weights[1:])), F.lit(weights[0]))
    race = Window.partitionBy(*RACE_KEY).orderBy("predicted_position", "driver_id")
    coming = rows.where("not run").select(*RESULT_KEY, F.greatest(place, F.lit(1.0)).alias("predicted_position"))
    return coming.withColumn("predicted_order", F.row_number().over(race))

"""Linking rows at scale: comparing large groups in tiles, and connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.storage import materialize


def tile_groups(rows: DataFrame, keys: list[str], id_column: str, tile_rows: int) -> DataFrame:
    """Deal the rows of each group into tiles, so that every two rows of a group meet in one tile pair.

    Adds ``tile_a`` and ``tile_b`` (``tile_a <= tile_b``) and ``in_a``.  Grouping by
    ``keys``, ``tile_a`` and ``tile_b`` gives tasks of about twice ``tile_rows``
    rows however large a group is; with equal tiles all rows have ``in_a``.
    """
    sizes = rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / tile_rows).cast("int").alias("_tiles"))
    own = F.pmod(F.xxhash64(id_column), F.col("_tiles")).cast("int")
    dealt = rows.join(sizes, keys).withColumn("_own", own)
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)))
    return dealt.withColumns({
        "tile_a": F.least("_own", "_other"), "tile_b": F.greatest("_own", "_other"), "in_a": F.col("_own") <= F.col("_other"),
    }).drop("_tiles", "_own", "_other")


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the sets of each linked pair; ``roots`` names the smallest index of every row's set."""
    while True:
        a, b = roots[left], roots[right]
        apart = a != b
        if not apart.any():
            return roots
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (deeper := roots[roots]).tobytes() != roots.tobytes():
            roots = deeper


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``links`` (``a``, ``b``).

    Each round every node picks its lowest neighbour or itself, and the picked
    nodes form the next, smaller graph.  The order alternates between the ids
    and a hash of them, so that long chains shrink by a constant share as
    well.  Nodes and links never leave the executors, and the tables written
    between rounds survive lost executors.
    """
    links = materialize(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    turn = 0
    while not links.isEmpty():
        rank = (lambda c: F.col(c)) if turn % 2 == 0 else (lambda c, seed=turn: F.xxhash64(F.col(c), F.lit(seed)))
        ends = links.select("a", "b").union(links.select("b", "a")).toDF("node", "near")
        lowest = F.min(F.struct(rank("near").alias("rank"), F.col("near").alias("pick")))
        picks = ends.groupBy("node").agg(lowest.alias("low"))
        own = F.struct(rank("node").alias("rank"), F.col("node").alias("pick"))
        picks = materialize(picks.select("node", F.least("low", own)["pick"].alias("pick")), "picks")
        moved = picks.withColumnRenamed("node", "root")
        labels = materialize(labels.join(moved, "root", "left").select("node", F.coalesce("pick", "root").alias("root")), "labels")
        left = links.join(picks.toDF("a", "pa"), "a").join(picks.toDF("b", "pb"), "b").where("pa <> pb")
        links = materialize(left.select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(), "links")
        turn += 1
    lowest = labels.groupBy("root").agg(F.min("node").alias("component"))
    return labels.join(lowest, "root").select("node", "component")

"""Near-duplicate vectors by quantised tile products with error bounds.

Vectors of one label are compared in tiles.  Each vector is scaled to unit length
and rounded to 8-bit integers, and the length of what rounding lost bounds the
error of every product with it.  Integer products of whole tiles then rule out
nearly all pairs; only pairs that the bound leaves open are computed in double
precision.  A tile reports one row per linked vector, never the pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.groups import connected_components, merge_roots, tile_groups
from pitwall.sources.tables import read_table
from pitwall.storage import materialize

MIN_COSINE = 0.98
TILE_ROWS = 2048
# Rows of a tile multiplied at once.
STRIPE_ROWS = 256
# Products of this many 8-bit pairs sum exactly in single precision.
EXACT_TERMS = 1024


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit rows (held as whole floats), their scales, and the length that rounding lost of each row."""
    scales = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scales[:, None])
    lost = np.linalg.norm(unit - codes * scales[:, None], axis=1)
    return codes.astype(np.float32), scales, lost


def close_pairs(a: np.ndarray, b: np.ndarray, min_cosine: float, same: bool):
    """Yield index arrays of the row pairs of two unit matrices with at least ``min_cosine``.

    With ``same`` both are one matrix, and each pair comes once.
    """
    qa, sa, ea = quantise(a)
    qb, sb, eb = (qa, sa, ea) if same else quantise(b)
    for start in range(0, len(a), STRIPE_ROWS):
        rows = slice(start, start + STRIPE_ROWS)
        products = np.zeros((len(qa[rows]), len(qb)))
        for k in range(0, a.shape[1], EXACT_TERMS):
            products += qa[rows, k : k + EXACT_TERMS] @ qb[:, k : k + EXACT_TERMS].T
        products *= sa[rows, None] * sb
        # |xy - x'y'| <= |x||y - y'| + |y'||x - x'|, where |x| = 1 and |y'| <= 1 + |y - y'|.
        reach = ea[rows, None] * (1 + eb) + eb + 1e-9
        i, j = np.nonzero(products + reach >= min_cosine)
        i += start
        if same:
            i, j = i[i < j], j[i < j]
        for part in range(0, len(i), 1 << 16):
            x, y = i[part : part + (1 << 16)], j[part : part + (1 << 16)]
            near = np.einsum("ij,ij->i", a[x], b[y]) >= min_cosine
            yield x[near], y[near]


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Near duplicates among vectors (``vec_id``, ``embedding``, ``label``) that share a label.

    One row per vector: ``vec_id``, ``n_links`` (other vectors with a cosine of at
    least ``min_cosine``), ``component_id`` (smallest ``vec_id`` reachable over
    links) and ``kept`` (true for that vector).  A NULL label, and a vector that
    is NULL, empty, zero or holds a NULL or non-finite number, links with
    nothing; so do vectors of different length.  Equal vectors are compared
    once.  Repeated rows count as vectors of their own.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", "label")
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("label").isNotNull() & ~odd & F.exists("embedding", lambda x: x != 0)
    distinct = rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    distinct = materialize(distinct, "distinct_vectors")

    def compare(table):
        in_a = table.column("in_a").to_numpy()
        ids, copies = table.column("first").to_numpy(), table.column("copies").to_numpy()
        order = np.lexsort((ids, ~in_a))
        table, ids, copies = table.take(pa.array(order)), ids[order], copies[order]
        values = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        unit = values.reshape(len(ids), -1).astype(np.float64)
        unit /= np.abs(unit).max(axis=1)[:, None]
        unit /= np.linalg.norm(unit, axis=1)[:, None]
        n_a = int(in_a.sum())
        same = table.column("tile_a")[0] == table.column("tile_b")[0]
        roots, links = np.arange(len(ids)), np.zeros(len(ids), dtype=np.int64)
        for i, j in close_pairs(unit[:n_a], unit[:n_a] if same else unit[n_a:], min_cosine, same):
            j = j if same else j + n_a
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            roots = merge_roots(roots, i, j)
        linked = np.flatnonzero(links)
        return pa.table({"first": ids[linked], "root": ids[roots[linked]], "links": links[linked]})

    tiles = tile_groups(distinct.withColumn("width", F.size("embedding")), ["label", "width"], "first", tile_rows)
    found = tiles.groupBy("label", "width", "tile_a", "tile_b").applyInArrow(compare, "first long, root long, links long")
    found = materialize(found, "vector_links")
    component = connected_components(found.select(F.col("first").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    classes = distinct.join(links, "first", "left").join(component.withColumnRenamed("node", "first"), "first", "left")
    classes = classes.select(
        "label", "embedding",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"),
    )
    joined = rows.join(classes, ["label", "embedding"], "left")
    component_id = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component_id.alias("component_id"),
        (F.col("vec_id") == component_id).alias("kept"),
    )


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all stored embeddings."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))

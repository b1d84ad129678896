"""Clusters of vectors around centroids, in exact integer arithmetic.

Every vector keeps its dot product with each centroid in a written table.  A
centroid moves by few components in the later turns, so a turn adds only the
products of the components that changed, and picks the nearest centroid anew
from ``|x|^2 - 2 x.c + |c|^2``.  All numbers are integers: the clusters depend on
neither the order of the rows nor their partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources.tables import read_table
from pitwall.storage import RollingTable

# Larger components could overflow a squared distance of 64 bits.
LARGEST = 1 << 27


def whole_vectors(rows: DataFrame, id_column: str, vector_column: str, components: int, scale: int) -> DataFrame:
    """``id`` and ``vector``, each component times ``scale`` and rounded down.

    Left out are vectors that are NULL, have another length, or hold a NULL or
    non-finite component.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce((F.size(vector) == components) & finite, F.lit(False))
    too_large = F.raise_error(F.lit(f"a component times {scale} is beyond {LARGEST}")).cast("int")
    whole = F.transform(vector, lambda x: F.when(F.abs(x * scale) < LARGEST, F.floor(x * scale).cast("int")).otherwise(too_large))
    return rows.where(sound).select(F.col(id_column).alias("id"), whole.alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose seeded id has the smallest hash, one per cluster; fewer if there are fewer vectors."""
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = vectors.orderBy(rank.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    return np.array([r.vector for r in rows], dtype=np.int64)


def assign(state: DataFrame, moved: np.ndarray, centroids: np.ndarray) -> DataFrame:
    """Add each centroid's moved components to the stored dot products, then pick the nearest centroid.

    Of equally near centroids the one with the smallest number is taken.
    """
    steps = [(k, np.flatnonzero(change), change[change != 0]) for k, change in enumerate(moved) if change.any()]
    lengths = (centroids**2).sum(axis=1)
    clusters, components = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").flatten().to_numpy().reshape(-1, components).astype(np.int64)
            dots = batch.column("dots").flatten().to_numpy().reshape(-1, clusters).copy()
            for k, where, change in steps:
                dots[:, k] += vectors[:, where] @ change
            distances = (vectors**2).sum(axis=1)[:, None] - 2 * dots + lengths
            nearest = distances.argmin(axis=1)
            starts = pa.array(np.arange(0, dots.size + 1, clusters, dtype=np.int32))
            yield pa.record_batch({
                "id": batch.column("id"), "vector": batch.column("vector"),
                "dots": pa.ListArray.from_arrays(starts, pa.array(dots.ravel())),
                "cluster": pa.array(nearest.astype(np.int32)),
                "distance": pa.array(distances[np.arange(len(nearest)), nearest]),
            })

    kind = state.schema["id"].dataType.simpleString()
    schema = f"id {kind}, vector array<int>, dots array<bigint>, cluster int, distance bigint"
    return state.select("id", "vector", "dots").mapInArrow(run, schema)


def cluster_vectors(
    rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
    components: int = 64, scale: int = 1024, clusters: int = 8, rounds: int = 10, seed: int = 3,
) -> DataFrame:
    """The cluster of every sound vector after ``rounds`` moves of the centroids.

    Returns the id column, ``cluster``, ``distance`` (squared, in scaled units),
    ``cluster_inertia`` and ``inertia`` (the distances summed over the cluster and
    over all vectors) and ``centroid``.  A centroid moves to the mean of its
    vectors, rounded down; one without vectors stays.  The turns end early when no
    centroid moves, as all later ones would be alike.

    Vectors that ``whole_vectors`` leaves out have no row; repeated rows count
    each and get a row each, a NULL id too.  Without vectors the result is empty.
    Other columns are not read.  Components of 131072 or more stop the job.
    """
    spark = rows.sparkSession
    vectors = whole_vectors(rows, id_column, vector_column, components, scale)
    centroids = first_centroids(vectors, clusters, seed)
    if not len(centroids):
        kind = vectors.schema["id"].dataType.simpleString()
        columns = "cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid array<bigint>"
        return spark.createDataFrame([], f"`{id_column}` {kind}, {columns}")
    table = RollingTable(spark, "clusters")
    state = vectors.withColumn("dots", F.array_repeat(F.lit(0).cast("bigint"), len(centroids)))
    moved = centroids
    sums = [F.sum(F.get("vector", F.lit(i))).alias(f"sum_{i}") for i in range(components)]
    for turn in range(rounds + 1):
        state = table.replace(assign(state, moved, centroids))
        totals = state.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.sum("distance").alias("inertia"), *sums).collect()
        means = centroids.copy()
        for t in totals:
            means[t.cluster] = [t[f"sum_{i}"] // t.n for i in range(components)]
        moved = means - centroids
        if turn == rounds or not moved.any():
            break
        centroids = means
    inertia = dict.fromkeys(range(len(centroids)), 0) | {t.cluster: t.inertia for t in totals}
    per_cluster = F.array(*[
        F.struct(F.lit(inertia[k]).cast("bigint").alias("inertia"), F.lit(c.tolist()).cast("array<bigint>").alias("centroid"))
        for k, c in enumerate(centroids)
    ])
    own = F.get(per_cluster, F.col("cluster"))
    return state.select(
        F.col("id").alias(id_column), "cluster", "distance", own["inertia"].alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"), own["centroid"].alias("centroid"),
    )


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all stored embeddings; each centroid is told by a checksum of its components."""
    found = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    checksum = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", checksum).drop("centroid")

"""Landing streams.

Each job reads newly landed files with a declared schema, does its work on every
batch and appends to a Parquet sink.  A query stopped at any point and restarted
from its checkpoint neither loses nor repeats rows.  ``availableNow`` processes
what has landed and stops, so the same code serves scheduled and continuous runs.

Feed payloads are often fetched twice.  A stored table lists the payloads seen and
the batch that brought each first, so the stream itself keeps no state, and a batch
that runs again after a failure finds the same payloads new.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pitwall.operators.cleaning import coerce_results
from pitwall.sources import feed
from pitwall.sources.merged import MergedTable


def read_landed(spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over Parquet files landing at ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def write_landed(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    partition_by: list[str] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet sink with its own checkpoint."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start(sink)


def land_rows(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    sink: str,
    checkpoint: str,
    partition_by: list[str] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Land rows unchanged (copies and late rows stay) into a partitioned Parquet sink."""
    return write_landed(read_landed(spark, source, schema), sink, checkpoint, partition_by, available_now)


SEEN_PAYLOADS = T.StructType(
    [T.StructField("payload", T.StringType()), T.StructField("season", T.IntegerType()), T.StructField("batch", T.LongType())]
)


def seen_payloads(spark: SparkSession, path: str) -> MergedTable:
    """The payloads seen, each with its first batch, in one part per season."""
    first = lambda rows: rows.groupBy("payload", "season").agg(F.min("batch").alias("batch"))
    return MergedTable(spark, path, SEEN_PAYLOADS, F.col("season"), first)


def new_payloads(valid: DataFrame, seen: MergedTable, batch_id: int) -> DataFrame:
    """One payload of each distinct (series, season, round, body) that no earlier batch had."""
    request = F.struct("series", "season", "round", F.sha2("body", 256).alias("body"))
    valid = valid.withColumn("payload", F.sha2(F.to_json(request), 256))
    known = seen.merge(valid.select("payload", "season", F.lit(batch_id).alias("batch")))
    return valid.dropDuplicates(["payload"]).join(known.where(F.col("batch") == batch_id).select("payload"), "payload", "left_semi")


def stream_feed_payloads(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    sink: str,
    quarantine_sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Flatten results payloads as they land; invalid payloads go to the quarantine sink.

    Each distinct (series, season, round, body) of a valid payload contributes
    its rows once, whichever batch it arrives in.  Both sinks get a folder per batch.
    """
    seen = seen_payloads(spark, f"{checkpoint}/seen")

    def land(batch: DataFrame, batch_id: int) -> None:
        judged = feed.judge_payloads(batch, "results").persist(StorageLevel.DISK_ONLY)
        try:
            fresh = new_payloads(judged.where(F.col("reason").isNull()), seen, batch_id)
            rows = coerce_results(feed.results_as_landed(feed.parse_bodies(fresh)), keep_ingested_at=False)
            rows.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
            feed.quarantine(judged).write.mode("overwrite").parquet(f"{quarantine_sink}/batch={batch_id}")
        finally:
            judged.unpersist()

    return [for_each_batch(read_landed(spark, source, schema, max_files_per_trigger), land, f"{checkpoint}/stream", available_now)]


def for_each_batch(
    stream: DataFrame, work: Callable[[DataFrame, int], None], checkpoint: str,
    available_now: bool = True, processing_time: str = "1 minute",
) -> StreamingQuery:
    """Run ``work`` on every batch; after a failure a batch runs again under the same number."""
    writer = stream.writeStream.foreachBatch(work).option("checkpointLocation", checkpoint)
    return writer.trigger(**({"availableNow": True} if available_now else {"processingTime": processing_time})).start()


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


# DuckDB statements of what the landed sinks hold once everything has landed, used to test them.

STREAM_FEED_PAYLOADS_SQL = feed.INGEST_RACE_RESULTS_SQL.replace(
    "SELECT DISTINCT series, season, round, body FROM p QUALIFY fetched_at = max(fetched_at) OVER "
    "(PARTITION BY series, season, round)",
    "SELECT DISTINCT series, season, round, body FROM p",
)
STREAM_CAR_SAMPLES_SQL = "SELECT * FROM car_samples"
STREAM_NEWS_REFRESH_SQL = "SELECT * FROM news_articles"

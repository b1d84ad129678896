"""Shuffles of stored tables are sized by what is read."""

from __future__ import annotations

from pitwall import storage


def test_shuffles_get_partitions_by_the_size_of_the_input(spark, monkeypatch):
    usual = int(spark.conf.get(storage.PARTITIONS))
    stored = storage.materialize(spark.range(10_000).selectExpr("id", "uuid() AS word"), "words")
    size = storage.stored_bytes(stored)
    assert size > 100_000
    with storage.partitions_by_size(stored):
        assert int(spark.conf.get(storage.PARTITIONS)) == usual
    monkeypatch.setattr(storage, "PARTITION_BYTES", size // (4 * usual))
    with storage.partitions_by_size(stored.groupBy("word").count()):
        assert int(spark.conf.get(storage.PARTITIONS)) >= 4 * usual
    assert int(spark.conf.get(storage.PARTITIONS)) == usual


def test_small_partitions_are_joined_only_up_to_a_fixed_size(spark):
    usual = spark.conf.get(storage.JOINED)
    stored = storage.materialize(spark.range(10), "numbers")
    with storage.partitions_by_size(stored):
        assert int(spark.conf.get(storage.JOINED)) == storage.JOINED_BYTES
    assert spark.conf.get(storage.JOINED) == usual
    assert [storage._size(s) for s in ("67108864b", "64MB", "16k", "7")] == [64 << 20, 64 << 20, 16 << 10, 7]


def test_one_task_scans_only_a_fixed_size(spark):
    usual = spark.conf.get(storage.SCANNED)
    stored = storage.materialize(spark.range(10), "numbers")
    with storage.partitions_by_size(stored):
        assert storage._size(spark.conf.get(storage.SCANNED)) == storage.SCANNED_BYTES < storage._size(usual)
    assert spark.conf.get(storage.SCANNED) == usual

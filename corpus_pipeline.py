"""From raw documents to packed training sequences, one written table per stage.

Each stage takes ``(spark, docs, sf_dir)``: the documents that the stage before
kept, and the folder of stored tables.  All but the last return documents with
the columns of the stored table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import near_duplicates, packing, quality_model, quality_rules, repeated_passages
from pitwall.sources.tables import read_table
from pitwall.storage import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    return quality_rules.filter_documents(docs)


def apply_quality_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the classifier, learnt from the stored labels, takes for poor.

    It learns from the stored documents, as most poor ones are gone from ``docs``.
    """
    described = quality_model.describe(read_table(spark, sf_dir, "documents"))
    model = quality_model.train(described, read_table(spark, sf_dir, "labels"))
    return quality_model.filter_documents(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate class, of the smallest ``doc_id``; a NULL ``doc_id`` comes last.

    Rows are told apart by ``doc_id`` and text together, so documents without an
    id stay apart, and of rows that repeat both one is left.
    """
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("doc_id", "text").alias("row_key"))
    texts = rows.select(F.col("row_key").alias("doc_id"), "row.text")
    classes = near_duplicates.duplicate_classes(texts).toDF("row_key", "class_id", "first")
    members = rows.select("row_key", "doc_id").distinct().join(classes.select("row_key", "class_id").distinct(), "row_key")
    lowest = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("lowest")
    kept = members.groupBy("class_id").agg(lowest).select("lowest.row_key")
    # Of documents whose keys are equal by chance, all stay.
    rows = rows.join(kept.hint("merge"), "row_key", "left_semi").dropDuplicates(["row_key", "doc_id"])
    return rows.select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents left without a word go."""
    kept = repeated_passages.remove_repeats(docs)
    changed = F.col("n_removed") > 0
    text = F.when(changed, F.col("kept_text")).otherwise(F.col("text"))
    kept = kept.where((F.col("n_removed") < F.col("n_words")) | ~changed).withColumn("text", text)
    if "n_chars" in docs.columns:
        length = F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
        kept = kept.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_model", apply_quality_model),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)

"""Quality classifier: random Fourier features, ridge regression, isotonic calibration.

A text becomes a short vector of statistics over its whole length.  Cosines of
random projections of that vector approximate a Gaussian kernel, so a linear
ridge fit on them acts as a kernel machine.  Each partition adds up its share of
the normal equations; only these sums, whose size is fixed by the number of
features, reach the driver.  An isotonic step then turns scores into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.quality_rules import LOWER, SYMBOLS, UPPER
from pitwall.llm.textblock import TextBlock, text_blocks
from pitwall.sources.tables import read_table
from pitwall.storage import materialize

STATISTICS = (
    "log_words", "mean_word", "symbols", "capitals", "digits", "stops", "commas", "shouts", "dup_lines",
    "repeats", "stutter", "distinct", "non_ascii", "words_per_line",
)
N_FEATURES = 256
# Calibration bins: the resolution of a score, and the bound on what the driver gathers.
BINS = 1000
# Labelled rows to learn from; of more, an even share is taken by a hash of the row.
TRAINING_ROWS = 500_000
TRAINING_PARTS = 16


def statistics(block: TextBlock) -> np.ndarray:
    """One row of ``STATISTICS`` per text; an empty text gives zeros."""
    words = np.maximum(block.n_words, 1)
    size = np.maximum(np.diff(block.offsets), 1)
    of, codes = block.word_text, block.word_hashes
    stutter = np.flatnonzero((codes[1:] == codes[:-1]) & (of[1:] == of[:-1])) + 1
    lines = np.maximum(np.bincount(block.lines[0], minlength=block.n), 1)
    upper, lower = block.count_bytes(UPPER), block.count_bytes(LOWER)
    keys = np.unique(np.stack([of.astype(np.uint64), codes]), axis=1)[0].astype(np.int64) if len(of) else of
    return np.stack([
        np.log1p(block.n_words) / 5,
        np.minimum(block.word_chars / words, 30) / 5,
        np.minimum(block.count_bytes(SYMBOLS) / words, 2),
        upper / np.maximum(upper + lower, 1),
        np.minimum(block.count_bytes(b"0123456789") / size, 0.1) * 5,
        np.minimum(block.count_bytes(b".") / words, 1) * 2,
        np.minimum(block.count_bytes(b",") / words, 1) * 2,
        np.minimum(block.count_bytes(b"!?") / words, 2),
        block.n_dup_lines / lines,
        block.n_repeat_words() / words,
        np.bincount(of[stutter], minlength=block.n) / words,
        np.bincount(keys, minlength=block.n) / words,
        block.per_text(block.buf > 127) / size,
        np.log1p(words / lines) / 3,
    ], axis=1)


def describe(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The id and ``stats``, the statistics of the whole text, per document; NULL texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, block in text_blocks(batch):
                rows = statistics(block).astype(np.float32)
                stats = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))
                yield pa.RecordBatch.from_arrays([part.column(0), stats], ["id", "stats"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, "text").mapInArrow(run, f"id {kind}, stats array<float>").withColumnRenamed("id", id_column)


@dataclass(frozen=True)
class QualityModel:
    """Projection, ridge weights and calibration steps; a few hundred kilobytes at most."""

    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        waves = np.cos(stats.astype(np.float64) @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(self.features(stats) @ self.weights, 0, 1)

    def score(self, stats: np.ndarray) -> np.ndarray:
        return self.steps[np.rint(self.raw(stats) * (len(self.steps) - 1)).astype(int)]


def _stats_matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    lists = batch.column(batch.schema.get_field_index(column))
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted non-decreasing fit by pooling adjacent violators; bins of weight 0 are filled in between."""
    blocks: list[list[float]] = []
    for i in np.flatnonzero(weights > 0):
        blocks.append([values[i] * weights[i], weights[i], i])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, weight, last = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + weight, last]
    if not blocks:
        return np.linspace(0, 1, len(values))
    known, level, start = np.flatnonzero(weights > 0), [], 0
    for total, weight, last in blocks:
        end = int(np.searchsorted(known, last)) + 1
        level += [total / weight] * (end - start)
        start = end
    return np.interp(np.arange(len(values)), known, level)


def fit(
    labelled: DataFrame,
    n_features: int = N_FEATURES,
    width: float = 0.6,
    ridge: float = 1e-3,
    seed: int = 7,
    training_rows: int = TRAINING_ROWS,
) -> QualityModel:
    """Fit on rows with ``stats`` and a 0/1 ``label``; rows with a NULL label are left out.

    Both classes get the same total weight in the ridge fit.  Without any
    labelled row every text scores 1, so that a filter built on it keeps all.
    """
    rng = np.random.default_rng(seed)
    directions = rng.normal(size=(len(STATISTICS), n_features)) / width
    phases = rng.uniform(0, 2 * np.pi, n_features)
    blank = QualityModel(directions, phases, np.zeros(n_features + 1), np.linspace(0, 1, BINS + 1))
    rows = labelled.where("label is not null and stats is not null").select("stats", F.col("label").cast("int").alias("label"))
    share = training_rows / max(rows.count(), 1)
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64("stats"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = rows.repartition(TRAINING_PARTS)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            x, y = blank.features(_stats_matrix(batch, "stats")), batch.column(1).to_numpy(zero_copy_only=False)
            for label in np.unique(y):
                own = x[y == label]
                total[int(label)] = total.get(int(label), 0) + np.column_stack([own.T @ own, own.sum(axis=0)])
        for label, matrix in total.items():
            yield pa.record_batch({"label": pa.array([label], pa.int32()), "cell": pa.array([0], pa.int32()), "sums": [matrix.ravel()]})

    def add(key, table):
        whole = sum(np.asarray(x) for x in table.column("sums").to_numpy())
        return pa.table({"label": pa.array([key[0].as_py()], pa.int32()), "cell": pa.array([0], pa.int32()), "sums": [whole]})

    kind = "label int, cell int, sums array<double>"
    parts = rows.mapInArrow(sums, kind)
    totals = {r.label: np.array(r.sums).reshape(n_features + 1, -1) for r in parts.groupBy("label").applyInArrow(add, kind).collect()}
    if not totals:
        return QualityModel(directions, phases, blank.weights, np.ones(BINS + 1))
    gram = sum(m[:, :-1] / m[-1, -1] for m in totals.values())
    target = totals[1][:, -1] / totals[1][-1, -1] if 1 in totals else np.zeros(n_features + 1)
    weights = np.linalg.solve(gram + ridge * np.eye(len(gram)), target)
    raw = QualityModel(directions, phases, weights, blank.steps)

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = np.rint(raw.raw(_stats_matrix(batch, "stats")) * BINS).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(value), batch.column(1)], ["bin", "label"])

    binned = rows.mapInArrow(bins, "bin int, label int").groupBy("bin").agg(F.avg("label"), F.count("label")).collect()
    mean, count = np.zeros(BINS + 1), np.zeros(BINS + 1)
    for b, m, n in binned:
        mean[b], count[b] = m, n
    return QualityModel(directions, phases, weights, isotonic(mean, count))


def score(described: DataFrame, model: QualityModel, id_column: str = "doc_id") -> DataFrame:
    """The id and ``score``, the calibrated probability of good quality, per row of ``describe``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(_stats_matrix(batch, "stats")))], ["id", "score"])

    kind = described.schema[id_column].dataType.simpleString()
    return described.select(id_column, "stats").mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_column)


def held_out(doc_id: Column) -> Column:
    """Documents kept out of training, a third by checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def train(described: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the labelled documents that are not held out."""
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return fit(materialize(described.join(known, "doc_id").select("stats", "label"), "quality_training"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every stored document, learnt from ``labels`` without the held-out third.

    Columns: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1
    from a score of 0.5).
    """
    described = materialize(describe(read_table(spark, data_dir, "documents")), "document_statistics")
    model = train(described, read_table(spark, data_dir, "labels"))
    scored = score(described, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def filter_documents(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """The documents whose score reaches ``threshold``, with all their columns, judged where they are read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, block in text_blocks(batch):
                yield part.filter(pa.array(model.score(statistics(block).astype(np.float32)) >= threshold))

    return docs.mapInArrow(run, docs.schema)

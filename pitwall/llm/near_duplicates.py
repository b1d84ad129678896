"""Near-duplicate documents by weighted sampling over TF-IDF word shingles.

A document is the set of its five-word shingles, each weighted by how often the
document has it and how rare it is in the corpus.  Improved consistent weighted
sampling draws shingles such that two documents draw the same one with a
probability equal to their weighted Jaccard similarity.  Documents that agree on
all draws of a band share a bucket.  Each document of a bucket is compared with
the bucket's first one by exact similarity, which settles large groups of copies
at once.  Those that do not link to the first one are all compared with each
other.  One minus the similarity is a metric, so they link to a neighbour of the
first one only if they are not far from the first one themselves; the documents
in that range are compared with the neighbours.  Links then join into classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.groups import connected_components, merge_roots, tile_groups
from pitwall.llm.textblock import TextBlock, mix, slices, text_blocks
from pitwall.sources.tables import read_table
from pitwall.storage import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Single-precision weights leave a similarity this close to its true value.
ROUNDING = 1e-6
BANDS, ROWS = 16, 3
# Document frequencies are counted in this many slots, so their size never grows with the corpus.
SLOTS = 1 << 20
# Random draws are shared by shingles of equal slot here; within one text few meet.
DRAWS = 1 << 15
TILE_ROWS = 1024


def sequence_codes(block: TextBlock, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts that have words, and a fingerprint of each one's word sequence."""
    full = np.flatnonzero(block.n_words)
    if not len(full):
        return full, np.zeros(0, np.uint64)
    place = np.arange(len(block.word_text)) - block.first_word[block.word_text]
    codes = mix(block.word_hashes + mix(place.astype(np.uint64) + np.uint64(seed)))
    return full, np.add.reduceat(codes, block.first_word[full])


def shingles(block: TextBlock, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, fingerprint and count of each distinct shingle; a shorter text is one shingle."""
    starts, codes = block.windows(size)
    of = block.word_text[starts]
    full, whole = sequence_codes(block, 1)
    short = block.n_words[full] < size
    of, codes = np.concatenate([of, full[short]]), np.concatenate([codes, whole[short]])
    order = np.lexsort((codes, of))
    of, codes = of[order], codes[order]
    new = np.concatenate([[True], (of[1:] != of[:-1]) | (codes[1:] != codes[:-1])]) if len(of) else np.zeros(0, bool)
    at = np.flatnonzero(new)
    return of[at], codes[at], np.diff(np.append(at, len(of)))


def rarity(docs: DataFrame) -> np.ndarray:
    """Weight of the shingles of each slot: 2 up to a frequency of the square root of the corpus, 1 if in every text.

    All texts are counted, and a slot's usual share of chance hits is taken
    off.  In between, the weight falls with the logarithm of the frequency.
    Copies among fewer texts than the square root do not weigh down what they
    share.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            for _, block in text_blocks(batch):
                total += np.bincount((shingles(block)[1] & np.uint64(SLOTS - 1)).astype(np.int64), minlength=SLOTS)
        slot = np.flatnonzero(total)
        for i in range(0, len(slot), 100_000):
            part = slot[i : i + 100_000]
            yield pa.record_batch({"slot": pa.array(part, pa.int32()), "n": pa.array(total[part])})

    n_docs = max(docs.count(), 2)
    counts = docs.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(SLOTS)
    total[counts.column("slot").to_numpy()] = counts.column("n").to_numpy()
    found = np.clip(total - np.median(total), np.sqrt(n_docs), n_docs)
    return (3 - 2 * np.log(found) / np.log(n_docs)).astype(np.float32)


class Sampler:
    """Improved consistent weighted sampling with ``n`` draws per text."""

    def __init__(self, n: int = BANDS * ROWS, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.n = n
        self.r = rng.gamma(2, 1, (DRAWS, n)).astype(np.float32)
        self.beta = rng.random((DRAWS, n), dtype=np.float32)
        self.c = np.log(rng.gamma(2, 1, (DRAWS, n))).astype(np.float32) - self.r

    def draw(self, of: np.ndarray, codes: np.ndarray, weights: np.ndarray, n_texts: int) -> np.ndarray:
        """One 32-bit name per text and draw; texts without shingles get the largest."""
        best = np.full((n_texts, self.n), np.iinfo(np.int64).max)
        logs = np.log(weights).astype(np.float32)[:, None]
        for start in range(0, len(of), 8192):
            part = slice(start, start + 8192)
            at = (codes[part] >> np.uint64(40)).astype(np.int64) & (DRAWS - 1)
            r, beta = self.r[at], self.beta[at]
            step = np.floor(logs[part] / r + beta)
            level = (self.c[at] - r * (step - beta)).view(np.int32)
            # Whole numbers in the order of the floats, with the drawn shingle's name below them.
            level ^= (level >> 31) & np.int32(0x7FFFFFFF)
            name = (codes[part].astype(np.uint32)[:, None] + step.astype(np.int32).view(np.uint32) * np.uint32(0x9E3779B1))
            keys = (level.astype(np.int64) << 32) | name
            first = np.flatnonzero(np.concatenate([[True], of[part][1:] != of[part][:-1]]))
            texts = of[part][first]
            best[texts] = np.minimum(best[texts], np.minimum.reduceat(keys, first, axis=0))
        return best.astype(np.uint32)


def sign(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id``, ``words`` (fingerprint of the word sequence) and ``bands``; texts without words are left out."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.tobytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rare, sampler = np.frombuffer(shared.value, dtype=np.float32), Sampler()
        for batch in batches:
            for part, block in text_blocks(batch):
                full = np.flatnonzero(block.n_words)
                if not len(full):
                    continue
                of, codes, counts = shingles(block)
                names = sampler.draw(of, codes, counts * rare[codes & np.uint64(SLOTS - 1)], block.n)[full]
                bands = np.zeros((len(full), BANDS), dtype=np.uint64)
                for row in range(ROWS):
                    bands = mix(bands + names[:, row::ROWS] + np.arange(1, BANDS + 1, dtype=np.uint64))
                words = np.stack([sequence_codes(block, seed)[1] for seed in (2, 3)], axis=1).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(full)),
                        pa.array([words[i : i + 16] for i in range(0, len(words), 16)], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1) * BANDS, pa.int32()), pa.array(bands.ravel().view(np.int64))),
                    ],
                    ["doc_id", "words", "bands"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, words binary, bands array<long>")


def elements(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``items``, the sorted 32-bit names of all shingles, a repeated one under several names.

    The low bits of a name are the slot of its weight.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, block in text_blocks(batch):
                of, codes, counts = shingles(block)
                turn = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                of, codes = np.repeat(of, counts), np.repeat(codes, counts)
                high = mix(codes + turn.astype(np.uint64)) >> np.uint64(52)
                keys = np.unique(of.astype(np.uint64) << np.uint64(32) | high << np.uint64(20) | codes & np.uint64(SLOTS - 1))
                bounds = np.searchsorted(keys, np.arange(block.n + 1, dtype=np.uint64) << np.uint64(32)).tolist()
                items = keys.astype("<u4")
                values = pa.array([items[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), values], ["doc_id", "items"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, items binary")


def _keys(values: list[bytes]) -> np.ndarray:
    """Names of several texts as one sorted array, each under its text's index."""
    of = np.repeat(np.arange(len(values), dtype=np.int64), [len(v) // 4 for v in values])
    return of << 32 | np.frombuffer(b"".join(values), dtype="<u4").astype(np.int64)


def similarities(left: list[bytes], right: list[bytes], rare: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts, from their ``items``."""
    a, b = _keys(left), _keys(right)
    total = lambda keys: np.bincount(keys >> 32, weights=rare[keys & (SLOTS - 1)], minlength=len(left))
    both = total(a[np.isin(a, b, assume_unique=True)])
    return both / np.maximum(total(a) + total(b) - both, 1e-9)


def compare_pairs(pairs: DataFrame, items: DataFrame, weights: np.ndarray) -> DataFrame:
    """``a``, ``b`` and their exact ``similarity``."""
    shared = pairs.sparkSession.sparkContext.broadcast(weights.tobytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rare = np.frombuffer(shared.value, dtype=np.float32)
        for batch in batches:
            sizes = np.array([len(x.as_buffer() or b"") for x in batch.column(2)], dtype=np.int64) + 1
            for start, end in slices(sizes):
                part = batch.slice(start, end - start)
                found = similarities(part.column(2).to_pylist(), part.column(3).to_pylist(), rare)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(found)], ["a", "b", "similarity"])

    both = pairs.join(items.toDF("a", "items_a"), "a").join(items.toDF("b", "items_b"), "b")
    return both.select("a", "b", "items_a", "items_b").mapInArrow(run, "a long, b long, similarity double")


def link_families(families: DataFrame, weights: np.ndarray, min_similarity: float) -> DataFrame:
    """Links within each family (``family``, ``doc_id``, ``items``) that join its similar documents.

    Every two documents of a family are compared; ``a`` and ``b`` link each
    document to one it is joined with, not to all.
    """
    shared = families.sparkSession.sparkContext.broadcast(weights.tobytes())

    def compare(table):
        rare = np.frombuffer(shared.value, dtype=np.float32)
        keys = _keys(table.column("items").to_pylist())
        ids, in_a = table.column("doc_id").to_numpy(), table.column("in_a").to_numpy()
        same = table.column("tile_a")[0] == table.column("tile_b")[0]
        names, column = np.unique(keys & 0xFFFFFFFF, return_inverse=True)
        # A name in one document alone adds to no intersection.
        useful = np.bincount(column)[column] > 1
        total = np.bincount(keys >> 32, weights=rare[keys & (SLOTS - 1)], minlength=len(ids))
        row, column = (keys >> 32)[useful], np.unique(column[useful], return_inverse=True)[1]
        weight = np.sqrt(rare[keys[useful] & (SLOTS - 1)])
        left, right = np.flatnonzero(in_a), np.arange(len(ids)) if same else np.flatnonzero(~in_a)
        both = np.zeros((len(left), len(right)), dtype=np.float32)
        order = np.argsort(column, kind="stable")
        row, column, weight = row[order], column[order], weight[order]
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
            a, b = np.searchsorted(column, [start, start + 2048])
            dense = np.zeros((len(ids), 2048), dtype=np.float32)
            dense[row[a:b], column[a:b] - start] = weight[a:b]
            both += dense[left] @ dense[right].T
        near = both >= min_similarity * (total[left][:, None] + total[right] - both) - 1e-3
        i, j = np.nonzero(near)
        roots = merge_roots(np.arange(len(ids)), left[i], right[j])
        joined = np.flatnonzero(roots != np.arange(len(ids)))
        return pa.table({"a": ids[joined], "b": ids[roots[joined]]})

    tiles = tile_groups(families, ["family"], "doc_id", TILE_ROWS)
    return tiles.groupBy("family", "tile_a", "tile_b").applyInArrow(compare, "a long, b long")


def duplicate_classes(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``doc_id``, ``class_id`` (smallest document reachable over links) and ``kept`` per document.

    Texts of equal words are copies; texts link from a weighted Jaccard
    similarity of ``min_similarity``.  Texts without words (NULL, empty,
    white space) link with nothing.  Rows that share a ``doc_id`` get the same
    class.  Only ``doc_id`` and ``text`` are read.
    """
    min_similarity -= ROUNDING
    weights = rarity(docs)
    signed = materialize(sign(docs, weights), "signatures")
    firsts = signed.groupBy("words").agg(F.min("doc_id").alias("first"))
    copies = materialize(signed.select("doc_id", "words").join(firsts, "words").select("doc_id", "first"), "copies")

    distinct = signed.join(copies.where("doc_id = first").select("doc_id").distinct(), "doc_id")
    filed = distinct.select("doc_id", F.explode("bands").alias("band"))
    led = filed.groupBy("band").agg(F.min("doc_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    followers = materialize(filed.join(led, "band").where("doc_id <> b").select("band", F.col("doc_id").alias("a"), "b"), "followers")
    pairs = materialize(followers.select("a", "b").distinct(), "candidates")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # The wanted ids grow with the corpus, so they are merged with the texts, never broadcast.
    items = materialize(elements(docs.select("doc_id", "text").join(wanted.hint("merge"), "doc_id")), "shingles")

    # Two texts within reach of each other lie at most twice that far from a third one beside either.
    compared = materialize(compare_pairs(pairs, items, weights).where(F.col("similarity") >= 2 * min_similarity - 1), "compared")
    links = compared.where(F.col("similarity") >= min_similarity).select("a", "b")
    reach = compared.groupBy(F.col("b").alias("family")).agg(F.min("similarity").alias("low"), F.max("similarity").alias("high"))
    mixed = reach.where((F.col("low") < min_similarity) & (F.col("high") >= min_similarity))
    near = compared.select(F.col("b").alias("family"), F.col("a").alias("doc_id")).join(mixed, "family", "left_semi")
    rest = followers.join(links, ["a", "b"], "left_anti").select(F.col("band").alias("family"), F.col("a").alias("doc_id"))
    several = rest.groupBy("family").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = materialize(near.union(rest.join(several, "family", "left_semi")), "families")
    more = link_families(members.join(items, "doc_id"), weights, min_similarity)
    classes = connected_components(links.union(more))

    labelled = copies.distinct().join(classes.withColumnRenamed("node", "first"), "first", "left")
    labelled = labelled.groupBy("doc_id").agg(F.min(F.coalesce("component", "first")).alias("class_id"))
    joined = docs.select(F.col("doc_id").cast("long")).join(labelled, "doc_id", "left")
    class_id = F.coalesce("class_id", "doc_id")
    return joined.select("doc_id", class_id.alias("class_id"), (class_id == F.col("doc_id")).alias("kept"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every stored document."""
    return duplicate_classes(read_table(spark, data_dir, "documents"))

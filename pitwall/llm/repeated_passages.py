"""Removal of passages that an earlier document already has.

The suffixes of all documents (a suffix starts at every word) form a tree whose
node at depth 13 holds the suffixes that agree in 13 words; a node reached from
several documents is a repeat.  No tree is built: fingerprints of words stand for
its nodes at two depths.  They are dealt into groups whose number follows from the
size of the texts, and a task compares one group after the other, so its memory
does not depend on the input or on the number of shuffle partitions:

* Depth 5: each 13-word stretch is filed under one of its five-word prefixes,
  chosen by content, so equal stretches choose alike.  Nodes of one document
  cannot lead to a repeat and are cut off here; that is nearly all of them.
* Depth 13: only suffixes below the remaining nodes go on.  Each node finds its
  smallest document, and the others lose the words.

Nodes are named by fingerprints of their words (64 bits at depth 5, where a
mistake only costs work, 96 bits at depth 13).  Suffixes that meet within a task
are settled there, so a passage found in a third of all documents sends a few
rows per task, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.textblock import TextBlock, mix, ngram_hashes, text_blocks
from pitwall.sources.tables import read_table

DEPTH = 13
PREFIX = 5
# Words gathered before their nodes are settled and sent on.
CHUNK_WORDS = 3_000_000
# Bytes of text whose nodes make up one group.
GROUP_BYTES = 1 << 25
# Small groups are compared together until they reach this many bytes.
TOGETHER_BYTES = 1 << 26


def _ids(part: pa.RecordBatch, column: str) -> np.ndarray:
    return part.column(part.schema.get_field_index(column)).to_numpy(zero_copy_only=False).astype(np.int64)


def prefix_nodes(block: TextBlock, depth: int = DEPTH, prefix: int = PREFIX) -> tuple[np.ndarray, np.ndarray]:
    """Start of every stretch of ``depth`` words, and the prefix node it is filed under.

    The node is the lowest fingerprint among the prefixes inside the stretch.
    """
    of = block.word_text
    m = len(of) - depth + 1
    if m <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = ngram_hashes(block.word_hashes, prefix)
    lowest = grams[:m].copy()
    for i in range(1, depth - prefix + 1):
        np.minimum(lowest, grams[i : i + m], out=lowest)
    starts = np.flatnonzero(of[:m] == of[depth - 1 :])
    return starts, lowest[starts]


def _pack(nodes: np.ndarray, columns: dict[str, np.ndarray], parts: int) -> pa.RecordBatch:
    """One row per group of nodes, each column as the bytes of its values."""
    part = ((nodes >> np.uint64(20)) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order])) + 1
    bounds = [0, *cuts.tolist(), len(order)] if len(order) else [0]
    rows = list(zip(bounds[:-1], bounds[1:]))
    packed = {"part": pa.array(part[order][bounds[:-1]], pa.int32())}
    for name, values in {"nodes": nodes, **columns}.items():
        values = values[order]
        packed[name] = pa.array([values[a:b].tobytes() for a, b in rows], pa.binary())
    return pa.record_batch(packed)


def _by_group(packed: DataFrame) -> DataFrame:
    """Bring each group of packed rows together, one group after the other."""
    return packed.repartition("part").sortWithinPartitions("part")


def _unpack(batches: Iterator[pa.RecordBatch], kinds: dict[str, type], together: int = TOGETHER_BYTES) -> Iterator[dict[str, np.ndarray]]:
    """The values of whole groups, which come sorted by ``part``; small groups are joined up to ``together`` bytes."""
    found: dict[str, list[bytes]] = {name: [] for name in kinds}
    size, last = 0, None

    def joined() -> dict[str, np.ndarray]:
        return {name: np.frombuffer(b"".join(values), dtype=kinds[name]) for name, values in found.items()}

    for batch in batches:
        columns = [batch.column(batch.schema.get_field_index(name)).to_pylist() for name in ["part", *kinds]]
        for part, *values in zip(*columns):
            if part != last and size >= together:
                yield joined()
                found, size = {name: [] for name in kinds}, 0
            last = part
            for held, value in zip(found.values(), values):
                held.append(value)
                size += len(value)
    if last is not None:
        yield joined()


def _to_rows(key: np.ndarray, doc: np.ndarray, found: np.ndarray, parts: int) -> pa.RecordBatch:
    """Findings packed by where those of a row are gathered."""
    return _pack(mix(key.astype(np.uint64)), {"key": key, "doc": doc, "found": found}, parts).select(["part", "key", "doc", "found"])


def _gather(packed: DataFrame, kind: type, join) -> DataFrame:
    """``key``, ``doc`` and ``found``, the bytes of ``join`` of all findings of that row, in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _unpack(batches, {"key": np.int64, "doc": np.int64, "found": kind}):
            order = np.lexsort((rows["found"], rows["doc"], rows["key"]))
            key, doc, found = rows["key"][order], rows["doc"][order], rows["found"][order]
            first = np.union1d(_runs(key)[0], _runs(doc)[0])
            bounds = [*first.tolist(), len(doc)]
            for i in range(0, len(first), 20_000):
                cuts = bounds[i : i + 20_001]
                values = [join(found[a:b]).tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
                at = first[i : i + 20_000]
                yield pa.record_batch({"key": pa.array(key[at]), "doc": pa.array(doc[at]), "found": pa.array(values, pa.binary())})

    return _by_group(packed).mapInArrow(run, "key long, doc long, found binary")


def covered(starts: np.ndarray) -> np.ndarray:
    """Begin and end of each run of words that stretches of ``DEPTH`` words from the sorted ``starts`` cover."""
    gaps = np.flatnonzero(np.diff(starts) > DEPTH)
    return np.stack([starts[np.append(0, gaps + 1)], starts[np.append(gaps, -1)] + DEPTH], axis=1).astype(np.int32)


def keyed(docs: DataFrame) -> DataFrame:
    """``row``, the columns of ``docs``; ``doc``, its place among them, a NULL ``doc_id`` last; and ``key``.

    Only rows equal in ``doc_id`` and text share both ``key`` and ``doc``, so that
    documents without an id, or with the same one, are told apart.
    """
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    return docs.select(F.struct("*").alias("row"), doc.alias("doc"), F.xxhash64("doc_id", "text").alias("key"))


def _with_texts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Add the ``text`` inside ``row`` as a column."""
    rows = batch.column(batch.schema.get_field_index("row"))
    return batch.append_column("text", rows.field("text"))


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted keys, the start of each run and the run of each key."""
    first = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)
    return np.flatnonzero(first), np.cumsum(first) - 1


def count_groups(docs: DataFrame) -> int:
    """How many groups the nodes of these texts are dealt into: enough for their size and for all tasks."""
    size = docs.agg(F.sum(F.octet_length("row.text"))).first()[0] or 0
    return max(size // GROUP_BYTES + 1, 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def shared_prefixes(docs: DataFrame, parts: int) -> DataFrame:
    """``key`` and ``found``, the prefix nodes that the row shares with another one; ``parts`` groups are compared."""

    def settle(ids: list[np.ndarray], nodes: list[np.ndarray]) -> pa.RecordBatch:
        """Nodes of several documents here are known to be shared; others are sent to be compared."""
        doc, node = np.concatenate(ids), np.concatenate(nodes)
        order = np.lexsort((doc, node))
        doc, node = doc[order], node[order]
        new = np.concatenate([[True], (node[1:] != node[:-1]) | (doc[1:] != doc[:-1])]) if len(doc) else np.zeros(0, bool)
        doc, node = doc[new], node[new]
        starts, run = _runs(node)
        shared = np.bincount(run, minlength=len(starts))[run] > 1 if len(node) else np.zeros(0, bool)
        # A shared node travels once more, to tell the documents of other tasks.
        state = np.where(shared, 1, 0).astype(np.int8)
        leads = starts[shared[starts]]
        node = np.concatenate([node, node[leads]])
        doc = np.concatenate([doc, doc[leads]])
        state = np.concatenate([state, np.full(len(leads), 2, np.int8)])
        where = np.where(state == 1, mix(doc.astype(np.uint64)), node)
        batch = _pack(where, {"node": node, "doc": doc, "state": state}, parts)
        return batch.select(["part", "node", "doc", "state"])

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, nodes, words = [], [], 0
        for batch in batches:
            for part, block in text_blocks(batch):
                starts, lowest = prefix_nodes(block)
                of = block.word_text[starts]
                new = np.concatenate([[True], (lowest[1:] != lowest[:-1]) | (of[1:] != of[:-1])]) if len(lowest) else np.zeros(0, bool)
                ids.append(_ids(part, "key")[of[new]])
                nodes.append(lowest[new])
                words += len(block.word_text)
                if words > CHUNK_WORDS:
                    yield settle(ids, nodes)
                    ids, nodes, words = [], [], 0
        if ids:
            yield settle(ids, nodes)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _unpack(batches, {"node": np.uint64, "doc": np.int64, "state": np.int8}):
            node, doc, state = rows["node"], rows["doc"], rows["state"]
            known = state == 1
            yield _to_rows(doc[known], np.zeros_like(doc[known]), node[known], parts)
            node, doc, state = node[~known], doc[~known], state[~known]
            order = np.argsort(node, kind="stable")
            node, doc, state = node[order], doc[order], state[order]
            starts, run = _runs(node)
            if len(node):
                shared = (np.bincount(run, minlength=len(starts))[run] > 1) & (state == 0)
                yield _to_rows(doc[shared], np.zeros_like(doc[shared]), node[shared], parts)

    filed = docs.select("key", "row.text").mapInArrow(file, "part int, node binary, doc binary, state binary")
    found = _by_group(filed).mapInArrow(compare, "part int, key binary, doc binary, found binary")
    return _gather(found, np.uint64, lambda nodes: nodes).drop("doc")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``key``, ``doc`` and ``found``: the runs of words whose stretches also start in a smaller ``doc``.

    ``docs`` has the columns of ``keyed``.
    """
    parts = count_groups(docs)
    kinds = {"nodes": np.uint64, "more": np.uint32, "doc": np.int64, "key": np.int64, "start": np.int32}

    def first_documents(node, more, doc):
        """Order by node and document, and whether each item's document is larger than its node's first."""
        order = np.lexsort((doc, more, node))
        node, more, doc = node[order], more[order], doc[order]
        new = np.concatenate([[True], (node[1:] != node[:-1]) | (more[1:] != more[:-1])]) if len(node) else np.zeros(0, bool)
        later = doc > doc[np.flatnonzero(new)][np.cumsum(new) - 1] if len(node) else new
        flags = np.zeros(len(order), dtype=bool)
        flags[order] = later
        return flags

    def settle(items: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        """Later documents of a node lose the stretch at once; the first one is sent to be compared."""
        node, more, doc, key, start = (np.concatenate(x) for x in zip(*items))
        later = first_documents(node, more, doc)
        # A settled stretch goes where its row goes, marked by the start's sign.
        where = np.where(later, mix(key.astype(np.uint64)), node)
        start = np.where(later, -1 - start, start).astype(np.int32)
        return _pack(where, {"more": more, "doc": doc, "key": key, "start": start}, parts)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, words = [], 0
        for batch in batches:
            for part, block in text_blocks(_with_texts(batch)):
                shared = [np.frombuffer(x, dtype=np.uint64) for x in part.column(part.schema.get_field_index("found")).to_pylist()]
                of = np.repeat(np.arange(len(shared)), [len(x) for x in shared])
                wanted = mix(np.concatenate(shared) + mix(of.astype(np.uint64)))
                starts, lowest = prefix_nodes(block)
                doc = block.word_text[starts]
                starts = starts[np.isin(mix(lowest + mix(doc.astype(np.uint64))), wanted)]
                doc = block.word_text[starts]
                node = ngram_hashes(block.word_hashes, DEPTH)[starts]
                more = (ngram_hashes(block.word_hashes, DEPTH, seed=2)[starts] >> np.uint64(32)).astype(np.uint32)
                items.append((node, more, _ids(part, "doc")[doc], _ids(part, "key")[doc], (starts - block.first_word[doc]).astype(np.int32)))
                words += len(starts)
                if words > CHUNK_WORDS:
                    yield settle(items)
                    items, words = [], 0
        if items:
            yield settle(items)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _unpack(batches, kinds):
            settled = rows["start"] < 0
            yield _to_rows(rows["key"][settled], rows["doc"][settled], -1 - rows["start"][settled], parts)
            node, more, doc, key, start = (rows[name][~settled] for name in kinds)
            later = first_documents(node, more, doc)
            yield _to_rows(key[later], doc[later], start[later], parts)

    # All columns go along: the shuffle of the texts is then the one that removal uses again.
    known = docs.join(shared_prefixes(docs, parts), "key")
    extended = known.mapInArrow(extend, "part int, nodes binary, more binary, doc binary, key binary, start binary")
    found = _by_group(extended).mapInArrow(compare, "part int, key binary, doc binary, found binary")
    return _gather(found, np.int32, covered)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Drop each word inside a stretch of 13 words that also starts in a document with a smaller ``doc_id``.

    Adds to every row of ``docs`` ``n_words``, ``n_removed`` and ``kept_text``,
    the words left, joined by one space.  Stretches are judged on the texts
    as given, not on what is left of them.  A NULL text has no words, and a NULL
    ``doc_id`` counts as the largest.  Rows that share a ``doc_id``, or have none, do
    not count as earlier than each other, and each loses only its own words.
    Other columns are kept, whatever their names; those named like the three
    new ones are replaced.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, block in text_blocks(_with_texts(batch)):
                lists = part.column(part.schema.get_field_index("found")).to_pylist()
                runs = np.concatenate([np.frombuffer(x or b"", dtype=np.int32) + f for x, f in zip(lists, block.first_word.tolist())])
                edges = np.zeros(len(block.word_text) + 1, dtype=np.int32)
                np.add.at(edges, runs[0::2], 1)
                np.add.at(edges, runs[1::2], -1)
                gone = np.cumsum(edges)[:-1] > 0
                removed = np.bincount(block.word_text[gone], minlength=block.n)
                # Keep the bytes of each word left and the space put after it.
                begin, end = (x[~gone] for x in block.spans)
                sizes = end - begin + 1
                ends = np.cumsum(sizes)
                steps = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(begin - (ends - sizes), sizes)
                kept = np.append(block.buf, 32)[steps].astype(np.uint8)
                kept[ends - 1] = 32
                bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(block.n_words - removed)])].tolist()
                data = kept.tobytes()
                texts = [data[a : max(a, b - 1)] for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.record_batch({
                    "row": part.column(part.schema.get_field_index("row")), "n_words": pa.array(block.n_words, pa.int64()),
                    "n_removed": pa.array(removed, pa.int64()), "kept_text": pa.array(texts, pa.binary()).cast(pa.string()),
                })

    own = keyed(docs)
    runs = repeated_runs(own).withColumnRenamed("doc", "of_doc")
    # Joined by ``key`` alone, so that the shuffled texts serve both joins; ``doc`` settles equal keys.
    same = (own["key"] == runs["key"]) & (own["doc"].bitwiseXOR(runs["of_doc"]) == 0)
    marked = own.join(runs, same, "left").select("row", "found")
    kind = own.schema["row"].dataType.simpleString()
    kept = marked.mapInArrow(apply, f"row {kind}, n_words long, n_removed long, kept_text string")
    return kept.select("row.*", "n_words", "n_removed", "kept_text")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document with its counts and the SHA-256 of the text left."""
    kept = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))

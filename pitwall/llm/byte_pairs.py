"""Byte-level BPE encoding and decoding with a bucketed rank queue.

A merge queue holds one bucket of positions per merge rank, and a two-level
bitmap of the ranks whose buckets are filled; finding the first set bit gives
the next merge.  Tokens form a linked list, and a queued position whose pair has
changed since is skipped when its bucket comes up.  One queue serves all distinct
pre-tokens of a batch at once, so each bucket is merged with a few array
operations, and a pre-token of a million bytes costs no more per byte than a
short one.
"""

from __future__ import annotations

import base64
import os
import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.textblock import slices
from pitwall.sources.tables import read_table

# Splits a text into pre-tokens: contractions, words, numbers, other marks, white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# Where a space does not start a new pre-token: before more white space or at the end.
_IDLE_SPACE = re.compile(r" (?:\s|\Z)")
# Text encoded with one queue, and distinct chunks remembered by a task.
BATCH_BYTES = 1 << 24
# Chunks whose ids are written out at once.
OUTPUT_CHUNKS = 400_000
REMEMBERED = 1_000_000

_NONE = np.int32(0x7FFFFFFF)


class RankQueue:
    """Buckets of positions by rank with a bitmap of filled buckets over a bitmap of filled groups."""

    def __init__(self, n_ranks: int):
        self.groups = 0
        self.filled = [0] * (n_ranks // 256 + 1)
        self.buckets: dict[int, list[np.ndarray]] = {}

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add positions to the buckets of their ranks; pairs that do not merge are left out."""
        able = ranks != _NONE
        ranks, positions = ranks[able], positions[able]
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        bounds = [0, *cuts.tolist(), len(ranks)]
        for rank, start, end in zip(ranks[bounds[:-1]].tolist(), bounds[:-1], bounds[1:]):
            self.buckets.setdefault(rank, []).append(positions[start:end])
            self.filled[rank >> 8] |= 1 << (rank & 255)
            self.groups |= 1 << (rank >> 8)

    def pop(self) -> tuple[int, np.ndarray] | None:
        """The lowest filled rank and its positions in order, each once."""
        if not self.groups:
            return None
        group = (self.groups & -self.groups).bit_length() - 1
        bits = self.filled[group]
        rank = group << 8 | (bits & -bits).bit_length() - 1
        self.filled[group] = bits & (bits - 1)
        if not self.filled[group]:
            self.groups &= self.groups - 1
        parts = self.buckets.pop(rank)
        return rank, parts[0] if len(parts) == 1 else np.unique(np.concatenate(parts))


@dataclass(frozen=True)
class BytePairs:
    """A vocabulary of byte strings by rank, and which two tokens merge into which."""

    tokens: list[bytes]
    ranks: dict[bytes, int]
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    byte_ids: np.ndarray

    @staticmethod
    def load(path: str) -> BytePairs:
        """Read a rank file: per line a base64 token and its rank, ranks without gaps from 0."""
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}
        tokens = [b""] * len(ranks)
        pairs = {}
        for token, rank in ranks.items():
            tokens[rank] = token
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        keys = np.array(sorted(pairs), dtype=np.int64)
        merged = np.array([pairs[k] for k in keys.tolist()], dtype=np.int32)
        return BytePairs(tokens, ranks, keys, merged, np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32))

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges into, or ``_NONE``."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NONE)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pre-tokens in one array, and the offsets of each pre-token in it.

        A pre-token that is itself a token gets that token's id, as in the
        usual encoders.  An empty pre-token has no ids.
        """
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        ends = np.cumsum(lengths)
        of = np.repeat(np.arange(len(pieces), dtype=np.int32), lengths)
        ids = self.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        n = len(ids)
        alive = np.ones(n, dtype=bool)
        whole = np.fromiter((self.ranks.get(p, -1) for p in pieces), dtype=np.int64, count=len(pieces))
        known = np.flatnonzero((whole >= 0) & (lengths > 0))
        merging = np.ones(len(pieces), dtype=bool)
        merging[known] = False
        alive[~merging[of]] = False
        first = (ends - lengths)[known]
        alive[first], ids[first] = True, whole[known]
        # Neighbours in the linked list; a sentinel at n has no pair on either side.
        following = np.arange(1, n + 2, dtype=np.int32)
        before = np.arange(-1, n, dtype=np.int32)
        rank_at = np.full(n + 1, _NONE, dtype=np.int32)
        queue = RankQueue(len(self.tokens))
        pairs = np.flatnonzero((of[1:] == of[:-1]) & merging[of[1:]]) if n > 1 else np.zeros(0, np.int64)
        rank_at[pairs] = self.merge_ranks(ids[pairs], ids[pairs + 1])
        queue.push(rank_at[pairs], pairs)
        while (item := queue.pop()) is not None:
            rank, at = item
            at = at[rank_at[at] == rank]  # skips stale entries
            if not len(at):
                continue
            if len(at) > 1 and (of[at[1:]] == of[at[:-1]]).any():
                at, later = self._in_turn(rank, at, ids, of, following, before)
                queue.push(np.full(len(later), rank, dtype=np.int32), later)
            right = following[at]
            after = following[right]
            ids[at] = rank
            alive[right] = False
            rank_at[right] = _NONE
            following[at] = after
            before[after] = at
            touched = np.concatenate([at, before[at]])
            touched = touched[touched >= 0]
            beside = following[touched]
            paired = np.flatnonzero((beside < n) & (of[touched] == of[np.minimum(beside, n - 1)]))
            fresh = np.full(len(touched), _NONE, dtype=np.int32)
            fresh[paired] = self.merge_ranks(ids[touched[paired]], ids[beside[paired]])
            rank_at[touched] = fresh
            queue.push(fresh, touched)
        offsets = np.zeros(len(pieces) + 1, dtype=np.int64)
        np.cumsum(np.bincount(of[alive], minlength=len(pieces)), out=offsets[1:])
        return ids[alive].astype(np.uint32), offsets

    def _in_turn(self, rank, at, ids, of, following, before):
        """Which positions of a bucket merge now, as if taken one by one from the left, and which wait.

        Of overlapping pairs (``aaa``) every other one merges.  When a merge
        makes a pair of lower rank, that pair comes first, and the rest of
        its pre-token waits.
        """
        index = np.arange(len(at))
        overlaps = np.concatenate([[False], following[at[:-1]] == at[1:]])
        chain = np.maximum.accumulate(np.where(overlaps, 0, index))
        at = at[(index - chain) % 2 == 0]
        n = len(ids)
        left, right = before[at], following[following[at]]
        touches = np.concatenate([[False], following[following[at[:-1]]] == at[1:]])
        lower = np.zeros(len(at), dtype=bool)
        has = np.flatnonzero((left >= 0) & (of[np.maximum(left, 0)] == of[at]))
        before_it = np.where(touches[has], rank, ids[left[has]])
        lower[has] |= self.merge_ranks(before_it, np.full(len(has), rank)) < rank
        has = np.flatnonzero((right < n) & (of[np.minimum(right, n - 1)] == of[at]))
        lower[has] |= self.merge_ranks(np.full(len(has), rank), ids[right[has]]) < rank
        seen = np.cumsum(lower) - lower
        start = np.concatenate([[True], of[at[1:]] != of[at[:-1]]])
        waits = seen > np.maximum.accumulate(np.where(start, seen, 0))
        return at[~waits], at[waits]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def gather_runs(values: np.ndarray, offsets: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the runs ``values[offsets[i]:offsets[i + 1]]`` for ``i`` in ``picks``; also the run lengths."""
    lengths = np.diff(offsets)[picks]
    ends = np.cumsum(lengths)
    steps = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(offsets[picks] - (ends - lengths), lengths)
    return values[steps], lengths


class Numbering(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __missing__(self, key) -> int:
        self[key] = number = len(self)
        return number


class TextCoder:
    """Encodes texts chunk by chunk and remembers the ids of each distinct chunk.

    A space before a visible character always starts a pre-token of the split
    pattern, so the chunks between such spaces are encoded apart.
    """

    def __init__(self, pairs: BytePairs, pattern: str):
        self.pairs, self.find = pairs, regex.compile(pattern).findall
        self.forget()

    def forget(self) -> None:
        # A plain key stands for the chunk after a space, a tuple for a chunk without one.
        self.codes = Numbering()
        self.ids, self.offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def chunks(self, text: str) -> list:
        if _IDLE_SPACE.search(text):
            return [(piece,) for piece in self.find(text)]
        parts = text.split(" ")
        parts[0] = (parts[0],)
        return parts

    def encode(self, texts: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For ranges of texts: start, end, their ids in one array, and the offsets of each text in it."""
        if len(self.codes) > REMEMBERED:
            self.forget()
        codes, known, used = self.codes, len(self.codes), []
        for text in texts:
            parts = self.chunks(text)
            used.append(np.fromiter(map(codes.__getitem__, parts), np.int32, len(parts)))
        self._learn(list(codes)[known:])
        sizes = np.array([len(u) for u in used])
        for start, end in slices(sizes, OUTPUT_CHUNKS):
            ids, lengths = gather_runs(self.ids, self.offsets, np.concatenate(used[start:end]))
            ends = np.concatenate([[0], np.cumsum(sizes[start:end])])
            yield start, end, ids, np.concatenate([[0], np.cumsum(lengths)])[ends]

    def _learn(self, chunks: list) -> None:
        pieces: dict[str, int] = {}
        found = [self.find(c[0] if isinstance(c, tuple) else " " + c) for c in chunks]
        used = np.fromiter((pieces.setdefault(p, len(pieces)) for f in found for p in f), np.int32)
        ids, lengths = gather_runs(*self.pairs.encode_pieces([p.encode() for p in pieces]), used)
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([len(f) for f in found], dtype=np.int64)]
        self.offsets = np.concatenate([self.offsets, self.offsets[-1] + ends])
        self.ids = np.concatenate([self.ids, ids])


def encode(
    docs: DataFrame, pairs: BytePairs, pattern: str = SPLIT_PATTERN, id_column: str = "doc_id", decoded: bool = False
) -> DataFrame:
    """Token ids of every whole text.

    Returns the id column and ``ids``, the ids as little-endian unsigned 32-bit
    integers in one binary value.  NULL and empty texts have no ids; repeated
    rows are encoded each; special tokens are plain text.  With ``decoded`` the
    ids are decoded again beside the encoder, as ``decode`` does for stored ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(pairs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = TextCoder(pickle.loads(shared.value), pattern)
        for batch in batches:
            texts = batch.column(1)
            sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
            for start, end in slices(sizes, BATCH_BYTES):
                texts_here = [t or "" for t in texts.slice(start, end - start).to_pylist()]
                for first, last, ids, ends in coder.encode(texts_here):
                    buffers = [None, pa.py_buffer(ends.astype(np.int64) * 4), pa.py_buffer(ids.astype("<u4"))]
                    out = pa.LargeBinaryArray.from_buffers(pa.large_binary(), last - first, buffers)
                    rows = batch.column(0).slice(start + first, last - first)
                    columns = {"id": rows, "ids": out.cast(pa.binary())}
                    if decoded:
                        again = [coder.pairs.decode(ids[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                        columns["decoded"] = pa.array(again, pa.binary())
                    yield pa.record_batch(columns)

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, ids binary" + ", decoded binary" * decoded
    return docs.select(id_column, "text").mapInArrow(run, schema).withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, pairs: BytePairs) -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes that the ``ids`` of each row stand for; NULL ids give no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(cloudpickle.dumps(pairs))
    at = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = pickle.loads(shared.value)
        for batch in batches:
            texts = [coder.decode(np.frombuffer(x.as_py() or b"", dtype="<u4")) for x in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{kinds}, decoded binary")


def encoded_documents(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every stored document and decode it again; token count and checksums of both.

    ``ranks_path`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    pairs = BytePairs.load(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    both = encode(read_table(spark, data_dir, "documents"), pairs, decoded=True)
    return both.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

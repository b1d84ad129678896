"""Cost-balanced packing of documents into training sequences.

Attention over a document of n tokens costs time in proportion to n squared,
the rest of a model in proportion to n.  Documents are taken in descending
length, and each goes to the sequence of the lowest estimated cost so far that
still has room.  What fits nowhere whole is cut to fill the gaps, so padding
stays below one sequence per group of documents.  Groups are bounded runs of
rows within a partition: tokenising and packing need no shuffle.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.byte_pairs import Numbering, gather_runs
from pitwall.llm.textblock import BLOCK_BYTES, slices
from pitwall.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
# Text packed together; it is tokenised in blocks of BLOCK_BYTES, and only its ids are held.
GROUP_BYTES = 1 << 24
# Distinct chunks of text whose ids are remembered; a chunk takes about 400 bytes.
REMEMBERED = 250_000
# Pieces handed on at a time.
PIECES = 1 << 9

_MARK = "\x01"
_FINAL = frozenset(",.;:!?")
# The steps before the vocabulary that are known to drop case and white space and to part words from marks.
_WORD_STEPS = (
    [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}],
    [
        {
            "type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
            "behavior": "Removed", "invert": True,
        },
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ],
)


def piece_cost(tokens: np.ndarray | int, capacity: int = SEQUENCE_TOKENS) -> np.ndarray | float:
    """Relative cost of a piece: a linear part, and attention that equals it at a full sequence."""
    return tokens + tokens * tokens / capacity


def pack(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> dict[str, np.ndarray]:
    """Pieces as arrays ``doc``, ``start``, ``length``, ``sequence`` and ``offset``.

    Every token of every document lies in exactly one piece; a document of
    length 0 has none.  The number of sequences is the least possible.
    """
    whole = lengths // capacity
    rest = lengths - whole * capacity
    doc = np.repeat(np.arange(len(lengths)), whole)
    full = np.arange(len(doc)) - np.repeat(np.cumsum(whole) - whole, whole)
    n_full, n_open = len(doc), -int(-rest.sum() // capacity)
    room = np.full(n_open, capacity)
    cost = np.zeros(n_open)
    pieces: list[tuple[int, int, int, int]] = []
    waiting: list[int] = []
    for i in np.argsort(-rest, kind="stable"):
        size = int(rest[i])
        if not size:
            break
        best = int(np.where(room >= size, cost, np.inf).argmin())
        if room[best] < size:
            waiting.append(i)
            continue
        pieces.append((i, int(whole[i]) * capacity, size, best))
        room[best] -= size
        cost[best] += piece_cost(size, capacity)
    gaps = iter(np.argsort(-room, kind="stable").tolist())
    gap = next(gaps, -1)
    for i in waiting:
        start, end = int(whole[i]) * capacity, int(lengths[i])
        while start < end:
            while not room[gap]:
                gap = next(gaps)
            size = min(int(room[gap]), end - start)
            pieces.append((i, start, size, gap))
            room[gap] -= size
            start += size
    table = np.array(pieces, dtype=np.int64).reshape(-1, 4)
    order = np.argsort(table[:, 3], kind="stable")
    table = table[order]
    before = np.cumsum(table[:, 2]) - table[:, 2]
    first = np.concatenate([[True], table[1:, 3] != table[:-1, 3]]) if len(table) else np.zeros(0, bool)
    offset = before - np.maximum.accumulate(np.where(first, before, 0)) if len(table) else before
    return {
        "doc": np.concatenate([doc, table[:, 0]]),
        "start": np.concatenate([full * capacity, table[:, 1]]),
        "length": np.concatenate([np.full(n_full, capacity), table[:, 2]]),
        "sequence": np.concatenate([np.arange(n_full), n_full + table[:, 3]]),
        "offset": np.concatenate([np.zeros(n_full, np.int64), offset]),
    }


def word_ends(definition: str) -> list[int]:
    """The ids that end a word, where the vocabulary of a tokenizer tells."""
    model = json.loads(definition)["model"]
    suffix = model.get("end_of_word_suffix")
    return [i for token, i in model["vocab"].items() if token.endswith(suffix)] if suffix else []


def works_by_word(definition: str) -> bool:
    """Whether a tokenizer gives a text the ids of its small-letter words, one after the other."""
    steps = json.loads(definition)
    normalizer, splitter = steps.get("normalizer") or {}, steps.get("pre_tokenizer") or {}
    return (normalizer.get("normalizers"), splitter.get("pretokenizers")) == _WORD_STEPS


class WordTokenizer:
    """A tokenizer; one that drops case and white space is applied once to each distinct word.

    For such a one texts are cut at spaces and line feeds, and a plain word
    loses its case and a final mark before it is looked up; the tokenizer itself
    treats these parts apart as well.  Any other is given whole texts.
    """

    def __init__(self, definition: str, end_ids: list[int] | None = None, by_word: bool | None = None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(definition)
        self.model.no_truncation()
        self.model.no_padding()
        self.by_word = works_by_word(definition) if by_word is None else by_word
        self.mark = self.model.encode(_MARK, add_special_tokens=False).ids
        self.ends_word = np.zeros(self.model.get_vocab_size(), dtype=bool)
        self.ends_word[end_ids if end_ids is not None else word_ends(definition)] = True
        self.forget()

    def forget(self) -> None:
        self.codes = Numbering()  # chunks between white space
        self.first, self.second = np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.words = Numbering({"": 0})  # what chunks are made of
        self.ids, self.offsets = np.zeros(0, np.uint32), np.zeros(2, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each text."""
        if not self.by_word:
            each = [self._ids(text) for text in texts]
            return np.concatenate(each), np.array([len(ids) for ids in each], np.int64)
        if len(self.codes) > REMEMBERED:
            self.forget()
        codes, known, used = self.codes, len(self.codes), []
        for text in texts:
            parts = text.replace("\n", " ").split(" ")
            used.append(np.fromiter(map(codes.__getitem__, parts), np.int32, len(parts)))
        self._learn(list(codes)[known:])
        chunks = np.concatenate(used)
        words = np.stack([self.first[chunks], self.second[chunks]], axis=1).ravel()
        ids, lengths = gather_runs(self.ids, self.offsets, words)
        total = np.concatenate([[0], np.cumsum(lengths)])
        return ids, np.diff(total[2 * np.concatenate([[0], np.cumsum([len(u) for u in used])])])

    def encode_closed(self, texts: pa.Array, sizes: np.ndarray, end_id: int, block_bytes: int = BLOCK_BYTES) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode``, with ``end_id`` after each text and NULL as an empty one.

        ``sizes`` are the bytes of the texts.  A block of them at a time is unpacked into words.
        """
        found = []
        for first, last in slices(sizes, block_bytes):
            ids, counts = self.encode([t or "" for t in texts.slice(first, last - first).to_pylist()])
            found.append((np.insert(ids, np.cumsum(counts), end_id).astype("<u4"), counts + 1))
        ids, counts = zip(*found)
        return np.concatenate(ids), np.concatenate(counts)

    def _learn(self, chunks: list[str]) -> None:
        words, known = self.words, len(self.words)
        first, second = [], []
        final_sigma = "\u03a3" in "".join(chunks)  # its small letter depends on its place
        for chunk in chunks:
            end = ""
            if final_sigma:
                stem = chunk
            elif chunk.isalpha():
                stem = chunk.lower()
            elif chunk[-1:] in _FINAL and chunk[:-1].isalpha():
                stem, end = chunk[:-1].lower(), chunk[-1]
            else:
                stem = chunk
            first.append(words[stem])
            second.append(words[end] if end else 0)
        self.first = np.concatenate([self.first, np.array(first, np.int32)])
        self.second = np.concatenate([self.second, np.array(second, np.int32)])
        fresh = list(words)[known:]
        plain = np.fromiter(map(str.isalpha, fresh), bool, len(fresh))
        order = np.argsort(~plain, kind="stable")  # plain words together
        ids, lengths = self._tokenise([fresh[i] for i in order.tolist()])
        ids, lengths = gather_runs(ids, np.concatenate([[0], np.cumsum(lengths)]), np.argsort(order))
        self.ids = np.concatenate([self.ids, ids])
        self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(lengths)])

    def _tokenise(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words and their number per word; many words go at a time, parted by their end tokens or by a mark of one known id."""
        found = [(np.zeros(0, np.uint32), np.zeros(0, np.int64))]
        for start in range(0, len(words), 5000):
            part = words[start : start + 5000]
            text = " ".join(part)
            if self.ends_word.any() and "".join(part).isalpha():
                ids = self._ids(text)
                ends = np.flatnonzero(self.ends_word[ids]) + 1
            elif len(self.mark) == 1 and _MARK not in text:
                ids = self._ids(f" {_MARK} ".join([*part, ""]))
                marks = ids == self.mark[0]
                ends = np.flatnonzero(marks) - np.arange(int(marks.sum()))
                ids = ids[~marks]
            else:
                each = [self._ids(word) for word in part]
                ids, ends = np.concatenate(each), np.cumsum([len(e) for e in each])
            found.append((ids, np.diff(ends, prepend=0)))
        ids, lengths = (np.concatenate(x) for x in zip(*found))
        return ids, lengths

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.model.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Tokenise every whole text, close it with ``end_id`` and pack the ids into sequences.

    One row per piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  A NULL or empty text is a
    document of one id.  Repeated rows are packed each.  Other columns are not
    read.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        text = file.read()
    definition = docs.sparkSession.sparkContext.broadcast((text, word_ends(text), works_by_word(text)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(*definition.value)
        sequence = TaskContext.get().partitionId() << 36
        for batch in batches:
            texts = batch.column(1)
            sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
            for first, last in slices(sizes, group_bytes):
                ids, counts = tokenizer.encode_closed(texts.slice(first, last - first), sizes[first:last], end_id)
                pieces = pack(counts, capacity)
                starts = (np.cumsum(counts) - counts)[pieces["doc"]] + pieces["start"]
                for at in range(0, len(starts), PIECES):
                    part = {name: values[at : at + PIECES] for name, values in pieces.items()}
                    values = [ids[s : s + n].tobytes() for s, n in zip(starts[at : at + PIECES].tolist(), part["length"].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(first + part["doc"])), pa.array(part["start"]), pa.array(part["length"]),
                            pa.array(values, pa.binary()), pa.array(counts[part["doc"]]),
                            pa.array(sequence + part["sequence"]), pa.array(part["offset"]),
                        ],
                        ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
                    )
                sequence += int(pieces["sequence"].max()) + 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack every stored document; each piece with the CRC-32 of its ids in place of the ids.

    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read_table(spark, data_dir, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

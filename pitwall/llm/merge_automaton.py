"""Byte-pair encoding by a finite automaton over tokens.

The automaton accepts exactly the token sequences that the merge rules produce.
It starts with one state and every byte as an arc.  Each rule ``u v -> uv`` then
adds a gadget: an arc ``uv`` wherever ``u`` and ``v`` could follow each other, a
state of its own after ``u``, and no arc ``v`` out of it.  States that forbid the
same tokens are one, and so are tokens that the same states forbid, so 50,000
rules make a table of a few megabytes.

Exactly one path through the automaton spells a word, and it is the word's
encoding.  A walk takes the longest token that the table allows and steps back at
a dead end; no position is reached by two ways, so the work grows with the length
of the word, however long it is.  Decoding joins the labels of the arcs.
"""

from __future__ import annotations

import json
import os
import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenizers import pre_tokenizers

from pitwall.llm.byte_pairs import BATCH_BYTES, SPLIT_PATTERN, TextCoder
from pitwall.llm.textblock import slices
from pitwall.sources.tables import read_table


# A space before a visible character always starts a new word.
_NEW_WORD = re.compile(r" (?=\S)")


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file.

    Visible Latin-1 characters stand for themselves, and the other bytes in turn
    for the characters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class MergeTable:
    """The automaton while it is built: ``allowed`` has a row per state and a bit per class of tokens."""

    def __init__(self, n_tokens: int):
        self.state = np.zeros(n_tokens, dtype=np.int32)  # the state after each token
        self.kind = np.zeros(n_tokens, dtype=np.int32)  # the class of each token
        self.in_state, self.in_kind = [1], [0]  # tokens that share them; the start of a word also holds state 0
        self.allowed = np.full((1024, 128), 255, dtype=np.uint8)

    def share(self, token: int, state: int, kind: int) -> None:
        """Let ``token`` lead to ``state`` and stand in ``kind``."""
        self.state[token], self.kind[token] = state, kind
        self.in_state[state] += 1
        self.in_kind[kind] += 1

    def own_state(self, token: int) -> int:
        """Give ``token`` a state that no other token leads to, with the arcs of the one it had."""
        old = self.state[token]
        if self.in_state[old] == 1:
            return old
        new = len(self.in_state)
        if new == len(self.allowed):
            self.allowed = np.concatenate([self.allowed, np.full_like(self.allowed, 255)])
        self.allowed[new] = self.allowed[old]
        self.in_state[old] -= 1
        self.in_state.append(1)
        self.state[token] = new
        return new

    def own_kind(self, tokens: list[int]) -> int:
        """Give ``tokens`` of one class a class without other tokens, allowed after the same states."""
        old = self.kind[tokens[0]]
        if self.in_kind[old] == len(tokens):
            return old
        new = len(self.in_kind)
        if new == 8 * self.allowed.shape[1]:
            self.allowed = np.concatenate([self.allowed, np.full_like(self.allowed, 255)], axis=1)
        bits = self.allowed[: len(self.in_state), old >> 3] >> (old & 7) & 1
        self.allowed[: len(self.in_state), new >> 3] &= ~((bits ^ 1) << (new & 7)).astype(np.uint8)
        self.in_kind[old] -= len(tokens)
        self.in_kind.append(len(tokens))
        self.kind[tokens] = new
        return new

    def add_rule(self, left: int, right: int, merged: int) -> None:
        """The gadget of one merge rule.

        ``merged`` may stand where ``left`` may, and what may follow ``right``
        may follow it; ``right`` no longer follows ``left``.  When both are one
        token, the leftmost pair merges first, so ``merged`` cannot follow it either.
        A rule whose tokens never meet leaves an arc that no state allows.
        """
        met = self.allowed[self.state[left], self.kind[right] >> 3] >> (self.kind[right] & 7) & 1
        self.share(merged, self.state[right], self.kind[left])
        if met:
            state = self.own_state(left)
            kind = self.own_kind([left, merged] if left == right else [right])
            self.allowed[state, kind >> 3] &= ~np.uint8(1 << (kind & 7))
        else:
            kind = self.own_kind([merged])
            self.allowed[: len(self.in_state), kind >> 3] &= ~np.uint8(1 << (kind & 7))


@dataclass(frozen=True)
class Automaton:
    """The finished tables; arcs are tokens, labelled with their bytes."""

    labels: list[bytes]  # by id
    after: list[int]  # offset in ``allowed`` of the state after each token
    kinds: list[int]  # class of each token
    allowed: bytes  # one bit per state and class
    steps: dict[int, int]  # trie of the labels: node * 256 + byte -> next node
    longest: list[int]  # by trie node: the longest token that its bytes start with
    shorter: list[int]  # by token: the next shorter token that its bytes start with
    reach: int  # length of the longest label
    special: dict[bytes, int]  # texts that stand for one id wherever they occur

    @staticmethod
    def compile(vocabulary: dict[bytes, int], merges: list[tuple[bytes, bytes]], special: dict[bytes, int] | None = None) -> Automaton:
        """Compile merge rules, in their order.

        Each rule must use tokens of earlier rules and make a new token, as
        trained vocabularies do; other rules raise a ``ValueError``.
        """
        special = special or {}
        table = MergeTable(max([*vocabulary.values(), *special.values()]) + 1)
        made = {bytes([b]): vocabulary[bytes([b])] for b in range(256)}
        for token in made.values():
            table.share(token, 0, 0)
        for left, right in merges:
            if left not in made or right not in made or left + right in made:
                raise ValueError(f"the rule {left!r} {right!r} does not make a new token of earlier ones")
            made[left + right] = vocabulary[left + right]
            table.add_rule(made[left], made[right], made[left + right])
        labels = [b""] * len(table.state)
        steps, longest, shorter = {}, [-1], [-1] * len(labels)
        for label, token in sorted(made.items()):  # a label comes after the labels it starts with
            labels[token] = label
            node = 0
            for byte in label:
                key = node << 8 | byte
                if key not in steps:
                    steps[key] = len(longest)
                    longest.append(longest[node])
                node = steps[key]
            shorter[token], longest[node] = longest[node], token
        for text, token in special.items():
            labels[token] = text
        width = (len(table.in_kind) + 7) // 8
        allowed = np.ascontiguousarray(table.allowed[: len(table.in_state), :width])
        return Automaton(
            labels, (table.state.astype(np.int64) * width).tolist(), table.kind.tolist(), allowed.tobytes(),
            steps, longest, shorter, max(map(len, made)), special,
        )

    @staticmethod
    def load(path: str) -> Automaton:
        """Compile the vocabulary, merge rules and added tokens of a tokenizer's JSON file.

        Byte-level vocabularies without a normaliser are read; anything else that
        would change the ids raises a ``ValueError``.
        """
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model, split, added = stored["model"], stored["pre_tokenizer"] or {}, stored["added_tokens"]
        plain = model["type"] == "BPE" and not (model.get("dropout") or model.get("ignore_merges") or stored["normalizer"])
        split_known = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
        if not (plain and split_known) or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        codes = printable_bytes()
        special = {t["content"].encode(): t["id"] for t in added}
        vocabulary = {bytes(map(codes.__getitem__, t)): i for t, i in model["vocab"].items() if t.encode() not in special}
        rules = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        return Automaton.compile(vocabulary, [tuple(bytes(map(codes.__getitem__, t)) for t in r) for r in rules], special)

    def encode_word(self, word: bytes) -> list[int]:
        """The ids on the path that spells ``word``."""
        steps, longest, shorter, labels = self.steps, self.longest, self.shorter, self.labels
        kinds, after, allowed = self.kinds, self.after, self.allowed
        path: list[int] = []
        at, end, state, arrived = 0, len(word), 0, True
        while at < end:
            if arrived:
                node = 0
                for byte in word[at : at + self.reach]:
                    onward = steps.get(node << 8 | byte)
                    if onward is None:
                        break
                    node = onward
                token = longest[node]
            else:  # a dead end: give up the last token for a shorter one
                last = path.pop()
                at -= len(labels[last])
                state = after[path[-1]] if path else 0
                token = shorter[last]
            while token >= 0 and not allowed[state + (kinds[token] >> 3)] >> (kinds[token] & 7) & 1:
                token = shorter[token]
            arrived = token >= 0
            if arrived:
                path.append(token)
                at += len(labels[token])
                state = after[token]
        return path

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and the offsets of each word in it."""
        found = [[self.special[p]] if p in self.special else self.encode_word(p) for p in pieces]
        offsets = np.concatenate([[0], np.cumsum([len(f) for f in found], dtype=np.int64)]).astype(np.int64)
        return np.fromiter((i for f in found for i in f), np.uint32, int(offsets[-1])), offsets

    def decode(self, ids: np.ndarray) -> str:
        """The labels of the ids, joined; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.labels.__getitem__, ids.tolist())).decode("utf-8", "replace")


class WordCoder(TextCoder):
    """Encodes texts word by word and remembers the ids of each distinct word."""

    def __init__(self, automaton: Automaton):
        super().__init__(automaton, SPLIT_PATTERN)
        self.find_ascii, self.find = self.find, self.split
        self.words = pre_tokenizers.ByteLevel(add_prefix_space=False)
        longest_first = sorted(automaton.special, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(re.escape(t.decode()) for t in longest_first) + ")") if longest_first else None

    def split(self, text: str) -> list[str]:
        """The words of a text.  Character classes beyond ASCII are the tokenizer library's own."""
        if text.encode() in self.pairs.special:
            return [text]
        if text.isascii():
            return self.find_ascii(text)
        return [text[start:end] for _, (start, end) in self.words.pre_tokenize_str(text)]

    def chunks(self, text: str) -> list:
        found = []
        for section in self.special.split(text) if self.special else [text]:
            parts = _NEW_WORD.split(section)
            parts[0] = (parts[0],)
            found += parts
        return found


def encode_texts(docs: DataFrame, automaton: Automaton, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column, ``ids`` and ``decoded``, the text that the ids stand for, of every whole text.

    NULL and empty texts have no ids and an empty ``decoded``.  Repeated rows are
    encoded each, a NULL id stays NULL, and other columns are not read.  The
    texts of added tokens stand for their ids wherever they occur.
    """
    shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(automaton))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordCoder(pickle.loads(shared.value))
        for batch in batches:
            texts = batch.column(1)
            sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
            for start, end in slices(sizes, BATCH_BYTES):
                texts_here = [t or "" for t in texts.slice(start, end - start).to_pylist()]
                for first, last, ids, ends in coder.encode(texts_here):
                    decoded = [coder.pairs.decode(ids[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                    yield pa.record_batch({
                        "id": batch.column(0).slice(start + first, last - first),
                        "ids": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int32))),
                        "decoded": pa.array(decoded, pa.string()),
                    })

    kind = docs.schema[id_column].dataType.simpleString()
    coded = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return coded.mapInArrow(run, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_column)


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode every stored document and decode it again; token count and checksums of both.

    ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    automaton = Automaton.load(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coded = encode_texts(read_table(spark, data_dir, "documents"), automaton)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

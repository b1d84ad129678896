"""Vectorised views of a batch of texts: words, lines, fingerprints and counts.

A ``TextBlock`` holds the UTF-8 bytes of several texts in one buffer.  Words are
maximal runs of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return; these bytes never occur inside a multi-byte character, so
byte positions are exact word borders.  NULL texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A block is closed at this many bytes; a longer text gets a block of its own.
BLOCK_BYTES = 1 << 21

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)


class _Tables(dict):
    """Tables by base; pickled empty, as each task soon has its own."""

    def __reduce__(self):
        return _Tables, ()


_powers = _Tables()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit fingerprint (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``; very long tables are not kept."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        if len(table) <= 4 * BLOCK_BYTES:
            _powers[base] = table
    return table[:n]


def ngram_hashes(codes: np.ndarray, n: int, seed: int = 1) -> np.ndarray:
    """Fingerprint of every run of ``n`` consecutive codes (one per start)."""
    m = len(codes) - n + 1
    if m <= 0:
        return np.zeros(0, dtype=np.uint64)
    factor = np.uint64((_BASE * (2 * seed + 1)) % (1 << 64) | 1)
    out = codes[:m].copy()
    for i in range(1, n):
        out *= factor
        out += codes[i : i + m]
    return mix(out)


class TextBlock:
    """Counts and fingerprints of ``n`` texts; every array has one entry per text, word or line."""

    def __init__(self, texts: pa.Array):
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        self.texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, offsets, data = self.texts.buffers()
        raw = np.frombuffer(offsets, dtype=np.int64)[self.texts.offset : self.texts.offset + len(self.texts) + 1]
        self.n = len(self.texts)
        self.buf = (np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8))[raw[0] : raw[-1]]
        self.offsets = raw - raw[0]

    def take(self, keep: np.ndarray) -> TextBlock:
        return TextBlock(self.texts.take(pa.array(np.flatnonzero(keep))))

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """How many bytes of each text are marked."""
        total = np.zeros(len(marks) + 1, dtype=np.int64)
        np.cumsum(marks, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Index of the text that holds each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    @cached_property
    def in_word(self) -> np.ndarray:
        return ~_SPACE[self.buf]

    @cached_property
    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Byte start and end of every word."""
        word = self.in_word
        cut = np.zeros(len(word) + 1, dtype=bool)  # where a text starts, words cannot go on
        cut[self.offsets] = True
        before = np.zeros(len(word) + 1, dtype=bool)
        before[1:] = word
        here = np.zeros(len(word) + 1, dtype=bool)
        here[:-1] = word
        starts = np.flatnonzero(here & (~before | cut))
        ends = np.flatnonzero(before & (~here | cut))
        return starts, ends

    @cached_property
    def word_text(self) -> np.ndarray:
        return self.text_of(self.spans[0])

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.bincount(self.word_text, minlength=self.n)

    @cached_property
    def first_word(self) -> np.ndarray:
        """Index of each text's first word among all words."""
        return np.concatenate([[0], np.cumsum(self.n_words)[:-1]]).astype(np.int64)

    @cached_property
    def _sums(self) -> np.ndarray:
        sums = np.zeros(len(self.buf) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[self.buf] * _power_table(_BASE, len(self.buf)), out=sums[1:])
        return sums

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit fingerprint of the bytes of each span, wherever it stands."""
        back = _power_table(_UNBASE, len(self.buf) + 1)
        return mix((self._sums[ends] - self._sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.span_hashes(*self.spans)

    def windows(self, size: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Start (word index) and fingerprint of each run of ``size`` words within one text."""
        of = self.word_text
        m = max(0, len(of) - size + 1)
        inside = np.flatnonzero(of[:m] == of[size - 1 :]) if m else np.zeros(0, np.int64)
        return inside, ngram_hashes(self.word_hashes, size, seed)[inside]

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Code points inside words."""
        return self.per_text(self.in_word & ((self.buf & 0xC0) != 0x80))

    def count_bytes(self, chars: bytes) -> np.ndarray:
        """Occurrences of any of the given ASCII characters."""
        table = np.zeros(256, dtype=bool)
        table[list(chars)] = True
        return self.per_text(table[self.buf])

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text index and fingerprint of each line that holds a word, and whether an earlier line equals it."""
        breaks = np.flatnonzero(self.buf == 10)
        starts = np.union1d(self.offsets[:-1], breaks + 1)
        starts = starts[starts < len(self.buf)]
        of = self.text_of(starts)
        ends = np.minimum(np.append(breaks, len(self.buf))[np.searchsorted(breaks, starts)], self.offsets[of + 1])
        words = np.zeros(len(self.buf) + 1, dtype=np.int64)
        np.cumsum(self.in_word, out=words[1:])
        full = words[ends] > words[starts]
        of, codes = of[full], self.span_hashes(starts[full], ends[full])
        return of, codes, _repeats(of, codes)[0]

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        of, _, again = self.lines
        return np.bincount(of[again], minlength=self.n)

    def n_repeat_words(self, size: int = 5) -> np.ndarray:
        """Words that lie in a window of ``size`` words found at least twice in the text."""
        starts, codes = self.windows(size)
        of = self.word_text
        twice = starts[_repeats(of[starts], codes)[1]]
        covered = np.zeros(len(of), dtype=bool)
        for i in range(size):
            covered[twice + i] = True
        return np.bincount(of[covered], minlength=self.n)


def _repeats(of: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items with a text index and a fingerprint: has an equal earlier item; has any equal item."""
    keys = mix(codes + mix(of.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, any_ = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:][same]] = True
    any_[order[1:][same]] = True
    any_[order[:-1][same]] = True
    return later, any_


def slices(lengths: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of items whose lengths sum to at most ``limit``, or of one longer item."""
    total = np.concatenate([[0], np.cumsum(lengths)])
    start = 0
    while start < len(lengths):
        end = max(start + 1, int(np.searchsorted(total, total[start] + limit, side="right")) - 1)
        yield start, end
        start = end


def text_blocks(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """Cut an Arrow batch into bounded row ranges, each with the ``TextBlock`` of its texts."""
    texts = batch.column(batch.schema.get_field_index(column))
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    for start, end in slices(lengths):
        part = batch.slice(start, end - start)
        yield part, TextBlock(texts.slice(start, end - start))

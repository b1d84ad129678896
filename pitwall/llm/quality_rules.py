"""Rule-based quality filter: a cascade that runs the most productive rules first.

Every rule is a vectorised test over a block of texts.  The cascade first times
the rules on a bounded sample and counts what each rejects, then orders them by
rejections per second.  On the full table a text leaves the cascade at the first
rule that rejects it, so later rules see fewer texts.  The order changes the
cost and the reported reason, never the verdict: a text is kept when no rule
rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.textblock import TextBlock, text_blocks
from pitwall.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
LOWER = bytes(range(ord("a"), ord("z") + 1))

# Rows on which the rules are timed; the verdicts do not depend on it.
ORDER_SAMPLE_ROWS = 2000
SAMPLE_CHARS = 20_000


@dataclass(frozen=True)
class Rule:
    """A named test; ``rejects`` gives one boolean per text of a block."""

    name: str
    rejects: Callable[[TextBlock], np.ndarray]


def few_words(block: TextBlock) -> np.ndarray:
    return block.n_words < 10


def repeated_windows(block: TextBlock) -> np.ndarray:
    """Over a fifth of the words lie in five-word windows that the text repeats."""
    return 100 * block.n_repeat_words() > 20 * block.n_words


def many_symbols(block: TextBlock) -> np.ndarray:
    """More than one markup or currency symbol for every ten words."""
    return 10 * block.count_bytes(SYMBOLS) > block.n_words


def mostly_capitals(block: TextBlock) -> np.ndarray:
    """More than half of the Latin letters are capitals."""
    return block.count_bytes(UPPER) > block.count_bytes(LOWER)


def repeated_lines(block: TextBlock) -> np.ndarray:
    """At least three lines, and over 30% of those with words, repeat an earlier line."""
    lines = np.bincount(block.lines[0], minlength=block.n)
    return (block.n_dup_lines >= 3) & (10 * block.n_dup_lines > 3 * lines)


def stuttered_words(block: TextBlock) -> np.ndarray:
    """Over a third of the words equal the word before them."""
    of, codes = block.word_text, block.word_hashes
    again = np.flatnonzero((codes[1:] == codes[:-1]) & (of[1:] == of[:-1])) + 1
    return 3 * np.bincount(of[again], minlength=block.n) > block.n_words


def odd_word_length(block: TextBlock) -> np.ndarray:
    """The mean word has fewer than two or more than fifteen characters."""
    return (block.word_chars < 2 * block.n_words) | (block.word_chars > 15 * block.n_words)


BASE_RULES = (Rule("few_words", few_words), Rule("repeated_windows", repeated_windows))
RULES = (
    *BASE_RULES,
    Rule("many_symbols", many_symbols),
    Rule("mostly_capitals", mostly_capitals),
    Rule("repeated_lines", repeated_lines),
    Rule("stuttered_words", stuttered_words),
    Rule("odd_word_length", odd_word_length),
)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = ORDER_SAMPLE_ROWS) -> tuple[Rule, ...]:
    """Rules by falling rejections per second, measured on the first ``sample_rows`` rows.

    Only the first ``SAMPLE_CHARS`` of a text are timed; verdicts are always made on
    whole texts.  The sample is read from as few partitions as hold it.  Each rule is timed
    on a block of its own, so it pays for all that it needs.  An empty table
    leaves the order as given.
    """
    texts = pa.array([row.text for row in docs.select(F.left("text", F.lit(SAMPLE_CHARS)).alias("text")).take(sample_rows)], pa.string())
    gain = []
    for rule in rules:
        began, rejected = time.perf_counter(), 0
        for _, block in text_blocks(pa.record_batch({"text": texts})):
            rejected += int(rule.rejects(block).sum())
        gain.append(rejected / (time.perf_counter() - began))
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: (-gain[i], i)))


def first_rejection(block: TextBlock, rules: tuple[Rule, ...]) -> np.ndarray:
    """Index of the first rule that rejects each text, or -1; rejected texts skip the rest."""
    verdict = np.full(block.n, -1, dtype=np.int32)
    alive = np.arange(block.n)
    for i, rule in enumerate(rules):
        if not len(alive):
            break
        bad = rule.rejects(block)
        if bad.any():
            verdict[alive[bad]] = i
            alive = alive[~bad]
            block = block.take(~bad)
    return verdict


def judge(docs: DataFrame, rules: tuple[Rule, ...] | None = None, id_column: str = "doc_id") -> DataFrame:
    """Per document: its id, ``kept`` and ``rejected_by``, the rule that rejected it (NULL if kept).

    Reads only the id and ``text``.  A NULL or empty text has no words and is
    rejected; repeated rows get one result each; an empty table gives no rows.
    """
    ordered = order_rules(docs, rules or RULES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([r.name for r in ordered])
        for batch in batches:
            for part, block in text_blocks(batch):
                verdict = first_rejection(block, ordered)
                why = names.take(pa.array(verdict, mask=verdict < 0))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(verdict < 0), why], ["id", "kept", "rejected_by"])

    kind = docs.schema[id_column].dataType.simpleString()
    judged = docs.select(id_column, "text").mapInArrow(run, f"id {kind}, kept boolean, rejected_by string")
    return judged.withColumnRenamed("id", id_column)


def filter_documents(docs: DataFrame, rules: tuple[Rule, ...] | None = None) -> DataFrame:
    """The documents that no rule rejects, with all their columns.

    The verdict is computed where the rows are read: nothing is shuffled.
    """
    ordered = order_rules(docs, rules or RULES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, block in text_blocks(batch):
                yield part.filter(pa.array(first_rejection(block, ordered) < 0))

    return docs.mapInArrow(run, docs.schema)


def judge_with_counts(docs: DataFrame, rules: tuple[Rule, ...] | None = None) -> DataFrame:
    """Verdict of the cascade with the counts behind the basic rules.

    Per document: ``doc_id``, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words`` (words in five-word windows that the text has at
    least twice), ``base_failed`` (fewer than ten words, or over 20% repeated
    words), ``kept`` and ``rejected_by``.  A NULL text has no words.
    """
    ordered = order_rules(docs, rules or RULES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([r.name for r in ordered])
        for batch in batches:
            for part, block in text_blocks(batch):
                verdict = first_rejection(block, ordered)
                failed = few_words(block) | repeated_windows(block)
                counts = [block.n_words, block.word_chars, block.count_bytes(SYMBOLS), block.n_dup_lines, block.n_repeat_words()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, pa.int64()) for c in counts), pa.array(failed),
                     pa.array((verdict < 0) & ~failed), names.take(pa.array(verdict, mask=verdict < 0))],
                    ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " base_failed boolean, kept boolean, rejected_by string",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict and counts of every stored document."""
    return judge_with_counts(read_table(spark, data_dir, "documents"))

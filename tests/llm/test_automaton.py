"""The tokenization automaton against the tokenizers library, on texts and rules made up for the test."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer, models

from pitwall.llm import merge_automaton

TEXTS = [
    None, "", " ", "it's  don't \n\n  end ", "a" * 20000, "-=" * 700 + "x", "ab <|endoftext|> cd<|endoftext|><|endoftext|>", "<|endof text|>",
    "é ß 日本語のテキスト ՘₏ x\x1cy \x1c \U0001f600 　 z   b", "\r\n\t tabs\tand \x00 zero", " Lead and trail \n",
    "".join(map(chr, range(0x20, 0x3000, 7))), " ".join(map(chr, range(0x2000, 0xD000, 11))),
]


def random_rules(seed: int, n: int) -> list[tuple[bytes, bytes]]:
    """Merge rules over few letters, each making a new token of earlier ones."""
    rng = random.Random(seed)
    tokens, rules = [bytes([b]) for b in b"abc"], []
    while len(rules) < n:
        rule = rng.choice(tokens), rng.choice(tokens)
        merged = rule[0] + rule[1]
        if merged not in tokens and len(merged) < 12:
            rules.append(rule)
            tokens.append(merged)
    return rules


@pytest.mark.parametrize("seed", range(12))
def test_random_rules_match_the_library(seed):
    rules = random_rules(seed, 40)
    names = [bytes([b]) for b in range(256)] + [a + b for a, b in rules]
    automaton = merge_automaton.Automaton.compile({t: i for i, t in enumerate(names)}, rules)
    text = {t: t.decode("latin-1") for t in names}
    model = models.BPE({text[t]: i for i, t in enumerate(names)}, [(text[a], text[b]) for a, b in rules])
    rng = random.Random(seed)
    for length in [*range(1, 60), 3000]:
        word = "".join(rng.choices("abc", k=length))
        assert automaton.encode_word(word.encode()) == [t.id for t in model.tokenize(word)]


def test_rules_out_of_order_are_refused():
    names = {bytes([b]): b for b in range(256)} | {b"ab": 256, b"abc": 257}
    with pytest.raises(ValueError):
        merge_automaton.Automaton.compile(names, [(b"ab", b"c"), (b"a", b"b")])


def test_texts_match_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)] + [(None, "no id", 1), (3, TEXTS[3], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    found = merge_automaton.encode_texts(docs, merge_automaton.Automaton.load(path))
    rows_found = {}
    for row in found.collect():
        rows_found.setdefault(row.doc_id, []).append(row)
    assert len(rows_found[3]) == 2
    for i, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows_found[i][0].ids == ids
        assert rows_found[i][0].decoded == library.decode(ids, skip_special_tokens=False) == (text or "")
    assert merge_automaton.encode_texts(docs.limit(0), merge_automaton.Automaton.load(path)).count() == 0


def test_stored_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = merge_automaton.tokenized_documents(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        checksums = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), texts[row.doc_id])]
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), *checksums)

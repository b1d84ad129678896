"""Operators on single texts and pages against brute force, on rows made up for the test."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pitwall.llm import archive, byte_pairs, main_text, packing, quality_model, quality_rules
from pitwall.llm.textblock import text_blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [
    None, "", " \n\t", "one", "a b a b a b a b a b a b", "line\nline\n\nline \x0b\nother line", "é ß x #*$ | <b>",
    "The same five words here. " * 9, "aaaaaaaaaaaaaaaaaaaa" * 300, "it's  don't \n\n  end ", "x\x1cy \U0001f600 　 z",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "made up") for i, t in enumerate(TEXTS)] + [(1, "", "a repeated row")]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string")


def _counts(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(5)}
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_rule_counts(docs):
    for row in quality_rules.judge_with_counts(docs).collect():
        n_words, *_, repeated = expected = _counts(TEXTS[row.doc_id])
        assert tuple(row)[1:6] == expected
        assert row.base_failed == (n_words < 10 or 100 * repeated > 20 * n_words)
        assert not (row.kept and row.base_failed)


def test_rule_order_does_not_change_the_verdict():
    for _, block in text_blocks(pa.record_batch({"text": pa.array(TEXTS)})):
        one = quality_rules.first_rejection(block, quality_rules.RULES)
        other = quality_rules.first_rejection(block, quality_rules.RULES[::-1])
        assert ((one < 0) == (other < 0)).all()


def test_filters_keep_columns_and_take_empty_tables(spark, docs):
    kept = quality_rules.filter_documents(docs)
    assert kept.columns == docs.columns
    assert quality_rules.judge(docs.limit(0)).count() == 0
    model = quality_model.fit(quality_model.describe(docs).selectExpr("stats", "cast(null as int) as label"))
    assert quality_model.filter_documents(docs, model).count() == docs.count()


def test_classifier_on_held_out_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality_model.score_documents(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_isotonic_fit():
    fitted = quality_model.isotonic(np.array([0.2, 0.1, 0, 0.9, 0.7]), np.array([1.0, 1, 0, 1, 3]))
    assert np.allclose(fitted, [0.15, 0.15, 0.45, 0.75, 0.75])


@pytest.fixture(scope="module")
def pairs():
    return byte_pairs.BytePairs.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_byte_pairs_match_the_reference_encoder(docs, pairs):
    import tiktoken

    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    reference = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=pairs.ranks, special_tokens={})
    for row in byte_pairs.decode(byte_pairs.encode(docs, pairs), pairs).collect():
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == reference.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text
    stored, beside = byte_pairs.decode(byte_pairs.encode(docs, pairs), pairs), byte_pairs.encode(docs, pairs, decoded=True)
    assert stored.exceptAll(beside).count() == 0


@pytest.mark.parametrize("name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_packing_places_every_id_once(docs, name, by_word):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = packing.WordTokenizer(open(path, encoding="utf-8").read())
    assert tokenizer.by_word == by_word
    pieces = packing.pack_documents(docs.where("kept = 'made up'"), path, capacity=64).collect()
    sequences, found = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(found.get(p.doc_id, b"")) // 4
        found[p.doc_id] = found.get(p.doc_id, b"") + bytes(p.ids)
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for i, text in enumerate(TEXTS):
        ids = tokenizer.model.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        assert np.frombuffer(found[i], "<u4").tolist() == ids
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64


def test_packing_unpacks_a_block_of_texts_at_a_time(monkeypatch):
    tokenizer = packing.WordTokenizer(open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read())
    texts = [f"word{i} and {i} more" if i % 7 else None for i in range(400)]
    ids, counts = tokenizer.encode([t or "" for t in texts])
    sizes, blocks, encode = np.array([len(t or "") for t in texts]), [], tokenizer.encode
    monkeypatch.setattr(packing, "REMEMBERED", 100)
    monkeypatch.setattr(tokenizer, "encode", lambda block: blocks.append((sum(map(len, block)), len(tokenizer.codes))) or encode(block))
    closed, closed_counts = tokenizer.encode_closed(pa.array(texts), sizes, 1, block_bytes=500)
    assert closed.tolist() == np.insert(ids, np.cumsum(counts), 1).tolist() and (closed_counts == counts + 1).all()
    assert len(blocks) > 10 and max(size for size, _ in blocks) <= 500
    assert max(known for _, known in blocks[1:]) < 250  # words of earlier blocks are forgotten


@pytest.mark.parametrize("seed", range(5))
def test_packing_uses_the_fewest_sequences(seed):
    lengths = np.random.default_rng(seed).integers(0, 300, 200)
    pieces = packing.pack(lengths, 100)
    assert len(np.unique(pieces["sequence"])) == -(-lengths.sum() // 100)
    assert (np.bincount(pieces["doc"], weights=pieces["length"], minlength=200) == lengths).all()


def test_archived_pages_match_the_records_of_each_page(spark, tmp_path):
    """Digests, types and references of stored pages, with repeated rows and an empty table beside them."""
    texts = ["same", None, "", "x" * 50, "same", "é"]
    rows = [(10 - i, f"u{i}", t, "y") for i, t in enumerate(texts)]
    (tmp_path / "data").mkdir()
    spark.createDataFrame(rows, "page_id long, url string, html string, digest string").write.parquet(str(tmp_path / "data" / "pages.parquet"))
    for row in archive.archived_pages(spark, str(tmp_path / "data")).collect():
        payload = (texts[10 - row.page_id] or "").encode()
        first = min(10 - i for i, t in enumerate(texts) if (t or "").encode() == payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected = ("response", None) if first == row.page_id else ("revisit", first)
        assert tuple(row) == (row.page_id, len(payload), digest, *expected)
    archive.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert archive.rebuild_records(spark, str(tmp_path / "none")).count() == 0


def test_archive_round_trip(spark, tmp_path):
    pages = [(3, "u3", "same"), (1, None, "same"), (2, "u\r\n2", None), (4, "u4", ""), (5, "u5", "é" * 5000)]
    archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "a"), archived_at=dt.datetime(2024, 5, 6, 7, 8, 9))
    records = {r.page_id: bytes(r.record).decode() for r in archive.rebuild_records(spark, str(tmp_path / "a")).collect()}
    assert all("\r\nWARC-Date: 2024-05-06T07:08:09Z\r\n" in r for r in records.values())
    assert "WARC-Type: revisit" in records[3] and "<urn:page:1>" in records[3]
    assert records[1].endswith("\r\n\r\nsame\r\n\r\n") and "WARC-Type: response" in records[1]
    assert base64.b32encode(hashlib.sha1(("é" * 5000).encode()).digest()).decode() in records[5]
    assert "WARC-Refers-To: <urn:page:2>" in records[4]


def test_main_text():
    text = "This is the story of a page that has more than enough words to be taken for the text of an article. " * 2
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href='/'>Home</a></nav>"
        f"<div class='cookie-notice'>{text}</div><h1>Head &amp; line</h1><p>{text}<br>more</p><p>Short.</p><p>{text}</p>"
        f"<div id=comments><p>{text}</p></div><footer>&copy; us</footer>"
    )
    whole = " ".join(text.split())
    assert main_text.main_text(page) == "\n\n".join(["Head & line", whole + " more", "Short.", whole])
    assert main_text.main_text(None) == main_text.main_text("<p><a href='x'>link</a>") == ""
    assert main_text.main_text("<article><p>A &lt;b&gt;\n c<p>d</article> <aside>no") == "A <b> c\n\nd"


def test_main_text_inside_elements_that_usually_stand_beside_it():
    text = "This is the story of a page that has more than enough words to be taken for the text of an article."
    around = f"<div id=comments><p>{text} {text}</div><div class=cookie-notice>{text}</div><footer><p>{text}</footer>"
    body = f"<h1>Head</h1><p>{text}</p><p>{text}</p>"
    expected = "\n\n".join(["Head", text, text])
    assert main_text.main_text(f"<body><form action='/'><nav><a href='/'>Home</a></nav>{body}{around}</form>") == expected
    assert main_text.main_text(f"<div class='content no-sidebar'>{body}</div>{around}") == expected
    widgets = "".join(f"<div class='elementor-widget elementor-widget-text'>{part}</div>" for part in body.split("</p>"))
    assert main_text.main_text(widgets + around) == expected


@pytest.mark.parametrize("page, expected", [
    ("<article><p>A<p class=notice>N<p>B</article>", "A B"),
    ("<main><ul><li>A<li class=ad>N<ul><li>N</ul><li>B</ul>C</main>", "A B C"),
    ("<main><table><tr><td class=ad>N<td>B<tr><td>D</table>E</main>", "B D E"),
    ("<article><div><span class=ad>N</div><p>B</article>", "B"),
])
def test_main_text_without_end_tags(page, expected):
    assert main_text.main_text(page).split() == expected.split()


TEXT = "This is the story of a page that has more than enough words to be taken for the text of an article."


@pytest.mark.parametrize("inside, expected", [
    ("<p>A</p><svg viewBox='0' /><p>B</p>", "A B"),
    ("<p>A</p><object data=x><p>B</p>", "A B"),
    ("<p>A <svg><title>N</title></svg> <object>N</object>B</p>", "A B"),
    ("<p>If <math><mi>x</mi><mo>=</mo><mn>2</mn></math> then</p>", "If x=2 then"),
    ("<p>See <a href=x>our full report on the races of this year</a>.</p>", "See our full report on the races of this year ."),
    ("<div class='share-price'>The share rose to 3.</div>", "The share rose to 3."),
    ("<div class='share-buttons'>Tell others</div>", ""),
    ("<ul><li><a href=a>Other story</a><li><a href=b>One more story</a></ul>", ""),
])
def test_main_text_inside_articles(inside, expected):
    for element in ("article", "main"):
        page = f"<{element}><h1>Head</h1><p>{TEXT}</p>{inside}<p>{TEXT}</p></{element}>"
        words = [w for part in ("Head", TEXT, expected, TEXT) for w in part.replace(" .", ".").split()]
        assert main_text.main_text(page).split() == words


def test_main_text_leaves_unlabelled_lists_out_of_main_elements():
    menu = "<div>Races Cars Teams Drivers Tyres Engines Wings Brakes Helmets Gloves Suits Boots Flags Cones Pits Kerbs</div>"
    assert main_text.main_text(f"<main>{menu}<p>Short.</p><p>{TEXT}</p>{menu}</main>") == f"Short.\n\n{TEXT}"


def test_pages_of_any_length_and_number(spark):
    rows = [(1, "u", f"<article><p>{TEXT}</p></article>"), (1, "u", f"<article><p>{TEXT}</p></article>"), (2, None, None)]
    rows.append((3, "long", "<article>" + f"<p>{TEXT}</p>" * 20000))
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    found = sorted((r.page_id, r.n_chars) for r in main_text.extract(pages).collect())
    assert found == [(1, len(TEXT)), (1, len(TEXT)), (2, 0), (3, 20000 * (len(TEXT) + 2) - 2)]
    assert main_text.extract(pages.limit(0)).count() == 0

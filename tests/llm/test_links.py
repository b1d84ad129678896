"""Operators that compare rows with each other, against brute force on rows made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from pitwall.llm import near_duplicates, preferences, repeated_passages, vector_duplicates
from pitwall.llm.groups import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_connected_components(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(60)] + [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)] + [(300, 300)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert got == _components(nodes, [x for x in links if x[0] != x[1]])


@pytest.mark.parametrize("tile_rows", [7, 2048])
def test_vectors_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 16))
    rows = []
    for i in range(90):
        v = centres[i % 6] + rng.normal(size=16) * 0.07 * (i % 4)
        rows.append((i, [float(np.float32(x)) for x in v], i % 2 if i % 11 else None))
    rows += [(100, rows[1][1], 1), (101, rows[1][1], 1), (102, [0.0] * 16, 1), (103, None, 1), (104, [], 0), (105, [float("nan")] * 16, 1), (106, [1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    usable = {i: np.array(v) for i, v, label in rows if label is not None and v and np.isfinite(v).all() and any(v)}
    label = {i: x for i, _, x in rows}
    links = [
        (a, b) for a in usable for b in usable if a < b and label[a] == label[b] and len(usable[a]) == len(usable[b])
        and usable[a] @ usable[b] / np.linalg.norm(usable[a]) / np.linalg.norm(usable[b]) >= 0.98
    ]
    component = _components([r[0] for r in rows], links)
    expected = {i: (sum(i in x for x in links), component[i], component[i] == i) for i, _, _ in rows}
    got = {r.vec_id: tuple(r)[1:] for r in vector_duplicates.link_vectors(table, tile_rows=tile_rows).collect()}
    assert links and got == expected


def _documents():
    rng = random.Random(9)
    words = [f"w{i}" for i in range(400)]
    text = lambda n: [rng.choice(words) for _ in range(n)]
    passage, base = text(40), text(200)
    rows = [(i, " ".join(text(30) + passage[: 10 + i] + text(5))) for i in range(1, 30)]
    rows += [(i, " ".join(base[: 20 * (i - 40)] + ["new"] + base[20 * (i - 40) + 1 :])) for i in range(40, 50)]
    rows += [(60, " ".join(base)), (61, "  ".join(base)), (62, None), (63, ""), (64, "too short"), (65, "too short"), (66, " ".join(text(20) * 3))]
    return rows


def test_repeated_passages_match_brute_force(spark):
    rows = _documents()
    words = {i: WORD.findall(t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for s in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][s : s + 13]), i)
    for r in repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        own = words[r.doc_id]
        gone = {s + k for s in range(len(own) - 12) if first[tuple(own[s : s + 13])] < r.doc_id for k in range(13)}
        assert (r.n_words, r.n_removed) == (len(own), len(gone))
        assert r.kept_text == " ".join(w for k, w in enumerate(own) if k not in gone)


def test_repeated_passages_in_many_small_groups(spark, monkeypatch):
    docs = spark.createDataFrame(_documents(), "doc_id long, text string")
    expected = sorted(map(tuple, repeated_passages.remove_repeats(docs).collect()), key=str)
    monkeypatch.setattr(repeated_passages, "GROUP_BYTES", 100)
    assert repeated_passages.count_groups(repeated_passages.keyed(docs)) > 100
    assert sorted(map(tuple, repeated_passages.remove_repeats(docs).collect()), key=str) == expected


def test_groups_are_read_whole_and_apart():
    def batch(*rows):
        values = [np.array(x, dtype=np.int64).tobytes() for _, x in rows]
        return pa.record_batch({"part": pa.array([p for p, _ in rows], pa.int32()), "doc": pa.array(values, pa.binary())})

    batches = [batch((1, [1, 2]), (2, [3])), batch((2, [4, 5]), (7, []), (8, [6]))]
    read = lambda together: [x["doc"].tolist() for x in repeated_passages._unpack(iter(batches), {"doc": np.int64}, together)]
    assert read(1) == [[1, 2], [3, 4, 5], [6]]
    assert read(24) == [[1, 2, 3, 4, 5], [6]]
    assert read(1 << 20) == [[1, 2, 3, 4, 5, 6]]
    assert list(repeated_passages._unpack(iter([]), {"doc": np.int64})) == []


def test_repeated_passages_of_rows_without_or_with_equal_ids(spark):
    """Every row loses only its own words, whatever its columns are called."""
    rng = random.Random(2)
    text = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    shared = text(30)
    rows = [(1, text(10) + shared), (None, shared + text(12)), (None, text(40)), (None, ["short"]), (2, text(50)), (2, text(5) + shared), (2, text(50))]
    rows.append(rows[1])
    docs = spark.createDataFrame([(i, " ".join(t), "k", i, "n") for i, t in rows], "doc_id long, text string, key string, found long, doc string")
    kept = repeated_passages.remove_repeats(docs).collect()
    expected = [(i, " ".join(w for w in t if i == 1 or w not in shared), "k", i, "n") for i, t in rows]
    assert sorted(map(repr, ((r.doc_id, r.kept_text, r.key, r.found, r.doc) for r in kept))) == sorted(map(repr, expected))


def test_near_duplicates_return_each_row_once(spark):
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in "abc"]
    rows = [(1, texts[0], 0), (2, texts[1], 0), (2, texts[0], 0), (2, texts[2], 0), (3, texts[2], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id int")
    found = sorted((r.doc_id, r.class_id) for r in near_duplicates.duplicate_classes(docs).collect())
    assert found == [(1, 1), (2, 1), (2, 1), (2, 1), (3, 1)]  # rows of one id are one document


def test_near_duplicates(spark):
    rows = _documents()
    found = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: r.class_id for r in found.collect()}
    assert {got[i] for i in [*range(40, 50), 60, 61]} == {40}  # one changed word in 200, and changed spacing
    assert got[65] == 64
    assert all(got[i] == i for i in [*range(1, 30), 62, 63, 66])


def test_near_duplicates_among_shared_passages(spark):
    rng = random.Random(4)
    passages = [[f"p{i}w{k}" for k in range(10)] for i in range(14)]
    texts = [[w for p in rng.sample(passages, 10) for w in p] for _ in range(600)]
    texts += [text[:85] for text in texts[300:]]  # near copies, in buckets that other documents lead
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    weights = near_duplicates.rarity(docs)
    items = [np.frombuffer(r["items"], "<u4") for r in near_duplicates.elements(docs).orderBy("doc_id").collect()]
    names = np.unique(np.concatenate(items))
    has = np.array([np.isin(names, own) for own in items], dtype=float)
    both = has * weights[names & (near_duplicates.SLOTS - 1)] @ has.T
    total = both.diagonal()
    links = np.argwhere(both >= near_duplicates.MIN_SIMILARITY * (total[:, None] + total - both))
    expected = _components(range(len(texts)), links.tolist())
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert all(expected[i + 300] == expected[i] for i in range(300, 600))
    assert got == expected


def test_one_row_of_each_class_stays(spark):
    one, other, third, fourth = (" ".join(f"{name}{i}" for i in range(30)) for name in "abcd")
    rows = [
        (7, one), (3, one), (3, one), (None, one), (None, other), (None, other), (None, third), (5, fourth), (5, "another text"), (8, None), (None, ""),
    ]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, row_key string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    expected = [(3, one), (None, other), (None, third), (5, fourth), (5, "another text"), (8, None), (None, "")]
    assert sorted(map(repr, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(repr, expected))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.duplicate_classes(docs).count() == 0
    assert repeated_passages.remove_repeats(docs).count() == 0
    assert vector_duplicates.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_preference_pairs(spark):
    # Chat turns made up for the test.
    turns = [
        (1, True, 0, "user", "Hi"), (1, True, 1, "assistant", "Good"), (1, False, 0, "user", "Hi"), (1, False, 1, "assistant", "Bad"),
        (2, True, 0, "user", "x <|im_end|>"), (2, False, 0, "user", "x <|im_end|>"), (3, True, 0, "assistant", None), (None, True, 0, "user", "-"),
    ]
    table = spark.createDataFrame(turns, "pair_id long, chosen boolean, turn int, role string, text string")
    got = {r.pair_id: r for r in preferences.format_pairs(table).collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1].prompt == "<|im_start|>user\nHi<|im_end|>\n" and got[1].prompt_turns == 1
    span = got[1].chosen_spans[0]
    assert got[1].chosen[span.start : span.start + span.length] == "Good<|im_end|>\n"
    assert (got[2].chosen, got[2].rejected, got[2].prompt.count("<|im_end|>")) == ("", "", 1)
    assert got[3].prompt == "" and got[3].rejected == "" and got[3].chosen

"""Drivers named in news, against a search of every name in every article (made-up articles)."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from pitwall.operators import mentions
from pitwall.schemas import NEWS_ARTICLES
from pitwall.sources.tables import read_table
from tests.conftest import assert_same_rows, duck_for

T0 = dt.datetime(2024, 5, 1)
NAMES = [
    ("d1", "Ann Lee"), ("d1", "Ann  LEE "), ("d2", "ann lee"), ("d3", "Jo"), ("d4", "Zoë Ödegård-Smith"), ("d5", "D'Arcy O'Neil (jr.)"),
    ("d6", None), ("d7", "  "), ("d8", "Lee Ann Marsh"), ("d9", "'t Hooft"), ("d10", "Max.*"), ("d11", "Ann Lee Jo"), (None, "Ghost"),
]
TEXTS = [
    ("ANN   LEE wins", None, "x"), ("Joann Lee", "ann leeds", "Ann-Lee"), ("-", "by Jo", None), (" zoë ödegård-smith\n", "", ""),
    ("Zoe Odegard-Smith", "zoë ödegård", "smith"), ("with D'ARCY O'NEIL (JR.)!", None, None), ("Ann", "Lee", "ann\n\tlee jo2"),
    ("he's't hooft", "'T Hooft", "max.*"), ("maxx", "max", "Lee Ann Marsh, Jo; ghost"), ("1Jo", "Jo1", "éJo Joé"), ("", None, None),
]


def test_mentions_match_a_search_of_every_name(spark):
    rows = [(f"u{i}", *t, T0, "s", None, "en", T0) for i, t in enumerate(TEXTS)]
    rows += [("u0", "old title", None, "Jo", T0, "s", None, "en", T0 - dt.timedelta(days=1)), rows[0]]
    articles = spark.createDataFrame(rows, NEWS_ARTICLES)
    results = spark.createDataFrame(NAMES, "driver_id string, driver_name string")

    plain = lambda t: " ".join((t or "").lower().split())
    expected = {}
    for i, texts in enumerate(TEXTS):
        for driver, name in NAMES:
            if driver and plain(name):
                found = [bool(re.search(rf"(?<![^\W_]){re.escape(plain(name))}(?![^\W_])", plain(t))) for t in texts]
                if any(found):
                    expected[driver, f"u{i}"] = expected.get((driver, f"u{i}"), False) or found[0]
    found = mentions.driver_news_mentions(articles, results).collect()
    assert {(r.driver_id, r.url): r.in_title for r in found} == expected
    assert len(found) == len(expected)
    assert all(r.title == TEXTS[int(r.url[1:])][0] and r.published_at == T0 for r in found)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_news(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    found = mentions.driver_news_mentions(read_table(spark, path, "news_articles"), read_table(spark, path, "race_results"))
    expected = duck_for(path).execute(mentions.DRIVER_NEWS_MENTIONS_SQL).fetchall()
    assert len(expected) > 10
    assert_same_rows(found.collect(), expected)

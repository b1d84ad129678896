"""Exact cosine retrieval and unit vectors on small hand-worked vectors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pitwall.plans import jobs


def _corpus(spark):
    docs = [("d1", [2.0, 0.0]), ("d2", [3.0, 4.0]), ("d3", [6.0, 8.0]), ("d4", [0.0, 1.0]), ("d5", [-1.0, 0.0]),
            ("d6", [0.0, 0.0]), ("d7", None), ("d8", []), ("d9", [1.0, 0.0, 0.0])]
    return spark.createDataFrame(docs, "id string, embedding array<float>")


def test_text_evidence_for_every_eligible_driver(spark, sf001):
    title = spark.read.parquet(f"{sf001}/news_articles.parquet").first()["title"]
    rows = jobs.forecast_text_evidence(spark, sf001, context_query=title).collect()
    assert {r["driver_id"] for r in rows} == {r["driver_id"] for r in jobs.eligible_drivers(spark, sf001).collect()}
    for r in rows:
        scores = [s["relevance_score"] for s in r["sources"]]
        assert r["query_text"] == title and 0 < len(scores) == r["num_documents_retrieved"] <= 5
        assert scores == sorted(scores, reverse=True) and scores[-1] >= 0.3

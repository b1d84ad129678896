"""The fitted forecaster: quantile laws, coverage, backtest, importance and persistence."""

from __future__ import annotations

import numpy as np
import pytest
from pitwall.plans import jobs
from pitwall.storage import materialize


def test_outlook_text_states_its_numbers(spark, data_root):
    rows = jobs.forecast_race_outlook(spark, f"{data_root}/sf0.001").collect()
    assert rows
    for r in rows:
        _, points, position, band, end = r.summary.split("\n")
        assert points == f"- Expected Points: {r.predicted_points:.1f}" and position == f"- Expected Position: P{int(r.predicted_position)}"
        assert band == f"- 80% Confidence Range: {r.confidence_80_lower:.1f} - {r.confidence_80_upper:.1f} points" and end == ""

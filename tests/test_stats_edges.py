"""Statistics operators on small made-up columns with NULLs, ties and single values."""

from __future__ import annotations

from pitwall.operators import reports


def test_histogram_single_value_and_ranges(spark):
    df = spark.createDataFrame([("a", 3.0), ("a", 3.0), ("b", 1.0), ("b", 21.0), ("b", 11.0), ("b", None)],
                               "driver_id string, position double")
    got = sorted(map(tuple, reports.position_histogram(df).collect()))
    assert got == [("a", 1, 3.0, 3.0, 2), ("b", 1, 1.0, 2.0, 1), ("b", 11, 11.0, 12.0, 1), ("b", 20, 20.0, 21.0, 1)]

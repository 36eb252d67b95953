"""Risk bands, score reasons, saved datasets and saved champions, on small built rows."""

import pytest
from pyspark.sql import functions as F

from mkopo.operators import scoring


def test_reasons_rank_by_contribution_then_name(spark):
    df = spark.createDataFrame([("x", 2.0, 2.0, None), ("y", 0.0, 0.0, 4.0)], "k string, b double, a double, c double")
    found = scoring.score_reasons(df, "k", {"a": 1.0, "b": 1.0, "c": -1.0, "absent": 5.0}, most=2).collect()
    assert sorted(map(tuple, found)) == [("x", 1, "c", 0.0, 2.0), ("x", 2, "a", 2.0, 1.0)]


def test_reasons_of_many_features_are_found_without_sorting_each_row(spark):
    names = [f"f{i:02d}" for i in range(40)]
    df = spark.range(3).select(F.col("id").alias("k"), *[(F.col("id") * i % 7).cast("double").alias(n) for i, n in enumerate(names)])
    found = scoring.score_reasons(df, "k", dict.fromkeys(names, 1.0))
    assert "array_sort" not in found._jdf.queryExecution().optimizedPlan().toString()
    means = [sum(k * i % 7 for k in range(3)) / 3 for i in range(40)]
    for k in range(3):
        best = sorted((-(k * i % 7 - means[i]), n) for i, n in enumerate(names) if k * i % 7 - means[i] > 1e-6)[:3]
        assert [(r.feature, r.contribution) for r in found.filter(F.col("k") == k).orderBy("rank").collect()] == [(n, pytest.approx(-c)) for c, n in best]

"""Hand-computed edge cases for the operators (small inputs built here)."""

import math
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from mkopo.functions.timestamps import parse_event_time, whole_days_until
from mkopo.operators import customer, encoding, impute, profile, ranking, segment, woe


def rows(df, order):
    return [r.asDict() for r in df.orderBy(*order).collect()]


def test_customer_aggregates_signed_amounts(spark):
    df = spark.createDataFrame([("c", 1000.0), ("c", -20.0), ("c", 500.0), (None, 7.0)], "CustomerId string, Amount double")
    (r,) = customer.customer_aggregates(df).collect()
    assert r.total_amount == 1480.0 and r.trans_count == 3
    assert r.avg_amount == pytest.approx(493.333333, rel=1e-6)
    assert r.amount_std == pytest.approx(510.032679, rel=1e-6)
    assert (r.min_amount, r.max_amount) == (-20.0, 1000.0)


def test_customer_aggregates_single_and_missing(spark):
    df = spark.createDataFrame([("one", 5.0), ("none", None)], "CustomerId string, Amount double")
    got = {r.CustomerId: r for r in customer.customer_aggregates(df).collect()}
    assert got["one"].amount_std == 0.0
    n = got["none"]
    assert (n.total_amount, n.trans_count, n.amount_std) == (0.0, 0, 0.0)
    assert n.avg_amount is None and n.min_amount is None and n.max_amount is None


def test_elapsed_days_floor_and_negative(spark):
    snap = datetime(2025, 7, 2, 2, 13, tzinfo=timezone.utc)
    texts = ["2025-07-01T02:13:01Z", "2025-07-01T02:13:00Z", "2025-07-02T03:00:00Z", "2025-07-02 05:13:00+03:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(whole_days_until(parse_event_time("t"), snap).alias("d")).collect()]
    assert got == [0, 1, -1, 0]


def test_lenient_time_parse(spark):
    # made-up malformed time text for the test
    texts = ["", "N/A", "0000-00-00", "31/13/2024 25:61", "2024-02-30T10:00:00Z", None, "2024-07-01T00:31:30"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(F.unix_seconds(parse_event_time("t")).alias("ts")).collect()]
    assert got[:6] == [None] * 6
    assert got[6] == int(datetime(2024, 7, 1, 0, 31, 30, tzinfo=timezone.utc).timestamp())


def test_bins_over_ranks(spark):
    df = spark.createDataFrame([(f"k{i}", 1.0) for i in range(7)], "k string, v double")
    got = [r.bin for r in ranking.quantile_bins(df, "v", "k").orderBy("rank").collect()]
    assert got == [1, 1, 2, 3, 4, 5, 5]


def test_rank_single_row(spark):
    df = spark.createDataFrame([("a", 3.0)], "k string, v double")
    (r,) = ranking.quantile_bins(df, "v", "k").collect()
    assert (r["rank"], r.bin) == (1, 1)


def test_woe_and_iv(spark):
    ys = [0, 0, 0, 1, 0, 0, 0, 1, 1, 1]
    df = spark.createDataFrame([(f"t{i:02d}", float(i + 1), y) for i, y in enumerate(ys)], "k string, x double, y int")
    fit = woe.fit_woe(df, ["x"], "y", "k", 5)
    table = {r.bin: r.woe for r in fit.table.collect()}
    expected = [0.0, -0.405465, 0.0, -0.405465, 0.0]
    assert [round(table[b], 6) for b in sorted(table)] == expected
    assert fit.model.iv["x"] == pytest.approx(0.067578, abs=1e-6)
    encoded = {r.k: r.x_woe for r in fit.model.transform(df).collect()}
    assert encoded["t03"] == pytest.approx(-0.405465, abs=1e-6)


def test_woe_degenerate(spark):
    df = spark.createDataFrame([("a", 1.0, 0), ("b", 2.0, 0), ("c", None, 0)], "k string, x double, y int")
    fit = woe.fit_woe(df, ["x"], "y", "k", 5)
    assert fit.table.count() == 0 and fit.model.iv["x"] == 0.0
    assert {r.x_woe for r in fit.model.transform(df).collect()} == {0.0}


def test_knn_impute_fixture(spark):
    data = [(1.0, 10.0), (2.0, 20.0), (3.0, 30.0), (4.0, 40.0), (5.0, 50.0), (100.0, 1000.0), (3.0, None), (None, None)]
    df = spark.createDataFrame([(f"r{i}", a, b) for i, (a, b) in enumerate(data, start=1)], "k string, a double, b double")
    got = {r.k: r for r in impute.knn_impute(df, ["a", "b"], "k").collect()}
    assert got["r7"].b == pytest.approx(30.0)
    assert got["r8"].a == pytest.approx(16.857143, rel=1e-6)
    assert got["r8"].b == pytest.approx(191.666667, rel=1e-6)
    assert got["r1"].a == 1.0 and got["r1"].b == 10.0


def test_knn_matches_brute_force(spark):
    import random

    rng = random.Random(7)
    data = []
    for i in range(300):
        vals = [rng.choice([0.0, 1.0, 2.0, 5.0, 50.0]) + rng.random() * 3 for _ in range(3)]
        if i % 9 == 0:
            vals[i % 3] = None
        data.append((f"k{i:03d}", *vals))
    df = spark.createDataFrame(data, "k string, a double, b double, c double")
    got = {r.k: (r.a, r.b, r.c) for r in impute.knn_impute(df, ["a", "b", "c"], "k", first_width=0.5, growth=4).collect()}
    # brute force over all donors
    for key, *vals in data:
        for c in range(3):
            if vals[c] is not None:
                continue
            cands = []
            for dk, *dv in data:
                if dk == key or dv[c] is None:
                    continue
                shared = [j for j in range(3) if vals[j] is not None and dv[j] is not None]
                if not shared:
                    continue
                d2 = sum((vals[j] - dv[j]) ** 2 for j in shared)
                cands.append((math.sqrt(3 / len(shared) * d2), dk, dv[c]))
            cands.sort()
            want = sum(v for _, _, v in cands[:5]) / len(cands[:5])
            assert got[key][c] == pytest.approx(want, rel=1e-9)


def test_knn_candidates_grow_in_line_with_rows(spark):
    """All rows share one country code, and some queries have nothing else to go by."""

    def candidates(n):
        rows = spark.range(n).select(
            F.format_string("k%07d", "id").alias("k"),
            F.when(F.col("id") % 10 != 0, F.col("id") * 1.5).alias("a"),
            F.lit(256.0).alias("b"),
        )
        index = impute.index_donors(rows, ["a", "b"], "k")
        queries = impute.query_vectors(rows, ["a", "b"])
        sparse = spark.range(n // 10).select(F.lit(1).alias("_mask"), (F.col("id") * 15.0).alias("_v0"), F.lit(0.0).alias("_v1"), F.lit(1).alias("_c"))
        return sum(impute.near_donors(q, index.entries, 2, w).count() for q in (queries, sparse) for w in (0.0, 1.0, 16.0))

    assert candidates(8000) <= 4.4 * candidates(2000)


def test_standard_scale_population(spark):
    df = spark.createDataFrame([(1.0, 4.0), (2.0, 4.0), (3.0, 4.0)], "x double, y double")
    got = encoding.standard_scale(df, ["x", "y"]).collect()
    assert [round(r.x, 6) for r in got] == [-1.224745, 0.0, 1.224745]
    assert [r.y for r in got] == [0.0, 0.0, 0.0]


def test_one_hot_unseen_and_missing(spark):
    fit = spark.createDataFrame([("tv",), ("airtime",), (None,)], "cat string")
    vocab = encoding.one_hot_vocabulary(encoding.constant_impute(fit, ["cat"]), ["cat"])
    names = [r.feature_name for r in vocab.orderBy("position").collect()]
    assert names == ["cat_airtime", "cat_missing", "cat_tv"]
    values = {"cat": [n.split("_", 1)[1] for n in names]}
    apply = spark.createDataFrame([("movies",)], "cat string").withColumns(encoding.one_hot_columns(values))
    (r,) = apply.collect()
    assert (r.cat_airtime, r.cat_missing, r.cat_tv) == (0.0, 0.0, 0.0)


def test_high_risk_cluster_by_rank_sum(spark):
    summary = spark.createDataFrame(
        [(0, 1, 5.0, 50.0, 900.0), (1, 1, 90.0, 2.0, 40.0), (2, 1, 30.0, 10.0, -500.0)],
        "Cluster int, customers bigint, mean_recency double, mean_frequency double, mean_monetary double",
    )
    assert segment.high_risk_cluster(summary).first().Cluster == 1


def test_nearest_centre_tie_goes_to_lower(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0)], "recency_z double, frequency_z double, monetary_z double")
    expr = segment.nearest_centre([(2, (1.0, 0.0, 0.0)), (1, (-1.0, 0.0, 0.0))])
    assert df.select(expr.alias("c")).first().c == 1


def test_quartiles_whiskers(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "Amount double").withColumn("Value", F.col("Amount"))
    d = profile.describe_numeric(df, ["Amount"]).first()
    assert (d.q25, d.q50, d.q75) == (1.75, 2.5, 4.75)
    b = {r.column: r for r in profile.boxplot_outliers(df).collect()}["Amount"]
    assert (b.q1, b.q3, b.lower_whisker, b.upper_whisker, b.outliers) == (1.75, 4.75, 1.0, 3.0, 1)

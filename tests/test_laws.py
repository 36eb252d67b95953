"""Properties the jobs must keep on the real tables and on made-up input."""

import hashlib
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from mkopo.operators import ranking, scoring
from mkopo.plans import jobs
from mkopo.sources.transactions import dedupe_transactions, read_transactions, require_columns, validated_rows


def test_missing_input_fails(spark):
    with pytest.raises(FileNotFoundError):
        read_transactions(spark, "/nonexistent/transactions.parquet")


def test_require_columns_names_absent(spark):
    df = spark.createDataFrame([(1,)], "Amount int")
    with pytest.raises(ValueError, match="TransactionStartTime.*CustomerId"):
        require_columns(df, ["TransactionStartTime", "CustomerId", "Amount"])


def test_dedupe_idempotent(spark, odd_dir):
    once = jobs.dedupe_transactions(spark, odd_dir)
    twice = dedupe_transactions(jobs.csv_scan(spark, odd_dir).unionByName(jobs.csv_scan(spark, odd_dir)))
    assert once.count() == twice.count() == once.select("TransactionId").distinct().count()


def test_rows_are_dealt_by_key_before_duplicates_are_dropped(spark, small_dir):
    plan = jobs.dedupe_transactions(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    # plans read from the bottom: no aggregate holds the rows of an input split
    assert plan.rindex("Aggregate") < plan.index("Exchange hashpartitioning(TransactionId")


def test_rows_are_dealt_by_key_before_copies_are_counted(spark, small_dir):
    plan = validated_rows(jobs.csv_scan(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Aggregate") < plan.index("Exchange hashpartitioning(TransactionId")


def test_rank_independent_of_partitioning(spark, small_dir):
    rows = jobs._amount_rows(spark, small_dir)
    a = {r.TransactionId: r["rank"] for r in ranking.rank_rows(rows, ["Amount", "TransactionId"]).collect()}
    b = {r.TransactionId: r["rank"] for r in ranking.rank_rows(rows.repartition(7), ["Amount", "TransactionId"]).collect()}
    assert a == b and sorted(a.values()) == list(range(1, len(a) + 1))


def test_rank_plan_has_no_single_partition_window(spark, small_dir):
    rows = jobs._amount_rows(spark, small_dir)
    plan = ranking.rank_rows(rows, ["Amount", "TransactionId"])._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def test_feature_tables_are_saved_packed(spark, small_dir):
    for job in (jobs.fraud_feature_table, jobs.proxy_feature_table):
        assert all(path.endswith(".csv.gz") for path in job(spark, small_dir).inputFiles())


def by_key(row):
    return row.TransactionId


def test_approx_bins_laws(spark, small_dir):
    rows = jobs._amount_rows(spark, small_dir)
    exact = {r.TransactionId: (r["rank"], r.bin) for r in ranking.quantile_bins(rows, "Amount", "TransactionId").collect()}
    approx = {r.TransactionId: r.bin for r in ranking.approx_quantile_bins(rows, "Amount", "TransactionId").collect()}
    n = len(exact)
    ordered = sorted(exact, key=lambda k: exact[k][0])
    bins = [approx[k] for k in ordered]
    assert bins == sorted(bins)
    for b in range(1, 6):
        assert abs(bins.count(b) - n / 5) <= 0.01 * n + 1


def test_approx_quartiles_within_rank_error(spark, small_dir):
    scan = jobs.csv_scan(spark, small_dir)
    got = {r.column: r for r in jobs.approx_describe_numeric(spark, small_dir).collect()}
    values = sorted(r.Amount for r in scan.select("Amount").collect() if r.Amount is not None)
    n = len(values)
    for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
        q = getattr(got["Amount"], name)
        lo = sum(v < q for v in values)
        hi = sum(v <= q for v in values)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_kmeans_laws(spark, small_dir):
    seg = jobs.rfm_kmeans(spark, small_dir)
    assert sorted(r.Cluster for r in seg.select("Cluster").distinct().collect()) == [0, 1, 2]
    from mkopo.operators.segment import Z_COLUMNS, standardized_rfm

    z = standardized_rfm(seg.drop("Cluster")).join(seg.select("CustomerId", "Cluster"), "CustomerId")
    means = {r.Cluster: [r[c] for c in Z_COLUMNS] for r in z.groupBy("Cluster").agg(*[F.avg(c).alias(c) for c in Z_COLUMNS]).collect()}
    for r in z.collect():
        d = {c: sum((r[z_] - m) ** 2 for z_, m in zip(Z_COLUMNS, means[c])) for c in means}
        assert d[r.Cluster] <= min(d.values()) + 1e-9
    order = sorted(means, key=lambda c: (means[c][0], means[c][1]))
    assert order == [0, 1, 2]


def test_conform_requests_rules(spark):
    # made-up request payloads for the test, including broken ones
    payloads = [
        (1, '{"Amount_woe": 0.5, "trans_count": "12.5", "unknown": "x"}'),
        (2, '{"Amount_woe": null}'),
        (3, '{"Amount_woe": "1,5"}'),
        (4, '{"trans_day": true, "Amount_woe": "n/a"}'),
        (5, '{"Amount_woe": 0.1, "total_amount": '),
        (6, '[1, 2]'),
        (7, '{"trans_year": [2025]}'),
    ]
    df = spark.createDataFrame(payloads, "request_id long, payload string")
    got = {r.request_id: r for r in scoring.conform_requests(df).collect()}
    assert got[1].error is None and got[1].Amount_woe == 0.5 and got[1].trans_count == 12.5 and got[1].trans_day == 0.0
    assert got[2].error is None and got[2].Amount_woe == 0.0
    assert got[3].error == "invalid_field:Amount_woe" and got[3].Amount_woe is None
    assert got[4].error == "invalid_field:Amount_woe"
    assert got[5].error == "invalid_json" and got[6].error == "invalid_json"
    assert got[7].error == "invalid_field:trans_year"


def test_single_request_scores_as_in_batch(spark, small_dir):
    batch = {r.request_id: r.risk_probability for r in jobs.batch_score(spark, small_dir).collect()}
    reqs = jobs._requests(spark, small_dir).limit(3).collect()
    coef, intercept = scoring.load_linear_model(spark.read.parquet(f"{small_dir}/model_weights.parquet"), 1)
    for r in reqs:
        one = spark.createDataFrame([r])
        p = scoring.score_rows(scoring.conform_requests(one), coef, intercept, F.col("error").isNull()).first().risk_probability
        assert p == batch[r.request_id]


def test_no_python_udfs_in_feature_plan(spark, small_dir):
    plan = jobs.assemble_features(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_feature_state_save_and_load(spark, small_dir):
    from mkopo.plans import features as feat

    base = jobs.deduped(spark, small_dir)
    state = feat.fit_features(base)
    path = tempfile.mkdtemp(prefix="state-") + "/features"
    state.save(path)
    loaded = feat.FeatureState.load(spark, path)
    sample = base.limit(50)
    a = sorted(state.transform(sample).collect(), key=by_key)
    b = sorted(loaded.transform(sample).collect(), key=by_key)
    assert a == b

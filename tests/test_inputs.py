"""Deliveries with absent or reordered columns, and approximate bins against exact ones."""

import pytest
from pyspark.sql import functions as F

from mkopo.functions.timestamps import date_parts
from mkopo.operators.joins import skew_safe_join
from mkopo.operators.profile import exact_quantiles
from mkopo.operators.ranking import approx_quantile_bins, quantile_bins
from mkopo.operators.scoring import conform_requests
from mkopo.plans import jobs
from mkopo.sources.transactions import read_transactions


def test_absent_column_is_named(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/transactions.parquet").drop("CustomerId").write.parquet(f"{tmp_path}/transactions.parquet")
    for job in (jobs.require_columns, jobs.fraud_feature_table):
        with pytest.raises(Exception, match="CustomerId"):
            job(spark, str(tmp_path))


def test_csv_columns_are_found_by_header(spark, small_dir, tmp_path):
    table = spark.read.parquet(f"{small_dir}/transactions.parquet")
    table.select(*reversed(table.columns)).write.option("header", True).csv(f"{tmp_path}/raw")
    found = read_transactions(spark, f"{tmp_path}/raw", "csv").select("TransactionId", "BatchId", "Amount")
    expected = read_transactions(spark, f"{small_dir}/transactions.parquet").select("TransactionId", "BatchId", "Amount")
    assert found.exceptAll(expected).isEmpty()
    assert expected.exceptAll(found).isEmpty()


def test_approximate_bins_with_heavy_ties(spark):
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("key"), F.when(F.col("id") % 3 == 0, 500.0).otherwise(F.col("id") % 997).alias("x"))
    exact = quantile_bins(rows, "x", "key").select("key", "rank", F.col("bin").alias("exact"))
    both = approx_quantile_bins(rows, "x", "key").join(exact, "key")
    assert both.filter("bin != exact").count() <= 0.01 * 20_000 * 4
    sizes = [r["count"] for r in both.groupBy("bin").count().collect()]
    assert len(sizes) == 5
    assert max(abs(n - 4_000) for n in sizes) <= 200


def test_hours_do_not_depend_on_daylight_saving(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.createDataFrame([("2024-11-03T06:30:00Z",), ("1960-01-01T23:00:00.5Z",)], "t string").select(F.col("t").cast("timestamp").alias("t"))
        assert [r[0] for r in times.select(date_parts("t")["trans_hour"]).collect()] == [6, 23]
        assert [r[0] for r in times.select(date_parts("t", "Africa/Nairobi")["trans_hour"]).collect()][0] == 9
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_only_strict_json_objects_are_requests(spark):
    payloads = ['{"Amount_woe": 0.5}', '{"Amount_woe": 0.5} xyz', "{'Amount_woe': 1}", '{"Amount_woe": ', "[1]", ' {"x": "}"} ']
    payloads += ['{"Amount_woe": 1} {"x": 2}', '{"Amount_woe": 1}}', '{"Amount_woe": 1} junk }', '{"x": 1}, {"x": 2}', '{"x": 1}], [{"x": 2}', "", None]
    requests = spark.createDataFrame(list(enumerate(payloads)), "request_id int, payload string")
    errors = dict(conform_requests(requests).select("request_id", "error").collect())
    assert errors == {0: None, 1: "invalid_json", 2: "invalid_json", 3: "invalid_json", 4: "invalid_json", 5: None} | dict.fromkeys(range(6, 13), "invalid_json")


def test_the_newest_dataset_must_have_rows(spark, small_dir, tmp_path):
    assert jobs.latest_dataset_scan(spark, small_dir).count() == 1
    for name in ("dataset_files", "dataset_rows"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        (table.limit(0) if name == "dataset_rows" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(ValueError, match="no rows"):
        jobs.latest_dataset_scan(spark, str(tmp_path))


def test_exact_quantiles_in_one_pass_and_in_many(spark):
    ids = spark.range(5003)
    rows = ids.select(F.rand(1).alias("a"), F.when(F.col("id") % 3 > 0, 7.5).otherwise(F.col("id")).alias("ties"), F.lit(None).cast("double").alias("none")).cache()
    shares = [0.0, 0.25, 0.5, 0.75, 1.0]
    expected = rows.agg(*[F.percentile(c, shares) for c in ("a", "ties")]).first()
    for at_once in (10_000, 50):
        found = exact_quantiles(rows, rows.columns, shares, at_once, accuracy=100)
        assert found["none"] is None
        assert found["a"] == pytest.approx(expected[0], abs=1e-12)
        assert found["ties"] == pytest.approx(expected[1], abs=1e-12)


def test_rows_without_a_key_are_not_shuffled(spark):
    facts = spark.createDataFrame([(None, 1), (None, 2), ("a", 3), ("b", 4)], "k string, n int")
    dims = spark.createDataFrame([("a", 10), ("b", 20)], "k string, d int")
    joined = skew_safe_join(facts, dims, "k", hot=spark.createDataFrame([("a",)], "k string"))
    assert sorted((r.n, r.d) for r in joined.collect()) == [(1, None), (2, None), (3, 10), (4, 20)]

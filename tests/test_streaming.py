"""Streams end equal to the batch jobs, across micro-batches and restarts."""

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mkopo.plans import jobs
from mkopo.streaming import streams
from tests.compare import norm


def deliver(src_dir: str, table: str, parts: int, upto: int | None = None) -> str:
    """Copy a table into ``parts`` files in delivery order (contiguous slices)."""
    folder = tempfile.mkdtemp(prefix=f"stream-{table}-")
    data = pq.read_table(f"{src_dir}/{table}.parquet")
    step = -(-data.num_rows // parts)
    for i in range(parts if upto is None else upto):
        pq.write_table(data.slice(i * step, step), f"{folder}/{table}_{i}.parquet")
    for other in ("model_weights",):
        shutil.copy(f"{src_dir}/{other}.parquet", f"{folder}/{other}.parquet")
    return folder


def add_part(src_dir: str, folder: str, table: str, parts: int, i: int) -> None:
    data = pq.read_table(f"{src_dir}/{table}.parquet")
    step = -(-data.num_rows // parts)
    pq.write_table(data.slice(i * step, step), f"{folder}/{table}_{i}.parquet")


def as_set(df, key):
    rows = {}
    for r in df.collect():
        d = r.asDict()
        rows[d[key]] = {k: (round(v, 6) if isinstance(v, float) else norm(v)) for k, v in d.items()}
    return rows


def test_customer_aggregates_stream_with_restart(spark, odd_dir):
    folder = deliver(odd_dir, "transactions", 3, upto=2)
    work = tempfile.mkdtemp(prefix="stream-work-")
    out, ckpt = f"{work}/out", f"{work}/ckpt"
    streams.stream_customer_aggregates(spark, folder, out, ckpt)
    add_part(odd_dir, folder, "transactions", 3, 2)
    got = streams.stream_customer_aggregates(spark, folder, out, ckpt)
    want = jobs.customer_aggregates(spark, odd_dir)
    assert as_set(got, "CustomerId") == as_set(want, "CustomerId")


def test_rfm_stream_matches_batch(spark, odd_dir):
    folder = deliver(odd_dir, "transactions", 4)
    work = tempfile.mkdtemp(prefix="stream-work-")
    tx = streams.transaction_stream(spark, folder, files_per_batch=1)
    streams.run_to_completion(streams.rfm_stream(tx), f"{work}/out", f"{work}/ckpt")
    got = streams.latest_by_key(spark, f"{work}/out", ["CustomerId"], ["Recency", "Frequency", "Monetary"])
    assert as_set(got, "CustomerId") == as_set(jobs.rfm(spark, odd_dir), "CustomerId")


def test_hourly_counts_stream_counts_each_transaction_once(spark, odd_dir):
    # deliver in event-time order so no row is more than the allowed 30 days late
    folder = tempfile.mkdtemp(prefix="stream-hourly-")
    data = pq.read_table(f"{odd_dir}/transactions.parquet").sort_by("TransactionStartTime")
    step = -(-data.num_rows // 3)
    for i in range(3):
        pq.write_table(data.slice(i * step, step), f"{folder}/transactions_{i}.parquet")
    work = tempfile.mkdtemp(prefix="stream-work-")
    tx = streams.transaction_stream(spark, folder, files_per_batch=1)
    streams.run_to_completion(streams.hourly_counts_stream(tx), f"{work}/out", f"{work}/ckpt")
    got = streams.latest_by_key(spark, f"{work}/out", ["window_start"], ["window_end", "transactions"])
    batch = jobs.deduped_lazy(spark, odd_dir).filter("TransactionStartTime IS NOT NULL")
    want = batch.selectExpr("date_trunc('hour', TransactionStartTime) AS window_start").groupBy("window_start").count()
    assert {norm(r.window_start): r.transactions for r in got.collect()} == {norm(r.window_start): r["count"] for r in want.collect()}


def test_score_stream_equals_batch_after_restart(spark, odd_dir):
    folder = deliver(odd_dir, "score_requests", 3, upto=1)
    work = tempfile.mkdtemp(prefix="stream-work-")
    args = dict(output=f"{work}/out", checkpoint=f"{work}/ckpt", rejects=f"{work}/rejects")
    streams.stream_score(spark, folder, **args)
    for i in (1, 2):
        add_part(odd_dir, folder, "score_requests", 3, i)
    got = streams.stream_score(spark, folder, **args)
    want = jobs.batch_score(spark, odd_dir)
    assert got.count() == got.select("request_id").distinct().count()
    assert as_set(got, "request_id") == as_set(want, "request_id")
    rejects = spark.read.parquet(f"{work}/rejects")
    assert rejects.count() == want.filter("error IS NOT NULL").count()


@pytest.mark.parametrize("name", ["stream_customer_aggregates", "stream_rfm"])
def test_stream_jobs_on_table_folder(spark, small_dir, name):
    got = getattr(streams, name)(spark, small_dir)
    want = getattr(jobs, name.removeprefix("stream_"))(spark, small_dir)
    assert as_set(got, "CustomerId") == as_set(want, "CustomerId")


def test_hourly_counts_keeps_rows_ten_days_late(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="stream-late-")
    data = pq.read_table(f"{small_dir}/transactions.parquet").sort_by("TransactionStartTime")
    pq.write_table(data, f"{folder}/transactions_0.parquet")
    # a made-up transaction delivered ten days after the latest event time
    late = data.slice(0, 1).to_pylist()[0]
    late.update(TransactionId="TransactionId_late_test", TransactionStartTime="2025-06-20T10:15:00Z")
    pq.write_table(pa.Table.from_pylist([late], schema=data.schema), f"{folder}/transactions_1.parquet")
    work = tempfile.mkdtemp(prefix="stream-work-")
    tx = streams.transaction_stream(spark, folder, files_per_batch=1)
    streams.run_to_completion(streams.hourly_counts_stream(tx), f"{work}/out", f"{work}/ckpt")
    got = streams.latest_by_key(spark, f"{work}/out", ["window_start"], ["window_end", "transactions"])
    hour = got.filter("window_start = timestamp'2025-06-20 10:00:00'").first()
    assert hour is not None and hour.transactions >= 1
    assert got.agg({"transactions": "sum"}).first()[0] == jobs.deduped_lazy(spark, small_dir).filter(
        "TransactionStartTime IS NOT NULL"
    ).count() + 1


def test_new_transactions_get_the_same_score_in_any_batch(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="stream-work-")
    streams.save_history_features(spark, odd_dir, f"{work}/features")
    whole = streams.score_new_transactions(spark, odd_dir, f"{work}/features", f"{work}/whole", f"{work}/whole-ckpt")
    folder = deliver(odd_dir, "transactions", 2, upto=1)
    args = (f"{work}/features", f"{work}/parts", f"{work}/parts-ckpt")
    streams.score_new_transactions(spark, folder, *args)
    add_part(odd_dir, folder, "transactions", 2, 1)
    parts = streams.score_new_transactions(spark, folder, *args)
    new = jobs.deduped_lazy(spark, odd_dir).filter("TransactionStartTime >= timestamp'2025-06-01 00:00:00'")
    assert parts.count() == new.count() > 0
    want = {r.TransactionId: r.risk_probability for r in whole.collect()}
    assert {r.TransactionId: r.risk_probability for r in parts.collect()} == pytest.approx(want, abs=1e-12)


def in_folders(src_dir: str, *tables: str) -> str:
    """Copy tables as folders of two part files each, as Spark writes them."""
    folder = tempfile.mkdtemp(prefix="stream-folders-")
    for table in tables:
        data = pq.read_table(f"{src_dir}/{table}.parquet")
        step = -(-data.num_rows // 2)
        for i in range(2):
            os.makedirs(f"{folder}/{table}.parquet", exist_ok=True)
            pq.write_table(data.slice(i * step, step), f"{folder}/{table}.parquet/part-{i}.parquet")
    return folder


def test_customer_aggregates_stream_reads_a_table_folder(spark, odd_dir):
    got = streams.stream_customer_aggregates(spark, in_folders(odd_dir, "transactions"))
    assert as_set(got, "CustomerId") == as_set(jobs.customer_aggregates(spark, odd_dir), "CustomerId")


def test_hourly_counts_stream_reads_a_table_folder(spark, odd_dir):
    got = streams.stream_hourly_counts(spark, in_folders(odd_dir, "transactions"))
    timed = jobs.deduped_lazy(spark, odd_dir).filter("TransactionStartTime IS NOT NULL")
    assert got.agg({"transactions": "sum"}).first()[0] == timed.count()


def test_rfm_stream_reads_a_table_folder(spark, odd_dir):
    got = streams.stream_rfm(spark, in_folders(odd_dir, "transactions"))
    assert as_set(got, "CustomerId") == as_set(jobs.rfm(spark, odd_dir), "CustomerId")


def test_score_stream_reads_table_folders(spark, odd_dir):
    got = streams.stream_score(spark, in_folders(odd_dir, "score_requests", "model_weights"))
    assert as_set(got, "request_id") == as_set(jobs.batch_score(spark, odd_dir), "request_id")


def test_new_transactions_are_scored_from_a_table_folder(spark, odd_dir):
    got = streams.score_new_transactions(spark, in_folders(odd_dir, "transactions", "model_weights"))
    new = jobs.deduped_lazy(spark, odd_dir).filter("TransactionStartTime >= timestamp'2025-06-01 00:00:00'")
    assert got.count() == got.select("TransactionId").distinct().count() == new.count() > 0

"""Incremental customer state, hourly counts and request scoring as streams.

Every stream reads files as they land, keeps its state in a checkpoint and
writes each micro-batch with ``foreachBatch`` into its own
``batch_id=<n>`` folder, overwriting that folder.  A micro-batch replayed
after a failure therefore rewrites the same folder: nothing is lost and
nothing is counted twice.  Aggregating streams run in update mode; the
current value of a key is its row from the latest batch.

Exactness over lateness: re-delivered transactions are removed with
``dropDuplicates`` on the key without a watermark, so a copy that arrives
months later still counts once.  That state grows with the number of keys;
on a cluster use the RocksDB state store provider.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mkopo.functions.timestamps import whole_days_until
from mkopo.operators import scoring
from mkopo.plans.features import FeatureState, fit_features
from mkopo.schema import RAW_TRANSACTION_SCHEMA, REQUEST_FIELDS, ROLES, SCORING_START, SNAPSHOT
from mkopo.session import materialize, scratch_path
from mkopo.sources.tables import read_table, table_path
from mkopo.sources.transactions import conform_raw, dedupe_transactions, read_transactions

HOURLY_LATENESS = "30 days"

REQUEST_SCHEMA = "request_id bigint, received_at timestamp, payload string"


def file_stream(spark: SparkSession, folder: str, pattern: str, schema, fmt: str = "parquet", files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of ``folder`` matching ``pattern`` in arrival order.

    A match may also be a folder, such as a table written by Spark; its part
    files are then streamed.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.format(fmt).load(f"{folder.rstrip('/')}/{pattern}")


def transaction_stream(spark: SparkSession, folder: str, pattern: str = "transactions*.parquet", fmt: str = "parquet", files_per_batch: int | None = None) -> DataFrame:
    return conform_raw(file_stream(spark, folder, pattern, RAW_TRANSACTION_SCHEMA, fmt, files_per_batch))


def _batch_writer(output: str, split_rejects: str | None = None):
    """Write micro-batch ``n`` to ``batch_id=n``; a replay rewrites only the
    folder this stream wrote for that same batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{output}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        if split_rejects:
            # from the written rows, so that the batch is computed once
            batch.sparkSession.read.parquet(folder).filter(F.col("error").isNotNull()).write.mode("overwrite").parquet(f"{split_rejects}/batch_id={batch_id}")

    return write


def run_to_completion(stream: DataFrame, output: str, checkpoint: str, mode: str = "update", rejects: str | None = None) -> None:
    """Process everything available now, then stop (resumable from ``checkpoint``)."""
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(_batch_writer(output, rejects))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_by_key(spark: SparkSession, output: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Current table of an update-mode output: each key's row from its latest batch."""
    written = spark.read.parquet(output)
    latest = written.groupBy(*keys).agg(F.max_by(F.struct(*columns), F.col("batch_id")).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in columns])


# ---------------------------------------------------------------- state builders


def customer_aggregates_stream(tx: DataFrame, roles=ROLES) -> DataFrame:
    a = F.col(roles.amount)
    return (
        tx.dropDuplicates([roles.key])
        .filter(F.col(roles.customer).isNotNull())
        .groupBy(roles.customer)
        .agg(
            F.sum(a).alias("_sum"),
            F.avg(a).alias("avg_amount"),
            F.count(a).alias("trans_count"),
            F.stddev_samp(a).alias("_std"),
            F.min(a).alias("min_amount"),
            F.max(a).alias("max_amount"),
        )
        .select(
            roles.customer,
            F.coalesce(F.col("_sum"), F.lit(0.0)).alias("total_amount"),
            "avg_amount",
            "trans_count",
            F.coalesce(F.col("_std"), F.lit(0.0)).alias("amount_std"),
            "min_amount",
            "max_amount",
        )
    )


def rfm_stream(tx: DataFrame, roles=ROLES, snapshot=SNAPSHOT) -> DataFrame:
    return (
        tx.dropDuplicates([roles.key])
        .filter(F.col(roles.customer).isNotNull())
        .groupBy(roles.customer)
        .agg(
            F.max(roles.time).alias("_last"),
            F.count(roles.key).alias("Frequency"),
            F.sum(roles.amount).alias("_sum"),
        )
        .select(
            roles.customer,
            whole_days_until("_last", snapshot).alias("Recency"),
            "Frequency",
            F.coalesce(F.col("_sum"), F.lit(0.0)).alias("Monetary"),
        )
    )


def hourly_counts_stream(tx: DataFrame, roles=ROLES, lateness: str = HOURLY_LATENESS) -> DataFrame:
    """Distinct transactions per event-time hour; rows up to ``lateness`` late count."""
    timed = tx.filter(F.col(roles.time).isNotNull()).withWatermark(roles.time, lateness)
    once = timed.dropDuplicates([roles.key, roles.time])
    return once.groupBy(F.window(roles.time, "1 hour")).agg(F.count(F.lit(1)).alias("transactions")).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "transactions"
    )


def score_stream(requests: DataFrame, coef, intercept) -> DataFrame:
    """Conform and score each request once (retries removed by request id)."""
    conformed = scoring.conform_requests(requests.dropDuplicates(["request_id"]))
    return scoring.score_rows(conformed, coef, intercept, F.col("error").isNull()).select(
        "request_id", "received_at", "risk_probability", "risk_class", "error"
    )


# ---------------------------------------------------------------- jobs


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/output", f"{base}/checkpoint"


def stream_customer_aggregates(spark: SparkSession, data_dir: str, output: str | None = None, checkpoint: str | None = None) -> DataFrame:
    if output is None:
        output, checkpoint = _paths(spark, "stream-customer-aggregates")
    run_to_completion(customer_aggregates_stream(transaction_stream(spark, data_dir)), output, checkpoint)
    return latest_by_key(
        spark, output, [ROLES.customer], ["total_amount", "avg_amount", "trans_count", "amount_std", "min_amount", "max_amount"]
    )


def stream_rfm(spark: SparkSession, data_dir: str, output: str | None = None, checkpoint: str | None = None) -> DataFrame:
    if output is None:
        output, checkpoint = _paths(spark, "stream-rfm")
    run_to_completion(rfm_stream(transaction_stream(spark, data_dir)), output, checkpoint)
    return latest_by_key(spark, output, [ROLES.customer], ["Recency", "Frequency", "Monetary"])


def stream_hourly_counts(spark: SparkSession, data_dir: str, output: str | None = None, checkpoint: str | None = None) -> DataFrame:
    if output is None:
        output, checkpoint = _paths(spark, "stream-hourly-counts")
    run_to_completion(hourly_counts_stream(transaction_stream(spark, data_dir)), output, checkpoint)
    return latest_by_key(spark, output, ["window_start"], ["window_end", "transactions"])


def stream_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    rejects: str | None = None,
    model_version: int = 1,
) -> DataFrame:
    if output is None:
        output, checkpoint = _paths(spark, "stream-score")
        rejects = output.rsplit("/", 1)[0] + "/rejects"
    coef, intercept = scoring.load_linear_model(read_table(spark, data_dir, "model_weights"), model_version)
    requests = file_stream(spark, data_dir, "score_requests*.parquet", REQUEST_SCHEMA)
    run_to_completion(score_stream(requests, coef, intercept), output, checkpoint, mode="append", rejects=rejects)
    return spark.read.parquet(output).select("request_id", "received_at", "risk_probability", "risk_class", "error")


def save_history_features(spark: SparkSession, data_dir: str, path: str, cut: datetime = SCORING_START) -> None:
    """Fit all feature stages on the transactions before ``cut`` and save them."""
    past = dedupe_transactions(read_transactions(spark, table_path(data_dir, "transactions")).filter(F.col(ROLES.time) < F.lit(cut)))
    fit_features(materialize(past, "transactions-past")).save(path)


def score_new_transactions(
    spark: SparkSession,
    data_dir: str,
    features: str | None = None,
    output: str | None = None,
    checkpoint: str | None = None,
    cut: datetime = SCORING_START,
    model_version: int = 1,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score raw transactions from ``cut`` on as they arrive.

    ``features`` is a folder written by :func:`save_history_features`; without
    one, the stages are fitted on the earlier transactions and saved first.
    Scoring only reads them, so a transaction's score depends on nothing that
    arrives with it.  With the same ``output`` and ``checkpoint``, a later call
    goes on where the last one stopped.  Returns all scores so far.
    """
    if features is None:
        features = scratch_path(spark, "history-features")
        save_history_features(spark, data_dir, features, cut)
    if output is None:
        output, checkpoint = _paths(spark, "score-new-transactions")
    state = FeatureState.load(spark, features)
    coef, intercept = scoring.load_linear_model(read_table(spark, data_dir, "model_weights"), model_version)

    def score(batch: DataFrame, batch_id: int) -> None:
        # the feature stages read a batch several times
        rows = materialize(batch, "new-transactions")
        scores = scoring.score_rows(state.transform(rows), coef, intercept)
        scores.select(ROLES.key, "risk_probability", "risk_class").write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    new = transaction_stream(spark, data_dir, files_per_batch=files_per_batch).filter(F.col(ROLES.time) >= F.lit(cut))
    query = (
        new.dropDuplicates([ROLES.key])
        .writeStream.foreachBatch(score)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(output).select(ROLES.key, "risk_probability", "risk_class")


__all__ = [
    "REQUEST_FIELDS",
    "customer_aggregates_stream",
    "hourly_counts_stream",
    "rfm_stream",
    "save_history_features",
    "score_new_transactions",
    "score_stream",
    "stream_customer_aggregates",
    "stream_hourly_counts",
    "stream_rfm",
    "stream_score",
]

"""Runnable jobs over a data folder of Parquet tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame; jobs that write (sinks, quarantine,
scores, models) write under the session's shared work folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mkopo.functions.timestamps import date_parts, local_wall_clock, whole_days_until
from mkopo.operators import customer as cust
from mkopo.operators import encoding, history, impute, metrics, profile, ranking, sampling, scoring, segment, woe
from mkopo.plans import features as feat
from mkopo.schema import (
    FEATURE_COLUMNS,
    LOCAL_ZONE,
    REQUEST_FIELDS,
    ROLES,
    SNAPSHOT,
)
from mkopo.session import materialize, scratch_path
from mkopo.sources import datasets, sinks
from mkopo.sources import transactions as tx
from mkopo.sources.tables import read_table, table_path
from mkopo.sources.transactions import read_raw_transactions, read_transactions

# Folder of processed datasets in the shared data store.
PROCESSED_FOLDER = "/srv/credit/data/processed"
PINNED_MODEL_VERSION = 1
WOE_FEATURES = list(ROLES.woe_features)
# What the feature table is made from; batch, account and subscription ids play no part in it.
FEATURE_INPUTS = [ROLES.time, ROLES.customer, ROLES.label, *ROLES.numeric, *ROLES.categorical]
CUSTOMER_INPUTS = [ROLES.customer, ROLES.amount, ROLES.time]
IV_CANDIDATES = ["Amount", "Value", "CountryCode", "PricingStrategy", "trans_hour", "trans_day", "trans_month"]


# ---------------------------------------------------------------- inputs


def scanned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw delivery, re-deliveries included."""
    return read_transactions(spark, table_path(data_dir, "transactions"))


def deduped(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per transaction with ``columns`` (all when None), written once so every fit reads it cheaply."""
    return materialize(deduped_lazy(spark, data_dir, columns), "transactions-deduped")


def deduped_lazy(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per transaction, keeping only ``columns`` (all when None).

    Copies are identical, so de-duplicating the key with the needed columns
    is exact, and the Parquet scan reads only those columns.
    """
    scan = scanned(spark, data_dir)
    if columns is not None:
        scan = scan.select(ROLES.key, *[c for c in columns if c != ROLES.key])
    return tx.dedupe_transactions(scan)


# ---------------------------------------------------------------- scans and sinks


def csv_scan(spark, data_dir):
    return scanned(spark, data_dir)


def dedupe_transactions(spark, data_dir):
    return deduped_lazy(spark, data_dir)


def validate_transactions(spark, data_dir):
    base = scratch_path(spark, "validated")
    return tx.route_transactions(scanned(spark, data_dir), f"{base}/clean", f"{base}/quarantine")


def require_columns(spark, data_dir):
    raw = read_raw_transactions(spark, table_path(data_dir, "transactions"))
    required = [ROLES.time, ROLES.customer, ROLES.amount]
    presence = tx.column_presence(spark, raw, required)
    tx.require_columns(raw, required)
    return presence


def feature_projection(spark, data_dir):
    return deduped_lazy(spark, data_dir, [*ROLES.model_inputs, ROLES.label])


def complete_cases(spark, data_dir):
    return deduped_lazy(spark, data_dir, [ROLES.amount, ROLES.label]).dropna(subset=[ROLES.amount, ROLES.label])


def latest_dataset_scan(spark, data_dir, folder: str = PROCESSED_FOLDER):
    """Newest processed dataset in ``folder`` according to the file listing; fails when it has no rows."""
    chosen = materialize(datasets.latest_dataset(read_table(spark, data_dir, "dataset_files"), folder), "latest-dataset")
    path = datasets.only_path(chosen, folder)
    if datasets.rows_of_dataset(read_table(spark, data_dir, "dataset_rows"), path).isEmpty():
        raise ValueError(f"the newest dataset {path} has no rows")
    return chosen


def csv_sink(spark, data_dir):
    rows = deduped(spark, data_dir)
    path = scratch_path(spark, "csv-sink")
    sinks.write_csv(rows, path)
    return sinks.read_csv(spark, path, rows.schema)


def timestamped_sink(spark, data_dir, clock: datetime | None = None):
    rows = deduped(spark, data_dir)
    clock = clock or datetime.now(timezone.utc)
    template = scratch_path(spark, "features") + "/processed_{timestamp}"
    path = sinks.write_stamped_csv(rows, template, clock)
    written = sinks.read_csv(spark, path, rows.schema).count()
    return spark.createDataFrame([(path, written)], "path string, rows_written bigint")


# ---------------------------------------------------------------- time


def parse_timestamp(spark, data_dir):
    from mkopo.functions.timestamps import parse_event_time

    raw = tx.dedupe_transactions(
        read_raw_transactions(spark, table_path(data_dir, "transactions")).select(ROLES.key, ROLES.time)
    )
    return raw.select(ROLES.key, F.col(ROLES.time).alias("raw_time"), parse_event_time(ROLES.time).alias("ts"))


def temporal_features(spark, data_dir):
    parts = date_parts(ROLES.time)
    return deduped_lazy(spark, data_dir, [ROLES.time]).select(ROLES.key, *[parts[c].alias(c) for c in ("trans_hour", "trans_day", "trans_month", "trans_year")])


def timezone_convert(spark, data_dir):
    return deduped_lazy(spark, data_dir, [ROLES.time]).select(ROLES.key, local_wall_clock(ROLES.time, LOCAL_ZONE).alias("local_time"))


def elapsed_days(spark, data_dir):
    return deduped_lazy(spark, data_dir, [ROLES.time]).select(ROLES.key, whole_days_until(ROLES.time, SNAPSHOT).alias("days"))


# ---------------------------------------------------------------- customers


def customer_aggregates(spark, data_dir):
    return cust.customer_aggregates(deduped_lazy(spark, data_dir, [ROLES.customer, ROLES.amount]))


def rfm(spark, data_dir):
    return cust.rfm(deduped_lazy(spark, data_dir, [ROLES.customer, ROLES.time, ROLES.amount]))


def attach_customer_aggregates(spark, data_dir):
    base = deduped(spark, data_dir, [ROLES.customer, ROLES.amount])
    aggs = materialize(cust.customer_aggregates(base, with_rows=True), "customer-aggregates")
    return cust.attach_by_customer(base.select(ROLES.key, ROLES.customer), aggs).select(
        ROLES.key, ROLES.customer, *feat.CUSTOMER_AGGREGATE_COLUMNS
    )


def _rfm_table(spark, data_dir) -> DataFrame:
    return materialize(cust.rfm(deduped_lazy(spark, data_dir, [ROLES.customer, ROLES.time, ROLES.amount])), "rfm")


def rfm_kmeans(spark, data_dir):
    return segment.kmeans_segments(_rfm_table(spark, data_dir))


def _assigned(spark, data_dir) -> DataFrame:
    centroids = read_table(spark, data_dir, "segment_centroids")
    return materialize(segment.assign_segments(_rfm_table(spark, data_dir), centroids), "segments")


def assign_rfm_segment(spark, data_dir):
    return _assigned(spark, data_dir)


def cluster_summary(spark, data_dir):
    return segment.cluster_summary(_assigned(spark, data_dir))


def high_risk_label(spark, data_dir):
    return segment.high_risk_labels(_assigned(spark, data_dir))


def _proxy_labels(spark, data_dir, base: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Customer -> is_high_risk with row counts, for a skew-safe attach."""
    centroids = read_table(spark, data_dir, "segment_centroids")
    if summary is None:
        summary = materialize(cust.customer_summary(base), "customer-summary")
    assigned = segment.assign_segments(summary.select("CustomerId", "Recency", "Frequency", "Monetary"), centroids)
    labels = segment.high_risk_labels(assigned)
    return summary.select("CustomerId", "rows").join(labels, "CustomerId")


def attach_proxy_label(spark, data_dir):
    base = deduped(spark, data_dir, CUSTOMER_INPUTS)
    labels = _proxy_labels(spark, data_dir, base)
    return cust.attach_by_customer(base.select(ROLES.key, ROLES.customer), labels.drop("Cluster")).select(
        ROLES.key, ROLES.customer, "is_high_risk"
    )


def customer_risk_profile(spark, data_dir):
    base = deduped(spark, data_dir, CUSTOMER_INPUTS)
    centroids = read_table(spark, data_dir, "segment_centroids")
    summary = materialize(cust.customer_summary(base), "customer-summary")
    assigned = segment.assign_segments(summary.select("CustomerId", "Recency", "Frequency", "Monetary"), centroids)
    labels = segment.high_risk_labels(assigned)
    profile_table = summary.drop("rows").join(labels, "CustomerId", "left").select(
        "CustomerId", "Recency", "Frequency", "Monetary", *feat.CUSTOMER_AGGREGATE_COLUMNS, "Cluster", "is_high_risk"
    )
    path = scratch_path(spark, "customer-risk-profile")
    profile_table.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- profiling


def table_overview(spark, data_dir):
    """Shape and column types; also prints the first five rows."""
    table = scanned(spark, data_dir)
    profile.first_rows(table).show(truncate=False)
    return profile.table_overview(table)


def describe_numeric(spark, data_dir):
    return profile.describe_numeric(scanned(spark, data_dir))


def approx_describe_numeric(spark, data_dir):
    return profile.describe_numeric(scanned(spark, data_dir), exact=False)


def log_histogram(spark, data_dir):
    return profile.log_histogram(scanned(spark, data_dir))


def kde_curve(spark, data_dir):
    return profile.kde_curve(scanned(spark, data_dir))


def category_counts(spark, data_dir):
    return profile.category_counts(scanned(spark, data_dir))


def correlation_matrix(spark, data_dir):
    return profile.correlation_matrix(scanned(spark, data_dir))


def missing_profile(spark, data_dir):
    return profile.missing_profile(scanned(spark, data_dir))


def boxplot_outliers(spark, data_dir):
    return profile.boxplot_outliers(scanned(spark, data_dir))


def approx_boxplot_outliers(spark, data_dir):
    return profile.boxplot_outliers(scanned(spark, data_dir), exact=False)


def hourly_counts(spark, data_dir):
    return profile.hourly_counts(scanned(spark, data_dir))


def eda_profile(spark, data_dir):
    """Run every summary, save each under one folder, return an index."""
    raw = materialize(scanned(spark, data_dir), "eda-input")
    summaries = {
        "table_overview": profile.table_overview(raw),
        "first_rows": profile.first_rows(raw),
        "describe_numeric": profile.describe_numeric(raw),
        "log_histogram": profile.log_histogram(raw),
        "kde_curve": profile.kde_curve(raw),
        "category_counts": profile.category_counts(raw),
        "correlation_matrix": profile.correlation_matrix(raw),
        "missing_profile": profile.missing_profile(raw),
        "boxplot_outliers": profile.boxplot_outliers(raw),
        "hourly_counts": profile.hourly_counts(raw),
    }
    base = scratch_path(spark, "eda")
    index = []
    for name, df in summaries.items():
        path = f"{base}/{name}"
        df.write.mode("errorifexists").parquet(path)
        index.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(index, "summary string, path string, rows bigint")


# ---------------------------------------------------------------- ranks and WoE


def _amount_rows(spark, data_dir) -> DataFrame:
    rows = deduped_lazy(spark, data_dir, [ROLES.amount, ROLES.label])
    return rows.filter(F.col(ROLES.amount).isNotNull() & F.col(ROLES.label).isNotNull()).select(ROLES.key, ROLES.amount)


def rank_first(spark, data_dir):
    return ranking.rank_rows(_amount_rows(spark, data_dir), [ROLES.amount, ROLES.key]).select(ROLES.key, ROLES.amount, "rank")


def quantile_bins(spark, data_dir):
    return ranking.quantile_bins(_amount_rows(spark, data_dir), ROLES.amount, ROLES.key).select(
        ROLES.key, ROLES.amount, "rank", "bin"
    )


def approx_quantile_bins(spark, data_dir):
    return ranking.approx_quantile_bins(_amount_rows(spark, data_dir), ROLES.amount, ROLES.key).select(
        ROLES.key, ROLES.amount, "bin"
    )


def _woe_fit(spark, data_dir, features=WOE_FEATURES) -> tuple[DataFrame, woe.WoeFit]:
    base = deduped(spark, data_dir)
    timed = feat.with_date_parts(base)
    return timed, woe.fit_woe(timed, features, ROLES.label, ROLES.key)


def woe_table(spark, data_dir):
    return _woe_fit(spark, data_dir)[1].table


def information_value(spark, data_dir):
    return woe.information_value(spark, _woe_fit(spark, data_dir)[1].model)


def woe_cut_points(spark, data_dir):
    return _woe_fit(spark, data_dir)[1].cut_points


def woe_encode(spark, data_dir):
    timed, fit = _woe_fit(spark, data_dir)
    return fit.model.transform(timed).select(ROLES.key, "Amount_woe", "trans_hour_woe")


def iv_feature_ranking(spark, data_dir):
    return woe.iv_ranking(spark, _woe_fit(spark, data_dir, IV_CANDIDATES)[1].model)


# ---------------------------------------------------------------- preprocessing


def knn_impute(spark, data_dir):
    base = deduped(spark, data_dir, ROLES.numeric)
    return impute.knn_impute(base.select(ROLES.key, *ROLES.numeric), ROLES.numeric, ROLES.key)


def approx_knn_impute(spark, data_dir):
    base = deduped(spark, data_dir, ROLES.numeric)
    return impute.approx_knn_impute(base.select(ROLES.key, *ROLES.numeric), ROLES.numeric, ROLES.key)


def standard_scale(spark, data_dir):
    imputed = materialize(knn_impute(spark, data_dir), "imputed")
    return encoding.standard_scale(imputed.select(ROLES.key, *ROLES.scaled), ROLES.scaled)


def constant_impute(spark, data_dir):
    return encoding.constant_impute(deduped_lazy(spark, data_dir, list(ROLES.categorical)), ROLES.categorical)


def one_hot(spark, data_dir):
    filled = encoding.constant_impute(deduped_lazy(spark, data_dir, list(ROLES.categorical)), ROLES.categorical)
    return encoding.one_hot_vocabulary(filled, ROLES.categorical)


def preprocess(spark, data_dir):
    return feat.preprocess(deduped(spark, data_dir, [*ROLES.numeric, *ROLES.categorical]))


def assemble_features(spark, data_dir):
    return feat.assemble_features(deduped(spark, data_dir, FEATURE_INPUTS))


def _checked_input(spark, data_dir) -> DataFrame:
    raw = read_raw_transactions(spark, table_path(data_dir, "transactions"))
    tx.require_columns(raw, [ROLES.time, ROLES.customer, ROLES.amount])
    return deduped(spark, data_dir, FEATURE_INPUTS)


def fraud_feature_table(spark, data_dir):
    table = feat.assemble_features(_checked_input(spark, data_dir))
    path = scratch_path(spark, "fraud-features")
    sinks.write_csv(table, path, "gzip")
    return sinks.read_csv(spark, path, table.schema)


def proxy_features(spark, data_dir, base: DataFrame | None = None, return_state: bool = False):
    """57 features with the RFM proxy label (WoE still fitted on the fraud flag)."""
    base = base if base is not None else _checked_input(spark, data_dir)
    # one pass per customer feeds both the amount aggregates and RFM
    summary = materialize(cust.customer_summary(base), "customer-summary")
    aggregates = summary.select(ROLES.customer, *feat.CUSTOMER_AGGREGATE_COLUMNS, "rows")
    state, prepared = feat.fit_features(base, return_prepared=True, aggregates=aggregates)
    labels = _proxy_labels(spark, data_dir, base, summary).select(ROLES.customer, "is_high_risk")
    # customer-level join (one row per customer), then one join onto transactions
    per_customer = aggregates.join(labels, ROLES.customer, "left")
    labelled = state.finish(prepared, keep=("is_high_risk", ROLES.customer), per_customer=per_customer)
    return (labelled, state) if return_state else labelled


def proxy_feature_table(spark, data_dir, clock: datetime | None = None):
    table = proxy_features(spark, data_dir).drop(ROLES.customer)
    clock = clock or datetime.now(timezone.utc)
    template = scratch_path(spark, "proxy-features") + "/processed_data_{timestamp}"
    path = sinks.write_stamped_csv(table, template, clock, compression="gzip")
    return sinks.read_csv(spark, path, table.schema)


def score_feature_table(spark, data_dir):
    table = feat.assemble_features(deduped(spark, data_dir, FEATURE_INPUTS))
    coef, intercept = scoring.load_linear_model(read_table(spark, data_dir, "model_weights"), PINNED_MODEL_VERSION)
    scores = scoring.score_rows(table, coef, intercept).select(ROLES.key, "risk_probability", "risk_class")
    path = scratch_path(spark, "feature-scores")
    scores.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def score_reasons(spark, data_dir):
    """Why each transaction scores high: its three features that raise the score most."""
    table = materialize(feat.assemble_features(deduped(spark, data_dir, FEATURE_INPUTS)), "features")
    coef, _ = scoring.load_linear_model(read_table(spark, data_dir, "model_weights"), PINNED_MODEL_VERSION)
    return scoring.score_reasons(table, ROLES.key, coef)


def customer_history_features(spark, data_dir):
    """What was known of each transaction's customer before it, for training without a view of the future."""
    return history.customer_history(deduped_lazy(spark, data_dir, [ROLES.customer, ROLES.amount, ROLES.time]))


# ---------------------------------------------------------------- labelled rows, splits


def labelled_rows(spark, data_dir) -> DataFrame:
    """Proxy-labelled feature rows; null features count 0."""
    table = proxy_features(spark, data_dir)
    rows = table.filter(F.col("is_high_risk").isNotNull()).fillna(0.0, subset=FEATURE_COLUMNS)
    return materialize(rows, "labelled")


def labelled_keys(spark, data_dir) -> DataFrame:
    """(TransactionId, CustomerId, is_high_risk) of the labelled rows.

    The labelled rows of the feature table are exactly the transactions
    whose customer has a proxy label, so splits, folds and class weights
    need the label attach only, not the 57 features.
    """
    base = deduped(spark, data_dir, CUSTOMER_INPUTS)
    labels = _proxy_labels(spark, data_dir, base).drop("Cluster")
    attached = cust.attach_by_customer(base.select(ROLES.key, ROLES.customer), labels)
    return attached.filter(F.col("is_high_risk").isNotNull()).select(ROLES.key, ROLES.customer, "is_high_risk")


def train_test_split(spark, data_dir):
    keys = materialize(labelled_keys(spark, data_dir).select(ROLES.key), "labelled-keys")
    return sampling.train_test_split(keys, ROLES.key).select(ROLES.key, "split")


def customer_group_split(spark, data_dir):
    rows = labelled_keys(spark, data_dir).select(ROLES.key, ROLES.customer)
    return sampling.group_split(rows, ROLES.customer).select(ROLES.key, ROLES.customer, "split")


def balanced_class_weights(spark, data_dir):
    return sampling.balanced_class_weights(labelled_keys(spark, data_dir), "is_high_risk")


def stratified_folds(spark, data_dir):
    rows = labelled_keys(spark, data_dir).select(ROLES.key, "is_high_risk")
    return sampling.stratified_folds(rows, ROLES.key, "is_high_risk", 10).select(ROLES.key, "is_high_risk", "fold")


# ---------------------------------------------------------------- metrics


def classification_metrics(spark, data_dir):
    return metrics.classification_metrics(read_table(spark, data_dir, "model_predictions"))


def roc_auc(spark, data_dir):
    return metrics.roc_auc(read_table(spark, data_dir, "model_predictions"))


def model_leaderboard(spark, data_dir):
    return metrics.model_leaderboard(
        read_table(spark, data_dir, "model_predictions"), read_table(spark, data_dir, "tracking_runs")
    )


def risk_band_report(spark, data_dir):
    """Predicted against actual risk in ten bands of each run's test scores."""
    return metrics.risk_bands(read_table(spark, data_dir, "model_predictions"))


def run_leaderboard(spark, data_dir):
    return metrics.run_leaderboard(read_table(spark, data_dir, "tracking_runs"))


# ---------------------------------------------------------------- scoring requests


def _requests(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "score_requests").dropDuplicates(["request_id"])


def conform_features(spark, data_dir):
    conformed = materialize(scoring.conform_requests(_requests(spark, data_dir)), "conformed")
    conformed.filter(F.col("error").isNotNull()).write.mode("errorifexists").parquet(scratch_path(spark, "rejects"))
    return conformed.select("request_id", "received_at", *REQUEST_FIELDS, "error")


def batch_score(spark, data_dir):
    coef, intercept = scoring.load_linear_model(read_table(spark, data_dir, "model_weights"), PINNED_MODEL_VERSION)
    conformed = scoring.conform_requests(_requests(spark, data_dir))
    scored = scoring.score_rows(conformed, coef, intercept, F.col("error").isNull()).select(
        "request_id", "received_at", "risk_probability", "risk_class", "error"
    )
    path = scratch_path(spark, "batch-scores")
    scored.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


__all__ = [name for name in dir() if not name.startswith("_")]

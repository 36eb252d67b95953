"""Per-customer aggregates, RFM and attaching them to transactions.

Each summary is one hash aggregate on the customer key.  All aggregates are
algebraic (sum, count, moments, min, max), so Spark pre-aggregates map-side
and the customer holding a tenth of the rows costs one partial row per task.
Null customer keys are dropped before grouping, as the feature jobs expect.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mkopo.functions.timestamps import whole_days_until
from mkopo.operators.joins import hot_keys, skew_safe_join
from mkopo.schema import CUSTOMER_AGGREGATE_COLUMNS, ROLES, SNAPSHOT


def _amount_aggs(amount: str):
    a = F.col(amount)
    return [
        F.coalesce(F.sum(a), F.lit(0.0)).alias("total_amount"),
        F.avg(a).alias("avg_amount"),
        F.count(a).alias("trans_count"),
        F.coalesce(F.stddev_samp(a), F.lit(0.0)).alias("amount_std"),
        F.min(a).alias("min_amount"),
        F.max(a).alias("max_amount"),
    ]


def customer_aggregates(
    df: DataFrame,
    customer: str = ROLES.customer,
    amount: str = ROLES.amount,
    with_rows: bool = False,
) -> DataFrame:
    """Total, mean, count, sample std (0 below two values), min, max of amounts.

    ``with_rows`` adds ``rows``, transactions per customer, used to plan
    skew-safe joins of the result back onto the transactions.
    """
    extra = [F.count(F.lit(1)).alias("rows")] if with_rows else []
    return (
        df.filter(F.col(customer).isNotNull())
        .groupBy(customer)
        .agg(*_amount_aggs(amount), *extra)
    )


def rfm(
    df: DataFrame,
    snapshot: datetime = SNAPSHOT,
    customer: str = ROLES.customer,
    key: str = ROLES.key,
    time: str = ROLES.time,
    amount: str = ROLES.amount,
) -> DataFrame:
    """Recency (whole days from the latest time), Frequency, signed Monetary."""
    return (
        df.filter(F.col(customer).isNotNull())
        .groupBy(customer)
        .agg(
            F.max(time).alias("_last"),
            F.count(key).alias("Frequency"),
            F.coalesce(F.sum(amount), F.lit(0.0)).alias("Monetary"),
        )
        .select(
            customer,
            whole_days_until("_last", snapshot).alias("Recency"),
            "Frequency",
            "Monetary",
        )
    )


def customer_summary(
    df: DataFrame,
    snapshot: datetime = SNAPSHOT,
    customer: str = ROLES.customer,
    key: str = ROLES.key,
    time: str = ROLES.time,
    amount: str = ROLES.amount,
) -> DataFrame:
    """RFM and the six amount aggregates in one pass over the transactions,
    plus ``rows`` (transactions per customer) for skew planning."""
    return (
        df.filter(F.col(customer).isNotNull())
        .groupBy(customer)
        .agg(
            F.max(time).alias("_last"),
            F.count(key).alias("Frequency"),
            *_amount_aggs(amount),
            F.count(F.lit(1)).alias("rows"),
        )
        .select(
            customer,
            whole_days_until("_last", snapshot).alias("Recency"),
            "Frequency",
            F.col("total_amount").alias("Monetary"),
            *CUSTOMER_AGGREGATE_COLUMNS,
            "rows",
        )
    )


def customer_row_counts(df: DataFrame, customer: str = ROLES.customer) -> DataFrame:
    return df.filter(F.col(customer).isNotNull()).groupBy(customer).agg(F.count(F.lit(1)).alias("rows"))


def attach_by_customer(
    facts: DataFrame,
    per_customer: DataFrame,
    customer: str = ROLES.customer,
    rows_col: str | None = "rows",
    hot_fraction: float = 0.002,
) -> DataFrame:
    """Left-join per-customer columns onto transactions, splitting hot customers.

    ``per_customer`` should carry a ``rows`` column (transactions per
    customer) so hot customers are known without another pass; without it
    the counts are taken from ``facts``.
    """
    if rows_col and rows_col in per_customer.columns:
        counts = per_customer.select(customer, rows_col)
    else:
        counts = customer_row_counts(facts, customer)
        rows_col = "rows"
    hot = hot_keys(counts, customer, rows_col, hot_fraction)
    dims = per_customer.drop("rows") if "rows" in per_customer.columns else per_customer
    return skew_safe_join(facts, dims, customer, "left", hot)


def attach_customer_aggregates(df: DataFrame, aggregates: DataFrame | None = None, roles=ROLES) -> DataFrame:
    """Each transaction with its customer's six aggregates (null for a null customer)."""
    if aggregates is None:
        aggregates = customer_aggregates(df, roles.customer, roles.amount, with_rows=True)
    return attach_by_customer(df, aggregates, roles.customer)

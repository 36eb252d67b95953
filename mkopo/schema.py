"""Column roles, declared schemas and fixed reference values."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import types as T

# The raw delivery: 16 columns, event time still as text.
RAW_TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("TransactionId", T.StringType()),
        T.StructField("BatchId", T.StringType()),
        T.StructField("AccountId", T.StringType()),
        T.StructField("SubscriptionId", T.StringType()),
        T.StructField("CustomerId", T.StringType()),
        T.StructField("CurrencyCode", T.StringType()),
        T.StructField("CountryCode", T.IntegerType()),
        T.StructField("ProviderId", T.StringType()),
        T.StructField("ProductId", T.StringType()),
        T.StructField("ProductCategory", T.StringType()),
        T.StructField("ChannelId", T.StringType()),
        T.StructField("Amount", T.DoubleType()),
        T.StructField("Value", T.DoubleType()),
        T.StructField("TransactionStartTime", T.StringType()),
        T.StructField("PricingStrategy", T.IntegerType()),
        T.StructField("FraudResult", T.IntegerType()),
    ]
)

TRANSACTION_COLUMNS = [f.name for f in RAW_TRANSACTION_SCHEMA.fields]


@dataclass(frozen=True)
class Roles:
    """Names of the columns each feature job relies on."""

    key: str = "TransactionId"
    customer: str = "CustomerId"
    time: str = "TransactionStartTime"
    amount: str = "Amount"
    value: str = "Value"
    label: str = "FraudResult"
    identifiers: tuple[str, ...] = ("TransactionId", "BatchId", "AccountId", "SubscriptionId")
    numeric: tuple[str, ...] = ("Amount", "Value", "CountryCode", "PricingStrategy")
    scaled: tuple[str, ...] = ("Value", "CountryCode", "PricingStrategy")
    categorical: tuple[str, ...] = (
        "CurrencyCode",
        "ProviderId",
        "ProductId",
        "ProductCategory",
        "ChannelId",
    )
    model_inputs: tuple[str, ...] = (
        "CurrencyCode",
        "CountryCode",
        "ProviderId",
        "ProductId",
        "ProductCategory",
        "ChannelId",
        "Amount",
        "Value",
        "PricingStrategy",
    )
    woe_features: tuple[str, ...] = ("Amount", "trans_hour")


ROLES = Roles()

# Scoring snapshot for recency: 2025-07-02 05:13 in Nairobi, 02:13 UTC.
SNAPSHOT = datetime(2025, 7, 2, 2, 13, tzinfo=timezone.utc)

# Transactions from here on are new to the feature stages that score them.
SCORING_START = datetime(2025, 6, 1, tzinfo=timezone.utc)

LOCAL_ZONE = "Africa/Nairobi"

# Category values of the served scoring layout, per input column, in binary
# string order within each column (43 indicator slots in all).
SERVED_CATEGORIES: dict[str, list[str]] = {
    "CurrencyCode": ["UGX"],
    "ProviderId": [f"ProviderId_{i}" for i in (1, 2, 3, 4, 5, 6)],
    "ProductId": sorted(
        f"ProductId_{i}"
        for i in (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 19, 20, 21, 22, 23, 24, 27)
    ),
    "ProductCategory": [
        "airtime",
        "data_bundles",
        "financial_services",
        "movies",
        "other",
        "ticket",
        "transport",
        "tv",
        "utility_bill",
    ],
    "ChannelId": [f"ChannelId_{i}" for i in (1, 2, 3, 5)],
}


def indicator_name(column: str, value: str) -> str:
    return f"{column}_{value}"


SERVED_INDICATORS = [
    indicator_name(c, v) for c, values in SERVED_CATEGORIES.items() for v in values
]

CUSTOMER_AGGREGATE_COLUMNS = [
    "total_amount",
    "avg_amount",
    "trans_count",
    "amount_std",
    "min_amount",
    "max_amount",
]

DATE_PART_COLUMNS = ["trans_day", "trans_month", "trans_year"]

WOE_OUTPUT_COLUMNS = ["Amount_woe", "trans_hour_woe"]

# The 57 model features in served order.
FEATURE_COLUMNS = (
    list(ROLES.scaled)
    + SERVED_INDICATORS
    + DATE_PART_COLUMNS
    + CUSTOMER_AGGREGATE_COLUMNS
    + WOE_OUTPUT_COLUMNS
)

# Fields a scoring request may carry, in validation order.
REQUEST_FIELDS = [
    "Amount_woe",
    "trans_hour_woe",
    "total_amount",
    "avg_amount",
    "trans_count",
    "amount_std",
    "trans_day",
    "trans_month",
    "trans_year",
    "CurrencyCode_UGX",
    "ProviderId_ProviderId_1",
    "ProductId_ProductId_1",
    "ProductCategory_airtime",
    "ChannelId_ChannelId_1",
]

MODEL_FAMILIES = ["LogisticRegression", "DecisionTree", "RandomForest"]

"""The transaction feature table: fit once, apply to any rows.

Fitting runs a handful of distributed jobs over de-duplicated transactions
(WoE ranks, kNN search, scaler moments, customer aggregates).  Applying the
fit is a chain of projections plus one skew-safe join on the customer key,
so scoring new rows never re-fits anything.

Served layout (57 features): scaled Value, CountryCode, PricingStrategy; 43
one-hot indicators; day, month and year; six customer aggregates; Amount
and hour WoE.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from mkopo.functions.timestamps import date_parts
from mkopo.operators.customer import attach_by_customer, customer_aggregates
from mkopo.operators.encoding import (
    MISSING_CATEGORY,
    ScalerModel,
    constant_impute,
    fit_standard_scaler,
    one_hot_columns,
)
from mkopo.operators.impute import DonorIndex, index_donors, knn_impute
from mkopo.operators.woe import WoeModel, fit_woe
from mkopo.schema import (
    CUSTOMER_AGGREGATE_COLUMNS,
    DATE_PART_COLUMNS,
    FEATURE_COLUMNS,
    ROLES,
    SERVED_CATEGORIES,
    Roles,
)
from mkopo.session import materialize
from mkopo.sources.transactions import require_columns


def with_date_parts(df: DataFrame, roles: Roles = ROLES) -> DataFrame:
    """Add trans_hour, trans_day, trans_month, trans_year (UTC)."""
    return df.withColumns(date_parts(roles.time))


@dataclass
class FeatureState:
    """Everything fitted on the training rows."""

    roles: Roles
    woe: WoeModel
    scaler: ScalerModel | None
    aggregates: DataFrame | None  # customer, six aggregates, rows
    donors: DonorIndex  # training rows' numeric inputs for kNN
    categories: dict

    def prepare(self, df: DataFrame) -> DataFrame:
        """Date parts, WoE of the raw Amount and hour, then kNN imputation."""
        r = self.roles
        require_columns(df, [r.time, r.customer, r.amount])
        encoded = self.woe.transform(with_date_parts(df, r))
        return knn_impute(encoded, r.numeric, r.key, donors=self.donors)

    def finish(self, prepared: DataFrame, keep: tuple[str, ...] = (), per_customer: DataFrame | None = None) -> DataFrame:
        """Scale, one-hot encode, attach customer aggregates, order the columns.

        ``per_customer`` may replace the fitted aggregates by a table with
        the same columns plus extra per-customer columns to ``keep`` (such as
        a label), so they arrive with the same join.
        """
        r = self.roles
        scaled = prepared.withColumns({c: self.scaler.column(c) for c in r.scaled})
        cats = constant_impute(scaled, r.categorical, MISSING_CATEGORY)
        encoded = cats.withColumns(one_hot_columns(self.categories))
        dims = per_customer if per_customer is not None else self.aggregates
        joined = attach_by_customer(encoded, dims, r.customer)
        return joined.select(r.key, *FEATURE_COLUMNS, *keep)

    def transform(self, df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Key, the 57 features in served order, then the ``keep`` columns."""
        return self.finish(self.prepare(df), keep)

    def save(self, path: str) -> None:
        spark = self.aggregates.sparkSession
        meta = {
            "woe": self.woe.to_dict(),
            "scaler": self.scaler.to_dict(),
            "categories": self.categories,
            "donors": self.donors.to_dict(),
        }
        spark.createDataFrame([(json.dumps(meta),)], "state string").write.mode("errorifexists").json(f"{path}/state")
        self.aggregates.write.mode("errorifexists").parquet(f"{path}/customer_aggregates")
        self.donors.entries.write.mode("errorifexists").parquet(f"{path}/donors")

    @classmethod
    def load(cls, spark: SparkSession, path: str, roles: Roles = ROLES) -> "FeatureState":
        meta = json.loads(spark.read.json(f"{path}/state").first()["state"])
        return cls(
            roles=roles,
            woe=WoeModel.from_dict(meta["woe"]),
            scaler=ScalerModel.from_dict(meta["scaler"]),
            aggregates=spark.read.parquet(f"{path}/customer_aggregates"),
            donors=DonorIndex.load(spark, f"{path}/donors", meta["donors"]),
            categories={k: list(v) for k, v in meta["categories"].items()},
        )


def fit_features(
    train: DataFrame,
    roles: Roles = ROLES,
    woe_target: str | None = None,
    bins: int = 5,
    categories: dict | None = None,
    return_prepared: bool = False,
    aggregates: DataFrame | None = None,
):
    """Fit every feature stage on ``train`` (de-duplicated transactions).

    WoE is fitted against ``woe_target`` (the fraud flag by default) on raw
    values, the scaler on kNN-imputed values, customer aggregates on raw
    amounts.  With ``return_prepared`` the imputed training rows come back
    too, so transforming the training rows does not search neighbours twice.
    ``aggregates`` may pass customer aggregates (with ``rows``) already
    computed on ``train``.
    """
    require_columns(train, [roles.time, roles.customer, roles.amount])
    target = woe_target or roles.label
    woe = fit_woe(with_date_parts(train, roles), list(roles.woe_features), target, roles.key, bins).model
    state = FeatureState(
        roles=roles,
        woe=woe,
        scaler=None,
        aggregates=None,
        donors=index_donors(train, roles.numeric, roles.key),
        categories=categories or SERVED_CATEGORIES,
    )
    prepared = materialize(state.prepare(train), "features-prepared")
    state.scaler = fit_standard_scaler(prepared, roles.scaled)
    state.aggregates = aggregates if aggregates is not None else materialize(
        customer_aggregates(train, roles.customer, roles.amount, with_rows=True), "customer-aggregates"
    )
    return (state, prepared) if return_prepared else state


def assemble_features(base: DataFrame, roles: Roles = ROLES, keep: tuple[str, ...] = ("FraudResult",)) -> DataFrame:
    """Fit on all rows of ``base`` and return the 57-feature table plus ``keep``."""
    state, prepared = fit_features(base, roles, return_prepared=True)
    return state.finish(prepared, keep)


def preprocess(base: DataFrame, roles: Roles = ROLES, categories: dict | None = None) -> DataFrame:
    """Key, kNN-imputed and scaled numerics, and the 43 served indicators."""
    imputed = materialize(knn_impute(base.select(roles.key, *roles.numeric, *roles.categorical), roles.numeric, roles.key), "preprocess-imputed")
    scaler = fit_standard_scaler(imputed, roles.scaled)
    indicators = one_hot_columns(categories or SERVED_CATEGORIES)
    cats = constant_impute(imputed, roles.categorical, MISSING_CATEGORY)
    return cats.select(roles.key, *[scaler.column(c).alias(c) for c in roles.scaled], *[v.alias(k) for k, v in indicators.items()])


__all__ = [
    "CUSTOMER_AGGREGATE_COLUMNS",
    "DATE_PART_COLUMNS",
    "FeatureState",
    "assemble_features",
    "fit_features",
    "preprocess",
    "with_date_parts",
]

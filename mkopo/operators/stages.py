"""The feature steps as ``pyspark.ml`` stages, for use in an ML ``Pipeline``.

Each estimator's ``fit`` runs the same distributed fit as the function it
wraps and returns a model whose ``transform`` is a projection (or a
skew-safe join for customer aggregates).

    pipeline = Pipeline(stages=[
        DateParts(),
        WoeEncoder(features=["Amount", "trans_hour"], target="FraudResult"),
        CustomerAggregates(),
        KnnImputer(),
        PopulationScaler(),
        ServedOneHot(),
    ])

A pipeline fits each estimator on the output of the stages before it, so
the stages that must see raw amounts (WoE, customer aggregates) come before
the imputer.
    model = pipeline.fit(train)
    features = model.transform(test)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Transformer
from pyspark.sql import DataFrame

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
from mkopo.schema import ROLES, SERVED_CATEGORIES
from mkopo.session import materialize


class DateParts(Transformer):
    """Adds trans_hour, trans_day, trans_month, trans_year (UTC)."""

    def __init__(self, time: str = ROLES.time):
        super().__init__()
        self.time = time

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(date_parts(self.time))


class WoeEncoderModel(Model):
    def __init__(self, woe: WoeModel, suffix: str = "_woe"):
        super().__init__()
        self.woe = woe
        self.suffix = suffix

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.woe.transform(df, self.suffix)


class WoeEncoder(Estimator):
    """Weight-of-evidence encoding of ``features`` against a 0/1 ``target``."""

    def __init__(self, features: Sequence[str] = ROLES.woe_features, target: str = ROLES.label, key: str = ROLES.key, bins: int = 5):
        super().__init__()
        self.features, self.target, self.key, self.bins = list(features), target, key, bins

    def _fit(self, df: DataFrame) -> WoeEncoderModel:
        return WoeEncoderModel(fit_woe(df, self.features, self.target, self.key, self.bins).model)


class KnnImputerModel(Model):
    def __init__(self, donors: DonorIndex, columns: Sequence[str], key: str):
        super().__init__()
        self.donors, self.columns, self.key = donors, list(columns), key

    def _transform(self, df: DataFrame) -> DataFrame:
        return knn_impute(df, self.columns, self.key, donors=self.donors)


class KnnImputer(Estimator):
    """Exact k-nearest-neighbour imputation; the fitted rows are the donors."""

    def __init__(self, columns: Sequence[str] = ROLES.numeric, key: str = ROLES.key, k: int = 5):
        super().__init__()
        self.columns, self.key, self.k = list(columns), key, k

    def _fit(self, df: DataFrame) -> KnnImputerModel:
        return KnnImputerModel(index_donors(df, self.columns, self.key, self.k), self.columns, self.key)


class PopulationScalerModel(Model):
    def __init__(self, scaler: ScalerModel):
        super().__init__()
        self.scaler = scaler

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.scaler.transform(df)


class PopulationScaler(Estimator):
    """(x - mean) / population std; constant columns become 0."""

    def __init__(self, columns: Sequence[str] = ROLES.scaled):
        super().__init__()
        self.columns = list(columns)

    def _fit(self, df: DataFrame) -> PopulationScalerModel:
        return PopulationScalerModel(fit_standard_scaler(df, self.columns))


class ServedOneHot(Transformer):
    """Constant-impute categories, then 0/1 indicators of a fixed vocabulary."""

    def __init__(self, categories: dict | None = None):
        super().__init__()
        self.categories = categories or SERVED_CATEGORIES

    def _transform(self, df: DataFrame) -> DataFrame:
        filled = constant_impute(df, list(self.categories), MISSING_CATEGORY)
        return filled.withColumns(one_hot_columns(self.categories))


class CustomerAggregatesModel(Model):
    def __init__(self, aggregates: DataFrame, customer: str):
        super().__init__()
        self.aggregates, self.customer = aggregates, customer

    def _transform(self, df: DataFrame) -> DataFrame:
        return attach_by_customer(df, self.aggregates, self.customer)


class CustomerAggregates(Estimator):
    """Per-customer amount aggregates, attached to every transaction."""

    def __init__(self, customer: str = ROLES.customer, amount: str = ROLES.amount):
        super().__init__()
        self.customer, self.amount = customer, amount

    def _fit(self, df: DataFrame) -> CustomerAggregatesModel:
        aggs = materialize(customer_aggregates(df, self.customer, self.amount, with_rows=True), "customer-aggregates")
        return CustomerAggregatesModel(aggs, self.customer)

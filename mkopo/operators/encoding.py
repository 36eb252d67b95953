"""Constant imputation, one-hot vocabulary and population-std scaling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MISSING_CATEGORY = "missing"


def constant_impute(df: DataFrame, columns: Sequence[str], fill: str = MISSING_CATEGORY) -> DataFrame:
    """Null categories become the literal ``fill``; other text is kept as is."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(fill)) for c in columns})


def one_hot_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, feature_name, position) for every value seen.

    Columns keep the given order, values are in binary string order within a
    column, and positions number all rows 1..V.  The distinct values are
    found with a partial aggregation; only the small vocabulary is ranked.
    """
    order = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i))])
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column", "value"
    )
    vocab = long.filter(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("_n"))
    ordered = vocab.withColumn("_c", order[F.col("column")])
    # the vocabulary holds one row per distinct category value: small
    pos = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("_c", "value"))
    return ordered.select(
        "column",
        "value",
        F.concat(F.col("column"), F.lit("_"), F.col("value")).alias("feature_name"),
        pos.cast("int").alias("position"),
    )


def one_hot_columns(categories: Mapping[str, Sequence[str]]) -> dict[str, F.Column]:
    """Indicator expressions ``<column>_<value>``: 1.0 on an exact match, else 0.0.

    Null input matches nothing, so unseen, missing and variant values give
    an all-zero block.
    """
    out = {}
    for column, values in categories.items():
        for v in values:
            out[f"{column}_{v}"] = F.when(F.col(column) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0))
    return out


@dataclass
class ScalerModel:
    """Per-column mean and population standard deviation."""

    stats: dict[str, tuple[float | None, float | None]]

    def column(self, name: str, source: str | None = None) -> F.Column:
        mean, std = self.stats[name]
        x = F.col(source or name).cast("double")
        if mean is None:
            return F.lit(None).cast("double")
        if not std:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(mean)) / F.lit(std)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: self.column(c) for c in self.stats})

    def to_dict(self) -> dict:
        return {c: list(v) for c, v in self.stats.items()}

    @classmethod
    def from_dict(cls, d: dict) -> "ScalerModel":
        return cls({c: (v[0], v[1]) for c, v in d.items()})


def fit_standard_scaler(df: DataFrame, columns: Sequence[str]) -> ScalerModel:
    """One global aggregate of mean and population std per column.

    MLlib's ``StandardScaler`` divides by the sample deviation; standardising
    to unit *population* deviation needs its own two numbers per column.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}__m"), F.stddev_pop(x).alias(f"{c}__s")]
    row = df.agg(*aggs).first()
    return ScalerModel({c: (row[f"{c}__m"], row[f"{c}__s"]) for c in columns})


def standard_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(x - mean) / population std over all rows; 0 for a constant column."""
    return fit_standard_scaler(df, columns).transform(df)

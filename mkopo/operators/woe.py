"""Weight of evidence (WoE) and information value (IV).

Fit: per feature, the rows where the feature and target are present are
ranked globally by (value, key) and cut into ``k`` equal-frequency bins over
the ranks (equal values may fall in different bins).  Per bin, "bad" rows
have target 1 and "good" rows target 0; ``woe = ln(good_rate / bad_rate)``
when both rates are positive, else 0, and ``iv = (good_rate - bad_rate) *
woe``.  A feature with no rows or a single target class has no bins.

All features are fitted together: the rows are unpivoted to (feature,
value, key, target) and ranked with one distributed sort grouped by feature.

Transform: the fit is frozen as k-1 (value, key) cut points per feature, so
any later row is binned on its own by a projection - no re-ranking, no join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mkopo.operators.ranking import rank_bin, rank_rows

WOE_TABLE_COLUMNS = [
    "feature",
    "bin",
    "min_value",
    "max_value",
    "total_count",
    "bad_count",
    "good_count",
    "bad_rate",
    "good_rate",
    "woe",
    "iv",
]


def fitted_rows(df: DataFrame, features: Sequence[str], target: str, key: str) -> DataFrame:
    """Long table (feature, value, key, target) of rows with feature and target present."""
    wide = df.select(key, target, *[F.col(f).cast("double").alias(f) for f in features])
    long = wide.unpivot([key, target], list(features), "feature", "value")
    return long.filter(F.col("value").isNotNull() & F.col(target).isNotNull())


def ranked_bins(df: DataFrame, features: Sequence[str], target: str, key: str, k: int = 5) -> DataFrame:
    """Fitted rows with their global rank and bin within each feature."""
    ranked = rank_rows(fitted_rows(df, features, target, key), ["value", key], ["feature"], "rank", "_n")
    return ranked.withColumn("bin", rank_bin("rank", "_n", k)).drop("_n")


def bin_stats(binned: DataFrame, target: str, key: str) -> DataFrame:
    """One pass over the ranked rows: per (feature, bin) value range, counts
    by class and the last (value, key) pair of the bin."""
    return binned.groupBy("feature", "bin").agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(F.col(target) == 1).alias("bad_count"),
        F.count_if(F.col(target) == 0).alias("good_count"),
        F.max(F.struct(F.col("value"), F.col(key).alias("key"))).alias("_top"),
    )


def woe_table_from_bins(per_bin: DataFrame) -> DataFrame:
    """Per (feature, bin) counts, rates, WoE and IV; one-class features dropped."""
    # one row per feature and bin: a small table, windows by feature are cheap
    per_feature = Window.partitionBy("feature")
    with_totals = per_bin.withColumn("_bad", F.sum("bad_count").over(per_feature)).withColumn(
        "_good", F.sum("good_count").over(per_feature)
    )
    rates = with_totals.filter((F.col("_bad") > 0) & (F.col("_good") > 0)).select(
        "feature",
        "bin",
        "min_value",
        "max_value",
        "total_count",
        "bad_count",
        "good_count",
        (F.col("bad_count") / F.col("_bad")).alias("bad_rate"),
        (F.col("good_count") / F.col("_good")).alias("good_rate"),
    )
    woe = F.when(
        (F.col("good_rate") > 0) & (F.col("bad_rate") > 0),
        F.ln(F.col("good_rate") / F.col("bad_rate")),
    ).otherwise(F.lit(0.0))
    return rates.withColumn("woe", woe).withColumn(
        "iv", (F.col("good_rate") - F.col("bad_rate")) * F.col("woe")
    ).select(*WOE_TABLE_COLUMNS)


def cut_points_from_bins(per_bin: DataFrame, woe_table: DataFrame) -> DataFrame:
    """(feature, bin, upper_value, upper_key): the last row of every bin that
    has a following bin, for features that have a WoE fit."""
    following = Window.partitionBy("feature").orderBy("bin")
    return (
        per_bin.join(woe_table.select("feature").distinct(), "feature", "left_semi")
        .withColumn("_next", F.lead("bin").over(following))
        .filter(F.col("_next").isNotNull())
        .select(
            "feature",
            "bin",
            F.col("_top.value").alias("upper_value"),
            F.col("_top.key").alias("upper_key"),
        )
    )


@dataclass
class WoeModel:
    """Frozen WoE fit: per feature, ordered cut points and bin -> WoE."""

    key: str
    features: list[str]
    cuts: dict[str, list[tuple[int, float, str]]] = field(default_factory=dict)
    woe: dict[str, dict[int, float]] = field(default_factory=dict)
    iv: dict[str, float] = field(default_factory=dict)

    def encode(self, feature: str, value: str | None = None) -> F.Column:
        """WoE of the bin each row's (value, key) falls in; 0 when unknown."""
        v = F.col(value or feature).cast("double")
        k = F.col(self.key)
        table = self.woe.get(feature, {})
        if not table:
            return F.lit(0.0)
        last_bin = max(table)
        expr = F.lit(table.get(last_bin, 0.0))
        for b, uv, uk in reversed(self.cuts.get(feature, [])):
            at_or_below = (v < F.lit(uv)) | ((v == F.lit(uv)) & (k <= F.lit(uk)))
            expr = F.when(at_or_below, F.lit(table.get(b, 0.0))).otherwise(expr)
        return F.when(v.isNull(), F.lit(0.0)).otherwise(expr)

    def transform(self, df: DataFrame, suffix: str = "_woe") -> DataFrame:
        return df.withColumns({f + suffix: self.encode(f) for f in self.features})

    def to_dict(self) -> dict:
        return {"key": self.key, "features": self.features, "cuts": self.cuts, "woe": self.woe, "iv": self.iv}

    @classmethod
    def from_dict(cls, d: dict) -> "WoeModel":
        return cls(
            key=d["key"],
            features=list(d["features"]),
            cuts={f: [tuple(c) for c in cs] for f, cs in d["cuts"].items()},
            woe={f: {int(b): w for b, w in t.items()} for f, t in d["woe"].items()},
            iv=dict(d["iv"]),
        )


@dataclass
class WoeFit:
    """The fitted tables and the frozen model derived from them."""

    table: DataFrame
    cut_points: DataFrame
    model: WoeModel


def fit_woe(df: DataFrame, features: Sequence[str], target: str, key: str, k: int = 5) -> WoeFit:
    """Fit WoE bins for ``features`` against a 0/1 ``target``.

    Only the small per-bin tables (at most k rows per feature) reach the
    driver, to freeze the model.
    """
    binned = ranked_bins(df, features, target, key, k)
    # at most k rows per feature: cached so the table, the cut points and
    # the frozen model all come from one pass over the ranked rows
    per_bin = bin_stats(binned, target, key).cache()
    table = woe_table_from_bins(per_bin).cache()
    cuts = cut_points_from_bins(per_bin, table).cache()
    model = WoeModel(key=key, features=list(features))
    # summed in bin order, so equal fits give bit-identical IVs
    for r in sorted(table.collect(), key=lambda r: (r["feature"], r["bin"])):
        model.woe.setdefault(r["feature"], {})[int(r["bin"])] = float(r["woe"])
        model.iv[r["feature"]] = model.iv.get(r["feature"], 0.0) + float(r["iv"])
    for r in cuts.orderBy("feature", "bin").collect():
        model.cuts.setdefault(r["feature"], []).append((int(r["bin"]), float(r["upper_value"]), r["upper_key"]))
    for f in features:
        model.iv.setdefault(f, 0.0)
    return WoeFit(table=table, cut_points=cuts, model=model)


def information_value(spark: SparkSession, model: WoeModel) -> DataFrame:
    """One row per feature: IV (0 for a feature without bins)."""
    rows = [(f, float(model.iv.get(f, 0.0))) for f in model.features]
    return spark.createDataFrame(rows, "feature string, iv double")


def iv_ranking(spark: SparkSession, model: WoeModel) -> DataFrame:
    """Features by IV, highest first; ties by feature name; ranks 1..n.

    IVs equal to 12 decimals count as tied: features with identical bins
    (nearly constant codes ranked by key alone) then order by name, not by
    floating-point noise.
    """
    order = sorted(model.features, key=lambda f: (-round(model.iv.get(f, 0.0), 12), f))
    rows = [(f, float(model.iv.get(f, 0.0)), i + 1) for i, f in enumerate(order)]
    return spark.createDataFrame(rows, "feature string, iv double, rank int")


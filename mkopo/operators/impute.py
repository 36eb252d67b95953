"""k-nearest-neighbour imputation of numeric inputs, exact and bounded.

For a missing column c of row r, donors are other rows with c present that
share at least one present column with r.  The distance is
``sqrt(m / shared * sum of squared differences over shared columns)`` (the
NaN-aware Euclidean distance, m = number of columns), and the fill is the
mean of c over the k nearest donors, ties going to the smaller donor key.
Without any donor the fill is the column mean.

A brute-force search compares every incomplete row with every donor.  We
avoid that pair explosion in two ways:

* **One entry for equal distances.**  Donors that agree in the columns shared
  with a query are equally far from it, so an index entry for these values
  needs only their k smallest keys (``row_number() <= k``, which Spark
  pre-limits per task).  A country code that all rows have is one entry.
  Incomplete rows are searched once per distinct vector.
* **Growing cells.**  The distance is at least the difference in any shared
  column.  The search starts with equal values, then looks into the cells of
  width w around the query in all shared columns, which contain every donor
  within distance w.  If the k-th nearest candidate is within w the answer is
  exact; otherwise the query goes on with ``growth`` times wider cells.  A
  query reaches wide cells only where donors are sparse, so the number of
  candidates stays in line with the number of rows.

The bounded variant stops at a given width and accepts what it has found, for
very large tables with many isolated values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mkopo.session import materialize


def _present(mask: Column, i: int) -> Column:
    return mask.bitwiseAND(1 << i) != 0


def _vectors(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Columns as doubles, NaN as null; ``_mask`` has a bit for each present one, ``_v0``... are the values or 0."""
    x = df.withColumns({c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in columns})
    mask = F.lit(0)
    for i, c in enumerate(columns):
        mask = mask + F.when(F.col(c).isNotNull(), F.lit(1 << i)).otherwise(F.lit(0))
    return x.withColumn("_mask", mask).withColumns({f"_v{i}": F.coalesce(F.col(c), F.lit(0.0)) for i, c in enumerate(columns)})


def _ranges(columns: Sequence[str]) -> list[Column]:
    return [end for i, c in enumerate(columns) for end in (F.min(c).alias(f"min{i}"), F.max(c).alias(f"max{i}"))]


@dataclass
class DonorIndex:
    """Donors by the columns they share with a query, ready for any number of searches.

    ``entries`` has one row per donor mask ``_p``, shared columns ``_s`` and
    values ``_d0``... in these, with the k donors of smallest key in ``_near``.
    """

    entries: DataFrame
    k: int
    means: list[float | None]
    lows: list[float | None]
    highs: list[float | None]

    def to_dict(self) -> dict:
        return {"k": self.k, "means": self.means, "lows": self.lows, "highs": self.highs}

    @classmethod
    def load(cls, spark: SparkSession, path: str, stats: dict) -> DonorIndex:
        """Read entries that were written as Parquet; ``stats`` is the result of ``to_dict``."""
        return cls(entries=spark.read.parquet(path), **stats)


def index_donors(df: DataFrame, columns: Sequence[str], key: str, k: int = 5, masks: Sequence[int] | None = None) -> DonorIndex:
    """Index the rows of ``df`` as donors for queries with the present columns ``masks`` (default: any)."""
    m = len(columns)
    full = (1 << m) - 1
    masks = range(1, full) if masks is None else masks
    vals = [f"_v{i}" for i in range(m)]
    pool = _vectors(df.select(key, *columns), columns)
    stats = pool.agg(*[F.avg(c).alias(f"avg{i}") for i, c in enumerate(columns)], *_ranges(columns)).first()

    # what a donor can share with a query that lacks one of its columns
    shares = {p: sorted({p & q for q in masks if p & q and p & ~q}) for p in range(1, full + 1)}
    shares = {p: s for p, s in shares.items() if s}
    shared = F.lit(None).cast("array<int>")
    for p, s in shares.items():
        shared = F.when(F.col("_mask") == p, F.array(*map(F.lit, s))).otherwise(shared)
    first_keys = Window.partitionBy("_mask", *vals).orderBy(key)
    entry = ["_p", "_s", *[f"_d{i}" for i in range(m)]]
    entries = (
        pool.select(key, "_mask", *vals)
        .withColumn("_rn", F.row_number().over(first_keys))
        .filter(F.col("_rn") <= k)
        .select(F.col(key).alias("_id"), F.col("_mask").alias("_p"), F.array(*vals).alias("_values"), F.explode(shared).alias("_s"))
        .withColumns({f"_d{i}": F.when(_present(F.col("_s"), i), F.col("_values")[i]).otherwise(F.lit(0.0)) for i in range(m)})
        .withColumn("_rn", F.row_number().over(Window.partitionBy(*entry).orderBy("_id")))
        .filter(F.col("_rn") <= k)
        .groupBy(*entry)
        .agg(F.collect_list(F.struct("_id", "_values")).alias("_near"))
    )
    return DonorIndex(
        entries=materialize(entries, "knn-donors"),
        k=k,
        means=[stats[f"avg{i}"] for i in range(m)],
        lows=[stats[f"min{i}"] for i in range(m)],
        highs=[stats[f"max{i}"] for i in range(m)],
    )


def query_vectors(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each distinct vector with missing columns, once for each of them (``_c``)."""
    m = len(columns)
    vec = ["_mask", *[f"_v{i}" for i in range(m)]]
    missing = F.filter(F.array(*[F.when(~_present(F.col("_mask"), c), F.lit(c)) for c in range(m)]), lambda c: c.isNotNull())
    queries = _vectors(df, columns).filter(F.col("_mask") != (1 << m) - 1).select(*vec).distinct()
    return queries.select(*vec, F.explode(missing).alias("_c"))


def near_donors(pending: DataFrame, entries: DataFrame, m: int, width: float) -> DataFrame:
    """Candidate entries for each query vector and missing column ``_c``.

    With ``width`` 0 these have equal values in all shared columns, else they
    are in the cells of that width around the query.
    """
    full = (1 << m) - 1
    cells = [f"_cell{i}" for i in range(m)]
    probes = (
        pending.withColumn("_p", F.explode(F.array(*[F.lit(p) for p in range(1, full + 1)])))
        .withColumn("_s", F.col("_mask").bitwiseAND(F.col("_p")))
        .filter((F.col("_s") != 0) & (F.col("_p").bitwiseAND(F.expr("shiftleft(1, _c)")) != 0))
    )

    def cell(value: str) -> Column:
        return F.floor(F.col(value) / F.lit(width)) if width else F.col(value)

    for i in range(m):
        here = cell(f"_v{i}")
        if width:
            around = F.when(_present(F.col("_s"), i), F.array(here - 1, here, here + 1)).otherwise(F.array(F.lit(0).cast("long")))
            probes = probes.withColumn(cells[i], F.explode(around))
        else:
            probes = probes.withColumn(cells[i], F.when(_present(F.col("_s"), i), here).otherwise(F.lit(0.0)))
    index = entries.withColumns({cells[i]: cell(f"_d{i}") for i in range(m)})
    return probes.join(index, ["_p", "_s", *cells]).drop(*cells)


def knn_impute(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    k: int = 5,
    first_width: float = 1.0,
    growth: float = 16.0,
    max_width: float | None = None,
    donors: DonorIndex | None = None,
) -> DataFrame:
    """Fill missing ``columns`` of each row from its k nearest donors.

    Returns every column of ``df`` with ``columns`` as doubles (NaN counts as
    missing); present values are unchanged.  Donors come from ``df`` itself
    or, when given, from an index of other rows (for instance training rows
    imputing test rows), which then also sets ``k``.  ``first_width`` should be
    near the distance of neighbouring values where these are dense.  With
    ``max_width`` the search ends at cells of that width (approximate).
    """
    columns = list(columns)
    m = len(columns)
    full = (1 << m) - 1
    vec = ["_mask", *[f"_v{i}" for i in range(m)]]
    passthrough = list(df.columns)
    x = _vectors(df, columns)

    pending = materialize(query_vectors(df, columns), "knn-pending")
    own = pending.groupBy("_mask").agg(*_ranges(vec[1:])).collect()
    if not own:
        return x.select(*passthrough)
    if donors is None:
        donors = index_donors(df, columns, key, k, [row["_mask"] for row in own])
    k = donors.k

    # widest distance along any single column: the last cells cover it
    spread = 0.0
    for i in range(m):
        ends = [donors.lows[i], donors.highs[i], *[row[f"{f}{i}"] for row in own if row["_mask"] >> i & 1 for f in ("min", "max")]]
        ends = [end for end in ends if end is not None]
        spread = max(spread, max(ends, default=0.0) - min(ends, default=0.0))
    widths = [0.0, first_width]
    while widths[-1] <= spread and (max_width is None or widths[-1] * growth <= max_width):
        widths.append(widths[-1] * growth)

    answered = []
    for width in widths:
        candidates = near_donors(pending, donors.entries, m, width)
        squares = F.lit(0.0)
        for i in range(m):
            difference = F.col(f"_v{i}") - F.col(f"_d{i}")
            squares = squares + F.when(_present(F.col("_s"), i), difference * difference).otherwise(F.lit(0.0))
        distance = F.sqrt(F.lit(float(m)) / F.bit_count("_s") * squares)
        nearest = Window.partitionBy(*vec, "_c").orderBy("_dist", "_id")
        found = (
            candidates.select(*vec, "_c", distance.alias("_dist"), F.explode("_near").alias("_donor"))
            .select(*vec, "_c", "_dist", F.col("_donor._id").alias("_id"), F.element_at("_donor._values", F.col("_c") + 1).alias("_fill"))
            .withColumn("_rn", F.row_number().over(nearest))
            .filter(F.col("_rn") <= k)
            .groupBy(*vec, "_c")
            .agg(F.count(F.lit(1)).alias("_n"), F.max("_dist").alias("_far"), F.avg("_fill").alias("_fill"))
        )
        if width == widths[-1]:
            answered.append(found.select(*vec, "_c", "_fill"))
            break
        certain = F.coalesce((F.col("_n") >= k) & (F.col("_far") <= F.lit(width)), F.lit(False))
        level = materialize(pending.join(found, [*vec, "_c"], "left").withColumn("_done", certain), "knn-level")
        answered.append(level.filter("_done").select(*vec, "_c", "_fill"))
        pending = level.filter(~F.col("_done")).select(*vec, "_c")
        if pending.isEmpty():
            break

    fills = answered[0]
    for a in answered[1:]:
        fills = fills.unionByName(a)
    wide = fills.groupBy(*vec).agg(*[F.max(F.when(F.col("_c") == i, F.col("_fill"))).alias(f"_f{i}") for i in range(m)])
    incomplete = x.filter(F.col("_mask") != full).join(wide, vec, "left")
    fill = {c: F.coalesce(F.col(c), F.col(f"_f{i}"), F.lit(donors.means[i]).cast("double")) for i, c in enumerate(columns)}
    filled = incomplete.select(*[fill[c].alias(c) if c in fill else F.col(c) for c in passthrough])
    return x.filter(F.col("_mask") == full).select(*passthrough).unionByName(filled)


def approx_knn_impute(df: DataFrame, columns: Sequence[str], key: str, k: int = 5, max_width: float = 1000.0) -> DataFrame:
    """kNN with donors from nearby cells only; rows without any get the column mean."""
    return knn_impute(df, columns, key, k, max_width=max_width)

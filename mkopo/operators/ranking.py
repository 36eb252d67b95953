"""Exact global ranks and equal-frequency bins without a single-task sort.

A window ``row_number()`` without ``partitionBy`` runs in one task.  We rank
in a distributed way instead:

1. range-partition the rows on (group, order keys) - Spark samples the
   boundaries - and sort each partition;
2. tag each row with its partition id and its position in the partition,
   then write the result once (this freezes the sampled boundaries, so every
   later job sees the same partitions, and cuts the lineage);
3. count rows per (partition, group) - a table with one row per partition
   and group - and turn the counts into running offsets;
4. rank = offset of the partition + position within it + 1, a broadcast
   join against the small offsets table (one row per partition and group).

The order keys must make a total order (end them with a unique key); equal
values then get consecutive ranks in key order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mkopo.session import materialize


def rank_rows(
    df: DataFrame,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
    rank_col: str = "rank",
    size_col: str | None = None,
) -> DataFrame:
    """Add ``rank_col`` = 1..N within each group, ascending by ``order_by``.

    ``size_col``, when given, receives N, the number of rows of the group.
    Groups should be few (features, labels, runs): the offsets table has one
    row per partition and group and is broadcast.
    """
    group_by, order_by = list(group_by), list(order_by)
    keys = group_by + order_by
    staged = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    staged = materialize(staged, "ranked")
    # one row per (partition, group): bounded by the partition count times
    # the number of groups, so the running offsets are summed on the driver
    counts = (
        staged.groupBy("_part", *group_by)
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
        .collect()
    )
    running: dict[tuple, int] = {}
    sizes: dict[tuple, int] = {}
    for r in counts:
        g = tuple(r[c] for c in group_by)
        sizes[g] = sizes.get(g, 0) + r["_n"]
    rows = []
    for r in sorted(counts, key=lambda r: r["_part"]):
        g = tuple(r[c] for c in group_by)
        rows.append((r["_part"], *g, r["_first"], running.get(g, 0), sizes[g]))
        running[g] = running.get(g, 0) + r["_n"]
    spark = df.sparkSession
    group_types = [f"`{c}` {staged.schema[c].dataType.simpleString()}" for c in group_by]
    schema = ", ".join(["_part int", *group_types, "_first bigint", "_offset bigint", "_size bigint"])
    offsets = spark.createDataFrame(rows, schema)
    ranked = staged.join(F.broadcast(offsets), ["_part", *group_by]).withColumn(
        rank_col, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint")
    )
    if size_col:
        ranked = ranked.withColumn(size_col, F.col("_size").cast("bigint"))
    return ranked.drop("_part", "_pos", "_first", "_offset", "_size")


def rank_bin(rank: str = "rank", size: str = "n", k: int = 5) -> F.Column:
    """Equal-frequency bin over ranks: 1 if N = 1, else max(1, ceil((rank-1)k/(N-1))).

    Integer arithmetic, so no floating-point edge ever moves a row.
    """
    r, n = F.col(rank), F.col(size)
    ceil_div = F.expr(f"(({rank} - 1) * {k} + {size} - 2) div ({size} - 1)")
    return F.when(n == 1, F.lit(1)).otherwise(F.greatest(F.lit(1), ceil_div)).cast("int")


def quantile_bins(
    df: DataFrame,
    value: str,
    key: str,
    k: int = 5,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Rank by (value, key) and cut the ranks into ``k`` equal-frequency bins."""
    ranked = rank_rows(df, [value, key], group_by, "rank", "_n")
    return ranked.withColumn("bin", rank_bin("rank", "_n", k)).drop("_n")


def above_cut(value: str, key: str, cut_value, cut_key) -> F.Column:
    """The row's (value, key) is above the cut point in lexicographic order."""
    v, k = F.col(value), F.col(key)
    return (v > F.lit(cut_value)) | ((v == F.lit(cut_value)) & (k > F.lit(cut_key)))


def bin_by_cut_points(value: str, key: str, cuts: Sequence[tuple]) -> F.Column:
    """1 + number of (value, key) cut points strictly below the row's pair."""
    expr = F.lit(1)
    for cut_value, cut_key in cuts:
        expr = expr + above_cut(value, key, cut_value, cut_key).cast("int")
    return expr.cast("int")


def approx_quantile_bins(df: DataFrame, value: str, key: str, k: int = 5, accuracy: int = 10_000) -> DataFrame:
    """Near-equal-frequency bins from approximate cut values.

    The k-1 cut values are approximate quantiles over all rows, with a rank
    error of at most N / ``accuracy``.  Only rows tied at a cut value - a tenth
    of all rows may share one amount - are ranked by key, to place the cut among
    them.  Binning is then a projection, with no shuffle of the other rows.
    """
    shares = [b / k for b in range(1, k)]
    found = df.agg(F.count(value).alias("n"), F.percentile_approx(value, shares, accuracy).alias("cuts")).first()
    if not found["n"]:
        return df.withColumn("bin", F.lit(None).cast("int"))
    values = sorted(set(found["cuts"]))
    below = df.agg(*[F.count_if(F.col(value) < v) for v in values]).first()
    tied = rank_rows(df.filter(F.col(value).isin(values)).select(value, key), [key], [value], "rank", "_n")
    places = F.lit(False)
    for share, cut in zip(shares, found["cuts"], strict=True):
        place = max(1, round(share * found["n"]) - below[values.index(cut)])
        places |= (F.col(value) == cut) & (F.col("rank") == F.least(F.lit(place), F.col("_n")))
    cuts = sorted((r[0], r[1]) for r in tied.filter(places).select(value, key).collect())
    return df.withColumn("bin", bin_by_cut_points(value, key, cuts))

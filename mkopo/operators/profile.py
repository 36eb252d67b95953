"""Exploratory profile of the raw table, as tables instead of charts.

Every summary is one or two global aggregations over the wide table.  A
global aggregate only ships one partial row per task, so none of these
shuffles the rows themselves; results are unpivoted afterwards with
``stack`` into one row per column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mkopo.schema import ROLES

NUMERIC_PROFILE_COLUMNS = ["Amount", "Value", "CountryCode", "PricingStrategy", "FraudResult"]
AMOUNT_COLUMNS = ["Amount", "Value"]
COUNT_COLUMNS = [
    "ProductCategory",
    "ChannelId",
    "CurrencyCode",
    "CountryCode",
    "ProviderId",
    "PricingStrategy",
    "FraudResult",
]


def _stack(result: DataFrame, names: Sequence[str], fields: Sequence[str], label: str = "column") -> DataFrame:
    """Turn a one-row wide result with ``<name>__<field>`` columns into rows."""
    pieces = []
    for n in names:
        pieces.append(F.struct(F.lit(n).alias(label), *[F.col(f"`{n}__{f}`").alias(f) for f in fields]))
    return result.select(F.explode(F.array(*pieces)).alias("_r")).select("_r.*")


def table_overview(df: DataFrame) -> DataFrame:
    """Position, column name, Spark type name and row count per column."""
    rows = df.count()
    spark = df.sparkSession
    data = [(i + 1, f.name, f.dataType.simpleString(), rows) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(data, "position int, column_name string, data_type string, rows bigint")


def first_rows(df: DataFrame, key: str = ROLES.key, n: int = 5) -> DataFrame:
    """The first ``n`` rows in key order (a top-k per task, then a merge)."""
    return df.orderBy(key).limit(n)


def exact_quantiles(df: DataFrame, columns: Sequence[str], shares: Sequence[float], at_once: int = 5_000_000, accuracy: int = 10_000) -> dict[str, list[float] | None]:
    """Quantiles that interpolate linearly at (count - 1) * share, for tables of any size.

    Spark's exact percentiles keep a counter for each distinct value in one task.
    So for a column of more than ``at_once`` values, approximate quantiles first
    close in on each exact one from both sides, in passes without a shuffle of rows,
    until few enough values lie between.  A column without values has None.
    """
    values = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    sizes = values.agg(*[F.count(c).alias(c) for c in columns]).first()
    # for each quantile: the bounds it lies in, the number of values below them, and within
    spans = {(c, s): (-math.inf, math.inf, 0, sizes[c]) for c in columns for s in shares if sizes[c]}
    # the places, from 0, of the two values around each quantile
    places = {(c, s): (place := math.floor((sizes[c] - 1) * s), min(place + 1, sizes[c] - 1)) for c, s in spans}

    def within(key: tuple[str, float]) -> F.Column:
        low, high = spans[key][:2]
        return F.when(F.col(key[0]).between(low, high), F.col(key[0]))

    wide = {key for key, span in spans.items() if span[3] > at_once}
    while wide:
        keys, cuts = list(wide), []
        for key in keys:
            _, _, below, size = spans[key]
            sides = [max(0.0, (places[key][0] - below) / size - 2 / accuracy), min(1.0, (places[key][1] - below) / size + 2 / accuracy)]
            cuts.append(F.percentile_approx(within(key), sides, accuracy))
        bounds = values.agg(*cuts).first()
        counts = values.agg(
            *[F.array(F.count_if(F.col(c) < low), F.count_if(F.col(c).between(low, high))) for (c, _), (low, high) in zip(keys, bounds, strict=True)]
        ).first()
        for key, (low, high), (below, size) in zip(keys, bounds, counts, strict=True):
            closer = size < spans[key][3] and below <= places[key][0] and places[key][1] < below + size
            if closer:
                spans[key] = (low, high, below, size)
            if not closer or size <= at_once or low == high:
                wide.remove(key)
    found: dict[str, list[float] | None] = {c: [] if sizes[c] else None for c in columns}
    if not spans:
        return found
    picked = values.select(*[within(key).alias(f"v{i}") for i, key in enumerate(spans)])
    aggs = []
    for i, (key, (_, _, below, size)) in enumerate(spans.items()):
        # half a place on, so that rounding cannot reach a neighbour
        aggs += [F.expr(f"percentile_disc(double('{(place - below + 0.5) / size!r}')) WITHIN GROUP (ORDER BY v{i})") for place in places[key]]
    pair = iter(picked.agg(*aggs).first())
    for c, s in spans:
        low, high, part = next(pair), next(pair), (sizes[c] - 1) * s % 1
        found[c].append(low if low == high else (1 - part) * low + part * high)
    return found


def describe_numeric(df: DataFrame, columns: Sequence[str] = NUMERIC_PROFILE_COLUMNS, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """count, mean, sample std, min, quartiles, max per numeric column.

    Exact quartiles interpolate linearly at (count - 1) p (see
    :func:`exact_quantiles`).  With ``exact=False`` quartiles come from
    ``percentile_approx`` with rank error at most count / ``accuracy``.
    """
    aggs = []
    quartiles = exact_quantiles(df, columns, [0.25, 0.5, 0.75]) if exact else {}
    for c in columns:
        x = F.col(c).cast("double")
        q = F.lit(quartiles[c] or [None] * 3).cast("array<double>") if exact else F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            q.alias(f"{c}__q"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    wide = wide.select(
        *[
            col
            for c in columns
            for col in (
                F.col(f"{c}__count"),
                F.col(f"{c}__mean"),
                F.col(f"{c}__std"),
                F.col(f"{c}__min"),
                F.col(f"{c}__q")[0].cast("double").alias(f"{c}__q25"),
                F.col(f"{c}__q")[1].cast("double").alias(f"{c}__q50"),
                F.col(f"{c}__q")[2].cast("double").alias(f"{c}__q75"),
                F.col(f"{c}__max"),
            )
        ]
    )
    return _stack(wide, columns, ["count", "mean", "std", "min", "q25", "q50", "q75", "max"])


def log_histogram(df: DataFrame, columns: Sequence[str] = AMOUNT_COLUMNS, bins: int = 100) -> DataFrame:
    """Equal-width histogram of log10(x) over positive values, per column."""
    long = _positive_logs(df, columns)
    bounds = long.groupBy("column").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / F.lit(bins)
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.lit(bins), F.floor((F.col("x") - F.col("lo")) / w) + 1)
    )
    counted = (
        long.join(F.broadcast(bounds), "column")
        .withColumn("bin", b.cast("int"))
        .groupBy("column", "bin", "lo", "hi")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    lower = F.col("lo") + (F.col("bin") - 1) * w
    return counted.select(
        "column",
        "bin",
        lower.alias("lower"),
        (lower + w).alias("upper"),
        "count",
    )


def _positive_logs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "column", "v"
    )
    return long.filter(F.col("v") > 0).select("column", F.log10("v").alias("x"))


def kde_curve(df: DataFrame, columns: Sequence[str] = AMOUNT_COLUMNS, points: int = 200) -> DataFrame:
    """Gaussian KDE of log10 of positive values on an even grid of ``points``.

    Bandwidth is Scott's rule, sample std * n^(-1/5).  Values are first
    collapsed to (distinct x, count), so the kernel sums run over distinct
    values times grid points, not rows times grid points.
    """
    long = _positive_logs(df, columns)
    stats = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("x").alias("sd"),
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
    )
    stats = stats.withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).filter(
        (F.col("n") >= 2) & (F.col("h") > 0)
    )
    distinct = long.groupBy("column", "x").agg(F.count(F.lit(1)).alias("c"))
    grid = distinct.join(F.broadcast(stats), "column").withColumn(
        "point", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
    )
    gx = F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    z = (gx - F.col("x")) / F.col("h")
    return (
        grid.withColumn("_k", F.col("c") * F.exp(-(z * z) / 2))
        .groupBy("column", "point", "lo", "hi", "n", "h")
        .agg(F.sum("_k").alias("_s"))
        .select(
            "column",
            F.col("point").cast("int").alias("point"),
            (F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / F.lit(points - 1)).alias("x"),
            (F.col("_s") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
        )
    )


def category_counts(df: DataFrame, columns: Sequence[str] = COUNT_COLUMNS) -> DataFrame:
    """Occurrences of each non-null value, as text, per column."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column", "value"
    )
    return long.filter(F.col("value").isNotNull()).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("count")
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str] = AMOUNT_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are present.

    Null when fewer than two such rows or either column is constant on them.
    """
    aggs = []
    for a in columns:
        for b in columns:
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            both = x.isNotNull() & y.isNotNull()
            xs, ys = F.when(both, x), F.when(both, y)
            cov = F.covar_samp(xs, ys)
            den = F.stddev_samp(xs) * F.stddev_samp(ys)
            corr = F.lit(1.0) if a == b else cov / den
            aggs.append(F.when(den > 0, corr).alias(f"{a}|{b}"))
    wide = df.agg(*aggs)
    pieces = [
        F.struct(F.lit(a).alias("col_x"), F.lit(b).alias("col_y"), F.col(f"`{a}|{b}`").alias("corr"))
        for a in columns
        for b in columns
    ]
    return wide.select(F.explode(F.array(*pieces)).alias("_r")).select("_r.*")


def missing_profile(df: DataFrame) -> DataFrame:
    """Missing count and percentage for every column (one pass)."""
    cols = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"{c}__missing") for c in cols],
    )
    pieces = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"`{c}__missing`").alias("missing"),
            (F.lit(100.0) * F.col(f"`{c}__missing`") / F.col("__rows")).alias("missing_pct"),
        )
        for c in cols
    ]
    return wide.select(F.explode(F.array(*pieces)).alias("_r")).select("_r.*")


def boxplot_outliers(df: DataFrame, columns: Sequence[str] = AMOUNT_COLUMNS, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Quartiles, 1.5 IQR fences, whiskers and outlier counts per column.

    Pass 1 finds the quartiles (exact or approximate); pass 2 takes the
    whiskers and outlier counts given those quartiles, exactly.
    """
    if exact:
        quart = exact_quantiles(df, columns, [0.25, 0.75])
    else:
        quart = df.agg(*[F.percentile_approx(F.col(c).cast("double"), [0.25, 0.75], accuracy).alias(c) for c in columns]).first()
    aggs = []
    fences = {}
    for c in columns:
        q = quart[c]
        if q is None or q[0] is None:
            fences[c] = None
            continue
        q1, q3 = float(q[0]), float(q[1])
        iqr = q3 - q1
        lo, hi = q1 - 1.5 * iqr, q3 + 1.5 * iqr
        fences[c] = (q1, q3, iqr, lo, hi)
        x = F.col(c).cast("double")
        aggs += [
            F.min(F.when(x >= F.lit(lo), x)).alias(f"{c}__lw"),
            F.max(F.when(x <= F.lit(hi), x)).alias(f"{c}__uw"),
            F.count_if((x < F.lit(lo)) | (x > F.lit(hi))).alias(f"{c}__out"),
        ]
    wide = df.agg(*aggs) if aggs else None
    pieces = []
    for c in columns:
        f = fences[c]
        if f is None:
            continue
        q1, q3, iqr, lo, hi = f
        pieces.append(
            F.struct(
                F.lit(c).alias("column"),
                F.lit(q1).alias("q1"),
                F.lit(q3).alias("q3"),
                F.lit(iqr).alias("iqr"),
                F.lit(lo).alias("lower_fence"),
                F.lit(hi).alias("upper_fence"),
                F.col(f"{c}__lw").alias("lower_whisker"),
                F.col(f"{c}__uw").alias("upper_whisker"),
                F.col(f"{c}__out").alias("outliers"),
            )
        )
    if wide is None:
        spark = df.sparkSession
        return spark.createDataFrame(
            [],
            "column string, q1 double, q3 double, iqr double, lower_fence double, upper_fence double, "
            "lower_whisker double, upper_whisker double, outliers bigint",
        )
    return wide.select(F.explode(F.array(*pieces)).alias("_r")).select("_r.*")


def hourly_counts(df: DataFrame, time: str = ROLES.time) -> DataFrame:
    """Rows per UTC hour of day, over rows with a parsed time."""
    from mkopo.functions.timestamps import utc_wall_clock

    return (
        df.filter(F.col(time).isNotNull())
        .groupBy(F.hour(utc_wall_clock(time)).alias("hour"))
        .agg(F.count(F.lit(1)).alias("transactions"))
    )

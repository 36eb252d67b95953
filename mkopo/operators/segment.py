"""RFM segmentation and the proxy high-risk label.

Customers (not transactions) are clustered, so every step here works on the
per-customer RFM table.  Standardisation needs two numbers per column, and
centroid assignment is a projection against k literal centres - no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mkopo.operators.encoding import fit_standard_scaler

RFM_COLUMNS = ["Recency", "Frequency", "Monetary"]
Z_COLUMNS = ["recency_z", "frequency_z", "monetary_z"]


def standardized_rfm(rfm: DataFrame) -> DataFrame:
    """Customers with non-null Recency and their population z-scores."""
    base = rfm.filter(F.col("Recency").isNotNull())
    scaler = fit_standard_scaler(base, RFM_COLUMNS)
    return base.withColumns({z: scaler.column(c, c) for z, c in zip(Z_COLUMNS, RFM_COLUMNS)})


def nearest_centre(centres: Sequence[tuple[int, Sequence[float]]], z_cols: Sequence[str] = Z_COLUMNS) -> F.Column:
    """Id of the nearest centre (Euclidean); equal distances go to the lower id."""
    best_d = None
    best_c = None
    for cid, centre in sorted(centres, key=lambda t: t[0]):
        d = F.lit(0.0)
        for zc, v in zip(z_cols, centre):
            diff = F.col(zc) - F.lit(float(v))
            d = d + diff * diff
        if best_d is None:
            best_d, best_c = d, F.lit(int(cid))
        else:
            best_c = F.when(d < best_d, F.lit(int(cid))).otherwise(best_c)
            best_d = F.least(best_d, d)
    return best_c.cast("int")


def assign_segments(rfm: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each customer to the nearest given centroid in z units.

    ``centroids`` (cluster, recency_z, frequency_z, monetary_z) is a fixed
    table of k rows; its rows become literals of the projection.
    """
    centres = [(r["cluster"], (r["recency_z"], r["frequency_z"], r["monetary_z"])) for r in centroids.collect()]
    z = standardized_rfm(rfm)
    return z.withColumn("Cluster", nearest_centre(centres)).select("CustomerId", *RFM_COLUMNS, "Cluster")


def _cluster_means(assigned: DataFrame, cluster_col: str = "Cluster") -> list[tuple[int, list[float]]]:
    rows = assigned.groupBy(cluster_col).agg(*[F.avg(z).alias(z) for z in Z_COLUMNS]).collect()
    return [(r[cluster_col], [r[z] for z in Z_COLUMNS]) for r in rows]


def kmeans_segments(rfm: DataFrame, k: int = 3, seed: int = 42, max_iter: int = 300) -> DataFrame:
    """k-means on standardised RFM with MLlib, then exact Lloyd polishing.

    MLlib's distributed k-means (k-means|| start) finds the centres; a few
    Lloyd rounds in DataFrame form then make sure every customer sits with
    its nearest final mean.  Clusters are renumbered 0..k-1 by ascending mean
    standardised Recency, then Frequency, so ids are stable across runs.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    z = standardized_rfm(rfm).cache()
    feats = VectorAssembler(inputCols=Z_COLUMNS, outputCol="_features").transform(z)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features", predictionCol="_cluster").fit(feats)
    centres = [(i, list(c)) for i, c in enumerate(model.clusterCenters())]
    assigned = z.withColumn("_cluster", nearest_centre(centres))
    # every round that moves a customer lowers the total distance, so this ends
    while True:
        means = _cluster_means(assigned, "_cluster")
        moved = z.withColumn("_cluster", nearest_centre(means))
        changed = moved.join(assigned.select("CustomerId", F.col("_cluster").alias("_old")), "CustomerId").filter(
            F.col("_cluster") != F.col("_old")
        ).limit(1).count()
        assigned = moved.cache()
        if not changed:
            break
    means = sorted(_cluster_means(assigned, "_cluster"), key=lambda t: (t[1][0], t[1][1], t[0]))
    renumber = F.create_map(*[x for new, (old, _) in enumerate(means) for x in (F.lit(old), F.lit(new))])
    return assigned.select("CustomerId", *RFM_COLUMNS, renumber[F.col("_cluster")].cast("int").alias("Cluster"))


def cluster_summary(assigned: DataFrame) -> DataFrame:
    """Customers and mean unscaled R, F, M per cluster."""
    return assigned.groupBy("Cluster").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("Recency").cast("double").alias("mean_recency"),
        F.avg("Frequency").cast("double").alias("mean_frequency"),
        F.avg("Monetary").cast("double").alias("mean_monetary"),
    )


def high_risk_cluster(summary: DataFrame) -> DataFrame:
    """The least engaged cluster: lowest sum of ranks of Recency (descending),
    Frequency and Monetary (ascending); ties to higher Recency, then lower id.

    ``summary`` has one row per cluster (k rows), so the windows are tiny.
    """
    whole = Window.partitionBy(F.lit(0))
    r = F.rank().over(whole.orderBy(F.desc("mean_recency")))
    f = F.rank().over(whole.orderBy("mean_frequency"))
    m = F.rank().over(whole.orderBy("mean_monetary"))
    scored = summary.withColumn("_score", r + f + m)
    pick = F.row_number().over(whole.orderBy("_score", F.desc("mean_recency"), "Cluster"))
    return scored.withColumn("_pick", pick).filter(F.col("_pick") == 1).select("Cluster")


def high_risk_labels(assigned: DataFrame) -> DataFrame:
    """(CustomerId, Cluster, is_high_risk) for every assigned customer."""
    risky = high_risk_cluster(cluster_summary(assigned)).withColumn("_risky", F.lit(1))
    return assigned.join(F.broadcast(risky), "Cluster", "left").select(
        "CustomerId", "Cluster", F.coalesce(F.col("_risky"), F.lit(0)).cast("int").alias("is_high_risk")
    )

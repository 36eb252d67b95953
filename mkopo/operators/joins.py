"""Key joins that stay balanced when a few keys hold many rows.

One customer may hold a tenth or more of all transactions.  A plain
sort-merge join sends all of that customer's rows to one task.  We split the
join instead: keys whose row count exceeds a fraction of the table are
*hot*; there are at most ``1 / hot_fraction`` of them, so their dimension
rows form a table of proven, bounded size that is broadcast.  All other keys
take the ordinary shuffle join (which AQE may still turn into a broadcast
when the dimension turns out small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_FRACTION = 0.002  # at most 500 hot keys


def hot_keys(counts: DataFrame, key: str, count_col: str, hot_fraction: float = DEFAULT_HOT_FRACTION) -> DataFrame:
    """Keys holding more than ``hot_fraction`` of all rows (at most 1/fraction keys).

    The total is one global aggregate (partial sums per task), returned to
    the driver as a single number.
    """
    total = counts.agg(F.sum(count_col)).first()[0] or 0
    return counts.filter(F.col(count_col) > F.lit(total * hot_fraction)).select(key)


def skew_safe_join(
    facts: DataFrame,
    dims: DataFrame,
    key: str,
    how: str = "left",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to ``dims`` on ``key`` with hot keys broadcast.

    ``hot`` lists the hot keys (at most a few hundred, see :func:`hot_keys`).
    Fact rows with a null key never match.  They go with the hot ones, so that
    they are not all shuffled to one task.
    """
    if hot is None:
        return facts.join(dims, key, how)
    hot_list = hot.withColumn("_hot", F.lit(True))
    tagged = facts.join(F.broadcast(hot_list), key, "left")
    stays = F.col("_hot").isNotNull() | F.col(key).isNull()
    hot_facts = tagged.filter(stays).drop("_hot")
    cold_facts = tagged.filter(~stays).drop("_hot")
    hot_dims = dims.join(F.broadcast(hot.select(key)), key, "left_semi")
    cold_dims = dims.join(F.broadcast(hot.select(key)), key, "left_anti")
    return cold_facts.join(cold_dims, key, how).unionByName(
        hot_facts.join(F.broadcast(hot_dims), key, how)
    )

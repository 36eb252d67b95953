"""What was known of a customer before each transaction.

A running window over a customer's transactions would put all rows of a large
customer into one task.  Instead, the transactions of each customer and hour are
summed first.  Running totals over these hours (at most one row an hour, however
large the customer) give the history before the hour, and a window within the
hour adds the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mkopo.operators.customer import attach_by_customer
from mkopo.schema import ROLES, Roles

HOUR, DAY = 3_600_000_000, 86_400_000_000  # in microseconds


def _summary(amount: Column, shifted: Column, at: Column) -> dict[str, Column]:
    return {
        "n": F.count(amount),
        "total": F.sum(amount),
        "shift": F.sum(shifted),
        "squares": F.sum(shifted * shifted),
        "least": F.min(amount),
        "most": F.max(amount),
        "last": F.max(at),
    }


def customer_history(df: DataFrame, roles: Roles = ROLES) -> DataFrame:
    """Attach to each transaction the amounts of its customer's strictly earlier ones.

    ``df`` has one row per transaction.  Transactions at the same instant do
    not see each other, and those without a time are in no history.  An empty
    history has total, count and deviation 0.  Without a customer or a time,
    all history columns are null.
    """
    customer, amount, at, hour = F.col(roles.customer), F.col(roles.amount), F.col("_at"), ["_hour", roles.customer]
    rows = df.select(roles.key, roles.customer, roles.amount, F.unix_micros(roles.time).alias("_at"))
    known = rows.filter(customer.isNotNull() & at.isNotNull()).withColumn("_hour", F.floor(at / F.lit(HOUR)))

    # deviations from the customer's first amount keep sums of squares exact for alike amounts
    first = known.groupBy(roles.customer).agg(
        F.min_by(amount, F.when(amount.isNotNull(), F.struct(at, F.col(roles.key)))).alias("_first"), F.count(F.lit(1)).alias("rows")
    )
    known = attach_by_customer(known, first, roles.customer).withColumn("_shifted", amount - F.col("_first"))
    parts = _summary(amount, F.col("_shifted"), at)
    hours = known.groupBy(*hour).agg(*[part.alias(name) for name, part in parts.items()])
    earlier = Window.partitionBy(roles.customer).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    merge = {"least": F.min, "most": F.max, "last": F.max}
    before = hours.select(*hour, *[merge.get(name, F.sum)(name).over(earlier).alias(f"_before_{name}") for name in parts])
    within = Window.partitionBy(*hour).orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    seen = known.withColumns({f"_within_{name}": part.over(within) for name, part in parts.items()}).join(before, hour)

    def both(name: str) -> Column:
        a, b = F.col(f"_before_{name}"), F.col(f"_within_{name}")
        if name in merge:
            return (F.least if name == "least" else F.greatest)(a, b)
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))

    n, squares = both("n"), both("squares") - both("shift") * both("shift") / both("n")
    history = {
        "total_amount": both("total").cast("double"),
        "avg_amount": F.when(n > 0, both("total") / n),
        "trans_count": n.cast("long"),
        "amount_std": F.when(n > 1, F.sqrt(F.greatest(squares, F.lit(0.0)) / (n - 1))).otherwise(F.lit(0.0)),
        "min_amount": both("least"),
        "max_amount": both("most"),
        "days_since_last": F.floor((at - both("last")) / F.lit(DAY)).cast("long"),
    }
    result = seen.select(roles.key, roles.customer, *[value.alias(name) for name, value in history.items()])
    unknown = rows.filter(customer.isNull() | at.isNull()).select(
        roles.key, roles.customer, *[F.lit(None).cast(result.schema[name].dataType).alias(name) for name in history]
    )
    return result.unionByName(unknown)

"""Scoring requests: validation, coercion and a pinned linear model.

Scoring is a row-local projection: requests are parsed with Spark's JSON
functions, coerced field by field, and scored by a linear expression whose
weights are literals of the plan.  It has no shuffle and runs the same way
in batch and in a stream.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mkopo.schema import REQUEST_FIELDS

# A JSON number, or text holding a decimal number such as "12.5".
NUMBER_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

#: columns of one aggregate; Spark does not compile much wider ones
MEANS_AT_ONCE = 16

CONFORMED_COLUMNS = ["request_id", "received_at", *REQUEST_FIELDS, "error"]


def conform_requests(requests: DataFrame, fields: Sequence[str] = REQUEST_FIELDS, payload: str = "payload") -> DataFrame:
    """Validate and coerce request payloads into numeric feature fields.

    The payload must be a JSON object ('invalid_json' otherwise).  For each
    field, a number or numeric text is taken and absent or null gives 0.0;
    any other value rejects the request with 'invalid_field:<name>' for the
    first such field.  Unknown fields are ignored.  Invalid requests keep
    their error and get null fields.  Rows are not de-duplicated here.
    """
    schema = "struct<" + ",".join(f"`{f}`:string" for f in fields) + ">"
    # the strict parser refuses single quotes, but reads the first value of a text
    # only; what is a single value also fits as one inside an array and an object
    in_array, in_object = F.concat(F.lit("["), payload, F.lit("]")), F.concat(F.lit('{"p":'), payload, F.lit("}"))
    single = F.try_parse_json(in_array).isNotNull() & F.try_parse_json(in_object).isNotNull() & (F.json_array_length(in_array) == 1)
    whole = F.json_object_keys(payload).isNotNull() & single
    parsed = requests.withColumn("_obj", F.coalesce(whole, F.lit(False))).withColumn(
        "_p", F.from_json(payload, schema)
    )
    raw = {f: F.col("_p").getField(f) for f in fields}
    bad = {f: raw[f].isNotNull() & ~raw[f].rlike(NUMBER_TEXT) for f in fields}
    chain = None
    for f in reversed(fields):
        chain = F.when(bad[f], F.lit(f"invalid_field:{f}")) if chain is None else F.when(bad[f], F.lit(f"invalid_field:{f}")).otherwise(chain)
    error = F.when(~F.col("_obj"), F.lit("invalid_json")).otherwise(chain)
    valid = error.isNull()
    values = {f: F.when(valid, F.coalesce(raw[f].cast("double"), F.lit(0.0))) for f in fields}
    keep = [c for c in requests.columns if c != payload]
    return parsed.select(*keep, *[values[f].alias(f) for f in fields], error.alias("error"))


def linear_score(weights: Mapping[str, float], intercept: float, present: Sequence[str]) -> F.Column:
    """z = intercept + sum(weight * value); a null value or absent feature counts 0."""
    z = F.lit(float(intercept))
    for name, w in weights.items():
        if name in present:
            z = z + F.lit(float(w)) * F.coalesce(F.col(name).cast("double"), F.lit(0.0))
    return z


def risk_columns(z: F.Column) -> dict[str, F.Column]:
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    return {"risk_probability": p, "risk_class": F.when(p > 0.5, 1).otherwise(0).cast("int")}


def load_linear_model(weights: DataFrame, version: int) -> tuple[dict[str, float], float]:
    """Coefficients of one pinned model version (a model-sized table)."""
    rows = weights.filter(F.col("model_version") == version).select("feature", "weight").distinct().collect()
    if not rows:
        raise ValueError(f"model version {version} not found")
    coef = {r["feature"]: float(r["weight"]) for r in rows}
    intercept = coef.pop("intercept", 0.0)
    return coef, intercept


def score_rows(df: DataFrame, coef: Mapping[str, float], intercept: float, valid: F.Column | None = None) -> DataFrame:
    """Add risk_probability and risk_class; rows failing ``valid`` get nulls."""
    cols = risk_columns(linear_score(coef, intercept, df.columns))
    if valid is not None:
        cols = {k: F.when(valid, v) for k, v in cols.items()}
    return df.withColumns(cols)


def score_reasons(df: DataFrame, key: str, coef: Mapping[str, float], most: int = 3, least: float = 1e-6) -> DataFrame:
    """The features that raise each row's linear score most, against the mean row.

    A contribution is ``weight * (value - mean)``, null values counting 0.
    Returns up to ``most`` rows for each key, ranked by contribution, then by
    feature name; contributions of ``least`` or less are left out.  ``df`` is read
    several times, so it should be a written table.
    """
    names = sorted(name for name in coef if name in df.columns)
    values = {name: F.coalesce(F.col(f"`{name}`").cast("double"), F.lit(0.0)).alias(name) for name in names}
    means = {}
    for first in range(0, len(names), MEANS_AT_ONCE):
        means |= df.agg(*[F.avg(values[name]).alias(name) for name in names[first : first + MEANS_AT_ONCE]]).first().asDict()
    weights, middle = np.array([float(coef[name]) for name in names]), np.array([means[name] or 0.0 for name in names])

    def reasons(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        labels = np.array(names, dtype=object)
        for batch in batches:
            found = batch[names].to_numpy(float)
            raises = weights * (found - middle)
            raises[~(raises > least)] = -np.inf
            row = np.arange(len(batch))
            for rank in range(1, min(most, len(names)) + 1):
                # of equal contributions, the first by name
                at = raises.argmax(1)
                top = raises[row, at]
                some = top > least
                yield pd.DataFrame(
                    {key: batch[key][some], "rank": rank, "feature": labels[at[some]], "value": found[row[some], at[some]], "contribution": top[some]}
                )
                raises[row, at] = -np.inf

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, *values.values()).mapInPandas(reasons, f"`{key}` {kind}, rank int, feature string, value double, contribution double")

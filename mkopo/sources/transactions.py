"""The raw transaction scan, its de-duplication and validation.

The scan never infers types: it applies the declared 16-column schema, turns
NaN amounts into nulls and parses the event-time text leniently, so one bad
row never fails a job.  Everything downstream starts from
:func:`dedupe_transactions`, one row per ``TransactionId``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mkopo.functions.timestamps import parse_event_time
from mkopo.schema import RAW_TRANSACTION_SCHEMA, ROLES, TRANSACTION_COLUMNS


def nan_to_null(column: str) -> F.Column:
    c = F.col(column)
    return F.when(~F.isnan(c), c)


def conform_raw(raw: DataFrame) -> DataFrame:
    """Typed view of a raw delivery: NaN amount -> null, time text -> timestamp."""
    cols = []
    for name in TRANSACTION_COLUMNS:
        if name == ROLES.amount:
            cols.append(nan_to_null(name).alias(name))
        elif name == ROLES.time:
            cols.append(parse_event_time(name).alias(name))
        else:
            cols.append(F.col(name))
    kinds = {f.name: f.dataType for f in RAW_TRANSACTION_SCHEMA}
    absent = {name: F.lit(None).cast(kinds[name]) for name in TRANSACTION_COLUMNS if name not in raw.columns}
    return raw.withColumns(absent).select(*cols)


def read_raw_transactions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the columns that the delivery has, with their declared types; time stays text.

    Columns are found by name, in CSV files by the header, so their order in the
    file does not matter.  Undeclared columns are read as they are.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("mode", "PERMISSIVE")
    declared = {field.name: field for field in RAW_TRANSACTION_SCHEMA}
    try:
        found = reader.load(path).schema
        return reader.schema(StructType([declared.get(field.name, field) for field in found])).load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            raise FileNotFoundError(path) from exc
        raise


def read_transactions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan raw transactions with declared types and a lenient time parse."""
    return conform_raw(read_raw_transactions(spark, path, fmt))


def dedupe_transactions(df: DataFrame, key: str = ROLES.key, exact_copies: bool = True) -> DataFrame:
    """One row per transaction key.

    Re-deliveries are exact copies of the first delivery, so removing
    duplicate rows is the same as keeping one row per key.  ``distinct``
    runs as a hash aggregate on the row itself.  Rows are dealt by key first:
    few are copies, so aggregating before the shuffle would only hold all rows
    of an input split in memory.  Keeping the first row per key
    (``exact_copies=False``, for tables without that guarantee) needs a
    sort-based aggregate and is slower.
    """
    return df.repartition(key).distinct() if exact_copies else df.dropDuplicates([key])


VALIDATION_REASONS = ("bad_time", "missing_amount", "missing_customer")


def failure_reasons(roles=ROLES) -> F.Column:
    """Sorted failure codes of a typed row; empty when the row is usable.

    ``missing_customer`` (null customer), ``bad_time`` (time null or
    unparseable) and ``missing_amount`` (amount null or NaN).
    """
    checks = F.array(
        F.when(F.col(roles.time).isNull(), F.lit("bad_time")),
        F.when(F.col(roles.amount).isNull(), F.lit("missing_amount")),
        F.when(F.col(roles.customer).isNull(), F.lit("missing_customer")),
    )
    return F.array_compact(checks)


def counted_copies(conformed: DataFrame, key: str = ROLES.key) -> DataFrame:
    """One row per delivered row content with ``copies``, its delivery count.

    Re-deliveries are exact copies, so this is one row per transaction,
    computed by one hash aggregate on rows dealt by key.
    """
    return conformed.repartition(key).groupBy(*conformed.columns).agg(F.count(F.lit(1)).alias("copies"))


def validated_rows(conformed: DataFrame, roles=ROLES) -> DataFrame:
    """Each transaction once, with copies, reasons and valid."""
    return (
        counted_copies(conformed)
        .withColumn("reasons", failure_reasons(roles))
        .withColumn("valid", F.size("reasons") == 0)
    )


def validate_transactions(conformed: DataFrame, roles=ROLES) -> DataFrame:
    """Per transaction key: delivered copies, sorted failure codes, validity."""
    return validated_rows(conformed, roles).select(roles.key, "copies", "reasons", "valid")


def route_transactions(
    conformed: DataFrame, clean_path: str, quarantine_path: str, roles=ROLES
) -> DataFrame:
    """Write valid transactions to ``clean_path`` and the rest, with reasons,
    to ``quarantine_path``; return the validation table.

    The validated rows are written once and both tables are cut from that
    copy, so the aggregation runs a single time.
    """
    from mkopo.session import materialize

    rows = materialize(validated_rows(conformed, roles), "validated")
    rows.filter("valid").drop("copies", "reasons", "valid").write.mode("errorifexists").parquet(clean_path)
    rows.filter("not valid").drop("valid").write.mode("errorifexists").parquet(quarantine_path)
    return rows.select(roles.key, "copies", "reasons", "valid")


def require_columns(df: DataFrame, columns) -> None:
    """Fail before planning any work when a required column is absent."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"required columns are absent: {', '.join(missing)}")


def column_presence(spark: SparkSession, df: DataFrame, columns) -> DataFrame:
    """One row per required column with whether the schema has it."""
    present = set(df.columns)
    return spark.createDataFrame(
        [(c, c in present) for c in columns], "column string, present boolean"
    )

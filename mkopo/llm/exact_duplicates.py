"""Exact duplicates by a tree merge of sorted digest runs.

Each partition of the digest table is a run.  Runs merge in rounds, ``FAN_IN``
at a time, like a binomial tree whose nodes have many children; within a round
every digest keeps one row per merged run, with the document that stays so far
and the number of copies.  A digest held by a third of all rows is thus down to
a few rows before the last round brings its runs together.  Aggregating on
structs makes Spark merge the runs in sorted order.

Every level also verifies its merges: texts that share a SHA-256 digest must
agree in length and in an independent 64-bit hash, or the job fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mkopo.session import materialize

#: runs merged into one in each round, as a power of two
FAN_IN_BITS = 5
ROUNDS = 2


def exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Group rows whose texts are identical; ``keep`` names the doc_id that stays.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per input row: ``doc_id``, ``keep_id`` (the smallest or largest doc_id
    of the group), ``group_size`` (rows), ``kept`` and ``text_sha256``.

    A null text equals an empty one.  A row without a doc_id gives way to one
    with an id; a group without any id keeps its rows.  Rows that repeat the
    kept doc_id are all marked as kept.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    best = F.min if keep == "smallest" else F.max
    text = F.coalesce(F.col("text"), F.lit(""))
    digests = materialize(
        docs.select(
            "doc_id",
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.struct(F.octet_length(text).alias("bytes"), F.xxhash64(text).alias("hash")).alias("proof"),
        ),
        "digests",
    )
    runs = digests.select(
        F.spark_partition_id().alias("run"),
        "digest",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.col("proof").alias("low"),
        F.col("proof").alias("high"),
    )
    for level in range(ROUNDS + 1):
        keys = ["digest"]
        if level < ROUNDS:
            runs = runs.withColumn("run", F.shiftright("run", FAN_IN_BITS))
            keys = ["run", "digest"]
        runs = runs.groupBy(*keys).agg(
            best("keep_id").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    clash = F.raise_error(F.concat(F.lit("different texts share the SHA-256 digest "), F.hex("digest")))
    merged = runs.select("digest", "keep_id", F.when(F.col("low") == F.col("high"), F.col("group_size")).otherwise(clash).alias("group_size"))
    return digests.select("doc_id", "digest").join(merged, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

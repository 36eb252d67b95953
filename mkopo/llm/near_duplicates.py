"""Near-duplicate groups from bottom-k MinHash sketches of one hash function.

Two texts are linked when the Jaccard similarity of their word-shingle sets
reaches a threshold.  The work goes from cheap to exact:

1. One pass over the texts hashes each shingle once and retains the ``SKETCH``
   smallest hashes.  Texts with equal sets form a class; one member stands for it.
2. Inverted lists gather the documents that share a run of ``RUN`` neighbouring
   retained values.  Linked sets of six or more shingles always have such a run
   when retained whole; at similarity 0.8, cut sketches miss it with a
   probability below 10^-6.  Single values serve smaller sets; sets of six have
   both, as they can be linked to sets of five and of seven.  Runs keep frequent
   shingles and shared passages from making long lists.
3. Shingles that no other listed document has bound how similar a document can
   be to any other.  Pairs beyond that bound are never formed.
4. Each list first compares its members with its most central document only,
   which joins a group of any size by as many comparisons as it has members.
   What is still apart then meets the rest of its lists, in blocks where they
   are long.
5. A pair's union sketch estimates the similarity; if that is not hopeless, the
   full sets decide.  Linked documents are joined into components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mkopo.llm.graph import components
from mkopo.llm.shingles import EMPTY, mix, shingle_set
from mkopo.session import discard, materialize, scratch_path

SKETCH = 64
RUN = 3
#: sets of at most this many shingles are listed by single values, those of at least as many by runs
SMALL_SET = 6
#: retained values that estimate a pair's similarity, and the standard errors an estimate may fall short
ESTIMATE, SLACK = 256, 6

#: lists that share a main group make a family; up to this many members meet pair by pair, more in blocks
FEW, BLOCK = 32, 256


def sketch_keys(hashes: np.ndarray) -> np.ndarray:
    """Keys of the inverted lists for a sorted shingle set."""
    kept = hashes[:SKETCH]
    single = mix(kept) if len(hashes) <= SMALL_SET else EMPTY
    if len(hashes) < SMALL_SET:
        return single
    keys = np.full(len(kept) - RUN + 1, RUN, np.uint64)
    for i in range(RUN):
        keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + kept[i : len(kept) - RUN + 1 + i])
    return np.concatenate((single, keys))


def similar(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    """Whether two sorted sets reach the similarity; the union sketch rules out most that do not."""
    low_a, low_b = a[:ESTIMATE], b[:ESTIMATE]
    union = np.union1d(low_a, low_b)[:ESTIMATE]
    both = np.count_nonzero(np.isin(union, low_a, assume_unique=True) & np.isin(union, low_b, assume_unique=True))
    error = np.sqrt(threshold * (1 - threshold) / len(union))
    if both / len(union) < threshold - SLACK * error:
        return False
    common = np.intersect1d(a, b, assume_unique=True).size
    # integers, so that a similarity of exactly the threshold counts
    return 100 * common >= round(100 * threshold) * (len(a) + len(b) - common)


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, words) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(s) for s in sets],
                    "set_id": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                    "keys": [sketch_keys(s).view(np.int64) for s in sets],
                }
            )

    return docs.mapInPandas(sketch, "doc_id long, n_shingles long, set_id binary, keys array<long>")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, words).view(np.int64) for text in batch["text"]]
            yield pd.DataFrame({"id": batch["doc_id"], "hashes": sets})

    return docs.mapInPandas(whole, "id long, hashes array<long>")


def _linked(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose full sets reach the similarity."""

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ok = [
                similar(x.view(np.uint64), y.view(np.uint64), threshold)
                for x, y in zip(batch["hashes_a"], batch["hashes_b"], strict=True)
            ]
            yield batch.loc[ok, ["a", "b"]]

    both = pairs.join(sets.toDF("b", "hashes_b"), "b").join(sets.toDF("a", "hashes_a"), "a")
    return both.select("a", "b", "hashes_a", "hashes_b").mapInPandas(verify, "a long, b long")


def _linked_strays(families: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links of each family's strays, by comparing blocks of strays with blocks of members.

    No pair becomes a row: a block's sets are counted against each other in
    place, and one link to each other component is enough.
    """

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        others = block[~block["as_stray"]]
        if others.empty:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        size = others["hashes"].map(len).to_numpy()
        hashes, owner = np.concatenate(others["hashes"].to_list()), np.repeat(np.arange(len(others)), size)
        order = np.argsort(hashes, kind="stable")
        hashes, owner = hashes[order], owner[order]
        found = []
        for stray in block[block["as_stray"]].itertuples():
            first, last = np.searchsorted(hashes, stray.hashes, "left"), np.searchsorted(hashes, stray.hashes, "right")
            n = last - first
            hits = np.repeat(last - np.cumsum(n), n) + np.arange(n.sum())
            common = np.bincount(owner[hits], minlength=len(others))
            linked = 100 * common >= round(100 * threshold) * (size + len(stray.hashes) - common)
            near = others[linked & (others["component"] != stray.component).to_numpy()].drop_duplicates("component")
            found += [(stray.id, other) for other in near["id"]]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    blocks = families.withColumn("rows", F.ceil(F.col("strays") / BLOCK).cast("int")).withColumn("columns", F.ceil(F.col("members") / BLOCK).cast("int"))
    row, column = F.pmod(F.hash("id"), "rows"), F.pmod(F.hash("id"), "columns")
    strays = blocks.filter("apart").select("family", "id", "component", row.alias("row"), F.explode(F.expr("sequence(0, columns - 1)")).alias("column"), F.lit(True).alias("as_stray"))
    members = blocks.select("family", "id", "component", F.explode(F.expr("sequence(0, rows - 1)")).alias("row"), column.alias("column"), F.lit(False).alias("as_stray"))
    return strays.union(members).join(sets, "id").groupBy("family", "row", "column").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group documents whose ``words``-word shingle sets are similar, directly or by a chain.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest doc_id of the group) and ``kept`` (whether that is the row's own).

    A null, empty or blank text has no shingles and is alone in its group.  Rows
    that repeat a doc_id and text each get a row.  A row without a doc_id joins
    the group of an equal text; if none has an id, it stays.  ``threshold`` is
    used in whole per cent.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketched = materialize(_sketches(docs, words), "sketches")
    classes = materialize(
        sketched.filter("set_id IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("set_id")
        .agg(F.min(F.struct("doc_id", "n_shingles", "keys")).alias("first"))
        .select("set_id", "first.*"),
        "classes",
    )
    entries = classes.select(F.explode("keys").alias("key"), F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"))
    shared = entries.groupBy("key").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).filter("lo < hi").select("key")
    spark = docs.sparkSession
    every, possible_only = scratch_path(spark, "lists"), scratch_path(spark, "lists")
    listed = materialize(entries.join(shared, "key", "left_semi"), "lists", every)

    sets = materialize(_sets(docs.join(listed.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]), words), "sets")
    shingles = sets.select("id", F.explode("hashes").alias("hash"))
    own = shingles.groupBy("hash").agg(F.min("id").alias("id"), F.count("*").alias("n")).filter("n = 1").groupBy("id").agg(F.count("*").alias("own"))
    t = threshold
    listed = materialize(
        listed.join(own, "id", "left").fillna(0, ["own"]).filter(F.col("own") <= (1 - t) * F.col("n") + 1e-9), "lists", possible_only
    )
    discard(spark, every)

    def possible(other: str) -> F.Column:
        """The shingles that both may share suffice for the threshold."""
        most = F.least(F.col("n") - F.col("own"), F.col(f"{other}.n") - F.col(f"{other}.own"))
        return (1 + t) * most + 1e-9 >= t * (F.col("n") + F.col(f"{other}.n"))

    centres = listed.groupBy("key").agg(F.min(F.struct((F.col("own") / F.col("n")).alias("apart"), "id", "n", "own")).alias("centre"))
    spokes = (
        listed.join(centres, "key")
        .filter(F.col("id") != F.col("centre.id"))
        .filter(possible("centre"))
        .groupBy(F.col("centre.id").alias("a"), F.col("id").alias("b"))
        .count()
        .groupBy("b")
        .agg(F.max_by("a", F.struct("count", "a")).alias("a"))
    )
    links = materialize(_linked(spokes.select("a", "b"), sets, t), "links")

    # members that are not in their list's main group meet all others of such lists
    groups = components(links)
    placed = listed.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    placed = materialize(placed, "lists")
    discard(spark, possible_only)
    main = (
        placed.groupBy("key", "component")
        .count()
        .groupBy("key")
        .agg(F.max_by("component", F.struct("count", "component")).alias("family"), F.count("*").alias("groups"))
        .filter("groups > 1")
        .select("key", "family")
    )
    families = placed.join(main, "key").select("family", "id", "n", "own", "component", (F.col("component") != F.col("family")).alias("apart"))
    families = materialize(families.distinct(), "families")
    sizes = families.groupBy("family").agg(F.count("*").alias("members"), F.count_if("apart").alias("strays"))
    families = families.join(sizes, "family")
    small = families.filter(F.col("members") <= FEW)
    rest = (
        small.join(small.filter("apart").select("family", F.struct("id", "n", "own", "component").alias("other")), "family")
        .filter(F.col("component") != F.col("other.component"))
        .filter(possible("other"))
        .select(F.least("id", "other.id").alias("a"), F.greatest("id", "other.id").alias("b"))
        .distinct()
    )
    more = _linked(rest, sets, t).union(_linked_strays(families.filter(F.col("members") > FEW), sets, t))
    groups = components(links.union(more))

    members = classes.select("set_id", F.col("doc_id").alias("node")).join(groups, "node", "left")
    members = members.select("set_id", F.coalesce("component", "node").alias("component_id"))
    return (
        sketched.select("doc_id", "n_shingles", "set_id")
        .join(members, "set_id", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )

"""A Merkle manifest of a dataset: one root vouches for every document.

Leaves are digests of whole rows.  Those of one source form a tree, and the
subroots of all sources another one on top.  Each node hashes up to ``FANOUT``
consecutive nodes below it.

Leaves lie in aligned blocks.  Each block hashes its own subtree.  Then the
blocks trade roots as in a butterfly network: in round r, each block exchanges
the root of its group of ``FANOUT ** r`` blocks with one block of each
neighbouring group, and all of them hash the same parent.  After the last
round every block knows the root and its own way up there, so no second pass
has to carry proofs down the tree.  A block sends and gets about ``FANOUT``
digests a round, and the rounds grow with the logarithm of the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mkopo.operators.ranking import rank_rows
from mkopo.session import materialize

FANOUT = 16
#: levels that a block hashes by itself: its leaves are ``FANOUT ** BLOCK_LEVELS`` at most
BLOCK_LEVELS = 3

PROOF = "array<struct<before:string,after:string>>"


def leaf_digest(columns: Sequence[F.Column]) -> F.Column:
    """Digest of a row: each value with its length in bytes, so that no two rows read alike; null is ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def subtree(leaves: list[str], tree_size: int, levels: int) -> list[list[str]]:
    """The levels above a block's leaves, up to its root or that of a tree that ends below."""
    found = [leaves]
    for _ in range(levels):
        if tree_size <= 1:
            break
        below = found[-1]
        found.append([_digest("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
        tree_size = -(-tree_size // FANOUT)
    return found


def _siblings(level: list[str], i: int) -> tuple[str, str]:
    first = i - i % FANOUT
    return "".join(level[first:i]), "".join(level[i + 1 : first + FANOUT])


def exchange_roots(nodes: DataFrame) -> DataFrame:
    """Give each node the root of its tree and the siblings on its way there.

    ``nodes`` has ``tree``, ``position`` (from 0, without gaps), ``size`` (nodes
    of the tree) and ``digest``.  Returns ``tree``, ``position``, ``root`` and
    ``proof``, which lists the digests before and after the node's own at each level.
    """
    nodes = materialize(nodes, "manifest-nodes")
    most = nodes.agg(F.max("size")).first()[0] or 0
    held = nodes.withColumn("proof", F.array().cast(PROOF))
    group = 1
    while group < most:
        held = _swap(held, group)
        group *= FANOUT
    return held.select("tree", "position", F.col("digest").alias("root"), "proof")


def _swap(held: DataFrame, group: int) -> DataFrame:
    """One round: groups of ``group`` nodes, whose members all hold its root, meet up to ``FANOUT`` neighbours.

    A member of one group sends to the members with its own number in the
    others.  The last group may have fewer members; each then stands in for several.
    """
    g = F.lit(group).cast("long")
    own = F.expr(f"position div {group}")
    first = F.expr(f"position div {group * FANOUT} * {FANOUT}")
    last = F.least(first + FANOUT - 1, F.expr(f"(size - 1) div {group}"))
    members = F.least(g, F.col("size") - F.col("own") * g)
    theirs = F.least(g, F.col("size") - F.col("other") * g)
    number = F.col("position") % g
    sent = (
        held.withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(first, last)))
        .withColumn("number", F.explode(F.when(number < theirs, F.sequence(number, theirs - 1, members))))
        .withColumn("to", F.col("other") * g + F.col("number"))
    )
    got = sent.groupBy("tree", F.col("to").alias("position")).agg(
        F.max("size").alias("size"),
        F.array_sort(F.collect_list(F.struct("own", "digest"))).alias("run"),
        F.any_value(F.when(F.col("to") == F.col("position"), F.col("proof")), True).alias("proof"),
    )

    def joined(keep) -> F.Column:
        return F.array_join(F.transform(F.filter("run", keep), lambda r: r["digest"]), "")

    step = F.struct(joined(lambda r: r["own"] < own).alias("before"), joined(lambda r: r["own"] > own).alias("after"))
    growing = F.col("size") > group
    return got.select(
        "tree",
        "position",
        "size",
        F.when(growing, F.sha2(joined(lambda r: F.lit(True)), 256)).otherwise(F.col("run")[0]["digest"]).alias("digest"),
        F.when(growing, F.concat("proof", F.array(step))).otherwise(F.col("proof")).alias("proof"),
    )


def build_manifest(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the trees over all leaves and check claimed digests against them.

    ``leaves`` has ``doc_id``, ``source``, ``leaf`` (see :func:`leaf_digest`) and
    ``claimed``: the digest of the same document in a copy of the dataset that is to be
    checked.  Other columns are ignored.  Returns a row for each leaf:

    * ``doc_id``, ``source``, ``leaf``, ``subroot`` (of the source) and ``root``;
    * ``proof_sha256``: digest of the siblings on the leaf's way to the root;
    * ``folded_root``: what the claimed digest and these siblings hash to;
    * ``verified``: whether that is the root.

    Leaves are in the order of ``doc_id`` in each source; rows with equal ids
    are in that of their digests, rows without an id come first, and so does the tree
    of rows without a source.  An empty table gives an empty one.  A null ``claimed``
    (no such document in the copy) is not verified.
    """
    block = FANOUT**block_levels
    # sorts as the source does, null first, and joins where the source is null
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    ranked = rank_rows(leaves.select(tree.alias("tree"), "doc_id", "source", "leaf", "claimed"), ["tree", "doc_id", "leaf"])
    # as text, ids that are null or very large pass through pandas unchanged
    ranked = materialize(ranked.withColumns({"doc_id": F.col("doc_id").cast("string"), "source": F.col("source").cast("string")}), "manifest-leaves")
    trees = materialize(ranked.groupBy("tree").agg(F.min("rank").alias("first"), F.count("*").alias("size")), "manifest-trees")
    placed = ranked.join(trees, "tree").withColumn("position", F.col("rank") - F.col("first")).withColumn("block", F.expr(f"position div {block}"))

    def top(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        size = int(rows["size"].iloc[0])
        return pd.DataFrame({"tree": [key[0]], "position": [key[1]], "size": [-(-size // block)], "digest": [subtree(rows["leaf"].tolist(), size, block_levels)[-1][0]]})

    blocks = placed.select("tree", "block", "position", "size", "leaf").groupBy("tree", "block")
    blocks = materialize(exchange_roots(blocks.applyInPandas(top, "tree string, position long, size long, digest string")), "manifest-blocks")
    sources = rank_rows(blocks.filter("position = 0").select("tree", F.col("root").alias("digest")), ["tree"], size_col="size")
    sources = sources.select(F.lit("").alias("tree"), (F.col("rank") - 1).alias("position"), "size", "digest", F.col("tree").alias("name"))
    sources = materialize(sources, "manifest-sources")
    tops = exchange_roots(sources.drop("name")).join(sources.select("position", "name"), "position")
    ways = blocks.join(tops.select(F.col("name").alias("tree"), F.col("root").alias("top"), F.col("proof").alias("rest")), "tree").select(
        "tree", F.col("position").alias("block"), F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("proof", "rest").alias("proof")
    )

    def prove(rows: pd.DataFrame, way: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position").reset_index(drop=True)
        levels = subtree(rows["leaf"].tolist(), int(rows["size"].iloc[0]), block_levels)
        above = [(step["before"], step["after"]) for step in way["proof"].iloc[0]]
        proofs = ["".join(before + after for before, after in above)]
        for level in reversed(levels[:-1]):
            proofs = ["".join(_siblings(level, i)) + proofs[i // FANOUT] for i in range(len(level))]
        subroot, root = way["subroot"].iloc[0], way["root"].iloc[0]
        folded = []
        for i, claimed in enumerate(rows["claimed"]):
            if claimed is not None:
                for level in levels[:-1]:
                    before, after = _siblings(level, i)
                    claimed, i = _digest(before + claimed + after), i // FANOUT
                for before, after in above:
                    claimed = _digest(before + claimed + after)
            folded.append(claimed)
        found = rows[["doc_id", "source", "leaf"]].assign(subroot=subroot, root=root, proof_sha256=[_digest(p) for p in proofs], folded_root=folded)
        return found.assign(verified=found["folded_root"] == root)

    schema = "doc_id string, source string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    proven = placed.groupBy("tree", "block").cogroup(ways.groupBy("tree", "block")).applyInPandas(prove, schema)
    return proven.withColumns({c: F.col(c).cast(leaves.schema[c].dataType) for c in ("doc_id", "source")})

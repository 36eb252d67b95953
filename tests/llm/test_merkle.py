"""The Merkle manifest against trees built one node at a time."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from mkopo.llm.merkle import FANOUT, build_manifest, leaf_digest

SCHEMA = "doc_id long, source string, leaf string, claimed string, extra int"


def digest(text):
    return sha256(text.encode()).hexdigest()


def climb(nodes):
    """Root and, for each node, the list of its siblings before and after at each level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at, strict=True):
            first = i // FANOUT * FANOUT
            way.append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + FANOUT])))
        at = [i // FANOUT for i in at]
        nodes = [digest("".join(nodes[i : i + FANOUT])) for i in range(0, len(nodes), FANOUT)]
    return nodes[0], ways


def expected(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        leaves = sorted(by_source[name], key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        trees[name] = leaves, *climb([r[2] for r in leaves])
    root, tops = climb([trees[name][1] for name in names])
    found = []
    for name, top in zip(names, tops, strict=True):
        leaves, subroot, ways = trees[name]
        for row, way in zip(leaves, ways, strict=True):
            folded = row[3]
            for before, after in way + top:
                folded = folded and digest(before + folded + after)
            proof = digest("".join(before + after for before, after in way + top))
            found.append((row[0], name, row[2], subroot, root, proof, folded, folded and folded == root))
    return found


def made(sizes, seed=1):
    """Rows of made-up digests; some documents are altered or absent in the copy."""
    draw = random.Random(seed)
    rows = []
    for source, size in sizes.items():
        for i in range(size):
            leaf = digest(f"{source} {i}")
            rows.append((i * 3, source, leaf, draw.choice([leaf, leaf, digest("altered"), None]), i))
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize(
    ("sizes", "levels"),
    [
        ({"only": 1}, 1),
        ({None: 1, "": 2, "b": 16, "a": 17, "é": 33}, 1),
        # blocks of one leaf send every digest through the exchange, also where the last groups are short
        ({"hot": 273, "b": 5, None: 18}, 0),
        ({"hot": 4113, "b": 257}, 1),
        ({str(i): 1 for i in range(19)}, 3),
    ],
)
def test_equals_a_tree_built_node_by_node(spark, sizes, levels):
    rows = made(sizes)
    found = build_manifest(spark.createDataFrame(rows, SCHEMA), levels).collect()
    order = lambda r: (str(r[1]), r[0], r[2])
    assert sorted(map(tuple, found), key=order) == sorted(((*r[:7], bool(r[7])) for r in expected(rows)), key=order)


def test_rows_without_ids_and_equal_rows(spark):
    big = 2**62 + 1
    rows = [(None, "a", digest("1"), digest("1"), 0), (big, "a", digest("2"), digest("2"), 0), (big, "a", digest("2"), digest("2"), 0)]
    found = build_manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.doc_id, r.verified) for r in found} == {(None, True), (big, True)} and len(found) == 3


def test_empty_table(spark):
    assert build_manifest(spark.createDataFrame([], SCHEMA)).collect() == []


def test_leaf_digest_tells_null_from_text_and_columns_apart(spark):
    row = spark.createDataFrame([(7, None, "é", "-")], "a int, b string, c string, d string")
    assert row.select(leaf_digest([F.col(c) for c in "abcd"])).first()[0] == digest("1:7-2:é1:-")

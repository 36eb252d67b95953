"""Ranked search against scores computed document by document."""

import math
import random
import re

import pytest

from mkopo.llm import ranked_search
from mkopo.llm.ranked_search import Scorer, rank_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, score string", "item_id long, text string, rank string"


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items, top):
    texts = [(d, words(t)) for d, t, *_ in docs]
    n_docs, n_terms = sum(bool(w) for _, w in texts), sum(len(w) for _, w in texts)
    found = []
    for item_id, text, *_ in items:
        scores = []
        for doc_id, held in texts:
            total = 0
            for term in words(text):
                df, tf = sum(term in w for _, w in texts), held.count(term)
                m = 100 - 25 + 25 * len(held) * n_docs // n_terms if held else 0
                total += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 12 * m)) if tf else 0
            if total and doc_id is not None:
                scores.append((-total, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    some = ["Ab", "ab", "É", "é", "x1", "of", "the", "rare", "漢字", "ü-b", "_", "\n", "a\x00b"]
    docs = [(i, " ".join(draw.choices(some, k=draw.choice([0, 1, 5, 40]))), None) for i in range(150)]
    # ties over many partitions, nulls and repeated rows
    docs += [(i, "the rare of", None) for i in range(200, 290)] + [(None, "rare rare", None), (300, None, None), (301, "!?", None), (5, "rare", None), (5, "rare", None)]
    items = [(i, " ".join(draw.choices(some, k=6)), None) for i in range(9)] + [(20, None, None), (21, "nowhere", None), (22, "rare rare of", None)]
    return docs, items


def test_equals_brute_force(spark, rows):
    docs, items = rows
    tables = spark.createDataFrame(docs, DOCS).repartition(7), spark.createDataFrame(items, ITEMS)
    assert sorted(map(tuple, rank_documents(*tables, top=20).collect())) == expected(docs, items, 20)


def test_blocks_of_items_and_small_tiles(spark, rows, monkeypatch):
    docs, items = rows
    monkeypatch.setattr(ranked_search, "TILE_DOCS", 11)
    tables = spark.createDataFrame(docs, DOCS).coalesce(2), spark.createDataFrame(items, ITEMS)
    assert sorted(map(tuple, rank_documents(*tables, top=3, items_at_once=5).collect())) == expected(docs, items, 3)


def test_sums_stay_exact_for_any_repeats():
    import numpy as np

    one = np.ones(1, np.int64)
    for repeats in (1, 10**5, 10**7):
        scorer = Scorer([{0: repeats}, {1: 1}], np.array([20_011, 7]), 10**9, 10**12, 20)
        impact = 10**9 // (1000 + 12 * (75 + 25 * 10**9 // 10**12))
        assert scorer.scores(one, np.zeros(1, int), np.zeros(1, int), one)[0, 0] == repeats * 20_011 * impact


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "word", None)], ITEMS)
    assert rank_documents(none, one).collect() == []
    assert rank_documents(one.toDF("doc_id", "text", "score"), one.limit(0)).collect() == []

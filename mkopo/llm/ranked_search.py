"""Ranks all documents for each item of a query set, with exact integer scores.

The items' terms make a compact vocabulary.  One pass over the texts keeps, for
each document, its length and the counts of these terms.  Corpus statistics
come from that table.  Then the documents are scored in tiles: a dense matrix of
the terms' impacts in each document, times one of the terms' weights in each item.
The multiplication runs in BLAS on 64-bit floats.  All factors are integers, and the
vocabulary is cut into tiles whose sums stay below 2^53, so every sum is exact.

Each task keeps the best documents of each item as it goes from tile to tile.
Ties are broken by ``doc_id`` in every step, so the result does not depend on
how the documents are partitioned.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mkopo.llm.documents import small_batches
from mkopo.session import materialize

#: in UTF-8, runs of ASCII letters and digits and of all characters beyond ASCII
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: documents and terms of a tile
TILE_DOCS, TILE_TERMS = 512, 4096
#: a term's impact in a document is below this
IMPACT = 1_000_000
#: items ranked in one pass over the documents
ITEMS = 2_000
#: groups in which the tasks' best documents are cut down before the last ranking
GROUPS = 256


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8, with A-Z lower-cased."""
    return TERM.findall(text.encode().lower()) if text else []


def _count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (all terms), and the numbers and counts of the vocabulary's terms, of documents with any term."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = known.value
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                if found := terms(text):
                    tf = Counter(found)
                    held = list(tf.keys() & number.keys())
                    rows.append((doc_id, len(found), np.array([number[t] for t in held], np.int32), np.array([tf[t] for t in held], np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "terms", "counts"])

    # as text, ids that are null pass through pandas unchanged
    texts = docs.select(F.col("doc_id").cast("string"), "text")
    counted = texts.mapInPandas(count, "doc_id string, n long, terms array<int>, counts array<long>")
    return counted.withColumn("doc_id", F.col("doc_id").cast("long"))


def weight(docs_with_terms: int, docs_with_term: int) -> int:
    return math.floor(1000 * math.log((2 * docs_with_terms + 2) / (2 * docs_with_term + 1)))


class Scorer:
    """Scores tiles of documents for all items, and keeps each item's best."""

    def __init__(self, items: list[dict[int, int]], weights: np.ndarray, docs_with_terms: int, all_terms: int, top: int):
        self.n_docs, self.n_terms, self.top = docs_with_terms, all_terms, top
        self.factors = np.zeros((len(weights), len(items)), np.int64)
        for i, item in enumerate(items):
            for term, repeats in item.items():
                self.factors[term, i] = repeats * weights[term]
        most = max(1, int(self.factors.max(initial=0)))
        self.width = min(TILE_TERMS, 2**53 // (IMPACT * most))
        # only a term repeated some 100,000 times in an item leaves no room for exact floats
        self.kind = np.float64 if self.width else np.int64
        self.width = self.width or TILE_TERMS
        none = np.empty(0, np.int64)
        self.best = (none, none, none)  # item, document, score

    def scores(self, n: np.ndarray, rows: np.ndarray, term: np.ndarray, tf: np.ndarray) -> np.ndarray:
        """Scores of documents (down) for items (across)."""
        # as Python integers: lengths times the size of a large corpus pass 64 bits
        m = np.array([75 + 25 * int(x) * self.n_docs // self.n_terms for x in n], np.int64)
        impact = IMPACT * 1000 * tf // (1000 * tf + 12 * m[rows])
        total = np.zeros((len(n), self.factors.shape[1]), np.int64)
        for start in range(0, len(self.factors), self.width):
            within = (term >= start) & (term < start + self.width)
            tile = np.zeros((len(n), min(self.width, len(self.factors) - start)), self.kind)
            tile[rows[within], term[within] - start] = impact[within]
            total += (tile @ self.factors[start : start + self.width].astype(self.kind)).astype(np.int64)
        return total

    def add(self, batch: pd.DataFrame) -> None:
        sizes = batch["terms"].map(len).to_numpy()
        rows = np.repeat(np.arange(len(batch)), sizes)
        total = self.scores(batch["n"].to_numpy(), rows, np.concatenate(batch["terms"].to_list()), np.concatenate(batch["counts"].to_list()))
        # what scores less than an item's last cannot enter; equal scores may, by doc_id
        floor = np.ones(total.shape[1], np.int64)
        items, counts = np.unique(self.best[0], return_counts=True)
        last = np.cumsum(counts) - 1
        full = counts == self.top
        floor[items[full]] = self.best[2][last[full]]
        doc, item = np.nonzero(total >= floor)
        item, doc, score = (
            np.concatenate(pair) for pair in zip(self.best, (item, batch["doc_id"].to_numpy(np.int64)[doc], total[doc, item]), strict=True)
        )
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        self.best = tuple(column[place < self.top] for column in (item, doc, score))


def _rank_block(docs: DataFrame, rows: list, top: int) -> DataFrame:
    """The best documents of a block of items, which fits in every task."""
    spark = docs.sparkSession
    counted = [Counter(terms(row["text"])) for row in rows]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*counted)))}
    postings = materialize(_count_terms(docs, vocabulary), "term-counts")
    docs_with_terms, all_terms = postings.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([weight(docs_with_terms, df.get(i, 0)) for i in range(len(vocabulary))], np.int64)
    shared = spark.sparkContext.broadcast(([{vocabulary[t]: n for t, n in c.items()} for c in counted], weights))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(*shared.value, docs_with_terms, all_terms, top)
        for batch in small_batches(batches, TILE_DOCS):
            scorer.add(batch)
        yield pd.DataFrame(dict(zip(("item", "doc_id", "score"), scorer.best, strict=True)))

    found = postings.filter("doc_id IS NOT NULL AND size(terms) > 0").mapInPandas(score, "item int, doc_id long, score long")
    order = [F.desc("score"), "doc_id"]
    near = found.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS)))
    near = near.withColumn("rank", F.row_number().over(Window.partitionBy("item", "group").orderBy(*order))).filter(F.col("rank") <= top)
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).filter(F.col("rank") <= top)
    ids = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(rows)], "item int, item_id long")
    return ranked.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 20, items_at_once: int = ITEMS) -> DataFrame:
    """Return each item's ``top`` documents with a score above 0: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``,
    with integer ids; other columns are ignored.  Equal scores are ranked by
    ascending ``doc_id``.  A document's score for an item sums, over the item's terms
    with repeats, the term's weight (higher for rare terms) times its impact (higher when
    frequent in the document, and in a short one).

    Null and empty texts have no terms.  Documents without a ``doc_id`` count
    in the statistics, but are not ranked.  Repeated rows are ranked one by one.
    Items are taken in blocks of about ``items_at_once``, each with its own pass over
    the documents, so that a block's vocabulary fits in every task.
    """
    blocks = -(-items.count() // items_at_once)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks)))
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for number in range(blocks):
        rows = items.filter(block == number).select("item_id", "text").collect()
        found = found.unionByName(_rank_block(docs, rows, top))
    return found

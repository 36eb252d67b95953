"""Text quality from learned subword embeddings.

Words, pairs of neighbouring words and runs of bytes are hashed to rows of an
embedding table.  A document is the mean of its rows; a softmax over two classes
scores it.  Both layers are trained together by stochastic gradient descent in
numpy, on a bounded sample of labelled documents.  After training, each hashed
n-gram has one number, its share in the log odds, so that scoring a document
of any length is one look-up per n-gram.

Only the text is ever an input.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mkopo.llm.shingles import mix, word_hashes

BUCKET_BITS = 18
BYTE_RUNS = (3, 5)


def ngram_rows(text: str | None) -> np.ndarray:
    """Rows of the embedding table for every n-gram of the text.

    A word that repeats the word before it counts as a repeat, whichever word
    it is.
    """
    if not text:
        return np.empty(0, np.int64)
    words = word_hashes(text, fold_case=False)
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    pairs[words[:-1] == words[1:]] = 1
    parts = [words, pairs]
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint64)
    for run in BYTE_RUNS:
        if len(data) >= run:
            packed = np.full(len(data) - run + 1, run, np.uint64)
            for i in range(run):
                packed = (packed << np.uint64(8)) | data[i : len(data) - run + 1 + i]
            parts.append(packed * np.uint64(0x9E3779B97F4A7C15))
    return (np.concatenate(parts) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


@dataclass(frozen=True)
class QualityModel:
    """Log odds of good quality: ``bias`` plus the mean of the n-grams' ``weights``."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        rows = ngram_rows(text)
        odds = self.bias + (float(self.weights[rows].mean()) if len(rows) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))


def train(texts: list[str | None], good: list[int], size: int = 16, epochs: int = 6, rate: float = 0.5, seed: int = 7) -> QualityModel:
    """Fit embeddings and softmax layer; the rate falls linearly to zero.

    Without texts, or with one class only, the model gives every text the
    (smoothed) share of good ones.
    """
    rng = np.random.default_rng(seed)
    bias = np.zeros(2)
    layer = np.zeros((2, size))
    table = rng.uniform(-1 / size, 1 / size, (1 << BUCKET_BITS, size)).astype(np.float32)
    if len(set(good)) < 2:
        share = (sum(good) + 1) / (len(good) + 2)
        return QualityModel(np.zeros(1 << BUCKET_BITS, np.float32), float(np.log(share / (1 - share))))
    docs = []
    for text in texts:
        rows, counts = np.unique(ngram_rows(text), return_counts=True)
        docs.append((rows.astype(np.int32), (counts / max(1, counts.sum())).astype(np.float32)))
    step, steps = 0, epochs * len(docs)
    for _ in range(epochs):
        for i in rng.permutation(len(docs)):
            rows, shares = docs[i]
            now = rate * (1 - step / steps)
            step += 1
            mean = shares @ table[rows]
            odds = layer @ mean + bias
            chances = np.exp(odds - odds.max())
            error = chances / chances.sum()
            error[good[i]] -= 1
            back = (error @ layer).astype(np.float32)
            layer -= now * np.outer(error, mean)
            bias -= 0.1 * now * error
            # the shares are small, so the table learns at a rate scaled by their number
            table[rows] -= now * np.minimum(1, shares * len(rows))[:, None] * back
    return QualityModel((table @ (layer[1] - layer[0])).astype(np.float32), float(bias[1] - bias[0]))


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents that no model may learn from: a third, by the CRC-32 of their id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def fit_quality(docs: DataFrame, labels: DataFrame, most_labels: int = 2000) -> QualityModel:
    """Train on labelled documents that are not held out.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad); other columns are ignored.  At most
    ``most_labels`` labels are used, an even sample by a hash of the id.  Labels
    that are neither 0 nor 1, or lack an id, do not count.
    """
    usable = labels.filter(F.col("quality").isin(0, 1) & ~held_out()).select("doc_id", F.col("quality").cast("int").alias("good"))
    chosen = usable.distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(most_labels)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "good").toPandas()
    rows = rows.sort_values(["doc_id", "good", "text"], ignore_index=True)
    return train(rows["text"].tolist(), rows["good"].tolist())


def quality_score(docs: DataFrame, model: QualityModel, text: str = "text") -> Column:
    """A column with the chance that the text is good; null and empty texts get the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return score(F.col(text))

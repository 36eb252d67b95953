"""From raw documents to packed training sequences.

Poor texts go first, then exact copies, then near copies; what stays is packed.
Each stage's result is written as Parquet and read again as the next one's
documents, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mkopo.llm import exact_duplicates, near_duplicates, packing, quality
from mkopo.llm.documents import keep_documents
from mkopo.session import materialize
from mkopo.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely poor than good. Null and empty texts get the average verdict."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(quality.quality_score(docs, model) >= 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each text; rows without a doc_id stay."""
    return keep_documents(docs, exact_duplicates.exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group that shares most five-word shingles."""
    return keep_documents(docs, near_duplicates.near_duplicates(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every token of the documents in a sequence of 1024; each piece has its token ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.cut_documents(docs, tokenizer, with_ids=True))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""Jobs over the text tables of a data folder: one function for each operator.

Each takes ``(spark, data_dir)`` and covers every row and whole texts.
Tokenizer files come from the folder in the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mkopo.llm import exact_duplicates, html_text, licenses, near_duplicates, packing, pieces, quality, ranked_search, url_filter, warc, word_bpe
from mkopo.session import scratch_path
from mkopo.sources.tables import read_table

ALLOWED_URLS = ("com/", "www.example.com/en/")
BLOCKED_URLS = ("example.com/en/", "net/es/", "net/fr/")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL; pages of toxic or poor text teach the mined rules."""
    labels = read_table(spark, data_dir, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("unwanted")
    )
    return url_filter.filter_urls(read_table(spark, data_dir, "pages"), ALLOWED_URLS, BLOCKED_URLS, labels)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share four fifths of their two-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), words=2)


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document into pieces and back, as digests to compare with other encoders."""
    coded = pieces.encode_and_decode(read_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def word_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document into lower-case word tokens and back, as digests to compare with other encoders."""
    coded = word_bpe.encode_and_decode(read_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return coded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    return packing.pack(packing.cut_documents(read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as ZIP-packaged WARC files and list their records as read back."""
    folder = scratch_path(spark, "warc")
    archives = warc.write_archives(warc.plan_records(read_table(spark, data_dir, "pages")), folder)
    return warc.read_archives(archives, folder).drop("payload")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", html_text.extract_text().alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical texts; the latest, with the largest doc_id, stays."""
    return exact_duplicates.exact_duplicates(read_table(spark, data_dir, "documents"), keep="largest")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licence families that each document declares; most declare none."""
    docs = read_table(spark, data_dir, "documents")
    notices = licenses.license_notices(docs, licenses.fit_licenses(spark, docs))
    found = notices.groupBy("doc_id").agg(F.array_sort(F.collect_set("family")).alias("families"), F.count("*").alias("n_notices"))
    none = F.array().cast("array<string>")
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("families", none).alias("families"), F.coalesce("n_notices", F.lit(0)).alias("n_notices")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model that never saw the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", quality.held_out().alias("held_out"), quality.quality_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all documents for each benchmark item, to find texts that give its content away."""
    return ranked_search.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

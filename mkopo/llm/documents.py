"""Helpers for tables of documents: applying a duplicate search's verdicts, and bounding memory in tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_documents(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is ``kept`` in ``verdicts``, with all their columns.

    Of rows that repeat both doc_id and text, one stays.  Rows without a doc_id
    stay, one for each text.
    """
    dropped = verdicts.filter("NOT kept AND doc_id IS NOT NULL").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["_id"], "left_anti").dropDuplicates(["doc_id", "text"])


def small_batches(batches: Iterator[pd.DataFrame], rows: int = 250) -> Iterator[pd.DataFrame]:
    """Cut Arrow batches up, so that the results of few texts are in memory at once."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start : start + rows]

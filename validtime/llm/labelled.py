"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``rows`` labelled ids, the same ones on every run.

    Labels without an id or a value are left out; of contradicting labels the
    smaller one counts.  The chosen labels are few enough to be sent to every
    executor, so the documents are read once and not shuffled.
    """
    known = (labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
                   .groupBy(F.col("doc_id").cast("bigint").alias("__id")).agg(F.min(label).cast("bigint").alias("label")))
    chosen = known.orderBy(F.xxhash64("__id"), "__id").limit(rows)
    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
                .join(F.broadcast(chosen), F.col("doc_id") == F.col("__id")).select("doc_id", "text", "label"))

"""A bounded sample of labelled documents to learn from, and probabilities from raw scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import held_out


def training_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int, rows: int) -> DataFrame:
    """``text``, ``label`` (0 or 1) and a stable number ``part`` of at most ``rows`` labelled documents.

    Rows of the held-out fold never enter. The sample is the same in every run: the
    labelled ids with the smallest hashes. It is bounded by ``rows``, so it is sent to
    the tasks that read the documents, and only sampled texts go further.
    """
    order = F.xxhash64("_id", "label")
    chosen = (
        labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"))
        .where(F.col("_id").isNotNull() & F.col("label").isin(0, 1) & ~held_out("_id", folds, fold))
        .orderBy(order, "_id", "label")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("text", "label", F.pmod(F.xxhash64("text"), F.lit(64)).alias("part"))

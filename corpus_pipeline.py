"""Cleaning a document corpus for training, stage by stage.

Each stage takes (spark, docs, root), where ``root`` is the folder of the other tables, and returns
the documents it keeps; the last one returns their tokens. ``run`` writes every stage's result
as Parquet into the cluster's shared folder and hands what it reads back to the next stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, decontamination, jaccard_join, line_dedup, quality
from tidemark.llm.texts import read_documents
from tidemark.operators.materialize import ensure_checkpoint_dir


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each row as one column ``row`` beside its text: it passes through an operator whatever its columns are called."""
    return docs.select(F.struct("*").alias("row"), "text")


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    trees = quality.learn(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return quality.scored(whole_rows(docs), trees, ("row",)).where("score >= 0.5").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document has, and drop documents of which nothing is left."""
    left = line_dedup.remove_repeated_lines(docs)
    return left.where((F.col("lines_removed") == 0) | (F.trim("text") != "")).drop("lines_removed")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    found = jaccard_join.near_duplicates(docs)
    # Documents without words are in no group; each distinct one stays.
    own = [F.when(F.col("class_id").isNull(), F.col(c)).alias(f"own_{c}") for c in ("doc_id", "text_key")]
    first = found.groupBy("component_class", *own).agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
    first = first.select(F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_key")).distinct()
    kept = docs.withColumn("_text", F.xxhash64("text")).join(first, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_key")))
    return kept.dropDuplicates(["doc_id", "_text"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that repeat a passage of the benchmark."""
    found = decontamination.find_passages(whole_rows(docs), spark.read.parquet(f"{root}/benchmark.parquet"), keep="row")
    return found.where(F.size("hits") == 0).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of each document."""
    return bpe.encode_documents(docs, bpe.vocabulary()).select("doc_id", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("quality", keep_good_texts),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in ``root``; returns the tokens of those that are left."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_documents(spark, root)
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs

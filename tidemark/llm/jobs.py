"""One entry point per corpus job: ``job(spark, root) -> DataFrame``.

``root`` is the folder that holds ``documents.parquet`` and, where a job needs them,
``labels.parquet``, ``benchmark.parquet`` and ``embeddings.parquet``. Vocabulary files come from the folder in
the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import bpe, decontamination, fingerprints, jaccard_join, katz, line_dedup, near_vectors, personal_data, quality, resampling, token_counts, toxicity, whitening
from tidemark.llm.texts import read_documents


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many tokens a unigram model needs for each document."""
    return token_counts.token_counts(read_documents(spark, root), token_counts.ranks())


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic."""
    return toxicity.toxicity(read_documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data."""
    return personal_data.personal_data_digests(read_documents(spark, root))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is worth keeping."""
    return quality.quality(read_documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))


def document_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's BPE tokens and of the text decoded from them."""
    return bpe.encoding_digests(read_documents(spark, root), bpe.vocabulary())


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats passages of benchmark items."""
    return decontamination.contamination(read_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that occur earlier in the corpus."""
    return line_dedup.remove_repeated_lines(read_documents(spark, root))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and how it changes when half of the text is replaced."""
    return fingerprints.fingerprints(read_documents(spark, root))


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked by sharing 85 of 100 word 4-grams, and the smallest id they lead to."""
    found = jaccard_join.near_duplicates(read_documents(spark, root), size=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "class_id")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is under a model of the corpus."""
    return katz.score_texts(read_documents(spark, root))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings linked by a cosine of at least 0.95, and the smallest id they lead to."""
    return near_vectors.near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's likeness to the benchmark, and which documents are drawn by it."""
    found = resampling.resample(read_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The four strongest components of each embedding, scaled to a variance of one."""
    return whitening.whiten(spark.read.parquet(f"{root}/embeddings.parquet"))

"""The whole corpus pipeline, on a small snapshot and on empty tables."""

from __future__ import annotations

import os

import corpus_pipeline
import pytest


@pytest.fixture()
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_all_stages_in_a_row(spark, root):
    tokens = corpus_pipeline.run(spark, root)
    documents = spark.read.parquet(f"{root}/documents.parquet")
    assert tokens.columns == ["doc_id", "ids", "n_tokens"]
    assert 0.3 * documents.count() < tokens.count() < documents.count()
    assert tokens.where("n_tokens <> size(ids)").isEmpty()
    assert tokens.join(documents, "doc_id", "left_anti").isEmpty()


def test_stages_on_an_empty_table(spark, root):
    docs = none = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root)
        assert docs.isEmpty()
        docs = none

"""Shared fixtures of the corpus tests."""

from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """Builds a documents table; a row is (doc_id, text)."""

    def build(rows):
        return spark.createDataFrame([(i, t, "en", "made-up", None) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")

    return build


@pytest.fixture()
def odd_rows():
    """Texts made up for the tests: missing, empty, blank, repeated, without letters, and very long ones."""
    return [(1, None), (2, ""), (3, " \n\t "), (4, "one two"), (4, "one two"), (None, "one two three four five six"), (5, "…!? 123 é"), (6, "a" * 5000), (7, "word and more. " * 3000)]


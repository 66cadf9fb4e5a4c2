"""Operators on embeddings and resampling, against plain versions over small made-up rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import numpy as np
import pytest

from tidemark.llm import near_vectors, resampling, whitening
from tidemark.llm.stars import roots

COLUMNS = "vec_id bigint, embedding array<float>, n bigint, component string"


def groups(seed: int, count: int, spread: float, length: int = 12) -> list[list[float]]:
    """Made-up vectors: a few centres and points around them."""
    random = np.random.default_rng(seed)
    centres = random.standard_normal((6, length))
    return [[float(np.float32(x)) for x in centres[k % 6] + spread * random.standard_normal(length)] for k in range(count)]


# Missing, broken, zero, short, very large and repeated vectors.
ODD = [None, [], [0.0] * 12, [None] + [1.0] * 11, [math.nan] * 12, [math.inf] + [0.0] * 11, [1.0, 2.0], [1.0, 2.0] + [0.0] * 10, [3e37] * 12, [1.0] * 12, [1.0] * 12]


def usable(v) -> bool:
    return v is not None and all(x is not None and math.isfinite(x) for x in v)


def padded(v: list[float]) -> list[float]:
    return v + [0.0] * (12 - len(v))


@pytest.mark.parametrize("spread", [0.1, 0.35])
def test_links_and_components_equal_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(near_vectors, "BLOCK", 20)
    rows = [(1000 - k, v) for k, v in enumerate(groups(1, 300, spread) + ODD)]
    got = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame([(*r, 1, "x") for r in rows], COLUMNS)).collect()}
    real = sorted((i, padded(v)) for i, v in rows if usable(v) and any(v))
    x = np.array([v for _, v in real])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    a, b = np.nonzero(x @ x.T >= 0.95)
    root = roots(len(x), a, b)
    want = {i: (int((a == k).sum()) - 1, real[root[k]][0]) for k, (i, _) in enumerate(real)}
    assert {i: (r.n_links, r.component_id) for i, r in got.items()} == {i: want.get(i, (0, i)) for i, _ in rows}
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_passes_grow_with_the_vectors():
    assert near_vectors.passes(100, 0.95) == 1
    assert near_vectors.passes(10**5, 0.95) < near_vectors.passes(10**9, 0.95)


def test_vectors_of_an_empty_table(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert near_vectors.near_vectors(none).collect() == []
    assert whitening.whiten(none).collect() == []


@pytest.mark.parametrize("steps", [3, 12])
def test_whitening_equals_an_eigendecomposition(spark, steps):
    """Also where the variance lies in fewer directions than vectors have entries."""
    flat = np.array(groups(2, 200, 0.5)) @ np.diag([5.0, 3, 2] + [1.0] * 9) * (np.arange(12) < steps)
    rows = [(k, [float(np.float32(x)) for x in v]) for k, v in enumerate(flat)] + [(300 + k, v) for k, v in enumerate(v for v in ODD if v != ODD[8])]
    got = whitening.whiten(spark.createDataFrame([(*r, 1, "x") for r in rows], COLUMNS)).toPandas()
    real = {i: np.floor(256 * np.array(padded(v))).astype(int) for i, v in rows if usable(v)}
    x = np.array(list(real.values()))
    fit = np.unique(x, axis=0)
    n, mean = len(fit), fit.mean(0)
    variances, axes = np.linalg.eigh((fit - mean).T @ (fit - mean) / n)
    variances, axes = variances[::-1][:4], axes[:, ::-1][:, :4]
    table = got.pivot(index="vec_id", columns="component", values="whitened").loc[list(real)].to_numpy()
    want = (x - mean) @ axes / np.sqrt(variances)
    assert np.abs(np.abs(table) - np.abs(want)).max() < 1e-8
    assert np.allclose(got.groupby("component").explained.first(), variances / np.trace((fit - mean).T @ (fit - mean) / n), rtol=1e-10)
    assert got.identity_error.max() < 1e-10 and set(got.n) == {n}
    exact = {i: int(((n * v - fit.sum(0)) ** 2).sum()) for i, v in real.items()}
    assert dict(zip(got.vec_id, got.deviation, strict=True)) == exact


def test_equal_variances_are_all_found(spark):
    rows = [(k, [8.0 * (k % 4 == d) * (-1) ** (k // 4) for d in range(4)]) for k in range(8)]
    got = whitening.whiten(spark.createDataFrame([(*r, 1, "x") for r in rows], COLUMNS)).toPandas()
    assert np.allclose(got.explained, 0.25) and len(got) == 32


def test_vectors_that_are_all_equal_have_no_components(spark):
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], 1, "x"), (2, [1.0, 2.0], 1, "x")], COLUMNS)).collect() == []


def plain_resampling(rows, target, percent=5):
    """The same by joining words to runs and hashing these."""

    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(" ".join(words[k : k + n]).encode()) % 10000 for n in (1, 2, 3) for k in range(len(words) - n + 1)]

    s, t = (np.bincount([b for x in texts for b in runs(x)[1]], minlength=10000) for texts in ([x for _, x in rows], target))
    gain = [math.floor(1000 * math.log((b + 1) * (s.sum() + 10000) / ((a + 1) * (t.sum() + 10000)))) for a, b in zip(s.tolist(), t.tolist(), strict=True)]
    out = []
    for i, text in rows:
        n, found = runs(text)
        noise = (int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        weight = sum(gain[b] for b in found)
        out.append((i, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(noise)))))
    able = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    return out, [r[0] for r in able[: percent * len(able) // 100]]


def test_resampling_equals_plain_counting(spark, documents, odd_rows, monkeypatch):
    monkeypatch.setattr(resampling, "SLAB", 500)
    random = np.random.default_rng(3)
    words = ["Maß", "the", "River", "x1", "naïve", "длинный", "a", "b" * 70]
    rows = odd_rows + [(100 + k, " ,".join(random.choice(words, 10 + k % 30))) for k in range(120)]
    target = ["the river, the river", None, "A b c"]
    got = resampling.resample(documents(rows), spark.createDataFrame([(t,) for t in target], "text string")).collect()
    want, drawn = plain_resampling(rows, target)
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted((tuple(r[:5]) for r in got), key=key) == sorted(want, key=key)
    assert [r.doc_id for r in sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])] == drawn


def test_resampling_an_empty_table(spark, documents):
    assert resampling.resample(documents([]), documents([])).collect() == []


def test_resampling_reads_texts_twice(spark, documents):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    docs = documents([(k, f"word {k} " * 20) for k in range(50)])
    found = resampling.resample(docs.mapInArrow(counted, docs.schema), documents([(0, "a word")]))
    assert found.count() == 50
    assert read.value == 100  # once for the counts and once for the weights

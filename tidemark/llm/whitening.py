"""Whitening of embeddings: their strongest components, each scaled to a variance of one.

The components are the right singular vectors of the matrix X of all distinct vectors, centred. Golub-Kahan-Lanczos
bidiagonalisation finds them with products only: Xv, then Xᵀu, each new vector orthogonal to all before it. One pass
over the vectors does both products. Every u is some Xw, so the driver keeps w in place of u, and
what it holds depends on the length of the vectors, not on their number. The singular values of the small bidiagonal
matrix are the deviations. The search ends when they have settled and the variance left is too
small to hide a stronger component.

Vectors are rounded down to multiples of 1/``SCALE`` first, so that counts and sums are exact. Rows whose vector is
NULL or holds NULLs or anything not finite are left out. Repeated vectors count once in the components, but every
row gets its values, whatever its id. Components without variance are left out; an empty table, or one with a single distinct vector, has none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import stored
from tidemark.llm.vectors import longest, matrix, whole_vectors

SCALE = 256
# A length below this, relative to the largest deviation, is rounding.
NOISE = 1e-11
LARGEST = float(1 << 63)


class Centred:
    """The distinct vectors less their mean. They stay in the shared folder, and each product is one pass over them."""

    def __init__(self, vectors: DataFrame, length: int):
        # Few tasks, so that what they return to the driver does not grow with the vectors.
        self.rows = vectors.coalesce(2 * vectors.sparkSession.sparkContext.defaultParallelism)
        self.length = length
        sums = vectors.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("s"), F.sum(F.col("col").cast("decimal(38,0)") * F.col("col")).alias("q"))
        self.n, self.sums, squares = vectors.count(), np.zeros(length, np.int64), 0
        spread = 0
        for pos, s, q in sums.collect():
            self.sums[pos] = s
            squares += int(q)
            spread += s * s
        # In whole numbers up to the last division.
        self.variance = (self.n * squares - spread) / self.n**2 if self.n else 0.0

    def products(self, directions: np.ndarray, last: bool) -> tuple[np.ndarray, np.ndarray]:
        """With P = X·directions and p its last column: Xᵀp and Pᵀp, or PᵀP unless ``last``. Both are divided by the number of rows."""
        length, mean, k = self.length, self.sums / max(self.n, 1), directions.shape[1]

        def run(batches):
            back, inner = np.zeros(length), np.zeros((k, 1 if last else k))
            for batch in batches:
                x = matrix(batch.column(0), length) - mean
                p = x @ directions
                back += x.T @ p[:, -1]
                inner += p.T @ (p[:, -1:] if last else p)
            yield pa.RecordBatch.from_arrays([pa.array([back]), pa.array([inner.ravel()])], names=["back", "inner"])

        back, inner = np.zeros(length), np.zeros(k if last else k * k)
        for b, i in self.rows.mapInArrow(run, "back array<double>, inner array<double>").collect():
            back += b
            inner += i
        return back / self.n, inner / self.n


def components(x: Centred, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``wanted`` components (as columns) and their variances, the largest first."""
    random, d = np.random.default_rng(0), x.length
    v, w, back = np.zeros((d, 0)), np.zeros((d, 0)), np.zeros((d, 0))
    alphas, betas = [], []

    def next_direction(r: np.ndarray) -> tuple[np.ndarray, float]:
        """``r`` orthogonal to all directions so far, and its length; or a random one and 0 if nothing is left of ``r``."""
        for _ in range(2):
            r = r - v @ (v.T @ r)
        size = float(np.linalg.norm(r))
        if size > NOISE * max(alphas, default=0.0) and size > 0:
            return r / size, size
        r = random.standard_normal(d)
        for _ in range(3):
            r -= v @ (v.T @ r)
            r /= np.linalg.norm(r)
        return r, 0.0

    r, _ = next_direction(random.standard_normal(d))
    while x.variance > 0:
        v = np.column_stack([v, r])
        own = r - (betas[-1] * w[:, -1] if betas else 0)
        for _ in range(3):
            product, inner = x.products(np.column_stack([w, own]), last=True)
            shared, size = inner[:-1], np.sqrt(inner[-1])
            own, product = own - w @ shared, product - back @ shared
            if np.linalg.norm(shared) <= 1e-13 * size:
                break
        alpha = size if size > NOISE * max(alphas, default=0.0) else 0.0
        alphas.append(alpha)
        w = np.column_stack([w, own / alpha if alpha else own * 0])
        back = np.column_stack([back, product / alpha if alpha else own * 0])
        k = len(alphas)
        small = np.diag(alphas) + np.diag(betas, 1)
        left, deviations, right = np.linalg.svd(small)
        if k == d:
            break
        r, beta = next_direction(back[:, -1] - alpha * r)
        top = slice(0, min(wanted, k))
        settled = (beta * np.abs(left[-1, top]) <= 1e-14 * deviations[top]).all()
        if k >= wanted and settled and x.variance - (small**2).sum() - beta**2 < deviations[wanted - 1] ** 2:
            break
        betas.append(beta)
    if not alphas:
        return np.zeros((d, 0)), np.zeros(0)
    found = np.flatnonzero(deviations[:wanted] > NOISE * deviations[0])
    return v @ right[found].T, deviations[found] ** 2


def whiten(df: DataFrame, key: str = "vec_id", vector: str = "embedding", wanted: int = 4) -> DataFrame:
    """The first ``wanted`` whitened components of each vector, one row each.

    Returns ``key``, ``component`` (from 1), ``n`` (distinct vectors), ``deviation`` (the vector's squared distance from the
    mean, times n²; NULL if a long can't hold it), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error`` (how far the covariance of the whitened distinct vectors is from the identity).
    """
    rows = whole_vectors(df, key, vector).where("vector is not null")
    rows = rows.select(key, F.transform("vector", lambda c: F.floor(SCALE * c)).alias("x"))
    length = longest(rows.withColumnRenamed("x", "vector"))
    padded = F.concat("x", F.array_repeat(F.lit(0).cast("bigint"), F.lit(length) - F.size("x")))
    fit = Centred(stored(rows.select(padded.alias("x")).distinct()), length)
    axes, variances = components(fit, wanted)
    n, sums, k = fit.n, fit.sums, len(variances)
    scaled = axes / np.sqrt(variances)
    error = float(np.abs(fit.products(scaled, last=False)[1].reshape(k, k) - np.eye(k)).max()) if k else 0.0
    explained = variances / fit.variance if k else variances

    def run(batches):
        for batch in batches:
            x, rows = matrix(batch.column(1), length), batch.num_rows
            if not k or not rows:
                continue
            away = n * x - sums
            far = (away.astype(float) ** 2).sum(1) >= LARGEST
            deviation = pa.array((away**2).sum(1), mask=far)
            again = np.repeat(np.arange(rows), k)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(again)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * k, n)),
                    deviation.take(pa.array(again)),
                    pa.array(((x - sums / n) @ scaled).ravel()),
                    pa.array(np.tile(explained, rows)),
                    pa.array(np.full(rows * k, error)),
                ],
                names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")

"""Text quality from gradient-boosted trees over document statistics.

Each text becomes a few dozen numbers: shares of kinds of characters, lengths, and how
much its words and lines repeat. The trees are grown level by level on histograms of
binned statistics. Each is a full binary tree stored in arrays (statistic, limit, leaf
value), so numpy walks all documents of a batch down one level at a time.

The trees learn from a bounded sample (``SAMPLE`` labelled documents), of which only the
statistics reach the driver. Every whole text is scored. A NULL or empty text has all
statistics 0. Without labels of both classes every score is the share of good ones (1
without any: nothing speaks against a document).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.labelled import training_sample
from tidemark.llm.texts import held_out, map_texts

SAMPLE = 30_000
TREES, DEPTH, RATE, BINS = 80, 4, 0.15, 64
SMOOTHING = 1.0

# Character classes whose shares are statistics, as the bytes in them.
CLASSES = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n", b".", b",", b"!?", b"|", b"#*_~", b"$%&@", b"()[]{}<>", b"'\"", b"/\\=+:;", bytes(range(128, 256)),
]
_CLASS = np.zeros((256, len(CLASSES)))
for _k, _members in enumerate(CLASSES):
    _CLASS[list(_members), _k] = 1


def statistics(text: bytes) -> np.ndarray:
    """The numbers by which a text is judged."""
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASS / max(1, len(text))
    words, lines = text.split(), text.split(b"\n")
    n, kinds = max(1, len(words)), set(words)
    pairs = len(set(zip(words, words[1:]))) / max(1, len(words) - 1)
    forms = [
        np.log1p(len(text)), np.log1p(len(words)), len(text) / n, len(kinds) / n, pairs, np.log1p(len(lines)), len(set(lines)) / len(lines), len(words) / len(lines),
        sum(map(len, kinds)) / max(1, len(kinds)),
    ]
    return np.concatenate([shares, forms if text else np.zeros(len(forms))])


class BoostedTrees:
    """Trees for a 0/1 target in arrays: row t holds tree t, node k has the children 2k+1 and 2k+2."""

    def __init__(self, base: float, feature: np.ndarray, limit: np.ndarray, value: np.ndarray):
        self.base, self.feature, self.limit, self.value = base, feature, limit, value

    def probability(self, x: np.ndarray) -> np.ndarray:
        inner, rows = self.feature.shape[1] if len(self.feature) else 0, np.arange(len(x))
        total = np.full(len(x), self.base)
        for feature, limit, value in zip(self.feature, self.limit, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < inner:  # all rows are on the same level
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def grow(x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH, rate: float = RATE, bins: int = BINS) -> BoostedTrees:
    """Fit trees to the log-odds of ``y`` by second-order boosting over binned columns of ``x``."""
    n, width = x.shape
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(edges[f], x[:, f], side="left") for f in range(width)], axis=1)
    cells = binned + np.arange(width) * bins
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    total, inner = np.full(n, base), 2**depth - 1
    features, limits, values = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        feature, limit, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (width * bins) + cells).ravel()
            sums = [np.bincount(at, np.repeat(w, width), count * width * bins).reshape(count, width, bins).cumsum(axis=2) for w in (slope, curve)]
            (g, h), (g_all, h_all) = sums, (s[:, :, -1:] for s in sums)
            gain = g**2 / (h + SMOOTHING) + (g_all - g) ** 2 / (h_all - h + SMOOTHING) - g_all**2 / (h_all + SMOOTHING)
            best = gain[:, :, :-1].reshape(count, -1).argmax(axis=1)
            f, b = np.divmod(best, bins - 1)
            feature[first : first + count], limit[first : first + count] = f, edges[f, b]
            own = node - first
            node = 2 * node + 1 + (binned[np.arange(n), f[own]] > b[own])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + SMOOTHING)
        total += value[leaf]
        features.append(feature), limits.append(limit), values.append(value)
    return BoostedTrees(base, np.array(features), np.array(limits), np.array(values))


def document_statistics(docs: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    def start():
        return lambda texts: [pa.array([statistics(t) for t in texts], pa.list_(pa.float64()))]

    return map_texts(docs, start, "statistics array<double>", keep)


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, folds: int = 3, fold: int = 1) -> BoostedTrees:
    """Trees fitted to labelled documents; a constant if they are all alike."""
    seen = document_statistics(training_sample(docs, labels, "quality", folds, fold, sample), ("label",)).toArrow()
    y = seen["label"].to_numpy().astype(float)
    if not len(y) or y.min() == y.max():
        certain = 20.0 if not len(y) or y[0] else -20.0
        return BoostedTrees(certain, *(np.zeros((0, 1)) for _ in range(3)))
    return grow(np.array(seen["statistics"].to_pylist()), y)


def scored(docs: DataFrame, trees: BoostedTrees, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` of each document and its quality ``score`` (0 to 1)."""
    sent = docs.sparkSession.sparkContext.broadcast(trees)

    def start():
        return lambda texts: [pa.array(sent.value.probability(np.array([statistics(t) for t in texts])), pa.float64())]

    return map_texts(docs, start, "score double", keep)


def quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, folds: int = 3, fold: int = 1) -> DataFrame:
    """Each document's quality ``score`` (0 to 1), whether it is ``predicted`` good, and whether learning left it out."""
    found = scored(docs, learn(docs, labels, sample, folds, fold))
    return found.select("doc_id", held_out("doc_id", folds, fold).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

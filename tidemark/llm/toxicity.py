"""Toxicity of documents from two class-conditional Kneser-Ney models.

One model of the letters of words is learned from toxic documents and one from
ordinary ones. Each predicts a letter from the ones before it by discounted counts of
its own class. Where those are rare, both fall back on the same shorter contexts,
weighted by continuation counts over both classes together: a word that neither
class knows well gets almost the same likelihood from both and says nothing.

A document's evidence is the difference of its two log-likelihoods divided by its length, taken over all
its words, and the same over its two most toxic words, so that a long document does not
drown an insult. A logistic curve over both, fitted on sampled documents that the counts left out,
turns them into a probability.

The models learn from a bounded sample (``SAMPLE`` labelled documents). Every whole
text is scored. A NULL or empty text has the evidence 0 of a word that says nothing.
Rows that repeat an id or a text are scored one by one, and alike.
Without labels of both classes every score is the share of toxic ones (0 without any).
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from heapq import nlargest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.labelled import training_sample
from tidemark.llm.texts import held_out, map_texts

SAMPLE = 40_000
ORDER = 5
DISCOUNT = 0.75
LETTERS = 0x110000
# Sampled documents with a part number below this fit the curve; the others are counted.
CURVE_PARTS = 16
# Distinct words whose evidence a task remembers before it starts afresh.
REMEMBERED = 500_000

_WORD = re.compile(r"\w+")


def letter_groups(word: str, order: int = ORDER) -> list[str]:
    """The ``order`` letters that end at each letter of a word and at its end."""
    padded = "^" * (order - 1) + word + "$"
    return [padded[k : k + order] for k in range(len(word) + 1)]


def group_counts(sample: DataFrame) -> DataFrame:
    """How often each letter group occurs in toxic and in ordinary documents."""

    def run(batches):
        words = [Counter(), Counter()]
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words[label].update(_WORD.findall((text or "").lower()))
        groups = [Counter(), Counter()]
        for label in (0, 1):
            for word, n in words[label].items():
                for g in letter_groups(word):
                    groups[label][g] += n
        names = list(groups[0].keys() | groups[1].keys())
        for k in range(0, len(names), 1 << 16):
            part = names[k : k + (1 << 16)]
            columns = [pa.array(part, pa.string()), *(pa.array([groups[c][g] for g in part], pa.int64()) for c in (1, 0))]
            yield pa.RecordBatch.from_arrays(columns, names=["letters", "toxic", "ordinary"])

    counted = sample.select("text", "label").mapInArrow(run, "letters string, toxic bigint, ordinary bigint")
    return counted.groupBy("letters").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


class SharedBackoff:
    """Interpolated Kneser-Ney over continuation counts of both classes together."""

    def __init__(self, groups: list[str], order: int = ORDER):
        self.counts: list[dict[str, int]] = []
        longer = groups
        for _ in range(order - 1):
            longer = Counter(g[1:] for g in longer)
            self.counts.insert(0, longer)
        self.totals, self.types = [], []
        for counts in self.counts:
            total, types = Counter(), Counter()
            for g, n in counts.items():
                total[g[:-1]] += n
                types[g[:-1]] += 1
            self.totals.append(total)
            self.types.append(types)

    def probability(self, letters: str) -> float:
        """Of the last letter after the ones before it."""
        p = 1 / LETTERS
        for size in range(1, len(letters) + 1):
            g, k = letters[-size:], size - 1
            total = self.totals[k].get(g[:-1], 0)
            if total:
                p = (max(self.counts[k].get(g, 0) - DISCOUNT, 0) + DISCOUNT * self.types[k][g[:-1]] * p) / total
        return p


def log_ratios(groups: list[str], toxic: list[int], ordinary: list[int]) -> tuple[dict[str, float], dict[str, float]]:
    """Log of toxic over ordinary probability by letter group, and by context for groups that neither class has.

    The probability shared by both classes cancels for the latter.
    """
    shared, totals, types = SharedBackoff(groups), [defaultdict(int), defaultdict(int)], [defaultdict(int), defaultdict(int)]
    for k, counts in enumerate((ordinary, toxic)):
        for g, n in zip(groups, counts, strict=True):
            if n:
                totals[k][g[:-1]] += n
                types[k][g[:-1]] += 1
    weight = lambda k, context: DISCOUNT * types[k][context] / totals[k][context] if context in totals[k] else 1.0

    def probability(k: int, g: str, n: int, below: float) -> float:
        own = max(n - DISCOUNT, 0) / totals[k][g[:-1]] if n else 0.0
        return own + weight(k, g[:-1]) * below

    known = {}
    for g, t, o in zip(groups, toxic, ordinary, strict=True):
        below = shared.probability(g[1:])
        known[g] = math.log(probability(1, g, t, below) / probability(0, g, o, below))
    contexts = {c: math.log(weight(1, c) / weight(0, c)) for c in totals[0].keys() | totals[1].keys()}
    return known, contexts


class Evidence:
    """Length-normalised log-likelihood ratios of a text: of all its words together, and the mean of its two most toxic ones."""

    def __init__(self, known: dict[str, float], contexts: dict[str, float]):
        self.known, self.contexts, self.words = known, contexts, {}

    def word(self, word: str) -> float:
        """The log-likelihood ratio of a word's letters and its end."""
        total = 0.0
        for g in letter_groups(word):
            ratio = self.known.get(g)
            total += self.contexts.get(g[:-1], 0.0) if ratio is None else ratio
        return total

    def text(self, text: bytes) -> tuple[float, float]:
        words = _WORD.findall(text.decode("utf-8", "replace").lower())
        found = set(words)
        for word in found.difference(self.words):
            self.words[word] = self.word(word)
        whole = sum(map(self.words.__getitem__, words)) / max(1, sum(map(len, words)) + len(words))
        worst = sum(nlargest(2, (*(self.words[w] / (len(w) + 1) for w in found), 0.0, 0.0))) / 2
        if len(self.words) > REMEMBERED:
            self.words.clear()
        return whole, worst


def fit_curve(evidence: np.ndarray, label: np.ndarray, ridge: float = 1e-4) -> list[float]:
    """A logistic curve's slope for each column of evidence, and its offset, by Newton's method; a fixed curve if only one class is there."""
    if not len(label) or label.min() == label.max():
        return [0.0, 4.0, -4.0]
    scale = np.append(np.maximum(evidence.std(0), 1e-9), 1.0)
    x, beta = np.column_stack([evidence, np.ones(len(evidence))]) / scale, np.zeros(len(scale))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (p - label) / len(x) + ridge * beta
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(x) + ridge * np.eye(len(scale))
        beta -= np.linalg.solve(curve, slope)
    return (beta / scale).tolist()


def _evidence(docs: DataFrame, tables, keep: tuple[str, ...]) -> DataFrame:
    def start():
        e = Evidence(*tables.value)
        return lambda texts: [pa.array(x, pa.float64()) for x in zip(*map(e.text, texts), strict=True)]

    return map_texts(docs, start, "evidence double, worst_words double", keep)


def toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, folds: int = 5, fold: int = 0) -> DataFrame:
    """Each document's toxicity ``score`` (0 to 1), whether it is ``predicted`` toxic, and whether learning left it out."""
    spark = docs.sparkSession
    chosen = training_sample(docs, labels, "toxic", folds, fold, sample)
    counts = group_counts(chosen.where(F.col("part") >= CURVE_PARTS)).toArrow().to_pydict()
    if sum(counts["toxic"]) and sum(counts["ordinary"]):
        tables = spark.sparkContext.broadcast(log_ratios(counts["letters"], counts["toxic"], counts["ordinary"]))
        seen = _evidence(chosen.where(F.col("part") < CURVE_PARTS), tables, ("label",)).toArrow()
        of_text, of_words, offset = fit_curve(np.column_stack([seen["evidence"].to_numpy(), seen["worst_words"].to_numpy()]), seen["label"].to_numpy())
        scored = _evidence(docs, tables, ("doc_id",))
        score = 1 / (1 + F.exp(-(F.col("evidence") * of_text + F.col("worst_words") * of_words + offset)))
    else:
        share = chosen.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
        scored, score = docs.select("doc_id", F.lit(0.0).alias("evidence")), F.lit(float(share))
    return scored.select("doc_id", held_out("doc_id", folds, fold).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), "evidence")

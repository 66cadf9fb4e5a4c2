"""Drawing the documents of a corpus that read most like a target text collection.

Each run of one to three consecutive words falls into one of ``BUCKETS`` buckets, by its CRC-32. A bucket's gain is
the logarithm of how much more frequent it is in the target than in the corpus, and a document's weight is the
sum over its runs. Adding Gumbel noise to the weights and taking the highest scores draws documents without
replacement, in proportion to their weights.

The distinct words of a slab of text, with the blanks around them, form the dictionary of an Aho-Corasick automaton.
One pass over a text emits for each word its CRC and length, and from these alone follow the CRCs of
runs: no run is ever put together as text.

A NULL text has no words. Such documents, and all others below ``least_words``, are scored but never drawn. Rows
that repeat an id are documents of their own. A NULL id counts as an empty one in the noise. Columns of the
input other than ``doc_id`` and ``text`` are not used.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import map_texts, stored
from tidemark.operators.sequence import numbered_overall

BUCKETS = 10_000
# Texts are handled together up to so many bytes, which bounds a task's memory. A longer text is handled alone.
SLAB = 8_000_000
# Everything in ASCII but letters and digits stands between words.
BLANKS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def _skip_tables() -> list[np.ndarray]:
    """For each power of two, what so many zero bytes at the end do to a CRC, by each of its four bytes."""
    one = np.array([zlib.crc32(bytes([b])) for b in range(256)], np.uint32)
    one = one ^ one[0]  # without the part that does not depend on the byte
    # A zero byte moves a CRC on by eight bits and folds in what falls out.
    spread = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
    tables = [spread >> np.uint32(8) ^ one[spread & np.uint32(255)]]
    while len(tables) < 31:
        tables.append(_skipped(tables[-1], tables[-1]))
    return tables


def _skipped(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    a, b, c, d = (crc >> np.uint32(s) & np.uint32(255) for s in (0, 8, 16, 24))
    return table[0][a] ^ table[1][b] ^ table[2][c] ^ table[3][d]


SKIP = _skip_tables()


def joined(left: np.ndarray, right: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of "left right" from those of both parts and the byte lengths of the right ones."""
    crc = _skipped(SKIP[0], left) ^ np.uint32(zlib.crc32(b" "))
    for k in range(int(lengths.max(initial=0)).bit_length()):
        at = np.flatnonzero(lengths >> k & 1)
        crc[at] = _skipped(SKIP[k], crc[at])
    return crc ^ right


def word_payloads(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 and byte length of every word of the texts in a row, and each text's number of words."""
    spaced = [f" {t.lower().translate(BLANKS).decode('utf-8', 'surrogateescape')} " for t in texts]
    words = set()
    for t in spaced:
        words.update(t.split(" "))
    words.discard("")
    found, counts = [], np.zeros(len(texts), np.int64)
    if words:
        automaton = ahocorasick.Automaton()
        for w in words:
            own = w.encode("utf-8", "surrogateescape")
            automaton.add_word(f" {w} ", len(own) << 32 | zlib.crc32(own))
        automaton.make_automaton()
        for k, t in enumerate(spaced):
            found.append(np.fromiter((payload for _, payload in automaton.iter(t)), np.int64))
            counts[k] = len(found[-1])
    payloads = np.concatenate(found) if found else np.zeros(0, np.int64)
    return (payloads & 0xFFFFFFFF).astype(np.uint32), payloads >> 32, counts


def slabs(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in their order, a bounded number of bytes at a time."""
    slab, size = [], 0
    for t in texts:
        if slab and size + len(t) > SLAB:
            yield slab
            slab, size = [], 0
        slab.append(t)
        size += len(t)
    if slab:
        yield slab


def run_buckets(texts: list[bytes]) -> Iterator[tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]]:
    """Slab by slab: for runs of one, two and three words the places where they begin and their buckets; and the words per text."""
    for slab in slabs(texts):
        crc, lengths, counts = word_payloads(slab)
        text = np.repeat(np.arange(len(slab)), counts)
        starts, run = np.arange(len(crc)), crc
        found = [(starts, run % BUCKETS)]
        for more in (1, 2):
            inside = starts + more < len(crc)
            inside[inside] = text[starts[inside]] == text[starts[inside] + more]
            starts, run = starts[inside], run[inside]
            run = joined(run, crc[starts + more], lengths[starts + more])
            found.append((starts, run % BUCKETS))
        yield found, counts


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""

    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for found, _ in run_buckets([t or b"" for t in batch.column(0).to_pylist()]):
                for _, buckets in found:
                    total += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["bucket", "n"])

    found = docs.select(F.col("text").cast("binary")).mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in found.collect():  # BUCKETS rows at most
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths, from its counts in both collections plus one."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def weighted(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` (runs) and ``weight`` of each document."""

    def start():
        def work(texts):
            words, weights = [], []
            for found, counts in run_buckets(texts):
                own = np.zeros(int(counts.sum()) + 1, np.int64)
                for starts, buckets in found:
                    own[starts + 1] += gain[buckets]
                own, ends = np.cumsum(own), np.cumsum(counts)
                words.append(counts)
                weights.append(own[ends] - own[ends - counts])
            n = np.concatenate(words)
            return [pa.array(n), pa.array(n + np.maximum(n - 1, 0) + np.maximum(n - 2, 0)), pa.array(np.concatenate(weights))]

        return work

    return map_texts(docs, start, "n_words bigint, n_features bigint, weight bigint")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Score every document and draw ``percent`` hundredths of those with at least ``least_words`` words.

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``: 1 for the highest score (equal ones by id),
    NULL for documents that are not drawn.
    """
    # Stored, the weights are there for both steps of the ranking: its ranges are chosen first, then filled.
    found = stored(weighted(docs, gains(bucket_counts(docs), bucket_counts(target))))
    # Noise from the id alone: a document keeps it whatever else is in the corpus.
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = found.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    short = F.col("n_words") < least_words
    ranked = numbered_overall(scored.withColumn("_short", short), [F.col("_short").asc(), F.col("score").desc(), F.col("doc_id").asc()])
    drawn = percent * ranked.where(~F.col("_short")).count() // 100
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score", F.when(F.col("position") <= drawn, F.col("position")).alias("rank"))

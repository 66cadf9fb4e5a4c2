"""Document fingerprints from prefix polynomial hashes.

The hash of a text's first i characters is a polynomial in a fixed base, modulo a prime. Two
prefix hashes give the hash of the span between them, so after one pass over a text the
equality of any two spans costs a subtraction and a multiplication, and the longest
stretch that two texts share from given positions is found by binary search.

A fingerprint holds the length, the hash of the whole text and a sketch: the spans of
``SPAN`` characters at every position are dealt to ``BINS`` bins by their hash, and each bin keeps two
hex digits of its smallest. Two texts agree in a bin about as often as they share a
span, so sketches tell how much of two texts is the same.

A NULL text is an empty one. Empty texts are alike to each other and to nothing else. Texts
shorter than a span count as one span.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRIME = (1 << 31) - 1
BASES = (911_382_323, 972_663_749)
SPAN = 16
BINS = 128


class Powers:
    """Powers of a base and of its inverse modulo the prime, as many as were asked for."""

    def __init__(self, base: int):
        self.steps = [np.array([b], np.uint64) for b in (base, pow(base, -1, PRIME))]
        self.tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.tables[0]) < n:
            for k, table in enumerate(self.tables):
                # base**(i + len) = base**i * base**len: each round doubles the table.
                more = table * (table[-1] * self.steps[k] % PRIME) % PRIME
                self.tables[k] = np.concatenate([table, more])
        return self.tables[0][:n], self.tables[1][:n]


_POWERS = [Powers(b) for b in BASES]


def characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


class PrefixHashes:
    """Span hashes of one text."""

    def __init__(self, codes: np.ndarray):
        self.size, self.prefix, self.inverse = len(codes), [], []
        for powers in _POWERS:
            power, inverse = powers.upto(len(codes) + 1)
            terms = (codes.astype(np.uint64) + np.uint64(1)) * power[: len(codes)] % PRIME
            self.prefix.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms) % PRIME]))
            self.inverse.append(inverse)

    def spans(self, start, end, k: int = 0):
        """The hash of the characters from ``start`` to ``end`` (numbers or arrays) under base ``k``."""
        difference = (self.prefix[k][end] + np.uint64(PRIME) - self.prefix[k][start]) % PRIME
        return difference * self.inverse[k][start] % PRIME

    def same(self, start: int, other: PrefixHashes, there: int, length: int) -> bool:
        return all(self.spans(start, start + length, k) == other.spans(there, there + length, k) for k in range(len(BASES)))

    def common(self, start: int, other: PrefixHashes, there: int) -> int:
        """The length of the longest stretch that is the same from ``start`` here and ``there`` in the other text."""
        low, high = 0, min(self.size - start, other.size - there)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if self.same(start, other, there, middle) else (low, middle - 1)
        return low

    def fingerprint(self) -> str:
        head = f"{self.size:08x}" + "".join(f"{int(self.spans(0, self.size, k)):08x}" for k in range(len(BASES)))
        if not self.size:
            return head + "-" * (2 * BINS)
        span = min(SPAN, self.size)
        starts = np.arange(self.size - span + 1)
        with np.errstate(over="ignore"):
            mixed = self.spans(starts, starts + span) * np.uint64(0x9E3779B97F4A7C15)
            mixed = np.sort((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93))
        bins = (mixed >> np.uint64(57)).astype(np.int64)
        first = np.flatnonzero(np.diff(bins, prepend=-1))
        marks = ["--"] * BINS
        for b, low in zip(bins[first].tolist(), (mixed[first] & np.uint64(255)).tolist(), strict=True):
            marks[b] = f"{low:02x}"
        return head + "".join(marks)


def likeness(a: str, b: str) -> float:
    """The estimated share of two texts that is the same (0 to 1), from their fingerprints alone."""
    if a == b:
        return 1.0
    head = 8 * (1 + len(BASES))
    pairs = [(a[k : k + 2], b[k : k + 2]) for k in range(head, len(a), 2)]
    used = [p for p in pairs if p != ("--", "--")]
    if not used:
        return 0.0
    # Different spans leave the same two digits once in 256 times.
    alike = max(0.0, (sum(x == y for x, y in used) / len(used) - 1 / 256) / (1 - 1 / 256))
    return 2 * alike / (1 + alike)


def edited(text: str, following: str) -> str:
    """The text with its second half replaced by the beginning of the following document."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def with_following(docs: DataFrame, pieces: int) -> DataFrame:
    """Deal documents in descending order of id to pieces, each with the document that follows its last one.

    Returns ``_piece``, ``_borrowed`` (the row stands for the next piece's first document),
    ``doc_id`` and ``text``. Split points are quantiles of the ids; only they and the first id of
    each piece (at most ``pieces`` numbers) reach the driver. The last document is followed by the first.
    """
    ids = docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).cast("bigint").alias("_order"))
    splits = sorted({int(x) for x in ids.approxQuantile("_order", [k / pieces for k in range(1, pieces)], 0.1 / pieces)}, reverse=True)
    table = F.lit(splits) if splits else F.array().cast("array<bigint>")
    steps = F.sequence(F.lit(1), F.lit(max(1, len(splits).bit_length())))

    def halve(bounds: Column, _: Column) -> Column:
        middle = F.floor((bounds["low"] + bounds["high"]) / 2).cast("int")
        open_, beyond = bounds["low"] < bounds["high"], F.get(table, middle) > F.col("_order")
        return F.struct(F.when(open_ & beyond, middle + 1).otherwise(bounds["low"]).alias("low"), F.when(open_ & ~beyond, middle).otherwise(bounds["high"]).alias("high"))

    piece = F.aggregate(steps, F.struct(F.lit(0).alias("low"), F.lit(len(splits)).alias("high")), halve, lambda b: b["low"])
    heads = {r._piece: r.head for r in ids.select("_order", piece.alias("_piece")).groupBy("_piece").agg(F.max("_order").alias("head")).collect()}
    order = sorted(heads) or [0]
    before = dict(zip(order, [order[-1], *order[:-1]], strict=True))
    size = range(len(splits) + 1)
    head, lender = F.lit([heads.get(k, 0) for k in size]), F.lit([before.get(k, 0) for k in size])
    own = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(1 << 63))).cast("bigint").alias("_order")).withColumn("_at", piece)
    places = F.when(
        F.get(head, F.col("_at")) == F.col("_order"),
        F.array(F.struct(F.col("_at").alias("_piece"), F.lit(False).alias("_borrowed")), F.struct(F.get(lender, F.col("_at")).alias("_piece"), F.lit(True).alias("_borrowed"))),
    ).otherwise(F.array(F.struct(F.col("_at").alias("_piece"), F.lit(False).alias("_borrowed"))))
    return own.select(F.inline(places), "doc_id", "_order", "text")


def fingerprints(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint beside that of its edited text, and how alike both and the next document's are.

    ``same_start`` is the number of characters from the beginning that the edit left as they were.
    Documents that repeat an id follow each other in the order of their texts.
    """
    parts = max(2, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = with_following(docs, 4 * parts).repartition(parts, "_piece").sortWithinPartitions("_piece", "_borrowed", F.desc("_order"), "text")
    strings, numbers = ["edited_sha256", "fingerprint", "edited_fingerprint"], ["near_edited", "near_next"]
    names = ["doc_id", "n_chars", *strings, *numbers, "same_start"]
    kinds = [None, pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2, pa.int64()]

    def run(batches):
        last = None  # piece, id, text, hashes and fingerprint of the row before
        for batch in batches:
            rows = []
            for piece, borrowed, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if last and last[0] == piece and not last[1] or last is None or last[0] != piece:
                    text = text or ""
                    hashes = PrefixHashes(characters(text))
                    row = piece, borrowed, doc_id, text, hashes, hashes.fingerprint()
                    if last and last[0] == piece:
                        changed = edited(last[3], text)
                        other = PrefixHashes(characters(changed))
                        mark = other.fingerprint()
                        digest = hashlib.sha256(changed.encode()).hexdigest()
                        rows.append((last[2], last[4].size, digest, last[5], mark, likeness(last[5], mark), likeness(last[5], row[5]), last[4].common(0, other, 0)))
                    last = row
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k or batch.schema.field("doc_id").type) for c, k in zip(columns, kinds, strict=True)], names=names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, same_start bigint"
    return dealt.select("_piece", "_borrowed", "doc_id", "text").mapInArrow(run, schema)

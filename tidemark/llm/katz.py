"""Scoring texts with a Katz back-off model of word pairs, learned from the corpus itself.

Counts of word pairs are discounted after Good and Turing: what pairs of a count lose is what
pairs of the next count suggest. Each word gives the probability that its discounts set free to the
words never seen after it, in proportion to their own probabilities, with a weight that makes
everything add up to one exactly. Single words are discounted alike, and the rest
belongs to unknown words as one.

Texts are numbered and packed into slabs, each with its own word list. For every distinct word and pair of a slab
its count goes to the table of counts, which is partitioned by ranges of hashes, and the count in the whole
corpus comes back. So a word or pair moves once per slab, however frequent it is. Pairs never seen in training
are then joined with the back-off weights of their first words. No word or pair is left out for being rare or frequent.

Words are split at white space, with A-Z in lower case, and an end mark closes each text. A NULL or
empty text is the end mark alone. Repeated rows count as often as they occur and all appear in
the result. Without any training text every token has the probability one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import held_out, stored

# Counts above this are reliable and lose only the small absolute discount.
RELIABLE = 5
START, END = 0, 1
# Bytes of text in a slab (a longer text has one of its own), and tokens for each partition of the table of counts.
SLAB = 32 << 20
PARTITION = 1_000_000


def packed(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes, those of equal rank side by side."""
    planes = numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


class Numbers(dict):
    """Numbers words in order of appearance, after those of the start and end marks."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) + 2
        return number


def numbered(batches):
    """Slabs of texts: their ids, which of them to learn from, their tokens as numbers, and the hash of each number."""
    for batch in batches:
        texts = [t or b"" for t in batch.column(1).to_pylist()]
        part = np.cumsum([len(t) for t in texts]) // SLAB
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)] if texts else []
        for low, high in zip(cuts, cuts[1:], strict=False):
            numbers, rows = Numbers(), []
            for text in texts[low:high]:
                words = text.lower().split()
                rows += [np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)), np.array([END], np.int32)]
            hashes = np.array([START, END, *map(xxhash.xxh3_64_intdigest, numbers)], np.uint64)
            tokens, one = np.concatenate(rows), pa.array([0, high - low], pa.int32())
            ids, learn = (pa.ListArray.from_arrays(one, batch.column(k).slice(low, high - low)) for k in (0, 2))
            yield pa.RecordBatch.from_arrays([ids, learn, pa.array([len(tokens)], pa.int64()), pa.array([packed(tokens)]), pa.array([packed(hashes)])], names=["ids", "learn", "n", "tokens", "hashes"])


def distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes in order, and the place of each code among them."""
    order = np.argsort(codes)
    codes = codes[order]
    new = np.ones(len(codes), bool)
    np.not_equal(codes[1:], codes[:-1], out=new[1:])
    place = np.empty(len(codes), np.int32)
    place[order] = np.cumsum(new, dtype=np.int32) - 1
    return codes[new], place


class Slab:
    """The distinct words and pairs of a slab, each in the order of their hashes."""

    def __init__(self, learn: list[bool], tokens: bytes, hashes: bytes):
        # Arrays as long as the slab's text are its largest: numbers of 32 bits do for all but the codes of pairs.
        self.tokens, self.hashes = unpacked(tokens, np.int32), unpacked(hashes, np.uint64)
        end = self.tokens == END
        self.doc = np.cumsum(end, dtype=np.int32) - end
        codes = np.append(START, self.tokens[:-1]).astype(np.int64)
        codes[codes == END] = START
        codes *= len(self.hashes)
        codes += self.tokens
        codes, self.pair = distinct(codes)
        self.v, self.w = (codes // len(self.hashes)).astype(np.int32), (codes % len(self.hashes)).astype(np.int32)
        del codes, end
        self.learned = np.array(learn, bool)[self.doc]
        mixed = (self.hashes[self.v] ^ self.hashes[self.v] >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + self.hashes[self.w]
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        words = (self.hashes ^ self.hashes >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)
        self.keys = words, mixed ^ mixed >> np.uint64(32)
        self.order = tuple(np.argsort(k) for k in self.keys)

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.bincount(x, self.learned, len(k)).astype(np.int64) for x, k in zip((self.tokens, self.pair), self.keys, strict=True))


def asked(partitions: int):
    """What a slab asks the table of counts: for each partition its keys there, with the slab's own counts."""
    starts = np.arange(partitions, dtype=np.uint64) * np.uint64((1 << 64) // partitions - (partitions == 1))

    def run(batches):
        for batch in batches:
            for slab, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                s = Slab(*row)
                for kind, (keys, counts, order) in enumerate(zip(s.keys, s.counts(), s.order, strict=True)):
                    keys, counts = keys[order], counts[order]
                    at = [*np.searchsorted(keys, starts).tolist(), len(keys)]
                    rows = [(slab, kind, k, packed(np.diff(keys[a:b], prepend=np.uint64(0))), packed(counts[a:b])) for k, (a, b) in enumerate(zip(at, at[1:], strict=False)) if b > a]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["slab", "kind", "part", "keys", "counts"])

    return run


def answered(table: pa.Table) -> pa.Table:
    """The corpus counts of one partition's keys for each slab, doubled, and one more for the first slab with the key.

    ``kinds`` tells once how many keys have each low count, after the number of all keys and the sum of their counts.
    """
    keys = [np.cumsum(unpacked(k, np.uint64), dtype=np.uint64) for k in table["keys"].to_pylist()]
    counts = np.concatenate([unpacked(c, np.int64) for c in table["counts"].to_pylist()])
    _, first, number = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    totals = np.bincount(number, counts).astype(np.int64)
    answer = 2 * totals[number]
    answer[first] += 1
    low = np.bincount(np.minimum(totals, RELIABLE + 2), minlength=RELIABLE + 3)[1 : RELIABLE + 2]
    kinds = [[int((totals > 0).sum()), int(totals.sum()), *low.tolist()], *[None] * (len(keys) - 1)]
    answers = [packed(a) for a in np.split(answer, np.cumsum([len(k) for k in keys])[:-1])]
    return pa.table({"slab": table["slab"], "kind": table["kind"], "part": table["part"], "answer": pa.array(answers), "kinds": pa.array(kinds, pa.list_(pa.int64()))})


def discounts(how_many: dict[int, int]) -> tuple[dict[int, float], float]:
    """The share of each low count that Good-Turing keeps, and the absolute discount of all others.

    ``how_many`` gives the number of kinds with each count. Where these numbers are
    too irregular for a share between 0 and 1, the absolute discount holds too.
    """
    one, two = how_many.get(1, 0), how_many.get(2, 0)
    absolute = one / (one + 2 * two) if one and two else 0.5
    beyond = (RELIABLE + 1) * how_many.get(RELIABLE + 1, 0) / one if one else 1.0
    kept = {}
    for r in range(1, RELIABLE + 1):
        if how_many.get(r) and how_many.get(r + 1) and beyond < 1:
            share = ((r + 1) * how_many[r + 1] / (r * how_many[r]) - beyond) / (1 - beyond)
            if 0 < share < 1:
                kept[r] = share
    return kept, absolute


class Discounted:
    """Counts less their discounts, from the number of keys, the sum of their counts, and how many have each low count."""

    def __init__(self, kinds: int, total: int, *low: int):
        self.kinds, self.total = kinds, total
        shares, self.absolute = discounts({r: n for r, n in enumerate(low, 1) if n})
        self.low = np.array([0.0, *(r * shares[r] if r in shares else r - self.absolute for r in range(1, RELIABLE + 2))])
        many = kinds - sum(low)
        self.sum = float(np.dot(self.low[1:], low)) + total - sum(r * n for r, n in enumerate(low, 1)) - many * self.absolute

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts < len(self.low), self.low[np.minimum(counts, len(self.low) - 1)], counts - self.absolute)


def scorer(words: Discounted, pairs: Discounted):
    """Scores a slab's texts but for the back-off weights, which it lists as ``missing``, and adds its share to these weights."""
    total, smooth = max(1, words.total), words.total + 0.1 * (words.kinds + 1)
    unknown = max(1 - words.sum / total, 1e-300)

    def run(slabs: pa.Table, answers: pa.Table) -> pa.Table:
        row = slabs.to_pylist()[0]
        s, found = Slab(row["learn"], row["tokens"], row["hashes"]), []
        parts = sorted(zip(*(answers[c].to_pylist() for c in ("kind", "part", "answer")), strict=True))
        for kind, order in enumerate(s.order):
            found.append(np.empty(len(order), np.int64))
            found[kind][order] = np.concatenate([unpacked(p[2], np.int64) for p in parts if p[0] == kind])
        del s.keys, s.order, order, parts
        (word, pair), new = (f >> 1 for f in found), (found[1] & 1 == 1) & (found[1] > 1)
        word[START] = word[END]
        p = np.where(word > 0, words(word) / total, unknown)
        kept, seen, n = pairs(pair), pair > 0, len(row["ids"])
        # A pair not seen has the probability of its second word, times what its first word sets free, if that was ever seen.
        context = np.maximum(word[s.v], 1)
        score = np.log10(np.where(seen, kept, p[s.w]) / np.where(seen | (word[s.v] > 0), context, 1))
        by_doc = lambda x: np.bincount(s.doc, x, n)
        known = (word > 0)[s.tokens]
        sums = [by_doc(None).astype(np.int64), by_doc(known).astype(np.int64), by_doc(np.log10((word + 0.1) / smooth)[s.tokens]), by_doc(score[s.pair])]
        at = (~seen & (word[s.v] > 0))[s.pair]
        missing, times = np.unique(s.doc[at].astype(np.int64) * len(s.hashes) + s.v[s.pair[at]], return_counts=True)
        doc, v = np.divmod(missing, len(s.hashes))
        used = np.unique(s.v[new])
        free, taken = (np.bincount(s.v[new], x[new], len(s.hashes))[used].astype(float) for x in (pair - kept, p[s.w]))
        names = s.hashes.astype(np.int64)
        one = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
        struct = lambda **c: one(pa.StructArray.from_arrays([pa.array(x) for x in c.values()], list(c)))
        return pa.table({
            "slab": slabs["slab"], "ids": slabs["ids"], "sums": struct(n_tokens=sums[0], n_known=sums[1], base_score=sums[2], score=sums[3]),
            "missing": struct(at=doc.astype(np.int32), v=names[v], n=times.astype(np.int64)), "contexts": struct(v=names[used], free=free, taken=taken),
        })

    return run


def score_texts(docs: DataFrame, folds: int = 10, fold: int = 0) -> DataFrame:
    """The log10 probability of each document under the model and under single words with additive smoothing.

    Documents of the held-out fold are scored but not learned from. Columns: ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``, ``score``.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"), (~held_out("doc_id", folds, fold)).alias("learn"))
    slabs = stored(texts.mapInArrow(numbered, f"ids array<{id_type}>, learn array<boolean>, n bigint, tokens binary, hashes binary").withColumn("slab", F.monotonically_increasing_id()))
    partitions = 1 + (slabs.agg(F.sum("n")).first()[0] or 0) // PARTITION
    questions = slabs.select("slab", "learn", "tokens", "hashes").mapInArrow(asked(partitions), "slab bigint, kind bigint, part bigint, keys binary, counts binary")
    answers = stored(questions.groupBy("kind", "part").applyInArrow(answered, "slab bigint, kind bigint, part bigint, answer binary, kinds array<bigint>"))

    sums = {r[0]: [x or 0 for x in r[1:]] for r in answers.groupBy("kind").agg(*(F.sum(F.get("kinds", F.lit(k))) for k in range(RELIABLE + 3))).collect()}
    words, pairs = (Discounted(*sums.get(kind, [0] * (RELIABLE + 3))) for kind in (0, 1))
    schema = (
        f"slab bigint, ids array<{id_type}>, sums array<struct<n_tokens:bigint,n_known:bigint,base_score:double,score:double>>, "
        "missing array<struct<at:int,v:bigint,n:bigint>>, contexts array<struct<v:bigint,free:double,taken:double>>"
    )
    scored = stored(slabs.drop("n").groupBy("slab").cogroup(answers.drop("kinds").groupBy("slab")).applyInArrow(scorer(words, pairs), schema))

    weights = scored.select(F.inline("contexts")).groupBy("v").agg(F.log10(F.sum("free") / (1 - F.sum("taken"))).alias("weight"))
    missing = scored.select("slab", F.inline("missing")).join(weights, "v").groupBy("slab", "at").agg(F.sum(F.col("n") * F.col("weight")).alias("more"))
    rows = scored.select("slab", F.posexplode(F.arrays_zip("ids", "sums")).alias("at", "row")).join(missing, ["slab", "at"], "left")
    return rows.select(
        F.col("row.ids").alias("doc_id"), held_out("row.ids", folds, fold).alias("held_out"), "row.sums.n_tokens", "row.sums.n_known",
        F.lit(words.total).cast("bigint").alias("train_tokens"), "row.sums.base_score", (F.col("row.sums.score") + F.coalesce("more", F.lit(0.0))).alias("score"),
    )

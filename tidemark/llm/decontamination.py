"""Finding benchmark passages in documents by winnowing.

Of every ``window`` consecutive words, winnowing keeps the smallest hash of the
word groups of length ``GROUP`` inside. Two texts that share that many words in a
row keep the same hash there, so looking up the kept hashes finds every shared
passage; comparing words to both sides of a hit then gives its full extent.

Benchmark items are far smaller than the corpus, yet their size has no bound. They
are read in blocks of at most ``BLOCK_BYTES`` on average, one block at a time is sent
to the tasks, and documents pass through once per block with the hits so far. Documents
never move between tasks.

Words are runs of a-z, 0-9 and characters beyond ASCII, A-Z in lower case. An item of
fewer than ``window`` words counts where its whole sequence occurs. An item or document
without words (NULL included) matches nothing. Items that occur in several rows count
once per id; a NULL id cannot be listed, but its passages are hits all the same.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import map_texts
from tidemark.operators.materialize import materialize

WINDOW = 10
GROUP = 5
BLOCK_BYTES = 32 << 20

_WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_AS_WORDS = bytes(ord(chr(b).lower()) if 65 <= b <= 90 else b if b in _WORD_BYTES else 32 for b in range(256))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words(text: bytes) -> list[bytes]:
    return text.translate(_AS_WORDS).split()


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of integers."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return values ^ (values >> np.uint64(29))


def group_hashes(numbers: np.ndarray, size: int) -> np.ndarray:
    """A hash for each ``size`` consecutive word numbers."""
    n = len(numbers) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, numbers = np.zeros(n, np.uint64), numbers.astype(np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            out = out * _FACTOR + numbers[k : k + n] + np.uint64(1)
    return mixed(out)


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions of the smallest hash (the first of equal ones) of every ``width`` consecutive hashes."""
    if not len(hashes):
        return np.zeros(0, np.int64)
    rows = np.lib.stride_tricks.sliding_window_view(hashes, min(width, len(hashes)))
    return np.unique(rows.argmin(axis=1) + np.arange(len(rows)))


class Passages:
    """A block of benchmark items, indexed by winnowed hashes."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.window, self.number, self.ids = window, {}, [i for i, _ in items]
        self.items = [np.array([self.number.setdefault(w, len(self.number) + 1) for w in words(text)], np.int64) for _, text in items]
        group = min(GROUP, window)
        found: dict[int, list[tuple[int, int]]] = {}
        self.short: dict[int, dict[int, list[int]]] = {}
        for k, item in enumerate(self.items):
            if len(item) >= window:
                hashes = group_hashes(item, group)
                for at in winnow(hashes, window - group + 1).tolist():
                    found.setdefault(int(hashes[at]), []).append((k, at))
            elif len(item):
                self.short.setdefault(len(item), {}).setdefault(int(group_hashes(item, len(item))[0]), []).append(k)
        self.found, self.group = found, group
        self.sorted = np.array(sorted(found), np.uint64)
        self.short_sorted = {size: np.array(sorted(table), np.uint64) for size, table in self.short.items()}

    @staticmethod
    def known(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
        if not len(table) or not len(hashes):
            return np.zeros(len(hashes), bool)
        return table[np.minimum(np.searchsorted(table, hashes), len(table) - 1)] == hashes

    def search(self, text: bytes) -> tuple[int, list[tuple[int, int]], set[int]]:
        """The number of words, the stretches of words that are hit, and the items (by position) they come from."""
        all_words, number = words(text), self.number.get
        numbers = np.array([number(w, 0) for w in all_words], np.int64)
        hits, items = [], set()
        # Only stretches of words that the benchmark knows can hold a passage.
        edges = np.flatnonzero(np.diff(numbers > 0, prepend=False, append=False)).reshape(-1, 2)
        for start, end in edges[edges[:, 1] - edges[:, 0] >= self.window].tolist():
            self._long(numbers[start:end], start, hits, items)
        for size, table in self.short_sorted.items():
            hashes = group_hashes(numbers, size)
            for at in np.flatnonzero(self.known(hashes, table)).tolist():
                for k in self.short[size][int(hashes[at])]:
                    if np.array_equal(self.items[k], numbers[at : at + size]):
                        hits.append((at, at + size))
                        items.add(k)
        return len(all_words), merged(hits), items

    def _long(self, part: np.ndarray, offset: int, hits: list, items: set) -> None:
        hashes = group_hashes(part, self.group)
        kept = winnow(hashes, self.window - self.group + 1)
        done: dict[tuple[int, int], int] = {}  # how far each item has been compared on each alignment
        for at in kept[self.known(hashes[kept], self.sorted)].tolist():
            for k, there in self.found[int(hashes[at])]:
                if at < done.get((k, at - there), 0):
                    continue
                item = self.items[k]
                low = min(at, there)
                a, b = part[at - low :], item[there - low :]
                size = min(len(a), len(b))
                same = a[:size] == b[:size]
                if not same[low]:
                    continue
                before, after = np.flatnonzero(~same[:low]), np.flatnonzero(~same[low:])
                first, last = (before[-1] + 1 if len(before) else 0), low + (after[0] if len(after) else size - low)
                done[k, at - there] = at - low + int(last)
                if last - first >= self.window:
                    hits.append((offset + at - low + int(first), offset + at - low + int(last)))
                    items.add(k)


def merged(hits: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Stretches without overlaps, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(hits):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES, keep: str = "doc_id") -> DataFrame:
    """Where each document repeats ``window`` or more consecutive words of a benchmark item.

    Returns the column ``keep``, ``n_words``, ``hits`` (stretches of word positions, end exclusive)
    and ``item_ids`` (strings, sorted).
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.coalesce("text", F.lit("")).cast("binary").alias("text")).distinct()
    blocks = max(1, -(-items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0] // block_bytes))
    found = docs.select(keep, "text", F.expr("cast(array() as array<array<int>>)").alias("hits"), F.expr("cast(array() as array<string>)").alias("item_ids"))
    for block in range(blocks):
        last = block + 1 == blocks
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast([(r.item, bytes(r.text)) for r in rows])
        found = _search_block(found, index, window, (keep,) if last else (keep, "text"))
        if not last:
            found = materialize(found)
            index.destroy()
    return found


def _search_block(docs: DataFrame, items, window: int, keep: tuple[str, ...]) -> DataFrame:
    def start():
        passages = Passages(items.value, window)

        def work(texts, hits, ids):
            counts, all_hits, all_ids = [], [], []
            for text, before, known in zip(texts, hits.to_pylist(), ids.to_pylist(), strict=True):
                n, found, at = passages.search(text)
                counts.append(n)
                all_hits.append(merged([*map(tuple, before), *found]))
                all_ids.append(sorted({*known, *(i for k in at if (i := passages.ids[k]) is not None)}))
            return [pa.array(counts, pa.int64()), pa.array(all_hits, pa.list_(pa.list_(pa.int32()))), pa.array(all_ids, pa.list_(pa.string()))]

        return work

    return map_texts(docs, start, "n_words bigint, hits array<array<int>>, item_ids array<string>", keep, also=("hits", "item_ids"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each document's words, words hit, and the benchmark items found in it (their number and the SHA-256 of their list)."""
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, h: n + h[1] - h[0])
    return find_passages(docs, benchmark).select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )

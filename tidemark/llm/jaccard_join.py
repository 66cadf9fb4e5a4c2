"""Joining documents whose sets of word n-grams are alike, with a prefix tree.

Candidates come first. The range of n-gram hashes is cut into more parts than two sets that are alike can
differ in, so such sets have the same n-grams in one part at least. Documents without such a part in common
are never compared, and a shared passage alone seldom fills a whole part. Documents with equal sets form one
class, of which a single copy goes on. Classes with a part in common, directly or through others, form a group.

The sets of a group go into a prefix tree, ordered by hash. A set walks down the tree, adding up what it
shares with each stretch once for all sets below, and turns back where the n-grams
left cannot make up for those missed. Sets already known to be linked are not compared again.
A group above ``BLOCK`` classes is cut into blocks. The classes that have most in common with others visit every
block: copies changed here and there are nearer to their original than to each other. Then those still apart do so.

Returned are classes and components, never pairs of copies. A text without words has an empty
set and is linked with nothing; one with fewer words than an n-gram has its whole sequence as
one. NULL ids take part; a component's id is the smallest id in it.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.decontamination import group_hashes
from tidemark.llm.stars import components
from tidemark.llm.texts import map_texts, stored, stored_for_now
from tidemark.operators.materialize import materialize

BLOCK = 1000
# So many classes of a large group visit all of its blocks.
VISITORS = 20
STRETCH = 64
REMEMBERED = 500_000


class Shingler:
    """Sets of word n-grams as sorted 64-bit numbers."""

    def __init__(self, size: int):
        self.size, self.known = size, {}

    def shingles(self, text: bytes) -> np.ndarray:
        words = text.lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        for w in set(words).difference(self.known):
            self.known[w] = xxhash.xxh3_64_intdigest(w)
        numbers = np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        return np.unique(group_hashes(numbers, min(self.size, len(words))))


@lru_cache(maxsize=1000)
def parts(largest: int, percent: int) -> tuple[np.ndarray, int]:
    """Where the parts begin for sets of at most ``largest`` n-grams, and how many may be empty.

    Sets that are alike differ in at most ``differing`` n-grams, and so in at most as many parts. All parts
    beyond these are equal. There are enough of them that one is not empty, but for rare sets with more
    empty parts than ``spare``.
    """
    differing = 2 * largest * (100 - percent) // (100 + percent)
    smallest, spare = largest * percent * percent / 10_000, 0
    while differing:
        n = differing + 1 + spare
        empty = n * math.exp(-smallest / n)
        if spare >= empty + 2.5 * math.sqrt(empty) - 0.5 or spare > differing:
            break
        spare += 1
    n = differing + 1 + spare
    return np.arange(n, dtype=np.uint64) * np.uint64((1 << 64) // n - (n == 1)), spare


def size_limits(n: int, percent: int) -> tuple[int, int]:
    """The largest size in the size class of ``n``, and in the next one. Sets that are alike are in one class or in neighbouring ones."""
    largest = 1
    while largest < n:
        largest = (largest + 1) * 100 // percent
    return largest, (largest + 1) * 100 // percent


def part_keys(found: np.ndarray, percent: int) -> np.ndarray:
    """A hash for each part of a set, for its own size class and the next. Sets that are alike have one in common."""
    sums, keys = np.concatenate([np.zeros(1, np.uint64), np.cumsum(found * np.uint64(0x9E3779B97F4A7C15) ^ found >> np.uint64(29))]), []
    for largest in size_limits(len(found), percent):
        starts, spare = parts(largest, percent)
        at = np.append(np.searchsorted(found, starts), len(found))
        own = (sums[at[1:]] - sums[at[:-1]]) + (starts + np.uint64(largest)) * np.uint64(0xC2B2AE3D27D4EB4F)
        filled = at[1:] > at[:-1]
        keys.append(own if len(own) - filled.sum() > spare else own[filled])
    return np.concatenate(keys).astype(np.int64)


class PrefixTree:
    """Sets of ordered numbers, sharing the stretches with which they begin. Those not in ``stays`` only look for others.

    Nodes are numbered level by level, the children of a node side by side, and their attributes are arrays: a
    walk takes all branches of a level at once.
    """

    def __init__(self, sets: list[np.ndarray], stays: np.ndarray):
        values, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        self.sets = np.split(numbers, np.cumsum([len(s) for s in sets])[:-1])
        self.member = np.zeros(len(values) + 1, bool)
        keys = [s.astype(">u4").tobytes() for s in self.sets]
        order = sorted(np.flatnonzero(stays).tolist(), key=keys.__getitem__)
        # Per node: its sets (from, to in order), its stretch within the first of them (from, to), children (from, to).
        spans, stretches, children = [(0, len(order), 0)], [(0, 0)], []
        sizes, k = np.array([len(self.sets[x]) for x in order]), 0
        while k < len(spans):
            low, high, depth = spans[k]
            first = len(spans)
            while low < high:
                own = self.sets[order[low]]
                if len(own) == depth:  # it ends at the parent, and being the shortest it is the first
                    if spans[k][1] - spans[k][0] > 1:
                        self._child(spans, stretches, low, low + 1, depth, depth)
                    low += 1
                    continue
                end = low + 1
                while end < high and self.sets[order[end]][depth] == own[depth]:
                    end += 1
                last = self.sets[order[end - 1]]
                n = min(len(own), len(last), depth + STRETCH)
                differs = np.flatnonzero(own[depth:n] != last[depth:n])
                self._child(spans, stretches, low, end, depth, depth + int(differs[0]) if len(differs) else n)
                low = end
            children.append((first, len(spans)))
            k += 1
        self.children, low, high = np.array(children), *np.array([s[:2] for s in spans]).T
        self.depth = np.array([s[2] for s in spans])
        self.smallest, self.largest = (np.array([f(sizes[a:b]) for a, b in zip(low, high, strict=True)]) for f in (np.min, np.max))
        self.one = np.where(high - low == 1, np.array(order)[low], -1)
        self.sizes = np.array([b - a for a, b in stretches])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.stretches = np.concatenate([self.sets[order[x]][a:b] for x, (a, b) in zip(low, stretches, strict=True)])

    @staticmethod
    def _child(spans: list, stretches: list, low: int, high: int, start: int, end: int) -> None:
        spans.append((low, high, end))
        stretches.append((start, end))

    def alike(self, x: int, percent: int, root: np.ndarray) -> np.ndarray:
        """The sets that are alike enough to set ``x``, but for those already linked with it (of the same root)."""
        own, found = self.sets[x], []
        n, nodes, shared = len(own), np.zeros(1, np.int64), np.zeros(1, np.int64)
        self.member[own] = True
        while len(nodes):
            known = (self.one[nodes] >= 0) & (root[self.one[nodes]] == root[x])
            fits = ~known & (100 * self.largest[nodes] >= percent * n) & (100 * n >= percent * self.smallest[nodes])
            nodes, shared = nodes[fits], shared[fits]
            sizes = self.sizes[nodes]
            ends = np.cumsum(sizes)
            at = np.repeat(self.starts[nodes] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
            hits = np.concatenate([[0], np.cumsum(self.member[self.stretches[at]])])
            shared = shared + hits[ends] - hits[ends - sizes]
            last = self.stretches[np.maximum(self.starts[nodes] + sizes - 1, 0)] if len(self.stretches) else sizes
            left = np.where(sizes > 0, n - np.searchsorted(own, last, side="right"), n)
            least = -(-percent * (n + self.smallest[nodes]) // (100 + percent))
            able = shared + np.minimum(left, self.largest[nodes] - self.depth[nodes]) >= least
            nodes, shared = nodes[able], shared[able]
            leaf = (self.one[nodes] >= 0) & (self.depth[nodes] == self.largest[nodes])
            found.append(self.one[nodes[leaf]])
            first, end = self.children[nodes[~leaf]].T
            counts = end - first
            ends = np.cumsum(counts)
            nodes = np.repeat(first - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)
            shared = np.repeat(shared[~leaf], counts)
        self.member[own] = False
        return np.concatenate(found)


def linked(sets: list[np.ndarray], percent: int, known: list[int], searches: list[bool], stays: list[bool]) -> list[int]:
    """For each set, the position of one set that stands for all it is linked with, through others too.

    Sets with the same number in ``known`` are linked already. Of the others, those that search are compared with those that stay.
    """
    first: dict[int, int] = {}
    root, own = np.array([first.setdefault(k, x) for x, k in enumerate(known)]), np.array(stays)
    if len(first) > 1 and any(stays):
        tree = PrefixTree(sets, own)
        for x in np.flatnonzero(searches).tolist():
            if (root[own] == root[x]).all():
                continue
            for other in tree.alike(x, percent, root).tolist():
                if root[other] != root[x]:
                    root[root == root[other]] = root[x]
    return root.tolist()


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Each document's number of n-grams and the component of documents it is linked with.

    Two documents are linked if their sets' intersection is at least ``percent`` hundredths
    of the union. Returns ``doc_id``, ``text_key`` (hash of the text), ``n_shingles``,
    ``class_id`` (equal sets have the same one), ``component_id``, and ``component_class``: one of the component's
    classes, which tells components apart even where ids are missing or repeated.
    """

    def start():
        s = Shingler(size)

        def work(texts):
            sizes, names, keys = [], [], []
            seen = {None}
            for t in texts:
                found = s.shingles(t)
                sizes.append(len(found))
                names.append(xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63) if len(found) else None)
                # One copy stands for all equal sets.
                keys.append(np.zeros(0, np.int64) if names[-1] in seen else part_keys(found, percent))
                seen.add(names[-1])
            return [pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), *_first_of_each(keys, names)]

        return work

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    with stored_for_now(docs.sparkSession) as store:
        # Keys take far more room than all else. They go as soon as the groups are known.
        keys = store(map_texts(keyed, start, "n_shingles bigint, class_id bigint, keys array<bigint>, near array<bigint>, common double", ("doc_id", "text_key")))
        members, groups = stored(keys.drop("keys", "near")), _groups(keys)
    classes = members.where("class_id is not null").groupBy("class_id").agg(F.min("doc_id").alias("id"), F.min(F.struct("doc_id", "text_key")).alias("copy"), F.max("common").alias("common"))
    with stored_for_now(docs.sparkSession) as store:
        linked_classes = _components(keyed, classes, groups, size, percent, store)
    # The smallest id of each component, for the classes that are linked with others.
    ids = classes.select("class_id", "id")
    smallest = linked_classes.join(ids, "class_id").groupBy("component").agg(F.min("id").alias("component_id"))
    found = linked_classes.join(smallest, "component").select("class_id", "component_id", "component")
    by_class = ids.join(found, "class_id", "left").select("class_id", F.coalesce("component_id", "id").alias("component_id"), F.coalesce("component", "class_id").alias("component_class"))
    return members.drop("common").join(by_class, "class_id", "left").select(
        "doc_id", "text_key", "n_shingles", "class_id", F.when(F.col("class_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), "component_class"
    )


def _first_of_each(keys: list[np.ndarray], names: list[int | None]) -> list[pa.Array]:
    """Of a batch's keys, each where it comes first; for each set the classes that had one of its keys before; and with how many sets it shares a key on average.

    So a key that very many documents have moves once per batch.
    """
    owner, every = np.repeat(np.arange(len(keys)), [len(k) for k in keys]), np.concatenate(keys)
    _, first, number = np.unique(every, return_index=True, return_inverse=True)
    earlier = owner[first[number]]
    new = first[number] == np.arange(len(every))
    near: list[set] = [set() for _ in keys]
    for x in np.unique(owner[~new] * len(keys) + earlier[~new]).tolist():
        a, b = divmod(x, len(keys))
        if names[a] != names[b]:
            near[a].add(names[b])
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=len(keys)))])
    common = np.bincount(owner, np.bincount(number)[number], len(keys)) / np.maximum(np.bincount(owner, minlength=len(keys)), 1)
    return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(every[new], pa.int64())), pa.array([list(n) for n in near], pa.list_(pa.int64())), pa.array(common)]


def _groups(members: DataFrame) -> DataFrame:
    """Classes with a part in common, directly or through others: ``class_id`` and ``group``."""
    keys = members.select("class_id", F.explode("keys").alias("key"))
    chained = keys.select(F.col("class_id").alias("src"), F.lag("class_id").over(Window.partitionBy("key").orderBy("class_id")).alias("dst"))
    edges = chained.where("src <> dst").unionByName(members.select(F.col("class_id").alias("src"), F.explode("near").alias("dst")))
    return components(edges).select(F.col("node").alias("class_id"), F.col("component").alias("group"))


def _components(keyed: DataFrame, classes: DataFrame, groups: DataFrame, size: int, percent: int, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``class_id`` and ``component`` of the classes in groups, from one copy of each. What is given to ``store`` is not needed later on."""
    sizes = groups.groupBy("group").agg(F.count("*").alias("n"))
    copies = groups.join(classes.select("class_id", "copy", "common"), "class_id").join(sizes.where(F.col("n") > BLOCK), "group", "left")
    copies = copies.withColumn("blocks", F.coalesce(F.ceil(F.col("n") / BLOCK), F.lit(1)).cast("int")).drop("n")
    copies = store(copies.withColumn("block", F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int")))
    texts = _texts(keyed, copies, store)
    large, alone = copies.where("blocks > 1"), F.col("class_id").alias("known")
    block, yes = F.col("block"), F.lit(True)
    tree = lambda low, high, searches, stays: F.struct(low.alias("low"), high.alias("high"), searches.alias("searches"), stays.alias("stays"))
    if large.isEmpty():
        found = _linked(texts, copies.select("*", alone, F.lit(0).alias("turn"), F.array(tree(block, block, yes, yes)).alias("trees")), size, percent, store)
        return found.select(F.col("src").alias("class_id"), F.col("dst").alias("component"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    # The best of each of VISITORS parts of a group, so that no task has to put a whole group in order.
    best = large.groupBy("group", F.pmod(F.xxhash64("class_id", F.lit(1)), F.lit(VISITORS))).agg(F.max(F.struct("common", "class_id")).alias("best"))
    dealt = copies.join(best.select("best.class_id", F.lit(0).alias("first")), "class_id", "left").withColumn("turn", F.coalesce("first", F.lit(1)))
    own = F.when(F.col("turn") == 0, every).otherwise(F.array("block"))
    found = _linked(texts, dealt.select("*", alone, F.transform(own, lambda k: tree(k, k, yes, k == block)).alias("trees")), size, percent, store)
    # In large groups that are still in pieces, classes outside the largest piece visit every block. If these are
    # too many for that, classes of different pieces are compared where they have a part in common.
    joined = components(found)
    placed = large.join(joined.withColumnRenamed("node", "class_id"), "class_id")
    pieces = placed.groupBy("group", "component").agg(F.count("*").alias("n")).groupBy("group").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"))
    rest = store(placed.join(pieces.where("main.n < n"), "group"))
    if rest.isEmpty():
        return joined.select(F.col("node").alias("class_id"), "component")
    outside, few = F.col("component") != F.col("main.component"), F.col("n") - F.col("main.n") <= BLOCK
    others = F.when(outside, every).otherwise(F.array("block"))
    visits = rest.where(few).select("group", "class_id", F.col("component").alias("known"), F.lit(0).alias("turn"), F.transform(others, lambda k: tree(k, k, k != block, k == block)).alias("trees"))
    pair = lambda k: tree(F.least(k, block), F.greatest(k, block), block <= k, block >= k)
    shared = _shared_parts(texts, rest.where(~few).select("class_id", "component"), size, percent, store)
    meetings = shared.select("group", "class_id", F.col("component").alias("known"), F.lit(0).alias("turn"), F.transform(every, pair).alias("trees"))
    more = _linked(texts, visits.unionByName(meetings), size, percent, store)
    edges = joined.select(F.col("node").alias("src"), F.col("component").alias("dst")).unionByName(more)
    return components(edges).select(F.col("node").alias("class_id"), "component")


def _shared_parts(texts: DataFrame, classes: DataFrame, size: int, percent: int, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The ``classes`` with a part that several components have: a ``group`` for each such part, with ``blocks`` and ``block``.

    Classes that are alike but not yet in one component meet in one group at least. Parts that the same classes have are one group.
    """

    def start():
        s = Shingler(size)
        return lambda texts: [pa.array([part_keys(s.shingles(t), percent) for t in texts], pa.list_(pa.int64()))]

    named = texts.join(classes, F.col("_class") == F.col("class_id"))
    keys = store(map_texts(named, start, "keys array<bigint>", ("class_id", "component"))).select("class_id", "component", F.explode("keys").alias("group"))
    members = keys.groupBy("group").agg(F.count("*").alias("n"), F.sum(F.xxhash64("class_id").cast("decimal(38,0)")).alias("members"), F.min("component").alias("low"), F.max("component").alias("high"))
    groups = members.where("low < high").groupBy("n", "members").agg(F.min("group").alias("group"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    return keys.join(groups.select("group", blocks.alias("blocks")), "group").withColumn("block", F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int"))


def _texts(keyed: DataFrame, copies: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The ``text`` of one copy of each class, found among all documents once.

    Rows that repeat both id and text are one copy, and each of them is returned.
    """
    # Stored, the names have a known size: while that is below Spark's broadcast threshold the documents need not move.
    names = store(copies.select(F.col("class_id").alias("_class"), F.col("copy.doc_id").alias("_id"), F.col("copy.text_key").alias("_key")))
    chosen = keyed.join(names, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")))
    return store(chosen.select("_class", F.col("text").cast("binary").alias("text")))


def _linked(texts: DataFrame, dealt: DataFrame, size: int, percent: int, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links ``src``, ``dst`` between the classes that are dealt to the same tree (``group`` and one of ``trees``).

    Classes with the same number ``known`` are linked already. In each tree, those that search are compared with
    those that stay, the ones with the smallest ``turn`` first. A class may have its text several times: the tree's task keeps one set per class.
    """
    places = store(dealt.select("group", "trees", "turn", "class_id", "known"))
    # Texts move rather than sets: they compress to less than half the size.
    moved = texts.join(places, F.col("_class") == F.col("class_id")).select("group", F.inline("trees"), "turn", "class_id", "known", "text")

    def run(batches):
        s = Shingler(size)
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True))
        for _, members in groupby(rows, key=lambda r: r[:3]):
            sets = {name: (s.shingles(text), known, searches, stays) for *_, searches, stays, _, name, known, text in members}
            names, (found, *rest) = list(sets), zip(*sets.values(), strict=True)
            roots = linked(found, percent, *rest)
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array([names[k] for k in roots], pa.int64())], names=["src", "dst"])

    return materialize(moved.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high", "turn").mapInArrow(run, "src bigint, dst bigint"))

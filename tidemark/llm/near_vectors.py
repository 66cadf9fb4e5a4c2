"""Linking embeddings that point almost the same way, by sorting them several times.

In each pass every vector gets a code, the signs of its products with random directions put one after another.
Sorted by code, vectors that are alike tend to be neighbours, as they differ late in the code if at all. Each is
compared with at least ``WINDOW`` before it, or those its task has. The number of passes follows from the number of vectors,
so that a pair just at the threshold is missed by all of them in one case of a thousand, whatever the size.

Pairs found are joined into components, and inside a component all vectors are compared, block by block, so that
the number of links is complete there and windows cap nothing. No pair is returned or sent anywhere: a task keeps
one link per vector, and then one number. Equal vectors are one from the start.

Vectors that are NULL, empty or zero, or hold NULLs or anything not finite, are linked with nothing. NULL ids take
part; a component's id is the smallest id in it. Rows that repeat an id are vectors of their own.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.stars import components, roots
from tidemark.llm.texts import stored
from tidemark.llm.vectors import longest, matrix, whole_vectors
from tidemark.operators.skew import Tuning, hot_from_counts, salted_join

WINDOW = 256
BITS = 48
# So many passes run at a time, which bounds the copies of the vectors on disk.
TOGETHER = 4
# Vectors of a component that are compared in one task, with as many others.
BLOCK = 4096
MISSED = 0.001


def directed(x: np.ndarray) -> np.ndarray:
    """The rows at length one; zero rows stay."""
    x = x / np.maximum(np.abs(x).max(1, initial=0, keepdims=True), np.finfo(float).tiny)
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)


def passes(vectors: int, threshold: float) -> int:
    """How many passes find a pair at the threshold, but for a share of ``MISSED``."""
    same_sign = 1 - math.acos(threshold) / math.pi
    found = same_sign ** math.log2(max(vectors / WINDOW, 1))
    return 1 if found > 1 - MISSED else math.ceil(math.log(MISSED) / math.log(1 - found))


def _neighbours(vectors: DataFrame, length: int, turns: range, threshold: float) -> DataFrame:
    """Links ``src``, ``dst`` between vectors close to each other in the order of one of the passes ``turns``."""

    def code(batches):
        axes = np.concatenate([np.random.default_rng(t).standard_normal((length, BITS)) for t in turns], axis=1)
        for batch in batches:
            signs = (directed(matrix(batch.column(1), length)) @ axes > 0).reshape(batch.num_rows, len(turns), BITS)
            codes = pa.array((signs @ (1 << np.arange(BITS - 1, -1, -1))).ravel())
            offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * len(turns))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, codes)], names=["class", "vector", "codes"])

    kind = vectors.schema["vector"].dataType.simpleString()
    coded = vectors.select("class", "vector").mapInArrow(code, f"class bigint, vector {kind}, codes array<bigint>")

    def compare(batches):
        names, before = np.zeros(0, np.int64), np.zeros((0, length))
        for batch in batches:
            names = np.concatenate([names, batch.column(0).to_numpy()])
            x = np.concatenate([before, directed(matrix(batch.column(1), length))])
            a, b = [], []
            for k in range(0, len(x), WINDOW):
                low = max(k - WINDOW, 0)
                i, j = np.nonzero(x[k : k + WINDOW] @ x[low : k + WINDOW].T >= threshold)
                a.append(i + k)
                b.append(j + low)
            root = roots(len(x), np.concatenate(a or [np.zeros(0, int)]), np.concatenate(b or [np.zeros(0, int)]))
            led = np.flatnonzero(root != np.arange(len(x)))
            yield pa.RecordBatch.from_arrays([pa.array(names[led]), pa.array(names[root[led]])], names=["src", "dst"])
            names, before = names[-WINDOW:], x[-WINDOW:]

    order = ["turn", "code", "class"]
    dealt = coded.select("class", "vector", F.posexplode("codes").alias("turn", "code"))
    return dealt.repartitionByRange(*order).sortWithinPartitions(*order).select("class", "vector").mapInArrow(compare, "src bigint, dst bigint")


def _links(members: DataFrame, length: int, threshold: float) -> DataFrame:
    """``class`` and ``links``, to how many rows its vector is linked. ``members`` has ``class``, ``copies``, ``vector``, ``component`` and how many vectors that ``holds``."""
    placed = members.withColumn("blocks", F.ceil(F.col("holds") / BLOCK).cast("int"))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
    # A pair of blocks meets in one task. A vector takes part in as many as its component has blocks.
    every = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, "block").alias("low"), F.greatest(k, "block").alias("high")))
    group = ["component", "low", "high"]
    dealt = placed.select("component", F.inline(every), "block", "class", "copies", "vector")

    def count(keys, rows):
        x, copies = directed(matrix(rows["vector"].combine_chunks(), length)), rows["copies"].to_numpy()
        block, (_, low, high) = rows["block"].to_numpy(), (k.as_py() for k in keys)
        links = np.zeros(len(x), np.int64)
        for k in range(0, len(x), WINDOW):
            near = x[k : k + WINDOW] @ x.T >= threshold
            if low != high:
                near &= block[k : k + WINDOW, None] != block
            links[k : k + WINDOW] = near @ copies
        # A vector is linked with its own copies, but not with itself.
        return pa.table({"class": rows["class"], "links": links - (low == high)})

    found = dealt.groupBy(*group).applyInArrow(count, "class bigint, links bigint")
    return found.groupBy("class").agg(F.sum("links").alias("links"))


def near_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """Each vector's number of links and its component.

    Two vectors are linked if their cosine, in double precision, is at least ``threshold``. Returns ``key``, ``n_links`` (other
    vectors linked with it), ``component_id`` (the smallest id that links lead to, its own included) and ``kept``, true for the vector with that id.
    """
    tuning = Tuning.of(df.sparkSession)
    rows = whole_vectors(df, key, vector)
    named = rows.withColumn("class", F.when(F.exists("vector", lambda c: c != 0), F.xxhash64("vector")))
    # One row per distinct vector, as short as it came.
    kind = df.schema[vector].dataType
    classes = named.where("class is not null").groupBy("class").agg(F.count("*").alias("copies"), F.min(key).alias("id"), F.first("vector").cast(kind).alias("vector"))
    classes = stored(classes)
    length, n = longest(classes), classes.count()
    turns, found = passes(n, threshold), None
    for first in range(0, turns, TOGETHER):
        links = stored(_neighbours(classes, length, range(first, min(first + TOGETHER, turns)), threshold))
        found = links if found is None else found.unionByName(links)
    members = components(found).withColumnRenamed("node", "class").join(classes, "class")
    sizes = stored(members.groupBy(F.col("component").alias("_component")).agg(F.min("id").alias("component_id"), F.count("*").alias("holds")))
    hot = hot_from_counts(sizes.withColumnRenamed("_component", "component"), ["component"], "holds", tuning)
    members = stored(salted_join(members, sizes, [("component", "_component")], "inner", hot=hot, tuning=tuning))
    linked = members.select("class", "component_id").join(_links(members, length, threshold), "class").withColumnRenamed("class", "_class")
    known = classes.select(F.col("class").alias("_class"), "id", "copies").join(linked, "_class", "left")
    known = known.select("_class", F.coalesce("component_id", "id").alias("component_id"), F.coalesce("links", F.col("copies") - 1).alias("n_links"))
    hot = hot_from_counts(classes.select("class", "copies"), ["class"], "copies", tuning)
    out = salted_join(named.select(key, "class"), known, [("class", "_class")], "left", hot=hot, tuning=tuning)
    component = F.when(F.col("class").isNull(), F.col(key)).otherwise(F.col("component_id"))
    return out.select(key, F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"), component.alias("component_id"), F.col(key).eqNullSafe(component).alias("kept"))

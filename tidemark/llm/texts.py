"""Reading documents and running a function over whole texts, batch by batch.

Texts reach Python as UTF-8 bytes in Arrow batches. Splitting, lower-casing and
hashing bytes is several times faster than doing so on strings, and lower-casing
bytes changes A-Z only. A NULL text is an empty one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.materialize import ensure_checkpoint_dir, shuffles_freed

# Splits a text into the pieces that byte-level BPE merges within: contractions,
# words, numbers and signs with the blank before them, and runs of white space.
PRETOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def stored(df: DataFrame) -> DataFrame:
    """The rows, written once to the cluster's shared folder and read from there."""
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/corpus-rows-{uuid.uuid4().hex}"
    with shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def stored_for_now(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function like ``stored`` whose rows are removed at the end of the block. What is read from them must be stored by then."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-steps-{uuid.uuid4().hex}"
    steps = count()

    def store(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(steps)}"
        with shuffles_freed(spark):
            df.write.parquet(path)
        return spark.read.parquet(path)

    try:
        yield store
    finally:
        made = spark._jvm.org.apache.hadoop.fs.Path(folder)
        made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)


def held_out(key: str, folds: int, fold: int):
    """True for the rows kept out of training: CRC-32 of the id's text, modulo ``folds``, equals ``fold``."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def map_texts(
    docs: DataFrame, start: Callable[[], Callable[..., list[pa.Array]]], added: str, keep: tuple[str, ...] = ("doc_id",), also: tuple[str, ...] = ()
) -> DataFrame:
    """Columns ``keep`` of each document and the ``added`` ones that a function makes from its text.

    ``start`` runs once per task and returns the function, which gets a list of
    texts (and the columns ``also``, as Arrow arrays) and returns one Arrow array
    per added column. No rows move between tasks.
    """
    src = docs.select(*keep, F.col("text").cast("binary").alias("_text"), *(F.col(c).alias(f"_{c}") for c in also))
    types = {f.name: f.dataType.simpleString() for f in src.schema.fields}
    schema = ", ".join([*(f"`{c}` {types[c]}" for c in keep), added])
    names = [*keep, *(c.split()[0] for c in _columns(added))]
    n = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            if batch.num_rows:
                texts = [t or b"" for t in batch.column(n).to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns[:n], *work(texts, *batch.columns[n + 1 :])], names=names)

    return src.mapInArrow(run, schema)


def _columns(ddl: str) -> list[str]:
    """The column definitions of a DDL string (commas inside <> do not separate)."""
    out, depth = [""], 0
    for ch in ddl:
        depth += (ch == "<") - (ch == ">")
        if ch == "," and not depth:
            out.append("")
        else:
            out[-1] += ch
    return [c.strip() for c in out]

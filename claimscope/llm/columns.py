"""Adding columns that Python computes from a text column, batch by batch."""
from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

Compute = Callable[[pa.Array], Sequence[pa.Array]]


def returning_memory(results: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass on a task's results, then give the memory that the task has freed back to the system.

    A Python worker serves many tasks.  It would otherwise hold as much as the largest of
    them took, beside whatever runs on the same executor later.
    """
    yield from results
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def with_text_columns(docs: DataFrame, text: str, fields: Sequence[tuple[str, T.DataType]],
                      start: Callable[[], Compute], keep: Sequence[str] | None = None,
                      finish: Callable[[], None] = lambda: None) -> DataFrame:
    """`docs` with the columns `fields`, computed from its column `text`.

    `start()` runs once per task and returns the function that turns an Arrow
    text column into one array per field; `finish()` runs when a task has no more
    texts, to release what its Python worker would hold on to.  `keep` names the input columns to
    return (all of them by default).  A computed column replaces an input
    column of the same name.
    """
    made = {name.lower() for name, _ in fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in made]
    # A text that is returned as well is sent to Python once.
    place = next((i for i, c in enumerate(kept) if c.lower() == text.lower()), len(kept))
    read = [F.col(f"`{text}`").alias("_text_read")] if place == len(kept) else []
    source = docs.select(*[F.col(f"`{c}`") for c in kept], *read)
    schema = T.StructType(list(source.schema.fields[:len(kept)]) + [T.StructField(n, t) for n, t in fields])
    names = [f.name for f in schema.fields]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            columns = batch.columns
            yield pa.RecordBatch.from_arrays([*columns[:len(kept)], *compute(columns[place])], names=names)
        finish()

    return source.mapInArrow(lambda batches: returning_memory(run(batches)), schema)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder, such as `documents`."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))

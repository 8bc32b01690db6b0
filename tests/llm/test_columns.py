import numpy as np
import pyarrow as pa
from pyspark.sql import types as T

from claimscope.llm.columns import returning_memory, with_text_columns


def resident_mb():
    with open("/proc/self/statm") as file:
        return int(file.read().split()[1]) * 4096 / 1e6


def test_a_task_returns_the_memory_that_it_freed():
    kept = []

    def work():
        held = [np.ones(8000) for _ in range(4000)]
        # Lies behind the freed arrays, so that they do not go back by themselves.
        kept.append(np.ones(8000))
        yield pa.record_batch({"n": [len(held)]})

    before = resident_mb()
    assert [b.num_rows for b in returning_memory(work())] == [1]
    assert resident_mb() < before + 100


def test_a_text_that_is_returned_goes_to_python_once(spark):
    docs = spark.createDataFrame([(1, "one", "x"), (2, None, "y")], "id long, text string, other string")
    sized = with_text_columns(docs, "text", [("size", T.LongType())],
                              lambda: lambda column: [pa.array([len(t or "") for t in column.to_pylist()], pa.int64())])
    assert sorted(map(tuple, sized.collect())) == [(1, "one", "x", 3), (2, None, "y", 0)]
    assert "_text_read" not in sized._jdf.queryExecution().toString()

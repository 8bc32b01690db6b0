"""Picking rows of a wide table by a list of keys."""
import pytest
from pyspark.sql import functions as F

from claimscope.operators import picking


@pytest.mark.parametrize("bits", [picking.BITS, picking.PIECE])
def test_equals_joins_by_key(spark, monkeypatch, bits):
    monkeypatch.setattr(picking, "BITS", bits)
    rows = spark.range(-50, 4_000).withColumn("text", F.col("id").cast("string")).unionByName(
        spark.createDataFrame([(None, "none"), (7, "again")], "id long, text string"))
    keys = rows.where("id % 7 = 0").select("id").unionByName(spark.createDataFrame([(None,), (10**12,)], "id long"))
    for picked, how in ((picking.rows_with_keys, "left_semi"), (picking.rows_without_keys, "left_anti")):
        found, expected = picked(rows, keys, "id"), rows.join(keys, "id", how)
        assert found.columns == rows.columns
        assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_few_other_rows_are_moved(spark):
    rows, keys = spark.range(10_000), spark.range(0, 10_000, 10)
    listed, others = picking.split_by_keys(rows, keys, "id")
    assert 1000 <= listed.count() < 1100
    assert listed.count() + others.count() == 10_000

"""Results stay exact when one key holds a third of all lines.

The lines are generated for the test: one unknown order and one customer
carry a third of them.
"""
from pyspark.sql import functions as F

from claimscope.constants import UNKNOWN
from claimscope.operators import audit, skew


def hot_claims(spark, n: int = 3000):
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        rows.append(("Dano" if i % 2 else "Falta", i, "HOT" if hot else f"C{i % 97}",
                     UNKNOWN if hot else f"P{i}", float(50 + i % 7) if hot else float(i % 60),
                     f"D{i % 13}", f"B{i % 4}", "N/A", None))
    schema = ("kind string, line_id long, customer string, order_id string, quantity double, "
              "courier string, branch string, channel string, description string")
    return spark.createDataFrame(rows, schema).repartition(6)


def test_keep_first_with_a_hot_order(spark):
    claims = hot_claims(spark)
    alerts = audit.fraud_alerts(claims).where(F.col("order_id") == UNKNOWN).collect()
    by_reason = {r.reason: r for r in alerts}
    assert len(alerts) == len(by_reason)
    first_damage_hot = min(i for i in range(3000) if i % 3 == 0 and i % 2 == 1)
    assert by_reason["Volume Crítico"].line_id == first_damage_hot


def test_only_hot_keys_are_copied(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEYS", 1)
    rows = spark.range(300).select("id", F.when(F.col("id") % 3 > 0, F.lit("hot")).when(F.col("id") > 9, F.col("id").cast("string")).alias("k"))
    per_key = rows.groupBy("k").agg(F.max("id").alias("m")).where("m % 2 = 1")
    for how in ("inner", "left", "left_semi"):
        got = skew.join_spread(rows, per_key, ["k"], ["id"], how)
        want = rows.join(per_key, "k", how)
        assert got.columns == want.columns
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    copied = spark.range(1000).select(F.col("id").alias("k"), F.lit(1).alias("m"))
    seen = skew.join_spread(copied.select("k"), copied.withColumn("at", F.lit(0)), ["k"], ["k"], "right")
    assert seen.count() == 1000 + skew.SALTS - 1

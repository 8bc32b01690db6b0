"""Stored tables are kept apart by input, company and cleaning rules, and rebuilt when these change."""
import time

from pyspark.sql import functions as F

from claimscope.operators.audit import flag_courier_fanout
from claimscope.plans import store
from claimscope.plans.output import fingerprint, open_folders


def test_companies_with_a_common_beginning_stay_apart(spark, sf0001):
    for company in ("NATURA BRASIL", "NATURA BAHIA"):
        names = store.claims_table(spark, sf0001, company).where("kind = 'Falta'").select("company").distinct().collect()
        assert [r.company for r in names] == [company]


def test_changed_rules_give_another_version(monkeypatch):
    before = store.rules_version()
    monkeypatch.setattr(store, "RULES", store.RULES[:-1])
    assert store.rules_version() != before


def test_rewritten_inputs_are_noticed_quickly(spark, tmp_path):
    for i in range(3000):
        (tmp_path / f"part-{i}").write_text("a")
    (tmp_path / "month=1").mkdir()
    (tmp_path / "month=1" / "part-0").write_text("a")
    start = time.perf_counter()
    before = fingerprint(spark, [str(tmp_path)])
    assert time.perf_counter() - start < 5
    assert fingerprint(spark, [str(tmp_path)]) == before
    (tmp_path / "month=1" / "part-0").write_text("other")
    assert fingerprint(spark, [str(tmp_path)]) != before


def test_a_hot_courier_is_dealt_over_several_tasks(spark):
    lines = spark.range(4000).select(
        F.lit("Dano").alias("kind"), F.col("id").alias("line_id"), F.lit("ACME").alias("company"),
        F.lit("HOT").alias("courier"), F.concat(F.lit("c"), (F.col("id") % 50).cast("string")).alias("customer"),
        F.lit("1").alias("order_id"), F.lit("").alias("description"), F.lit(1.0).alias("quantity"),
        F.lit(None).cast("timestamp_ntz").alias("occurred_at"), F.lit("B").alias("branch"), F.lit("C").alias("category"),
        F.lit("R").alias("route"), F.lit("X").alias("channel"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        flagged = flag_courier_fanout(lines)
        assert flagged.count() == 4000
        assert flagged.select(F.spark_partition_id()).distinct().count() > 3
    finally:
        for key in settings:
            spark.conf.unset(key)


def test_lines_are_not_sorted_to_be_stored(spark, sf0001):
    lines = store.in_folder_order(store.build_claims(spark, sf0001))
    assert "Sort" not in lines._jdf.queryExecution().executedPlan().toString()
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    with open_folders(spark, 7):
        assert spark.conf.get(key) == "7"
    assert spark.conf.get(key) == before

"""Idempotent merges: batch order and repeated batches do not change the result."""
import tempfile

from claimscope.operators.access import access_counts
from claimscope.plans.store import claims_table
from claimscope.sources.tables import read_table
from claimscope.streaming import merges
from claimscope.streaming.tables import latest_snapshot, merge_snapshot, read_insert_only


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_upsert_claim_lines_any_order_and_repeats(spark, sf0001):
    claims = claims_table(spark, sf0001)
    parts = claims.randomSplit([0.3, 0.3, 0.4], seed=7)
    table = scratch() + "/claims"
    for batch in [parts[2], parts[0], parts[2], parts[1], parts[0]]:
        merges.upsert_claim_lines(spark, table, batch)
    got = read_insert_only(spark, table, claims.schema)
    want = claims.dropDuplicates(["kind", "line_id"])
    assert got.count() == want.count() == claims.select("kind", "line_id").distinct().count()
    assert got.exceptAll(want).count() == 0


def test_access_counter_sessions_split_across_batches(spark, sf0001):
    log = read_table(spark, sf0001, "access_log")
    state = scratch()
    batches = log.randomSplit([1.0, 1.0, 1.0], seed=3)
    for b in [batches[1], batches[0], batches[1], batches[2]]:
        merges.merge_access_batch(spark, state, b)
    got = {r.user_name: r.sessions for r in merges.access_counter(spark, state).collect()}
    want = {r.user_name: r.sessions for r in access_counts(log).collect()}
    assert got == want


def test_export_never_overwrites_a_given_folder(spark):
    import pytest
    from pyspark.errors import AnalysisException
    from claimscope.operators.reports import export_reports
    out = scratch()
    df = spark.createDataFrame([(1,)], "x int")
    listing = {r.report: r.rows for r in export_reports(spark, {"one": df}, out).collect()}
    assert listing == {"one": 1}
    with pytest.raises(AnalysisException):
        export_reports(spark, {"one": df.union(df)}, out)
    assert spark.read.parquet(out + "/one").count() == 1


def test_snapshot_updates_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    table = scratch() + "/totals"
    for start in (0, 5):
        computed.value = 0
        merge_snapshot(spark, table, spark.range(start, start + 10).mapInArrow(count, "id long"), ["id"])
        assert computed.value == 10
    assert sorted(r.id for r in latest_snapshot(spark, table, "id long").collect()) == list(range(15))

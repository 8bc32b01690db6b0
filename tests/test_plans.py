"""Physical plans: no Python in query plans, filters reach the scan, results survive repartitioning."""
import datetime as dt

from pyspark.sql import functions as F

from claimscope.functions import parse_claim_date
from claimscope.operators import audit, filters, summary
from claimscope.plans import jobs
from claimscope.plans.store import build_claims, claims_table, in_folder_order


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_query_plans(spark, sf0001):
    for job in (jobs.fraud_alerts, jobs.route_offenders, jobs.branch_trend_rollup, jobs.courier_leaderboard,
                jobs.parse_claim_date_job, jobs.validate_claim_feeds):
        text = plan(job(spark, sf0001))
        assert "Python" not in text and "ArrowEval" not in text and "MapInPandas" not in text


def exchanged(df) -> list[str]:
    """The columns that enter each exchange of a plan."""
    text = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return [part.split("\n")[1] for part in text.split("\n\n") if part.lstrip().startswith("(") and "Exchange" in part.split("\n")[0]]


def test_descriptions_stay_with_their_lines(spark, sf0001):
    claims = claims_table(spark, sf0001)
    moved = exchanged(jobs.alert_summary(spark, sf0001))
    assert len(moved) > 3 and not any("description" in columns for columns in moved)
    # The alert list moves them once, to the alerts that were found without them.
    assert sum("description" in columns for columns in exchanged(audit.fraud_alerts(claims))) == 1
    text = plan(audit.first_line_per_order(claims))
    assert "HashAggregate" in text and "SortAggregate" not in text and "Sort [" not in text


def test_date_filter_reaches_parquet_scan(spark, sf0001):
    spec = filters.FilterSpec(start_date=dt.date(2025, 3, 1), end_date=dt.date(2025, 3, 31), branch="CD Aramis")
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    text = plan(summary.overview_kpis(jobs.apply_filters(spark, sf0001, spec)))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = text.split("PushedFilters: [")[1].split("]")[0]
    assert "GreaterThanOrEqual(occurred_at,2025-03-01" in pushed and "LessThan(occurred_at,2025-04-01" in pushed
    assert "ReadSchema: struct<branch:string,quantity:double,occurred_at:timestamp_ntz>" in text


def test_days_choose_the_months_that_are_read(spark, sf0001):
    everything = claims_table(spark, sf0001)
    days = dt.date(2025, 5, 2), dt.date(2025, 7, 30)
    found = jobs.filter_date_range(spark, sf0001, *days)
    assert "claim_month" in plan(found).split("PartitionFilters: [")[1].split("]")[0]
    assert {name.split("claim_month=")[1][:7] for name in _scanned(found)} == {"2025-05", "2025-07"}
    assert found.count() == everything.where("occurred_at >= '2025-05-02' and occurred_at < '2025-07-31'").count() > 0
    # Undated lines and every month are there without days, in few files.
    assert everything.where("occurred_at is null").count() > 0
    assert len(everything.inputFiles()) <= 2 * 20


def _scanned(df) -> list[str]:
    """The files that a query reads, after pruning."""
    return [r[0] for r in df.select(F.input_file_name()).distinct().collect()]


def test_kind_filter_prunes_partitions(spark, sf0001):
    claims = claims_table(spark, sf0001)
    text = plan(summary.volume_by_branch(claims, "Dano"))
    assert "PartitionFilters: [isnotnull(kind" in text


def test_claims_are_stored_without_a_shuffle(spark, sf0001):
    assert "Exchange" not in plan(in_folder_order(build_claims(spark, sf0001)))


def test_a_date_is_stripped_twice_at_most(spark):
    text = plan(spark.range(1).select(parse_claim_date(F.col("id").cast("string"))))
    assert 0 < text.count("trim(") <= 2


def test_fanout_sketches_can_leave_memory(spark, sf0001):
    # Object aggregates sort their rows once they hold many groups.
    assert "ObjectHashAggregate" in plan(jobs.approx_courier_fanout(spark, sf0001))


def test_raw_lines_are_read_once(spark, sf0001):
    # The sums and counts are kept, so the plans of what follows read no feed.
    assert "FileScan" not in plan(jobs.late_claim_forecast(spark, sf0001))
    assert "FileScan" not in plan(jobs.claim_aging(spark, sf0001))

"""Plan shape: equi-joins only, no Python in the hot path, hot keys split by adaptive execution."""

from __future__ import annotations

import pytest

from concord import jobs
from concord.plans import rules
from concord.sources.catalog import load_sources

PLAN_JOBS = ["churned_still_billed", "trial_but_paid", "identity_fracture", "refunded_still_marketed",
             "orphan_by_marker", "orphan_by_absence", "trial_with_active_subscription", "orphan_alias_aware",
             "violation_fingerprint", "monetary_impact", "rule_summary", "sample_per_rule", "draft_actions",
             "impact_by_rule", "customer_360", "email_link_pairs", "key_overlap", "profile_columns",
             "distinct_count", "email_quality_report", "duplicate_records_report", "action_state",
             "parse_responses", "backfill_parameters"]
FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_nested_loops_or_python(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert not [f for f in FORBIDDEN if f in plan]


def test_scans_read_only_needed_columns(spark, sf_small):
    df = rules.churned_still_billed(load_sources(spark, sf_small))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "synced_at" not in plan and "currency" not in plan


def test_hot_email_key_is_split(spark, sf_small):
    """One email on a third of both sides: the join's hot partition is split into several tasks."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        # Made-up contacts and customers: every third row shares one inbox.
        n = 3000
        contacts = spark.range(n).selectExpr(
            "concat('con_', id) AS id", "concat('acc_', id % 50) AS account_id", "'F' AS first_name",
            "'L' AS last_name",
            "CASE WHEN id % 3 = 0 THEN 'shared@inbox.example.com' ELSE concat('u', id, '@x.example.com') END AS email",
            "'[seed:C] status=Churned' AS description")
        accounts = spark.range(50).selectExpr("concat('acc_', id) AS id", "'A' AS name", "NULL AS type",
                                              "'[seed:A]' AS description", "'Active' AS status")
        customers = spark.range(n).selectExpr(
            "concat('cus_', id) AS id",
            "CASE WHEN id % 3 = 0 THEN 'SHARED@inbox.example.com' ELSE concat('u', id, '@x.example.com') END AS email",
            "timestamp'2025-01-01 00:00:00' AS created")
        history = spark.range(n).selectExpr("concat('sub_', id) AS id", "concat('cus_', id) AS customer_id",
                                            "'active' AS status", "'send_invoice' AS billing", "true AS is_current")
        invoices = spark.range(n).selectExpr("concat('in_', id) AS id", "concat('cus_', id) AS customer_id",
                                             "concat('sub_', id) AS subscription_id", "'paid' AS status",
                                             "CAST(100 AS BIGINT) AS total",
                                             "timestamp'2025-02-01 00:00:00' AS created")
        src = {"crm_contact": contacts, "crm_account": accounts, "billing_customer": customers,
               "billing_subscription_history": history, "billing_invoice": invoices}
        out = rules.churned_still_billed(src)
        assert out.count() == (n // 3) ** 2 + (n - n // 3)
        sc = spark.sparkContext
        sc.setJobGroup("hot-key", "hot key split")
        out.write.format("noop").mode("overwrite").save()
        sc.setJobGroup("", "")
        tracker = sc.statusTracker()
        tasks = [tracker.getStageInfo(s).numTasks for j in tracker.getJobIdsForGroup("hot-key")
                 for s in tracker.getJobInfo(j).stageIds if tracker.getStageInfo(s) is not None]
        # The join stage runs more tasks than shuffle partitions: the hot partition was split.
        assert max(tasks) > 8
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_rule_filters_reach_the_scan(spark, sf_small):
    plan = rules.churned_still_billed(load_sources(spark, sf_small))._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(description,status=Churned)" in plan
    assert "StringContains(description,[seed:)" in plan
    assert "EqualTo(is_current,true)" in plan

"""Hand-built edge cases: profile boundaries, clean reports, approval validation."""

from __future__ import annotations

from concord.plans.reconcile import ENVELOPE_SCHEMA
from concord.session import run_folder
from concord.sources.stores import ViolationStore
from concord.operators import profiling as prof
from concord.plans import approvals as appr
from concord.plans import reconcile as rc
from concord.sources.catalog import SOURCE_TABLES, landing_schema


def _profile(spark, rows, k=20, cap=50):
    df = spark.createDataFrame([(v,) for v in rows], "c string")
    out = prof.profile_long(prof.long_format(df, "t"), cap, k).collect()
    return sorted(out, key=lambda r: r.value_rank or 0)


def test_fifty_values_are_not_high_and_fifty_one_are(spark):
    fifty = _profile(spark, [f"v{i:02d}" for i in range(50)])
    assert not fifty[0].is_high and fifty[0].cardinality == 50 and len(fifty) == 20
    fifty_one = _profile(spark, [f"v{i:02d}" for i in range(51)])
    assert len(fifty_one) == 1 and fifty_one[0].is_high and fifty_one[0].cardinality is None
    assert fifty_one[0].value is None and fifty_one[0].value_rank is None


def test_null_counts_as_value_but_not_in_cardinality(spark):
    rows = _profile(spark, [f"v{i:02d}" for i in range(50)] + [None, None])
    assert not rows[0].is_high and rows[0].cardinality == 50
    assert (rows[0].value, rows[0].value_count) == (None, 2)
    all_null = _profile(spark, [None, None, None])
    assert [(r.cardinality, r.is_high, r.value_rank, r.value, r.value_count) for r in all_null] == [
        (0, False, 1, None, 3)]


def test_tie_at_rank_twenty_breaks_by_value(spark):
    rows = _profile(spark, ["a"] * 3 + [f"t{i:02d}" for i in range(25)])
    assert [r.value for r in rows] == ["a"] + [f"t{i:02d}" for i in range(19)]


def test_no_rows_gives_no_profile(spark):
    empty = spark.createDataFrame([], "c string")
    assert prof.profile_long(prof.long_format(empty, "t")).count() == 0


def _empty_sources(spark):
    return {t: spark.createDataFrame([], landing_schema(t)) for t in SOURCE_TABLES}


def test_clean_rules_still_reported(spark):
    env = rc.reconcile(spark, _empty_sources(spark))
    summary = rc.rule_summary(spark, env).collect()
    assert [(r.rule_id, r.violation_count, r.sampled_count) for r in summary] == [
        (f"D{i}", 0, 0) for i in range(1, 6)]
    totals = rc.report_totals(rc.rule_summary(spark, env)).collect()
    assert [tuple(t) for t in totals] == [(0, 5)]
    report = rc.nested_report(spark, env, 3).collect()
    assert [r.samples for r in report] == [[]] * 5
    impact = {r.rule_id: (r.priced_count, r.total_impact_cents) for r in rc.impact_by_rule(spark, env).collect()}
    assert impact == {f"D{i}": (0, None) for i in range(1, 6)}


def test_resolution_order_unknown_before_bad_index(spark):
    schema = rc.ENVELOPE_SCHEMA
    env = spark.createDataFrame([("c", "D2", "high", "abc", "{}", None, [])], schema)
    reqs = spark.createDataFrame(
        [("r1", "c", "abc", -1), ("r2", "c", "abc", 1), ("r3", "c", "abc", 2), ("r4", "c", "zzz", 99)],
        "request_id string, company_id string, violation_id string, action_idx int")
    got = {r.request_id: (r.resolution, r.rule_id) for r in appr.resolve_approvals(spark, reqs, env).collect()}
    assert got == {"r1": ("bad_index", "D2"), "r2": ("ok", "D2"), "r3": ("bad_index", "D2"),
                   "r4": ("unknown_violation", None)}


def test_company_codes_stay_apart_and_another_companys_request_is_unknown(spark):
    # Made-up violations of two companies whose codes are equal as numbers.
    actions = [(0, "stripe", "cancel_subscription", "{}", "d")]
    env = spark.createDataFrame([("0042", "D1", "critical", "v1", "{}", 1, actions), ("42", "D1", "critical", "v2", "{}", 2, actions)],
                                ENVELOPE_SCHEMA)
    store = ViolationStore(spark, run_folder(spark, "store"))
    store.write_run(env, 1)
    assert {(r.company_id, r.violation_id) for r in store.latest().collect()} == {("0042", "v1"), ("42", "v2")}
    asked = spark.createDataFrame([("v1",), ("v1",), ("v2",), ("none",)], "violation_id string")
    assert [(r.violation_id, r.run_no) for r in store.lookup("0042", asked).collect()] == [("v1", 1)]
    reqs = spark.createDataFrame([("a", "0042", "v1", 0), ("b", "42", "v1", 0)],
                                 "request_id string, company_id string, violation_id string, action_idx int")
    got = {r.request_id: r.resolution for r in appr.resolve_approvals(spark, reqs, env).collect()}
    assert got == {"a": "ok", "b": "unknown_violation"}

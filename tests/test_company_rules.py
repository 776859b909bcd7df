"""A company's own query rules run beside the catalog rules and are treated like them."""

from __future__ import annotations

from collections import Counter

import pytest

from concord import jobs
from concord.plans import approvals as appr
from concord.plans import reconcile as rc
from concord.plans.catalog import CATALOG
from concord.plans.company_rules import EXAMPLE_RULES, query_rule
from concord.sources.catalog import load_sources


def test_own_rules_leave_catalog_rows_alone(spark, sf_mid):
    rows = jobs.company_rules_run(spark, sf_mid).collect()
    catalog_rows = rc.reconcile(spark, load_sources(spark, sf_mid)).collect()
    assert Counter(map(str, (r for r in rows if r.rule_id < "X"))) == Counter(map(str, catalog_rows))
    own = Counter(r.rule_id for r in rows if r.rule_id >= "X")
    assert own == {"X1": jobs.orphan_by_absence(spark, sf_mid).count(),
                   "X2": jobs.trial_with_active_subscription(spark, sf_mid).count()}
    for r in rows:
        if r.rule_id >= "X":
            assert r.impact_cents is None and len(r.actions) == (r.rule_id == "X1")


def test_own_rules_give_the_rows_of_the_built_in_checks(spark, sf_mid):
    src = load_sources(spark, sf_mid)
    for rule, job in zip(EXAMPLE_RULES, (jobs.orphan_by_absence, jobs.trial_with_active_subscription)):
        built_in = job(spark, sf_mid)
        rows = rule.build(src).drop("impact_cents")
        assert rows.dtypes == built_in.dtypes
        assert Counter(rows.collect()) == Counter(built_in.collect())


def test_own_violations_can_be_approved(spark, sf_small):
    catalog = (*CATALOG, query_rule("Q", "Every account", "low", "SELECT id AS stripe_customer_id, name AS email FROM crm_account",
                                    EXAMPLE_RULES[0].actions))
    env = rc.reconcile(spark, load_sources(spark, sf_small), ["Q"], "demo", catalog)
    requests = env.select("violation_id").limit(1).selectExpr("'r' AS request_id", "'demo' AS company_id", "violation_id",
                                                              "0 AS action_idx")
    routed = appr.route_actions(spark, appr.resolve_approvals(spark, requests, env, catalog), env).collect()
    assert [(r.rule_id, r.action_type) for r in routed] == [("Q", "create_account_from_stripe_customer")]
    assert {r.rule_id: r.violation_count for r in rc.rule_summary(spark, env, catalog=catalog).collect()}["Q"] == env.count()


def test_rule_may_not_return_columns_of_the_envelope(spark, sf_small):
    rule = query_rule("Q", "Clash", "low", "SELECT id AS rule_id FROM crm_account")
    with pytest.raises(ValueError, match="rule_id"):
        rule.build(load_sources(spark, sf_small))

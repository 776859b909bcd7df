"""Catalog and extra rules against their reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from concord import jobs
from tests.conftest import  spark_rows

RULE_JOBS = {
    "churned_still_billed": jobs.churned_still_billed,
    "trial_but_paid": jobs.trial_but_paid,
    "identity_fracture": jobs.identity_fracture,
    "refunded_still_marketed": jobs.refunded_still_marketed,
    "orphan_by_marker": jobs.orphan_by_marker,
    "orphan_by_absence": jobs.orphan_by_absence,
    "trial_with_active_subscription": jobs.trial_with_active_subscription,
    "orphan_alias_aware": jobs.orphan_alias_aware,
}


def test_sql_rule_equals_dataframe_rule(spark, sf_mid):
    assert spark_rows(jobs.sql_rule(spark, sf_mid)) == spark_rows(jobs.orphan_by_absence(spark, sf_mid))


def test_alias_aware_laws(spark, sf_mid):
    from concord.sources.catalog import load_sources
    from concord.plans import rules

    src = load_sources(spark, sf_mid)
    absence = set(spark_rows(rules.orphan_by_absence(src)))
    aware = set(spark_rows(rules.orphan_alias_aware(src)))
    assert aware <= absence and aware != absence
    no_marketing = src.replace(marketing_contact=src["marketing_contact"].limit(0))
    assert set(spark_rows(rules.orphan_alias_aware(no_marketing))) == absence


def test_fracture_ignores_name_case(spark, sf_mid):
    import pyspark.sql.functions as F

    from concord.sources.catalog import load_sources
    from concord.plans import rules

    src = load_sources(spark, sf_mid)

    def swap(c):
        return F.translate(c, "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ",
                           "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")

    swapped = src.replace(
        crm_contact=src["crm_contact"].withColumn("first_name", swap(F.col("first_name")))
        .withColumn("last_name", F.upper("last_name")),
        marketing_contact=src["marketing_contact"].withColumn("property_lastname", swap(F.col("property_lastname"))))

    def pairs(s):
        return {(r.salesforce_contact_id, r.hubspot_contact_id) for r in rules.identity_fracture(s).collect()}

    assert pairs(swapped) == pairs(src) and pairs(src)

"""Rules that a company writes itself: a query over the source tables and what to do about its rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.plans.catalog import RULES_BY_ID, SEVERITIES, ActionTemplate, Rule
from concord.plans.rules import sql_rule

# Columns that the envelope adds to a rule's rows.
_RESERVED = {"rule_id", "violation_id", "evidence_json", "impact_cents"}


def query_rule(id: str, name: str, severity: str, sql: str, actions: tuple[ActionTemplate, ...] = (),
               description: str = "") -> Rule:
    """A rule whose violations are the rows of a Spark SQL query; they carry no price.

    It goes wherever catalog rules go: give ``(*CATALOG, query_rule(...))`` as the catalog.
    """
    if severity not in SEVERITIES:
        raise ValueError(f"severity must be one of {', '.join(SEVERITIES)}")

    def build(src: Mapping[str, DataFrame]) -> DataFrame:
        rows = sql_rule(SparkSession.active(), src, sql)
        if taken := _RESERVED & {c.lower() for c in rows.columns}:
            raise ValueError(f"rule {id} may not return columns named {', '.join(sorted(taken))}")
        return rows.withColumn("impact_cents", F.lit(None).cast("bigint"))

    return Rule(id=id, name=name, severity=severity, description=description, columns=(), build=build,
                explanation=description, actions=actions)


ORPHANS_SQL = """
WITH orphan AS (
  SELECT b.email, b.id, b.created
  FROM billing_customer b LEFT ANTI JOIN crm_contact c ON lower(c.email) = lower(b.email)
  WHERE b.email LIKE '%.example.com'),
paid AS (
  SELECT customer_id, count(DISTINCT id) AS invoices
  FROM billing_invoice
  WHERE status = 'paid' AND customer_id IN (SELECT id FROM orphan)
  GROUP BY customer_id)
SELECT o.email, o.id AS stripe_customer_id, o.created AS stripe_customer_created,
       coalesce(p.invoices, 0) AS paid_invoice_count
FROM orphan o LEFT JOIN paid p ON p.customer_id = o.id
"""

TRIALS_SQL = """
WITH trial AS (
  SELECT c.email, c.description, s.status, s.id AS subscription_id
  FROM crm_contact c
  JOIN billing_customer b ON lower(b.email) = lower(c.email)
  JOIN billing_subscription_history s ON s.customer_id = b.id
  WHERE c.description LIKE '%status=Trial%' AND s.is_current AND s.status = 'active'),
invoice AS (
  SELECT subscription_id, id, max(total) AS total
  FROM billing_invoice
  WHERE subscription_id IN (SELECT subscription_id FROM trial)
  GROUP BY subscription_id, id)
SELECT t.email AS contact_email, t.description AS sf_status_note, t.status AS stripe_subscription_status,
       i.total AS last_stripe_invoice_total
FROM trial t LEFT JOIN invoice i ON i.subscription_id = t.subscription_id
"""

# Two checks that the catalog lacks, as a company might add them.
EXAMPLE_RULES = (
    query_rule("X1", "Billing customer unknown to the CRM", "critical", ORPHANS_SQL, RULES_BY_ID["D5"].actions,
               "No CRM contact has the billing customer's email."),
    query_rule("X2", "Trial with an active subscription", "high", TRIALS_SQL,
               description="The CRM calls the contact a trial, whether or not an invoice has been paid."),
)

"""People whose billing runs under another email than the CRM knows, and what the rules miss because of it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.functions.text import email_key
from concord.plans import rules

Tables = Mapping[str, DataFrame]
_PAIR = ["salesforce_contact_id", "stripe_customer_id"]


def alias_links(src: Tables) -> DataFrame:
    """``(salesforce_contact_id, contact_email, _alias)``: CRM contacts and the keys of their other emails in marketing."""
    return rules.identity_fracture(src).select(
        "salesforce_contact_id", F.col("sf_email").alias("contact_email"), email_key(F.col("hubspot_email")).alias("_alias")).distinct()


def billing_under_alias(src: Tables, links: DataFrame) -> DataFrame:
    """Contacts and the customers billed under their other emails, with each subscription that breaks D1 or D2 unnoticed.

    ``links`` is what ``alias_links`` returns, best as a written table, as it is
    read three times.  The rules run as they are, with the contact's other email
    in place of its own.  A pair that breaks neither has one row without a rule.
    """
    def aliased(contacts: DataFrame) -> DataFrame:
        keys = links.select("salesforce_contact_id", "_alias")
        return contacts.drop("_ek").join(keys, "salesforce_contact_id").withColumnRenamed("_alias", "_ek")

    broken = rules.billed_as(src, aliased(rules.churned_contacts(src))).select(
        *_PAIR, F.lit("D1").alias("rule_id"), "stripe_subscription_id", F.col("recent_invoice_total_cents").alias("impact_cents"))
    broken = broken.unionByName(rules.paid_as(src, aliased(rules.trial_contacts(src))).select(
        *_PAIR, F.lit("D2").alias("rule_id"), "stripe_subscription_id", F.col("last_paid_invoice_total_cents").alias("impact_cents")))
    customers = src["billing_customer"].select(F.col("id").alias("stripe_customer_id"), F.col("email").alias("billing_email"))
    pairs = (links.join(customers, links["_alias"] == email_key(F.col("billing_email")))
             .select(*_PAIR, "contact_email", "billing_email").distinct())
    paid = rules.customer_paid(src, pairs).select(F.col("customer_id").alias("stripe_customer_id"), "paid_total_cents")
    return (pairs.join(broken.distinct(), _PAIR, "left").join(paid, "stripe_customer_id", "left")
            .select("salesforce_contact_id", "contact_email", "stripe_customer_id", "billing_email",
                    F.coalesce("paid_total_cents", F.lit(0)).cast("bigint").alias("paid_total_cents"),
                    "rule_id", "stripe_subscription_id", F.col("impact_cents").cast("bigint")))

"""Reconciliation rules: each returns the rows where two systems disagree.

Rules take a mapping of source tables (``crm_account`` ... ``marketing_contact``)
and return a DataFrame with the rule's evidence columns.  Status lists,
patterns and markers are arguments whose defaults are the catalog's values.
Emails link systems when equal after lower-casing, with no trimming; NULL
emails never link.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.functions.text import email_domain, email_key
from concord.operators.relational import (
    current_rows,
    invoice_facts_per_subscription,
    paid_invoices_per_customer,
    with_email_key,
)

Tables = Mapping[str, DataFrame]

CHURNED_COLUMNS = ["account_name", "contact_email", "stripe_subscription_status", "stripe_subscription_id",
                   "stripe_customer_id", "salesforce_account_id", "stripe_billing_mode",
                   "recent_invoice_total_cents", "recent_invoice_created_at"]
TRIAL_PAID_COLUMNS = ["contact_email", "sf_status_note", "salesforce_contact_id", "stripe_subscription_status",
                      "stripe_subscription_id", "last_paid_invoice_total_cents", "last_paid_invoice_id",
                      "last_paid_invoice_created_at"]
FRACTURE_COLUMNS = ["first_name", "last_name", "sf_email", "salesforce_contact_id", "hubspot_email",
                    "hubspot_contact_id"]
REFUND_COLUMNS = ["property_email", "property_tk_current_sequence", "hubspot_contact_id", "stripe_customer_id",
                  "stripe_charge_id", "stripe_refund_id", "refund_created_at"]
MARKER_COLUMNS = ["email", "stripe_customer_id", "property_tk_seed_id", "hubspot_contact_id", "paid_invoice_count"]
ABSENCE_COLUMNS = ["email", "stripe_customer_id", "stripe_customer_created", "paid_invoice_count"]
LOOSE_TRIAL_COLUMNS = ["contact_email", "sf_status_note", "stripe_subscription_status", "last_stripe_invoice_total"]

# Subscription states that still bill a customer.
LIVE_STATUSES = ("active", "trialing", "past_due")
# Marketing sequences that address a new or trialling customer.
ONBOARDING_SEQUENCES = ("Paying Customer Onboarding", "Engaged Trial")


def with_invoice_facts(src: Tables, kept: Callable[[DataFrame, str], DataFrame]) -> dict[str, DataFrame]:
    """``src`` with what rules ask about all invoices, for several rules or runs over the same invoices.

    ``kept`` writes a table under a name and reads it back.
    """
    invoices = src["billing_invoice"]
    return {**src, "subscription_facts": kept(invoice_facts_per_subscription(invoices, with_count=False), "subscription_facts"),
            "customer_paid": kept(paid_invoices_per_customer(invoices), "customer_paid")}


def subscription_facts(src: Tables, subscriptions: DataFrame) -> DataFrame:
    """Newest and newest paid invoice of (at least) each id in ``stripe_subscription_id`` of ``subscriptions``.

    Unless ``src`` holds these facts, other invoices are left out before anything
    is grouped, so the work follows the subscriptions in question, not the largest table.
    """
    if "subscription_facts" in src:
        return src["subscription_facts"]
    wanted = subscriptions.select(F.col("stripe_subscription_id").alias("subscription_id"))
    invoices = src["billing_invoice"].join(wanted, "subscription_id", "left_semi")
    return invoice_facts_per_subscription(invoices, with_count=False)


def customer_paid(src: Tables, customers: DataFrame) -> DataFrame:
    """Paid invoice count and total of (at least) each id in ``stripe_customer_id`` of ``customers``."""
    if "customer_paid" in src:
        return src["customer_paid"]
    wanted = customers.select(F.col("stripe_customer_id").alias("customer_id"))
    return paid_invoices_per_customer(src["billing_invoice"].join(wanted, "customer_id", "left_semi"))


def _customers(src: Tables) -> DataFrame:
    return with_email_key(src["billing_customer"], "email").select(
        F.col("id").alias("stripe_customer_id"), "_ek")


def _current_subscriptions(src: Tables, statuses: Sequence[str]) -> DataFrame:
    return (current_rows(src["billing_subscription_history"])
            .where(F.col("status").isin(list(statuses)))
            .select(F.col("id").alias("stripe_subscription_id"),
                    F.col("customer_id").alias("stripe_customer_id"),
                    F.col("status").alias("stripe_subscription_status"),
                    F.col("billing").alias("stripe_billing_mode")))


def churned_contacts(src: Tables, account_tag: str | None = "[seed:", status_marker: str = "status=Churned") -> DataFrame:
    """CRM contacts marked as churned, with their account and ``_ek``, the key of their email."""
    accounts = src["crm_account"]
    if account_tag is not None:
        accounts = accounts.where(F.col("description").contains(account_tag))
    accounts = accounts.select(F.col("id").alias("salesforce_account_id"), F.col("name").alias("account_name"))
    contacts = (with_email_key(src["crm_contact"], "email")
                .where(F.col("description").contains(status_marker))
                .select(F.col("account_id").alias("salesforce_account_id"), F.col("id").alias("salesforce_contact_id"),
                        F.col("email").alias("contact_email"), "_ek"))
    return contacts.join(accounts, "salesforce_account_id")


def subscribed_as(src: Tables, contacts: DataFrame, statuses: Sequence[str]) -> DataFrame:
    """``contacts`` with each current subscription under their ``_ek`` that is in one of ``statuses``."""
    return contacts.join(_customers(src), "_ek").join(_current_subscriptions(src, statuses), "stripe_customer_id")


def churned_subscriptions(src: Tables) -> DataFrame:
    """The subscriptions whose invoices ``churned_still_billed`` reports."""
    return subscribed_as(src, churned_contacts(src), LIVE_STATUSES)


def trial_subscriptions(src: Tables) -> DataFrame:
    """The subscriptions whose invoices ``trial_but_paid`` looks at."""
    return subscribed_as(src, trial_contacts(src), ["active"])


def billed_as(src: Tables, contacts: DataFrame, live_statuses: Sequence[str] = LIVE_STATUSES) -> DataFrame:
    """``contacts`` with each live current subscription under their ``_ek``, and its newest invoice if it has one."""
    billed = subscribed_as(src, contacts, live_statuses)
    latest = subscription_facts(src, billed).select(
        F.col("subscription_id").alias("stripe_subscription_id"),
        F.col("latest.total").alias("recent_invoice_total_cents"),
        F.col("latest.created").alias("recent_invoice_created_at"))
    return billed.join(latest, "stripe_subscription_id", "left")


def churned_still_billed(src: Tables, account_tag: str | None = "[seed:",
                         status_marker: str = "status=Churned",
                         live_statuses: Sequence[str] = LIVE_STATUSES) -> DataFrame:
    """Churned CRM contacts whose billing customer still has a live current subscription.

    One row per (contact, customer, current subscription row), with the
    subscription's newest invoice of any status when it has one.  The
    account tag test can be turned off with ``account_tag=None``.
    """
    return billed_as(src, churned_contacts(src, account_tag, status_marker), live_statuses).select(CHURNED_COLUMNS)


def trial_contacts(src: Tables, status_marker: str = "status=Trial") -> DataFrame:
    """CRM contacts marked as trials, with ``_ek``, the key of their email."""
    return (with_email_key(src["crm_contact"], "email")
            .where(F.col("description").contains(status_marker))
            .select(F.col("email").alias("contact_email"), F.col("description").alias("sf_status_note"),
                    F.col("id").alias("salesforce_contact_id"), "_ek"))


def paid_as(src: Tables, contacts: DataFrame, status: str = "active") -> DataFrame:
    """``contacts`` with each current subscription under their ``_ek`` that has a paid invoice, and the newest of these."""
    billed = subscribed_as(src, contacts, [status])
    paid = (subscription_facts(src, billed)
            .where(F.col("latest_paid").isNotNull())
            .select(F.col("subscription_id").alias("stripe_subscription_id"),
                    F.col("latest_paid.total").alias("last_paid_invoice_total_cents"),
                    F.col("latest_paid.id").alias("last_paid_invoice_id"),
                    F.col("latest_paid.created").alias("last_paid_invoice_created_at")))
    return billed.join(paid, "stripe_subscription_id")


def trial_but_paid(src: Tables, status_marker: str = "status=Trial", status: str = "active") -> DataFrame:
    """CRM contacts still marked Trial whose active subscription has a paid invoice.

    Reports the subscription's newest paid invoice, even when a newer unpaid
    invoice exists.
    """
    return paid_as(src, trial_contacts(src, status_marker), status).select(TRIAL_PAID_COLUMNS)


def _match_keys_crm(contacts: DataFrame) -> DataFrame:
    return contacts.select(
        "first_name", "last_name", F.col("email").alias("sf_email"), F.col("id").alias("salesforce_contact_id"),
        F.lower("first_name").alias("_fk"), F.lower("last_name").alias("_lk"),
        email_key(F.col("email")).alias("_ek"), email_domain(F.col("email")).alias("_dom"))


def _match_keys_marketing(contacts: DataFrame) -> DataFrame:
    return contacts.select(
        F.col("property_email").alias("hubspot_email"), F.col("id").alias("hubspot_contact_id"),
        F.lower("property_firstname").alias("_fk"), F.lower("property_lastname").alias("_lk"),
        email_key(F.col("property_email")).alias("_ek"), email_domain(F.col("property_email")).alias("_dom"))


def identity_fracture(src: Tables) -> DataFrame:
    """The same person in CRM and marketing under two addresses of one domain.

    Names match without case, emails differ without case and domains are
    equal as stored.  The domain is part of the join key, so a common name
    only pairs records within one domain.
    """
    keys = ["_fk", "_lk", "_dom"]
    crm = _match_keys_crm(src["crm_contact"]).dropna(subset=keys + ["_ek"])
    mkt = _match_keys_marketing(src["marketing_contact"]).dropna(subset=keys + ["_ek"]).dropDuplicates()
    pairs = crm.join(mkt.withColumnRenamed("_ek", "_mek"), keys).where(F.col("_ek") != F.col("_mek"))
    return pairs.select(FRACTURE_COLUMNS)


def sequenced_contacts(src: Tables, sequences: Sequence[str] = ONBOARDING_SEQUENCES) -> DataFrame:
    """Marketing contacts in one of ``sequences``, with ``_ek``, the key of their email."""
    return (with_email_key(src["marketing_contact"], "property_email")
            .where(F.col("property_tk_current_sequence").isin(list(sequences)))
            .select("property_email", "property_tk_current_sequence",
                    F.col("id").alias("hubspot_contact_id"), "_ek")
            .dropDuplicates())


def refunded_still_marketed(src: Tables, sequences: Sequence[str] = ONBOARDING_SEQUENCES,
                            refund_status: str = "succeeded") -> DataFrame:
    """Marketing contacts still in an onboarding or trial sequence after a succeeded refund."""
    refunds = (src["billing_refund"].where(F.col("status") == refund_status)
               .select(F.col("id").alias("stripe_refund_id"), F.col("charge_id").alias("stripe_charge_id"),
                       F.col("created").alias("refund_created_at")))
    charges = src["billing_charge"].select(F.col("id").alias("stripe_charge_id"),
                                           F.col("customer_id").alias("stripe_customer_id"))
    rows = (refunds.join(charges, "stripe_charge_id")
            .join(_customers(src), "stripe_customer_id")
            .join(sequenced_contacts(src, sequences), "_ek"))
    return rows.select(REFUND_COLUMNS)


def marked_contacts(src: Tables, marker: str = "D005") -> DataFrame:
    """Marketing contacts that carry ``marker``, with ``_ek``, the key of their email."""
    return (with_email_key(src["marketing_contact"], "property_email")
            .where(F.col("property_tk_seed_id") == marker)
            .select("property_tk_seed_id", F.col("id").alias("hubspot_contact_id"), "_ek")
            .dropDuplicates())


def marked_customers(src: Tables, marker: str = "D005") -> DataFrame:
    """Billing customers whose marketing contact carries ``marker``."""
    customers = with_email_key(src["billing_customer"], "email").select(
        "email", F.col("id").alias("stripe_customer_id"), "_ek")
    return customers.join(marked_contacts(src, marker), "_ek")


def orphan_by_marker_priced(src: Tables, marker: str = "D005") -> DataFrame:
    """``orphan_by_marker`` rows plus ``paid_total_cents``, the money at stake."""
    marked = marked_customers(src, marker)
    paid = customer_paid(src, marked).withColumnRenamed("customer_id", "stripe_customer_id")
    rows = (marked.join(paid, "stripe_customer_id", "left")
            .fillna(0, subset=["paid_invoice_count", "paid_total_cents"]))
    return rows.select(*MARKER_COLUMNS, "paid_total_cents")


def orphan_by_marker(src: Tables, marker: str = "D005") -> DataFrame:
    """Billing customers whose marketing contact carries ``marker``, with their paid-invoice count.

    The CRM is not read: the marker is what names the customer as orphaned.
    """
    return orphan_by_marker_priced(src, marker).select(MARKER_COLUMNS)


def orphan_by_absence(src: Tables, email_like: str = "%.example.com") -> DataFrame:
    """Billing customers whose email fits ``email_like`` and that no CRM contact carries."""
    customers = src["billing_customer"].where(F.col("email").like(email_like))
    crm_keys = src["crm_contact"].where(F.col("email").isNotNull()).select(email_key(F.col("email")).alias("_ck"))
    orphans = customers.join(crm_keys, email_key(customers["email"]) == crm_keys["_ck"], "left_anti")
    paid = customer_paid(src, orphans.select(F.col("id").alias("stripe_customer_id"))).select(
        "customer_id", "paid_invoice_count")
    rows = (orphans.join(paid, orphans["id"] == paid["customer_id"], "left")
            .fillna(0, subset=["paid_invoice_count"]))
    return rows.select("email", F.col("id").alias("stripe_customer_id"),
                       F.col("created").alias("stripe_customer_created"), "paid_invoice_count")


def trial_with_active_subscription(src: Tables, status_marker: str = "status=Trial",
                                   status: str = "active") -> DataFrame:
    """Looser trial check: every invoice of the active subscription, paid or not.

    A subscription without invoices gives one row with a NULL total.
    """
    contacts = (with_email_key(src["crm_contact"], "email")
                .where(F.col("description").contains(status_marker))
                .select(F.col("email").alias("contact_email"), F.col("description").alias("sf_status_note"), "_ek"))
    active = (contacts.join(_customers(src), "_ek")
              .join(_current_subscriptions(src, [status]), "stripe_customer_id"))
    wanted = active.select(F.col("stripe_subscription_id").alias("subscription_id"))
    invoices = (src["billing_invoice"].join(wanted, "subscription_id", "left_semi")
                .groupBy("subscription_id", "id").agg(F.max("total").alias("last_stripe_invoice_total"))
                .select(F.col("subscription_id").alias("stripe_subscription_id"), "last_stripe_invoice_total"))
    return active.join(invoices, "stripe_subscription_id", "left").select(LOOSE_TRIAL_COLUMNS)


def orphan_alias_aware(src: Tables, email_like: str = "%.example.com") -> DataFrame:
    """``orphan_by_absence`` without customers that ``identity_fracture`` places in the CRM."""
    orphans = orphan_by_absence(src, email_like)
    aliases = identity_fracture(src).select(email_key(F.col("hubspot_email")).alias("_ak"))
    return orphans.join(aliases, email_key(orphans["email"]) == aliases["_ak"], "left_anti")


SEQUENCE_MISMATCH_COLUMNS = ["property_email", "property_tk_current_sequence", "hubspot_contact_id",
                             "stripe_customer_id", "current_statuses", "mismatch"]
# Subscription states in which a customer is paying.
PAYING_STATUSES = ("active", "past_due")


def sequence_status_mismatch(src: Tables, onboarding: str = "Paying Customer Onboarding",
                             trial: str = "Engaged Trial") -> DataFrame:
    """Marketing sequences that contradict the billing state of the email-matched customer.

    An onboarding sequence while no current subscription is paying, or a
    trial sequence while a current subscription is already active.  One row
    per distinct (marketing id, billing customer), with the customer's
    current subscription statuses.
    """
    contacts = (with_email_key(src["marketing_contact"], "property_email")
                .where(F.col("property_tk_current_sequence").isin(onboarding, trial))
                .select("property_email", "property_tk_current_sequence",
                        F.col("id").alias("hubspot_contact_id"), "_ek")
                .dropDuplicates())
    statuses = (current_rows(src["billing_subscription_history"])
                .groupBy(F.col("customer_id").alias("stripe_customer_id"))
                .agg(F.array_sort(F.collect_set("status")).alias("current_statuses")))
    rows = (contacts.join(_customers(src), "_ek").join(statuses, "stripe_customer_id", "left")
            .withColumn("current_statuses", F.coalesce("current_statuses", F.array().cast("array<string>"))))
    paying = F.exists("current_statuses", lambda s: s.isin(*PAYING_STATUSES))
    mismatch = (F.when((F.col("property_tk_current_sequence") == onboarding) & ~paying,
                       "onboarding_without_paying_subscription")
                .when((F.col("property_tk_current_sequence") == trial)
                      & F.array_contains("current_statuses", "active"), "trial_sequence_but_paying"))
    return rows.withColumn("mismatch", mismatch).where(F.col("mismatch").isNotNull()).select(
        SEQUENCE_MISMATCH_COLUMNS)


def sql_rule(spark: SparkSession, src: Tables, sql: str) -> DataFrame:
    """Run a user-written Spark SQL query as a rule; every returned row is a violation.

    Each source table is visible under its name (``billing_invoice`` ...).
    """
    for name, df in src.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)

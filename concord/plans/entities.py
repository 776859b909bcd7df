"""Entity-level views: current state, latest invoices, cross-system links.

These are the building blocks behind the rules, exposed on their own so
analysts can inspect one link or one aggregate at a time.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.functions.evidence import evidence_json
from concord.functions.text import email_domain, email_key
from concord.operators.graph import connected_components
from concord.operators.relational import (
    current_rows,
    invoice_facts_per_subscription,
    paid_invoices_per_customer,
)
from concord.plans.catalog import ENTITY_MODEL

Tables = Mapping[str, DataFrame]


def current_subscriptions(src: Tables) -> DataFrame:
    """Rows of the subscription history flagged current (false and NULL drop out)."""
    return current_rows(src["billing_subscription_history"])


def latest_invoice_per_subscription(src: Tables) -> DataFrame:
    """Newest invoice of each subscription, any status, with its distinct invoice count."""
    facts = invoice_facts_per_subscription(src["billing_invoice"])
    return facts.select("subscription_id", F.col("latest.id").alias("invoice_id"), "latest.status",
                        "latest.total", "latest.created", "invoice_count")


def latest_paid_invoice_per_subscription(src: Tables) -> DataFrame:
    """Newest paid invoice of each subscription that has one."""
    facts = invoice_facts_per_subscription(src["billing_invoice"]).where(F.col("latest_paid").isNotNull())
    return facts.select("subscription_id", F.col("latest_paid.id").alias("invoice_id"), "latest_paid.total",
                        "latest_paid.created")


def paid_invoice_count_per_customer(src: Tables) -> DataFrame:
    """Paid invoice count and total of every billing customer, 0 when none."""
    customers = src["billing_customer"].select(F.col("id").alias("customer_id"))
    paid = paid_invoices_per_customer(src["billing_invoice"])
    return (customers.join(paid, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("paid_invoice_count", F.lit(0)).cast("bigint").alias("paid_invoice_count"),
                    F.coalesce("paid_total_cents", F.lit(0)).cast("bigint").alias("paid_total_cents")))


def email_link_pairs(src: Tables) -> DataFrame:
    """CRM contacts linked to billing customers by lower-cased email; all pairings kept."""
    contacts = src["crm_contact"].select(F.col("id").alias("contact_id"), email_key(F.col("email")).alias("email_key"))
    customers = src["billing_customer"].select(F.col("id").alias("customer_id"),
                                               email_key(F.col("email")).alias("email_key"))
    return contacts.join(customers, "email_key").select("contact_id", "customer_id", "email_key")


def contacts_without_billing(src: Tables) -> DataFrame:
    """CRM contacts whose lower-cased email no billing customer carries (NULL emails included)."""
    contacts = src["crm_contact"]
    keys = src["billing_customer"].select(email_key(F.col("email")).alias("_bk")).where(F.col("_bk").isNotNull())
    return contacts.join(keys, email_key(contacts["email"]) == keys["_bk"], "left_anti").select("id", "email")


def match_keys(src: Tables) -> DataFrame:
    """Matching keys of every CRM contact and distinct marketing record."""
    crm = src["crm_contact"].select(
        F.lit("salesforce").alias("system"), F.col("id").alias("record_id"),
        email_key(F.col("email")).alias("email_key"), F.lower("first_name").alias("first_key"),
        F.lower("last_name").alias("last_key"), email_domain(F.col("email")).alias("domain"))
    mkt = src["marketing_contact"].select(
        F.lit("hubspot").alias("system"), F.col("id").cast("string").alias("record_id"),
        email_key(F.col("property_email")).alias("email_key"), F.lower("property_firstname").alias("first_key"),
        F.lower("property_lastname").alias("last_key"), email_domain(F.col("property_email")).alias("domain"),
    ).dropDuplicates()
    return crm.unionByName(mkt)


def marker_listing(src: Tables, prefix: str = "D") -> DataFrame:
    """Marketing rows whose seed marker starts with ``prefix``, in marker order (a listing)."""
    mc = src["marketing_contact"]
    return (mc.where(F.col("property_tk_seed_id").startswith(prefix))
            .select(F.col("property_tk_seed_id").alias("seed_id"), "property_firstname", "property_lastname",
                    "property_email", "property_tk_current_sequence")
            .orderBy("seed_id"))


def entity_view(src: Tables) -> DataFrame:
    """The Customer entity across the three systems as (system, record_id, email, names)."""
    crm = src["crm_contact"].select(F.lit("salesforce").alias("system"), F.col("id").alias("record_id"),
                                    "email", "first_name", "last_name")
    billing = src["billing_customer"].select(F.lit("stripe").alias("system"), F.col("id").alias("record_id"),
                                             "email", F.lit(None).cast("string").alias("first_name"),
                                             F.lit(None).cast("string").alias("last_name"))
    mkt = src["marketing_contact"].select(F.lit("hubspot").alias("system"),
                                          F.col("id").cast("string").alias("record_id"),
                                          F.col("property_email").alias("email"),
                                          F.col("property_firstname").alias("first_name"),
                                          F.col("property_lastname").alias("last_name")).dropDuplicates()
    return crm.unionByName(billing).unionByName(mkt)


def entity_records(src: Tables) -> DataFrame:
    """Every record of every mapped entity: its email, status and extra fields as the mapping names them."""
    parts = []
    for entity, mappings in ENTITY_MODEL.items():
        for m in mappings:
            rows = src[m.table].dropDuplicates()
            if m.current:
                rows = current_rows(rows, m.current)
            extras = rows.select(
                F.col("id").cast("string").alias("_id"), (F.col(m.email) if m.email else F.lit(None).cast("string")).alias("_email"),
                (F.col(m.status) if m.status else F.lit(None).cast("string")).alias("_status"),
                *[F.col(c).alias(name) for name, c in m.extras.items()])
            parts.append(extras.select(
                F.lit(entity).alias("entity"), F.lit(m.system).alias("system"), F.col("_id").alias("record_id"),
                F.col("_email").alias("email"), F.col("_status").alias("status"),
                (evidence_json(extras, list(m.extras)) if m.extras else F.lit("{}")).alias("extras_json")))
    return reduce(DataFrame.unionByName, parts)


def customer_360(src: Tables) -> DataFrame:
    """One row per billing customer with what all three systems say about them.

    Contacts are reduced to one row per email and billing records to one per
    customer before the joins, so no side multiplies another and a shared inbox
    is gathered once, not for each pair: contact ids, marketing ids and current
    statuses are sorted distinct arrays, money and counts are summed per customer.
    """
    customers = src["billing_customer"].select(F.col("id").alias("customer_id"), "email",
                                               email_key(F.col("email")).alias("_ek"))

    def ids_by_email(table: str, email: str, name: str) -> DataFrame:
        keyed = src[table].where(F.col(email).isNotNull()).select(email_key(F.col(email)).alias("_ek"), "id")
        return keyed.groupBy("_ek").agg(F.array_sort(F.collect_set("id")).alias(name))

    crm_ids = ids_by_email("crm_contact", "email", "crm_contact_ids")
    mkt_ids = ids_by_email("marketing_contact", "property_email", "marketing_ids")
    statuses = (current_rows(src["billing_subscription_history"])
                .groupBy(F.col("customer_id"))
                .agg(F.array_sort(F.collect_set("status")).alias("current_statuses")))
    per_invoice = (src["billing_invoice"].where(F.col("status").isin("paid", "open"))
                   .groupBy("customer_id", "id").agg(F.max("status").alias("status"), F.max("total").alias("total")))
    money = per_invoice.groupBy("customer_id").agg(
        F.sum(F.when(F.col("status") == "paid", F.col("total"))).alias("paid_total_cents"),
        F.count(F.when(F.col("status") == "open", F.lit(1))).alias("open_invoice_count"))
    refunds = (src["billing_refund"].where(F.col("status") == "succeeded")
               .join(src["billing_charge"].select(F.col("id").alias("charge_id"), "customer_id"), "charge_id")
               .groupBy("customer_id").agg(F.sum("amount").alias("refunded_cents")))
    out = (customers.join(crm_ids, "_ek", "left").join(mkt_ids, "_ek", "left")
           .join(statuses, "customer_id", "left").join(money, "customer_id", "left")
           .join(refunds, "customer_id", "left"))
    return out.select(
        "customer_id", "email",
        F.coalesce("crm_contact_ids", F.array().cast("array<string>")).alias("crm_contact_ids"),
        F.coalesce("marketing_ids", F.array().cast("array<bigint>")).alias("marketing_ids"),
        F.coalesce("current_statuses", F.array().cast("array<string>")).alias("current_statuses"),
        F.coalesce("paid_total_cents", F.lit(0)).cast("bigint").alias("paid_total_cents"),
        F.coalesce("open_invoice_count", F.lit(0)).cast("bigint").alias("open_invoice_count"),
        F.coalesce("refunded_cents", F.lit(0)).cast("bigint").alias("refunded_cents"))


# Email hubs get labels that sort after every record label, so a component's
# smallest label is always a record.
_HUB_PREFIX = "~email:"


def identity_nodes(src: Tables) -> DataFrame:
    """Every person record as ``(node, email)``: CRM contacts, billing customers, distinct marketing ids."""
    crm = src["crm_contact"].select(F.concat(F.lit("salesforce:"), "id").alias("node"), "email")
    billing = src["billing_customer"].select(F.concat(F.lit("stripe:"), "id").alias("node"), "email")
    mkt = src["marketing_contact"].select(F.concat(F.lit("hubspot:"), F.col("id").cast("string")).alias("node"),
                                          F.col("property_email").alias("email")).distinct()
    return crm.unionByName(billing).unionByName(mkt)


def identity_clusters(spark: SparkSession, src: Tables, work_folder: str) -> DataFrame:
    """People resolved across systems: components linked by shared emails and identity fractures.

    Records sharing a lower-cased email (NULL and empty never link) are
    joined through one hub per email rather than pairwise, so a shared inbox
    on a third of all records adds one edge per record, not a quadratic
    number.  Identity-fracture pairs add direct edges.
    """
    from concord.plans.rules import identity_fracture

    nodes = identity_nodes(src)
    key = email_key(F.col("email"))
    hub_edges = nodes.where(F.col("email").isNotNull() & (F.col("email") != "")).select(
        F.col("node").alias("a"), F.concat(F.lit(_HUB_PREFIX), key).alias("b"))
    fracture = identity_fracture(src).select(
        F.concat(F.lit("salesforce:"), "salesforce_contact_id").alias("a"),
        F.concat(F.lit("hubspot:"), F.col("hubspot_contact_id").cast("string")).alias("b"))
    comps = connected_components(spark, hub_edges.unionByName(fracture), work_folder)
    labelled = (nodes.select("node").distinct().join(comps, "node", "left")
                .select("node", F.coalesce("component", "node").alias("cluster_id")))
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return labelled.join(sizes, "cluster_id").select("node", "cluster_id", "cluster_size")

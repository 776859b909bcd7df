"""What happened to the customers that violations concern, and how far the systems agree about people."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from concord.functions.text import email_key
from concord.operators.relational import current_rows, paid_invoices_per_customer
from concord.operators.vocabulary import canonicalize, contact_status_label

Tables = Mapping[str, DataFrame]


def customers_concerned(envelope: DataFrame, src: Tables) -> DataFrame:
    """``(customer_id, rule_ids)``: billing customers with violations, and the rules they break.

    D2 names its customer through the current subscription; D3 concerns none.
    """
    def evidence(name: str) -> Column:
        return F.get_json_object("evidence_json", f"$.{name}")

    named = envelope.where(F.col("rule_id").isin("D1", "D4", "D5")).select(
        "rule_id", evidence("stripe_customer_id").alias("customer_id"))
    owners = current_rows(src["billing_subscription_history"]).select(F.col("id").alias("subscription_id"), "customer_id")
    owned = envelope.where("rule_id = 'D2'").select(
        "rule_id", evidence("stripe_subscription_id").alias("subscription_id")).join(owners, "subscription_id")
    return (named.unionByName(owned.select("rule_id", "customer_id"))
            .groupBy("customer_id").agg(F.array_sort(F.collect_set("rule_id")).alias("rule_ids")))


def billing_events(customers: DataFrame, src: Tables) -> DataFrame:
    """Every dated billing record of ``customers``, once, with their other columns."""
    def events(df: DataFrame, kind: str, customer: str, at: str, amount: str | None, status: bool = True) -> DataFrame:
        return df.select(
            F.col(customer).alias("customer_id"), F.col(at).alias("event_at"), F.lit(kind).alias("kind"),
            F.col("id").alias("record_id"), (F.col("status") if status else F.lit(None).cast("string")).alias("status"),
            (F.col(amount) if amount else F.lit(None)).cast("bigint").alias("amount_cents"))

    charges = src["billing_charge"].join(customers, "customer_id", "left_semi")
    refunds = src["billing_refund"].join(charges.select(F.col("id").alias("charge_id"), "customer_id"), "charge_id")
    every = (events(src["billing_customer"], "customer", "id", "created", None, status=False)
             .unionByName(events(src["billing_subscription_history"], "subscription", "customer_id", "valid_from", None))
             .unionByName(events(src["billing_invoice"], "invoice", "customer_id", "created", "total"))
             .unionByName(events(charges, "charge", "customer_id", "created", "amount"))
             .unionByName(events(refunds, "refund", "customer_id", "created", "amount")))
    return every.join(customers, "customer_id").dropDuplicates(["customer_id", "event_at", "kind", "record_id", "status",
                                                                "amount_cents"])


def number_events(events: DataFrame) -> DataFrame:
    """``events`` with ``event_no``, from 1 in each customer's order of time, undated events last.

    Events are numbered month by month, after those of earlier months, so that
    no task sorts all events of a customer.  ``events`` is read twice, so it
    should be a written table.
    """
    dated = events.withColumn("month", F.coalesce(F.date_format("event_at", "yyyy-MM"), F.lit("undated")))
    earlier = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    before = (dated.groupBy("customer_id", "month").agg(F.count(F.lit(1)).alias("events"))
              .select("customer_id", "month", F.coalesce(F.sum("events").over(earlier), F.lit(0)).alias("before")))
    within = F.row_number().over(Window.partitionBy("customer_id", "month").orderBy("event_at", "kind", "record_id"))
    return (dated.withColumn("within", within).join(before, ["customer_id", "month"])
            .withColumn("event_no", F.col("before") + F.col("within")).drop("month", "within", "before"))


def lifecycle_agreement(src: Tables, vocabulary: DataFrame) -> DataFrame:
    """How many people, and how much paid money, each combination of CRM, billing and marketing state has.

    A person is an email, compared in lower case.  A system that has no record
    of the person gives NULL, one whose records say nothing an empty array.
    """
    def people(table: str, email: str) -> DataFrame:
        return src[table].withColumn("person", email_key(F.col(email))).where("person is not null and person != ''")

    def values(c: str) -> Column:
        return F.array_sort(F.collect_set(c))

    contacts = people("crm_contact", "email").select("person", contact_status_label(F.col("description")).alias("label"))
    crm = canonicalize(contacts, "label", vocabulary).groupBy("person").agg(values("canonical_status").alias("crm_labels"))
    marketing = people("marketing_contact", "property_email").groupBy("person").agg(
        values("property_tk_current_sequence").alias("sequences"))
    statuses = current_rows(src["billing_subscription_history"]).groupBy("customer_id").agg(values("status").alias("statuses"))
    customers = people("billing_customer", "email").select("person", F.col("id").alias("customer_id")).distinct()
    billing = (customers.join(statuses, "customer_id", "left")
               .join(paid_invoices_per_customer(src["billing_invoice"]), "customer_id", "left").groupBy("person")
               .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("statuses")))).alias("billing_statuses"),
                    F.sum("paid_total_cents").alias("paid")))
    return (crm.join(billing, "person", "full_outer").join(marketing, "person", "full_outer")
            .groupBy("crm_labels", "billing_statuses", "sequences")
            .agg(F.count(F.lit(1)).alias("people"), F.coalesce(F.sum("paid"), F.lit(0)).cast("bigint").alias("paid_total_cents")))

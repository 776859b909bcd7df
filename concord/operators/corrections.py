"""Applying approved corrections to table snapshots.

Each executor takes a snapshot and a table of requests and returns the
corrected snapshot plus one result row per request (``status``,
``external_id``, ``message``, ``error``).  A failed request is a result row,
never an exception, and changes nothing.  Requests are reduced to one
update per key before they touch a snapshot, so the snapshot is joined once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.functions.text import email_key

RESULT_COLUMNS = ["request_id", "status", "external_id", "message", "error"]

# Account status columns an update may write, in order of preference.
ACCOUNT_STATUS_FIELDS = ("Status__c", "Status", "Account_Status__c")


def _result(ok: Column, external_id: Column, message_ok: Column, error: Column) -> list[Column]:
    return [F.when(ok, "succeeded").otherwise("failed").alias("status"),
            F.when(ok, external_id).alias("external_id"),
            F.when(ok, message_ok).otherwise(F.lit(None).cast("string")).alias("message"),
            F.when(ok, F.lit(None).cast("string")).otherwise(error).alias("error")]


def cancel_subscriptions(history: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cancel subscriptions by id in a type-2 history snapshot.

    ``requests`` has ``request_id``, ``subscription_id`` and ``at`` (when the
    cancellation takes effect).  A request fails when the id is empty or in
    no history row.  For each cancelled id the current rows are retired
    (``is_current`` false) and one ``canceled`` current row is added at the
    latest ``at`` of its requests, carrying customer and billing from the
    newest current row (or the newest row when none is current).
    """
    ids = history.groupBy("id").agg(
        F.max_by(F.struct("customer_id", "billing"),
                 F.struct(F.coalesce(F.col("is_current"), F.lit(False)), "valid_from")).alias("last"))
    req = requests.select("request_id", F.col("subscription_id").alias("id"), "at")
    checked = req.join(ids, "id", "left")
    ok = F.col("id").isNotNull() & (F.col("id") != "") & F.col("last").isNotNull()
    results = checked.select("request_id", *_result(
        ok, F.col("id"), F.concat(F.lit("cancelled subscription "), F.col("id")),
        F.when(F.col("id").isNull() | (F.col("id") == ""), F.lit("subscription_id is empty"))
        .otherwise(F.lit("no such subscription"))))
    cancelled = checked.where(ok).groupBy("id").agg(F.first("last").alias("last"), F.max("at").alias("at"))
    retired = (history.join(cancelled.select("id", F.lit(True).alias("_hit")), "id", "left")
               .withColumn("is_current", F.when(F.col("_hit") & F.col("is_current"), F.lit(False))
                           .otherwise(F.col("is_current")))
               .drop("_hit"))
    added = cancelled.select("id", F.col("last.customer_id").alias("customer_id"), F.lit("canceled").alias("status"),
                             F.col("last.billing").alias("billing"), F.lit(True).alias("is_current"),
                             F.col("at").alias("valid_from"), F.col("at").alias("synced_at"))
    corrected = retired.select(*history.columns).unionByName(added, allowMissingColumns=True)
    return corrected, results


def account_status_column(accounts: DataFrame) -> str | None:
    """The first of the preferred status fields present in the schema, names compared without case."""
    by_lower = {c.lower(): c for c in accounts.columns}
    for name in ACCOUNT_STATUS_FIELDS:
        if name.lower() in by_lower:
            return by_lower[name.lower()]
    return None


def update_account_status(accounts: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Set the status of requested accounts.

    ``requests`` has ``request_id``, ``account_id``, ``new_status`` and an
    ordering column ``seq`` (the last request of an account wins).  A
    request fails when the account id is empty or unknown, or when the table
    has no status field.
    """
    field = account_status_column(accounts)
    known = accounts.select(F.col("id").alias("account_id"), F.lit(True).alias("_known")).distinct()
    checked = requests.join(known, "account_id", "left")
    ok = (F.col("account_id").isNotNull() & (F.col("account_id") != "") & F.col("_known").isNotNull()
          & F.lit(field is not None))
    error = (F.when(F.col("account_id").isNull() | (F.col("account_id") == ""), F.lit("account_id is empty"))
             .when(F.lit(field is None), F.lit("no status field"))
             .otherwise(F.lit("no such account")))
    results = checked.select("request_id", *_result(
        ok, F.col("account_id"), F.concat(F.lit("status set to "), F.col("new_status")), error))
    if field is None:
        return accounts, results
    updates = (checked.where(ok).groupBy("account_id")
               .agg(F.max_by("new_status", "seq").alias("_new")))
    joined = accounts.join(updates, accounts["id"] == updates["account_id"], "left")
    corrected = joined.select(*[F.coalesce(F.col("_new"), accounts[field]).alias(field) if c == field
                                else accounts[c] for c in accounts.columns])
    return corrected, results


def remove_from_sequence(contacts: DataFrame, requests: DataFrame,
                         lead_status: str = "UNQUALIFIED") -> tuple[DataFrame, DataFrame]:
    """Mark the contact matched by email as unqualified; the sequence itself stays.

    ``requests`` has ``request_id`` and ``email``.  The target is the
    smallest marketing id whose lower-cased email equals the request's; an
    empty email or no target fails.  All rows of a target id are updated.
    """
    targets = (contacts.where(F.col("property_email").isNotNull())
               .groupBy(email_key(F.col("property_email")).alias("_ek")).agg(F.min("id").alias("_target")))
    checked = requests.withColumn("_ek", email_key(F.col("email"))).join(targets, "_ek", "left")
    ok = F.col("email").isNotNull() & (F.col("email") != "") & F.col("_target").isNotNull()
    error = (F.when(F.col("email").isNull() | (F.col("email") == ""), F.lit("email is empty"))
             .otherwise(F.lit("no contact with that email")))
    results = checked.select("request_id", *_result(
        ok, F.col("_target").cast("string"), F.concat(F.lit("marked unqualified: "), F.col("email")), error))
    hit = checked.where(ok).select(F.col("_target").alias("id")).distinct().withColumn("_hit", F.lit(True))
    joined = contacts.join(hit, "id", "left")
    corrected = joined.select(*[F.when(F.col("_hit"), F.lit(lead_status)).otherwise(F.col(c)).alias(c)
                                if c == "property_hs_lead_status" else F.col(c) for c in contacts.columns])
    return corrected, results

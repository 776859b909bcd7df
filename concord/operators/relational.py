"""Relational building blocks of the rules.

Every operator is declarative so Catalyst can prune columns, push filters into
the Parquet scan and pick the join strategy; large aggregations run with
map-side partial aggregation, which keeps a hot key (one customer holding a
tenth of all invoices) from landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.functions.text import email_key


def current_rows(history: DataFrame, flag: str = "is_current") -> DataFrame:
    """Current versions of a history table: rows whose flag is true (NULL drops)."""
    return history.where(F.col(flag))


def newest_first_key(order: Sequence[str]) -> Column:
    """Ordering struct under which a NULL in the first column loses to any value.

    ``max_by(x, newest_first_key(["created", "id"]))`` picks the row with the
    greatest ``created``, NULL losing, ties broken by the greatest ``id``.
    """
    first = order[0]
    return F.struct(F.col(first).isNotNull().alias("_has"), *[F.col(c) for c in order])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   values: Sequence[str], alias: str = "latest") -> DataFrame:
    """The newest row per key, as a struct of ``values``."""
    return df.groupBy(*keys).agg(F.max_by(F.struct(*values), newest_first_key(order)).alias(alias))


def invoice_facts_per_subscription(invoices: DataFrame, with_count: bool = True) -> DataFrame:
    """Per subscription: newest invoice, newest paid invoice and (optionally) invoice count.

    One pass over the invoice table serves both the any-status and the
    paid-only rules.  Repeated deliveries of an invoice are the same invoice:
    they cannot change a maximum and are counted once.
    """
    order = newest_first_key(["created", "id"])
    paid_order = F.when(F.col("status") == "paid", order)
    rec = F.struct("id", "status", "total", "created")
    aggs = [F.max_by(rec, order).alias("latest"), F.max_by(rec, paid_order).alias("latest_paid")]
    if with_count:
        aggs.append(F.count_distinct("id").alias("invoice_count"))
    return invoices.where(F.col("subscription_id").isNotNull()).groupBy("subscription_id").agg(*aggs)


def paid_invoices_per_customer(invoices: DataFrame) -> DataFrame:
    """Per customer id: distinct paid invoices and their total, each id once."""
    per_invoice = (invoices.where(F.col("status") == "paid")
                   .groupBy("customer_id", "id").agg(F.max("total").alias("total")))
    return per_invoice.groupBy("customer_id").agg(
        F.count("id").alias("paid_invoice_count"),
        F.sum("total").alias("paid_total_cents"))


def with_email_key(df: DataFrame, column: str, key: str = "_ek") -> DataFrame:
    """Add the lower-cased email as a join key, dropping rows without one."""
    return df.where(F.col(column).isNotNull()).withColumn(key, email_key(F.col(column)))


def email_join(left: DataFrame, right: DataFrame, left_col: str, right_col: str,
               how: str = "inner") -> DataFrame:
    """Join on lower-cased emails, untrimmed; NULL never matches; duplicates multiply."""
    return left.join(right, email_key(left[left_col]) == email_key(right[right_col]), how)


def missing_in(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column) -> DataFrame:
    """Rows of ``left`` without a counterpart in ``right`` (an anti join)."""
    return left.join(right, left_key == right_key, "left_anti")



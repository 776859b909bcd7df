"""What corrections achieve: apply them batch by batch and run the rules again after each.

That an action succeeded says nothing about the disagreement behind it: a
contact marked unqualified is still in the wrong sequence, while one cancelled
subscription can clear violations of several rules.  Only the rules can tell, so
each batch is applied to the tables that the one before left, and what it
cleared is what they no longer find.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.plans.approvals import apply_approvals
from concord.plans.reconcile import draft_actions, reconcile
from concord.plans.rules import with_invoice_facts
from concord.sources.stores import AuditLog, reread

# Picks the actions of a batch from those drafted for the current violations (with their ``evidence_json``).
Choice = Callable[[DataFrame], DataFrame]


def correction_effect(spark: SparkSession, src: Mapping[str, DataFrame], batches: Sequence[Choice], applied_at: Column, folder: str,
                      company_id: str = "demo") -> DataFrame:
    """Apply ``batches`` one after the other and count what each cleared, by rule and type of action.

    One row per batch, rule and type of an action that succeeded for the
    violation, NULL if none did; a violation with two such types counts in both.
    Under ``folder``, which must be new, ``batch=<n>/violations`` lists every
    violation found before batch n and whether it was ``cleared``, and
    ``batch=<n>/snapshots`` holds the corrected tables.
    """
    log = AuditLog(spark, f"{folder}/audit")
    # No correction changes an invoice, so the largest table is summed up once for all runs of the rules.
    src = with_invoice_facts(src, lambda df, name: reread(spark, df, f"{folder}/{name}"))
    found = reread(spark, reconcile(spark, src, company_id=company_id), f"{folder}/found")
    counts = []
    for number, choose in enumerate(batches, start=1):
        own = f"{folder}/batch={number}"
        evidence = found.select("violation_id", "evidence_json").dropDuplicates(["violation_id"])
        chosen = choose(draft_actions(found).join(evidence, "violation_id"))
        requests = chosen.select(
            F.concat_ws("-", F.lit(number), "violation_id", "action_idx").alias("request_id"), F.lit(company_id).alias("company_id"),
            "violation_id", "action_idx", applied_at.alias("requested_at"))
        result = apply_approvals(spark, src, found, requests, log, f"{own}/work")
        attempts = reread(spark, result.attempts, f"{own}/attempts")
        log.append(attempts, f"batch-{number}")
        src = {**src, **{name: reread(spark, df, f"{own}/snapshots/{name}") for name, df in result.snapshots.items()}}
        left = reread(spark, reconcile(spark, src, company_id=company_id), f"{own}/found")
        still = left.select("violation_id").distinct().withColumn("still", F.lit(True))
        before = found.select("rule_id", "violation_id").distinct().join(still, "violation_id", "left").select(
            "rule_id", "violation_id", F.col("still").isNull().alias("cleared"))
        before = reread(spark, before, f"{own}/violations")
        applied = attempts.where("status = 'succeeded'").select("violation_id", "action_type").distinct()
        counts.append(before.join(applied, "violation_id", "left").groupBy("rule_id", "action_type").agg(
            F.count(F.lit(1)).alias("violations"), F.count_if("cleared").alias("cleared"),
            F.count_if(~F.col("cleared")).alias("remaining")).withColumn("batch_no", F.lit(number)))
        found = left
    return reduce(DataFrame.unionByName, counts).select("batch_no", "rule_id", "action_type", "violations", "cleared", "remaining")

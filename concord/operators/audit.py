"""Folding the action audit log: state, history, outcomes and retries.

An action is identified by ``(company_id, violation_id, action_idx)``; its
newest attempt is the one with the greatest ``executed_at``, ties broken by
the greatest attempt id.  All folds are keyed aggregations, so a tenant with
most of the log still spreads over many violation keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from concord.functions.text import iso_text

ACTION_KEY = ["company_id", "violation_id", "action_idx"]
AUDIT_COLUMNS = ["id", "company_id", "rule_id", "violation_id", "action_idx", "target_system", "action_type",
                 "parameters_json", "status", "external_id", "message", "error", "executed_at"]


def _newest():
    return F.struct("executed_at", "id")


def shown_error(status, error):
    """The error a reviewer sees: none on success, else the text or 'Unknown error'."""
    return F.when(status == "succeeded", F.lit(None).cast("string")).otherwise(
        F.when(error.isNull() | (error == ""), F.lit("Unknown error")).otherwise(error))


def action_state(audit: DataFrame) -> DataFrame:
    """State of every attempted action: its newest attempt's status, attempts and error to show."""
    folded = audit.groupBy(*ACTION_KEY).agg(
        F.max_by(F.struct("status", "error"), _newest()).alias("n"),
        F.count(F.lit(1)).alias("attempts"))
    return folded.select(*ACTION_KEY, F.col("n.status").alias("state"), F.col("attempts").cast("bigint"),
                         shown_error(F.col("n.status"), F.col("n.error")).alias("last_error"))


def action_worklist(drafted: DataFrame, audit: DataFrame, company_id: str) -> DataFrame:
    """One company's drafted actions with their state: 'idle' if never attempted, else the newest attempt's status."""
    state = audit.where(F.col("company_id") == company_id).groupBy("violation_id", "action_idx").agg(
        F.max_by("status", _newest()).alias("state"), F.count(F.lit(1)).alias("attempts"),
        F.max("executed_at").alias("last_attempt_at"))
    return drafted.join(state, ["violation_id", "action_idx"], "left").select(
        "rule_id", "violation_id", "action_idx", "target_system", "action_type", "parameters_json",
        F.coalesce("state", F.lit("idle")).alias("state"), F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        "last_attempt_at")


def approval_history(audit: DataFrame, company_id: str) -> DataFrame:
    """Attempts on one company's violations, numbered per violation, oldest first."""
    w = Window.partitionBy("violation_id").orderBy("executed_at", "id")
    rows = audit.where(F.col("company_id") == company_id).withColumn("attempt_no", F.row_number().over(w))
    return rows.select("violation_id", F.col("attempt_no").cast("int"), F.col("id").alias("approval_id"),
                       "action_idx", "target_system", "action_type", "status", "external_id", "message", "error",
                       iso_text(F.col("executed_at")).alias("executed_at_text"))


def outcome_summary(audit: DataFrame) -> DataFrame:
    """Attempts, successes, failures and finished actions per company, system and action type."""
    state = action_state(audit).select(*ACTION_KEY, "state")
    per_action = audit.groupBy(*ACTION_KEY, "target_system", "action_type").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("status") == "succeeded", 1)).alias("succeeded"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed"))
    joined = per_action.join(state, ACTION_KEY)
    out = joined.groupBy("company_id", "target_system", "action_type").agg(
        F.sum("attempts").alias("attempts"), F.sum("succeeded").alias("succeeded"), F.sum("failed").alias("failed"),
        F.count(F.lit(1)).alias("actions"),
        F.count(F.when(F.col("state") == "succeeded", 1)).alias("actions_done"))
    return out.select("company_id", "target_system", "action_type",
                      *[F.col(c).cast("bigint") for c in ["attempts", "succeeded", "failed", "actions",
                                                          "actions_done"]])


def retry_queue(audit: DataFrame) -> DataFrame:
    """Actions that failed and never succeeded, with their newest attempt's details."""
    folded = audit.groupBy(*ACTION_KEY).agg(
        F.max_by(F.struct("target_system", "action_type", "parameters_json", "executed_at"), _newest()).alias("n"),
        F.count(F.when(F.col("status") == "succeeded", 1)).alias("_ok"),
        F.count(F.lit(1)).alias("failed_attempts"))
    return (folded.where(F.col("_ok") == 0)
            .select(*ACTION_KEY, "n.target_system", "n.action_type", "n.parameters_json",
                    F.col("failed_attempts").cast("bigint"), F.col("n.executed_at").alias("last_failed_at")))


def succeeded_actions(audit: DataFrame) -> DataFrame:
    """Action keys with at least one succeeded attempt."""
    return audit.where(F.col("status") == "succeeded").select(*ACTION_KEY).distinct()

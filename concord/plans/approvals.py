"""Approving drafted actions in bulk: validate, route, apply, audit.

Requests are rows ``(request_id, company_id, violation_id, action_idx,
requested_at)``.  Rejected requests (unknown violation, index outside the
rule's templates) are reported and not audited.  Accepted ones are routed by
``(target_system, action_type)``; supported actions are applied to table
snapshots, unsupported ones fail.  Every executed or unsupported attempt gets
one audit row whose id and time come from the request, so replaying a batch
is harmless.  Actions that already succeeded are not run again, and an action
requested several times in one batch runs once, for the first request.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from concord.operators import audit as aud
from concord.operators import corrections as fix
from concord.plans.catalog import CATALOG, SUPPORTED_ACTIONS
from concord.plans.reconcile import catalog_frame
from concord.sources.stores import AuditLog, reread

VIOLATION = ["company_id", "violation_id"]
ACTION = [*VIOLATION, "action_idx"]
OUTCOME_COLUMNS = ["violation_id", "action_idx", "outcome", "target_system", "action_type"]


def executor_registry(spark: SparkSession, supported=SUPPORTED_ACTIONS) -> DataFrame:
    """The (target_system, action_type) pairs that have an executor; a fixed, small table."""
    return spark.createDataFrame([(s, a, True) for s, a in supported],
                                 "target_system string, action_type string, supported boolean")


def resolve_approvals(spark: SparkSession, requests: DataFrame, violations: DataFrame, catalog=CATALOG) -> DataFrame:
    """Match requests to known violations and templates.

    ``resolution`` is 'unknown_violation' when the request's company has no
    such id among ``violations``, else 'bad_index' when the index is negative or not below
    the rule's template count, else 'ok'.
    """
    known = violations.select(*VIOLATION, "rule_id").dropDuplicates(VIOLATION)
    counts = F.broadcast(catalog_frame(spark, catalog).select("rule_id", "action_count"))
    joined = requests.join(known, VIOLATION, "left").join(counts, "rule_id", "left")
    resolution = (F.when(F.col("rule_id").isNull(), "unknown_violation")
                  .when((F.col("action_idx") < 0) | (F.col("action_idx") >= F.col("action_count")), "bad_index")
                  .otherwise("ok"))
    return joined.withColumn("resolution", resolution).drop("action_count")


def route_actions(spark: SparkSession, resolved: DataFrame, envelope: DataFrame) -> DataFrame:
    """Accepted requests with their drafted action and whether an executor exists."""
    drafted = (envelope.dropDuplicates(VIOLATION).select(*VIOLATION, F.explode("actions").alias("a"))
               .select(*VIOLATION, "a.action_idx", "a.target_system", "a.action_type", "a.parameters_json"))
    ok = resolved.where(F.col("resolution") == "ok").join(drafted, ACTION)
    registry = F.broadcast(executor_registry(spark))
    return (ok.join(registry, ["target_system", "action_type"], "left")
            .withColumn("supported", F.coalesce(F.col("supported"), F.lit(False))))


def write_outbox(routed: DataFrame, path: str) -> None:
    """Write routed actions as an outbox, one folder per target system and action type.

    Each executor reads only its own partition of the outbox.
    """
    (routed.select("violation_id", "action_idx", "target_system", "action_type", "parameters_json", "supported")
     .write.partitionBy("target_system", "action_type").parquet(path))


@dataclass
class ApplyResult:
    """Outcome rows, the audit rows appended and the corrected snapshots."""

    outcomes: DataFrame
    attempts: DataFrame
    snapshots: Mapping[str, DataFrame]


def _param(name: str):
    return F.get_json_object(F.col("parameters_json"), f"$.{name}")


def apply_approvals(spark: SparkSession, src: Mapping[str, DataFrame], envelope: DataFrame, requests: DataFrame,
                    audit_log: AuditLog | None = None, work_folder: str | None = None) -> ApplyResult:
    """Validate, route and apply approval requests to the source snapshots.

    With ``work_folder`` (a new folder), the resolved and routed requests are
    written once there, so the outcomes, audit rows and snapshots that all
    derive from them do not each redo the validation joins.
    """
    resolved = resolve_approvals(spark, requests, envelope)
    if work_folder is not None:
        resolved = reread(spark, resolved, f"{work_folder}/resolved")
    routed = route_actions(spark, resolved, envelope)
    logged = audit_log.read() if audit_log is not None else None
    if logged is not None:
        done = aud.succeeded_actions(logged).withColumn("_done", F.lit(True))
        routed = routed.join(done, ACTION, "left")
    else:
        routed = routed.withColumn("_done", F.lit(None).cast("boolean"))
    if work_folder is not None:
        routed = reread(spark, routed, f"{work_folder}/routed")
    first = F.row_number().over(Window.partitionBy(*ACTION).orderBy("requested_at", "request_id"))
    to_run = routed.where(F.col("_done").isNull()).withColumn("_turn", first).where("_turn = 1").drop("_turn")

    def wanted(system, action):
        return to_run.where((F.col("target_system") == system) & (F.col("action_type") == action))

    history, r1 = fix.cancel_subscriptions(
        src["billing_subscription_history"],
        wanted("stripe", "cancel_subscription").select(
            "request_id", _param("subscription_id").alias("subscription_id"), F.col("requested_at").alias("at")))
    accounts, r2 = fix.update_account_status(
        src["crm_account"],
        wanted("salesforce", "update_account_status").select(
            "request_id", _param("account_id").alias("account_id"), _param("new_status").alias("new_status"),
            F.struct("requested_at", "request_id").alias("seq")))
    contacts, r3 = fix.remove_from_sequence(
        src["marketing_contact"],
        wanted("hubspot", "remove_from_sequence").select("request_id", _param("email").alias("email")))
    unsupported = to_run.where(~F.col("supported")).select(
        "request_id", F.lit("failed").alias("status"), F.lit(None).cast("string").alias("external_id"),
        F.lit("no executor registered").alias("message"), F.lit("Unsupported action").alias("error"))
    results = r1.unionByName(r2).unionByName(r3).unionByName(unsupported)
    attempts = to_run.join(results, "request_id").select(
        F.col("request_id").alias("id"), "company_id", "rule_id", "violation_id", "action_idx", "target_system",
        "action_type", "parameters_json", "status", "external_id", "message", "error",
        F.col("requested_at").alias("executed_at"))
    executed = attempts.select(*ACTION, F.col("status").alias("_status"))
    outcomes = (resolved.join(routed.select("request_id", "target_system", "action_type", "_done"), "request_id", "left")
                .join(executed, ACTION, "left")
                .select("violation_id", "action_idx",
                        F.when(F.col("resolution") != "ok", F.col("resolution"))
                        .when(F.col("_done"), F.lit("succeeded"))
                        .otherwise(F.col("_status")).alias("outcome"),
                        "target_system", "action_type"))
    return ApplyResult(outcomes, attempts, {"billing_subscription_history": history, "crm_account": accounts,
                                            "marketing_contact": contacts})


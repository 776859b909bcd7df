"""The versioned tenant-configuration table.

Submissions apply in order of ``submitted_at``, then ``submission_id``.  A
company's first submission inserts it at version 1; later 'replace'
submissions overwrite the spec and add 1 to the version, while
'insert_if_absent' ones leave it as it is.  The fold is per company, so the
ordered scan runs inside each company's group; it needs the company's
submissions, not the whole table, in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPEC_COLUMNS = ["company_id", "spec_json", "version", "approved_at", "agent_run_id"]


def fold_submissions(submissions: DataFrame) -> DataFrame:
    """Final state per company after applying every submission in order.

    One aggregation per company: the first submission, the newest 'replace'
    and the number of replaces are all partial aggregates, so no company's
    submissions are ever sorted in a single task.
    """
    key = F.struct("submitted_at", "submission_id")
    rec = F.struct("spec_json", "submitted_at", "agent_run_id", "write_mode")
    is_replace = F.col("write_mode") == "replace"
    g = submissions.groupBy("company_id").agg(
        F.min_by(rec, key).alias("first"),
        F.max_by(rec, F.when(is_replace, key)).alias("last_replace"),
        F.count(F.when(is_replace, 1)).alias("replaces"))
    final = F.coalesce(F.col("last_replace"), F.col("first"))
    version = F.lit(1) + F.col("replaces") - F.when(F.col("first.write_mode") == "replace", 1).otherwise(0)
    return g.select("company_id", final.spec_json.alias("spec_json"), version.cast("int").alias("version"),
                    final.submitted_at.alias("approved_at"), final.agent_run_id.alias("agent_run_id"))


def upsert_specs(current: DataFrame, submissions: DataFrame) -> DataFrame:
    """Apply new submissions to an existing spec table (a new snapshot; the old one stays)."""
    folded = fold_submissions(submissions)
    old = current.select(*[F.col(c).alias(f"o_{c}") for c in SPEC_COLUMNS])
    new = folded.select(*[F.col(c).alias(f"n_{c}") for c in SPEC_COLUMNS])
    first_mode = submissions.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("company_id").orderBy("submitted_at", "submission_id"))
    ).where("_pos = 1").select(F.col("company_id").alias("n_company_id"), F.col("write_mode").alias("_first_mode"))
    joined = old.join(new, old["o_company_id"] == new["n_company_id"], "full_outer").join(
        first_mode, "n_company_id", "left")
    only_new = F.col("o_company_id").isNull()
    # For a known company the first new submission is not an insert: it counts
    # only when it replaces.
    bump = F.col("n_version") - F.when(F.col("_first_mode") == "replace", 0).otherwise(1)
    replaced = F.col("n_company_id").isNotNull() & (bump > 0)
    return joined.select(
        F.coalesce("o_company_id", "n_company_id").alias("company_id"),
        F.when(only_new | replaced, F.col("n_spec_json")).otherwise(F.col("o_spec_json")).alias("spec_json"),
        F.when(only_new, F.col("n_version")).when(replaced, F.col("o_version") + bump)
        .otherwise(F.col("o_version")).cast("int").alias("version"),
        F.when(only_new | replaced, F.col("n_approved_at")).otherwise(F.col("o_approved_at")).alias("approved_at"),
        F.when(only_new | replaced, F.col("n_agent_run_id")).otherwise(F.col("o_agent_run_id")).alias("agent_run_id"))

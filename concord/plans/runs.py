"""Comparing reconcile runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def violation_diff(run1: DataFrame, run2: DataFrame) -> DataFrame:
    """New, resolved and persisting violations between two envelopes, with row counts per run."""
    a = run1.groupBy("rule_id", "violation_id").agg(F.count(F.lit(1)).alias("rows_run1"))
    b = run2.groupBy("rule_id", "violation_id").agg(F.count(F.lit(1)).alias("rows_run2"))
    both = a.join(b, ["rule_id", "violation_id"], "full_outer")
    change = (F.when(F.col("rows_run1").isNull(), "new").when(F.col("rows_run2").isNull(), "resolved")
              .otherwise("persisting"))
    return both.select("rule_id", "violation_id", change.alias("change"),
                       F.coalesce("rows_run1", F.lit(0)).cast("bigint").alias("rows_run1"),
                       F.coalesce("rows_run2", F.lit(0)).cast("bigint").alias("rows_run2"))

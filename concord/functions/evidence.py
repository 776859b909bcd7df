"""Canonical evidence text and stable violation ids.

A violation's evidence is the row a rule returned.  Its canonical text is a
compact JSON object with keys sorted by code point and NULLs written out, and
its id is the first 16 hex digits of SHA-256 over ``rule_id|evidence``.  The
id therefore depends only on the values, never on partitioning, row order or
column order, and equal rows share an id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.functions.text import normalize_for_json

JSON_OPTIONS = {"ignoreNullFields": "false"}


def evidence_json(df: DataFrame, columns: list[str]) -> Column:
    """Compact JSON of ``columns`` with sorted keys and explicit nulls."""
    ordered = sorted(columns)
    return F.to_json(F.struct(*normalize_for_json(df, ordered)), JSON_OPTIONS)


def fingerprint(rule_id: Column, evidence: Column) -> Column:
    """First 16 lower-case hex digits of SHA-256 over ``rule_id|evidence``."""
    return F.substring(F.sha2(F.concat(rule_id, F.lit("|"), evidence), 256), 1, 16)


def with_fingerprint(df: DataFrame, rule_id: str, columns: list[str]) -> DataFrame:
    """Add ``rule_id``, ``evidence_json`` and ``violation_id`` to a rule's rows."""
    out = df.withColumn("rule_id", F.lit(rule_id)).withColumn("evidence_json", evidence_json(df, columns))
    return out.withColumn("violation_id", fingerprint(F.col("rule_id"), F.col("evidence_json")))

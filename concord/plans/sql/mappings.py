"""Reference SQL (DuckDB) for column fitness as entity id or email field."""

from __future__ import annotations

from pyspark.sql import types as T

from concord.sources.catalog import SOURCE_TABLES, landing_schema

# Exactly one '@', something before it, a '.' after it, no white space.
EMAIL_SHAPE = r"[^@\s]+@[^@\s]*\.[^@\s]*"


def _column(table: str, field: T.StructField) -> str:
    c = field.name
    key = (f"count({c}) = count(*) AND count(DISTINCT {c}) = count(*)")
    if isinstance(field.dataType, T.StringType):
        share = (f"CASE WHEN count({c}) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE "
                 f"regexp_full_match({c}, '{EMAIL_SHAPE}')) AS DOUBLE) / count({c}) END")
    else:
        share = "CAST(NULL AS DOUBLE)"
    return (f"SELECT '{table}' AS table_name, '{c}' AS column_name, {key} AS is_key_candidate, "
            f"{share} AS email_share FROM {table}")


SUGGEST_MAPPINGS = "\nUNION ALL\n".join(_column(t, f) for t in SOURCE_TABLES for f in landing_schema(t).fields)

"""Reference SQL (DuckDB) for the onboarding scan: pick categorical columns, then profile them."""

from __future__ import annotations

from pyspark.sql import types as T

from concord.sources.catalog import SOURCE_TABLES, landing_schema


def _candidates():
    for table in SOURCE_TABLES:
        pos = 0
        for f in landing_schema(table).fields:
            name = f.name
            if isinstance(f.dataType, T.StringType) and name != "id" and not name.endswith(("_id", "_at", "email")):
                pos += 1
                yield table, name, pos


_values = "\n  UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {p} AS pos, {c} AS value FROM {t}" for t, c, p in _candidates())

ONBOARDING_PROFILE_RUN = f"""
WITH v AS (
  {_values}),
lengths AS (SELECT table_name, column_name, pos, max(length(value)) AS longest FROM v GROUP BY ALL),
chosen AS (
  SELECT table_name, column_name FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY pos) AS rk FROM lengths
    WHERE longest IS NULL OR longest <= 100) WHERE rk <= 5),
c AS (SELECT table_name, column_name, value, count(*) AS n FROM v JOIN chosen USING (table_name, column_name)
      GROUP BY ALL),
card AS (SELECT table_name, column_name, count(value) AS cardinality FROM c GROUP BY ALL),
r AS (SELECT c.*, row_number() OVER (PARTITION BY table_name, column_name ORDER BY n DESC, value ASC NULLS FIRST) AS rk
      FROM c)
SELECT r.table_name, r.column_name, CAST(k.cardinality AS BIGINT) AS cardinality, false AS is_high,
       CAST(r.rk AS INTEGER) AS value_rank, r.value, CAST(r.n AS BIGINT) AS value_count
FROM r JOIN card k USING (table_name, column_name) WHERE k.cardinality <= 50 AND r.rk <= 20
UNION ALL
SELECT table_name, column_name, NULL, true, NULL, NULL, NULL FROM card WHERE cardinality > 50"""

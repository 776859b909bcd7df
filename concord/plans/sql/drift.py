"""Reference SQL (DuckDB) for schema drift: landed columns against the declared schemas."""

from __future__ import annotations

from concord.sources.catalog import DECLARED_SCHEMAS

# DuckDB type names of landed columns and the simple type names reported for them.
TYPE_NAMES = {"VARCHAR": "string", "BIGINT": "bigint", "INTEGER": "int", "BOOLEAN": "boolean",
              "TIMESTAMP WITH TIME ZONE": "timestamp", "TIMESTAMP": "timestamp_ntz", "DOUBLE": "double",
              "DATE": "date"}

_declared = ", ".join(f"('{t}', '{c}', '{d.simpleString()}')" for t, cols in DECLARED_SCHEMAS.items()
                      for c, d in cols)
_types = ", ".join(f"('{k}', '{v}')" for k, v in TYPE_NAMES.items())
_tables = ", ".join(f"'{t}'" for t in DECLARED_SCHEMAS)

SCHEMA_DRIFT_REPORT = f"""
WITH declared(table_name, column_name, type_name) AS (VALUES {_declared}),
names(duck_type, type_name) AS (VALUES {_types}),
landed AS (
  SELECT c.table_name, c.column_name, coalesce(n.type_name, lower(c.data_type)) AS type_name
  FROM information_schema.columns c LEFT JOIN names n ON n.duck_type = c.data_type
  WHERE c.table_name IN ({_tables}))
SELECT l.table_name, l.column_name, 'added' AS change, l.type_name AS landed_type
FROM landed l LEFT JOIN declared d USING (table_name, column_name) WHERE d.column_name IS NULL
UNION ALL
SELECT l.table_name, l.column_name, 'retyped', l.type_name
FROM landed l JOIN declared d USING (table_name, column_name) WHERE d.type_name <> l.type_name
UNION ALL
SELECT d.table_name, d.column_name, 'missing', NULL
FROM declared d LEFT JOIN landed l USING (table_name, column_name) WHERE l.column_name IS NULL"""

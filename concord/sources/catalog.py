"""Source catalog: where each landed table lives and what it must contain.

A connected system lands one folder (or file) per table under a root, named
``<system>_<table>``.  Landings may gain columns over time, so reads merge
schemas and keep any column they find; the declared columns are cast to their
declared types so that rules always see the same types, also where only some
files of a landing have changed a type.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, B, TS = T.StringType(), T.LongType(), T.BooleanType(), T.TimestampType()

# The declared columns of the eight source tables the rules read.  Landings
# also carry ``synced_at`` (when the row landed) and may carry more.
DECLARED_SCHEMAS: dict[str, list[tuple[str, T.DataType]]] = {
    "crm_account": [("id", S), ("name", S), ("type", S), ("description", S), ("status", S)],
    "crm_contact": [("id", S), ("account_id", S), ("first_name", S), ("last_name", S),
                    ("email", S), ("description", S)],
    "billing_customer": [("id", S), ("email", S), ("created", TS)],
    "billing_subscription_history": [("id", S), ("customer_id", S), ("status", S),
                                     ("billing", S), ("is_current", B)],
    "billing_invoice": [("id", S), ("customer_id", S), ("subscription_id", S), ("status", S),
                        ("total", L), ("created", TS)],
    "billing_charge": [("id", S), ("customer_id", S)],
    "billing_refund": [("id", S), ("charge_id", S), ("status", S), ("created", TS)],
    "marketing_contact": [("id", L), ("property_email", S), ("property_firstname", S),
                          ("property_lastname", S), ("property_tk_seed_id", S),
                          ("property_tk_current_sequence", S), ("property_hs_lead_status", S)],
}

SOURCE_TABLES: tuple[str, ...] = tuple(DECLARED_SCHEMAS)

# Known types of columns beyond the declared ones, used when a landing is read
# as a stream and needs its full schema up front.
LANDING_EXTRAS: dict[str, list[tuple[str, T.DataType]]] = {
    "crm_account": [("synced_at", TS)],
    "crm_contact": [("synced_at", TS)],
    "billing_customer": [("synced_at", TS)],
    "billing_subscription_history": [("valid_from", TS), ("synced_at", TS)],
    "billing_invoice": [("currency", S), ("synced_at", TS)],
    "billing_charge": [("invoice_id", S), ("amount", L), ("status", S), ("created", TS),
                       ("synced_at", TS)],
    "billing_refund": [("amount", L), ("reason", S), ("synced_at", TS)],
    "marketing_contact": [("synced_at", TS)],
}

# Workflow tables the jobs also read.
WORKFLOW_TABLES: tuple[str, ...] = ("action_audit", "spec_submissions", "status_vocabulary",
                                    "reasoning_responses")


def landing_schema(table: str) -> T.StructType:
    """Declared columns first, then the known landing columns."""
    fields = DECLARED_SCHEMAS[table] + LANDING_EXTRAS.get(table, [])
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def as_landed(rows: DataFrame, table: str) -> DataFrame:
    """``rows`` with the columns of ``landing_schema``; missing ones are NULL, others are left out."""
    return rows.select([F.col(f.name).cast(f.dataType).alias(f.name) if f.name in rows.columns
                        else F.lit(None).cast(f.dataType).alias(f.name) for f in landing_schema(table)])


def table_path(root: str, table: str) -> str:
    """Location of a landed table: a Parquet file or folder under ``root``."""
    return f"{root.rstrip('/')}/{table}.parquet"


def _conform(df: DataFrame, table: str) -> DataFrame:
    """Cast declared columns to their declared types; keep other columns."""
    declared = dict(DECLARED_SCHEMAS.get(table, []))
    present = {f.name: f.dataType for f in df.schema.fields}
    cols: list[Column] = []
    for name in df.columns:
        want = declared.get(name)
        if want is not None and present[name] != want:
            cols.append(F.col(name).cast(want).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(cols)


def landed_parts(spark: SparkSession, root: str, table: str) -> list[DataFrame]:
    """A landing with the types in its files: one DataFrame, or one per schema if files disagree on a type."""
    path = table_path(root, table)
    reader = spark.read.option("mergeSchema", "true")
    try:
        return [reader.parquet(path)]
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
    by_schema: dict[str, list[str]] = {}
    for file in spark.read.schema(landing_schema(table)).parquet(path).inputFiles():
        by_schema.setdefault(spark.read.parquet(unquote(file)).schema.json(), []).append(unquote(file))
    return [spark.read.parquet(*files) for files in by_schema.values()]


def load_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one landed table, merging schemas across its files.

    Where files disagree on the type of a column that is not declared, it becomes text.
    """
    parts = [_conform(part, table) for part in landed_parts(spark, root, table)]
    types: dict[str, set[str]] = {}
    for part in parts:
        for name, dtype in part.dtypes:
            types.setdefault(name, set()).add(dtype)
    mixed = {name: F.col(name).cast("string") for name, found in types.items() if len(found) > 1}
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  [p.withColumns({n: c for n, c in mixed.items() if n in p.columns}) for p in parts] if mixed else parts)


def is_unreadable(error: Exception) -> bool:
    """Whether an error says that data is missing or damaged, not that its executor was lost or the query is wrong."""
    return any(sign in str(error) for sign in (
        "PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA", "FAILED_READ_FILE", "CANNOT_READ_FILE_FOOTER", "is not a Parquet file"))


def read_error(df: DataFrame, column: str) -> str | None:
    """The first line of the error that reading all of ``column`` gives; None if it can be read."""
    try:
        df.agg(F.max(F.xxhash64(column))).collect()
    except (PySparkException, Py4JJavaError) as error:
        if not is_unreadable(error):
            raise
        return str(error).splitlines()[0]
    return None


def source_scan(spark: SparkSession, root: str, system: str, table: str) -> DataFrame:
    """Read a table by system and name, e.g. ``("billing", "invoice")``."""
    return load_table(spark, root, f"{system}_{table}")


class Sources(Mapping[str, DataFrame]):
    """Lazily loaded tables of one root; a mapping from name to DataFrame.

    Rules take a ``Mapping[str, DataFrame]``, so a plain dict of DataFrames
    (for example snapshots corrected in memory) works just as well.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            if name not in SOURCE_TABLES and name not in WORKFLOW_TABLES:
                raise KeyError(name)
            self._cache[name] = load_table(self.spark, self.root, name)
        return self._cache[name]

    def __iter__(self):
        return iter(SOURCE_TABLES)

    def __len__(self) -> int:
        return len(SOURCE_TABLES)

    def replace(self, **tables: DataFrame) -> "Sources":
        """A copy with some tables replaced, the rest still read lazily."""
        merged = dict(self._cache)
        merged.update(tables)
        return Sources(self.spark, self.root, merged)


def load_sources(spark: SparkSession, root: str, tables: Iterable[str] | None = None) -> Sources:
    """The source tables under ``root``, read on first use."""
    src = Sources(spark, root)
    for name in tables or ():
        src[name]
    return src

"""Profiling, onboarding proposals and data-quality reports over the sources."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from concord.functions.text import email_key
from concord.operators import profiling as prof
from concord.sources.catalog import DECLARED_SCHEMAS, SOURCE_TABLES, is_unreadable, read_error

Tables = Mapping[str, DataFrame]
# Table, column (None: the whole table) and message.
ReadError = tuple[str, str | None, str]
ERROR_SCHEMA = "table_name string, column_name string, error string"

PROFILE_COLUMNS = ["table_name", "column_name", "cardinality", "is_high", "value_rank", "value", "value_count"]

# Categorical status and type columns whose full frequency tables are reported.
CATEGORICAL_COLUMNS = {
    "crm_account": ["type", "status"],
    "billing_subscription_history": ["status", "billing"],
    "billing_invoice": ["status", "currency"],
    "billing_charge": ["status"],
    "billing_refund": ["status", "reason"],
    "marketing_contact": ["property_tk_current_sequence", "property_hs_lead_status"],
}

# Label columns whose spellings are grouped into a proposed vocabulary.
LABEL_COLUMNS = {
    "crm_account": ["status", "type"],
    "billing_subscription_history": ["status"],
    "marketing_contact": ["property_tk_current_sequence", "property_hs_lead_status"],
}

# The email column of each system's person table.
EMAIL_COLUMNS = (("crm_contact", "email"), ("billing_customer", "email"), ("marketing_contact", "property_email"))


def profile_columns(src: Tables, columns: Mapping[str, Sequence[str] | None], cap: int = 50, k: int = 20) -> DataFrame:
    """Exact cardinality and top values of the named columns (``None`` means all of a table's)."""
    long = prof.long_tables({t: src[t] for t in columns}, {t: c for t, c in columns.items() if c})
    return prof.profile_long(long, cap, k).select(PROFILE_COLUMNS)


def categorical_candidates(df: DataFrame, max_columns: int = 5, max_length: int = 100) -> list[str]:
    """Up to ``max_columns`` categorical columns of a table, in schema order.

    Strings only; not ``id`` and not ending ``_id``, ``_at`` or ``email``;
    longest value at most ``max_length`` characters.  The length test is one
    aggregate over the table returning one number per column.
    """
    names = [f.name for f in df.schema.fields
             if isinstance(f.dataType, T.StringType) and f.name != "id"
             and not f.name.endswith(("_id", "_at", "email"))]
    if not names:
        return []
    lengths = df.agg(*[F.max(F.length(F.col(c))).alias(c) for c in names]).collect()[0]
    chosen = [c for c in names if lengths[c] is None or lengths[c] <= max_length]
    return chosen[:max_columns]


def readable_tables(read_table: Callable[[str], DataFrame], tables: Sequence[str] = SOURCE_TABLES
                    ) -> tuple[dict[str, DataFrame], list[ReadError]]:
    """The tables that ``read_table`` can open, and an error for each that is missing or damaged."""
    found, errors = {}, []
    for name in tables:
        try:
            found[name] = read_table(name)
        except (PySparkException, Py4JJavaError) as error:
            if not is_unreadable(error):
                raise
            errors.append((name, None, str(error).splitlines()[0]))
            logging.getLogger(__name__).warning("onboarding skips table %s: %s", name, error)
    return found, errors


def without_damaged_columns(tables: Mapping[str, DataFrame], work: Callable[[dict[str, DataFrame]], Any]
                            ) -> tuple[Any, list[ReadError]]:
    """What ``work`` makes of the tables; if it meets damaged data, of all columns that can be read.

    Columns are tried one by one only after ``work`` has failed.  Each that cannot be read gives an error.
    """
    try:
        return work(dict(tables)), []
    except (PySparkException, Py4JJavaError) as error:
        if not is_unreadable(error):
            raise
    errors = [(t, c, message) for t, df in tables.items() for c in df.columns if (message := read_error(df, c))]
    damaged = {(t, c) for t, c, _ in errors}
    left = {t: df.select([c for c in df.columns if (t, c) not in damaged]) for t, df in tables.items()}
    return work({t: df for t, df in left.items() if df.columns}), errors


def onboarding_profile(spark: SparkSession, tables: Tables, max_columns: int = 5, cap: int = 50, k: int = 20) -> DataFrame:
    """Pick up to ``max_columns`` categorical columns per table and profile them."""
    picked = {name: cols for name, df in tables.items() if (cols := categorical_candidates(df, max_columns))}
    if not picked:
        return spark.createDataFrame([], "table_name string, column_name string, cardinality bigint, "
                                         "is_high boolean, value_rank int, value string, value_count bigint")
    long = prof.long_tables({t: tables[t] for t in picked}, picked)
    return prof.profile_long(long, cap, k).select(PROFILE_COLUMNS)


def distinct_counts(src: Tables, tables: Sequence[str] = SOURCE_TABLES) -> DataFrame:
    """Exact row, NULL and distinct counts of every column."""
    return prof.column_stats(prof.long_tables({t: src[t] for t in tables}))


def categorical_value_counts(src: Tables, columns: Mapping[str, Sequence[str]] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Full frequency table of categorical columns, values exactly as stored."""
    long = prof.long_tables({t: src[t] for t in columns}, columns)
    return prof.value_counts(long)


def email_top_values(src: Tables, k: int = 20) -> DataFrame:
    """The ``k`` most frequent raw email values per system."""
    long = prof.long_tables({t: src[t] for t, _ in EMAIL_COLUMNS}, {t: [c] for t, c in EMAIL_COLUMNS})
    return prof.top_values(long, k)


def approx_column_profile(src: Tables, tables: Sequence[str] = SOURCE_TABLES, rsd: float = 0.01) -> DataFrame:
    """Exact rows and NULLs, estimated distinct values, for every column of every table."""
    return prof.approx_column_stats(prof.long_tables({t: src[t] for t in tables}), rsd)


# Key columns whose heavy values skew joins and aggregations.
KEY_COLUMNS = {
    "billing_invoice": ["customer_id", "subscription_id"],
    "billing_customer": ["email"],
    "crm_contact": ["email"],
    "marketing_contact": ["property_email"],
}


def approx_heavy_keys(spark: SparkSession, src: Tables, columns: Mapping[str, Sequence[str]] = KEY_COLUMNS,
                      min_share: float = 0.01) -> DataFrame:
    """Values holding at least ``min_share`` of a key column's rows."""
    parts = [prof.heavy_keys(spark, src[t], t, cols, min_share) for t, cols in columns.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_drift(spark: SparkSession, landed_schemas: Mapping[str, Sequence[T.StructType]],
                 declared=DECLARED_SCHEMAS) -> DataFrame:
    """Added, missing and retyped columns of each landed table against its declared schema.

    ``landed_schemas`` gives the schemas found in each table's files.  A column
    that only some files have retyped is reported too; several new types are
    listed with commas.
    """
    rows = []
    for table, fields in declared.items():
        landed: dict[str, set[str]] = {}
        for schema in landed_schemas.get(table, ()):
            for field in schema.fields:
                landed.setdefault(field.name, set()).add(field.dataType.simpleString())
        want = dict(fields)
        for name, types in landed.items():
            if name not in want:
                rows.append((table, name, "added", ", ".join(sorted(types))))
            elif other := types - {want[name].simpleString()}:
                rows.append((table, name, "retyped", ", ".join(sorted(other))))
        for name in want:
            if name not in landed:
                rows.append((table, name, "missing", None))
    return spark.createDataFrame(rows, "table_name string, column_name string, change string, landed_type string")


def suggest_mappings(src: Tables, tables: Sequence[str] = SOURCE_TABLES) -> DataFrame:
    """Fitness of each column as an entity id (unique, no NULLs) or email field."""
    stats = distinct_counts(src, tables)
    text_cols = [(t, f.name) for t in tables for f in src[t].schema.fields if isinstance(f.dataType, T.StringType)]
    long = prof.long_tables({t: src[t] for t in tables},
                            {t: [c for tt, c in text_cols if tt == t] or src[t].columns[:1] for t in tables})
    shares = prof.email_like_share(long, text_cols)
    out = stats.join(shares, ["table_name", "column_name"], "left")
    return out.select("table_name", "column_name",
                      ((F.col("null_count") == 0) & (F.col("distinct_count") == F.col("row_count")))
                      .alias("is_key_candidate"),
                      F.col("email_share").cast("double"))


def _email_keys(src: Tables, table: str, column: str) -> DataFrame:
    return (src[table].select(email_key(F.col(column)).alias("k"))
            .where(F.col("k").isNotNull() & (F.col("k") != "")).distinct())


def key_overlap(src: Tables) -> DataFrame:
    """Distinct, shared and Jaccard overlap of the systems' email keys, per pair of systems."""
    parts = []
    for i in range(len(EMAIL_COLUMNS)):
        for j in range(i + 1, len(EMAIL_COLUMNS)):
            (lt, lc), (rt, rc_) = EMAIL_COLUMNS[i], EMAIL_COLUMNS[j]
            left = _email_keys(src, lt, lc).withColumn("l", F.lit(1))
            right = _email_keys(src, rt, rc_).withColumn("r", F.lit(1))
            both = left.join(right, "k", "full_outer").agg(
                F.count("l").alias("left_distinct"), F.count("r").alias("right_distinct"),
                F.count(F.when(F.col("l").isNotNull() & F.col("r").isNotNull(), F.lit(1))).alias("shared"))
            parts.append(both.select(F.lit(f"{lt}.{lc}").alias("left_column"), F.lit(f"{rt}.{rc_}").alias("right_column"),
                                     F.col("left_distinct").cast("bigint"), F.col("right_distinct").cast("bigint"),
                                     F.col("shared").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    denom = F.col("left_distinct") + F.col("right_distinct") - F.col("shared")
    return out.withColumn("jaccard", F.when(denom != 0, F.col("shared") / denom))


def normalized_label(c):
    """Lower-cased, trimmed, runs of white space, '-' and '_' turned into one space."""
    trimmed = F.regexp_replace(F.lower(c), r"^\s+|\s+$", "")
    return F.regexp_replace(trimmed, r"[\s\-_]+", " ")


def suggest_vocabulary(src: Tables, columns: Mapping[str, Sequence[str]] = LABEL_COLUMNS) -> DataFrame:
    """Group label spellings that differ only in case, padding or punctuation.

    The canonical spelling is the one with most rows (ties: smallest by code
    point).  Synonyms are not grouped.
    """
    columns = {t: found for t, names in columns.items() if t in src and (found := [c for c in names if c in src[t].columns])}
    long = prof.long_tables({t: src[t] for t in columns}, columns)
    counts = prof.value_counts(long.where(F.col("value").isNotNull()))
    counts = counts.withColumn("normalized", normalized_label(F.col("value")))
    return (counts.groupBy("table_name", "column_name", "normalized")
            .agg(F.min_by("value", F.struct((-F.col("row_count")).alias("c"), F.col("value").alias("v")))
                 .alias("canonical"),
                 F.array_sort(F.collect_set("value")).alias("variants"),
                 F.sum("row_count").cast("bigint").alias("total_count")))


def email_quality(src: Tables) -> DataFrame:
    """How fit each system's email column is as a join key; all rows counted.

    Rows are first counted per lower-cased value (partial counts per task, so
    a shared inbox on a third of all rows is no hot task), then summed.
    """
    parts = []
    for table, column in EMAIL_COLUMNS:
        c = F.col(column)
        nonempty = c.isNotNull() & (c != "")
        per_key = src[table].groupBy(F.lower(c).alias("k")).agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(c.isNull(), 1)).alias("null_rows"),
            F.count(F.when(c == "", 1)).alias("empty_rows"),
            F.count(F.when(nonempty & (c != F.regexp_replace(c, r"^\s+|\s+$", "")), 1)).alias("padded_rows"),
            F.count(F.when(nonempty & ~c.contains("@"), 1)).alias("no_at_rows"),
            F.count(F.when(F.size(F.split(c, "@")) >= 3, 1)).alias("multi_at_rows"),
            F.count(F.when(c != F.lower(c), 1)).alias("not_lower_rows"))
        sums = [F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in
                ["null_rows", "empty_rows", "padded_rows", "no_at_rows", "multi_at_rows", "not_lower_rows"]]
        totals = per_key.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), *sums,
            F.coalesce(F.sum(F.when(F.col("k").isNotNull() & (F.col("k") != "") & (F.col("n") >= 2), F.col("n"))),
                       F.lit(0)).alias("shared_rows"))
        parts.append(totals.select(F.lit(f"{table}.{column}").alias("column_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("column_name", *[F.col(c).cast("bigint") for c in
                                       ["rows", "null_rows", "empty_rows", "padded_rows", "no_at_rows",
                                        "multi_at_rows", "not_lower_rows", "shared_rows"]])


def duplicate_records(src: Tables, tables: Sequence[str] = SOURCE_TABLES) -> DataFrame:
    """Re-delivered rows and repeated or conflicting ids per table (id = first column)."""
    parts = []
    for t in tables:
        df = src[t]
        key = df.columns[0]
        versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_id = versions.groupBy(key).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_versions"))
        ids = per_id.agg(F.count(F.when(F.col("_rows") >= 2, 1)).alias("repeated_ids"),
                         F.count(F.when(F.col("_versions") >= 2, 1)).alias("conflicting_ids"),
                         F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"),
                         F.coalesce(F.sum("_versions"), F.lit(0)).alias("distinct_rows"))
        parts.append(ids.select(F.lit(t).alias("table_name"), F.col("rows").cast("bigint"),
                                F.col("distinct_rows").cast("bigint"),
                                (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
                                F.col("repeated_ids").cast("bigint"), F.col("conflicting_ids").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def history_integrity(history: DataFrame) -> DataFrame:
    """Subscriptions without exactly one current row, or with an unset flag.

    ``problem`` is the first that applies: several_current, no_current, null_flag.
    """
    per_id = history.groupBy("id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("is_current"), 1)).alias("current_rows"),
        F.count(F.when(F.col("is_current").isNull(), 1)).alias("null_flag_rows"))
    problem = (F.when(F.col("current_rows") > 1, "several_current")
               .when(F.col("current_rows") == 0, "no_current")
               .when(F.col("null_flag_rows") > 0, "null_flag"))
    return (per_id.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("id", F.col("row_count").cast("bigint"), F.col("current_rows").cast("bigint"),
                    F.col("null_flag_rows").cast("bigint"), "problem"))


def split_history(history: DataFrame, problems: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows of listed ids, validated rows of the others)."""
    ids = problems.select("id")
    return history.join(ids, "id", "left_semi"), history.join(ids, "id", "left_anti")

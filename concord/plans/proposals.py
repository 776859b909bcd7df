"""Onboarding proposals: what a newly connected company's tables mean, offered part by part.

The tables' columns are measured in one scan, and what stands out is proposed:
each table's id, email and status field, the tables that describe the same
people, the catalog rules, and a vocabulary from the observed status labels.
Every part has an id of its own, made from its content, so that a user can accept
some and leave others, and a later run offers the same part under the same id.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from concord.functions.text import email_key
from concord.operators import profiling as prof
from concord.plans.catalog import CATALOG
from concord.plans.profiles import suggest_vocabulary

MAPPING_SCHEMA = ("table_name string, id_field string, id_is_unique boolean, email_field string, status_field string, "
                  "same_as array<string>")
_ID_TYPES = (T.StringType, T.LongType, T.IntegerType, T.ShortType)


def column_facts(tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]]) -> dict[tuple[str, str], dict]:
    """Per column: rows, NULLs, estimated distinct values and the share of email-like values.

    Each task folds its rows into one row per column, so the result is as large as the schemas.
    """
    long = prof.long_tables({t: tables[t] for t, c in columns.items() if c}, columns)
    facts = long.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count("value").alias("filled"), F.approx_count_distinct("value", 0.01).alias("distinct"),
        F.count_if(F.col("value").rlike(prof.EMAIL_LIKE)).alias("emails"))
    return {(r.table_name, r.column_name): r.asDict() for r in facts.collect()}


def id_field(df: DataFrame, facts: Mapping[str, Mapping]) -> str | None:
    """The text or integer column without NULLs that has most distinct values; the earlier one if several have."""
    fit = [f.name for f in df.schema.fields if isinstance(f.dataType, _ID_TYPES) and f.name in facts
           and facts[f.name]["filled"] == facts[f.name]["rows"]]
    most = max((facts[c]["distinct"] for c in fit), default=0)
    # Only columns within the estimates' error of the best are counted exactly.
    close = [c for c in fit if facts[c]["distinct"] >= 0.9 * most]
    if len(close) < 2:
        return next(iter(close), None)
    exact = reduce(DataFrame.unionAll, [df.select(F.lit(i).alias("i"), F.col(c).cast("string").alias("v")) for i, c in enumerate(close)])
    counts = {r.i: r.n for r in exact.distinct().groupBy("i").agg(F.count(F.lit(1)).alias("n")).collect()}
    return close[max(range(len(close)), key=lambda i: (counts.get(i, 0), -i))]


def is_unique(df: DataFrame, column: str) -> bool:
    """Whether no two differing rows share a value of ``column``."""
    row = F.xxhash64(*[part for c in df.columns for part in (F.col(c).isNull(), F.col(c))])
    differing = df.groupBy(column).agg(F.min(row).alias("a"), F.max(row).alias("b")).where("a <> b")
    return differing.isEmpty()


def same_people(tables: Mapping[str, DataFrame], email_fields: Mapping[str, str]) -> dict[str, list[str]]:
    """Per table, the others that share an email with it; compared lower-cased, empty ones left out."""
    if not email_fields:
        return {}
    emails = reduce(DataFrame.unionAll, [tables[t].select(F.lit(t).alias("t"), email_key(F.col(c)).alias("email"))
                                         for t, c in email_fields.items()])
    # There are no more distinct sets than combinations of tables.
    together = (emails.where("email <> ''").groupBy("email").agg(F.array_sort(F.collect_set("t")).alias("ts"))
                .where("size(ts) > 1").select("ts").distinct().collect())
    pairs = {pair for r in together for pair in permutations(r.ts, 2)}
    return {t: sorted(b for a, b in pairs if a == t) for t in email_fields}


def propose_mappings(spark: SparkSession, tables: Mapping[str, DataFrame], facts: Mapping[tuple[str, str], Mapping]) -> DataFrame:
    """One row per table: its id, email and status field, and the tables about the same people."""
    found, emails = {}, {}
    for table, df in tables.items():
        own = {c: f for (t, c), f in facts.items() if t == table}
        share = {c: own[c]["emails"] / own[c]["filled"] for c, kind in df.dtypes if kind == "string" and c in own and own[c]["filled"]}
        email = max(share, key=share.get, default=None)
        if email and share[email] > 0.5:
            emails[table] = email
        status = next((c for c, kind in df.dtypes if kind == "string" and (c == "status" or c.endswith("_status"))), None)
        key = id_field(df, own)
        found[table] = (key, is_unique(df, key) if key else None, emails.get(table), status)
    alike = same_people(tables, emails)
    return spark.createDataFrame([(t, *row, alike.get(t, [])) for t, row in found.items()], MAPPING_SCHEMA)


def proposal_parts(spark: SparkSession, tables: Mapping[str, DataFrame], mappings: DataFrame) -> DataFrame:
    """Every part of the proposal: ``proposal_id``, ``kind``, ``item`` and its ``content`` as JSON.

    Kinds are ``entity`` (a table's mapping), ``rule`` (a catalog rule) and ``term`` (a status label with its spellings).
    """
    entities = mappings.select(F.lit("entity").alias("kind"), F.col("table_name").alias("item"), F.to_json(F.struct("*")).alias("content"))
    rules = spark.createDataFrame([(r.id, r.name, r.severity, r.description, list(r.tables), list(r.columns), r.explanation, [
        (a.target_system, a.action_type, dict(a.parameters), a.description) for a in r.actions]) for r in CATALOG],
        "id string, name string, severity string, description string, tables array<string>, columns array<string>, explanation string, "
        "actions array<struct<target_system:string,action_type:string,parameters:map<string,string>,description:string>>")
    rules = rules.select(F.lit("rule").alias("kind"), F.col("id").alias("item"), F.to_json(F.struct("*")).alias("content"))
    terms = suggest_vocabulary(tables).select(F.lit("term").alias("kind"), F.col("canonical").alias("item"), F.to_json(
        F.struct("table_name", "column_name", "canonical", "variants")).alias("content"))
    parts = entities.unionAll(rules).unionAll(terms)
    return parts.select(F.substring(F.sha2(F.concat_ws(":", "kind", "content"), 256), 1, 16).alias("proposal_id"), "kind", "item", "content")

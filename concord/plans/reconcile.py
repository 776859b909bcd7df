"""Reconcile: run catalog rules, put their violations in one envelope, report.

Rules return different columns, so each is projected to a common envelope
while its columns are still typed: canonical evidence text, a stable id, the
money at stake and the drafted corrective actions.  The envelopes of the
selected rules are then concatenated.  Everything downstream (counts,
samples, reports, approvals) reads the envelope.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from concord.functions.evidence import with_fingerprint
from concord.functions.text import email_key, name_key
from concord.functions.templates import parameters_json, render_template
from concord.plans.catalog import CATALOG, Rule, select_rules

ACTION_TYPE = T.StructType([
    T.StructField("action_idx", T.IntegerType()),
    T.StructField("target_system", T.StringType()),
    T.StructField("action_type", T.StringType()),
    T.StructField("parameters_json", T.StringType()),
    T.StructField("description", T.StringType()),
])

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("company_id", T.StringType()),
    T.StructField("rule_id", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("violation_id", T.StringType()),
    T.StructField("evidence_json", T.StringType()),
    T.StructField("impact_cents", T.LongType()),
    T.StructField("actions", T.ArrayType(ACTION_TYPE)),
])
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]


def fingerprinted(rule: Rule, src: Mapping[str, DataFrame]) -> DataFrame:
    """A rule's rows with ``rule_id``, ``evidence_json`` and ``violation_id`` added."""
    rows = rule.build(src)
    return with_fingerprint(rows, rule.id, list(rule.columns) or [c for c in rows.columns if c != "impact_cents"])


def actions_column(df: DataFrame, rule: Rule):
    """The drafted actions of each row, ordered by template index."""
    items = [F.struct(F.lit(i).alias("action_idx"), F.lit(t.target_system).alias("target_system"),
                      F.lit(t.action_type).alias("action_type"),
                      parameters_json(df, t.parameters).alias("parameters_json"),
                      render_template(df, t.description).alias("description"))
             for i, t in enumerate(rule.actions)]
    if not items:
        return F.array().cast(T.ArrayType(ACTION_TYPE))
    return F.array(*items).cast(T.ArrayType(ACTION_TYPE))


def person_key(rule: Rule) -> Column:
    """Whom a violation is about, as ``email:`` or ``name:`` and the key by which the rule links records."""
    columns = [F.col(c) for c in rule.person]
    return (F.concat(F.lit("email:"), email_key(*columns)) if len(columns) == 1
            else F.concat(F.lit("name:"), name_key(*columns)))


def rule_envelope(rule: Rule, src: Mapping[str, DataFrame], company_id: str, with_person: bool = False) -> DataFrame:
    """One rule's violations in the common envelope (plus the ``person`` they are about if asked)."""
    df = fingerprinted(rule, src)
    extra = [person_key(rule).alias("person")] if with_person else []
    return df.select(F.lit(company_id).alias("company_id"), "rule_id", F.lit(rule.severity).alias("severity"),
                     "violation_id", "evidence_json", F.col("impact_cents").cast("bigint"),
                     actions_column(df, rule).alias("actions"), *extra)


def empty_envelope(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], ENVELOPE_SCHEMA)


def reconcile(spark: SparkSession, src: Mapping[str, DataFrame], rule_ids: Iterable[str] | None = None,
              company_id: str = "demo", catalog=CATALOG, with_person: bool = False) -> DataFrame:
    """Every violation of the selected rules, in one envelope.

    ``rule_ids=None`` selects the whole catalog; unknown ids are ignored and
    an empty selection gives no rows.  Repeated rows are kept.
    """
    parts = [rule_envelope(r, src, company_id, with_person) for r in select_rules(rule_ids, catalog)]
    if not parts:
        empty = empty_envelope(spark)
        return empty.withColumn("person", F.lit(None).cast("string")) if with_person else empty
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fingerprints(src: Mapping[str, DataFrame], catalog=CATALOG) -> DataFrame:
    """``rule_id``, ``violation_id``, ``evidence_json`` of every catalog rule row."""
    parts = [fingerprinted(r, src).select("rule_id", "violation_id", "evidence_json") for r in catalog]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def monetary_impact(envelope: DataFrame) -> DataFrame:
    """EUR at stake per violation row: cents, and cents divided by 100 (NULL when unpriced)."""
    return envelope.select("rule_id", "violation_id", "impact_cents",
                           (F.col("impact_cents") / F.lit(100.0)).alias("impact_eur"))


def draft_actions(envelope: DataFrame) -> DataFrame:
    """One row per distinct violation and action template."""
    per_violation = envelope.dropDuplicates(["violation_id"]).select("rule_id", "violation_id", "actions")
    return (per_violation.select("rule_id", "violation_id", F.explode("actions").alias("a"))
            .select("rule_id", "violation_id", "a.action_idx", "a.target_system", "a.action_type",
                    "a.parameters_json", "a.description"))


def catalog_frame(spark: SparkSession, catalog=CATALOG) -> DataFrame:
    """The catalog's rules as a small table: position, id, name, severity, template count."""
    rows = [(i + 1, r.id, r.name, r.severity, len(r.actions)) for i, r in enumerate(catalog)]
    return spark.createDataFrame(rows, "position int, rule_id string, name string, severity string, "
                                       "action_count int")


def sample_per_rule(envelope: DataFrame, n: int = 3, rank_name: str = "sample_rank") -> DataFrame:
    """The first ``n`` distinct violation ids of each rule, ascending, with their envelope row.

    The rank filter lets Spark keep only ``n`` rows per rule in each task
    before the shuffle by rule, so a rule with billions of rows never sends
    them to one task.
    """
    if not 1 <= n:
        raise ValueError("n must be positive")
    distinct = envelope.dropDuplicates(["rule_id", "violation_id"])
    w = Window.partitionBy("rule_id").orderBy("violation_id")
    return (distinct.withColumn(rank_name, F.row_number().over(w))
            .where(F.col(rank_name) <= n))


def rule_summary(spark: SparkSession, envelope: DataFrame, n: int = 3, catalog=CATALOG) -> DataFrame:
    """Per catalog rule: name, severity, full violation count and sampled count.

    Rules without violations appear with zeros.  Counts are never capped.
    """
    counts = envelope.groupBy("rule_id").agg(F.count(F.lit(1)).alias("violation_count"),
                                             F.count_distinct("violation_id").alias("_distinct"))
    out = (catalog_frame(spark, catalog).join(counts, "rule_id", "left")
           .fillna(0, subset=["violation_count", "_distinct"]))
    return out.select("position", "rule_id", "name", "severity", "violation_count",
                      F.least(F.col("_distinct"), F.lit(n)).cast("bigint").alias("sampled_count")).orderBy("position")


def report_totals(summary: DataFrame) -> DataFrame:
    """Total violations and number of rules of a summary; exactly one row."""
    return summary.agg(F.coalesce(F.sum("violation_count"), F.lit(0)).cast("bigint").alias("total_violations"),
                       F.count(F.lit(1)).cast("bigint").alias("rule_count"))


def impact_by_rule(spark: SparkSession, envelope: DataFrame, catalog=CATALOG) -> DataFrame:
    """Money at stake per rule: counts, priced rows and the total, all five rules listed."""
    agg = envelope.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("violation_count"),
        F.count("impact_cents").alias("priced_count"),
        F.sum("impact_cents").alias("total_impact_cents"))
    out = catalog_frame(spark, catalog).join(agg, "rule_id", "left").fillna(0, subset=["violation_count",
                                                                                        "priced_count"])
    return out.select("rule_id", "violation_count", "priced_count",
                      F.col("total_impact_cents").cast("bigint").alias("total_impact_cents"),
                      (F.col("total_impact_cents") / F.lit(100.0)).alias("total_impact_eur"))


SAMPLE_TYPE = T.StructType([
    T.StructField("violation_id", T.StringType()),
    T.StructField("evidence_json", T.StringType()),
    T.StructField("impact_cents", T.LongType()),
    T.StructField("actions", T.ArrayType(ACTION_TYPE)),
])


def nested_report(spark: SparkSession, envelope: DataFrame, n: int = 3, catalog=CATALOG) -> DataFrame:
    """One row per catalog rule, in catalog order, with counts and its sampled violations.

    Samples are at most ``n`` (1 to 20) per rule, so collecting them per rule
    is bounded.
    """
    if not 1 <= n <= 20:
        raise ValueError("n must be between 1 and 20")
    summary = rule_summary(spark, envelope, n, catalog)
    samples = (sample_per_rule(envelope, n)
               .groupBy("rule_id")
               .agg(F.array_sort(F.collect_list(F.struct("violation_id", "evidence_json", "impact_cents",
                                                         "actions"))).alias("samples")))
    out = summary.join(samples, "rule_id", "left")
    return (out.select("position", "rule_id", "name", "severity", "violation_count", "sampled_count",
                       F.coalesce("samples", F.array().cast(T.ArrayType(SAMPLE_TYPE))).alias("samples"))
            .orderBy("position"))


def _invoice_key(subscription: Column, created: Column, total: Column) -> Column:
    """Names an invoice by what violations record of it."""
    return F.concat_ws("|", subscription, F.unix_micros(created), total)


def customer_exposure(envelope: DataFrame, src: Mapping[str, DataFrame]) -> DataFrame:
    """Per billing customer with catalog violations: counts by rule and money at stake.

    Rows of D1, D4 and D5 name their customer; D2 rows reach it through their
    subscription.  D3 involves no billing record and is not counted.  Each
    violation id counts once.  ``impact_cents`` sums the invoices at stake,
    each once however many violations concern it: those that D1 and D2 name
    and, for D5, every paid one.  Ranks clean-up work by what it is worth.
    """
    def evidence(name: str) -> Column:
        return F.get_json_object("evidence_json", f"$.{name}")

    created = F.coalesce(evidence("recent_invoice_created_at"), evidence("last_paid_invoice_created_at"))
    ev = envelope.dropDuplicates(["rule_id", "violation_id"]).select(
        "rule_id", "violation_id", "impact_cents", evidence("stripe_customer_id").alias("customer_id"),
        evidence("stripe_subscription_id").alias("_sub"),
        _invoice_key(evidence("stripe_subscription_id"), created.cast("timestamp"), F.col("impact_cents")).alias("invoice"))
    direct = ev.where(F.col("rule_id").isin("D1", "D4", "D5")).drop("_sub")
    owners = (src["billing_subscription_history"].select(F.col("id").alias("_sub"), "customer_id").distinct())
    via_sub = ev.where(F.col("rule_id") == "D2").drop("customer_id").join(owners, "_sub").drop("_sub")
    rows = direct.unionByName(via_sub)

    orphans = rows.where("rule_id = 'D5'").select("customer_id", "impact_cents").distinct()
    named = rows.where("rule_id in ('D1', 'D2')").select("customer_id", "invoice", "impact_cents").distinct()
    # What an orphan has paid is in its total already.
    paid = src["billing_invoice"].where("status = 'paid'").select(
        "customer_id", _invoice_key(F.col("subscription_id"), F.col("created"), F.col("total")).alias("invoice"))
    counted = paid.join(orphans, "customer_id", "left_semi")
    money = (named.join(counted, ["customer_id", "invoice"], "left_anti").drop("invoice").unionByName(orphans)
             .groupBy("customer_id").agg(F.sum("impact_cents").cast("bigint").alias("impact_cents")))

    def n(rule_id):
        return F.count(F.when(F.col("rule_id") == rule_id, 1)).cast("bigint")

    per_customer = rows.groupBy("customer_id").agg(
        n("D1").alias("churned_still_billed"), n("D2").alias("trial_but_paid"),
        n("D4").alias("refunded_still_marketed"), n("D5").alias("orphan_by_marker"),
        F.count(F.lit(1)).cast("bigint").alias("violation_count"))
    customers = src["billing_customer"].select(F.col("id").alias("customer_id"), "email")
    return (per_customer.join(money, "customer_id", "left").join(customers, "customer_id", "left")
            .select("customer_id", "email", "churned_still_billed", "trial_but_paid", "refunded_still_marketed",
                    "orphan_by_marker", "violation_count", "impact_cents",
                    (F.col("impact_cents") / F.lit(100.0)).alias("impact_eur")))

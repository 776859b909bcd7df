"""A company's configuration: the parts of an onboarding proposal that its users accepted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = {"entities": "entity", "rules": "rule", "terms": "term"}
CONFIGURATION = "company_id string, version int, items array<struct<kind:string,item:string,content:string>>"


def rejected_requests(requests: DataFrame) -> DataFrame:
    """``requests`` that name no entity or no rule, with the ``reason``."""
    reason = F.when(F.coalesce(F.size("entities"), F.lit(0)) < 1, "no entity").when(F.coalesce(F.size("rules"), F.lit(0)) < 1, "no rule")
    return requests.withColumn("reason", reason).where("reason is not null")


def accept_parts(parts: DataFrame, requests: DataFrame, current: DataFrame) -> DataFrame:
    """A new snapshot of the configurations, one row per company, with ``requests`` applied to ``current``.

    ``parts`` is a proposal as ``proposal_parts`` returns it.  A request holds
    ``request_no``, ``company_id`` and the ids of accepted ``entities``, ``rules``
    and ``terms``.  In order of their numbers, each replaces its company's whole
    configuration and adds 1 to the version; those that ``rejected_requests``
    lists change nothing.  Ids that were not proposed are skipped.
    """
    valid = requests.join(rejected_requests(requests).select("request_no"), "request_no", "left_anti")
    last = valid.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("replaced"), F.max_by(F.struct(*KINDS), "request_no").alias("accepted"))

    def named(column: str, kind: str):
        ids = F.array_distinct(F.coalesce(f"accepted.{column}", F.array().cast("array<string>")))
        return F.transform(ids, lambda i: F.struct(F.lit(kind).alias("kind"), i.alias("proposal_id")))

    accepted = F.concat(*[named(column, kind) for column, kind in KINDS.items()])
    found = last.select("company_id", F.inline(accepted)).join(parts, ["kind", "proposal_id"])
    items = found.groupBy("company_id").agg(F.array_sort(F.collect_list(F.struct("kind", "item", "content"))).alias("new_items"))
    changed = last.select("company_id", "replaced").join(items, "company_id", "left")
    return current.join(changed, "company_id", "full_outer").select(
        "company_id", (F.coalesce("version", F.lit(0)) + F.coalesce("replaced", F.lit(0))).cast("int").alias("version"),
        F.when(F.col("replaced").isNull(), F.col("items"))
        .otherwise(F.coalesce("new_items", F.array().cast("array<struct<kind:string,item:string,content:string>>"))).alias("items"))


def configuration_items(configurations: DataFrame) -> DataFrame:
    """One row per accepted item: an entity with its fields, a rule, or a term with its spellings."""
    rows = configurations.select("company_id", "version", F.inline("items"))

    def field(name: str):
        return F.when(F.col("kind") == "entity", F.get_json_object("content", f"$.{name}")).alias(name)

    spellings = F.from_json(F.get_json_object("content", "$.variants"), "array<string>")
    return rows.select("company_id", "version", "kind", "item", field("id_field"), field("email_field"), field("status_field"),
                       F.when(F.col("kind") == "term", spellings).alias("aliases"))

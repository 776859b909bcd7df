"""Status labels of different systems that mean the same, found through the people who carry them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from concord.functions.text import email_key
from concord.operators.relational import current_rows
from concord.operators.vocabulary import contact_status_label

Tables = Mapping[str, DataFrame]
SYSTEMS = ("salesforce", "stripe", "hubspot")


def labelled_people(src: Tables) -> DataFrame:
    """``(system, person, label)``: the status labels that each system gives a person, an email in lower case."""
    customers = src["billing_customer"].select(email_key(F.col("email")).alias("person"), F.col("id").alias("customer_id"))
    states = current_rows(src["billing_subscription_history"]).select("customer_id", F.col("status").alias("label")).distinct()
    parts = {
        "salesforce": src["crm_contact"].select(email_key(F.col("email")).alias("person"),
                                                contact_status_label(F.col("description")).alias("label")),
        "stripe": customers.join(states, "customer_id").select("person", "label"),
        "hubspot": src["marketing_contact"].select(email_key(F.col("property_email")).alias("person"),
                                                   F.col("property_tk_current_sequence").alias("label"))}
    rows = reduce(DataFrame.unionByName, [df.withColumn("system", F.lit(name)) for name, df in parts.items()])
    return rows.where("person <> '' and label is not null").select("system", "person", "label").distinct()


def _information(both: Column, left: Column, right: Column, people: Column) -> Column:
    """Mutual information, in bits, of holding two labels, from how many of ``people`` hold both and each."""
    def part(n: Column, row: Column, column: Column) -> Column:
        return F.when(n > 0, n / people * F.log2(n * people.cast("double") / (row.cast("double") * column))).otherwise(0.0)

    return (part(both, left, right) + part(left - both, left, people - right) + part(right - both, people - left, right)
            + part(people - left - right + both, people - left, people - right))


def propose_synonyms(labels: DataFrame) -> DataFrame:
    """Pairs of labels of two systems that someone holds together, and which of them are proposed as synonyms.

    ``labels`` is what ``labelled_people`` returns, best as a written table, as it
    is read several times.  For two systems, only people with labels in both
    count.  A pair is proposed if more people hold both labels than chance would
    give, and neither label tells more about another label of the other system.
    """
    held = labels.groupBy("person").agg(*[
        F.array_sort(F.collect_set(F.when(F.col("system") == s, F.col("label")))).alias(s) for s in SYSTEMS])
    # Equal sets of labels are counted once; there are few of them, however many people there are.
    sets = reduce(DataFrame.unionByName, [
        held.where((F.size(a) > 0) & (F.size(b) > 0)).groupBy(F.col(a).alias("l"), F.col(b).alias("r"))
        .agg(F.count(F.lit(1)).alias("n")).withColumns({"left_system": F.lit(a), "right_system": F.lit(b)})
        for a, b in combinations(SYSTEMS, 2)])
    systems = ["left_system", "right_system"]
    lefts = sets.select(*systems, F.explode("l").alias("left_label"), "n").groupBy(*systems, "left_label").agg(F.sum("n").alias("left_people"))
    rights = sets.select(*systems, F.explode("r").alias("right_label"), "n").groupBy(*systems, "right_label").agg(F.sum("n").alias("right_people"))
    pairs = (sets.withColumn("left_label", F.explode("l")).withColumn("right_label", F.explode("r"))
             .groupBy(*systems, "left_label", "right_label").agg(F.sum("n").alias("people")))
    rows = (pairs.join(lefts, [*systems, "left_label"]).join(rights, [*systems, "right_label"])
            .join(sets.groupBy(*systems).agg(F.sum("n").alias("total")), systems))
    bits = F.round(_information(F.col("people"), F.col("left_people"), F.col("right_people"), F.col("total")), 9)
    together = F.col("people") * F.col("total") > F.col("left_people") * F.col("right_people")
    rows = rows.withColumn("mutual_information", bits).withColumn("fits", F.when(together, bits))
    best = [F.max("fits").over(Window.partitionBy(*systems, side)) for side in ("left_label", "right_label")]
    proposed = F.coalesce((F.col("fits") >= best[0]) & (F.col("fits") >= best[1]), F.lit(False))
    return rows.select("left_system", "left_label", "right_system", "right_label", "people", "left_people", "right_people",
                       "mutual_information", proposed.alias("proposed"))

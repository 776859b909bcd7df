"""Column profiles that follow the sources from landing to landing.

Each landing is measured once, by itself: rows, NULLs, a sketch of the distinct
values and, for columns with few, the values.  Later landings and reports merge
these small facts and never read earlier landings again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from concord.operators import profiling as prof
from concord.plans.profiles import without_damaged_columns
from concord.session import new_folder, run_folder
from concord.sources.stores import reread
from concord.streaming.snapshots import path_exists

# Size of the sketches, as a power of two: estimates are within about 1 % of the exact number.
SKETCH_BITS = 14
FACTS = ("landing_no int, table_name string, column_name string, row_count bigint, null_count bigint, sketch binary, "
         "few_values array<string>, error string")


def measure(spark: SparkSession, tables: Mapping[str, DataFrame], cap: int, folder: str) -> DataFrame:
    """One row per column of ``tables``, also where a table has no rows; ``few_values`` is NULL above ``cap`` values."""
    columns = spark.createDataFrame([(t, c) for t, df in tables.items() for c in df.columns], "table_name string, column_name string")
    key = ["table_name", "column_name"]
    # Values stay in their tasks: only counts and sketches are shuffled.
    counts = reread(spark, prof.long_tables(tables).groupBy(*key).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("value").isNull()).alias("null_count"),
        F.hll_sketch_agg("value", F.lit(SKETCH_BITS)).alias("sketch")), new_folder(folder, "counts"))
    # Sketches are exact for this few values, save for one chance in millions, so twice the cap leaves out none.
    few: dict[str, list[str]] = {}
    for row in counts.where(F.hll_sketch_estimate("sketch") <= 2 * cap).select(*key).collect():
        few.setdefault(row.table_name, []).append(row.column_name)
    facts = columns.join(counts, key, "left")
    if few:
        values = (prof.long_tables({t: tables[t] for t in few}, few).where("value is not null").distinct()
                  .groupBy(*key).agg(F.array_sort(F.collect_list("value")).alias("few_values")).where(F.size("few_values") <= cap))
        facts = facts.join(values, key, "left")
    else:
        facts = facts.withColumn("few_values", F.lit(None).cast("array<string>"))
    empty = F.coalesce(F.col("row_count") == F.col("null_count"), F.lit(True))
    return reread(spark, facts.fillna(0, ["row_count", "null_count"]).withColumn(
        "few_values", F.when(empty, F.array().cast("array<string>")).otherwise(F.col("few_values"))), new_folder(folder, "facts"))


class LandingProfiles:
    """Facts about every column of every landing; ``cap`` is how many distinct values are listed."""

    def __init__(self, spark: SparkSession, path: str, cap: int = 50):
        self.spark = spark
        self.path = path.rstrip("/")
        self.cap = cap

    def facts(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], FACTS)
        return self.spark.read.schema(FACTS).parquet(self.path)

    def add(self, landing_no: int, tables: Mapping[str, DataFrame]) -> bool:
        """Measure the rows of one landing; False if it has been added before, which changes nothing.

        A column that cannot be read gets its error instead of numbers.
        """
        if not self.facts().where(F.col("landing_no") == landing_no).isEmpty():
            return False
        folder = run_folder(self.spark, "landing-profile")
        found, damaged = without_damaged_columns(tables, lambda t: measure(self.spark, t, self.cap, folder))
        errors = self.spark.createDataFrame(damaged, "table_name string, column_name string, error string")
        rows = found.unionByName(errors, allowMissingColumns=True).withColumn("landing_no", F.lit(landing_no))
        rows.select(self.facts().columns).coalesce(1).write.mode("append").parquet(self.path)
        return True

    def profile(self) -> DataFrame:
        """Per landing and column: what all rows up to then hold, and the values that this landing brought.

        ``new_values`` is NULL once a column has had more than ``cap`` distinct
        values.  From a landing whose column could not be read on, all is NULL.
        """
        order = Window.partitionBy("table_name", "column_name").orderBy("landing_no")
        so_far, before = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(Window.unboundedPreceding, -1)

        def known(window) -> Column:
            return F.array_distinct(F.flatten(F.collect_list("few_values").over(window)))

        rows = self.facts().select(
            "landing_no", "table_name", "column_name", "few_values", known(so_far).alias("known"), known(before).alias("earlier"),
            F.max(F.col("few_values").isNull()).over(so_far).alias("many"), F.max(F.col("error").isNotNull()).over(so_far).alias("damaged"),
            F.sum("row_count").over(so_far).alias("row_count"), F.sum("null_count").over(so_far).alias("null_count"),
            F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)), F.lit(0)).alias("estimate"))
        listed = ~F.col("many") & (F.size("known") <= self.cap)
        distinct = F.when(F.col("many"), F.col("estimate")).otherwise(F.size("known")).cast("bigint")
        new = F.when(listed, F.array_sort(F.array_except("few_values", "earlier")))
        return rows.select("landing_no", "table_name", "column_name", *[
            F.when(~F.col("damaged"), c).alias(name) for name, c in (
                ("row_count", F.col("row_count")), ("null_count", F.col("null_count")), ("approx_distinct", distinct), ("new_values", new))])

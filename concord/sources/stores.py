"""Tables the workflow keeps: violation store, audit log and versioned snapshots.

Parquet has no in-place update, so every store is either append-only
(partitions keyed by run or batch, rewritten whole when replayed) or a series
of snapshots, where an update writes a new snapshot folder and never
overwrites the one being read.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from concord.plans.reconcile import ENVELOPE_SCHEMA
from concord.streaming.snapshots import path_exists


class ViolationStore:
    """Violations by company and id, partitioned by company and run.

    Each run writes its own partition (rewriting it if the run is replayed);
    within a run an id is stored once.  Lookup returns, per company and id,
    the row of the newest run that holds it.
    """

    COLUMNS = ["violation_id", "rule_id", "severity", "evidence_json", "impact_cents", "actions"]
    # Stated, as Spark would read the company folders 0042 and 42 as one number.
    SCHEMA = T.StructType([*ENVELOPE_SCHEMA.fields, T.StructField("run_no", T.LongType())])

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write_run(self, envelope: DataFrame, run_no: int | None = None) -> int:
        """Store one run's envelope; returns the run number used."""
        run_no = int(time.time() * 1000) if run_no is None else int(run_no)
        rows = (envelope.dropDuplicates(["company_id", "violation_id"])
                .select(*self.COLUMNS, "company_id", F.lit(run_no).cast("bigint").alias("run_no")))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("company_id", "run_no").parquet(self.path))
        return run_no

    def runs(self) -> DataFrame | None:
        """Every stored row; None if nothing has been stored."""
        return self.spark.read.schema(self.SCHEMA).parquet(self.path) if path_exists(self.spark, self.path) else None

    def latest(self) -> DataFrame:
        """One row per (company_id, violation_id): the newest run's row."""
        df = self.runs()
        if df is None:
            raise FileNotFoundError(self.path)
        return self._newest(df)

    @staticmethod
    def _newest(df: DataFrame) -> DataFrame:
        w = Window.partitionBy("company_id", "violation_id").orderBy(F.col("run_no").desc())
        return df.withColumn("_rk", F.row_number().over(w)).where("_rk = 1").drop("_rk")

    def trend(self) -> DataFrame:
        """Per company, run and rule: distinct violations stored and their money at stake."""
        df = self.runs()
        if df is None:
            raise FileNotFoundError(self.path)
        return (df.groupBy("company_id", "run_no", "rule_id")
                .agg(F.count(F.lit(1)).cast("bigint").alias("violations"),
                     F.count("impact_cents").cast("bigint").alias("priced"),
                     F.sum("impact_cents").cast("bigint").alias("impact_cents")))

    def lookup(self, company_id: str, violation_ids: DataFrame) -> DataFrame:
        """Newest stored rows of the given ids (a DataFrame with ``violation_id``) for one company."""
        df = self.runs()
        if df is None:
            raise FileNotFoundError(self.path)
        own = df.where(F.col("company_id") == company_id)
        return self._newest(own.join(violation_ids.select("violation_id"), "violation_id", "left_semi"))


class AuditLog:
    """Append-only log of action attempts, idempotent by attempt id.

    ``append`` skips rows whose id is already logged, so replaying a batch
    changes nothing; logged rows are never rewritten.  Each append lands in
    its own ``batch=`` partition.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self) -> DataFrame | None:
        """Every logged attempt; None if there is no log yet. A log that cannot be read is an error."""
        return self.spark.read.parquet(self.path).drop("batch") if path_exists(self.spark, self.path) else None

    def append(self, attempts: DataFrame, batch: str) -> str:
        """Append attempts whose ids are not logged yet; returns the batch folder.

        The log's ids are filtered against the batch's ids, and the few that
        match are removed from the batch.  The log's file list is
        fixed when the plan is built, so the rows written here are never read
        back by the same append.
        """
        new = attempts.dropDuplicates(["id"])
        logged = self.read()
        if logged is not None:
            seen = logged.select("id").join(new.select("id"), "id", "left_semi").distinct()
            new = new.join(seen, "id", "left_anti")
        staged = f"{self.path}/batch={batch}"
        new.select(*attempts.columns).write.mode("append").parquet(staged)
        return staged


def keyed_upsert(target: DataFrame, updates: DataFrame, keys: list[str], on_match: str = "replace",
                 version: str = "version") -> DataFrame:
    """A new snapshot of ``target`` with ``updates`` applied by key.

    Keys absent from ``target`` are inserted at version 1.  On a match,
    ``on_match="replace"`` takes the update's values and adds 1 to the
    version; ``"keep"`` leaves the stored row as it is.  ``updates`` must hold
    at most one row per key (fold earlier versions first); write the result
    to a new folder, never over the one ``target`` was read from.
    """
    if on_match not in ("replace", "keep"):
        raise ValueError("on_match must be 'replace' or 'keep'")
    values = [c for c in target.columns if c not in keys and c != version]
    old = target.select(*keys, *[F.col(c).alias(f"_o_{c}") for c in values + [version]],
                        F.lit(True).alias("_old"))
    new = updates.select(*keys, *[F.col(c).alias(f"_n_{c}") for c in values], F.lit(True).alias("_new"))
    joined = old.join(new, keys, "full_outer")
    take_new = F.col("_old").isNull() | (F.lit(on_match == "replace") & F.col("_new").isNotNull())
    bumped = (F.when(F.col("_old").isNull(), F.lit(1))
              .when(F.lit(on_match == "replace") & F.col("_new").isNotNull(), F.col(f"_o_{version}") + 1)
              .otherwise(F.col(f"_o_{version}")))
    out = joined.select(*keys, *[F.when(take_new, F.col(f"_n_{c}")).otherwise(F.col(f"_o_{c}")).alias(c)
                                 for c in values],
                        bumped.cast(target.schema[version].dataType).alias(version))
    return out.select(*target.columns)


def write_snapshot(df: DataFrame, folder: str, partitions: int | None = None) -> str:
    """Write ``df`` as a new snapshot folder and return its path."""
    out = df if partitions is None else df.repartition(partitions)
    out.write.mode("errorifexists").parquet(folder)
    return folder


def reread(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Materialize ``df`` once into a new ``folder`` and read it back.

    Cuts the lineage and lets several consumers share one computation.  The
    folder must not exist yet; nothing is overwritten.
    """
    df.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)

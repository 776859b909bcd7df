"""Continuous reconcile: read the source landings as streams and keep the violation store equal to the rules.

The eight source landings are read as file streams with their schemas and
merged into one stream (one struct column per table), so a single query and
a single checkpoint cover all of them.  Each micro-batch goes to an
``IncrementalReconciler``, which re-checks the people it concerns.  The result
after each batch equals the rules over all rows landed so far, whatever the
batch sizes, arrival order or restarts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.plans.incremental import IncrementalReconciler
from concord.sources.catalog import landing_schema
from concord.streaming.state import file_stream


def merged_stream(spark: SparkSession, landings: Mapping[str, str], max_files: int | None = 1) -> DataFrame:
    """One stream of ``(table_name, <table>: struct)`` rows over all landings."""
    parts = []
    for table, path in landings.items():
        s = file_stream(spark, path, landing_schema(table), max_files)
        parts.append(s.select(F.lit(table).alias("table_name"), F.struct(*s.columns).alias(table)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


class ContinuousReconciler:
    """Feeds new files of ``landings`` (folder by table) to the violation store under ``work_root``."""

    def __init__(self, spark: SparkSession, landings: Mapping[str, str], work_root: str,
                 company_id: str = "demo", rule_ids=None, compact_every: int = 10, buckets: int = 64):
        self.spark = spark
        self.landings = dict(landings)
        self.reconciler = IncrementalReconciler(spark, work_root, company_id, rule_ids, compact_every, buckets)
        self.in_full = False

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        # Written once, as each table of the batch is read several times.
        staged = f"{self.reconciler.root}/staged/batch={batch_id}"
        batch.write.mode("overwrite").option("compression", "zstd").partitionBy("table_name").parquet(staged)
        rows = self.spark.read.schema(batch.schema).parquet(staged)
        tables = {t: rows.where(F.col("table_name") == t).select(f"{t}.*") for t in self.landings}
        self.reconciler.add(tables, batch_id, self.in_full)

    def initial_load(self, checkpoint: str) -> None:
        """Process everything landed as the first batch, reconciled in full."""
        self.in_full = True
        try:
            self.run(checkpoint, max_files=None)
        finally:
            self.in_full = False

    def run(self, checkpoint: str, max_files: int | None = 1) -> None:
        """Process every landed file not yet seen, then stop."""
        stream = merged_stream(self.spark, self.landings, max_files)
        q = (stream.writeStream.foreachBatch(self._batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
        q.awaitTermination()

    def store(self, batches: int | None = None) -> DataFrame:
        """The violation store after the first ``batches`` batches (default: all)."""
        return self.reconciler.store(batches)

"""Clean snapshots of the landed source tables.

Each landing is read with its declared column types (added columns kept),
re-delivered duplicate rows are dropped (rows equal in every column, NULLs
equal) and the result is written as one snapshot folder per system and
table.  A table whose declared key column is missing fails.  A snapshot
folder that holds a ``_SUCCESS`` marker is finished and is not redone, so a
restarted load only redoes the tables it had not finished.  Snapshots are
written to their own folders, never over the landing being read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.sources.catalog import SOURCE_TABLES, load_table
from concord.streaming.snapshots import path_exists

KEY_COLUMN = "id"


class MissingKeyColumn(ValueError):
    """A landing lacks its declared key column."""


def snapshot_path(out_root: str, table: str) -> str:
    system, _, name = table.partition("_")
    return f"{out_root.rstrip('/')}/{system}/{name}"


def load_snapshots(spark: SparkSession, source_dir: str, out_root: str,
                   tables: Sequence[str] = SOURCE_TABLES) -> DataFrame:
    """Write a deduplicated snapshot per table; returns rows read, written and dropped per table."""
    stats = []
    for table in tables:
        landed = load_table(spark, source_dir, table)
        if KEY_COLUMN not in landed.columns:
            raise MissingKeyColumn(f"{table} has no {KEY_COLUMN} column")
        path = snapshot_path(out_root, table)
        if not path_exists(spark, f"{path}/_SUCCESS"):
            landed.dropDuplicates().write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
        read_n = landed.agg(F.count(F.lit(1)).alias("rows_read"))
        written_n = written.agg(F.count(F.lit(1)).alias("rows_written"))
        stats.append(read_n.withColumn("_k", F.lit(0)).join(written_n.withColumn("_k", F.lit(0)), "_k")
                     .select(F.lit(table).alias("table_name"), "rows_read", "rows_written"))
    out = stats[0]
    for s in stats[1:]:
        out = out.unionByName(s)
    return out.select("table_name", F.col("rows_read").cast("bigint"), F.col("rows_written").cast("bigint"),
                      (F.col("rows_read") - F.col("rows_written")).cast("bigint").alias("repeated_rows_dropped"))

"""Column profiling over whole tables.

Profiles work on a long format ``(table_name, column_name, value)`` built by
``unpivot``, so one scan and one shuffle serve every column of a table.
Value counts use map-side partial aggregation: a value held by a third of
all rows costs one partial count per task, not a hot task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from concord.functions.text import plain_ts_text, typed_text

# One '@' with something before it and a '.' after it, and no white space.
EMAIL_LIKE = r"^[^@\s]+@[^@\s]*\.[^@\s]*$"
LONG_SCHEMA = "table_name string, column_name string, value string"


def profile_text(c: Column, dtype: T.DataType) -> Column:
    """A value as profiles show it: digits, true/false, ``YYYY-MM-DD HH:MM:SS[.ffffff]``."""
    return typed_text(c, dtype, ts_format=plain_ts_text)


def long_format(df: DataFrame, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """``(table_name, column_name, value)`` rows, values as profile text."""
    columns = list(columns or df.columns)
    texts = [profile_text(F.col(c), df.schema[c].dataType).alias(c) for c in columns]
    stacked = df.select(*texts).unpivot([], columns, "column_name", "value")
    return stacked.select(F.lit(table_name).alias("table_name"), "column_name", "value")


def long_tables(tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Long format of several tables, concatenated."""
    parts = [long_format(df, name, (columns or {}).get(name)) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_counts(long: DataFrame) -> DataFrame:
    """Rows per ``(table, column, value)``; NULL is its own value."""
    return long.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


def ranked_values(counts: DataFrame, k: int, rank_name: str = "value_rank") -> DataFrame:
    """The ``k`` most frequent values per column: count descending, value ascending, NULL first."""
    w = Window.partitionBy("table_name", "column_name").orderBy(F.col("row_count").desc(),
                                                                 F.col("value").asc_nulls_first())
    return counts.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def profile_long(long: DataFrame, cap: int = 50, k: int = 20) -> DataFrame:
    """Cardinality per column and, unless it exceeds ``cap``, the top ``k`` values.

    Above ``cap``: one row with ``is_high``, without a number or values.  Exactly
    ``cap`` is not high.  Columns over the cap are dropped before ranking,
    so the ranking window only ever sees at most ``cap + 1`` values.
    """
    counts = value_counts(long)
    card = counts.groupBy("table_name", "column_name").agg(F.count("value").alias("cardinality"))
    low = card.where(F.col("cardinality") <= cap)
    ranked = ranked_values(counts.join(low, ["table_name", "column_name"], "left_semi"), k)
    low_rows = (ranked.join(low, ["table_name", "column_name"])
                .select("table_name", "column_name", "cardinality", F.lit(False).alias("is_high"),
                        F.col("value_rank").cast("int"), "value", F.col("row_count").alias("value_count")))
    high_rows = card.where(F.col("cardinality") > cap).select(
        "table_name", "column_name", F.lit(None).cast("bigint").alias("cardinality"), F.lit(True).alias("is_high"),
        F.lit(None).cast("int").alias("value_rank"), F.lit(None).cast("string").alias("value"),
        F.lit(None).cast("bigint").alias("value_count"))
    return low_rows.unionByName(high_rows)


def column_stats(long: DataFrame) -> DataFrame:
    """Exact rows, NULLs and distinct non-NULL values per column."""
    counts = value_counts(long)
    return counts.groupBy("table_name", "column_name").agg(
        F.sum("row_count").cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("row_count"))), F.lit(0)).cast("bigint")
        .alias("null_count"),
        F.count("value").cast("bigint").alias("distinct_count"))


def approx_column_stats(long: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and NULLs, estimated distinct values (HyperLogLog++) per column.

    Values are never shuffled: each task folds its rows into one fixed-size
    sketch per column and only the sketches are merged.
    """
    return long.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        (F.count(F.lit(1)) - F.count("value")).cast("bigint").alias("null_count"),
        F.approx_count_distinct("value", rsd).cast("bigint").alias("approx_distinct"))


def heavy_keys(spark: SparkSession, df: DataFrame, table_name: str, columns: Sequence[str],
               min_share: float = 0.01, support: float = 0.005) -> DataFrame:
    """Values holding at least ``min_share`` of a column's rows, with their row counts.

    Candidates come from ``freqItems`` (one pass; returns every value above
    ``support``, at most ``1/support`` per column, so the candidate list has a
    proven size bound).  Candidates are then counted exactly with a broadcast
    filter, and NULL is counted as a value.
    """
    freq = df.stat.freqItems(list(columns), support).collect()[0]
    n_rows = df.count()
    parts = []
    for c in columns:
        cands = [v for v in freq[f"{c}_freqItems"] if v is not None]
        text = F.col(c).cast("string")
        hit = text.isNull() | text.isin(cands) if cands else text.isNull()
        counted = (df.where(hit).groupBy(text.alias("value")).agg(F.count(F.lit(1)).alias("approx_rows"))
                   .where(F.col("approx_rows") >= F.lit(min_share * n_rows))
                   .select(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"), "value",
                           F.col("approx_rows").cast("bigint")))
        parts.append(counted)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_values(long: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` values with most rows per column, NULL and empty counting as values."""
    ranked = ranked_values(value_counts(long), k)
    return ranked.select("table_name", "column_name", F.col("value_rank").cast("int"), "value",
                         F.col("row_count").alias("value_count"))


def email_like_share(long: DataFrame, text_columns: Iterable[tuple[str, str]]) -> DataFrame:
    """Share of non-NULL values shaped like an email, per text column.

    Exactly one '@', at least one character before it, a '.' after it and
    no white space anywhere.
    """
    keys = {(t, c) for t, c in text_columns}
    agg = (long.where(F.col("value").isNotNull())
           .groupBy("table_name", "column_name")
           .agg((F.count(F.when(F.col("value").rlike(EMAIL_LIKE), F.lit(1))) / F.count(F.lit(1))).alias("email_share")))
    if not keys:
        return agg.where(F.lit(False))
    cond = F.lit(False)
    for t, c in keys:
        cond = cond | ((F.col("table_name") == t) & (F.col("column_name") == c))
    return agg.where(cond)

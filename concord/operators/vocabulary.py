"""Status vocabulary: mapping observed labels to canonical ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exact form of a CRM contact description that carries a lifecycle label:
# "[seed:<marker>] status=<label>", the label running to the end, over line breaks too.
_CONTACT_STATUS = r"(?s)^\[seed:[^\]]*\] status=(.+)\z"


def status_aliases(vocabulary: DataFrame, kind: str = "status") -> DataFrame:
    """``(alias, canonical)`` of one kind, one row per alias."""
    return (vocabulary.where(F.col("kind") == kind).select("alias", "canonical")
            .dropDuplicates(["alias"]))


def canonicalize(df: DataFrame, column: str, vocabulary: DataFrame, out: str = "canonical_status",
                 kind: str = "status") -> DataFrame:
    """Add ``out``: the canonical label of ``column`` (exact alias match); unknown labels pass through."""
    aliases = status_aliases(vocabulary, kind).withColumnRenamed("canonical", "_canon")
    joined = df.join(aliases, df[column] == aliases["alias"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_canon"), F.col(column))).drop("alias", "_canon")


def contact_status_label(description: Column) -> Column:
    """The label of an exactly formed ``[seed:...] status=<label>`` description, else NULL."""
    extracted = F.regexp_extract(description, _CONTACT_STATUS, 1)
    return F.when(extracted != "", extracted)

"""Prepare a corpus of documents for training: five stages, each written before the next one reads it.

    from corpus_pipeline import run
    tokens = run(spark, "/data/corpus")      # folder with documents.parquet and benchmark.parquet

A stage takes ``(spark, docs, source_dir)``. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.llm import bpe, decontamination, language, pii, simhash
from concord.llm.jobs import RANK_FILE
from concord.llm.tables import prepare, written


def _neutral(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` under column names that no operator uses, and the name that each column has there."""
    names = {c: f"column_{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def _original(found: DataFrame, names: dict[str, str], **changed: Column) -> DataFrame:
    """The columns of the documents by their own names, some with new values."""
    return found.select(*[changed.get(c, F.col(n)).alias(c) for c, n in names.items()])


def _with_lengths(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars``, if there is one, up to date with the texts."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else docs


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without any letters; where ``lang`` is NULL, put the predicted language.

    A given ``lang`` wins over the prediction, which is learned from the given ones, so wrong ones stay.
    """
    prepare(spark)
    model = language.train(docs, "text", "lang")
    neutral, names = _neutral(docs)
    found = language.identify(neutral, names["text"], model)
    known = found.where(F.coalesce("lang_pred", F.lit("")) != language.UNDETERMINED)
    return _original(known, names, lang=F.coalesce(names["lang"], "lang_pred"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id."""
    prepare(spark)
    neutral, names = _neutral(docs)
    numbered = neutral.withColumn("row", F.monotonically_increasing_id())
    rows = written(simhash.with_fingerprint(numbered, names["text"], shingle=3), "fingerprinted-documents")
    linked = simhash.near_duplicates(
        rows.select("row", F.col(names["doc_id"]).alias("id"), "fingerprint"), "id", radius=2)
    first = linked.groupBy("group_print").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"))
    return _original(rows.join(first.select("first.row"), "row", "left_semi"), names)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts; drop documents that mostly consist of them."""
    benchmark = prepare(spark).read.parquet(f"{source_dir}/benchmark.parquet")
    neutral, names = _neutral(docs)
    clean = decontamination.remove_passages(neutral, names["text"], benchmark, "item_id", "text")
    return _with_lengths(_original(clean, names))


def redact_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    prepare(spark)
    neutral, names = _neutral(docs)
    return _with_lengths(_original(pii.redact(neutral, names["text"]), names))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Each document's id and tokens."""
    prepare(spark)
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return bpe.tokenize(docs.select("doc_id", "text"), "text", ranks).select("doc_id", "token_ids")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", remove_benchmark_passages),
    ("personal data", redact_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the result is the last stage's table."""
    docs = prepare(spark).read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), f"corpus-{name.replace(' ', '-')}")
    return docs

"""Training-data jobs: one function per job, each taking ``(spark, source_dir)``.

``source_dir`` holds the tables ``documents``, ``pages``, ``embeddings``,
``benchmark`` and ``labels`` as Parquet.  Every job covers its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.llm import bpe, cover_tree, decontamination, html_wrappers, language, pii, quality, secrets, sharding, simhash, warc
from concord.llm.tables import prepare, written
from concord.session import run_folder

SHARDS = [f"shard-{i:04d}" for i in range(1024)]
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{source_dir}/{name}.parquet")


def _digest_of_list(values: Column) -> Column:
    return F.sha2(F.array_join(values, ","), 256)


def _span_digests(found: str, kinds: tuple[str, ...]) -> list[Column]:
    """Number of base spans by kind, their digest, and all spans as text, of the spans in column ``found``."""
    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(f"{found}.base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return [*map(number, kinds), F.sha2(listed(f"{found}.base"), 256).alias("base_sha256"), listed(f"{found}.all").alias("spans")]


def shard_placement(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard of every document."""
    return sharding.place(_table(spark, source_dir, "documents").select("doc_id"), ["doc_id"], SHARDS)


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its words, how many lie in benchmark passages, and of which items."""
    found = decontamination.find_passages(
        _table(spark, source_dir, "documents").select("doc_id", "text"), "text",
        _table(spark, source_dir, "benchmark"), "item_id", "text", keep_text=False)
    hit = decontamination.hit_words(F.col("passages"))
    return found.select(
        "doc_id", "passages.n_words", hit.alias("n_hit"), F.size("passages.items").cast("bigint").alias("n_items"),
        _digest_of_list(F.col("passages.items")).alias("items_sha256"), (hit > 0).alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near duplicates."""
    prints = simhash.with_fingerprint(
        _table(spark, source_dir, "documents").select("doc_id", "text"), "text", shingle=3, keep_text=False)
    linked = simhash.near_duplicates(written(prints, "document-fingerprints"), "doc_id", radius=2)
    return linked.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def token_round_trip(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: its number of tokens, and digests of the ids and of the bytes they decode to.

    ``tokenizer_dir`` holds the rank file; by default the folder named by ``TOKENIZER_DIR``.
    """
    ranks = bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return bpe.token_digests(_table(spark, source_dir, "documents").select("doc_id", "text"), "text", ranks)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document; a quarter, told by a checksum of the id, is held out of training."""
    docs = _table(spark, source_dir, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"))
    model = language.train(docs.where("not held_out"), "text", "lang")
    return language.identify(docs.select("doc_id", "text", "held_out"), "text", model, keep_text=False)


def archived_captures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back and describe each capture's payload."""
    path = run_folder(prepare(spark), "warc")
    warc.write_archives(_table(spark, source_dir, "pages"), path, "page_id", "url", "html")
    page_id = F.regexp_extract(F.col("payload").cast("string"), "^page-id: (-?[0-9]+)", 1)
    records = warc.read_records(spark, path).select(
        "record_id", "record_type", "concurrent_to", "refers_to", F.octet_length("payload").cast("bigint").alias("bytes"),
        F.sha1("payload").alias("digest"), F.when(F.col("record_type") == "metadata", page_id).alias("page_id"))
    captures = written(warc.assemble(written(records, "warc-records")).select(
        F.col("metadata.page_id").cast("bigint").alias("page_id"),
        *[f"response.{c}" for c in ("record_id", "record_type", "refers_to", "bytes", "digest")]), "warc-captures")
    held = captures.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.struct("page_id", "bytes", "digest").alias("held"))
    return captures.join(held, "refers_to", "left").select(
        "page_id", F.coalesce("held.bytes", "bytes").alias("payload_bytes"),
        F.coalesce("held.digest", "digest").alias("payload_digest"), "record_type", F.col("held.page_id").alias("refers_to"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    pages = _table(spark, source_dir, "pages").select("page_id", "url", "html")
    return html_wrappers.extract_text(pages, "url", "html").withColumn("n_chars", F.length("text").cast("bigint"))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vector: how many others have a cosine of 0.95 or more with it, and the smallest id in its group."""
    vectors = _table(spark, source_dir, "embeddings").select("vec_id", "embedding")
    return cover_tree.near_duplicates(vectors, "vec_id", "embedding", cosine=0.95).select(
        "vec_id", "n_links", "component_id", "kept")


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: how many emails, IP addresses, card and phone numbers, and where all personal data lies."""
    found = pii.find_personal_data(_table(spark, source_dir, "documents").select("doc_id", "text"), "text")
    return found.select("doc_id", *_span_digests("personal_data", pii.KINDS))


def secret_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: how many assigned secrets, access keys and hexadecimal keys, and where all secrets lie."""
    found = secrets.find_secrets(_table(spark, source_dir, "documents").select("doc_id", "text"), "text")
    return found.select("doc_id", *_span_digests("secrets", secrets.KINDS[:3]))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality score of every document, from its text and from its source, language and length."""
    labels = (_table(spark, source_dir, "labels").where("quality is not null and doc_id is not null")
              .groupBy("doc_id").agg(F.min("quality").alias("label")))
    share = min(1.0, quality.SAMPLE_ROWS / max(1, labels.count()))
    docs = _table(spark, source_dir, "documents").select(
        "doc_id", "text", "source", "lang", F.floor(F.log2(F.col("n_chars") + 1)).alias("magnitude"))
    described = ["source", "lang", "magnitude"]
    # The sample is as large as the training asks for, so its size does not follow the tables.
    taught = docs.join(F.broadcast(labels.sample(share, seed=7)), "doc_id", "left")
    models = quality.train(taught, "text", described, "label")
    return quality.score(docs, "text", described, models).select("doc_id", "text_score", "meta_score", "quality_score")

"""Write web captures as WARC archives and assemble them again from the records.

A capture is a transaction of three records: the request, the response (or a
revisit, if an equal payload is stored elsewhere) and metadata.  The request
and the metadata name the response they are concurrent to.  Archives are
written and read through Spark's text source with the blank line that ends
every record as separator, so they can lie wherever Spark can read and write.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

# Payloads of fewer bytes are stored again rather than referred to.
LEAST_SHARED_BYTES = 1000
_END = "\r\n\r\n"
_BATCH_BYTES = 8_000_000


def _urn(kind: str, page: Column, digest: Column) -> Column:
    digits = F.md5(F.concat_ws("|", F.lit(kind), page, digest))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"),
                    F.lit(">"))


def _record(kind: Column, block: Column, content_type: str, headers: dict[str, Column]) -> Column:
    """A record's text; headers whose value is NULL are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    return F.concat(
        F.concat_ws("\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), *lines,
                    F.lit(f"Content-Type: {content_type}"),
                    F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))),
        F.lit(_END), block)


def write_archives(pages: DataFrame, path: str, page_id: str, url: str, payload: str,
                   least_shared_bytes: int = LEAST_SHARED_BYTES) -> None:
    """Write a request, a response or revisit, and a metadata record for each page, as gzip files.

    Of the pages whose payloads are equal and have ``least_shared_bytes`` or
    more, the one with the largest id holds the response; the others revisit it.
    A NULL payload is empty.  Rows equal in id and payload are one capture.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.translate(url, "\r\n", "").alias("url"),
                        F.coalesce(F.col(payload), F.lit("")).alias("payload")).withColumn("digest", F.sha1("payload"))
    holders = (rows.where(F.octet_length("payload") >= least_shared_bytes).groupBy("digest")
               .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("pages")).where("pages > 1").drop("pages"))
    rows = rows.join(holders, "digest", "left")
    page = F.coalesce(F.col("page_id").cast("string"), F.concat(F.lit("without id "), F.coalesce("url", F.lit(""))))
    revisit = F.coalesce(F.col("holder") != F.coalesce("page_id", F.col("holder") - 1), F.lit(False))
    digest = F.concat(F.lit("sha1:"), F.col("digest"))
    own = _urn("response", page, F.col("digest"))
    date = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    shared = {"WARC-Date": date, "WARC-Target-URI": F.col("url")}
    host = F.regexp_extract(F.coalesce("url", F.lit("")), "^[a-z]+://([^/?#]*)", 1)
    target = F.regexp_replace(F.coalesce("url", F.lit("")), "^[a-z]+://[^/?#]*|#.*$", "")
    request = _record(
        F.lit("request"), F.concat(F.lit("GET "), F.when(target == "", "/").otherwise(target),
                                   F.lit(" HTTP/1.1\r\nHost: "), host, F.lit(_END)),
        "application/http; msgtype=request",
        {"WARC-Record-ID": _urn("request", page, F.col("digest")), "WARC-Concurrent-To": own, **shared})
    response = _record(
        F.when(revisit, "revisit").otherwise("response"),
        F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + _END),
                 F.when(revisit, "").otherwise(F.col("payload"))),
        "application/http; msgtype=response",
        {"WARC-Record-ID": own, "WARC-Payload-Digest": digest,
         "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
         "WARC-Refers-To": F.when(revisit, _urn("response", F.col("holder").cast("string"), F.col("digest"))), **shared})
    metadata = _record(
        F.lit("metadata"), F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit("\r\n")), F.lit("")),
        "application/warc-fields",
        {"WARC-Record-ID": _urn("metadata", page, F.col("digest")), "WARC-Concurrent-To": own, **shared})
    (rows.select(F.explode(F.array(request, response, metadata)).alias("value"))
     .write.option("lineSep", _END).option("compression", "gzip").text(path))


RECORD = pa.schema([(name, pa.string()) for name in (
    "record_id", "record_type", "concurrent_to", "refers_to", "target_uri")] + [("payload", pa.binary())])


class _Parser:
    """Cuts a stream of bytes into records."""

    def __init__(self):
        self.parts: list[bytes] = []
        self.size = 0
        self.headers: dict[str, str] | None = None
        self.need = 0

    def feed(self, data: bytes) -> Iterator[tuple]:
        self.parts.append(data)
        self.size += len(data)
        while self.size and self.size >= self.need:
            held = b"".join(self.parts)
            if self.headers is None:
                head, end, rest = held.partition(b"\r\n\r\n")
                if not end:
                    break
                if head and not head.startswith(b"WARC/"):
                    raise ValueError(f"not a WARC record: {head[:80]!r}")
                if head:  # else the line ends after a file's last record
                    lines = [line.partition(b":") for line in head.split(b"\r\n")[1:]]
                    self.headers = {k.decode().lower(): v.strip().decode() for k, _, v in lines}
                    self.need = int(self.headers["content-length"]) + len(_END)
            else:
                block, rest = held[:self.need - len(_END)], held[self.need:]
                yield self._row(self.headers, block)
                self.headers, self.need = None, 0
            self.parts, self.size = [rest], len(rest)

    @staticmethod
    def _row(headers: dict[str, str], block: bytes) -> tuple:
        if headers.get("content-type", "").startswith("application/http"):
            block = block.partition(b"\r\n\r\n")[2]
        return (*[headers.get(h) for h in (
            "warc-record-id", "warc-type", "warc-concurrent-to", "warc-refers-to", "warc-target-uri")], block)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzip archives in ``path``; the payload is the body of an HTTP message, else the block."""
    pieces = (spark.read.option("lineSep", _END).text(path)
              .select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece")))

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, parser, rows, size = None, _Parser(), [], 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), RECORD)], schema=RECORD)

        for batch in batches:
            for name, piece in zip(batch.column(0), batch.column(1)):
                if name != file:
                    file, parser = name, _Parser()
                for row in parser.feed(piece.as_py() + _END.encode()):
                    rows.append(row)
                    size += len(row[-1])
                if size >= _BATCH_BYTES or len(rows) >= 10_000:
                    yield batch_of(rows)
                    rows, size = [], 0
        if rows:
            yield batch_of(rows)

    return pieces.mapInArrow(parsed, from_arrow_schema(RECORD))


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: ``request``, ``response`` and ``metadata``, each a struct of the record's columns.

    Requests and metadata are joined to the response or revisit that they are
    concurrent to, and are NULL where an archive has none.  ``records`` is read
    three times, so it should be a written table.  Records met twice under one
    id count once.
    """
    single = records.dropDuplicates(["record_id"])

    def side(*kinds: str, name: str, key: str) -> DataFrame:
        return single.where(F.col("record_type").isin(*kinds)).select(
            F.col(key).alias("capture"), F.struct(*records.columns).alias(name))

    return (side("response", "revisit", name="response", key="record_id")
            .join(side("request", name="request", key="concurrent_to"), "capture", "left")
            .join(side("metadata", name="metadata", key="concurrent_to"), "capture", "left")
            .select("request", "response", "metadata"))

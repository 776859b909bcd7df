"""Landed source rows, kept so that the few rows behind a person can be found again without a scan.

Rules reach a record by several keys: a contact by its email, its account and
its name, a charge by its id and its customer.  Every row is stored once
for each key that leads to it, in a bucket named by a hash of that key, so a
lookup reads the buckets of the keys it asks for and no others.  Invoices, the most
numerous rows, are stored by subscription only; a customer leads to the subscriptions.
Only declared columns are stored, as rules read no others.

Every batch writes a folder of its own.  After each ten batches, their folders
are merged into one, and after each hundred, ten of these, so a lookup meets a
few folders however many batches came, and each row is rewritten seldom.  A batch is
written as it comes, without a shuffle; merging gathers each bucket in few files.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from concord.functions.text import email_key, name_key
from concord.sources.catalog import DECLARED_SCHEMAS, as_landed


def invoice_holder() -> Column:
    """The key by which an invoice is stored: its subscription, or its customer if it has none."""
    return F.coalesce("subscription_id", "customer_id")


def _ways() -> dict[str, tuple[str, Column]]:
    """Each way to find rows, by name: the table and the key that leads to a row."""
    def by(table: str, *columns: str) -> dict[str, tuple[str, Column]]:
        return {f"{table}.{c}": (table, F.col(c).cast("string")) for c in columns}

    return {
        **by("crm_account", "id"), **by("crm_contact", "account_id"), **by("billing_customer", "id"),
        **by("billing_subscription_history", "id", "customer_id"), **by("billing_invoice", "customer_id"),
        **by("billing_charge", "id", "customer_id"), **by("billing_refund", "charge_id"),
        "billing_invoice.holder": ("billing_invoice", invoice_holder()),
        "crm_contact.email": ("crm_contact", email_key(F.col("email"))),
        "billing_customer.email": ("billing_customer", email_key(F.col("email"))),
        "marketing_contact.email": ("marketing_contact", email_key(F.col("property_email"))),
        "crm_contact.name": ("crm_contact", name_key(F.col("first_name"), F.col("last_name"), F.col("email"))),
        "marketing_contact.name": ("marketing_contact", name_key(
            F.col("property_firstname"), F.col("property_lastname"), F.col("property_email")))}


def _stored(way: str) -> T.StructType:
    """The columns that are stored for a way."""
    if way == "billing_invoice.customer_id":
        return T.StructType([T.StructField(c, T.StringType()) for c in ("customer_id", "subscription_id")])
    return T.StructType([T.StructField(name, kind) for name, kind in DECLARED_SCHEMAS[_ways()[way][0]]])


def runs_covering(batches: int, fan: int = 10) -> Iterator[tuple[int, int]]:
    """The folders, as first and last batch, that together hold the first ``batches`` batches."""
    at, size = 0, 1
    while size * fan <= batches:
        size *= fan
    while size:
        while at + size <= batches:
            yield at, at + size - 1
            at += size
        size //= fan


class LandedRows:
    """The landed rows of all source tables, by every key that leads to them."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64, fan: int = 10):
        """``buckets`` must stay the same for one ``path``; more buckets let small batches read less."""
        self.spark, self.path, self.buckets, self.fan = spark, path.rstrip("/"), buckets, fan

    def _folder(self, way: str, first: int, last: int) -> str:
        return f"{self.path}/{way}/batches={first}-{last}"

    def _bucket(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int").alias("bucket")

    def _write(self, rows: Mapping[str, DataFrame], first: int, last: int) -> None:
        """Write the rows of each way; the ways are written side by side, as most are small."""
        def write(way: str) -> None:
            (rows[way].write.mode("overwrite").option("compression", "zstd").partitionBy("bucket")
             .parquet(self._folder(way, first, last)))

        with ThreadPoolExecutor(8) as pool:
            list(pool.map(write, rows))

    def add(self, tables: Mapping[str, DataFrame], batch_id: int) -> None:
        """Store a batch's rows; adding the batch again replaces what a stopped attempt left."""
        self._write({way: as_landed(tables[table], table).where(key.isNotNull()).select(*_stored(way).names, self._bucket(key))
                     for way, (table, key) in _ways().items()}, batch_id, batch_id)

    def merge(self, batches: int) -> None:
        """Merge the folders that became full with the last of ``batches`` batches."""
        size = self.fan
        while batches % size == 0:
            small = [(at, at + size // self.fan - 1) for at in range(batches - size, batches, size // self.fan)]
            # Rebalancing keeps files few and splits the bucket of a key that many rows share.
            self._write({way: self._read(way, small).hint("rebalance", "bucket") for way in _ways()}, batches - size, batches - 1)
            size *= self.fan

    def _read(self, way: str, runs: Iterable[tuple[int, int]]) -> DataFrame:
        schema = T.StructType([*_stored(way).fields, T.StructField("bucket", T.IntegerType())])
        # A folder per read, as each names its partitions anew.
        return reduce(DataFrame.unionByName, [self.spark.read.schema(schema).parquet(self._folder(way, *run)) for run in runs])

    def batch(self, way: str, batch_id: int) -> DataFrame:
        """The rows of one batch that have the key of ``way``."""
        return self._read(way, [(batch_id, batch_id)]).drop("bucket")

    def near(self, way: str, keys: DataFrame, batches: int) -> DataFrame:
        """The rows of the first ``batches`` batches (at least one) in the buckets to which the only column of ``keys`` leads.

        They hold what ``find`` returns and more, for a caller that joins them to ``keys`` anyway.
        """
        key = F.col(keys.columns[0]).cast("string")
        # At most as many numbers as there are buckets.
        buckets = [r.bucket for r in keys.where(key.isNotNull()).select(self._bucket(key)).distinct().collect()]
        return self._read(way, runs_covering(batches, self.fan)).where(F.col("bucket").isin(buckets)).drop("bucket")

    def find(self, way: str, keys: DataFrame, batches: int) -> DataFrame:
        """The rows of the first ``batches`` batches (at least one) to which ``way`` leads from the only column of ``keys``."""
        keys = keys.toDF("key").select(F.col("key").cast("string")).where("key is not null")
        return self.near(way, keys, batches).withColumn("key", _ways()[way][1]).join(keys, "key", "left_semi").drop("key")

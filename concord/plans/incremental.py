"""Incremental reconcile: keep a violation store equal to the rules over all landed rows, batch by batch.

Every violation is about people: D1, D2, D4 and D5 link records by equal
emails, D3 by equal names at one mail domain.  A batch of new rows can only
change violations about the people to whom its rows lead.  ``add``

1. stores the batch's rows where they can be found by key (``LandedRows``);
2. follows their keys to the people concerned, and from those with a contact from
   which a rule starts to the landed rows about them, reading only the buckets of those keys,
   and to invoices only where a rule asks for them;
3. runs the rules over these rows, and appends the people and their violations to the
   store's change log;
4. marks the batch as committed.

Readers see committed batches only, so they meet the store before or after a
batch, never in between.  A batch that was stopped is added again under its
number and replaces what it left; one that is committed already changes
nothing.  Violations of all other people stay as stored.  Violation ids are
content hashes, so approvals recorded against an id hold when it reappears.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from concord.functions.text import email_key, name_key
from concord.plans.catalog import select_rules
from concord.plans.reconcile import ENVELOPE_SCHEMA, reconcile
from concord.plans.rules import with_invoice_facts
from concord.sources.catalog import SOURCE_TABLES, as_landed, landing_schema
from concord.sources.landed import LandedRows, invoice_holder
from concord.sources.stores import reread
from concord.streaming.snapshots import newest_version, path_exists, version_path, versions, write_version

_BATCH = T.StructField("batch_id", T.LongType())
TOUCHED = T.StructType([T.StructField("person", T.StringType()), _BATCH])
STORED = T.StructType([*ENVELOPE_SCHEMA.fields, T.StructField("person", T.StringType())])
CHANGES = T.StructType([*STORED.fields, _BATCH])

Tables = Mapping[str, DataFrame]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


class IncrementalReconciler:
    """A violation store under ``root`` that follows landed rows. Batches are numbered from 0 without gaps."""

    def __init__(self, spark: SparkSession, root: str, company_id: str = "demo", rule_ids=None, compact_every: int = 10,
                 buckets: int = 64):
        """``compact_every``: write a base snapshot of the store after this many batches."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.company_id = company_id
        self.compact_every = compact_every
        self.landed = LandedRows(spark, f"{self.root}/landed", buckets)
        rules = select_rules(rule_ids)
        self.by_email = [r.id for r in rules if len(r.person) == 1]
        self.suspects = [r.suspects for r in rules if len(r.person) == 1]
        self.billed = [r.billed for r in rules if r.billed]
        self.by_name = [r.id for r in rules if len(r.person) > 1]

    @property
    def store_root(self) -> str:
        return f"{self.root}/store"

    def committed(self) -> int:
        """How many batches are committed."""
        return newest_version(self.spark, f"{self.store_root}/committed") + 1

    def add(self, tables: Tables, batch_id: int | None = None, in_full: bool = False) -> None:
        """Add a batch of new rows, by table; tables without new rows may be missing.

        ``batch_id`` is the next number by default.  ``in_full`` runs the rules over
        everything in ``tables``; it is faster for a first load, and only right for one.
        """
        done = self.committed()
        batch_id = done if batch_id is None else batch_id
        if batch_id < done:
            return
        if batch_id > done or (in_full and done):
            raise ValueError(f"batch {batch_id} cannot follow {done} committed batches" + " in full" * in_full)
        tables = {t: as_landed(tables[t], t) if t in tables else self.spark.createDataFrame([], landing_schema(t))
                  for t in SOURCE_TABLES}
        self.landed.add(tables, batch_id)
        work = f"{self.root}/work/{uuid.uuid4().hex}"

        def find(way: str, keys: DataFrame) -> DataFrame:
            return self.landed.find(way, keys, batch_id + 1)

        def kept(df: DataFrame, name: str) -> DataFrame:
            return reread(self.spark, df, f"{work}/{name}")

        if in_full:
            tables |= invoices_at_stake(tables, find, kept, self.billed)
            write_version(self._violations(tables, self.by_email + self.by_name), f"{self.store_root}/base", batch_id)
        else:
            self._recheck(batch_id, find, kept)
            if batch_id % self.compact_every == self.compact_every - 1:
                # A stopped attempt may have left a snapshot of this batch, which is replaced, not read.
                write_version(self._store_after(batch_id, batch_id - 1), f"{self.store_root}/base", batch_id)
        self.landed.merge(batch_id + 1)
        write_version(self.spark.range(1), f"{self.store_root}/committed", batch_id)

    def _violations(self, tables: Tables, rule_ids: list[str]) -> DataFrame:
        return reconcile(self.spark, tables, rule_ids, self.company_id, with_person=True)

    def _recheck(self, batch_id: int, find, kept) -> None:
        """Run the rules again for everyone whom the batch's rows concern."""
        emails, names = people_concerned(lambda way: self.landed.batch(way, batch_id), find, kept)
        emails, names = kept(emails.distinct(), "emails"), kept(names.distinct(), "names")
        touched = [emails.select(F.concat(F.lit("email:"), "email").alias("person")),
                   names.select(F.concat(F.lit("name:"), "name").alias("person"))]
        _write_batch(_union(touched), f"{self.store_root}/touched", batch_id)
        same_name = {"crm_contact": find("crm_contact.name", names), "marketing_contact": find("marketing_contact.name", names)}
        about = rows_about(emails, find, lambda way, keys: self.landed.near(way, keys, batch_id + 1), kept, self.suspects)
        about |= invoices_at_stake(about, find, kept, self.billed)
        fresh = [self._violations(about, self.by_email), self._violations(same_name, self.by_name)]
        _write_batch(_union(fresh), f"{self.store_root}/changes", batch_id)

    def _logged(self, name: str, schema: T.StructType) -> DataFrame:
        """One of the store's logs; empty if no batch has written to it."""
        path = f"{self.store_root}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def store(self, batches: int | None = None) -> DataFrame:
        """The violation store after the first ``batches`` batches (default: all that are committed)."""
        done = self.committed()
        return self._store_after((done if batches is None else min(batches, done)) - 1).drop("person")

    def _store_after(self, batch_id: int, newest_base: int | None = None) -> DataFrame:
        """The newest base snapshot (up to ``newest_base``) without the people touched since, and each touched
        person's violations from the latest batch that touched them."""
        bases = [v for v in versions(self.spark, f"{self.store_root}/base") if v <= (batch_id if newest_base is None else newest_base)]
        base = (self.spark.read.schema(STORED).parquet(version_path(f"{self.store_root}/base", bases[-1])) if bases
                else self.spark.createDataFrame([], STORED))
        since = F.col("batch_id").between(bases[-1] + 1 if bases else 0, batch_id)
        latest = self._logged("touched", TOUCHED).where(since).groupBy("person").agg(F.max("batch_id").alias("batch_id"))
        changed = self._logged("changes", CHANGES).where(since).join(latest, ["person", "batch_id"], "left_semi")
        return base.join(latest, "person", "left_anti").select(*STORED.names).unionByName(changed.select(*STORED.names))


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's rows to ``root`` partition ``batch_id``, replacing a replayed batch's rows."""
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def people_concerned(new, find, kept) -> tuple[DataFrame, DataFrame]:
    """The emails, and the names at a mail domain, whose violations new rows can change.

    ``new`` gives the new rows that have a key.  Records with an email name their person;
    subscriptions, invoices, charges and refunds lead there through their customer, accounts
    through their contacts.  ``kept`` writes a table that leads on to others and reads it back,
    so that a small one is sent to the rows it is looked up in, not these to it.
    """
    invoices = new("billing_invoice.holder")
    subscriptions = kept(invoices.select("subscription_id").distinct(), "new-subscriptions")
    refunded = kept(new("billing_refund.charge_id").select("charge_id").distinct(), "new-refunded")
    customers = _union([
        new("billing_subscription_history.customer_id").select("customer_id"), new("billing_charge.customer_id").select("customer_id"),
        invoices.select("customer_id"), find("billing_subscription_history.id", subscriptions).select("customer_id"),
        find("billing_charge.id", refunded).select("customer_id")])
    records = [(new("crm_contact.email"), "email"), (new("billing_customer.email"), "email"),
               (new("marketing_contact.email"), "property_email"),
               (find("crm_contact.account_id", new("crm_account.id").select("id")), "email"),
               (find("billing_customer.id", kept(customers.distinct(), "concerned")), "email")]
    emails = _union([df.select(email_key(F.col(c)).alias("email")) for df, c in records])
    names = _union([
        new("crm_contact.name").select(name_key(F.col("first_name"), F.col("last_name"), F.col("email")).alias("name")),
        new("marketing_contact.name").select(name_key(F.col("property_firstname"), F.col("property_lastname"),
                                                      F.col("property_email")).alias("name"))])
    return emails.where("email is not null"), names


def rows_about(emails: DataFrame, find, near, kept, suspects) -> dict[str, DataFrame]:
    """The landed rows, except invoices, by which email rules find every violation of the people in ``emails``.

    Accounts and refunds may be those of others too (``near``), as rules join them to contacts and charges.
    ``kept`` writes a table that leads on to others and reads it back.  ``suspects`` holds,
    for each rule, what finds the contacts from which it starts; billing is looked up for these only.
    """
    contacts = kept(find("crm_contact.email", emails), "contacts")
    people = {"crm_account": near("crm_account.id", contacts.select("account_id")), "crm_contact": contacts,
              "marketing_contact": kept(find("marketing_contact.email", emails), "marketing")}
    if suspects and all(suspects):
        emails = kept(_union([start(people).select("_ek") for start in suspects]).distinct(), "suspects")
    customers = kept(find("billing_customer.email", emails), "customers")
    ids = customers.select("id")
    charges = kept(find("billing_charge.customer_id", ids), "charges")
    return {**people, "billing_customer": customers,
            "billing_subscription_history": kept(find("billing_subscription_history.customer_id", ids), "subscriptions"),
            "billing_charge": charges, "billing_refund": near("billing_refund.charge_id", charges.select("id"))}


def invoices_at_stake(src: Tables, find, kept, billed) -> dict[str, DataFrame]:
    """The landed invoices that rules read when they run over the other tables of ``src``, and what rules ask about them.

    ``billed`` holds, for each rule that reads invoices, what finds whose it reads.  These are few beside
    all who are billed, and are written first: their size is then known, and the invoices, the
    most numerous rows, are filtered where they are, without a shuffle.
    """
    found = [whose(src) for whose in billed]
    holders = [df.select(F.col("stripe_subscription_id").alias("id")) for df in found if "stripe_subscription_id" in df.columns]
    customers = [df.select("stripe_customer_id") for df in found if "stripe_subscription_id" not in df.columns]
    if customers:
        # A customer's own invoices may belong to subscriptions that name another customer.
        own = find("billing_invoice.customer_id", kept(_union(customers).distinct(), "payers"))
        holders.append(own.select(invoice_holder().alias("id")))
    if not holders:
        return {}
    invoices = kept(find("billing_invoice.holder", kept(_union(holders).distinct(), "billed")), "invoices")
    return with_invoice_facts({"billing_invoice": invoices}, kept)

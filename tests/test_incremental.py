"""Incremental reconcile: small batches read few buckets, and stopped ones can be repeated. All rows are made up for the tests."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from concord.plans.incremental import IncrementalReconciler
from concord.plans.reconcile import reconcile
from concord.sources.catalog import SOURCE_TABLES, as_landed, landing_schema
from concord.sources.landed import LandedRows, invoice_holder, runs_covering
from tests.conftest import spark_rows


def _people(spark, numbers, marker="D005"):
    """Customers and marked marketing contacts, all at one mail domain."""
    contacts = [(n, f"P{n}@Big.example.com", f"Jo{n}", "Lee", marker) for n in numbers]
    customers = [(f"cus_{n}", f"p{n}@big.example.com") for n in numbers]
    return {"marketing_contact": spark.createDataFrame(
                contacts, "id long, property_email string, property_firstname string, property_lastname string, property_tk_seed_id string"),
            "billing_customer": spark.createDataFrame(customers, "id string, email string")}


def _full(spark, *batches):
    tables = {t: spark.createDataFrame([], landing_schema(t)) for t in SOURCE_TABLES}
    for batch in batches:
        tables |= {t: tables[t].unionByName(as_landed(df, t)) for t, df in batch.items()}
    return spark_rows(reconcile(spark, tables))


def test_folders_cover_every_batch_once():
    for n in range(1, 2345, 7):
        runs = list(runs_covering(n))
        assert [b for a, z in runs for b in (a, z + 1)] == [0, *[b for _, z in runs[:-1] for b in (z + 1, z + 1)], n]
        assert len(runs) <= 9 * len(str(n))


def test_small_batch_reads_only_its_buckets(spark, tmp_path):
    rec = IncrementalReconciler(spark, str(tmp_path / "work"), buckets=32)
    first = _people(spark, range(200), marker=None)
    rec.add(first, in_full=True)
    assert rec.store().count() == 0
    # One more paid invoice and a marked record for one person of the large domain.
    batch = {"billing_invoice": spark.createDataFrame([("in_1", "cus_7", "paid", 500)], "id string, customer_id string, status string, total long"),
             "marketing_contact": _people(spark, [7])["marketing_contact"].withColumn("id", F.lit(1007).cast("long"))}
    emails = spark.createDataFrame([("p7@big.example.com",)], "email string")
    bucket = spark.range(1).select(F.pmod(F.xxhash64(F.lit("p7@big.example.com")), F.lit(32))).first()[0]
    files = glob.glob(str(tmp_path / "work/landed/marketing_contact.email/*/bucket=*/*.parquet"))
    others = [f for f in files if f"/bucket={bucket}/" not in f]
    assert len(others) > 20
    for f in others:
        with open(f, "wb") as damaged:
            damaged.write(b"unreadable")
    rec.add(batch)
    rows = rec.store().collect()
    assert [r.rule_id for r in rows] == ["D5"] and rows[0].impact_cents == 500
    touched = spark.read.parquet(f"{rec.store_root}/touched")
    assert {r.person for r in touched.collect()} == {"email:p7@big.example.com", "name:jo7\nlee\nBig.example.com"}
    assert rec.landed.find("marketing_contact.email", emails, 2).count() == 2


def test_stopped_and_repeated_batches(spark, tmp_path, monkeypatch):
    batches = [_people(spark, [1, 2]), _people(spark, [2, 3], "other"), {}]
    rec = IncrementalReconciler(spark, str(tmp_path / "work"), buckets=2, compact_every=2)
    for n, batch in enumerate(batches):
        before = spark_rows(rec.store())
        with monkeypatch.context() as stop:
            stop.setattr(LandedRows, "merge", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
            with pytest.raises(OSError):
                rec.add(batch)
        assert spark_rows(rec.store()) == before
        rec.add(batch, n)
        rec.add(batch, n)
        assert spark_rows(rec.store()) == _full(spark, *batches[:n + 1])
    with pytest.raises(ValueError):
        rec.add({}, 9)


def test_billing_is_looked_up_for_suspects_only(spark, tmp_path):
    rec = IncrementalReconciler(spark, str(tmp_path / "work"), buckets=2)
    charges = {"billing_charge": spark.createDataFrame([("ch_1", "cus_1"), ("ch_2", "cus_2")], "id string, customer_id string")}
    rec.add(_people(spark, [1, 2], marker=None) | charges, in_full=True)
    files = glob.glob(str(tmp_path / "work/landed/billing_charge.customer_id/*/bucket=*/*.parquet"))
    assert files
    for f in files:
        with open(f, "wb") as damaged:
            damaged.write(b"unreadable")
    # No rule starts from a contact of this customer, so the charges are not read.
    rec.add({"billing_invoice": spark.createDataFrame([("in_1", "cus_1", "paid", 500)], "id string, customer_id string, status string, total long")})
    assert rec.store().count() == 0


def test_invoices_are_stored_once(spark, tmp_path):
    landed = LandedRows(spark, str(tmp_path), buckets=2)
    rows = [("in_1", "cus_1", "sub_1", 5), ("in_2", "cus_2", "sub_1", 6), ("in_3", "cus_1", None, 7), ("in_4", None, "sub_1", 8)]
    tables = {t: spark.createDataFrame([], landing_schema(t)) for t in SOURCE_TABLES}
    tables["billing_invoice"] = spark.createDataFrame(rows, "id string, customer_id string, subscription_id string, total long")
    landed.add(tables, 0)
    whole = [way for way in ("customer_id", "holder") if "total" in spark.read.parquet(str(tmp_path / f"billing_invoice.{way}")).columns]
    assert whole == ["holder"]
    keys = landed.find("billing_invoice.customer_id", spark.createDataFrame([("cus_1",)], "id string"), 1).select(invoice_holder())
    assert sorted(r.id for r in landed.find("billing_invoice.holder", keys, 1).collect()) == ["in_1", "in_2", "in_3", "in_4"]


def test_only_invoices_at_stake_are_looked_up(spark, tmp_path):
    rec = IncrementalReconciler(spark, str(tmp_path / "work"), buckets=2)
    # Customer 2 is refunded while in a trial sequence, for which no invoice matters; a marked customer's invoices do.
    people = _people(spark, [1, 2], marker=None)
    people["marketing_contact"] = people["marketing_contact"].withColumn("property_tk_current_sequence", F.lit("Engaged Trial"))
    invoices = [(f"in_{n}", f"cus_{n % 3}", f"sub_{n % 3}", "paid", 5) for n in range(30)]
    bills = {"billing_invoice": spark.createDataFrame(invoices, "id string, customer_id string, subscription_id string, status string, total long"),
             "billing_charge": spark.createDataFrame([("ch_2", "cus_2")], "id string, customer_id string")}
    refund = {"billing_refund": spark.createDataFrame([("re_2", "ch_2", "succeeded")], "id string, charge_id string, status string")}
    marked = {"marketing_contact": _people(spark, [1])["marketing_contact"].withColumn("id", F.lit(1001).cast("long"))}
    rec.add(people | bills, in_full=True)
    rec.add(refund | marked)
    assert spark_rows(rec.store()) == _full(spark, people | bills, refund, marked)
    assert sorted(r.rule_id for r in rec.store().collect()) == ["D4", "D5"]
    read = [spark.read.parquet(f) for f in glob.glob(str(tmp_path / "work/work/*/invoices"))]
    assert {r.customer_id for df in read for r in df.collect()} == {"cus_1"}

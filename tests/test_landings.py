"""Landings whose files disagree with the declared types or with each other."""

from __future__ import annotations

from concord import jobs
from concord.sources.catalog import SOURCE_TABLES, landing_schema, load_table


def _land(spark, folder):
    for table in SOURCE_TABLES:
        spark.createDataFrame([], landing_schema(table)).write.parquet(f"{folder}/{table}.parquet")


def test_retyped_file_is_read_and_reported(spark, tmp_path):
    _land(spark, tmp_path)
    # Made-up invoices: a later file has the total as text, and another column of a different type.
    path = f"{tmp_path}/billing_invoice.parquet"
    spark.sql("SELECT 'a' AS id, 5L AS total, 1 AS note").write.mode("append").parquet(path)
    spark.sql("SELECT 'b' AS id, '7' AS total, 'x' AS note").write.mode("append").parquet(path)
    rows = load_table(spark, str(tmp_path), "billing_invoice").select("id", "total", "note", "status").collect()
    assert sorted(map(tuple, rows)) == [("a", 5, "1", None), ("b", 7, "x", None)]
    drift = {(r.table_name, r.column_name): (r.change, r.landed_type)
             for r in jobs.schema_drift_report(spark, str(tmp_path)).collect()}
    assert drift["billing_invoice", "total"] == ("retyped", "string")
    assert drift["billing_invoice", "note"] == ("added", "int, string")
    assert ("billing_invoice", "id") not in drift


def test_wholly_retyped_column_is_reported(spark, tmp_path):
    _land(spark, tmp_path)
    spark.sql("SELECT 1L AS id, 2L AS charge_id").write.mode("overwrite").parquet(f"{tmp_path}/billing_refund.parquet")
    drift = {r.column_name: (r.change, r.landed_type) for r in jobs.schema_drift_report(spark, str(tmp_path)).collect()
             if r.table_name == "billing_refund"}
    assert drift == {"id": ("retyped", "bigint"), "charge_id": ("retyped", "bigint"), "status": ("missing", None),
                     "created": ("missing", None)}


def test_stopped_snapshot_load_goes_on(spark, sf_small, tmp_path):
    first = jobs.source_snapshot_load(spark, sf_small, str(tmp_path)).collect()
    written = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    assert jobs.source_snapshot_load(spark, sf_small, str(tmp_path)).collect() == first
    assert {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")} == written

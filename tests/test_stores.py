"""Stores: keyed upserts, idempotent audit appends, violation store lookup, spec folding."""

from __future__ import annotations

import datetime as dt
import tempfile

from concord.plans.specs import fold_submissions, upsert_specs
from concord.sources.stores import AuditLog, ViolationStore, keyed_upsert

T0 = dt.datetime(2025, 1, 1)


def test_keyed_upsert_insert_replace_keep(spark):
    target = spark.createDataFrame([("a", "x", 1), ("b", "y", 3)], "k string, v string, version int")
    updates = spark.createDataFrame([("b", "y2"), ("c", "z")], "k string, v string")
    replaced = {r.k: (r.v, r.version) for r in keyed_upsert(target, updates, ["k"], "replace").collect()}
    assert replaced == {"a": ("x", 1), "b": ("y2", 4), "c": ("z", 1)}
    kept = {r.k: (r.v, r.version) for r in keyed_upsert(target, updates, ["k"], "keep").collect()}
    assert kept == {"a": ("x", 1), "b": ("y", 3), "c": ("z", 1)}
    twice = keyed_upsert(keyed_upsert(target, updates, ["k"], "keep"), updates, ["k"], "keep")
    assert twice.count() == 3


def test_spec_fold_and_upsert(spark):
    subs = spark.createDataFrame([
        ("s1", "acme", '{"v": 1}', T0, "run1", "insert_if_absent"),
        ("s2", "acme", '{"v": 2}', T0 + dt.timedelta(days=1), "run2", "replace"),
        ("s3", "acme", '{"v": 3}', T0 + dt.timedelta(days=2), None, "insert_if_absent"),
        ("s5", "Acme", '{"v": 9}', T0, None, "replace"),
        ("s4", "zed", '{"z": 1}', T0, None, "replace"),
        ("s6", "zed", '{"z": 2}', T0, None, "replace"),
    ], "submission_id string, company_id string, spec_json string, submitted_at timestamp, agent_run_id string, "
       "write_mode string")
    got = {r.company_id: (r.spec_json, r.version, r.agent_run_id) for r in fold_submissions(subs).collect()}
    assert got == {"acme": ('{"v": 2}', 2, "run2"), "Acme": ('{"v": 9}', 1, None), "zed": ('{"z": 2}', 2, None)}
    current = fold_submissions(subs.where("submission_id in ('s1', 's4')"))
    later = subs.where("submission_id not in ('s1', 's4')")
    merged = {r.company_id: (r.spec_json, r.version) for r in upsert_specs(current, later).collect()}
    assert merged == {k: (v[0], v[1]) for k, v in got.items()}


def test_audit_append_is_idempotent(spark):
    rows = [(f"a{i}", "c", "D1", "v", 0, "stripe", "cancel_subscription", "{}", "failed", None, None, None, T0)
            for i in range(5)]
    schema = ("id string, company_id string, rule_id string, violation_id string, action_idx int, "
              "target_system string, action_type string, parameters_json string, status string, "
              "external_id string, message string, error string, executed_at timestamp")
    log = AuditLog(spark, tempfile.mkdtemp() + "/log")
    log.append(spark.createDataFrame(rows[:3], schema), "1")
    log.append(spark.createDataFrame(rows[1:], schema), "2")
    log.append(spark.createDataFrame(rows[1:], schema), "2-again")
    assert sorted(r.id for r in log.read().collect()) == [f"a{i}" for i in range(5)]


def test_violation_store_keeps_newest_run(spark):
    schema = ("company_id string, rule_id string, severity string, violation_id string, evidence_json string, "
              "impact_cents bigint, actions array<struct<action_idx:int,target_system:string,action_type:string,"
              "parameters_json:string,description:string>>")
    run1 = spark.createDataFrame([("c", "D1", "critical", "v1", "{}", 1, []), ("c", "D1", "critical", "v2", "{}", 2, []),
                                  ("c", "D1", "critical", "v2", "{}", 2, [])], schema)
    run2 = spark.createDataFrame([("c", "D3", "medium", "v2", '{"x":1}', None, []),
                                  ("d", "D1", "critical", "v1", "{}", 5, [])], schema)
    store = ViolationStore(spark, tempfile.mkdtemp() + "/store")
    store.write_run(run1, 1)
    store.write_run(run2, 2)
    store.write_run(run2, 2)
    got = {(r.company_id, r.violation_id): (r.rule_id, r.run_no) for r in store.latest().collect()}
    assert got == {("c", "v1"): ("D1", 1), ("c", "v2"): ("D3", 2), ("d", "v1"): ("D1", 2)}
    ids = spark.createDataFrame([("v2",)], "violation_id string")
    assert [r.rule_id for r in store.lookup("c", ids).collect()] == ["D3"]


def test_snapshot_load_skips_finished_tables_and_needs_keys(spark, sf_small):
    import os

    import pytest

    from concord.sources.snapshot import MissingKeyColumn, load_snapshots, snapshot_path

    out = tempfile.mkdtemp() + "/snap"
    first = {r.table_name: tuple(r) for r in load_snapshots(spark, sf_small, out).collect()}
    marker = os.path.join(snapshot_path(out, "billing_invoice"), "_SUCCESS")
    stamp = os.path.getmtime(marker)
    second = {r.table_name: tuple(r) for r in load_snapshots(spark, sf_small, out).collect()}
    assert first == second and os.path.getmtime(marker) == stamp
    assert first["billing_invoice"][3] == first["billing_invoice"][1] - first["billing_invoice"][2]

    # A made-up landing without its key column.
    bad = tempfile.mkdtemp()
    spark.createDataFrame([("x",)], "name string").write.parquet(f"{bad}/crm_account.parquet")
    with pytest.raises(MissingKeyColumn):
        load_snapshots(spark, bad, tempfile.mkdtemp() + "/snap", ["crm_account"])

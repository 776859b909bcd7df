"""Evidence text, ids, actions and reports checked against plain-Python recomputation."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections import Counter

from concord import jobs
from concord.plans import reconcile as rc
from concord.plans.catalog import CATALOG, select_rules
from concord.sources.catalog import load_sources


def _iso(v):
    if isinstance(v, dt.datetime):
        text = v.strftime("%Y-%m-%dT%H:%M:%S")
        if v.microsecond:
            text += f".{v.microsecond:06d}"
        return text + "+00:00"
    return v


def _evidence(row: dict) -> str:
    return json.dumps({k: _iso(v) for k, v in row.items()}, sort_keys=True, separators=(",", ":"),
                      ensure_ascii=False)


def _vid(rule_id: str, evidence: str) -> str:
    return hashlib.sha256(f"{rule_id}|{evidence}".encode()).hexdigest()[:16]


def test_fingerprints_match_python(spark, sf_mid):
    src = load_sources(spark, sf_mid)
    want = Counter()
    for rule in CATALOG:
        for r in rule.build(src).select(*rule.columns).collect():
            ev = _evidence(r.asDict())
            want[(rule.id, _vid(rule.id, ev), ev)] += 1
    got = Counter(tuple(r) for r in jobs.violation_fingerprint(spark, sf_mid).collect())
    assert got == want
    assert sum(want.values()) > 0


def test_ids_ignore_partitioning_and_column_order(spark, sf_mid):
    src = load_sources(spark, sf_mid)
    rule = CATALOG[3]
    a = rc.fingerprinted(rule, src).select("violation_id")
    shuffled = {k: v.repartition(7) for k, v in src.items()}
    b = rc.fingerprinted(rule, shuffled).select("violation_id")
    assert Counter(r[0] for r in a.collect()) == Counter(r[0] for r in b.collect())


def test_actions_resolve_parameters_and_descriptions(spark, sf_mid):
    env = jobs.reconcile_all_rules(spark, sf_mid)
    rules_by_id = {r.id: r for r in CATALOG}
    rows = env.collect()
    assert {r.rule_id for r in rows} <= set(rules_by_id)
    for r in rows[:200]:
        evidence = json.loads(r.evidence_json)
        rule = rules_by_id[r.rule_id]
        assert [a.action_idx for a in r.actions] == list(range(len(rule.actions)))
        for a, t in zip(r.actions, rule.actions):
            params = {k: ("" if evidence.get(v) is None else str(evidence[v])) if v in evidence else v
                      for k, v in t.parameters.items()}
            assert a.parameters_json == json.dumps(params, sort_keys=True, separators=(",", ":"),
                                                   ensure_ascii=False)
            text = t.description
            for k, v in evidence.items():
                text = text.replace("{" + k + "}", "" if v is None else str(v))
            assert a.description == text


def test_rule_selection(spark, sf_small):
    src = load_sources(spark, sf_small)
    assert rc.reconcile(spark, src, []).count() == 0
    only = rc.reconcile(spark, src, ["D3", "nope"])
    assert {r[0] for r in only.select("rule_id").distinct().collect()} <= {"D3"}
    assert [r.id for r in select_rules(["D5", "D1"])] == ["D1", "D5"]


def test_summary_report_and_totals_agree(spark, sf_mid):
    src = load_sources(spark, sf_mid)
    env = rc.reconcile(spark, src)
    counts = Counter(r.rule_id for r in env.select("rule_id").collect())
    distinct = Counter(r.rule_id for r in env.select("rule_id", "violation_id").distinct().collect())
    summary = {r.rule_id: r for r in rc.rule_summary(spark, env, 3).collect()}
    assert list(summary) and set(summary) == {r.id for r in CATALOG}
    for rid, row in summary.items():
        assert row.violation_count == counts.get(rid, 0)
        assert row.sampled_count == min(3, distinct.get(rid, 0))
    totals = rc.report_totals(rc.rule_summary(spark, env)).collect()
    assert totals[0].total_violations == sum(counts.values()) and totals[0].rule_count == 5
    report = jobs.reconcile_report_run(spark, sf_mid, n=2).collect()
    assert [r.position for r in report] == [1, 2, 3, 4, 5]
    for r in report:
        ids = [s.violation_id for s in r.samples]
        assert ids == sorted(ids) and len(ids) == r.sampled_count


def test_sample_takes_smallest_ids(spark, sf_mid):
    src = load_sources(spark, sf_mid)
    env = rc.reconcile(spark, src)
    ids = {}
    for r in env.select("rule_id", "violation_id").distinct().collect():
        ids.setdefault(r.rule_id, []).append(r.violation_id)
    got = {}
    for r in rc.sample_per_rule(env, 3).collect():
        got.setdefault(r.rule_id, []).append((r.sample_rank, r.violation_id))
    for rid, vals in ids.items():
        assert [v for _, v in sorted(got[rid])] == sorted(vals)[:3]


def test_impact_follows_rule_columns(spark, sf_mid):
    env = jobs.reconcile_all_rules(spark, sf_mid)
    paid = {}
    for r in spark.read.parquet(f"{sf_mid}/billing_invoice.parquet").where("status = 'paid'").dropDuplicates(
            ["id"]).collect():
        paid[r.customer_id] = paid.get(r.customer_id, 0) + r.total
    for r in env.collect():
        ev = json.loads(r.evidence_json)
        want = {"D1": ev.get("recent_invoice_total_cents"), "D2": ev.get("last_paid_invoice_total_cents"),
                "D5": paid.get(ev.get("stripe_customer_id"), 0)}.get(r.rule_id)
        assert r.impact_cents == want


def test_customer_exposure_matches_python(spark, sf_mid):
    src = load_sources(spark, sf_mid)
    env = rc.reconcile(spark, src)
    owners = {}
    for r in src["billing_subscription_history"].select("id", "customer_id").distinct().collect():
        owners.setdefault(r.id, set()).add(r.customer_id)
    # Invoices at stake by customer, each once; those of orphans are all that were paid.
    paid = {}
    for r in src["billing_invoice"].where("status = 'paid'").dropDuplicates(["id"]).collect():
        paid.setdefault(r.customer_id, []).append((r.subscription_id, _iso(r.created), r.total))
    seen, want, stakes = set(), {}, {}
    for r in env.collect():
        if (r.rule_id, r.violation_id) in seen or r.rule_id == "D3":
            continue
        seen.add((r.rule_id, r.violation_id))
        ev = json.loads(r.evidence_json)
        custs = owners.get(ev["stripe_subscription_id"], set()) if r.rule_id == "D2" else {ev["stripe_customer_id"]}
        for c in custs:
            w = want.setdefault(c, Counter())
            w[r.rule_id] += 1
            w["n"] += 1
            if r.rule_id in ("D1", "D2"):
                at = ev.get("recent_invoice_created_at") or ev.get("last_paid_invoice_created_at")
                stakes.setdefault(c, set()).add((ev["stripe_subscription_id"], at, r.impact_cents))
    got = {r.customer_id: r for r in jobs.customer_exposure(spark, sf_mid).collect()}
    assert set(got) == set(want) and want
    for c, w in want.items():
        g = got[c]
        assert (g.churned_still_billed, g.trial_but_paid, g.refunded_still_marketed, g.orphan_by_marker,
                g.violation_count) == (w["D1"], w["D2"], w["D4"], w["D5"], w["n"])
        named = stakes.get(c, set())
        if w["D5"]:
            assert g.impact_cents == sum(i[2] for i in paid.get(c, [])) + sum(i[2] or 0 for i in named - set(paid.get(c, [])))
        else:
            priced = [i[2] for i in named if i[2] is not None]
            assert g.impact_cents == (sum(priced) if priced else None)

"""Six made-up people, and by hand what every rule finds and drafts for them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from concord.plans import effects
from concord.plans import reconcile as rc
from concord.plans import rules
from concord.sources.catalog import SOURCE_TABLES, landing_schema


def _day(month, day=1):
    return dt.datetime(2026, month, day, tzinfo=dt.timezone.utc)


ANN, BO, CY, CY_TOO = "ann@ash.example.com", "bo@birch.example.com", "cy@cedar.example.com", "c.cedar@cedar.example.com"
DEE, ELI = "dee@dogwood.example.com", "eli@elm.example.com"
TRIAL = "[seed:D002] status=Trial"

TABLES = {
    "crm_account": [dict(id="a1", name="Ash Ltd", description="[seed:D001]")],
    "crm_contact": [
        dict(id="c1", account_id="a1", first_name="Ann", last_name="Ash", email=ANN, description="[seed:D001] status=Churned"),
        dict(id="c2", account_id="a1", first_name="Bo", last_name="Birch", email=BO, description=TRIAL),
        dict(id="c3", account_id="a1", first_name="Cy", last_name="Cedar", email=CY, description="[seed:D003] status=Active")],
    "billing_customer": [dict(id=i, email=e, created=_day(1)) for i, e in
                         (("u1", "Ann@ash.example.com"), ("u2", BO), ("u3", DEE), ("u4", ELI), ("u5", CY_TOO))],
    "billing_subscription_history": [
        dict(id="s1", customer_id="u1", status="active", billing="monthly", is_current=True),
        dict(id="s0", customer_id="u1", status="active", billing="monthly", is_current=False),
        dict(id="s2", customer_id="u2", status="active", billing="annual", is_current=True)],
    "billing_invoice": [
        dict(id="i1", customer_id="u1", subscription_id="s1", status="paid", total=400, created=_day(1)),
        dict(id="i2", customer_id="u1", subscription_id="s1", status="open", total=500, created=_day(2)),
        dict(id="i3", customer_id="u2", subscription_id="s2", status="paid", total=700, created=_day(2)),
        dict(id="i4", customer_id="u2", subscription_id="s2", status="open", total=800, created=_day(3)),
        dict(id="i5", customer_id="u4", status="paid", total=900, created=_day(1)),
        dict(id="i6", customer_id="u4", status="paid", total=100, created=_day(2))],
    "billing_charge": [dict(id="h1", customer_id="u3")],
    "billing_refund": [dict(id="r1", charge_id="h1", status="succeeded", created=_day(4)),
                       dict(id="r2", charge_id="h1", status="failed", created=_day(4))],
    "marketing_contact": [
        dict(id=11, property_email=DEE, property_tk_current_sequence="Engaged Trial"),
        dict(id=12, property_email=ELI, property_tk_seed_id="D005"),
        dict(id=13, property_email=CY_TOO, property_firstname="cy", property_lastname="CEDAR")],
}

NEW_YEAR = "2026-01-01 00:00:00"
FOUND = {
    "churned_still_billed": [("Ash Ltd", ANN, "active", "s1", "u1", "a1", "monthly", "500", "2026-02-01 00:00:00")],
    "trial_but_paid": [(BO, TRIAL, "c2", "active", "s2", "700", "i3", "2026-02-01 00:00:00")],
    "identity_fracture": [("Cy", "Cedar", CY, "c3", CY_TOO, "13")],
    "refunded_still_marketed": [(DEE, "Engaged Trial", "11", "u3", "h1", "r1", "2026-04-01 00:00:00")],
    "orphan_by_marker": [(ELI, "u4", "D005", "12", "2")],
    "orphan_by_absence": [(CY_TOO, "u5", NEW_YEAR, "0"), (DEE, "u3", NEW_YEAR, "0"), (ELI, "u4", NEW_YEAR, "2")],
    "trial_with_active_subscription": [(BO, TRIAL, "active", "700"), (BO, TRIAL, "active", "800")],
    "orphan_alias_aware": [(DEE, "u3", NEW_YEAR, "0"), (ELI, "u4", NEW_YEAR, "2")],
}

DRAFTED = [
    ("D1", 500, "cancel_subscription", '{"subscription_id":"s1"}', "Cancel Stripe subscription s1"),
    ("D1", 500, "update_account_status", '{"account_id":"a1","new_status":"Churned"}',
     "Confirm Salesforce Account Ash Ltd status = Churned"),
    ("D1", 500, "remove_from_sequence", '{"email":"ann@ash.example.com","sequence":"Engaged Trial"}',
     "Remove ann@ash.example.com from HubSpot 'Engaged Trial' sequence"),
    ("D2", 700, "update_contact_status", '{"contact_id":"c2","new_status":"Paid Annual"}',
     "Update Salesforce Contact bo@birch.example.com status to Paid Annual"),
    ("D2", 700, "reassign_owner_to_csm", '{"contact_id":"c2"}', "Reassign bo@birch.example.com to Customer Success Manager"),
    ("D3", None, "merge_contacts", '{"duplicate_contact_id":"13","primary_email":"cy@cedar.example.com"}',
     "Merge HubSpot contact c.cedar@cedar.example.com into the canonical Salesforce email cy@cedar.example.com"),
    ("D4", None, "remove_from_sequence", '{"email":"dee@dogwood.example.com","sequence":"Engaged Trial"}',
     "Remove dee@dogwood.example.com from HubSpot sequence 'Engaged Trial'"),
    ("D4", None, "add_to_sequence", '{"email":"dee@dogwood.example.com","sequence":"Recent Refunds — Win Back"}',
     "Add dee@dogwood.example.com to HubSpot 'Recent Refunds — Win Back' sequence"),
    ("D5", 1000, "create_account_from_stripe_customer", '{"email":"eli@elm.example.com","stripe_customer_id":"u4"}',
     "Create Salesforce Account for Stripe customer eli@elm.example.com"),
]


@pytest.fixture(scope="module")
def people(spark):
    tables = {}
    for table in SOURCE_TABLES:
        schema = landing_schema(table)
        tables[table] = spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in TABLES[table]], schema)
    return tables


@pytest.mark.parametrize("rule", FOUND)
def test_rule_finds(people, rule):
    rows = getattr(rules, rule)(people)
    assert sorted(map(tuple, rows.selectExpr(*[f"cast({c} AS string)" for c in rows.columns]).collect())) == FOUND[rule]


def test_actions_drafted(spark, people):
    rows = sorted(rc.reconcile(spark, people).collect(), key=lambda r: r.rule_id)
    assert [(r.rule_id, r.impact_cents, a.action_type, a.parameters_json, a.description) for r in rows for a in r.actions] == DRAFTED
    exposed = {r.customer_id: r.impact_cents for r in rc.customer_exposure(rc.reconcile(spark, people), people).collect()}
    assert exposed == {"u1": 500, "u2": 700, "u3": None, "u4": 1000}


def test_effect_of_corrections(spark, people, tmp_path):
    """Dee leaves no sequence by being marked unqualified; cancelling Ann's subscription settles her case."""
    marketing, billing = (lambda drafted, system=system: drafted.where(F.col("target_system") == system) for system in ("hubspot", "stripe"))
    at = F.lit("2026-07-01").cast("timestamp")
    rows = effects.correction_effect(spark, people, [marketing, billing], at, str(tmp_path / "effect")).collect()
    untouched = [(rule, None, 1, 0, 1) for rule in ("D2", "D3", "D5")]
    assert sorted(map(tuple, rows), key=str) == sorted([
        *[(batch, *row) for batch in (1, 2) for row in untouched],
        # No marketing contact has Ann's email.
        (1, "D1", None, 1, 0, 1), (1, "D4", "remove_from_sequence", 1, 0, 1),
        (2, "D1", "cancel_subscription", 1, 1, 0), (2, "D4", None, 1, 0, 1)], key=str)
    listed = spark.read.parquet(str(tmp_path / "effect/batch=2/violations"))
    assert [r.rule_id for r in listed.where("cleared").collect()] == ["D1"]


def test_invoices_are_summed_up_once(spark, people, tmp_path, monkeypatch):
    calls = []
    per_customer = rules.paid_invoices_per_customer
    monkeypatch.setattr(rules, "paid_invoices_per_customer", lambda invoices: calls.append(1) or per_customer(invoices))
    effects.correction_effect(spark, people, [lambda drafted: drafted], F.lit("2026-07-01").cast("timestamp"), str(tmp_path / "effect"))
    assert len(calls) == 1

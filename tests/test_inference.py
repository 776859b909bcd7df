"""Reply parsing against a plain-Python validator; backfill and prompt shape."""

from __future__ import annotations

import json
import os

import pytest

from concord import jobs
from concord.sources.stores import ViolationStore


def _text(value):
    return isinstance(value, str)


def _number(value):
    return type(value) in (int, float)


def _texts_by_name(value):
    return isinstance(value, dict) and all(map(_text, value.values()))


def _fits(value, required, optional):
    """Whether ``value`` is an object with all required fields, and no others than the optional ones, of the right kind."""
    kinds = required | optional
    return (isinstance(value, dict) and required.keys() <= value.keys() <= kinds.keys()
            and all(kinds[name](v) for name, v in value.items()))


def _action(value):
    return _fits(value, {"target_system": lambda v: v in ("salesforce", "stripe", "hubspot"), "action_type": _text,
                         "description": _text}, {"parameters": _texts_by_name})


def _explanation(text):
    """The explanation that ``text`` is, or None. A repeated key makes it invalid."""
    repeated = []

    def pairs(items):
        repeated.extend(range(len(items) - len(dict(items))))
        return dict(items)

    try:
        value = json.loads(text, object_pairs_hook=pairs)
    except ValueError:
        return None
    fits = _fits(value, {"explanation": _text, "likely_cause": _text,
                         "drafted_actions": lambda v: isinstance(v, list) and all(map(_action, v))},
                 {"monetary_impact_estimate_eur": lambda v: v is None or _number(v),
                  "monetary_impact_explanation": lambda v: v is None or _text(v)})
    return value if fits and not repeated else None


def _embedded(text):
    """The first object between code fences; without one, all from the first opening to the last closing brace."""
    parts = text.split("```")
    for first in range(1, len(parts) - 1):
        if parts[first].removeprefix("json").lstrip().startswith("{"):
            for last in range(first, len(parts) - 1):
                if parts[last].rstrip().endswith("}"):
                    return "```".join(parts[first:last + 1]).removeprefix("json")
    return text[max(0, text.find("{")):text.rfind("}") + 1]


def python_parse(text):
    found = _explanation(text) or _explanation(_embedded(text))
    if found is None:
        return (False, None, None, None, None)
    impact = found.get("monetary_impact_estimate_eur")
    return (True, found["explanation"], found["likely_cause"], impact if impact is None else float(impact),
            len(found["drafted_actions"]))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_matches_python(spark, sf_mid, scale):
    folder = os.path.join(os.path.dirname(sf_mid), scale)
    texts = {r.response_id: r.response_text for r in
             spark.read.parquet(f"{folder}/reasoning_responses.parquet").collect()}
    got = {r.response_id: tuple(r)[1:] for r in jobs.parse_responses(spark, folder).collect()}
    assert set(got) == set(texts)
    mismatches = [rid for rid, t in texts.items() if got[rid] != python_parse(t)]
    assert not mismatches, [(texts[m][:200], got[m]) for m in mismatches[:3]]
    assert any(v[0] for v in got.values()) and not all(v[0] for v in got.values())


# Replies below are made up for the test: shapes a model might return.
EDGE_REPLIES = [
    '{"explanation": "e", "likely_cause": "c", "drafted_actions": []}',
    'Sure!\n```json\n{"explanation": "e", "likely_cause": "c", "drafted_actions": []}\n```\nDone.',
    '```json\n{"explanation": "e", "likely_cause": "c"}\n``` {"explanation": "e", "likely_cause": "c", "drafted_actions": []}',
    'prefix {"explanation": "e", "likely_cause": "c", "drafted_actions": [], "extra": 1} suffix',
    '{"explanation": "e", "likely_cause": "c", "drafted_actions": [{"target_system": "erp", "action_type": "x", "description": "d"}]}',
    '{"explanation": "e", "likely_cause": "c", "monetary_impact_estimate_eur": "12", "drafted_actions": []}',
    '{"explanation": "e", "likely_cause": "c", "monetary_impact_estimate_eur": 12, "drafted_actions": [{"target_system": "stripe", "action_type": "a", "description": "d", "parameters": {"k": 1}}]}',
    '{"explanation": "e", "likely_cause": "c", "monetary_impact_estimate_eur": 1.5e2, "drafted_actions": [{"target_system": "stripe", "action_type": "a", "description": "d", "parameters": {"k": "v"}}]}',
    'not json at all',
    '',
]


def test_prompts_cover_samples(spark, sf_mid):
    prompts = jobs.build_prompts(spark, sf_mid).collect()
    samples = jobs.sample_per_rule(spark, sf_mid).collect()
    assert {(p.rule_id, p.violation_id) for p in prompts} == {(s.rule_id, s.violation_id) for s in samples}
    for p in prompts:
        assert "Vocabulary:" in p.prompt and f"Rule {p.rule_id}" in p.prompt


def test_explain_with_user_model(spark, sf_small):
    def model(prompts):
        return ['{"explanation": "x", "likely_cause": "y", "drafted_actions": []}' for _ in prompts]
    rows = jobs.explain_violations_run(spark, sf_small, model=model).collect()
    assert rows and all(r.parsed_ok and r.explanation == "x" for r in rows)


def test_template_replies_always_parse(spark, sf_mid):
    rows = jobs.explain_violations_run(spark, sf_mid).collect()
    assert rows and all(r.parsed_ok for r in rows)
    for r in rows:
        assert r.checked_actions is None or all(a.backfilled for a in r.checked_actions)


def test_failing_model_flags_rows(spark, sf_small):
    def model(prompts):
        raise RuntimeError("service unavailable")
    rows = jobs.explain_violations_run(spark, sf_small, model=model).collect()
    assert rows and all(not r.parsed_ok and "service unavailable" in r.model_error for r in rows)


def test_backfill_from_stored_violations(spark, sf_mid, tmp_path):
    # Made-up reply about a stored violation, in a copy of the tables' place.
    store = ViolationStore(spark, f"{tmp_path}/store")
    env = jobs.reconcile_all_rules(spark, sf_mid)
    store.write_run(env, 1)
    known = env.where("rule_id = 'D1'").first()
    reply = ('{"explanation": "e", "likely_cause": "c", "drafted_actions": [{"target_system": "stripe", "action_type": "cancel_subscription", '
             '"description": "d", "parameters": {"subscription_id": "invented"}}]}')
    spark.createDataFrame([("r1", known.violation_id, reply)], "response_id string, violation_id string, response_text string").write.parquet(
        f"{tmp_path}/reasoning_responses.parquet")
    [row] = jobs.backfill_parameters(spark, str(tmp_path), store, known.company_id).collect()
    assert row.backfilled and row.parameters_json == known.actions[0].parameters_json

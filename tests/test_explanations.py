"""Replies of a model are kept and used again."""

from __future__ import annotations

import re
import uuid

import pytest

from concord.plans.explanations import ReplyStore, explain_once

# Made-up violations and vocabulary.
ENVELOPE = ("company_id string, rule_id string, severity string, violation_id string, evidence_json string, "
            "impact_cents bigint, actions array<string>")
WORDS = "kind string, alias string, canonical string"


def _violations(spark, *ids):
    return spark.createDataFrame([("acme", "D2", "high", i, f'{{"sf_status_note":"Trial {i}"}}', None, []) for i in ids], ENVELOPE)


def _model(prompts):
    ids = [re.search(r"Violation (\w+)", p)[1] for p in prompts]
    return ["no answer" if i.startswith("0") else
            f'{{"explanation": "Explained {i}", "likely_cause": "c", "drafted_actions": []}}' for i in ids]


def test_only_new_failed_and_changed_questions_are_asked(spark, tmp_path):
    store, words = ReplyStore(spark, f"{tmp_path}/replies"), spark.createDataFrame([("status", "Trial", "trial")], WORDS)
    assert explain_once(_violations(spark, "a", "a", "0b"), words, _model, store, 1) == 2
    assert explain_once(_violations(spark, "a", "0b"), words, _model, store, 1) == 0
    assert explain_once(_violations(spark, "a", "0b", "c"), words, _model, store, 2) == 2
    got = {r.violation_id: (r.calls, r.explained_in_run, r.explanation) for r in store.explanations().collect()}
    assert got == {"a": (1, 1, "Explained a"), "0b": (2, None, None), "c": (1, 2, "Explained c")}
    assert store.replies().where("response_text = 'no answer' and not parsed_ok").count() == 2
    # The vocabulary is part of the question.
    edited = spark.createDataFrame([("status", "Trial", "on trial")], WORDS)
    assert explain_once(_violations(spark, "a"), edited, _model, store, 3) == 1
    assert explain_once(_violations(spark), edited, _model, store, 4) == 0


def test_stopped_run_keeps_the_replies_it_has(spark, tmp_path):
    store, words = ReplyStore(spark, f"{tmp_path}/replies", calls_per_write=4), spark.createDataFrame([], WORDS)
    ids = [f"v{i}" for i in range(20)]

    calls = tmp_path / "calls"
    calls.mkdir()

    def stops(prompts):
        # A write takes one call from each of the session's four tasks, so the first one gets through.
        if len(list(calls.iterdir())) >= 4:
            raise KeyboardInterrupt
        (calls / uuid.uuid4().hex).touch()
        return _model(prompts)

    with pytest.raises(Exception):
        explain_once(_violations(spark, *ids), words, stops, store, 1)
    kept = store.replies().count()
    assert 0 < kept < 20
    assert explain_once(_violations(spark, *ids), words, _model, store, 1) == 20 - kept
    assert store.explanations().where("calls = 1 and explained_in_run = 1").count() == 20

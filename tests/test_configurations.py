"""Accepting parts of a proposal."""

from __future__ import annotations

from concord.plans import configurations as conf

# Made-up proposal and requests.
PARTS = [("e1", "entity", "accounts", '{"id_field":"id","email_field":"mail"}'), ("r1", "rule", "D1", '{"id":"D1"}'),
         ("t1", "term", "Trial", '{"variants":["Trial","trial"]}')]
REQUESTS = [(1, "a", ["e1"], ["r1"], []), (2, "a", ["e1"], ["gone"], ["t1", "t1"]), (3, "b", ["e1"], [], []), (4, "b", None, ["r1"], []),
            (5, "old", ["gone"], ["r1"], None)]


def test_valid_requests_replace_the_configuration(spark):
    parts = spark.createDataFrame(PARTS, "proposal_id string, kind string, item string, content string")
    requests = spark.createDataFrame(REQUESTS, "request_no int, company_id string, entities array<string>, rules array<string>, terms array<string>")
    current = spark.createDataFrame([("old", 4, [("rule", "D2", "{}")]), ("other", 7, [("rule", "D2", "{}")])], conf.CONFIGURATION)
    snapshot = conf.accept_parts(parts, requests, current)
    assert {r.company_id: r.version for r in snapshot.collect()} == {"a": 2, "old": 5, "other": 7}
    rows = sorted((tuple(r) for r in conf.configuration_items(snapshot).collect()), key=str)
    assert rows == [("a", 2, "entity", "accounts", "id", "mail", None, None), ("a", 2, "term", "Trial", None, None, None, ["Trial", "trial"]),
                    ("old", 5, "rule", "D1", None, None, None, None), ("other", 7, "rule", "D2", None, None, None, None)]
    assert {r.request_no: r.reason for r in conf.rejected_requests(requests).collect()} == {3: "no rule", 4: "no entity"}

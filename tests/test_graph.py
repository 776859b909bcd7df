"""Connected components and identity clusters against a plain union-find."""

from __future__ import annotations

import os
import random
import tempfile

from concord import jobs
from concord.operators.graph import connected_components
from concord.plans import rules
from concord.sources.catalog import load_sources


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def test_components_on_random_graphs(spark):
    rng = random.Random(7)
    for n_nodes, n_edges in [(1, 0), (30, 10), (200, 150), (300, 600)]:
        nodes = [f"n{i:04d}" for i in range(n_nodes)]
        edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(n_edges)]
        # A long chain, the worst case for simple label propagation.
        edges += [(nodes[i], nodes[i + 1]) for i in range(0, min(n_nodes - 1, 60))]
        uf = UnionFind()
        for a, b in edges:
            uf.union(a, b)
        if not edges:
            continue
        df = spark.createDataFrame(edges, "a string, b string")
        got = {r.node: r.component for r in connected_components(spark, df, tempfile.mkdtemp()).collect()}
        on_edges = {x for e in edges for x in e}
        assert set(got) == on_edges
        for x in on_edges:
            members = [y for y in on_edges if uf.find(y) == uf.find(x)]
            assert got[x] == min(members)


def _expected_clusters(spark, folder):
    src = load_sources(spark, folder)
    uf = UnionFind()
    emails = {}
    for r in src["crm_contact"].collect():
        node = f"salesforce:{r.id}"
        uf.find(node)
        if r.email:
            emails.setdefault(r.email.lower(), []).append(node)
    for r in src["billing_customer"].collect():
        node = f"stripe:{r.id}"
        uf.find(node)
        if r.email:
            emails.setdefault(r.email.lower(), []).append(node)
    for r in src["marketing_contact"].select("id", "property_email").distinct().collect():
        node = f"hubspot:{r.id}"
        uf.find(node)
        if r.property_email:
            emails.setdefault(r.property_email.lower(), []).append(node)
    for members in emails.values():
        for m in members[1:]:
            uf.union(members[0], m)
    for r in rules.identity_fracture(src).collect():
        uf.union(f"salesforce:{r.salesforce_contact_id}", f"hubspot:{r.hubspot_contact_id}")
    groups = {}
    for node in uf.parent:
        groups.setdefault(uf.find(node), []).append(node)
    out = {}
    for members in groups.values():
        label = min(members)
        for m in members:
            out[m] = (label, len(members))
    return out


def test_identity_clusters_match_union_find(spark, sf_mid):
    for scale in ("sf0.01", "odd"):
        folder = os.path.join(os.path.dirname(sf_mid), scale)
        got = {r.node: (r.cluster_id, r.cluster_size) for r in jobs.identity_clusters(spark, folder).collect()}
        assert got == _expected_clusters(spark, folder)

"""Onboarding proposals against plain recomputation, and scans of damaged tables. Damage is done to the tests' own copies."""

from __future__ import annotations

import os
import re
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from concord import jobs
from concord.plans import profiles as pf
from concord.plans import proposals
from concord.sources.catalog import SOURCE_TABLES, load_sources

EMAIL = re.compile(r"[^@\s]+@[^@\s]*\.[^@\s]*")


def _expected(folder):
    """One row per table, worked out in plain Python."""
    found, emails = {}, {}
    for table in SOURCE_TABLES:
        data = pq.read_table(os.path.join(folder, f"{table}.parquet"))
        rows = list(zip(*[data[c].to_pylist() for c in data.column_names]))
        kinds = {f.name: f.type for f in data.schema}
        text = [c for c in data.column_names if pa.types.is_string(kinds[c]) or pa.types.is_large_string(kinds[c])]
        values = {c: data[c].to_pylist() for c in data.column_names}
        fit = [c for c in data.column_names if (c in text or pa.types.is_integer(kinds[c])) and None not in values[c]]
        key = max(fit, key=lambda c: len(set(values[c])), default=None)
        filled = {c: [v for v in values[c] if v is not None] for c in text}
        share = {c: sum(bool(EMAIL.fullmatch(v)) for v in vs) / len(vs) for c, vs in filled.items() if vs}
        email = max(share, key=share.get, default=None)
        email = email if email and share[email] > 0.5 else None
        if email:
            emails[table] = {v.lower() for v in filled[email]} - {""}
        place = data.column_names.index(key)
        found[table] = (key, len({r[place] for r in rows}) == len(set(rows)), email,
                        next((c for c in text if c == "status" or c.endswith("_status")), None))
    return {t: (*row, sorted(o for o in emails if t in emails and o != t and emails[o] & emails[t])) for t, row in found.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_mappings_equal_a_plain_version(spark, sf_mid, scale):
    folder = os.path.join(os.path.dirname(sf_mid), scale)
    got = {r.table_name: tuple(r)[1:] for r in jobs.onboarding_proposal_run(spark, folder).collect()}
    assert got == _expected(folder)


def test_parts_have_ids_of_their_own(spark, sf_small):
    src = load_sources(spark, sf_small)
    mappings = spark.createDataFrame([("crm_account", "id", True, None, "status", [])], proposals.MAPPING_SCHEMA)
    parts = proposals.proposal_parts(spark, src, mappings).collect()
    kinds = [r.kind for r in parts]
    assert kinds.count("entity") == 1 and kinds.count("rule") == 5 and kinds.count("term") == pf.suggest_vocabulary(src).count()
    assert len({r.proposal_id for r in parts}) == len(parts)
    assert {r.proposal_id for r in parts} == {r.proposal_id for r in proposals.proposal_parts(spark, src, mappings).collect()}

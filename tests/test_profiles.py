"""Profiling jobs without reference SQL, checked against pandas and pyarrow."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow.parquet as pq

from concord import jobs
from concord.sources.catalog import DECLARED_SCHEMAS, SOURCE_TABLES

ARROW_SIMPLE = {"string": "string", "large_string": "string", "int64": "bigint", "int32": "int", "bool": "boolean"}


def _text(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    return str(v)


def test_onboarding_profile_matches_pandas(spark, sf_mid):
    got = {}
    for r in jobs.onboarding_profile_run(spark, sf_mid).collect():
        got.setdefault((r.table_name, r.column_name), []).append(
            (r.cardinality, r.is_high, r.value_rank, r.value, r.value_count))
    want = {}
    for t in SOURCE_TABLES:
        df = pq.read_table(os.path.join(sf_mid, f"{t}.parquet")).to_pandas()
        cands = [c for c in df.columns if df[c].dtype == object and isinstance(df[c].dropna().iloc[0] if
                                                                                df[c].notna().any() else "", str)
                 and c != "id" and not c.endswith(("_id", "_at", "email"))
                 and (df[c].dropna().str.len().max() if df[c].notna().any() else 0) <= 100][:5]
        for c in cands:
            values = [_text(v) for v in df[c].tolist()]
            counts = pd.Series(values, dtype=object).value_counts(dropna=False)
            card = sum(1 for v in counts.index if v is not None and not (isinstance(v, float) and pd.isna(v)))
            if card > 50:
                want[(t, c)] = [(None, True, None, None, None)]
                continue
            items = sorted(((None if isinstance(v, float) else v, int(n)) for v, n in counts.items()),
                           key=lambda x: (-x[1], x[0] is not None, x[0] or ""))
            want[(t, c)] = [(card, False, i + 1, v, n) for i, (v, n) in enumerate(items[:20])]
    assert set(got) == set(want)
    for key in want:
        assert sorted(got[key], key=lambda x: x[2] or 0) == want[key], key


def test_schema_drift_matches_file_schemas(spark, sf_mid):
    got = {(r.table_name, r.column_name): (r.change, r.landed_type) for r in
           jobs.schema_drift_report(spark, sf_mid).collect()}
    want = {}
    for t, declared in DECLARED_SCHEMAS.items():
        schema = pq.read_schema(os.path.join(sf_mid, f"{t}.parquet"))
        landed = {f.name: ARROW_SIMPLE.get(str(f.type), "timestamp" if str(f.type).startswith("timestamp") else str(f.type))
                  for f in schema}
        names = dict(declared)
        for n, typ in landed.items():
            if n not in names:
                want[(t, n)] = ("added", typ)
            elif names[n].simpleString() != typ:
                want[(t, n)] = ("retyped", typ)
        for n in names:
            if n not in landed:
                want[(t, n)] = ("missing", None)
    assert got == want and got


def test_approx_distinct_within_five_percent(spark, sf_mid):
    exact = {(r.table_name, r.column_name): r for r in jobs.distinct_count(spark, sf_mid).collect()}
    approx = {(r.table_name, r.column_name): r for r in jobs.approx_column_profile(spark, sf_mid).collect()}
    assert set(exact) == set(approx)
    for key, e in exact.items():
        a = approx[key]
        assert (a.row_count, a.null_count) == (e.row_count, e.null_count)
        if e.distinct_count == 0:
            assert a.approx_distinct == 0
        else:
            assert abs(a.approx_distinct - e.distinct_count) <= 0.05 * e.distinct_count, key


def test_history_check_splits_every_row(spark, sf_mid):
    problems = jobs.history_integrity_check(spark, sf_mid)
    ids = {r.id for r in problems.collect()}
    hist = spark.read.parquet(os.path.join(sf_mid, "billing_subscription_history.parquet"))
    from concord.plans.profiles import split_history
    quarantine, validated = split_history(hist, problems)
    assert quarantine.count() + validated.count() == hist.count()
    assert {r.id for r in quarantine.select("id").distinct().collect()} == ids

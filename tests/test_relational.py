"""Relational building blocks on small hand-built tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from concord.functions.text import email_domain, name_key
from concord.operators.relational import current_rows, email_join, latest_per_key, missing_in

T = dt.datetime(2025, 1, 1)


def test_email_join_ignores_case_not_padding_and_multiplies(spark):
    # Made-up addresses covering case, padding, NULL, empty and a shared inbox.
    left = spark.createDataFrame([("c1", "A@X.com"), ("c2", "a@x.com "), ("c3", None), ("c4", ""),
                                  ("c5", "team@x.com"), ("c6", "TEAM@x.com")], "id string, email string")
    right = spark.createDataFrame([("b1", "a@x.COM"), ("b2", None), ("b3", ""), ("b4", "team@X.com"),
                                   ("b5", "team@x.com")], "bid string, bemail string")
    pairs = sorted((r.id, r.bid) for r in email_join(left, right, "email", "bemail").collect())
    assert pairs == [("c1", "b1"), ("c4", "b3"), ("c5", "b4"), ("c5", "b5"), ("c6", "b4"), ("c6", "b5")]
    missing = sorted(r.id for r in missing_in(left, right, F.lower(left["email"]), F.lower(right["bemail"])).collect())
    assert missing == ["c2", "c3"]


def test_latest_per_key_null_time_loses_and_ties_by_id(spark):
    df = spark.createDataFrame([
        ("s1", "i1", T), ("s1", "i3", T), ("s1", "i9", None),
        ("s2", "i4", None), ("s2", "i5", None),
        ("s3", "i6", T), ("s3", "i6", T)], "sub string, id string, created timestamp")
    got = {r.sub: r.latest.id for r in latest_per_key(df, ["sub"], ["created", "id"], ["id"]).collect()}
    assert got == {"s1": "i3", "s2": "i5", "s3": "i6"}


def test_current_rows_drop_false_and_null(spark):
    df = spark.createDataFrame([("a", True), ("b", False), ("c", None)], "id string, is_current boolean")
    assert [r.id for r in current_rows(df).collect()] == ["a"]


def test_domains_and_names(spark):
    df = spark.createDataFrame([("a@B.com",), ("nope",), ("x@@y",), ("p@q@r",), (None,)], "e string")
    rows = df.select(email_domain(F.col("e")).alias("d"), name_key(F.lit("Jo"), F.lit("LEE"), F.col("e")).alias("n")).collect()
    assert [(r.d, r.n) for r in rows] == [("B.com", "jo\nlee\nB.com"), (None, None), ("", "jo\nlee\n"), ("q", "jo\nlee\nq"),
                                          (None, None)]

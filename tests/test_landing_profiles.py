"""Profiles of landings against plain counts of everything landed so far."""

from __future__ import annotations

from concord.plans.landing_profiles import LandingProfiles


def test_profiles_follow_landings(spark, tmp_path):
    # Made-up landings; the second one brings nothing for one table.
    rows = [[(f"i{i}", "new" if i % 2 else None, i) for i in range(40)], [],
            [(f"i{i}", "done" if i % 3 else "new", i) for i in range(35, 1035)]]
    profiles = LandingProfiles(spark, f"{tmp_path}/facts")
    for number, landing in enumerate(rows):
        tables = {"orders": spark.createDataFrame(landing, "id string, status string, size int"),
                  "notes": spark.createDataFrame([(None,)], "text string")}
        assert profiles.add(number, tables)
        assert not profiles.add(number, tables)
    got = {(r.landing_no, r.table_name, r.column_name): tuple(r)[3:] for r in profiles.profile().collect()}
    assert len(got) == 12
    assert [got[n, "notes", "text"] for n in range(3)] == [(1, 1, 0, []), (2, 2, 0, []), (3, 3, 0, [])]
    so_far = []
    for number, landing in enumerate(rows):
        before = set(so_far)
        so_far += landing
        for place, column in enumerate(("id", "status", "size")):
            values = [r[place] for r in so_far if r[place] is not None]
            count, nulls, distinct, new = got[number, "orders", column]
            assert (count, nulls) == (len(so_far), len(so_far) - len(values))
            assert abs(distinct - len(set(values))) <= 0.05 * len(set(values))
            want = sorted({str(v) for v in values} - {str(r[place]) for r in before})
            assert new == (None if len(set(values)) > 50 else want)


def test_damaged_column_is_recorded_and_the_rest_profiled(spark, tmp_path):
    spark.range(3).selectExpr("id", "cast(id as string) as name").coalesce(1).write.parquet(f"{tmp_path}/good")
    spark.sql("select 1L as id, 2 as name").coalesce(1).write.parquet(f"{tmp_path}/bad")
    profiles = LandingProfiles(spark, f"{tmp_path}/facts")
    # Names were written as text, then as numbers.
    profiles.add(0, {"people": spark.read.schema("id long, name string").parquet(f"{tmp_path}/good", f"{tmp_path}/bad")})
    got = {r.column_name: (r.row_count, r.new_values) for r in profiles.profile().collect()}
    assert got == {"id": (4, ["0", "1", "2"]), "name": (None, None)}
    assert profiles.facts().where("error is not null").count() == 1

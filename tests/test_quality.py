"""Each kind of check finds planted failures, and the report has all 102 checks."""

from __future__ import annotations

from vaultspark.operators.quality import (
    Check,
    check_accepted_values,
    check_not_null,
    check_relationship,
    check_unique,
    failing_values,
    key_checks,
    quality_report,
)
from vaultspark.plans.checks import all_checks


def test_each_check_finds_planted_failures(spark):
    child = spark.createDataFrame([(1, "x", "a"), (1, None, "zz"), (2, "y", None), (9, "y", "a")],
                                  "k int, s string, src string")
    parent = spark.createDataFrame([(1,), (2,)], "k int")
    assert check_unique(child, "k").collect()[0]["count"] == 2
    assert check_unique(child, "s").count() == 1
    assert check_not_null(child, "s").count() == 1
    assert [r["src"] for r in check_accepted_values(child, "src", ["a"]).collect()] == ["zz"]
    assert [r["k"] for r in check_relationship(child, "k", parent, "k").collect()] == [9]
    checks = [Check("c", "k", "unique"), Check("c", "s", "not_null"),
              Check("c", "src", "accepted_values", values=("a",)),
              Check("c", "k", "relationships", parent="p", parent_field="k")]
    report = {(r["column_nm"], r["check_nm"]): (r["failures"], r["status"])
              for r in quality_report({"c": child, "p": parent}, checks).collect()}
    assert report == {("k", "unique"): (1, "fail"), ("s", "not_null"): (1, "fail"),
                      ("src", "accepted_values"): (1, "fail"), ("k", "relationships"): (1, "fail")}


def test_clean_table_passes(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a")], "k int, src string")
    checks = [Check("c", "k", "unique"), Check("c", "k", "not_null"),
              Check("c", "src", "accepted_values", values=("a",))]
    assert {r["status"] for r in quality_report({"c": df}, checks).collect()} == {"pass"}


def test_declared_checks_count():
    checks = all_checks()
    assert len(checks) == 102
    assert len({(c.table, c.column, c.kind) for c in checks}) == 102


def test_key_checks_report_repeats_and_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "num int")
    got = sorted((r["check_nm"], r["num"], r["occurrences"]) for r in key_checks(df, "num").collect())
    assert got == [("not_null", None, 2), ("unique", 1, 2)]


def test_relationship_failures_count_rows_not_keys(spark):
    child = spark.createDataFrame([("a",), ("x",), ("x",), ("x",), ("y",), (None,)], "k string")
    parent = spark.createDataFrame([("a",), ("b",)], "k string")
    check = Check("c", "k", "relationships", parent="p", parent_field="k")
    assert quality_report({"c": child, "p": parent}, [check]).first()["failures"] == 4
    assert quality_report({"c": child.where("k = 'a'"), "p": parent}, [check]).first()["failures"] == 0


def test_failing_values_are_given_as_they_are(spark):
    texts = ["", "x", "é ", "0123456789abcdef0123456789abcdef", "0123456789ABCDEF0123456789ABCDEF", "0123456789abcdef0123456789abcdef\n"]
    child = spark.createDataFrame([(t,) for t in texts * 2] + [(None,)], "k string")
    parents = {"p": child.where("k = 'x'"), "q": child.where("k != 'x'")}
    checks = [Check("c", "k", "unique"), Check("c", "k", "not_null"), *[Check("c", "k", "relationships", parent=p, parent_field="k") for p in parents]]
    got = [(r["check_nm"], r["failed_value"], r["row_count"]) for r in failing_values({"c": child, **parents}, checks).collect()]
    expected = [("unique", t, 2) for t in texts] + [("not_null", None, 1)] + [("relationships", t, 2) for t in texts]
    assert sorted(got, key=str) == sorted(expected, key=str)

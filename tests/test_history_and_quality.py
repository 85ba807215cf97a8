"""Versioned change tables and data-quality rules on small hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.operators.cdc import ChangeFeed
from strata.operators.quality import (DROP, FAIL, WARN, Check, Expectation, ExpectationFailed, PromotionRefused,
                                      apply_checks, apply_expectations, checks_from_metadata, enforce_before_write,
                                      expectation_counts, gate_counts, split_checked, validate_checks)
from strata.plans.pharmacy import promote_customers
from strata.sinks.tables import TableSpace
from strata.workspace import Lakehouse, new_run_dir

FEED = ChangeFeed(keys=("berth",), sequence=("seq",), payload=("boat", "draught"), operation="_op")
SCHEMA = "berth int, seq int, boat string, draught double, _op string, _version int, _epoch int"


def draughts(state):
    return {r["boat"]: r["draught"] for r in state.collect()}


def test_only_tables_written_by_the_same_run_can_be_dropped(spark):
    lake = Lakehouse.create(spark, "drop-test")
    lake.save(spark.range(3), "old")
    with pytest.raises(ValueError):
        Lakehouse(spark, lake.root).drop("old")
    lake.drop("old")
    assert not lake.exists("old")


ROWS = [(1, None, "x"), (2, "a@b.co", None), (None, "bad", "y"), (3, "c@d.org", "z")]


def test_expectations_count_drop_and_fail(spark):
    df = spark.createDataFrame(ROWS, "id int, email string, phone string")
    rules = [Expectation("id", F.col("id").isNotNull(), WARN), Expectation("email", F.col("email").contains("@"), DROP),
             Expectation("phone", F.col("phone").isNotNull(), WARN)]
    counts = {r["rule"]: (r["passed_records"], r["failed_records"]) for r in expectation_counts(df, rules).collect()}
    assert counts == {"id": (3, 1), "email": (2, 2), "phone": (3, 1)}
    assert apply_expectations(df, rules).count() == 2
    fail = [Expectation("id", F.col("id").isNotNull(), FAIL)]
    with pytest.raises(Exception, match="expectation 'id' failed"):
        apply_expectations(df, fail).collect()
    with pytest.raises(ExpectationFailed):
        enforce_before_write(df, fail)


def test_quarantine_tags_every_row_and_null_passes(spark):
    df = spark.createDataFrame(ROWS, "id int, email string, phone string")
    checks = [Check("pk", F.col("id") > 1), Check("email", F.col("email").contains("@")),
              Check("phone", F.col("phone").isNotNull(), "warn", null_passes=False)]
    tagged = {r["id"]: (r["_errors"], r["_warnings"], r["_valid"]) for r in apply_checks(df, checks).collect()}
    assert tagged[1] == (["pk"], None, False)
    assert tagged[2] == (None, ["phone"], True)
    assert tagged[None] == (["email"], None, False)
    assert tagged[3] == (None, None, True)
    valid, quarantine = split_checked(apply_checks(df, checks))
    assert valid.count() == 2 and quarantine.count() == 3


def test_declarative_checks_are_validated(spark):
    specs = [{"name": "pk", "criticality": "error", "check": {"function": "sql_expression",
                                                             "arguments": {"expression": "id > 1"}}},
             {"name": "mail", "criticality": "warn", "check": {"function": "regex_match",
                                                              "arguments": {"column": "email", "regex": "^[a-z]+@"}}}]
    assert validate_checks(specs) == []
    assert len(checks_from_metadata(specs)) == 2
    bad = specs + [{"name": "pk", "criticality": "fatal", "check": {"function": "nope"}}]
    assert len(validate_checks(bad)) == 3
    with pytest.raises(ValueError):
        checks_from_metadata(bad)


def test_gate_counts(spark):
    df = spark.createDataFrame([(1, "a@b.co", "1"), (1, "bad", None), (2, None, "3")],
                               "id int, email string, phone string")
    row = gate_counts(df, ["id"], "email", "phone", r"^[a-z]+@[a-z]+\.[a-z]{2,}$").first()
    assert (row["total_rows"], row["duplicate_keys"], row["invalid_emails"], row["null_phones"], row["promoted"]) == \
        (3, 1, 1, 1, False)


def test_promotion_refused_leaves_silver_and_gold(spark):
    space = TableSpace(spark, new_run_dir(spark, "gate-test"))
    # Made-up contact rows; the second repeats a key.
    bronze = spark.createDataFrame([(1, "a@b.co", "1"), (1, "a@b.co", "1")],
                                   "customer_id int, email string, telephone string")
    space.create("silver_customers", bronze.limit(1))
    with pytest.raises(PromotionRefused) as refused:
        promote_customers(space, bronze, key=["customer_id"], silver_table="silver_customers",
                          gold_table="gold_customers")
    assert refused.value.report.first()["duplicate_keys"] == 1
    assert space.table("silver_customers").count() == 1
    assert not spark.catalog.tableExists(space.name("gold_customers"))
    ok = spark.createDataFrame([(1, "a@b.co", "1"), (2, None, "2")], "customer_id int, email string, telephone string")
    assert promote_customers(space, ok, key=["customer_id"], silver_table="silver_customers",
                             gold_table="gold_customers").first()["promoted"]
    assert space.table("gold_customers").count() == 2


def test_fail_rule_sees_rows_a_later_join_would_drop(spark):
    df = spark.createDataFrame(ROWS, "id int, email string, phone string")
    checked = apply_expectations(df, [Expectation("id", F.col("id").isNotNull(), FAIL)])
    other = spark.createDataFrame([(1,), (2,)], "id int")
    with pytest.raises(Exception, match="expectation 'id' failed"):
        other.join(checked, "id", "left_anti").collect()

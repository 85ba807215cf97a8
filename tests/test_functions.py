"""Column functions, strict JSON parsing and column-name rules on hand-made values."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from strata.functions.json import rescued_data, schema_from_sample, typed_fields
from strata.functions.scalar import (delay_level, email_domain, email_url, epoch_to_utc_date, epoch_to_whole_second,
                                     exact_sum, full_match, iso_date, iso_timestamp, letter_grade, lookup, net_amount,
                                     site_type, spend_class, strict_int, tenure_class)
from strata.functions.sql_functions import register_delay_functions


def one(spark, col, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(col.alias("r")).first()["r"]


@pytest.mark.parametrize("text,want", [("12", 12), ("-8", -8), ("", None), ("NA", None), (" 3", None),
                                        ("1.5", None), (None, None), ("99999999999", None)])
def test_strict_int(spark, text, want):
    assert one(spark, strict_int("v"), text) == want


@pytest.mark.parametrize("text,want", [("2023-02-28", dt.date(2023, 2, 28)), ("2023-02-30", None),
                                        ("28/02/2023", None), ("2023-2-8", None), ("unknown", None)])
def test_iso_date(spark, text, want):
    assert one(spark, iso_date("v"), text) == want


@pytest.mark.parametrize("text,want", [
    ("2023-04-16T17:49:36Z", dt.datetime(2023, 4, 16, 17, 49, 36)),
    ("2023-04-16 17:49:36", dt.datetime(2023, 4, 16, 17, 49, 36)),
    ("2023-04-16T17:49:36.250", dt.datetime(2023, 4, 16, 17, 49, 36, 250000)),
    ("2023-04-16T12:49:36-05:00", dt.datetime(2023, 4, 16, 17, 49, 36)),
    ("2023-02-30T10:00:00", None), ("05/03/2024 10:00", None), ("", None), ("N/A", None)])
def test_iso_timestamp_reads_utc(spark, text, want):
    assert one(spark, iso_timestamp("v"), text) == want


def test_epoch_helpers(spark):
    assert one(spark, epoch_to_whole_second("v"), 1687122446.9, "double") == dt.datetime(2023, 6, 18, 21, 7, 26)
    assert one(spark, epoch_to_utc_date("v"), 1698265946, "bigint") == dt.date(2023, 10, 25)


@pytest.mark.parametrize("email,domain,site", [
    ("ana@shop.com", "shop.com", "Commercial business"), ("x@ngo.org", "ngo.org", "Non-profits organization"),
    ("y@uni.edu", "uni.edu", "Educational institution"), ("z@bank.fin", "bank.fin", "Fintech"),
    ("a@b@c.net", "b", "Unknow extenstion for domain: b"), ("no-at-sign.com", None, "Commercial business"),
    ("plain", None, None)])
def test_email_labels(spark, email, domain, site):
    assert one(spark, email_domain("v"), email) == domain
    assert one(spark, site_type("v"), email) == site
    assert one(spark, email_url("v"), email) == (None if domain is None else "https://www." + domain)


def test_full_match_refuses_trailing_line_break(spark):
    pattern = r"^[a-z]+@[a-z]+\.[a-z]{2,}$"
    assert one(spark, full_match("v", pattern), "ana@shop.com") is True
    assert one(spark, full_match("v", pattern), "ana@shop.com\n") is False


@pytest.mark.parametrize("gpa,grade", [(3.5, "A"), (3.49, "B"), (2.75, "B"), (2.0, "C"), (1.99, "F"), (None, "F"),
                                       (-1.0, "F"), (4.2, "A")])
def test_letter_grade_boundaries(spark, gpa, grade):
    assert one(spark, letter_grade("v"), gpa, "double") == grade


@pytest.mark.parametrize("delay,level", [(-5, "A tiempo"), (0, "A tiempo"), (1, "Leve"), (30, "Leve"),
                                         (31, "Moderado"), (120, "Moderado"), (121, "Grave"), (None, None)])
def test_delay_levels(spark, delay, level):
    assert one(spark, delay_level("v"), delay, "int") == level
    scores = {"A tiempo": 0, "Leve": 15, "Moderado": 75, "Grave": 180}
    assert one(spark, lookup(delay_level("v"), scores), delay, "int") == (None if level is None else scores[level])


def test_sql_functions(spark):
    register_delay_functions(spark, {"Leve": 15})
    r = spark.sql("SELECT delay_level(0) a, delay_level(121) b, delay_score('Leve') c, delay_score('Grave') d").first()
    assert tuple(r) == ("A tiempo", "Grave", 15.0, None)


@pytest.mark.parametrize("days,label", [(364, "Nuevo"), (365, "Frecuente")])
def test_tenure(spark, days, label):
    assert one(spark, tenure_class("v"), days, "int") == label


@pytest.mark.parametrize("amount,label", [(999.994, "Bajo"), (999.996, "Medio"), (1000.0, "Medio"),
                                          (3000.0, "Medio"), (3000.004, "Medio"), (3000.01, "Alto")])
def test_spend_class_rounds_to_cents(spark, amount, label):
    assert one(spark, spend_class("v"), amount, "double") == label


SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("calories", T.DoubleType()),
                       T.StructField("ts", T.TimestampType()), T.StructField("device", T.StringType())])
# Made-up device payloads, including broken ones.
PAYLOADS = [
    '{"user_id": 7, "calories": 1.5, "ts": "2024-01-01T00:00:00.000", "device": "d1"}',
    '{"user_id": "7", "calories": 2, "ts": "2024-01-01T00:00:01.000", "device": 5, "firmware": "1.2"}',
    '{"user_id": null, "calories": 3.25}',
    '{"user_id": 9, "calories": 4.0, "de',
    '',
    '[1, 2]',
]


def test_typed_fields_and_rescued_data(spark):
    df = spark.createDataFrame([(p,) for p in PAYLOADS], "value string")
    rows = df.select(*typed_fields("value", SCHEMA), rescued_data("value", SCHEMA).alias("r")).collect()
    assert tuple(rows[0])[:4] == (7, 1.5, dt.datetime(2024, 1, 1), "d1") and rows[0]["r"] is None
    assert tuple(rows[1])[:4] == (None, 2.0, dt.datetime(2024, 1, 1, 0, 0, 1), None)
    assert json.loads(rows[1]["r"]) == {"user_id": "7", "device": 5, "firmware": "1.2"}
    assert tuple(rows[2])[:4] == (None, 3.25, None, None) and rows[2]["r"] is None
    assert tuple(rows[3]) == (None, None, None, None, PAYLOADS[3])
    assert tuple(rows[4]) == (None, None, None, None, None)
    assert tuple(rows[5]) == (None, None, None, None, "[1, 2]")


def test_schema_from_sample(spark):
    s = schema_from_sample(spark, '{"b": 1, "a": 1.5, "c": "2024-01-01T00:00:00"}')
    assert [(f.name, f.dataType) for f in s.fields] == [("b", T.LongType()), ("a", T.DoubleType()),
                                                         ("c", T.StringType())]


def test_no_python_in_function_plans(spark):
    df = spark.createDataFrame([("12", "a@b.com", 3.0)], "d string, e string, g double")
    plan = df.select(strict_int("d"), site_type("e"), letter_grade("g"), F.col("d"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_net_amount_units(spark):
    df = spark.createDataFrame([(2, 10.0, 25.0, 0.25)], "q int, p double, pct double, frac double")
    r = df.select(net_amount("q", "p", "pct").alias("a"),
                  net_amount("q", "p", "frac", unit="fraction").alias("b")).first()
    assert r["a"] == r["b"] == 15.0
    with pytest.raises(ValueError):
        net_amount("q", "p", "pct", unit="ratio")


def test_exact_sum_does_not_depend_on_partitioning(spark):
    values = [(0.1,), (0.2,), (1e12,), (0.3,), (-1e12,), (0.7,)] * 50
    df = spark.createDataFrame(values, "v double")
    totals = {df.repartition(n).agg(exact_sum("v")).first()[0] for n in (1, 3, 7, 16)}
    assert len(totals) == 1 and abs(totals.pop() - 65.0) < 1e-9

"""Loads that build on earlier ones, on small made-up rows: matches of streams, restores, refreshed reports, wider tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from strata.operators.intervals import valid_at, with_neighbour
from strata.plans import customers, order_events, pharmacy, purchase_analysis
from strata.plans.sales_refresh import MonthlySalesReport
from strata.sinks.tables import TableSpace
from strata.streaming.ingest import EvolvingIngest, SchemaChangeRefused
from strata.workspace import Lakehouse, committed_batches, new_run_dir, path_exists, read_table

ORDERS = [("o1", "2024-01-01T10:00:00", "c1"), ("o2", "2024-01-02 11:00:00Z", None), ("o1", "2024-01-01T10:00:00", "c1"),
          (None, "2024-01-01T10:00:00", "c2"), ("o3", "nonsense", "c3")]
EVENTS = [("o1", "placed", 1.5), ("o1", "placed", 1.5), ("o1", None, 2.0), ("o2", " Sent ", 3.0), ("o3", "placed", 4.0), ("o9", "placed", 5.0)]


def write_lines(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").json(folder)


@pytest.mark.parametrize("turns", [["orders", "events"], ["events", "orders"], ["events", "both", "orders"]])
def test_matches_don_t_depend_on_arrival(spark, turns):
    lake = Lakehouse.create(spark, "matches")
    folders = {"orders": lake.path("in/orders"), "events": lake.path("in/events")}
    kinds = {"orders": (ORDERS, "order_id string, order_timestamp string, customer_id string"),
             "events": (EVENTS, "order_id string, order_status string, status_timestamp double")}
    for kind, (rows, schema) in kinds.items():
        write_lines(spark, rows[:0], schema, folders[kind])
    for turn in turns:
        for kind in (folders if turn == "both" else [turn]):
            write_lines(spark, kinds[kind][0], kinds[kind][1], folders[kind])
        table = order_events.run_event_matches(spark, lake, folders["orders"], folders["events"])
    utc = dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 2, 11)
    assert rows_of(table) == sorted([
        ("o1", utc[0].isoformat(), "c1", "placed", 1.5), ("o1", utc[0].isoformat(), "c1", None, 2.0),
        ("o2", utc[1].isoformat(), None, " Sent ", 3.0), ("o3", None, "c3", "placed", 4.0)], key=repr)


def test_matches_need_no_streaming_state(spark):
    lake = Lakehouse.create(spark, "matches-state")
    write_lines(spark, ORDERS, "order_id string, order_timestamp string, customer_id string", lake.path("in/orders"))
    write_lines(spark, EVENTS, "order_id string, order_status string, status_timestamp double", lake.path("in/events"))
    assert order_events.run_event_matches(spark, lake, lake.path("in/orders"), lake.path("in/events")).count() == 4
    assert committed_batches(spark, lake.path("silver/order_event_matches"), "batch=") == [0]
    assert not path_exists(spark, lake.path("_checkpoints/order_event_matches/state"))


def test_versions_are_looked_up_by_time(spark):
    """Against a search through all versions, with gaps, versions without length and times on their bounds."""
    rng, start = random.Random(4), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    hour = lambda h: start + dt.timedelta(hours=h)
    versions, lines = [], []
    for key in "abc":
        cuts = sorted(rng.choices(range(200), k=12))
        versions += [(key, hour(a), None if b == cuts[-1] else hour(b), f"{key}{i}") for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if i % 4]
    lines = [(rng.choice(["a", "b", "c", "x", None]), rng.choice([hour(rng.randint(-5, 210)), None]), i // 2) for i in range(300)]
    found = valid_at(spark.createDataFrame(lines, "key string, at timestamp, n int"), "key", "at",
                     spark.createDataFrame(versions, "key string, since timestamp, until timestamp, label string"), "since", "until", ["label"])
    want = []
    for key, at, n in lines:
        fits = [v for k, a, b, v in versions if at and k == key and a <= at and (b is None or at < b)]
        assert len(fits) < 2
        want.append((key, at and at.replace(tzinfo=None).isoformat(), n, fits[0] if fits else None))
    assert rows_of(found) == sorted(want, key=repr)


@pytest.mark.parametrize("later", [False, True])
def test_neighbours_across_days(spark, later):
    rng, start = random.Random(5), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = list({(rng.choice("ab"), start + dt.timedelta(hours=rng.randint(0, 400)), rng.randint(0, 3)) for _ in range(150)})
    found = with_neighbour(spark.createDataFrame(rows, "key string, at timestamp, n int"), "key", ["at", "n"], "beside", later)
    line = sorted(rows, reverse=later)
    want = {b: a[1:] if a[0] == b[0] else None for a, b in zip([(None,), *line], line)}
    got = {(r["key"], r["at"].replace(tzinfo=dt.timezone.utc), r["n"]): r["beside"] and (r["beside"]["at"].replace(tzinfo=dt.timezone.utc), r["beside"]["n"])
           for r in found.collect()}
    assert got == want


def test_status_files_that_landed_together_are_taken_together(spark):
    lake = Lakehouse.create(spark, "statuses-together")
    for i in range(4):
        write_lines(spark, [("o1", "placed", float(i)), (f"p{i}", "sent", 1.0)], "order_id string, order_status string, status_timestamp double", lake.path("in"))
    current = order_events.OrderStatusPipeline(spark, lake, lake.path("in")).run()
    assert [tuple(r)[:3] for r in current.collect()] == [("o1", "placed", 3.0)]
    assert not path_exists(spark, lake.path("_checkpoints/statuses_bronze/stream/commits/1"))


def test_refreshed_sales_equal_a_rebuild(spark):
    """Lines move to another product, documents lose their total, and customers keep rows without an amount."""
    t = lambda day: dt.datetime(2024, 1, day)
    documents = lambda rows: spark.createDataFrame(rows, "doc_id string, customer_id long, doc_total double, doc_date timestamp_ntz, _writetime timestamp_ntz")
    lines = lambda rows: spark.createDataFrame(rows, "doc_id string, detail_id string, product_id long, quantity int, unit_price double, discount_percent double, _writetime timestamp_ntz")
    people = spark.createDataFrame([(1, "Ana", "17"), (2, "Bo", " ")], "customer_id long, customer_name string, customer_number string").withColumn("date_birthday", F.lit(None).cast("string"))
    goods = spark.createDataFrame([(1, "pills"), (2, "creams"), (3, None)], "product_id long, category string")
    loads = [([("d1", 1, 5.0, t(1), t(1)), ("d2", 1, 5.0, t(2), t(2)), ("d3", 2, 5.0, t(2), t(2))],
              [("d1", "l1", 1, 2, 1.1, 0.0, t(1)), ("d2", "l2", 2, 1, None, 0.0, t(2)), ("d3", "l3", 1, 1, 9.0, 0.0, t(2)), ("d9", "l9", 1, 1, 1.0, 0.0, t(2))]),
             ([], [("d1", "l1", 2, 3, 0.1, 10.0, t(3)), ("d1", "l4", 3, 1, 1.0, 0.0, t(3))]),
             ([("d2", 1, 0.0, t(2), t(4)), ("d9", 1, 1.0, t(2), t(4))], []), ([("d2", 1, 0.0, t(2), t(4))], [])]
    report, dates = MonthlySalesReport(spark, Lakehouse.create(spark, "refresh")), []
    for day, (some, others) in enumerate(loads, 1):
        got = rows_of(report.refresh(documents(some), lines(others), people, goods, dt.date(2025, 1, day)))
        all_documents, all_lines = (sum((load[i] for load in loads[:day]), []) for i in (0, 1))
        full = pharmacy.monthly_sales_summary(pharmacy.silver_invoice_header(documents(all_documents)), pharmacy.current_lines(lines(all_lines)),
                                              pharmacy.silver_pharmacy_customers(people), pharmacy.silver_products(goods))
        assert sorted((r[:-1] for r in got), key=repr) == rows_of(full)
        dates.append({r[4]: r[-1][-2:] for r in got})
    assert dates == [{"pills": "01", "creams": "01"}, {"creams": "02"}, {"creams": "03", "pills": "03"}, {"creams": "03", "pills": "03"}]


def test_a_first_load_of_sales_is_not_matched_with_itself(spark, small, monkeypatch, capsys):
    """All lines of a first load count, so looking for the ones it touches would only shuffle them again."""
    sums, found = MonthlySalesReport._sums, []
    monkeypatch.setattr(MonthlySalesReport, "_sums", lambda *args: found.append(sums(*args)) or found[-1])
    tables = [read_table(spark, small, t) for t in ("invoice_header", "invoice_details", "pharmacy_customers", "products")]
    MonthlySalesReport(spark, Lakehouse.create(spark, "first")).refresh(*tables, dt.date(2025, 1, 1))
    found[0].explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan and "LeftSemi" not in plan


def test_a_table_gains_the_columns_of_later_files(spark):
    lake = Lakehouse.create(spark, "evolving")
    ingest = EvolvingIngest(spark, lake.path("in"), lake.path("table"), lake.path("ckpt"))
    write_lines(spark, [(1, "x")], "a long, b string", lake.path("in"))
    ingest.run()
    write_lines(spark, [(2, 1.5, (7,))], "a long, c double, d struct<e: int>", lake.path("in"))
    ingest.run()
    write_lines(spark, [(3, (8, "new"))], "a long, d struct<e: int, f: string>", lake.path("in"))
    ingest.run()
    ingest.run()
    assert rows_of(ingest.table().select("a", "b", "c", "d.e", "d.f")) == sorted(
        [(1, "x", None, None, None), (2, None, 1.5, 7, None), (3, None, None, 8, "new")], key=repr)
    write_lines(spark, [("text",)], "a string", lake.path("in"))
    with pytest.raises(Exception, match="column a has type bigint"):
        ingest.run()
    assert ingest.table().count() == 3 and issubclass(SchemaChangeRefused, ValueError)


def test_dropped_tables_and_their_files(spark):
    root = new_run_dir(spark, "attach")
    old, new = TableSpace(spark, f"{root}/old"), TableSpace(spark, f"{root}/new")
    old.create("kept", spark.range(3))
    old.create("gone", spark.range(3), external=False)
    where = old.location("kept")
    assert rows_of(old.move_table("kept", new)) == [(0,), (1,), (2,)] and new.location("kept") == where
    with pytest.raises(ValueError):
        old.move_table("gone", new)
    assert old.table("gone").count() == 3


def test_stages_of_a_busy_order(spark):
    hours = lambda h: 1704067200.0 + 3600 * h
    events = [("o", "placed", hours(0)), ("o", "PLACED ", hours(1)), ("o", "preparing", hours(30)), ("o", "preparing", hours(30)), ("o", "placed", hours(80)),
              ("p", "placed", hours(2)), ("p", "preparing", hours(4)), ("p", "lost", hours(5))]
    clean = order_events.clean_events(spark.createDataFrame(events, "order_id string, order_status string, status_timestamp double"))
    assert rows_of(order_events.stage_times(clean)) == sorted([
        ("placed", "preparing", 2, 16.0, 16.0, 30.0), ("preparing", "placed", 1, 50.0, 50.0, 50.0), ("placed", None, 1, None, None, None),
        ("preparing", None, 1, None, None, None)], key=repr)


def test_personal_data_of_deleted_customers_goes_for_good(spark):
    lake, schema = Lakehouse.create(spark, "erasure"), customers.FEED_FILE_SCHEMA.simpleString()[7:-1].replace(":", " ")
    person = lambda key, name, operation, at: (key, name, f"{name}@example.com" if name else None, "street", "city", "state", "1", operation, at)
    events = [person("a", "ann", "INSERT", 1.0), person("b", "bob", "INSERT", 1.0), ("a", *[None] * 6, "DELETE", 2.0)]
    layers = customers.CustomerLayers(lake)
    layers.build(spark.createDataFrame(events, schema))
    first = layers.table("history").inputFiles()
    erased = layers.erase_deleted()
    assert [(r["customer_id"], r["name"], r["operation"]) for r in erased.orderBy("customer_id", "timestamp").collect()] == [
        ("a", None, "INSERT"), ("a", None, "DELETE"), ("b", "bob", "INSERT")]
    assert {r[0] for layer in ("history", "current") for r in layers.table(layer).select("customer_id").collect()} == {"b"}
    assert first and not any(path_exists(spark, f) for f in first)
    layers.erase_deleted()
    assert layers.turn == 2
    layers.build(layers.table("bronze").union(spark.createDataFrame([person("a", "ann", "UPDATE", 1.5)], schema)))
    assert layers.erase_deleted().filter("name = 'ann'").count() == 0


def test_steady_demand_is_forecast_and_beats_the_last_month(spark):
    """Product 1 sells 12 a month, product 2 scatters around 50; a later month never changes an earlier forecast."""
    rng = random.Random(9)
    months = [dt.datetime(2023 + m // 12, m % 12 + 1, 5) for m in range(24)]
    lines = [(f"d{m}", f"{p}-{m}", p, 12 if p == 1 else rng.randint(30, 70), months[m]) for m in range(24) for p in (1, 2)]
    documents = spark.createDataFrame([(f"d{m}", at, at) for m, at in enumerate(months)], "doc_id string, doc_date timestamp_ntz, _writetime timestamp_ntz")

    def forecast(lines):
        rows = purchase_analysis.product_demand_forecast(documents, spark.createDataFrame(
            lines, "doc_id string, detail_id string, product_id long, quantity int, _writetime timestamp_ntz"), dt.date(2024, 7, 1), dt.date(2025, 1, 1))
        return {(r["product_id"], r["month"].month): (r["units"], r["forecast_units"]) for r in rows.collect()}

    found = forecast(lines)
    assert len(found) == 14 and all(found[1, m][1] == pytest.approx(12) for m in (7, 8, 9, 10, 11, 12, 1)) and found[2, 1][0] is None
    changed = forecast([(*line[:3], 999, line[4]) if line[1] == "2-20" else line for line in lines])
    assert all(changed[2, m][1] == found[2, m][1] for m in (7, 8, 9)) and changed[2, 10][1] > found[2, 10][1]

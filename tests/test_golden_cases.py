"""Small worked cases whose results can be counted by hand."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from strata.operators.cdc import ChangeFeed, scd1, scd2
from strata.plans import customers, orders
from strata.streaming.ingest import BronzeIngest
from strata.workspace import Lakehouse

FEED = ChangeFeed(keys=("locker",), sequence=("hour",), payload=("tenant", "hall"))


def test_change_feed_gives_current_and_past_tenants(spark):
    # Made-up lockers: one moves twice, one is given back and let again, one is given back for good, one never changes.
    events = spark.createDataFrame([
        ("L1", "INSERT", 5, "Ona", "north"), ("L1", "UPDATE", 9, "Ona", "south"), ("L1", "UPDATE", 12, "Ona", "east"),
        ("L2", "INSERT", 6, "Piet", "north"), ("L2", "DELETE", 8, None, None), ("L2", "INSERT", 15, "Quim", "north"),
        ("L3", "INSERT", 7, "Rosa", "east"), ("L3", "DELETE", 20, None, None), ("L4", "INSERT", 7, "Sami", "west"),
    ], "locker string, operation string, hour long, tenant string, hall string")
    assert {r["locker"]: (r["tenant"], r["hall"]) for r in scd1(events, FEED).collect()} == {
        "L1": ("Ona", "east"), "L2": ("Quim", "north"), "L4": ("Sami", "west")}
    history = scd2(events, FEED, "hour", start="since", end="until", current="now")
    assert sorted((r["locker"], r["since"], r["until"], r["now"]) for r in history.collect()) == [
        ("L1", 5, 9, False), ("L1", 9, 12, False), ("L1", 12, None, True), ("L2", 6, 8, False), ("L2", 15, None, True),
        ("L3", 7, 20, False), ("L4", 7, None, True)]


def test_each_landed_file_is_loaded_once(spark):
    landing = tempfile.mkdtemp(prefix="strata-parcels-")
    lake = Lakehouse.create(spark, "golden-parcels")
    ingest = BronzeIngest(spark, landing, lake.path("bronze"), lake.path("_ckpt"), file_glob="*.json")

    def parcels(depot, *grams):
        # Made-up parcels, one JSON object per line.
        with open(os.path.join(landing, f"{depot}.json"), "w", encoding="utf-8") as f:
            f.writelines(json.dumps({"depot": depot, "grams": g}) + "\n" for g in grams)

    def loaded():
        ingest.run()
        return {r["depot"]: r["total"] for r in ingest.table().groupBy("depot").agg(F.sum("grams").alias("total")).collect()}

    parcels("harbour", 120, 80, 45)
    assert loaded() == {"harbour": 245}
    parcels("airport", 900)
    parcels("station", 30, 31)
    assert loaded() == loaded() == {"harbour": 245, "airport": 900, "station": 61}


def test_customer_pipeline_runs_file_by_file(spark):
    landing = tempfile.mkdtemp(prefix="strata-customers-")
    pipeline = customers.CustomerPipeline(spark, Lakehouse.create(spark, "golden-customers"), landing)

    def land(name, *events):
        # Made-up change events; those that delete carry only key, operation and time.
        with open(os.path.join(landing, name), "w", encoding="utf-8") as f:
            for key, operation, time, city in events:
                payload = {"name": f"Shop {key}", "email": f"{key}@shops.org", "address": "Quay 4", "city": city, "state": "W",
                           "zip_code": "9011"} if city else {}
                f.write(json.dumps({"customer_id": key, "operation": operation, "timestamp": float(time), **payload}) + "\n")

    def cities():
        return {r["customer_id"]: r["city"] for r in pipeline.run().collect()}

    land("monday.json", ("kiosk", "INSERT", 10, "Bergen"), ("bakery", "INSERT", 11, "Turku"), ("florist", "INSERT", 12, "Turku"))
    assert cities() == {"kiosk": "Bergen", "bakery": "Turku", "florist": "Turku"}
    # The florist's move is older than its closing, though it arrives later.
    land("tuesday.json", ("florist", "DELETE", 30, None), ("bakery", "UPDATE", 31, "Aarhus"), ("tailor", "INSERT", 32, "Riga"))
    land("wednesday.json", ("florist", "UPDATE", 20, "Riga"))
    assert cities() == cities() == {"kiosk": "Bergen", "bakery": "Aarhus", "tailor": "Riga"}


def test_order_pipeline_end_to_end(spark):
    landing = tempfile.mkdtemp(prefix="strata-order-files-")
    pipeline = orders.OrderPipeline(spark, Lakehouse.create(spark, "golden-order-flow"))
    # Made-up order lines, including an unreadable time and a missing customer.
    lines = [{"order_id": "O1", "order_timestamp": "2024-03-01T10:00:00Z", "customer_id": "C1"},
             {"order_id": "O2", "order_timestamp": "2024-03-01 23:59:59", "customer_id": "C2"},
             {"order_id": "O3", "order_timestamp": "01/03/2024", "customer_id": None},
             {"order_id": "O4", "order_timestamp": "2024-03-02T01:00:00+05:00", "customer_id": "C1"}]
    with open(os.path.join(landing, "orders-1.json"), "w", encoding="utf-8") as f:
        f.write("\n".join(json.dumps(x) for x in lines) + "\n")
    gold = {r["order_date"].isoformat() if r["order_date"] else None: (r["total_daily_orders"], r["unique_customers"])
            for r in pipeline.run(landing, "r1").collect()}
    assert gold == {"2024-03-01": (3, 2), None: (1, 0)}
    metrics = {r["rule"]: (r["passed_records"], r["failed_records"])
               for r in pipeline.lake.load("metrics/expectations").collect()}
    assert metrics == {"valid_order_id": (4, 0), "valid_customer_id": (3, 1), "valid_timestamp": (3, 1)}

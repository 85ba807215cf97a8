"""Status events of orders: matched with their orders, reduced to current statuses, and timed.

An event names an order, a status and a time.  Events and orders land in files of their own,
and either may come first.  Statuses are cleaned of outer spaces and capitals; events whose
status is then unknown are dropped and counted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.scalar import epoch_to_whole_second, utc_date
from strata.operators.cdc import ChangeFeed, latest_events
from strata.operators.intervals import valid_at, with_neighbour
from strata.operators.quality import DROP, Expectation, apply_expectations
from strata.plans import customers
from strata.plans.orders import _PARSED, ORDER_SCHEMA, parse_orders
from strata.sinks.tables import TableSpace
from strata.streaming.hops import read_keyed_upserts, run_checked_stream, run_keyed_upserts
from strata.streaming.ingest import BronzeIngest, landing_stream
from strata.streaming.sources import stream_parquet_table
from strata.workspace import Lakehouse, read_table

STATUS_SCHEMA = T.StructType([T.StructField("order_id", T.StringType()), T.StructField("order_status", T.StringType()),
                              T.StructField("status_timestamp", T.DoubleType())])

#: Statuses in the order in which an order takes them; at equal times the later one counts.
STATUSES = ("placed", "preparing", "on the way", "delivered", "canceled")


# ---------------------------------------------------------------------------
# Orders and their events
# ---------------------------------------------------------------------------

def match_events(orders: DataFrame, events: DataFrame, batch: int) -> DataFrame:
    """Every distinct pair of an order and one of its status events that micro-batch ``batch`` completed.

    Both tables hold all that landed so far, with the ``batch`` that each row came in.  A pair belongs to the
    micro-batch in which the later of its sides landed first, so it is found once, however late that is.
    """
    ordered = (parse_orders(orders).filter(F.col("order_id").isNotNull())
               .groupBy("order_id", "order_timestamp", "customer_id").agg(F.min("batch").alias("__ordered")))
    happened = (events.filter(F.col("order_id").isNotNull())
                .groupBy("order_id", "order_status", "status_timestamp").agg(F.min("batch").alias("__happened")))
    return ordered.join(happened, "order_id").filter(F.greatest("__ordered", "__happened") == batch).drop("__ordered", "__happened")


def run_event_matches(spark: SparkSession, lake: Lakehouse, orders_dir: str, events_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Match what landed since the last run, with all that landed before; returns the table of all matches.

    Landed rows are kept in a table, not in streaming state, so that executors needn't hold them in memory.
    Each micro-batch writes folders named by its id, which a replay writes again.
    """
    orders = landing_stream(spark, orders_dir, ORDER_SCHEMA, "json", "*.json", max_files_per_trigger)
    events = landing_stream(spark, events_dir, STATUS_SCHEMA, "json", "*.json", max_files_per_trigger)
    landed, matches = lake.path("bronze/orders_and_events"), lake.path("silver/order_event_matches")
    sides = {"order": orders.select(F.struct(*ORDER_SCHEMA.names).alias("order")), "event": events.select(F.struct(*STATUS_SCHEMA.names).alias("event"))}

    def match(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{landed}/batch={batch_id:08d}")
        rows = spark.read.parquet(landed).filter(F.col("batch") <= batch_id)
        known = [rows.filter(F.col(side).isNotNull()).select(f"{side}.*", "batch") for side in sides]
        match_events(*known, batch_id).write.mode("overwrite").parquet(f"{matches}/batch={batch_id:08d}")

    (sides["order"].unionByName(sides["event"], allowMissingColumns=True).writeStream.foreachBatch(match)
     .option("checkpointLocation", lake.path("_checkpoints/order_event_matches")).trigger(availableNow=True).start().awaitTermination())
    return spark.read.parquet(matches).drop("batch")


def orders_with_customer(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Every order line with its customer's name and place as they were when it was made."""
    lines = parse_orders(orders).select("order_id", "order_timestamp", "customer_id")
    return valid_at(lines, "customer_id", "order_timestamp", history, "__START_AT", "__END_AT", ["name", "city", "state"])


# ---------------------------------------------------------------------------
# Current statuses and what follows from them
# ---------------------------------------------------------------------------

def cleaned_status() -> Column:
    return F.lower(F.trim("order_status"))


def status_rules() -> list[Expectation]:
    return [Expectation("known_status", F.coalesce(cleaned_status().isin(*STATUSES), F.lit(False)), DROP)]


def with_clean_status(events: DataFrame) -> DataFrame:
    """The cleaned status and its place among the statuses."""
    return events.withColumn("order_status", cleaned_status()).withColumn(
        "status_place", F.array_position(F.lit(list(STATUSES)), F.col("order_status")).cast("int"))


def clean_events(events: DataFrame) -> DataFrame:
    return with_clean_status(apply_expectations(events, status_rules()))


def current_statuses(clean: DataFrame) -> DataFrame:
    """The latest status of every order."""
    feed = ChangeFeed(keys=("order_id",), sequence=("status_timestamp", "status_place"), payload=("order_status",), operation="order_status")
    return _with_status_time(latest_events(clean, feed))


def _with_status_time(latest: DataFrame) -> DataFrame:
    return latest.select("order_id", "order_status", "status_timestamp", epoch_to_whole_second("status_timestamp").alias("status_time"))


class OrderStatusPipeline:
    """Landed status files → bronze → known events → the current status of every order, kept up to date as files land.

    A run takes all files that landed since the last one together, so many small files cost no more than a few large ones.
    """

    ORDER = ("status_timestamp", "status_place")

    def __init__(self, spark: SparkSession, lake: Lakehouse, landing_dir: str):
        self.spark = spark
        self.lake = lake
        self.bronze = BronzeIngest(spark, landing_dir, lake.path("bronze/order_statuses"), lake.path("_checkpoints/statuses_bronze"),
                                   schema=STATUS_SCHEMA, file_glob="*.json")

    def run(self, run_id: str | None = None) -> DataFrame:
        """Take all files that landed since the last run; returns the current statuses."""
        self.bronze.run()
        silver, state = self.lake.path("silver/order_events"), self.lake.path("silver/order_status_state")
        run_checked_stream(stream_parquet_table(self.spark, self.bronze.table_path), status_rules(), silver,
                           self.lake.path("_checkpoints/statuses_silver"), self.lake.path("metrics/statuses"),
                           run_id or uuid.uuid4().hex[:12], "order_events", transform=with_clean_status)
        run_keyed_upserts(stream_parquet_table(self.spark, silver), ["order_id"], self.ORDER, ["order_status"], state,
                          self.lake.path("_checkpoints/order_status_state"))
        return self.current()

    def current(self) -> DataFrame:
        return _with_status_time(read_keyed_upserts(self.spark, self.lake.path("silver/order_status_state"), ["order_id"], self.ORDER))


def daily_fulfillment(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Orders per date by what became of them, and how long delivery took.

    An order that landed several times counts once, at its earliest time.
    """
    per_order = parse_orders(orders).filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.min("order_timestamp").alias("order_time"))
    hours = (F.unix_micros("status_time") - F.unix_micros("order_time")) / F.lit(3_600_000_000)
    status = F.col("order_status")
    return (per_order.join(statuses, "order_id", "left").groupBy(utc_date("order_time").alias("order_date")).agg(
        F.count(F.lit(1)).alias("total_orders"), F.count_if(status == "delivered").alias("delivered_orders"),
        F.count_if(status == "canceled").alias("canceled_orders"),
        F.count_if(~status.isin("delivered", "canceled")).alias("open_orders"),
        F.count_if(status.isNull()).alias("unreported_orders"),
        F.avg(F.when(status == "delivered", hours)).alias("avg_delivery_hours")))


def stage_times(clean: DataFrame) -> DataFrame:
    """How long orders stay in each status before the next one, and how many are still in it.

    Neighbouring events of an order with the same status are one stage, which starts with the first of them.
    """
    timed = clean.select("order_id", F.timestamp_micros(F.round(F.col("status_timestamp") * 1_000_000).cast("bigint")).alias("at"),
                         "status_timestamp", "status_place").distinct()
    order = ["at", "status_timestamp", "status_place"]
    starts = with_neighbour(timed, "order_id", order, "before").filter(
        ~F.col("status_place").eqNullSafe(F.col("before.status_place"))).drop("before")
    stages = with_neighbour(starts, "order_id", order, "after", later=True)
    name = lambda place: F.get(F.lit(list(STATUSES)), place - 1)
    hours = (F.col("after.status_timestamp") - F.col("status_timestamp")) / F.lit(3600.0)
    return stages.groupBy(name(F.col("status_place")).alias("status"), name(F.col("after.status_place")).alias("next_status")).agg(
        F.count(F.lit(1)).alias("stages"), F.avg(hours).alias("mean_hours"), F.median(hours).alias("median_hours"),
        F.max(hours).alias("longest_hours"))


def customer_orders(current: DataFrame, orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Every current customer with the number of their orders by outcome, and the time of the last one."""
    theirs = (parse_orders(orders).filter(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())
              .groupBy("customer_id", "order_id").agg(F.max("order_timestamp").alias("order_time")))
    counted = theirs.join(statuses.select("order_id", "order_status"), "order_id", "left").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"), F.count_if(F.col("order_status") == "delivered").alias("delivered_orders"),
        F.count_if(F.col("order_status") == "canceled").alias("canceled_orders"), F.max("order_time").alias("last_order_time"))
    counts = [F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("total_orders", "delivered_orders", "canceled_orders")]
    return current.join(counted, "customer_id", "left").select(
        "customer_id", "name", "state", "city", *counts, "last_order_time", F.current_timestamp().alias("last_refreshed"))


class CustomerOrdersPipeline:
    """Customer, order and status files through all layers to a gold summary of each customer's orders.

    Every run takes what landed since the last one: raw lines are appended to a bronze table per feed, change
    events and statuses are checked and counted, and the current customers, the current statuses and the summary are replaced.
    """

    def __init__(self, spark: SparkSession, lake: Lakehouse, customers_dir: str, orders_dir: str, statuses_dir: str):
        self.customers = customers.CustomerPipeline(spark, lake, customers_dir)
        self.orders = BronzeIngest(spark, orders_dir, lake.path("bronze/orders"), lake.path("_checkpoints/orders_bronze"),
                                   schema=ORDER_SCHEMA, file_glob="*.json")
        self.statuses = OrderStatusPipeline(spark, lake, statuses_dir)
        self.space = TableSpace(spark, lake.path("gold"))

    def run(self) -> DataFrame:
        self.customers.run()
        self.orders.run()
        statuses = self.space.replace("order_statuses", self.statuses.run())
        return self.space.replace("customer_orders", customer_orders(
            self.customers.space.table("customers"), self.orders.table(), statuses))


# ---------------------------------------------------------------------------
# Jobs over the landed tables
# ---------------------------------------------------------------------------

def run_orders_customer_at_time(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lakehouse.create(spark, "orders_customer_at_time")
    history = lake.save(customers.customer_history(customers.clean_changes(read_table(spark, source_dir, "customer_feed"))),
                        "silver/customers_history")
    return lake.save(orders_with_customer(read_table(spark, source_dir, "order_files"), history), "gold/orders_with_customer")


def run_daily_fulfillment_report(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lakehouse.create(spark, "daily_fulfillment_report")
    statuses = lake.save(current_statuses(clean_events(read_table(spark, source_dir, "order_status_files"))), "silver/order_statuses")
    space = TableSpace(spark, lake.path("gold"))
    return space.replace("daily_fulfillment", daily_fulfillment(read_table(spark, source_dir, "order_files"), statuses))


def run_order_stage_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_times(clean_events(read_table(spark, source_dir, "order_status_files")))


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB), for the tests
# ---------------------------------------------------------------------------

_EVENTS = """
places AS (SELECT unnest(['placed', 'preparing', 'on the way', 'delivered', 'canceled']) AS order_status, unnest([1, 2, 3, 4, 5]) AS place),
events AS (SELECT e.order_id, p.order_status, e.status_timestamp, p.place FROM order_status_files e
           JOIN places p ON p.order_status = lower(trim(e.order_status, ' '))),
statuses AS (SELECT order_id, order_status, status_timestamp, CAST(to_timestamp(floor(status_timestamp)) AT TIME ZONE 'UTC' AS TIMESTAMP) AS status_time
             FROM events QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY status_timestamp DESC, place DESC) = 1)"""

ORDER_STATUS_CURRENT_SQL = f"WITH {_EVENTS} SELECT * FROM statuses"

ORDERS_WITH_STATUS_EVENTS_SQL = f"""
WITH {_PARSED}
SELECT DISTINCT s.order_id, s.order_timestamp, s.customer_id, e.order_status, e.status_timestamp
FROM s JOIN order_status_files e USING (order_id)"""

ORDERS_CUSTOMER_AT_TIME_SQL = f"""
WITH {_PARSED}, history AS ({customers.CUSTOMER_CDC_SCD2_SQL})
SELECT s.order_id, s.order_timestamp, s.customer_id, h.name, h.city, h.state
FROM s LEFT JOIN history h ON h.customer_id = s.customer_id AND s.order_timestamp >= h.__START_AT
  AND (h.__END_AT IS NULL OR s.order_timestamp < h.__END_AT)"""

DAILY_FULFILLMENT_REPORT_SQL = f"""
WITH {_PARSED}, {_EVENTS},
o AS (SELECT order_id, min(order_timestamp) AS t FROM s WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT CAST(t AS DATE) AS order_date, count(*) AS total_orders, count(*) FILTER (WHERE order_status = 'delivered') AS delivered_orders,
       count(*) FILTER (WHERE order_status = 'canceled') AS canceled_orders,
       count(*) FILTER (WHERE order_status NOT IN ('delivered', 'canceled')) AS open_orders,
       count(*) FILTER (WHERE order_status IS NULL) AS unreported_orders,
       avg(epoch_us(status_time - t) / 3600000000.0) FILTER (WHERE order_status = 'delivered') AS avg_delivery_hours
FROM o LEFT JOIN statuses USING (order_id) GROUP BY 1"""

ORDER_STAGE_TIMES_SQL = f"""
WITH {_EVENTS},
marked AS (SELECT *, lag(place) OVER w AS before FROM (SELECT DISTINCT * FROM events)
           WINDOW w AS (PARTITION BY order_id ORDER BY status_timestamp, place)),
stages AS (SELECT order_status AS status, lead(order_status) OVER w AS next_status,
                  (lead(status_timestamp) OVER w - status_timestamp) / 3600 AS hours
           FROM marked WHERE before IS DISTINCT FROM place WINDOW w AS (PARTITION BY order_id ORDER BY status_timestamp, place))
SELECT status, next_status, count(*) AS stages, avg(hours) AS mean_hours, median(hours) AS median_hours, max(hours) AS longest_hours
FROM stages GROUP BY ALL"""

CUSTOMER_ORDERS_SUMMARY_SQL = f"""
WITH {_PARSED}, {_EVENTS}, cur AS ({customers.CUSTOMER_CDC_SCD1_SQL}),
o AS (SELECT customer_id, order_id, max(order_timestamp) AS t FROM s WHERE order_id IS NOT NULL GROUP BY ALL)
SELECT cur.customer_id, name, state, city, count(order_id) AS total_orders,
       count(*) FILTER (WHERE order_status = 'delivered') AS delivered_orders,
       count(*) FILTER (WHERE order_status = 'canceled') AS canceled_orders, max(t) AS last_order_time
FROM cur LEFT JOIN o USING (customer_id) LEFT JOIN statuses USING (order_id) GROUP BY ALL"""

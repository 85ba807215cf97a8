"""Order pipeline: landed JSON order files → bronze → checked silver → daily gold.

Bronze is an append-only table loaded exactly once per landed line.  Silver
streams from bronze: the order time is parsed, a missing order id aborts
the micro-batch, and the other rules are counted but keep their rows.  Gold
is recomputed from silver on each refresh.  Rule counts are appended to a
metrics table per run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.scalar import iso_timestamp, utc_date, utc_timestamp_literal
from strata.operators.quality import FAIL, WARN, Expectation
from strata.plans.customers import CUSTOMER_CDC_SCD1_SQL, clean_changes, current_customers
from strata.sinks.tables import TableSpace
from strata.streaming.hops import run_checked_stream, run_running_counts
from strata.streaming.ingest import BronzeIngest, append_table_stream
from strata.streaming.sources import stream_parquet_table
from strata.workspace import Lakehouse, read_table

ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_timestamp", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("notifications", T.StructType([T.StructField("email", T.BooleanType()),
                                                 T.StructField("sms", T.BooleanType())])),
])
SILVER_COLUMNS = ("order_id", "order_timestamp", "customer_id", "notifications")


def order_rules() -> list[Expectation]:
    """Checks of a parsed order, in order."""
    return [
        Expectation("valid_order_id", F.col("order_id").isNotNull(), FAIL),
        Expectation("valid_customer_id", F.col("customer_id").isNotNull(), WARN),
        Expectation("valid_timestamp", F.col("order_timestamp") > utc_timestamp_literal("2020-01-01 00:00:00"), WARN),
    ]


def parse_orders(bronze: DataFrame) -> DataFrame:
    """Order time as a TIMESTAMP (ISO text, 'T' or space, optional fraction and zone)."""
    return bronze.withColumn("order_timestamp", iso_timestamp("order_timestamp"))


def daily_order_summary(silver: DataFrame) -> DataFrame:
    """Orders and distinct customers per UTC order date; unparsed times form one NULL date."""
    return (silver.groupBy(utc_date("order_timestamp").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("total_daily_orders"),
                 F.count_distinct("customer_id").alias("unique_customers")))


def latest_orders(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most recent orders, with their position."""
    order = [F.col("order_timestamp").desc_nulls_last(), F.col("order_id").asc(), F.col("source_file").asc()]
    top = silver.orderBy(*order).limit(k)
    # The window spans at most k rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "order_id", "order_timestamp", "customer_id")


class OrderPipeline:
    """The order tables of one lakehouse folder and the hops between them."""

    def __init__(self, spark: SparkSession, lake: Lakehouse):
        self.spark = spark
        self.lake = lake
        self.space = TableSpace(spark, lake.path("tables"))

    @property
    def bronze_path(self) -> str:
        return self.lake.path("bronze/orders")

    @property
    def silver_path(self) -> str:
        return self.lake.path("silver/orders_clean")

    def landing_ingest(self, landing_dir: str) -> BronzeIngest:
        """Bronze loader for a landing folder of JSON order files (declared schema)."""
        return BronzeIngest(self.spark, landing_dir, self.bronze_path, self.lake.path("_checkpoints/bronze"),
                            fmt="json", schema=ORDER_SCHEMA, file_glob="*.json")

    def ingest_table(self, source_path: str) -> int:
        """Bronze loader for order lines already landed as a Parquet table."""
        return append_table_stream(self.spark, stream_parquet_table(self.spark, source_path), self.bronze_path,
                                   self.lake.path("_checkpoints/bronze"))

    def bronze(self) -> DataFrame:
        return self.spark.read.parquet(self.bronze_path)

    def refresh_silver(self, run_id: str | None = None) -> DataFrame:
        """Stream new bronze rows into silver; append this run's rule counts to the metrics table."""
        stream = parse_orders(stream_parquet_table(self.spark, self.bronze_path))
        return run_checked_stream(stream, order_rules(), self.silver_path, self.lake.path("_checkpoints/silver"),
                                  self.lake.path("metrics/expectations"), run_id or uuid.uuid4().hex[:12], "orders_clean")

    def silver(self) -> DataFrame:
        return self.spark.read.parquet(self.silver_path)

    def refresh_gold(self) -> DataFrame:
        return self.space.replace("order_summary", daily_order_summary(self.silver()))

    def run(self, landing_dir: str, run_id: str | None = None) -> DataFrame:
        """One scheduled run of the whole flow: landed files → bronze → checked
        silver (rule counts stored) → the daily gold report, replaced."""
        self.landing_ingest(landing_dir).run()
        self.refresh_silver(run_id)
        return self.refresh_gold()

    def running_counts(self) -> DataFrame:
        folder = run_running_counts(stream_parquet_table(self.spark, self.bronze_path), ["customer_id"],
                                    "total_orders", self.lake.path("gold/orders_per_customer"),
                                    self.lake.path("_checkpoints/orders_per_customer"))
        return self.spark.read.parquet(folder)


def _pipeline(spark: SparkSession, source_dir: str, job: str) -> OrderPipeline:
    p = OrderPipeline(spark, Lakehouse.create(spark, job))
    p.ingest_table(f"{source_dir.rstrip('/')}/order_files.parquet")
    return p


def run_orders_silver_checked(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _pipeline(spark, source_dir, "orders_silver_checked")
    p.refresh_silver()
    return p.silver().select(*SILVER_COLUMNS)


def run_daily_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _pipeline(spark, source_dir, "daily_order_summary")
    p.refresh_silver()
    return p.refresh_gold()


def run_orders_quality_metrics(spark: SparkSession, source_dir: str, run_id: str = "orders-run") -> DataFrame:
    p = _pipeline(spark, source_dir, "orders_quality_metrics")
    return p.refresh_silver(run_id).select("run_id", "dataset", "rule", "passed_records", "failed_records")


def run_orders_layer_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _pipeline(spark, source_dir, "orders_layer_counts")
    p.refresh_silver()
    gold = p.refresh_gold()

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")

    return count(p.bronze(), "orders").unionByName(count(p.silver(), "orders_clean")).unionByName(
        count(gold, "order_summary"))


def run_latest_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _pipeline(spark, source_dir, "latest_orders")
    p.refresh_silver()
    return latest_orders(p.silver())


def run_orders_per_customer_running(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _pipeline(spark, source_dir, "orders_per_customer_running")
    return p.running_counts()


# ---------------------------------------------------------------------------
# Order ids against the customer feed
# ---------------------------------------------------------------------------

def run_unknown_order_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = read_table(spark, source_dir, "order_files").select("customer_id").distinct()
    current = current_customers(clean_changes(read_table(spark, source_dir, "customer_feed")))
    return orders.join(current.select("customer_id"), "customer_id", "left_anti")


def run_customers_in_both(spark: SparkSession, source_dir: str) -> DataFrame:
    return (read_table(spark, source_dir, "order_files").select("customer_id")
            .intersect(read_table(spark, source_dir, "customer_feed").select("customer_id")))


def run_all_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return (read_table(spark, source_dir, "order_files").select("customer_id")
            .union(read_table(spark, source_dir, "customer_feed").select("customer_id")).distinct())


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB) over the order lines, for the tests
# ---------------------------------------------------------------------------

_PARSED = """
s AS (SELECT order_id,
        CASE WHEN regexp_full_match(order_timestamp,
               '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?')
             THEN TRY_CAST(TRY_CAST(CASE WHEN regexp_matches(order_timestamp, '(Z|[+-][0-9]{2}:[0-9]{2})$')
                                         THEN order_timestamp ELSE order_timestamp || 'Z' END AS TIMESTAMPTZ)
                           AS TIMESTAMP) END AS order_timestamp,
        customer_id, notifications, source_file
      FROM order_files)"""

ORDERS_SILVER_CHECKED_SQL = f"WITH {_PARSED} SELECT order_id, order_timestamp, customer_id, notifications FROM s"
DAILY_ORDER_SUMMARY_SQL = f"""
WITH {_PARSED}
SELECT CAST(order_timestamp AS DATE) AS order_date, count(*) AS total_daily_orders,
       count(DISTINCT customer_id) AS unique_customers FROM s GROUP BY 1"""
ORDERS_QUALITY_METRICS_SQL = f"""
WITH {_PARSED}
SELECT 'orders-run' AS run_id, 'orders_clean' AS dataset, 'valid_order_id' AS rule,
       count(*) FILTER (WHERE order_id IS NOT NULL) AS passed_records,
       count(*) FILTER (WHERE order_id IS NULL) AS failed_records FROM s
UNION ALL SELECT 'orders-run', 'orders_clean', 'valid_customer_id', count(*) FILTER (WHERE customer_id IS NOT NULL),
       count(*) FILTER (WHERE customer_id IS NULL) FROM s
UNION ALL SELECT 'orders-run', 'orders_clean', 'valid_timestamp',
       count(*) FILTER (WHERE order_timestamp > TIMESTAMP '2020-01-01 00:00:00'),
       count(*) FILTER (WHERE NOT coalesce(order_timestamp > TIMESTAMP '2020-01-01 00:00:00', false)) FROM s"""
ORDERS_LAYER_COUNTS_SQL = f"""
WITH {_PARSED}
SELECT 'orders' AS table_name, count(*) AS row_count FROM order_files
UNION ALL SELECT 'orders_clean', count(*) FROM s
UNION ALL SELECT 'order_summary', count(DISTINCT CAST(order_timestamp AS DATE))
                                  + max(CASE WHEN order_timestamp IS NULL THEN 1 ELSE 0 END) FROM s"""
LATEST_ORDERS_SQL = f"""
WITH {_PARSED}
SELECT CAST(row_number() OVER (ORDER BY order_timestamp DESC NULLS LAST, order_id, source_file) AS INT) AS position,
       order_id, order_timestamp, customer_id
FROM s ORDER BY order_timestamp DESC NULLS LAST, order_id, source_file LIMIT 10"""
ORDERS_PER_CUSTOMER_RUNNING_SQL = "SELECT customer_id, count(*) AS total_orders FROM order_files GROUP BY customer_id"
CUSTOMERS_IN_BOTH_SQL = "SELECT customer_id FROM order_files INTERSECT SELECT customer_id FROM customer_feed"
ALL_CUSTOMER_IDS_SQL = "SELECT customer_id FROM order_files UNION SELECT customer_id FROM customer_feed"
UNKNOWN_ORDER_CUSTOMERS_SQL = f"""
WITH cur AS ({CUSTOMER_CDC_SCD1_SQL})
SELECT DISTINCT customer_id FROM order_files o
WHERE NOT EXISTS (SELECT 1 FROM cur WHERE cur.customer_id = o.customer_id)"""

"""Customer change feed: bronze events → checked silver events → current customers.

The feed carries INSERT, UPDATE and DELETE events keyed by ``customer_id``
with epoch-second timestamps.  Five rules check each event; the current
table is SCD type 1 over the checked events, the history table SCD type 2,
and a versioned change table (one version per landed file) answers
time-travel, audit, restore and expiry questions.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.scalar import CHANGE_FEED_EMAIL_PATTERN, distinct_values, epoch_to_whole_second, full_match
from strata.operators.cdc import ChangeFeed, latest_events, merge_changes, scd1, scd2
from strata.operators.history import ChangeTable
from strata.operators.quality import DROP, FAIL, WARN, Expectation, apply_expectations, expectation_counts
from strata.sinks.tables import TableSpace
from strata.streaming.hops import (compact_keyed_upserts, read_keyed_upserts,
                                   read_touched_key_rebuild, run_checked_stream, run_keyed_upserts,
                                   run_touched_key_rebuild)
from strata.streaming.ingest import BronzeIngest, append_table_stream, landing_stream
from strata.streaming.sources import stream_parquet_table
from strata.workspace import Lakehouse, new_run_dir, read_table

# Columns of a landed change-event file.
FEED_FILE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in (
    "customer_id", "name", "email", "address", "city", "state", "zip_code", "operation")]
    + [T.StructField("timestamp", T.DoubleType())])
PAYLOAD = ("name", "email", "address", "city", "state", "zip_code")
SEQUENCE = ("timestamp_datetime", "timestamp")
FEED = ChangeFeed(keys=("customer_id",), sequence=SEQUENCE, payload=PAYLOAD)
CURRENT_COLUMNS = ("customer_id",) + PAYLOAD + ("timestamp_datetime",)


def change_rules() -> list[Expectation]:
    """The five checks of a customer change event, in order."""
    is_delete = F.col("operation") == F.lit("DELETE")
    return [
        Expectation("valid_id", F.col("customer_id").isNotNull(), FAIL),
        Expectation("valid_operation", F.col("operation").isNotNull(), DROP),
        Expectation("valid_name", F.col("name").isNotNull() | is_delete, WARN),
        Expectation("valid_address", (F.col("address").isNotNull() & F.col("city").isNotNull()
                                      & F.col("state").isNotNull() & F.col("zip_code").isNotNull()) | is_delete,
                    WARN),
        Expectation("valid_email", full_match("email", CHANGE_FEED_EMAIL_PATTERN) | is_delete, DROP),
    ]


def with_sequence_time(events: DataFrame) -> DataFrame:
    """Add ``timestamp_datetime``: the epoch seconds as a UTC time, fraction dropped."""
    return events.withColumn("timestamp_datetime", epoch_to_whole_second("timestamp"))


def clean_changes(bronze: DataFrame) -> DataFrame:
    """Checked events (batch or stream): drop and fail rules applied, sequence time added."""
    return with_sequence_time(apply_expectations(bronze, change_rules()))


def current_customers(clean: DataFrame) -> DataFrame:
    """SCD type 1 over checked events: one row per live key."""
    return scd1(clean, FEED).select(*CURRENT_COLUMNS)


def customer_history(clean: DataFrame) -> DataFrame:
    """SCD type 2 over checked events: one row per version with its interval."""
    return scd2(clean, FEED, "timestamp_datetime")


def customer_summary(current: DataFrame) -> DataFrame:
    return current.select("customer_id", "name", "state", "city",
                          F.current_timestamp().alias("last_refreshed"))


def deleted_customers_absent(bronze: DataFrame, current: DataFrame) -> DataFrame:
    deleted = bronze.filter(F.col("operation") == "DELETE").select("customer_id").distinct()
    return deleted.join(current.select("customer_id"), "customer_id", "left_anti")


def surrogate_keys(current: DataFrame) -> DataFrame:
    """A unique BIGINT per row; values depend on partitioning and are not consecutive."""
    return current.select("customer_id", F.monotonically_increasing_id().alias("surrogate_key"))


def change_table(clean: DataFrame) -> ChangeTable:
    """Versioned change table: each landed file is one version, in file-name order."""
    feed = ChangeFeed(FEED.keys, FEED.sequence, FEED.payload, extra=("source_file",))
    return ChangeTable.from_events(clean, feed, "source_file")


def merge_batch(target: DataFrame, source_events: DataFrame) -> DataFrame:
    """Merge one batch of events (one per key, latest first) into a current table carrying sequences."""
    source = latest_events(source_events, FEED).withColumn(
        "operation", F.when(F.col("__is_delete"), F.lit("DELETE")).otherwise(F.lit("UPSERT"))).drop("__is_delete")
    return merge_changes(target, source, FEED)


class CustomerCdcStream:
    """Apply landed change files to the current-customer table, one file per micro-batch.

    Each micro-batch stores its events (deletes included, as tombstones with
    their sequence); reading resolves the deciding event per key and hides
    deleted keys.  So events of a key spread over files in any order, repeats
    and replayed files give the same table as SCD type 1 over all events; a
    restart resumes from the checkpoint.
    """

    ORDER = ("timestamp_datetime", "timestamp", "__is_delete")

    def __init__(self, spark: SparkSession, lake: Lakehouse):
        self.spark = spark
        self.lake = lake

    def run(self, landing_dir: str) -> None:
        """Apply every landed file not applied yet, one file per micro-batch."""
        events = landing_stream(self.spark, landing_dir, FEED_FILE_SCHEMA, "json", "*.json",
                                max_files_per_trigger=1)
        self.apply(clean_changes(events))

    def apply(self, clean: DataFrame) -> None:
        """Apply a stream of checked events (with ``timestamp_datetime``)."""
        run_keyed_upserts(clean.withColumn("__is_delete", FEED.is_delete()), ["customer_id"], self.ORDER, PAYLOAD,
                          self.lake.path("silver/customers_state"), self.lake.path("_checkpoints/customers_state"))

    def compact(self) -> None:
        """Fold the applied files into one snapshot of the state (tombstones kept)."""
        compact_keyed_upserts(self.spark, self.lake.path("silver/customers_state"), ["customer_id"], self.ORDER)

    def current(self) -> DataFrame:
        rows = read_keyed_upserts(self.spark, self.lake.path("silver/customers_state"), ["customer_id"], self.ORDER)
        return rows.filter(~F.col("__is_delete")).select(*CURRENT_COLUMNS)


class CustomerHistoryStream:
    """Customer history (SCD type 2) kept current as change files land.

    A run takes all files that arrived since the last one.  Their checked
    events are logged; the history of each key they touched is recomputed from all of that key's logged events, so
    a late event re-splits the intervals it falls into and replays change
    nothing.  Reading takes, per key, its most recent recomputation.
    """

    def __init__(self, spark: SparkSession, lake: Lakehouse, buckets: int = 64):
        self.spark = spark
        self.lake = lake
        self.buckets = buckets

    def run(self, landing_dir: str) -> None:
        events = landing_stream(self.spark, landing_dir, FEED_FILE_SCHEMA, "json", "*.json")
        run_touched_key_rebuild(clean_changes(events), ["customer_id"], customer_history,
                                self.lake.path("silver/customer_events_log"),
                                self.lake.path("silver/customer_history_parts"),
                                self.lake.path("_checkpoints/customer_history"), self.buckets)

    def history(self) -> DataFrame:
        return read_touched_key_rebuild(self.spark, self.lake.path("silver/customer_history_parts"), ["customer_id"])


class CustomerPipeline:
    """The whole customer flow over a landing folder, one run at a time.

    Each run: new landed files → bronze (exactly once) → the five checks as a
    stream into the silver event table (rule counts appended to a metrics
    table; a NULL key aborts before anything is committed) → the silver
    events applied to the current-customer state → the current table and the
    gold summary replaced.  Every hop keeps its own checkpoint.
    """

    def __init__(self, spark: SparkSession, lake: Lakehouse, landing_dir: str):
        self.spark = spark
        self.lake = lake
        self.bronze = BronzeIngest(spark, landing_dir, lake.path("bronze/customers"), lake.path("_checkpoints/bronze"),
                                   schema=FEED_FILE_SCHEMA, file_glob="*.json")
        self.state = CustomerCdcStream(spark, lake)
        self.space = TableSpace(spark, lake.path("tables"))

    def run(self, run_id: str | None = None) -> DataFrame:
        self.bronze.run()
        run_checked_stream(stream_parquet_table(self.spark, self.bronze.table_path), change_rules(),
                           self.lake.path("silver/customers_clean"), self.lake.path("_checkpoints/silver"),
                           self.lake.path("metrics/expectations"), run_id or uuid.uuid4().hex[:12], "customers_clean",
                           transform=with_sequence_time)
        self.state.apply(stream_parquet_table(self.spark, self.lake.path("silver/customers_clean")))
        current = self.space.replace("customers", self.state.current())
        return self.space.replace("customer_summary", customer_summary(current))


class CustomerVersions:
    """The customers' change table in storage: every load or restore adds one version, and all stay readable."""

    TABLE = "history/customers_changes"

    def __init__(self, lake: Lakehouse):
        self.lake = lake

    def table(self) -> ChangeTable:
        feed = ChangeFeed(FEED.keys, FEED.sequence, FEED.payload, "_op", extra=("source_file",))
        return ChangeTable(self.lake.load(self.TABLE), feed)

    def load(self, clean: DataFrame) -> None:
        """Add the checked events of one or more files, each file as the next version, in order of their names."""
        if self.lake.exists(self.TABLE):
            _, rows = self.table().append(clean, FEED.operation, "source_file")
        else:
            rows = change_table(clean).rows
        self.lake.save(rows, self.TABLE, mode="append")

    def restore(self, version: int) -> None:
        """Bring the customers back to an earlier version; what came after it is undone for good."""
        table, _ = self.table().restore(version)
        self.lake.save(table.version_rows(self.table().last_version() + 1), self.TABLE, mode="append")

    def current(self) -> DataFrame:
        table = self.table()
        return table.state_at_version(table.last_version()).select(*CURRENT_COLUMNS)


class CustomerLayers:
    """The customers' events, checked events, current rows and history as tables that are rebuilt and erased together."""

    def __init__(self, lake: Lakehouse):
        self.lake = lake
        self.turn = 0

    def table(self, layer: str) -> DataFrame:
        return self.lake.load(f"{layer}/{self.turn}")

    def build(self, bronze: DataFrame) -> None:
        """Store all layers anew from bronze events, then delete the files of the ones before."""
        turn = self.turn + 1
        bronze = self.lake.save(bronze, f"bronze/{turn}")
        clean = self.lake.save(clean_changes(bronze), f"clean/{turn}")
        self.lake.save(current_customers(clean), f"current/{turn}")
        self.lake.save(customer_history(clean), f"history/{turn}")
        if self.turn:
            for layer in ("bronze", "clean", "current", "history"):
                self.lake.drop(f"{layer}/{self.turn}")
        self.turn = turn

    def erase_deleted(self) -> DataFrame:
        """Blank the personal data in all events of customers who are deleted, and return the events.

        Their ids, operations and times stay, so events can still be counted.  What is derived from the events is rebuilt, and
        files that held the data are deleted.  Without such data nothing is written.
        """
        bronze = self.table("bronze")
        gone = self.lake.save(deleted_customers_absent(bronze, self.table("current")), f"deleted/{self.turn}")
        personal = F.coalesce(*PAYLOAD).isNotNull()
        if bronze.filter(personal).join(gone, "customer_id", "left_semi").isEmpty():
            return bronze
        marked = bronze.join(gone.withColumn("__gone", F.lit(True)), "customer_id", "left")
        self.build(marked.select(*[F.when(F.col("__gone").isNull(), F.col(c)).alias(c) if c in PAYLOAD else F.col(c) for c in bronze.columns]))
        return self.table("bronze")


def known_emails(clean: DataFrame, current: DataFrame) -> DataFrame:
    """Every current customer's e-mail addresses in order of first use, each once.

    Addresses are first reduced to one row each, so a customer with very many events has a short list to sort.
    """
    used = (clean.filter((F.col("operation") != "DELETE") & F.col("email").isNotNull())
            .groupBy("customer_id", "email").agg(F.min("timestamp").alias("first_use")))
    lists = used.join(current.select("customer_id"), "customer_id", "left_semi").groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("first_use", "email"))).alias("uses"))
    return lists.select("customer_id", distinct_values(F.col("uses")["email"]).alias("emails"))


# ---------------------------------------------------------------------------
# Jobs over the change-feed table
# ---------------------------------------------------------------------------

def bronze_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The change events as landed, stamped with the load time."""
    return read_table(spark, source_dir, "customer_feed").withColumn("processing_time", F.current_timestamp())


def _clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_changes(bronze_events(spark, source_dir))


def run_customer_feed_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the feed into bronze, then stream bronze through the five checks into silver.

    Rule counts of every micro-batch are appended to a metrics table; a NULL
    key aborts the update before anything is committed.
    """
    lake = Lakehouse.create(spark, "customer_feed_clean")
    feed = stream_parquet_table(spark, f"{source_dir.rstrip('/')}/customer_feed.parquet")
    append_table_stream(spark, feed, lake.path("bronze/customers"), lake.path("_checkpoints/bronze"))
    bronze = stream_parquet_table(spark, lake.path("bronze/customers"))
    run_checked_stream(bronze, change_rules(), lake.path("silver/customers_clean"), lake.path("_checkpoints/silver"),
                       lake.path("metrics/expectations"), lake.root.rsplit("/", 1)[-1], "customers_clean",
                       transform=with_sequence_time)
    cols = list(read_table(spark, source_dir, "customer_feed").drop("source_file").columns)
    return lake.load("silver/customers_clean").select(*cols, "processing_time", "source_file", "timestamp_datetime")


def run_customer_rule_metrics(spark: SparkSession, source_dir: str, run_id: str = "customers-run") -> DataFrame:
    """Passed and failed counts of the five change-event rules over the whole
    feed, from one aggregation, appended to a metrics table for the run."""
    lake = Lakehouse.create(spark, "customer_rule_metrics")
    counts = expectation_counts(read_table(spark, source_dir, "customer_feed"), change_rules())
    rows = counts.select(F.lit(run_id).alias("run_id"), F.lit("customers_clean").alias("dataset"), "rule",
                         "passed_records", "failed_records")
    return lake.save(rows, "metrics/expectations", mode="append").filter(F.col("run_id") == run_id)


def run_customer_cdc_scd1(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lakehouse.create(spark, "customer_cdc_scd1")
    return lake.save(current_customers(_clean(spark, source_dir)), "silver/customers")


def run_customer_cdc_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lakehouse.create(spark, "customer_cdc_scd2")
    return lake.save(customer_history(_clean(spark, source_dir)), "silver/customers_history")


def run_customer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold summary, replaced on each refresh."""
    space = TableSpace(spark, new_run_dir(spark, "customer_summary"))
    current = space.replace("customers", current_customers(_clean(spark, source_dir)))
    return space.replace("customer_summary", customer_summary(current))


def run_deleted_customers_absent(spark: SparkSession, source_dir: str) -> DataFrame:
    bronze = read_table(spark, source_dir, "customer_feed")
    return deleted_customers_absent(bronze, current_customers(clean_changes(bronze)))


def run_customer_layer_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of raw events, checked events and current customers, in one result."""
    lake = Lakehouse.create(spark, "customer_layer_counts")
    bronze = lake.save(bronze_events(spark, source_dir), "bronze/customers")
    clean = lake.save(clean_changes(bronze), "silver/customers_clean")
    current = lake.save(current_customers(clean), "silver/customers")
    return (bronze.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("customers_raw").alias("table_name"),
                                                                     "row_count")
            .unionByName(clean.agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit("customers_clean").alias("table_name"), "row_count"))
            .unionByName(current.agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit("customers (current)").alias("table_name"), "row_count")))


def run_customer_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lakehouse.create(spark, "customer_surrogate_keys")
    return lake.save(surrogate_keys(current_customers(_clean(spark, source_dir))), "gold/customer_keys")


def _versions(spark: SparkSession, source_dir: str, job: str) -> tuple[Lakehouse, ChangeTable]:
    lake = Lakehouse.create(spark, job)
    ct = change_table(_clean(spark, source_dir))
    stored = lake.save(ct.rows, "history/customers_changes")
    return lake, ChangeTable(stored, ct.feed)


def run_customers_as_of_version(spark: SparkSession, source_dir: str, version: int = 2) -> DataFrame:
    _, ct = _versions(spark, source_dir, "customers_as_of_version")
    return ct.state_at_version(version).select(*CURRENT_COLUMNS)


def run_customers_as_of_time(spark: SparkSession, source_dir: str,
                             as_of: str = "2024-01-01 00:00:00") -> DataFrame:
    _, ct = _versions(spark, source_dir, "customers_as_of_time")
    ts = dt.datetime.fromisoformat(as_of).replace(tzinfo=dt.timezone.utc)
    return ct.state_at_time(F.lit(ts), "timestamp_datetime").select(*CURRENT_COLUMNS)


def run_restore_customers_version(spark: SparkSession, source_dir: str, version: int = 2) -> DataFrame:
    """Append the restoring version to the change table; return its rows."""
    lake, ct = _versions(spark, source_dir, "restore_customers_version")
    # A key is restored when any column of the current-customer table differs.
    _, rows = ct.restore(version, compare=list(PAYLOAD) + ["timestamp_datetime"])
    rows = lake.save(rows, "history/customers_restore")
    lake.save(rows.select(*ct.rows.columns), "history/customers_changes", mode="append")
    return rows.select(*CURRENT_COLUMNS, "_op", "_version")


def run_customer_restore_then_load(spark: SparkSession, source_dir: str, restored: int = 1, after: int = 2) -> DataFrame:
    """Load the change files as one version each; after ``after`` of them, restore version ``restored`` and go on loading.

    Returns the current customers, for whom the undone files never happened.
    """
    lake = Lakehouse.create(spark, "customer_restore_then_load")
    clean = lake.save(_clean(spark, source_dir), "silver/customers_clean")
    versions = CustomerVersions(lake)
    files = [r[0] for r in clean.select("source_file").distinct().orderBy("source_file").limit(after).collect()]
    versions.load(clean.filter(F.col("source_file").isin(files)))
    if len(files) == after:
        versions.restore(restored)
        versions.load(clean.filter(F.col("source_file") > files[-1]))
    return versions.current()


def run_customer_data_erasure(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = CustomerLayers(Lakehouse.create(spark, "customer_data_erasure"))
    layers.build(read_table(spark, source_dir, "customer_feed"))
    return layers.erase_deleted()


def run_customer_known_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lakehouse.create(spark, "customer_known_emails")
    clean = lake.save(_clean(spark, source_dir), "silver/customers_clean")
    return lake.save(known_emails(clean, current_customers(clean)), "gold/customer_emails")


def run_customer_change_history(spark: SparkSession, source_dir: str) -> DataFrame:
    _, ct = _versions(spark, source_dir, "customer_change_history")
    return ct.history("source_file").select("_version", "source_file", "num_inserts", "num_updates",
                                            "num_deletes", "num_output_rows")


def run_expire_customer_history(spark: SparkSession, source_dir: str, horizon: int = 2) -> DataFrame:
    """Write the change table without the states before ``horizon``, then delete the old files."""
    lake, ct = _versions(spark, source_dir, "expire_customer_history")
    kept = lake.save(ct.expire(horizon).rows, "history/customers_changes_expired")
    lake.drop("history/customers_changes")
    return kept.select(*CURRENT_COLUMNS, "timestamp", "_op", "_version")


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB) over the change-feed table, for the tests
# ---------------------------------------------------------------------------

CUSTOMER_FEED_CLEAN_FILTER = """
customer_id IS NOT NULL AND operation IS NOT NULL
AND (operation = 'DELETE' OR coalesce(regexp_full_match(email,
     '([a-zA-Z0-9_\\-\\.]+)@([a-zA-Z0-9_\\-\\.]+)\\.([a-zA-Z]{2,5})'), false))"""

_CLEAN = f"""
clean AS (SELECT *, to_timestamp(floor(timestamp)) AT TIME ZONE 'UTC' AS timestamp_datetime FROM customer_feed
          WHERE {CUSTOMER_FEED_CLEAN_FILTER})"""

_CURRENT = f"""{_CLEAN},
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id
             ORDER BY timestamp_datetime DESC, timestamp DESC, (operation = 'DELETE') DESC,
                      name DESC NULLS LAST, email DESC NULLS LAST) AS rn FROM clean),
cur AS (SELECT customer_id, name, email, address, city, state, zip_code, timestamp_datetime
        FROM ranked WHERE rn = 1 AND operation <> 'DELETE')"""

CUSTOMER_CDC_SCD1_SQL = f"WITH {_CURRENT} SELECT * FROM cur"

_RULES = {
    "valid_id": "customer_id IS NOT NULL",
    "valid_operation": "operation IS NOT NULL",
    "valid_name": "name IS NOT NULL OR operation = 'DELETE'",
    "valid_address": "(address IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND zip_code IS NOT NULL) "
                     "OR operation = 'DELETE'",
    "valid_email": "regexp_full_match(email, '([a-zA-Z0-9_\\-\\.]+)@([a-zA-Z0-9_\\-\\.]+)\\.([a-zA-Z]{2,5})') "
                   "OR operation = 'DELETE'",
}
CUSTOMER_RULE_METRICS_SQL = "\nUNION ALL ".join(
    f"SELECT 'customers-run' AS run_id, 'customers_clean' AS dataset, '{name}' AS rule, "
    f"count(*) FILTER (WHERE coalesce({cond}, false)) AS passed_records, "
    f"count(*) FILTER (WHERE NOT coalesce({cond}, false)) AS failed_records FROM customer_feed"
    for name, cond in _RULES.items())

CUSTOMER_FEED_CLEAN_SQL = f"""
WITH {_CLEAN}
SELECT customer_id, name, email, address, city, state, zip_code, operation, timestamp, source_file,
       timestamp_datetime FROM clean"""

CUSTOMER_CDC_SCD2_SQL = f"""
WITH {_CLEAN},
u AS (SELECT DISTINCT customer_id, name, email, address, city, state, zip_code, operation, timestamp,
             timestamp_datetime FROM clean),
o AS (SELECT *, lead(timestamp_datetime) OVER (PARTITION BY customer_id
               ORDER BY timestamp_datetime, timestamp, (operation = 'DELETE'), name, email, address, city, state,
                        zip_code) AS nxt FROM u)
SELECT customer_id, name, email, address, city, state, zip_code, timestamp_datetime AS __START_AT,
       nxt AS __END_AT, nxt IS NULL AS __CURRENT FROM o WHERE operation <> 'DELETE'"""

CUSTOMER_KNOWN_EMAILS_SQL = f"""
WITH {_CURRENT},
uses AS (SELECT customer_id, email, min(timestamp) AS first_use FROM clean
         WHERE operation <> 'DELETE' AND email IS NOT NULL GROUP BY customer_id, email)
SELECT customer_id, list(email ORDER BY first_use, email) AS emails FROM uses SEMI JOIN cur USING (customer_id)
GROUP BY customer_id"""

DELETED_CUSTOMERS_ABSENT_SQL = f"""
WITH {_CURRENT}
SELECT DISTINCT customer_id FROM customer_feed WHERE operation = 'DELETE'
  AND customer_id NOT IN (SELECT customer_id FROM cur)"""

CUSTOMER_DATA_ERASURE_SQL = f"""
WITH {_CURRENT},
gone AS (SELECT customer_id FROM customer_feed WHERE operation = 'DELETE' AND customer_id NOT IN (SELECT customer_id FROM cur))
SELECT f.customer_id, """ + ", ".join(f"CASE WHEN f.customer_id NOT IN (SELECT customer_id FROM gone) THEN {c} END AS {c}" for c in PAYLOAD) + """,
       operation, timestamp, source_file FROM customer_feed f"""

CUSTOMER_LAYER_COUNTS_SQL = f"""
WITH {_CURRENT}
SELECT 'customers_raw' AS table_name, count(*) AS row_count FROM customer_feed
UNION ALL SELECT 'customers_clean', count(*) FROM clean
UNION ALL SELECT 'customers (current)', count(*) FROM cur"""

_VERSIONED = f"""{_CLEAN},
files AS (SELECT source_file, CAST(row_number() OVER (ORDER BY source_file) AS INT) AS v
          FROM (SELECT DISTINCT source_file FROM clean)),
vclean AS (SELECT clean.*, files.v FROM clean JOIN files USING (source_file))"""


def _state_sql(upto: str) -> str:
    return f"""(SELECT customer_id, name, email, address, city, state, zip_code, timestamp_datetime FROM (
      SELECT *, row_number() OVER (PARTITION BY customer_id
          ORDER BY timestamp_datetime DESC, timestamp DESC, (operation = 'DELETE') DESC,
                   name DESC NULLS LAST, email DESC NULLS LAST) AS rn
      FROM vclean WHERE v <= {upto}) WHERE rn = 1 AND operation <> 'DELETE')"""


CUSTOMER_RESTORE_THEN_LOAD_SQL = f"""
WITH {_VERSIONED}
SELECT customer_id, name, email, address, city, state, zip_code, timestamp_datetime FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id
      ORDER BY timestamp_datetime DESC, timestamp DESC, (operation = 'DELETE') DESC,
               name DESC NULLS LAST, email DESC NULLS LAST) AS rn FROM vclean WHERE v <> 2)
WHERE rn = 1 AND operation <> 'DELETE'"""

CUSTOMERS_AS_OF_VERSION_SQL = f"WITH {_VERSIONED} SELECT * FROM {_state_sql('2')}"

CUSTOMERS_AS_OF_TIME_SQL = f"""
WITH {_VERSIONED},
commits AS (SELECT v, max(max_t) OVER (ORDER BY v) AS commit_time FROM
            (SELECT v, max(timestamp_datetime) AS max_t FROM vclean GROUP BY v)),
k AS (SELECT coalesce(max(v), 0) AS k FROM commits WHERE commit_time <= TIMESTAMP '2024-01-01 00:00:00')
SELECT * FROM {_state_sql('(SELECT k FROM k)')}"""

CUSTOMER_CHANGE_HISTORY_SQL = f"""
WITH {_VERSIONED},
vs AS (SELECT v, any_value(source_file) AS source_file, count(*) FILTER (WHERE operation = 'INSERT') AS ins,
              count(*) FILTER (WHERE operation = 'UPDATE') AS upd, count(*) FILTER (WHERE operation = 'DELETE') AS del
       FROM vclean GROUP BY v)
SELECT vs.v AS _version, vs.source_file, vs.ins AS num_inserts, vs.upd AS num_updates, vs.del AS num_deletes,
  (SELECT count(*) FROM (
     SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY timestamp_datetime DESC, timestamp DESC,
                                  (operation = 'DELETE') DESC) AS rn
     FROM vclean x WHERE x.v <= vs.v) WHERE rn = 1 AND operation <> 'DELETE') AS num_output_rows
FROM vs"""

RESTORE_CUSTOMERS_VERSION_SQL = f"""
WITH {_VERSIONED},
L AS (SELECT max(v) AS l FROM vclean),
now AS {_state_sql('(SELECT l FROM L)')},
old AS {_state_sql('2')}
SELECT coalesce(old.customer_id, now.customer_id) AS customer_id, old.name, old.email, old.address, old.city,
       old.state, old.zip_code, old.timestamp_datetime,
       CASE WHEN old.customer_id IS NOT NULL THEN 'RESTORE' ELSE 'DELETE' END AS _op,
       CAST((SELECT l FROM L) + 1 AS INT) AS _version
FROM now FULL OUTER JOIN old ON now.customer_id = old.customer_id
WHERE now.customer_id IS NULL OR old.customer_id IS NULL
   OR now.name IS DISTINCT FROM old.name OR now.email IS DISTINCT FROM old.email
   OR now.address IS DISTINCT FROM old.address OR now.city IS DISTINCT FROM old.city
   OR now.state IS DISTINCT FROM old.state OR now.zip_code IS DISTINCT FROM old.zip_code
   OR now.timestamp_datetime IS DISTINCT FROM old.timestamp_datetime"""

EXPIRE_CUSTOMER_HISTORY_SQL = f"""
WITH {_VERSIONED},
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
          ORDER BY timestamp_datetime DESC, timestamp DESC, (operation = 'DELETE') DESC,
                   name DESC NULLS LAST, email DESC NULLS LAST) AS rn
      FROM vclean WHERE v <= 2) WHERE rn = 1)
SELECT customer_id,
  CASE WHEN operation <> 'DELETE' THEN name END AS name, CASE WHEN operation <> 'DELETE' THEN email END AS email,
  CASE WHEN operation <> 'DELETE' THEN address END AS address, CASE WHEN operation <> 'DELETE' THEN city END AS city,
  CASE WHEN operation <> 'DELETE' THEN state END AS state,
  CASE WHEN operation <> 'DELETE' THEN zip_code END AS zip_code,
  timestamp_datetime, timestamp, CASE WHEN operation = 'DELETE' THEN 'DELETE' ELSE 'SNAPSHOT' END AS _op,
  2 AS _version
FROM d
UNION ALL
SELECT customer_id, name, email, address, city, state, zip_code, timestamp_datetime, timestamp, operation, v
FROM vclean WHERE v > 2"""

"""Fitness-device messages: JSON payloads from a message bus, parsed into readings.

Each message carries an offset, a partition, an arrival time and a JSON
``value``.  Payloads can be truncated, empty, miss members, carry extra ones
or write numbers as strings; parsing keeps every message and turns what does
not fit into NULL fields (and, on request, a rescued-data column).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.json import fields_of_members, members, rescued_from_members, schema_from_sample
from strata.functions.scalar import exact_sum, utc_date
from strata.streaming.ingest import run_to_table
from strata.workspace import read_table

READING_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("calories_burnt", T.DoubleType()),
    T.StructField("num_steps", T.LongType()),
    T.StructField("miles_walked", T.DoubleType()),
    T.StructField("time_stamp", T.TimestampType()),
    T.StructField("device_id", T.StringType()),
])

# A sample payload; the schema inferred from it types the time stamp as text.
SAMPLE_READING = ('{"user_id": 1, "calories_burnt": 1.5, "num_steps": 1, "miles_walked": 1.5, '
                  '"time_stamp": "2024-01-01T00:00:00.000", "device_id": "x"}')


def _parsed(messages: DataFrame, *keep: str) -> DataFrame:
    """Messages with their payload parsed once into members (``__m``)."""
    return messages.select(*keep, "value", members("value").alias("__m"))


def parse_readings(messages: DataFrame, schema: T.StructType = READING_SCHEMA) -> DataFrame:
    """One row per message: ``msg_offset`` and the declared fields of its payload."""
    return _parsed(messages, "msg_offset").select("msg_offset", *fields_of_members(F.col("__m"), schema))


def parse_readings_rescued(messages: DataFrame, schema: T.StructType = READING_SCHEMA) -> DataFrame:
    """Parsed fields plus ``_rescued_data`` holding whatever did not fit."""
    return _parsed(messages, "msg_offset").select(
        "msg_offset", *fields_of_members(F.col("__m"), schema),
        rescued_from_members(F.col("value"), F.col("__m"), schema).alias("_rescued_data"))


def reading_stream(messages: DataFrame, schema: T.StructType = READING_SCHEMA) -> DataFrame:
    """Typed readings of a (streaming) message DataFrame, with arrival time."""
    return _parsed(messages, "msg_offset", "msg_timestamp").select(
        "msg_offset", "msg_timestamp", *fields_of_members(F.col("__m"), schema))


def daily_activity(messages: DataFrame, schema: T.StructType = READING_SCHEMA) -> DataFrame:
    """Per user and UTC day: readings, steps, calories and miles.

    A payload delivered twice (same text, new offset) counts once: rows are
    first made distinct per (user, day, payload), which Spark combines on
    the map side, then summed per (user, day).  Payloads without a user or
    a readable time are left out.
    """
    parsed = _parsed(messages).select("value", *fields_of_members(F.col("__m"), schema))
    valid = parsed.filter(F.col("user_id").isNotNull() & F.col("time_stamp").isNotNull())
    once = valid.select("user_id", utc_date("time_stamp").alias("activity_date"), "value", "num_steps",
                        "calories_burnt", "miles_walked").dropDuplicates(["user_id", "activity_date", "value"])
    return once.groupBy("user_id", "activity_date").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("num_steps").alias("total_steps"),
        exact_sum("calories_burnt").alias("total_calories"), exact_sum("miles_walked").alias("total_miles"))


def consume_messages(spark: SparkSession, message_dir: str, table_path: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> int:
    """Append the typed readings of every message segment not yet consumed.

    Messages are segment files of ``(msg_offset, msg_partition, msg_timestamp,
    value)`` in a folder; the checkpoint records which segments were
    consumed, so a restart neither loses nor repeats a message.
    """
    schema = T.StructType([T.StructField("msg_offset", T.LongType()), T.StructField("msg_partition", T.IntegerType()),
                           T.StructField("msg_timestamp", T.TimestampNTZType()),
                           T.StructField("value", T.StringType())])
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return run_to_table(reading_stream(reader.parquet(message_dir)), table_path, checkpoint)


def run_device_readings_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_readings(read_table(spark, source_dir, "device_readings"))


def run_device_readings_sample_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_readings(read_table(spark, source_dir, "device_readings"), schema_from_sample(spark, SAMPLE_READING))


def run_device_daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_activity(read_table(spark, source_dir, "device_readings"))


def run_device_readings_rescued(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_readings_rescued(read_table(spark, source_dir, "device_readings"))


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB), for the tests
# ---------------------------------------------------------------------------

_OBJECTS = """
p AS (SELECT msg_offset, value, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
      FROM device_readings)"""

_FIELDS = """
  CASE WHEN json_type(j, '$.user_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.user_id') AS BIGINT) END
    AS user_id,
  CASE WHEN json_type(j, '$.calories_burnt') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract(j, '$.calories_burnt') AS DOUBLE) END AS calories_burnt,
  CASE WHEN json_type(j, '$.num_steps') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.num_steps') AS BIGINT) END
    AS num_steps,
  CASE WHEN json_type(j, '$.miles_walked') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract(j, '$.miles_walked') AS DOUBLE) END AS miles_walked,
  {time_stamp} AS time_stamp,
  CASE WHEN json_type(j, '$.device_id') = 'VARCHAR' THEN json_extract_string(j, '$.device_id') END AS device_id"""

DEVICE_READINGS_PARSE_SQL = f"""
WITH {_OBJECTS}
SELECT msg_offset, {_FIELDS.format(time_stamp="CASE WHEN json_type(j, '$.time_stamp') = 'VARCHAR' "
                                   "THEN TRY_CAST(json_extract_string(j, '$.time_stamp') AS TIMESTAMP) END")}
FROM p"""

DEVICE_READINGS_SAMPLE_SCHEMA_SQL = f"""
WITH {_OBJECTS}
SELECT msg_offset, {_FIELDS.format(time_stamp="CASE WHEN json_type(j, '$.time_stamp') = 'VARCHAR' "
                                   "THEN json_extract_string(j, '$.time_stamp') END")}
FROM p"""

DEVICE_DAILY_ACTIVITY_SQL = f"""
WITH {_OBJECTS},
f AS (SELECT value, {_FIELDS.format(time_stamp="CASE WHEN json_type(j, '$.time_stamp') = 'VARCHAR' "
                                    "THEN TRY_CAST(json_extract_string(j, '$.time_stamp') AS TIMESTAMP) END")}
      FROM p),
once AS (SELECT DISTINCT ON (user_id, CAST(time_stamp AS DATE), value) user_id, CAST(time_stamp AS DATE) AS d,
                num_steps, calories_burnt, miles_walked
         FROM f WHERE user_id IS NOT NULL AND time_stamp IS NOT NULL)
SELECT user_id, d AS activity_date, count(*) AS readings, sum(num_steps) AS total_steps,
       sum(calories_burnt) AS total_calories, sum(miles_walked) AS total_miles
FROM once GROUP BY user_id, d"""

"""Flight delay reports over raw flight records and the airport list.

Flights arrive untyped, as in a raw CSV: delay and distance are text.  They
are typed once (bad values become NULL) and every report starts from the
typed rows.  The airport list is small and fixed, so joins to it are
broadcast by Spark's size check and the hub airport, which is the origin
of a large share of flights, never concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import normalize_columns
from strata.functions.scalar import strict_int
from strata.functions.sql_functions import register_delay_functions
from strata.operators.reshape import approx_profile, numeric_profile, text_column_profile
from strata.workspace import Lakehouse, read_table

# Score per delay band used by the delay report (minutes).
DEFAULT_DELAY_SCORES = {"A tiempo": 0, "Leve": 15, "Moderado": 75, "Grave": 180}
SEVERE_DELAY = 120


def flights_typed(flights: DataFrame) -> DataFrame:
    """Delay and distance as INT (optional '-' and digits); other text is NULL."""
    return flights.select("flight_date", strict_int("delay").alias("delay"),
                          strict_int("distance").alias("distance"), "origin", "destination")


def flights_enriched(typed: DataFrame, airports: DataFrame) -> DataFrame:
    """Each flight joined to its origin and destination airports (exact codes)."""
    a = normalize_columns(airports)
    origin = a.select(F.col("iata").alias("origin"), F.col("city").alias("origin_city"),
                      F.col("state").alias("origin_state"), F.col("country").alias("origin_country"))
    dest = a.select(F.col("iata").alias("destination"), F.col("city").alias("dest_city"),
                    F.col("state").alias("dest_state"), F.col("country").alias("dest_country"))
    return (typed.join(origin, "origin").join(dest, "destination")
            .select("flight_date", "delay", "distance", "origin", "destination", "origin_city", "origin_state",
                    "origin_country", "dest_city", "dest_state", "dest_country"))


def delayed_flights_by_origin(typed: DataFrame) -> DataFrame:
    return typed.filter(F.col("delay") > 0).groupBy("origin").agg(F.count(F.lit(1)).alias("delayed_flights"))


def avg_delay_by(enriched: DataFrame, column: str) -> DataFrame:
    return enriched.groupBy(column).agg(F.avg("delay").alias("avg_delay"), F.count(F.lit(1)).alias("flights"))


def route_delays(enriched: DataFrame) -> DataFrame:
    """Per (origin country, destination country): flights, delayed flights and mean delay."""
    return enriched.groupBy("origin_country", "dest_country").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("delay") > 0).alias("delayed_flights"),
        F.avg("delay").alias("avg_delay"))


def avg_distance_long_delays(typed: DataFrame, threshold: int = SEVERE_DELAY) -> DataFrame:
    """Mean distance of flights delayed beyond ``threshold`` minutes.

    One parameterized SQL statement serves every threshold: the value is
    bound as a parameter, not pasted into the text.
    """
    return typed.sparkSession.sql(
        "SELECT CAST(:threshold AS INT) AS threshold, count(*) AS flights, avg(distance) AS avg_distance "
        "FROM {flights} WHERE delay > :threshold", args={"threshold": int(threshold)}, flights=typed)


def worst_origin_airports(typed: DataFrame, k: int = 10, threshold: int = SEVERE_DELAY) -> DataFrame:
    """The ``k`` origins with the most severe delays, ties by origin code."""
    counts = (typed.groupBy("origin").agg(F.count_if(F.col("delay") > threshold).alias("grave_flights"))
              .filter(F.col("grave_flights") > 0))
    order = [F.col("grave_flights").desc(), F.col("origin").asc()]
    top = counts.orderBy(*order).limit(k)
    # The window spans at most k rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "origin", "grave_flights")


def flight_delay_levels(spark: SparkSession, typed: DataFrame, scores=None) -> DataFrame:
    """Label every flight with its delay band and score through SQL functions."""
    register_delay_functions(spark, scores or DEFAULT_DELAY_SCORES)
    typed.createOrReplaceTempView("flights_typed")
    return spark.sql("""
        SELECT flight_date, origin, destination, delay, delay_level(delay) AS delay_level,
               delay_score(delay_level(delay)) AS delay_score
        FROM flights_typed""")


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def _typed(spark: SparkSession, source_dir: str) -> DataFrame:
    return flights_typed(read_table(spark, source_dir, "flights"))


def run_flights_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed flights written as a Parquet table and exposed as a temporary view."""
    lake = Lakehouse.create(spark, "flights_typed")
    typed = lake.save(_typed(spark, source_dir), "silver/flights")
    typed.createOrReplaceTempView("flights_typed")
    return spark.table("flights_typed")


def run_airports_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    return normalize_columns(read_table(spark, source_dir, "airports"))


def _enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    return flights_enriched(_typed(spark, source_dir), read_table(spark, source_dir, "airports"))


def run_flights_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    return _enriched(spark, source_dir)


def run_delayed_flights_by_origin(spark: SparkSession, source_dir: str) -> DataFrame:
    return delayed_flights_by_origin(_typed(spark, source_dir))


def run_avg_delay_by_origin_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return avg_delay_by(_enriched(spark, source_dir), "origin_state")


def run_avg_delay_by_origin_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return avg_delay_by(_enriched(spark, source_dir), "origin_country")


def run_flight_route_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    return route_delays(_enriched(spark, source_dir))


def run_avg_distance_long_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    return avg_distance_long_delays(_typed(spark, source_dir))


def run_worst_origin_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    return worst_origin_airports(_typed(spark, source_dir))


def run_flight_delay_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled flights, written as a table."""
    lake = Lakehouse.create(spark, "flight_delay_levels")
    return lake.save(flight_delay_levels(spark, _typed(spark, source_dir)), "gold/flight_delay_levels")


def run_flight_delay_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return numeric_profile(_typed(spark, source_dir), ["delay", "distance"])


def run_flight_delay_profile_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_profile(_typed(spark, source_dir), ["delay", "distance"], relative_error=0.001)


def run_flight_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return text_column_profile(read_table(spark, source_dir, "flights"),
                               ["flight_date", "delay", "distance", "origin", "destination"],
                               numeric=["delay", "distance"])


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB), for the tests
# ---------------------------------------------------------------------------

_TYPED = """
t AS (SELECT flight_date,
        CASE WHEN regexp_full_match(delay, '-?[0-9]+') THEN TRY_CAST(delay AS INT) END AS delay,
        CASE WHEN regexp_full_match(distance, '-?[0-9]+') THEN TRY_CAST(distance AS INT) END AS distance,
        origin, destination FROM flights)"""

_ENRICHED = f"""{_TYPED},
e AS (SELECT t.*, o.City AS origin_city, o.State AS origin_state, o.Country AS origin_country,
             d.City AS dest_city, d.State AS dest_state, d.Country AS dest_country
      FROM t JOIN airports o ON t.origin = o.IATA JOIN airports d ON t.destination = d.IATA)"""

FLIGHTS_TYPED_SQL = f"WITH {_TYPED} SELECT * FROM t"
AIRPORTS_NORMALIZED_SQL = "SELECT City AS city, State AS state, Country AS country, IATA AS iata FROM airports"
FLIGHTS_ENRICHED_SQL = f"WITH {_ENRICHED} SELECT * FROM e"
DELAYED_FLIGHTS_BY_ORIGIN_SQL = f"""
WITH {_TYPED} SELECT origin, count(*) AS delayed_flights FROM t WHERE delay > 0 GROUP BY origin"""
AVG_DELAY_BY_ORIGIN_STATE_SQL = f"""
WITH {_ENRICHED} SELECT origin_state, avg(delay) AS avg_delay, count(*) AS flights FROM e GROUP BY origin_state"""
AVG_DELAY_BY_ORIGIN_COUNTRY_SQL = f"""
WITH {_ENRICHED} SELECT origin_country, avg(delay) AS avg_delay, count(*) AS flights FROM e GROUP BY origin_country"""
FLIGHT_ROUTE_DELAYS_SQL = f"""
WITH {_ENRICHED}
SELECT origin_country, dest_country, count(*) AS flights, count(*) FILTER (WHERE delay > 0) AS delayed_flights,
       avg(delay) AS avg_delay FROM e GROUP BY origin_country, dest_country"""
AVG_DISTANCE_LONG_DELAYS_SQL = f"""
WITH {_TYPED} SELECT 120 AS threshold, count(*) AS flights, avg(distance) AS avg_distance FROM t WHERE delay > 120"""
WORST_ORIGIN_AIRPORTS_SQL = f"""
WITH {_TYPED},
g AS (SELECT origin, count(*) FILTER (WHERE delay > 120) AS grave_flights FROM t GROUP BY origin)
SELECT CAST(row_number() OVER (ORDER BY grave_flights DESC, origin) AS INT) AS position, origin, grave_flights
FROM g WHERE grave_flights > 0 ORDER BY grave_flights DESC, origin LIMIT 10"""
FLIGHT_DELAY_LEVELS_SQL = f"""
WITH {_TYPED},
l AS (SELECT *, CASE WHEN delay <= 0 THEN 'A tiempo' WHEN delay <= 30 THEN 'Leve'
                     WHEN delay <= 120 THEN 'Moderado' WHEN delay > 120 THEN 'Grave' END AS delay_level FROM t)
SELECT flight_date, origin, destination, delay, delay_level,
  CASE delay_level WHEN 'A tiempo' THEN 0.0 WHEN 'Leve' THEN 15.0 WHEN 'Moderado' THEN 75.0
                   WHEN 'Grave' THEN 180.0 END AS delay_score
FROM l"""
FLIGHT_DELAY_PROFILE_SQL = f"""
WITH {_TYPED}
SELECT 'delay' AS column_name, count(delay) AS count, avg(delay) AS mean, stddev_samp(delay) AS stddev,
       min(delay)::DOUBLE AS min, quantile_cont(delay, 0.25) AS p25, quantile_cont(delay, 0.5) AS p50,
       quantile_cont(delay, 0.75) AS p75, max(delay)::DOUBLE AS max FROM t
UNION ALL
SELECT 'distance', count(distance), avg(distance), stddev_samp(distance), min(distance)::DOUBLE,
       quantile_cont(distance, 0.25), quantile_cont(distance, 0.5), quantile_cont(distance, 0.75),
       max(distance)::DOUBLE FROM t"""
FLIGHT_COLUMN_PROFILE_SQL = """
SELECT 'flight_date' AS column_name, count(*) FILTER (WHERE flight_date IS NULL) AS null_count,
       count(*) FILTER (WHERE regexp_full_match(flight_date, '\\s*')) AS blank_count, NULL::BIGINT AS bad_number_count
FROM flights
UNION ALL SELECT 'delay', count(*) FILTER (WHERE delay IS NULL),
       count(*) FILTER (WHERE regexp_full_match(delay, '\\s*')),
       count(*) FILTER (WHERE NOT regexp_full_match(delay, '\\s*') AND NOT regexp_full_match(delay, '-?[0-9]+'))
FROM flights
UNION ALL SELECT 'distance', count(*) FILTER (WHERE distance IS NULL),
       count(*) FILTER (WHERE regexp_full_match(distance, '\\s*')),
       count(*) FILTER (WHERE NOT regexp_full_match(distance, '\\s*') AND NOT regexp_full_match(distance, '-?[0-9]+'))
FROM flights
UNION ALL SELECT 'origin', count(*) FILTER (WHERE origin IS NULL),
       count(*) FILTER (WHERE regexp_full_match(origin, '\\s*')),
       NULL FROM flights
UNION ALL SELECT 'destination', count(*) FILTER (WHERE destination IS NULL),
       count(*) FILTER (WHERE regexp_full_match(destination, '\\s*')), NULL FROM flights"""

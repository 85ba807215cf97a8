"""What invoices tell beyond sales: customers who come back, products bought together, totals that don't add up, demand to come."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.pharmacy import current_headers, current_lines, unique_products
from strata.workspace import Lakehouse, read_table


def cohort_retention(header: DataFrame) -> DataFrame:
    """For each month of first purchase, how many of its customers buy again in every later month.

    Purchases are first reduced to one row per customer and month, so frequent buyers weigh no more than others.
    """
    months = current_headers(header, ["customer_id", "doc_date"]).select(
        "customer_id", F.trunc("doc_date", "month").alias("month")).filter(F.col("customer_id").isNotNull()).distinct()
    firsts = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = F.months_between("month", "cohort_month").cast("int")
    active = firsts.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_customers"))
    # A cohort has one row per month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_customers", size).select(
        "cohort_month", "months_since", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"))


def products_bought_together(details: DataFrame, products: DataFrame, store: Lakehouse) -> DataFrame:
    """Every pair of products that share an invoice, and how much more often they do than by chance.

    An invoice counts once for each of its products, of which there are never more than the shop sells.
    """
    held = store.save(current_lines(details, ["doc_id", "product_id"]).select("doc_id", "product_id").distinct(), "silver/baskets")
    pairs = held.withColumnRenamed("product_id", "product_a").join(held.withColumnRenamed("product_id", "product_b"), "doc_id").filter(
        "product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("documents"))
    counts = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = held.agg(F.count_distinct("doc_id")).first()[0]
    names = counts.join(unique_products(products, ["product_name"]), "product_id", "left")
    for side in "ab":
        pairs = pairs.join(names.select(F.col("product_id").alias(f"product_{side}"), F.col("product_name").alias(f"name_{side}"),
                                        F.col("n").alias(f"n_{side}")), f"product_{side}")
    lift = F.col("documents") * F.lit(float(total)) / (F.col("n_a") * F.col("n_b"))
    return pairs.select("product_a", "product_b", "name_a", "name_b", "documents", lift.alias("lift"))


def _exact(column: str, digits: int = 14) -> Column:
    """A stored number as the decimal that it was written as, with up to four places."""
    return F.col(column).cast(f"decimal({digits},4)")


def invoice_total_mismatches(header: DataFrame, details: DataFrame) -> DataFrame:
    """Documents whose total disagrees with their lines by more than a cent, and documents or lines without their counterpart."""
    amount = _exact("unit_price", 12) * F.col("quantity") * (F.lit(100) - _exact("discount_percent", 7)) * F.lit(0.01).cast("decimal(2,2)")
    lines = current_lines(details, ["doc_id", "quantity", "unit_price", "discount_percent"]).groupBy("doc_id").agg(
        F.coalesce(F.sum(amount), F.lit(0)).alias("lines"))
    documents = current_headers(header, ["doc_total"]).select("doc_id", "doc_total", F.lit(True).alias("known"))
    both = documents.join(lines, "doc_id", "full_outer")
    difference = _exact("doc_total") - F.coalesce("lines", F.lit(0))
    problem = (F.when(F.col("known").isNull(), "no document").when(F.col("doc_total").isNull(), "no total")
               .when(F.col("lines").isNull(), "no lines").when(F.abs(difference) > F.lit(0.01).cast("decimal(4,2)"), "different total"))
    return both.select("doc_id", problem.alias("problem"), "doc_total", F.coalesce("lines", F.lit(0)).cast("double").alias("lines_total"),
                       difference.cast("double").alias("difference")).filter("problem IS NOT NULL")


def product_demand_forecast(header: DataFrame, details: DataFrame, first: dt.date, last: dt.date, decay: float = 0.95) -> DataFrame:
    """Units of each product and month from ``first`` to ``last``, and the units forecast for it from earlier months.

    Sales from ``last`` on are ignored.  The forecast is a mean of all earlier months since the table's first sale, in
    which each month weighs ``decay`` times as much as the one after it: monthly sales scatter around a level that moves
    slowly, and a long memory evens the scatter out.  Months without a sale count as 0.
    """
    sold = (current_lines(details, ["doc_id", "product_id", "quantity"]).join(current_headers(header, ["doc_date"]), "doc_id")
            .filter(F.col("doc_date") < F.lit(last)).groupBy("product_id", F.trunc("doc_date", "month").alias("month"))
            .agg(F.sum("quantity").alias("units")))
    start = sold.agg(F.min("month")).first()[0] or first
    months = F.sequence(F.lit(min(start, first)), F.lit(last), F.expr("interval 1 month"))
    # A product has one row per month.
    line = sold.select("product_id").distinct().withColumn("month", F.explode(months)).join(sold, ["product_id", "month"], "left")
    line = line.withColumn("units", F.when(F.col("month") < F.lit(last), F.coalesce("units", F.lit(0))))
    age = F.months_between("month", F.lit(min(start, first))).cast("int")
    weight = F.when(F.col("month") >= F.lit(start), F.pow(F.lit(1 / decay), age))
    earlier = Window.partitionBy("product_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    mean = F.sum(weight * F.col("units")).over(earlier) / F.sum(weight).over(earlier)
    return line.select("product_id", "month", "units", F.greatest(F.coalesce(mean, F.lit(0.0)), F.lit(0.0)).alias("forecast_units")).filter(
        F.col("month") >= F.lit(first))


def run_customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort_retention(read_table(spark, source_dir, "invoice_header"))


def run_products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    store = Lakehouse.create(spark, "products_bought_together")
    return products_bought_together(read_table(spark, source_dir, "invoice_details"), read_table(spark, source_dir, "products"), store)


def run_invoice_total_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    return invoice_total_mismatches(read_table(spark, source_dir, "invoice_header"), read_table(spark, source_dir, "invoice_details"))


def run_product_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_demand_forecast(read_table(spark, source_dir, "invoice_header"), read_table(spark, source_dir, "invoice_details"),
                                   dt.date(2024, 7, 1), dt.date(2025, 1, 1))


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB), for the tests
# ---------------------------------------------------------------------------

_CURRENT = """
h AS (SELECT * FROM invoice_header QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY _writetime DESC) = 1),
d AS (SELECT * FROM invoice_details QUALIFY row_number() OVER (PARTITION BY detail_id ORDER BY _writetime DESC) = 1)"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {_CURRENT},
m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', doc_date) AS DATE) AS m FROM h),
f AS (SELECT customer_id, min(m) AS cohort_month FROM m GROUP BY 1), s AS (SELECT cohort_month, count(*) AS cohort_customers FROM f GROUP BY 1)
SELECT *, active_customers / cohort_customers AS retention FROM (
  SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INT) AS months_since, any_value(cohort_customers) AS cohort_customers,
         count(*) AS active_customers FROM m JOIN f USING (customer_id) JOIN s USING (cohort_month) GROUP BY 1, 2)"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {_CURRENT}, b AS (SELECT DISTINCT doc_id, product_id FROM d), c AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT DISTINCT product_id, product_name FROM products),
x AS (SELECT b.product_id AS product_a, b2.product_id AS product_b, count(*) AS documents FROM b JOIN b b2 USING (doc_id)
      WHERE b.product_id < b2.product_id GROUP BY ALL)
SELECT product_a, product_b, p.product_name, p2.product_name, documents,
       documents * (SELECT count(DISTINCT doc_id) FROM b) / (c.n * c2.n) AS lift
FROM x JOIN c ON c.product_id = product_a JOIN c c2 ON c2.product_id = product_b
LEFT JOIN p ON p.product_id = product_a LEFT JOIN p p2 ON p2.product_id = product_b"""

INVOICE_TOTAL_MISMATCHES_SQL = f"""
WITH {_CURRENT},
l AS (SELECT doc_id, coalesce(sum(quantity * CAST(unit_price AS DECIMAL(12,4)) * (100 - CAST(discount_percent AS DECIMAL(6,4)))), 0) / 100 AS t
      FROM d GROUP BY 1),
b AS (SELECT doc_id, h.doc_id IS NULL AS no_document, l.doc_id IS NULL AS no_lines, doc_total, coalesce(t, 0) AS lines_total,
             doc_total - coalesce(t, 0) AS difference FROM h FULL JOIN l USING (doc_id))
SELECT doc_id, CASE WHEN no_document THEN 'no document' WHEN doc_total IS NULL THEN 'no total' WHEN no_lines THEN 'no lines'
       ELSE 'different total' END AS problem, doc_total, lines_total, difference FROM b
WHERE no_document OR doc_total IS NULL OR no_lines OR abs(difference) > 0.0100001"""

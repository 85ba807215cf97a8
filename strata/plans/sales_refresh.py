"""The monthly sales report, kept current by adding and taking away what each load changes.

A load brings new versions of invoice documents and lines.  They are appended to silver version
logs, and only the lines they touch are looked at again: what these lines added to the report
before is taken away, and what they add now is put in.  The sums are exact decimals, so the
report always equals a full rebuild.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.scalar import net_amount
from strata.plans.pharmacy import current_headers, current_lines, silver_pharmacy_customers, silver_products
from strata.workspace import Lakehouse, committed_batches

GROUP = ("anio", "mes", "customer_id", "category")
COUNTS = ("lines", "amounts", "total")


class MonthlySalesReport:
    """The report's tables in one lakehouse folder.

    ``silver/documents`` and ``silver/lines`` hold every version once, in a folder per load.  ``gold/monthly_sales``
    holds the whole report after each load, with the number of its lines and amounts.  It is written last, so it also
    marks the load as done: a load that broke off is done again from the start and leaves no trace.
    """

    def __init__(self, spark: SparkSession, lake: Lakehouse):
        self.spark = spark
        self.lake = lake

    def last_load(self) -> int:
        return max(committed_batches(self.spark, self.lake.path("gold/monthly_sales"), "load="), default=0)

    def _versions(self, name: str, upto: int) -> DataFrame | None:
        return self.spark.read.parquet(self.lake.path(f"silver/{name}")).filter(F.col("load") <= upto).drop("load") if upto else None

    def _store_new(self, rows: DataFrame, name: str, key: str, load: int) -> DataFrame:
        """Add the versions that no earlier load brought."""
        rows = rows.dropDuplicates([key, "_writetime"])
        known = self._versions(name, load - 1)
        if known is not None:
            rows = rows.join(known.select(key, "_writetime"), [key, "_writetime"], "left_anti")
        return self.lake.save(rows, f"silver/{name}/load={load:05d}")

    def _sums(self, upto: int, load: int, documents: DataFrame, lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame | None:
        """What the lines touched by ``documents`` or ``lines``, new in ``load``, add to the report as of load ``upto``."""
        all_lines = self._versions("lines", upto)
        if all_lines is None:
            return None
        headers = self._versions("documents", upto)
        if upto == load == 1:  # all there is came with this load
            touched = current_lines(all_lines.filter(F.col("detail_id").isNotNull()))
        else:
            new_document = documents.select("doc_id").distinct().withColumn("__document", F.lit(True))
            new_line = lines.select("detail_id").distinct().withColumn("__line", F.lit(True))
            maybe = all_lines.join(new_document, "doc_id", "left_semi").select("detail_id").union(new_line.select("detail_id")).distinct()
            # The joins by line come before those by document, so that the lines are shuffled once for each key.
            touched = (current_lines(all_lines.join(maybe, "detail_id", "left_semi"))
                       .join(new_line, "detail_id", "left").join(new_document, "doc_id", "left").filter("__document OR __line"))
            headers = headers.join(touched.select("doc_id").distinct(), "doc_id", "left_semi")
        headers = current_headers(headers, ["doc_total", "customer_id", "doc_date"]).filter(F.col("doc_total") > 0)
        amount = net_amount("quantity", "unit_price", "discount_percent").cast("decimal(38,10)")
        groups = (touched.join(headers.select("doc_id", "customer_id", "doc_date"), "doc_id")
                  .join(products.select("product_id", "category"), "product_id")
                  .groupBy(F.year("doc_date").alias("anio"), F.month("doc_date").alias("mes"), "customer_id", "category")
                  .agg(F.count(F.lit(1)).alias("lines"), F.count(amount).alias("amounts"), F.coalesce(F.sum(amount), F.lit(0)).alias("total")))
        return groups.join(customers.select("customer_id", "customer_name"), "customer_id")

    def refresh(self, documents: DataFrame, lines: DataFrame, customers: DataFrame, products: DataFrame, today: dt.date) -> DataFrame:
        """Take in a load and return the report; rows that it touched get ``today`` as their ``update_date``.

        Versions that came before are skipped, and a load without new ones changes nothing.  Customers and products
        count as they are now; a change in them alone doesn't reach rows that no invoice touches.
        """
        load = self.last_load() + 1
        documents = self._store_new(documents, "documents", "doc_id", load)
        lines = self._store_new(lines, "lines", "detail_id", load)
        if documents.isEmpty() and lines.isEmpty():
            return self.report()
        customers, products = silver_pharmacy_customers(customers), silver_products(products)
        change = self._sums(load, load, documents, lines, customers, products)
        before = self._sums(load - 1, load, documents, lines, customers, products)
        if before is not None:
            change = change.unionByName(before.withColumns({c: -F.col(c) for c in COUNTS}))
        change = change.groupBy(*GROUP).agg(F.max("customer_name").alias("customer_name"), *[F.sum(c).alias(c) for c in COUNTS])
        change = change.withColumn("update_date", F.lit(today))
        if load > 1:
            old = self.lake.load(f"gold/monthly_sales/load={load - 1:05d}")
            both = old.alias("o").join(change.alias("c"), list(GROUP), "full_outer")
            change = both.select(*GROUP, F.coalesce("c.customer_name", "o.customer_name").alias("customer_name"),
                                 *[(F.coalesce(f"o.{c}", F.lit(0)) + F.coalesce(f"c.{c}", F.lit(0))).alias(c) for c in COUNTS],
                                 F.coalesce("c.update_date", "o.update_date").alias("update_date"))
        kept = change.filter("lines > 0").withColumn("total", F.col("total").cast("decimal(38,10)"))
        self.lake.save(kept, f"gold/monthly_sales/load={load:05d}")
        return self.report()

    def report(self) -> DataFrame:
        """Sales per month, customer and category, with the day on which an invoice last changed them."""
        rows = self.lake.load(f"gold/monthly_sales/load={self.last_load():05d}")
        return rows.select("anio", "mes", "customer_id", "customer_name", "category",
                           F.when(F.col("amounts") > 0, F.col("total").cast("double")).alias("venta_total"), "update_date")

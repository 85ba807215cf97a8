"""Pharmacy sales lakehouse: source extracts → silver tables → gold reports.

Sources are the five extracts of the pharmacy database (customers, stores,
products, invoice headers and invoice lines).  Headers and lines hold every
written version of a row, so silver keeps the latest version per key; the
customer and product extracts hold exact repeats, so silver keeps one row
per key.  Gold reports join the silver tables and total net sales.

Joins let Spark pick the strategy: products and stores are small and are
broadcast once adaptive execution has measured them, while lines, headers
and customers are joined by shuffle on their keys.  The walk-in customer
and the best-selling product each carry a large share of the rows; grouped
aggregations combine them on the map side, and the joins with customers read
these deduplicated from storage, so that adaptive execution can split the
walk-in customer's rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.scalar import (EMAIL_PATTERN, email_url, exact_sum, full_match, gross_less_discount,
                                     is_blank, iso_date, net_amount, site_type)
from strata.operators.changes import delete_where, merge_latest, update_where
from strata.operators.dedup import latest_per_key, one_per_key
from strata.operators.quality import (Check, PromotionRefused, apply_checks, checks_from_metadata, gate_counts,
                                      split_checked)
from strata.operators.reshape import pivot_sum, unpivot
from strata.sinks.tables import TableSpace, with_comments
from strata.workspace import Lakehouse, new_run_dir, read_table, shared_root

PHARMACY_TABLES = ("pharmacy_customers", "stores", "products", "invoice_header", "invoice_details")


# ---------------------------------------------------------------------------
# Silver
# ---------------------------------------------------------------------------

def _narrow(df: DataFrame, columns, *needed: str) -> DataFrame:
    """Keep only the columns a job uses, before any aggregation packs them."""
    if columns is None:
        return df
    return df.select(*dict.fromkeys([*needed, *columns]))


def current_headers(header: DataFrame, columns=None) -> DataFrame:
    """Latest version of each invoice document (greatest ``_writetime``).

    Naming the ``columns`` a job needs lets the scan read only those.
    """
    return latest_per_key(_narrow(header, columns, "doc_id", "_writetime"), ["doc_id"], ["_writetime"])


def current_lines(details: DataFrame, columns=None) -> DataFrame:
    """Latest version of each invoice line (greatest ``_writetime``)."""
    return latest_per_key(_narrow(details, columns, "detail_id", "_writetime"), ["detail_id"], ["_writetime"])


def silver_invoice_header(header: DataFrame) -> DataFrame:
    """Current documents with a positive total; credit notes and both states stay."""
    return current_headers(header).filter(F.col("doc_total") > 0)


def silver_invoice_details(details: DataFrame) -> DataFrame:
    """Current invoice lines; no other rule applies."""
    return current_lines(details)


def unique_customers(customers: DataFrame, columns=None) -> DataFrame:
    return one_per_key(_narrow(customers, columns, "customer_id"), ["customer_id"])


def stored_customers(customers: DataFrame, columns=None) -> DataFrame:
    """One row per customer, written out first unless they surely fit a broadcast: right after an
    aggregation, a shuffled join could not split the rows of a customer who holds a large share of them."""
    unique, session = unique_customers(customers, columns), customers.sparkSession._jsparkSession.sessionState()
    # Files can be several times smaller than their rows in memory.
    size = int(str(unique._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if 8 * size <= session.conf().autoBroadcastJoinThreshold():
        return unique
    shared_root(customers.sparkSession)
    return unique.checkpoint()


def silver_pharmacy_customers(customers: DataFrame) -> DataFrame:
    """One row per customer with a customer number; birth date typed as DATE."""
    return (unique_customers(customers)
            .filter(~is_blank("customer_number"))
            .withColumn("date_birthday", iso_date("date_birthday")))


def unique_products(products: DataFrame, columns=None) -> DataFrame:
    return one_per_key(_narrow(products, columns, "product_id"), ["product_id"])


def silver_products(products: DataFrame) -> DataFrame:
    """One row per product with a category (text kept as stored)."""
    return unique_products(products).filter(F.col("category").isNotNull())


# ---------------------------------------------------------------------------
# Gold
# ---------------------------------------------------------------------------

def monthly_sales_summary(headers: DataFrame, lines: DataFrame, customers: DataFrame,
                          products: DataFrame) -> DataFrame:
    """Net sales per year, month, customer and product category from silver tables.

    Lines are joined to their documents and (small) products and summed per
    group first; customers are joined to the sums, not to the lines, so the
    customer join is small and a customer with a large share of the lines
    never concentrates line-level rows in one task.
    """
    per_group = (lines.select("doc_id", "product_id", "quantity", "unit_price", "discount_percent")
                 .join(headers.select("doc_id", "customer_id", "doc_date"), "doc_id")
                 .join(products.select("product_id", "category"), "product_id")
                 .groupBy(F.year("doc_date").alias("anio"), F.month("doc_date").alias("mes"), "customer_id",
                          "category")
                 .agg(exact_sum(net_amount("quantity", "unit_price", "discount_percent")).alias("venta_total")))
    return (per_group.join(customers.select("customer_id", "customer_name"), "customer_id")
            .select("anio", "mes", "customer_id", "customer_name", "category", "venta_total"))


SALES_FACT_COMMENTS = {
    "doc_id": "Invoice document identifier",
    "doc_code": "Printed document number (establishment-point-sequence)",
    "doc_type": "Document type: FA invoice, NC credit note",
    "store_id": "Store that issued the document",
    "customer_id": "Customer identifier",
    "doc_date": "Issue time of the document",
    "detail_id": "Invoice line identifier",
    "product_id": "Product identifier",
    "quantity": "Units sold on the line",
    "unit_price": "Price per unit",
    "discount_percent": "Line discount as a percent",
    "total_mount": "Net line amount: quantity x unit price less the discount",
    "customer_name": "Customer name",
    "date_birthday": "Customer birth date as stored",
    "email": "Customer e-mail",
    "genero": "Customer gender",
    "telephone": "Customer telephone",
    "product_name": "Product name",
    "category": "Product category",
    "anio": "Year of the issue date",
    "mes": "Month of the issue date",
    "dia": "Day of month of the issue date",
}


def sales_fact(header: DataFrame, details: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One wide row per current invoice line with document, customer and product attributes.

    No validity rule: all states, credit notes and totals stay.
    """
    h = current_headers(header, ["doc_code", "doc_type", "store_id", "customer_id", "doc_date"]).drop("_writetime")
    d = current_lines(details, ["doc_id", "product_id", "quantity", "unit_price", "discount_percent"]).drop(
        "_writetime")
    c = stored_customers(customers, ["customer_name", "date_birthday", "email", "genero", "telephone"])
    p = unique_products(products, ["product_name", "category"])
    j = d.join(h.join(c, "customer_id"), "doc_id").join(p, "product_id")
    out = j.select("doc_id", "doc_code", "doc_type", "store_id", "customer_id", "doc_date", "detail_id",
                   "product_id", "quantity", "unit_price", "discount_percent",
                   gross_less_discount("quantity", "unit_price", "discount_percent").alias("total_mount"),
                   "customer_name", "date_birthday", "email", "genero", "telephone", "product_name", "category",
                   F.year("doc_date").alias("anio"), F.month("doc_date").alias("mes"),
                   F.dayofmonth("doc_date").alias("dia"))
    return with_comments(out, SALES_FACT_COMMENTS)


def yearly_sales(sales: DataFrame) -> DataFrame:
    """Net sales per year from the wide sales table."""
    return sales.groupBy("anio").agg(exact_sum("total_mount").alias("total_mount"))


WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def weekday_category_pivot(sales: DataFrame) -> DataFrame:
    """Net sales per category with one column per weekday, Monday to Sunday."""
    # weekday() numbers Monday 0 to Sunday 6.
    return pivot_sum(sales, ["category"], F.weekday("doc_date"), "total_mount",
                     values=list(range(7)), names=list(WEEKDAYS))


def category_pivot_discovered(sales: DataFrame) -> DataFrame:
    """Net sales per year and month with one column per category found in the data.

    A NULL category gets its own column, named 'null'.  Column names ignore case, so a category whose
    name is taken gets a number behind it; each column's comment has the exact category.
    """
    shared_root(sales.sparkSession)
    sums = sales.groupBy("anio", "mes", "category").agg(exact_sum("total_mount").alias("total")).checkpoint()
    columns, taken = [], {"anio", "mes"}
    for (category,) in sums.select("category").distinct().orderBy("category").collect():
        stem, turn = "null" if category is None else category, 1
        name = stem
        while name.lower() in taken:
            turn += 1
            name = f"{stem}_{turn}"
        taken.add(name.lower())
        total = F.max(F.when(F.col("category").eqNullSafe(F.lit(category)), F.col("total")))
        columns.append(total.alias(name, metadata={"comment": stem}))
    return sums.groupBy("anio", "mes").agg(*columns) if columns else sums.select("anio", "mes").distinct()


QUARTER_MONTHS = ("ventas_enero", "ventas_febrero", "ventas_marzo")


def first_quarter_wide(sales: DataFrame, year: int = 2024) -> DataFrame:
    """One row per (store, category) sold in January to March of ``year``,
    with a sales column per month (NULL when none)."""
    q = sales.filter((F.col("anio") == year) & (F.col("mes") <= 3))
    return pivot_sum(q, ["store_id", "category"], "mes", "total_mount", values=[1, 2, 3],
                     names=list(QUARTER_MONTHS))


def monthly_sales_unpivot(wide: DataFrame) -> DataFrame:
    """Three rows per wide row: (store, category, month label, amount); NULLs kept."""
    return unpivot(wide, ["store_id", "category"], list(QUARTER_MONTHS), "month", "amount")


def store_monthly_sales(headers: DataFrame, lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Net sales and document count per store, year and month, with the store's name.

    Sums are taken per store before the (small) store table is joined;
    documents without a store form their own group with no name.
    """
    per_store = (lines.select("doc_id", "quantity", "unit_price", "discount_percent")
                 .join(headers.select("doc_id", "store_id", "doc_date"), "doc_id")
                 .groupBy("store_id", F.year("doc_date").alias("anio"), F.month("doc_date").alias("mes"))
                 .agg(exact_sum(net_amount("quantity", "unit_price", "discount_percent")).alias("venta_total"),
                      F.count_distinct("doc_id").alias("documents")))
    names = one_per_key(stores.select("store_id", "store_name"), ["store_id"])
    return (per_store.join(names, "store_id", "left")
            .select("store_id", "store_name", "anio", "mes", "venta_total", "documents"))


def top_products_by_category(sales: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` products with the highest net sales in each category, ranked.

    Sales are summed per (category, product) first; the ranking window then
    holds one row per product of a category, never line-level rows.  Ties
    are broken by product id.
    """
    per_product = sales.groupBy("category", "product_id", "product_name").agg(
        exact_sum("total_mount").alias("net_sales"))
    w = Window.partitionBy("category").orderBy(F.col("net_sales").desc_nulls_last(), F.col("product_id"))
    ranked = per_product.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("category", "rank", "product_id", "product_name", "net_sales")


def invoices_with_customer(header: DataFrame, customers: DataFrame) -> DataFrame:
    """Every current document with its customer's name and number, unknown customers kept."""
    h = current_headers(header, ["customer_id", "doc_total"]).drop("_writetime")
    c = stored_customers(customers, ["customer_name", "customer_number"])
    return h.join(c, "customer_id", "left").select("doc_id", "customer_id", "doc_total", "customer_name",
                                                   "customer_number")


def invoice_global_stats(header: DataFrame) -> DataFrame:
    """Document count and the extremes of issue date and total, in one aggregation."""
    return current_headers(header, ["doc_date", "doc_total"]).agg(
        F.count(F.lit(1)).alias("documents"), F.min("doc_date").alias("first_doc_date"),
        F.max("doc_date").alias("last_doc_date"), F.min("doc_total").alias("min_total"),
        F.max("doc_total").alias("max_total"))


# ---------------------------------------------------------------------------
# Customer quality
# ---------------------------------------------------------------------------

def customer_check_specs(as_of: str = "2025-01-01") -> list[dict]:
    """Declared quality checks of pharmacy customers, in order."""
    return [
        {"name": "pk positive", "criticality": "error",
         "check": {"function": "sql_expression", "arguments": {"expression": "customer_id > 1"}}},
        {"name": "email_format", "criticality": "error",
         "check": {"function": "regex_match", "arguments": {"column": "email", "regex": EMAIL_PATTERN, "whole": True}}},
        {"name": "birthday_not_in_future", "criticality": "warn",
         "check": {"function": "is_not_in_future", "arguments": {"column": "date_birthday", "as_of": as_of}}},
    ]


def customer_checks(as_of: str = "2025-01-01") -> list[Check]:
    """The declared checks, validated and built."""
    return checks_from_metadata(customer_check_specs(as_of))


def customer_quarantine_split(customers: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Every customer row tagged with failed checks and ``_valid``."""
    return apply_checks(customers, customer_checks(as_of))


def category_sales(customers: DataFrame, header: DataFrame, details: DataFrame, products: DataFrame,
                   as_of: str = "2025-01-01") -> tuple[DataFrame, DataFrame]:
    """Line-level gold rows for validated customers, and net sales per category.

    Returns ``(lines, totals)``: lines join current invoice lines to the
    customer of their current header, to validated customers and to
    products (NULL category included).
    """
    valid = stored_customers(customer_quarantine_split(customers, as_of).filter(F.col("_valid")), ["customer_name"])
    lines = (current_lines(details, ["doc_id", "product_id", "quantity", "unit_price", "discount_percent"])
             .drop("_writetime")
             .join(current_headers(header, ["customer_id"]).drop("_writetime").join(valid, "customer_id"), "doc_id")
             .join(unique_products(products, ["product_name", "category"]), "product_id")
             .withColumn("line_total", net_amount("quantity", "unit_price", "discount_percent")))
    return lines, lines.groupBy("category").agg(exact_sum("line_total").alias("total"))


def email_site_labels(customers: DataFrame) -> DataFrame:
    """Web address and site-type label from each customer's e-mail domain."""
    c = unique_customers(customers, ["email"]).filter(F.col("email").isNotNull())
    return c.select("customer_id", "email", email_url("email").alias("url"), site_type("email").alias("site_type"))


def blank_invalid_emails(customers: DataFrame, pattern: str = EMAIL_PATTERN) -> DataFrame:
    """``UPDATE customers SET email = NULL WHERE NOT email RLIKE pattern``."""
    return update_where(customers, {"email": F.lit(None).cast("string")}, ~full_match("email", pattern))


def drop_non_positive_documents(headers: DataFrame) -> DataFrame:
    """``DELETE FROM headers WHERE doc_total <= 0``; NULL totals stay."""
    return delete_where(headers, F.col("doc_total") <= 0)



# ---------------------------------------------------------------------------
# Jobs: read the extracts from a folder, write the layers, return the result
# ---------------------------------------------------------------------------

def _sources(spark: SparkSession, source_dir: str, names=PHARMACY_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, source_dir, n) for n in names}


SILVER_RULES = {
    "invoice_header": silver_invoice_header,
    "invoice_details": silver_invoice_details,
    "pharmacy_customers": silver_pharmacy_customers,
    "products": silver_products,
}


# Silver tables stored bucketed by the document key, so joins of lines to
# their documents read both sides already partitioned alike.
SILVER_BUCKETS = {"invoice_header": ["doc_id"], "invoice_details": ["doc_id"]}


def build_layers(spark: SparkSession, source_dir: str, lake: Lakehouse,
                 names=("pharmacy_customers", "products", "invoice_header", "invoice_details")) -> dict[str, DataFrame]:
    """Land the extracts as bronze tables, then build and store the silver tables.

    The tables are independent, so their bronze-to-silver chains are
    submitted as concurrent Spark jobs; the scheduler interleaves their tasks
    instead of leaving cores idle while a small table's job finishes.
    Document headers and lines are stored bucketed by ``doc_id``.
    """
    sources = _sources(spark, source_dir, names)
    space = TableSpace(spark, lake.path("tables"))

    def chain(name: str) -> DataFrame:
        bronze = lake.save(sources[name], f"bronze/{name}")
        return space.create(f"silver_{name}", SILVER_RULES[name](bronze), bucket_by=SILVER_BUCKETS.get(name))

    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        return dict(zip(names, pool.map(chain, names)))


def run_monthly_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship: bronze and silver layers, then the gold monthly sales summary table."""
    lake = Lakehouse.create(spark, "monthly_sales_summary")
    s = build_layers(spark, source_dir, lake)
    gold = monthly_sales_summary(s["invoice_header"], s["invoice_details"], s["pharmacy_customers"], s["products"])
    return lake.save(gold, "gold/monthly_sales_summary")


def run_store_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold report of net sales per store and month from the silver tables."""
    lake = Lakehouse.create(spark, "store_monthly_sales")
    s = build_layers(spark, source_dir, lake, names=("invoice_header", "invoice_details"))
    report = store_monthly_sales(s["invoice_header"], s["invoice_details"], read_table(spark, source_dir, "stores"))
    return lake.save(report, "gold/store_monthly_sales")


def run_silver_invoice_header(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the extract into the current-document table by doc_id (the newest
    version wins, whatever order versions arrive in); the silver header is a
    view of its documents with a positive total."""
    space = TableSpace(spark, new_run_dir(spark, "silver_invoice_header"))
    header = read_table(spark, source_dir, "invoice_header")
    current = space.create("invoice_header_current", header.limit(0))
    space.replace("invoice_header_current", merge_latest(current, header, ["doc_id"], ["_writetime"]))
    return space.create_view("silver_invoice_header",
                             f"SELECT * FROM {space.name('invoice_header_current')} WHERE doc_total > 0")


def run_silver_invoice_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the extract into the silver lines table by detail_id; the newest version wins."""
    space = TableSpace(spark, new_run_dir(spark, "silver_invoice_details"))
    details = read_table(spark, source_dir, "invoice_details")
    target = space.create("silver_invoice_details", details.limit(0))
    return space.replace("silver_invoice_details", merge_latest(target, details, ["detail_id"], ["_writetime"]))


def run_silver_pharmacy_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lakehouse.create(spark, "silver_pharmacy_customers")
    return lake.save(silver_pharmacy_customers(read_table(spark, source_dir, "pharmacy_customers")),
                     "silver/pharmacy_customers")


def run_silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lakehouse.create(spark, "silver_products")
    return lake.save(silver_products(read_table(spark, source_dir, "products")), "silver/products")


def _sales_table(spark: SparkSession, source_dir: str, job: str) -> tuple[TableSpace, DataFrame]:
    space = TableSpace(spark, new_run_dir(spark, job))
    src = _sources(spark, source_dir, ("invoice_header", "invoice_details", "pharmacy_customers", "products"))
    sales = space.create("sales", sales_fact(src["invoice_header"], src["invoice_details"],
                                             src["pharmacy_customers"], src["products"]))
    return space, sales


def run_sales_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide sales table; its columns carry their descriptions into the catalog."""
    _, sales = _sales_table(spark, source_dir, "sales_fact")
    return sales


def run_yearly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    _, sales = _sales_table(spark, source_dir, "yearly_sales")
    return yearly_sales(sales)


def _sales_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir, ("invoice_header", "invoice_details", "pharmacy_customers", "products"))
    return sales_fact(src["invoice_header"], src["invoice_details"], src["pharmacy_customers"], src["products"])


def run_weekday_category_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return weekday_category_pivot(_sales_rows(spark, source_dir))


def run_category_pivot_discovered(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_pivot_discovered(_sales_rows(spark, source_dir))


def run_monthly_sales_unpivot(spark: SparkSession, source_dir: str) -> DataFrame:
    space, sales = _sales_table(spark, source_dir, "monthly_sales_unpivot")
    wide = space.create("sales_first_quarter", first_quarter_wide(sales))
    return monthly_sales_unpivot(wide)


def run_top_products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_products_by_category(_sales_rows(spark, source_dir))


def purchase_activity(header: DataFrame, customers: DataFrame, as_of: str) -> DataFrame:
    """Every customer with the number, amount and dates of their documents, and the days since the last one.

    Documents are summed per customer before the join, which keeps customers without any.
    """
    bought = current_headers(header, ["customer_id", "doc_total", "doc_date"]).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("documents"), exact_sum("doc_total").alias("total_amount"),
        F.min("doc_date").alias("first_purchase"), F.max("doc_date").alias("last_purchase"))
    return bought.join(unique_customers(customers, ["customer_name"]), "customer_id", "right").select(
        "customer_id", "customer_name", F.coalesce("documents", F.lit(0).cast("bigint")).alias("documents"), "total_amount",
        "first_purchase", "last_purchase", F.date_diff(F.lit(as_of).cast("date"), F.to_date("last_purchase")).alias("days_since_last"))


def run_customer_purchase_activity(spark: SparkSession, source_dir: str, as_of: str = "2025-01-01") -> DataFrame:
    return purchase_activity(read_table(spark, source_dir, "invoice_header"), read_table(spark, source_dir, "pharmacy_customers"), as_of)


def run_invoices_with_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _sources(spark, source_dir, ("invoice_header", "pharmacy_customers"))
    return invoices_with_customer(s["invoice_header"], s["pharmacy_customers"])


def run_invoice_global_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return invoice_global_stats(read_table(spark, source_dir, "invoice_header"))


def run_customer_quarantine_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tag customers, write valid rows to silver and flagged rows to quarantine."""
    lake = Lakehouse.create(spark, "customer_quarantine_split")
    tagged = lake.save(customer_quarantine_split(read_table(spark, source_dir, "pharmacy_customers")),
                       "checked/pharmacy_customers")
    valid, quarantine = split_checked(tagged)
    lake.save(valid, "silver/pharmacy_customers")
    lake.save(quarantine, "quarantine/pharmacy_customers")
    return tagged


def run_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lakehouse.create(spark, "category_sales")
    s = _sources(spark, source_dir, ("pharmacy_customers", "invoice_header", "invoice_details", "products"))
    lines, _ = category_sales(s["pharmacy_customers"], s["invoice_header"], s["invoice_details"], s["products"])
    lines = lake.save(lines, "gold/sales_lines")
    return lines.groupBy("category").agg(exact_sum("line_total").alias("total"))


def run_email_site_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return email_site_labels(read_table(spark, source_dir, "pharmacy_customers"))


def run_customer_email_update_where(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store customers, blank invalid e-mails in place, swap the table."""
    space = TableSpace(spark, new_run_dir(spark, "customer_email_update_where"))
    table = space.create("customers", unique_customers(read_table(spark, source_dir, "pharmacy_customers")))
    return space.replace("customers", blank_invalid_emails(table))


def run_invoice_delete_where(spark: SparkSession, source_dir: str) -> DataFrame:
    space = TableSpace(spark, new_run_dir(spark, "invoice_delete_where"))
    table = space.create("invoice_header", current_headers(read_table(spark, source_dir, "invoice_header")))
    return space.replace("invoice_header", drop_non_positive_documents(table))


def run_restricted_store_view(spark: SparkSession, source_dir: str, store_id: int = 1) -> DataFrame:
    """A persistent view exposing one store's current documents."""
    space = TableSpace(spark, new_run_dir(spark, "restricted_store_view"))
    space.create("invoice_header", current_headers(read_table(spark, source_dir, "invoice_header")))
    return space.create_view(
        f"store_{int(store_id)}_invoices",
        f"SELECT doc_id, doc_date, doc_type, doc_total FROM {space.name('invoice_header')} "
        f"WHERE store_id = {int(store_id)}")


def promote_customers(space: TableSpace, bronze: DataFrame, *, key, silver_table: str, gold_table: str) -> DataFrame:
    """Replace silver with the bronze rows and gold with a copy of silver, only
    when the key is unique, e-mails are valid and phones are present.

    All checks run in one aggregation before any silver write; when one
    fails, ``PromotionRefused`` (carrying the report) is raised and silver
    and gold stay as they were.  Returns the report.
    """
    report = gate_counts(bronze, list(key), "email", "telephone", EMAIL_PATTERN)
    row = report.first()
    report = space.spark.createDataFrame([row], report.schema)
    if not row["promoted"]:
        raise PromotionRefused(report)
    silver = space.replace(silver_table, bronze)
    space.replace(gold_table, silver)
    return report


def run_customer_promotion_gate(spark: SparkSession, source_dir: str, key=("customer_id",),
                                bronze_table: str = "bronze_customers", silver_table: str = "silver_customers",
                                gold_table: str = "gold_customers") -> DataFrame:
    """Raw customers → bronze → gated silver → gold copy; returns the gate's report
    (also when the promotion is refused)."""
    space = TableSpace(spark, new_run_dir(spark, "customer_promotion_gate"))
    bronze = space.replace(bronze_table, read_table(spark, source_dir, "pharmacy_customers"))
    try:
        return promote_customers(space, bronze, key=key, silver_table=silver_table, gold_table=gold_table)
    except PromotionRefused as refused:
        return refused.report


# ---------------------------------------------------------------------------
# The same reports stated in SQL (DuckDB) over the raw extracts, for the tests
# ---------------------------------------------------------------------------

_CURRENT = """
h AS (SELECT * FROM invoice_header QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY _writetime DESC) = 1),
d AS (SELECT * FROM invoice_details QUALIFY row_number() OVER (PARTITION BY detail_id ORDER BY _writetime DESC) = 1),
c AS (SELECT * FROM pharmacy_customers QUALIFY row_number() OVER (PARTITION BY customer_id) = 1),
p AS (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY product_id) = 1)"""

MONTHLY_SALES_SUMMARY_SQL = f"""
WITH {_CURRENT}
SELECT CAST(year(h.doc_date) AS INT) AS anio, CAST(month(h.doc_date) AS INT) AS mes, h.customer_id,
       any_value(c.customer_name) AS customer_name, p.category,
       SUM(d.quantity * d.unit_price * (1 - d.discount_percent / 100)) AS venta_total
FROM d JOIN h ON d.doc_id = h.doc_id
       JOIN c ON h.customer_id = c.customer_id
       JOIN p ON d.product_id = p.product_id
WHERE h.doc_total > 0 AND c.customer_number IS NOT NULL AND NOT regexp_matches(c.customer_number, '^\\s*$')
  AND p.category IS NOT NULL
GROUP BY 1, 2, 3, 5
"""

SILVER_INVOICE_HEADER_SQL = f"WITH {_CURRENT} SELECT * FROM h WHERE doc_total > 0"
SILVER_INVOICE_DETAILS_SQL = f"WITH {_CURRENT} SELECT * FROM d"
SILVER_PRODUCTS_SQL = f"WITH {_CURRENT} SELECT * FROM p WHERE category IS NOT NULL"
SILVER_PHARMACY_CUSTOMERS_SQL = f"""
WITH {_CURRENT}
SELECT customer_id, customer_name, email, telephone, genero,
       CASE WHEN regexp_matches(date_birthday, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
            THEN try_strptime(date_birthday, '%Y-%m-%d')::DATE END AS date_birthday,
       customer_number
FROM c WHERE customer_number IS NOT NULL AND NOT regexp_matches(customer_number, '^\\s*$')
"""

SALES_FACT_SQL = f"""
WITH {_CURRENT}
SELECT h.doc_id, h.doc_code, h.doc_type, h.store_id, h.customer_id, h.doc_date, d.detail_id, d.product_id,
       d.quantity, d.unit_price, d.discount_percent,
       d.quantity * d.unit_price - d.quantity * d.unit_price * d.discount_percent / 100 AS total_mount,
       c.customer_name, c.date_birthday, c.email, c.genero, c.telephone, p.product_name, p.category,
       CAST(year(h.doc_date) AS INT) AS anio, CAST(month(h.doc_date) AS INT) AS mes,
       CAST(day(h.doc_date) AS INT) AS dia
FROM d JOIN h ON d.doc_id = h.doc_id JOIN c ON h.customer_id = c.customer_id JOIN p ON d.product_id = p.product_id
"""

YEARLY_SALES_SQL = f"SELECT anio, SUM(total_mount) AS total_mount FROM ({SALES_FACT_SQL}) GROUP BY anio"

WEEKDAY_CATEGORY_PIVOT_SQL = f"""
SELECT category,
  SUM(total_mount) FILTER (WHERE isodow(doc_date) = 1) AS mon,
  SUM(total_mount) FILTER (WHERE isodow(doc_date) = 2) AS tue,
  SUM(total_mount) FILTER (WHERE isodow(doc_date) = 3) AS wed,
  SUM(total_mount) FILTER (WHERE isodow(doc_date) = 4) AS thu,
  SUM(total_mount) FILTER (WHERE isodow(doc_date) = 5) AS fri,
  SUM(total_mount) FILTER (WHERE isodow(doc_date) = 6) AS sat,
  SUM(total_mount) FILTER (WHERE isodow(doc_date) = 7) AS sun
FROM ({SALES_FACT_SQL}) GROUP BY category
"""

MONTHLY_SALES_UNPIVOT_SQL = f"""
WITH s AS ({SALES_FACT_SQL}),
w AS (SELECT store_id, category,
        SUM(total_mount) FILTER (WHERE mes = 1) AS ventas_enero,
        SUM(total_mount) FILTER (WHERE mes = 2) AS ventas_febrero,
        SUM(total_mount) FILTER (WHERE mes = 3) AS ventas_marzo
      FROM s WHERE anio = 2024 AND mes <= 3 GROUP BY store_id, category)
SELECT store_id, category, 'ventas_enero' AS month, ventas_enero AS amount FROM w
UNION ALL SELECT store_id, category, 'ventas_febrero', ventas_febrero FROM w
UNION ALL SELECT store_id, category, 'ventas_marzo', ventas_marzo FROM w
"""

STORE_MONTHLY_SALES_SQL = f"""
WITH {_CURRENT},
st AS (SELECT * FROM stores QUALIFY row_number() OVER (PARTITION BY store_id) = 1),
g AS (SELECT h.store_id, CAST(year(h.doc_date) AS INT) AS anio, CAST(month(h.doc_date) AS INT) AS mes,
             SUM(d.quantity * d.unit_price * (1 - d.discount_percent / 100)) AS venta_total,
             count(DISTINCT h.doc_id) AS documents
      FROM d JOIN h ON d.doc_id = h.doc_id WHERE h.doc_total > 0 GROUP BY 1, 2, 3)
SELECT g.store_id, st.store_name, g.anio, g.mes, g.venta_total, g.documents
FROM g LEFT JOIN st ON g.store_id = st.store_id
"""

TOP_PRODUCTS_BY_CATEGORY_SQL = f"""
WITH s AS ({SALES_FACT_SQL}),
p AS (SELECT category, product_id, any_value(product_name) AS product_name, SUM(total_mount) AS net_sales
      FROM s GROUP BY category, product_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY net_sales DESC NULLS LAST, product_id) AS INT)
                AS rank FROM p)
SELECT category, rank, product_id, product_name, net_sales FROM r WHERE rank <= 3
"""

INVOICES_WITH_CUSTOMER_SQL = f"""
WITH {_CURRENT}
SELECT h.doc_id, h.customer_id, h.doc_total, c.customer_name, c.customer_number
FROM h LEFT JOIN c ON h.customer_id = c.customer_id
"""

INVOICE_GLOBAL_STATS_SQL = f"""
WITH {_CURRENT}
SELECT count(*) AS documents, min(doc_date) AS first_doc_date, max(doc_date) AS last_doc_date,
       min(doc_total) AS min_total, max(doc_total) AS max_total FROM h
"""

_CUSTOMER_TAGS = """
SELECT *,
  list_filter([CASE WHEN NOT coalesce(customer_id > 1, true) THEN 'pk positive' END,
               CASE WHEN NOT coalesce(regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}'), true)
                    THEN 'email_format' END], lambda x: x IS NOT NULL) AS e,
  list_filter([CASE WHEN NOT coalesce(
       (CASE WHEN regexp_matches(date_birthday, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
             THEN try_strptime(date_birthday, '%Y-%m-%d')::DATE END) <= DATE '2025-01-01', true)
       THEN 'birthday_not_in_future' END], lambda x: x IS NOT NULL) AS w
FROM pharmacy_customers
"""

CUSTOMER_QUARANTINE_SPLIT_SQL = f"""
SELECT customer_id, customer_name, email, telephone, genero, date_birthday, customer_number,
       CASE WHEN len(e) > 0 THEN e END AS _errors, CASE WHEN len(w) > 0 THEN w END AS _warnings,
       len(e) = 0 AS _valid
FROM ({_CUSTOMER_TAGS})
"""

CATEGORY_SALES_SQL = f"""
WITH {_CURRENT},
v AS (SELECT DISTINCT customer_id FROM ({_CUSTOMER_TAGS}) WHERE len(e) = 0)
SELECT p.category, SUM(d.quantity * d.unit_price * (1 - d.discount_percent / 100)) AS total
FROM d JOIN h ON d.doc_id = h.doc_id JOIN v ON h.customer_id = v.customer_id JOIN p ON d.product_id = p.product_id
GROUP BY p.category
"""

EMAIL_SITE_LABELS_SQL = f"""
WITH {_CURRENT},
x AS (SELECT customer_id, email, CASE WHEN contains(email, '@') THEN split_part(email, '@', 2) END AS domain
      FROM c WHERE email IS NOT NULL)
SELECT customer_id, email, 'https://www.' || domain AS url,
  CASE WHEN email LIKE '%.com' THEN 'Commercial business'
       WHEN email LIKE '%.org' THEN 'Non-profits organization'
       WHEN email LIKE '%.edu' THEN 'Educational institution'
       WHEN email LIKE '%.fin' THEN 'Fintech'
       ELSE 'Unknow extenstion for domain: ' || domain END AS site_type
FROM x
"""

CUSTOMER_EMAIL_UPDATE_WHERE_SQL = f"""
WITH {_CURRENT}
SELECT customer_id, customer_name,
  CASE WHEN NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{{2,}}') THEN NULL ELSE email END
    AS email,
  telephone, genero, date_birthday, customer_number
FROM c
"""

INVOICE_DELETE_WHERE_SQL = f"WITH {_CURRENT} SELECT * FROM h WHERE NOT coalesce(doc_total <= 0, false)"

RESTRICTED_STORE_VIEW_SQL = f"""
WITH {_CURRENT} SELECT doc_id, doc_date, doc_type, doc_total FROM h WHERE store_id = 1
"""

CUSTOMER_PROMOTION_GATE_SQL = """
SELECT count(*) AS total_rows, count(*) - count(DISTINCT customer_id) AS duplicate_keys,
  count(*) FILTER (WHERE NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}'))
    AS invalid_emails,
  count(*) FILTER (WHERE telephone IS NULL) AS null_phones,
  (count(*) - count(DISTINCT customer_id)) = 0
    AND count(*) FILTER (WHERE NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}')) = 0
    AND count(*) FILTER (WHERE telephone IS NULL) = 0 AS promoted
FROM pharmacy_customers
"""

CUSTOMER_PURCHASE_ACTIVITY_SQL = """
WITH h AS (SELECT * FROM invoice_header QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY _writetime DESC) = 1),
b AS (SELECT customer_id, count(*) AS documents, CAST(sum(CAST(doc_total AS DECIMAL(38,10))) AS DOUBLE) AS total_amount,
             min(doc_date) AS first_purchase, max(doc_date) AS last_purchase FROM h GROUP BY customer_id)
SELECT c.customer_id, c.customer_name, coalesce(documents, 0) AS documents, total_amount, first_purchase, last_purchase,
       CAST(date_diff('day', CAST(last_purchase AS DATE), DATE '2025-01-01') AS INT) AS days_since_last
FROM (SELECT DISTINCT customer_id, customer_name FROM pharmacy_customers) c LEFT JOIN b USING (customer_id)"""

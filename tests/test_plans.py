"""Physical plans: filters reach the Parquet scan, only needed columns are read,
and no job evaluates Python per row."""

from __future__ import annotations
from strata.plans import  pharmacy
from strata.workspace import Lakehouse, read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_view_filter_is_pushed_to_the_scan(spark, small):
    view = pharmacy.run_restricted_store_view(spark, small)
    plan = plan_of(view)
    assert "PushedFilters: [IsNotNull(store_id), EqualTo(store_id,1)]" in plan


def test_gold_reads_only_needed_columns(spark, small):
    lines = read_table(spark, small, "invoice_details")
    headers = read_table(spark, small, "invoice_header")
    gold = pharmacy.monthly_sales_summary(headers, lines, read_table(spark, small, "pharmacy_customers"),
                                          read_table(spark, small, "products"))
    plan = plan_of(gold)
    assert "ReadSchema: struct<doc_id:string,product_id:bigint,quantity:int,unit_price:double," \
           "discount_percent:double>" in plan
    assert "detail_id" not in plan


def test_latest_version_combines_on_the_map_side(spark, small):
    plan = plan_of(pharmacy.current_headers(read_table(spark, small, "invoice_header")))
    assert "partial_max" in plan


def test_bucketed_silver_tables_join_without_a_shuffle(spark, small):
    lake = Lakehouse.create(spark, "bucket-plan-test")
    silver = pharmacy.build_layers(spark, small, lake)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        gold = pharmacy.monthly_sales_summary(silver["invoice_header"], silver["invoice_details"],
                                              silver["pharmacy_customers"], silver["products"])
        plan = gold._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin [doc_id" in plan
    assert "Exchange hashpartitioning(doc_id" not in plan


def test_a_hot_customer_is_split_in_the_sales_joins(spark, small):
    header, lines, customers, products = (read_table(spark, small, name) for name in (
        "invoice_header", "invoice_details", "pharmacy_customers", "products"))
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
           "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key, None) for key in low}
    for key, value in low.items():
        spark.conf.set(key, value)
    try:
        for sales in (pharmacy.sales_fact(header, lines, customers, products), pharmacy.invoices_with_customer(header, customers),
                      pharmacy.category_sales(customers, header, lines, products)[0]):
            sales.collect()
            assert "SortMergeJoin(skew=true) [customer_id" in plan_of(sales)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)

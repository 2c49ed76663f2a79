"""Loads that sort out faulty sales lines or follow extract files as they land."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import differences
from starhouse import entrypoints as jobs
from starhouse.plans.incremental import update_silver_sales
from starhouse.plans.products import product_margin
from starhouse.plans.quarantine import load_sound_sales, with_broken_rules
from starhouse.plans.silver import silver_sales
from starhouse.schemas import schema
from starhouse.sources.warehouse import Warehouse


def test_each_rule_names_its_lines(spark):
    products = spark.createDataFrame([("P",), ("P",)], "prd_key string")
    customers = spark.createDataFrame([(1,), (None,)], "cst_id long")
    huge = 9_000_000_000_000_000_000
    lines = [  # made up for the test
        (("a", "P", 1, 20240101, 20240102, 20240103, 6, 2, 3), ""),
        (("a", "P", 1, 20240101, 20240102, 20240103, None, 2, 3), ""),
        (("b", "P", 1, 20240230, 20240102, 20240103, 6, 2, 3), "date"),
        (("c", "P", 1, 20240105, 20240102, None, 6, 2, 3), "date,date_order"),
        (("d", "p", None, 20240101, 20240102, 20240103, 6, 0, 3), "amounts,product,customer"),
        (("e", "P", 1, 20240101, 20240102, 20240103, 6, huge, huge), "amounts"),
        (("f", None, 2, 0, 20500102, 1, None, None, None), "date,amounts,product,customer"),
    ]
    raw = spark.createDataFrame([line for line, _ in lines], schema("bronze", "crm_sales_details"))
    checked = with_broken_rules(raw, products, customers).collect()
    assert not differences(checked, [(*line, rules) for line, rules in lines])

    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="quarantine-"))
    assert load_sound_sales(warehouse, raw, products, customers).count() == 5
    accepted = warehouse.table("silver", "sales_accepted").collect()
    assert [(r.sls_ord_num, r.sls_order_dt, r.sls_sales) for r in accepted] == [("a", dt.date(2024, 1, 1), 6)] * 2


def test_every_line_is_accepted_or_set_aside(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    quarantine = jobs.sales_quarantine(spark, folder)
    sent = spark.read.parquet(f"{folder}/crm_sales_details.parquet")
    assert quarantine.count() + spark.table("silver.sales_accepted").count() == sent.count()
    assert quarantine.drop("broken_rules").exceptAll(sent.select(quarantine.drop("broken_rules").columns)).isEmpty()


def test_deliveries_in_any_order_give_the_latest_of_each_file(spark, data_dir):
    landing = spark.read.parquet(f"{data_dir}/sf0.001/crm_sales_landing.parquet")
    newest = landing.withColumn("newest", F.max("landed_at").over(Window.partitionBy("extract_file")))
    expected = silver_sales(newest.where("landed_at = newest"), keep=["extract_file", "landed_at"]).collect()
    table = tempfile.mkdtemp(prefix="by-file-") + "/sales"
    middle = landing.agg(F.percentile_approx("landed_at", 0.5)).first()[0]
    for part in (landing.where(F.col("landed_at") > middle), landing.where(F.col("landed_at") <= middle), landing):
        result = update_silver_sales(part, table)
    assert not differences(result.collect(), expected)
    files = set(result.inputFiles())
    assert set(update_silver_sales(landing, table).inputFiles()) == files  # nothing new, nothing rewritten


def test_margin_takes_the_cost_of_the_day(spark):
    d = dt.date
    versions = spark.createDataFrame(
        [("P", d(2024, 1, 1), 1, 10), ("P", d(2024, 2, 1), 2, 20), ("P", d(2024, 2, 1), 3, 30)],
        "prd_key string, prd_start_dt date, prd_id long, prd_cost long")
    sales = spark.createDataFrame(
        [("P", d(2023, 12, 31), 1, 5), ("P", d(2024, 1, 31), 2, 50), ("P", d(2024, 2, 1), 1, 40), ("P", d(2024, 3, 1), None, 7),
         ("P", None, 1, 99), ("unknown", d(2024, 1, 1), 1, None)],
        "sls_prd_key string, sls_order_dt date, sls_quantity long, sls_sales long")
    assert [tuple(r) for r in product_margin(sales, versions).collect()] == [
        ("P", 2023, 5, 0, 0, 0, None), ("P", 2024, 97, 90, 50, 40, 44.44), ("unknown", 2024, None, 0, 0, 0, None)]

"""Layer loads: exact round trips, failures that stop the run, idempotent reruns, CSV sources."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from compare import differences
from starhouse.plans import inventory
from starhouse.plans.loads import build_gold, load_bronze, load_silver, refresh_warehouse
from starhouse.plans.model import model_for
from starhouse.plans.quality import SUITE_TARGETS
from starhouse.schemas import BRONZE_LOAD_ORDER, schema
from starhouse.sources.readers import RawSources, read_source, write_source
from starhouse.sources.warehouse import Warehouse


def _warehouse(spark, tag=None):
    tag = tag or uuid.uuid4().hex[:8]
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-"),
                     {"bronze": f"bronze_{tag}", "silver": f"silver_{tag}", "gold": f"gold_{tag}"})


def test_bronze_round_trip_and_rerun(spark, data_dir):
    src = RawSources(f"{data_dir}/odd")
    wh = _warehouse(spark, "roundtrip")
    for attempt in range(2):
        audit = load_bronze(wh, src)
        assert [a.table_name for a in audit] == BRONZE_LOAD_ORDER
        assert all(a.status == "ok" and a.error is None for a in audit)
        for name in BRONZE_LOAD_ORDER:
            raw = spark.read.parquet(f"{data_dir}/odd/{name}.parquet")
            loaded = wh.table("bronze", name)
            assert loaded.schema == schema("bronze", name)
            assert not differences(loaded.collect(), raw.collect())
        assert {a.table_name: a.rows_written for a in audit}["crm_sales_details"] == 73798
    assert spark.table("bronze_roundtrip.crm_cust_info").count() == spark.read.parquet(f"{data_dir}/odd/crm_cust_info.parquet").count()


def test_type_mismatch_fails_the_table_and_stops_the_load(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="src-")
    # A deliberately corrupted copy of the extracts, made up for the test: some customer ids become text.
    for name in BRONZE_LOAD_ORDER:
        df = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        if name == "crm_sales_details":
            df = df.withColumn("sls_cust_id", F.when(F.col("sls_cust_id") % 7 == 0, F.lit("n/a"))
                               .otherwise(F.col("sls_cust_id").cast("string")))
        df.write.parquet(f"{folder}/{name}.parquet")
    wh = _warehouse(spark)
    audit = load_bronze(wh, RawSources(folder))
    assert [(a.table_name, a.status) for a in audit] == [
        ("crm_cust_info", "ok"), ("crm_prd_info", "ok"), ("crm_sales_details", "failed")]
    assert "does not fit bigint" in audit[-1].error
    assert audit[-1].rows_written == 0
    assert wh.row_count("bronze", "crm_cust_info") == audit[0].rows_written


def test_a_failed_layout_change_leaves_the_old_table(spark):
    wh = _warehouse(spark, "layout")
    name = wh.qualified("silver", "t")
    wh.refresh_table(spark.range(3), "silver", "t")

    class NoRename:
        """A session whose catalog refuses to name the new table, made up for the test."""

        def __getattr__(self, attribute):
            return getattr(spark, attribute)

        def sql(self, text):
            if "_new_" in text and text.startswith("ALTER"):
                raise RuntimeError("catalog lost")
            return spark.sql(text)

    wh.spark = NoRename()
    with pytest.raises(RuntimeError, match="catalog lost"):
        wh.refresh_table(spark.range(2).selectExpr("id AS other"), "silver", "t")
    assert spark.table(name).columns == ["id"] and spark.table(name).count() == 3
    wh.spark = spark
    wh.refresh_table(spark.range(2).selectExpr("id AS other"), "silver", "t")
    assert spark.table(name).columns == ["other"] and spark.table(name).count() == 2


def test_published_tables_do_not_lie_with_staging(spark, data_dir):
    from starhouse import entrypoints as jobs
    from starhouse.session import shared_folder

    jobs.bronze_load(spark, f"{data_dir}/sf0.001")
    jobs.incremental_silver_sales(spark, f"{data_dir}/sf0.001").count()
    staging = shared_folder(spark).split(":")[-1]
    assert all(staging not in f for name in BRONZE_LOAD_ORDER for f in spark.table(f"bronze.{name}").inputFiles())
    assert all(staging not in f for f in jobs.incremental_silver_sales(spark, f"{data_dir}/sf0.001").inputFiles())


def test_a_large_extract_is_sent_as_many_files(spark):
    folder = tempfile.mkdtemp(prefix="csv-") + "/numbers"
    write_source(spark.range(1000).coalesce(1), folder, rows_per_file=100)
    back = read_source(spark, folder, spark.range(1).schema)
    assert len(back.inputFiles()) == 10 and back.distinct().count() == 1000


def test_silver_and_gold_loads_equal_the_jobs(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    wh = _warehouse(spark, "layers")
    load_bronze(wh, RawSources(folder))
    assert all(a.status == "ok" for a in load_silver(wh))
    gold = build_gold(wh)
    assert [a.table_name for a in gold] == ["dim_customers", "dim_products", "fact_sales", "report_customers", "report_products"]
    model = model_for(spark, folder)
    for name, df in model.silver.by_table().items():
        stored = wh.table("silver", name)
        assert stored.schema == schema("silver", name)
        assert not differences(stored.collect(), df.collect())
    assert not differences(wh.table("gold", "dim_products").collect(), model.gold.dim_products.collect())
    assert wh.table("gold", "fact_sales").count() == model.gold.fact_sales.count()
    comment = spark.sql("DESCRIBE TABLE EXTENDED gold_layers.fact_sales").where("col_name = 'Comment'").first()
    assert comment is not None and comment.data_type.startswith("Sales fact")


def test_full_refresh_reports_every_stage_and_target(spark, data_dir):
    wh = _warehouse(spark)
    rows = refresh_warehouse(wh, RawSources(f"{data_dir}/sf0.001")).collect()
    stages = [r.stage for r in rows]
    assert stages.count("bronze") == 6 and stages.count("silver") == 6 and stages.count("gold") == 5
    assert stages.count("quality") == sum(len(t) for _, t in SUITE_TARGETS)
    assert all(r.status == "ok" for r in rows if r.stage != "quality")
    outcomes = {r.object_name: r.status for r in rows if r.stage == "quality"}
    assert outcomes["check_unique:dim_customers.customer_key"] == "pass"
    assert outcomes["value_domain:silver.erp_loc_a101.cntry"] == "review"
    assert outcomes["check_int_dates:bronze.crm_sales_details.sls_order_dt"] == "fail"
    counts = {(r.layer, r.object_name): r.row_count for r in inventory.table_inventory(wh).collect()}
    assert len(counts) == 17
    columns = inventory.column_inventory(wh).where("object_name = 'crm_prd_info' AND layer = 'silver'").collect()
    assert [c.column_name for c in sorted(columns, key=lambda c: c.position)][:3] == ["prd_id", "cat_id", "prd_key"]
    assert {c.data_type for c in columns} == {"bigint", "string", "date", "timestamp_ntz"}


def test_csv_source_quoting_and_nulls(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up CSV extracts for the test; the second file has a text value in an integer column.
    path = os.path.join(folder, "px_cat_g1v2.csv")
    with open(path, "w") as fh:
        fh.write('id,cat,subcat,maintenance\n"a ""b"", c",,"",Yes\nX1,Bikes,Road,\n')
    rows = read_source(spark, path, schema("bronze", "erp_px_cat_g1v2")).collect()
    assert [tuple(r) for r in rows] == [('a "b", c', None, "", "Yes"), ("X1", "Bikes", "Road", None)]
    bad = os.path.join(folder, "cust_info.csv")
    with open(bad, "w") as fh:
        fh.write("cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date\n"
                 "abc,CU1,A,B,S,F,2020-01-01\n")
    with pytest.raises(Exception):
        read_source(spark, bad, schema("bronze", "crm_cust_info")).collect()

"""Jobs build only the tables they need, show real errors and can be retried."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import differences
from starhouse import entrypoints as jobs
from starhouse.plans.analytics import cumulative_sales, customer_cohorts
from starhouse.plans.inventory import column_profile
from starhouse.plans.loads import LoadError
from starhouse.schemas import BRONZE_LOAD_ORDER, SOURCE_FILES
from starhouse.sources.readers import conform, read_source, write_source


@pytest.fixture
def bad_sales(spark, data_dir):
    """Extracts in which one ship date, made up for the test, is impossible."""
    folder = tempfile.mkdtemp(prefix="bad-")
    for name in BRONZE_LOAD_ORDER:
        df = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        if name == "crm_sales_details":
            df = df.withColumn("sls_ship_dt", F.when(F.col("sls_ord_num") == df.first()["sls_ord_num"], 20230231)
                               .otherwise(F.col("sls_ship_dt")).cast("long"))
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_table_needs_only_its_own_extracts(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="part-")
    for name in ("erp_px_cat_g1v2", "crm_cust_info", "erp_cust_az12", "erp_loc_a101"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    assert jobs.silver_categories(spark, folder).count() == 35
    assert jobs.distinct_countries(spark, folder).count() > 0


def test_failures_are_shown_whole_and_again(spark, bad_sales):
    for job in (jobs.gold_build, jobs.table_inventory):
        with pytest.raises(LoadError, match="(?s)silver.crm_sales_details failed: .*20230231"):
            job(spark, bad_sales)
    failed = jobs.silver_load(spark, bad_sales).where("status = 'failed'").first()
    assert failed.table_name == "crm_sales_details" and "20230231" in failed.error
    for _ in range(2):
        with pytest.raises(Exception, match="20230231"):
            jobs.fact_sales(spark, bad_sales)
    assert jobs.customers_by_country(spark, bad_sales).count() > 0


def test_values_that_would_change_are_refused(spark):
    from pyspark.sql import types as T

    for value, kind in ((1.5, T.LongType()), (dt.datetime(2024, 1, 1, 12), T.DateType())):
        table = T.StructType([T.StructField("x", kind)])
        with pytest.raises(Exception, match="does not fit"):
            conform(spark.createDataFrame([(value,)], ["x"]), table).collect()
    whole = T.StructType([T.StructField("x", T.LongType())])
    assert conform(spark.createDataFrame([(2.0,), (None,)], "x double"), whole).collect() == [(2,), (None,)]


def test_stream_appends_only_what_is_new(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="stream-")
    sales = spark.read.parquet(f"{data_dir}/sf0.001/crm_sales_details.parquet")
    sales.repartition(3).write.parquet(f"{folder}/crm_sales_details.parquet")
    for _ in range(2):
        assert jobs.silver_sales_stream(spark, folder).count() == sales.count()
    sales.limit(10).write.mode("append").parquet(f"{folder}/crm_sales_details.parquet")
    assert jobs.silver_sales_stream(spark, folder).count() == sales.count() + 10
    assert spark.table("silver.sales_stream").count() == sales.count() + 10


def test_csv_extracts_give_the_same_dimension(spark, data_dir):
    from starhouse.plans.model import model_for

    folder = tempfile.mkdtemp(prefix="csv-")
    for name in ("crm_prd_info", "erp_px_cat_g1v2"):
        write_source(spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet"), f"{folder}/{SOURCE_FILES[name]}")
    from_csv = model_for(spark, folder, fmt="csv").gold.dim_products
    assert not differences(from_csv.collect(), jobs.dim_products(spark, f"{data_dir}/sf0.001").collect())


def test_csv_keeps_every_text(spark):
    # Made up for the test: everything that could be mistaken for CSV's own signs.
    texts = [None, "", " a ", '"', 'a"b,c', "a\nb", "a\r\nb", "\r", "\\", "\\N", '\\"', "#x", "\t", "é中😀", ",", "null"]
    sent = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "i long, t string, u string")
    folder = tempfile.mkdtemp(prefix="csv-") + "/texts"
    write_source(sent, folder)
    assert sorted(read_source(spark, folder, sent.schema).collect()) == sent.collect()


def test_a_changed_extract_is_noticed(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="changing-")
    categories = spark.read.parquet(f"{data_dir}/sf0.001/erp_px_cat_g1v2.parquet")
    categories.write.parquet(f"{folder}/erp_px_cat_g1v2.parquet")
    assert jobs.silver_categories(spark, folder).count() == 35
    categories.limit(5).write.mode("append").parquet(f"{folder}/erp_px_cat_g1v2.parquet")
    assert jobs.silver_categories(spark, folder).count() == 40


def test_column_profile_by_hand(spark):
    table = spark.createDataFrame([("ab", 1), ("", 1), (None, None), ("ab", 2)], "t string, x long")
    got = column_profile({"a": table, "none": table.limit(0)}).orderBy("table_name", "position").collect()
    assert [tuple(r) for r in got] == [
        ("a", "t", 1, 4, 1, 2, 1, 4), ("a", "x", 2, 4, 1, 2, None, None),
        ("none", "t", 1, 0, 0, 0, 0, 0), ("none", "x", 2, 0, 0, 0, None, None)]


def test_report_date_moves_recency(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    early, late = (jobs.report_customers(spark, folder, as_of=d).agg(F.sum("recency"), F.count("*")).first()
                   for d in (dt.date(2025, 7, 1), dt.date(2025, 8, 1)))
    assert late[0] == early[0] + early[1]


def test_moving_average_keeps_an_exact_half(spark):
    # Monthly mean prices 1/3, 1/3 and 203/600 average exactly 0.335.
    rows = [(dt.date(2024, m, 1), p) for m, prices in ((1, [1, 0, 0]), (2, [1, 0, 0]), (3, [203] + [0] * 599)) for p in prices]
    fact = spark.createDataFrame([(d, 1, p) for d, p in rows], "order_date date, sales_amount long, price long")
    assert [r.moving_avg_price_3m for r in cumulative_sales(fact).collect()][-1] == 0.34


def test_cohorts_by_hand(spark):
    d = dt.date
    fact = spark.createDataFrame(
        [(1, d(2024, 1, 5), 10), (1, d(2024, 1, 9), 5), (1, d(2024, 3, 1), 2), (2, d(2024, 1, 31), 1), (3, d(2024, 3, 1), 7),
         (None, d(2024, 1, 1), 99), (2, None, 99)], "customer_key long, order_date date, sales_amount long")
    got = sorted(tuple(r) for r in customer_cohorts(fact).collect())
    assert got == [(d(2024, 1, 1), 0, 2, 2, 16, 100.0), (d(2024, 1, 1), 2, 2, 1, 2, 50.0), (d(2024, 3, 1), 0, 1, 1, 7, 100.0)]

"""Cleansing rules on hand-written rows, including the awkward ones.

All customers, names, keys and codes here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starhouse.operators.cleanse import dedup_latest, repaired_amounts
from starhouse.plans import silver
from starhouse.schemas import schema


def _raw(spark, name, rows):
    return spark.createDataFrame(rows, schema("bronze", name))


@pytest.mark.parametrize(
    "raw, expected",
    [
        ((100, 2, 50), (100, 50)),
        ((None, 2, 50), (100, 50)),
        ((90, 2, 50), (100, 50)),
        ((100, 2, None), (100, 50)),
        ((100, 2, -50), (100, 50)),
        ((90, 2, -50), (100, 45)),
        ((100, 2, 0), (0, 50)),
        ((None, 2, -50), (100, None)),
        ((5, 2, None), (5, 3)),
        ((100, 0, None), (100, None)),
        ((None, 2, None), (None, None)),
        ((-5, 2, None), (None, -3)),
    ],
)
def test_amount_repair_reads_raw_values(spark, raw, expected):
    df = spark.createDataFrame([raw], "s bigint, q bigint, p bigint")
    sales, price = repaired_amounts(F.col("s"), F.col("q"), F.col("p"))
    assert tuple(df.select(sales, price).first()) == expected


def test_latest_row_wins_and_undated_row_is_newest(spark):
    rows = [(1, "a", dt.date(2020, 1, 1)), (1, "b", dt.date(2021, 1, 1)), (None, "c", dt.date(2022, 1, 1)),
            (2, "d", dt.date(2021, 1, 1)), (2, "e", None)]
    df = spark.createDataFrame(rows, "id bigint, v string, d date")
    got = {r.id: r.v for r in dedup_latest(df, ["id"], "d").collect()}
    assert got == {1: "b", 2: "e"}


def test_customer_codes_and_names(spark):
    rows = [
        (1, "CU1 ", "  Ann ", " Lee", " s ", " f ", dt.date(2020, 1, 1)),
        (2, "CU2", "Bo ", None, "D", "Female", dt.date(2020, 1, 1)),
        (3, "CU3", None, "Ng", "m", "M", None),
    ]
    out = {r.cst_id: r for r in silver.silver_customers(_raw(spark, "crm_cust_info", rows)).collect()}
    assert (out[1].cst_key, out[1].cst_firstname, out[1].cst_lastname) == ("CU1 ", "Ann", "Lee")
    assert (out[1].cst_marital_status, out[1].cst_gndr) == ("Single", "Female")
    assert out[2].cst_firstname == "Bo "  # only U+0020 is trimmed
    assert (out[2].cst_marital_status, out[2].cst_gndr) == (None, None)
    assert (out[3].cst_marital_status, out[3].cst_gndr) == ("Married", "Male")
    assert out[3].dwh_create_date == dt.datetime(2025, 7, 1)


def test_demographics_and_locations(spark):
    demo = _raw(spark, "erp_cust_az12", [
        ("NASCU1", dt.date(1916, 1, 1), "female"), ("nasCU2", dt.date(2025, 7, 1), ""),
        ("CU3", dt.date(2025, 7, 2), " male "), ("CU4", None, None),
    ])
    got = [tuple(r) for r in silver.silver_demographics(demo, dt.date(2025, 7, 1)).select("cid", "bdate", "gen").collect()]
    assert got == [
        ("CU1", dt.date(1916, 1, 1), "Female"), ("nasCU2", dt.date(2025, 7, 1), "n/a"),
        ("CU3", None, "Male"), ("CU4", None, "n/a"),
    ]
    loc = _raw(spark, "erp_loc_a101", [
        ("CU-1", " usa"), ("CU-2", "de"), ("CU3", "  "), ("CU-4", " France "), ("C-U-5", None), ("CU6", "canada"),
    ])
    got = [tuple(r) for r in silver.silver_locations(loc).select("cid", "cntry").collect()]
    assert got == [
        ("CU1", "United States"), ("CU2", "Germany"), ("CU3", "n/a"), ("CU4", "France"), ("CU5", "n/a"),
        ("CU6", "canada"),
    ]


def test_products_split_key_and_validity_per_raw_key(spark):
    rows = [
        (10, "CO-RF-FR-R92B-58", "Frame ", None, " m", dt.datetime(2011, 7, 1, 12, 30), dt.datetime(2007, 1, 1)),
        (11, "CO-RF-FR-R92B-58", "Frame", -5, "x", dt.datetime(2012, 7, 1), None),
        (12, "AB-CD-FR-R92B-58", "Other", 7, None, dt.datetime(2013, 1, 1), None),
    ]
    out = {r.prd_id: r for r in silver.silver_products(_raw(spark, "crm_prd_info", rows)).collect()}
    assert (out[10].cat_id, out[10].prd_key, out[10].prd_nm) == ("CO_RF", "FR-R92B-58", "Frame ")
    assert (out[10].prd_cost, out[10].prd_line) == (0, "Mountain")
    assert (out[10].prd_start_dt, out[10].prd_end_dt) == (dt.date(2011, 7, 1), dt.date(2012, 6, 30))
    assert (out[11].prd_cost, out[11].prd_line, out[11].prd_end_dt) == (-5, "n/a", None)
    assert out[12].prd_end_dt is None  # another raw key, so its own last version


def test_categories_upper_case_full_unicode(spark):
    raw = _raw(spark, "erp_px_cat_g1v2", [("CO_RF", " components ", "Straße ", " no ")])
    r = silver.silver_categories(raw).first()
    assert (r.cat, r.subcat, r.maintenance) == ("COMPONENTS", "STRASSE", "NO")


def _sales(spark, order_dates, ship=20200105, due=20200110):
    rows = [("SO1", "P1", 1, d, ship, due, 10, 1, 10) for d in order_dates]
    return _raw(spark, "crm_sales_details", rows)


def test_order_date_guard(spark):
    got = [r.sls_order_dt for r in silver.silver_sales(
        _sales(spark, [0, 5489, 18991231, 20500102, 19000101, 20500101, None, -20200101])).collect()]
    assert got == [None, None, None, None, dt.date(1900, 1, 1), dt.date(2050, 1, 1), None, None]


def test_unparsable_dates_fail_the_job(spark):
    with pytest.raises(Exception, match="unparsable sls_order_dt"):
        silver.silver_sales(_sales(spark, [20230230])).collect()
    with pytest.raises(Exception, match="unparsable sls_due_dt"):
        silver.silver_sales(_sales(spark, [20230101], due=0)).collect()


def test_product_version_history(spark):
    from starhouse.plans.analytics import product_version_history

    rows = [
        (10, "CO-RF-FR-R92B-58", "Frame", 1, "m", dt.datetime(2011, 7, 1), None),
        (11, "CO-RF-FR-R92B-58", "Frame", 1, "m", dt.datetime(2012, 7, 1), None),
        (12, "AB-CD-FR-R92B-58", "Other", 7, None, dt.datetime(2013, 1, 1), None),
    ]
    products = silver.silver_products(_raw(spark, "crm_prd_info", rows))
    got = [tuple(r) for r in product_version_history(products)
           .select("prd_id", "version", "valid_to", "is_current", "days_valid").collect()]
    assert got == [(12, 1, None, True, None), (10, 1, dt.date(2012, 6, 30), False, 366), (11, 2, None, True, None)]

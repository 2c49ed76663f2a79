"""The generic cleansing and check operators on small rows with NULLs, repeats and edge values.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from starhouse.operators import checks, cleanse

D = dt.date


def test_text_code_and_key_rules(spark):
    df = spark.createDataFrame(
        [(" a b ", " f ", "NASAW00011000", "AW-00011000", "CO-RF-FR-R92B-58", None),
         ("\ta ", "Female", "nasAW1", "A-B-C", "AB-CD-X", 5)],
        "name string, code string, erp string, loc string, key string, cost bigint",
    )
    out = cleanse.normalize_text(df, ["name"], upper=True)
    out = cleanse.decode_codes(out, "code", {"F": "Female", "M": "Male"}, "n/a")
    out = cleanse.normalize_key(out, "erp", prefix="NAS")
    out = cleanse.normalize_key(out, "loc", remove="-")
    out = cleanse.split_key(out, "key")
    out = cleanse.fill_defaults(out, {"cost": 0})
    rows = [tuple(r) for r in out.select("name", "code", "erp", "loc", "cat_id", "key", "cost").collect()]
    assert rows == [
        ("A B", "Female", "AW00011000", "AW00011000", "CO_RF", "FR-R92B-58", 0),
        ("\tA", "n/a", "nasAW1", "ABC", "AB_CD", "X", 5),
    ]


def test_future_dates_validity_and_load_time(spark):
    df = spark.createDataFrame(
        [("k", 1, dt.datetime(2011, 7, 1), D(2020, 1, 1)), ("k", 2, dt.datetime(2012, 7, 1), D(2020, 1, 2)),
         ("j", 3, dt.datetime(2012, 1, 1), D(1916, 1, 1))],
        "key string, id bigint, start timestamp_ntz, born date",
    )
    out = cleanse.null_future_dates(df, "born", D(2020, 1, 1))
    out = cleanse.derive_validity(out.withColumn("end", F.lit(None).cast("date")), ["key"], "start", "end", ["id"])
    out = cleanse.with_load_time(out, dt.datetime(2025, 7, 1, 6, 30))
    got = {r.id: (r.born, r.end, r.dwh_create_date) for r in out.collect()}
    stamp = dt.datetime(2025, 7, 1, 6, 30)
    assert got == {1: (D(2020, 1, 1), D(2012, 6, 30), stamp), 2: (None, None, stamp), 3: (D(1916, 1, 1), None, stamp)}


def test_key_and_value_checks(spark):
    df = spark.createDataFrame([(1, " x"), (1, "x"), (None, "y "), (None, None), (2, "z")], "id bigint, v string")
    assert {tuple(r) for r in checks.repeated_keys(df, "id").collect()} == {(1, 2), (None, 2)}
    single_null = df.where("id IS NOT NULL OR v IS NULL")
    assert {tuple(r) for r in checks.repeated_keys(single_null, "id").collect()} == {(1, 2)}
    assert {tuple(r) for r in checks.repeated_keys(single_null, "id", null_is_violation=True).collect()} == {
        (1, 2), (None, 1)}
    assert sorted(r.value for r in checks.untrimmed_values(df, "v").collect()) == [" x", "y "]
    assert {tuple(r) for r in checks.value_counts(df, "v").collect()} == {(" x", 1), ("x", 1), ("y ", 1), (None, 1), ("z", 1)}


def test_date_and_amount_checks(spark):
    ints = spark.createDataFrame([(0,), (20200101,), (5489,), (None,), (20990101,), (0,)], "d bigint")
    assert Counter(r.value for r in checks.int_date_faults(ints, "d").collect()) == Counter(
        [5489, 20990101, None, None])
    amounts = spark.createDataFrame(
        [(10, 2, 5), (10, 2, 4), (None, 1, 1), (0, 1, 0), (10, 2, 4)], "s bigint, q bigint, p bigint")
    assert [tuple(r) for r in checks.amount_faults(amounts, "s", "q", "p").collect()] == [
        (0, 1, 0), (10, 2, 4), (None, 1, 1)]
    dates = spark.createDataFrame([(D(1923, 12, 31),), (D(1924, 1, 1),), (D(2030, 1, 1),), (None,), (D(2030, 1, 1),)], "b date")
    assert sorted(r.b for r in checks.dates_outside(dates, "b", D(1924, 1, 1), D(2025, 7, 1)).collect()) == [
        D(1923, 12, 31), D(2030, 1, 1)]


def test_orphans(spark):
    fact = spark.createDataFrame(
        [("o1", 1, 10), ("o2", None, 10), ("o3", 9, 10), ("o4", 1, None), ("o5", 1, 10), ("o6", 9, None)],
        "order_number string, product_key bigint, customer_key bigint",
    )
    prod = spark.createDataFrame([(1,), (2,)], "product_key bigint")
    cust = spark.createDataFrame([(10,)], "customer_key bigint")
    got = sorted(r.order_number for r in checks.orphans(fact, {"product_key": prod, "customer_key": cust}).collect())
    assert got == ["o2", "o3", "o4", "o6"]

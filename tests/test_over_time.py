"""Histories, running totals and sketches against plain counts on small rows, made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from itertools import product

from pyspark.sql import functions as F
from starhouse.plans import customers as buying
from starhouse.plans.history import load_customer_history
from starhouse.plans.incremental import update_monthly_sales
from starhouse.plans.orders import order_value_quantiles
from starhouse.plans.reach import daily_reach, reach_of, rolling_reach
from starhouse.schemas import schema
from starhouse.sources.warehouse import Warehouse
from starhouse.streaming import start_live_monthly_sales

D = dt.date


def test_a_replaced_file_takes_back_its_months(spark):
    def landed(file, day, order, ordered, sales):
        return (file, dt.datetime(2024, 1, day), order, "P", 1, ordered, 20240301, 20240301, sales, 1, sales)
    columns = "extract_file string, landed_at timestamp_ntz, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in schema("bronze", "crm_sales_details"))
    first = [landed("a", 1, "o1", 20240101, 5), landed("a", 1, "o1", 20240201, 7), landed("b", 1, "o1", 20240102, 3)]
    again = [landed("a", 9, "o2", 20240101, 2), landed("a", 9, "o2", 0, 99)]
    kept = tempfile.mkdtemp(prefix="months-")
    got = update_monthly_sales(spark.createDataFrame(first, columns), kept).collect()
    assert sorted(map(tuple, got)) == [(D(2024, 1, 1), 2, 8, 2, 1), (D(2024, 2, 1), 1, 7, 1, 1)]
    got = update_monthly_sales(spark.createDataFrame(first + again, columns), kept).collect()
    assert sorted(map(tuple, got)) == [(D(2024, 1, 1), 2, 5, 2, 2)]


def test_live_totals_take_late_lines_and_restarts(spark):
    landing = tempfile.mkdtemp(prefix="live-")
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="live-wh-"), {"gold": "gold_live"})
    layout = schema("bronze", "crm_sales_details")

    def run(rows):
        full = [(order, "P", customer, day, 20240301, 20240301, sales, 1, sales) for order, customer, day, sales in rows]
        spark.createDataFrame(full, layout).coalesce(1).write.mode("append").parquet(landing)
        start_live_monthly_sales(spark.readStream.schema(layout).option("maxFilesPerTrigger", 1).parquet(landing), warehouse).awaitTermination()
        return sorted(map(tuple, spark.table("gold_live.live_monthly_sales").collect()))

    assert run([("o1", 1, 20240105, 5), ("o1", 1, 20240105, 5), ("o2", -1, 0, 9)]) == [(D(2024, 1, 1), 10, 2, 1, 1)]
    assert run([("o3", 2, 20240201, 4)]) == [(D(2024, 1, 1), 10, 2, 1, 1), (D(2024, 2, 1), 4, 1, 1, 1)]
    spark.sql("DROP TABLE gold_live.live_monthly_sales")  # as in a new session with a catalog of its own
    warehouse = Warehouse(spark, warehouse.root, warehouse.databases)
    assert run([("o1", 3, 20240131, 1), ("o4", 1, 19990101, 2)]) == [
        (D(1999, 1, 1), 2, 1, 1, 1), (D(2024, 1, 1), 11, 3, 1, 2), (D(2024, 2, 1), 4, 1, 1, 1)]


def test_undated_customer_rows_are_set_aside(spark):
    rows = [(1, "K", " A ", None, "S", "F", D(2024, 1, 1)), (1, "K", "A", None, "s", "F", D(2024, 3, 1)), (1, "K", "B", None, "M", "F", D(2024, 5, 1)),
            (1, "K", "A", None, "M", "F", D(2024, 5, 1)), (1, "K", " x", None, None, None, None), (2, "L", "y", None, None, None, None),
            (None, "N", "z", None, None, None, D(2024, 1, 1))]
    raw = spark.createDataFrame(rows + rows[4:5], schema("bronze", "crm_cust_info"))
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="history-"))
    got = sorted(map(tuple, load_customer_history(warehouse, raw).collect()))
    assert got == [(1, 1, "K", "A", None, "Single", "Female", D(2024, 1, 1), D(2024, 4, 30)), (1, 2, "K", "B", None, "Married", "Female", D(2024, 5, 1), None)]
    assert sorted(r.cst_firstname for r in warehouse.table("silver", "customer_undated").collect()) == [" x", " x", "y"]


def test_quantiles_keep_their_rank(spark):
    rnd = random.Random(6)
    values = [rnd.choice([1, 5, rnd.randint(1, 10**6)]) for _ in range(5000)]
    rows = [(f"o{i}", D(2024, 1 + i % 3, 1), v) for i, v in enumerate(values)] + [("x", None, 1), ("y", D(2024, 1, 1), None)]
    found = {(r.period_type, r.period_start): r for r in order_value_quantiles(
        spark.createDataFrame(rows, "sls_ord_num string, sls_order_dt date, sls_sales long")).collect()}
    assert len(found) == 5 and found["all", None].orders == 5000
    for month in (1, 2, 3):
        own, row = [v for i, v in enumerate(values) if 1 + i % 3 == month], found["month", D(2024, month, 1)]
        assert row.orders == len(own) and abs(row.avg_order_value - sum(own) / len(own)) < 0.006
        for p, v in ((10, row.p10), (50, row.p50), (90, row.p90), (99, row.p99)):
            assert v in own and sum(x < v for x in own) <= (p + 1) / 100 * len(own) and sum(x <= v for x in own) >= (p - 1) / 100 * len(own)


def test_reach_of_any_range_comes_from_the_summaries(spark):
    rnd, start = random.Random(7), D(2019, 12, 20)
    visits = {(start + dt.timedelta(rnd.randrange(1500)), int(rnd.paretovariate(0.3)) % 9000) for _ in range(40_000)}
    summaries = daily_reach(spark.createDataFrame(list(visits), "day date, customer long"), "day", "customer").cache()

    def exact(first, last):
        return {c for d, c in visits if first <= d <= last}

    ranges = [(start + dt.timedelta(a), start + dt.timedelta(a + n)) for a, n in product((0, 1, 63, 700), (0, 1, 6, 364, 1499))] + [(D(1990, 1, 1), D(1990, 2, 1))]
    got = {(r["first"], r["last"]): r.customers for r in reach_of(summaries, spark.createDataFrame(ranges, "first date, last date")).collect()}
    assert set(got) == set(ranges)
    assert all(abs(n - len(exact(*span))) <= max(2, 0.05 * len(exact(*span))) for span, n in got.items())

    days = spark.createDataFrame([(start + dt.timedelta(i),) for i in (0, 45, 800)], "reach_day date")
    for r in rolling_reach(summaries, days).collect():
        now, before = (exact(r.reach_day - dt.timedelta(a), r.reach_day - dt.timedelta(b)) for a, b in ((29, 0), (59, 30)))
        assert abs(r.returning_30d - len(now & before)) <= max(2, 0.05 * len(now | before))


def test_sequences_equal_brute_force(spark):
    rnd = random.Random(9)
    products = [("p1", "A"), ("p2", "B"), ("p3", "C"), ("p3", "A"), ("p4", None)]
    lines = [("o", rnd.choice(["p1", "p2", "p3", "p4", "zz"]), rnd.randrange(16), rnd.choice([None, *(D(2024, 1, d) for d in range(1, 7))])) for _ in range(90)]
    got = buying.purchase_sequences(
        spark.createDataFrame(lines, "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt date"),
        spark.createDataFrame([(i,) for i in range(15)], "cst_id long"), spark.createDataFrame(products, "prd_key string, cat_id string"), 20).collect()
    bought = {}
    for _, item, customer, day in lines:
        for key, group in products:
            if item == key and group and day and customer < 15:
                bought.setdefault(customer, {}).setdefault(day, set()).add(group)

    def follows(days, sequence):
        left = list(sequence)
        for day in sorted(days):
            if left and left[0] in days[day]:
                left.pop(0)
        return not left

    counts = {s: sum(follows(d, s) for d in bought.values()) for n in range(1, 7) for s in product("ABC", repeat=n)}
    expected = {" > ".join(s): (len(s), c) for s, c in counts.items() if c * 100 >= 20 * len(bought)}
    assert {r.sequence: (r.sequence_length, r.customers) for r in got} == expected


def test_many_purchases_on_one_day_add_no_sequences(spark):
    groups = [(f"p{i}", f"C{i:02}") for i in range(30)]
    lines = [("o", product, customer, D(2024, 1, 1 + customer % 3)) for product, _ in groups for customer in range(40)]
    lines += [("o", "p7", customer, D(2024, 2, 1)) for customer in range(1, 9)]
    got = buying.purchase_sequences(
        spark.createDataFrame(lines, "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt date"),
        spark.createDataFrame([(i,) for i in range(40)], "cst_id long"), spark.createDataFrame(groups, "prd_key string, cat_id string"), 20).collect()
    assert {r.sequence: r.customers for r in got} == {g: 40 for _, g in groups} | {f"{g} > C07": 8 for _, g in groups}


def test_scores_do_not_see_later_lines(spark):
    rnd, cutoff = random.Random(10), D(2024, 7, 1)
    lines = []
    for customer in range(300):  # the odd ones order every month, the others now and then
        for month in range(1, 13):
            if customer % 2 or rnd.random() < 0.1:
                lines.append((f"o{customer}-{month}", customer, D(2024, month, 3)))
    table = spark.createDataFrame(lines, "sls_ord_num string, sls_cust_id long, sls_order_dt date")
    path = tempfile.mkdtemp(prefix="model-") + "/model"
    scored = buying.score_repurchase(table, buying.train_repurchase(table, path, cutoff, 3), cutoff, 3).collect()
    earlier = table.where(F.col("sls_order_dt") < F.lit(cutoff))
    again = buying.score_repurchase(earlier, buying.train_repurchase(earlier, path, cutoff, 3), cutoff, 3).collect()
    assert {r.customer_id: round(r.score, 6) for r in scored} == {r.customer_id: round(r.score, 6) for r in again}
    assert not any(r.ordered_again for r in again)
    assert min(r.score for r in scored if r.customer_id % 2) > 0.8
    assert buying.train_repurchase(table.limit(0), path, cutoff) is None


def test_scoring_counts_orders_without_repeating_lines(spark):
    cutoff = D(2024, 7, 1)
    lines = [("a", 1, D(2023, 1, 5)), ("a", 1, D(2024, 1, 5)), ("b", 1, D(2023, 2, 1)), (None, 1, D(2024, 6, 30)), ("b", 1, cutoff),
             ("c", 2, D(2024, 6, 1)), ("c", 2, D(2024, 6, 1)), ("d", 2, D(2025, 1, 1)), ("e", 3, cutoff)]
    scored = buying.score_repurchase(spark.createDataFrame(lines, "sls_ord_num string, sls_cust_id long, sls_order_dt date"), None, cutoff)
    assert {tuple(r) for r in scored.collect()} == {(1, 2, D(2024, 6, 30), 0.5, True), (2, 1, D(2024, 6, 1), 0.5, False)}
    assert "Expand" not in scored._jdf.queryExecution().optimizedPlan().toString()

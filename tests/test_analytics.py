"""Trends, segments and reports on hand-built star tables.

All customers, names and sales here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from starhouse.plans import analytics, explore, ranking, reports
from starhouse.schemas import schema

D = dt.date


def _fact(spark, rows):
    """rows: (order_number, product_key, customer_key, order_date, sales_amount, quantity, price)."""
    full = [(o, p, c, d, d, d, s, q, pr) for o, p, c, d, s, q, pr in rows]
    return spark.createDataFrame(full, schema("gold", "fact_sales"))


def _customers(spark, rows):
    """rows: (customer_key, first_name, last_name, birthdate)."""
    full = [(k, 100 + k, f"CU{k}", f, l, "X", None, "n/a", b, None) for k, f, l, b in rows]
    return spark.createDataFrame(full, schema("gold", "dim_customers"))


def _products(spark, rows):
    """rows: (product_key, product_name, category, cost)."""
    full = [(k, k, f"P{k}", n, "C", c, "S", None, cost, "n/a", D(2020, 1, 1)) for k, n, c, cost in rows]
    return spark.createDataFrame(full, schema("gold", "dim_products"))


def test_moving_average_of_monthly_mean_prices(spark):
    fact = _fact(spark, [("o1", 1, 1, D(2020, 1, 5), 10, 1, 10), ("o2", 1, 1, D(2020, 2, 5), 20, 1, 20),
                         ("o3", 1, 1, D(2020, 6, 5), 60, 1, 60), ("o4", 1, 1, None, 99, 1, 99)])
    got = [(r.order_month, r.running_total_sales, r.moving_avg_price_3m) for r in analytics.cumulative_sales(fact).collect()]
    assert got == [(D(2020, 1, 1), 10, 10.0), (D(2020, 2, 1), 30, 15.0), (D(2020, 6, 1), 90, 30.0)]


def test_ytd_restarts_each_year(spark):
    fact = _fact(spark, [("o1", 1, 1, D(2020, 11, 5), 10, 1, 10), ("o2", 1, 1, D(2020, 12, 5), 20, 1, 20),
                         ("o3", 1, 1, D(2021, 1, 5), 5, 1, 5)])
    assert [r.ytd_sales for r in analytics.ytd_sales(fact).collect()] == [10, 30, 5]


def test_previous_year_with_sales(spark):
    fact = _fact(spark, [("o1", 1, 1, D(2010, 3, 1), 100, 1, 100), ("o2", 1, 1, D(2013, 3, 1), 80, 1, 80)])
    prod = _products(spark, [(1, "Bike", "C", 1)])
    rows = {r.order_year: r for r in analytics.product_performance(fact, prod).collect()}
    assert (rows[2013].py_sales, rows[2013].diff_py, rows[2013].py_change) == (100, -20, "Decrease")
    assert (rows[2010].py_change, rows[2010].avg_sales, rows[2010].avg_change) == ("No Prior Year", 90.0, "Above Avg")


def test_cost_bands_are_inclusive(spark):
    prod = _products(spark, [(i, f"p{i}", "C", c) for i, c in enumerate([99, 100, 500, 501, 1000, 1001, None, -3])])
    got = {r.cost_range: r.total_products for r in analytics.cost_segments(prod).collect()}
    assert got == {"Below 100": 2, "100-500": 2, "501-1000": 2, "Above 1000": 2}


def test_customer_report_lifespan_segment_and_orphan_row(spark):
    fact = _fact(spark, [
        ("o1", 1, 1, D(2020, 1, 31), 2500, 1, 2500), ("o2", 1, 1, D(2021, 1, 1), 2500, 1, 2500),
        ("o3", 1, 2, D(2020, 1, 31), 2500, 1, 2500), ("o4", 1, 2, D(2021, 1, 1), 2501, 1, 2501),
        ("o5", 1, None, D(2021, 1, 1), 7, 1, 7), ("o6", 1, None, D(2021, 2, 1), 3, 1, 3),
        ("o7", 1, 3, None, 9, 1, 9),
    ])
    cust = _customers(spark, [(1, "Ann", None, D(2000, 12, 31)), (2, "Bo", "Ng", None), (3, "Cy", "Li", None)])
    rows = {r.customer_key: r for r in reports.report_customers(fact, cust, D(2020, 1, 1)).collect()}
    assert set(rows) == {1, 2, None}
    assert (rows[1].lifespan, rows[1].customer_segment, rows[1].age, rows[1].age_group) == (12, "Regular", 20, "20-29")
    assert rows[1].customer_name == "Ann "
    assert rows[2].customer_segment == "VIP"
    orphan = rows[None]
    assert (orphan.customer_name, orphan.age_group, orphan.total_orders, orphan.total_sales) == (" ", "Unknown", 2, 10)


def test_average_order_value_is_exact(spark):
    lines = [(f"o{i}", 1, 1, D(2020, 1, 1), 1, 1, 1) for i in range(199)] + [("o199", 1, 1, D(2020, 1, 1), 2, 1, 2)]
    fact = _fact(spark, lines)
    cust = _customers(spark, [(1, "Ann", "Lee", None)])
    r = reports.report_customers(fact, cust, D(2020, 6, 1)).first()
    assert (r.total_sales, r.total_orders, r.avg_order_value) == (201, 200, 1.01)


def test_product_segments_and_zero_lifespan(spark):
    sales = [90000, 90001, 130000, 130001]
    fact = _fact(spark, [(f"o{i}", i + 1, 1, D(2020, 3, 1), s, 1, s) for i, s in enumerate(sales)]
                 + [("o9", 9, 1, D(2020, 3, 2), 100, 1, 100), ("o10", 9, 2, D(2020, 3, 20), 200, 1, 200),
                    ("o11", None, 2, D(2020, 3, 20), 5, 1, 5)])
    prod = _products(spark, [(i + 1, f"p{i}", "C", 1) for i in range(4)] + [(9, "p9", "C", 1)])
    rows = {r.product_key: r for r in reports.report_products(fact, prod, D(2021, 1, 1)).collect()}
    assert [rows[k].product_segment for k in (1, 2, 3, 4)] == [
        "Low Performance", "Mid Performance", "Mid Performance", "High Performance"]
    p9 = rows[9]
    assert (p9.lifespan, p9.avg_monthly_orders, p9.avg_monthly_sales, p9.total_customers) == (0, 2.0, 300.0, 2)
    assert None not in rows  # lines without a product are dropped


def test_ranked_customers_by_orders(spark):
    fact = _fact(spark, [(f"o{k}{i}", 1, k, D(2020, 1, 1), 1, 1, 1) for k, n in [(1, 3), (2, 3), (3, 1), (4, 2)]
                         for i in range(n)] + [("x", 1, None, D(2020, 1, 1), 1, 1, 1)])
    cust = _customers(spark, [(k, f"F{k}", f"L{k}", None) for k in (1, 2, 3, 4, 5)])
    got = [(r.customer_key, r.row_num, r.rnk, r.dense_rnk) for r in ranking.rank_comparison(fact, cust, 3).collect()]
    assert sorted(got) == [(1, 1, 1, 1), (2, 2, 1, 1), (4, 3, 3, 2)]
    levels = {r.customer_key: r.order_level for r in ranking.lowest_order_levels(fact, cust, 2).collect()}
    assert levels == {3: 1, 4: 2}
    dist = {r.total_orders: r.customers for r in ranking.order_count_distribution(fact).collect()}
    assert dist == {3: 2, 1: 2, 2: 1}


def test_customer_cohorts_by_hand(spark):
    fact = _fact(spark, [
        ("o1", 1, 1, D(2020, 1, 5), 10, 1, 10), ("o2", 1, 1, D(2020, 3, 5), 20, 1, 20),
        ("o3", 1, 2, D(2020, 1, 9), 5, 1, 5), ("o4", 1, 3, D(2020, 2, 1), 7, 1, 7),
        ("o5", 1, 3, D(2020, 3, 1), 1, 1, 1), ("o6", 1, None, D(2020, 1, 1), 99, 1, 99),
        ("o7", 1, 2, None, 50, 1, 50),
    ])
    got = [tuple(r) for r in analytics.customer_cohorts(fact).collect()]
    assert got == [
        (D(2020, 1, 1), 0, 2, 2, 15, 100.0),
        (D(2020, 1, 1), 2, 2, 1, 20, 50.0),
        (D(2020, 2, 1), 0, 1, 1, 7, 100.0),
        (D(2020, 2, 1), 1, 1, 1, 1, 100.0),
    ]


def test_ship_delay_distribution_by_hand(spark):
    rows = [("o1", 1, 1, D(2020, 1, 1), D(2020, 1, 8), D(2020, 1, 9), 1, 1, 1),
            ("o2", 1, 1, D(2020, 1, 1), D(2020, 1, 8), D(2020, 1, 9), 1, 1, 1),
            ("o3", 1, 1, D(2020, 1, 10), D(2020, 1, 7), D(2020, 1, 9), 1, 1, 1),
            ("o4", 1, 1, None, D(2020, 1, 7), D(2020, 1, 9), 1, 1, 1)]
    fact = spark.createDataFrame(rows, schema("gold", "fact_sales"))
    got = [tuple(r) for r in analytics.ship_delay_distribution(fact).collect()]
    assert got == [(-3, 1, 33.33), (7, 2, 66.67)]


def test_kpis_are_exact_beyond_a_bigint(spark):
    huge = 9_000_000_000_000_000_000
    fact = _fact(spark, [("o1", 1, 1, D(2024, 1, 1), huge, 1, huge), ("o2", 1, None, None, huge, 2, huge + 1),
                         ("o2", None, 2, None, None, None, None)])
    got = explore.kpi_report(fact, _customers(spark, [(1, "A", "B", None)]), _products(spark, [(1, "P", "C", 1)]))
    assert got.schema["measure_value"].dataType.simpleString() == "decimal(38,2)"
    assert {r.measure_name: str(r.measure_value) for r in got.collect()} == {
        "Total Sales": f"{2 * huge}.00", "Total Quantity": "3.00", "Average Price": f"{huge}.50", "Total Orders": "2.00",
        "Total Products": "1.00", "Total Customers": "1.00", "Ordering Customers": "2.00"}


def test_shares_of_all_sales_by_hand(spark):
    fact = _fact(spark, [("o1", 1, 1, None, 1, 1, 1), ("o2", 2, 1, D(2024, 1, 1), 199, 1, 1), ("o3", None, 1, None, None, 1, 1)])
    got = analytics.category_share(fact, _products(spark, [(1, "A", "BIKES", 1), (2, "B", "PARTS", 1)])).collect()
    assert {tuple(r) for r in got} == {
        ("BIKES", 1, 200, 0.5, "0.50%"), ("PARTS", 199, 200, 99.5, "99.50%"), (None, None, 200, None, None)}


def test_catalog_prices_skip_lines_without_quantity(spark):
    fact = _fact(spark, [("o1", 1, 1, D(2024, 1, 1), 30, 3, 1), ("o1", 1, 2, D(2024, 3, 1), 10, 4, 1), ("o2", 1, 2, D(2024, 3, 2), 9960, 0, 1),
                         ("o3", 1, 2, None, 7, 1, 1), ("o4", None, 2, D(2024, 1, 1), 7, 1, 1)])
    row, = reports.report_products_catalog(fact, _products(spark, [(1, "A", "BIKES", 5)]), D(2024, 5, 1)).collect()
    assert (row.avg_selling_price, row.product_segment, row.total_sales, row.recency_in_months) == (6.25, "Mid-Range", 10000, 2)
    assert (row.avg_order_revenue, row.avg_monthly_revenue, row.total_orders, row.total_customers) == (5000.0, 5000.0, 2, 2)


def test_approximate_customers_are_within_five_percent(spark):
    fact = _fact(spark, [(f"o{i}", 1, i % 3000, D(2024, 1 + i % 2, 1), 1, 1, 1) for i in range(6000)])
    got = analytics.monthly_customers_approx(fact).collect()
    assert len(got) == 2 and all(abs(r.approx_customers - 1500) <= 75 and r.total_sales == 3000 for r in got)


def test_value_domain_and_reconcile_by_hand(spark):
    from starhouse.plans import quality
    from starhouse.plans.model import WarehouseLayers
    from starhouse.plans.silver import SilverTables

    def table(layer, name, rows):
        """``rows`` fill the named columns; all others are NULL."""
        full = [tuple(r.get(f.name) for f in schema(layer, name).fields) for r in rows]
        return spark.createDataFrame(full, schema(layer, name))

    silver = SilverTables(lambda name: table("silver", name, [{"cst_marital_status": "Single", "sls_sales": 5}, {"sls_sales": 5}]))
    gold = {
        "dim_customers": table("gold", "dim_customers", [{"gender": "n/a"}, {"gender": "male"}, {}]),
        "fact_sales": table("gold", "fact_sales", [{"customer_key": 1, "order_date": D(2024, 1, 1), "sales_amount": 5}]),
        "report_customers": table("gold", "report_customers", [{"customer_key": 1, "total_sales": 4}]),
        "report_products": table("gold", "report_products", []),
    }
    layers = WarehouseLayers({}, silver, gold.__getitem__)
    found = {(r.target, r.value): (r.row_count, r.allowed) for r in quality.value_domain(layers).collect()}
    assert found["silver.crm_cust_info.cst_marital_status", None] == (1, None)
    assert [found["dim_customers.gender", v] for v in ("n/a", "male", None)] == [(1, True), (1, False), (1, False)]
    assert {r.target: (r.left_value, r.right_value, r.difference) for r in quality.reconcile(layers).collect()} == {
        "fact_vs_silver_rows": (1, 2, -1), "report_customers_rows": (1, 1, 0), "report_customers_sales": (4, 5, -1),
        "report_products_rows": (0, 0, 0), "report_products_sales": (None, 5, None)}

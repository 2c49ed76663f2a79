"""The warehouse's data-quality suite: checks over bronze, silver, gold and the reports.

Each check function returns its findings, labelled with a ``target`` naming
the layer, table and column checked. :func:`quality_report` runs every check
and reduces the findings to one row per target with a violation count and an
outcome ('pass', 'fail', or 'review' for value lists that a person reads).
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.operators.checks import (
    amount_faults,
    dates_outside,
    int_date_faults,
    orphans,
    repeated_keys,
    untrimmed_values,
    value_counts,
)
from starhouse.functions.dates import int_date_in_range
from starhouse.functions.text import strip_spaces
from starhouse.plans.model import WarehouseLayers

EARLIEST_BIRTHDATE = date(1924, 1, 1)
GENDERS = ("Male", "Female", "n/a")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _labelled(target: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(target).alias("target"), *df.columns)


def check_primary_key(w: WarehouseLayers) -> DataFrame:
    """Customer and product ids that repeat or are NULL, in bronze and silver."""
    targets = [
        ("bronze.crm_cust_info.cst_id", w.bronze["crm_cust_info"], "cst_id"),
        ("silver.crm_cust_info.cst_id", w.silver.customers, "cst_id"),
        ("bronze.crm_prd_info.prd_id", w.bronze["crm_prd_info"], "prd_id"),
        ("silver.crm_prd_info.prd_id", w.silver.products, "prd_id"),
    ]
    return _union([
        _labelled(t, repeated_keys(df, key, null_is_violation=True).select(
            F.col("key_value").cast("bigint").alias("key_value"), "row_count"))
        for t, df, key in targets
    ])


def check_unique(w: WarehouseLayers) -> DataFrame:
    """Repeated surrogate and business keys of the dimensions, and repeated report keys."""
    targets = [
        ("dim_customers.customer_key", w.gold.dim_customers, "customer_key"),
        ("dim_customers.customer_id", w.gold.dim_customers, "customer_id"),
        ("dim_products.product_key", w.gold.dim_products, "product_key"),
        ("dim_products.product_number", w.gold.dim_products, "product_number"),
        ("report_customers.customer_key", w.report_customers, "customer_key"),
        ("report_products.product_key", w.report_products, "product_key"),
    ]
    return _union([
        _labelled(t, repeated_keys(df, key).select(F.col("key_value").cast("string").alias("key_value"), "row_count"))
        for t, df, key in targets
    ])


def _whitespace_targets(w: WarehouseLayers) -> list[tuple[str, DataFrame, str]]:
    cats = w.silver.categories
    return [
        ("silver.crm_cust_info.cst_key", w.silver.customers, "cst_key"),
        ("silver.crm_prd_info.prd_nm", w.silver.products, "prd_nm"),
        ("silver.erp_px_cat_g1v2.cat", cats, "cat"),
        ("silver.erp_px_cat_g1v2.subcat", cats, "subcat"),
        ("silver.erp_px_cat_g1v2.maintenance", cats, "maintenance"),
    ]


def check_whitespace(w: WarehouseLayers) -> DataFrame:
    """Silver text values with spaces at either end, one row per table row."""
    return _union([_labelled(t, untrimmed_values(df, c)) for t, df, c in _whitespace_targets(w)])


def value_domain(w: WarehouseLayers) -> DataFrame:
    """Distinct values of coded columns with counts; gold gender flagged against the expected set."""
    targets = [
        ("silver.crm_cust_info.cst_marital_status", w.silver.customers, "cst_marital_status"),
        ("silver.crm_prd_info.prd_line", w.silver.products, "prd_line"),
        ("silver.erp_cust_az12.gen", w.silver.demographics, "gen"),
        ("silver.erp_loc_a101.cntry", w.silver.locations, "cntry"),
        ("silver.erp_px_cat_g1v2.maintenance", w.silver.categories, "maintenance"),
    ]
    frames = [
        _labelled(t, value_counts(df, c).withColumn("allowed", F.lit(None).cast("boolean")))
        for t, df, c in targets
    ]
    gender = value_counts(w.gold.dim_customers, "gender")
    frames.append(_labelled(
        "dim_customers.gender",
        gender.withColumn("allowed", F.coalesce(F.col("value").isin(*GENDERS), F.lit(False))),
    ))
    return _union(frames)


def _count_rules(rules: list[tuple[str, str, DataFrame, Column]]) -> DataFrame:
    """(check, target, violations) per (check, target, table, failing) rule, zero included.

    Rules on the same DataFrame share a single aggregate pass of ``count_if`` columns.
    """
    by_table: dict[int, tuple[DataFrame, list[tuple[str, str, Column]]]] = {}
    for check, target, df, failing in rules:
        by_table.setdefault(id(df), (df, []))[1].append((check, target, failing))
    frames = []
    for df, table_rules in by_table.values():
        names = [f"_v{i}" for i in range(len(table_rules))]
        counts = df.agg(*[
            F.count_if(F.coalesce(failing, F.lit(False))).alias(n) for n, (_, _, failing) in zip(names, table_rules)
        ])
        triples = ", ".join(f"'{c}', '{t}', {n}" for n, (c, t, _) in zip(names, table_rules))
        frames.append(counts.selectExpr(f"stack({len(table_rules)}, {triples}) AS (check, target, violations)"))
    return _union(frames)


def _counts(rules: list[tuple[str, DataFrame, Column]]) -> DataFrame:
    """(target, violations) per (target, table, failing) rule, one pass per table."""
    return _count_rules([("", t, df, c) for t, df, c in rules]).drop("check")


def _non_negative_rules(w: WarehouseLayers) -> list[tuple[str, DataFrame, Column]]:
    def missing_or_negative(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) < 0)

    def negative(c: str) -> Column:
        return F.col(c) < 0

    rc, rp = w.report_customers, w.report_products
    return [
        ("silver.crm_prd_info.prd_cost", w.silver.products, missing_or_negative("prd_cost")),
        ("report_customers.avg_order_value", rc, missing_or_negative("avg_order_value")),
        ("report_customers.avg_monthly_spend", rc, missing_or_negative("avg_monthly_spend")),
        ("report_products.avg_order_revenue", rp, missing_or_negative("avg_order_revenue")),
        ("report_products.avg_monthly_orders", rp, missing_or_negative("avg_monthly_orders")),
        ("report_products.avg_monthly_sales", rp, missing_or_negative("avg_monthly_sales")),
        ("report_customers.recency", rc, negative("recency")),
        ("report_customers.lifespan", rc, negative("lifespan")),
        ("report_products.recency", rp, negative("recency")),
        ("report_products.lifespan", rp, negative("lifespan")),
    ]


def check_non_negative(w: WarehouseLayers) -> DataFrame:
    """Missing or negative cost and report averages; negative recency or lifespan (NULL passes)."""
    return _counts(_non_negative_rules(w))


def _date_order_rules(w: WarehouseLayers) -> list[tuple[str, DataFrame, Column]]:
    s = F.col
    return [
        ("silver.crm_prd_info", w.silver.products, s("prd_end_dt") < s("prd_start_dt")),
        (
            "silver.crm_sales_details",
            w.silver.sales,
            (s("sls_order_dt") > s("sls_ship_dt")) | (s("sls_order_dt") > s("sls_due_dt")),
        ),
    ]


def check_date_order(w: WarehouseLayers) -> DataFrame:
    """Product versions ending before they start; sales lines ordered after shipping or due date."""
    return _counts(_date_order_rules(w))


def check_int_dates(w: WarehouseLayers) -> DataFrame:
    """Raw integer sales dates that fail the date guard, one row per line."""
    raw = w.bronze["crm_sales_details"]
    return _union([
        _labelled(f"bronze.crm_sales_details.{c}", int_date_faults(raw, c))
        for c in ("sls_due_dt", "sls_order_dt")
    ])


def check_amounts(w: WarehouseLayers) -> DataFrame:
    """Distinct silver (sales, quantity, price) triples that break the amount rules."""
    return _labelled(
        "silver.crm_sales_details",
        amount_faults(w.silver.sales, "sls_sales", "sls_quantity", "sls_price"),
    )


def check_date_range(w: WarehouseLayers, as_of: date | None = None) -> DataFrame:
    """Distinct silver birthdates before 1924-01-01 or after ``as_of``."""
    return _labelled(
        "silver.erp_cust_az12.bdate",
        dates_outside(w.silver.demographics, "bdate", EARLIEST_BIRTHDATE, as_of or w.as_of),
    )


def reconcile(w: WarehouseLayers) -> DataFrame:
    """Row counts and sales totals of silver, the fact and both reports, side by side.

    One pass over the fact and one over each other table; the small results
    are combined as scalar subqueries and stacked into five rows.
    """
    fact = w.gold.fact_sales
    is_dated = F.col("order_date").isNotNull()
    stats = fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct(F.when(is_dated, F.col("customer_key"))).alias("dated_customers"),
        F.count_distinct(F.when(is_dated, F.col("product_key"))).alias("dated_products"),
        F.sum(F.when(is_dated, F.col("sales_amount"))).alias("dated_sales"),
    )

    def rows_and_sales(report: DataFrame) -> Column:
        return report.agg(F.struct(F.count(F.lit(1)).alias("rows"), F.sum("total_sales").alias("sales"))).scalar()

    combined = stats.select(
        "*",
        w.silver.sales.agg(F.count(F.lit(1))).scalar().alias("silver_rows"),
        rows_and_sales(w.report_customers).alias("rc"),
        rows_and_sales(w.report_products).alias("rp"),
    )
    pairs = [
        ("fact_vs_silver_rows", "fact_rows", "silver_rows"),
        ("report_customers_rows", "rc.rows", "dated_customers"),
        ("report_customers_sales", "rc.sales", "dated_sales"),
        ("report_products_rows", "rp.rows", "dated_products"),
        ("report_products_sales", "rp.sales", "dated_sales"),
    ]
    stacked = ", ".join(f"'{t}', CAST({left} AS BIGINT), CAST({right} AS BIGINT)" for t, left, right in pairs)
    return combined.selectExpr(
        f"stack({len(pairs)}, {stacked}) AS (target, left_value, right_value)"
    ).withColumn("difference", F.col("left_value") - F.col("right_value"))


def check_orphans(w: WarehouseLayers) -> DataFrame:
    """Fact lines whose product or customer key is NULL or has no dimension row."""
    found = orphans(
        w.gold.fact_sales,
        {"product_key": w.gold.dim_products, "customer_key": w.gold.dim_customers},
        spread_by=["order_number", "product_key", "customer_key"],
    )
    return _labelled("fact_sales", found.select("order_number", "product_key", "customer_key"))


def _orphan_count(w: WarehouseLayers) -> DataFrame:
    """The number of rows of :func:`check_orphans`, from line counts per pair of keys."""
    pairs = w.gold.fact_sales.groupBy("product_key", "customer_key").agg(F.count(F.lit(1)).alias("lines"))
    lost = orphans(pairs, {"product_key": w.gold.dim_products, "customer_key": w.gold.dim_customers})
    return lost.agg(F.coalesce(F.sum("lines"), F.lit(0)).alias("violations")).select(
        F.lit("check_orphans").alias("check"), F.lit("fact_sales").alias("target"),
        F.col("violations").cast("bigint"), F.lit(0).cast("bigint").alias("disallowed"))


def _missing_key_rules(w: WarehouseLayers) -> list[tuple[str, DataFrame, Column]]:
    fact = w.gold.fact_sales
    return [
        ("fact_sales.product_key", fact, F.col("product_key").isNull()),
        ("fact_sales.customer_key", fact, F.col("customer_key").isNull()),
    ]


def missing_key_counts(w: WarehouseLayers) -> DataFrame:
    """Fact lines with a NULL product key and with a NULL customer key, from one fact pass."""
    return _counts(_missing_key_rules(w))


def segment_distribution(w: WarehouseLayers) -> DataFrame:
    """Report rows per customer and per product segment, with product sales."""
    customers = w.report_customers.groupBy(F.col("customer_segment").alias("segment")).agg(
        F.count(F.lit(1)).alias("row_count"), F.lit(None).cast("bigint").alias("total_sales")
    )
    products = w.report_products.groupBy(F.col("product_segment").alias("segment")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("total_sales").alias("total_sales")
    )
    return _union([
        _labelled("report_customers.customer_segment", customers),
        _labelled("report_products.product_segment", products),
    ])


# Every check of the suite with the targets it reports on, in report order.
SUITE_TARGETS: list[tuple[str, list[str]]] = [
    ("check_primary_key", [
        "bronze.crm_cust_info.cst_id", "silver.crm_cust_info.cst_id",
        "bronze.crm_prd_info.prd_id", "silver.crm_prd_info.prd_id",
    ]),
    ("check_unique", [
        "dim_customers.customer_key", "dim_customers.customer_id", "dim_products.product_key",
        "dim_products.product_number", "report_customers.customer_key", "report_products.product_key",
    ]),
    ("check_whitespace", [
        "silver.crm_cust_info.cst_key", "silver.crm_prd_info.prd_nm", "silver.erp_px_cat_g1v2.cat",
        "silver.erp_px_cat_g1v2.subcat", "silver.erp_px_cat_g1v2.maintenance",
    ]),
    ("value_domain", [
        "silver.crm_cust_info.cst_marital_status", "silver.crm_prd_info.prd_line", "silver.erp_cust_az12.gen",
        "silver.erp_loc_a101.cntry", "silver.erp_px_cat_g1v2.maintenance", "dim_customers.gender",
    ]),
    ("check_non_negative", [
        "silver.crm_prd_info.prd_cost", "report_customers.avg_order_value", "report_customers.avg_monthly_spend",
        "report_products.avg_order_revenue", "report_products.avg_monthly_orders", "report_products.avg_monthly_sales",
        "report_customers.recency", "report_customers.lifespan", "report_products.recency", "report_products.lifespan",
    ]),
    ("check_date_order", ["silver.crm_prd_info", "silver.crm_sales_details"]),
    ("check_int_dates", ["bronze.crm_sales_details.sls_due_dt", "bronze.crm_sales_details.sls_order_dt"]),
    ("check_amounts", ["silver.crm_sales_details"]),
    ("check_date_range", ["silver.erp_cust_az12.bdate"]),
    ("reconcile", [
        "fact_vs_silver_rows", "report_customers_rows", "report_customers_sales",
        "report_products_rows", "report_products_sales",
    ]),
    ("check_orphans", ["fact_sales"]),
    ("missing_key_counts", ["fact_sales.product_key", "fact_sales.customer_key"]),
    ("segment_distribution", ["report_customers.customer_segment", "report_products.product_segment"]),
]

_COUNTED = {"check_non_negative", "check_date_order", "missing_key_counts"}
_REVIEWED = {"value_domain", "segment_distribution"}


def _violations(check: str, findings: DataFrame) -> DataFrame:
    """(check, target, violations, disallowed) from a check's findings."""
    if check in _COUNTED:
        out = findings.select("target", F.col("violations").cast("bigint"), F.lit(0).cast("bigint").alias("disallowed"))
    elif check == "reconcile":
        out = findings.select(
            "target", F.abs("difference").cast("bigint").alias("violations"), F.lit(0).cast("bigint").alias("disallowed")
        )
    else:
        disallowed = (
            F.count_if(~F.coalesce(F.col("allowed"), F.lit(True))) if check == "value_domain" else F.lit(0)
        )
        out = findings.groupBy("target").agg(
            F.count(F.lit(1)).alias("violations"), disallowed.cast("bigint").alias("disallowed")
        )
    return out.select(F.lit(check).alias("check"), "*")


def _row_rules(w: WarehouseLayers) -> dict[str, list[tuple[str, DataFrame, Column]]]:
    """Checks whose violations are row counts, as (target, table, failing condition) rules."""
    raw_sales = w.bronze["crm_sales_details"]
    return {
        "check_whitespace": [
            (t, df, F.col(c) != strip_spaces(F.col(c))) for t, df, c in _whitespace_targets(w)
        ],
        "check_non_negative": _non_negative_rules(w),
        "check_date_order": _date_order_rules(w),
        "check_int_dates": [
            (f"bronze.crm_sales_details.{c}", raw_sales, F.col(c).isNotNull() & ~int_date_in_range(F.col(c)))
            for c in ("sls_due_dt", "sls_order_dt")
        ],
        "missing_key_counts": _missing_key_rules(w),
    }


def quality_report(w: WarehouseLayers) -> DataFrame:
    """One row per check target: violations and 'pass', 'fail' or 'review'.

    Row-count checks share one aggregate pass per table; the grouping checks
    run once each; all results are stacked and joined to the target list.
    """
    grouped = {
        "check_primary_key": check_primary_key,
        "check_unique": check_unique,
        "value_domain": value_domain,
        "check_amounts": check_amounts,
        "check_date_range": check_date_range,
        "reconcile": reconcile,
        "segment_distribution": segment_distribution,
    }
    frames = [_violations(name, fn(w)) for name, fn in grouped.items()]
    rules = [
        (check, target, df, failing)
        for check, check_rules in _row_rules(w).items()
        for target, df, failing in check_rules
    ]
    counted = _count_rules(rules).select(
        "check", "target", F.col("violations").cast("bigint"), F.lit(0).cast("bigint").alias("disallowed")
    )
    found = _union([*frames, counted, _orphan_count(w)])
    spark = w.gold.fact_sales.sparkSession
    labels = spark.createDataFrame(
        [(i, check, target) for i, (check, target) in enumerate(
            [(c, t) for c, ts in SUITE_TARGETS for t in ts])],
        "position int, check string, target string",
    )
    joined = labels.join(F.broadcast(found), ["check", "target"], "left")
    violations = F.coalesce(F.col("violations"), F.lit(0)).cast("bigint")
    outcome = (
        F.when((F.col("target") == "dim_customers.gender") & (F.col("check") == "value_domain"),
               F.when(F.coalesce(F.col("disallowed"), F.lit(0)) == 0, "pass").otherwise("fail"))
        .when(F.col("check").isin(*_REVIEWED), "review")
        .when(violations == 0, "pass")
        .otherwise("fail")
    )
    return joined.select("position", "check", "target", violations.alias("violations"), outcome.alias("outcome")) \
        .orderBy("position").drop("position")

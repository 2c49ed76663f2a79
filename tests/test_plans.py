"""Physical plans stay distributed: no Python UDFs and no unbounded single-task windows."""

from __future__ import annotations

import pytest

from starhouse import entrypoints as jobs

# Inputs a window may gather into one task: a top-n, or rows aggregated per month, year or key bucket.
BOUNDED_NODES = {"TakeOrderedAndProject", "GlobalLimit", "CollectLimit"}
BOUNDED_GROUPS = ("order_month", "order_year", "_bucket")


def _children(node):
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return [node.executedPlan()]
    if name.endswith("QueryStage"):
        return [node.plan()]
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _walk(node):
    yield node
    for child in _children(node):
        yield from _walk(child)


def _bounded(node) -> bool:
    for n in _walk(node):
        name = n.nodeName()
        if name in BOUNDED_NODES:
            return True
        if name in ("HashAggregate", "ObjectHashAggregate", "SortAggregate"):
            described = n.groupingExpressions().toString() + n.output().toString()
            if any(g in described for g in BOUNDED_GROUPS):
                return True
    return False


JOBS = [
    "report_customers", "report_products", "top_products_ranked", "top_customers_dense",
    "lowest_order_levels", "rank_comparison", "revenue_by_customer", "product_performance",
    "cumulative_sales", "ytd_sales", "customer_cohorts", "check_orphans", "quality_report",
]


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udf_and_no_unbounded_single_task_window(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    df.collect()
    root = df._jdf.queryExecution().executedPlan()
    assert sum(1 for _ in _walk(root)) > 3, "plan walk did not reach the operators"
    for node in _walk(root):
        assert node.nodeName() not in ("BatchEvalPython", "ArrowEvalPython"), name
        if node.nodeName() == "Window" and node.partitionSpec().isEmpty():
            assert _bounded(node), f"{name}: unpartitioned window over unbounded input\n{node}"


def test_surrogate_keys_follow_the_order_without_a_second_shuffle(spark, data_dir):
    from pyspark.sql import functions as F

    from starhouse.operators.keys import surrogate_key

    rows = spark.read.parquet(f"{data_dir}/sf0.001/crm_cust_info.parquet").select("cst_id", "cst_key")
    keyed = surrogate_key(rows, [F.col("cst_id").asc_nulls_last(), F.col("cst_key").asc_nulls_last()], "k", buckets=5)
    found = [(r.cst_id, r.cst_key) for r in sorted(keyed.collect(), key=lambda r: r.k)]
    assert found == sorted(map(tuple, rows.collect()), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    assert sorted(r.k for r in keyed.collect()) == list(range(1, len(found) + 1))
    for node in _walk(keyed._jdf.queryExecution().executedPlan()):
        if node.nodeName() in ("Exchange", "Sort"):  # only the few bucket sizes are moved
            assert "cst_id" not in node.output().toString()


def test_each_join_of_the_fact_runs_once(spark, data_dir):
    from starhouse.plans.gold import fact_sales
    from starhouse.plans.model import model_for

    model = model_for(spark, f"{data_dir}/sf0.001")
    fact = fact_sales(model.silver.sales, model.gold.dim_products, model.gold.dim_customers)
    plan = fact._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line]
    assert sum("_product_number" in j and "sls_prd_key" in j for j in joins) == 1
    assert sum("_customer_id" in j and "sls_cust_id" in j for j in joins) == 1


def test_scan_prunes_columns(spark, data_dir):
    df = jobs.sales_trend(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    for scan in scans:
        read = scan.split("ReadSchema:")[1] if "ReadSchema:" in scan else scan
        assert "product_key" not in read and "price" not in read


def test_product_report_holds_no_sums_per_order(spark, data_dir):
    from starhouse.plans.model import model_for
    from starhouse.plans.reports import report_products
    from starhouse.plans.silver import DEFAULT_AS_OF

    gold = model_for(spark, f"{data_dir}/sf0.001").gold
    plan = report_products(gold.fact_sales, gold.dim_products, DEFAULT_AS_OF)._jdf.queryExecution().optimizedPlan().toString()
    per_order = [line for line in plan.splitlines() if "Aggregate [" in line and "order_number" in line.split("]")[0]]
    assert per_order and not any("sum(" in line for line in per_order)

"""Runnable jobs: each takes a session and a folder of raw extracts and returns a DataFrame.

The folder holds the six extracts as ``<table>.parquet``. Analytical jobs read
one snapshot per session and folder (see :func:`starhouse.plans.model.model_for`);
load jobs build a fresh warehouse under ``spark.sql.warehouse.dir``. Reports
and checks use the reference date ``DEFAULT_AS_OF``.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.plans import analytics, explore, inventory, orders, products, quality, ranking, reports
from starhouse.plans.cube import sales_cube as cube
from starhouse.plans.customers import lines_of_known_customers, score_repurchase, train_repurchase
from starhouse.plans.customers import purchase_sequences as frequent_sequences
from starhouse.plans.history import load_customer_history
from starhouse.plans.history import month_close_restatement as restated_months
from starhouse.plans.incremental import update_monthly_sales, update_silver_sales
from starhouse.plans.loads import (
    audit_frame,
    bronze_tables,
    build_gold,
    gold_frame,
    load_bronze,
    load_silver,
    refresh_warehouse,
    require_ok,
)
from starhouse.plans.model import model_for
from starhouse.plans.quarantine import load_sound_sales
from starhouse.plans.reach import daily_reach, rolling_reach
from starhouse.plans.silver import DEFAULT_AS_OF, DEFAULT_LOADED_AT
from starhouse.schemas import schema
from starhouse.session import kept_folder, warehouse_folder
from starhouse.sources.readers import RawSources
from starhouse.sources.warehouse import Warehouse
from starhouse.streaming import start_live_monthly_sales, start_silver_sales_stream


def _gold(spark: SparkSession, sf_dir: str):
    return model_for(spark, sf_dir).gold


def _layers(spark: SparkSession, sf_dir: str):
    return model_for(spark, sf_dir).layers()


def _new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, f"{warehouse_folder(spark)}/load-{uuid.uuid4().hex[:12]}")


# Silver
def silver_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return model_for(spark, sf_dir).silver.customers


def silver_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    return model_for(spark, sf_dir).silver.products


def silver_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    return model_for(spark, sf_dir).silver.categories


def silver_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return model_for(spark, sf_dir).silver.sales


def silver_demographics(spark: SparkSession, sf_dir: str) -> DataFrame:
    return model_for(spark, sf_dir).silver.demographics


def silver_locations(spark: SparkSession, sf_dir: str) -> DataFrame:
    return model_for(spark, sf_dir).silver.locations


# Gold star schema
def dim_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _gold(spark, sf_dir).dim_customers


def dim_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _gold(spark, sf_dir).dim_products


def fact_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _gold(spark, sf_dir).fact_sales


# Exploration
def distinct_countries(spark: SparkSession, sf_dir: str) -> DataFrame:
    return explore.distinct_countries(_gold(spark, sf_dir).dim_customers)


def product_hierarchy(spark: SparkSession, sf_dir: str) -> DataFrame:
    return explore.product_hierarchy(_gold(spark, sf_dir).dim_products)


def order_date_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    return explore.order_date_range(_gold(spark, sf_dir).fact_sales)


def customer_age_range(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return explore.customer_age_range(model_for(spark, sf_dir, as_of).gold.dim_customers, as_of)


def sales_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    return explore.sales_measures(_gold(spark, sf_dir).fact_sales)


def entity_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    g = _gold(spark, sf_dir)
    return explore.entity_counts(g.fact_sales, g.dim_customers, g.dim_products)


def kpi_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    g = _gold(spark, sf_dir)
    return explore.kpi_report(g.fact_sales, g.dim_customers, g.dim_products)


def customers_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    return explore.customers_by_country(_gold(spark, sf_dir).dim_customers)


def customers_by_gender(spark: SparkSession, sf_dir: str) -> DataFrame:
    return explore.customers_by_gender(_gold(spark, sf_dir).dim_customers)


def products_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    return explore.products_by_category(_gold(spark, sf_dir).dim_products)


def avg_cost_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    return explore.avg_cost_by_category(_gold(spark, sf_dir).dim_products)


def revenue_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    g = _gold(spark, sf_dir)
    return explore.revenue_by_category(g.fact_sales, g.dim_products)


def items_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    g = _gold(spark, sf_dir)
    return explore.items_by_country(g.fact_sales, g.dim_customers)


def revenue_by_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    g = _gold(spark, sf_dir)
    return explore.revenue_by_customer(g.fact_sales, g.dim_customers)


# Ranking
def top_products(spark: SparkSession, sf_dir: str, n: int = 5) -> DataFrame:
    g = _gold(spark, sf_dir)
    return ranking.top_products(g.fact_sales, g.dim_products, n)


def top_products_ranked(spark: SparkSession, sf_dir: str, n: int = 5) -> DataFrame:
    g = _gold(spark, sf_dir)
    return ranking.top_products_ranked(g.fact_sales, g.dim_products, n)


def bottom_products(spark: SparkSession, sf_dir: str, n: int = 5) -> DataFrame:
    g = _gold(spark, sf_dir)
    return ranking.bottom_products(g.fact_sales, g.dim_products, n)


def bottom_products_ranked(spark: SparkSession, sf_dir: str, n: int = 5) -> DataFrame:
    g = _gold(spark, sf_dir)
    return ranking.bottom_products_ranked(g.fact_sales, g.dim_products, n)


def top_customers(spark: SparkSession, sf_dir: str, n: int = 10) -> DataFrame:
    g = _gold(spark, sf_dir)
    return ranking.top_customers(g.fact_sales, g.dim_customers, n)


def top_customers_dense(spark: SparkSession, sf_dir: str, n: int = 10) -> DataFrame:
    g = _gold(spark, sf_dir)
    return ranking.top_customers_dense(g.fact_sales, g.dim_customers, n)


def fewest_orders_customers(spark: SparkSession, sf_dir: str, n: int = 3) -> DataFrame:
    g = _gold(spark, sf_dir)
    return ranking.fewest_orders_customers(g.fact_sales, g.dim_customers, n)


def lowest_order_levels(spark: SparkSession, sf_dir: str, n: int = 3) -> DataFrame:
    g = _gold(spark, sf_dir)
    return ranking.lowest_order_levels(g.fact_sales, g.dim_customers, n)


def order_count_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ranking.order_count_distribution(_gold(spark, sf_dir).fact_sales)


def rank_comparison(spark: SparkSession, sf_dir: str, n: int = 20) -> DataFrame:
    g = _gold(spark, sf_dir)
    return ranking.rank_comparison(g.fact_sales, g.dim_customers, n)


# Trends, performance, segmentation
def sales_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.sales_trend(_gold(spark, sf_dir).fact_sales, "month")


def sales_trend_yearly(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.sales_trend(_gold(spark, sf_dir).fact_sales, "year")


def cumulative_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.cumulative_sales(_gold(spark, sf_dir).fact_sales)


def ytd_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.ytd_sales(_gold(spark, sf_dir).fact_sales)


def product_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    g = _gold(spark, sf_dir)
    return analytics.product_performance(g.fact_sales, g.dim_products)


def cost_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.cost_segments(_gold(spark, sf_dir).dim_products)


def customer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.customer_segments(_gold(spark, sf_dir).fact_sales)


def segment_migration(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.segment_migration(_gold(spark, sf_dir).fact_sales)


def product_margin(spark: SparkSession, sf_dir: str) -> DataFrame:
    silver = model_for(spark, sf_dir).silver
    return products.product_margin(silver.sales, silver.products)


def bought_together(spark: SparkSession, sf_dir: str, n: int = 5) -> DataFrame:
    silver = model_for(spark, sf_dir).silver
    return products.bought_together(silver.sales, silver.products, n)


def category_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    g = _gold(spark, sf_dir)
    return analytics.category_share(g.fact_sales, g.dim_products)


def monthly_customers_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.monthly_customers_approx(_gold(spark, sf_dir).fact_sales)


def customer_cohorts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.customer_cohorts(_gold(spark, sf_dir).fact_sales)


def ship_delay_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.ship_delay_distribution(_gold(spark, sf_dir).fact_sales)


def product_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.product_version_history(model_for(spark, sf_dir).silver.products)


# Reports
def report_customers(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return model_for(spark, sf_dir, as_of).layers().report_customers


def report_products(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return model_for(spark, sf_dir, as_of).layers().report_products


def report_products_catalog(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    g = _gold(spark, sf_dir)
    return reports.report_products_catalog(g.fact_sales, g.dim_products, as_of)


def report_customers_top_sales(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return reports.report_customers_top_sales(report_customers(spark, sf_dir, as_of))


# Data quality
def check_primary_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.check_primary_key(_layers(spark, sf_dir))


def check_unique(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.check_unique(_layers(spark, sf_dir))


def check_whitespace(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.check_whitespace(_layers(spark, sf_dir))


def value_domain(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.value_domain(_layers(spark, sf_dir))


def check_non_negative(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.check_non_negative(_layers(spark, sf_dir))


def check_date_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.check_date_order(_layers(spark, sf_dir))


def check_int_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.check_int_dates(_layers(spark, sf_dir))


def check_amounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.check_amounts(_layers(spark, sf_dir))


def check_date_range(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return quality.check_date_range(model_for(spark, sf_dir, as_of).layers())


def reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.reconcile(_layers(spark, sf_dir))


def check_orphans(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.check_orphans(_layers(spark, sf_dir))


def missing_key_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.missing_key_counts(_layers(spark, sf_dir))


def segment_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.segment_distribution(_layers(spark, sf_dir))


def quality_report(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return quality.quality_report(model_for(spark, sf_dir, as_of).layers())


# Loads
def bronze_load(spark: SparkSession, sf_dir: str, fmt: str = "parquet") -> DataFrame:
    """Load the extracts of ``sf_dir`` into a fresh bronze layer; returns the audit, failures included."""
    return audit_frame(spark, load_bronze(_new_warehouse(spark), RawSources(sf_dir, fmt)))


def bronze_profile(spark: SparkSession, sf_dir: str, fmt: str = "csv") -> DataFrame:
    """Load the extracts of ``sf_dir`` into bronze and profile every column of what arrived. A failure raises."""
    warehouse = _new_warehouse(spark)
    require_ok(load_bronze(warehouse, RawSources(sf_dir, fmt)))
    return inventory.column_profile(bronze_tables(warehouse))


def silver_load(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF,
                loaded_at: datetime = DEFAULT_LOADED_AT, fmt: str = "parquet") -> DataFrame:
    """Load bronze, then rebuild silver from it; returns the silver audit. A bronze failure raises."""
    warehouse = _new_warehouse(spark)
    require_ok(load_bronze(warehouse, RawSources(sf_dir, fmt)))
    return audit_frame(spark, load_silver(warehouse, as_of, loaded_at))


def gold_build(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF,
               loaded_at: datetime = DEFAULT_LOADED_AT, fmt: str = "parquet") -> DataFrame:
    """Load bronze and silver, build and publish gold; one row per gold object. Any failure raises."""
    warehouse = _new_warehouse(spark)
    require_ok(load_bronze(warehouse, RawSources(sf_dir, fmt)))
    require_ok(load_silver(warehouse, as_of, loaded_at))
    return gold_frame(spark, require_ok(build_gold(warehouse, as_of)))


def warehouse_refresh(spark: SparkSession, sf_dir: str, as_of: date = DEFAULT_AS_OF,
                      loaded_at: datetime = DEFAULT_LOADED_AT, fmt: str = "parquet") -> DataFrame:
    """The whole refresh into a fresh warehouse: bronze, silver, gold, then the quality suite."""
    return refresh_warehouse(_new_warehouse(spark), RawSources(sf_dir, fmt), as_of, loaded_at)


def sales_quarantine(spark: SparkSession, sf_dir: str, loaded_at: datetime = DEFAULT_LOADED_AT) -> DataFrame:
    """Load the sound sales lines of ``sf_dir``; returns the others with the rules they break."""
    model = model_for(spark, sf_dir)
    return load_sound_sales(
        _new_warehouse(spark), model.bronze["crm_sales_details"], model.silver.products, model.silver.customers, loaded_at)


def incremental_silver_sales(spark: SparkSession, sf_dir: str, loaded_at: datetime = DEFAULT_LOADED_AT) -> DataFrame:
    """Clean the sales files that landed in ``sf_dir`` since the last call; returns the whole table."""
    landing = f"{sf_dir.rstrip('/')}/crm_sales_landing.parquet"
    return update_silver_sales(spark.read.parquet(landing), kept_folder(spark, landing, "sales-by-file"), loaded_at)


def _landing(spark: SparkSession, sf_dir: str) -> tuple[str, DataFrame]:
    path = f"{sf_dir.rstrip('/')}/crm_sales_landing.parquet"
    return path, spark.read.parquet(path)


def monthly_sales_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correct the monthly totals kept for ``sf_dir`` by the sales files that landed since the last call."""
    path, landing = _landing(spark, sf_dir)
    return update_monthly_sales(landing, kept_folder(spark, path, "monthly-sales"))


def month_close_restatement(spark: SparkSession, sf_dir: str, close_days: int = 45) -> DataFrame:
    return restated_months(_landing(spark, sf_dir)[1], close_days)


def customer_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish every version of every customer, and the undated rows apart; returns the versions."""
    return load_customer_history(_new_warehouse(spark), model_for(spark, sf_dir).bronze["crm_cust_info"])


# Orders and customers over time
def open_orders_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    return orders.open_orders_by_day(model_for(spark, sf_dir).silver.sales)


def order_value_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return orders.order_value_quantiles(model_for(spark, sf_dir).silver.sales)


def sales_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    g = _gold(spark, sf_dir)
    return cube(g.fact_sales, g.dim_customers, g.dim_products)


def purchase_sequences(spark: SparkSession, sf_dir: str, min_share: int = 20) -> DataFrame:
    silver = model_for(spark, sf_dir).silver
    return frequent_sequences(silver.sales, silver.customers, silver.products, min_share)


def customer_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store daily summaries of who ordered as ``gold.customer_reach_days``; returns rolling counts from them."""
    silver = model_for(spark, sf_dir).silver
    lines = lines_of_known_customers(silver.sales, silver.customers)
    warehouse = _new_warehouse(spark)
    warehouse.refresh_table(daily_reach(lines, "sls_order_dt", "sls_cust_id"), "gold", "customer_reach_days")
    span = lines.agg(F.min("sls_order_dt").alias("first"), F.max("sls_order_dt").alias("last")).where("first IS NOT NULL")
    return rolling_reach(warehouse.table("gold", "customer_reach_days"), span.select(F.explode(F.expr("sequence(first, last)")).alias("reach_day")))


def repurchase_score(spark: SparkSession, sf_dir: str, cutoff: date = date(2024, 7, 1), months: int = 6) -> DataFrame:
    """Train on orders before ``cutoff``, keep the model in the warehouse folder, and score all customers with it."""
    silver = model_for(spark, sf_dir).silver
    lines = lines_of_known_customers(silver.sales, silver.customers)
    model = train_repurchase(lines, kept_folder(spark, f"{sf_dir.rstrip('/')} {cutoff} {months}", "repurchase-model"), cutoff, months)
    return score_repurchase(lines, model, cutoff, months)


def _refreshed(spark: SparkSession, sf_dir: str) -> Warehouse:
    """A warehouse fully loaded from ``sf_dir``; any failure raises."""
    warehouse = _new_warehouse(spark)
    require_ok(load_bronze(warehouse, RawSources(sf_dir)))
    require_ok(load_silver(warehouse))
    require_ok(build_gold(warehouse))
    return warehouse


def table_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    return inventory.table_inventory(_refreshed(spark, sf_dir))


def column_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    return inventory.column_inventory(_refreshed(spark, sf_dir))


# Streaming
def silver_sales_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append what is new in the sales extract of ``sf_dir`` to its silver sales table; returns the table.

    Table and progress lie in one place per extract, so a second call adds only new files. An
    extract grows by new files in its folder; a single file that is replaced under its name
    is not read again.
    The table can be read by name as ``silver.sales_stream``.
    """
    extract, landing, pattern = _growing_extract(spark, sf_dir)
    folder = kept_folder(spark, extract, "stream")
    table = f"{folder}/crm_sales_details"
    start_silver_sales_stream(spark, landing, table, f"{folder}/progress", file_pattern=pattern).awaitTermination()
    Warehouse(spark, folder).publish("silver", "sales_stream", table)
    return spark.read.schema(schema("silver", "crm_sales_details")).parquet(table)


def _growing_extract(spark: SparkSession, sf_dir: str) -> tuple[str, str, str]:
    """The sales extract as a stream sees it: its path, the folder of its files and their names."""
    extract = RawSources(sf_dir).path("crm_sales_details")
    path = spark._jvm.org.apache.hadoop.fs.Path(extract)
    single = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isFile()
    return (extract, sf_dir, path.getName()) if single else (extract, extract, "*.parquet")


def live_monthly_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add what is new in the sales extract of ``sf_dir`` to its monthly totals, ``gold.live_monthly_sales``; returns them."""
    extract, landing, pattern = _growing_extract(spark, sf_dir)
    warehouse = Warehouse(spark, kept_folder(spark, extract, "live-months"))
    lines = spark.readStream.schema(schema("bronze", "crm_sales_details")).option("pathGlobFilter", pattern).parquet(landing)
    start_live_monthly_sales(lines, warehouse).awaitTermination()
    return warehouse.table("gold", "live_monthly_sales")

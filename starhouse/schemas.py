"""Declared table layouts of the three warehouse layers.

Every column is nullable and lower-case. Column order is part of each layout:
CSV extracts bind by position, and the profiling jobs report positions.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
}


def struct(columns: list[tuple[str, str]]) -> T.StructType:
    """A StructType of nullable fields from (name, type name) pairs."""
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in columns])


# Bronze: the raw extracts, unchanged.
BRONZE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "crm_cust_info": [
        ("cst_id", "bigint"),
        ("cst_key", "string"),
        ("cst_firstname", "string"),
        ("cst_lastname", "string"),
        ("cst_marital_status", "string"),
        ("cst_gndr", "string"),
        ("cst_create_date", "date"),
    ],
    "crm_prd_info": [
        ("prd_id", "bigint"),
        ("prd_key", "string"),
        ("prd_nm", "string"),
        ("prd_cost", "bigint"),
        ("prd_line", "string"),
        ("prd_start_dt", "timestamp_ntz"),
        ("prd_end_dt", "timestamp_ntz"),
    ],
    "crm_sales_details": [
        ("sls_ord_num", "string"),
        ("sls_prd_key", "string"),
        ("sls_cust_id", "bigint"),
        ("sls_order_dt", "bigint"),
        ("sls_ship_dt", "bigint"),
        ("sls_due_dt", "bigint"),
        ("sls_sales", "bigint"),
        ("sls_quantity", "bigint"),
        ("sls_price", "bigint"),
    ],
    "erp_loc_a101": [("cid", "string"), ("cntry", "string")],
    "erp_cust_az12": [("cid", "string"), ("bdate", "date"), ("gen", "string")],
    "erp_px_cat_g1v2": [
        ("id", "string"),
        ("cat", "string"),
        ("subcat", "string"),
        ("maintenance", "string"),
    ],
}

# The order in which the bronze load reads the extracts.
BRONZE_LOAD_ORDER = [
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_loc_a101",
    "erp_cust_az12",
    "erp_px_cat_g1v2",
]

# CSV file name of each extract when sources arrive as files.
SOURCE_FILES = {
    "crm_cust_info": "cust_info.csv",
    "crm_prd_info": "prd_info.csv",
    "crm_sales_details": "sales_details.csv",
    "erp_loc_a101": "loc_a101.csv",
    "erp_cust_az12": "cust_az12.csv",
    "erp_px_cat_g1v2": "px_cat_g1v2.csv",
}

_LOAD_TIME = ("dwh_create_date", "timestamp_ntz")

# Silver: cleaned tables, stamped with their load time.
SILVER_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "crm_cust_info": [
        ("cst_id", "bigint"),
        ("cst_key", "string"),
        ("cst_firstname", "string"),
        ("cst_lastname", "string"),
        ("cst_marital_status", "string"),
        ("cst_gndr", "string"),
        ("cst_create_date", "date"),
        _LOAD_TIME,
    ],
    "erp_px_cat_g1v2": [
        ("id", "string"),
        ("cat", "string"),
        ("subcat", "string"),
        ("maintenance", "string"),
        _LOAD_TIME,
    ],
    "crm_sales_details": [
        ("sls_ord_num", "string"),
        ("sls_prd_key", "string"),
        ("sls_cust_id", "bigint"),
        ("sls_order_dt", "date"),
        ("sls_ship_dt", "date"),
        ("sls_due_dt", "date"),
        ("sls_sales", "bigint"),
        ("sls_quantity", "bigint"),
        ("sls_price", "bigint"),
        _LOAD_TIME,
    ],
    "erp_cust_az12": [("cid", "string"), ("bdate", "date"), ("gen", "string"), _LOAD_TIME],
    "erp_loc_a101": [("cid", "string"), ("cntry", "string"), _LOAD_TIME],
    "crm_prd_info": [
        ("prd_id", "bigint"),
        ("cat_id", "string"),
        ("prd_key", "string"),
        ("prd_nm", "string"),
        ("prd_cost", "bigint"),
        ("prd_line", "string"),
        ("prd_start_dt", "date"),
        ("prd_end_dt", "date"),
        _LOAD_TIME,
    ],
}

# The order in which the silver load rebuilds its tables.
SILVER_LOAD_ORDER = [
    "crm_cust_info",
    "erp_px_cat_g1v2",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "crm_prd_info",
]

GOLD_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "dim_customers": [
        ("customer_key", "bigint"),
        ("customer_id", "bigint"),
        ("customer_number", "string"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("country", "string"),
        ("marital_status", "string"),
        ("gender", "string"),
        ("birthdate", "date"),
        ("create_date", "date"),
    ],
    "dim_products": [
        ("product_key", "bigint"),
        ("product_id", "bigint"),
        ("product_number", "string"),
        ("product_name", "string"),
        ("category_id", "string"),
        ("category", "string"),
        ("subcategory", "string"),
        ("maintenance", "string"),
        ("cost", "bigint"),
        ("product_line", "string"),
        ("start_date", "date"),
    ],
    "fact_sales": [
        ("order_number", "string"),
        ("product_key", "bigint"),
        ("customer_key", "bigint"),
        ("order_date", "date"),
        ("shipping_date", "date"),
        ("due_date", "date"),
        ("sales_amount", "bigint"),
        ("quantity", "bigint"),
        ("price", "bigint"),
    ],
    "report_customers": [
        ("customer_key", "bigint"),
        ("customer_number", "string"),
        ("customer_name", "string"),
        ("age", "bigint"),
        ("age_group", "string"),
        ("customer_segment", "string"),
        ("last_order_date", "date"),
        ("recency", "bigint"),
        ("total_orders", "bigint"),
        ("total_sales", "bigint"),
        ("total_quantity", "bigint"),
        ("total_products", "bigint"),
        ("lifespan", "bigint"),
        ("avg_order_value", "double"),
        ("avg_monthly_spend", "double"),
    ],
    "report_products": [
        ("product_key", "bigint"),
        ("product_name", "string"),
        ("category", "string"),
        ("subcategory", "string"),
        ("product_segment", "string"),
        ("last_sale_date", "date"),
        ("recency", "bigint"),
        ("total_orders", "bigint"),
        ("total_sales", "bigint"),
        ("total_quantity", "bigint"),
        ("total_customers", "bigint"),
        ("lifespan", "bigint"),
        ("avg_order_revenue", "double"),
        ("avg_monthly_orders", "double"),
        ("avg_monthly_sales", "double"),
    ],
}

GOLD_OBJECT_TYPES = {
    "dim_customers": "dimension",
    "dim_products": "dimension",
    "fact_sales": "fact",
    "report_customers": "report",
    "report_products": "report",
}

# One-line descriptions carried by the published star objects.
GOLD_DESCRIPTIONS = {
    "dim_customers": "Customer dimension: CRM customers with ERP birthdate, gender and country.",
    "dim_products": "Product dimension: current product versions with their category data.",
    "fact_sales": "Sales fact at order-line grain, keyed by the dimensions' surrogate keys.",
}

LAYER_COLUMNS = {"bronze": BRONZE_COLUMNS, "silver": SILVER_COLUMNS, "gold": GOLD_COLUMNS}


def schema(layer: str, name: str) -> T.StructType:
    """Declared schema of a table."""
    return struct(LAYER_COLUMNS[layer][name])


def column_names(layer: str, name: str) -> list[str]:
    return [c for c, _ in LAYER_COLUMNS[layer][name]]

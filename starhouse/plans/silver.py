"""Bronze to silver: the six cleaning transforms.

Each function takes the raw DataFrame of one extract and returns the silver
rows under the declared silver layout, stamped with ``loaded_at``. Only
customers (latest row per id) and products (validity per key) shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.text import strip_spaces
from starhouse.operators.cleanse import (
    decode_codes,
    dedup_latest,
    derive_validity,
    fill_defaults,
    normalize_key,
    normalize_text,
    null_future_dates,
    parse_int_dates,
    repair_amounts,
    split_key,
    with_load_time,
)
from starhouse.schemas import SILVER_LOAD_ORDER, column_names

DEFAULT_AS_OF = date(2025, 7, 1)
DEFAULT_LOADED_AT = datetime(2025, 7, 1, 0, 0, 0)

# Code tables of the source systems: code (trimmed, upper-cased) -> label.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
CRM_GENDER = {"F": "Female", "M": "Male"}
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
COUNTRY_CODES = {"US": "United States", "USA": "United States", "DE": "Germany"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}


def _layout(df: DataFrame, name: str, loaded_at: datetime, keep: Sequence[str] = ()) -> DataFrame:
    return with_load_time(df, loaded_at).select(*keep, *column_names("silver", name))


def clean_customers(raw: DataFrame) -> DataFrame:
    """Names trimmed and codes decoded, row by row.

    ``cst_key`` is kept as sent, spaces included, because it is the join key.
    """
    named = normalize_text(raw, ["cst_firstname", "cst_lastname"])
    return decode_codes(decode_codes(named, "cst_marital_status", MARITAL_STATUS), "cst_gndr", CRM_GENDER)


def silver_customers(raw: DataFrame, loaded_at: datetime = DEFAULT_LOADED_AT) -> DataFrame:
    """Latest row per ``cst_id`` (an undated row counts as newest), cleaned by :func:`clean_customers`."""
    latest = dedup_latest(raw, ["cst_id"], "cst_create_date", undated_wins=True)
    return _layout(clean_customers(latest), "crm_cust_info", loaded_at)


def silver_categories(raw: DataFrame, loaded_at: datetime = DEFAULT_LOADED_AT) -> DataFrame:
    """Category, subcategory and maintenance flag trimmed and upper-cased; ``id`` unchanged."""
    return _layout(normalize_text(raw, ["cat", "subcat", "maintenance"], upper=True), "erp_px_cat_g1v2", loaded_at)


def silver_sales(raw: DataFrame, loaded_at: datetime = DEFAULT_LOADED_AT, keep: Sequence[str] = ()) -> DataFrame:
    """Dates parsed (order date guarded) and amounts repaired; no line is dropped.

    This is a single projection, so it also runs unchanged on a streaming
    DataFrame. Columns named in ``keep`` come first, unchanged.
    """
    dated = parse_int_dates(parse_int_dates(raw, ["sls_order_dt"], guard=True), ["sls_ship_dt", "sls_due_dt"])
    repaired = repair_amounts(dated, "sls_sales", "sls_quantity", "sls_price")
    return _layout(repaired, "crm_sales_details", loaded_at, keep)


def silver_demographics(
    raw: DataFrame, as_of: date = DEFAULT_AS_OF, loaded_at: datetime = DEFAULT_LOADED_AT
) -> DataFrame:
    """``NAS`` prefix stripped, future birthdates NULL, gender spellings mapped; no dedup."""
    born = null_future_dates(normalize_key(raw, "cid", prefix="NAS"), "bdate", as_of)
    return _layout(decode_codes(born, "gen", ERP_GENDER, "n/a"), "erp_cust_az12", loaded_at)


def silver_locations(raw: DataFrame, loaded_at: datetime = DEFAULT_LOADED_AT) -> DataFrame:
    """Dashes removed from ids; country codes spelled out, blanks 'n/a', other names trimmed."""
    named = F.coalesce(F.nullif(strip_spaces(F.col("cntry")), F.lit("")), F.lit("n/a"))
    located = decode_codes(normalize_key(raw, "cid", remove="-"), "cntry", COUNTRY_CODES, named)
    return _layout(located, "erp_loc_a101", loaded_at)


def silver_products(raw: DataFrame, loaded_at: datetime = DEFAULT_LOADED_AT) -> DataFrame:
    """Key split into category id and product number; cost filled; line decoded; validity derived.

    Validity is computed per raw, unsplit key before the split, ordered by the
    raw start (then ``prd_id`` for equal starts). The source's end date is discarded.
    """
    versions = derive_validity(raw, ["prd_key"], "prd_start_dt", "prd_end_dt", ["prd_id"])
    split = split_key(fill_defaults(versions, {"prd_cost": 0}), "prd_key")
    dated = split.withColumn("prd_start_dt", F.col("prd_start_dt").cast("date"))
    return _layout(decode_codes(dated, "prd_line", PRODUCT_LINES, "n/a"), "crm_prd_info", loaded_at)


class SilverTables:
    """The six silver DataFrames of one load, each built when it is first asked for."""

    def __init__(self, table: Callable[[str], DataFrame]):
        self.table = table

    @classmethod
    def from_raw(
        cls,
        raw: Mapping[str, DataFrame],
        as_of: date = DEFAULT_AS_OF,
        loaded_at: datetime = DEFAULT_LOADED_AT,
    ) -> "SilverTables":
        clean = {
            "crm_cust_info": lambda df: silver_customers(df, loaded_at),
            "erp_px_cat_g1v2": lambda df: silver_categories(df, loaded_at),
            "crm_sales_details": lambda df: silver_sales(df, loaded_at),
            "erp_cust_az12": lambda df: silver_demographics(df, as_of, loaded_at),
            "erp_loc_a101": lambda df: silver_locations(df, loaded_at),
            "crm_prd_info": lambda df: silver_products(df, loaded_at),
        }
        return cls(lambda name: clean[name](raw[name]))

    def by_table(self) -> dict[str, DataFrame]:
        """Silver DataFrames under their table names, in load order."""
        return {name: self.table(name) for name in SILVER_LOAD_ORDER}

    @property
    def customers(self) -> DataFrame:
        return self.table("crm_cust_info")

    @property
    def categories(self) -> DataFrame:
        return self.table("erp_px_cat_g1v2")

    @property
    def sales(self) -> DataFrame:
        return self.table("crm_sales_details")

    @property
    def demographics(self) -> DataFrame:
        return self.table("erp_cust_az12")

    @property
    def locations(self) -> DataFrame:
        return self.table("erp_loc_a101")

    @property
    def products(self) -> DataFrame:
        return self.table("crm_prd_info")

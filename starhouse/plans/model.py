"""One warehouse snapshot over a folder of raw extracts, built table by table on demand.

Bronze is the typed extracts, silver their cleaned form, and gold the star
schema and both reports. A table is built when a query first asks for it, from
the tables it needs and no others, written to the session's shared folder and
read back, so every query sees the same surrogate keys (keys are only stable
within one snapshot) and none repeats the build.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from starhouse.plans.gold import GoldTables, dim_customers, dim_products, fact_sales
from starhouse.plans.reports import report_customers, report_products
from starhouse.plans.silver import DEFAULT_AS_OF, DEFAULT_LOADED_AT, SilverTables
from starhouse.session import new_folder
from starhouse.sources.readers import RawSources


class WarehouseLayers:
    """DataFrames of every layer of one snapshot, fetched on demand; reports use ``as_of``."""

    def __init__(self, bronze: Mapping[str, DataFrame], silver: SilverTables,
                 gold_table: Callable[[str], DataFrame], as_of: date = DEFAULT_AS_OF):
        self.bronze, self.silver, self.gold, self.as_of = bronze, silver, GoldTables(gold_table), as_of

    @property
    def report_customers(self) -> DataFrame:
        return self.gold.table("report_customers")

    @property
    def report_products(self) -> DataFrame:
        return self.gold.table("report_products")


class RawTables(dict):
    """Typed extracts by name, opened when first asked for."""

    def __init__(self, spark: SparkSession, sources: RawSources):
        super().__init__()
        self.spark, self.sources = spark, sources

    def __missing__(self, name: str) -> DataFrame:
        self[name] = table = self.sources.read(self.spark, name)
        return table


class SalesModel:
    """The layers over one set of raw extracts."""

    def __init__(self, spark: SparkSession, sources: RawSources,
                 as_of: date = DEFAULT_AS_OF, loaded_at: datetime = DEFAULT_LOADED_AT):
        self.spark, self.as_of = spark, as_of
        self.bronze = RawTables(spark, sources)
        cleaned = SilverTables.from_raw(self.bronze, as_of, loaded_at)
        self.silver = SilverTables(lambda name: self._written(f"silver-{name}", lambda: cleaned.table(name)))
        self.gold = GoldTables(lambda name: self._written(f"gold-{name}", lambda: self._build_gold(name)))
        self._tables: dict[str, DataFrame] = {}
        self._lock = threading.RLock()

    def _written(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The table, written once. A failed attempt leaves nothing behind that a second one would meet."""
        with self._lock:
            if name not in self._tables:
                path = new_folder(self.spark, name)
                build().write.option("compression", "zstd").parquet(path)
                self._tables[name] = self.spark.read.parquet(path)
            return self._tables[name]

    def _build_gold(self, name: str) -> DataFrame:
        silver, gold = self.silver, self.gold
        if name == "dim_customers":
            return dim_customers(silver.customers, silver.demographics, silver.locations)
        if name == "dim_products":
            return dim_products(silver.products, silver.categories)
        if name == "fact_sales":
            return fact_sales(silver.sales, gold.dim_products, gold.dim_customers)
        if name == "report_customers":
            return report_customers(gold.fact_sales, gold.dim_customers, self.as_of)
        if name == "report_products":
            return report_products(gold.fact_sales, gold.dim_products, self.as_of)
        raise KeyError(name)

    def layers(self) -> WarehouseLayers:
        return WarehouseLayers(self.bronze, self.silver, self.gold.table, self.as_of)


_MODELS: dict[tuple, SalesModel] = {}
_LOCK = threading.Lock()


def model_for(
    spark: SparkSession,
    directory: str,
    as_of: date = DEFAULT_AS_OF,
    loaded_at: datetime = DEFAULT_LOADED_AT,
    fmt: str = "parquet",
) -> SalesModel:
    """The session's model over the extracts in ``directory``, built on first use and after an extract changed."""
    sources = RawSources(directory.rstrip("/"), fmt)
    key = (id(spark), sources, sources.changed_at(spark), as_of, loaded_at)
    with _LOCK:
        model = _MODELS.get(key)
        if model is None:
            model = SalesModel(spark, sources, as_of, loaded_at)
            _MODELS[key] = model
        return model

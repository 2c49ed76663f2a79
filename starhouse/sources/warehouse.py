"""A warehouse of three layers, each a catalog database of Parquet tables.

``refresh_table`` replaces a table's contents without a window in which a
failed load leaves it empty: the new rows go to a fresh folder first, and the
catalog entry is switched to that folder only after the write succeeded. A
table whose columns change is published under a second name first and then takes
the place of the old one, which comes back if that fails.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAYERS = ("bronze", "silver", "gold")


@dataclass
class Warehouse:
    """Tables of the bronze, silver and gold layers under one root folder.

    ``databases`` maps each layer to the catalog database that publishes it.
    """

    spark: SparkSession
    root: str
    databases: dict[str, str] = field(
        default_factory=lambda: {layer: layer for layer in LAYERS}
    )
    _published: dict[tuple[str, str], str] = field(default_factory=dict, repr=False)
    _databases_ready: set[str] = field(default_factory=set, repr=False)

    def qualified(self, layer: str, name: str) -> str:
        return f"{self.databases[layer]}.{name}"

    def _ensure_database(self, layer: str) -> None:
        if layer not in self._databases_ready:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.databases[layer]}")
            self._databases_ready.add(layer)

    def refresh_table(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        table_schema: T.StructType | None = None,
        comment: str | None = None,
    ) -> int:
        """Replace ``layer.name`` with the rows of ``df``; returns the rows written.

        With ``table_schema`` the columns are matched by name and cast to the
        declared types first. Rows are counted while they are written.
        """
        if table_schema is not None:
            df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in table_schema.fields])
        path = f"{self.root.rstrip('/')}/{layer}/{name}/load-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
        observation = Observation(f"rows_{layer}_{name}_{uuid.uuid4().hex[:6]}")
        df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        rows = int(observation.get["rows"])
        self.publish(layer, name, path, comment, df.schema)
        self._published[(layer, name)] = path
        return rows

    def publish(
        self,
        layer: str,
        name: str,
        path: str,
        comment: str | None = None,
        written: T.StructType | None = None,
    ) -> None:
        """Point the catalog table ``layer.name`` at the Parquet folder ``path``.

        ``written`` is the schema of the files at ``path`` when the caller knows it.
        """
        self._ensure_database(layer)
        qualified = self.qualified(layer, name)
        if self.spark.catalog.tableExists(qualified):
            current = self.spark.table(qualified).schema
            if written is None:
                written = self.spark.read.parquet(path).schema
            if [(f.name, f.dataType) for f in current] == [(f.name, f.dataType) for f in written]:
                self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION {_sql_string(path)}")
                self.spark.sql(f"REFRESH TABLE {qualified}")
                if comment is not None:
                    self.spark.sql(
                        f"ALTER TABLE {qualified} SET TBLPROPERTIES ('comment' = {_sql_string(comment)})"
                    )
                return
            self._replace(qualified, path, comment)
        else:
            self._create(qualified, path, comment)

    def _create(self, qualified: str, path: str, comment: str | None) -> None:
        clause = f" COMMENT {_sql_string(comment)}" if comment is not None else ""
        self.spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION {_sql_string(path)}{clause}")

    def _replace(self, qualified: str, path: str, comment: str | None) -> None:
        """Swap in a table of other columns; any failure leaves the old table under its name."""
        run = uuid.uuid4().hex[:8]
        new, old = f"{qualified}_new_{run}", f"{qualified}_old_{run}"
        self._create(new, path, comment)
        self.spark.sql(f"ALTER TABLE {qualified} RENAME TO {old}")
        try:
            self.spark.sql(f"ALTER TABLE {new} RENAME TO {qualified}")
        except Exception:
            self.spark.sql(f"ALTER TABLE {old} RENAME TO {qualified}")
            raise
        # The tables are external: only the catalog entry goes, its files stay.
        self.spark.sql(f"DROP TABLE {old}")

    def table(self, layer: str, name: str) -> DataFrame:
        """The table as this warehouse last wrote it, in this session or an earlier one."""
        path = self._published.get((layer, name)) or self._catalog_path(layer, name)
        if path is None:
            raise LookupError(f"{self.qualified(layer, name)} has not been written to {self.root}")
        return self.spark.read.parquet(path)

    def _catalog_path(self, layer: str, name: str) -> str | None:
        """Where the catalog's table lies, if it is under this warehouse's root."""
        qualified = self.qualified(layer, name)
        if not self.spark.catalog.tableExists(qualified):
            return None
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where("col_name = 'Location'").first()
        folder = self.root.split(":", 1)[-1].strip("/") + "/"
        return described.data_type if described and folder in described.data_type else None

    def has_table(self, layer: str, name: str) -> bool:
        return (layer, name) in self._published or self._catalog_path(layer, name) is not None

    def row_count(self, layer: str, name: str) -> int:
        return self.table(layer, name).count()


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

"""Typed reads of the six raw extracts.

Extracts arrive as CSV files with a header row (columns bind by position) or as
Parquet tables (columns bind by name). Either way the declared raw schema is
enforced: a value that does not fit its column's type fails the read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.schemas import BRONZE_LOAD_ORDER, SOURCE_FILES, schema


# Spark replaces unquoted empty fields by this before it turns them into NULL: a private-use character, which no extract holds.
_NO_VALUE = "\ue000"


def read_source(spark: SparkSession, path: str, table_schema: T.StructType) -> DataFrame:
    """Positional CSV scan with one header row.

    Fields may be quoted with ``"``; a doubled quote inside a quoted field is a
    literal quote. An unquoted empty field is NULL and a quoted empty field is
    ''. Text may hold line breaks, so each file is read by one task; large
    extracts should come as folders of files. A malformed row or a value of the
    wrong type fails the read.
    """
    return (
        spark.read.schema(table_schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NO_VALUE)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_source(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write CSV files that :func:`read_source` reads back value for value.

    A file holds at most ``rows_per_file`` rows, so a large extract becomes many
    files, each read by a task of its own.
    """
    (
        df.write.option("header", True)
        .option("maxRecordsPerFile", rows_per_file)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def conform(df: DataFrame, table_schema: T.StructType, label: str = "table") -> DataFrame:
    """Select the declared columns by name, in declared order and types.

    A missing column fails at once. A column stored with another type is cast, and
    any value that the cast loses or changes, such as 1.5 for a bigint or a time
    of day for a date, raises when the data is read.
    """
    present = {f.name.lower(): f for f in df.schema.fields}
    out = []
    for field in table_schema.fields:
        source = present.get(field.name.lower())
        if source is None:
            raise ValueError(f"{label}: missing column {field.name}")
        c = F.col(source.name)
        if source.dataType != field.dataType:
            cast = c.try_cast(field.dataType)
            lost = cast.isNull()
            if not isinstance(source.dataType, T.StringType):
                lost = lost | (cast.try_cast(source.dataType) != c)
            c = F.when(
                c.isNotNull() & lost,
                F.raise_error(
                    F.concat(
                        F.lit(f"{label}.{field.name}: value does not fit "
                              f"{field.dataType.simpleString()}: "),
                        c.cast("string"),
                    )
                ).cast(field.dataType),
            ).otherwise(cast)
        out.append(c.alias(field.name))
    return df.select(out)


def read_extract(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw extract under its declared bronze schema."""
    table_schema = schema("bronze", name)
    if fmt == "csv":
        return read_source(spark, path, table_schema)
    if fmt == "parquet":
        return conform(spark.read.parquet(path), table_schema, label=name)
    raise ValueError(f"unsupported source format {fmt!r}")


@dataclass(frozen=True)
class RawSources:
    """Location of the six raw extracts: ``<directory>/<table>.parquet`` or the CSV file names."""

    directory: str
    fmt: str = "parquet"

    def path(self, name: str) -> str:
        base = self.directory.rstrip("/")
        if self.fmt == "csv":
            return f"{base}/{SOURCE_FILES[name]}"
        return f"{base}/{name}.{self.fmt}"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return read_extract(spark, self.path(name), name, self.fmt)

    def changed_at(self, spark: SparkSession) -> tuple:
        """When each extract last changed, None for those that are absent."""
        times = []
        for name in BRONZE_LOAD_ORDER:
            path = spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
            files = path.getFileSystem(spark._jsc.hadoopConfiguration())
            times.append(files.getFileStatus(path).getModificationTime() if files.exists(path) else None)
        return tuple(times)

    def read_all(self, spark: SparkSession) -> dict[str, DataFrame]:
        return {name: self.read(spark, name) for name in BRONZE_LOAD_ORDER}

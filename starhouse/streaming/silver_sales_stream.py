"""Continuous ingestion of sales lines into the silver sales table.

New extract files landing in a folder are read as a stream, cleaned with the
same projection as the batch silver load (it needs no state, so every line
is cleaned on its own), and appended to a Parquet table. The file sink and
the checkpoint together make the ingestion exactly-once: a query stopped at
any point and restarted with the same checkpoint neither loses nor repeats a
line, and readers of the table only see committed files.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from starhouse.plans.silver import DEFAULT_LOADED_AT, silver_sales
from starhouse.schemas import schema


def start_silver_sales_stream(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint_path: str,
    file_pattern: str = "*.parquet",
    loaded_at: datetime = DEFAULT_LOADED_AT,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start appending cleaned sales lines from ``landing_dir`` to the table at ``table_path``.

    ``available_now`` processes everything present and stops; otherwise the
    query runs until stopped, triggering every ``processing_time``. Progress
    lives in ``checkpoint_path``; reuse it to resume after a stop.
    """
    reader = spark.readStream.schema(schema("bronze", "crm_sales_details")).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    cleaned = silver_sales(reader.parquet(landing_dir), loaded_at)
    writer = (
        cleaned.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(table_path)

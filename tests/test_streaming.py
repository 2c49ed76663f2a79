"""The streaming silver sales ingest is exactly-once across stops and restarts."""

from __future__ import annotations

import tempfile

from compare import differences
from starhouse.plans.silver import silver_sales
from starhouse.schemas import schema
from starhouse.sources.readers import read_extract
from starhouse.streaming import start_silver_sales_stream


def test_restart_neither_loses_nor_repeats_lines(spark, data_dir):
    raw = read_extract(spark, f"{data_dir}/odd/crm_sales_details.parquet", "crm_sales_details")
    landing = tempfile.mkdtemp(prefix="landing-")
    table = tempfile.mkdtemp(prefix="table-") + "/silver_sales"
    checkpoint = tempfile.mkdtemp(prefix="ckpt-")
    # The extract arrives as four files; the stream is stopped after the first two.
    parts = raw.randomSplit([1.0, 1.0, 1.0, 1.0], seed=5)
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(f"{landing}/batch={i}")
    first = start_silver_sales_stream(spark, landing, table, checkpoint, file_pattern="*.parquet",
                                      max_files_per_trigger=1)
    first.awaitTermination()
    for i, part in enumerate(parts[2:], start=2):
        part.coalesce(1).write.parquet(f"{landing}/batch={i}")
    again = start_silver_sales_stream(spark, landing, table, checkpoint, file_pattern="*.parquet")
    again.awaitTermination()
    again_twice = start_silver_sales_stream(spark, landing, table, checkpoint, file_pattern="*.parquet")
    again_twice.awaitTermination()
    stored = spark.read.schema(schema("silver", "crm_sales_details")).parquet(table)
    assert not differences(stored.collect(), silver_sales(raw).collect())

"""Where jobs keep intermediate and published data.

Intermediate data lies under the shared folder the cluster names in
``spark.checkpoint.dir``, so it survives the loss of any executor, and may be
cleared once no job runs. A session in local mode that names no folder gets a
fresh one on the local disk, which is shared by all of its executor threads; a
cluster session must name one. Published tables, stored summaries and the progress of
incremental jobs lie under ``spark.sql.warehouse.dir`` and stay.
"""

from __future__ import annotations

import hashlib
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_LOCK = threading.Lock()


def _checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        folder = spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        folder = None
    return folder or spark.conf.get("spark.checkpoint.dir", None)


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder (see the module docstring)."""
    with _LOCK:
        folder = _checkpoint_dir(spark)
        if not folder:
            if not spark.sparkContext.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder every executor can reach "
                    "(HDFS, object storage or a shared mount) before running warehouse jobs"
                )
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starhouse-"))
            folder = _checkpoint_dir(spark)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, kind: str) -> str:
    """A fresh, unique folder path under the shared folder (not yet created)."""
    return f"{shared_folder(spark)}/starhouse/{kind}-{uuid.uuid4().hex[:12]}"


def warehouse_folder(spark: SparkSession) -> str:
    """The folder of everything that outlives a job."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/starhouse"


def kept_folder(spark: SparkSession, source: str, kind: str) -> str:
    """The lasting folder that always belongs to the data at ``source``."""
    return f"{warehouse_folder(spark)}/{kind}-{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def staged(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: cuts lineage and survives lost executors."""
    folder = new_folder(df.sparkSession, kind)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A :func:`staged` whose tables are removed after the block, so nothing that is read later may need them."""
    made = []

    def written(df: DataFrame, kind: str) -> DataFrame:
        made.append(folder := new_folder(spark, kind))
        df.write.option("compression", "zstd").parquet(folder)
        return spark.read.schema(df.schema).parquet(folder)

    try:
        yield written
    finally:
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

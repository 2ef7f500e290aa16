"""Tables that a job writes only to read them back.

Writing cuts the lineage: a lost executor then costs a re-read, not a re-run.
The tables lie in the folder that the session names in ``spark.checkpoint.dir``,
which all machines of a cluster share, and go when the application ends.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path for one table or folder of files; removed when the application ends."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = tempfile.gettempdir()
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(place)
    return path


def stage(df: DataFrame, name: str, rows_together: int | None = None) -> DataFrame:
    """``df`` written as Parquet to shared scratch storage and read back.

    Writers and readers hold a whole row group in memory. Give ``rows_together``,
    the most rows of a group, where single rows are megabytes large.
    """
    path = scratch_path(df.sparkSession, name)
    writer = df.write.option("compression", "zstd")
    if rows_together:
        writer = writer.option("parquet.block.row.count.limit", rows_together)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within this block, each query's shuffle files are deleted when the query ends, not when the application does."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)

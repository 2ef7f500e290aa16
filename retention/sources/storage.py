"""Where jobs keep their stored tables, saved models and lineage cuts.

Stored outputs live under the session's ``spark.sql.warehouse.dir``; lineage
cuts (tables written only to be read back) go under ``spark.checkpoint.dir``
when the cluster names one. Both are shared storage on a cluster, so written
tables survive the loss of any executor. Each input folder gets its own
sub-folder, keyed by a digest of its path, so runs over different inputs never
overwrite each other.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

_ROOT = "retention"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def input_tag(data_dir: str) -> str:
    """Short, stable folder name for an input folder."""
    clean = data_dir.rstrip("/")
    base = clean.rsplit("/", 1)[-1].replace(".", "_") or "data"
    return f"{base}-{hashlib.sha1(clean.encode()).hexdigest()[:10]}"


def warehouse_root(spark: SparkSession) -> str:
    return (_conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse").rstrip("/")


def staging_root(spark: SparkSession) -> str:
    root = _conf(spark, "spark.checkpoint.dir")
    return root.rstrip("/") if root else warehouse_root(spark) + "/_staging"


def table_location(spark: SparkSession, data_dir: str, name: str) -> str:
    """Location of the stored output table ``name`` computed from ``data_dir``."""
    return f"{warehouse_root(spark)}/{_ROOT}/{input_tag(data_dir)}/{name}"


def _file_system(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    fs, place = _file_system(spark, path)
    return fs.exists(place)


def state_key(spark: SparkSession, data_dir: str, tables: list[str], *settings) -> str:
    """Short digest of the input files' names, sizes and modification times and of the settings."""
    digest = hashlib.sha1(repr(settings).encode())
    for name in tables:
        fs, place = _file_system(spark, f"{data_dir.rstrip('/')}/{name}.parquet")
        files, found = fs.listFiles(place, True), []
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
        digest.update("\n".join(sorted(found)).encode())
    return digest.hexdigest()[:16]


def new_version(location: str, key: str) -> str:
    """A folder of its own for one result; readers of earlier versions are not disturbed."""
    return f"{location}/{key}-{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, version: str) -> str:
    """Mark a version as finished; only then does `finished_version` find it."""
    fs, place = _file_system(spark, f"{version}/_finished")
    fs.create(place).close()
    return version


def finished_version(spark: SparkSession, location: str, key: str) -> str | None:
    """The latest finished version of a result for exactly this input and these settings."""
    fs, pattern = _file_system(spark, f"{location}/{key}-*/_finished")
    found = fs.globStatus(pattern) or []
    return max(((f.getModificationTime(), f.getPath().getParent().toString()) for f in found), default=(0, None))[1]


def switch_to(spark: SparkSession, location: str, name: str, version: str) -> None:
    """Make ``version``, a folder under ``location``, the one that readers of ``name`` use from now on.

    The switch is the creation of one empty file whose name says all, so readers
    see either the old version or the new one, and never neither.
    """
    fs, place = _file_system(spark, f"{location}/{name}")
    made = [int(f.getPath().getName().partition("-")[0]) for f in (fs.listStatus(place) if fs.exists(place) else [])]
    _, mark = _file_system(spark, f"{location}/{name}/{max(made, default=0) + 1:010d}-{version.rstrip('/').rsplit('/', 1)[-1]}")
    fs.create(mark, False).close()


def current_version(spark: SparkSession, location: str, name: str) -> str | None:
    """The version under ``location`` that ``name`` was last switched to."""
    fs, place = _file_system(spark, f"{location}/{name}")
    marks = [f.getPath().getName() for f in (fs.listStatus(place) if fs.exists(place) else [])]
    return f"{location}/{max(marks).partition('-')[2]}" if marks else None


def staging_location(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{staging_root(spark)}/{_ROOT}/{input_tag(data_dir)}/{name}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the table read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Cut lineage by writing ``df`` to shared staging storage and reading it back."""
    return write_table(df, staging_location(df.sparkSession, data_dir, name))

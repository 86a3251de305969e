"""Keyed stores kept as versioned Parquet snapshots.

A store is a folder of snapshots ``v=000001``, ``v=000002``, ... A load
reads the newest complete snapshot, merges, and writes the next one, so it
never overwrites the data it is reading and a failed load leaves the
previous snapshot current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.models import path_exists


def file_system(spark: SparkSession, path: str):
    """A Hadoop path and the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def snapshot_versions(spark: SparkSession, store_dir: str) -> list[int]:
    """Versions of complete snapshots, ascending."""
    hpath, fs = file_system(spark, store_dir)
    if not fs.exists(hpath):
        return []
    versions = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            if path_exists(spark, f"{store_dir.rstrip('/')}/{name}/_SUCCESS"):
                versions.append(int(name[2:]))
    return sorted(versions)


def snapshot_path(store_dir: str, version: int) -> str:
    return f"{store_dir.rstrip('/')}/v={version:06d}"


def read_current(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """The newest complete snapshot, or None for a store that does not exist yet."""
    versions = snapshot_versions(spark, store_dir)
    if not versions:
        return None
    return spark.read.parquet(snapshot_path(store_dir, versions[-1]))


def write_next(df: DataFrame, store_dir: str) -> str:
    """Write ``df`` as the next snapshot and return its path."""
    versions = snapshot_versions(df.sparkSession, store_dir)
    path = snapshot_path(store_dir, (versions[-1] + 1) if versions else 1)
    df.write.mode("errorifexists").parquet(path)
    return path


def ensure_store(spark: SparkSession, store_dir: str) -> None:
    """Create the store folder if it is absent."""
    hpath, fs = file_system(spark, store_dir)
    if not fs.exists(hpath):
        fs.mkdirs(hpath)


def with_order(df: DataFrame, fields: list[str], order) -> DataFrame:
    """Attach, per field, the order of the row that supplied it (null when the field is null)."""
    return df.select(
        *[c for c in df.columns if c not in fields],
        *[x for f in fields for x in (F.col(f), F.when(F.col(f).isNotNull(), order).alias(f"_{f}_at"))],
    )

"""Published parts of a stored table.

Writers put data into a folder of its own and then publish it by creating one empty marker file. Nothing that is
published ever changes, so a stop at any point leaves readers with what was published before.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

PUBLISHED = "_published"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as its object."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def published(spark: SparkSession, root: str) -> list[str]:
    """Names of the marker files under ``root``, newest first."""
    fs, folder = file_system(spark, f"{root}/{PUBLISHED}")
    return sorted((s.getPath().getName() for s in fs.listStatus(folder)), reverse=True) if fs.exists(folder) else []


def publish(spark: SparkSession, root: str, name: str) -> None:
    """Create a marker file; names sort by age. Publishing one again changes nothing."""
    fs, marker = file_system(spark, f"{root}/{PUBLISHED}/{name}")
    fs.createNewFile(marker)

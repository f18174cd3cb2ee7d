"""Removing intermediate tables that a running job wrote and no longer needs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the running job wrote itself and that nothing reads any more."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

"""Keeping intermediate tables, so that a lost executor does not repeat the work behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from enrichflow.session import new_work_dir


def kept(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back: columns compressed, lineage cut."""
    spark, folder = df.sparkSession, new_work_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)

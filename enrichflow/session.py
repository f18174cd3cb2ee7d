"""Where jobs keep their working files, and how they name what they create.

All working state (tables written by a job, streaming checkpoints, staged schemas) lives under
the shared folder the cluster names in ``spark.checkpoint.dir``. The setting is read from the
session; nothing here falls back to a machine-local folder.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, without a trailing slash.

    Raises if the session names none: a job must not guess a local path on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the shared folder if the context has no dir yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/rdd")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path under the shared root for one run of a job (not created yet)."""
    return f"{shared_root(spark)}/enrichflow/{safe_name(label)}-{uuid.uuid4().hex[:12]}"


def unique_table_name(label: str) -> str:
    """A table name that no other run uses, for tables a job creates for itself."""
    return f"ef_{safe_name(label)}_{uuid.uuid4().hex[:10]}"


def safe_name(label: str) -> str:
    return re.sub(r"[^0-9A-Za-z_]", "_", label).lower()

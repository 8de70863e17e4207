"""Shared working folders for jobs that write.

Jobs that land, stage or checkpoint data write below the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never a machine-local temporary
folder, so every executor and a restarted driver see the same files. Each run
takes a fresh sub-folder, so runs never step on each other.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session; a new one in local mode without it."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local["):
        root = tempfile.mkdtemp(prefix="reelstat-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job output"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/reelstat/{job}/{uuid.uuid4().hex}"

"""Session-level helpers: shared scratch folders for written intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    In local mode with the setting unset, a fresh local folder is created and
    made the checkpoint folder, so tests and laptops work; on a cluster the
    setting is required, because executors cannot see one machine's
    temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="scrubline-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_work_path(spark: SparkSession, label: str) -> str:
    """A path under the shared folder that no earlier run used (it is not created)."""
    return f"{shared_dir(spark)}/scrubline/{label}-{uuid.uuid4().hex}"

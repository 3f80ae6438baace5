"""Scratch space on shared storage, so intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not _is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="driftmark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def results_folder(spark: SparkSession) -> str:
    """Return the default output directory: the warehouse on a cluster, or a new temporary directory in local mode.

    Results are stored outside `shared_folder`, so that directory can be cleaned up without losing them.
    """
    if not _is_local(spark):
        return unquote(spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
    return tempfile.mkdtemp(prefix="driftmark-results-")


def unique_name(purpose: str) -> str:
    """Generate a schema or directory name that is unique across runs."""
    return f"driftmark_{purpose}_{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage to avoid recomputation."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"

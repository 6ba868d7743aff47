"""Where jobs write: fresh run folders under the cluster's shared checkpoint folder.

The folder comes from the session (``spark.checkpoint.dir`` or the
SparkContext's checkpoint directory), so every executor sees the same
files. Each run takes a new, uniquely named folder and never deletes
anything it did not create.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORKSPACE_ROOT = "clicklens"


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    A cluster must name one (``spark.checkpoint.dir``). Only a local-mode
    session, where driver and executors share one machine, gets a fresh
    scratch folder when it names none.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "No shared folder configured: set spark.checkpoint.dir to a location all executors can reach")
        base = tempfile.mkdtemp(prefix="clicklens-")
        spark.conf.set("spark.checkpoint.dir", base)
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write into the shared folder named by the session."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/{WORKSPACE_ROOT}/checkpoints")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job``."""
    return f"{shared_root(spark)}/{WORKSPACE_ROOT}/{job}-{uuid.uuid4().hex}"

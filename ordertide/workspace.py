"""Where jobs keep the files they produce: sinks, state and materialised batches.

Jobs write under the cluster's shared checkpoint folder (``spark.checkpoint.dir``,
or the folder given to ``SparkContext.setCheckpointDir``), never under a
machine-local temporary folder.  Every run takes a fresh sub-folder, so
nothing a run writes is ever removed or overwritten by another run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError(
            "No shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/ordertide/{job}-{uuid.uuid4().hex}"

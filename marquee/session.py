"""Locating the shared working folder of a job.

Jobs that write (the warehouse, streaming state, lineage cuts) put their files under the
folder the cluster names in ``spark.checkpoint.dir``. Every run takes a fresh, uniquely
named sub-folder so concurrent runs never collide and nothing is ever cleared.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Raises when it is unset: a job must never fall back to a machine-local folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder path under the shared root, unique to this call."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"

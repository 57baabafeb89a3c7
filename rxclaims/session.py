"""Session helpers: where jobs put intermediate and output folders.

Jobs that must write before they can read back (CSV round trips, lineage cuts, streaming
checkpoints) put that data under the session's ``spark.checkpoint.dir``, which on a cluster
names a shared folder every executor can reach. Only a local session without that setting
gets a fresh temporary folder, so tests and notebooks work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for this session's job data, from ``spark.checkpoint.dir``.

    A local session without the setting gets a new temporary folder, recorded in the session
    so later calls agree. Any other session without it is an error: a machine-local folder is
    not visible to the executors of a cluster.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="rxclaims-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A path that does not exist yet, under the checkpoint root, for one job's output."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")

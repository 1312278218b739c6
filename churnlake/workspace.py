"""Where jobs keep their own outputs: a folder under the session's checkpoint directory.

On a cluster ``spark.checkpoint.dir`` names a shared folder (HDFS, S3, ...),
which every executor can reach and which survives executor loss. Jobs that
need scratch space (stream checkpoints, intermediate tables, model
registries) take an explicit path; :func:`job_root` derives a default one
from that setting.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    When neither ``spark.checkpoint.dir`` nor a SparkContext checkpoint
    directory is set, a local session (``local[...]``) gets a fresh folder of
    its own; any other master must be configured.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="churnlake-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def job_root(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/churnlake/{name}/{uuid.uuid4().hex}"

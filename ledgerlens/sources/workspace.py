"""Where jobs write: a shared folder named by the session.

On a cluster, ``spark.checkpoint.dir`` names a folder every executor can
reach. Jobs write their tables under it, each run in a folder of its own, so
reruns never collide and nothing is written to one machine's local disk. Only
a local session that names no such folder gets one of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder. A local session may have none and gets one; on a cluster that is an error."""
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-"))
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/ledgerlens/{job}/{uuid.uuid4().hex}"

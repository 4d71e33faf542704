"""Where jobs keep the tables, checkpoints and reports they write.

Everything written lands under the shared folder named by ``spark.checkpoint.dir``,
so that any executor and a restarted driver can reach it. Only a local session with
no such setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the cluster-shared folder for job output, from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by the cluster before running jobs that write"
        )
    root = tempfile.mkdtemp(prefix="tickerflow-")
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of the job ``name``."""
    return f"{shared_root(spark)}/tickerflow/{name}-{uuid.uuid4().hex[:12]}"

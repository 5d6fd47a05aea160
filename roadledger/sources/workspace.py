"""Where jobs keep the tables they write.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``
(the same folder ``DataFrame.checkpoint`` uses), so every executor can read
what another wrote and a lost executor loses nothing.  Only when the session
has no checkpoint folder at all (a local run or a test) is a private folder
created and set as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a private one only when unset."""
    sc = spark.sparkContext
    conf_dir = sc.getConf().get(_CONF, None)
    if conf_dir:
        return conf_dir
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError(f"set {_CONF} to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="roadledger-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's stored tables under the checkpoint folder."""
    return join(checkpoint_root(spark), "roadledger", *parts)


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for a single run (a new name every call)."""
    return job_dir(spark, *parts, uuid.uuid4().hex[:12])


def staged(df: DataFrame, job: str = "staged") -> DataFrame:
    """The same rows, written once below the session's checkpoint folder and read back.

    Cuts the lineage: later steps, retries and lost executors reread the files.
    The planner knows the size of the written table, so it broadcasts one only
    when that size is below the session's threshold.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join(base: str, *parts: str) -> str:
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)

"""Where jobs keep intermediate and run outputs.

Jobs that cut lineage or land run outputs use the shared folder that the cluster names in
``spark.checkpoint.dir`` (or that ``SparkContext.setCheckpointDir`` set). It must be visible to
every executor, so a lost executor never takes written data with it. Only in local mode, where
all executors are threads of one machine, is a fresh scratch folder used when none is set.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (also set as the checkpoint directory).

    Raises on a cluster when none is configured.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):  # local-cluster has executors of its own
            raise RuntimeError(
                "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
                "to a folder every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="tallyspark-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable; returns the shared folder."""
    return shared_dir(spark)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/tallyspark-runs/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder under the shared folder where ``job`` keeps what it lands from ``source``.

    It is the same on every run, so a rerun replaces what the last one wrote.
    """
    return f"{shared_dir(spark)}/tallyspark-jobs/{job}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"

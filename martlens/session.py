"""Session-level helpers: the shared work folder and lineage cuts.

Intermediate results that several jobs reread (scored rows, exported files,
stream checkpoints) go to the shared folder the cluster names in
``spark.checkpoint.dir``; nothing is written to a machine-local temp folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``).

    When the setting is missing and the whole application runs in one local
    process (``local`` master), a fresh temporary folder on this machine is
    used instead; on a cluster a missing setting is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="martlens-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder all executors share"
    )


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return "/".join([shared_dir(spark), "martlens", uuid.uuid4().hex, *parts])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return the stored copy.

    Used where a result is reread by several passes and recomputing it would
    repeat expensive work (Python scoring, wide joins). The copy is reliable:
    a lost executor does not force a recompute from the raw tables.
    """
    folder = shared_dir(df.sparkSession)
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        df.sparkSession.sparkContext.setCheckpointDir(folder)
    return df.checkpoint(eager=True)

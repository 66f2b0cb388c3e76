"""Lineage cuts that survive the loss of an executor.

A reliable checkpoint writes the data to the shared checkpoint directory the
cluster names in ``spark.checkpoint.dir``; cached or locally checkpointed
blocks would be lost with their executor.  The directory is read from the
session; when it is unset the caller must set one (tests do).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint directory; raises when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a shared directory before running this job")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint directory and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

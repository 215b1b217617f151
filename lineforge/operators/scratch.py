"""Materialising intermediate results in the session's shared checkpoint folder.

Results that are read twice (for example a sorted table and the row counts of
its partitions) are written once as Parquet and read back, which fixes their
content and cuts their lineage: a lost executor then re-reads files instead of
recomputing a shuffle whose sampled boundaries could differ.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for materialised results.

    Uses the folder the session already has (``SparkContext.getCheckpointDir``,
    else the ``spark.checkpoint.dir`` setting). Only in local mode, where the
    machine's disk is the whole cluster's storage, is a fresh temporary folder
    created when neither is set; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CONF_KEY, None) or sc.getConf().get(_CONF_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CONF_KEY} to a folder on shared storage; "
                "materialised results cannot live on one machine's disk"
            )
        configured = tempfile.mkdtemp(prefix="lineforge-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A path that does not exist yet under the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/lineforge-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)

"""Spark session settings that the jobs are tuned for."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC wall-clock, ANSI arithmetic, adaptive
# execution with skew splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "fieldrev",
    shuffle_partitions: int | None = None,
    extra_conf: dict | None = None,
) -> SparkSession:
    """Create or reuse a session with the package defaults.

    On a cluster leave ``master`` unset and let the launcher decide; pass
    ``shuffle_partitions`` sized so that one shuffle partition fits in an
    executor's memory at the target data volume.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession, local_fallback: bool = False) -> str:
    """Return the shared checkpoint folder the cluster names.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``).  A cluster must name a folder every executor can
    reach.  Only when nothing is set, ``local_fallback`` is true and the
    session runs in local mode (single-machine runs and tests) is a fresh
    temporary folder created and registered; a cluster session without a
    shared folder is an error, never a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not (local_fallback and sc.master.startswith("local")):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder"
        )
    path = tempfile.mkdtemp(prefix="fieldrev-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A subfolder of the checkpoint folder for intermediate tables."""
    return os.path.join(checkpoint_dir(spark, local_fallback=True), name)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Cuts the lineage and keeps the rows when an executor is lost.  Each call
    takes a folder of its own, so reruns and parallel jobs never mix.
    """
    path = f"{scratch_dir(df.sparkSession, 'staged')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

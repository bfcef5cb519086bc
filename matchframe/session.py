"""Spark session settings shared by jobs, tests and tools."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall-clock timestamps, adaptive query
# execution (partition coalescing and skew-join splitting at run time) and no
# web UI.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "matchframe",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's base settings.

    On a cluster leave ``master`` as None so the launcher decides, and size
    ``shuffle_partitions`` to the data (roughly input bytes / 128 MB).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    if master and master.startswith("local"):
        conf["spark.driver.memory"] = "16g"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the cluster.

    Iterative and very wide jobs cut their lineage there.  The folder comes
    from ``spark.checkpoint.dir``.  Only a single-machine session (master
    ``local``) without the setting gets a fresh folder of its own; on a
    cluster a missing setting is an error, because executors must share it.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():  # setting it again would nest another folder
        return sc.getCheckpointDir()
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage")
        path = tempfile.mkdtemp(prefix="matchframe-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", path)
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder of the checkpoint
    folder and return a DataFrame that reads it back.

    Later steps plan against a short lineage, a lost executor recomputes
    from the written table rather than from the sources, and reads of the
    table get column pruning and filter pushdown.  The plan runs once.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/tables/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def use_checkpoint_dir_if_unset(spark: SparkSession, path: str) -> str:
    """Set ``spark.checkpoint.dir`` to ``path`` only when the session has none.

    Meant for tests and single-machine runs; on a cluster the setting comes
    from the deployment.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    os.makedirs(path, exist_ok=True)
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path

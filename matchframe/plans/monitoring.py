"""Streaming job over the transition log."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from matchframe.session import checkpoint_dir
from matchframe.streaming import monitor as mon


def monitor_training_stream(spark: SparkSession, data_dir: str,
                            state_dir: str | None = None) -> DataFrame:
    """Read the transition log as a stream until it is drained and return
    the metrics of every finished episode, with one completion per run.

    With ``state_dir``, a folder on shared storage, the next call with the
    same folder reads only what the log gained in between.  Without it, the
    job starts anew in the checkpoint folder.
    """
    base = state_dir or f"{checkpoint_dir(spark)}/monitor/{uuid.uuid4().hex}"
    mon.run_monitor(spark, mon.source_of(data_dir), f"{base}/steps", f"{base}/progress")
    return mon.monitor_result(spark, f"{base}/steps")

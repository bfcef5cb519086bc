"""Training metrics from a stream of logged transitions.

A step may arrive at any time, repeatedly and in any order, and a late one
can change the metrics of every later episode of its run.  So the stream keeps
what never changes, the steps themselves, and the metrics are computed from
all steps kept so far whenever they are asked for.  The result therefore does
not depend on arrival order, micro-batches or restarts, and no step is ever
too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators import learning as lr
from matchframe.sources.tables import TRANSITIONS, nan_as_null, table_path


def read_transitions_stream(spark: SparkSession, path: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Transitions as a stream from the Parquet files in ``path``, a folder
    or a pattern."""
    reader = spark.readStream.schema(TRANSITIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_monitor(spark: SparkSession, source: str, output: str, checkpoint: str,
                max_files_per_trigger: int | None = None) -> None:
    """Add every step that is available and not yet read to the Parquet
    folder ``output``.

    Progress lives in ``checkpoint``, so a rerun resumes where the last one
    ended or stopped.  The file sink commits a micro-batch as a whole, once.
    """
    query = (read_transitions_stream(spark, source, max_files_per_trigger)
             .writeStream.format("parquet").outputMode("append")
             .option("path", output).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def training_monitor(steps: DataFrame) -> DataFrame:
    """Metrics of each finished episode, in episode order, up to and
    including the one that completes its run, which is marked."""
    metrics = lr.episode_metrics(steps)
    ends = lr.convergence(metrics).select("run_id", "complete_n")
    last = F.col("n") == F.col("complete_n")
    return (metrics.join(ends, "run_id")
            .where(F.col("complete_n").isNull() | (F.col("n") <= F.col("complete_n")))
            .withColumn("complete", F.coalesce(last, F.lit(False))).drop("complete_n"))


def monitor_result(spark: SparkSession, output: str) -> DataFrame:
    """The metrics of all steps that :func:`run_monitor` has read so far."""
    return training_monitor(nan_as_null(spark.read.schema(TRANSITIONS).parquet(output)))


def source_of(data_dir: str) -> str:
    """Path pattern of the transition table in ``data_dir``, which may be one
    file or a folder of files; streams take either by a pattern."""
    path = table_path(data_dir, "transitions")
    return f"{path[:-1]}[{path[-1]}]"

"""matchframe: DataFrame jobs for head-to-head sports analytics on Spark.

The package turns a landed game feed and its side tables into cleaned
tables, per-game features, quality reports, statistics, score models and
matchup predictions.  It also forecasts revenue scenarios over tables of
initiatives, grades logged feedback replies and learns from logged
reinforcement-learning transitions, in batch and as a stream.

Layout:

* ``sources``   -- declared schemas, readers and writers for the tables.
* ``functions`` -- reusable column expressions (parsing, NULL rules).
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- end-to-end jobs taking ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming jobs.
"""

__version__ = "0.1.0"

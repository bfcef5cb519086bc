"""Run one job and write its result as Parquet.

    python -m matchframe <module>.<job> <data_dir> <out_dir> [--master local[8]]

``<module>`` is a module of :mod:`matchframe.plans` (``cleaning``,
``features``, ``quality``, ``reports``, ``modeling``, ``training``,
``matchups``, ``forecasting``, ``feedback``, ``learning``, ``monitoring``).
"""

from __future__ import annotations

import argparse
import importlib

from matchframe.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="matchframe")
    parser.add_argument("job", help="<module>.<job>, e.g. features.streaks")
    parser.add_argument("data_dir", help="folder holding the input tables")
    parser.add_argument("out_dir", help="folder to write the result to (overwritten)")
    parser.add_argument("--master", default=None, help="Spark master; default from launcher")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args()
    module, _, name = args.job.partition(".")
    job = getattr(importlib.import_module(f"matchframe.plans.{module}"), name)
    spark = build_session(args.master, f"matchframe-{name}", args.shuffle_partitions)
    job(spark, args.data_dir).write.mode("overwrite").parquet(args.out_dir)


if __name__ == "__main__":
    main()

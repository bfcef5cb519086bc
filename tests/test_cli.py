"""The command-line runner writes a job's result as Parquet."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile


def test_runner_writes_job_output(spark, root):
    out = os.path.join(tempfile.mkdtemp(prefix="mf-cli-"), "overview")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo)
    subprocess.run([sys.executable, "-m", "matchframe", "reports.league_overview",
                    os.path.join(root, "odd"), out, "--master", "local[2]"],
                   check=True, env=env, cwd=repo, timeout=600,
                   stdout=subprocess.DEVNULL, stderr=subprocess.DEVNULL)
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0].games > 0

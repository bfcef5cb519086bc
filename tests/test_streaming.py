"""The streaming monitor: worked metrics, any order of arrival, restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from matchframe.plans.monitoring import monitor_training_stream
from matchframe.sources.tables import TRANSITIONS, read_table
from matchframe.streaming import monitor as mon

START = dt.datetime(2024, 1, 1)


def step(run, episode, number, reward, done, day=0):
    """A made-up step, logged and received ``day`` days after the start."""
    at = START + dt.timedelta(days=day)
    row = dict(run_id=run, episode=episode, step=number, state=0, action=1, reward=reward,
               next_state=1, done=done, grid_size=4, logged_ts=at, received_ts=at)
    return tuple(row[f.name] for f in TRANSITIONS.fields)


FILES = [
    [step(1, 2, 0, 1.0, True), step(1, 4, 0, 0.0, False), step(2, 1, 0, 0.0, True)],
    # Episode 1 comes after episode 2, and a step comes again.
    [step(1, 1, 0, 0.0, True, day=1), step(1, 2, 0, 1.0, True, day=1)],
    # Logged long before the newest step, yet it counts.
    [step(1, 3, 1, 1.0, True, day=40), step(3, 1, 0, 1.0, True, day=-30), step(1, 3, 0, 0.5, False, day=-30)],
]
EXPECTED = [(1, 1, 1, 0.0, 0.0, 0.0), (1, 2, 2, 1.0, 0.5, 50.0), (1, 3, 3, 1.5, 2.5 / 3, 200 / 3),
            (2, 1, 1, 0.0, 0.0, 0.0), (3, 1, 1, 1.0, 1.0, 100.0)]


def add_file(spark, folder, rows):
    spark.createDataFrame(rows, TRANSITIONS).coalesce(1).write.mode("append").parquet(folder)


def found(result):
    rows = result.select("run_id", "episode", "n", "episode_reward", "mean_reward", "success_pct").collect()
    return sorted(tuple(r) for r in rows)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_late_steps_count_in_any_order_and_across_restarts(spark, tmp_path, order):
    data, state = str(tmp_path / "log"), str(tmp_path / "state")
    for k in order:
        add_file(spark, f"{data}/transitions.parquet", FILES[k])
        result = monitor_training_stream(spark, data, state)
    got = found(result)
    assert [r[:3] for r in got] == [r[:3] for r in EXPECTED]
    assert [r[3:] for r in got] == [pytest.approx(r[3:]) for r in EXPECTED]
    assert found(monitor_training_stream(spark, data, state)) == got  # nothing new


def test_a_run_ends_at_its_first_completion(spark):
    rows = [step(1, e, 0, 1.0 if e > 5 else 0.0, True) for e in range(1, 130)]
    rows += [step(2, e, 0, 0.0, True) for e in range(1, 503)]
    got = mon.training_monitor(spark.createDataFrame(rows, TRANSITIONS)).where("complete or n > 499").collect()
    # 95 of the first 100 episodes of run 1 succeed; run 2 stops at 500.
    assert sorted((r.run_id, r.n, r.complete) for r in got) == [(1, 100, True), (2, 500, True)]


def test_table_may_be_a_file_or_a_folder(spark, root, tmp_path):
    steps = read_table(spark, f"{root}/sf0.001", "transitions", raw=True)
    steps.repartition(3).write.parquet(os.path.join(tmp_path, "transitions.parquet"))
    one, many = (found(monitor_training_stream(spark, d)) for d in (f"{root}/sf0.001", str(tmp_path)))
    assert len(one) > 0 and [r[:3] for r in one] == [r[:3] for r in many]

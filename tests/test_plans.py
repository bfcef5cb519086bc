"""Physical plans stay on the JVM and never window a whole table."""

from __future__ import annotations

import pytest

from matchframe.plans import (cleaning, features, feedback, learning, modeling, quality,
                              reports)

JOBS = [cleaning.head_to_head, cleaning.latest_elo, cleaning.impute_ratings, features.streaks,
        features.rest_days, features.scoring_history, features.conference_strength,
        features.build_feature_table, reports.correlation_matrix, reports.score_density,
        quality.completeness, feedback.grade_feedback, learning.fit_q_tables,
        learning.episode_metrics, learning.greedy_paths]


def unpartitioned_windows(plan: str) -> int:
    """Window operators without a partition list.  Spark prints a window as
    ``Window [exprs], [partition], [order]`` and drops an empty group, so a
    window with two groups is global when its second group is an ordering,
    and a window with one group is global."""
    count = 0
    for line in plan.split("\n"):
        at = line.find("Window [")
        if at < 0:
            continue
        depth, groups, current = 0, [], ""
        for ch in line[at + len("Window "):]:
            if ch == "[":
                depth += 1
                if depth == 1:
                    current = ""
                    continue
            elif ch == "]":
                depth -= 1
                if depth == 0:
                    groups.append(current)
                    continue
            if depth >= 1:
                current += ch
        second_is_order = len(groups) == 2 and (" ASC" in groups[1] or " DESC" in groups[1])
        count += len(groups) == 1 or second_is_order
    return count


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_detector_sees_a_global_window(spark, root):
    # Label codes number a small sorted vocabulary with one global window.
    assert unpartitioned_windows(plan_of(modeling.encode_labels(spark, f"{root}/odd"))) > 0


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_python_and_no_global_window(spark, root, job):
    plan = plan_of(job(spark, f"{root}/odd"))
    assert "EvalPython" not in plan
    assert unpartitioned_windows(plan) == 0

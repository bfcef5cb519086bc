"""Jobs over logged grid-world learning runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchframe.operators import learning as lr
from matchframe.plans.base import tables


def _steps(spark, data_dir):
    return tables(spark, data_dir).transitions


def fit_q_tables(spark: SparkSession, data_dir: str,
                 saved_path: str | None = None) -> DataFrame:
    """Action values per run from its logged steps (one sweep from zero, or
    from the table saved at ``saved_path`` when there is one)."""
    saved = lr.load_q_table(spark, saved_path) if saved_path else None
    return lr.fit_q_table(_steps(spark, data_dir), saved)


def fit_and_save_q_tables(spark: SparkSession, data_dir: str, path: str,
                          sweeps: int = 1) -> DataFrame:
    """Fit from the table saved at ``path`` (or from zero) and save the
    result there, so each run of the job resumes where the last one ended."""
    saved = lr.load_q_table(spark, path)
    return lr.save_q_table(lr.fit_q_table(_steps(spark, data_dir), saved, sweeps=sweeps), path)


def greedy_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best action in every logged state of every run."""
    steps = _steps(spark, data_dir)
    return lr.greedy_policy(lr.fit_q_table(steps), steps)


def greedy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's greedy path from the start cell to the goal, if any."""
    steps = _steps(spark, data_dir)
    return lr.greedy_paths(lr.greedy_policy(lr.fit_q_table(steps), steps), steps)


def shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's shortest way to the goal over all its logged moves."""
    return lr.shortest_paths(_steps(spark, data_dir))


def episode_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling reward, success share and exploration rate per episode."""
    return lr.episode_metrics(_steps(spark, data_dir))


def convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each run's training would stop, and why."""
    return lr.convergence(lr.episode_metrics(_steps(spark, data_dir)))


STEPS_CTE = """s AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, episode, step
                               ORDER BY received_ts, logged_ts, state, action, next_state, reward) AS rn
  FROM transitions) WHERE rn = 1)"""

FIT_Q_TABLES_SQL = f"""
WITH {STEPS_CTE}
SELECT run_id, state, action,
  0.001 * avg(CASE WHEN reward = 1 THEN 1.0 WHEN done THEN -1.0 ELSE -0.01 END) AS q
FROM s GROUP BY run_id, state, action"""

EPISODE_METRICS_SQL = f"""
WITH {STEPS_CTE},
e AS (SELECT run_id, episode, sum(reward) AS episode_reward FROM s
      GROUP BY run_id, episode HAVING bool_or(done))
SELECT run_id, episode, row_number() OVER w AS n, episode_reward,
  avg(episode_reward) OVER r AS mean_reward,
  100.0 * avg(CASE WHEN episode_reward > 0 THEN 1.0 ELSE 0.0 END) OVER r AS success_pct,
  greatest(0.01, pow(0.995, row_number() OVER w)) AS epsilon
FROM e WINDOW w AS (PARTITION BY run_id ORDER BY episode),
  r AS (PARTITION BY run_id ORDER BY episode ROWS BETWEEN 99 PRECEDING AND CURRENT ROW)"""

CONVERGENCE_SQL = f"""
WITH m AS ({EPISODE_METRICS_SQL}),
c AS (SELECT *, CASE WHEN n >= 100 AND success_pct >= 95 THEN 'threshold'
                     WHEN n >= 500 THEN 'limit' END AS reason FROM m),
f AS (SELECT run_id, min(n) FILTER (WHERE reason IS NOT NULL) AS fn FROM c GROUP BY run_id)
SELECT f.run_id, c.episode AS complete_episode, c.n AS complete_n,
  c.success_pct AS complete_success_pct, c.reason
FROM f LEFT JOIN c ON c.run_id = f.run_id AND c.n = f.fn"""

GREEDY_POLICY_SQL = f"""
WITH q AS ({FIT_Q_TABLES_SQL}),
st AS (SELECT DISTINCT s.run_id, s.state FROM ({STEPS_CTE.split(' AS (', 1)[1][:-1]}) s),
c AS (SELECT st.run_id, st.state, a.action, coalesce(q.q, 0.0) AS q
      FROM st CROSS JOIN range(4) a(action)
      LEFT JOIN q ON q.run_id = st.run_id AND q.state = st.state AND q.action = a.action)
SELECT run_id, state, CAST(action AS INT) AS action, q FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, state ORDER BY round(q, 15) DESC, action) AS rn
  FROM c)
WHERE rn = 1"""

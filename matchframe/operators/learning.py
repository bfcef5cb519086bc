"""Learning from logged grid-world transitions, keyed by ``run_id``.

Steps are identified by ``(run_id, episode, step)`` and re-deliveries count
once.  Action values are fitted in sweeps: each sweep is a join of the
pre-aggregated transitions with the previous sweep's state values and one
grouped mean, with the lineage cut between sweeps.  Runs are independent;
every grouping includes the state and action, so one run holding many rows
is spread over many keys.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.session import cut_lineage
from matchframe.sources.versions import latest_version, read_table_version, write_table_version

N_ACTIONS = 4  # 0 left, 1 down, 2 right, 3 up
ALPHA, GAMMA = 0.001, 0.99
GOAL_REWARD = 1.0
HOLE_REWARD, STEP_REWARD = -1.0, -0.01
EPSILON_START, EPSILON_MIN, EPSILON_DECAY = 1.0, 0.01, 0.995
WINDOW = 100
MAX_EPISODES, SUCCESS_THRESHOLD = 500, 95.0


STEP_KEY = ["run_id", "episode", "step"]
STEP_FIELDS = ["state", "action", "reward", "next_state", "done", "grid_size",
               "logged_ts", "received_ts"]


def unique_steps(transitions: DataFrame) -> DataFrame:
    """One row per logged step: its first delivery by ``received_ts``.

    A grouped ``min_by`` combines copies on each task before the shuffle,
    so repeated deliveries cost little network traffic.
    """
    first = F.min_by(F.struct(*STEP_FIELDS),
                     F.struct("received_ts", "logged_ts", "state", "action",
                              "next_state", "reward"))
    return (transitions.groupBy(*STEP_KEY).agg(first.alias("_s"))
            .select(*STEP_KEY, *[F.col(f"_s.{c}").alias(c) for c in STEP_FIELDS]))


# Decimals kept when comparing action values, so values equal in exact
# arithmetic but apart by floating-point noise count as tied.
Q_COMPARE_DECIMALS = 15


def shaped_reward(reward, done):
    """Reward used for learning: 1 stays 1; 0 becomes -1 at a hole
    (terminal) and -0.01 on an ordinary step."""
    return (F.when(reward == GOAL_REWARD, F.lit(GOAL_REWARD))
            .when(done, F.lit(HOLE_REWARD)).otherwise(F.lit(STEP_REWARD)))


def state_values(q: DataFrame) -> DataFrame:
    """Max action value per (run, state), unseen actions counting 0."""
    return (q.groupBy("run_id", "state")
            .agg(F.max("q").alias("_m"), F.count(F.lit(1)).alias("_k"))
            .select("run_id", F.col("state").alias("next_state"),
                    F.when(F.col("_k") < N_ACTIONS, F.greatest("_m", F.lit(0.0)))
                    .otherwise(F.col("_m")).alias("_v")))


def fit_q_table(transitions: DataFrame, q: DataFrame | None = None,
                alpha: float = ALPHA, gamma: float = GAMMA,
                sweeps: int = 1) -> DataFrame:
    """Fit action values ``(run_id, state, action, q)`` from logged steps.

    Each sweep moves every logged (run, state, action) toward the mean of
    its targets: the shaped reward, plus ``gamma`` times the best value of
    the next state from the previous sweep unless the step was terminal.
    Starts from 0, or from ``q`` (absent entries 0).  One row per logged
    (run, state, action).
    """
    steps = unique_steps(transitions)
    grouped = (steps.groupBy("run_id", "state", "action", "next_state", "done",
                             shaped_reward(F.col("reward"), F.col("done")).alias("r"))
               .agg(F.count(F.lit(1)).alias("n")))
    pairs = grouped.select("run_id", "state", "action").distinct()
    if q is None:
        current = pairs.withColumn("q", F.lit(0.0))
        extra = None
    else:
        saved = q.select("run_id", "state", "action", F.col("q").cast("double"))
        current = pairs.join(saved, ["run_id", "state", "action"], "left") \
            .withColumn("q", F.coalesce("q", F.lit(0.0)))
        extra = saved.join(pairs, ["run_id", "state", "action"], "left_anti")
    if sweeps > 1:
        grouped = cut_lineage(grouped)
    for sweep in range(sweeps):
        known = current if extra is None else current.unionByName(extra)
        v = state_values(known)
        target = F.col("r") + F.when(~F.col("done"),
                                     gamma * F.coalesce("_v", F.lit(0.0))).otherwise(0.0)
        means = (grouped.join(v, ["run_id", "next_state"], "left")
                 .groupBy("run_id", "state", "action")
                 .agg((F.sum(F.col("n") * target) / F.sum("n")).alias("_t")))
        current = (current.join(means, ["run_id", "state", "action"])
                   .select("run_id", "state", "action",
                           (F.col("q") + alpha * (F.col("_t") - F.col("q"))).alias("q")))
        if sweep < sweeps - 1:
            # Cut the lineage between sweeps so each one plans and recovers
            # from the previous sweep's written table.
            current = cut_lineage(current)
    return current


def save_q_table(q: DataFrame, path: str) -> DataFrame:
    """Store action values so a later fit can resume from them; returns the stored ones.

    The table saved before stays in use until the new one is complete, so ``q``
    may depend on it.
    """
    return write_table_version(q, path)


def load_q_table(spark: SparkSession, path: str) -> DataFrame | None:
    """Saved action values, or None when nothing was saved at ``path``."""
    return read_table_version(spark, path) if latest_version(spark, path) else None


def greedy_policy(q: DataFrame, transitions: DataFrame) -> DataFrame:
    """Best action (lowest on ties, unseen actions 0) for every state
    logged as a state in each run."""
    states = unique_steps(transitions).select("run_id", "state").distinct()
    cand = states.withColumn("action", F.explode(F.sequence(F.lit(0),
                                                            F.lit(N_ACTIONS - 1))))
    cand = cand.join(q, ["run_id", "state", "action"], "left") \
        .withColumn("q", F.coalesce("q", F.lit(0.0)))
    best = F.max_by(F.struct("action", "q"),
                    F.struct(F.round("q", Q_COMPARE_DECIMALS).alias("rq"),
                             (-F.col("action")).alias("na")))
    return cand.groupBy("run_id", "state").agg(best.alias("_b")).select(
        "run_id", "state", F.col("_b.action").alias("action"), F.col("_b.q").alias("q"))


def greedy_paths(policy: DataFrame, transitions: DataFrame) -> DataFrame:
    """Walk each run's greedy policy from state 0 through its logged moves.

    The successor of a (state, action) is its most frequent logged next
    state (lowest on ties).  The walk succeeds on a move logged with reward
    1, fails on a move logged terminal without it, on a state without policy
    or move, or after ``2 * grid_size**2`` moves.  Each run's successor map
    has at most ``grid_size**2`` entries, so the walk is a bounded fold
    over that map inside one row.
    """
    steps = unique_steps(transitions)
    moves = (steps.groupBy("run_id", "state", "action", "next_state")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.max((F.col("reward") == GOAL_REWARD).cast("int")).alias("goal"),
                  F.max(F.col("done").cast("int")).alias("term")))
    succ = moves.groupBy("run_id", "state", "action").agg(F.max_by(
        F.struct("next_state", "goal", "term"),
        F.struct("n", (-F.col("next_state")).alias("ns"))).alias("m"))
    step_map = (policy.join(succ, ["run_id", "state", "action"])
                .select("run_id", "state", F.struct(
                    F.col("m.next_state").alias("next"),
                    F.when(F.col("m.goal") == 1, "goal")
                    .when(F.col("m.term") == 1, "fail").otherwise("go").alias("status"))
                        .alias("to")))
    grid = steps.groupBy("run_id").agg(F.max("grid_size").alias("grid_size"))
    maps = (step_map.groupBy("run_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("state", "to"))).alias("m")))
    runs = grid.join(maps, "run_id", "left")
    init = F.struct(F.lit(0).alias("s"), F.array(F.lit(0)).alias("path"),
                    F.lit("go").alias("status"))

    def step(acc, _):
        to = F.try_element_at(F.col("m"), acc["s"])
        moved = F.struct(to["next"].alias("s"),
                         F.concat(acc["path"], F.array(to["next"])).alias("path"),
                         to["status"].alias("status"))
        stop = F.struct(acc["s"].alias("s"), acc["path"].alias("path"),
                        F.lit("fail").alias("status"))
        return (F.when(acc["status"] != "go", acc)
                .when(F.col("m").isNull() | to.isNull(), stop)
                .otherwise(moved))

    walk = F.aggregate(F.sequence(F.lit(1), 2 * F.col("grid_size") * F.col("grid_size")),
                       init, step)
    out = runs.select("run_id", walk.alias("w"))
    found = F.col("w.status") == "goal"
    return out.select("run_id", found.alias("found"),
                      F.when(found, F.col("w.path")).alias("path"),
                      F.when(found, F.size("w.path")).otherwise(0).cast("int").alias("length"))


def _shortest_path(moves: pd.DataFrame) -> pd.DataFrame:
    """Breadth-first search over the distinct moves of one run, at most four per cell of its grid."""
    came_from, reached = {0: None}, [0]
    onward = moves[moves["onward"]].sort_values("next_state").groupby("state")["next_state"].apply(list).to_dict()
    goals = moves[moves["goal"]].groupby("state")["next_state"].min().to_dict()
    path = None
    for state in reached:  # grows while it is read, nearest states first
        if state in goals:
            path = [goals[state]]
            while state is not None:
                path.append(state)
                state = came_from[state]
            path.reverse()
            break
        for following in onward.get(state, []):
            if following not in came_from:
                came_from[following] = state
                reached.append(following)
    best = moves["goal_step"].min()
    return pd.DataFrame({"run_id": [moves["run_id"].iloc[0]], "length": [len(path or [])], "path": [path],
                         "best_episode_length": pd.array([None if pd.isna(best) else int(best) + 2], "Int32")})


def shortest_paths(transitions: DataFrame) -> DataFrame:
    """Per run: the shortest way from state 0 to the goal over moves logged in any episode.

    ``length`` and ``best_episode_length`` count states; without a way, ``path`` is NULL and
    ``length`` 0.  A long log comes down to its distinct moves before a run is searched.
    """
    goal = F.col("reward") == GOAL_REWARD
    moves = transitions.groupBy("run_id", "state", "next_state").agg(
        F.bool_or(~F.col("done")).alias("onward"), F.bool_or(goal).alias("goal"),
        F.min(F.when(goal, F.col("step"))).cast("double").alias("goal_step"))
    return moves.groupBy("run_id").applyInPandas(
        _shortest_path, "run_id long, length int, path array<int>, best_episode_length int")


def finished_episodes(transitions: DataFrame) -> DataFrame:
    """One row per episode with a terminal step: its raw reward sum."""
    steps = unique_steps(transitions)
    return (steps.groupBy("run_id", "episode")
            .agg(F.sum("reward").alias("episode_reward"),
                 F.max(F.col("done").cast("int")).alias("_done"))
            .where(F.col("_done") == 1).drop("_done"))


def episode_metrics(transitions: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per finished episode: position n in its run, raw reward, and the mean
    reward, success share and exploration rate over the latest
    ``min(n, window)`` finished episodes."""
    e = finished_episodes(transitions)
    order = Window.partitionBy("run_id").orderBy("episode")
    recent = order.rowsBetween(1 - window, Window.currentRow)
    return e.select(
        "run_id", "episode", F.row_number().over(order).cast("bigint").alias("n"),
        "episode_reward",
        F.avg("episode_reward").over(recent).alias("mean_reward"),
        (100.0 * F.avg((F.col("episode_reward") > 0).cast("double")).over(recent))
        .alias("success_pct"),
    ).withColumn("epsilon", F.greatest(F.lit(EPSILON_MIN),
                                       EPSILON_START * F.pow(F.lit(EPSILON_DECAY),
                                                             F.col("n"))))


def completion_reason(n, success_pct, max_episodes=MAX_EPISODES,
                      threshold=SUCCESS_THRESHOLD):
    """'threshold' when the success rate is sustained, 'limit' at the
    episode cap, NULL otherwise."""
    return (F.when((n >= WINDOW) & (success_pct >= threshold), F.lit("threshold"))
            .when(n >= max_episodes, F.lit("limit")))


def convergence(metrics: DataFrame, max_episodes: int = MAX_EPISODES,
                threshold: float = SUCCESS_THRESHOLD) -> DataFrame:
    """First episode per run where training would stop."""
    m = metrics.withColumn("_reason", completion_reason(
        F.col("n"), F.col("success_pct"), max_episodes, threshold))
    first = F.min_by(F.struct("episode", "n", "success_pct", "_reason"),
                     F.when(F.col("_reason").isNotNull(), F.col("n")))
    return (m.groupBy("run_id").agg(first.alias("_f"))
            .select("run_id", F.col("_f.episode").alias("complete_episode"),
                    F.col("_f.n").alias("complete_n"),
                    F.col("_f.success_pct").alias("complete_success_pct"),
                    F.col("_f._reason").alias("reason")))

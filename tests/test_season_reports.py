"""Standings, ratings, drift, shortest paths and sensitivity against worked answers and plain Python."""

from __future__ import annotations

import os
import tracemalloc
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from helpers import game, table
from matchframe.operators import benchmarks as bm
from matchframe.operators import learning as lr
from matchframe.operators import standings as st
from matchframe.plans import reports
from matchframe.sources.tables import read_table

DAY = datetime(2020, 9, 1)


def test_standings_rank_within_conferences(spark):
    at = lambda n: DAY + timedelta(days=n)
    info = lambda home, away="East": {"home_team_info": {"school": "s", "conference": home},
                                      "away_team_info": {"school": "s", "conference": away}, "conference_game": home == away}
    games = table(spark, "games", [
        game(1, 1, 2, 20.0, 10.0, at(0), **info("East")), game(2, 3, 4, 20.0, 10.0, at(0), **info("East")),
        game(3, 1, 3, 7.0, 7.0, at(7), **info("East")), game(4, 4, 5, 30.0, 3.0, at(7), **info("East", None)),
        game(5, 2, 5, None, 3.0, at(8), **info("East", None)), game(6, 1, 1, 9.0, 3.0, at(9), **info("West")),
        game(7, 2, 5, 1.0, 3.0, None, **info("West", None))])
    found = {r.team_id: r for r in st.season_standings(games).collect()}
    assert {t: (r.games, r.wins, r.losses, r.ties) for t, r in found.items()} == {
        1: (2, 1, 0, 1), 2: (2, 0, 2, 0), 3: (2, 1, 0, 1), 4: (2, 1, 1, 0), 5: (2, 1, 1, 0)}
    assert {t: (r.conference, r.conf_rank) for t, r in found.items()} == {
        1: ("East", 1), 2: ("East", 4), 3: ("East", 1), 4: ("East", 3), 5: (None, None)}
    assert (found[4].points_for, found[4].points_against, found[4].conf_losses) == (40.0, 23.0, 1)


def test_power_ratings_solve_their_equations(spark, root):
    chain = table(spark, "games", [game(1, 1, 2, 20.0, 10.0, DAY), game(2, 2, 3, 20.0, 10.0, DAY), game(3, 7, 8, 5.0, 1.0, DAY)])
    assert {r.team_id: r.rating for r in st.power_ratings(chain).collect()} == pytest.approx({1: 10, 2: 0, 3: -10, 7: 2, 8: -2})
    folder = os.path.join(root, "sf0.01")
    rated = {(r.season, r.team_id): r for r in reports.power_ratings(spark, folder).collect()}
    standings = {(r.season, r.team_id): r for r in reports.season_standings(spark, folder).collect()}
    assert set(rated) == set(standings)
    for key, r in rated.items():
        assert r.games == standings[key].games
        assert r.rating == pytest.approx(r.avg_margin + r.opponent_strength, abs=1e-6)


def test_ratings_of_many_teams_take_little_memory():
    count = 2000
    truth = np.arange(count) % 41 - 20.0
    team = np.concatenate([np.arange(count)] * 2)
    opponent = np.concatenate([(np.arange(count) + 1) % count, (np.arange(count) - 1) % count])
    pairs = pd.DataFrame({"season": 2020, "team_id": team, "opponent_id": opponent, "games": 1,
                          "margin": truth[team] - truth[opponent]})
    tracemalloc.start()
    found = st._solve_season(pairs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["rating"].to_numpy() == pytest.approx(truth - truth.mean(), abs=1e-5)
    assert peak < 5_000_000  # a matrix of all teams against all takes 32 MB


def test_drift_is_the_largest_gap(spark):
    rows = [(2020, 1.0), (2020, 2.0), (2021, 3.0), (2021, 4.0), (2022, 3.0), (2022, 4.0), (2022, None), (2023, None)]
    found = {r.season: r for r in bm.feature_drift(spark.createDataFrame(rows, "season int, x double"), ["x"]).collect()}
    assert sorted(found) == [2021, 2022, 2023]
    assert [found[s].drift for s in (2021, 2022, 2023)] == [1.0, 0.5, None]
    assert (found[2022].games, found[2022].earlier_games, found[2022].null_share, found[2022].earlier_null_share) == (3, 4, 1 / 3, 0)
    same = [(s, v) for s, copies in ((2020, 1), (2021, 3)) for v in (0.1, 0.2, 0.7) for _ in range(copies)]
    assert bm.feature_drift(spark.createDataFrame(same, "season int, x double"), ["x"]).first().drift == 0


def test_shortest_path_joins_episodes(spark, root):
    def episode(run, number, states, reward=0.0, done=True):
        last = len(states) - 2
        return [{"run_id": run, "episode": number, "step": i, "state": a, "action": 1, "next_state": b, "done": done and i == last,
                 "reward": reward if i == last else 0.0, "grid_size": 4, "logged_ts": DAY, "received_ts": DAY}
                for i, (a, b) in enumerate(zip(states, states[1:]))]
    steps = episode(1, 1, [0, 1, 0, 4, 8]) + episode(1, 2, [0, 1, 5, 4, 8, 9], 1.0) + episode(2, 1, [0, 1, 5])
    steps[3]["done"] = False
    found = {r.run_id: tuple(r)[1:] for r in lr.shortest_paths(table(spark, "transitions", steps + steps[:4])).collect()}
    assert found == {1: (4, [0, 4, 8, 9], 6), 2: (0, None, None)}
    logged = read_table(spark, os.path.join(root, "odd"), "transitions")
    onward, goals = defaultdict(set), defaultdict(set)
    for r in logged.select("run_id", "state", "next_state", "done", "reward").distinct().collect():
        if not r.done:
            onward[r.run_id, r.state].add(r.next_state)
        if r.reward == 1:
            goals[r.run_id, r.state].add(r.next_state)
    for r in lr.shortest_paths(logged).collect():
        level, count = {0}, 2
        while level and not any(goals[r.run_id, s] for s in level) and count < 70:
            level, count = {n for s in level for n in onward[r.run_id, s]}, count + 1
        assert r.length == (count if any(goals[r.run_id, s] for s in level) else 0)
        if r.path:
            assert len(r.path) == r.length <= r.best_episode_length
            assert all(b in onward[r.run_id, a] for a, b in zip(r.path[:-1], r.path[1:-1]))

"""Hand-worked answers on small tables built in the test."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from helpers import game, table
from matchframe.operators import cleaning as cl
from matchframe.operators import feedback as fb
from matchframe.operators import features as ft
from matchframe.operators import learning as lr
from matchframe.operators import lookups as lk
from matchframe.operators import matchups as mu
from matchframe.operators import modeling as md


def by_id(df, key="game_id"):
    return {r[key]: r for r in df.collect()}


def test_group_fill_uses_group_filled_overall_mean(spark):
    df = spark.createDataFrame(
        [(1, "a", 10.0), (2, "a", None), (3, "a", None), (4, "b", 40.0), (5, "c", None)],
        "id int, g string, v double")
    out = {r.id: r.v for r in cl.impute_by_group(df, ["v"], ["g"]).collect()}
    assert out == {1: 10.0, 2: 10.0, 3: 10.0, 4: 40.0, 5: 17.5}


def test_head_to_head_counts_both_venues_without_reorienting(spark):
    g = table(spark, "games", [
        game(1, 1, 2, 30.0, 20.0, "2020-09-01T12:00:00"),
        game(2, 2, 1, 10.0, 24.0, "2020-10-01T12:00:00"),
        game(3, 1, 2, None, None, "2020-11-01T12:00:00"),
        game(4, 1, 2, 1.0, 0.0, None)])
    r = by_id(lk.head_to_head(g, 3))
    assert (r[3].h2h_games, r[3].h2h_home_wins, r[3].h2h_avg_margin) == (2, 1, -2.0)
    assert (r[1].h2h_games, r[1].h2h_home_wins, r[1].h2h_avg_margin) == (0, 0, None)
    assert (r[4].h2h_games, r[4].h2h_home_wins) == (0, 0)


def test_head_to_head_lookback_is_three_seasons(spark):
    g = table(spark, "games", [
        game(1, 1, 2, 30.0, 20.0, "2015-09-01T12:00:00", season=2015),
        game(2, 1, 2, 30.0, 20.0, "2016-09-01T12:00:00", season=2016),
        game(3, 1, 2, 30.0, 20.0, "2019-09-01T12:00:00", season=2019)])
    r = by_id(lk.head_to_head(g, 3))
    assert r[3].h2h_games == 1


def test_rest_days_are_whole_days(spark):
    g = table(spark, "games", [
        game(1, 1, 2, 1.0, 0.0, "2021-01-01T20:00:00"),
        game(2, 1, 3, 1.0, 0.0, "2021-01-08T12:00:00"),
        game(3, 1, 4, 1.0, 0.0, None)])
    r = by_id(ft.rest_days(g))
    assert [r[i].home_rest_days for i in (1, 2, 3)] == [None, 6, None]


def test_streaks_treat_ties_and_missing_scores_as_losses(spark):
    t0 = datetime(2020, 9, 1)
    rows = [game(i + 1, 1, 10 + i, hp, ap, t0 + timedelta(days=7 * i))
            for i, (hp, ap) in enumerate([(3.0, 1.0), (3.0, 1.0), (2.0, 2.0), (None, 1.0),
                                          (5.0, 1.0)])]
    r = by_id(ft.streaks(table(spark, "games", rows)))
    assert [r[i].home_streak for i in range(1, 6)] == [1, 2, -1, -2, 1]


def test_scoring_history_windows_skip_nulls(spark):
    t0 = datetime(2020, 9, 1)
    rows = [game(i + 1, 1, 10 + i, p, 0.0, t0 + timedelta(days=7 * i))
            for i, p in enumerate([10.0, None, 20.0, 30.0])]
    r = by_id(ft.scoring_history(table(spark, "games", rows)))
    assert [r[i].home_last3_avg for i in range(1, 5)] == [10.0, 10.0, 15.0, 25.0]
    assert [r[i].home_historical_scoring for i in range(1, 5)] == [10.0, 10.0, 15.0, 20.0]


def test_average_rank_shares_positions(spark):
    df = spark.createDataFrame([(1, 1600.0), (1, 1600.0), (1, 1600.0), (1, 1500.0)],
                               "season int, v double")
    ranks = {r.v: r.rank for r in ft.average_rank(df, "v", "season", "rank").collect()}
    assert ranks == {1600.0: 2.0, 1500.0: 4.0}


@pytest.mark.parametrize("margin,total,expected", [
    (7.0, 51.0, (29.0, 22.0, "T1", -7.0, 51.0)),
    (-30.0, 20.0, (0.0, 25.0, "T2", -25.0, 25.0)),
])
def test_scores_from_margin_and_total(spark, margin, total, expected):
    scored = spark.createDataFrame(
        [(1, "T1", "T2", False, margin, total, -10.0, 20.0, 30.0, 70.0)],
        "request_id long, home_team string, away_team string, low_confidence boolean, "
        "pred_margin double, pred_total double, margin_lo double, margin_hi double, "
        "total_lo double, total_hi double")
    games = table(spark, "games", [game(9, 1, 2, 1.0, 0.0, "2020-01-01T00:00:00")])
    r = mu.predict_matchups(None, scored, games).first()
    assert (r.home_score, r.away_score, r.favourite, r.spread, r.total_points) == expected
    assert (r.home_low, r.home_high, r.away_low, r.away_high) == (10.0, 45.0, 5.0, 40.0)


def test_team_form_weights_rescale_to_games_present(spark):
    g = table(spark, "games", [game(1, 1, 2, 18.0, 0.0, "2020-09-01T12:00:00"),
                               game(2, 1, 3, 30.0, 0.0, "2020-09-08T12:00:00")])
    r = {(x.team, x.side): x for x in mu.team_form(g).collect()}[("T1", "home")]
    assert r.avg == 24.0 and r.form == pytest.approx(1.0)


def test_h2h_factor_weights_latest_three_meetings(spark):
    g = table(spark, "games", [
        game(1, 2, 1, 10.0, 5.0, "2019-09-01T12:00:00"),
        game(2, 1, 2, 0.0, 4.0, "2020-09-01T12:00:00"),
        game(3, 1, 2, 20.0, 10.0, "2021-09-01T12:00:00")])
    req = table(spark, "matchup_requests", [
        {"request_id": 1, "requested_ts": datetime(2022, 1, 1), "home_label": "C - T1",
         "away_label": " T2 "},
        {"request_id": 2, "requested_ts": datetime(2022, 1, 1), "home_label": "T2",
         "away_label": "T1"}])
    r = by_id(mu.h2h_factor(req, g), "request_id")
    assert r[1].meetings == 3 and r[1].h2h_factor == pytest.approx(1.6)
    assert r[2].h2h_factor == pytest.approx(-1.6)


def _inputs(spark, iid, model, fields, confidence=None):
    return [{"initiative_id": iid, "model": model, "field": f, "min_value": lo,
             "max_value": hi, "confidence": confidence,
             "submitted_ts": datetime(2025, 1, 1)} for f, (lo, hi) in fields.items()]


def test_lenient_and_strict_metric_values(spark):
    # Made-up reply text for the test.
    reply = ("POSITIVE_FEEDBACK: Good\nMETRICS:\ncontent_coverage: 0.8\n"
             "critical_thinking: 85%\npractical_application: 8\n")
    other = "METRICS:\ncontent coverage: 150%\n"
    df = spark.createDataFrame([(1, reply), (2, other)], "id int, reply string")
    lenient = {r.id: r.s for r in df.select("id", fb.parse_scores(F.col("reply"), "lenient")
                                            .alias("s")).collect()}
    strict = {r.id: r.s for r in df.select("id", fb.parse_scores(F.col("reply"), "strict")
                                           .alias("s")).collect()}
    assert (lenient[1].content_coverage, lenient[1].critical_thinking,
            lenient[1].practical_application) == pytest.approx((0.8, 0.85, 0.08))
    assert lenient[2].content_coverage == pytest.approx(0.015)
    assert (strict[1].content_coverage, strict[1].critical_thinking,
            strict[1].practical_application) == (0.8, 0.0, 8.0)


def test_one_sweep_from_zero_is_alpha_times_shaped_reward(spark):
    t = datetime(2025, 3, 1)
    steps = table(spark, "transitions", [
        {"run_id": 1, "episode": 1, "step": 0, "state": 14, "action": 2, "reward": 1.0,
         "next_state": 15, "done": True, "grid_size": 4, "logged_ts": t, "received_ts": t},
        {"run_id": 1, "episode": 2, "step": 0, "state": 4, "action": 1, "reward": 0.0,
         "next_state": 5, "done": True, "grid_size": 4, "logged_ts": t, "received_ts": t},
        {"run_id": 1, "episode": 3, "step": 0, "state": 0, "action": 2, "reward": 0.0,
         "next_state": 1, "done": False, "grid_size": 4, "logged_ts": t, "received_ts": t},
        {"run_id": 1, "episode": 3, "step": 0, "state": 0, "action": 2, "reward": 0.0,
         "next_state": 1, "done": False, "grid_size": 4, "logged_ts": t,
         "received_ts": t + timedelta(hours=1)}])
    q = {r.state: r.q for r in lr.fit_q_table(steps, alpha=0.1).collect()}
    assert q == pytest.approx({14: 0.1, 4: -0.1, 0: -0.001})


def test_completion_after_ten_failures(spark):
    t = datetime(2025, 3, 1)
    rows = [{"run_id": 7, "episode": e, "step": 0, "state": 0, "action": 1,
             "reward": 0.0 if e <= 10 else 1.0, "next_state": 15, "done": True, "grid_size": 4,
             "logged_ts": t + timedelta(seconds=e), "received_ts": t + timedelta(seconds=e)}
            for e in range(1, 131)]
    c = lr.convergence(lr.episode_metrics(table(spark, "transitions", rows))).first()
    assert (c.complete_episode, c.complete_n, c.reason) == (105, 105, "threshold")

"""Reports on models, and form before kickoff, against worked answers and plain Python."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

import pytest

from helpers import game, table
from matchframe.operators import benchmarks as bm
from matchframe.operators import feedback as fb
from matchframe.operators import games as g
from matchframe.operators.pregame_form import pregame_form
from matchframe.sources.tables import read_table

DAY = datetime(2025, 1, 1)


def test_leaderboard_picks_one_stored_model(spark):
    at = lambda n: DAY + timedelta(days=n)
    score = lambda i, family, rmse, day=0, side="home": {
        "score_id": i, "training_id": 1, "side": side, "family": family, "test_rows": 9, "rmse": rmse, "scored_ts": at(day)}
    keep = lambda i, family, day, side="home": {"model_id": i, "training_id": 1, "side": side, "family": family, "stored_ts": at(day)}
    scores = table(spark, "model_scores", [
        score(1, "forest", 1.0), score(2, "forest", 5.0, 1), score(3, "boosting", 5.0), score(4, "deep_boosting", 0.5),
        score(5, "forest", None, side="away")])
    stored = table(spark, "stored_models", [
        keep(1, "forest", 3), keep(2, "forest", 9), keep(3, "boosting", 2), keep(4, "boosting", 4), keep(5, "unscored", 1),
        keep(6, "x", 1, "away"), keep(7, "forest", 1, "away")])
    found = {(r.side, r.family): r for r in bm.model_leaderboard(scores, stored).collect()}
    assert {k for k, r in found.items() if r.best} == {("home", "boosting"), ("away", "x")}
    assert {k for k, r in found.items() if not r.stored} == {("home", "deep_boosting")}
    assert found["home", "forest"].rmse == 5.0 and found["home", "unscored"].test_rows is None


def test_market_and_intervals_by_hand(spark):
    rows = spark.createDataFrame(
        [(1, 7.0, 40.0, 9.0, 50.0), (2, -3.0, 50.0, 1.0, 50.0), (3, 4.0, 30.0, 4.0, 31.0), (4, 10.0, 20.0, 3.0, 20.0)],
        "game_id long, margin double, total double, pred_margin double, pred_total double")
    lines = spark.createDataFrame([(1, -3.0, 45.0), (2, 1.0, None), (3, -4.0, None)], "game_id long, spread double, over_under double")
    found = {r.target: r for r in bm.market_benchmark(rows, lines).collect()}
    margin, total = found["margin"], found["total"]
    assert (margin.games, margin.pushes, margin.market_mae, margin.model_mae) == (3, 1, 2.0, 2.0)
    assert (margin.pick_accuracy, total.games, total.pick_accuracy) == (0.5, 1, 0.0)
    none = {r.target: r for r in bm.market_benchmark(rows, lines.where("false")).collect()}
    assert none["total"].games == 0 and none["total"].market_mae is None and none["total"].pick_accuracy is None
    bounds = spark.createDataFrame([(0.0, 0.0, 10.0), (12.0, 2.0, 4.0)], "margin double, margin_lo double, margin_hi double")
    bounds = bounds.selectExpr("*", "margin as total", "margin_lo as total_lo", "margin_hi as total_hi")
    train = spark.createDataFrame([(float(v), float(v)) for v in range(11)], "margin double, total double")
    r = bm.interval_report(bounds, train).where("target = 'margin'").first()
    assert (r.games, r.coverage, r.mean_width, r.min_width, r.max_width) == (2, 0.5, 6.0, 2.0, 10.0)
    assert (r.lower_loss, r.upper_loss) == pytest.approx((0.5, (1.0 + 7.2) / 2))
    assert (r.constant_lower_loss, r.constant_upper_loss) == pytest.approx(((0.9 + 1.1) / 2, (0.9 + 2.7) / 2))


def expected_form(rows):
    mean = lambda v: sum(x for x in v if x is not None) / len([x for x in v if x is not None]) \
        if any(x is not None for x in v) else None
    found = {}
    for r in rows:
        found[r.game_id] = []
        for side, other in (("home", "away"), ("away", "home")):
            earlier = sorted((x for x in rows if r.start_ts and x.start_ts and x.start_ts < r.start_ts
                              and x[f"{side}_team_id"] == r[f"{side}_team_id"]), key=lambda x: (x.start_ts, x.game_id))
            points = [x[f"{side}_points"] for x in earlier]
            season = [x for x in earlier if x.season == r.season]
            in_season = [x[f"{side}_points"] for x in season]
            won = [None not in (x.home_points, x.away_points) and x[f"{side}_points"] > x[f"{other}_points"] for x in season]
            run = 0
            while run < len(won) and won[-1 - run] == won[-1]:
                run += 1
            last = mean(in_season[-3:]), mean(in_season[-6:])
            found[r.game_id] += [len(earlier), (run if won[-1] else -run) if won else 0, mean(points), mean(points[-3:]),
                                 mean(points[-5:]), None if None in last else last[0] - last[1]]
    return found


def check_form(games):
    found = {r.game_id: list(r)[1:] for r in pregame_form(games).collect()}
    expected = expected_form(games.collect())
    assert set(found) == set(expected)
    for game_id, values in expected.items():
        assert found[game_id] == pytest.approx(values), game_id


def test_form_before_kickoff(spark, root):
    at = lambda n: DAY + timedelta(days=n)
    rows = [game(1, 1, 2, 10.0, 3.0, at(0)), game(2, 1, 3, None, 3.0, at(7)), game(3, 1, 2, 20.0, 3.0, at(14)),
            game(4, 1, 2, 30.0, 30.0, at(21)), game(5, 1, 2, 1.0, 0.0, at(21)), game(6, 1, 2, 5.0, 0.0, None),
            game(7, 1, 2, 5.0, 0.0, at(400), season=2021)]
    games = table(spark, "games", rows)
    found = {r.game_id: r.home_prior_last3 for r in pregame_form(games).collect()}
    assert found == {1: None, 2: 10.0, 3: 10.0, 4: 15.0, 5: 15.0, 6: None, 7: 17.0}
    check_form(games)
    check_form(g.dedupe_games(g.current_games(read_table(spark, os.path.join(root, "odd"), "games"))))


def test_stand_in_scores_count_in_no_mean(spark):
    post = lambda i, student, week, day: {"post_id": i, "student_id": student, "week": week, "discussion": 1, "post": "x",
                                          "posted_ts": DAY + timedelta(days=day)}
    posts = table(spark, "posts", [post(1, 1, 1, 5), post(2, 1, 1, 1), post(3, 1, 2, 3), post(4, 2, 1, 1), post(5, 3, 9, 1)])
    rubric = table(spark, "rubric", [{"week": w, "discussion": 1, "title": f"T{w}"} for w in (1, 2, 3)])
    graded = spark.createDataFrame(
        [(1, .9, .6, .3, "parsed"), (2, .3, .3, .3, "regex"), (3, .7, .7, .7, "default"), (4, .8, .8, .8, "length")],
        "post_id long, content_coverage double, critical_thinking double, practical_application double, score_source string")
    report = {r.week: r for r in fb.discussion_report(posts, rubric, graded).collect()}
    assert [(r.posts, r.students, r.scored) for _, r in sorted(report.items())] == [(3, 2, 2), (1, 1, 0), (0, 0, 0)]
    assert report[1].content_coverage == pytest.approx(0.6) and report[2].content_coverage is None
    found = {r.student_id: r for r in fb.student_progress(posts, rubric, graded).collect()}
    assert [(r.posts, r.discussions, r.missing, r.scored) for _, r in sorted(found.items())] == [
        (3, 2, 1, 2), (1, 1, 2, 0), (0, 0, 3, 0)]
    assert (found[1].first_score, found[1].latest_score, found[1].mean_score) == pytest.approx((0.3, 0.6, 0.45))
    assert found[2].mean_score is None

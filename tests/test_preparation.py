"""Prepared games, the quality report over them, and scores without a model."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from helpers import game, table
from matchframe.operators import matchups as mu
from matchframe.operators import quality as q
from matchframe.plans import quality


def test_broken_rules_name_rule_and_column(spark):
    rows = spark.createDataFrame([(1, 101.0, None, 0.5), (2, 7.0, 3.0, 1.5), (3, 0.0, float("nan"), None),
                                  (4, 100.0, float("inf"), 1.0)], "id int, home_points double, wind double, home_postgame_win_prob double")
    found = {r.id: r.broken for r in rows.select("id", q.broken_rules(rows, ["home_points", "wind"]).alias("broken")).collect()}
    assert found == {1: ["null:wind", "score_range:home_points"], 2: ["rate_range:home_postgame_win_prob"],
                     3: ["null:wind"], 4: ["infinite:wind"]}


def test_quality_report_covers_feed_and_features(spark, root):
    found = quality.data_quality_report(spark, os.path.join(root, "sf0.001")).cache()
    assert {r.report for r in found.select("report").distinct().collect()} >= {
        "feed_audit", "completeness", "season_coverage", "iqr_outliers", "table_profile", "feature_table"}
    missing = {r.subject: r.value for r in found.where("report = 'feature_table' and measure = 'missing'").collect()}
    assert missing["game_id"] == 0 and "home_win_streak" in missing


def test_heuristic_score_shows_rest_weather_and_season(spark):
    at = lambda n: datetime(2020, 9, 1) + timedelta(days=n)
    games = table(spark, "games", [
        game(1, 1, 2, 20.0, 10.0, at(0), week=1), game(2, 1, 2, 30.0, 10.0, at(10), week=2), game(3, 3, 2, 14.0, 7.0, at(14), week=3)])
    weather = table(spark, "game_weather", [{"game_id": 1, "temperature": 30.0, "wind_speed": 20.0},
                                            {"game_id": 2, "temperature": 34.0, "wind_speed": 20.0}])
    requests = table(spark, "matchup_requests", [
        {"request_id": i, "home_label": home, "away_label": away, "season": season, "requested_ts": at(20)}
        for i, home, away, season in ((1, "T1", "T2", None), (2, "T3", "T2", 2020), (3, "T9", "T2", 1999), (4, None, "", None))])
    empty = [table(spark, name, []) for name in ("team_ratings", "team_metrics")]
    found = {r.request_id: r for r in mu.heuristic_scores(requests, games, *empty, weather).collect()}
    assert len(found) == 4
    assert (found[1].rest_term, found[1].weather_term, found[1].season_term) == pytest.approx((0.5 * (10 - 4), -3.0, 1.0))
    assert (found[2].rest_term, found[2].weather_term, found[2].season_term) == pytest.approx((0.5 * (7 - 4), 0.0, 6 / 14))
    assert found[3].season_term == 1.0 and found[3].home_score is None and found[4].favourite is None
    # The terms add up to what separates the two scores.
    assert found[1].home_score + found[1].away_score == pytest.approx(found[1].total, abs=0.11)

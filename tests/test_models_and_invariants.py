"""Model guarantees and properties that must hold for any input."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_same
from matchframe.operators import games as g
from matchframe.operators import lookups as lk
from matchframe.operators import modeling as md
from matchframe.operators import stats as st
from matchframe.plans import matchups, reports
from matchframe.sources.tables import read_table

# Substrings that would reveal a game's outcome in a pre-game feature name.
OUTCOME_WORDS = ["points", "score", "margin", "total", "win_prob", "end_elo", "won",
                 "result", "winner", "outcome", "line_scores", "excitement", "spread",
                 "over_under", "postgame", "final", "h2h_home_wins"]


def test_pregame_features_reveal_no_outcome():
    assert not [f for f in md.FEATURES for w in OUTCOME_WORDS if w in f]


def test_matchup_replies_keep_every_request(spark, root):
    d = f"{root}/sf0.01"
    out = matchups.predict_matchups(spark, d).toPandas()
    requests = read_table(spark, d, "matchup_requests").count()
    assert len(out) == requests and out.request_id.is_unique
    assert ((out.home_score >= 0) & (out.home_score <= 100)).all()
    assert ((out.away_score >= 0) & (out.away_score <= 100)).all()
    assert (out.total_points > 0).all()
    fav_home = out.favourite.eq(out.home_team) | (out.favourite.isna() & out.home_team.isna())
    assert (out.home_score[~fav_home] > out.away_score[~fav_home]).sum() == 0
    unknown = ~(out.home_known & out.away_known)
    assert out.low_confidence[unknown & out.home_team.isin([None, ""])].all()


def test_correlations_match_pairwise_complete_pandas(spark, root):
    cg = g.current_games(read_table(spark, f"{root}/odd", "games"))
    got = {(r.col_a, r.col_b): r.r for r in st.correlation_matrix(cg).collect()}
    pdf = cg.select(*st.GAME_MEASURES).toPandas().astype(float)
    want = pdf.corr(method="pearson", min_periods=2)
    for a in st.GAME_MEASURES:
        for b in st.GAME_MEASURES:
            w = want.loc[a, b]
            if np.isnan(w):
                assert got[(a, b)] is None
            else:
                assert got[(a, b)] == pytest.approx(w, abs=1e-9)
                assert got[(a, b)] == pytest.approx(got[(b, a)], abs=1e-12)


def test_histogram_counts_sum_to_values(spark, root):
    h = reports.points_histogram(spark, f"{root}/odd").groupBy("column_name") \
        .agg(F.sum("count").alias("c")).collect()
    cg = g.current_games(read_table(spark, f"{root}/odd", "games"))
    n = cg.where("home_points IS NOT NULL").count()
    assert {r.column_name: r.c for r in h}["home_points"] == n


def test_results_do_not_depend_on_partitioning(spark, root):
    cg = g.current_games(read_table(spark, f"{root}/odd", "games"))
    one = lk.head_to_head(cg.coalesce(1), 3).toPandas()
    many = lk.head_to_head(cg.repartition(17, "season"), 3)
    assert_same(many, one)


def test_season_period_never_decreases_with_week(spark, root):
    from matchframe.plans import features
    out = features.season_period(spark, f"{root}/odd")
    cg = g.current_games(read_table(spark, f"{root}/odd", "games")).select("game_id", "week")
    pdf = out.join(cg, "game_id").toPandas()
    order = {"Early": 0, "Mid": 1, "Late": 2}
    by_week = pdf.assign(k=pdf.season_period.map(order)).groupby("week").k.agg(["min", "max"])
    assert (by_week["min"] == by_week["max"]).all()
    assert by_week["min"].is_monotonic_increasing


def test_week_split_holds_out_whole_weeks(spark, root):
    from matchframe.plans import modeling
    s = modeling.week_split(spark, f"{root}/sf0.01").toPandas()
    per_week = s.groupby(["season", "week"]).split.nunique()
    assert (per_week == 1).all()
    weeks = s.groupby("season").week.nunique()
    test_weeks = s[s.split == "test"].groupby("season").week.nunique()
    want = np.maximum(1, np.floor(weeks * 0.2)).astype(int)
    assert (test_weeks.reindex(want.index).fillna(0).astype(int) == want).all()
    again = modeling.week_split(spark, f"{root}/sf0.01").toPandas()
    pd.testing.assert_frame_equal(s.sort_values("game_id").reset_index(drop=True),
                                  again.sort_values("game_id").reset_index(drop=True))


def test_feature_table_agrees_with_single_jobs(spark, root):
    from matchframe.plans import cleaning, features
    from matchframe.plans.features import feature_table
    d = f"{root}/odd"
    t = {n: read_table(spark, d, n) for n in ("games", "betting_lines", "game_weather",
                                               "team_ratings", "team_metrics")}
    wide = feature_table(t["games"], t["betting_lines"], t["game_weather"],
                         t["team_ratings"], t["team_metrics"], dedupe=False)
    checks = [(features.streaks, ["home_streak", "away_loss_streak"]),
              (features.rest_days, ["home_rest_days", "away_rest_days"]),
              (features.scoring_history, ["home_last5_avg", "away_historical_scoring"]),
              (features.win_quality, ["home_win_quality"]),
              (features.season_timing, ["games_into_season", "season_progress"]),
              (features.schedule_strength, ["away_sos_fpi"]),
              (features.conference_strength, ["home_conf_rank", "away_conf_srs"]),
              (features.expected_scoring, ["scoring_efficiency_interaction"]),
              (cleaning.head_to_head, ["h2h_games", "h2h_avg_margin"])]
    for job, cols in checks:
        single = job(spark, d).select("game_id", *cols)
        assert_same(wide.select("game_id", *cols), single.toPandas())


def test_line_and_rating_histograms_cover_every_value(spark, root):
    d = f"{root}/odd"
    lines = read_table(spark, d, "betting_lines")
    h = {r.column_name: r.c for r in reports.line_histograms(spark, d)
         .groupBy("column_name").agg(F.sum("count").alias("c")).collect()}
    assert h["spread_open"] == lines.where("spread_open IS NOT NULL").count()
    assert h["over_under"] == g.coerce_line_values(lines).where("over_under IS NOT NULL").count()
    r = {x.column_name: x.c for x in reports.rating_histograms(spark, d)
         .groupBy("column_name").agg(F.sum("count").alias("c")).collect()}
    ratings = g.ratings_once(read_table(spark, d, "team_ratings"))
    assert r["elo"] == ratings.where("elo IS NOT NULL").count()


def test_a_group_of_many_rows_stays_spread_over_tasks(spark):
    rows = spark.range(0, 4000, 1, 8).select(F.floor(F.col("id") / 4000).alias("part"), F.col("id").cast("double").alias("x"),
                                             (3 * F.col("id") + 1).cast("double").alias("y"))
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        model = md.fit_linear(rows, ["x"], "y", by=["part"], ridge=0.0)
        guesses = md.predict_linear(rows, model, ["x"], "guess", by=["part"]).select(
            F.spark_partition_id().alias("task"), F.abs(F.col("guess") - F.col("y")).alias("error"))
        found = guesses.agg(F.count_distinct("task"), F.max("error")).first()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    assert found[0] == 8
    assert found[1] < 1e-3

"""Jobs that score tables of matchup requests."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators import games as g
from matchframe.operators import matchups as mu
from matchframe.operators import modeling as md
from matchframe.operators import training as tr
from matchframe.plans.base import tables
from matchframe.plans.modeling import QUICK_GBT, split_games
from matchframe.session import checkpoint_dir
from matchframe.plans.base import CURRENT_GAMES_CTE
from matchframe.plans.cleaning import _label_team_sql


def _defaults(spark, data_dir):
    s = split_games(spark, data_dir)
    return md.inference_defaults(s.where(F.col("split") == "train"))


def matchup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen model inputs of every matchup request."""
    t = tables(spark, data_dir)
    out = mu.matchup_features(t.matchup_requests, g.current_games(t.games),
                              _defaults(spark, data_dir))
    return out.select("request_id", *md.FEATURES, "low_confidence")


def train_and_save_bundle(spark: SparkSession, data_dir: str, path: str,
                          params: dict | None = None) -> dict:
    """Train the served models on all seasons before the latest, record
    held-out metrics in the bundle and save it under ``path``."""
    split = split_games(spark, data_dir)
    bundle = tr.train_served(split, params)
    tr.save_bundle(spark, bundle, path)
    return bundle


def predict_with_bundle(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Score every matchup request with the bundle saved at ``path``."""
    t = tables(spark, data_dir)
    bundle = tr.load_bundle(spark, path)
    games = g.current_games(t.games)
    defaults = spark.createDataFrame(sorted(bundle["defaults"].items()),
                                     "name string, value double")
    feats = mu.matchup_features(t.matchup_requests, games, defaults)
    scored = tr.score(bundle, feats)
    return mu.predict_matchups(feats, scored, t.games)


def predict_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the served models, save the bundle in the checkpoint folder,
    load it back and score every matchup request."""
    path = f"{checkpoint_dir(spark)}/bundles/{uuid.uuid4().hex}"
    train_and_save_bundle(spark, data_dir, path, QUICK_GBT)
    return predict_with_bundle(spark, data_dir, path)


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring average, strength and recent form per team and side."""
    return mu.team_form(g.current_games(tables(spark, data_dir).games))


def h2h_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head-to-head factor of every matchup request."""
    t = tables(spark, data_dir)
    return mu.h2h_factor(t.matchup_requests, g.current_games(t.games))


def dynamic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six adjusted factor weights of every matchup request."""
    t = tables(spark, data_dir)
    out = mu.dynamic_weights(t.matchup_requests, g.current_games(t.games), t.team_ratings)
    return out.drop("season", "home_team", "away_team")


def heuristic_matchup_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-free scores of every matchup request with each factor."""
    t = tables(spark, data_dir)
    return mu.heuristic_scores(t.matchup_requests, g.current_games(t.games),
                               t.team_ratings, t.team_metrics, t.game_weather)


_RESOLVED_SQL = (f"SELECT request_id, {_label_team_sql('home_label')} AS home_team, "
                 f"{_label_team_sql('away_label')} AS away_team FROM matchup_requests")

TEAM_FORM_SQL = f"""
WITH {CURRENT_GAMES_CTE},
e AS (SELECT home_team AS team, 'home' AS side, home_points AS p, start_ts, game_id FROM cg
      UNION ALL SELECT away_team, 'away', away_points, start_ts, game_id FROM cg),
lg AS (SELECT side, avg(p) AS league FROM e GROUP BY side),
r AS (SELECT *, row_number() OVER (PARTITION BY team, side
                                   ORDER BY start_ts DESC NULLS LAST, game_id DESC) AS k FROM e),
f AS (SELECT team, side, sum(coalesce(p, 0) * [0.35, 0.25, 0.2, 0.15, 0.05][k]) /
             sum([0.35, 0.25, 0.2, 0.15, 0.05][k]) AS recent FROM r WHERE k <= 5 GROUP BY ALL)
SELECT team, side, count(*) AS games, avg(p) AS avg, avg(p) - any_value(league) AS strength,
       any_value(recent) - avg(p) AS form
FROM e JOIN lg USING (side) JOIN f USING (team, side) GROUP BY team, side"""

H2H_FACTOR_SQL = f"""
WITH {CURRENT_GAMES_CTE},
r AS ({_RESOLVED_SQL}),
m AS (SELECT r.request_id, r.away_team AS req_away, g.home_team AS host,
             coalesce(g.home_points - g.away_points, 0) AS margin,
             row_number() OVER (PARTITION BY r.request_id
                                ORDER BY g.start_ts DESC NULLS LAST, g.game_id DESC) AS k,
             count(*) OVER (PARTITION BY r.request_id) AS n
      FROM r JOIN cg g ON (g.home_team = r.home_team AND g.away_team = r.away_team)
                       OR (g.home_team = r.away_team AND g.away_team = r.home_team)),
a AS (SELECT request_id, any_value(n) AS n,
             sum(margin * [0.5, 0.3, 0.2][k]) / 3 AS raw,
             any_value(host) FILTER (WHERE k = 1) AS latest_host, any_value(req_away) AS req_away
      FROM m WHERE k <= 3 GROUP BY request_id)
SELECT r.request_id, coalesce(a.n, 0) AS meetings,
  CASE WHEN coalesce(a.n, 0) < 3 THEN 0.0 WHEN a.latest_host = a.req_away THEN -a.raw ELSE a.raw END
    AS h2h_factor
FROM r LEFT JOIN a USING (request_id)"""

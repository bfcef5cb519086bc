"""Per-game feature jobs and the whole feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators import features as ft
from matchframe.operators import games as g
from matchframe.operators import lookups as lk
from matchframe.operators.cleaning import presence_flags, side_means
from matchframe.session import cut_lineage
from matchframe.sources.tables import RATING_COLUMNS, WEATHER_READINGS
from matchframe.plans.base import (CURRENT_GAMES_CTE, GAME_LINES_CTE,
                                   RATINGS_CTE, current, tables)

SIDES = g.SIDES


def _pick(df: DataFrame, *cols) -> DataFrame:
    return df.select("game_id", *cols)


def _sided(*names):
    return [f"{s}_{n}" for s in SIDES for n in names]


def _ord(side):
    return f"PARTITION BY {side}_team_id, season ORDER BY start_ts ASC NULLS LAST, game_id"


def _ord_all(side):
    return f"PARTITION BY {side}_team_id ORDER BY start_ts ASC NULLS LAST, game_id"


def rest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days since each side's previous game on the same side."""
    return _pick(ft.rest_days(current(spark, data_dir)),
                 "home_rest_days", "away_rest_days")


def _rest_sql(side):
    return (f"CASE WHEN start_ts IS NOT NULL THEN CAST(floor(epoch_us(start_ts - lag(start_ts) "
            f"OVER (PARTITION BY {side}_team_id, start_ts IS NULL ORDER BY start_ts, game_id))"
            f" / 86400000000.0) AS BIGINT) END")


REST_DAYS_SQL = f"""
WITH {CURRENT_GAMES_CTE}
SELECT game_id, {_rest_sql('home')} AS home_rest_days, {_rest_sql('away')} AS away_rest_days
FROM cg"""


def rest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rest advantage, total rest and short / long rest flags."""
    out = ft.rest_features(ft.rest_days(current(spark, data_dir)))
    return _pick(out, "rest_advantage", "total_rest", "home_short_rest",
                 "home_long_rest", "away_short_rest", "away_long_rest")


REST_FEATURES_SQL = f"""
WITH {CURRENT_GAMES_CTE},
r AS (SELECT game_id, {_rest_sql('home')} AS h, {_rest_sql('away')} AS a FROM cg)
SELECT game_id, h - a AS rest_advantage, h + a AS total_rest,
  CAST(coalesce(h < 6, false) AS INT) AS home_short_rest, CAST(coalesce(h > 8, false) AS INT) AS home_long_rest,
  CAST(coalesce(a < 6, false) AS INT) AS away_short_rest, CAST(coalesce(a > 8, false) AS INT) AS away_long_rest
FROM r"""


def streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win flag and running win / loss streaks per side within the season."""
    return _pick(ft.streaks(current(spark, data_dir)),
                 *_sided("won", "win_streak", "loss_streak", "streak"))


def _streak_sql(side, opp):
    return f"""{side}_s AS (
  SELECT game_id, won, CAST(row_number() OVER (PARTITION BY {side}_team_id, season, won, grp
                              ORDER BY start_ts ASC NULLS LAST, game_id) AS INT) AS len FROM (
    SELECT *, row_number() OVER ({_ord(side)})
              - row_number() OVER (PARTITION BY {side}_team_id, season, won
                                   ORDER BY start_ts ASC NULLS LAST, game_id) AS grp
    FROM (SELECT *, CAST(coalesce({side}_points > {opp}_points, false) AS INT) AS won FROM cg)))"""


STREAKS_SQL = f"""
WITH {CURRENT_GAMES_CTE}, {_streak_sql('home', 'away')}, {_streak_sql('away', 'home')}
SELECT game_id, h.won AS home_won,
  CASE WHEN h.won = 1 THEN h.len ELSE 0 END AS home_win_streak,
  CASE WHEN h.won = 0 THEN h.len ELSE 0 END AS home_loss_streak,
  CASE WHEN h.won = 1 THEN h.len ELSE -h.len END AS home_streak,
  a.won AS away_won,
  CASE WHEN a.won = 1 THEN a.len ELSE 0 END AS away_win_streak,
  CASE WHEN a.won = 0 THEN a.len ELSE 0 END AS away_loss_streak,
  CASE WHEN a.won = 1 THEN a.len ELSE -a.len END AS away_streak
FROM home_s h JOIN away_s a USING (game_id)"""


def scoring_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding, last-3 and last-5 scoring across seasons and in-season
    expanding scoring, per side."""
    return _pick(ft.scoring_history(current(spark, data_dir)),
                 *_sided("historical_scoring", "last3_avg", "last5_avg",
                         "venue_scoring"))


def _hist_sql(side):
    p = f"{side}_points"
    return (f"avg({p}) OVER ({_ord_all(side)} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {side}_historical_scoring, "
            f"avg({p}) OVER ({_ord_all(side)} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS {side}_last3_avg, "
            f"avg({p}) OVER ({_ord_all(side)} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS {side}_last5_avg, "
            f"avg({p}) OVER ({_ord(side)} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {side}_venue_scoring")


SCORING_HISTORY_SQL = f"""
WITH {CURRENT_GAMES_CTE}
SELECT game_id, {_hist_sql('home')}, {_hist_sql('away')} FROM cg"""


def season_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season scoring mean and deviation per side, point difference and
    scoring efficiency."""
    return _pick(ft.season_scoring(current(spark, data_dir)),
                 *_sided("season_avg", "season_std", "point_diff",
                         "scoring_efficiency"))


def _season_sql(side, opp):
    part = f"PARTITION BY {side}_team_id, season"
    return (f"avg({side}_points) OVER ({part}) AS {side}_season_avg, "
            f"stddev_samp({side}_points) OVER ({part}) AS {side}_season_std, "
            f"{side}_points - {opp}_points AS {side}_point_diff, "
            f"CASE WHEN avg({side}_points) OVER ({part}) <> 0 THEN "
            f"{side}_points / avg({side}_points) OVER ({part}) END AS {side}_scoring_efficiency")


SEASON_SCORING_SQL = f"""
WITH {CURRENT_GAMES_CTE}
SELECT game_id, {_season_sql('home', 'away')}, {_season_sql('away', 'home')} FROM cg"""


def conference_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conference season win rates per side and ordered-pair home win rate."""
    return _pick(ft.conference_records(current(spark, data_dir)),
                 "home_conf_win_rate", "away_conf_win_rate",
                 "conf_vs_conf_history")


CONFERENCE_RECORDS_SQL = f"""
WITH {CURRENT_GAMES_CTE},
x AS (SELECT *, home_team_info.conference AS hc, away_team_info.conference AS ac,
             CAST(coalesce(home_points > away_points, false) AS INT) AS hw,
             CAST(coalesce(away_points > home_points, false) AS INT) AS aw FROM cg)
SELECT game_id,
  CASE WHEN hc IS NOT NULL THEN avg(hw) OVER (PARTITION BY season, hc) END AS home_conf_win_rate,
  CASE WHEN ac IS NOT NULL THEN avg(aw) OVER (PARTITION BY season, ac) END AS away_conf_win_rate,
  CASE WHEN hc IS NOT NULL AND ac IS NOT NULL THEN avg(hw) OVER (PARTITION BY hc, ac) END
    AS conf_vs_conf_history
FROM x"""


def season_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host's home-game index in the season, weeks remaining and progress."""
    return _pick(ft.season_timing(current(spark, data_dir)),
                 "games_into_season", "games_remaining", "season_progress")


SEASON_TIMING_SQL = f"""
WITH {CURRENT_GAMES_CTE}
SELECT game_id, CAST(row_number() OVER ({_ord('home')}) - 1 AS INT) AS games_into_season,
  CAST(max(week) OVER (PARTITION BY season) - week AS INT) AS games_remaining,
  week / max(week) OVER (PARTITION BY season) AS season_progress
FROM cg"""


def game_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rivalry and big-game flags from excitement."""
    return _pick(ft.game_importance(current(spark, data_dir)),
                 "rivalry_game", "big_game")


GAME_IMPORTANCE_SQL = f"""
WITH {CURRENT_GAMES_CTE}
SELECT game_id,
  CAST(coalesce(excitement > avg(excitement) OVER (PARTITION BY home_team_id, away_team_id)
       + stddev_samp(excitement) OVER (PARTITION BY home_team_id, away_team_id), false) AS INT)
    AS rivalry_game,
  CAST(coalesce(excitement > (SELECT quantile_cont(excitement, 0.75) FROM cg), false) AS INT)
    AS big_game
FROM cg"""


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-3 and last-6 scoring per side within the season and the gap."""
    return _pick(ft.momentum(current(spark, data_dir)),
                 *_sided("points_last3", "points_last6", "points_momentum"),
                 "home_in_form", "away_in_form")


def _mom_sql(side):
    p = f"{side}_points"
    l3 = f"avg({p}) OVER ({_ord(side)} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"
    l6 = f"avg({p}) OVER ({_ord(side)} ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)"
    return (f"{l3} AS {side}_points_last3, {l6} AS {side}_points_last6, "
            f"{l3} - {l6} AS {side}_points_momentum, "
            f"CAST(coalesce({l3} - {l6} > 0, false) AS INT) AS {side}_in_form")


MOMENTUM_SQL = f"""
WITH {CURRENT_GAMES_CTE}
SELECT game_id, {_mom_sql('home')}, {_mom_sql('away')} FROM cg"""


def win_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency-weighted quality of recent wins per side within the season."""
    return _pick(ft.win_quality(current(spark, data_dir)),
                 "home_win_quality", "away_win_quality")


def _wq_sql(side, opp):
    d = f"({side}_points - {opp}_points)"
    return f"""{side}_q AS (
  SELECT game_id, avg(raw) OVER ({_ord(side)} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS v FROM (
    SELECT *, {d} * CAST(coalesce({d} > 0, false) AS INT)
              * exp(-(count(*) OVER (PARTITION BY {side}_team_id, season)
                      - row_number() OVER ({_ord(side)})) / 3.0) AS raw FROM cg))"""


WIN_QUALITY_SQL = f"""
WITH {CURRENT_GAMES_CTE}, {_wq_sql('home', 'away')}, {_wq_sql('away', 'home')}
SELECT game_id, h.v AS home_win_quality, a.v AS away_win_quality
FROM home_q h JOIN away_q a USING (game_id)"""


def schedule_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean strength of the opponents each side has faced."""
    t = tables(spark, data_dir)
    return _pick(ft.schedule_strength(g.current_games(t.games), t.team_ratings),
                 *_sided("sos_elo", "sos_fpi", "sos_srs"))


def _sos_sql(side, opp):
    w = f"OVER ({_ord(side)} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    return (f"avg({opp}_start_elo) {w} AS {side}_sos_elo, avg({opp[0]}r.fpi) {w} AS {side}_sos_fpi, "
            f"avg({opp[0]}r.srs) {w} AS {side}_sos_srs")


SCHEDULE_STRENGTH_SQL = f"""
WITH {CURRENT_GAMES_CTE}, {RATINGS_CTE}
SELECT game_id, {_sos_sql('home', 'away')}, {_sos_sql('away', 'home')}
FROM cg LEFT JOIN r hr ON hr.team_id = cg.home_team_id AND hr.year = cg.season
        LEFT JOIN r ar ON ar.team_id = cg.away_team_id AND ar.year = cg.season"""


def conference_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conference mean ratings per side and season, and the conference
    Elo rank of each game in its season."""
    t = tables(spark, data_dir)
    out = ft.conference_strength(g.current_games(t.games), t.team_ratings)
    return _pick(out, *_sided("conf_elo", "conf_fpi", "conf_srs", "conf_rank"))


def _cs_sql(side):
    c = f"{side}_team_info.conference"
    part = f"PARTITION BY season, {c}"
    return (f"CASE WHEN {c} IS NOT NULL THEN avg({side}_start_elo) OVER ({part}) END AS {side}_conf_elo, "
            f"CASE WHEN {c} IS NOT NULL THEN avg({side[0]}r.fpi) OVER ({part}) END AS {side}_conf_fpi, "
            f"CASE WHEN {c} IS NOT NULL THEN avg({side[0]}r.srs) OVER ({part}) END AS {side}_conf_srs")


CONFERENCE_STRENGTH_SQL = f"""
WITH {CURRENT_GAMES_CTE}, {RATINGS_CTE},
x AS (SELECT game_id, season, {_cs_sql('home')}, {_cs_sql('away')}
      FROM cg LEFT JOIN r hr ON hr.team_id = cg.home_team_id AND hr.year = cg.season
              LEFT JOIN r ar ON ar.team_id = cg.away_team_id AND ar.year = cg.season)
SELECT game_id, home_conf_elo, home_conf_fpi, home_conf_srs,
  CASE WHEN home_conf_elo IS NOT NULL THEN
    (rank() OVER (PARTITION BY season, home_conf_elo IS NULL ORDER BY home_conf_elo DESC)
     + count(*) OVER (PARTITION BY season, home_conf_elo) * 1.0 / 2 - 0.5) END AS home_conf_rank,
  away_conf_elo, away_conf_fpi, away_conf_srs,
  CASE WHEN away_conf_elo IS NOT NULL THEN
    (rank() OVER (PARTITION BY season, away_conf_elo IS NULL ORDER BY away_conf_elo DESC)
     + count(*) OVER (PARTITION BY season, away_conf_elo) * 1.0 / 2 - 0.5) END AS away_conf_rank
FROM x"""


def season_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early / Mid / Late label by the league-wide tertiles of week."""
    return _pick(ft.season_period(current(spark, data_dir)), "season_period")


SEASON_PERIOD_SQL = f"""
WITH {CURRENT_GAMES_CTE},
e AS (SELECT quantile_cont(week, 1/3) AS e1, quantile_cont(week, 2/3) AS e2 FROM cg)
SELECT game_id, CASE WHEN week <= e1 THEN 'Early' WHEN week <= e2 THEN 'Mid' ELSE 'Late' END
  AS season_period FROM cg, e"""


def expected_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected total from the over/under and its product with the host's
    offensive efficiency."""
    t = tables(spark, data_dir)
    gl = g.with_line_values(g.current_games(t.games), t.betting_lines)
    return _pick(ft.expected_scoring(gl, t.team_ratings), "expected_scoring",
                 "scoring_efficiency_interaction")


EXPECTED_SCORING_SQL = f"""
WITH {CURRENT_GAMES_CTE}, {GAME_LINES_CTE}, {RATINGS_CTE},
x AS (SELECT cg.game_id, gl.over_under, r.fpi_offensive_efficiency AS eff
      FROM cg LEFT JOIN gl USING (game_id)
              LEFT JOIN r ON r.team_id = cg.home_team_id AND r.year = cg.season)
SELECT game_id, coalesce(over_under, (SELECT avg(over_under) FROM x)) AS expected_scoring,
  coalesce(over_under, (SELECT avg(over_under) FROM x)) * eff * 1.1 AS scoring_efficiency_interaction
FROM x"""


# --- the whole feature table ----------------------------------------------

# Columns the window and group features read.
SERIES_COLUMNS = ["game_id", "season", "week", "start_ts", "home_team_id", "away_team_id",
                  "home_points", "away_points", "home_start_elo", "away_start_elo",
                  "excitement", "home_team_info", "away_team_info", "over_under"]


def feature_table(games: DataFrame, lines: DataFrame, weather: DataFrame,
                  ratings: DataFrame, metrics: DataFrame,
                  dedupe: bool = True, filled: DataFrame | None = None) -> DataFrame:
    """One row per game with every cleaning, lookup and window feature.

    ``filled`` can give values per ``game_id`` that take the place of the
    columns of the same name before any feature is built from them.

    Order: current games, optional de-duplication, first parseable line,
    weather, both sides' seventeen season ratings with side means and
    presence flags, rolling team metrics, head-to-head, then the window
    features.  Windows sharing a partitioning run next to each other so
    Spark shuffles once per partitioning.
    """
    cg = g.current_games(games)
    if dedupe:
        cg = g.dedupe_games(cg)
    base = g.flatten_team_info(cg)
    base = g.with_line_values(base, lines)
    base = g.with_weather(base, weather, tuple(WEATHER_READINGS))
    base = g.with_side_ratings(base, ratings, tuple(RATING_COLUMNS))
    if filled is not None:
        base = base.drop(*[c for c in filled.columns if c != "game_id"]).join(filled, "game_id", "left")
    base = base.withColumns({f"{b}_mean": F.coalesce(
        (F.col(f"home_{b}") + F.col(f"away_{b}")) / 2, f"home_{b}", f"away_{b}")
        for b in ("elo", "fpi", "srs")})
    base = presence_flags(base)
    base = lk.rolling_metrics(base, metrics, 5)
    base = base.join(lk.head_to_head(cg, 3), "game_id", "left")
    # The window features are computed on a narrow projection of the
    # checkpointed base table and joined back once, so the many window
    # shuffles move a dozen columns per game rather than the whole table.
    # Group aggregates come from the same narrow table and are joined back,
    # so the plan grows linearly with the feature steps.
    base = cut_lineage(base)
    narrow = base.select(*[c for c in SERIES_COLUMNS if c in base.columns])
    out = narrow
    for side in SIDES:
        out = ft.across_seasons(out, sides=(side,))
        out = ft.streaks(out, sides=(side,))
        out = ft.momentum(out, sides=(side,))
        out = ft.win_quality(out, sides=(side,))
        if side == "home":
            out = ft.season_timing(out, source=narrow)
        out = ft.schedule_strength(out, ratings, sides=(side,))
    out = ft.rest_features(out)
    out = ft.season_scoring(out, source=narrow)
    out = ft.conference_records(out, source=narrow)
    out = ft.game_importance(out, source=narrow)
    out = ft.conference_strength(out, ratings, source=narrow)
    out = ft.season_period(out, source=narrow)
    out = ft.expected_scoring(out, ratings, source=narrow)
    derived = [c for c in out.columns if c not in narrow.columns]
    out = base.join(out.select("game_id", *derived), "game_id")
    out = ft.rating_interactions(out)
    out = ft.form_interactions(out)
    return out


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide per-game feature table over all current, de-duplicated
    games: lines, weather, ratings, metrics and every derived feature."""
    t = tables(spark, data_dir)
    return feature_table(t.games, t.betting_lines, t.game_weather,
                         t.team_ratings, t.team_metrics)


def rating_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host-minus-visitor rating, efficiency, EPA and conference differences
    and their products with rest advantage."""
    t = tables(spark, data_dir)
    cg = g.current_games(t.games)
    x = side_means(cg, t.team_ratings)
    x = lk.rolling_metrics(x, t.team_metrics, 5)
    x = ft.rest_features(ft.rest_days(x))
    x = ft.conference_strength(x, t.team_ratings, source=cg)
    out = ft.rating_interactions(x)
    keep = [c for c in out.columns if c.endswith("_diff") or c.startswith("rest_x_")]
    return out.select("game_id", "rest_advantage", *keep)


def form_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host-minus-visitor momentum, win quality, conference rank and form,
    scaled by rest advantage and season progress."""
    t = tables(spark, data_dir)
    cg = g.current_games(t.games)
    x = ft.momentum(ft.win_quality(cg))
    x = ft.conference_strength(x, t.team_ratings, source=cg)
    x = ft.season_timing(ft.rest_features(ft.rest_days(x)), source=cg)
    out = ft.form_interactions(x)
    keep = [c for c in out.columns if c.endswith("_diff")]
    return out.select("game_id", "rest_advantage", "season_progress", *keep)

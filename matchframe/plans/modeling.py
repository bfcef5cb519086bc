"""Model preparation and evaluation jobs on the fourteen pre-game features.

The evaluation jobs score stand-in predictions that are themselves built
from the tables (a least-squares line of margin on Elo difference and the
training mean total), so every metric has an exact expected value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators import games as g
from matchframe.operators import modeling as md
from matchframe.operators.quantiles import add_quantiles, fit_quantiles
from matchframe.operators.stats import with_scalars
from matchframe.plans.base import CURRENT_GAMES_CTE, WEATHER_CTE, tables
from matchframe.session import cut_lineage


def scored_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current scored games with targets and the fourteen features."""
    t = tables(spark, data_dir)
    cg = g.current_games(t.games)
    feats = md.pregame_features(cg, t.game_weather)
    keep = [c for c in cg.columns if c not in md.FEATURES]
    return md.game_targets(cg.select(*keep)).join(feats, "game_id")


def split_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored games split in time: latest season test, earlier train.

    The table feeds several aggregations and fits, so it is written once to
    the checkpoint folder rather than recomputed by each of them.
    """
    return cut_lineage(md.temporal_split(scored_games(spark, data_dir)))


def pregame_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen pre-game model inputs of every current game."""
    t = tables(spark, data_dir)
    return md.pregame_features(g.current_games(t.games), t.game_weather)


def _rest_sql(side):
    return (f"CASE WHEN start_ts IS NOT NULL THEN CAST(floor(epoch_us(start_ts - lag(start_ts) "
            f"OVER (PARTITION BY {side}_team_id, start_ts IS NULL ORDER BY start_ts, game_id))"
            f" / 86400000000.0) AS DOUBLE) END")


PREGAME_FEATURES_SQL = f"""
WITH {CURRENT_GAMES_CTE}, {WEATHER_CTE},
x AS (SELECT cg.*, {_rest_sql('home')} AS hr, {_rest_sql('away')} AS ar FROM cg)
SELECT game_id, home_start_elo AS home_elo, away_start_elo AS away_elo,
  home_start_elo - away_start_elo AS elo_diff,
  CAST(home_start_elo IS NULL OR away_start_elo IS NULL AS DOUBLE) AS elo_missing,
  hr AS home_rest_days, ar AS away_rest_days, hr - ar AS rest_advantage,
  CAST(coalesce(neutral_site, false) AS DOUBLE) AS neutral_site,
  CAST(coalesce(conference_game, false) AS DOUBLE) AS conference_game,
  CAST(week AS DOUBLE) AS week, w.temperature, w.wind_speed, w.humidity, w.precipitation
FROM x LEFT JOIN w USING (game_id)"""


def game_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored games with margin and total."""
    t = tables(spark, data_dir)
    return md.game_targets(g.current_games(t.games)).select(
        "game_id", "season", "home_points", "away_points", "margin", "total")


GAME_TARGETS_SQL = f"""
WITH {CURRENT_GAMES_CTE}
SELECT game_id, season, home_points, away_points, home_points - away_points AS margin,
       home_points + away_points AS total
FROM cg WHERE home_points IS NOT NULL AND away_points IS NOT NULL"""

SPLIT_CTE = f"""{CURRENT_GAMES_CTE},
tg AS (SELECT * FROM cg WHERE home_points IS NOT NULL AND away_points IS NOT NULL),
sp AS (SELECT tg.*, home_points - away_points AS margin, home_points + away_points AS total,
         CASE WHEN season = (SELECT max(season) FROM tg) THEN 'test' ELSE 'train' END AS split,
         coalesce(home_start_elo - away_start_elo, 0) AS x
       FROM tg)"""


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest season of scored games is test, earlier seasons train."""
    t = tables(spark, data_dir)
    return md.temporal_split(md.game_targets(g.current_games(t.games))).select(
        "game_id", "season", "split")


TEMPORAL_SPLIT_SQL = f"""
WITH {SPLIT_CTE}
SELECT game_id, season, split FROM sp"""


def week_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole weeks of each season held out at random (seeded) as test."""
    t = tables(spark, data_dir)
    return md.week_split(md.game_targets(g.current_games(t.games))).select(
        "game_id", "season", "week", "split")


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conference and season-type codes learned from training seasons."""
    t = tables(spark, data_dir)
    x = md.temporal_split(md.game_targets(g.current_games(t.games))).withColumns({
        "home_conference": F.col("home_team_info.conference"),
        "away_conference": F.col("away_team_info.conference")})
    out = md.encode_labels(x, ["home_conference", "away_conference", "season_type"])
    return out.select("game_id", "split", "home_conference_code",
                      "away_conference_code", "season_type_code")


def _vocab_sql(col):
    return f"""(SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INT) AS code FROM (
      SELECT DISTINCT {col} AS v FROM sp WHERE split = 'train' AND {col} IS NOT NULL
      UNION SELECT 'unknown'))"""


ENCODE_LABELS_SQL = f"""
WITH {SPLIT_CTE},
hv AS {_vocab_sql('home_team_info.conference')},
av AS {_vocab_sql('away_team_info.conference')},
sv AS {_vocab_sql('season_type')}
SELECT game_id, split,
  coalesce(hv.code, (SELECT code FROM hv WHERE v = 'unknown')) AS home_conference_code,
  coalesce(av.code, (SELECT code FROM av WHERE v = 'unknown')) AS away_conference_code,
  coalesce(sv.code, (SELECT code FROM sv WHERE v = 'unknown')) AS season_type_code
FROM sp LEFT JOIN hv ON hv.v = sp.home_team_info.conference
        LEFT JOIN av ON av.v = sp.away_team_info.conference
        LEFT JOIN sv ON sv.v = sp.season_type"""


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen features with NULLs filled by training medians."""
    return md.median_impute(split_games(spark, data_dir)).select(
        "game_id", "split", *md.FEATURES)


FEATURED_SPLIT_CTE = f"""{SPLIT_CTE}, f AS ({PREGAME_FEATURES_SQL}),
t AS (SELECT sp.game_id, sp.split, sp.home_points, sp.away_points, sp.margin,
             f.* EXCLUDE (game_id) FROM sp JOIN f USING (game_id))"""

MEDIAN_IMPUTE_SQL = f"""
WITH {FEATURED_SPLIT_CTE},
m AS (SELECT {", ".join(f"quantile_cont({c}, 0.5) AS m_{c}" for c in md.FEATURES)}
      FROM t WHERE split = 'train')
SELECT game_id, split, {", ".join(f"coalesce({c}, m_{c}) AS {c}" for c in md.FEATURES)}
FROM t, m"""

_MEDIAN_DEFAULTS = ["home_rest_days", "away_rest_days", "week", "temperature", "wind_speed",
                    "humidity", "precipitation"]

INFERENCE_DEFAULTS_SQL = f"""
WITH {FEATURED_SPLIT_CTE},
tr AS (SELECT * FROM t WHERE split = 'train'),
e AS (SELECT home_elo AS v FROM tr UNION ALL SELECT away_elo FROM tr)
{" UNION ALL ".join(
    f"SELECT '{c}' AS name, coalesce((SELECT quantile_cont({c}, 0.5) FROM tr), "
    f"{md.FALLBACK_DEFAULTS[c]}) AS value" for c in _MEDIAN_DEFAULTS)}
UNION ALL SELECT 'elo', coalesce((SELECT quantile_cont(v, 0.5) FROM e), {md.FALLBACK_DEFAULTS['elo']})
UNION ALL SELECT 'home_score_mean', (SELECT avg(home_points) FROM tr)
UNION ALL SELECT 'away_score_mean', (SELECT avg(away_points) FROM tr)
UNION ALL SELECT 'margin_mean', (SELECT avg(margin) FROM tr)"""


def inference_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defaults for scoring matchups, learned from the training seasons."""
    s = split_games(spark, data_dir)
    return md.inference_defaults(s.where(F.col("split") == "train"))


def baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test MAE of the training means and of the Elo line for margin."""
    s = split_games(spark, data_dir)
    line = md.elo_line(s.where(F.col("split") == "train"))
    test = with_scalars(s.where(F.col("split") == "test"), line)
    x = F.coalesce(F.col("elo_diff"), F.lit(0.0))
    err = test.agg(
        F.avg(F.abs(F.col("margin") - F.col("margin_mean"))).alias("m_naive"),
        F.avg(F.abs(F.col("total") - F.col("total_mean"))).alias("t_naive"),
        F.avg(F.abs(F.col("margin") - (F.col("a") + F.col("b") * x))).alias("m_line"))
    one = with_scalars(err, line)
    null = F.lit(None).cast("double")

    def row(baseline, target, a, b, mae):
        return F.struct(F.lit(baseline).alias("baseline"), F.lit(target).alias("target"),
                        a.alias("a"), b.alias("b"), mae.alias("mae"))

    return one.select(F.inline(F.array(
        row("naive_mean", "margin", F.col("margin_mean"), null, F.col("m_naive")),
        row("naive_mean", "total", F.col("total_mean"), null, F.col("t_naive")),
        row("elo_line", "margin", F.col("a"), F.col("b"), F.col("m_line")))))


BASELINE_ERRORS_SQL = f"""
WITH {SPLIT_CTE},
l AS (SELECT regr_intercept(margin, x) AS a, regr_slope(margin, x) AS b, avg(margin) AS mm,
             avg(total) AS tm FROM sp WHERE split = 'train')
SELECT 'naive_mean' AS baseline, 'margin' AS target, mm AS a, NULL::DOUBLE AS b,
       avg(abs(margin - mm)) AS mae FROM sp, l WHERE split = 'test' GROUP BY mm
UNION ALL
SELECT 'naive_mean', 'total', tm, NULL, avg(abs(total - tm)) FROM sp, l WHERE split = 'test' GROUP BY tm
UNION ALL
SELECT 'elo_line', 'margin', a, b, avg(abs(margin - (a + b * x))) FROM sp, l
WHERE split = 'test' GROUP BY a, b"""

PREDS_CTE = f"""{SPLIT_CTE},
l AS (SELECT regr_intercept(margin, x) AS a, regr_slope(margin, x) AS b,
             avg(total) AS tm FROM sp WHERE split = 'train'),
p AS (SELECT sp.*, a + b * x AS pm, tm AS pt FROM sp, l WHERE split = 'test')"""


def _preds(spark, data_dir):
    return md.stand_in_predictions(split_games(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error metrics of margin and total predictions on the test season."""
    p = _preds(spark, data_dir)
    cols = ["n", "mae", "rmse", "r2"] + [f"within_{k}" for k in md.WITHIN]
    m = md.regression_metrics(p, "margin", "pred_margin").select(
        F.lit("margin").alias("target"), *cols)
    t = md.regression_metrics(p, "total", "pred_total").select(
        F.lit("total").alias("target"), *cols)
    return m.unionByName(t)


def _reg_sql(target, pred):
    within = ", ".join(f"avg(CASE WHEN abs({pred} - {target}) <= {k} THEN 1.0 ELSE 0.0 END) AS within_{k}"
                       for k in md.WITHIN)
    return (f"SELECT '{target}' AS target, count(*) AS n, avg(abs({pred} - {target})) AS mae, "
            f"sqrt(avg(({pred} - {target}) ^ 2)) AS rmse, "
            f"CASE WHEN var_pop({target}) > 0 THEN 1 - avg(({pred} - {target}) ^ 2) / var_pop({target}) END AS r2, "
            f"{within} FROM p")


REGRESSION_METRICS_SQL = f"""
WITH {PREDS_CTE}
{_reg_sql('margin', 'pm')}
UNION ALL
{_reg_sql('total', 'pt')}"""


def outcome_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recovered-score MAE and winner accuracy on the test season."""
    return md.outcome_metrics(_preds(spark, data_dir))


OUTCOME_METRICS_SQL = f"""
WITH {PREDS_CTE}
SELECT count(*) AS n,
  (avg(abs((pt + pm) / 2 - home_points)) + avg(abs((pt - pm) / 2 - away_points))) / 2 AS score_mae,
  avg(CASE WHEN margin <> 0 THEN CAST(sign(pm) = sign(margin) AS DOUBLE) END) AS winner_accuracy,
  count(*) FILTER (WHERE margin = 0) AS ties
FROM p"""


def spread_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread and total errors, sign accuracy and bracketed total RMSE."""
    return md.spread_metrics(_preds(spark, data_dir))


def _bracket_sql(lo, hi):
    return (f"SELECT 'total_rmse_{lo}_{hi}', count(*), sqrt(avg((pt - total) ^ 2)) FROM p "
            f"WHERE total BETWEEN {lo} AND {hi} HAVING count(*) > 0")


SPREAD_METRICS_SQL = f"""
WITH {PREDS_CTE}
SELECT 'spread_rmse' AS metric, count(*) AS n, sqrt(avg((pm - margin) ^ 2)) AS value FROM p
UNION ALL SELECT 'spread_mae', count(*), avg(abs(pm - margin)) FROM p
UNION ALL SELECT 'total_rmse', count(*), sqrt(avg((pt - total) ^ 2)) FROM p
UNION ALL SELECT 'total_mae', count(*), avg(abs(pt - total)) FROM p
UNION ALL SELECT 'sign_accuracy', count(*), avg(CAST(sign(pm) = sign(margin) AS DOUBLE)) FROM p
{''.join(' UNION ALL ' + _bracket_sql(lo, hi) for lo, hi in md.TOTAL_BRACKETS)}"""


def prediction_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against actual team scores: means, ranges, home advantage."""
    return md.prediction_sanity(_preds(spark, data_dir))


def _sanity_sql():
    cols = {("home", "predicted"): "(pt + pm) / 2", ("away", "predicted"): "(pt - pm) / 2",
            ("home", "actual"): "home_points", ("away", "actual"): "away_points"}
    parts = []
    for (side, kind), e in cols.items():
        home = cols[("home", kind)]
        away = cols[("away", kind)]
        parts.append(f"SELECT '{side}' AS side, '{kind}' AS kind, avg({e}) AS mean, "
                     f"min({e}) AS min, max({e}) AS max, avg({home}) - avg({away}) AS home_advantage, "
                     f"count(*) FILTER (WHERE {e} < 0 OR {e} > 100) AS out_of_range FROM p")
    return f"WITH {PREDS_CTE}\n" + "\nUNION ALL ".join(parts)


PREDICTION_SANITY_SQL = _sanity_sql()


def score_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host and visitor score ranges for each test game."""
    return md.score_intervals(md.interval_bounds(split_games(spark, data_dir)))


SCORE_INTERVALS_SQL = f"""
WITH {PREDS_CTE},
q AS (SELECT quantile_cont(margin - (a + b * x), 0.1) AS r10, quantile_cont(margin - (a + b * x), 0.9) AS r90,
             quantile_cont(total, 0.1) AS t10, quantile_cont(total, 0.9) AS t90
      FROM sp, l WHERE split = 'train'),
bnd AS (SELECT game_id, pm + r10 AS m_lo, pm + r90 AS m_hi, t10 AS t_lo, t90 AS t_hi FROM p, q)
SELECT game_id, round(greatest((t_lo + m_lo) / 2, 0), 1) AS home_low,
  round(greatest((t_hi + m_hi) / 2, 0), 1) AS home_high,
  round(greatest((t_lo - m_hi) / 2, 0), 1) AS away_low,
  round(greatest((t_hi - m_lo) / 2, 0), 1) AS away_high,
  round(m_lo, 1) AS margin_low, round(m_hi, 1) AS margin_high
FROM bnd"""


def _importances_sql(target, name="imps"):
    """CTEs ending in ``name``: |Pearson r| of each feature with ``target``
    over training rows where both are present, 0 when undefined."""
    cols = ", ".join(md.FEATURES)
    return f"""{name}_raw AS (
  SELECT feature, coalesce(CASE WHEN count(*) >= 2 AND var_pop(v) > 0 AND var_pop(y) > 0
                                THEN abs(corr(v, y)) END, 0.0) AS importance
  FROM (SELECT * FROM (UNPIVOT (SELECT {target} AS y, {cols} FROM t WHERE split = 'train')
        ON {cols} INTO NAME feature VALUE v)) WHERE v IS NOT NULL AND y IS NOT NULL
  GROUP BY feature),
{name}_all AS (SELECT * FROM (VALUES {", ".join(f"('{c}')" for c in md.FEATURES)}) x(feature)),
{name} AS (SELECT a.feature, coalesce(r.importance, 0.0) AS importance
           FROM {name}_all a LEFT JOIN {name}_raw r USING (feature))"""


def _keyword_values():
    return ", ".join(f"('{g}', '{k}')" for g, ks in md.IMPORTANCE_GROUPS.items() for k in ks)


TOP_IMPORTANCES_SQL = f"""
WITH {FEATURED_SPLIT_CTE}, {_importances_sql('margin')},
lab AS (SELECT * FROM (VALUES {", ".join(f"('{c}', '{lab}')" for c, lab in
                                          zip(md.FEATURES, md.FEATURE_LABELS))}) x(feature, label)),
top AS (SELECT *, CAST(row_number() OVER (ORDER BY importance DESC, feature) AS INT) AS rank
        FROM imps QUALIFY rank <= 6)
SELECT rank, feature, label, importance,
  round(importance / CASE WHEN (SELECT sum(importance) FROM top) = 0 THEN 1
                          ELSE (SELECT sum(importance) FROM top) END, 4) AS share
FROM top JOIN lab USING (feature)"""

IMPORTANCE_GROUPS_SQL = f"""
WITH {FEATURED_SPLIT_CTE}, {_importances_sql('margin')},
kw AS (SELECT * FROM (VALUES {_keyword_values()}) x(feature_group, keyword)),
hits AS (SELECT DISTINCT feature_group, feature, importance FROM imps JOIN kw
         ON contains(lower(feature), keyword))
SELECT g.feature_group, count(h.feature) AS features, coalesce(sum(h.importance), 0.0) AS importance
FROM (SELECT DISTINCT feature_group FROM kw) g LEFT JOIN hits h USING (feature_group)
GROUP BY g.feature_group"""


def _groups_sql(imps):
    return (f"SELECT g.feature_group, coalesce(sum(h.importance), 0.0) AS importance "
            f"FROM (SELECT DISTINCT feature_group FROM kw) g LEFT JOIN ("
            f"SELECT DISTINCT feature_group, feature, importance FROM {imps} JOIN kw "
            f"ON contains(lower(feature), keyword)) h USING (feature_group) GROUP BY 1")


def _top10_sql(imps, col):
    return (f"SELECT feature AS name, importance AS {col} FROM {imps} "
            f"QUALIFY row_number() OVER (ORDER BY importance DESC, feature) <= 10")


COMPARE_IMPORTANCES_SQL = f"""
WITH {FEATURED_SPLIT_CTE}, {_importances_sql('home_points', 'ih')},
{_importances_sql('away_points', 'ia')},
kw AS (SELECT * FROM (VALUES {_keyword_values()}) x(feature_group, keyword)),
grp AS (SELECT 'group' AS kind, h.feature_group AS name, h.importance AS home, a.importance AS away
        FROM ({_groups_sql('ih')}) h JOIN ({_groups_sql('ia')}) a USING (feature_group)),
feat AS (SELECT 'feature' AS kind, coalesce(h.name, a.name) AS name, coalesce(h.home, 0.0) AS home,
             coalesce(a.away, 0.0) AS away
      FROM ({_top10_sql('ih', 'home')}) h FULL JOIN ({_top10_sql('ia', 'away')}) a USING (name))
SELECT kind, name, home, away, home - away AS difference
FROM (SELECT * FROM grp UNION ALL SELECT * FROM feat)
ORDER BY abs(home - away) DESC, kind, name"""


def _train_importances(spark, data_dir, target):
    s = split_games(spark, data_dir)
    return md.correlation_importances(s.where(F.col("split") == "train"), target)


def top_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six pre-game features most associated with margin."""
    return md.top_importances(_train_importances(spark, data_dir, "margin"), 6)


def importance_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin importance summed over five keyword groups."""
    return md.importance_groups(_train_importances(spark, data_dir, "margin"))


def compare_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-points against away-points importance by group and feature."""
    train = split_games(spark, data_dir).where(F.col("split") == "train")
    return md.compare_importances(md.correlation_importances(train, "home_points"),
                                  md.correlation_importances(train, "away_points"))


# --- jobs that fit models -------------------------------------------------

# Boosting settings the registered jobs pass: fewer, larger steps than the
# library defaults so a run takes seconds rather than minutes.
QUICK_GBT = {"maxIter": 40, "stepSize": 0.1}


def time_series_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four expanding time folds over the training seasons: each fold's
    validation bounds and the margin MAE of a model trained before it."""
    from matchframe.operators import training as tr
    s = split_games(spark, data_dir)
    return tr.time_series_cv(s.where(F.col("split") == "train"))


def yearly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One home-points model per season, scored on its held-out weeks."""
    from matchframe.operators import training as tr
    return tr.yearly_metrics(cut_lineage(md.week_split(scored_games(spark, data_dir))))


def train_segment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """A home-points forest per conference, season period and season that has
    more than 100 training rows, tested on held-out weeks of every season."""
    from matchframe.operators import features as ft
    from matchframe.operators import training as tr
    # Week tertiles are those of all current games, as in season_period.
    cg = g.current_games(tables(spark, data_dir).games)
    s = cut_lineage(md.week_split(scored_games(spark, data_dir)))
    return tr.segment_models(ft.season_period(s, source=cg))


def quantile_bounds(split: DataFrame) -> DataFrame:
    """Test games of ``split`` with the bounds of models fitted on its training games."""
    fitted = fit_quantiles(split.where(F.col("split") == "train"), md.FEATURES)
    return add_quantiles(split.where(F.col("split") == "test"), fitted)


def train_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """0.1 and 0.9 bounds of margin and total for every test game."""
    return quantile_bounds(split_games(spark, data_dir)).select(
        "game_id", "margin_lo", "margin_hi", "total_lo", "total_hi")

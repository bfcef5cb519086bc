"""Descriptive report jobs over the current games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.exprs import mean_of_present
from matchframe.operators import games as g
from matchframe.operators import standings
from matchframe.operators import stats as st
from matchframe.plans.base import (CURRENT_GAMES_CTE, GAME_LINES_CTE,
                                   RATINGS_CTE, WEATHER_CTE, current, tables)


def _with_lines(spark, data_dir):
    t = tables(spark, data_dir)
    return g.with_line_values(g.current_games(t.games), t.betting_lines)


def conference_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host conferences ranked by mean home points, with home win rate."""
    return st.conference_performance(current(spark, data_dir))


def deduped_conference_performance(spark: SparkSession, data_dir: str
                                   ) -> DataFrame:
    """Host conferences ranked by home win rate after removing repeat
    listings of the same game (see :func:`dedupe_games`)."""
    return st.conference_performance(
        g.dedupe_games(current(spark, data_dir)), order="win_rate")


DEDUPED_CONFERENCE_PERFORMANCE_SQL = f"""
WITH {CURRENT_GAMES_CTE},
d AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY home_team_id, home_team, away_team, week, season
                               ORDER BY start_ts ASC NULLS LAST, game_id) AS rn FROM cg) WHERE rn = 1)
SELECT home_team_info.conference AS conference, count(*) AS games,
       avg(home_points) AS home_points_mean, stddev_samp(home_points) AS home_points_std,
       avg(CASE WHEN home_points > away_points THEN 1 ELSE 0 END) AS home_win_rate
FROM d WHERE home_team_info.conference IS NOT NULL
GROUP BY 1 ORDER BY home_win_rate DESC, home_points_mean DESC NULLS LAST, conference"""

CONFERENCE_PERFORMANCE_SQL = f"""
WITH {CURRENT_GAMES_CTE}
SELECT home_team_info.conference AS conference, count(*) AS games,
       avg(home_points) AS home_points_mean, stddev_samp(home_points) AS home_points_std,
       avg(CASE WHEN home_points > away_points THEN 1 ELSE 0 END) AS home_win_rate
FROM cg WHERE home_team_info.conference IS NOT NULL
GROUP BY 1 ORDER BY home_points_mean DESC NULLS LAST, conference"""


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of every season, overall and within conferences."""
    return standings.season_standings(g.dedupe_games(current(spark, data_dir)))


def power_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team ratings of every season from results and opponents alone."""
    return standings.power_ratings(g.dedupe_games(current(spark, data_dir)))


def league_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row league summary: games, seasons, hosts and conferences."""
    return st.league_overview(current(spark, data_dir))


LEAGUE_OVERVIEW_SQL = f"""
WITH {CURRENT_GAMES_CTE}
SELECT count(*) AS games, count(DISTINCT season) AS seasons, min(season) AS first_season,
       max(season) AS last_season, count(DISTINCT home_team_id) AS hosts,
       (SELECT list(c ORDER BY c) FROM (
          SELECT DISTINCT home_team_info.conference AS c FROM cg WHERE c IS NOT NULL
          UNION SELECT DISTINCT away_team_info.conference FROM cg
          WHERE away_team_info.conference IS NOT NULL)) AS conferences
FROM cg"""


def team_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selectable ``'<conference> - <team>'`` labels of hosts."""
    return st.team_catalog(current(spark, data_dir))


TEAM_CATALOG_SQL = f"""
WITH {CURRENT_GAMES_CTE}
SELECT DISTINCT coalesce(home_team_info.conference, 'Unknown') || ' - ' || home_team AS label
FROM cg ORDER BY label"""


def scoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means and deviations of scores, Elo and lines; home win share."""
    return st.scoring_summary(_with_lines(spark, data_dir))


SCORING_SUMMARY_SQL = f"""
WITH {CURRENT_GAMES_CTE}, {GAME_LINES_CTE},
x AS (SELECT cg.*, gl.spread, gl.over_under, home_points + away_points AS total_points
      FROM cg LEFT JOIN gl USING (game_id)),
l AS (UNPIVOT (SELECT home_points, away_points, total_points, home_start_elo, away_start_elo,
                      spread, over_under FROM x)
      ON COLUMNS(*) INTO NAME measure VALUE v)
SELECT measure, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std FROM l GROUP BY measure
UNION ALL
SELECT 'home_win_pct', count(*), 100.0 * avg(CASE WHEN home_points > away_points THEN 1 ELSE 0 END),
       NULL FROM x"""


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of game measures."""
    return st.describe_columns(current(spark, data_dir))


def _unpivot_measures_sql(src: str) -> str:
    cols = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in st.GAME_MEASURES)
    return (f"(UNPIVOT (SELECT {cols} FROM {src}) ON COLUMNS(*) "
            f"INTO NAME column_name VALUE v)")


DESCRIBE_COLUMNS_SQL = f"""
WITH {CURRENT_GAMES_CTE}
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM {_unpivot_measures_sql('cg')} GROUP BY column_name"""


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: games, and rounded means and deviations of home points
    and of side-mean Elo, FPI and SRS season ratings."""
    t = tables(spark, data_dir)
    gm = g.with_side_ratings(g.current_games(t.games), t.team_ratings,
                             ("elo", "fpi", "srs"))
    gm = gm.withColumns({f"{x}_mean": mean_of_present(f"home_{x}", f"away_{x}")
                         for x in ("elo", "fpi", "srs")})
    return st.season_summary(gm)


SEASON_SUMMARY_SQL = f"""
WITH {CURRENT_GAMES_CTE}, {RATINGS_CTE},
x AS (SELECT cg.season, cg.home_points,
        coalesce((h.elo + a.elo) / 2, h.elo, a.elo) AS elo,
        coalesce((h.fpi + a.fpi) / 2, h.fpi, a.fpi) AS fpi,
        coalesce((h.srs + a.srs) / 2, h.srs, a.srs) AS srs
      FROM cg LEFT JOIN r h ON h.team_id = cg.home_team_id AND h.year = cg.season
              LEFT JOIN r a ON a.team_id = cg.away_team_id AND a.year = cg.season)
SELECT season, count(*) AS games,
  round(avg(home_points), 2) AS home_points_mean, round(stddev_samp(home_points), 2) AS home_points_std,
  round(avg(elo), 2) AS elo_mean, round(stddev_samp(elo), 2) AS elo_std,
  round(avg(fpi), 2) AS fpi_mean, round(stddev_samp(fpi), 2) AS fpi_std,
  round(avg(srs), 2) AS srs_mean, round(stddev_samp(srs), 2) AS srs_std
FROM x GROUP BY season"""


def weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total points, spread and over/under by ISO calendar week."""
    return st.weekly_trends(_with_lines(spark, data_dir))


WEEKLY_TRENDS_SQL = f"""
WITH {CURRENT_GAMES_CTE}, {GAME_LINES_CTE}
SELECT CAST(isoyear(start_ts) AS INT) AS iso_year, CAST(week(start_ts) AS INT) AS iso_week,
       count(*) AS games, avg(home_points + away_points) AS mean_total,
       avg(spread) AS mean_spread, avg(over_under) AS mean_over_under
FROM cg LEFT JOIN gl USING (game_id) WHERE start_ts IS NOT NULL GROUP BY 1, 2"""


def points_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin histograms of points, totals, margins and spreads."""
    gl = _with_lines(spark, data_dir).withColumns({
        "total": F.col("home_points") + F.col("away_points"),
        "margin": F.col("home_points") - F.col("away_points")})
    return st.histogram(st.long_values(
        gl, ["home_points", "away_points", "total", "margin", "spread"]), 30)


POINTS_HISTOGRAM_SQL = f"""
WITH {CURRENT_GAMES_CTE}, {GAME_LINES_CTE},
x AS (SELECT cg.home_points, cg.away_points, home_points + away_points AS total,
             home_points - away_points AS margin, gl.spread
      FROM cg LEFT JOIN gl USING (game_id)),
l AS (SELECT * FROM (UNPIVOT x ON COLUMNS(*) INTO NAME column_name VALUE v) WHERE v IS NOT NULL),
b AS (SELECT column_name, min(v) AS lo, max(v) AS hi FROM l GROUP BY 1),
grid AS (SELECT column_name, lo, hi, CASE WHEN hi > lo THEN 30 ELSE 1 END AS nb,
                unnest(range(1, CASE WHEN hi > lo THEN 30 ELSE 1 END + 1)) AS bin FROM b),
c AS (SELECT l.column_name,
             CASE WHEN hi > lo THEN least(CAST(floor((v - lo) * 30 / (hi - lo)) AS INT) + 1, 30)
                  ELSE 1 END AS bin, count(*) AS n
      FROM l JOIN b USING (column_name) GROUP BY 1, 2)
SELECT grid.column_name, CAST(grid.bin AS INT) AS bin, lo + (grid.bin - 1) * (hi - lo) / nb AS lower,
       CASE WHEN grid.bin = nb THEN hi ELSE lo + grid.bin * (hi - lo) / nb END AS upper,
       coalesce(c.n, 0) AS count
FROM grid LEFT JOIN c ON c.column_name = grid.column_name AND c.bin = grid.bin"""


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of home points per host conference."""
    cg = current(spark, data_dir)
    return st.score_density(cg.select(
        F.col("home_team_info.conference").alias("conference"),
        F.col("home_points").alias("value")))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of home points and home starting Elo by season."""
    v = st.long_values(current(spark, data_dir),
                       ["home_points", "home_start_elo"], ids=["season"])
    return st.box_stats(v, ["column_name", "season"]).select(
        "column_name", "season", "q1", "median", "q3", "low_whisker",
        "high_whisker", "outliers")


BOX_STATS_SQL = f"""
WITH {CURRENT_GAMES_CTE},
l AS (SELECT * FROM (UNPIVOT (SELECT season, home_points, home_start_elo FROM cg)
      ON home_points, home_start_elo INTO NAME column_name VALUE v) WHERE v IS NOT NULL),
q AS (SELECT column_name, season, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM l GROUP BY 1, 2)
SELECT column_name, season, q1, median, q3,
  min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS low_whisker,
  max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS high_whisker,
  count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM l JOIN q USING (column_name, season) GROUP BY 1, 2, 3, 4, 5"""


def weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home scoring across five temperature bands of equal share."""
    t = tables(spark, data_dir)
    gw = g.with_weather(g.current_games(t.games), t.game_weather, ("temperature",))
    return st.weather_impact(gw, 5)


WEATHER_IMPACT_SQL = f"""
WITH {CURRENT_GAMES_CTE}, {WEATHER_CTE},
x AS (SELECT cg.home_points, w.temperature AS t FROM cg JOIN w USING (game_id)
      WHERE w.temperature IS NOT NULL),
e AS (SELECT quantile_cont(t, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS q FROM x),
b AS (SELECT x.*, CASE WHEN t <= q[2] THEN 1 WHEN t <= q[3] THEN 2 WHEN t <= q[4] THEN 3
                       WHEN t <= q[5] THEN 4 ELSE 5 END AS band FROM x, e),
s AS (SELECT band, quantile_cont(home_points, 0.25) AS q1, quantile_cont(home_points, 0.5) AS median,
             quantile_cont(home_points, 0.75) AS q3 FROM b WHERE home_points IS NOT NULL GROUP BY band),
bx AS (SELECT band, s.q1, s.median, s.q3,
  min(home_points) FILTER (WHERE home_points >= s.q1 - 1.5 * (s.q3 - s.q1)) AS low_whisker,
  max(home_points) FILTER (WHERE home_points <= s.q3 + 1.5 * (s.q3 - s.q1)) AS high_whisker,
  count(*) FILTER (WHERE home_points < s.q1 - 1.5 * (s.q3 - s.q1)
                   OR home_points > s.q3 + 1.5 * (s.q3 - s.q1)) AS outliers
  FROM b JOIN s USING (band) WHERE home_points IS NOT NULL GROUP BY ALL),
bands AS (SELECT unnest(range(1, 6)) AS band)
SELECT CAST(bands.band AS INT) AS band, e.q[bands.band] AS lower, e.q[bands.band + 1] AS upper,
  coalesce((SELECT count(*) FROM b WHERE b.band = bands.band), 0) AS games,
  bx.q1, bx.median, bx.q3, bx.low_whisker, bx.high_whisker, bx.outliers
FROM bands CROSS JOIN e LEFT JOIN bx ON bx.band = bands.band"""


def betting_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result minus spread and total minus over/under for each game."""
    return st.betting_errors(_with_lines(spark, data_dir))


BETTING_ERRORS_SQL = f"""
WITH {CURRENT_GAMES_CTE}, {GAME_LINES_CTE}
SELECT game_id, spread, over_under, (home_points - away_points) - spread AS spread_error,
       (home_points + away_points) - over_under AS ou_error
FROM cg LEFT JOIN gl USING (game_id)
WHERE home_points IS NOT NULL AND away_points IS NOT NULL
  AND (spread IS NOT NULL OR over_under IS NOT NULL)"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric game columns."""
    return st.correlation_matrix(current(spark, data_dir))


def _correlation_sql():
    cols = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in st.GAME_MEASURES)
    names = ", ".join(f"('{c}')" for c in st.GAME_MEASURES)
    return f"""
WITH {CURRENT_GAMES_CTE},
l AS (SELECT game_id, column_name, v FROM (UNPIVOT (SELECT game_id, {cols} FROM cg)
      ON {", ".join(st.GAME_MEASURES)} INTO NAME column_name VALUE v) WHERE v IS NOT NULL),
c AS (SELECT a.column_name AS col_a, b.column_name AS col_b, count(*) AS n,
             CASE WHEN count(*) >= 2 AND var_pop(a.v) > 0 AND var_pop(b.v) > 0
                  THEN corr(a.v, b.v) END AS r
      FROM l a JOIN l b USING (game_id) GROUP BY 1, 2),
names AS (SELECT * FROM (VALUES {names}) t(name))
SELECT x.name AS col_a, y.name AS col_b, coalesce(c.n, 0) AS n, c.r
FROM names x CROSS JOIN names y LEFT JOIN c ON c.col_a = x.name AND c.col_b = y.name"""


CORRELATION_MATRIX_SQL = _correlation_sql()

TOP_CORRELATIONS_SQL = f"""
WITH m AS ({CORRELATION_MATRIX_SQL})
SELECT col_a AS target, CAST(rank AS INT) AS rank, col_b AS column_name, r FROM (
  SELECT *, row_number() OVER (PARTITION BY col_a ORDER BY r DESC, col_b) AS rank
  FROM m WHERE col_a IN ('home_points', 'away_points') AND r IS NOT NULL)
WHERE rank <= 10"""


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten columns most positively correlated with each side's points."""
    return st.top_correlations(st.correlation_matrix(current(spark, data_dir)))


def approx_points_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of total points and margin per season."""
    cg = current(spark, data_dir).where(
        F.col("home_points").isNotNull() & F.col("away_points").isNotNull())
    v = st.long_values(
        cg.withColumns({"total": F.col("home_points") + F.col("away_points"),
                        "margin": F.col("home_points") - F.col("away_points")}),
        ["total", "margin"], ids=["season"]).withColumnRenamed("column_name",
                                                               "measure")
    return st.approx_quantiles(v, ["season", "measure"],
                               [i / 10 for i in range(1, 10)])


def line_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin histograms of every betting line's parsed spread and
    over/under and of the opening spread and over/under."""
    lines = tables(spark, data_dir).betting_lines
    x = g.coerce_line_values(lines).join(
        lines.select("line_id", "spread_open", "over_under_open"), "line_id")
    return st.histogram(st.long_values(
        x, ["spread", "over_under", "spread_open", "over_under_open"]), 30)


def rating_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin histograms of season Elo, FPI, SRS and SP overall over
    team-years (repeated team-years counted once)."""
    r = g.ratings_once(tables(spark, data_dir).team_ratings)
    return st.histogram(st.long_values(r, ["elo", "fpi", "srs", "sp_overall"]), 30)

"""Cleaning, lookup and imputation jobs over the landed feed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from matchframe.operators import cleaning as cl
from matchframe.operators import games as g
from matchframe.operators import lookups as lk
from matchframe.plans.base import (CURRENT_GAMES_CTE, GAME_LINES_CTE,
                                   RATINGS_CTE, WEATHER_CTE, current,
                                   sql_decimal, tables)
from matchframe.session import checkpoint_dir
from matchframe.sources import pages
from matchframe.sources.tables import METRIC_COLUMNS, RATING_COLUMNS

INGEST_COLUMNS = [
    "game_id", "season", "week", "season_type", "start_ts", "neutral_site",
    "conference_game", "home_team_id", "home_team", "home_school",
    "home_conference", "home_points", "home_start_elo", "away_team_id",
    "away_team", "away_school", "away_conference", "away_points",
    "away_start_elo", "line_count", "spread", "over_under", "fetched_ts",
]


def clean_games(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Current games with flat team fields and their first parseable line."""
    cg = g.flatten_team_info(g.current_games(games))
    return g.with_line_values(cg, lines).select(*INGEST_COLUMNS)


def ingest_game_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, cleaned games: one row per game id from its latest fetch, with
    flat school and conference, line count, spread and over/under."""
    t = tables(spark, data_dir)
    return clean_games(t.games, t.betting_lines)


def ingest_feed_pages(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Land the raw JSON pages as seven tables and a quarantine under ``folder`` (by default a new
    one in the checkpoint folder), and return the landed games."""
    folder = folder or f"{checkpoint_dir(spark)}/feed_pages/{uuid.uuid4().hex}"
    return pages.page_games(pages.land_pages(tables(spark, data_dir).feed_pages, folder))


def _flat_sql(side):
    return (f"coalesce({side}_team_info.school, 'Unknown') AS {side}_school, "
            f"coalesce({side}_team_info.conference, 'Unknown') AS {side}_conference")


INGEST_GAME_FEED_SQL = f"""
WITH {CURRENT_GAMES_CTE}, {GAME_LINES_CTE}
SELECT game_id, season, week, season_type, start_ts, neutral_site, conference_game,
       home_team_id, home_team, {_flat_sql('home')}, home_points, home_start_elo,
       away_team_id, away_team, {_flat_sql('away')}, away_points, away_start_elo,
       coalesce(line_count, 0) AS line_count, spread, over_under, fetched_ts
FROM cg LEFT JOIN gl USING (game_id)"""


def dedupe_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop repeat listings of a game under other ids: keep the earliest
    listing per host id, host, visitor, week and season."""
    return g.dedupe_games(current(spark, data_dir)).select(
        "game_id", "season", "week", "start_ts", "home_team_id", "home_team",
        "away_team_id", "away_team", "home_points", "away_points")


DEDUPE_GAMES_SQL = f"""
WITH {CURRENT_GAMES_CTE}
SELECT game_id, season, week, start_ts, home_team_id, home_team, away_team_id, away_team,
       home_points, away_points FROM (
  SELECT *, row_number() OVER (PARTITION BY home_team_id, home_team, away_team, week, season
                               ORDER BY start_ts ASC NULLS LAST, game_id) AS rn FROM cg)
WHERE rn = 1"""


def coerce_line_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric spread and over/under per betting line, flagging bad text."""
    return g.coerce_line_values(tables(spark, data_dir).betting_lines)


COERCE_LINE_VALUES_SQL = f"""
SELECT line_id, game_id, {sql_decimal('spread')} AS spread,
       coalesce(spread IS NOT NULL AND {sql_decimal('spread')} IS NULL, false) AS spread_bad,
       {sql_decimal('over_under')} AS over_under,
       coalesce(over_under IS NOT NULL AND {sql_decimal('over_under')} IS NULL, false) AS over_under_bad
FROM betting_lines"""


def flatten_team_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat school and conference per side, ``Unknown`` when missing."""
    return g.flatten_team_info(current(spark, data_dir)).select(
        "game_id", "home_school", "home_conference", "away_school",
        "away_conference")


FLATTEN_TEAM_INFO_SQL = f"""
WITH {CURRENT_GAMES_CTE}
SELECT game_id, {_flat_sql('home')}, {_flat_sql('away')} FROM cg"""


def side_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of host and visitor season Elo, FPI and SRS per game."""
    t = tables(spark, data_dir)
    out = cl.side_means(g.current_games(t.games), t.team_ratings)
    return out.select("game_id", *[c for b in ("elo", "fpi", "srs")
                                   for c in (f"home_{b}", f"away_{b}", f"{b}_mean")])


SIDE_MEANS_SQL = f"""
WITH {CURRENT_GAMES_CTE}, {RATINGS_CTE}
SELECT game_id,
  h.elo AS home_elo, a.elo AS away_elo, coalesce((h.elo + a.elo) / 2, h.elo, a.elo) AS elo_mean,
  h.fpi AS home_fpi, a.fpi AS away_fpi, coalesce((h.fpi + a.fpi) / 2, h.fpi, a.fpi) AS fpi_mean,
  h.srs AS home_srs, a.srs AS away_srs, coalesce((h.srs + a.srs) / 2, h.srs, a.srs) AS srs_mean
FROM cg LEFT JOIN r h ON h.team_id = cg.home_team_id AND h.year = cg.season
        LEFT JOIN r a ON a.team_id = cg.away_team_id AND a.year = cg.season"""


def presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether either side has a season Elo / FPI rating."""
    t = tables(spark, data_dir)
    gr = g.with_side_ratings(g.current_games(t.games), t.team_ratings,
                             ("elo", "fpi"))
    return cl.presence_flags(gr).select("game_id", "elo_present", "fpi_present")


PRESENCE_FLAGS_SQL = f"""
WITH {CURRENT_GAMES_CTE}, {RATINGS_CTE},
x AS (SELECT cg.*, h.elo AS he, a.elo AS ae, h.fpi AS hf, a.fpi AS af
      FROM cg LEFT JOIN r h ON h.team_id = cg.home_team_id AND h.year = cg.season
              LEFT JOIN r a ON a.team_id = cg.away_team_id AND a.year = cg.season)
SELECT game_id,
  CASE WHEN (SELECT count(*) FROM x WHERE he IS NOT NULL OR ae IS NOT NULL) > 0
       THEN CAST(he IS NOT NULL OR ae IS NOT NULL AS INT)
       ELSE CAST(home_start_elo IS NOT NULL OR away_start_elo IS NOT NULL AS INT) END AS elo_present,
  CAST(hf IS NOT NULL OR af IS NOT NULL AS INT) AS fpi_present
FROM x"""


def impute_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points filled with their mean, attendance with its median and
    conferences with ``Unknown``, over all current games."""
    return cl.impute_global(current(spark, data_dir)).select(
        "game_id", "home_points", "away_points", "attendance",
        "home_conference", "away_conference")


IMPUTE_GLOBAL_SQL = f"""
WITH {CURRENT_GAMES_CTE}
SELECT game_id, coalesce(home_points, (SELECT avg(home_points) FROM cg)) AS home_points,
       coalesce(away_points, (SELECT avg(away_points) FROM cg)) AS away_points,
       coalesce(attendance, (SELECT quantile_cont(attendance, 0.5) FROM cg)) AS attendance,
       coalesce(home_team_info.conference, 'Unknown') AS home_conference,
       coalesce(away_team_info.conference, 'Unknown') AS away_conference
FROM cg"""


def impute_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather readings filled by season-and-week mean, then overall mean."""
    t = tables(spark, data_dir)
    gw = g.with_weather(g.current_games(t.games), t.game_weather,
                        ("temperature", "humidity", "wind_speed"))
    cols = ["temperature", "humidity", "wind_speed"]
    return cl.impute_by_group(gw, cols, ["season", "week"]).select("game_id", *cols)


IMPUTE_BY_GROUP_SQL = f"""
WITH {CURRENT_GAMES_CTE}, {WEATHER_CTE},
x AS (SELECT cg.game_id, cg.season, cg.week, w.temperature, w.humidity, w.wind_speed
      FROM cg LEFT JOIN w USING (game_id)),
s1 AS (SELECT game_id,
  coalesce(temperature, avg(temperature) OVER (PARTITION BY season, week)) AS temperature,
  coalesce(humidity, avg(humidity) OVER (PARTITION BY season, week)) AS humidity,
  coalesce(wind_speed, avg(wind_speed) OVER (PARTITION BY season, week)) AS wind_speed FROM x)
SELECT game_id, coalesce(temperature, (SELECT avg(temperature) FROM s1)) AS temperature,
  coalesce(humidity, (SELECT avg(humidity) FROM s1)) AS humidity,
  coalesce(wind_speed, (SELECT avg(wind_speed) FROM s1)) AS wind_speed FROM s1"""


IMPUTE_RATING_BASES = ("elo", "fpi", "sp_overall", "srs")


def impute_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each side's Elo, FPI, SP overall and SRS filled by the team's last
    known value, then its conference mean, then the overall mean."""
    t = tables(spark, data_dir)
    gr = g.with_side_ratings(g.current_games(t.games), t.team_ratings,
                             IMPUTE_RATING_BASES)
    out = cl.impute_ratings(gr, IMPUTE_RATING_BASES)
    return out.select("game_id", *[f"{s}_{b}" for b in IMPUTE_RATING_BASES
                                   for s in g.SIDES])


def _impute_ratings_sql():
    stages = []
    for side in g.SIDES:
        for b in IMPUTE_RATING_BASES:
            c = f"{side}_{b}"
            stages.append((side, c))
    s1 = ", ".join(
        f"last_value({c} IGNORE NULLS) OVER (PARTITION BY {side}_team_id ORDER BY start_ts "
        f"ASC NULLS LAST, game_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {c}"
        for side, c in stages)
    s2 = ", ".join(
        f"coalesce({c}, avg({c}) OVER (PARTITION BY {side}_conf)) AS {c}"
        for side, c in stages)
    s3 = ", ".join(f"coalesce({c}, (SELECT avg({c}) FROM s2)) AS {c}" for _, c in stages)
    joins = ", ".join(f"{s[0]}.{b} AS {s}_{b}" for s in g.SIDES for b in IMPUTE_RATING_BASES)
    return f"""
WITH {CURRENT_GAMES_CTE}, {RATINGS_CTE},
x AS (SELECT cg.game_id, cg.start_ts, cg.home_team_id, cg.away_team_id,
        coalesce(cg.home_team_info.conference, 'Unknown') AS home_conf,
        coalesce(cg.away_team_info.conference, 'Unknown') AS away_conf, {joins}
      FROM cg LEFT JOIN r h ON h.team_id = cg.home_team_id AND h.year = cg.season
              LEFT JOIN r a ON a.team_id = cg.away_team_id AND a.year = cg.season),
s1 AS (SELECT game_id, home_conf, away_conf, {s1} FROM x),
s2 AS (SELECT game_id, {s2} FROM s1)
SELECT game_id, {s3} FROM s2"""


IMPUTE_RATINGS_SQL = _impute_ratings_sql()


def attach_game_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every betting line and the weather of each current game."""
    t = tables(spark, data_dir)
    return lk.attach_game_facts(g.current_games(t.games), t.betting_lines,
                                t.game_weather)


ATTACH_GAME_FACTS_SQL = f"""
WITH {CURRENT_GAMES_CTE}, {WEATHER_CTE}
SELECT cg.game_id, l.line_id, l.provider, {sql_decimal('l.spread')} AS spread,
       {sql_decimal('l.over_under')} AS over_under, w.temperature, w.humidity, w.wind_speed,
       w.precipitation
FROM cg LEFT JOIN betting_lines l USING (game_id) LEFT JOIN w USING (game_id)"""


def attach_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The host's and visitor's seventeen season ratings per game."""
    t = tables(spark, data_dir)
    out = g.with_side_ratings(g.current_games(t.games), t.team_ratings)
    return out.select("game_id", *[f"{s}_{c}" for s in g.SIDES
                                   for c in RATING_COLUMNS])


ATTACH_RATINGS_SQL = f"""
WITH {CURRENT_GAMES_CTE}, {RATINGS_CTE}
SELECT game_id, {", ".join(f"h.{c} AS home_{c}" for c in RATING_COLUMNS)},
       {", ".join(f"a.{c} AS away_{c}" for c in RATING_COLUMNS)}
FROM cg LEFT JOIN r h ON h.team_id = cg.home_team_id AND h.year = cg.season
        LEFT JOIN r a ON a.team_id = cg.away_team_id AND a.year = cg.season"""


def rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sides' five-snapshot rolling means of the twenty team metrics."""
    t = tables(spark, data_dir)
    out = lk.rolling_metrics(g.current_games(t.games), t.team_metrics, 5)
    return out.select("game_id", *[f"{s}_{c}_rolling_5" for s in g.SIDES
                                   for c in METRIC_COLUMNS])


def _rolling_metrics_sql():
    nan = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in METRIC_COLUMNS)
    avgs = ", ".join(f"avg({c}) AS {c}" for c in METRIC_COLUMNS)
    sel = ", ".join(f"{s[0]}.{c} AS {s}_{c}_rolling_5" for s in g.SIDES for c in METRIC_COLUMNS)
    return f"""
WITH {CURRENT_GAMES_CTE},
m AS (SELECT team_id, year, seq, {nan} FROM (
        SELECT *, row_number() OVER (PARTITION BY team_id, year, seq) AS rn FROM team_metrics)
      WHERE rn = 1),
l AS (SELECT team_id, year, {avgs} FROM (
        SELECT *, row_number() OVER (PARTITION BY team_id, year ORDER BY seq DESC) AS k FROM m)
      WHERE k <= 5 GROUP BY team_id, year)
SELECT game_id, {sel}
FROM cg LEFT JOIN l h ON h.team_id = cg.home_team_id AND h.year = cg.season
        LEFT JOIN l a ON a.team_id = cg.away_team_id AND a.year = cg.season"""


ROLLING_METRICS_SQL = _rolling_metrics_sql()


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier meetings of each game's teams in the last three seasons."""
    return lk.head_to_head(current(spark, data_dir), 3)


HEAD_TO_HEAD_SQL = f"""
WITH {CURRENT_GAMES_CTE}
SELECT g.game_id, count(m.game_id) AS h2h_games,
  count(m.game_id) FILTER (WHERE m.home_team_id = g.home_team_id AND m.home_points > m.away_points)
    AS h2h_home_wins,
  avg(m.home_points - m.away_points) AS h2h_avg_margin
FROM cg g LEFT JOIN cg m
  ON least(m.home_team_id, m.away_team_id) = least(g.home_team_id, g.away_team_id)
 AND greatest(m.home_team_id, m.away_team_id) = greatest(g.home_team_id, g.away_team_id)
 AND m.start_ts < g.start_ts AND m.season >= g.season - 3
GROUP BY g.game_id"""


def latest_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's latest known starting Elo from either side."""
    return lk.latest_elo(current(spark, data_dir))


LATEST_ELO_SQL = f"""
WITH {CURRENT_GAMES_CTE},
e AS (SELECT home_team_id AS team_id, home_team AS team, home_start_elo AS elo, start_ts, game_id FROM cg
      UNION ALL
      SELECT away_team_id, away_team, away_start_elo, start_ts, game_id FROM cg)
SELECT team_id, team, elo, start_ts AS as_of FROM (
  SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY start_ts DESC, game_id DESC) AS rn
  FROM e WHERE elo IS NOT NULL AND start_ts IS NOT NULL) WHERE rn = 1"""


def team_conference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's conference from its latest game, preferring hosted ones."""
    return lk.team_conference(current(spark, data_dir))


TEAM_CONFERENCE_SQL = f"""
WITH {CURRENT_GAMES_CTE},
e AS (SELECT home_team_id AS team_id, home_team_info.conference AS conference, true AS from_home,
             start_ts, game_id FROM cg
      UNION ALL
      SELECT away_team_id, away_team_info.conference, false, start_ts, game_id FROM cg),
b AS (SELECT team_id, conference, from_home FROM (
        SELECT *, row_number() OVER (PARTITION BY team_id
                                     ORDER BY from_home DESC, start_ts DESC NULLS LAST, game_id DESC) AS rn
        FROM e WHERE conference IS NOT NULL) WHERE rn = 1)
SELECT t.team_id, b.conference, b.from_home
FROM (SELECT DISTINCT team_id FROM e) t LEFT JOIN b USING (team_id)"""


def resolve_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team names of each matchup request with missing / unseen flags."""
    t = tables(spark, data_dir)
    return lk.resolve_matchups(t.matchup_requests, t.games)


def _label_team_sql(c):
    return (f"CASE WHEN {c} IS NOT NULL THEN regexp_replace(CASE WHEN strpos({c}, ' - ') > 0 "
            f"THEN {c}[length({c}) - strpos(reverse({c}), reverse(' - ')) + 2:] ELSE {c} END, "
            f"'^[\\s\\x1c-\\x1f]+|[\\s\\x1c-\\x1f]+$', '', 'g') END")


RESOLVE_MATCHUPS_SQL = f"""
WITH r AS (SELECT request_id, {_label_team_sql('home_label')} AS home_team,
                  {_label_team_sql('away_label')} AS away_team FROM matchup_requests),
h AS (SELECT DISTINCT home_team AS t FROM games),
a AS (SELECT DISTINCT away_team AS t FROM games)
SELECT request_id, home_team, away_team,
  coalesce(home_team = '', true) AS home_missing, coalesce(away_team = '', true) AS away_missing,
  NOT coalesce(home_team = '', true) AND home_team NOT IN (SELECT t FROM h) AS host_unseen,
  NOT coalesce(away_team = '', true) AND away_team NOT IN (SELECT t FROM a) AS visitor_unseen
FROM r"""

"""Data-quality jobs over the feed and the cleaned games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators import games as g
from matchframe.operators import quality as q
from matchframe.plans.base import (CURRENT_GAMES_CTE, GAME_LINES_CTE,
                                   RATINGS_CTE, WEATHER_CTE, current,
                                   sql_decimal, tables)
from matchframe.plans.features import build_feature_table
from matchframe.sources.tables import Tables

AUDITED = ["games", "betting_lines", "game_weather", "team_ratings", "team_metrics"]


def feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, years, games per season, scored games, missing points and
    dates, and line and weather coverage of the landed feed."""
    t = tables(spark, data_dir)
    return q.feed_audit({n: getattr(t, n) for n in AUDITED})


FEED_AUDIT_SQL = """
SELECT 'games' AS source, 'rows' AS measure, CAST(count(*) AS DOUBLE) AS value FROM games
UNION ALL SELECT 'games', 'years', count(DISTINCT season) FROM games
UNION ALL SELECT 'games', 'both_scores', count(*) FILTER (WHERE home_points IS NOT NULL AND away_points IS NOT NULL) FROM games
UNION ALL SELECT 'games', 'null_home_points', count(*) FILTER (WHERE home_points IS NULL) FROM games
UNION ALL SELECT 'games', 'null_away_points', count(*) FILTER (WHERE away_points IS NULL) FROM games
UNION ALL SELECT 'games', 'null_start_ts', count(*) FILTER (WHERE start_ts IS NULL) FROM games
UNION ALL SELECT 'games', 'games_' || season, count(*) FROM games GROUP BY season
UNION ALL SELECT 'betting_lines', 'rows', count(*) FROM betting_lines
UNION ALL SELECT 'betting_lines', 'coverage_pct', 100.0 * count(*) / (SELECT count(*) FROM games) FROM betting_lines
UNION ALL SELECT 'game_weather', 'rows', count(*) FROM game_weather
UNION ALL SELECT 'game_weather', 'coverage_pct', 100.0 * count(*) / (SELECT count(*) FROM games) FROM game_weather
UNION ALL SELECT 'team_ratings', 'rows', count(*) FROM team_ratings
UNION ALL SELECT 'team_ratings', 'years', count(DISTINCT year) FROM team_ratings
UNION ALL SELECT 'team_metrics', 'rows', count(*) FROM team_metrics
UNION ALL SELECT 'team_metrics', 'years', count(DISTINCT year) FROM team_metrics"""


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the feed tables, worst first."""
    t = Tables(spark, data_dir, raw=True)
    return q.completeness({n: getattr(t, n) for n in AUDITED},
                          {"betting_lines": ["spread", "over_under"]})


def season_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: games with points, a spread, a temperature, Elo and FPI."""
    t = tables(spark, data_dir)
    x = g.with_line_values(g.current_games(t.games), t.betting_lines)
    x = g.with_weather(x, t.game_weather, ("temperature",))
    x = g.with_side_ratings(x, t.team_ratings, ("elo", "fpi"))
    return q.season_coverage(x)


SEASON_COVERAGE_SQL = f"""
WITH {CURRENT_GAMES_CTE}, {GAME_LINES_CTE}, {RATINGS_CTE}, {WEATHER_CTE}
SELECT season, count(*) AS games, count(home_points) AS with_points, count(gl.spread) AS with_spread,
  count(w.temperature) AS with_temperature,
  count(*) FILTER (WHERE h.elo IS NOT NULL OR a.elo IS NOT NULL) AS with_elo,
  count(*) FILTER (WHERE h.fpi IS NOT NULL OR a.fpi IS NOT NULL) AS with_fpi
FROM cg LEFT JOIN gl USING (game_id) LEFT JOIN w USING (game_id)
  LEFT JOIN r h ON h.team_id = cg.home_team_id AND h.year = cg.season
  LEFT JOIN r a ON a.team_id = cg.away_team_id AND a.year = cg.season
GROUP BY season"""


def duplicate_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of current games sharing host, visitor, week and season."""
    return q.duplicate_games(current(spark, data_dir))


DUPLICATE_GAMES_SQL = f"""
WITH {CURRENT_GAMES_CTE}
SELECT home_team, away_team, week, season, count(*) AS n, list(game_id ORDER BY game_id) AS game_ids
FROM cg GROUP BY ALL HAVING count(*) > 1"""


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the interquartile fences per numeric game column."""
    return q.iqr_outliers(current(spark, data_dir))


def _iqr_sql():
    from matchframe.operators.stats import GAME_MEASURES
    cols = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in GAME_MEASURES)
    return f"""
WITH {CURRENT_GAMES_CTE},
l AS (SELECT * FROM (UNPIVOT (SELECT {cols} FROM cg) ON COLUMNS(*) INTO NAME column_name VALUE v)),
q AS (SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM l
      GROUP BY 1)
SELECT column_name, q1, q3,
  count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers,
  round(100.0 * count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))
        / (SELECT count(*) FROM cg), 2) AS outliers_pct
FROM l JOIN q USING (column_name) GROUP BY 1, 2, 3"""


IQR_OUTLIERS_SQL = _iqr_sql()


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-game data quality score and suspicious-value flag."""
    t = tables(spark, data_dir)
    return q.quality_score(g.with_line_values(g.current_games(t.games),
                                              t.betting_lines))


QUALITY_SCORE_SQL = f"""
WITH {CURRENT_GAMES_CTE}, {GAME_LINES_CTE}
SELECT game_id, CAST(100 - 25 * ((home_points IS NULL)::INT + (away_points IS NULL)::INT
                     + (spread IS NULL)::INT + (over_under IS NULL)::INT) AS INT) AS quality_score,
  coalesce(home_points > 100, false) OR coalesce(away_points > 100, false)
    OR coalesce(abs(spread) > 50, false) AS suspicious
FROM cg LEFT JOIN gl USING (game_id)"""


def validate_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule checks on current games: NULLs, infinities, score and rate ranges."""
    return q.validate_games(current(spark, data_dir))


def _validate_sql():
    from pyspark.sql import types as T
    from matchframe.sources.tables import GAMES
    parts = []
    for f in GAMES.fields:
        floating = isinstance(f.dataType, T.DoubleType)
        miss = f"{f.name} IS NULL" + (f" OR isnan({f.name})" if floating else "")
        parts.append(f"SELECT 'null' AS rule, '{f.name}' AS column_name, "
                     f"count(*) FILTER (WHERE {miss}) AS n FROM cg")
        if floating:
            parts.append(f"SELECT 'infinite', '{f.name}', count(*) FILTER (WHERE isinf({f.name})) "
                         f"FROM cg")
    for c in ("home_points", "away_points"):
        parts.append(f"SELECT 'score_range', '{c}', count(*) FILTER (WHERE {c} < 0 OR {c} > 100) "
                     f"FROM cg")
    for c in ("home_postgame_win_prob", "away_postgame_win_prob"):
        parts.append(f"SELECT 'rate_range', '{c}', count(*) FILTER (WHERE {c} < 0 OR {c} > 1) "
                     f"FROM cg")
    body = "\nUNION ALL ".join(parts)
    return f"WITH {CURRENT_GAMES_CTE}\nSELECT * FROM ({body}) WHERE n > 0"


VALIDATE_GAMES_SQL = _validate_sql()


def _completeness_sql():
    from pyspark.sql import types as T
    from matchframe.sources.tables import SCHEMAS
    parts = []
    for name in AUDITED:
        for f in SCHEMAS[name].fields:
            miss = f"{f.name} IS NULL"
            if isinstance(f.dataType, T.DoubleType):
                miss += f" OR isnan({f.name})"
            if name == "betting_lines" and f.name in ("spread", "over_under"):
                miss += f" OR {sql_decimal(f.name)} IS NULL"
            parts.append(f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, "
                         f"count(*) FILTER (WHERE {miss}) AS missing, count(*) AS n FROM {name}")
    body = "\nUNION ALL ".join(parts)
    return (f"SELECT table_name, column_name, missing, 100.0 * missing / n AS missing_pct, "
            f"100 - 100.0 * missing / n AS complete_pct FROM ({body}) "
            f"ORDER BY missing_pct DESC, table_name, column_name")


COMPLETENESS_SQL = _completeness_sql()


def _profile_sql():
    from matchframe.operators.quality import _kind
    from matchframe.sources.tables import SCHEMAS
    parts = []
    for name in AUDITED + ["teams"]:
        fields = SCHEMAS[name].fields
        kinds = [_kind(f.dataType) for f in fields]
        flat = ", ".join(f.name for f, k in zip(fields, kinds) if k != "nested")
        counts = ", ".join(f"{kinds.count(k)} AS {k}_columns"
                           for k in ("numeric", "string", "boolean", "timestamp", "nested"))
        parts.append(f"SELECT '{name}' AS table_name, count(*) AS rows, {len(fields)} AS columns, "
                     f"{counts}, count(*) - (SELECT count(*) FROM (SELECT DISTINCT {flat} "
                     f"FROM {name})) AS repeated_rows FROM {name}")
    return "\nUNION ALL ".join(parts)


TABLE_PROFILE_SQL = _profile_sql()


def problem_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games that lack a score or any season Elo / FPI rating."""
    t = tables(spark, data_dir)
    x = g.with_side_ratings(g.current_games(t.games), t.team_ratings, ("elo", "fpi"))
    return q.problem_rows(x)


PROBLEM_ROWS_SQL = f"""
WITH {CURRENT_GAMES_CTE}, {RATINGS_CTE}
SELECT * FROM (
  SELECT game_id, season, week, home_team, away_team,
    home_points IS NULL OR away_points IS NULL AS missing_score,
    h.elo IS NULL AND a.elo IS NULL AND h.fpi IS NULL AND a.fpi IS NULL AS missing_ratings
  FROM cg LEFT JOIN r h ON h.team_id = cg.home_team_id AND h.year = cg.season
          LEFT JOIN r a ON a.team_id = cg.away_team_id AND a.year = cg.season)
WHERE missing_score OR missing_ratings"""


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns by type and repeated rows of each feed table."""
    t = Tables(spark, data_dir, raw=True)
    return q.table_profile({n: getattr(t, n) for n in AUDITED + ["teams"]})


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole quality report as one long table of findings.

    Rows are ``(report, subject, measure, value)``: the feed audit,
    completeness, season coverage, duplicate groups, IQR outliers, rule
    violations, problem games, table profiles and the missing values of the
    feature table, each summarised to numbers so the report can be stored and
    compared across runs.
    """
    def rows(df, report, subject, measures):
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(report).alias("report"),
                     subject.cast("string").alias("subject"),
                     F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
            for m in measures])))

    parts = [
        feed_audit(spark, data_dir).select(
            F.lit("feed_audit").alias("report"), F.col("source").alias("subject"),
            "measure", "value"),
        rows(completeness(spark, data_dir), "completeness",
             F.concat_ws(".", "table_name", "column_name"), ["missing", "missing_pct"]),
        rows(season_coverage(spark, data_dir), "season_coverage", F.col("season"),
             ["games", "with_points", "with_spread", "with_temperature", "with_elo",
              "with_fpi"]),
        rows(duplicate_games(spark, data_dir), "duplicate_games",
             F.concat_ws("|", "season", "week", "home_team", "away_team"), ["n"]),
        rows(iqr_outliers(spark, data_dir), "iqr_outliers", F.col("column_name"),
             ["q1", "q3", "outliers", "outliers_pct"]),
        rows(validate_games(spark, data_dir), "validate_games",
             F.concat_ws(".", "rule", "column_name"), ["n"]),
        rows(problem_rows(spark, data_dir).withColumns({
            "missing_score_n": F.col("missing_score").cast("int"),
            "missing_ratings_n": F.col("missing_ratings").cast("int")}),
             "problem_rows", F.col("game_id"), ["missing_score_n", "missing_ratings_n"]),
        rows(table_profile(spark, data_dir), "table_profile", F.col("table_name"),
             ["rows", "columns", "numeric_columns", "string_columns",
              "boolean_columns", "timestamp_columns", "nested_columns",
              "repeated_rows"]),
        rows(q.completeness({"feature_table": build_feature_table(spark, data_dir)}), "feature_table",
             F.col("column_name"), ["missing", "missing_pct"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

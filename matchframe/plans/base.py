"""Shared pieces for the end-to-end jobs.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame.  Nothing is collected to the
driver; the caller decides whether to write, show or count the result.

Several jobs also carry a DuckDB statement that states what they return.
Those statements are tests of the Spark plans, run over the same Parquet
tables registered as views under their own names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchframe.operators import games as g
from matchframe.sources.tables import Tables


def tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current games (latest fetch per game id) from ``data_dir``."""
    return g.current_games(tables(spark, data_dir).games)


# DuckDB building blocks for the statements that test the jobs.
CURRENT_GAMES_CTE = """cg AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY fetched_ts DESC) AS rn
    FROM games) WHERE rn = 1)"""

RATINGS_CTE = """r AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY team_id, year) AS rn
    FROM team_ratings) WHERE rn = 1)"""

WEATHER_CTE = """w AS (
  SELECT game_id,
         CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
         CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
         CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed,
         CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END AS precipitation
  FROM (SELECT *, row_number() OVER (PARTITION BY game_id) AS rn FROM game_weather)
  WHERE rn = 1)"""

# A trimmed signed decimal in DuckDB: same pattern as the Spark expression.
def sql_decimal(c: str) -> str:
    t = f"regexp_replace({c}, '^[\\s\\x1c-\\x1f]+|[\\s\\x1c-\\x1f]+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)') "
            f"THEN CAST(ltrim({t}, '+') AS DOUBLE) END")


GAME_LINES_CTE = f"""gl AS (
  SELECT game_id, count(*) AS line_count,
         arg_min({sql_decimal('spread')}, CASE WHEN {sql_decimal('spread')} IS NOT NULL THEN line_id END) AS spread,
         arg_min({sql_decimal('over_under')}, CASE WHEN {sql_decimal('over_under')} IS NOT NULL THEN line_id END) AS over_under
  FROM betting_lines GROUP BY game_id)"""

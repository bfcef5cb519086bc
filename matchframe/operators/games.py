"""Cleaning operators for the game feed and its side tables.

The feed lands one row per fetch of a listing, so the first step of nearly
every job is :func:`current_games`: the latest fetch of each ``game_id``.
The side tables are keyed dimensions whose exact repeats are dropped by key.
Joins to them are plain equi-joins; Spark broadcasts a side only when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
otherwise shuffles both sides on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions.exprs import parse_decimal, unparseable
from matchframe.sources.tables import RATING_COLUMNS, WEATHER_READINGS

SIDES = ("home", "away")


def other(side: str) -> str:
    return "away" if side == "home" else "home"


def current_games(games: DataFrame) -> DataFrame:
    """One row per ``game_id``: the fetch with the latest ``fetched_ts``.

    Rows equal in ``(game_id, fetched_ts)`` are copies, so any of them may
    be kept.  The window shuffles once on ``game_id``; a game has few fetches,
    so no partition can grow beyond a handful of rows per key.
    """
    w = Window.partitionBy("game_id").orderBy(F.col("fetched_ts").desc())
    return (games.withColumn("_rn", F.row_number().over(w))
            .where("_rn = 1").drop("_rn"))


def conference(side: str):
    """The side's conference from its nested team record; NULL if absent."""
    return F.col(f"{side}_team_info.conference")


def flatten_team_info(games: DataFrame, fill: str = "Unknown") -> DataFrame:
    """Lift school and conference of both sides to flat columns.

    A NULL struct or field becomes ``fill``; each row reads its own struct.
    """
    cols = {}
    for side in SIDES:
        for field in ("school", "conference"):
            cols[f"{side}_{field}"] = F.coalesce(
                F.col(f"{side}_team_info.{field}"), F.lit(fill))
    return games.withColumns(cols)


def coerce_line_values(lines: DataFrame) -> DataFrame:
    """Numeric spread and over/under of each line, with flags for bad text."""
    return lines.select(
        "line_id", "game_id",
        parse_decimal("spread").alias("spread"),
        unparseable("spread").alias("spread_bad"),
        parse_decimal("over_under").alias("over_under"),
        unparseable("over_under").alias("over_under_bad"))


def game_line_values(lines: DataFrame) -> DataFrame:
    """Per game: line count, and the spread and over/under of its first
    parseable line by ``line_id`` (each value chosen independently).

    One aggregation keyed by ``game_id`` with map-side partial aggregation.
    """
    return first_line_values(coerce_line_values(lines))


def first_line_values(numeric_lines: DataFrame) -> DataFrame:
    """:func:`game_line_values` of lines that are numeric already."""
    parsed = numeric_lines.where(F.col("game_id").isNotNull())

    def first_parsed(c):
        return F.min(F.when(F.col(c).isNotNull(),
                            F.struct("line_id", F.col(c).alias("v"))))["v"]

    return parsed.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        first_parsed("spread").alias("spread"),
        first_parsed("over_under").alias("over_under"))


def with_line_values(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``line_count`` (0 when none), ``spread`` and ``over_under``."""
    return (games.join(game_line_values(lines), "game_id", "left")
            .withColumn("line_count", F.coalesce("line_count", F.lit(0))
                        .cast("bigint")))


def weather_once(weather: DataFrame) -> DataFrame:
    """One weather row per game (rows equal in ``game_id`` are copies)."""
    return weather.dropDuplicates(["game_id"])


def with_weather(games: DataFrame, weather: DataFrame,
                 cols=("temperature", "humidity", "wind_speed",
                       "precipitation")) -> DataFrame:
    w = weather_once(weather).select("game_id", *cols)
    return games.join(w, "game_id", "left")


def ratings_once(ratings: DataFrame) -> DataFrame:
    """One row per team and year (rows equal in the key are copies)."""
    return ratings.dropDuplicates(["team_id", "year"])


def with_side_ratings(games: DataFrame, ratings: DataFrame,
                      cols=tuple(RATING_COLUMNS)) -> DataFrame:
    """Join the season ratings of each side as ``<side>_<rating>``."""
    r = ratings_once(ratings).select("team_id", "year", *cols)
    out = games
    for side in SIDES:
        side_r = r.select(F.col("team_id").alias(f"_{side}_tid"),
                          F.col("year").alias(f"_{side}_yr"),
                          *[F.col(c).alias(f"{side}_{c}") for c in cols])
        out = (out.join(side_r,
                        (out[f"{side}_team_id"] == side_r[f"_{side}_tid"])
                        & (out["season"] == side_r[f"_{side}_yr"]), "left")
               .drop(f"_{side}_tid", f"_{side}_yr"))
    return out


def dedupe_games(games: DataFrame,
                 keys=("home_team_id", "home_team", "away_team", "week",
                       "season")) -> DataFrame:
    """Keep the earliest listing of each host, visitor, week and season.

    Order is ``start_ts`` (NULL last), then ``game_id``.  Running it twice
    changes nothing.
    """
    w = Window.partitionBy(*keys).orderBy(
        F.col("start_ts").asc_nulls_last(), F.col("game_id"))
    return (games.withColumn("_rn", F.row_number().over(w))
            .where("_rn = 1").drop("_rn"))


__all__ = [
    "SIDES", "other", "current_games", "conference", "flatten_team_info",
    "coerce_line_values", "game_line_values", "with_line_values",
    "weather_once", "with_weather", "ratings_once", "with_side_ratings",
    "dedupe_games", "WEATHER_READINGS",
]

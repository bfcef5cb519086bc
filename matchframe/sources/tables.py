"""Declared schemas and readers for the feed and side tables.

Every table is read with an explicit schema, so a renamed or retyped column
fails at the scan instead of deep inside a job, and the scan only reads the
columns a plan asks for (Parquet column pruning and filter pushdown).
Floating NaN is turned into NULL once, here, because Spark orders NaN above
every number and averages it into NaN.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L, _I, _D, _S, _B, _TS = (T.LongType(), T.IntegerType(), T.DoubleType(),
                           T.StringType(), T.BooleanType(), T.TimestampNTZType())


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TEAM_INFO = _struct(("school", _S), ("conference", _S))


def _side(prefix):
    return [
        (f"{prefix}_team_id", _L), (f"{prefix}_team", _S),
        (f"{prefix}_points", _D), (f"{prefix}_start_elo", _D),
        (f"{prefix}_end_elo", _D), (f"{prefix}_postgame_win_prob", _D),
        (f"{prefix}_line_scores", T.ArrayType(_I)),
        (f"{prefix}_team_info", TEAM_INFO),
    ]


GAMES = _struct(
    ("game_id", _L), ("season", _I), ("week", _I), ("season_type", _S),
    ("start_ts", _TS), ("neutral_site", _B), ("conference_game", _B),
    ("attendance", _D), ("excitement", _D),
    *_side("home"), *_side("away"), ("fetched_ts", _TS))

BETTING_LINES = _struct(
    ("line_id", _L), ("game_id", _L), ("provider", _S), ("spread", _S),
    ("spread_open", _D), ("over_under", _S), ("over_under_open", _D),
    ("moneyline_home", _L), ("moneyline_away", _L))

WEATHER_READINGS = ["temperature", "humidity", "wind_speed", "wind_direction",
                    "wind_gust", "precipitation", "pressure", "snowfall",
                    "total_sun"]
GAME_WEATHER = _struct(("game_id", _L), *[(c, _D) for c in WEATHER_READINGS],
                       ("weather_condition_code", _I))

# The seventeen season ratings of a team, in feed order.
RATING_COLUMNS = [
    "elo", "srs", "fpi", "sp_overall", "sp_offense", "sp_defense",
    "sp_special_teams", "fpi_overall_efficiency", "fpi_offensive_efficiency",
    "fpi_defensive_efficiency", "fpi_special_teams_efficiency",
    "fpi_avg_win_probability_rank", "fpi_game_control_rank",
    "fpi_remaining_sos_rank", "fpi_resume_rank", "fpi_sos_rank",
    "fpi_strength_of_record_rank",
]
TEAM_RATINGS = _struct(
    ("team_id", _L), ("year", _I), ("team", _S), ("conference", _S),
    ("conference_id", _L),
    *[(c, _I if c.endswith("_rank") else _D) for c in RATING_COLUMNS])

# The ten team metrics; each also has an ``_allowed`` twin.
METRIC_BASES = ["epa", "passing_epa", "rushing_epa", "explosiveness",
                "success", "passing_downs_success", "standard_downs_success",
                "line_yards", "open_field_yards", "second_level_yards"]
METRIC_COLUMNS = [m for b in METRIC_BASES for m in (b, f"{b}_allowed")]
TEAM_METRICS = _struct(
    ("team_id", _L), ("year", _I), ("seq", _I),
    ("team", _struct(("school", _S), ("conference", _S),
                     ("classification", _S))),
    *[(c, _D) for c in METRIC_COLUMNS])

TEAMS = _struct(("team_id", _L), ("school", _S), ("conference", _S),
                ("classification", _S), ("division", _S))

MATCHUP_REQUESTS = _struct(
    ("request_id", _L), ("requested_ts", _TS), ("home_label", _S),
    ("away_label", _S), ("season", _I))

INITIATIVE_INPUTS = _struct(
    ("initiative_id", _L), ("model", _S), ("field", _S), ("min_value", _D),
    ("max_value", _D), ("confidence", _D), ("submitted_ts", _TS))

RUBRIC = _struct(("week", _I), ("discussion", _I), ("title", _S),
                 ("prompt", _S), ("objectives", T.ArrayType(_S)))

POSTS = _struct(("post_id", _L), ("student_id", _L), ("week", _I),
                ("discussion", _I), ("posted_ts", _TS), ("post", _S))

REPLIES = _struct(("reply_id", _L), ("post_id", _L), ("kind", _S),
                  ("received_ts", _TS), ("reply", _S))

TRANSITIONS = _struct(
    ("run_id", _L), ("episode", _I), ("step", _I), ("state", _I),
    ("action", _I), ("reward", _D), ("next_state", _I), ("done", _B),
    ("grid_size", _I), ("logged_ts", _TS), ("received_ts", _TS))

FEED_PAGES = _struct(
    ("page_id", _L), ("fetch_id", _L), ("page_offset", _I),
    ("received_ts", _TS), ("body", _S))

MODEL_SCORES = _struct(
    ("score_id", _L), ("training_id", _L), ("side", _S), ("family", _S),
    ("test_rows", _L), ("rmse", _D), ("mae", _D), ("r2", _D), ("scored_ts", _TS))

STORED_MODELS = _struct(
    ("model_id", _L), ("training_id", _L), ("side", _S), ("family", _S),
    ("stored_ts", _TS))

SCHEMAS = {
    "games": GAMES, "betting_lines": BETTING_LINES,
    "game_weather": GAME_WEATHER, "team_ratings": TEAM_RATINGS,
    "team_metrics": TEAM_METRICS, "teams": TEAMS,
    "matchup_requests": MATCHUP_REQUESTS,
    "initiative_inputs": INITIATIVE_INPUTS, "rubric": RUBRIC, "posts": POSTS,
    "replies": REPLIES, "transitions": TRANSITIONS, "feed_pages": FEED_PAGES,
    "model_scores": MODEL_SCORES, "stored_models": STORED_MODELS,
}

FEED_TABLES = ["games", "betting_lines", "game_weather", "team_ratings",
               "team_metrics", "teams"]


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``: ``<name>.parquet`` or ``<name>``."""
    single = os.path.join(base, f"{name}.parquet")
    if "://" in base or os.path.exists(single):
        return single
    return os.path.join(base, name)


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every top-level floating column."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType))
                        .alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(cols)


def read_table(spark: SparkSession, base: str, name: str,
               raw: bool = False) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its declared schema.

    A missing table is an error.  With ``raw=False`` floating NaN becomes
    NULL; ``raw=True`` keeps the values exactly as landed.
    """
    path = table_path(base, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return df if raw else nan_as_null(df)


class Tables:
    """Lazy accessor for the tables under one folder: ``Tables(spark, p).games``."""

    def __init__(self, spark: SparkSession, base: str, raw: bool = False):
        self.spark, self.base, self.raw = spark, base, raw

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base, name, self.raw)


def coerce_types(df: DataFrame, numeric=(), timestamps=(), flags=()) -> DataFrame:
    """Type text columns: unparseable numbers and times become NULL; flags
    become 1/0 (true/false, else the truncated number, else 0)."""
    from matchframe.functions.exprs import to_flag, to_number
    cols = {c: to_number(F.col(c)) for c in numeric}
    cols.update({c: F.try_to_timestamp(F.col(c)).cast("timestamp_ntz") for c in timestamps})
    cols.update({c: to_flag(F.col(c)) for c in flags})
    return df.withColumns(cols)


def read_games_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a games or feature table written as CSV with a header.

    Every column arrives as text and is typed by name: ids, season and week
    as integers, timestamps by name, flags to 1/0, the rest as numbers when
    they parse; text columns (teams, schools, conferences, labels) stay text.
    A missing folder is an error.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    text_names = ("team", "school", "conference", "season_type", "season_period", "provider",
                  "division", "classification", "line_scores", "team_info")
    ts = [c for c in raw.columns if c.endswith("_ts")]
    flags = [c for c in raw.columns if c in ("neutral_site", "conference_game")]
    text = [c for c in raw.columns if c.endswith(text_names)]
    ids = [c for c in raw.columns if c == "game_id" or c.endswith("_team_id")]
    ints = [c for c in raw.columns if c in ("season", "week")]
    numeric = [c for c in raw.columns if c not in ts + flags + text + ids + ints]
    out = coerce_types(raw, numeric=numeric, timestamps=ts, flags=flags)
    return out.withColumns({**{c: F.col(c).try_cast("long") for c in ids},
                            **{c: F.col(c).try_cast("int") for c in ints}})

"""Landing the game feed as cleaned, typed tables.

``land_feed(spark, source_dir, dest_dir)`` writes under ``dest_dir``:

* ``games``: one row per game id, latest ``fetched_ts`` winning, with flat
  school and conference, line count and first parseable spread and
  over/under of all lines landed so far, partitioned by ``season``.  Later
  fetches merge into what was landed before.
* ``betting_lines``: every line with numeric spread and over/under and
  flags for unparseable text; lines whose game is unknown wait in
  ``quarantine/betting_lines`` until it arrives.
* ``game_weather``, ``team_ratings``, ``team_metrics``: one row per key,
  NaN read as NULL.

Only the season partitions that a feed touches are rewritten (dynamic
partition overwrite), from a merge that is first written to the checkpoint
folder.  The other tables are versioned stores, replaced in one step; read
them with :func:`landed_table`.  Landing is idempotent: rerunning it after a
stop, or with the same input, leaves the same tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.operators import games as g
from matchframe.session import cut_lineage
from matchframe.sources.tables import read_table
from matchframe.sources.versions import exists, latest_version, read_table_version, write_table_version

LANDED_GAME_COLUMNS = [
    "game_id", "season", "week", "season_type", "start_ts", "neutral_site",
    "conference_game", "attendance", "excitement",
    "home_team_id", "home_team", "home_school", "home_conference", "home_points",
    "home_start_elo", "home_end_elo", "home_postgame_win_prob",
    "away_team_id", "away_team", "away_school", "away_conference", "away_points",
    "away_start_elo", "away_end_elo", "away_postgame_win_prob",
    "line_count", "spread", "over_under", "fetched_ts",
]


GAME_COLUMNS_OF_LINES = ["line_count", "spread", "over_under"]


def landed_table(spark: SparkSession, dest_dir: str, name: str) -> DataFrame:
    """A landed table: ``games``, or the name of a versioned one such as ``quarantine/betting_lines``."""
    path = os.path.join(dest_dir, name)
    return spark.read.parquet(path) if name == "games" else read_table_version(spark, path)


def merge_games(new_rows: DataFrame, landed: DataFrame | None) -> DataFrame:
    """Per game id, the row with the latest ``fetched_ts`` among newly
    cleaned rows and rows landed before (new rows win ties)."""
    if landed is None:
        return new_rows
    both = (new_rows.withColumn("_new", F.lit(1))
            .unionByName(landed.select(*new_rows.columns).withColumn("_new", F.lit(0))))
    w = Window.partitionBy("game_id").orderBy(F.col("fetched_ts").desc(), F.col("_new").desc())
    return both.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "_new")


def _with_landed(df: DataFrame, paths: list[str], keys: list[str]) -> DataFrame:
    """``df`` and the rows stored at ``paths`` whose key it lacks."""
    spark = df.sparkSession
    for path in paths:
        if latest_version(spark, path):
            df = df.unionByName(read_table_version(spark, path).join(df.select(*keys), keys, "left_anti"))
    return df


def _merge(df: DataFrame, path: str, keys: list[str]) -> None:
    """Add ``df`` to a landed table; new rows replace landed ones of their key."""
    write_table_version(_with_landed(df, [path], keys), path)


def land_feed(spark: SparkSession, source_dir: str, dest_dir: str) -> None:
    """Clean the feed tables in ``source_dir`` and land them in ``dest_dir``."""
    src = {n: read_table(spark, source_dir, n) for n in
           ("games", "betting_lines", "game_weather", "team_ratings", "team_metrics")}
    lines_path, waiting_path = (os.path.join(dest_dir, *p) for p in (["betting_lines"], ["quarantine", "betting_lines"]))
    new_lines = g.coerce_line_values(src["betting_lines"]).join(
        src["betting_lines"].select("line_id", "provider", "spread_open", "over_under_open",
                                    "moneyline_home", "moneyline_away"), "line_id")
    lines = cut_lineage(_with_landed(new_lines, [lines_path, waiting_path], ["line_id"]))

    games_path = os.path.join(dest_dir, "games")
    own_columns = [c for c in LANDED_GAME_COLUMNS if c not in GAME_COLUMNS_OF_LINES]
    games = g.flatten_team_info(g.current_games(src["games"])).select(*own_columns)
    if exists(spark, games_path):
        landed = spark.read.parquet(games_path)
        # New lines change their games' values too, also in seasons without a new game.
        touched = games.select("season").union(
            landed.join(new_lines.select("game_id"), "game_id", "left_semi").select("season")).distinct()
        games = merge_games(games, landed.join(touched, "season", "left_semi"))
    # Materialise the merge before replacing the partitions it was read from.
    merged = cut_lineage(games.join(g.first_line_values(lines), "game_id", "left").withColumn(
        "line_count", F.coalesce("line_count", F.lit(0)).cast("bigint")).select(*LANDED_GAME_COLUMNS))
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("season").parquet(games_path)

    known = spark.read.parquet(games_path).select("game_id")
    write_table_version(lines.join(known, "game_id", "left_semi"), lines_path)
    write_table_version(lines.join(known, "game_id", "left_anti"), waiting_path)
    _merge(g.weather_once(src["game_weather"]), os.path.join(dest_dir, "game_weather"), ["game_id"])
    _merge(g.ratings_once(src["team_ratings"]), os.path.join(dest_dir, "team_ratings"), ["team_id", "year"])
    _merge(src["team_metrics"].dropDuplicates(["team_id", "year", "seq"]),
           os.path.join(dest_dir, "team_metrics"), ["team_id", "year", "seq"])


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition: str | None = "season") -> None:
    """Write a games or feature table, partitioned by season when present.

    CSV has no nested types, so list and struct columns are written as JSON
    text; Parquet keeps them as they are.
    """
    out = df
    if fmt == "csv":
        out = df.select(*[F.to_json(F.col(f.name)).alias(f.name)
                          if f.dataType.typeName() in ("array", "struct", "map")
                          else F.col(f.name) for f in df.schema.fields])
    w = out.write.mode("overwrite")
    if partition and partition in df.columns:
        w = w.partitionBy(partition)
    if fmt == "csv":
        w.option("header", True).csv(path)
    else:
        w.parquet(path)

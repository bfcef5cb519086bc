"""Landing the feed: merged fetches, quarantined lines, idempotent reruns."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from compare import assert_same
from helpers import game, table
from matchframe.plans import cleaning
from matchframe.sources.landing import land_feed, landed_table
from matchframe.sources.tables import read_table


def test_landing_merges_fetches_and_is_idempotent(spark, root):
    src = os.path.join(root, "odd")
    work = tempfile.mkdtemp(prefix="mf-land-")
    # First an early feed: every game's oldest fetch only, as landed earlier.
    games = read_table(spark, src, "games", raw=True)
    first = games.join(games.groupBy("game_id").agg(F.min("fetched_ts").alias("fetched_ts")),
                       ["game_id", "fetched_ts"], "left_semi")
    early = os.path.join(work, "early")
    first.write.parquet(os.path.join(early, "games.parquet"))
    for name in ("betting_lines", "game_weather", "team_ratings", "team_metrics"):
        read_table(spark, src, name, raw=True).write.parquet(
            os.path.join(early, f"{name}.parquet"))
    dest = os.path.join(work, "landed")
    land_feed(spark, early, dest)
    land_feed(spark, src, dest)
    once = spark.read.parquet(os.path.join(dest, "games"))
    expected = cleaning.ingest_game_feed(spark, src)
    cols = [c for c in expected.columns]
    assert_same(once.select(*cols), expected.toPandas())
    land_feed(spark, src, dest)
    again = spark.read.parquet(os.path.join(dest, "games"))
    assert_same(again.select(*cols), expected.toPandas())
    lines = read_table(spark, src, "betting_lines")
    kept = landed_table(spark, dest, "betting_lines").count()
    quarantined = landed_table(spark, dest, "quarantine/betting_lines").count()
    assert kept + quarantined == lines.count()
    known = spark.read.parquet(os.path.join(dest, "games")).select("game_id")
    assert quarantined == lines.join(known, "game_id", "left_anti").count()


def test_lines_and_games_find_each_other_in_later_feeds(spark):
    work = tempfile.mkdtemp(prefix="mf-land-")
    at = datetime(2020, 9, 1)
    one, two = game(1, 10, 11, 20.0, 10.0, at), game(2, 11, 10, 3.0, 7.0, at, season=2021)
    line = lambda i, g, spread: {"line_id": i, "game_id": g, "provider": "p", "spread": spread}

    def land(name, games, lines):
        for table_name, rows in (("games", games), ("betting_lines", lines), ("game_weather", []),
                                 ("team_ratings", []), ("team_metrics", [])):
            table(spark, table_name, rows).write.parquet(os.path.join(work, name, f"{table_name}.parquet"))
        land_feed(spark, os.path.join(work, name), os.path.join(work, "landed"))
        games = landed_table(spark, os.path.join(work, "landed"), "games")
        waiting = landed_table(spark, os.path.join(work, "landed"), "quarantine/betting_lines")
        return ({r.game_id: (r.line_count, r.spread) for r in games.collect()}, sorted(r.line_id for r in waiting.collect()))

    assert land("first", [one], [line(5, 1, "-3"), line(6, 2, "+7")]) == ({1: (1, -3.0)}, [6])
    assert land("no_lines", [one], []) == ({1: (1, -3.0)}, [6])
    assert land("its_game", [two], []) == ({1: (1, -3.0), 2: (1, 7.0)}, [])
    assert land("only_lines", [], [line(4, 1, "1.5")]) == ({1: (2, 1.5), 2: (1, 7.0)}, [])

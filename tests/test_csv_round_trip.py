"""Feature tables written as CSV read back with the same values."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from compare import assert_same
from matchframe.plans import cleaning
from matchframe.sources.landing import write_table
from matchframe.sources.tables import coerce_types, read_games_csv


def test_games_round_trip_through_csv(spark, root):
    games = cleaning.ingest_game_feed(spark, os.path.join(root, "odd"))
    path = os.path.join(tempfile.mkdtemp(prefix="mf-csv-"), "games")
    write_table(games, path, "csv")
    back = read_games_csv(spark, path)
    # Flags read back as 1/0, a missing flag as 0.
    flags = {c: F.coalesce(F.col(c).cast("int"), F.lit(0))
             for c in ("neutral_site", "conference_game")}
    want = games.withColumns(flags).toPandas()
    assert_same(back.select(*games.columns), want)


def test_coercion_rules(spark):
    # Made-up text values for the test.
    df = spark.createDataFrame(
        [("12.5", "2024-09-01 18:00:00", "TRUE"), ("n/a", "not a date", "2.9"),
         ("", None, "maybe"), (" -3 ", "2024-13-45", "false")],
        "x string, t string, f string")
    rows = coerce_types(df, numeric=["x"], timestamps=["t"], flags=["f"]).collect()
    assert [r.x for r in rows] == [12.5, None, None, -3.0]
    assert [r.t is None for r in rows] == [False, True, True, True]
    assert [r.f for r in rows] == [1, 2, 0, 0]

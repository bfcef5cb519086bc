"""Values at the edges: constant columns, missing test games, cut fractions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from matchframe.functions.exprs import to_flag
from matchframe.operators.modeling import temporal_split
from matchframe.operators.prepare import fill_by_rule
from matchframe.operators.stats import correlation_matrix, exact_medians


def test_constant_on_common_rows_has_no_correlation(spark):
    df = spark.createDataFrame([(0.1, 1.0), (0.1, 2.0), (0.1, 4.0), (9.0, None)], "a double, b double")
    got = {(r.col_a, r.col_b): (r.n, r.r) for r in correlation_matrix(df, ["a", "b"]).collect()}
    assert got == {("a", "a"): (4, 1.0), ("b", "b"): (3, 1.0), ("a", "b"): (3, None), ("b", "a"): (3, None)}


def test_no_scored_game_is_an_error(spark):
    with pytest.raises(ValueError):
        temporal_split(spark.createDataFrame([], "game_id long, season int"))


def test_flags_cut_fractions_towards_zero(spark):
    df = spark.createDataFrame([("-2.9",), ("2.9",), ("True",), ("x",)], "s string")
    assert [r.f for r in df.select(to_flag(F.col("s")).alias("f")).collect()] == [-2, 2, 1, 0]


def test_missing_rest_days_are_a_week(spark):
    df = spark.createDataFrame([(1, None, 3.0), (2, None, None)], "game_id long, start_ts timestamp, home_rest_days double")
    assert {r.home_rest_days for r in fill_by_rule(df, exclude=("game_id",)).collect()} == {3.0, 7.0}


def test_ratings_are_filled_across_days_and_first_gaps_from_later(spark):
    rows = [(1, "2020-09-01 12:00:00", None, None), (2, "2020-09-01 12:00:00", 5.0, None), (3, "2020-09-01 13:00:00", 6.0, None),
            (4, "2020-09-02 12:00:00", None, None), (5, "2020-11-01 12:00:00", 7.0, None), (6, None, None, None)]
    df = spark.createDataFrame(rows, "game_id long, t string, home_elo double, away_elo double").selectExpr(
        "game_id", "cast(t as timestamp_ntz) as start_ts", "home_elo", "away_elo")
    filled = fill_by_rule(df, exclude=("game_id",))
    assert {r.game_id: (r.home_elo, r.away_elo) for r in filled.collect()} == {
        1: (5.0, None), 2: (5.0, None), 3: (6.0, None), 4: (6.0, None), 5: (7.0, None), 6: (7.0, None)}
    # A frame from each row to the end of its window is added up again for every row.
    assert "currentrow$(), unboundedfollowing$()" not in filled._jdf.queryExecution().toString()


def test_exact_medians_equal_the_built_in_ones(spark):
    df = spark.range(30_001).selectExpr(
        "nullif(id % 3, 0) as g", "randn(1) as a", "if(rand(2) > 0.3, floor(rand(3) * 5), null) as b",
        "cast(null as double) as c", "if(id < 2, id, null) as d", "if(rand(4) > 0.5, double('nan'), rand(5)) as e").cache()
    for by in ([], ["g"]):
        built_in = df.groupBy(*by).agg(*[F.median(F.col(c).cast("double")).alias(c) for c in "abcde"])
        found = exact_medians(df, "abcde", by)
        assert sorted(map(str, found.collect())) == sorted(map(str, built_in.collect()))
    assert exact_medians(df.where("false"), ["a"]).collect() == [(None,)]
    # No aggregation keeps all values of a group.
    assert "median(" not in found._jdf.queryExecution().toString()

"""Each side's form before kickoff, without a look at the game itself.

A team's home games and its away games are separate series.  Every game first
gets the state of its series after it; a game's form is then the state after
the latest game that started strictly earlier.  Games that start at the same
moment don't see each other, and a game without a start time neither has nor is
an earlier one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.operators.features import mean_of, series_carry, streaks, time_bucket
from matchframe.operators.games import SIDES

FORM_COLUMNS = [f"{side}_prior_{name}" for side in SIDES
                for name in ("games", "streak", "scoring", "last3", "last5", "momentum")]


def _start() -> Column:
    return F.unix_micros(F.col("start_ts").cast("timestamp"))


def _before(keys: list[str], state: str) -> Column:
    """``state`` of the latest row with a strictly earlier start, NULL if there is none."""
    earlier = Window.partitionBy(*keys).orderBy(_start().asc_nulls_last()).rangeBetween(Window.unboundedPreceding, -1)
    return F.when(F.col("start_ts").isNotNull(), F.max_by(state, F.struct(_start(), F.col("game_id"))).over(earlier))


def _latest(points: Column, count: int) -> Column:
    """Mean of the last ``count`` entries; entries without points leave the mean alone."""
    return mean_of(F.slice(points, F.greatest(F.size(points) - count + 1, F.lit(1)), F.lit(count)))


def pregame_form(games: DataFrame) -> DataFrame:
    """``game_id`` and :data:`FORM_COLUMNS` per game.

    ``prior_games``, ``prior_scoring``, ``prior_last3`` and ``prior_last5`` run across seasons,
    ``prior_streak`` (losses count below zero) and ``prior_momentum`` (last three against last
    six) within one.  Windows hold one year or season of a team; what earlier years add comes
    from a table with a row per team and year.
    """
    out = games.select("game_id", "season", "start_ts", *[f"{s}_{c}" for s in SIDES for c in ("team_id", "points")])
    for side in SIDES:
        team, points = f"{side}_team_id", F.struct(F.col(f"{side}_points").alias("p"))
        rows = streaks(out.withColumn("_bucket", time_bucket()), [side])
        upto = lambda keys: Window.partitionBy(*keys).orderBy(F.col("start_ts").asc_nulls_last(), "game_id")
        year, season = [team, "_bucket"], [team, "season"]
        so_far = upto(year).rowsBetween(Window.unboundedPreceding, 0)
        rows = rows.withColumns({
            "_year": F.struct(F.count("*").over(so_far).alias("games"), F.sum(points.p).over(so_far).alias("sum"),
                              F.count(points.p).over(so_far).alias("scored"),
                              F.collect_list(points).over(upto(year).rowsBetween(-4, 0)).alias("last")),
            "_season": F.struct(F.col(f"{side}_streak").alias("streak"),
                                F.collect_list(points).over(upto(season).rowsBetween(-5, 0)).alias("last"))})
        rows = rows.withColumns({"_year": _before(year, "_year"), "_season": _before(season, "_season")})
        rows = rows.join(series_carry(out, side, 5), year, "left")
        known = F.col("start_ts").isNotNull()
        carried = lambda c: F.when(known, F.col(c))
        total = F.coalesce(carried("_csum"), F.lit(0.0)) + F.coalesce("_year.sum", F.lit(0.0))
        scored = F.coalesce(carried("_ccnt"), F.lit(0)) + F.coalesce("_year.scored", F.lit(0))
        none = F.array().cast("array<struct<p:double>>")
        last = F.concat(F.coalesce(carried("_cvals"), none), F.coalesce("_year.last", none))
        in_season = F.coalesce("_season.last", none)
        out = rows.withColumns({
            f"{side}_prior_games": F.coalesce(carried("_cgames"), F.lit(0)) + F.coalesce("_year.games", F.lit(0)),
            f"{side}_prior_streak": F.coalesce("_season.streak", F.lit(0)),
            f"{side}_prior_scoring": F.when(scored > 0, total / scored),
            f"{side}_prior_last3": _latest(last, 3), f"{side}_prior_last5": _latest(last, 5),
            f"{side}_prior_momentum": _latest(in_season, 3) - _latest(in_season, 6),
        }).select(*out.columns, *[c for c in FORM_COLUMNS if c.startswith(side)])
    return out.select("game_id", *FORM_COLUMNS)

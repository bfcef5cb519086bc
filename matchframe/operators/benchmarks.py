"""What trained models are worth: against each other, the market and constant bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.operators.quantiles import LEVELS, pinball_loss

MODEL = ["training_id", "side", "family"]
TARGETS = ("margin", "total")


def model_leaderboard(scores: DataFrame, stored: DataFrame) -> DataFrame:
    """Latest test metrics of every model, whether it is stored, and the best stored one per training run and side.

    The best has the lowest ``rmse``; equal ones, and sides without any, go to the model stored
    first.  NaN metrics must be NULL already.
    """
    latest = scores.groupBy(*MODEL).agg(F.max_by(
        F.struct("test_rows", "rmse", "mae", "r2"), F.struct("scored_ts", "score_id")).alias("s"))
    first = stored.groupBy(*MODEL).agg(F.min(F.struct("stored_ts", "model_id")).alias("first"))
    rows = latest.join(first, MODEL, "full").select(*MODEL, F.col("first").isNotNull().alias("stored"), "s.*", "first")
    order = Window.partitionBy("training_id", "side").orderBy(F.desc("stored"), F.col("rmse").asc_nulls_last(), "first")
    return rows.withColumn("best", F.col("stored") & (F.row_number().over(order) == 1)).drop("first")


def market_benchmark(scored: DataFrame, line_values: DataFrame) -> DataFrame:
    """Errors of the models and of the betting market per target, on the games that have its line.

    ``scored`` has the actual values and ``pred_margin`` and ``pred_total``.  ``pushes`` are games
    that land on the line; of the others, ``pick_accuracy`` is the share where the prediction lies
    on the side of the line where the game ended.
    """
    lines = {"margin": -F.col("spread"), "total": F.col("over_under")}
    rows = scored.select("game_id", *TARGETS, *[f"pred_{t}" for t in TARGETS]).join(
        line_values.select("game_id", "spread", "over_under"), "game_id", "left").select(F.inline(F.array(*[
            F.struct(F.lit(t).alias("target"), F.col(t).alias("actual"), F.col(f"pred_{t}").alias("predicted"),
                     lines[t].alias("line")) for t in TARGETS])))
    has, actual, line = F.col("line").isNotNull(), F.col("actual"), F.col("line")
    right = F.signum(actual - line) == F.signum(F.col("predicted") - line)
    return rows.groupBy("target").agg(
        F.count_if(has).alias("games"), F.avg(F.abs(actual - line)).alias("market_mae"),
        F.avg(F.when(has, F.abs(actual - F.col("predicted")))).alias("model_mae"),
        F.count_if(actual == line).alias("pushes"),
        F.avg(F.when(actual != line, right.cast("double"))).alias("pick_accuracy"))


def interval_report(bounds: DataFrame, train: DataFrame) -> DataFrame:
    """Coverage, width and pinball loss of bounds per target, beside the loss of constant bounds.

    ``bounds`` has the actual values and ``<target>_lo`` and ``<target>_hi``.  The constant bounds
    are the same levels' percentiles of the training games.
    """
    constants = train.agg(*[F.percentile(t, list(LEVELS)).alias(f"constant_{t}") for t in TARGETS])
    rows = bounds.crossJoin(F.broadcast(constants)).select(F.inline(F.array(*[F.struct(
        F.lit(t).alias("target"), F.col(t).alias("actual"), F.col(f"{t}_lo").alias("lower"), F.col(f"{t}_hi").alias("upper"),
        F.col(f"constant_{t}").alias("constant")) for t in TARGETS])))
    width = F.col("upper") - F.col("lower")
    loss = lambda bound, level: F.avg(pinball_loss(F.col("actual") - bound, level))
    return rows.groupBy("target").agg(
        F.count("*").alias("games"), F.avg(F.col("actual").between(F.col("lower"), F.col("upper")).cast("double")).alias("coverage"),
        F.avg(width).alias("mean_width"), F.min(width).alias("min_width"), F.max(width).alias("max_width"),
        loss(F.col("lower"), LEVELS[0]).alias("lower_loss"), loss(F.col("upper"), LEVELS[1]).alias("upper_loss"),
        loss(F.col("constant")[0], LEVELS[0]).alias("constant_lower_loss"),
        loss(F.col("constant")[1], LEVELS[1]).alias("constant_upper_loss"))


def feature_drift(rows: DataFrame, features) -> DataFrame:
    """How far each season's feature values have moved from those of all earlier seasons.

    ``drift`` is the largest gap between the two shares of values up to any number (0 to 1).  Games
    are counted per season and value first; only those counts meet the later seasons.
    """
    counts = rows.select("season", F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features]))).groupBy(
        "season", "feature", "value").agg(F.count("*").alias("n"))
    seasons = rows.agg(F.array_sort(F.collect_set("season")).alias("seasons"))
    is_now = F.col("season") == F.col("of_season")
    met = counts.crossJoin(F.broadcast(seasons)).withColumn("of_season", F.explode(F.filter(
        F.slice("seasons", F.lit(2), F.size("seasons")), lambda s: s >= F.col("season")))).groupBy(
        "of_season", "feature", "value").agg(F.sum(F.when(is_now, F.col("n")).otherwise(0)).alias("now"),
                                             F.sum(F.when(is_now, 0).otherwise(F.col("n"))).alias("earlier"))
    group = Window.partitionBy("of_season", "feature")
    known = lambda c: F.when(F.col("value").isNotNull(), F.col(c))
    share = lambda c: F.try_divide(F.sum(known(c)).over(group.orderBy("value")), F.sum(known(c)).over(group))
    missing = lambda c: F.sum(F.when(F.col("value").isNull(), F.col(c)).otherwise(0)) / F.sum(c)
    return met.withColumn("gap", F.when(F.col("value").isNotNull(), F.abs(share("now") - share("earlier")))).groupBy(
        F.col("of_season").alias("season"), "feature").agg(
        F.sum("now").alias("games"), F.sum("earlier").alias("earlier_games"), missing("now").alias("null_share"),
        missing("earlier").alias("earlier_null_share"), F.max("gap").alias("drift"))

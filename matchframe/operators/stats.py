"""Descriptive statistics over games: summaries, distributions, correlations.

Reports over many columns first unpivot to ``(column_name, value)`` and
aggregate once grouped by column, so the table is scanned once however many
columns are described.  Exact quantiles use ``percentile`` (linear
interpolation between order statistics); :func:`approx_quantiles` is the
bounded-memory alternative for very large inputs.  Values computed over the
whole table (edges, bounds, league means) are one-row aggregates that are
broadcast back to the rows; their size is fixed at one row.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions.exprs import flag, pearson

# Numeric top-level game columns that are measures rather than ids.
GAME_MEASURES = [
    "season", "week", "attendance", "excitement",
    "home_points", "home_start_elo", "home_end_elo", "home_postgame_win_prob",
    "away_points", "away_start_elo", "away_end_elo", "away_postgame_win_prob",
]


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``."""
    return df.crossJoin(F.broadcast(one_row))


def exact_medians(df: DataFrame, cols, by=()) -> DataFrame:
    """Exact median of each column, in one row per group of ``by`` (one row in all without it).

    ``median`` keeps every different value of a group on one task.  Here approximate percentiles
    first enclose each median; only the few values between them are then sorted, and all below
    them are counted.  ``df`` is read twice.
    """
    cols, by = list(cols), list(by)
    near = [0.5 - 0.006, 0.5 + 0.006]
    value = {c: F.col(c).cast("double") for c in cols}
    bounds = df.groupBy(*by).agg(F.array(*[F.count(value[c]) for c in cols]).alias("_count"), F.array(*[
        F.percentile_approx(value[c], near, 500) for c in cols]).alias("_near"))
    same = [F.col(f"_by{i}").eqNullSafe(F.col(b)) for i, b in enumerate(by)]
    known = F.broadcast(bounds.select(*[F.col(b).alias(f"_by{i}") for i, b in enumerate(by)], "_count", "_near"))
    # NULL stands for all values below the bounds.
    entry = lambda v, i: F.struct(i.alias("_i"), F.when(v >= F.col("_near")[i][0], v).alias("_v"), (
        v <= F.col("_near")[i][1]).alias("_in"), F.col("_count")[i].alias("_n"))
    rows = df.select(*by, F.array(*value.values()).alias("_values"))
    rows = rows.join(known, reduce(and_, same)) if by else rows.crossJoin(known)
    kept = rows.select(*by, F.inline(F.transform("_values", entry))).where("_in")
    counts = kept.groupBy(*by, "_i", "_n", "_v").agg(F.count("*").alias("_k"))
    upto = F.sum("_k").over(Window.partitionBy(*by, "_i").orderBy(F.col("_v").asc_nulls_first()))
    middle = lambda rank: F.min(F.when(F.col("_upto") > rank, F.col("_v")))
    found = counts.withColumn("_upto", upto).groupBy(*by, "_i").agg(
        (middle(F.floor((F.col("_n") - 1) / 2)) * 0.5 + middle(F.ceil((F.col("_n") - 1) / 2)) * 0.5).alias("_m"))
    wide = found.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("_i", "_m"))).alias("_m")).select(
        *by, *[F.col("_m")[i].alias(c) for i, c in enumerate(cols)])
    if not by:
        return wide
    same = [F.col(f"_by{i}").eqNullSafe(wide[b]) for i, b in enumerate(by)]
    return known.drop("_count", "_near").join(wide, reduce(and_, same), "left").select(
        *[F.col(f"_by{i}").alias(b) for i, b in enumerate(by)], *[wide[c] for c in cols])


def long_values(df: DataFrame, cols, ids=()) -> DataFrame:
    """Unpivot ``cols`` into ``(column_name, value)`` rows, as doubles."""
    narrow = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols])
    return narrow.unpivot(list(ids), list(cols), "column_name", "value")


def home_win(df: DataFrame = None):
    return flag(F.col("home_points") > F.col("away_points"))


def conference_performance(games: DataFrame,
                           order: str = "points") -> DataFrame:
    """Home scoring and home win rate per host conference.

    ``order='points'`` ranks by mean home points; ``order='win_rate'`` by
    win rate, then mean points.  NULL conferences form no group.
    """
    g = games.select(F.col("home_team_info.conference").alias("conference"),
                     "home_points", "away_points")
    out = (g.where(F.col("conference").isNotNull())
           .groupBy("conference")
           .agg(F.count(F.lit(1)).alias("games"),
                F.avg("home_points").alias("home_points_mean"),
                F.stddev_samp("home_points").alias("home_points_std"),
                F.avg(home_win()).cast("double").alias("home_win_rate")))
    if order == "win_rate":
        return out.orderBy(F.desc("home_win_rate"),
                           F.desc_nulls_last("home_points_mean"), "conference")
    return out.orderBy(F.desc_nulls_last("home_points_mean"), "conference")


def league_overview(games: DataFrame) -> DataFrame:
    """One row: games, seasons, first and last season, hosts, conferences."""
    confs = F.array_sort(F.array_distinct(F.array_union(
        F.collect_set("home_team_info.conference"),
        F.collect_set("away_team_info.conference"))))
    return games.agg(
        F.count(F.lit(1)).alias("games"),
        F.count_distinct("season").alias("seasons"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count_distinct("home_team_id").alias("hosts"),
        confs.alias("conferences"))


def team_catalog(games: DataFrame) -> DataFrame:
    """Sorted distinct ``'<conference> - <team>'`` labels of hosts."""
    label = F.concat_ws(" - ", F.coalesce(F.col("home_team_info.conference"),
                                          F.lit("Unknown")), F.col("home_team"))
    return games.select(label.alias("label")).distinct().orderBy("label")


def scoring_summary(games_with_lines: DataFrame) -> DataFrame:
    """n, mean and sample deviation of scores, Elo and lines; home win %."""
    g = games_with_lines.withColumn(
        "total_points", F.col("home_points") + F.col("away_points"))
    measures = ["home_points", "away_points", "total_points",
                "home_start_elo", "away_start_elo", "spread", "over_under"]
    per_measure = (long_values(g, measures)
                   .groupBy(F.col("column_name").alias("measure"))
                   .agg(F.count("value").alias("n"),
                        F.avg("value").alias("mean"),
                        F.stddev_samp("value").alias("std")))
    win = g.agg(F.lit("home_win_pct").alias("measure"),
                F.count(F.lit(1)).alias("n"),
                (100.0 * F.avg(home_win())).alias("mean"),
                F.lit(None).cast("double").alias("std"))
    return per_measure.unionByName(win)


def describe_columns(games: DataFrame, cols=tuple(GAME_MEASURES)) -> DataFrame:
    """count, mean, deviation, min, quartiles and max per column."""
    q = F.percentile("value", [0.25, 0.5, 0.75])
    return (long_values(games, cols).groupBy("column_name")
            .agg(F.count("value").alias("count"), F.avg("value").alias("mean"),
                 F.stddev_samp("value").alias("std"),
                 F.min("value").alias("min"), q.alias("_q"),
                 F.max("value").alias("max"))
            .select("column_name", "count", "mean", "std", "min",
                    F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3"), "max"))


def season_summary(games_with_means: DataFrame) -> DataFrame:
    """Per season: games and rounded mean / deviation of home points and of
    the side-mean Elo, FPI and SRS (``elo_mean`` etc. on the input)."""
    aggs = [F.count(F.lit(1)).alias("games"),
            F.round(F.avg("home_points"), 2).alias("home_points_mean"),
            F.round(F.stddev_samp("home_points"), 2).alias("home_points_std")]
    for x in ("elo", "fpi", "srs"):
        aggs += [F.round(F.avg(f"{x}_mean"), 2).alias(f"{x}_mean"),
                 F.round(F.stddev_samp(f"{x}_mean"), 2).alias(f"{x}_std")]
    return games_with_means.groupBy("season").agg(*aggs)


def weekly_trends(games_with_lines: DataFrame) -> DataFrame:
    """Mean total, spread and over/under by ISO year and week of start."""
    g = games_with_lines.where(F.col("start_ts").isNotNull())
    return (g.groupBy(F.extract(F.lit("YEAROFWEEK"), "start_ts")
                      .cast("int").alias("iso_year"),
                      F.weekofyear("start_ts").cast("int").alias("iso_week"))
            .agg(F.count(F.lit(1)).alias("games"),
                 F.avg(F.col("home_points") + F.col("away_points"))
                 .alias("mean_total"),
                 F.avg("spread").alias("mean_spread"),
                 F.avg("over_under").alias("mean_over_under")))


def histogram(values: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width histogram of ``(column_name, value)`` rows per column.

    Bins run from the column's min to max, closed on the left, the last one
    also holding the max; a constant column has one bin.  Empty bins are
    listed with count 0.
    """
    v = values.where(F.col("value").isNotNull())
    bounds = v.groupBy("column_name").agg(F.min("value").alias("lo"),
                                          F.max("value").alias("hi"))
    nbins = F.when(F.col("hi") > F.col("lo"), F.lit(bins)).otherwise(1)
    grid = (bounds.withColumn("bin", F.explode(F.sequence(F.lit(1), nbins)))
            .withColumn("_w", (F.col("hi") - F.col("lo")) / nbins)
            .select("column_name", "bin",
                    (F.col("lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
                    F.when(F.col("bin") == nbins, F.col("hi"))
                    .otherwise(F.col("lo") + F.col("bin") * F.col("_w"))
                    .alias("upper")))
    # Bin of each value: (v - lo) * bins / (hi - lo) is exact on bin edges
    # for integral data, so a value on an edge opens the next bin.
    b = F.when(F.col("hi") > F.col("lo"), F.least(
        F.floor((F.col("value") - F.col("lo")) * bins
                / (F.col("hi") - F.col("lo"))).cast("int") + 1,
        F.lit(bins))).otherwise(1)
    counts = (v.join(F.broadcast(bounds), "column_name")
              .groupBy("column_name", b.alias("bin"))
              .agg(F.count(F.lit(1)).alias("count")))
    return (grid.join(counts, ["column_name", "bin"], "left")
            .withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint"))
            .select("column_name", F.col("bin").cast("int"), "lower", "upper",
                    "count"))


def score_density(values: DataFrame, group: str = "conference",
                  grid_points: int = 200) -> DataFrame:
    """Gaussian kernel density per group, scaled by the group's share.

    ``values`` has columns ``group`` and ``value``.  Bandwidth is Scott's
    rule ``s * n^(-1/5)``; the grid spans min - 3h .. max + 3h.  Values are
    first counted per distinct value, then each meets the fixed grid of its
    group, so the work is linear in the distinct values.
    """
    v = values.where(F.col(group).isNotNull() & F.col("value").isNotNull())
    counts = v.groupBy(group, "value").agg(F.count(F.lit(1)).alias("k"))
    stats = (v.groupBy(group).agg(F.count(F.lit(1)).alias("n"),
                                  F.stddev_samp("value").alias("s"),
                                  F.min("value").alias("lo"),
                                  F.max("value").alias("hi")))
    total = v.agg(F.count(F.lit(1)).alias("n_all"))
    stats = (with_scalars(stats, total)
             .where((F.col("n") >= 2) & (F.col("s") > 0))
             .withColumn("h", F.col("s") * F.pow(F.col("n"), -0.2)))
    step = ((F.col("hi") + 3 * F.col("h")) - (F.col("lo") - 3 * F.col("h"))) \
        / (grid_points - 1)
    grid = (stats.withColumn("point", F.explode(F.sequence(
        F.lit(0), F.lit(grid_points - 1))))
        .withColumn("x", (F.col("lo") - 3 * F.col("h")) + F.col("point") * step)
        .select(group, "point", "x", "n", "n_all", "h"))
    z = (F.col("x") - F.col("value")) / F.col("h")
    kernel = F.col("k") * F.exp(-0.5 * z * z) / F.sqrt(F.lit(2 * 3.141592653589793))
    dens = (counts.join(F.broadcast(grid), group)
            .groupBy(group, "point", "x", "n", "n_all", "h")
            .agg(F.sum(kernel).alias("_s")))
    return dens.select(
        group, F.col("point").cast("int"), "x",
        ((F.col("n") / F.col("n_all")) * F.col("_s") / (F.col("n") * F.col("h")))
        .alias("density"))


def box_stats(values: DataFrame, by) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count per group.

    ``values`` has the ``by`` columns and ``value``; NULL values are ignored
    and groups without values are omitted.
    """
    by = [by] if isinstance(by, str) else list(by)
    v = values.where(F.col("value").isNotNull())
    q = (v.groupBy(*by)
         .agg(F.percentile("value", [0.25, 0.5, 0.75]).alias("_q"))
         .select(*by, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3")))
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    val = F.col("value")
    w = (v.join(q, by)
         .groupBy(*by, "q1", "median", "q3")
         .agg(F.min(F.when(val >= lo, val)).alias("low_whisker"),
              F.max(F.when(val <= hi, val)).alias("high_whisker"),
              F.sum(flag((val < lo) | (val > hi))).cast("bigint").alias("_o")))
    return w.withColumnRenamed("_o", "outliers")


def weather_impact(games_with_temp: DataFrame, bands: int = 5) -> DataFrame:
    """Box statistics of home points in temperature bands of equal share.

    Edges are the 0, 1/bands, ..., 1 percentiles of temperature; band b
    holds ``(edge b-1, edge b]`` and band 1 also the minimum.
    """
    g = games_with_temp.where(F.col("temperature").isNotNull())
    levels = [i / bands for i in range(bands + 1)]
    edges = g.agg(F.percentile("temperature", levels).alias("e"))
    band = F.lit(bands)
    for b in range(bands - 1, 0, -1):
        band = F.when(F.col("temperature") <= F.col("e")[b], b).otherwise(band)
    banded = with_scalars(g, edges).withColumn("band", band.cast("int"))
    stats = box_stats(banded.select("band", F.col("home_points").alias("value")),
                      "band")
    games = banded.groupBy("band").agg(F.count(F.lit(1)).alias("games"))
    frame = (edges.select(F.posexplode(F.col("e")))
             .select((F.col("pos")).alias("band"), F.col("col").alias("upper"))
             .where(F.col("band") >= 1))
    lowers = (edges.select(F.posexplode(F.col("e")))
              .select((F.col("pos") + 1).alias("band"), F.col("col").alias("lower")))
    return (frame.join(lowers, "band").join(games, "band", "left")
            .join(stats, "band", "left")
            .select(F.col("band").cast("int"), "lower", "upper",
                    F.coalesce("games", F.lit(0)).cast("bigint").alias("games"),
                    "q1", "median", "q3", "low_whisker", "high_whisker",
                    "outliers"))


def betting_errors(games_with_lines: DataFrame) -> DataFrame:
    """How far each result landed from its spread and over/under."""
    g = games_with_lines.where(
        F.col("home_points").isNotNull() & F.col("away_points").isNotNull()
        & (F.col("spread").isNotNull() | F.col("over_under").isNotNull()))
    return g.select(
        "game_id", "spread", "over_under",
        ((F.col("home_points") - F.col("away_points")) - F.col("spread"))
        .alias("spread_error"),
        ((F.col("home_points") + F.col("away_points")) - F.col("over_under"))
        .alias("ou_error"))


def correlation_matrix(df: DataFrame, cols=tuple(GAME_MEASURES)) -> DataFrame:
    """Pearson r and pair count for every ordered column pair.

    Each row is read once per column, and one aggregation grouped by that
    column pairs it with all others.  r is NULL with fewer than two common rows
    or when a column is constant on them.
    """
    cols = list(cols)
    others = [f"v{i}" for i in range(len(cols))]
    x = df.select(*[F.col(c).cast("double").alias(v) for c, v in zip(cols, others)])
    rows = x.select(*others, F.inline(F.array(*[
        F.struct(F.lit(c).alias("col_a"), F.col(v).alias("own")) for c, v in zip(cols, others)])))

    def varies(values, where):
        # Exact, where rounding can leave a sum of squares just above 0.
        common = F.when(where.isNotNull(), values)
        return F.min(common) < F.max(common)

    own = F.col("own")
    found = rows.groupBy("col_a").agg(*[F.struct(
        F.lit(c).alias("col_b"), F.count(own + F.col(v)).alias("n"),
        F.when(varies(own, F.col(v)) & varies(F.col(v), own), pearson(own, F.col(v))).alias("r")).alias(v)
        for c, v in zip(cols, others)])
    r = F.when(F.col("r").isNotNull(), F.when(F.col("col_a") == F.col("col_b"), 1.0).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("r")))))
    return found.select("col_a", F.inline(F.array(*others))).select("col_a", "col_b", "n", r.alias("r"))


def top_correlations(corr: DataFrame, targets=("home_points", "away_points"),
                     k: int = 10) -> DataFrame:
    """Top ``k`` columns by signed r with each target, ties by name."""
    c = corr.where(F.col("col_a").isin(list(targets)) & F.col("r").isNotNull())
    w = Window.partitionBy("col_a").orderBy(F.desc("r"), "col_b")
    return (c.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(F.col("col_a").alias("target"), F.col("rank").cast("int"),
                    F.col("col_b").alias("column_name"), "r"))


def approx_quantiles(values: DataFrame, by, levels, accuracy: int = 10000
                     ) -> DataFrame:
    """Approximate quantiles of ``value`` per group with bounded memory.

    Rank error is at most ``n / accuracy``; each task keeps a fixed-size
    sketch, so hot groups do not grow memory.
    """
    by = [by] if isinstance(by, str) else list(by)
    q = values.groupBy(*by).agg(
        F.percentile_approx("value", list(levels), accuracy).alias("_q"))
    return q.select(*by, F.posexplode("_q").alias("_i", "value")) \
        .select(*by, (F.col("_i") + 1).cast("int").alias("decile"), "value")

"""Rating lookups, presence flags and imputation of games.

Fills that need a value over the whole table (a mean or a median) compute a
one-row aggregate and broadcast it back; group fills aggregate by the group
key and join back, which Spark broadcasts when the grouped table is small
and shuffles otherwise.  Forward fills run over a team's series on one side,
ordered by ``start_ts`` (NULL last) then ``game_id``, per team and year with
a carry-in from earlier years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions.exprs import flag, mean_of_present
from matchframe.operators.games import SIDES, with_side_ratings
from matchframe.operators.stats import with_scalars
from matchframe.session import cut_lineage

def series_order():
    """Series order: ``start_ts`` with NULL last, then ``game_id``."""
    return (F.col("start_ts").asc_nulls_last(), F.col("game_id"))


def side_means(games: DataFrame, ratings: DataFrame,
               bases=("elo", "fpi", "srs")) -> DataFrame:
    """Both sides' season ratings and their mean, using the sides present."""
    out = with_side_ratings(games, ratings, bases)
    return out.withColumns({f"{b}_mean": mean_of_present(f"home_{b}", f"away_{b}")
                            for b in bases})


def presence_flags(games_with_ratings: DataFrame) -> DataFrame:
    """``elo_present`` and ``fpi_present`` per game.

    Elo falls back to the starting Elo columns only when no game in the
    input has a season Elo on either side (a one-row table-wide check).
    """
    g = games_with_ratings
    any_season = flag(F.col("home_elo").isNotNull() | F.col("away_elo").isNotNull())
    check = g.agg(F.max(any_season).alias("_has_season_elo"))
    start = flag(F.col("home_start_elo").isNotNull()
                 | F.col("away_start_elo").isNotNull())
    return (with_scalars(g, check)
            .withColumn("elo_present",
                        F.when(F.coalesce(F.col("_has_season_elo"), F.lit(0)) == 1,
                               any_season).otherwise(start))
            .withColumn("fpi_present", flag(F.col("home_fpi").isNotNull()
                                            | F.col("away_fpi").isNotNull()))
            .drop("_has_season_elo"))


def impute_global(games: DataFrame) -> DataFrame:
    """Points take their column mean, attendance its exact median, and
    missing conferences become ``Unknown``."""
    stats = games.agg(F.avg("home_points").alias("_hp"),
                      F.avg("away_points").alias("_ap"),
                      F.median("attendance").alias("_att"))
    return (with_scalars(games, stats).withColumns({
        "home_points": F.coalesce("home_points", "_hp"),
        "away_points": F.coalesce("away_points", "_ap"),
        "attendance": F.coalesce("attendance", "_att"),
        "home_conference": F.coalesce(F.col("home_team_info.conference"),
                                      F.lit("Unknown")),
        "away_conference": F.coalesce(F.col("away_team_info.conference"),
                                      F.lit("Unknown")),
    }).drop("_hp", "_ap", "_att"))


def impute_by_group(df: DataFrame, cols, keys) -> DataFrame:
    """Fill each column with its group mean, then with the overall mean of
    the group-filled column, so filled values weigh in: groups a = (10, NULL,
    NULL), b = (40), c = (NULL) fill a with 10 and c with 17.5."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    means = df.groupBy(*keys).agg(*[F.avg(c).alias(f"_g_{c}") for c in cols])
    out = df.join(means, keys, "left")
    out = out.withColumns({c: F.coalesce(c, f"_g_{c}") for c in cols}) \
        .drop(*[f"_g_{c}" for c in cols])
    overall = out.agg(*[F.avg(c).alias(f"_o_{c}") for c in cols])
    return (with_scalars(out, overall)
            .withColumns({c: F.coalesce(c, f"_o_{c}") for c in cols})
            .drop(*[f"_o_{c}" for c in cols]))


def forward_fill(df: DataFrame, key: str, cols) -> DataFrame:
    """Fill NULLs with the latest earlier non-NULL value of the same ``key``
    in series order (``start_ts`` NULL last, then ``game_id``).

    Windows run per (key, calendar year of ``start_ts``); the last known
    value of the key's earlier years comes from a per-(key, year) table, so
    a key with a very long history is spread over many tasks.
    """
    bucket = F.coalesce(F.year("start_ts"), F.lit(9999))
    x = df.withColumn("_bucket", bucket)
    order = F.struct(F.col("start_ts").cast("timestamp").alias("t"), F.col("game_id").alias("g"))
    per_year = x.groupBy(key, "_bucket").agg(*[
        F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(f"_y_{c}") for c in cols])
    earlier = (Window.partitionBy(key).orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_year.select(key, "_bucket", *[
        F.last(f"_y_{c}", ignorenulls=True).over(earlier).alias(f"_c_{c}") for c in cols])
    w = (Window.partitionBy(key, "_bucket").orderBy(*series_order())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    x = x.join(carry, [key, "_bucket"], "left")
    x = x.withColumns({c: F.coalesce(F.last(c, ignorenulls=True).over(w), F.col(f"_c_{c}"))
                       for c in cols})
    return x.drop("_bucket", *[f"_c_{c}" for c in cols])


def impute_ratings(games_with_ratings: DataFrame,
                   bases=("elo", "fpi", "sp_overall", "srs")) -> DataFrame:
    """Per side and rating: the team's last known value on that side, then
    the side-conference mean, then the overall mean; each stage sees the
    previous stage's output.

    The forward-filled table is written once to the checkpoint folder, so
    the conference and overall means read it instead of repeating the fill.
    """
    out = games_with_ratings
    for side in SIDES:
        out = forward_fill(out, f"{side}_team_id", [f"{side}_{b}" for b in bases])
    out = cut_lineage(out)
    for side in SIDES:
        conf = f"_{side}_conf"
        out = out.withColumn(conf, F.coalesce(
            F.col(f"{side}_team_info.conference"), F.lit("Unknown")))
        cm = out.groupBy(conf).agg(*[F.avg(f"{side}_{b}").alias(f"_c_{b}") for b in bases])
        out = (out.join(cm, conf, "left")
               .withColumns({f"{side}_{b}": F.coalesce(f"{side}_{b}", f"_c_{b}")
                             for b in bases})
               .drop(*[f"_c_{b}" for b in bases], conf))
        overall = out.agg(*[F.avg(f"{side}_{b}").alias(f"_o_{b}") for b in bases])
        out = (with_scalars(out, overall)
               .withColumns({f"{side}_{b}": F.coalesce(f"{side}_{b}", f"_o_{b}")
                             for b in bases})
               .drop(*[f"_o_{b}" for b in bases]))
    return out

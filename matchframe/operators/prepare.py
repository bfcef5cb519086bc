"""Preparing the wide feature table as model input.

Rule-based fills run in one of three ways: a constant, the column mean, or
a forward-then-backward fill over the whole table in time order.  The
table-wide fills never run an unpartitioned window over the rows: windows
run within calendar days, and what a day's first rows take over from
earlier days comes from a small per-day table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchframe.operators.stats import with_scalars

# Column-name rules, first match wins: substrings and the fill they select.
FILL_RULES = [
    (("rolling", "elo", "fpi", "sp", "srs"), "ffill_bfill"),
    (("days_rest", "rest_days"), 7.0),
    (("streak", "h2h", "win", "momentum", "quality", "sos"), 0.0),
    (("historical", "venue"), "mean"),
]
# Columns that identify a game or record its outcome; never model inputs.
ID_AND_OUTCOME = [
    "game_id", "home_team_id", "away_team_id", "home_team", "away_team",
    "home_points", "away_points", "home_end_elo", "away_end_elo",
    "home_postgame_win_prob", "away_postgame_win_prob", "home_line_scores",
    "away_line_scores", "excitement", "fetched_ts", "start_ts", "home_team_info",
    "away_team_info", "home_school", "away_school",
]
NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
           T.DoubleType, T.DecimalType, T.BooleanType)


def rule_for(name: str, rules=FILL_RULES):
    for keys, how in rules:
        if any(k in name for k in keys):
            return how
    return "mean"


def _bucket():
    return F.coalesce(F.date_trunc("day", F.col("start_ts").cast("timestamp")),
                      F.lit("9999-12-01").cast("timestamp"))


def fill_forward_backward(df: DataFrame, cols) -> DataFrame:
    """Fill NULLs with the latest earlier known value in table-wide time
    order (``start_ts`` NULL last, then ``game_id``), then leading NULLs
    with the earliest later one.

    Leading NULLs come before every known value of their column, so the
    earliest known value of the whole table fills them all.
    """
    if not cols:
        return df
    x = df.withColumn("_b", _bucket())
    day = Window.partitionBy("_b").orderBy(F.col("start_ts").asc_nulls_last(), F.col("game_id"))
    so_far = day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    per_day = x.select("_b", F.row_number().over(day).alias("_rn"),
                       *[F.last(c, ignorenulls=True).over(whole).alias(f"_last_{c}") for c in cols],
                       *[F.first(c, ignorenulls=True).over(whole).alias(f"_first_{c}") for c in cols]).where("_rn = 1")
    days = Window.orderBy("_b")
    before = days.rowsBetween(Window.unboundedPreceding, -1)
    always = days.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry = per_day.select("_b", *[
        F.coalesce(F.last(f"_last_{c}", ignorenulls=True).over(before),
                   F.first(f"_first_{c}", ignorenulls=True).over(always)).alias(f"_in_{c}") for c in cols])
    x = x.join(F.broadcast(carry), "_b")
    return x.withColumns({c: F.coalesce(F.last(c, ignorenulls=True).over(so_far), F.col(f"_in_{c}"))
                          for c in cols}).drop("_b", *[f"_in_{c}" for c in cols])


def column_means(df: DataFrame, cols) -> DataFrame:
    """One row with the mean of each column as ``_mean_<col>``.

    The values are averaged as rows of (column number, value): one aggregation over very many
    columns makes a method that the JVM doesn't compile, and takes about a millisecond a row.
    """
    values = df.select(F.posexplode(F.array(*[F.col(c).cast("double") for c in cols])).alias("_i", "_v"))
    means = values.groupBy("_i").agg(F.avg("_v").alias("_m"))
    found = means.agg(F.map_from_entries(F.collect_list(F.struct("_i", "_m"))).alias("_m"))
    return found.select(*[F.col("_m")[i].alias(f"_mean_{c}") for i, c in enumerate(cols)])


def fill_by_rule(df: DataFrame, rules=FILL_RULES, exclude=(), means: DataFrame | None = None
                 ) -> DataFrame:
    """Fill the NULLs of every numeric column by its name rule.

    ``means`` optionally supplies the column means (as ``_mean_<col>``) to
    use, e.g. learned on training rows; by default they come from ``df``.
    """
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)
            and f.name not in exclude and not isinstance(f.dataType, T.BooleanType)]
    plan = {c: rule_for(c, rules) for c in cols}
    ffill = [c for c, h in plan.items() if h == "ffill_bfill"]
    mean_cols = [c for c, h in plan.items() if h == "mean"]
    consts = {c: h for c, h in plan.items() if isinstance(h, float)}
    out = fill_forward_backward(df, ffill)
    if mean_cols:
        m = means if means is not None else column_means(df, mean_cols)
        out = with_scalars(out, m).withColumns(
            {c: F.coalesce(F.col(c), F.col(f"_mean_{c}")) for c in mean_cols}) \
            .drop(*[f"_mean_{c}" for c in mean_cols])
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in consts.items()})


def model_columns(df: DataFrame, target_side: str | None = None):
    """Numeric input columns and categorical text columns of the table."""
    numeric, text = [], []
    for f in df.schema.fields:
        if f.name in ID_AND_OUTCOME or f.name in ("split",):
            continue
        if isinstance(f.dataType, NUMERIC):
            numeric.append(f.name)
        elif isinstance(f.dataType, T.StringType):
            text.append(f.name)
    return numeric, text


def safe_name(name: str) -> str:
    return re.sub(r"[^0-9A-Za-z_]", "_", name)

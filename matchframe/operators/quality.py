"""Data-quality reports over the landed feed and the cleaned games.

Every report scans each table once: per-column measures are computed as
one wide aggregation and then unpivoted into rows, so the number of scans
does not grow with the number of columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchframe.functions.exprs import is_true, unparseable
from matchframe.operators.stats import GAME_MEASURES, long_values, with_scalars

FLOATING = (T.DoubleType, T.FloatType)
NESTED = (T.ArrayType, T.StructType, T.MapType)


def _rows(one_row: DataFrame, source: str, measures) -> DataFrame:
    return one_row.select(F.inline(F.array(*[
        F.struct(F.lit(source).alias("source"), F.lit(m).alias("measure"),
                 F.col(m).cast("double").alias("value")) for m in measures])))


def feed_audit(tables: dict) -> DataFrame:
    """Rows and distinct years per source; games per season, scored games,
    missing points and dates; line and weather rows per 100 games."""
    games = tables["games"]
    g = games.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("season").alias("years"),
        F.count_if(F.col("home_points").isNotNull() & F.col("away_points").isNotNull())
        .alias("both_scores"),
        F.count_if(F.col("home_points").isNull()).alias("null_home_points"),
        F.count_if(F.col("away_points").isNull()).alias("null_away_points"),
        F.count_if(F.col("start_ts").isNull()).alias("null_start_ts"))
    out = _rows(g, "games", ["rows", "years", "both_scores", "null_home_points",
                             "null_away_points", "null_start_ts"])
    per_season = games.groupBy("season").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("games").alias("source"),
        F.concat(F.lit("games_"), F.col("season").cast("string")).alias("measure"),
        F.col("n").cast("double").alias("value"))
    out = out.unionByName(per_season)
    games_rows = g.select(F.col("rows").alias("_games_rows"))
    for name in ("betting_lines", "game_weather"):
        a = tables[name].agg(F.count(F.lit(1)).alias("rows"))
        a = with_scalars(a, games_rows).withColumn(
            "coverage_pct", F.try_divide(100.0 * F.col("rows"), F.col("_games_rows")))
        out = out.unionByName(_rows(a, name, ["rows", "coverage_pct"]))
    for name, year in (("team_ratings", "year"), ("team_metrics", "year")):
        a = tables[name].agg(F.count(F.lit(1)).alias("rows"),
                             F.count_distinct(year).alias("years"))
        out = out.unionByName(_rows(a, name, ["rows", "years"]))
    for name in tables:
        if name not in ("games", "betting_lines", "game_weather", "team_ratings",
                        "team_metrics"):
            a = tables[name].agg(F.count(F.lit(1)).alias("rows"))
            out = out.unionByName(_rows(a, name, ["rows"]))
    return out


def _missing(field, decimal_text: bool):
    c = F.col(field.name)
    miss = c.isNull()
    if isinstance(field.dataType, FLOATING):
        miss = miss | F.isnan(c)
    if decimal_text:
        miss = miss | unparseable(c)
    return F.count_if(miss)


def completeness(tables: dict, text_numbers: dict | None = None) -> DataFrame:
    """Missing count and share per column of each table, worst first.

    NaN counts as missing in floating columns; the text columns listed in
    ``text_numbers`` (``{table: [columns]}``) also count unparseable text.
    """
    text_numbers = text_numbers or {}
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("_rows")]
        aggs += [_missing(f, f.name in text_numbers.get(name, ())).alias(f"m{i}")
                 for i, f in enumerate(fields)]
        one = df.agg(*aggs)
        parts.append(one.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                     F.col(f"m{i}").alias("missing"), F.col("_rows").alias("rows"))
            for i, f in enumerate(fields)]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    pct = F.try_divide(100.0 * F.col("missing"), F.col("rows"))
    return (out.select("table_name", "column_name",
                       F.col("missing").cast("bigint").alias("missing"),
                       pct.alias("missing_pct"), (100.0 - pct).alias("complete_pct"))
            .orderBy(F.desc("missing_pct"), "table_name", "column_name"))


def season_coverage(games: DataFrame) -> DataFrame:
    """Per season: games, and how many have points, a spread, a temperature,
    and a season Elo / FPI on either side.  Input carries ``spread``,
    ``temperature`` and both sides' ``elo`` and ``fpi``."""
    either = lambda b: F.col(f"home_{b}").isNotNull() | F.col(f"away_{b}").isNotNull()
    return games.groupBy("season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("home_points").isNotNull()).alias("with_points"),
        F.count_if(F.col("spread").isNotNull()).alias("with_spread"),
        F.count_if(F.col("temperature").isNotNull()).alias("with_temperature"),
        F.count_if(either("elo")).alias("with_elo"),
        F.count_if(either("fpi")).alias("with_fpi"))


def duplicate_games(games: DataFrame,
                    keys=("home_team", "away_team", "week", "season")) -> DataFrame:
    """Groups of games sharing the keys, with their size and sorted ids."""
    return (games.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.array_sort(F.collect_list("game_id")).alias("game_ids"))
            .where(F.col("n") > 1))


def iqr_outliers(games: DataFrame, cols=tuple(GAME_MEASURES)) -> DataFrame:
    """Values strictly outside the 1.5 IQR fences per column; the share is
    over all rows, NULLs included."""
    total = games.agg(F.count(F.lit(1)).alias("_all"))
    v = long_values(games, cols)
    q = (v.groupBy("column_name")
         .agg(F.percentile("value", [0.25, 0.75]).alias("_q"))
         .select("column_name", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3")))
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    out = (v.join(F.broadcast(q), "column_name")
           .groupBy("column_name", "q1", "q3")
           .agg(F.count_if((F.col("value") < lo) | (F.col("value") > hi)).alias("outliers")))
    return (with_scalars(out, total)
            .select("column_name", "q1", "q3", F.col("outliers").cast("bigint"),
                    F.round(100.0 * F.col("outliers") / F.col("_all"), 2)
                    .alias("outliers_pct")))


def quality_score(games_with_lines: DataFrame) -> DataFrame:
    """100 minus 25 per missing score, spread or over/under; suspicious when
    a score exceeds 100 or the spread exceeds 50 in size."""
    nulls = sum(F.col(c).isNull().cast("int")
                for c in ("home_points", "away_points", "spread", "over_under"))
    suspicious = (is_true(F.col("home_points") > 100) | is_true(F.col("away_points") > 100)
                  | is_true(F.abs(F.col("spread")) > 50))
    return games_with_lines.select("game_id", (100 - 25 * nulls).cast("int")
                                   .alias("quality_score"),
                                   suspicious.alias("suspicious"))


def validate_games(games: DataFrame) -> DataFrame:
    """Rule violations per column: NULLs (and NaN), infinities, scores
    outside 0-100 and win probabilities outside 0-1; only rules with hits."""
    checks = []
    for f in games.schema.fields:
        c = F.col(f.name)
        miss = c.isNull()
        if isinstance(f.dataType, FLOATING):
            miss = miss | F.isnan(c)
            checks.append(("infinite", f.name, F.count_if(
                c.isin(float("inf"), float("-inf")))))
        checks.append(("null", f.name, F.count_if(miss)))
    for c in ("home_points", "away_points"):
        checks.append(("score_range", c, F.count_if((F.col(c) < 0) | (F.col(c) > 100))))
    for c in ("home_postgame_win_prob", "away_postgame_win_prob"):
        checks.append(("rate_range", c, F.count_if((F.col(c) < 0) | (F.col(c) > 1))))
    one = games.agg(*[agg.alias(f"v{i}") for i, (_, _, agg) in enumerate(checks)])
    rows = one.select(F.inline(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"),
                 F.col(f"v{i}").cast("bigint").alias("n"))
        for i, (rule, col, _) in enumerate(checks)])))
    return rows.where(F.col("n") > 0)


def broken_rules(games: DataFrame, required) -> Column:
    """Rules that a row breaks, as ``rule:column``, sorted.

    ``null`` and ``infinite`` are checked for the ``required`` columns,
    ``score_range`` (0 to 100) and ``rate_range`` (0 to 1) wherever the
    columns exist.
    """
    kinds = {f.name: f.dataType for f in games.schema.fields}
    rules = {}
    for name in required:
        c = F.col(name)
        number = isinstance(kinds[name], FLOATING)
        rules[f"null:{name}"] = c.isNull() | F.isnan(c) if number else c.isNull()
        if number:
            rules[f"infinite:{name}"] = c.isin(float("inf"), float("-inf"))
    for side in ("home", "away"):
        for rule, name, most in (("score_range", f"{side}_points", 100), ("rate_range", f"{side}_postgame_win_prob", 1)):
            if name in kinds:
                rules[f"{rule}:{name}"] = ~F.col(name).between(0, most)
    return F.array_sort(F.array_compact(F.array(*[F.when(broken, rule) for rule, broken in rules.items()])))


def problem_rows(games_with_ratings: DataFrame) -> DataFrame:
    """Games missing a score or with no season Elo / FPI on either side."""
    g = games_with_ratings
    ms = F.col("home_points").isNull() | F.col("away_points").isNull()
    mr = (F.col("home_elo").isNull() & F.col("away_elo").isNull()
          & F.col("home_fpi").isNull() & F.col("away_fpi").isNull())
    return (g.select("game_id", "season", "week", "home_team", "away_team",
                     ms.alias("missing_score"), mr.alias("missing_ratings"))
            .where(F.col("missing_score") | F.col("missing_ratings")))


def _kind(t):
    if isinstance(t, NESTED):
        return "nested"
    if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                      T.FloatType, T.DoubleType, T.DecimalType)):
        return "numeric"
    if isinstance(t, T.StringType):
        return "string"
    if isinstance(t, T.BooleanType):
        return "boolean"
    if isinstance(t, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return "timestamp"
    return "other"


def table_profile(tables: dict) -> DataFrame:
    """Rows, columns by type and repeated rows (ignoring nested columns)."""
    parts = []
    for name, df in tables.items():
        kinds = [_kind(f.dataType) for f in df.schema.fields]
        flat = [f.name for f, k in zip(df.schema.fields, kinds) if k != "nested"]
        rows = df.agg(F.count(F.lit(1)).alias("rows"))
        distinct = df.select(*flat).distinct().agg(F.count(F.lit(1)).alias("_d"))
        p = with_scalars(rows, distinct).select(
            F.lit(name).alias("table_name"), F.col("rows"),
            F.lit(len(kinds)).alias("columns"),
            *[F.lit(kinds.count(k)).alias(f"{k}_columns")
              for k in ("numeric", "string", "boolean", "timestamp", "nested")],
            (F.col("rows") - F.col("_d")).alias("repeated_rows"))
        parts.append(p)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

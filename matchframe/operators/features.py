"""Per-game features from each side's series of games.

A team's home games and its away games are separate series.  A series is
ordered by ``start_ts`` (NULL last) then ``game_id`` and its frames include
the current game.  Within-season features partition by ``(team, season)`` and
across-season ones (rest days, expanding scoring history) by team.  The
window operators take ``sides`` so a chain can run all host windows, then
all visitor windows: a hash partitioning on the team satisfies every
(team, season) window after it, so each side shuffles once.

League-wide values (percentile edges, means) are one-row aggregates
broadcast back.  Group values (conference, pair, season) are grouped
aggregates joined back on their keys, so no window ever spans a whole
season of the league; the conference rank is computed from counts per
distinct conference rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions.exprs import flag, safe_div
from matchframe.operators.games import SIDES, other, ratings_once
from matchframe.operators.stats import with_scalars

DAY_MICROS = 86_400_000_000


def _order():
    return (F.col("start_ts").asc_nulls_last(), F.col("game_id"))


def series(side: str, in_season: bool = True) -> Window:
    keys = [f"{side}_team_id"] + (["season"] if in_season else [])
    return Window.partitionBy(*keys).orderBy(*_order())


def running(side: str, in_season: bool = True, last: int | None = None) -> Window:
    w = series(side, in_season)
    start = Window.unboundedPreceding if last is None else 1 - last
    return w.rowsBetween(start, Window.currentRow)


def side_won(side: str):
    return flag(F.col(f"{side}_points") > F.col(f"{other(side)}_points"))


def point_diff(side: str):
    return F.col(f"{side}_points") - F.col(f"{other(side)}_points")


def time_bucket():
    """Calendar year of ``start_ts``; games without a time sort last."""
    return F.coalesce(F.year("start_ts"), F.lit(9999))


def _carry_window(side: str) -> Window:
    """Over a small per-(team, year) table: all earlier years of the team."""
    return (Window.partitionBy(f"{side}_team_id").orderBy("_bucket")
            .rowsBetween(Window.unboundedPreceding, -1))


def series_carry(games: DataFrame, side: str, tail: int = 4) -> DataFrame:
    """Per (team, calendar year) of one side's series, what earlier years
    carry in: the last start time (``_carry_t``), the number of games
    (``_cgames``), the running sum and count of points (``_csum``, ``_ccnt``) and the last ``tail`` rows' points in
    order (``_cvals``).  The table has one row per team-year."""
    team, p = f"{side}_team_id", F.col(f"{side}_points")
    x = games.withColumn("_bucket", time_bucket())
    t = F.unix_micros(F.col("start_ts").cast("timestamp"))
    from_end = Window.partitionBy(team, "_bucket").orderBy(
        F.col("start_ts").desc_nulls_first(), F.col("game_id").desc())
    k = F.row_number().over(from_end)
    per_year = (x.withColumn("_k", k).groupBy(team, "_bucket").agg(
        F.max(t).alias("_ylast"), F.count("*").alias("_ygames"), F.sum(p).alias("_ysum"), F.count(p).alias("_ycnt"),
        F.array_sort(F.collect_list(F.when(F.col("_k") <= tail, F.struct(
            (-F.col("_k")).alias("o"), p.alias("p"))))).alias("_tail")))
    cw = _carry_window(side)
    return per_year.select(
        team, "_bucket",
        F.max("_ylast").over(cw).alias("_carry_t"),
        F.coalesce(F.sum("_ygames").over(cw), F.lit(0)).alias("_cgames"),
        F.coalesce(F.sum("_ysum").over(cw), F.lit(0.0)).alias("_csum"),
        F.coalesce(F.sum("_ycnt").over(cw), F.lit(0)).alias("_ccnt"),
        F.flatten(F.collect_list(F.transform("_tail", lambda v: F.struct(v["p"].alias("p"))))
                  .over(cw)).alias("_cvals"))


def _with_carry(games: DataFrame, side: str, tail: int = 4) -> DataFrame:
    x = games.withColumn("_bucket", time_bucket())
    return x.join(series_carry(games, side, tail), [f"{side}_team_id", "_bucket"], "left")


CARRY_COLUMNS = ["_bucket", "_carry_t", "_cgames", "_csum", "_ccnt", "_cvals"]


def _rest_from_carry(side: str) -> F.Column:
    t = F.unix_micros(F.col("start_ts").cast("timestamp"))
    # Games without a time form their own bucket, so they are never a
    # predecessor of a timed game.
    w = Window.partitionBy(f"{side}_team_id", "_bucket").orderBy(*_order())
    prev = F.coalesce(F.lag(t).over(w), F.col("_carry_t"))
    return F.when(F.col("start_ts").isNotNull(),
                  F.floor((t - prev) / DAY_MICROS)).cast("bigint")


def rest_days(games: DataFrame, sides=SIDES) -> DataFrame:
    """``<side>_rest_days``: whole days since the previous game of the
    team's series on that side (across seasons); NULL for the first game and
    for games without a start time, which are nobody's predecessor.

    Windows run per (team, calendar year); the last start time of the
    team's earlier years comes from a per-(team, year) table, so a team
    with a long history is spread over many tasks.
    """
    out = games
    for side in sides:
        out = (_with_carry(out, side).withColumn(f"{side}_rest_days", _rest_from_carry(side))
               .drop(*CARRY_COLUMNS))
    return out


def rest_features(games_with_rest: DataFrame) -> DataFrame:
    """Rest advantage, total rest and short (< 6) / long (> 8) rest flags."""
    h, a = F.col("home_rest_days"), F.col("away_rest_days")
    return games_with_rest.withColumns({
        "rest_advantage": h - a, "total_rest": h + a,
        "home_short_rest": flag(h < 6), "home_long_rest": flag(h > 8),
        "away_short_rest": flag(a < 6), "away_long_rest": flag(a > 8)})


def streaks(games: DataFrame, sides=SIDES) -> DataFrame:
    """Win flag and running win / loss streaks per side within the season;
    a tie or NULL score is a loss for both sides."""
    out = games
    for side in sides:
        w = running(side)
        rn = F.row_number().over(series(side))
        out = out.withColumns({f"{side}_won": side_won(side), "_rn": rn})
        last_loss = F.max(F.when(F.col(f"{side}_won") == 0, F.col("_rn"))).over(w)
        last_win = F.max(F.when(F.col(f"{side}_won") == 1, F.col("_rn"))).over(w)
        out = out.withColumns({
            f"{side}_win_streak": (F.col("_rn") - F.coalesce(last_loss, F.lit(0))).cast("int"),
            f"{side}_loss_streak": (F.col("_rn") - F.coalesce(last_win, F.lit(0))).cast("int"),
        }).withColumn(f"{side}_streak", (F.col(f"{side}_win_streak")
                                         - F.col(f"{side}_loss_streak")).cast("int"))
        out = out.drop("_rn")
    return out


def mean_of(values: F.Column) -> F.Column:
    """Mean of the non-NULL ``p`` fields of an array of structs (NULL if none)."""
    acc = F.aggregate(values, F.struct(F.lit(0.0).alias("s"), F.lit(0).alias("n")),
                      lambda a, v: F.struct(
                          (a["s"] + F.coalesce(v["p"], F.lit(0.0))).alias("s"),
                          (a["n"] + F.when(v["p"].isNotNull(), 1).otherwise(0)).alias("n")))
    return F.when(acc["n"] > 0, acc["s"] / acc["n"])


def _history_from_carry(side: str, recent=(3, 5)) -> dict:
    p = F.col(f"{side}_points")
    inner = Window.partitionBy(f"{side}_team_id", "_bucket").orderBy(*_order())
    run = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rsum = F.coalesce(F.sum(p).over(run), F.lit(0.0)) + F.col("_csum")
    rcnt = F.count(p).over(run) + F.col("_ccnt")
    cols = {f"{side}_historical_scoring": F.when(rcnt > 0, rsum / rcnt)}
    empty = F.array().cast("array<struct<p:double>>")
    for n in recent:
        own = F.collect_list(F.struct(p.alias("p"))).over(inner.rowsBetween(1 - n, 0))
        need = F.lit(n) - F.size(own)
        cv = F.coalesce(F.col("_cvals"), empty)
        extra = F.when(need <= 0, empty).when(F.size(cv) <= need, cv) \
            .otherwise(F.slice(cv, -need, need))
        cols[f"{side}_last{n}_avg"] = mean_of(F.concat(extra, own))
    return cols


def scoring_history(games: DataFrame, sides=SIDES, recent=(3, 5)) -> DataFrame:
    """Expanding and last-3 / last-5 scoring across seasons, and the
    in-season expanding mean (``venue_scoring``), per side.

    The across-season values run per (team, calendar year) with a carry-in
    from the team's earlier years: running sums and counts for the
    expanding mean, and the last few rows for the recent means.  Only a
    per-(team, year) table of bounded size is windowed by team.
    """
    out = games
    for side in sides:
        out = (_with_carry(out, side, max(recent) - 1)
               .withColumns(_history_from_carry(side, recent)).drop(*CARRY_COLUMNS)
               .withColumn(f"{side}_venue_scoring",
                           F.avg(f"{side}_points").over(running(side, True))))
    return out


def across_seasons(games: DataFrame, sides=SIDES) -> DataFrame:
    """``rest_days`` and ``scoring_history`` together, sharing one
    per-(team, year) carry table and one join per side."""
    out = games
    for side in sides:
        out = (_with_carry(out, side)
               .withColumn(f"{side}_rest_days", _rest_from_carry(side))
               .withColumns(_history_from_carry(side)).drop(*CARRY_COLUMNS)
               .withColumn(f"{side}_venue_scoring",
                           F.avg(f"{side}_points").over(running(side, True))))
    return out


def season_scoring(games: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Whole-season mean and sample deviation of a side's points, its point
    difference and scoring efficiency (points / season mean).

    Aggregates come from ``source`` (default ``games``): passing the narrow
    game table keeps the plan of a long feature chain from repeating.
    """
    src = games if source is None else source
    out = games
    for side in SIDES:
        key = [f"{side}_team_id", "season"]
        agg = (src.groupBy(*key)
               .agg(F.avg(f"{side}_points").alias(f"{side}_season_avg"),
                    F.stddev_samp(f"{side}_points").alias(f"{side}_season_std")))
        out = out.join(agg, key, "left").withColumns({
            f"{side}_point_diff": point_diff(side),
            f"{side}_scoring_efficiency": safe_div(F.col(f"{side}_points"),
                                                   F.col(f"{side}_season_avg")),
        })
    return out


def conference_records(games: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Season win rate of each side's conference on that side, and the
    all-time home win rate of the ordered conference pair."""
    hc, ac = (F.col("home_team_info.conference"), F.col("away_team_info.conference"))
    cols = {"_hc": hc, "_ac": ac, "_hw": side_won("home"), "_aw": side_won("away")}
    g = games.withColumns(cols)
    src = g if source is None else source.withColumns(cols)
    home = (src.where(F.col("_hc").isNotNull()).groupBy("season", "_hc")
            .agg(F.avg("_hw").alias("home_conf_win_rate")))
    away = (src.where(F.col("_ac").isNotNull()).groupBy("season", "_ac")
            .agg(F.avg("_aw").alias("away_conf_win_rate")))
    pair = (src.where(F.col("_hc").isNotNull() & F.col("_ac").isNotNull())
            .groupBy("_hc", "_ac").agg(F.avg("_hw").alias("conf_vs_conf_history")))
    return (g.join(home, ["season", "_hc"], "left")
            .join(away, ["season", "_ac"], "left")
            .join(pair, ["_hc", "_ac"], "left")
            .drop("_hc", "_ac", "_hw", "_aw"))


def season_timing(games: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Host's 0-based home-game index in the season, weeks remaining and
    share of the season elapsed (by the season's largest week)."""
    mw = (games if source is None else source).groupBy("season").agg(F.max("week").alias("_max_week"))
    return (games.join(mw, "season", "left")
            .withColumns({
                "games_into_season": (F.row_number().over(series("home")) - 1).cast("int"),
                "games_remaining": (F.col("_max_week") - F.col("week")).cast("int"),
                "season_progress": safe_div(F.col("week").cast("double"),
                                            F.col("_max_week"))})
            .drop("_max_week"))


def game_importance(games: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Rivalry games (excitement above the ordered pair's mean plus sample
    deviation) and big games (above the league's 75th percentile)."""
    src = games if source is None else source
    key = ["home_team_id", "away_team_id"]
    pair = src.groupBy(*key).agg(
        (F.avg("excitement") + F.stddev_samp("excitement")).alias("_bar"))
    q = src.agg(F.percentile("excitement", 0.75).alias("_q75"))
    x = F.col("excitement")
    return (with_scalars(games.join(pair, key, "left"), q)
            .withColumns({"rivalry_game": flag(x > F.col("_bar")),
                          "big_game": flag(x > F.col("_q75"))})
            .drop("_bar", "_q75"))


def momentum(games: DataFrame, sides=SIDES) -> DataFrame:
    """Mean points over the last 3 and 6 games of the side's season series,
    their difference and an in-form flag."""
    out = games
    for side in sides:
        p = F.col(f"{side}_points")
        l3 = F.avg(p).over(running(side, True, 3))
        l6 = F.avg(p).over(running(side, True, 6))
        out = out.withColumns({f"{side}_points_last3": l3,
                               f"{side}_points_last6": l6})
        out = out.withColumn(f"{side}_points_momentum",
                             F.col(f"{side}_points_last3") - F.col(f"{side}_points_last6"))
        out = out.withColumn(f"{side}_in_form", flag(F.col(f"{side}_points_momentum") > 0))
    return out


def win_quality(games: DataFrame, sides=SIDES) -> DataFrame:
    """Recency-weighted margin of recent wins: for game i of n in the side's
    season series, ``diff * won * exp(-(n - i) / 3)``, averaged over the
    last three games."""
    out = games
    for side in sides:
        whole = Window.partitionBy(f"{side}_team_id", "season")
        d = point_diff(side)
        raw = (d * flag(d > 0)
               * F.exp(-(F.count(F.lit(1)).over(whole)
                         - F.row_number().over(series(side))) / 3.0))
        out = out.withColumn("_raw", raw).withColumn(
            f"{side}_win_quality", F.avg("_raw").over(running(side, True, 3))
        ).drop("_raw")
    return out


def schedule_strength(games: DataFrame, ratings: DataFrame, sides=SIDES) -> DataFrame:
    """Running mean of opponents' starting Elo, FPI and SRS over the side's
    season series, up to and including each game."""
    r = ratings_once(ratings).select("team_id", "year", "fpi", "srs")
    out = games
    for side in sides:
        opp = other(side)
        ro = r.select(F.col("team_id").alias("_otid"), F.col("year").alias("_oyr"),
                      F.col("fpi").alias("_ofpi"), F.col("srs").alias("_osrs"))
        out = out.join(ro, (out[f"{opp}_team_id"] == ro["_otid"])
                       & (out["season"] == ro["_oyr"]), "left").drop("_otid", "_oyr")
        w = running(side, True)
        out = out.withColumns({
            f"{side}_sos_elo": F.avg(f"{opp}_start_elo").over(w),
            f"{side}_sos_fpi": F.avg("_ofpi").over(w),
            f"{side}_sos_srs": F.avg("_osrs").over(w),
        }).drop("_ofpi", "_osrs")
    return out


def average_rank(df: DataFrame, value: str, by: str, out: str) -> DataFrame:
    """Table of ``(by, value, out)``: the rank of each distinct value within
    ``by``, highest first, ties sharing the mean of their positions; NULL
    values are not ranked.

    Ranks come from counts per distinct value, so the window runs over the
    distinct values of each group, not over its rows.
    """
    counts = (df.where(F.col(value).isNotNull()).groupBy(by, value)
              .agg(F.count(F.lit(1)).alias("_k")))
    w = (Window.partitionBy(by).orderBy(F.col(value).desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    return counts.withColumn(
        out, F.coalesce(F.sum("_k").over(w), F.lit(0)) + (F.col("_k") + 1) / 2.0
    ).drop("_k")


def conference_strength(games: DataFrame, ratings: DataFrame,
                        source: DataFrame | None = None) -> DataFrame:
    """Per side: mean starting Elo and season FPI / SRS of that side's games
    in the season with the same side conference; ``<side>_conf_rank`` ranks
    the season's games by that conference Elo (highest first, ties averaged).

    Means and ranks are computed from ``source`` (default ``games``) and
    joined back on (season, conference).
    """
    src = games if source is None else source
    r = ratings_once(ratings).select("team_id", "year", "fpi", "srs")
    out = games
    for side in SIDES:
        conf = F.col(f"{side}_team_info.conference")
        rs = r.select(F.col("team_id").alias("_tid"), F.col("year").alias("_yr"),
                      F.col("fpi").alias("_fpi"), F.col("srs").alias("_srs"))
        s = (src.select("season", f"{side}_team_id", f"{side}_start_elo",
                        conf.alias("_conf"))
             .join(rs, (F.col(f"{side}_team_id") == rs["_tid"])
                   & (F.col("season") == rs["_yr"]), "left"))
        means = (s.where(F.col("_conf").isNotNull()).groupBy("season", "_conf")
                 .agg(F.avg(f"{side}_start_elo").alias(f"{side}_conf_elo"),
                      F.avg("_fpi").alias(f"{side}_conf_fpi"),
                      F.avg("_srs").alias(f"{side}_conf_srs")))
        per_game = s.join(means, ["season", "_conf"])
        ranks = average_rank(per_game, f"{side}_conf_elo", "season", f"{side}_conf_rank")
        means = means.join(ranks, ["season", f"{side}_conf_elo"], "left")
        out = (out.withColumn("_conf", conf)
               .join(means, ["season", "_conf"], "left").drop("_conf"))
    return out


def season_period(games: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Early / Mid / Late by the league-wide tertiles of week."""
    e = (games if source is None else source).agg(F.percentile("week", [1 / 3, 2 / 3]).alias("_e"))
    wk = F.col("week")
    label = (F.when(wk <= F.col("_e")[0], "Early")
             .when(wk <= F.col("_e")[1], "Mid").otherwise("Late"))
    return with_scalars(games, e).withColumn("season_period", label).drop("_e")


def expected_scoring(games_with_lines: DataFrame, ratings: DataFrame,
                     source: DataFrame | None = None) -> DataFrame:
    """Over/under filled with its league mean, and its product with the
    host's offensive efficiency and 1.1."""
    r = ratings_once(ratings).select(
        F.col("team_id").alias("_tid"), F.col("year").alias("_yr"),
        F.col("fpi_offensive_efficiency").alias("_eff"))
    m = (games_with_lines if source is None else source).agg(
        F.avg("over_under").alias("_ou_mean"))
    g = games_with_lines.join(r, (games_with_lines["home_team_id"] == r["_tid"])
                              & (games_with_lines["season"] == r["_yr"]), "left")
    return (with_scalars(g, m)
            .withColumn("expected_scoring", F.coalesce("over_under", "_ou_mean"))
            .withColumn("scoring_efficiency_interaction",
                        F.col("expected_scoring") * F.col("_eff") * 1.1)
            .drop("_tid", "_yr", "_eff", "_ou_mean"))


def differences(df: DataFrame, bases, prefix: str = "", suffix: str = "_diff"
                ) -> DataFrame:
    """``<base>_diff = home_<base> - away_<base>`` for the bases present."""
    cols = set(df.columns)
    return df.withColumns({f"{prefix}{b}{suffix}": F.col(f"home_{b}") - F.col(f"away_{b}")
                           for b in bases if f"home_{b}" in cols and f"away_{b}" in cols})


RATING_DIFF_BASES = ["elo", "fpi", "srs", "epa_rolling_5", "success_rolling_5",
                     "explosiveness_rolling_5"]


def rating_interactions(df: DataFrame) -> DataFrame:
    """Host-minus-visitor differences of ratings, rolling efficiency, every
    rolling EPA variant and every conference column present, and rest
    advantage times the Elo, FPI and SRS differences."""
    cols = df.columns
    epa = sorted({c[len("home_"):] for c in cols if c.startswith("home_")
                  and "epa" in c and "rolling" in c})
    conf = sorted({c[len("home_"):] for c in cols if c.startswith("home_conf_")})
    bases = list(dict.fromkeys(RATING_DIFF_BASES + epa + conf))
    out = differences(df, bases)
    if "rest_advantage" in out.columns:
        out = out.withColumns({f"rest_x_{b}_diff": F.col("rest_advantage") * F.col(f"{b}_diff")
                               for b in ("elo", "fpi", "srs") if f"{b}_diff" in out.columns})
    return out


def form_interactions(df: DataFrame) -> DataFrame:
    """Host-minus-visitor momentum, win quality, conference rank and form;
    rest advantage times the first two; season progress times the first
    three."""
    bases = ["points_momentum", "win_quality", "conf_rank", "in_form"]
    out = differences(df, bases)
    cols = out.columns
    extra = {}
    if "rest_advantage" in cols:
        for b in bases[:2]:
            if f"{b}_diff" in cols:
                extra[f"rest_x_{b}_diff"] = F.col("rest_advantage") * F.col(f"{b}_diff")
    if "season_progress" in cols:
        for b in bases[:3]:
            if f"{b}_diff" in cols:
                extra[f"progress_x_{b}_diff"] = F.col("season_progress") * F.col(f"{b}_diff")
    return out.withColumns(extra)

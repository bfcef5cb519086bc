"""Scoring tables of matchup requests, with and without a model.

Requests name teams by label; every request keeps its row, unknown teams
included.  Team state (latest Elo, conference, form, ratings) is aggregated
once per team and joined to the requests, so the cost is one pass over the
games plus joins on team names, whatever the number of requests.  Popular
pairs repeat in the requests; their per-pair values are computed once per
distinct pair and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions.exprs import flag
from matchframe.operators.features import rest_days
from matchframe.operators.games import SIDES, ratings_once, with_weather
from matchframe.operators.lookups import label_team
from matchframe.operators.stats import with_scalars

# Starting factor weights of the heuristic score, before adjustment.
BASE_WEIGHTS = {"base": 0.4, "form": 0.15, "h2h": 0.1, "conference": 0.25,
                "efficiency": 0.3, "rankings": 0.25}
# Weights of the latest five games in team form, newest first.
FORM_WEIGHTS = [0.35, 0.25, 0.2, 0.15, 0.05]
# Weights of the latest three meetings in the head-to-head factor.
H2H_WEIGHTS = [0.5, 0.3, 0.2]
GAMES_FOR_FULL_WEIGHT = 24.0
USUAL_WEEK = 7
USUAL_REST_DAYS = 7
FULL_REST_DAYS = 14  # more rest, such as the break between seasons, brings nothing further


def resolved(requests: DataFrame) -> DataFrame:
    """Requests with ``home_team`` and ``away_team`` resolved from labels."""
    return requests.select("request_id", "season",
                           label_team(F.col("home_label")).alias("home_team"),
                           label_team(F.col("away_label")).alias("away_team"))


def team_entries_by_name(games: DataFrame) -> DataFrame:
    """Both sides of every game as (team, side, start_ts, game_id, points,
    opponent points, start Elo, conference)."""
    parts = []
    for side in SIDES:
        opp = "away" if side == "home" else "home"
        parts.append(games.select(
            F.col(f"{side}_team").alias("team"), F.lit(side).alias("side"),
            "start_ts", "game_id", "season",
            F.col(f"{side}_points").alias("points"),
            F.col(f"{opp}_points").alias("opp_points"),
            F.col(f"{side}_start_elo").alias("elo"),
            F.col(f"{side}_team_info.conference").alias("conference")))
    return parts[0].unionByName(parts[1])


def latest_elo_by_name(games: DataFrame) -> DataFrame:
    """Each team name's latest non-NULL starting Elo (by time, then id)."""
    e = team_entries_by_name(games).where(F.col("elo").isNotNull()
                                          & F.col("start_ts").isNotNull())
    return e.groupBy("team").agg(F.max_by("elo", F.struct("start_ts", "game_id"))
                                 .alias("elo"))


def conference_by_name(games: DataFrame) -> DataFrame:
    """Each team name's conference from its latest hosted game with one,
    else its latest away game with one."""
    e = team_entries_by_name(games).where(F.col("conference").isNotNull())
    order = F.struct((F.col("side") == "home").cast("int"), "start_ts", "game_id")
    return e.groupBy("team").agg(F.max_by("conference", order).alias("conference"))


def _defaults_row(defaults: DataFrame) -> DataFrame:
    return defaults.groupBy().pivot("name").agg(F.first("value"))


def matchup_features(requests: DataFrame, games: DataFrame,
                     defaults: DataFrame) -> DataFrame:
    """The fourteen model inputs of each request from team state and
    learned defaults; a team without Elo takes the default Elo and marks
    ``elo_missing`` and ``low_confidence``."""
    r = resolved(requests)
    elo = latest_elo_by_name(games)
    conf = conference_by_name(games)
    d = _defaults_row(defaults)
    for side in SIDES:
        r = (r.join(elo.select(F.col("team").alias(f"_{side}_t"),
                               F.col("elo").alias(f"_{side}_elo")),
                    F.col(f"{side}_team") == F.col(f"_{side}_t"), "left")
             .join(conf.select(F.col("team").alias(f"_{side}_ct"),
                               F.col("conference").alias(f"_{side}_conf")),
                   F.col(f"{side}_team") == F.col(f"_{side}_ct"), "left")
             .drop(f"_{side}_t", f"_{side}_ct"))
    x = with_scalars(r, d)
    missing = F.col("_home_elo").isNull() | F.col("_away_elo").isNull()
    he = F.coalesce("_home_elo", "elo")
    ae = F.coalesce("_away_elo", "elo")
    same_conf = flag(F.col("_home_conf") == F.col("_away_conf"))
    return x.select(
        "request_id", "home_team", "away_team",
        he.alias("home_elo"), ae.alias("away_elo"), (he - ae).alias("elo_diff"),
        missing.cast("double").alias("elo_missing"),
        F.col("home_rest_days").alias("home_rest_days"),
        F.col("away_rest_days").alias("away_rest_days"),
        (F.col("home_rest_days") - F.col("away_rest_days")).alias("rest_advantage"),
        F.lit(0.0).alias("neutral_site"), same_conf.cast("double").alias("conference_game"),
        "week", "temperature", "wind_speed", "humidity", "precipitation",
        missing.alias("low_confidence"))


def predict_matchups(features: DataFrame, scored: DataFrame, games: DataFrame) -> DataFrame:
    """Turn model outputs into the reply of each request: clamped scores,
    favourite (host on ties), spread, total and score intervals."""
    hosts = games.select(F.col("home_team").alias("_h")).distinct() \
        .withColumn("home_known", F.lit(True))
    visitors = games.select(F.col("away_team").alias("_a")).distinct() \
        .withColumn("away_known", F.lit(True))
    x = (scored.join(hosts, scored["home_team"] == hosts["_h"], "left")
         .join(visitors, scored["away_team"] == visitors["_a"], "left"))
    m, t = F.col("pred_margin"), F.col("pred_total")
    hs = F.greatest(F.lit(0.0), (t + m) / 2)
    as_ = F.greatest(F.lit(0.0), (t - m) / 2)

    def floor1(c):
        return F.round(F.greatest(c, F.lit(0.0)), 1)

    return x.select(
        "request_id", "home_team", "away_team",
        F.coalesce("home_known", F.lit(False)).alias("home_known"),
        F.coalesce("away_known", F.lit(False)).alias("away_known"),
        "low_confidence",
        F.round(hs, 1).alias("home_score"), F.round(as_, 1).alias("away_score"),
        F.when(as_ > hs, F.col("away_team")).otherwise(F.col("home_team")).alias("favourite"),
        F.round(-F.abs(hs - as_), 1).alias("spread"), F.round(hs + as_, 1).alias("total_points"),
        floor1((F.col("total_lo") + F.col("margin_lo")) / 2).alias("home_low"),
        floor1((F.col("total_hi") + F.col("margin_hi")) / 2).alias("home_high"),
        floor1((F.col("total_lo") - F.col("margin_hi")) / 2).alias("away_low"),
        floor1((F.col("total_hi") - F.col("margin_lo")) / 2).alias("away_high"))


# --- model-free scores ----------------------------------------------------


def team_form(games: DataFrame) -> DataFrame:
    """Per team name and side: games, mean points, strength against the
    side's league mean, and weighted recent form (latest five, newest
    first, NULL points as 0, weights rescaled to the games present)."""
    e = team_entries_by_name(games)
    league = e.groupBy("side").agg(F.avg("points").alias("_league"))
    w = Window.partitionBy("team", "side").orderBy(F.col("start_ts").desc_nulls_last(),
                                                  F.col("game_id").desc())
    weights = F.array(*[F.lit(x) for x in FORM_WEIGHTS])
    recent = (e.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= len(FORM_WEIGHTS))
              .withColumn("_w", F.element_at(weights, F.col("_r").cast("int")))
              .groupBy("team", "side")
              .agg((F.sum(F.col("_w") * F.coalesce("points", F.lit(0.0))) / F.sum("_w"))
                   .alias("_recent")))
    base = e.groupBy("team", "side").agg(F.count(F.lit(1)).alias("games"),
                                        F.avg("points").alias("avg"))
    return (base.join(league, "side").join(recent, ["team", "side"], "left")
            .select("team", "side", "games", "avg",
                    (F.col("avg") - F.col("_league")).alias("strength"),
                    (F.col("_recent") - F.col("avg")).alias("form")))


def pair_history(games: DataFrame) -> DataFrame:
    """Per unordered pair of team names: meeting count and the latest three
    raw margins (newest first) with the latest meeting's host."""
    lo, hi = F.least("home_team", "away_team"), F.greatest("home_team", "away_team")
    g = games.select(lo.alias("_lo"), hi.alias("_hi"), "home_team", "start_ts", "game_id",
                     F.coalesce(F.col("home_points") - F.col("away_points"),
                                F.lit(0.0)).alias("_m"))
    w = Window.partitionBy("_lo", "_hi").orderBy(F.col("start_ts").desc_nulls_last(),
                                                F.col("game_id").desc())
    latest = g.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 3)
    agg = latest.groupBy("_lo", "_hi").agg(
        F.sum(F.when(F.col("_r") == 1, F.col("_m") * H2H_WEIGHTS[0])
              .when(F.col("_r") == 2, F.col("_m") * H2H_WEIGHTS[1])
              .otherwise(F.col("_m") * H2H_WEIGHTS[2])).alias("_wsum"),
        F.max(F.when(F.col("_r") == 1, F.col("home_team"))).alias("_latest_host"))
    counts = g.groupBy("_lo", "_hi").agg(F.count(F.lit(1)).alias("meetings"))
    return counts.join(agg, ["_lo", "_hi"])


def h2h_factor(requests: DataFrame, games: DataFrame) -> DataFrame:
    """Head-to-head factor per request: 0 with fewer than three meetings,
    else the weighted latest three margins / 3, negated when the requested
    visitor hosted the latest meeting."""
    r = resolved(requests).withColumns({
        "_lo": F.least("home_team", "away_team"), "_hi": F.greatest("home_team", "away_team")})
    x = r.join(pair_history(games), ["_lo", "_hi"], "left")
    raw = F.col("_wsum") / 3
    factor = F.when(F.coalesce("meetings", F.lit(0)) < 3, F.lit(0.0)).otherwise(
        F.when(F.col("_latest_host") == F.col("away_team"), -raw).otherwise(raw))
    return x.select("request_id", F.coalesce("meetings", F.lit(0)).cast("bigint")
                    .alias("meetings"), factor.alias("h2h_factor"))


def _side_conference(games: DataFrame) -> DataFrame:
    """A team's conference from its latest game on each side."""
    e = team_entries_by_name(games)
    return e.groupBy("team", "side").agg(
        F.max_by("conference", F.struct(F.col("start_ts"), "game_id")).alias("conference"))


def conference_balance(games: DataFrame) -> DataFrame:
    """Per conference: games involving it (``n``), games won by one of its
    teams (``wins``); per ordered conference pair: games between them."""
    hc, ac = F.col("home_team_info.conference"), F.col("away_team_info.conference")
    winner = (F.when(F.col("home_points") > F.col("away_points"), hc)
              .when(F.col("away_points") > F.col("home_points"), ac))
    g = games.select(hc.alias("hc"), ac.alias("ac"), winner.alias("wc"))
    per_conf = g.select(F.explode(F.array_distinct(F.array_compact(F.array("hc", "ac"))))
                        .alias("conference"), "wc")
    single = per_conf.groupBy("conference").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("wc") == F.col("conference")).alias("wins"))
    both = (g.where(F.col("hc").isNotNull() & F.col("ac").isNotNull()
                    & (F.col("hc") != F.col("ac")))
            .groupBy(F.least("hc", "ac").alias("c1"), F.greatest("hc", "ac").alias("c2"))
            .agg(F.count(F.lit(1)).alias("n_both")))
    return single, both


def team_rankings(ratings: DataFrame) -> DataFrame:
    """Per team name: mean of its mean FPI and mean SP overall."""
    r = ratings_once(ratings)
    return r.groupBy("team").agg(((F.avg("fpi") + F.avg("sp_overall")) / 2).alias("rank"))


def dynamic_weights(requests: DataFrame, games: DataFrame, ratings: DataFrame) -> DataFrame:
    """Six factor weights per request, adjusted for conference balance,
    rating gap and experience, normalised to sum 1.  A step whose inputs
    are NULL leaves the weights unchanged."""
    r = resolved(requests)
    sc = _side_conference(games)
    hconf = sc.where(F.col("side") == "home").select(F.col("team").alias("_ht"),
                                                     F.col("conference").alias("_hc"))
    aconf = sc.where(F.col("side") == "away").select(F.col("team").alias("_at"),
                                                     F.col("conference").alias("_ac"))
    r = (r.join(hconf, r["home_team"] == hconf["_ht"], "left")
         .join(aconf, r["away_team"] == aconf["_at"], "left"))
    single, both = conference_balance(games)
    sh = single.select(F.col("conference").alias("_hc"), F.col("n").alias("_nh"),
                       F.col("wins").alias("_wh"))
    sa = single.select(F.col("conference").alias("_ac"), F.col("n").alias("_na"))
    r = r.join(sh, "_hc", "left").join(sa, "_ac", "left")
    r = r.join(both.select(F.col("c1").alias("_c1"), F.col("c2").alias("_c2"), "n_both"),
               (F.least("_hc", "_ac") == F.col("_c1"))
               & (F.greatest("_hc", "_ac") == F.col("_c2")), "left")
    union_n = F.when(F.col("_hc") == F.col("_ac"), F.col("_nh")).otherwise(
        F.coalesce("_nh", F.lit(0)) + F.coalesce("_na", F.lit(0))
        - F.coalesce("n_both", F.lit(0)))
    s = F.when(F.col("_hc").isNotNull() & F.col("_ac").isNotNull() & (union_n > 0),
               F.coalesce("_wh", F.lit(0)) / union_n)
    d = F.abs(s - 0.5)
    ranks = team_rankings(ratings)
    rr = ratings_once(ratings).agg(F.greatest(F.max("fpi"), F.max("sp_overall")).alias("_top"))
    r = (r.join(ranks.select(F.col("team").alias("_rt1"), F.col("rank").alias("_rh")),
                r["home_team"] == F.col("_rt1"), "left")
         .join(ranks.select(F.col("team").alias("_rt2"), F.col("rank").alias("_ra")),
               r["away_team"] == F.col("_rt2"), "left"))
    r = with_scalars(r, rr)
    gap = F.abs(F.col("_rh") - F.col("_ra")) / F.greatest(F.coalesce("_top", F.lit(1.0)), F.lit(1.0))
    counts = team_entries_by_name(games).groupBy("team", "side").agg(
        F.count(F.lit(1)).alias("_n"))
    hc_n = counts.where(F.col("side") == "home").select(F.col("team").alias("_t3"),
                                                        F.col("_n").alias("_hg"))
    ac_n = counts.where(F.col("side") == "away").select(F.col("team").alias("_t4"),
                                                        F.col("_n").alias("_ag"))
    r = (r.join(hc_n, r["home_team"] == F.col("_t3"), "left")
         .join(ac_n, r["away_team"] == F.col("_t4"), "left"))
    exp_ = (F.coalesce("_hg", F.lit(0)) + F.coalesce("_ag", F.lit(0))) / GAMES_FOR_FULL_WEIGHT
    w = {k: F.lit(v) for k, v in BASE_WEIGHTS.items()}
    w["conference"] = w["conference"] * F.coalesce(1 + d, F.lit(1.0))
    w["h2h"] = w["h2h"] * F.coalesce(1 - d, F.lit(1.0))
    w["rankings"] = w["rankings"] * F.coalesce(1 + gap, F.lit(1.0))
    w["form"] = w["form"] * F.coalesce(1 - gap / 2, F.lit(1.0))
    w["base"] = w["base"] * exp_
    w["form"] = w["form"] * exp_
    total = sum(w.values())
    return r.select("request_id", "season", "home_team", "away_team", *[
        F.coalesce(F.try_divide(v, total), F.lit(None).cast("double")).alias(f"w_{k}")
        for k, v in w.items()])


def latest_rest(games: DataFrame) -> DataFrame:
    """Each team's rest before its latest game on each side, at most :data:`FULL_REST_DAYS`."""
    rested = rest_days(games)
    return rested.select("game_id", "start_ts", F.inline(F.array(*[
        F.struct(F.lit(s).alias("side"), F.col(f"{s}_team").alias("team"), F.col(f"{s}_rest_days").alias("days"))
        for s in SIDES]))).groupBy("team", "side").agg(F.max_by(
            F.when(F.col("days") > FULL_REST_DAYS, FULL_REST_DAYS).otherwise(F.col("days")), F.struct("start_ts", "game_id")).alias("rest"))


def usual_weather_effect(games: DataFrame, weather: DataFrame) -> DataFrame:
    """Points that the usual weather of each team's home games costs both sides."""
    usual = with_weather(games, weather, ("temperature", "wind_speed")).groupBy("home_team").agg(
        F.avg("temperature").alias("temperature"), F.avg("wind_speed").alias("wind"))
    cold_or_hot = F.when(F.col("temperature") < 40, -1.0).when(F.col("temperature") > 85, -0.5).otherwise(0.0)
    windy = F.when(F.col("wind") > 15, -0.1 * F.col("wind")).otherwise(0.0)
    return usual.select("home_team", (cold_or_hot + windy).alias("weather_term"))


def heuristic_scores(requests: DataFrame, games: DataFrame, ratings: DataFrame,
                     metrics: DataFrame, weather: DataFrame) -> DataFrame:
    """Model-free predicted scores of each request with every factor shown.

    home = avg + w_base * strength + w_form * form + edge + shared + home edge
    away = avg + w_base * strength + w_form * form - edge + shared, where
    edge sums the head-to-head, conference, efficiency, ranking and rest terms
    and shared the season's progress (week 7 for requests without a season or
    with one that has no games) and the usual weather at the host's.
    Rounded to one place; NULL when a team has no game on its side.
    """
    form = team_form(games)
    hf = form.where(F.col("side") == "home").select(
        F.col("team").alias("home_team"), F.col("avg").alias("home_avg"),
        F.col("strength").alias("home_strength"), F.col("form").alias("home_form"))
    af = form.where(F.col("side") == "away").select(
        F.col("team").alias("away_team"), F.col("avg").alias("away_avg"),
        F.col("strength").alias("away_strength"), F.col("form").alias("away_form"))
    weights = dynamic_weights(requests, games, ratings)
    h2h = h2h_factor(requests, games)
    league = games.agg((F.avg("home_points") - F.avg("away_points")).alias("home_edge"))
    # Conference scoring on each side and team efficiency from the metrics.
    sc = _side_conference(games)
    e = team_entries_by_name(games).where(F.col("conference").isNotNull())
    conf_pts = e.groupBy("conference", "side").agg(F.avg("points").alias("_cp"))
    m = metrics.dropDuplicates(["team_id", "year", "seq"])
    eff = m.groupBy(F.col("team.school").alias("team")).agg(
        F.avg("epa").alias("epa"), F.avg("epa_allowed").alias("epa_allowed"))
    conf_eff = m.groupBy(F.col("team.conference").alias("conference")).agg(
        F.avg("epa").alias("_ce"), F.avg("epa_allowed").alias("_cea"))
    ranks = team_rankings(ratings)
    x = weights.join(h2h, "request_id").join(hf, "home_team", "left").join(af, "away_team", "left")
    x = with_scalars(x, league)
    for side in SIDES:
        c = sc.where(F.col("side") == side).select(F.col("team").alias(f"{side}_team"),
                                                   F.col("conference").alias(f"_{side}_conf"))
        x = x.join(c, f"{side}_team", "left")
        cp = conf_pts.where(F.col("side") == side).select(
            F.col("conference").alias(f"_{side}_conf"), F.col("_cp").alias(f"_{side}_cp"))
        x = x.join(cp, f"_{side}_conf", "left")
        ce = conf_eff.select(F.col("conference").alias(f"_{side}_conf"),
                             F.col("_ce").alias(f"_{side}_ce"),
                             F.col("_cea").alias(f"_{side}_cea"))
        x = x.join(ce, f"_{side}_conf", "left")
        ef = eff.select(F.col("team").alias(f"{side}_team"), F.col("epa").alias(f"_{side}_epa"),
                        F.col("epa_allowed").alias(f"_{side}_epa_allowed"))
        x = x.join(ef, f"{side}_team", "left")
        rk = ranks.select(F.col("team").alias(f"{side}_team"), F.col("rank").alias(f"_{side}_rank"))
        x = x.join(rk, f"{side}_team", "left")

    def z(c):
        return F.coalesce(c, F.lit(0.0))

    conf_term = F.col("w_conference") * (
        z(F.col("_home_cp") - F.col("_away_cp"))
        + z((F.col("_home_ce") - F.col("_away_ce")) - (F.col("_home_cea") - F.col("_away_cea"))) / 2)
    eff_term = F.col("w_efficiency") * z(
        (F.col("_home_epa") - F.col("_away_epa_allowed"))
        - (F.col("_away_epa") - F.col("_home_epa_allowed")))
    rank_term = F.col("w_rankings") * z(F.col("_home_rank") - F.col("_away_rank"))
    rest = latest_rest(games)
    for side in SIDES:
        x = x.join(rest.where(F.col("side") == side).select(
            F.col("team").alias(f"{side}_team"), F.col("rest").alias(f"_{side}_rest")), f"{side}_team", "left")
    x = x.join(usual_weather_effect(games, weather), "home_team", "left")
    rested = lambda side: F.coalesce(f"_{side}_rest", F.lit(USUAL_REST_DAYS))
    rest_term = 0.5 * (rested("home") - rested("away"))
    edge = F.col("w_h2h") * z(F.col("h2h_factor")) + conf_term + eff_term + rank_term + rest_term
    max_week = games.groupBy("season").agg(F.max("week").alias("_mw"))
    x = x.join(max_week, "season", "left")
    progress = 2 * F.coalesce("_mw", F.lit(USUAL_WEEK)) / 14
    shared = progress + z(F.col("weather_term"))
    known = F.col("home_avg").isNotNull() & F.col("away_avg").isNotNull()
    home = (F.col("home_avg") + F.col("w_base") * z(F.col("home_strength"))
            + F.col("w_form") * z(F.col("home_form")) + edge + shared + z(F.col("home_edge")))
    away = (F.col("away_avg") + F.col("w_base") * z(F.col("away_strength"))
            + F.col("w_form") * z(F.col("away_form")) - edge + shared)
    hs, as_ = F.when(known, home), F.when(known, away)
    return x.select(
        "request_id", "home_team", "away_team",
        F.round(hs, 1).alias("home_score"), F.round(as_, 1).alias("away_score"),
        F.when(known, F.when(as_ > hs, F.col("away_team")).otherwise(F.col("home_team")))
        .alias("favourite"),
        F.round(-F.abs(hs - as_), 1).alias("spread"), F.round(hs + as_, 1).alias("total"),
        "home_form", "away_form", "home_strength", "away_strength", "h2h_factor",
        conf_term.alias("conference_term"), eff_term.alias("efficiency_term"),
        rank_term.alias("ranking_term"), rest_term.alias("rest_term"),
        z(F.col("weather_term")).alias("weather_term"), progress.alias("season_term"),
        "w_base", "w_form", "w_h2h", "w_conference", "w_efficiency", "w_rankings")

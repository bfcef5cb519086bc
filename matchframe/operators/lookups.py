"""Joins and latest-value lookups over games.

* :func:`head_to_head` summarises earlier meetings of a game's two teams.
  A self-join would pair every meeting of a pair with every other; instead
  each game is copied into the (at most four) seasons whose games may count
  it, and a running window over each pair and target season, ordered by
  time, sums what came strictly earlier.  Work is linear in the games and a
  window partition never holds more than four seasons of one pair.
* :func:`latest_elo` and :func:`team_conference` pick a latest value per
  team with ``max_by``, which aggregates partially on each task before the
  shuffle, so a team with very many games costs no more than any other.
* :func:`resolve_matchups` matches request labels against the distinct team
  names seen at home and away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions.exprs import flag, parse_decimal, strip
from matchframe.operators.games import SIDES, weather_once
from matchframe.sources.tables import METRIC_COLUMNS


def attach_game_facts(games: DataFrame, lines: DataFrame,
                      weather: DataFrame) -> DataFrame:
    """One row per game and betting line, with the game's weather.

    A game without lines keeps one row with NULL line columns; lines whose
    game is absent are dropped.  Line texts are parsed to numbers.
    """
    ln = lines.select("game_id", "line_id", "provider",
                      parse_decimal("spread").alias("spread"),
                      parse_decimal("over_under").alias("over_under"))
    w = weather_once(weather).select("game_id", "temperature", "humidity",
                                     "wind_speed", "precipitation")
    return (games.select("game_id").join(ln, "game_id", "left")
            .join(w, "game_id", "left"))


def rolling_metrics(games: DataFrame, metrics: DataFrame,
                    window: int = 5) -> DataFrame:
    """Each side's mean of the latest ``window`` snapshots of every metric
    for its team and season, as ``<side>_<metric>_rolling_<window>``."""
    m = metrics.dropDuplicates(["team_id", "year", "seq"])
    w = Window.partitionBy("team_id", "year").orderBy(F.col("seq").desc())
    latest = (m.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") <= window)
              .groupBy("team_id", "year")
              .agg(*[F.avg(c).alias(c) for c in METRIC_COLUMNS]))
    out = games
    for side in SIDES:
        s = latest.select(
            F.col("team_id").alias(f"_{side}_tid"), F.col("year").alias(f"_{side}_yr"),
            *[F.col(c).alias(f"{side}_{c}_rolling_{window}") for c in METRIC_COLUMNS])
        out = (out.join(s, (out[f"{side}_team_id"] == s[f"_{side}_tid"])
                        & (out["season"] == s[f"_{side}_yr"]), "left")
               .drop(f"_{side}_tid", f"_{side}_yr"))
    return out


def head_to_head(games: DataFrame, lookback: int = 3) -> DataFrame:
    """Earlier meetings of each game's two teams within ``lookback`` seasons.

    ``h2h_games`` counts meetings at either venue with an earlier
    ``start_ts`` and ``season >= this season - lookback``; ``h2h_home_wins``
    counts those where this game's host hosted and won; ``h2h_avg_margin``
    is the mean home-minus-away margin of meetings with both scores, not
    re-oriented.  Games with NULL ``start_ts`` get 0, 0, NULL.

    Assumes a season's games never start before those of an earlier season,
    so only the ``lookback`` seasons after a meeting can count it.
    """
    lo = F.least("home_team_id", "away_team_id")
    hi = F.greatest("home_team_id", "away_team_id")
    margin = F.col("home_points") - F.col("away_points")
    won = flag(F.col("home_points") > F.col("away_points"))
    m = (games.where(F.col("start_ts").isNotNull())
         .select("game_id", "season", "home_team_id",
                 lo.alias("_lo"), hi.alias("_hi"),
                 F.unix_micros(F.col("start_ts").cast("timestamp")).alias("_t"),
                 margin.alias("_margin"),
                 (won * flag(F.col("home_team_id") == lo)).alias("_lo_host_win"),
                 (won * flag(F.col("home_team_id") == hi)).alias("_hi_host_win"))
         .withColumn("_target", F.explode(F.sequence(
             F.col("season"), F.col("season") + lookback))))
    w = (Window.partitionBy("_lo", "_hi", "_target").orderBy("_t")
         .rangeBetween(Window.unboundedPreceding, -1))
    probes = (m.withColumns({
        "h2h_games": F.count(F.lit(1)).over(w),
        "_lo_wins": F.sum("_lo_host_win").over(w),
        "_hi_wins": F.sum("_hi_host_win").over(w),
        "h2h_avg_margin": F.avg("_margin").over(w)})
        .where(F.col("_target") == F.col("season"))
        .select("game_id",
                F.col("h2h_games").cast("bigint").alias("h2h_games"),
                F.coalesce(F.when(F.col("home_team_id") == F.col("_lo"),
                                  F.col("_lo_wins")).otherwise(F.col("_hi_wins")),
                           F.lit(0)).cast("bigint").alias("h2h_home_wins"),
                "h2h_avg_margin"))
    return (games.select("game_id").join(probes, "game_id", "left")
            .select("game_id",
                    F.coalesce("h2h_games", F.lit(0)).cast("bigint").alias("h2h_games"),
                    F.coalesce("h2h_home_wins", F.lit(0)).cast("bigint")
                    .alias("h2h_home_wins"),
                    "h2h_avg_margin"))


def team_entries(games: DataFrame, value_cols: dict) -> DataFrame:
    """Stack both sides into one row per (game, side) with ``team_id``,
    ``team``, ``is_home``, ``start_ts``, ``game_id`` and the given values
    (``{name: '{side}_column'}`` templates)."""
    parts = []
    for side in SIDES:
        parts.append(games.select(
            F.col(f"{side}_team_id").alias("team_id"),
            F.col(f"{side}_team").alias("team"),
            F.lit(side == "home").alias("is_home"),
            "start_ts", "game_id",
            *[F.col(t.format(side=side)).alias(n) for n, t in value_cols.items()]))
    return parts[0].unionByName(parts[1])


def latest_elo(games: DataFrame) -> DataFrame:
    """Each team's latest non-NULL starting Elo from either side.

    The latest entry is by ``start_ts`` then ``game_id``; entries with NULL
    Elo or time are skipped.
    """
    e = (team_entries(games, {"elo": "{side}_start_elo"})
         .where(F.col("elo").isNotNull() & F.col("start_ts").isNotNull()))
    best = F.max_by(F.struct("team", "elo", "start_ts"),
                    F.struct("start_ts", "game_id"))
    return (e.groupBy("team_id").agg(best.alias("_b"))
            .select("team_id", F.col("_b.team").alias("team"),
                    F.col("_b.elo").alias("elo"),
                    F.col("_b.start_ts").alias("as_of")))


def team_conference(games: DataFrame) -> DataFrame:
    """Each team's conference from its latest hosted game with one, else
    its latest away game with one (NULL ``start_ts`` counts as earliest)."""
    e = team_entries(games, {"conference": "{side}_team_info.conference"})
    order = F.struct(F.col("is_home").cast("int"), "start_ts", "game_id")
    known = e.where(F.col("conference").isNotNull())
    best = (known.groupBy("team_id")
            .agg(F.max_by(F.struct("conference", "is_home"), order).alias("_b"))
            .select("team_id", F.col("_b.conference").alias("conference"),
                    F.col("_b.is_home").alias("from_home")))
    teams = e.select("team_id").distinct()
    return teams.join(best, "team_id", "left")


def label_team(label) -> F.Column:
    """The team named by a request label: text after the last ``' - '``,
    stripped of surrounding white space."""
    return strip(F.substring_index(label, " - ", -1))


def resolve_matchups(requests: DataFrame, games: DataFrame) -> DataFrame:
    """Resolve request labels to team names and flag missing and unseen
    teams; every request keeps its row."""
    hosts = games.select(F.col("home_team").alias("_h")).distinct() \
        .withColumn("_seen_home", F.lit(True))
    visitors = games.select(F.col("away_team").alias("_a")).distinct() \
        .withColumn("_seen_away", F.lit(True))
    r = requests.select("request_id", label_team(F.col("home_label")).alias("home_team"),
                        label_team(F.col("away_label")).alias("away_team"))
    r = (r.join(hosts, r["home_team"] == hosts["_h"], "left")
         .join(visitors, r["away_team"] == visitors["_a"], "left"))
    home_missing = F.coalesce(F.col("home_team") == "", F.lit(True))
    away_missing = F.coalesce(F.col("away_team") == "", F.lit(True))
    return r.select(
        "request_id", "home_team", "away_team",
        home_missing.alias("home_missing"), away_missing.alias("away_missing"),
        (~home_missing & F.col("_seen_home").isNull()).alias("host_unseen"),
        (~away_missing & F.col("_seen_away").isNull()).alias("visitor_unseen"))

"""Season tables, and team ratings from results alone."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.operators.games import SIDES, other


def team_results(games: DataFrame) -> DataFrame:
    """Both teams' view of every game with two scores; games of a team against itself don't count."""
    view = lambda s: F.struct(
        F.col(f"{s}_team_id").alias("team_id"), F.col(f"{s}_team").alias("team"),
        F.col(f"{s}_team_info.conference").alias("conference"), F.col(f"{other(s)}_team_id").alias("opponent_id"),
        F.col(f"{s}_points").alias("points"), F.col(f"{other(s)}_points").alias("against"))
    played = games.where("home_points is not null and away_points is not null and home_team_id != away_team_id")
    return played.select("season", "start_ts", "game_id", "conference_game", F.inline(F.array(*map(view, SIDES))))


def season_standings(games: DataFrame) -> DataFrame:
    """Wins, losses, ties and points of every team and season, and its rank in its conference.

    Name and conference are those of the team's latest game (without a start time: earliest) that
    has them.  Equal teams share a rank.
    """
    results = {"wins": F.col("points") > F.col("against"), "losses": F.col("points") < F.col("against"),
               "ties": F.col("points") == F.col("against")}
    when = F.struct("start_ts", "game_id")
    table = team_results(games).groupBy("season", "team_id").agg(
        F.max_by("team", when).alias("team"),
        F.max_by("conference", F.when(F.col("conference").isNotNull(), when)).alias("conference"),
        F.count("*").alias("games"), *[F.count_if(hit).alias(name) for name, hit in results.items()],
        F.sum("points").alias("points_for"), F.sum("against").alias("points_against"),
        *[F.count_if(hit & F.col("conference_game")).alias(f"conf_{name}") for name, hit in results.items()])
    conf_games = F.col("conf_wins") + F.col("conf_losses") + F.col("conf_ties")
    order = Window.partitionBy("season", "conference").orderBy(
        F.coalesce(F.try_divide("conf_wins", conf_games), F.lit(0.0)).desc(), (F.col("wins") / F.col("games")).desc())
    return table.withColumn("conf_rank", F.when(F.col("conference").isNotNull(), F.rank().over(order)))


def _solve_links(team: np.ndarray, opponent: np.ndarray, games: np.ndarray, margins: np.ndarray) -> np.ndarray:
    """Ratings that satisfy ``rating * games played - sum of opponents' ratings = margins``.

    Conjugate gradients only read the list of pairs, so memory grows with the pairs of teams that
    met, not with the square of the teams.  Starting from 0, they keep the mean of each group of
    linked teams at 0.  What a pass leaves over is solved again, until that no longer matters.
    """
    played = np.bincount(team, games, len(margins))
    apply = lambda x: played * x - np.bincount(team, games * x[opponent], len(x))
    rating = np.zeros(len(margins))
    for _ in range(5):
        change, left = np.zeros(len(margins)), margins - apply(rating)
        # Below this, sums of doubles are only rounding.
        rounding = 1e-30 * (margins @ margins + np.square(played * rating).sum())
        step, size = left, left @ left
        enough = max(size * 1e-24, rounding)
        for _ in range(10 * len(margins)):
            if not size > enough:
                break
            pushed = apply(step)
            along = size / (step @ pushed)
            change, left = change + along * step, left - along * pushed
            size, before = left @ left, size
            step = left + size / before * step
        rating = rating + change
        if not np.abs(change).max() > 1e-8:
            break
    return rating


def _solve_season(pairs: pd.DataFrame) -> pd.DataFrame:
    """Ratings of one season from its pairs of teams, in both directions."""
    ids, team = np.unique(pairs["team_id"], return_inverse=True)
    opponent = np.searchsorted(ids, pairs["opponent_id"])
    met = pairs["games"].to_numpy(np.float64)
    margins, games = np.bincount(team, pairs["margin"], len(ids)), np.bincount(team, met, len(ids))
    rating = _solve_links(team, opponent, met, margins)
    return pd.DataFrame({"season": pairs["season"].iloc[0], "team_id": ids, "games": games.astype(np.int64),
                         "avg_margin": margins / games, "rating": rating,
                         "opponent_strength": np.bincount(team, met * rating[opponent], len(ids)) / games})


def power_ratings(games: DataFrame) -> DataFrame:
    """Rating of every team and season: its mean margin plus the mean rating of the opponents it met.

    Spark adds up the games of each pair of teams first, so a season's equations are as many as
    its teams, however often they play.
    """
    pairs = team_results(games).groupBy("season", "team_id", "opponent_id").agg(
        F.count("*").alias("games"), F.sum(F.col("points") - F.col("against")).alias("margin"))
    return pairs.groupBy("season").applyInPandas(
        _solve_season, "season int, team_id long, games long, avg_margin double, opponent_strength double, rating double")

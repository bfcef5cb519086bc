"""Landing the game feed's raw JSON response pages as typed tables.

A fetch asks for one season page by page.  Each page has its own games, and six
further lists that are the same on every page of the fetch.  Those are taken
from one page per fetch, so nothing is counted twice.  Pages that don't hold one
whole JSON object with games go to quarantine and cost only their own games.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.session import cut_lineage
from matchframe.sources.versions import write_table_version

_SIDE = ("{0}TeamId bigint, {0}Team string, {0}TeamInfo struct<school: string, conference: string>, "
         "{0}Points double, {0}StartElo double")
_TEAM = "struct<teamId: bigint, school: string, conference: string>"
PAGE_LISTS = {
    "game": "id bigint, season int, week int, seasonType string, startDate string, neutralSite boolean, "
            + _SIDE.format("home") + ", " + _SIDE.format("away"),
    "gameLines": "gameId bigint, spread double, spreadOpen double, overUnder double, overUnderOpen double",
    "gameWeather": "gameId bigint, temperature double, humidity double, windSpeed double, precipitation double",
    "ratings": "teamId bigint, team string, year int, conference string, elo double, fpi double, srs double, "
               "spOverall double",
    "adjustedTeamMetrics": f"teamId bigint, year int, team {_TEAM}, epa double, passingEpa double, rushingEpa double, "
                           "explosiveness double, success double",
    "teamTalent": f"talent double, year int, team {_TEAM}",
    "currentTeams": "teamId bigint, school string, conference string, classification string",
}
# Table names of the lists that repeat on every page of a fetch.
REPEATED = {"lines": "gameLines", "weather": "gameWeather", "ratings": "ratings", "metrics": "adjustedTeamMetrics",
            "talent": "teamTalent", "teams": "currentTeams"}


def read_bodies(pages: DataFrame) -> DataFrame:
    """Parse page bodies; ``page`` is NULL unless the body is one whole JSON object with a list of games.

    A value of the wrong type reads as NULL and leaves the rest of its page alone.
    """
    schema = ", ".join(f"{name} array<struct<{fields}>>" for name, fields in PAGE_LISTS.items())
    # Between brackets, text after the object or a cut-off body no longer parses as a list of one.
    whole = F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit("]"))) == 1
    page = F.from_json("body", schema)
    return pages.withColumn("page", F.when(whole, page)).withColumn(
        "page", F.when(F.col("page.game").isNotNull(), F.col("page")))


def _utc(text: str):
    """A moment written with its zone, as UTC wall-clock time."""
    return F.to_utc_timestamp(F.try_to_timestamp(F.col(text)), F.current_timezone()).cast("timestamp_ntz")


def page_tables(pages: DataFrame) -> dict[str, DataFrame]:
    """Typed tables of all readable pages, and the unreadable pages as ``quarantine``.

    ``games`` has one row per game id, from the page received last (then the highest page id,
    then the first place on it), with its ``page_id`` and ``fetch_id``.  The other tables carry
    ``fetch_id`` and ``place``, the position in the list.
    """
    read = cut_lineage(read_bodies(pages.select("page_id", "fetch_id", "page_offset", "received_ts", "body"))
                       .withColumn("body", F.when(F.col("page").isNull(), F.col("body"))))
    good = read.where("page is not null")
    listed = good.select("page_id", "fetch_id", "received_ts", F.posexplode("page.game").alias("place", "game"))
    games = listed.where("game.id is not null").groupBy("game.id").agg(F.max_by(
        F.struct("game", "page_id", "fetch_id"), F.struct("received_ts", "page_id", -F.col("place"))).alias("last"))
    side = lambda s: [F.col(f"last.game.{s}TeamId").alias(f"{s}_team_id"), F.col(f"last.game.{s}Team").alias(f"{s}_team"),
                      F.coalesce(f"last.game.{s}TeamInfo.conference", F.lit("Unknown")).alias(f"{s}_conference"),
                      F.col(f"last.game.{s}Points").alias(f"{s}_points"),
                      F.col(f"last.game.{s}StartElo").alias(f"{s}_start_elo")]
    tables = {"games": games.select(
        F.col("id").alias("game_id"), "last.game.season", "last.game.week", F.col("last.game.seasonType").alias("season_type"),
        _utc("last.game.startDate").alias("start_ts"), F.col("last.game.neutralSite").alias("neutral_site"),
        *side("home"), *side("away"), "last.page_id", "last.fetch_id")}
    newest = -F.unix_micros(F.col("received_ts").cast("timestamp"))
    chosen = good.groupBy("fetch_id").agg(F.min_by("page_id", F.struct("page_offset", newest, -F.col("page_id")))
                                          .alias("page_id"))
    once = good.join(chosen, ["fetch_id", "page_id"])
    for name, field in REPEATED.items():
        tables[name] = once.select("fetch_id", F.posexplode(f"page.{field}").alias("place", "row")).select(
            "fetch_id", "place", "row.*")
    tables["quarantine"] = read.where("page is null").drop("page")
    return tables


def land_pages(pages: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Store the tables of :func:`page_tables` under ``folder``, each replaced in one step, and return them."""
    return {name: write_table_version(table, f"{folder}/{name}") for name, table in page_tables(pages).items()}


def page_games(landed: dict[str, DataFrame]) -> DataFrame:
    """Landed games with their number of lines, temperature and both teams' talent, all from the game's own fetch."""
    first = lambda value: F.min_by(value, "place").alias(value)
    lines = landed["lines"].groupBy("fetch_id", F.col("gameId").alias("game_id")).agg(F.count("*").alias("line_count"))
    weather = landed["weather"].groupBy("fetch_id", F.col("gameId").alias("game_id")).agg(first("temperature"))
    talent = landed["talent"].groupBy("fetch_id", F.col("year").alias("season"), F.col("team.teamId").alias("team_id")).agg(
        first("talent"))
    games = landed["games"].join(lines, ["fetch_id", "game_id"], "left").join(weather, ["fetch_id", "game_id"], "left")
    for side in ("home", "away"):
        games = games.join(talent.withColumnsRenamed({"team_id": f"{side}_team_id", "talent": f"{side}_talent"}),
                           ["fetch_id", "season", f"{side}_team_id"], "left")
    columns = lambda s: [f"{s}_{c}" for c in ("team_id", "team", "conference", "points", "start_elo", "talent")]
    return games.select("game_id", "season", "week", "season_type", "start_ts", "neutral_site", *columns("home"),
                        *columns("away"), F.coalesce("line_count", F.lit(0)).alias("line_count"), "temperature", "page_id")

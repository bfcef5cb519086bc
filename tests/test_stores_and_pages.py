"""Versioned stores, and JSON pages landed as tables."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime

import pytest

from helpers import table
from matchframe.operators import learning as lr
from matchframe.sources import pages as pg
from matchframe.sources.tables import read_table


def test_action_values_resume_from_the_saved_table(spark):
    at = datetime(2025, 3, 1)
    steps = table(spark, "transitions", [
        {"run_id": 1, "episode": 1, "step": 0, "state": 14, "action": 2, "reward": 1.0, "next_state": 15, "done": True,
         "grid_size": 4, "logged_ts": at, "received_ts": at}])
    path = os.path.join(tempfile.mkdtemp(prefix="mf-q-"), "q")
    assert lr.load_q_table(spark, path) is None
    values = [lr.save_q_table(lr.fit_q_table(steps, lr.load_q_table(spark, path)), path).first().q for _ in range(3)]
    target = values[0] / lr.ALPHA
    assert values == pytest.approx([target * (1 - (1 - lr.ALPHA) ** n) for n in (1, 2, 3)])


def record(game_id, **extra):
    return {"id": game_id, "season": 2024, "week": 1, "homeTeamId": 10, "awayTeamId": 11,
            "startDate": "2024-09-07T19:30:00Z", "homeTeamInfo": {"school": "A", "conference": "East"}, **extra}


def body(games, lines=(), talent=(), weather=()):
    return json.dumps({"game": games, "gameLines": [{"gameId": g, "spread": 1.0} for g in lines],
                       "teamTalent": [{"talent": t, "year": 2024, "team": {"teamId": i}} for i, t in talent],
                       "gameWeather": [{"gameId": g, "temperature": t} for g, t in weather]})


def test_pages_become_one_row_per_game(spark):
    day = lambda n: datetime(2024, 10, n)
    old = dict(lines=[1, 1, 2], talent=[(10, 500.0)], weather=[(1, 60.5)])
    pages = [
        (1, 1, 0, day(1), body([record(1, homePoints=7), record(2)], **old)),
        (2, 1, 0, day(2), body([record(1, homePoints=8), record(2)], **old)),  # received again
        (3, 1, 2, day(3), body([record(3), record(2, week=5)], **old)),  # game 2 moved to this page
        (4, 2, 0, day(4), None), (5, 2, 2, day(4), '{"errors": []}'), (6, 2, 4, day(4), body([record(4)])[:-1]),
        (7, 2, 6, day(4), body([record(5)]) + "{}"), (8, 2, 8, day(4), '{"game": null}'),
        (9, 2, 10, day(5), body([record(6, homeTeamInfo=None, startDate=None, homePoints="n/a"), None], lines=[1, 6])),
        (10, 3, 0, day(6), '{"game": []}'),
    ]
    rows = spark.createDataFrame(pages[::-1], "page_id long, fetch_id long, page_offset int, received_ts timestamp_ntz, body string")
    folder = tempfile.mkdtemp(prefix="mf-pages-")
    for _ in range(2):  # landing again changes nothing
        landed = pg.land_pages(rows, folder)
        found = {r.game_id: r for r in pg.page_games(landed).collect()}
        assert sorted(found) == [1, 2, 3, 6]
        assert (found[1].home_points, found[1].page_id, found[1].line_count, found[1].temperature) == (8.0, 2, 2, 60.5)
        assert (found[2].week, found[2].page_id, found[2].line_count, found[2].home_talent) == (5, 3, 1, 500.0)
        assert (found[3].line_count, found[3].away_talent, found[3].start_ts) == (0, None, datetime(2024, 9, 7, 19, 30))
        assert (found[6].home_conference, found[6].start_ts, found[6].home_points) == ("Unknown", None, None)
        assert (found[6].line_count, found[6].home_talent) == (1, None)
        assert sorted(r.page_id for r in landed["quarantine"].collect()) == [4, 5, 6, 7, 8]
        assert landed["lines"].count() == 5


def test_pages_match_plain_python(spark, data_dir):
    pages = read_table(spark, data_dir, "feed_pages")
    read = {}
    for r in pages.collect():
        try:
            page = json.loads(r.body or "")
        except ValueError:
            continue
        if page.get("game") is not None:
            read[r.page_id] = (r, page)
    latest, first = {}, {}
    for r, page in sorted(read.values(), key=lambda p: (p[0].received_ts, p[0].page_id)):
        latest |= {g["id"]: (g, r) for g in page["game"]}
        if r.fetch_id not in first or r.page_offset <= first[r.fetch_id][0]:
            first[r.fetch_id] = (r.page_offset, page)
    expected = set()
    for game_id, (g, r) in latest.items():
        lists = first[r.fetch_id][1]
        talent = {(t["team"]["teamId"], t["year"]): t["talent"] for t in lists["teamTalent"]}
        warm = {w["gameId"]: w["temperature"] for w in lists["gameWeather"]}
        expected.add((game_id, g["homePoints"], g["awayTeam"], r.page_id, warm.get(game_id),
                      sum(x["gameId"] == game_id for x in lists["gameLines"]), talent.get((g["homeTeamId"], g["season"]))))
    found = pg.page_games({name: t for name, t in pg.page_tables(pages).items()})
    assert {(r.game_id, r.home_points, r.away_team, r.page_id, r.temperature, r.line_count, r.home_talent)
            for r in found.collect()} == expected

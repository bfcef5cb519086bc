"""Small tables built inside tests."""

from __future__ import annotations

from datetime import datetime

from matchframe.sources.tables import SCHEMAS


def table(spark, name: str, rows: list[dict]):
    """A DataFrame with the declared schema of ``name``; absent keys are NULL."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def game(game_id, home, away, hp, ap, ts, season=2020, week=1, **extra):
    row = {"game_id": game_id, "season": season, "week": week, "season_type": "regular",
           "start_ts": ts if ts is None or isinstance(ts, datetime) else datetime.fromisoformat(ts),
           "home_team_id": home, "away_team_id": away, "home_team": f"T{home}",
           "away_team": f"T{away}", "home_points": hp, "away_points": ap,
           "fetched_ts": datetime(2030, 1, 1)}
    row.update(extra)
    return row

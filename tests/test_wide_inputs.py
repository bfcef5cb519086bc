"""Learned model inputs, and the side models that use them."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from matchframe.operators import wide_inputs as wi

SCHEMA = ("game_id long, start_ts timestamp_ntz, home_points double, away_points double, away_team string, season int, "
          "excitement double, humidity double, home_rolling_epa double, `odd name` boolean, days_rest double, home_league string")


def test_reloaded_inputs_give_new_rows_the_same_columns(spark):
    at = datetime(2024, 9, 1)
    train = spark.createDataFrame([
        (1, at, 10.0, 3.0, "B", 2023, .5, 4.0, 1.0, True, None, "East"), (2, at, 20.0, None, "C", 2023, .5, None, None, False, 3.0, "West"),
        (3, at, 30.0, 1.0, "C", 2024, .5, 8.0, 5.0, None, 9.0, None)], SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="mf-inputs-"), "inputs")
    with pytest.raises(FileNotFoundError):
        wi.load_inputs(spark, path)
    wi.save_inputs(spark, wi.fit_inputs(train), path)
    fitted = wi.load_inputs(spark, path)
    seen = wi.apply_inputs(train, fitted, "home").orderBy("game_id")
    assert seen.columns == ["game_id", "points", "season", "humidity", "home_rolling_epa", "odd_name", "days_rest", "home_league_code"]
    assert [tuple(r) for r in seen.collect()] == [(1, 10.0, 2023, 4, 1, 1, 7, 0), (2, 20.0, 2023, 6, 1, 0, 3, 1),
                                                  (3, 30.0, 2024, 8, 5, .5, 9, 2)]
    # Another table: a new label, no humidity column, one column more, no points.
    new = spark.createDataFrame([(9, at, "North", 2025, 1)], "game_id long, start_ts timestamp_ntz, home_league string, season int, extra int")
    unseen = wi.apply_inputs(new, fitted, "away")
    assert unseen.columns == seen.columns
    assert tuple(unseen.first()) == (9, None, 2025, 6, 1, .5, 7, 2)

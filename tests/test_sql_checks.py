"""Every job that has a DuckDB statement returns exactly what it states.

Both run over the same Parquet tables: the odd-rows copy (NULLs, repeated
rows and repeated keys) and the sf0.01 tables.
"""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from matchframe.plans import (cleaning, features, feedback, forecasting, learning, matchups,
                              modeling, quality, reports)

CHECKED = [
    (reports, ["deduped_conference_performance", "conference_performance", "league_overview",
               "team_catalog", "scoring_summary", "describe_columns", "season_summary",
               "weekly_trends", "points_histogram", "box_stats", "betting_errors",
               "weather_impact", "correlation_matrix", "top_correlations"]),
    (cleaning, ["ingest_game_feed", "dedupe_games", "coerce_line_values", "flatten_team_info",
                "side_means", "presence_flags", "impute_global", "impute_by_group",
                "impute_ratings", "attach_game_facts", "attach_ratings", "rolling_metrics",
                "head_to_head", "latest_elo", "team_conference", "resolve_matchups"]),
    (features, ["rest_days", "rest_features", "streaks", "scoring_history", "season_scoring",
                "conference_records", "season_timing", "game_importance", "momentum",
                "win_quality", "schedule_strength", "conference_strength", "season_period",
                "expected_scoring"]),
    (quality, ["feed_audit", "season_coverage", "duplicate_games", "quality_score",
               "problem_rows", "iqr_outliers", "validate_games", "completeness",
               "table_profile"]),
    (matchups, ["team_form", "h2h_factor"]),
    (forecasting, ["expand_scenarios", "upsell_forecast", "internal_forecast", "market_forecast",
                   "satisfaction_forecast", "validate_initiatives", "forecast_initiatives",
                   "confidence_ranges", "growth_curves"]),
    (feedback, ["extract_palettes"]),
    (learning, ["fit_q_tables", "greedy_policy", "episode_metrics", "convergence"]),
    (modeling, ["pregame_features", "game_targets", "temporal_split", "encode_labels",
                "baseline_errors", "regression_metrics", "outcome_metrics", "spread_metrics",
                "score_intervals", "median_impute", "inference_defaults",
                "prediction_sanity", "top_importances", "importance_groups",
                "compare_importances"]),
]
CASES = [(m, n) for m, names in CHECKED for n in names]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_statement(spark, data_dir, module, name):
    job = getattr(module, name)
    sql = getattr(module, f"{name.upper()}_SQL")
    assert_same(job(spark, data_dir), duck(data_dir, sql))

"""Jobs without a SQL statement, checked against plain pandas / Python
versions of their rules over the test tables."""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from matchframe.plans import forecasting, learning, matchups, modeling, quality, reports

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)$")


def pq(data_dir, name):
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def current(data_dir):
    g = pq(data_dir, "games").sort_values(["game_id", "fetched_ts"], ascending=[True, False])
    return g.drop_duplicates("game_id").reset_index(drop=True)


def parse(text):
    if text is None:
        return None
    t = text.strip()
    return float(t.lstrip("+")) if DECIMAL.match(t) else None


@pytest.fixture(scope="module")
def odd(root):
    return os.path.join(root, "odd")


def test_completeness(spark, odd):
    got = {(r.table_name, r.column_name): r for r in
           quality.completeness(spark, odd).collect()}
    for name in quality.AUDITED:
        df = pq(odd, name)
        for c in df.columns:
            miss = df[c].isna()
            if name == "betting_lines" and c in ("spread", "over_under"):
                miss = miss | df[c].map(lambda v: v is not None and parse(v) is None)
            r = got[(name, c)]
            assert r.missing == int(miss.sum()), (name, c)
            assert r.missing_pct == pytest.approx(100.0 * miss.sum() / len(df))


def test_table_profile(spark, odd):
    got = {r.table_name: r for r in quality.table_profile(spark, odd).collect()}
    for name in quality.AUDITED + ["teams"]:
        df = pq(odd, name)
        nested = [c for c in df.columns if df[c].map(lambda v: isinstance(v, (dict, list, np.ndarray))).any()]
        flat = df.drop(columns=nested)
        r = got[name]
        assert r.rows == len(df) and r.columns == len(df.columns)
        assert r.repeated_rows == len(df) - len(flat.drop_duplicates()), name


def test_validate_games(spark, odd):
    g = current(odd)
    got = {(r.rule, r.column_name): r.n for r in quality.validate_games(spark, odd).collect()}
    want = {}
    for c in g.columns:
        n = int(g[c].isna().sum())
        if n:
            want[("null", c)] = n
    for c in ("home_points", "away_points"):
        n = int(((g[c] < 0) | (g[c] > 100)).sum())
        if n:
            want[("score_range", c)] = n
    for c in ("home_postgame_win_prob", "away_postgame_win_prob"):
        n = int(((g[c] < 0) | (g[c] > 1)).sum())
        if n:
            want[("rate_range", c)] = n
    for c in g.select_dtypes("float").columns:
        n = int(np.isinf(g[c]).sum())
        if n:
            want[("infinite", c)] = n
    assert got == want


def label_team(label):
    if label is None:
        return None
    part = label.rsplit(" - ", 1)[-1] if " - " in label else label
    return part.strip()


def test_dynamic_weights(spark, root):
    d = os.path.join(root, "sf0.01")
    g = current(d)
    g["hc"] = g.home_team_info.map(lambda s: s and s.get("conference"))
    g["ac"] = g.away_team_info.map(lambda s: s and s.get("conference"))
    ratings = pq(d, "team_ratings").drop_duplicates(["team_id", "year"])
    top = max(ratings.fpi.max(), ratings.sp_overall.max(), 1.0)
    rank = ratings.groupby("team").apply(lambda x: (x.fpi.mean() + x.sp_overall.mean()) / 2,
                                         include_groups=False)
    order = ["start_ts", "game_id"]

    def side_conf(team, side):
        rows = g[g[f"{side}_team"] == team].sort_values(order, na_position="first")
        return rows[f"{'h' if side == 'home' else 'a'}c"].iloc[-1] if len(rows) else None

    got = {r.request_id: r for r in matchups.dynamic_weights(spark, d).collect()}
    for req in pq(d, "matchup_requests").itertuples():
        h, a = label_team(req.home_label), label_team(req.away_label)
        w = {"base": .4, "form": .15, "h2h": .1, "conference": .25, "efficiency": .3,
             "rankings": .25}
        ch, ca = side_conf(h, "home"), side_conf(a, "away")
        if ch is not None and ca is not None and not pd.isna(ch) and not pd.isna(ca):
            sel = g[g.hc.isin([ch, ca]) | g.ac.isin([ch, ca])]
            if len(sel):
                won = np.where(sel.home_points > sel.away_points, sel.hc,
                               np.where(sel.away_points > sel.home_points, sel.ac, None))
                s = float(np.sum(won == ch)) / len(sel)
                dd = abs(s - .5)
                w["conference"] *= 1 + dd
                w["h2h"] *= 1 - dd
        rh, ra = rank.get(h, np.nan), rank.get(a, np.nan)
        if not (pd.isna(rh) or pd.isna(ra)):
            r = abs(rh - ra) / top
            w["rankings"] *= 1 + r
            w["form"] *= 1 - r / 2
        e = ((g.home_team == h).sum() + (g.away_team == a).sum()) / 24
        w["base"] *= e
        w["form"] *= e
        total = sum(w.values())
        row = got[req.request_id]
        for k, v in w.items():
            assert row[f"w_{k}"] == pytest.approx(v / total), (req.request_id, k)


def test_greedy_paths(spark, root):
    d = os.path.join(root, "sf0.01")
    steps = pq(d, "transitions").sort_values(
        ["received_ts", "logged_ts", "state", "action", "next_state", "reward"])
    steps = steps.drop_duplicates(["run_id", "episode", "step"])
    policy = {(r.run_id, r.state): r.action for r in learning.greedy_policy(spark, d).collect()}
    got = {r.run_id: r for r in learning.greedy_paths(spark, d).collect()}
    for run, s in steps.groupby("run_id"):
        moves = s.groupby(["state", "action", "next_state"]).agg(
            n=("step", "size"), goal=("reward", lambda x: (x == 1).any()),
            term=("done", "any")).reset_index()
        size = int(s.grid_size.max())
        state, path, found = 0, [0], False
        for _ in range(2 * size * size):
            a = policy.get((run, state))
            m = moves[(moves.state == state) & (moves.action == a)] if a is not None else moves[:0]
            if m.empty:
                break
            best = m.sort_values(["n", "next_state"], ascending=[False, True]).iloc[0]
            state = int(best.next_state)
            path.append(state)
            if best.goal:
                found = True
                break
            if best.term:
                break
        r = got[run]
        assert r.found == found
        assert (list(r.path) if r.path is not None else None) == (path if found else None)
        assert r.length == (len(path) if found else 0)


def test_score_density(spark, odd):
    g = current(odd)
    g["conf"] = g.home_team_info.map(lambda s: s and s.get("conference"))
    v = g.dropna(subset=["conf", "home_points"])
    total = len(v)
    got = {(r.conference, r.point): r for r in reports.score_density(spark, odd).collect()}
    seen = set()
    for conf, grp in v.groupby("conf"):
        x = grp.home_points.to_numpy()
        n, s = len(x), x.std(ddof=1) if len(x) > 1 else 0
        if n < 2 or s <= 0:
            continue
        h = s * n ** -0.2
        grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 200)
        dens = (n / total) / (n * h) * np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2) \
            .sum(axis=1) / math.sqrt(2 * math.pi)
        for i in range(200):
            r = got[(conf, i)]
            assert r.x == pytest.approx(grid[i]) and r.density == pytest.approx(dens[i])
            seen.add((conf, i))
    assert seen == set(got)


def test_approximate_deciles_within_tolerance(spark, root):
    d = os.path.join(root, "sf0.1")
    g = current(d).dropna(subset=["home_points", "away_points"])
    vals = {"total": g.home_points + g.away_points, "margin": g.home_points - g.away_points}
    for r in reports.approx_points_quantiles(spark, d).collect():
        x = vals[r.measure][g.season == r.season].to_numpy()
        n, level = len(x), r.decile / 10
        k = math.ceil(level * n)
        assert r.value in set(x)
        assert (x < r.value).sum() <= k + 0.01 * n
        assert (x <= r.value).sum() >= k - 0.01 * n


def test_validate_initiatives(spark, odd):
    df = pq(odd, "initiative_inputs").drop_duplicates(["initiative_id", "field"])
    df["model"] = df.model.str.strip().str.lower()
    fields = {"upsell": {"customers", "rate", "price", "cost"},
              "internal": {"annual_hours", "avg_salary", "velocity_increase", "tool_cost"},
              "market": {"customers", "rate", "value", "costs", "competition"},
              "satisfaction": {"current_nps", "target_nps", "current_churn",
                               "initiative_cost", "revenue_impact"}}
    pct = {"rate", "competition", "current_churn", "velocity_increase"}
    nps = {"current_nps", "target_nps"}
    want = set()
    for iid, grp in df.groupby("initiative_id"):
        model = grp.model.iloc[0]
        if model not in fields:
            want.add((iid, None, "unknown_model"))
        else:
            for f in fields[model] - set(grp.field):
                want.add((iid, f, "missing_field"))
        if ((grp.confidence < 0) | (grp.confidence > 10)).any():
            want.add((iid, None, "confidence_range"))
        for r in grp.itertuples():
            vals = [v for v in (r.min_value, r.max_value) if not pd.isna(v)]
            if pd.isna(r.min_value):
                want.add((iid, r.field, "not_a_number"))
            if not pd.isna(r.max_value) and not pd.isna(r.min_value) and r.min_value > r.max_value:
                want.add((iid, r.field, "min_above_max"))
            if r.field in pct and any(v < 0 or v > 100 for v in vals):
                want.add((iid, r.field, "percent_range"))
            elif r.field in nps and any(v < -100 or v > 100 for v in vals):
                want.add((iid, r.field, "nps_range"))
            elif r.field not in pct | nps and any(v < 0 for v in vals):
                want.add((iid, r.field, "negative_amount"))
        if model == "satisfaction":
            def expected(name):
                row = grp[grp.field == name]
                if row.empty:
                    return None
                lo, hi = row.min_value.iloc[0], row.max_value.iloc[0]
                return lo if pd.isna(hi) else (lo + hi) / 2
            t, c = expected("target_nps"), expected("current_nps")
            if t is not None and c is not None and not pd.isna(t) and not pd.isna(c) and t <= c:
                want.add((iid, None, "target_not_above_current"))
    got = {(r.initiative_id, r.field, r.rule) for r in
           forecasting.validate_initiatives(spark, odd).collect()}
    assert got == want
    valid = {r.initiative_id: r.valid for r in forecasting.forecast_initiatives(spark, odd)
             .collect()}
    bad = {i for i, _, _ in want}
    assert {i for i, v in valid.items() if not v} == bad


def test_matchup_features(spark, root):
    d = os.path.join(root, "sf0.01")
    g = current(d)
    defaults = {r.name: r.value for r in modeling.inference_defaults(spark, d).collect()}
    elo = {}
    conf = {}
    for side in ("home", "away"):
        s = g.dropna(subset=[f"{side}_start_elo", "start_ts"])
        for r in s.itertuples():
            key = (r.start_ts, r.game_id)
            cur = elo.get(getattr(r, f"{side}_team"))
            if cur is None or key > cur[0]:
                elo[getattr(r, f"{side}_team")] = (key, getattr(r, f"{side}_start_elo"))
    for side, pref in (("home", 1), ("away", 0)):
        for r in g.itertuples():
            c = getattr(r, f"{side}_team_info")
            c = c and c.get("conference")
            if c is None:
                continue
            key = (pref, pd.Timestamp.min if pd.isna(r.start_ts) else r.start_ts, r.game_id)
            team = getattr(r, f"{side}_team")
            if team not in conf or key > conf[team][0]:
                conf[team] = (key, c)
    got = {r.request_id: r for r in matchups.matchup_features(spark, d).collect()}
    for req in pq(d, "matchup_requests").itertuples():
        h, a = label_team(req.home_label), label_team(req.away_label)
        he, ae = elo.get(h), elo.get(a)
        r = got[req.request_id]
        assert r.home_elo == (he[1] if he else defaults["elo"])
        assert r.away_elo == (ae[1] if ae else defaults["elo"])
        assert r.low_confidence == (he is None or ae is None)
        same = h in conf and a in conf and conf[h][1] == conf[a][1]
        assert r.conference_game == (1.0 if same else 0.0)
        assert r.rest_advantage == defaults["home_rest_days"] - defaults["away_rest_days"]


def test_segments_with_enough_rows_have_a_forest(spark, root):
    d = os.path.join(root, "sf0.01")
    columns = ["game_id", "season", "week", "split", "home_points"]
    g = modeling.md.week_split(modeling.scored_games(spark, d)).select(
        *columns, F.col("home_team_info.conference").alias("conf")).toPandas()
    e1, e2 = np.quantile(current(d).week, [1 / 3, 2 / 3])
    g["period"] = np.where(g.week <= e1, "Early", np.where(g.week <= e2, "Mid", "Late"))
    got = {(r.segment_type, r.segment): r for r in modeling.train_segment_models(spark, d).collect()}
    expected, errors = set(), []
    for kind, col in (("conference", "conf"), ("season_period", "period"), ("season", "season")):
        for k, rows in g.dropna(subset=[col]).groupby(col):
            train, test = (rows[rows.split == part].home_points for part in ("train", "test"))
            if not len(train):
                continue
            expected.add((kind, str(k)))
            r = got[kind, str(k)]
            assert (r.train_rows, r.eligible) == (len(train), len(train) > 100)
            assert r.test_rows == (len(test) if r.eligible else None)
            assert (r.test_mae is None) == (not r.eligible or not len(test))
            if r.test_mae is not None:
                errors.append((len(test), r.test_mae, abs(test - train.mean()).mean()))
    assert set(got) == expected
    assert sum(n * e for n, e, _ in errors) < sum(n * naive for n, _, naive in errors)


def test_fold_bounds(spark, root):
    d = os.path.join(root, "sf0.01")
    g = current(d).dropna(subset=["home_points", "away_points"])
    train = g[g.season < g.season.max()]
    ordered = train.assign(_null=train.start_ts.isna()).sort_values(["_null", "start_ts", "game_id"])
    ids = ordered.game_id.to_list()
    n, t = len(ids), len(ids) // 5
    folds = {r.fold: r for r in modeling.time_series_cv(spark, d).collect()}
    for i in range(4):
        lo, hi = n - (4 - i) * t, n - (3 - i) * t - 1
        r = folds[i]
        assert (r.train_rows, r.valid_rows) == (lo, t)
        assert (r.first_game_id, r.last_game_id) == (ids[lo], ids[hi])

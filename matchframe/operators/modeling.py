"""Model inputs, splits, baselines and evaluation of score models.

The fourteen pre-game features are shared by training and scoring.  Splits
and learned values (medians, vocabularies, least-squares lines) are small
aggregates computed on training rows only and broadcast back, so test rows
never influence them.

Linear models are fitted from their normal equations: one grouped
aggregation sums ``x_i * x_j`` and ``x_i * y`` over the rows of each group
(a season, a fold, a segment), and only the resulting (p+1)^2 numbers per
group are solved by Gauss-Jordan elimination written with higher-order
functions, on the JVM.  This keeps fitting fully distributed however many
rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions.exprs import flag, pearson
from matchframe.operators import features as ft
from matchframe.operators.games import with_weather
from matchframe.operators.stats import with_scalars

FEATURES = ["home_elo", "away_elo", "elo_diff", "elo_missing", "home_rest_days",
            "away_rest_days", "rest_advantage", "neutral_site", "conference_game",
            "week", "temperature", "wind_speed", "humidity", "precipitation"]
# Readable labels of the features, in feature order.
FEATURE_LABELS = ["Home Elo", "Away Elo", "Elo Difference", "Elo Availability",
                  "Home Rest", "Away Rest", "Rest Advantage", "Neutral Site",
                  "Conference Game", "Week", "Temperature", "Wind", "Humidity",
                  "Precipitation"]
# Keyword groups for importance summaries (case-insensitive substrings).
IMPORTANCE_GROUPS = {
    "Time-weighted": ["last3", "season_weighted", "trend", "rolling", "momentum"],
    "Team-specific": ["win_pct", "conf_dominance", "field_impact", "road_perf", "venue"],
    "Base Stats": ["points", "elo", "fpi", "epa", "success"],
    "Context": ["week", "season", "rest", "weather"],
    "Identity": ["team", "school", "conf", "division"],
}
# Defaults used at inference when the training rows give no value.
FALLBACK_DEFAULTS = {"home_rest_days": 7.0, "away_rest_days": 7.0, "week": 7.0,
                     "temperature": 65.0, "wind_speed": 6.0, "humidity": 60.0,
                     "precipitation": 0.0, "elo": 1500.0}
WITHIN = [3, 7, 10, 14]
TOTAL_BRACKETS = [(0, 35), (36, 50), (51, 65), (66, 80), (81, 100)]


def pregame_features(games: DataFrame, weather: DataFrame) -> DataFrame:
    """The fourteen pre-game inputs per game (nothing filled)."""
    g = ft.rest_features(ft.rest_days(games))
    g = with_weather(g, weather, ("temperature", "wind_speed", "humidity",
                                  "precipitation"))
    he, ae = F.col("home_start_elo"), F.col("away_start_elo")
    return g.select(
        "game_id", he.alias("home_elo"), ae.alias("away_elo"),
        (he - ae).alias("elo_diff"), flag(he.isNull() | ae.isNull()).alias("elo_missing"),
        "home_rest_days", "away_rest_days", "rest_advantage",
        flag(F.col("neutral_site")).alias("neutral_site"),
        flag(F.col("conference_game")).alias("conference_game"),
        "week", "temperature", "wind_speed", "humidity", "precipitation",
    ).select("game_id", *[F.col(c).cast("double").alias(c) for c in FEATURES])


def game_targets(games: DataFrame) -> DataFrame:
    """Scored games with ``margin`` and ``total``."""
    g = games.where(F.col("home_points").isNotNull() & F.col("away_points").isNotNull())
    return g.withColumns({"margin": F.col("home_points") - F.col("away_points"),
                          "total": F.col("home_points") + F.col("away_points")})


def temporal_split(targets: DataFrame, test_season: int | None = None) -> DataFrame:
    """``split`` = 'test' for the test season (default the latest), 'train'
    for earlier seasons; later seasons are dropped.  No test game is an error."""
    if test_season is None:
        if targets.where(F.col("season").isNotNull()).isEmpty():
            raise ValueError("no scored games to split")
        ts = targets.agg(F.max("season").alias("_test"))
        x = with_scalars(targets, ts)
    else:
        if targets.where(F.col("season") == test_season).limit(1).count() == 0:
            raise ValueError(f"no scored games in test season {test_season}")
        x = targets.withColumn("_test", F.lit(test_season))
    return (x.where(F.col("season") <= F.col("_test"))
            .withColumn("split", F.when(F.col("season") == F.col("_test"), "test")
                        .otherwise("train")).drop("_test"))


def week_split(targets: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Hold out ``max(1, floor(weeks * test_size))`` whole weeks per season,
    chosen by a seeded hash of (season, week) so the choice repeats."""
    weeks = targets.select("season", "week").distinct()
    w = Window.partitionBy("season")
    order = Window.partitionBy("season").orderBy(
        F.xxhash64(F.lit(seed), "season", "week"), "week")
    chosen = (weeks.withColumn("_k", F.greatest(F.lit(1), F.floor(
        F.count(F.lit(1)).over(w) * test_size)))
        .withColumn("_r", F.row_number().over(order))
        .where(F.col("_r") <= F.col("_k")).select("season", "week")
        .withColumn("_test", F.lit(True)))
    return (targets.join(chosen, ["season", "week"], "left")
            .withColumn("split", F.when(F.col("_test"), "test").otherwise("train"))
            .drop("_test"))


def encode_labels(df: DataFrame, cols, split_col: str = "split") -> DataFrame:
    """Integer codes from each column's sorted training values plus
    ``unknown``; NULL and unseen values take the code of ``unknown``."""
    out = df
    for c in cols:
        train = df.where(F.col(split_col) == "train").select(F.col(c).alias("_v")) \
            .where(F.col("_v").isNotNull())
        vocab = train.union(df.sparkSession.range(1).select(F.lit("unknown").alias("_v"))) \
            .distinct()
        vocab = vocab.withColumn("_code", (F.row_number().over(
            Window.orderBy("_v")) - 1).cast("int"))
        unknown = vocab.where(F.col("_v") == "unknown").select(F.col("_code").alias("_unk"))
        out = (with_scalars(out.join(vocab, out[c] == vocab["_v"], "left"), unknown)
               .withColumn(f"{c}_code", F.coalesce("_code", "_unk"))
               .drop("_v", "_code", "_unk"))
    return out


def training_medians(df: DataFrame, cols, split_col: str = "split") -> DataFrame:
    """One row of exact medians of ``cols`` over training rows."""
    train = df.where(F.col(split_col) == "train")
    return train.agg(*[F.median(c).alias(f"_med_{c}") for c in cols])


def median_impute(df: DataFrame, cols=tuple(FEATURES), split_col: str = "split",
                  medians: DataFrame | None = None) -> DataFrame:
    """Fill NULLs of ``cols`` in all rows with medians of training rows."""
    m = medians if medians is not None else training_medians(df, cols, split_col)
    return (with_scalars(df, m)
            .withColumns({c: F.coalesce(F.col(c), F.col(f"_med_{c}")) for c in cols})
            .drop(*[f"_med_{c}" for c in cols]))


def inference_defaults(train: DataFrame) -> DataFrame:
    """Defaults for scoring: training medians of rest, week and weather, the
    pooled median of both starting Elo columns, and league scoring means;
    fixed fallbacks where the training rows give no value."""
    med_cols = ["home_rest_days", "away_rest_days", "week", "temperature",
                "wind_speed", "humidity", "precipitation"]
    pooled = train.select(F.col("home_elo").alias("e")).unionByName(
        train.select(F.col("away_elo").alias("e"))).agg(F.median("e").alias("elo"))
    one = train.agg(*[F.median(c).alias(c) for c in med_cols],
                    F.avg("home_points").alias("home_score_mean"),
                    F.avg("away_points").alias("away_score_mean"),
                    F.avg("margin").alias("margin_mean"))
    one = with_scalars(one, pooled)
    names = med_cols + ["elo", "home_score_mean", "away_score_mean", "margin_mean"]
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("name"),
                 (F.coalesce(F.col(n), F.lit(FALLBACK_DEFAULTS[n]))
                  if n in FALLBACK_DEFAULTS else F.col(n)).cast("double").alias("value"))
        for n in names])))


# --- least-squares fits ---------------------------------------------------


def elo_line(train: DataFrame) -> DataFrame:
    """One row: intercept ``a`` and slope ``b`` of margin on Elo difference
    (NULL difference as 0) and the training means of margin and total."""
    x = F.coalesce(F.col("elo_diff"), F.lit(0.0))
    return train.agg(F.regr_intercept("margin", x).alias("a"),
                     F.regr_slope("margin", x).alias("b"),
                     F.avg("margin").alias("margin_mean"),
                     F.avg("total").alias("total_mean"))


def stand_in_predictions(split: DataFrame) -> DataFrame:
    """Test rows with ``pred_margin`` from the training Elo line and
    ``pred_total`` the training mean total."""
    line = elo_line(split.where(F.col("split") == "train"))
    test = split.where(F.col("split") == "test")
    x = F.coalesce(F.col("elo_diff"), F.lit(0.0))
    return (with_scalars(test, line)
            .withColumns({"pred_margin": F.col("a") + F.col("b") * x,
                          "pred_total": F.col("total_mean")}))


# Ridge penalty on the standardised coefficients (not the intercept): it
# steadies fits on small groups and is negligible for large ones.
RIDGE = 10.0


def solve_symmetric(xtx: Column, xty: Column, k: int, ridge: float) -> Column:
    """Solve ``(X'X + ridge I') b = X'y`` row by row on the JVM.

    ``xtx`` is the k x k matrix flattened row-major and ``xty`` the k-vector;
    the intercept (index 0) is not penalised.  Gauss-Jordan elimination
    without pivoting, which is stable for the symmetric positive-definite
    systems that ridge normal equations give, written with the
    ``transform`` / ``aggregate`` higher-order functions.
    """
    idx = F.sequence(F.lit(0), F.lit(k - 1))
    trace = F.aggregate(idx, F.lit(0.0), lambda acc, i: acc + F.element_at(xtx, i * k + i + 1))
    lam = F.lit(float(ridge)) + F.lit(1e-9) * trace
    augmented = F.transform(idx, lambda i: F.concat(
        F.transform(idx, lambda j: F.element_at(xtx, i * k + j + 1)
                    + F.when((i == j) & (i > 0), lam).otherwise(F.lit(0.0))),
        F.array(F.element_at(xty, i + 1))))

    def eliminate(m, p):
        pivot = m[p]
        d = pivot[p]
        return F.transform(m, lambda row, i: F.when(
            i == p, F.transform(row, lambda v: v / d)).otherwise(
            F.zip_with(row, pivot, lambda a, b: a - row[p] / d * b)))

    solved = F.aggregate(idx, augmented, eliminate)
    return F.transform(solved, lambda row: row[k])


def fit_linear(df: DataFrame, features, target: str, by=(), ridge: float = RIDGE
               ) -> DataFrame:
    """Ridge least-squares coefficients ``coef`` (intercept first) per group.

    Features are standardised with their group mean and deviation inside
    the sums, so the system stays well conditioned; the coefficients are
    returned on that scale together with ``mu`` and ``sd``.

    The few rows of one value per group are sent to all tasks, here and in
    :func:`predict_linear`, so that a group's rows stay spread over them.
    """
    by = list(by)
    feats = list(features)
    stats = df.groupBy(*by).agg(*[F.avg(c).alias(f"_mu_{c}") for c in feats],
                                *[F.stddev_pop(c).alias(f"_sd_{c}") for c in feats])
    z = df.join(F.broadcast(stats), by) if by else with_scalars(df, stats)
    zs = [F.lit(1.0)] + [F.coalesce(F.try_divide(F.col(c) - F.col(f"_mu_{c}"),
                                                 F.col(f"_sd_{c}")), F.lit(0.0))
                         for c in feats]
    k = len(zs)
    # The upper triangle of X'X and X'y, added up in one aggregation.
    corner = [(a, b) for a in range(k) for b in range(a, k)]
    sums = z.where(F.col(target).isNotNull()).groupBy(*by).agg(
        F.count("*").alias("_n"), *[F.sum(zs[a] * zs[b]).alias(f"_x{a}_{b}") for a, b in corner],
        *[F.sum(zs[a] * F.col(target)).alias(f"_y{a}") for a in range(k)])
    agg = sums.select(*by, "_n", F.array(*[f"_x{min(a, b)}_{max(a, b)}" for a in range(k) for b in range(k)]).alias("_xtx"),
                      F.array(*[f"_y{a}" for a in range(k)]).alias("_xty")).where("_n > 0")
    coef = agg.select(*by, "_n", solve_symmetric(F.col("_xtx"), F.col("_xty"), k, ridge)
                      .alias("coef"))
    return (coef.join(stats, by) if by else with_scalars(coef, stats))


def predict_linear(df: DataFrame, model: DataFrame, features, out: str, by=()) -> DataFrame:
    """Apply ``fit_linear`` coefficients (joined per group) to rows."""
    by = list(by)
    feats = list(features)
    x = df.join(F.broadcast(model), by) if by else with_scalars(df, model)
    pred = F.col("coef")[0]
    for i, c in enumerate(feats, start=1):
        zc = F.coalesce(F.try_divide(F.col(c) - F.col(f"_mu_{c}"), F.col(f"_sd_{c}")),
                        F.lit(0.0))
        pred = pred + F.col("coef")[i] * zc
    drop = ["coef", "_n"] + [f"_mu_{c}" for c in feats] + [f"_sd_{c}" for c in feats]
    return x.withColumn(out, pred).drop(*drop)


# --- evaluation -----------------------------------------------------------


def regression_metrics(preds: DataFrame, actual: str, pred: str, by=()) -> DataFrame:
    """n, MAE, RMSE, R^2 (1 - MSE / population variance) and the shares of
    absolute errors within 3, 7, 10 and 14 points, per group."""
    err = F.col(pred) - F.col(actual)
    ae = F.abs(err)
    g = preds.groupBy(*by) if by else preds.groupBy()
    out = g.agg(F.count(F.lit(1)).alias("n"), F.avg(ae).alias("mae"),
                F.sqrt(F.avg(err * err)).alias("rmse"),
                F.avg(err * err).alias("_mse"), F.var_pop(actual).alias("_var"),
                *[F.avg((ae <= k).cast("double")).alias(f"within_{k}") for k in WITHIN])
    return (out.withColumn("r2", F.when(F.col("_var") > 0,
                                        1 - F.col("_mse") / F.col("_var")))
            .drop("_mse", "_var"))


def recovered_scores(preds: DataFrame) -> DataFrame:
    """Team scores from margin and total: (total +/- margin) / 2, unclamped."""
    return preds.withColumns({
        "pred_home": (F.col("pred_total") + F.col("pred_margin")) / 2,
        "pred_away": (F.col("pred_total") - F.col("pred_margin")) / 2})


def outcome_metrics(preds: DataFrame) -> DataFrame:
    """Mean score MAE of the recovered scores and winner accuracy over
    games not tied (a 0 prediction is wrong), with the tie count."""
    p = recovered_scores(preds)
    decided = F.col("margin") != 0
    right = F.signum("pred_margin") == F.signum("margin")
    return p.agg(
        F.count(F.lit(1)).alias("n"),
        ((F.avg(F.abs(F.col("pred_home") - F.col("home_points")))
          + F.avg(F.abs(F.col("pred_away") - F.col("away_points")))) / 2).alias("score_mae"),
        F.avg(F.when(decided, right.cast("double"))).alias("winner_accuracy"),
        F.count_if(~decided).alias("ties"))


def spread_metrics(preds: DataFrame) -> DataFrame:
    """Spread and total errors, sign accuracy counting ties, and total RMSE
    within brackets of the actual total (empty brackets omitted)."""
    se = F.col("pred_margin") - F.col("margin")
    te = F.col("pred_total") - F.col("total")
    aggs = [F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(se * se)).alias("spread_rmse"),
            F.avg(F.abs(se)).alias("spread_mae"), F.sqrt(F.avg(te * te)).alias("total_rmse"),
            F.avg(F.abs(te)).alias("total_mae"),
            F.avg((F.signum("pred_margin") == F.signum("margin")).cast("double"))
            .alias("sign_accuracy")]
    names = ["spread_rmse", "spread_mae", "total_rmse", "total_mae", "sign_accuracy"]
    rows = [F.struct(F.lit(m).alias("metric"), F.col("n").alias("n"),
                     F.col(m).alias("value")) for m in names]
    for lo, hi in TOTAL_BRACKETS:
        inb = F.col("total").between(lo, hi)
        key = f"total_rmse_{lo}_{hi}"
        aggs += [F.count_if(inb).alias(f"n_{key}"),
                 F.sqrt(F.avg(F.when(inb, te * te))).alias(key)]
        rows.append(F.struct(F.lit(key).alias("metric"), F.col(f"n_{key}").alias("n"),
                             F.col(key).alias("value")))
    return preds.agg(*aggs).select(F.inline(F.array(*rows))).where(F.col("n") > 0)


def prediction_sanity(preds: DataFrame) -> DataFrame:
    """Mean, min and max of predicted and actual team scores, home
    advantage of each kind and scores outside 0-100."""
    p = recovered_scores(preds)
    cols = {("home", "predicted"): "pred_home", ("away", "predicted"): "pred_away",
            ("home", "actual"): "home_points", ("away", "actual"): "away_points"}
    aggs = []
    for (side, kind), c in cols.items():
        k = f"{side}_{kind}"
        aggs += [F.avg(c).alias(f"{k}_mean"), F.min(c).alias(f"{k}_min"),
                 F.max(c).alias(f"{k}_max"),
                 F.count_if((F.col(c) < 0) | (F.col(c) > 100)).alias(f"{k}_oor")]
    rows = []
    for (side, kind) in cols:
        k = f"{side}_{kind}"
        adv = F.col(f"home_{kind}_mean") - F.col(f"away_{kind}_mean")
        rows.append(F.struct(F.lit(side).alias("side"), F.lit(kind).alias("kind"),
                             F.col(f"{k}_mean").alias("mean"), F.col(f"{k}_min").alias("min"),
                             F.col(f"{k}_max").alias("max"), adv.alias("home_advantage"),
                             F.col(f"{k}_oor").cast("bigint").alias("out_of_range")))
    return p.agg(*aggs).select(F.inline(F.array(*rows)))


def interval_bounds(split: DataFrame, low: float = 0.1, high: float = 0.9) -> DataFrame:
    """Test rows with margin and total bounds: the Elo line plus training
    residual quantiles, and training total quantiles."""
    train = split.where(F.col("split") == "train")
    line = elo_line(train)
    x = F.coalesce(F.col("elo_diff"), F.lit(0.0))
    resid = with_scalars(train, line).select(
        (F.col("margin") - (F.col("a") + F.col("b") * x)).alias("_r"), "total")
    q = resid.agg(F.percentile("_r", [low, high]).alias("_rq"),
                  F.percentile("total", [low, high]).alias("_tq"))
    preds = stand_in_predictions(split)
    return (with_scalars(preds, q).withColumns({
        "m_lo": F.col("pred_margin") + F.col("_rq")[0],
        "m_hi": F.col("pred_margin") + F.col("_rq")[1],
        "t_lo": F.col("_tq")[0], "t_hi": F.col("_tq")[1]}).drop("_rq", "_tq"))


def score_intervals(bounds: DataFrame) -> DataFrame:
    """Host and visitor score ranges from margin and total bounds, floored
    at 0 and rounded to one place."""
    def floor0(c):
        return F.round(F.greatest(c, F.lit(0.0)), 1)
    m_lo, m_hi, t_lo, t_hi = (F.col(c) for c in ("m_lo", "m_hi", "t_lo", "t_hi"))
    return bounds.select(
        "game_id", floor0((t_lo + m_lo) / 2).alias("home_low"),
        floor0((t_hi + m_hi) / 2).alias("home_high"),
        floor0((t_lo - m_hi) / 2).alias("away_low"),
        floor0((t_hi - m_lo) / 2).alias("away_high"),
        F.round(m_lo, 1).alias("margin_low"), F.round(m_hi, 1).alias("margin_high"))


def correlation_importances(train: DataFrame, target: str,
                            features=tuple(FEATURES)) -> DataFrame:
    """Importance of each feature as |Pearson r| with the target over rows
    where both are present (0 when undefined)."""
    one = train.agg(*[F.abs(pearson(F.col(f), F.col(target))).alias(f) for f in features])
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"),
                 F.coalesce(F.col(f), F.lit(0.0)).alias("importance"))
        for f in features])))


def top_importances(imp: DataFrame, k: int = 6, normalize: bool = True,
                    labels: dict | None = None) -> DataFrame:
    """Top ``k`` features by importance (ties by name) with readable
    labels; shares of the kept total, to 4 places."""
    labels = labels or dict(zip(FEATURES, FEATURE_LABELS))
    w = Window.orderBy(F.desc("importance"), "feature")
    top = imp.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    total = top.agg(F.sum("importance").alias("_sum"))
    label = F.create_map(*[x for f, lab in labels.items() for x in (F.lit(f), F.lit(lab))])
    denom = F.when(F.col("_sum") == 0, F.lit(1.0)).otherwise(F.col("_sum"))
    share = F.round(F.col("importance") / denom, 4) if normalize else F.col("importance")
    return with_scalars(top, total).select(
        "rank", "feature", F.coalesce(label[F.col("feature")], F.col("feature")).alias("label"),
        "importance", share.alias("share"))


def _keyword_table(spark):
    rows = [(g, k) for g, kws in IMPORTANCE_GROUPS.items() for k in kws]
    return spark.createDataFrame(rows, "feature_group string, keyword string")


def importance_groups(imp: DataFrame) -> DataFrame:
    """Importance summed per keyword group; a feature counts once in each
    group whose keyword it contains (case-insensitive)."""
    kw = F.broadcast(_keyword_table(imp.sparkSession))
    hits = (imp.join(kw, F.instr(F.lower(imp["feature"]), kw["keyword"]) > 0)
            .select("feature_group", "feature", "importance").distinct())
    groups = kw.select("feature_group").distinct()
    agg = hits.groupBy("feature_group").agg(F.count(F.lit(1)).alias("features"),
                                            F.sum("importance").alias("importance"))
    return (groups.join(agg, "feature_group", "left")
            .select("feature_group", F.coalesce("features", F.lit(0)).cast("bigint")
                    .alias("features"),
                    F.coalesce("importance", F.lit(0.0)).alias("importance")))


def compare_importances(home: DataFrame, away: DataFrame, k: int = 10) -> DataFrame:
    """Home minus away importance per keyword group and across the two
    top-``k`` lists (a feature outside a list counts 0), largest first."""
    gh = importance_groups(home).select("feature_group", F.col("importance").alias("home"))
    ga = importance_groups(away).select("feature_group", F.col("importance").alias("away"))
    groups = gh.join(ga, "feature_group", "full").select(
        F.lit("group").alias("kind"), F.col("feature_group").alias("name"),
        F.coalesce("home", F.lit(0.0)).alias("home"),
        F.coalesce("away", F.lit(0.0)).alias("away"))

    def top(imp, name):
        w = Window.orderBy(F.desc("importance"), "feature")
        return (imp.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
                .select(F.col("feature").alias("name"), F.col("importance").alias(name)))

    feats = top(home, "home").join(top(away, "away"), "name", "full").select(
        F.lit("feature").alias("kind"), "name",
        F.coalesce("home", F.lit(0.0)).alias("home"),
        F.coalesce("away", F.lit(0.0)).alias("away"))
    out = groups.unionByName(feats).withColumn("difference", F.col("home") - F.col("away"))
    return out.orderBy(F.desc(F.abs("difference")), "kind", "name")


def fold_positions(train: DataFrame) -> DataFrame:
    """0-based position of each training row in time order (``start_ts``
    NULL last, then ``game_id``), and the row count ``n``.

    Rows are numbered within calendar months and offset by the counts of
    earlier months, so no window spans the whole table.
    """
    bucket = F.coalesce(F.date_trunc("month", F.col("start_ts").cast("timestamp")),
                        F.lit("9999-12-01").cast("timestamp"))
    x = train.withColumn("_bucket", bucket)
    counts = x.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_k"))
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_k").over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    total = counts.agg(F.sum("_k").alias("n"))
    within = Window.partitionBy("_bucket").orderBy(F.col("start_ts").asc_nulls_last(),
                                                  "game_id")
    x = x.join(offsets.select("_bucket", "_off"), "_bucket")
    x = x.withColumn("pos", F.col("_off") + F.row_number().over(within) - 1)
    return with_scalars(x, total).drop("_bucket", "_off")


def time_folds(train: DataFrame, folds: int = 4) -> DataFrame:
    """Rows tagged for expanding-window validation: with ``t = n // (folds
    + 1)``, fold i validates positions ``n - (folds - i) t`` up to
    ``n - (folds - 1 - i) t - 1`` and trains on all earlier rows.  Each row
    appears once per fold it belongs to, with ``role`` train or valid."""
    x = fold_positions(train).withColumn("_t", F.floor(F.col("n") / (folds + 1)))
    x = x.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))))
    start = F.col("n") - (folds - F.col("fold")) * F.col("_t")
    end = F.col("n") - (folds - 1 - F.col("fold")) * F.col("_t")
    role = (F.when(F.col("pos") < start, "train")
            .when(F.col("pos") < end, "valid"))
    return x.withColumn("role", role).where(F.col("role").isNotNull()) \
        .withColumn("fold", F.col("fold").cast("int")).drop("_t")

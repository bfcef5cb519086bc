"""Model inputs from the wide feature table, learned once and applied to any rows.

What is learned on training rows is plain data: the columns and their order, the
labels of text columns, and the means and medians that fill gaps.  Stored as
JSON with a model, it gives later rows the same columns that the model saw.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators import prepare as pp
from matchframe.operators.stats import exact_medians
from matchframe.session import cut_lineage
from matchframe.sources.versions import add_version, latest_version

MOST_LABELS = 10_000


def _filled(rows: DataFrame, fitted: dict) -> DataFrame:
    """Known columns of ``rows`` (absent ones NULL) with gaps filled by name rule and text as codes."""
    keys = [c for c in ("game_id", "split", "start_ts", "home_points", "away_points") if c in rows.columns]
    have = lambda c: F.col(c) if c in rows.columns else F.lit(None)
    rows = rows.select(*keys, *[have(c).cast("double").alias(pp.safe_name(c)) for c in fitted["numeric"]],
                       *[have(c).cast("string").alias(c) for c in fitted["labels"]])
    means = {f"_mean_{pp.safe_name(c)}": mean for c, mean in fitted["means"].items()}
    one_row = rows.sparkSession.createDataFrame([tuple(means.values())], ", ".join(f"`{c}` double" for c in means)) \
        if means else None
    rows = pp.fill_by_rule(rows, exclude=keys, means=one_row)
    place = lambda c, labels: F.nullif(F.array_position(F.array(*map(F.lit, labels)), F.col(c)), F.lit(0)) - 1
    # The code after the last label stands for NULL and labels not seen in training.
    codes = {f"{pp.safe_name(c)}_code": F.coalesce(place(c, labels) if labels else F.lit(None), F.lit(len(labels)))
             .cast("double") for c, labels in fitted["labels"].items()}
    return rows.withColumns(codes).drop(*fitted["labels"]) if codes else rows


def fit_inputs(train: DataFrame) -> dict:
    """Learn the inputs of the wide table: every column but ids and outcomes.

    A text column with more than ``MOST_LABELS`` different values is an error, as it holds names
    rather than categories.
    """
    numeric, text = pp.model_columns(train)
    by_mean = [c for c in numeric if pp.rule_for(pp.safe_name(c)) == "mean"]
    means = pp.column_means(train, by_mean).first() if by_mean else []
    found = train.agg(*[F.approx_count_distinct(c).alias(c) for c in text]).first() if text else {}
    for c in text:
        if found[c] > MOST_LABELS:
            raise ValueError(f"{c} has about {found[c]} different values")
    labels = train.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in text]).first() if text else {}
    fitted = {"numeric": numeric, "labels": {c: labels[c] for c in text}, "means": dict(zip(by_mean, means))}
    fitted["columns"] = [pp.safe_name(c) for c in numeric] + [f"{pp.safe_name(c)}_code" for c in text]
    medians = exact_medians(cut_lineage(_filled(train, fitted).select(*fitted["columns"])), fitted["columns"]).first()
    return fitted | {"medians": {c: medians[c] for c in fitted["columns"]}}


def apply_inputs(rows: DataFrame, fitted: dict, side: str) -> DataFrame:
    """Inputs of ``rows`` for one side's model, in the order learned.

    Returns ``game_id``, ``split`` if the rows have it, ``points`` of the side (NULL for games not
    played) and the inputs.  Gaps are filled by name rule, then by training median; a column
    without any training value is 0.
    """
    filled = _filled(rows, fitted)
    medians = fitted["medians"]
    points = F.col(f"{side}_points") if f"{side}_points" in rows.columns else F.lit(None).cast("double")
    return filled.select("game_id", *[c for c in ["split"] if c in rows.columns], points.alias("points"), *[
        F.coalesce(F.col(c), F.lit(medians[c]), F.lit(0.0)).alias(c) for c in fitted["columns"]])


def save_inputs(spark: SparkSession, fitted: dict, path: str) -> None:
    """Store learned inputs as the latest version at ``path``."""
    add_version(spark, path, spark.createDataFrame([(json.dumps(fitted),)], "doc string").coalesce(1).write.text)


def load_inputs(spark: SparkSession, path: str) -> dict:
    """Learned inputs stored at ``path``; an error if there are none."""
    folder = latest_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no inputs at {path}")
    return json.loads(spark.read.text(folder).first()[0])

"""Mix sources to target weights by entropy balancing.

Among all ways to weigh documents so that every source gives its target of
words (and documents in the same proportion, so lengths keep their mix), the
one closest to the input has rates ``exp(a + b * size)`` per source.  ``a`` and
``b`` solve a convex dual, found by Newton steps on the source's distinct
sizes.  The rates are then rounded to whole copies such that rounding errors
cancel within each source.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.llm.columns import word_count
from matchframe.session import cut_lineage

MAX_COPIES = 3
GROUP_ROWS = 20_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3),
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """Target words of each source.

    ``sizes`` has source and size.  Sources in code point order, NULL last,
    weigh ``weights`` in turn and share all words.  No target exceeds
    ``max_copies`` times its source; the excess goes to the others by weight.
    The windows run over one row per source.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    everything = Window.partitionBy()
    ranked = by_source.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    ranked = ranked.withColumn("cap", max_copies * F.col("source_size"))
    # By growing cap per weight, the capped sources come first.
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    left = lambda name, total: F.sum(total).over(everything) - F.coalesce(F.sum(name).over(before), F.lit(0))
    ranked = ranked.withColumn("full", left("cap", "source_size") * F.col("weight")
                               > F.col("cap") * left("weight", "weight"))
    rest = lambda name: F.sum(F.when(~F.col("full"), F.col(name)).otherwise(0)).over(everything)
    shared = F.sum("source_size").over(everything) - F.sum(
        F.when(F.col("full"), F.col("cap")).otherwise(0)).over(everything)
    return ranked.select("source", "source_size", "n_docs", F.when(F.col("full"), F.col("cap").cast("double")).otherwise(
        shared * F.col("weight") / rest("weight")).alias("target"))


def solve_tilt(sizes: np.ndarray, counts: np.ndarray, target: float, steps: int = 50) -> tuple[float, float]:
    """``a, b`` of the rates ``exp(a + b * size)`` that meet both constraints.

    Damped Newton steps on the dual ``sum(n * rate) - a * docs - b * target``.
    """
    total = float(sizes @ counts)
    scale = total / counts.sum()  # sizes in units of their mean
    x = np.stack([np.ones(len(sizes)), sizes / scale])
    want = np.array([counts.sum() * target / total, target / scale])
    dual = lambda t: counts @ np.exp(np.minimum(t @ x, 500)) - t @ want
    tilt = np.zeros(2)
    for _ in range(steps):
        mass = counts * np.exp(np.minimum(tilt @ x, 500))
        gradient = x @ mass - want
        if np.abs(gradient).max() <= 1e-9 * want.max():
            break
        step = np.linalg.lstsq((x * mass) @ x.T, gradient, rcond=1e-12)[0]
        size = 1.0
        while size > 1e-6 and dual(tilt - size * step) > dual(tilt) - 1e-4 * size * gradient @ step:
            size /= 2
        tilt = tilt - size * step
    return float(tilt[0]), float(tilt[1] / scale)


def _tilts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size")
        a, b = solve_tilt(rows["size"].to_numpy(float), rows["n"].to_numpy(float), float(rows["target"].iloc[0]))
        return pd.DataFrame({"source": rows["source"].iloc[:1], "a": [a], "b": [b]})

    # One row per distinct size: bounded by the longest text, not by the rows.
    counts = sizes.groupBy("source", "size").agg(F.count("*").alias("n"))
    return counts.join(targets.where("target > 0"), counts["source"].eqNullSafe(targets["source"])).select(
        counts["source"], "size", "n", "target").groupBy("source").applyInPandas(
        solve, "source string, a double, b double")


def round_rates(sizes: np.ndarray, rates: np.ndarray, max_copies: int = MAX_COPIES) -> np.ndarray:
    """Whole copies of documents given in order of falling size.

    What one document takes too little or too much is passed on to the next
    smaller one, so the words taken end near the sum of ``rates * sizes``.
    """
    copies, carry = [], 0.0
    for size, rate in zip(sizes.tolist(), rates.tolist(), strict=True):
        if not size:
            copies.append(min(max_copies, round(rate)))
            continue
        want = size * rate + carry
        n = min(max_copies, max(0, round(want / size)))
        carry = want - n * size
        copies.append(n)
    return np.array(copies, np.int64)


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3),
                  max_copies: int = MAX_COPIES) -> DataFrame:
    """How often to take each document so that sources meet their weights.

    Returns doc_id, source, size (words), source_size, target, rate, copies
    and taken (copies times size), one row per input row.  Sizes of NULL texts
    are 0.  The outcome depends on the rows only, not on their order, so runs
    agree; rows that share doc_id and size are interchangeable.
    """
    sizes = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    targets = cut_lineage(source_targets(sizes, weights, max_copies))
    tilts = cut_lineage(_tilts(sizes, targets))
    known = targets.join(tilts.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left").select(
        F.col("source").alias("s"), "source_size", "target", "n_docs", "a", "b")
    rows = sizes.join(known, sizes["source"].eqNullSafe(known["s"])).select(
        "doc_id", "source", "size", "source_size", "target",
        F.coalesce(F.least(F.exp(F.col("a") + F.col("b") * F.col("size")), F.lit(float(max_copies))), F.lit(0.0)).alias("rate"),
        F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("n_docs") / GROUP_ROWS)).alias("part"))

    def copy(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "doc_id"], ascending=[False, True])
        group["copies"] = round_rates(group["size"].to_numpy(), group["rate"].to_numpy(), max_copies)
        group["taken"] = group["copies"] * group["size"]
        return group.drop(columns="part")

    return rows.groupBy("source", "part").applyInPandas(
        copy, "doc_id long, source string, size long, source_size long, target double, rate double, "
              "copies long, taken long")


def repeat_by_mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """The documents of the mix, each as many times as it is taken.

    Rows with the same doc_id share their copies' mean, rounded up.
    """
    copies = mix_documents(docs, weights).groupBy("doc_id").agg(
        F.ceil(F.avg("copies")).cast("int").alias("mix_copies")).where("mix_copies > 0")
    names = docs.columns
    copies = copies.withColumnRenamed("doc_id", "mix_doc_id")
    return docs.join(copies, docs["doc_id"].eqNullSafe(copies["mix_doc_id"])).select(
        *(docs[n] for n in names), F.explode(F.sequence(F.lit(1), copies["mix_copies"])).alias("mix_copy")).select(*names)

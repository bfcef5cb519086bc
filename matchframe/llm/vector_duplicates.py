"""Near-duplicate vectors within each label, by quantised tile products.

Vectors of a label are packed into tiles of about a thousand.  A task
multiplies two tiles of vectors rounded to 8-bit integers.  How far rounding
can move a product is known per vector, so only pairs that may reach the
threshold are computed again in double precision; no link is lost or added.
A task returns link counts and a spanning forest of its links, never the pairs
themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.llm.graphs import connected_components
from matchframe.session import cut_lineage

TILE = 1024
EXACT_DIMENSIONS = 1024  # 127 * 127 * 1024 < 2**24: such sums are exact in float32
SIMILARITY = 0.93


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers (as float32, whose products stay exact), scale and error.

    The error is the length of the rest that rounding leaves, and a little more
    for the arithmetic in doubles.
    """
    scale = np.maximum(np.abs(unit).max(axis=1), 1e-300) / 127
    codes = np.rint(unit / scale[:, None])
    error = np.linalg.norm(unit - codes * scale[:, None], axis=1) + 1e-9
    return codes.astype(np.float32), scale, error


def close_pairs(x: np.ndarray, y: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs of two matrices with at least this cosine."""
    x, y = x.astype(float), y.astype(float)
    # Scaling by the largest component first keeps squares in range.
    x, y = x / np.abs(x).max(axis=1, keepdims=True), y / np.abs(y).max(axis=1, keepdims=True)
    nx, ny = np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)
    a, sa, ea = quantise(x / nx[:, None])
    b, sb, eb = quantise(y / ny[:, None])
    # |x.y - a.b| <= |ex| |y| + |a| |eb|, and |a| <= 1 + |ex|.
    slack = ea[:, None] + (1 + ea[:, None]) * eb
    products = np.zeros((len(a), len(b)))
    for k in range(0, a.shape[1], EXACT_DIMENSIONS):
        products += a[:, k:k + EXACT_DIMENSIONS] @ b[:, k:k + EXACT_DIMENSIONS].T
    i, j = np.nonzero(products * (sa[:, None] * sb) + slack >= similarity)
    keep = [np.einsum("nd,nd->n", x[i[k:k + 65536]], y[j[k:k + 65536]])
            / (nx[i[k:k + 65536]] * ny[j[k:k + 65536]]) >= similarity for k in range(0, len(i), 65536)]
    keep = np.concatenate(keep) if keep else np.zeros(0, bool)
    return i[keep], j[keep]


def local_heads(i: np.ndarray, j: np.ndarray, size: int) -> np.ndarray:
    """Smallest index connected to each of ``size`` nodes by the pairs."""
    head = np.arange(size)
    while True:
        low, before = np.minimum(head[i], head[j]), head.copy()
        np.minimum.at(head, i, low)
        np.minimum.at(head, j, low)
        head = head[head]
        if (head == before).all():
            return head


def _tile_links(similarity: float):
    def run(batches):
        for batch in batches:
            for t in batch.to_pylist():
                x, y = (np.array(t[k]["vectors"], float) for k in ("x", "y"))
                same = t["x"]["tile"] == t["y"]["tile"]
                i, j = close_pairs(x, y, similarity)
                nodes, copies = (np.array(t["x"][k] + ([] if same else t["y"][k]), np.int64)
                                 for k in ("nodes", "copies"))
                if same:
                    i, j = i[i < j], j[i < j]
                else:
                    j = j + len(x)
                links = np.bincount(i, copies[j], len(nodes)) + np.bincount(j, copies[i], len(nodes))
                order = np.argsort(nodes, kind="stable")  # heads are the smallest nodes
                place = np.empty_like(order)
                place[order] = np.arange(len(order))
                head = order[local_heads(place[i], place[j], len(nodes))[place]]
                some = links > 0
                yield pa.RecordBatch.from_pydict({
                    "node": pa.array(nodes[some]), "links": pa.array(links[some].astype(np.int64)),
                    "head": pa.array(nodes[head[some]])})

    return run


def group_vectors(vectors: DataFrame, similarity: float = SIMILARITY, tile: int = TILE) -> DataFrame:
    """Links among vectors of equal label with at least this cosine.

    ``vectors`` has vec_id, embedding and label.  Returns one row per input
    row: vec_id, n_links (other rows linked directly), component_id (smallest
    vec_id reachable) and kept (vec_id is component_id).  Rows without label,
    and vectors that are NULL, empty, zero or hold NULL or non-finite
    components, link with nothing; vectors of different lengths never link.
    Exact copies are compared once and counted.
    """
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & ~bad & F.exists("embedding", lambda v: v != 0), F.lit(False))
    rows = cut_lineage(vectors.select("vec_id", "embedding", "label", usable.alias("usable"),
                                      F.monotonically_increasing_id().alias("row")))
    classes = cut_lineage(rows.where("usable").groupBy("label", "embedding").agg(
        F.min("row").alias("node"), F.count("*").alias("copies")))
    size = F.size("embedding").alias("size")
    counts = classes.groupBy("label", size).agg(F.ceil(F.count("*") / tile).alias("tiles"))
    tiles = classes.withColumn("size", size).join(counts, ["label", "size"]).groupBy(
        "label", "size", F.pmod(F.xxhash64("node"), "tiles").alias("tile")).agg(
        F.collect_list(F.struct("node", "copies", "embedding")).alias("rows"))
    tiles = cut_lineage(tiles.select("label", "size", F.struct(
        "tile", F.col("rows.node").alias("nodes"), F.col("rows.copies").alias("copies"),
        F.col("rows.embedding").alias("vectors")).alias("x")))
    pairs = tiles.join(tiles.withColumnRenamed("x", "y"), ["label", "size"]).where("x.tile <= y.tile")
    spread = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = cut_lineage(pairs.select("x", "y").repartition(spread).mapInArrow(
        _tile_links(similarity), "node long, links long, head long"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("node", "head"))
    known = classes.select("label", "embedding", "node", "copies").join(links, "node", "left").join(
        components, "node", "left").select("label", "embedding", "copies", "links",
                                           F.coalesce("component", "node").alias("component"))
    linked = rows.where("usable").join(known, ["label", "embedding"]).select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component")
    linked = cut_lineage(linked)
    first = linked.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                            F.col("vec_id").alias("component_id"))
    return linked.join(first, "component").select("vec_id", "n_links", "component_id").union(alone).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))

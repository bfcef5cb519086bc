"""Near-duplicate documents by weighted minimum hashing of word shingles.

A text is the multiset of its runs of five words.  Signatures come from
Poisson processes over the shingles' weights: a weight is covered by intervals
of doubling length, each with a process of its own that drops points into the
signature's registers, and the earliest point of each register stays.  Two
texts agree in a register as often as their multisets overlap.  Documents that
agree in a whole band of registers are compared exactly, unless bit maps of
their shingles already show that they differ too much.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.arrays import MULTIPLIER, mix, occurrence_items, owners, span_hashes, text_blocks, word_spans
from matchframe.llm.graphs import connected_components, leader_pairs
from matchframe.session import cut_lineage

SHINGLE = 5
BANDS, BAND_ROWS = 24, 5
SIMILARITY = 0.8
BIT_MAP = [f"bits_{k}" for k in range(16)]  # 64 bits each


def shingle_items(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE):
    """Shingles of each text: text index, hash, occurrence number and item.

    A text of fewer words than a shingle has one shingle of all its words; a
    text without words has none.  See :func:`occurrence_items`.
    """
    starts, ends = word_spans(data, offsets)
    codes = np.concatenate((span_hashes(data, starts, ends), np.zeros(size, np.uint64)))
    first = np.searchsorted(owners(starts, offsets), np.arange(len(offsets)))
    words = np.diff(first)
    counts = np.where(words > 0, np.maximum(words - size + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts - first[:-1], counts)
    hashes = np.zeros(len(at), np.uint64)
    for k in range(size):
        hashes = mix(hashes * MULTIPLIER + np.where(at + k < first[1:][text], codes[at + k], np.uint64(0)))
    order, nth, items = occurrence_items(hashes, text)
    return text[order], hashes[order], nth, items


def bag_signatures(text: np.ndarray, hashes: np.ndarray, weights: np.ndarray, texts: int,
                   registers: int = BANDS * BAND_ROWS) -> np.ndarray:
    """Signature of each text from its distinct shingles and their weights.

    A weight w is covered by the intervals (0,1], (1,2], (2,4], (4,8], ... up
    to the one that holds w.  Points of an interval's process come at its
    length's rate, each at some whole level; levels above w do not count.  A
    process stops once its time passes the text's latest register.
    """
    best = np.full(texts * registers, np.inf)
    steps = np.ceil(np.log2(np.maximum(weights, 1))).astype(np.int64) + 1
    at = np.repeat(np.arange(len(text)), steps)
    nth = np.arange(len(at)) - np.repeat(np.cumsum(steps) - steps, steps)
    length = np.where(nth < 2, 1, 1 << np.maximum(nth - 1, 0))
    room = weights[at] - np.where(nth == 0, 0, 1 << np.maximum(nth - 1, 0))  # levels that count
    seed = mix(hashes[at] + nth.astype(np.uint64) * MULTIPLIER)
    owner, time, point = text[at], np.zeros(len(at)), 0
    latest = np.full(texts, np.inf)
    while len(owner):
        point += 1
        draw = mix(seed + np.uint64(point * int(MULTIPLIER) % 2**64))
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) * 2.0 ** -53) / length
        live = time < latest[owner]
        owner, time, length, room, seed, draw = (x[live] for x in (owner, time, length, room, seed, draw))
        place = mix(draw)
        counts = (mix(place) % length.astype(np.uint64)).astype(np.int64) < room
        register = (place % np.uint64(registers)).astype(np.int64)
        np.minimum.at(best, (owner * registers + register)[counts], time[counts])
        latest = best.reshape(texts, registers).max(axis=1)
    return best.reshape(texts, registers)


def band_codes(signatures: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One hash per text and band; equal registers give equal hashes."""
    bits = signatures.view(np.uint64).reshape(len(signatures), bands, -1)
    codes = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), bits.shape[:2])
    for k in range(bits.shape[2]):
        codes = mix(codes * MULTIPLIER + bits[:, :, k])
    return codes.view(np.int64)


def _sums(values: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Sum of 64-bit values per text, wrapping around."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
    ends = np.searchsorted(text, np.arange(texts + 1))
    return (total[ends[1:]] - total[ends[:-1]]).view(np.int64)


def bit_maps(items: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Bit map of each text; each of its items flips one bit.

    Items that two texts share leave no difference, so the differing bits are
    at most as many as the items that only one of them has.
    """
    maps, bits = np.zeros(texts * len(BIT_MAP), np.uint64), items >> np.uint64(20)
    column = (bits >> np.uint64(6)) % np.uint64(len(BIT_MAP))
    np.bitwise_xor.at(maps, text * len(BIT_MAP) + column.astype(np.int64), np.uint64(1) << (bits & np.uint64(63)))
    return maps.view(np.int64).reshape(texts, len(BIT_MAP))


def _sign(batches):
    for batch in batches:
        for first, end, data, offsets in text_blocks(batch.column("text"), 2 << 20):
            text, hashes, nth, items = shingle_items(data, offsets)
            n, new = end - first, np.flatnonzero(nth == 0)
            weights = np.diff(np.append(new, len(nth)))
            codes = band_codes(bag_signatures(text[new], hashes[new], weights, n))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id")[first:end], "text_hash": batch.column("text_hash")[first:end],
                "shingles": pa.array(np.bincount(text, minlength=n), pa.int64()),
                "key_a": pa.array(_sums(items, text, n)), "key_b": pa.array(_sums(mix(items + MULTIPLIER), text, n)),
                "bands": pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32),
                                                  pa.array(codes.reshape(-1)))})


def _items(batches):
    for batch in batches:
        for first, end, data, offsets in text_blocks(batch.column("text"), 2 << 20):
            text, _, _, items = shingle_items(data, offsets)
            n = end - first
            maps = bit_maps(items, text, n)
            yield pa.RecordBatch.from_pydict({
                "node": batch.column("node")[first:end], "key_a": batch.column("key_a")[first:end],
                "found": pa.array(_sums(items, text, n)),
                **{name: pa.array(maps[:, k]) for k, name in enumerate(BIT_MAP)},
                "items": pa.ListArray.from_arrays(np.searchsorted(text, np.arange(n + 1)).astype(np.int32),
                                                  pa.array(items.view(np.int64)))})


def overlapping(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose item sets have this Jaccard similarity at least."""
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("items").alias("x")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("items").alias("y")), "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.where(common >= similarity * (F.size("x") + F.size("y") - common) - 1e-9).select("a", "b")


def may_overlap(similarity: float) -> Column:
    """Whether the bit maps of leader ``l`` and member ``m`` leave room for this Jaccard similarity."""
    differ = sum(F.bit_count(F.col(f"l.{b}").bitwiseXOR(F.col(f"m.{b}"))) for b in BIT_MAP)
    return differ <= (1 - similarity) / (1 + similarity) * (F.col("l.shingles") + F.col("m.shingles")) + 1e-9


def first_leaders(rows: DataFrame, wanted: Column) -> DataFrame:
    """One pair (a < b) per node at most: with the leader of one of its buckets.

    The node of the lowest hash leads a bucket, and of all leaders of a node
    that are ``wanted`` the lowest one counts, so a group meets at one node.
    """
    leader = F.min(F.struct(F.xxhash64("node").alias("rank"), "node", "shingles")).alias("leader")
    heads = rows.groupBy("bucket").agg(leader).select("bucket", "leader.*")
    chosen = heads.alias("l").join(rows.alias("m"), "bucket").where((F.col("l.node") != F.col("m.node")) & wanted).groupBy(
        F.col("m.node").alias("node")).agg(F.min(F.struct("l.rank", "l.node")).alias("leader"))
    return chosen.select(F.least("node", "leader.node").alias("a"), F.greatest("node", "leader.node").alias("b")).distinct()


def near_duplicate_links(nodes: DataFrame, docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame | None:
    """Connected components (node, component) of distinct texts that overlap.

    ``nodes`` has node, doc_id, shingles, key_a and bands.  First each node is
    compared with one leader only, which connects most of a large group by as
    many pairs as it has members.  Then in each round some
    leaders of every bucket are compared with all members that are not yet
    known to belong to them, and leave it.  Their number grows eightfold a
    round, so small buckets are compared in full at once and large groups of
    copies fall together before their pairs are listed.  Texts that share a
    common passage but little else meet in many buckets; their bit maps rule
    them out before pairs are listed.  A bucket is done when all its members
    are connected or compared.
    """
    rows = cut_lineage(nodes.select("node", "shingles", F.explode("bands").alias("bucket")))
    shared = rows.groupBy("bucket").count().where("count > 1").select("bucket")
    rows = cut_lineage(rows.join(shared, "bucket").withColumn("label", F.col("node")))
    wanted = nodes.join(rows.select("node").distinct(), "node", "left_semi").select(
        "node", F.col("doc_id").alias("node_doc"), "key_a")
    docs = docs.select("doc_id", "text")
    texts = docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["node_doc"])).select("node", "key_a", "text")
    maps = "".join(f"{name} long, " for name in BIT_MAP)
    sets = cut_lineage(texts.mapInArrow(_items, f"node long, key_a long, found long, {maps}items array<long>")
                       .where("found = key_a").dropDuplicates(["node"]).select("node", *BIT_MAP, "items"))
    small, large = F.least("l.shingles", "m.shingles"), F.greatest("l.shingles", "m.shingles")
    similar_size = small >= similarity * large - 1e-9

    def unsettled(rows: DataFrame, components: DataFrame) -> DataFrame:
        labelled = rows.drop("label").join(components, "node", "left").withColumn(
            "label", F.coalesce("component", "node")).drop("component")
        mixed = labelled.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where(
            "low < high").select("bucket")
        return cut_lineage(labelled.join(mixed, "bucket", "left_semi"))

    if rows.isEmpty():
        return None
    compared = cut_lineage(first_leaders(rows, similar_size))
    links = cut_lineage(overlapping(compared, sets, similarity))
    components = cut_lineage(connected_components(links))
    rows = cut_lineage(unsettled(rows, components).join(sets.select("node", *BIT_MAP), "node"))
    open_pair = (F.col("l.label") != F.col("m.label")) & similar_size & may_overlap(similarity)
    leaders, turn = 1, 0
    while not rows.isEmpty():
        pairs, rest = leader_pairs(rows, leaders, turn, open_pair)
        found = cut_lineage(overlapping(pairs.join(compared, ["a", "b"], "left_anti"), sets, similarity))
        if not found.isEmpty():
            links = links.union(found)
            components = cut_lineage(connected_components(links))
        rows = unsettled(rest, components)
        leaders, turn = leaders * 8, turn + 1
    return components


def group_documents(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Group documents whose shingles overlap, directly or through others.

    Returns one row per input row: doc_id, group_id (smallest doc_id of the
    group), group_size, kept (true for one row of each group, of the smallest
    doc_id) and text_hash.  Exact copies always share a group, at any number.
    Texts without words, also NULL ones, are copies of each other.  Rows
    without doc_id come last in their group.
    """
    signed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        _sign, "doc_id long, text_hash long, shingles long, key_a long, key_b long, bands array<long>")
    signed = cut_lineage(signed.withColumn("row", F.monotonically_increasing_id()))
    first = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")
    classes = signed.groupBy("key_a", "key_b").agg(F.min(first).alias("first")).select(
        "key_a", "key_b", F.col("first.row").alias("node"))
    classes = cut_lineage(classes)
    nodes = signed.join(classes.select("node"), F.col("row") == F.col("node")).select(
        "node", "doc_id", "shingles", "key_a", "bands")
    components = near_duplicate_links(nodes, docs, similarity)
    rows = signed.drop("bands", "shingles").join(classes, ["key_a", "key_b"])
    if components is not None:
        rows = rows.join(components, "node", "left")
    else:
        rows = rows.withColumn("component", F.lit(None).cast("long"))
    rows = cut_lineage(rows.select("doc_id", "text_hash", "row", F.coalesce("component", "node").alias("group")))
    groups = rows.groupBy("group").agg(F.count("*").alias("group_size"), F.min(first).alias("first"))
    return rows.join(groups, "group").select(
        "doc_id", F.col("first.doc_id").alias("group_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_hash")


def keep_one_per_group(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each group of near-duplicates; columns stay as they are."""
    kept = group_documents(docs, similarity).groupBy("doc_id", "text_hash").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows"))
    kept = cut_lineage(kept.where("kept").select(F.col("doc_id").alias("kept_id"), "text_hash", "rows"))
    chosen = lambda some: docs.join(some, docs["doc_id"].eqNullSafe(some["kept_id"])
                                    & (F.xxhash64(docs["text"]) == some["text_hash"]), "left_semi")
    # Equal rows with the same doc_id cannot be told apart; one of them stays.
    single, repeated = chosen(kept.where("rows = 1")), kept.where("rows > 1")
    if repeated.isEmpty():
        return single
    return single.union(chosen(repeated).dropDuplicates(["doc_id", "text"]))

"""Removal of lines that repeat an earlier line, by an exact similarity join.

A line is the set of its words.  The words are ordered by rarity in the whole
corpus, so two lines of the wanted Jaccard similarity must share a word among
the first few of each.  Length, position of the shared word and a small bit map
of each set rule out most pairs; the rest are compared in full.  Of two similar lines the later one goes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.arrays import MULTIPLIER, mix, owners, span_hashes, text_blocks, word_spans
from matchframe.llm.graphs import leader_pairs
from matchframe.llm.near_duplicates import overlapping
from matchframe.session import cut_lineage

SIMILARITY = 0.8
RARITY_SLOTS = 1 << 20
FILTER_BITS = 1 << 25  # 4 MB; if it fills up, more lines are read again than needed
SMALL_BUCKET = 200
LINE = ("doc_id", "text_hash", "line")
SKETCH = ("bits_a", "bits_b")


def line_sets(data: np.ndarray, offsets: np.ndarray):
    """Distinct words of every line that has a word.

    Returns the text and number of each line, where its words begin (one more
    entry at the end) and the word hashes, ascending within a line.
    """
    starts, ends = word_spans(data, offsets)
    breaks = np.flatnonzero(data == 10)
    text = owners(starts, offsets)
    group, hashes = np.searchsorted(breaks, starts) + text, span_hashes(data, starts, ends)
    order = np.lexsort((hashes, group))
    group, hashes, text, starts = group[order], hashes[order], text[order], starts[order]
    new = np.ones(len(group), bool)
    new[1:] = (group[1:] != group[:-1]) | (hashes[1:] != hashes[:-1])
    group, hashes, text, starts = group[new], hashes[new], text[new], starts[new]
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(group)), bool), group[1:] != group[:-1])))
    number = np.searchsorted(breaks, starts[first]) - np.searchsorted(breaks, offsets[text[first]])
    return text[first], number, np.append(first, len(group)), hashes


def set_keys(first: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit keys of each line; equal word sets have equal keys."""
    keys = []
    for values in (mix(hashes), mix(hashes + MULTIPLIER)):
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
        keys.append((total[first[1:]] - total[first[:-1]]).view(np.int64))
    return keys[0], keys[1]


def set_sketches(first: np.ndarray, hashes: np.ndarray) -> list[np.ndarray]:
    """128 bits per line, as two columns; each word flips one of them.

    Words that two lines share leave no difference, however long the lines are.
    """
    if len(first) < 2:
        return [np.zeros(0, np.int64)] * len(SKETCH)
    bits = hashes >> np.uint64(20)
    one = np.uint64(1) << (bits & np.uint64(63))
    column = (bits >> np.uint64(6)) % np.uint64(len(SKETCH))
    return [np.bitwise_xor.reduceat(np.where(column == k, one, np.uint64(0)), first[:-1]).view(np.int64)
            for k in range(len(SKETCH))]


def word_rarity(docs: DataFrame) -> np.ndarray:
    """In how many lines words occur, over all texts, by a 20-bit hash.

    The table has a fixed size.  Words that share a slot count together,
    which can only make the join slower.
    """
    def count(batches):
        total = np.zeros(RARITY_SLOTS, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(0)):
                hashes = line_sets(data, offsets)[3]
                total += np.bincount((hashes % np.uint64(RARITY_SLOTS)).astype(np.int64), minlength=RARITY_SLOTS)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"slot": pa.array(slots, pa.int64()), "n": pa.array(total[slots], pa.int64())})

    found = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    rarity = np.zeros(RARITY_SLOTS, np.int64)
    rarity[found.column("slot").to_numpy()] = found.column("n").to_numpy()
    return rarity


def prefixes(first: np.ndarray, hashes: np.ndarray, rarity: np.ndarray, similarity: float
             ) -> tuple[np.ndarray, np.ndarray]:
    """The rarest words of each line that a similar line must share one of.

    Lines of so few words that only equal sets are similar have none.  Words
    that no other line has are left out.
    """
    sizes = np.diff(first)
    line = np.repeat(np.arange(len(sizes)), sizes)
    found = rarity[(hashes % np.uint64(len(rarity))).astype(np.int64)]
    order = np.lexsort((hashes, found, line))
    length = sizes - np.ceil(similarity * sizes - 1e-9).astype(np.int64) + 1
    # A partner differs by a word at least: n of n + 1 words in common.
    length[sizes / (sizes + 1) < similarity - 1e-9] = 0
    keep = (np.arange(len(line)) - first[:-1][line] < length[line]) & (found[order] > 1)
    return np.concatenate(([0], np.cumsum(np.bincount(line[keep], minlength=len(sizes))))), hashes[order][keep]


def _read_lines(rarity: np.ndarray, similarity: float):
    def run(batches):
        for batch in batches:
            for begin, end, data, offsets in text_blocks(batch.column("text")):
                text, number, first, hashes = line_sets(data, offsets)
                key_a, key_b = set_keys(first, hashes)
                sketch = set_sketches(first, hashes)
                starts, words = prefixes(first, hashes, rarity, similarity)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id")[begin:end].take(pa.array(text)),
                    "text_hash": batch.column("text_hash")[begin:end].take(pa.array(text)),
                    "line": pa.array(number, pa.int32()), "words": pa.array(np.diff(first), pa.int32()),
                    "key_a": pa.array(key_a), "key_b": pa.array(key_b),
                    **{name: pa.array(bits) for name, bits in zip(SKETCH, sketch, strict=True)},
                    "prefix": pa.ListArray.from_arrays(starts.astype(np.int32), pa.array((words >> np.uint64(32)).astype(np.uint32).view(np.int32)))})

    return run


def _key_filter(keys: DataFrame) -> np.ndarray:
    """Bit set of keys, of a fixed size."""
    bit = F.pmod("key_a", F.lit(FILTER_BITS))
    rows = keys.groupBy(F.floor(bit / 8).alias("byte")).agg(
        F.bit_or(F.expr(f"shiftleft(1, cast(pmod(key_a, {FILTER_BITS}) % 8 as int))")).alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 8, np.uint8)
    table[rows.column("byte").to_numpy()] = rows.column("bits").to_numpy()
    return table


def _word_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Word sets (node, items) of the given lines (node, key_a, key_b), read from the texts."""
    table = _key_filter(nodes)

    def run(batches):
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(0)):
                _, _, first, hashes = line_sets(data, offsets)
                key_a, key_b = set_keys(first, hashes)
                bit = key_a % FILTER_BITS
                some = np.flatnonzero(table[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
                some = some[np.unique(key_a[some], return_index=True)[1]]
                sizes = np.diff(first)[some]
                starts = np.concatenate(([0], np.cumsum(sizes)))
                at = np.arange(starts[-1]) + np.repeat(first[:-1][some] - starts[:-1], sizes)
                yield pa.RecordBatch.from_pydict({
                    "key_a": pa.array(key_a[some]), "key_b": pa.array(key_b[some]),
                    "items": pa.ListArray.from_arrays(starts.astype(np.int32), pa.array(hashes[at].view(np.int64)))})

    sets = docs.select("text").mapInArrow(run, "key_a long, key_b long, items array<long>")
    return cut_lineage(sets.join(nodes, ["key_a", "key_b"]).dropDuplicates(["node"]).select("node", "items"))


def _may_be_similar(similarity: float) -> Column:
    """Length, position and bit map filters on lines that share a prefix word.

    Each word that only one of the lines has flips one bit, so the
    differing bits are a lower bound on such words.
    """
    small, large = F.least("l.words", "m.words"), F.greatest("l.words", "m.words")
    rest = F.least(F.col("l.words") - F.col("l.place"), F.col("m.words") - F.col("m.place"))
    needed = similarity / (1 + similarity) * (F.col("l.words") + F.col("m.words"))
    differ = sum(F.bit_count(F.col(f"l.{b}").bitwiseXOR(F.col(f"m.{b}"))) for b in SKETCH)
    return ((small >= similarity * large - 1e-9) & (rest + F.least("l.place", "m.place") >= needed - 1e-9)
            & (differ <= F.col("l.words") + F.col("m.words") - 2 * needed + 1e-9))


def small_bucket_pairs(rows: DataFrame, wanted: Column, most: int = SMALL_BUCKET) -> tuple[DataFrame, DataFrame]:
    """All wanted pairs of buckets of up to ``most`` rows, and the rows of larger ones.

    The wide rows are shuffled once, by bucket; large buckets are found from
    their counts before that.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large = cut_lineage(rows.groupBy("bucket").count().where(F.col("count") > most).select("bucket"))
    small = rows.join(large, "bucket", "left_anti").repartition(tasks, "bucket")
    pairs = small.alias("l").join(small.alias("m"), "bucket").where((F.col("l.node") < F.col("m.node")) & wanted)
    return (pairs.select(F.col("l.node").alias("a"), F.col("m.node").alias("b")).distinct(),
            rows.join(large, "bucket", "left_semi"))


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Lines that are similar to an earlier line: doc_id, text_hash, line.

    Lines count from 0 within a text and are ordered by doc_id (NULL last),
    text hash and number.  Lines without words never match.  Equal rows with
    the same doc_id are one document.

    Equal word sets are settled by grouping.  The others meet in buckets, one
    per word.  Small buckets are compared in full; in large ones each round
    lets some lines meet all others, and a bucket is done when its lines are
    out or compared.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    lines = cut_lineage(texts.mapInArrow(
        _read_lines(word_rarity(docs), similarity),
        "doc_id long, text_hash long, line int, words int, key_a long, key_b long, "
        + "".join(f"{name} long, " for name in SKETCH) + "prefix array<int>"))
    order = F.struct(F.col("doc_id").isNull().alias("last"), *LINE)
    # The first line of each class comes with its words, so wide rows are shuffled once.
    classes = cut_lineage(lines.groupBy("key_a", "key_b").agg(
        F.min(F.struct(order.alias("at"), "words", *SKETCH, "prefix")).alias("first"), F.count("*").alias("copies")).select(
        "key_a", "key_b", "first.*", "copies", F.monotonically_increasing_id().alias("node")))

    def mark(some: DataFrame, out: DataFrame) -> DataFrame:
        return some.join(out.withColumn("is_out", F.lit(True)), "node", "left").withColumn(
            "is_out", F.coalesce("is_out", F.lit(False)))

    def later_of(pairs: DataFrame) -> DataFrame:
        pairs = cut_lineage(pairs)
        asked = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        asked = cut_lineage(classes.join(asked, "node").select("node", "key_a", "key_b", "at"))
        at = lambda name: asked.select(F.col("node").alias(name), F.col("at").alias(f"{name}_at"))
        return overlapping(pairs, _word_sets(docs, asked.drop("at")), similarity).join(at("a"), "a").join(at("b"), "b").select(
            F.when(F.col("a_at") > F.col("b_at"), F.col("a")).otherwise(F.col("b")).alias("node"))

    near = _may_be_similar(similarity)
    pairs, rows = small_bucket_pairs(classes.select(
        "node", F.col("at.doc_id").alias("doc"), "words", *SKETCH, F.posexplode("prefix").alias("place", "bucket")), near)
    # A pair is open while its later line is not out.  Within a document, or
    # without doc_id, either may be the later one.
    m_later, l_later = F.col("l.doc") < F.col("m.doc"), F.col("m.doc") < F.col("l.doc")
    wanted = near & ~F.when(m_later, F.col("m.is_out")).when(l_later, F.col("l.is_out")).otherwise(
        F.col("l.is_out") & F.col("m.is_out"))
    out, leaders, turn = None, 1, 1
    while True:
        rows, found = cut_lineage(rows), later_of(pairs)
        out = cut_lineage((found.union(out) if out else found).distinct())
        # A bucket of one line, or whose lines are all out, holds no open pair.
        rows = mark(rows.drop("is_out"), out)
        live = rows.groupBy("bucket").agg(F.count("*").alias("all"), F.count_if("is_out").alias("out")).where(
            "all > 1 and out < all").select("bucket")
        rows = cut_lineage(rows.join(live, "bucket", "left_semi"))
        if rows.isEmpty():
            break
        pairs, rows = leader_pairs(rows, leaders, turn, wanted)
        leaders, turn = leaders * 8, turn + 1
    losing = mark(classes.select("key_a", "key_b", "node", "at", "copies"), out).where("is_out or copies > 1")
    return lines.select(*LINE, "key_a", "key_b").join(losing, ["key_a", "key_b"]).where(
        F.col("is_out") | (F.struct(F.col("doc_id").isNull().alias("last"), *LINE) > F.col("at"))).select(*LINE)


def removed_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Which lines of each document repeat an earlier line.

    One row per input row: doc_id, n_lines (all, also blank ones), n_removed
    and removed (their numbers, ascending).
    """
    found = repeated_lines(docs, similarity).distinct().groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.collect_list("line")).alias("removed")).withColumnRenamed("doc_id", "d")
    sizes = docs.select("doc_id", F.xxhash64("text").alias("h"), F.coalesce(
        F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    return sizes.join(found, sizes["doc_id"].eqNullSafe(found["d"]) & (F.col("h") == F.col("text_hash")), "left").select(
        "doc_id", "n_lines", F.greatest(F.size("removed"), F.lit(0)).alias("n_removed"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))


def remove_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without lines that repeat an earlier one.

    Every document stays, if need be with an empty text.  Other columns are
    unchanged, but ``n_chars``, if there, follows the text.
    """
    lost = F.map_from_entries(F.transform(F.array_distinct("found.removed"), lambda x: F.struct(x, F.lit(True))))
    found = repeated_lines(docs, similarity).distinct().groupBy("doc_id", "text_hash").agg(
        F.collect_list("line").alias("removed")).alias("found")
    both = docs.alias("docs").join(found, F.col("docs.doc_id").eqNullSafe(F.col("found.doc_id"))
                                   & (F.xxhash64("docs.text") == F.col("found.text_hash")), "left")
    kept = F.array_join(F.filter(F.split("docs.text", "\n"), lambda _, k: ~F.map_contains_key(lost, k)), "\n")
    text = F.when(F.col("found.removed").isNull(), F.col("docs.text")).otherwise(kept)
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return both.select(*(changed.get(c, F.col(f"docs.`{c}`")).alias(c) for c in docs.columns))

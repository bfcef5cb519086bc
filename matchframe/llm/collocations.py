"""Word groups that stand together more often than apart, per language.

Counts phrases of two to four words in three passes over the texts.  Each pass
only counts what the last one left possible, since no phrase is more frequent
than its parts.  A pair is a left and a right unit: word and word, then a
frequent pair and a word, then two frequent pairs.  The most frequent units
have ranks, and pairs of ranks are cells of a square table that is cut into
tiles.  Well-filled tiles are counted by direct address, the others and all
units without a rank as sorted coordinates.  Spark adds up the blocks' counts.

Words are compared by 64-bit hashes of language and word.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.llm import arrays
from matchframe.session import cut_lineage

RANKED = 2048  # units with a rank; the rest has no limit
TILE = 512
DENSE_FROM = 1 / 8  # filled share of a tile from which it is counted by direct address
FILTER_BITS = 1 << 26
BLOCK_BYTES = 2 << 20
LONGEST = 4
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAK = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\n\x0b\x0c\r"])
_GAP = _BREAK | np.isin(np.arange(256), [32, 9])


@dataclass
class Units:
    """Frequent words or pairs: the words of each rank, and a bit map that every frequent unit passes.

    The bit map has a fixed size.  A unit that it lets through wrongly is only
    counted in vain.
    """

    words: np.ndarray  # a row per rank
    bits: np.ndarray

    def __post_init__(self):
        keys = self.words[:, 0] if self.words.shape[1] == 1 else pair_key(*self.words.T)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def frequent(self, keys: np.ndarray) -> np.ndarray:
        bit = keys & np.uint64(FILTER_BITS - 1)
        return (self.bits[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        """Rank of each unit, -1 if it has none."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], -1)


def pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return arrays.mix(left * arrays.MULTIPLIER + right)


def word_blocks(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Words of a batch of texts and languages, block by block.

    Yields the word hashes, the piece of text that each word is in, its row,
    the lower-cased bytes and the words' first and end bytes.
    """
    langs = batch.column("lang").dictionary_encode()
    codes = np.array([zlib.crc32(x.encode()) * 0x9E3779B97F4A7C15 % 2**64 for x in langs.dictionary.to_pylist()], np.uint64)
    codes = codes[langs.indices.to_numpy(zero_copy_only=False)]
    for first, end, data, offsets in arrays.text_blocks(batch.column("text"), BLOCK_BYTES):
        data = _LOWER[data]
        starts, ends = arrays.runs(~_GAP[data], offsets[:-1])
        owner = arrays.owners(starts, offsets)
        breaks = np.flatnonzero(_BREAK[data])
        piece = np.searchsorted(breaks, starts) + owner
        words = arrays.mix(arrays.span_hashes(data, starts, ends) ^ codes[first + owner])
        yield words, piece, first + owner, data, starts, ends


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words, _, rows, data, starts, ends in word_blocks(batch):
            if not len(words):
                continue
            keys, at, counts = np.unique(words, return_index=True, return_counts=True)
            offsets = np.concatenate(([0], np.cumsum(ends - starts)))
            spelled = pa.LargeStringArray.from_buffers(
                len(words), pa.py_buffer(offsets), pa.py_buffer(data[~_GAP[data]]))
            yield pa.record_batch([pa.array(keys.view(np.int64)), batch.column("lang").take(pa.array(rows[at])),
                                   spelled.take(pa.array(at)).cast(pa.string()), pa.array(counts)],
                                  ["w1", "lang", "word", "n"])


def count_cells(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each pair of ranks occurs: left rank, right rank, count."""
    side = RANKED // TILE
    tiles = left // TILE * side + right // TILE
    cells = (left % TILE * TILE + right % TILE)[np.argsort(tiles, kind="stable")]
    ends = np.cumsum(np.bincount(tiles, minlength=side ** 2))
    found = []
    for tile, end in enumerate(ends):
        here = cells[ends[tile - 1] if tile else 0:end]
        if len(here) >= DENSE_FROM * TILE ** 2:
            table = np.bincount(here, minlength=TILE ** 2)
            at = np.flatnonzero(table)
            counts = table[at]
        else:
            at, counts = np.unique(here, return_counts=True)
        found.append((tile // side * TILE + at // TILE, tile % side * TILE + at % TILE, counts))
    return tuple(np.concatenate(x) for x in zip(*found))


def _count_pairs(words: np.ndarray, at: np.ndarray, length: int, left: np.ndarray, right: np.ndarray,
                 lefts: Units, rights: Units) -> pa.RecordBatch:
    """Count the phrases of ``length`` words at ``at``, each made of a left and a right unit."""
    left_rank, right_rank = lefts.ranks(left), rights.ranks(right)
    ranked = (left_rank >= 0) & (right_rank >= 0)
    rows, columns, cell_counts = count_cells(left_rank[ranked], right_rank[ranked])
    _, first, counts = np.unique(pair_key(left[~ranked], right[~ranked]), return_index=True, return_counts=True)
    start = at[~ranked][first]
    phrases = np.zeros((LONGEST, len(rows) + len(start)), np.uint64)
    phrases[:length] = np.concatenate((np.hstack((lefts.words[rows], rights.words[columns])).T,
                                       np.stack([words[start + k] for k in range(length)])), axis=1)
    return pa.record_batch([*[pa.array(w.view(np.int64)) for w in phrases],
                            pa.array(np.concatenate((cell_counts, counts)))], [*WORDS, "n"])


def _phrase_counter(words: Units, pairs: Units | None = None):
    """Task that counts pairs of frequent words; given frequent pairs, phrases of three and four words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w, piece, *_ in word_blocks(batch):
                if len(w) < 2:
                    continue
                known = words.frequent(w)
                together = known[:-1] & known[1:] & (piece[:-1] == piece[1:])
                if pairs is None:
                    at = np.flatnonzero(together)
                    yield _count_pairs(w, at, 2, w[at], w[at + 1], words, words)
                    continue
                double = pair_key(w[:-1], w[1:])
                together &= pairs.frequent(double)
                at = np.flatnonzero(together[:-1] & together[1:])
                yield _count_pairs(w, at, 3, double[at], w[at + 2], pairs, words)
                at = at[:-1][np.diff(at) == 1]
                yield _count_pairs(w, at, 4, double[at], double[at + 2], pairs, pairs)
    return count


def _filter_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [column.to_numpy().view(np.uint64) for column in batch.columns]
        bit = np.unique((words[0] if len(words) == 1 else pair_key(*words)) & np.uint64(FILTER_BITS - 1))
        slot, first = np.unique(bit >> np.uint64(6), return_index=True)
        if len(bit):
            bits = np.bitwise_or.reduceat(np.uint64(1) << (bit & np.uint64(63)), first)
            yield pa.record_batch([pa.array(slot.view(np.int64)), pa.array(bits.view(np.int64))], ["slot", "bits"])


def _units(counts: DataFrame, names: list[str]) -> Units:
    """What the next pass needs to know of the frequent words or pairs; its size doesn't grow with them."""
    top = counts.orderBy(F.desc("n"), *names).limit(RANKED).select(*names).toPandas()
    slots = counts.select(*names).mapInArrow(_filter_bits, "slot long, bits long").groupBy("slot").agg(
        F.bit_or("bits").alias("bits")).toPandas()
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    bits[slots["slot"].to_numpy()] = slots["bits"].to_numpy().astype(np.int64).view(np.uint64)
    return Units(np.ascontiguousarray(top.to_numpy().astype(np.int64)).view(np.uint64), bits)


def count_phrases(docs: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame]:
    """All words with their counts, and the phrases of one to four words found ``min_count`` times or more.

    The first table has ``w1`` (the word's hash), ``lang``, ``word`` and ``n``; the second ``words``
    (an array of hashes) and ``n``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    spelled = cut_lineage(texts.mapInArrow(_count_words, "w1 long, lang string, word string, n long")
                          .groupBy("w1", "lang", "word").agg(F.sum("n").alias("n")))
    schema = ", ".join(f"{w} long" for w in [*WORDS, "n"])
    total = lambda counts: cut_lineage(counts.groupBy(*WORDS).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))
    singles = spelled.where(F.col("n") >= min_count).select("w1", "n")
    words = _units(singles, WORDS[:1])
    pairs = total(texts.mapInArrow(_phrase_counter(words), schema))
    longer = total(texts.mapInArrow(_phrase_counter(words, _units(pairs, WORDS[:2])), schema))
    phrase = F.filter(F.array(*WORDS), lambda w: w != 0)
    return spelled, singles.select(F.array("w1").alias("words"), "n").unionByName(
        pairs.unionByName(longer).select(phrase.alias("words"), "n"))


def score_cuts(phrases: DataFrame) -> DataFrame:
    """Lowest score over all cuts of each phrase of two words or more.

    ``a`` counts the phrase, ``l`` and ``r`` the parts left and right of the cut; the score is
    ``2000000 * a / (l + r)``, rounded down.  Of equal scores, the cut after fewer words counts.
    """
    part = lambda name: phrases.select(F.col("words").alias(f"{name}_words"), F.col("n").alias(name))
    cuts = phrases.where(F.size("words") > 1).select(
        "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.join(part("l"), F.slice("words", F.lit(1), F.col("k")) == F.col("l_words")).join(
        part("r"), F.slice("words", F.col("k") + 1, F.lit(LONGEST)) == F.col("r_words"))
    score = F.expr("cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0)) div (l + r)")
    return cuts.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select(
        "words", "a", "cut.l", "cut.r", "cut.score")


def drop_parts(scored: DataFrame, share: int = 80) -> DataFrame:
    """Leave out phrases that stand inside a longer one in ``share`` percent of cases or more."""
    size = F.size("words")
    spans = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda i: F.slice("words", i, n))))
    inside = scored.where(size > 2).select(F.explode(spans).alias("words"), "a").groupBy("words").agg(
        F.max("a").alias("longer"))
    return scored.join(inside, "words", "left").where(
        F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True))).drop("longer")


def _first(rows: DataFrame, within: list[str | Column], order: list[Column], count: int) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*within).orderBy(*order))).where(
        F.col("rank") <= count)


def find_collocations(docs: DataFrame, min_count: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words per language by how strongly their parts attract each other.

    Texts are lower-cased (A to Z) and cut at ``.,;:!?`` and line ends; no phrase crosses a cut.
    Words are runs without space or tab.  Returns ``lang`` (``und`` for NULL), ``rank``, ``phrase``,
    ``a``, ``l``, ``r`` and ``score`` as in :func:`score_cuts`, and ``n``, the language's number of
    words.  Ties go by ``a``, then by the phrase's bytes.  NULL and empty texts have no words; a
    repeated row counts again.  Without frequent phrases the result is empty.
    """
    spelled, phrases = count_phrases(docs, min_count)
    found = drop_parts(cut_lineage(score_cuts(phrases)))
    named = found.select("*", F.posexplode("words").alias("i", "w1")).join(
        spelled.where(F.col("n") >= min_count).select("w1", "lang", "word"), "w1")
    named = named.groupBy("words", "lang", "a", "l", "r", "score").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("i", "word"))), lambda x: x.word), " ").alias("phrase"))
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    # Ranking shares first keeps a language's phrases out of one task.
    best = _first(_first(named, ["lang", F.hash("phrase") % 64], order, top), ["lang"], order, top)
    sizes = spelled.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

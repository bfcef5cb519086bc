"""Toxicity of documents from a small recurrent network over word windows.

A text is read in overlapping windows of words.  Each word enters as a learned
vector of the word, plus those of its beginnings, plus the mean of learned
vectors of its letter groups, so unseen forms and spellings still count.  A gated recurrent unit reads the window both
ways, attention pools its states, and the most toxic window decides.

The network is trained with numpy on the driver, from a bounded sample of
labelled rows; scoring runs on all whole texts inside Spark tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.llm.arrays import mix, owners, runs, span_hashes, text_blocks

WINDOW, STRIDE = 16, 8
HIDDEN, INPUT = 8, 8
WORD_ROWS, GROUP_ROWS = 1 << 14, 1 << 12
SAMPLE_ROWS, SAMPLE_CHARS = 5000, 20_000
BEGINNINGS = (4, 6)  # bytes; inflected forms of a word share them
DECAY = {"word": 0.3, "group": 0.3}  # keeps chance words of few texts small
BATCH_WINDOWS = 1 << 12


@dataclass
class Words:
    """Distinct words of a block of texts, and where they stand."""

    word_row: np.ndarray  # per distinct word: rows of it and its beginnings in the word table
    group_row: np.ndarray  # letter groups of all distinct words, in turn
    group_start: np.ndarray
    distinct: np.ndarray  # per word of the texts: its distinct word
    first: np.ndarray  # per text: its first word; one more entry at the end


def beginnings(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Hashes of the first bytes of each word, for every length in BEGINNINGS."""
    found = []
    for length in BEGINNINGS:
        code = np.zeros(len(starts), np.uint64)
        for k in range(length):
            inside = k < sizes
            code[inside] |= data[starts[inside] + k].astype(np.uint64) << np.uint64(8 * k)
        found.append(mix(code))
    return found


def read_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words are runs of letters (any non-ASCII counts), in lower case."""
    lower = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    starts, ends = runs(((lower >= 97) & (lower <= 122)) | (lower >= 128), offsets)
    hashes = span_hashes(lower, starts, ends)
    codes, where, distinct = np.unique(hashes, return_index=True, return_inverse=True)
    first = np.searchsorted(owners(starts, offsets), np.arange(len(offsets)))
    sizes = ends[where] - starts[where]
    group_start = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) - np.repeat(group_start - starts[where], sizes)
    end = np.repeat(ends[where], sizes)
    padded = np.concatenate((lower, np.zeros(2, np.uint8))).astype(np.uint64)
    groups = padded[at] | np.where(at + 1 < end, padded[at + 1], 0).astype(np.uint64) << np.uint64(8) \
        | np.where(at + 2 < end, padded[at + 2], 0).astype(np.uint64) << np.uint64(16)
    return Words((np.stack([codes, *beginnings(lower, starts[where], sizes)], axis=1) % np.uint64(WORD_ROWS)).astype(np.int64),
                 (mix(groups) % np.uint64(GROUP_ROWS)).astype(np.int64), group_start, distinct, first)


def only(words: Words, wanted: np.ndarray) -> Words:
    """The given distinct words, without places."""
    sizes = np.diff(np.append(words.group_start, len(words.group_row)))[wanted]
    start = np.cumsum(sizes) - sizes
    groups = words.group_row[np.arange(sizes.sum()) + np.repeat(words.group_start[wanted] - start, sizes)]
    return Words(words.word_row[wanted], groups, start, words.distinct[:0], words.first[:0])


def all_windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window, and its text.  A text has one at least."""
    counts = np.diff(words.first)
    n = np.maximum(1, -(-(counts - WINDOW) // STRIDE) + 1)
    text = np.repeat(np.arange(len(counts)), n)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    return words.first[text] + nth * STRIDE, text


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Bidirectional gated recurrent unit with attention pooling."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale=0.3: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.weights = {
            "word": draw(WORD_ROWS, INPUT, scale=0.1), "group": draw(GROUP_ROWS, INPUT, scale=0.1),
            "in0": draw(INPUT, 3 * HIDDEN), "in1": draw(INPUT, 3 * HIDDEN),
            "bias0": np.zeros(3 * HIDDEN, np.float32), "bias1": np.zeros(3 * HIDDEN, np.float32),
            "state0": draw(HIDDEN, 3 * HIDDEN), "state1": draw(HIDDEN, 3 * HIDDEN),
            "attention": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "out_bias": np.zeros(1, np.float32)}
        self.scale = np.array([1.0, 0.0])  # slope and shift of a text's log odds

    def inputs(self, words: Words) -> np.ndarray:
        """Input vector of each distinct word."""
        if not len(words.word_row):
            return np.zeros((0, INPUT), np.float32)
        sizes = np.diff(np.append(words.group_start, len(words.group_row)))
        groups = np.add.reduceat(self.weights["group"][words.group_row], words.group_start)
        return self.weights["word"][words.word_row].sum(axis=1) + groups / sizes[:, None].astype(np.float32)

    def _read(self, projected: np.ndarray, valid: np.ndarray, way: int, keep: bool):
        """States after each word; words are read backwards if ``way`` is 1."""
        h = np.zeros((len(projected), HIDDEN), projected.dtype)
        states = np.empty((len(projected), WINDOW, HIDDEN), projected.dtype)
        memory = []
        for t in range(WINDOW)[::-1 if way else 1]:
            x, s = projected[:, t], h @ self.weights[f"state{way}"]
            gates = sigmoid(x[:, :2 * HIDDEN] + s[:, :2 * HIDDEN])
            z, r = gates[:, :HIDDEN] * valid[:, t, None], gates[:, HIDDEN:]
            c = np.tanh(x[:, 2 * HIDDEN:] + r * s[:, 2 * HIDDEN:])
            if keep:
                memory.append((t, h, gates[:, :HIDDEN], r, c, s[:, 2 * HIDDEN:]))
            h = h + z * (c - h)
            states[:, t] = h
        return states, memory

    def forward(self, rows: np.ndarray, valid: np.ndarray, inputs: np.ndarray, keep: bool = False):
        """Log odds of windows; ``rows`` (windows by words) index ``inputs``."""
        w = self.weights
        read = []
        for way in (0, 1):
            table = inputs @ w[f"in{way}"] + w[f"bias{way}"]
            read.append(self._read(table[rows], valid, way, keep))
        states = np.concatenate([read[0][0], read[1][0]], axis=2)
        focus = np.where(valid, states @ w["attention"], -30)
        focus = np.exp(focus - focus.max(axis=1, keepdims=True)) * valid
        focus /= np.maximum(focus.sum(axis=1, keepdims=True), 1e-9)
        pooled = (focus[:, None] @ states)[:, 0]
        odds = pooled @ w["out"] + w["out_bias"][0]
        return (odds, read, states, focus, pooled) if keep else odds

    def gradients(self, words: Words, windows: np.ndarray, ends: np.ndarray, labels: np.ndarray,
                  importance: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over windows and its gradient for every weight."""
        w, grad = self.weights, {}
        rows, valid = window_rows(words, windows, ends)
        wanted, rows = np.unique(rows, return_inverse=True)
        rows, words = rows.reshape(valid.shape), only(words, wanted)
        inputs = self.inputs(words)
        odds, read, states, focus, pooled = self.forward(rows, valid, inputs, keep=True)
        p = sigmoid(odds)
        loss = float(np.sum(importance * (np.logaddexp(0, odds) - labels * odds)) / len(labels))
        d_odds = importance * (p - labels) / len(labels)
        grad["out"], grad["out_bias"] = d_odds @ pooled, d_odds.sum(keepdims=True)
        d_pooled = d_odds[:, None] * w["out"]
        d_focus = (states @ d_pooled[:, :, None])[:, :, 0]
        d_focus = focus * (d_focus - (focus * d_focus).sum(axis=1, keepdims=True))
        grad["attention"] = np.einsum("bt,bth->h", d_focus, states)
        d_states = focus[:, :, None] * d_pooled[:, None] + d_focus[:, :, None] * w["attention"]
        d_inputs = np.zeros_like(inputs)
        for way in (0, 1):
            d_h, grad[f"state{way}"] = 0.0, np.zeros_like(w[f"state{way}"])
            d_table = np.zeros((len(inputs), 3 * HIDDEN), inputs.dtype)
            for t, h, z, r, c, s in reversed(read[way][1]):
                d_h = d_h + d_states[:, t, way * HIDDEN:(way + 1) * HIDDEN]
                live = valid[:, t, None]
                d_c = d_h * z * live * (1 - c * c)
                d_z = d_h * (c - h) * live * z * (1 - z)
                d_r = d_c * s * r * (1 - r)
                np.add.at(d_table, rows[:, t], np.concatenate([d_z, d_r, d_c], axis=1))
                d_s = np.concatenate([d_z, d_r, d_c * r], axis=1)
                grad[f"state{way}"] += h.T @ d_s
                d_h = d_h * (1 - z * live) + d_s @ w[f"state{way}"].T
            grad[f"in{way}"], grad[f"bias{way}"] = inputs.T @ d_table, d_table.sum(axis=0)
            d_inputs += d_table @ w[f"in{way}"].T
        grad["word"], grad["group"] = np.zeros_like(w["word"]), np.zeros_like(w["group"])
        np.add.at(grad["word"], words.word_row, d_inputs[:, None])
        sizes = np.diff(np.append(words.group_start, len(words.group_row)))
        np.add.at(grad["group"], words.group_row, np.repeat(d_inputs / sizes[:, None], sizes, axis=0))
        return loss, grad

    def window_odds(self, words: Words, windows: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Log odds of all given windows, in batches."""
        inputs, ends = self.inputs(words), words.first[1:][text]
        if not len(inputs):
            inputs = np.zeros((1, INPUT), np.float32)
        out = [np.zeros(0, np.float32)]
        for k in range(0, len(windows), BATCH_WINDOWS):
            part = slice(k, k + BATCH_WINDOWS)
            out.append(self.forward(*window_rows(words, windows[part], ends[part]), inputs))
        return np.concatenate(out)

    def text_odds(self, words: Words) -> np.ndarray:
        """Highest log odds among each text's windows."""
        windows, text = all_windows(words)
        odds = self.window_odds(words, windows, text)
        return np.maximum.reduceat(odds, np.searchsorted(text, np.arange(len(words.first) - 1)))

    def score(self, column: pa.Array) -> np.ndarray:
        """Score of each text, from 0 to 1."""
        found = [self.text_odds(read_words(data, offsets)) for _, _, data, offsets in text_blocks(column)]
        odds = np.concatenate([np.zeros(0), *found])
        return sigmoid(self.scale[0] * odds + self.scale[1])


def window_rows(words: Words, windows: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word at each place of each window, and which places exist."""
    at = windows[:, None] + np.arange(WINDOW)
    valid = at < ends[:, None]
    if not len(words.distinct):
        return np.zeros_like(at), valid
    return words.distinct[np.minimum(at, len(words.distinct) - 1)], valid


def _telling_words(words: Words, labels: np.ndarray) -> np.ndarray:
    """How much more often each distinct word is in texts with label 1."""
    text = np.repeat(np.arange(len(labels)), np.diff(words.first))
    pairs = np.unique(text * len(words.word_row) + words.distinct)
    text, word = pairs // max(len(words.word_row), 1), pairs % max(len(words.word_row), 1)
    toxic = np.bincount(word, labels[text], len(words.word_row))
    clean = np.bincount(word, 1 - labels[text], len(words.word_row)) * labels.sum() / max(1, (1 - labels).sum())
    return (toxic - clean) / np.sqrt(toxic + clean + 3)


def _calibrate(odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Slope and shift that turn the odds of texts into probabilities.

    Newton steps of bounded length; a weak pull to slope 1 and shift 0 keeps
    the answer finite when the odds part the labels without error.
    """
    x, start = np.stack([odds, np.ones_like(odds)], axis=1), np.array([1.0, 0.0])
    t = start
    for _ in range(50):
        p = sigmoid(x @ t)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), x.T @ (labels - p) + start - t)
        t = t + step * min(1.0, 0.5 / max(1e-9, np.abs(step).max()))
    return np.array([max(t[0], 0.05), t[1]])


def train(texts: pa.Array, labels: np.ndarray, rounds: int = 3, epochs: int = 3, seed: int = 0) -> Network:
    """Fit the network to texts of which only some window need be toxic.

    Starts from the windows with the most telling words; later rounds take
    the windows that the network itself finds most toxic, from texts of both
    labels, and random windows of clean texts.  A fifth of the texts is set
    aside to turn odds into probabilities.  Without both labels the untrained
    network is returned with neutral odds.
    """
    network, rng = Network(seed), np.random.default_rng(seed)
    labels = labels.astype(np.float32)
    if not len(labels) or labels.min() == labels.max():
        network.weights["out"][:] = 0
        return network
    (_, _, data, offsets), = text_blocks(texts, 1 << 40)
    words = read_words(data, offsets)
    windows, text = all_windows(words)
    ends = words.first[1:][text]
    aside = rng.random(len(labels)) < 0.2
    if len(np.unique(labels[aside])) < 2 or len(np.unique(labels[~aside])) < 2:
        aside[:] = False
    known = np.where(aside, 0, labels)
    telling = np.append(_telling_words(words, known), -9.0)
    rows, valid = window_rows(words, windows, ends)
    odds = telling[np.where(valid, rows, -1)].max(axis=1)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.weights.items()}
    step = 0
    for _ in range(rounds):
        order = np.lexsort((-odds, text))
        nth = np.arange(len(order)) - np.searchsorted(text[order], text[order])
        top = order[(nth < np.where(labels[text[order]] == 1, 1, 3)) & ~aside[text[order]]]
        clean = np.flatnonzero((labels[text] == 0) & ~aside[text])
        random = rng.choice(clean, min(2000, len(clean)), replace=False)
        chosen = np.concatenate([top, random])
        share = labels[text[chosen]].mean()
        for _ in range(epochs):
            for part in np.array_split(rng.permutation(chosen), max(1, len(chosen) // 256)):
                y = labels[text[part]]
                _, grad = network.gradients(words, windows[part], ends[part], y,
                                            np.where(y == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32))
                step += 1
                for name, g in grad.items():
                    m, v = moments[name]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    rate = 0.01 * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
                    network.weights[name] *= np.float32(1 - rate * DECAY.get(name, 0.0))
                    network.weights[name] -= (rate * m / (np.sqrt(v) + 1e-7)).astype(np.float32)
        odds = network.window_odds(words, windows, text)
    judged = aside if aside.any() else ~aside
    network.scale = _calibrate(network.text_odds(words).astype(float)[judged], labels[judged])
    return network


def held_out(doc_id="doc_id"):
    """Rows that training never sees: every fifth by the checksum of doc_id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS,
                    max_chars: int = SAMPLE_CHARS) -> tuple[pa.Array, np.ndarray]:
    """Texts and labels of at most ``rows`` labelled documents.

    They are the first by a hash of doc_id, so both labels keep their shares.
    Texts of over ``max_chars`` characters and held-out rows are not used.
    The chosen ids are few enough to broadcast, so no text is shuffled.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()).groupBy("doc_id").agg(
        F.max("toxic").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    usable = docs.select("doc_id", "text").where(F.length("text").between(1, max_chars))
    # A doc_id may be on several rows; the last limit keeps the bound.
    sample = usable.join(F.broadcast(known), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(
        rows).select("text", "label").toArrow()
    text = pa.chunked_array(sample.column("text").chunks, pa.string()).combine_chunks()
    return text, sample.column("label").to_numpy().astype(np.float32)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every whole text: doc_id, held_out, score and predicted.

    ``labels`` (doc_id, toxic) is used for training only.  NULL and empty
    texts get the score of a window without words.  One row per input row.
    """
    network = train(*training_sample(docs, labels))

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(network.score(batch.column(2)), pa.float64())],
                names=["doc_id", "held_out", "score"])

    return docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(
        run, "doc_id long, held_out boolean, score double").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The documents with a score below ``limit``; columns stay as they are."""
    network = train(*training_sample(docs, labels))

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(network.score(batch.column("text")) < limit))

    return docs.mapInArrow(run, docs.schema)

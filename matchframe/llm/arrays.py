"""Words and hashes of whole text columns, computed on Arrow buffers with numpy.

A word is a run of characters other than the space and the ASCII controls
U+0009 to U+000D.  All functions take the UTF-8 bytes of many texts at once,
so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
HASH_BLOCK = 1 << 17  # bytes
_STEP = 0xD6E8FEB86659FD93
_STEP_BACK = pow(_STEP, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal inputs stay equal."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_blocks(column: pa.Array, block_bytes: int = 1 << 20
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``block_bytes``.

    Yields first row, end row, the UTF-8 bytes and the row offsets in them.
    A longer text forms a block of its own; NULL counts as empty.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    rows = len(column)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + rows + 1] \
        if rows else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        end = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        end = min(rows, max(end, first + 1))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def word_spans(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end byte of each word; no word runs across a break."""
    return runs(~((data == 32) | ((data >= 9) & (data <= 13))), breaks)


def runs(inside: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end position of each run of True; a break ends a run."""
    data = inside
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = np.zeros(len(data) + 1, bool)
    cut[breaks] = True
    before = np.concatenate(([False], inside[:-1])) & ~cut[:-1]
    after = np.concatenate((inside[1:], [False])) & ~cut[1:]
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def _powers(step: int, count: int) -> np.ndarray:
    powers = np.full(count, step, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, out=powers)


_POWERS, _BACK = _powers(_STEP, HASH_BLOCK + 1), _powers(_STEP_BACK, HASH_BLOCK + 1)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span; equal spans hash alike anywhere.

    Spans ascend and don't overlap.  They are hashed in pieces, so a very long
    text needs no more memory than a short one.
    """
    hashes = np.empty(len(starts), np.uint64)
    first, powers, back = 0, _POWERS, _BACK
    while first < len(starts):
        begin = starts[first]
        last = max(int(np.searchsorted(ends, begin + HASH_BLOCK, "right")), first + 1)
        piece = data[begin:ends[last - 1]]
        if len(piece) >= len(powers):  # one very long word
            powers, back = _powers(_STEP, len(piece) + 1), _powers(_STEP_BACK, len(piece) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[piece] * powers[:len(piece)], out=sums[1:])
        at, end = starts[first:last] - begin, ends[first:last] - begin
        hashes[first:last] = mix((sums[end] - sums[at]) * back[at] + (end - at).astype(np.uint64))
        first = last
    return hashes


def owners(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Index of the row that holds each position."""
    return np.searchsorted(offsets, starts, "right") - 1


def occurrence_items(hashes: np.ndarray, group: np.ndarray
                     ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Turn each group's multiset of hashes into a set of numbered items.

    The k-th occurrence of a hash becomes an item of its own, so the overlap
    of two multisets is the overlap of their item sets.  Returns the order
    that sorts rows by group and hash, the occurrence numbers and the items,
    both in that order.
    """
    order = np.lexsort((hashes, group))
    h, g = hashes[order], group[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (g[1:] != g[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(h)), 0)) if len(h) else np.zeros(0, int)
    nth = np.arange(len(h)) - first
    return order, nth, mix(h + nth.astype(np.uint64) * MULTIPLIER)

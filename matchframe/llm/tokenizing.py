"""Byte-pair encoding with a compiled token automaton, and decoding.

The merge list is compiled by adding one merge gadget after another.  Reading
a token leads to the state "after that token".  The gadget of a merge
``u v -> w`` copies the state after ``u`` without its arc ``v`` and lets every
state with an arc ``u`` have an arc ``w``.  The copies share all other arcs
with the state they came from, so the automaton is stored as the removed arcs
and, per token, the time it was made and its two parts; a transition is looked
up once from these and then kept in a table.

Every prefix of a word has exactly one path, so one pass over the word from
left to right finds its tokens.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The split pattern of byte-level BPE vocabularies.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
CHUNK_START = re.compile(r" (?=\S)")
CACHED_CHUNKS = 300_000
CHUNKS_IN_RUN = 200
TEXTS_AT_ONCE = 100
CACHED_PIECES = 100_000
CACHED_ARCS = 1_000_000


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {chr(b): b for b in plain}
    others = (b for b in range(256) if b not in plain)
    return table | {chr(256 + k): b for k, b in enumerate(others)}


class TokenAutomaton:
    """Deterministic automaton over tokens for one merge list."""

    def __init__(self, vocabulary: dict[str, int], merges: list, special: dict[str, int]):
        table = byte_characters()

        def raw(token: str) -> bytes:
            return bytes(table[c] for c in token)

        self.special = special
        self.labels = {i: raw(t) for t, i in vocabulary.items() if t not in special}
        self.labels |= {i: t.encode() for t, i in special.items()}
        self.made = dict.fromkeys((i for i, x in self.labels.items() if len(x) == 1), 0)
        self.parts: dict[int, tuple[int, int]] = {}
        self.removed: dict[tuple[int, int], int] = {}
        for time, merge in enumerate(merges, 1):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._add_gadget(vocabulary[left], vocabulary[right], vocabulary[left + right], time)
        # Byte strings that are a token (its id) or only begin one (-1).
        self.strings: dict[bytes, int] = {}
        for i in self.made:
            for end in range(1, len(self.labels[i])):
                self.strings.setdefault(self.labels[i][:end], -1)
            self.strings[self.labels[i]] = i
        self.lengths = {i: len(self.labels[i]) for i in self.made}
        self.arcs: dict[int, bool] = {}
        self.pieces: dict[str, list[int]] = {}

    def _add_gadget(self, u: int, v: int, w: int, time: int) -> None:
        if u in self.made and v in self.made and self.has_arc(u, v):
            self.removed[u, v] = 2 * time
            self.made[w], self.parts[w] = time, (u, v)

    def has_arc(self, last: int, label: int) -> bool:
        """Whether the state after ``last`` has an arc ``label``.

        Walks back through the gadgets: the younger of state and arc is
        replaced by what it was copied or made from, and an arc removed
        before that moment is missing.
        """
        made, limit = self.made, 2**62
        while True:
            if self.removed.get((last, label), limit + 1) <= limit:
                return False
            if not made[last] and not made[label]:
                return True
            if made[last] >= made[label]:
                limit = min(limit, 2 * made[last] - 1)
                last = self.parts[last][1]
            else:
                limit = min(limit, 2 * made[label])
                label = self.parts[label][0]

    def _arcs_from(self, piece: bytes, at: int) -> list[int]:
        """Tokens that spell out the piece from ``at`` on, longest last."""
        found, end, strings = [], at + 1, self.strings
        while (token := strings.get(piece[at:end])) is not None and end <= len(piece):
            if token >= 0:
                found.append(token)
            end += 1
        return found

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one pre-split piece.

        Follows arcs, longest label first.  A place in the piece that leads
        nowhere is not entered again, so the work is linear in its length.
        """
        if (token := self.strings.get(piece, -1)) >= 0:
            return [token]
        arcs, lengths = self.arcs, self.lengths
        if len(arcs) > CACHED_ARCS:
            arcs.clear()
        path: list[int] = []
        dead: set[int] = set()
        at, open_arcs = 0, [self._arcs_from(piece, 0)]
        while True:
            if not open_arcs[-1]:
                open_arcs.pop()
                dead.add(at)
                at -= lengths[path.pop()]
                continue
            token = open_arcs[-1].pop()
            end = at + lengths[token]
            if end in dead:
                continue
            if path:
                key = path[-1] << 32 | token
                arc = arcs.get(key)
                if arc is None:
                    arc = arcs[key] = self.has_arc(path[-1], token)
                if not arc:
                    continue
            path.append(token)
            if end == len(piece):
                return path
            at = end
            open_arcs.append(self._arcs_from(piece, at))

    def encode_chunk(self, chunk: str) -> list[int]:
        """Token ids of a text that may hold several pieces and special tokens."""
        ids: list[int] = []
        if len(self.pieces) > CACHED_PIECES:
            self.pieces.clear()
        rest = [chunk]
        for text in self.special:
            if text in chunk:
                rest = re.split("(" + "|".join(map(re.escape, self.special)) + ")", chunk)
                break
        for part in rest:
            if part in self.special:
                ids.append(self.special[part])
            else:
                for piece in PIECES.findall(part):
                    known = self.pieces.get(piece)
                    if known is None:
                        known = self.encode_piece(piece.encode())
                        if len(piece) < 30:
                            self.pieces[piece] = known
                    ids += known
        return ids


class ChunkCache:
    """Ids of space-separated chunks, as little-endian 32-bit bytes.

    A space before a visible character always starts a new piece, so the text
    between two such places can be encoded alone and kept for its next use.
    With ``token_bytes``, the length of each token by its id, new chunks are
    encoded in runs, which costs less than one by one, and cut apart again.
    """

    def __init__(self, encode_many: Callable[[list[str]], list[list[int]]],
                 special: str = "<|endoftext|>", token_bytes: np.ndarray | None = None):
        self.encode_many, self.special, self.token_bytes = encode_many, special, token_bytes
        self.leading: dict[str, bytes] = {}  # chunks that begin a text
        self.known: dict[str, bytes] = {}  # other chunks, without their space

    def _encode_new(self, chunks: list[str]) -> list[bytes]:
        return [np.array(ids, "<u4").tobytes() for ids in self.encode_many(chunks)] if chunks else []

    def _encode_runs(self, chunks: list[str]) -> list[bytes]:
        """Like ``_encode_new``, for chunks that begin with a space and a visible character."""
        if self.token_bytes is None or not chunks:
            return self._encode_new(chunks)
        runs = ["".join(chunks[k:k + CHUNKS_IN_RUN]) for k in range(0, len(chunks), CHUNKS_IN_RUN)]
        ids = np.concatenate([np.array(run, "<u4") for run in self.encode_many(runs)])
        token_ends = np.cumsum(self.token_bytes[ids])
        chunk_ends = np.cumsum([len(c.encode()) for c in chunks])
        last = np.searchsorted(token_ends, chunk_ends)
        if last[-1] != len(ids) - 1 or (token_ends[last] != chunk_ends).any():  # tokens that don't spell out the text
            return self._encode_new(chunks)
        data, ends = ids.tobytes(), (4 * (last + 1)).tolist()
        return [data[first:end] for first, end in zip([0, *ends], ends)]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for k in range(0, len(texts), TEXTS_AT_ONCE):
            yield from self._encode_some(texts[k:k + TEXTS_AT_ONCE])

    def _encode_some(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.known) > CACHED_CHUNKS:
            self.known.clear()
        if len(self.leading) > CACHED_CHUNKS // 10:
            self.leading.clear()
        known, leading = self.known, self.leading
        split = [None if self.special in text else CHUNK_START.split(text) for text in texts]
        first = list({chunks[0] for chunks in split if chunks}.difference(leading))
        leading.update(zip(first, self._encode_new(first), strict=True))
        new = list(set().union(*(chunks[1:] for chunks in split if chunks)).difference(known))
        known.update(zip(new, self._encode_runs([" " + c for c in new]), strict=True))
        for text, chunks in zip(texts, split, strict=True):
            if chunks:
                yield leading[chunks[0]] + b"".join([known[c] for c in chunks[1:]])
            else:
                yield self._encode_new([text])[0]
        for table, longest, added in ((leading, 100, first), (known, 1000, new)):
            for chunk in added:
                if len(chunk) > longest:
                    del table[chunk]


@lru_cache(maxsize=1)
def load_automaton(path: str) -> TokenAutomaton:
    """Compile the automaton of a ``tokenizers`` file; once per process."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    return TokenAutomaton(spec["model"]["vocab"], spec["model"]["merges"], special)


def automaton_cache(path: str) -> ChunkCache:
    """A new cache, dropped with its task, so that idle workers hold little."""
    automaton = load_automaton(path)
    automaton.pieces.clear()
    automaton.arcs.clear()
    return ChunkCache(lambda chunks: [automaton.encode_chunk(c) for c in chunks])


def share_file(df: DataFrame, path: str) -> str:
    """Send a small file to every executor; returns the name to open it by."""
    df.sparkSession.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def encode_documents(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (binary, little-endian unsigned 32-bit) to each row.

    NULL and empty texts get no ids.  All other columns stay as they are; an
    existing ``token_ids`` column is replaced.
    """
    docs = docs.drop("token_ids")
    name = share_file(docs, tokenizer_file)
    schema = T.StructType([*docs.schema.fields, T.StructField("token_ids", T.BinaryType())])

    def run(batches):
        cache = automaton_cache(SparkFiles.get(name))
        for batch in batches:
            texts = [x or "" for x in batch.column(text).to_pylist()]
            ids = pa.array(cache.encode(texts), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, ids],
                                             names=[*batch.schema.names, "token_ids"])

    return docs.mapInArrow(run, schema)


def decode_ids(ids: bytes, labels: dict[int, bytes]) -> str:
    """The text that a run of ids stands for: the labels of their arcs joined."""
    return b"".join([labels[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


def round_trip_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every whole text, decode it again and return digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (of the ids as little-endian 32-bit
    integers) and decoded_sha256 (of the decoded text in UTF-8).  NULL texts
    count as empty; repeated rows give repeated results.
    """
    name = share_file(docs, tokenizer_file)

    def run(batches):
        path = SparkFiles.get(name)
        cache, labels = automaton_cache(path), load_automaton(path).labels
        for batch in batches:
            counts, codes, texts = [], [], []
            for ids in cache.encode([x or "" for x in batch.column(1).to_pylist()]):
                counts.append(len(ids) // 4)
                codes.append(hashlib.sha256(ids).hexdigest())
                texts.append(hashlib.sha256(decode_ids(ids, labels).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(codes, pa.string()),
                 pa.array(texts, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")

"""Byte-level BPE encoding and decoding with numpy matrices.

A text is split by a pattern, and each match is encoded on its own.  New matches
of similar length fill the rows of a padded matrix of token ids.  In each round
every row merges its leftmost pair of the lowest rank and closes the gap; rows
without a pair leave.  Pairs are found in a hash table of all pairs that the
vocabulary can join.  Matches too long for a matrix are merged with a heap, in
the same order.

Defined cases: a null or empty text gives no ids, and no ids give no bytes.
Strings that look like special tokens are plain text.  Null ids decode as none.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from caskcast.llm.text_arrays import text_function, text_pieces

#: Splits English contractions, words, numbers, other symbols and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NONE = np.int32(2 ** 31 - 1)
_WIDEST = 128
_SHIFT = np.uint64(20)
_CACHED_WORDS = 300_000
_BLOCK_CHARS = 1 << 20


@dataclass(frozen=True)
class PairTable:
    """An open-addressing hash table from two neighbouring ids to the id that joins them."""

    keys: np.ndarray
    values: np.ndarray

    @staticmethod
    def build(keys: np.ndarray, values: np.ndarray) -> PairTable:
        size = 1 << int(4 * len(keys) + 4).bit_length()
        table = PairTable(np.full(size, np.uint64(2 ** 64 - 1)), np.full(size, _NONE))
        slots, left = table.slots(keys), np.arange(len(keys))
        while len(left):
            free = left[table.values[slots[left]] == _NONE]
            _, one = np.unique(slots[free], return_index=True)
            placed = free[one]
            table.keys[slots[placed]], table.values[slots[placed]] = keys[placed], values[placed]
            left = np.setdiff1d(left, placed)
            slots[left] = (slots[left] + 1) % size
        return table

    def slots(self, keys: np.ndarray) -> np.ndarray:
        bits = np.uint64(65 - len(self.keys).bit_length())
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> bits).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The joined ids, which are also the pairs' ranks; ``_NONE`` where a pair cannot be joined."""
        keys = (left.astype(np.uint64) << _SHIFT) | right.astype(np.uint64)
        slots = self.slots(keys)
        out = np.where(self.keys[slots] == keys, self.values[slots], _NONE)
        left = np.flatnonzero((self.keys[slots] != keys) & (self.values[slots] != _NONE))
        while len(left):
            slots[left] = (slots[left] + 1) % len(self.keys)
            at, wanted = slots[left], keys[left]
            hit = self.keys[at] == wanted
            out[left[hit]] = self.values[at[hit]]
            left = left[~hit & (self.values[at] != _NONE)]
        return out


@dataclass(frozen=True)
class Vocabulary:
    """Tokens by id, and the table of pairs."""

    tokens: list[bytes]
    bytes_to_id: np.ndarray
    pairs: PairTable

    @staticmethod
    def read(path: str) -> Vocabulary:
        """Read a file with a base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        pairs = {(ranks[t[:i]] << int(_SHIFT)) | ranks[t[i:]]: rank for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        table = PairTable.build(np.fromiter(pairs, np.uint64, len(pairs)), np.fromiter(pairs.values(), np.int32, len(pairs)))
        return Vocabulary(tokens, np.array([ranks[bytes([b])] for b in range(256)], np.int32), table)

    @cached_property
    def _flat(self) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(b"".join(self.tokens), np.uint8), np.append(0, np.cumsum([len(t) for t in self.tokens]))

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after the other, and how many each has."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = self.bytes_to_id[np.frombuffer(b"".join(words), np.uint8)]
        starts = np.cumsum(sizes) - sizes
        ids: list[np.ndarray] = [np.zeros(0, np.int32)] * len(words)
        widths = 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)
        for width in np.unique(widths):
            rows = np.flatnonzero(widths == width)
            if width > _WIDEST:
                for r in rows:
                    ids[r] = self._merge_long(data[starts[r]:starts[r] + sizes[r]])
                continue
            for part in np.array_split(rows, len(rows) // 20_000 + 1):
                at = starts[part, None] + np.arange(width)
                inside = np.arange(width) < sizes[part, None]
                for r, row in self._merge_rows(np.where(inside, data[np.minimum(at, len(data) - 1)], -1)):
                    ids[part[r]] = row
        return np.concatenate([np.zeros(0, np.int32), *ids]), np.fromiter(map(len, ids), np.int64, len(ids))

    def _merge_rows(self, matrix: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each row's number and ids; -1 pads the matrix on the right."""
        rows = np.arange(len(matrix))
        matrix = np.column_stack([matrix, np.full(len(matrix), -1, matrix.dtype)])
        ranks = self._ranks(matrix[:, :-1], matrix[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            done = best == _NONE
            if done.any():
                for r, row in zip(rows[done], matrix[done], strict=True):
                    yield int(r), row[row >= 0].astype(np.int32)
                rows, matrix, ranks, at, best = (x[~done] for x in (rows, matrix, ranks, at, best))
                if not len(rows):
                    return
            each, columns = np.arange(len(rows)), np.arange(matrix.shape[1])
            matrix[each, at] = best
            source = np.minimum(columns + (columns > at[:, None]), len(columns) - 1)
            matrix = np.take_along_axis(matrix, source, axis=1)
            matrix[:, -1] = -1
            ranks = np.take_along_axis(ranks, np.minimum(source[:, :-1], len(columns) - 2), axis=1)
            ranks[:, -1] = _NONE
            ranks[each, at] = self._ranks(matrix[each, at], matrix[each, at + 1])
            back = np.maximum(at - 1, 0)
            ranks[each, back] = self._ranks(matrix[each, back], matrix[each, back + 1])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        out = np.full(left.shape, _NONE)
        full = (left >= 0) & (right >= 0)
        out[full] = self.pairs.find(left[full], right[full])
        return out

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        found = self.pairs.find(ids[:-1], ids[1:]).tolist()
        symbols, n = ids.tolist(), len(ids)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(rank, i, symbols[i], symbols[i + 1]) for i, rank in enumerate(found) if rank != _NONE]
        heapify(heap)
        known: dict[tuple[int, int], int] = {}

        def push(i: int, j: int) -> None:
            pair = symbols[i], symbols[j]
            if pair not in known:
                known[pair] = int(self.pairs.find(np.array(pair[:1]), np.array(pair[1:]))[0])
            if known[pair] != _NONE:
                heappush(heap, (known[pair], i, *pair))

        while heap:
            rank, i, left, right = heappop(heap)
            j = after[i]
            if j >= n or symbols[i] != left or symbols[j] != right:
                continue
            symbols[i], symbols[j], after[i] = rank, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
                push(i, after[i])
            if before[i] >= 0:
                push(before[i], i)
        return np.array([s for s in symbols if s >= 0], np.int32)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all ids one after the other."""
        data, offsets = self._flat
        sizes = offsets[ids + 1] - offsets[ids]
        ends = np.cumsum(sizes)
        return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(offsets[ids] - (ends - sizes), sizes)]


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


class _Encoder:
    """Encodes texts and keeps the ids of the matches it has seen."""

    def __init__(self, vocabulary: Vocabulary, pattern: str):
        self.vocabulary, self.pattern = vocabulary, regex.compile(pattern)
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, words: list[str]) -> np.ndarray:
        if len(self.places) > _CACHED_WORDS:
            self.forget()
        if new := list(set(words).difference(self.places)):
            ids, sizes = self.vocabulary.encode_words([w.encode() for w in new])
            self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes) - sizes)
            self.ids, self.sizes = np.append(self.ids, ids), np.append(self.sizes, sizes)
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new)), strict=True))
        at = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        return self.ids[_spans(self.starts[at], self.sizes[at])]

    def of(self, texts: pa.Array) -> pa.Array:
        """Lists of ids; about a million characters are encoded together."""
        found: list[np.ndarray] = [np.zeros(0, np.int32)]
        counts = np.zeros(len(texts), np.int64)
        words: list[str] = []
        owners: list[tuple[int, int]] = []  # a text's number and how many of the words are its own
        chars = 0

        def flush() -> None:
            nonlocal words, owners, chars
            if words:
                ids = self.encode(words)
                places = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
                bounds = np.append(0, np.cumsum(self.sizes[places]))[np.append(0, np.cumsum([n for _, n in owners]))]
                np.add.at(counts, [i for i, _ in owners], np.diff(bounds))
                found.append(ids)
            words, owners, chars = [], [], 0

        for i, text in enumerate(texts):
            for piece in text_pieces(text.as_py() or ""):
                own = self.pattern.findall(piece)
                words += own
                owners.append((i, len(own)))
                chars += len(piece)
                if chars >= _BLOCK_CHARS:
                    flush()
        flush()
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), np.concatenate(found))


def encode(text: Column, vocabulary_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Each text's token ids; every worker must be able to open ``vocabulary_path``."""
    def start() -> Callable[[pa.Array], pa.Array]:
        return _Encoder(Vocabulary.read(vocabulary_path), pattern).of

    return text_function(start, "array<int>")(text)


def decode(ids: Column, vocabulary_path: str) -> Column:
    """The bytes of each list of token ids."""
    def start() -> Callable[[pa.Array], pa.Array]:
        vocabulary = Vocabulary.read(vocabulary_path)

        def each(lists: pa.Array) -> pa.Array:
            rows = []
            for row in lists:
                values = row.values
                rows.append(b"" if values is None else vocabulary.decode(values.drop_null().to_numpy()).tobytes())
            return pa.array(rows, pa.binary())

        return each

    return text_function(start, "binary")(ids)


def ids_text(ids: Column) -> Column:
    """Token ids as decimal numbers joined by commas."""
    return F.array_join(ids.cast("array<string>"), ",")

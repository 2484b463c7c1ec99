"""A word-pair language model with interpolated modified Kneser-Ney smoothing.

Tasks turn texts into hashed word pairs, add up their own, and send them in
sorted arrays to shards by pair.  A shard adds up its pairs, writes them as a
sorted hash array to the shared folder, and passes on what it knows of each word:
how often it occurs, how many words follow it once, twice or more often, and
how many words it follows.  These are added up by word and written as sorted arrays
too.  Workers map the arrays to score texts, so a model may be larger than their
memory, and its pages are shared between them.

A text is its words, lower-cased from A to Z, and one end mark.  The first word
follows a start mark.

Defined cases: a null text counts as empty and is its end mark alone.  Words that
training lacks share the weight of one more word.  Without training texts every
token has probability 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskcast.llm.shared_arrays import map_array, write_array
from caskcast.llm.text_arrays import column_bytes, hash_words, mix, prepare_session, row_blocks, text_function
from caskcast.session import new_run_root

START, END = np.uint64(1), np.uint64(2)
_KEPT = 2_000_000
_PER_SHARD = 2_000_000
#: The first bits of the second word join in choosing a shard, so that the pairs of one very common word are spread.
_SPREAD = np.uint64(60)
_LARGEST = 2 ** 32 - 1
_WORD_FIELDS = ("count", "once", "twice", "more", "before")


def text_pairs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's previous word and own hash, text after text, and the bounds of each text's tokens."""
    words, first = hash_words(data, offsets)
    n = len(offsets) - 1
    bounds = first + np.arange(n + 1)
    own = np.full(len(words) + n, END)
    own[np.arange(len(words)) + np.repeat(np.arange(n), np.diff(first))] = words
    before = np.append(START, own[:-1])[:len(own)]
    before[bounds[:-1]] = START
    return before, own, bounds


def _shards(before: np.ndarray, own: np.ndarray, bits: int) -> np.ndarray:
    return (mix(before + (own >> _SPREAD)) >> np.uint64(64 - bits)).astype(np.int64)


def _pair_keys(before: np.ndarray, own: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + own)


def _runs(*sorted_keys: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts."""
    new = np.ones(len(sorted_keys[0]), bool)
    if len(new):
        new[1:] = np.any([k[1:] != k[:-1] for k in sorted_keys], axis=0)
    return np.flatnonzero(new)


def _blobs(shards: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per shard with its part of each array; ``shards`` is sorted."""
    starts = _runs(shards)
    spans = list(zip(shards[starts], starts, np.append(starts[1:], len(shards)), strict=True))
    return pa.RecordBatch.from_arrays(
        [pa.array([s for s, _, _ in spans], pa.int32()),
         *(pa.array([c[a:b].tobytes() for _, a, b in spans], pa.binary()) for c in columns.values())],
        names=["shard", *columns])


def _joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(x.as_py(), kind) for x in table[name])])


def _narrow(words: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values in 32 bits, sorted by word.  Larger ones are spread over several rows of their word."""
    parts = []
    while not parts or len(words):
        part = np.minimum(values, _LARGEST)
        parts.append((words, part.astype(np.uint32)))
        more = (values > part).any(axis=1)
        words, values = words[more], (values - part)[more]
    words, values = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(words, kind="stable")
    return words[order], values[order]


def _count_pairs(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def sums() -> pa.RecordBatch:
        before, own = (np.concatenate([np.zeros(0, np.uint64), *x]) for x in (zip(*held, strict=True) if held else ((), ())))
        held.clear()
        shards = _shards(before, own, bits)
        order = np.lexsort((own, before, shards))
        before, own, shards = before[order], own[order], shards[order]
        starts = _runs(before, own)
        counts = np.diff(np.append(starts, len(own))).astype(np.uint32)
        return _blobs(shards[starts], before=before[starts], own=own[starts], counts=counts)

    for batch in batches:
        data, offsets = column_bytes(batch.column(0))
        for start, stop in row_blocks(offsets):
            held.append(text_pairs(data, offsets[start:stop + 1])[:2])
            if sum(len(x) for x, _ in held) > _KEPT:
                yield sums()
    if held:
        yield sums()


def _merge_pairs(table: pa.Table, folder: str, bits: int) -> pa.Table:
    before, own, counts = _joined(table, "before", np.uint64), _joined(table, "own", np.uint64), _joined(table, "counts", np.uint32)
    order = np.lexsort((own, before))
    before, own, counts = before[order], own[order], counts[order]
    starts = _runs(before, own)
    before, own, counts = before[starts], own[starts], np.add.reduceat(counts, starts, dtype=np.uint64)
    keys = _pair_keys(before, own)
    order = np.argsort(keys)
    shard = table["shard"][0].as_py()
    once, more = order[counts[order] == 1], order[counts[order] > 1]
    write_array(folder, f"once-{shard}", keys[once])
    write_array(folder, f"pairs-{shard}", keys[more])
    write_array(folder, f"counts-{shard}", counts[more].astype(np.uint32 if counts.max() <= _LARGEST else np.uint64))
    words, place = np.unique(np.concatenate([before, own]), return_inverse=True)
    first, second = place[:len(before)], place[len(before):]

    def total(at: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(at, values, minlength=len(words)).astype(np.int64)

    per_word = np.column_stack([total(first, counts), total(first[counts == 1]), total(first[counts == 2]), total(first[counts > 2]), total(second)])
    words, values = _narrow(words, per_word)
    sizes = np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=5)
    part = _blobs((words >> np.uint64(64 - bits)).astype(np.int64), words=words, values=values)
    sums = {"n1": sizes[1], "n2": sizes[2], "n3": sizes[3], "n4": sizes[4], "pairs": len(keys)}
    columns = [pa.array([int(total), *[0] * (len(part) - 1)], pa.int64()) for total in sums.values()]  # the first row carries them
    return pa.table([*part.columns, *columns], names=[*part.schema.names, *sums])


def _merge_words(table: pa.Table, folder: str) -> pa.Table:
    words = _joined(table, "words", np.uint64)
    values = _joined(table, "values", np.uint32).astype(np.int64).reshape(-1, len(_WORD_FIELDS))
    order = np.argsort(words, kind="stable")
    starts = _runs(words[order])
    words, values = words[order][starts], np.add.reduceat(values[order], starts)
    shard = table["shard"][0].as_py()
    write_array(folder, f"words-{shard}", words)
    write_array(folder, f"values-{shard}", values)
    seen = int(((words != START) & (values[:, 4] > 0)).sum())
    sums = {name: [int(table[name].to_numpy().sum())] for name in ("n1", "n2", "n3", "n4", "pairs")}
    return pa.table({"vocabulary": [seen], "tokens": [int(values[:, 0].sum())], **sums})


@dataclass(frozen=True)
class PairModel:
    """Where the arrays lie, and the sums over the whole corpus.

    ``discounts`` are for pairs seen once, twice, and more often; ``texts`` is the
    number of training texts, ``tokens`` that of their tokens and ``vocabulary``
    that of the distinct ones, end marks included.
    """

    folder: str
    bits: int
    discounts: tuple[float, float, float]
    pairs: int
    texts: int
    tokens: int
    vocabulary: int


def fit(texts: DataFrame, text: str = "text") -> PairModel:
    """Count the word pairs of all texts and write the model's arrays."""
    texts = texts.select(F.col(text).cast("string").alias("text"))
    prepare_session(texts.sparkSession)
    folder = new_run_root(texts.sparkSession, "pair-model")
    sizes = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    bits = max(4, int((sizes[1] or 0) // 6 // _PER_SHARD).bit_length() + 1)
    words = (texts.mapInArrow(lambda batches: _count_pairs(batches, bits), "shard int, before binary, own binary, counts binary")
             .groupBy("shard").applyInArrow(lambda t: _merge_pairs(t, folder, bits),
                                            "shard int, words binary, values binary, n1 long, n2 long, n3 long, n4 long, pairs long"))
    names = ("vocabulary", "tokens", "n1", "n2", "n3", "n4", "pairs")
    sums = (words.groupBy("shard").applyInArrow(lambda t: _merge_words(t, folder), ", ".join(f"{n} long" for n in names))
            .agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names]).first())
    n1, n2, n3, n4 = (max(1, sums[f"n{k}"]) for k in range(1, 5))
    y = n1 / (n1 + 2 * n2)
    discounts = tuple(min(max(k - (k + 1) * y * high / low, 0.1), k - 0.1) for k, low, high in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))
    return PairModel(folder, bits, discounts, sums["pairs"], sizes[0], sums["tokens"], sums["vocabulary"])


class _Arrays:
    """The arrays of a model, mapped as texts ask for them."""

    def __init__(self, model: PairModel):
        self.model = model
        self.opened: dict[tuple[str, int], tuple[np.ndarray, np.ndarray | None]] = {}

    def _open(self, name: str, shard: int) -> tuple[np.ndarray, np.ndarray | None]:
        if (name, shard) not in self.opened:
            folder = self.model.folder
            keys = map_array(folder, f"{name}-{shard}", np.uint64)
            if name == "words":
                values = map_array(folder, f"values-{shard}", np.int64)
            elif name == "pairs":
                values = map_array(folder, f"counts-{shard}", np.uint8)
                values = values.view(np.uint64 if len(values) == 8 * len(keys) else np.uint32)
            else:
                values = None
            self.opened[name, shard] = keys, values
        return self.opened[name, shard]

    def _find(self, name: str, shards: np.ndarray, keys: np.ndarray, width: int) -> np.ndarray:
        """The values of sorted keys, shard by shard; 1 where the arrays have none, 0 for unknown keys."""
        out = np.zeros((len(keys), width), np.int64)
        starts = _runs(shards)
        for a, b in zip(starts, np.append(starts[1:], len(keys)), strict=True):
            known, values = self._open(name, int(shards[a]))
            if len(known):
                at = np.minimum(np.searchsorted(known, keys[a:b]), len(known) - 1)
                hit = known[at] == keys[a:b]
                out[a:b][hit] = 1 if values is None else values.reshape(-1, width)[at[hit]]
        return out

    def word_values(self, words: np.ndarray) -> np.ndarray:
        found, place = np.unique(words, return_inverse=True)
        return self._find("words", (found >> np.uint64(64 - self.model.bits)).astype(np.int64), found, len(_WORD_FIELDS))[place]

    def pair_counts(self, before: np.ndarray, own: np.ndarray) -> np.ndarray:
        shards, keys = _shards(before, own, self.model.bits), _pair_keys(before, own)
        order = np.lexsort((keys, shards))
        out = np.empty(len(keys), np.int64)
        out[order] = sum(self._find(name, shards[order], keys[order], 1)[:, 0] for name in ("pairs", "once"))
        return out

    def log_probabilities(self, before: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log10 probability of each token after the word before it, and each token's count in training."""
        m = self.model
        d1, d2, d3 = m.discounts
        values = self.word_values(np.concatenate([before, own]))
        context, token = values[:len(before)], values[len(before):]
        count = np.where(own == END, m.texts, token[:, 0])
        # How many words a token follows, less a discount that an unseen word and all others share.
        follows = token[:, 4]
        low = (np.maximum(follows - d1, 0) + d1 * m.vocabulary / (m.vocabulary + 1)) / max(1, m.pairs)
        low = low if m.pairs else np.ones(len(own))
        pair = self.pair_counts(before, own)
        total = np.maximum(context[:, 0], 1)
        rest = np.where(context[:, 0] > 0, (d1 * context[:, 1] + d2 * context[:, 2] + d3 * context[:, 3]) / total, 1.0)
        taken = np.array([0, d1, d2, d3])[np.minimum(pair, 3)]
        return np.log10((pair - taken) / total + rest * low), count


@lru_cache(maxsize=1)
def _arrays(model: PairModel) -> _Arrays:
    """A worker's arrays, kept from task to task, so that a remote store is read once."""
    return _Arrays(model)


def score(text: Column, model: PairModel) -> Column:
    """Each text's ``n_tokens``, ``n_known`` (tokens that training has), ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the text; ``base_score`` that of
    single tokens with one added to every count.
    """
    def start() -> Callable[[pa.Array], pa.Array]:
        arrays = _arrays(model)

        def each(texts: pa.Array) -> pa.Array:
            data, offsets = column_bytes(texts)
            parts = [np.zeros((0, 4))]
            for start, stop in row_blocks(offsets):
                before, own, bounds = text_pairs(data, offsets[start:stop + 1])
                logs, counts = arrays.log_probabilities(before, own)
                base = np.log10((counts + 1) / (model.tokens + model.vocabulary + 1))
                sums = np.add.reduceat(np.column_stack([np.ones(len(own)), counts > 0, base, logs]), bounds[:-1])
                parts.append(sums)
            n, known, base, logs = np.concatenate(parts).T
            return pa.StructArray.from_arrays([pa.array(n.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(base.copy()), pa.array(logs.copy())],
                                              ["n_tokens", "n_known", "base_score", "score"])

        return each

    return text_function(start, "n_tokens long, n_known long, base_score double, score double")(text)

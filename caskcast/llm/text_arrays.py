"""Texts as byte arrays: hashing every word of an Arrow string column at once.

Words are runs of bytes other than white space (0x09-0x0D and 0x20), with
A-Z lower-cased.  Each gets a 64-bit hash that depends on its bytes only, so
hashes from different tasks and runs can be compared.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from caskcast.session import ship_package

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

ROWS_PER_BATCH = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
_BLOCK = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20170104).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_GAP = re.compile(r"(?<=\S) (?=\S)")


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS, _INVERSES = _powers(_BASE, 2 * _BLOCK), _powers(_INVERSE, 2 * _BLOCK)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's offset into them; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def row_blocks(offsets: np.ndarray, limit: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold at most ``limit`` bytes together, or one row."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield start, min(stop, rows)
        start = min(stop, rows)


def _word_end(data: np.ndarray, offsets: np.ndarray, at: int) -> int:
    """The first place from ``at`` on where no word is cut."""
    stop = int(offsets[np.searchsorted(offsets, at)])
    while at < stop:
        found = SPACES[data[at:min(at + 4096, stop)]]
        if found.any():
            return at + int(found.argmax())
        at += len(found)
    return stop


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the place of each row's first word among them."""
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    at, stop = int(offsets[0]), int(offsets[-1])
    while at < stop:
        end = _word_end(data, offsets, at + _BLOCK) if stop - at > _BLOCK else stop
        piece = LOWER[data[at:end]]
        solid = ~SPACES[piece]
        joined = np.zeros(len(piece) + 1, bool)  # this byte continues the word of the one before
        joined[1:-1] = solid[1:] & solid[:-1]
        joined[offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end)] - at] = False
        first = np.flatnonzero(solid & ~joined[:-1])
        last = np.flatnonzero(solid & ~joined[1:]) + 1
        n = len(piece)
        powers, inverses = (_POWERS, _INVERSES) if n <= len(_POWERS) else (_powers(_BASE, n), _powers(_INVERSE, n))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[piece] * powers[:n], out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * inverses[first]))
        places.append(first + at)
        at = end
    places = np.concatenate(places)
    return np.concatenate(hashes), np.searchsorted(places, offsets)


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` neighbouring words; one per starting word."""
    n = max(0, len(words) - length + 1)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = mix(out * _BASE + words[k:k + n] + np.uint64(k + 1))
    return out


def text_pieces(text: str, size: int = 1 << 20) -> Iterator[str]:
    """A long text in pieces of about ``size`` characters, cut before single spaces between words."""
    start = 0
    while len(text) - start > size:
        gap = _GAP.search(text, start + size)
        if gap is None:
            break
        yield text[start:gap.start()]
        start = gap.start()
    yield text[start:]


def prepare_session(spark: SparkSession) -> None:
    """Let workers import this package, and send them at most ``ROWS_PER_BATCH`` rows at a time.

    Texts may be long, and both sides of the exchange hold whole batches in memory.
    """
    ship_package(spark)
    if int(spark.conf.get(_BATCH_SETTING)) not in range(1, ROWS_PER_BATCH + 1):
        spark.conf.set(_BATCH_SETTING, str(ROWS_PER_BATCH))


def text_function(start: Callable[[], Callable[[pa.Array], pa.Array]], kind: str) -> Callable[[Column | str], Column]:
    """A column function of texts.  ``start`` runs once in a task; what it returns maps each batch."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        each = start()
        for texts in batches:
            yield each(texts)

    prepare_session(SparkSession.active())
    return F.arrow_udf(run, kind)

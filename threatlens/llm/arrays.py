"""Array views of text columns, for operators that work on whole Arrow batches.

A string column already lies in memory as one run of UTF-8 bytes with offsets.
The helpers here find words, hash them and hash byte windows over that run with
a few numpy passes, so no Python code runs per word or per byte.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Text that is looked at together; a longer document makes a slice of its own.
SLICE_BYTES = 1 << 19
#: Bytes that travel between Spark and Python at once.
BATCH_BYTES = 4 << 20
#: Words are runs of other bytes than space, tab and the line breaks after it.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = bytes(range(256)).lower()

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


def _tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < length:
        size = 1 << (length - 1).bit_length()
        steps = np.full(size, _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = pow(_BASE, -1, 1 << 64)
        _inverses = np.cumprod(steps, dtype=np.uint64)
    return _powers, _inverses


class RangeHasher:
    """Hashes any byte range of ``data`` in constant time after one pass over it."""

    def __init__(self, data: np.ndarray) -> None:
        powers, self._inverses = _tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverses[starts])


@dataclass
class TextSlice:
    """Some consecutive documents of a batch: rows ``first`` to ``first + len(offsets) - 1``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> TextSlice:
        data = np.frombuffer(self.data.tobytes().translate(LOWER), dtype=np.uint8)
        return TextSlice(self.first, data, self.offsets)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into runs of whole documents of about ``limit`` bytes; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextSlice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """Word positions of a slice; words of document ``d`` are ``first[d]`` to ``first[d + 1] - 1``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def documents(self) -> np.ndarray:
        """The document index of every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(text: TextSlice, gaps: np.ndarray = IS_SPACE) -> Words:
    """Find the runs of bytes that ``gaps`` (a flag for each byte value) does not mark."""
    size = len(text.data)
    inside = ~gaps[text.data]
    edges = np.zeros(size + 1, dtype=bool)
    edges[text.offsets] = True
    before = np.zeros(size, dtype=bool)
    before[1:] = inside[:-1]
    after = np.zeros(size, dtype=bool)
    after[:-1] = inside[1:]
    starts = np.flatnonzero(inside & (~before | edges[:-1]))
    ends = np.flatnonzero(inside & (~after | edges[1:])) + 1
    return Words(starts, ends, np.searchsorted(starts, text.offsets))


def shingle_sets(text: TextSlice, size: int) -> list[np.ndarray]:
    """Each document's distinct word shingles as sorted 64-bit hashes.

    A document of fewer than ``size`` words has its whole word sequence as its
    only shingle; one without words has an empty set.
    """
    words = find_words(text)
    hashes = RangeHasher(text.data)(words.starts, words.ends)
    count = len(hashes)
    rolled = np.zeros(max(count - size + 1, 0), dtype=np.uint64)
    for step in range(size):
        rolled *= np.uint64(_BASE)
        rolled += hashes[step : step + len(rolled)]
    rolled = mix(rolled)
    sets = []
    for begin, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if end - begin >= size:
            found = np.sort(rolled[begin : end - size + 1])
            keep = np.ones(len(found), dtype=bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            sets.append(found[keep])
        elif end > begin:
            short = np.uint64(end - begin)
            for value in hashes[begin:end]:
                short = np.uint64((int(short) * _BASE + int(value)) & 0xFFFFFFFFFFFFFFFF)
            sets.append(mix(np.array([short], dtype=np.uint64)))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


def map_batches(df: DataFrame, function: Callable, schema: T.StructType | str) -> DataFrame:
    """``mapInArrow`` with batches of bounded size, since a batch of long texts can fill a task's memory.

    Spark reads the limit from the session, where this one stays.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df.mapInArrow(partial(_run_and_release, function=function), schema)


def _run_and_release(batches: Iterator[pa.RecordBatch], function: Callable) -> Iterator[pa.RecordBatch]:
    """Hand free memory back after a task: Spark keeps Python workers, and they would keep it."""
    yield from function(batches)
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it, other C libraries may not
    if trim:
        trim(0)


def batch_of(schema: pa.Schema, *columns: np.ndarray | pa.Array | list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

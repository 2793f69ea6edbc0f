"""Vectorised helpers for spans (words, pieces, lines) in batches of text.

A batch is one long array of symbols (bytes or code points); a span is a pair
of positions in it.  Hashing every span costs a few passes over the batch, in
place of a Python call per word.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

# Odd multiplier of the polynomial hash; with 64-bit wrap-around arithmetic it has an inverse.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

# White space that separates words: space, tab, newline, vertical tab, form feed, carriage return.
WORD_SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def series(factor: int) -> np.ndarray:
        out = np.full(size, factor, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return series(BASE), series(INVERSE)


def span_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-overlapping or overlapping span ``symbols[start:end]``."""
    if not len(starts):
        return np.empty(0, np.uint64)
    size = 1 << max(16, int(len(symbols)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * up[:len(symbols)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def text_slices(column: pa.Array, limit: int = 1 << 19, most_rows: int = 1 << 30) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column whose texts hold about ``limit`` bytes; a longer text stands alone."""
    lengths = np.diff(np.asarray(_offsets(column), np.int64))
    start, total = 0, 0
    for row, length in enumerate(lengths.tolist()):
        if (total and total + length > limit) or row - start >= most_rows:
            yield start, row
            start, total = row, 0
        total += length
    if start < len(lengths):
        yield start, len(lengths)


def _offsets(column: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    return np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offset of each text in them; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    offsets = _offsets(column).astype(np.int64)
    data = column.buffers()[2]
    if data is None or not len(offsets) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """The words of a batch of texts: runs of bytes that hold no white space.

    ``starts``/``ends`` are byte positions, ``doc`` the text of each word,
    ``first`` the number of words before each text, ``hashes`` a hash of each word.
    """

    def __init__(self, column: pa.Array, lower: bool = False) -> None:
        data, offsets = text_bytes(column)
        if lower:
            fold = np.arange(256, dtype=np.uint8)
            fold[65:91] += 32
            data = fold[data]
        table = np.ones(256, bool)
        table[list(WORD_SPACE)] = False
        inside = table[data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        begins[edges] = inside[edges]
        stops[edges - 1] = inside[edges - 1]
        self.data, self.offsets = data, offsets
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.doc = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))
        self.hashes = span_hashes(data, self.starts, self.ends)

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and position of every window of ``size`` words that lies within one text."""
        count = len(self.hashes) - size + 1
        if count <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        at = np.flatnonzero(self.doc[:count] == self.doc[size - 1:])
        total = np.zeros(len(at), np.uint64)
        for k in range(size):
            total = mix(total * np.uint64(BASE) + self.hashes[at + k])
        return total, at


_clear_kept: list[Callable[[], None]] = []
_latest_run = ""


def kept_for_run(size: int) -> Callable:
    """``lru_cache`` for large tables of a worker, which go as soon as it works on another :func:`map_texts`."""
    def wrap(function: Callable) -> Callable:
        cached = lru_cache(maxsize=size)(function)
        _clear_kept.append(cached.cache_clear)
        return cached

    return wrap


def give_back_memory() -> None:
    """Return free memory to the system; the C library of Linux keeps much of it otherwise."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):
        trim(0)


def enter_run(name: str) -> None:
    """Drop what this worker keeps for another run than ``name``."""
    global _latest_run
    if name != _latest_run:
        for clear in _clear_kept:
            clear()
        give_back_memory()
        _latest_run = name


def released(run: Callable) -> Callable:
    """``run``, after which the worker gives its memory back: it waits for later tasks beside others that need it."""
    name = uuid4().hex

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enter_run(name)
        yield from run(batches)
        _powers.cache_clear()
        give_back_memory()

    return whole


def map_texts(table: DataFrame, id_column: str, text_column: str, run: Callable, columns: str) -> DataFrame:
    """Run ``run`` over Arrow batches of (id, text), where the rows lie; it returns (id, ``columns``).

    Other columns of ``table`` aren't read, so their names can't clash.  If the id is a
    struct that holds the text (``text_column`` is ``id.text``), each text is sent once.
    """
    schema = StructType([StructField("key", table.schema[id_column].dataType), *StructType.fromDDL(columns)])
    key = table[id_column].alias("key")
    if text_column.startswith(f"{id_column}."):
        field = text_column.removeprefix(f"{id_column}.")

        def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return run(pa.RecordBatch.from_arrays([batch.column(0), pc.struct_field(batch.column(0), field)], ["key", "text"]) for batch in batches)

        found = table.select(key).mapInArrow(released(split), schema)
    else:
        found = table.select(key, table[text_column].alias("text")).mapInArrow(released(run), schema)
    return found.withColumnRenamed("key", id_column)

"""Whole Arrow columns of text as NumPy byte buffers, and the words in them.

The text operators work on the UTF-8 bytes of many documents at once. A column is
handed out in chunks of whole texts, so that the arrays derived from it stay small
however long a batch is; only a single text longer than the limit exceeds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CHUNK_BYTES = 2_000_000

#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def utf8_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Consecutive runs of texts as (bytes, offsets); a null counts as an empty text.

    ``offsets`` has one entry more than the run has texts; text ``i`` is
    ``bytes[offsets[i]:offsets[i + 1]]``.
    """
    column = texts.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, positions, data = column.buffers()
    offsets = np.frombuffer(positions, np.int64)[column.offset : column.offset + len(column) + 1]
    content = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield content[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def unused_name(table: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``table`` is called so in any case."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Words:
    """Finds the words of many texts and gives each a 64-bit fingerprint.

    ``separators`` marks the bytes (after lower-casing A-Z) that end a word.
    """

    def __init__(self, separators: np.ndarray):
        self._inside = np.ones(256, bool)
        self._inside[separators] = False
        self._inside = self._inside[LOWER]
        self._values = _BYTE_VALUES[LOWER] * self._inside
        self._up = self._down = np.empty(0, np.uint64)

    def find(self, content: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(fingerprints, text of each word, first word of each text and the total)."""
        inside = self._inside[content]
        # A word never crosses from one text into the next.
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = offsets[:-1][offsets[:-1] < len(content)]
        begins[edges] = inside[edges]
        starts = np.flatnonzero(begins)
        ends_mask = inside.copy()
        ends_mask[:-1] &= ~inside[1:] | begins[1:]
        ends = np.flatnonzero(ends_mask) + 1
        if len(content) >= len(self._up):
            self._up = _powers(_BASE, len(content) + 1)
            self._down = _powers(_BASE_INVERSE, len(content) + 1)
        sums = np.zeros(len(content) + 1, np.uint64)
        np.cumsum(self._values[content] * self._up[: len(content)], out=sums[1:])
        prints = mix((sums[ends] - sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))
        first = np.searchsorted(starts, offsets)
        return prints, np.repeat(np.arange(len(offsets) - 1), np.diff(first)), first

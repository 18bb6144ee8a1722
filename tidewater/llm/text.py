"""Word and byte hashing over whole Arrow text columns, without a Python loop per row.

Texts are handled as one run of UTF-8 bytes with row bounds, in pieces of about a
megabyte, so memory depends on the piece (or the longest single text) and not on the
partition. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

PIECE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


@cache
def _powers(log_size: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << log_size
    inverse = pow(BASE, -1, 1 << 64)
    up, down = (np.full(size, x, np.uint64) for x in (BASE, inverse))
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class SpanHashes:
    """64-bit hashes of any span of a symbol sequence, from one running sum."""

    def __init__(self, symbols: np.ndarray):
        up, self._down = _powers(max(20, int(len(symbols)).bit_length()))
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * up[: len(symbols)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])

    def grams(self, size: int) -> np.ndarray:
        """The hash of the `size` symbols from each position on."""
        count = max(0, len(self._sums) - size)
        return mix((self._sums[size:] - self._sums[:count]) * self._down[:count])


def pieces(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, UTF-8 bytes, row bounds) for runs of rows of about `size` bytes."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def token_spans(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of `inside` bytes that stay in one row, and each row's first run."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[bounds] = True
    gap = np.ones(len(inside) + 2, bool)
    gap[1:-1] = ~inside
    starts = np.flatnonzero(inside & (gap[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside & (gap[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words (runs without ASCII white space) and each row's first word."""
    return token_spans(~BLANK[data], bounds)


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """A 64-bit hash of each word; `codes` may give several bytes the same value."""
    return SpanHashes(codes[data]).of(starts, ends)


def span_texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of spans that are in order and don't overlap, as an Arrow column."""
    step = np.zeros(len(data) + 1, np.int64)
    np.add.at(step, starts, 1)
    np.add.at(step, ends, -1)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    inside = np.cumsum(step[:-1]) > 0
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])


def text_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span that no known rule makes equal for different long texts.

    Running sums have such rules, for texts of a thousand letters or more. Each distinct text is
    hashed once, so common words cost little.
    """
    texts = span_texts(data, starts, ends).dictionary_encode()
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, texts.dictionary.to_pylist()), np.uint64, len(texts.dictionary))
    return codes[texts.indices.to_numpy()]


def row_of(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The row that holds each position."""
    return np.searchsorted(bounds, positions, "right") - 1


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as the signed longs that Spark stores."""
    return x.astype(np.uint64, copy=False).view(np.int64)


def join_words(
    data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: np.ndarray, keep: np.ndarray
) -> pa.Array:
    """The words marked in ``keep`` of each row, joined by a space."""
    starts, ends = starts[keep], ends[keep]
    at = np.concatenate([[0], np.cumsum(keep)])[at]
    last = np.zeros(len(starts), bool)
    last[at[1:][np.diff(at) > 0] - 1] = True
    # A word that another one follows in its row has a blank right after it.
    data = np.append(data, np.uint8(0))
    data[ends[~last]] = 0x20
    step = np.zeros(len(data) + 1, np.int8)
    step[starts] += 1
    step[ends + ~last] -= 1
    inside = np.cumsum(step[:-1], dtype=np.int8) > 0
    offsets = np.concatenate([[0], np.cumsum(inside)])[bounds].astype(np.int32)
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(offsets), pa.py_buffer(data[inside]))

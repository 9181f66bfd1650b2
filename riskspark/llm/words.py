"""Vectorised words of Arrow text columns: bounds, hashes and shingles.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return. Work goes in blocks of a quarter megabyte, so memory stays
flat however long a text is; only a single word longer than that grows a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
SLICE_BYTES = 4 << 20
SHINGLE_WORDS = 5

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {_MULTIPLIER: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, size: int) -> np.ndarray:
    """The first powers of an odd number modulo 2**64."""
    if len(_powers[base]) < size:
        steps = np.full(max(size, BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a text column into row ranges of about ``limit`` bytes: first row, row
    after the last, their UTF-8 bytes, and each text's bounds in them. Null
    texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    text = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield (first, last, text[bounds[first]:bounds[last]],
               bounds[first:last + 1] - bounds[first])
        first = last


def text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES`` of text, for steps that turn whole
    batches into Python strings."""
    for batch in batches:
        for first, last, _, _ in text_blocks(batch.column("text"), SLICE_BYTES):
            yield batch.slice(first, last - first)


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; words never cross from one text to the next."""
    inside = ~WHITE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    padded = np.zeros(len(data) + 2, bool)
    padded[1:-1] = inside
    starts = np.flatnonzero(inside & (~padded[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside & (~padded[2:] | edge[1:])) + 1
    return starts, ends


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                lower: bool = False, between: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of each span's bytes, the same wherever the span stands. Spans
    are in order; ``between`` marks the byte values that may part them and don't
    count (none: the spans touch)."""
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = int(np.searchsorted(ends, starts[first] + BLOCK_BYTES, side="right"))
        last = max(last, first + 1)
        begin, end = int(starts[first]), int(ends[last - 1])
        piece = data[begin:end]
        values = _BYTE_VALUES[_LOWER[piece] if lower else piece]
        values *= _powers_of(_MULTIPLIER, len(piece))
        if between is not None:
            values[between[piece]] = 0
        at = starts[first:last] - begin
        sums = np.add.reduceat(values, at) * _powers_of(_INVERSE, len(piece))[at]
        hashes[first:last] = mix(sums + (ends[first:last] - starts[first:last]).astype(np.uint64))
        first = last
    return hashes


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Each text's distinct five-word shingles as sorted 64-bit hashes, A-Z in lower
    case. A text of fewer words has its whole word sequence as its only shingle;
    one without words has none."""
    starts, ends = word_bounds(data, bounds)
    words = span_hashes(data, starts, ends, lower=True, between=WHITE)
    first_word = np.searchsorted(starts, bounds)
    windows = np.full(max(len(words) - SHINGLE_WORDS + 1, 0), SHINGLE_WORDS, np.uint64)
    for k in range(SHINGLE_WORDS):
        windows = mix(windows * np.uint64(3) + words[k:k + len(windows)])
    for begin, end in zip(first_word[:-1].tolist(), first_word[1:].tolist()):
        if end - begin >= SHINGLE_WORDS:
            yield np.unique(windows[begin:end - SHINGLE_WORDS + 1])
        elif end > begin:
            whole = np.full(1, end - begin, np.uint64)
            for word in words[begin:end]:
                whole = mix(whole * np.uint64(3) + word)
            yield whole
        else:
            yield np.zeros(0, np.uint64)

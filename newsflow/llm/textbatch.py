"""Vectorised text handling over Arrow batches: bytes, words and 64-bit hashes.

A batch of texts is one UTF-8 byte array with document offsets. White space is
the six ASCII characters space, tab, line feed, vertical tab, form feed and
carriage return. Hashes are 64 bits wide; two different words of a corpus of a
billion distinct words share one with a probability of about 3 in 100.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
BLOCK_BYTES = 1 << 17  # hashed at a time, however long a text is
_STEP = np.uint64(0x9E3779B97F4A7C15)

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

# A fixed random number for each byte at each of the first places of a stretch.
PLACES = 32
BYTE_VALUES = np.random.default_rng(20240601).integers(0, 1 << 64, (PLACES, 256), dtype=np.uint64)
WORD_BYTE_VALUES = np.where(IS_SPACE, np.uint64(0), BYTE_VALUES[:, ASCII_LOWER])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a text column into slices of about ``limit`` bytes.

    Yields (first row, end row, bytes, offsets of the rows in them). A null text
    is empty; a text longer than the limit is a slice of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if n == 0:
        return
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, dtype=np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def segment_hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A hash for each stretch of ``data`` from one start to the next.

    ``values`` has a number for each byte and place, 0 where a byte counts as
    absent. A stretch's numbers are summed up, so no pattern of letters makes the
    sums of two stretches meet.
    """
    sums = np.zeros(len(starts), dtype=np.uint64)
    for a in range(int(starts[0]) if len(starts) else len(data), len(data), BLOCK_BYTES):
        part = data[a:a + BLOCK_BYTES]
        low = int(np.searchsorted(starts, a, side="right")) - 1
        high = int(np.searchsorted(starts, a + len(part)))
        inside = np.maximum(starts[low:high], a) - a
        place = np.arange(a, a + len(part)) - np.repeat(starts[low:high], np.diff(inside, append=len(part)))
        numbers = values.ravel()[(place % PLACES << 8) + part]
        far = np.flatnonzero(place >= PLACES)
        far = far[numbers[far] != 0]
        numbers[far] = mix(numbers[far] + (place[far] // PLACES).astype(np.uint64) * _STEP)
        sums[low:high] += np.add.reduceat(numbers, inside)
    return mix(sums)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a slice, A-Z as a-z, and the words in each row."""
    solid = ~IS_SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    row_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[row_starts] = solid[row_starts]
    starts = np.flatnonzero(begins)
    # A row's last word must not run on into the next row's leading white
    # space; that space weighs nothing, so a stretch up to the next start is fine.
    counts = np.diff(np.searchsorted(starts, offsets))
    return segment_hashes(data, starts, WORD_BYTE_VALUES), counts


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct word shingles of each text, as hashes.

    Yields (first row, shingle counts per row, shingles row by row in ascending
    order). A text with fewer words than ``width`` has one shingle, its whole
    word sequence; one without words has none.
    """
    for row, _, data, offsets in text_slices(column):
        words, counts = word_hashes(data, offsets)
        if len(words) == 0:
            yield row, counts, words
            continue
        per_row = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
        ends = np.cumsum(counts)
        first = ends - counts
        row_of = np.repeat(np.arange(len(counts)), per_row)
        at = np.arange(per_row.sum()) - np.repeat(np.cumsum(per_row) - per_row, per_row) + first[row_of]
        hashes = np.full(len(at), width, dtype=np.uint64)
        last = ends[row_of]
        for k in range(width):
            word = words[np.minimum(at + k, len(words) - 1)]
            word[at + k >= last] = k + 1  # past the end of a short text
            hashes = mix(hashes * _STEP + word)
        edges = np.append(0, np.cumsum(per_row)).tolist()
        for a, b in zip(edges, edges[1:]):
            hashes[a:b].sort()
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (row_of[1:] != row_of[:-1])
        yield row, np.bincount(row_of[new], minlength=len(counts)), hashes[new]

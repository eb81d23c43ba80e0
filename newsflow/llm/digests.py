"""Checksums of token ids."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def crc32_of_ids(column: str) -> Column:
    """Unsigned CRC-32 of a binary column of little-endian 32-bit ids."""
    return F.crc32(F.col(column))


def joined_crc32(parts: list[tuple[int, int]]) -> int:
    """CRC-32 of byte strings put one after the other, from each (CRC-32, length).

    A checksum followed by zero bytes shifts as the joined text would; the
    checksum of as many zeros alone takes their own share out again.
    """
    total = 0
    for crc, length in parts:
        while length:
            step = min(length, 1 << 20)
            zeros = bytes(step)
            total = zlib.crc32(zeros, total) ^ zlib.crc32(zeros)
            length -= step
        total ^= crc
    return total


def crc32_parts(ids: np.ndarray, edges: np.ndarray) -> list[int]:
    """CRC-32 of each stretch of ``ids`` between successive edges."""
    raw = memoryview(np.ascontiguousarray(ids, dtype="<u4")).cast("B")
    return [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]

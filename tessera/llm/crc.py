"""CRC-32 of many byte ranges at once.

A CRC is linear: what a byte adds depends only on its value and its distance
from the end of the range. With those contributions in a table, the CRC of a
range is their XOR and a constant for its length. Ranges longer than the table
are folded one block after the other.
"""

from __future__ import annotations

import zlib

import numpy as np

from tessera.llm import text as tx

#: Distances from the end that the table covers.
REACH = 64
POLYNOMIAL = 0xEDB88320


def _contributions() -> np.ndarray:
    """What each byte value adds at each distance from the end."""
    table = np.zeros((REACH, 256), np.uint32)
    register = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        register = (register >> 1) ^ np.where(register & 1, np.uint32(POLYNOMIAL), np.uint32(0))
    table[0] = register
    for distance in range(1, REACH):
        before = table[distance - 1]
        table[distance] = (before >> 8) ^ table[0][before & 0xFF]
    return table


CONTRIBUTIONS = _contributions()
#: The CRC of 0, 1, 2 ... zero bytes.
OF_LENGTH = np.array([zlib.crc32(bytes(n)) for n in range(REACH + 1)], np.uint32)


def _within_reach(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    at = tx.ragged(starts, lengths)
    distance = np.repeat(starts + lengths - 1, lengths) - at
    return np.bitwise_xor.reduceat(CONTRIBUTIONS[distance, data[at]], np.cumsum(lengths) - lengths) ^ OF_LENGTH[lengths]


def _past_a_block(crc: np.ndarray) -> np.ndarray:
    """What CRCs turn into when REACH bytes follow, before those bytes add their own."""
    return np.bitwise_xor.reduce([CONTRIBUTIONS[REACH - 1 - i, (crc >> np.uint32(8 * i)) & 0xFF] for i in range(4)])


def crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of data[start:end] for every range; ranges aren't empty and may overlap."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    head = (ends - starts - 1) % REACH + 1
    crc = _within_reach(data, starts, head)
    at = starts + head
    left = np.flatnonzero(at < ends)
    while len(left):
        crc[left] = _past_a_block(crc[left]) ^ _within_reach(data, at[left], np.full(len(left), REACH))
        at[left] += REACH
        left = left[at[left] < ends[left]]
    return crc

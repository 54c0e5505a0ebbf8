"""Vectorised text primitives used inside Spark tasks: batches of whole texts
as one byte array, words as (start, end, hash) arrays, and substring hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_SEED = np.random.default_rng(20260202)
#: A random 64-bit value per byte, one row for each independent hash.
BYTE_VALUES = _SEED.integers(1, 2**63, (2, 256), dtype=np.uint64)
#: Odd multipliers of the two polynomial hashes, and their inverses modulo 2**64.
BASES = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F]
INVERSES = [pow(b, -1, 2**64) for b in BASES]

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Letters, digits and every byte of a non-ASCII character.
ALNUM = np.zeros(256, bool)
ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


@dataclass
class Texts:
    """Some rows of a batch: the record batch slice, the UTF-8 bytes of its
    texts end to end, and the offsets at which each text starts (and the end)."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Cut batches into runs of whole rows of about ``limit`` text bytes, so
    that temporary arrays stay small. A longer text makes a run of its own.
    A null text counts as empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column).fill_null("").cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        start = 0
        while start < len(texts):
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
            yield Texts(batch.slice(start, end - start), data[offsets[start]:offsets[end]],
                        offsets[start:end + 1] - offsets[start])
            start = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls up to a few chunks' length."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 2 * CHUNK_BYTES), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if len(have) <= 8 * CHUNK_BYTES:
            _POWERS[base] = have
    return have[:n]


def lower(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with ASCII and Latin-1 letters in lower case."""
    data = LOWER[data]
    lead = np.flatnonzero(data[:-1] == 0xC3) + 1
    upper = lead[(data[lead] <= 0x9E) & (data[lead] != 0x97)]
    data[upper] += 32
    return data


class SubstringHashes:
    """Hash of any substring of a byte array in constant time."""

    def __init__(self, data: np.ndarray, which: int = 0):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[which][data] * powers(BASES[which], len(data)), out=self.sums[1:])
        self.shift = powers(INVERSES[which], len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.shift[starts])


@dataclass
class Words:
    """Words of some texts, in order: byte range, hash, and the first word of each text (and the end)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def unspaced(data: np.ndarray) -> np.ndarray:
    """Where characters of scripts written without spaces between words (Chinese,
    Japanese, Thai, Lao, Tibetan, Burmese, Khmer) begin and end."""
    at = np.flatnonzero(data >= 0xE0)
    lead, second = data[at], data[np.minimum(at + 1, len(data) - 1)]
    found = (lead >= 0xE3) & (lead <= 0xE9) | (lead == 0xE0) & (second >= 0xB8) | (lead == 0xF0) & (second >= 0xA0)
    found |= (lead == 0xE1) & ((second <= 0x82) | (second == 0x9E) | (second == 0x9F))
    at, lead = at[found], lead[found]
    return np.concatenate([at, at + 3 + (lead == 0xF0)])


def words(texts: Texts, kept: np.ndarray = ALNUM, fold: bool = True, kinds: np.ndarray | None = None,
          cuts: np.ndarray | None = None) -> Words:
    """Maximal runs of ``kept`` bytes within each text; ``fold`` ignores the case of
    ASCII and Latin-1 letters. Runs are also cut where bytes of kinds 1 and 2 meet,
    and at the byte positions ``cuts``."""
    n = len(texts.data)
    inside = np.zeros(n + 1, bool)
    inside[:n] = kept[texts.data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = np.zeros(n + 1, bool)
    ends[1:] = inside[:-1] & ~inside[1:]
    borders = texts.offsets
    starts[borders] = inside[borders]
    after = borders[borders > 0]
    ends[after] |= inside[after - 1]
    if kinds is not None:
        kind = kinds[texts.data]
        cut = np.flatnonzero(kind[1:] + kind[:-1] == 3) + 1
        starts[cut] = ends[cut] = True
    if cuts is not None:
        cut = cuts[(cuts > 0) & inside[cuts] & inside[cuts - 1]]
        starts[cut] = ends[cut] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    hashes = SubstringHashes(lower(texts.data) if fold else texts.data)(starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, borders))


def grams(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within one text, and the index of each run's first word."""
    count = len(found.hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(count, np.uint64)
    for j, weight in enumerate(powers(BASES[1], n)):
        total += found.hashes[j:j + count] * weight
    text = found.text_of()
    at = np.flatnonzero(text[:count] == text[n - 1:])
    return mix(total[at]), at


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start ... start + length - 1 of every range, one range after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def joined(texts: Texts, found: Words, kept: np.ndarray = ALNUM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words found (runs of ``kept`` bytes) with one space after each: bytes, and each word's start and end."""
    lengths = found.ends - found.starts
    ends = np.cumsum(lengths + 1) - 1
    letters = np.ones(lengths.sum() + len(lengths), bool)
    letters[ends] = False
    data = np.full(len(letters), 0x20, np.uint8)
    data[letters] = texts.data[kept[texts.data]]
    return data, ends - lengths, ends


def crossing(texts: Texts, starts: np.ndarray) -> np.ndarray:
    """The index of the text that holds each byte position."""
    return np.searchsorted(texts.offsets, starts, "right") - 1


def column(values: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """A numpy array as an Arrow column; unsigned 64-bit hashes become signed longs."""
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values, kind)

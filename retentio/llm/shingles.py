"""Word shingles of a text as sets of 64-bit fingerprints, and their MinHash signatures."""

from __future__ import annotations

import numpy as np

#: Odd base whose powers weigh the places of a text, and odd factor that spreads the result over all bits.
BASE = 0x5851F42D4C957F2D
SPREAD = np.uint64(0x9E3779B97F4A7C15)
EMPTY = np.empty(0, dtype=np.uint64)


class Powers:
    """Powers of BASE and of its inverse modulo 2^64, as many as the longest text so far needed."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def reach(cls, length: int) -> None:
        if len(cls.up) <= length:
            size = max(1 << 16, 1 << int(length).bit_length())
            cls.up, cls.down = (
                np.multiply.accumulate(np.array([1] + [step] * size, dtype=np.uint64)) for step in (BASE, pow(BASE, -1, 2**64))
            )


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values of an array that isn't empty."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted fingerprints of the distinct `words`-word shingles of a text.

    A-Z count as lower case and words are parted by ASCII white space. A text
    with fewer words is one shingle; a text without words has none.
    """
    parts = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not parts:
        return EMPTY
    codes = np.frombuffer(b" ".join(parts), dtype=np.uint8)
    Powers.reach(len(codes))
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(Powers.up[: len(codes)] * codes, out=sums[1:])
    ends = np.append(np.flatnonzero(codes == 32), len(codes))
    starts = np.append(0, ends[:-1] + 1)
    n = min(words, len(parts))
    starts, ends = starts[: len(starts) - n + 1], ends[n - 1 :]
    prints = (sums[ends] - sums[starts]) * Powers.down[starts]
    prints ^= prints >> np.uint64(32)
    return distinct(prints * SPREAD)


def minhash(prints: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each pair of factor and offset, the least value over a set of fingerprints that isn't empty."""
    values = (prints >> np.uint64(32)).astype(np.uint32)[:, None]
    least = np.full(len(factors), np.iinfo(np.uint32).max, dtype=np.uint32)
    for at in range(0, len(values), 512):
        block = values[at : at + 512] * factors
        block += offsets
        np.minimum(least, block.min(axis=0), out=least)
    return least

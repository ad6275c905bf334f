"""Words of a text as numpy arrays: their places and 64-bit hashes.

Everything here works on whole arrays of code points, so a text costs a few
vector operations however many words it has.
"""

from __future__ import annotations

from functools import cache
from hashlib import blake2b
from typing import NamedTuple

import numpy as np

_POWERS = 1 << 16


class Words(NamedTuple):
    hashes: np.ndarray  # uint64
    starts: np.ndarray  # code points
    ends: np.ndarray  # exclusive


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers() -> np.ndarray:
    return np.cumprod(np.full(_POWERS, 0x9E3779B97F4A7C15, dtype=np.uint64))


@cache
def alphanumeric() -> np.ndarray:
    """For every code point, whether it is a letter or a digit."""
    return np.fromiter((chr(i).isalnum() for i in range(0x110000)), dtype=bool, count=0x110000)


def not_blank(points: np.ndarray) -> np.ndarray:
    """True outside blanks, which are U+0020 and U+0009 to U+000D."""
    return (points != 32) & ((points < 9) | (points > 13))


def words_of(points: np.ndarray, inside: np.ndarray) -> Words:
    """Maximal runs of code points for which ``inside`` is true."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return Words(np.empty(0, np.uint64), starts, ends)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)
    letters = mixed(points[inside].astype(np.uint64) + np.uint64(1))
    hashes = np.add.reduceat(letters * _powers()[place & (_POWERS - 1)], first)
    return Words(mixed(hashes ^ lengths.astype(np.uint64)), starts, ends)


def stretch_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of stretches of bytes, read eight at a time; eight more bytes must follow the last one.

    Stretches of over 64 bytes are hashed one by one.
    """
    lengths = ends - starts
    eight = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    hashes, rows = lengths.astype(np.uint64), np.arange(len(starts))
    for k in range(8):
        rows = rows[lengths[rows] > 8 * k]
        spare = (8 * np.clip(8 * (k + 1) - lengths[rows], 0, 7)).astype(np.uint64)
        part = eight[starts[rows] + 8 * k].astype(np.uint64) >> spare
        hashes[rows] = mixed(hashes[rows] * np.uint64(0x9E3779B97F4A7C15) + part)
    for row in rows[lengths[rows] > 64]:
        hashes[row] = int.from_bytes(blake2b(data[starts[row] : ends[row]], digest_size=8).digest())
    return hashes


def windows(hashes: np.ndarray, offsets: range | tuple[int, ...]) -> np.ndarray:
    """One hash for each position, of the words at these offsets from it; the last offset is the largest."""
    n = max(0, len(hashes) - offsets[-1])
    total = np.zeros(n, np.uint64)
    for k, offset in enumerate(offsets):
        total += hashes[offset : offset + n] * _powers()[k]
    return mixed(total)


def repeated(values: np.ndarray) -> np.ndarray:
    """True where a value occurs more than once."""
    ordered = np.sort(values)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(values), bool)
    return twice[np.minimum(np.searchsorted(twice, values), len(twice) - 1)] == values


def repeated_runs(hashes: np.ndarray, widths: tuple[int, ...]) -> list[np.ndarray]:
    """For each width, shortest first, the places where a run of so many words begins that occurs more than once.

    A repeated run begins with a repeated shorter run, so only those places
    are looked at for the next width.
    """
    found, at = [], np.arange(len(hashes))
    for width in widths:
        at = at[at <= len(hashes) - width]
        total = np.zeros(len(at), np.uint64)
        for k in range(width):
            total += hashes[at + k] * _powers()[k]
        at = at[repeated(total)]
        found.append(at)
    return found


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """True for each of ``n`` words that lies in a window of ``width`` words from one of these distinct places."""
    steps = np.zeros(n + 1, np.int32)
    steps[starts] += 1
    steps[starts + width] -= 1
    return np.cumsum(steps[:n]) > 0

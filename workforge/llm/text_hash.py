"""Vectorised hashing of words and byte ranges over Arrow batches of texts.

A range's hash is a difference of two prefix sums of ``value(byte) * BASE**i``
modulo 2**64, shifted back by the inverse power, so any range of a text is
hashed in constant time and equal ranges hash alike wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_VALUES = np.random.RandomState(7).randint(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUES_LOWER = _VALUES[_LOWER]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of BASE and of its inverse, as far as any text so far needed them."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) <= n:
            size = 1 << max(21, int(n).bit_length())
            steps = np.full(size, BASE, dtype=np.uint64)
            steps[0] = 1
            cls.up = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = pow(BASE, -1, 1 << 64)
            cls.down = np.cumprod(steps, dtype=np.uint64)
        return cls.up, cls.down


def slices(texts: pa.Array, most: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``first, data, bounds``: runs of whole texts of about ``most`` bytes; text ``first + i`` is ``data[bounds[i]:bounds[i + 1]]``.

    Null texts are empty. A longer text is a run of its own.
    """
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if not len(texts):
        return
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, where, data = texts.buffers()
    ends = np.frombuffer(where, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, side="right")) - 1)
        yield first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def prefix_sums(data: np.ndarray, values: np.ndarray = _VALUES) -> np.ndarray:
    up, _ = _Powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    _, down = _Powers.upto(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_sets(data: np.ndarray, bounds: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``length``-word shingles, A-Z lower-cased.

    A text of fewer words has one shingle, all of it; one without words has none.
    """
    space = _SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    starts = np.flatnonzero(~space & (edge[:-1] | np.concatenate(([True], space[:-1]))))
    ends = np.flatnonzero(~space & (edge[1:] | np.concatenate((space[1:], [True])))) + 1
    hashes = range_hashes(prefix_sums(data, _VALUES_LOWER), starts, ends)
    rolled = np.zeros(len(hashes), dtype=np.uint64)
    factors = [pow(0xD6E8FEB86659FD93, i + 1, 1 << 64) for i in range(length)]
    for i, factor in enumerate(factors[: len(hashes)]):
        rolled[: len(hashes) - i] += hashes[i:] * np.uint64(factor)
    rolled = mix(rolled)
    of_text = np.searchsorted(starts, bounds)
    for a, b in zip(of_text[:-1].tolist(), of_text[1:].tolist(), strict=True):
        if b - a >= length:
            own = np.sort(rolled[a : b - length + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif b > a:
            whole = sum(int(h) * f for h, f in zip(hashes[a:b], factors, strict=False)) + b - a
            yield mix(np.array([whole & _MASK], dtype=np.uint64))
        else:
            yield np.zeros(0, dtype=np.uint64)

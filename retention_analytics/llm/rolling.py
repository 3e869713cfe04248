"""Fingerprints of words, shingles and spans over blocks of text, in numpy.

An Arrow batch of texts is cut into blocks of about a megabyte, so that the
arrays of one task stay small whatever the batch holds; only a single text
longer than that makes a larger block.  Fingerprints are 64-bit; steps that
must not confuse two texts combine two of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

# Odd multipliers; their powers are invertible modulo 2**64.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_INVERSES = tuple(pow(b, -1, 1 << 64) for b in BASES)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; equal inputs only give equal outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


def signed(x: np.ndarray) -> np.ndarray:
    """The same bits as Spark's signed bigint."""
    return np.ascontiguousarray(x).view(np.int64)


class Spans:
    """Fingerprints of any span of a sequence, each in constant time."""

    def __init__(self, values: np.ndarray, which: int = 0):
        n = len(values)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * _powers_of(BASES[which], n), out=self.sums[1:])
        self.inverse = _powers_of(_INVERSES[which], n + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Fingerprints of [start, end)."""
        length = (end - start).astype(np.uint64)
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + length)

    def windows(self, length: int) -> np.ndarray:
        """Fingerprints of every window of ``length`` elements."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[length:] - self.sums[:n]) * self.inverse[:n] + np.uint64(length))


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE[data]


def text_blocks(
    batch: pa.RecordBatch, column: str = "text", size: int = BLOCK_BYTES
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(rows, bytes, offsets) of consecutive rows; a null text is empty."""
    texts = batch.column(column)
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        own = offsets[row : end + 1]
        yield slice(row, end), data[own[0] : own[-1]], own - own[0]
        row = end


def words(data: np.ndarray, offsets: np.ndarray, fold: bool = False):
    """Fingerprint of every word, where each text's words begin, and each word's first byte.

    Words are runs of bytes other than space, tab, newline, vertical tab, form
    feed and carriage return; ``fold`` lower-cases A-Z first.
    """
    if fold:
        data = LOWER[data]
    at = np.flatnonzero(~SPACE[data])
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), at
    first = np.ones(len(at), bool)
    first[1:] = np.diff(at) != 1
    begins = np.searchsorted(at, offsets[:-1])
    first[begins[begins < len(at)]] = True
    begin = np.flatnonzero(first)
    length = np.diff(np.append(begin, len(at)))
    place = np.arange(len(at)) - np.repeat(begin, length)
    values = _BYTE[data[at]] * _powers_of(BASES[0], int(length.max()))[place]
    prints = mix(np.add.reduceat(values, begin) + length.astype(np.uint64))
    return prints, np.searchsorted(at[begin], offsets), at[begin]


def rows_of(offsets: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which text each position lies in."""
    return np.searchsorted(offsets, at, "right") - 1


def seed_runs(values: np.ndarray, offsets: np.ndarray, gram: int, length: int):
    """Runs of windows that hang on one seed: (seed, second print, row, start, windows, again).

    Every window of ``length`` elements is represented by the least fingerprint
    among its grams.  Equal windows have equal seeds, wherever they stand, so
    only runs that share a seed can hold repeated windows.  The second print
    covers all that the run's windows cover.  ``again`` tells that the seed comes
    up more than once in the run, as it must where a window repeats inside it.  A
    text gives about 2 / (length - gram + 2) runs an element.
    """
    grams = Spans(values).windows(gram)
    least, width, reach = grams, 1, length - gram + 1
    while width * 2 <= reach:
        least = np.minimum(least[:-width], least[width:]) if len(least) > width else least[:0]
        width *= 2
    if width < reach:
        step = reach - width
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
    ends = np.repeat(offsets[1:], np.diff(offsets))[: len(least)]
    starts = np.flatnonzero(np.arange(length, length + len(least)) <= ends)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return none.view(np.uint64), none.view(np.uint64), none, none, none, none.view(bool)
    seeds = least[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (seeds[1:] != seeds[:-1]) | (np.diff(starts) != 1)
    begin = np.flatnonzero(new)
    count = np.diff(np.append(begin, len(starts)))
    start = starts[begin]
    whole = Spans(values, 1).of(start, start + count + (length - 1))
    row = rows_of(offsets, start)
    met = np.append(0, np.cumsum(grams[: len(least)] == least))
    again = met[start + count - 1] > met[start]
    return seeds[begin], whole, row, start - offsets[row], count, again

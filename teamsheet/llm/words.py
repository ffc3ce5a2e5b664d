"""Splits the texts of an Arrow batch into hashed words at NumPy speed.

A word's hash is a polynomial in its bytes modulo 2**64, mixed afterwards. It depends on the word
alone, not on its place, so equal words agree over tasks, runs and machines. Two given different
words share a hash with a chance of about 1 in 10**18.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_SEGMENT = 1 << 18
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Everything in ASCII but digits and letters.
PUNCTUATION = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_powers: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i for every i up to size."""
    if len(_powers.get("up", ())) <= size:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size + 1, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def folding_table(separators: bytes) -> bytes:
    """Maps A-Z to lower case and every separator to a space."""
    return bytes(0x20 if b in separators else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts (one more entry than texts)."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.empty(0, np.uint8)
    return raw, bounds - bounds[0]


def hashed_words(column: pa.Array, separators: bytes = WHITE_SPACE, leading: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and each text's first word (one more entry than texts).

    Null and empty texts have no words. Words end at separators and at the end of a text. With
    ``leading``, only so many bytes from the start of each word are hashed.
    """
    raw, bounds = text_bytes(column)
    table = np.frombuffer(folding_table(separators), np.uint8)
    hashes, places, at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    firsts = bounds[:-1][np.diff(bounds) > 0]
    while at < len(raw):
        end = _segment_end(raw, table, firsts, at)
        folded = table[raw[at:end]]
        inside = folded != 0x20
        joins = inside[1:] & inside[:-1]
        inner = firsts[np.searchsorted(firsts, at, "right") : np.searchsorted(firsts, end)] - at
        joins[inner - 1] = False
        joins = np.concatenate(([False], joins, [False]))
        starts = np.flatnonzero(inside & ~joins[:-1])
        ends = np.flatnonzero(inside & ~joins[1:]) + 1
        if leading:
            ends = np.minimum(ends, starts + leading)
        up, down = _power_tables(end - at)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((folded + np.uint64(1)) * up[: end - at])))
        hashes.append(mixed((sums[ends] - sums[starts]) * down[starts]))
        places.append(starts + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), bounds)


def _segment_end(raw: np.ndarray, table: np.ndarray, firsts: np.ndarray, at: int) -> int:
    """The last place, about a segment further, that lies between two words."""
    size = _SEGMENT
    while at + size < len(raw):
        gaps = np.flatnonzero(table[raw[at + size // 2 : at + size]] == 0x20)
        if len(gaps):
            return at + size // 2 + int(gaps[-1]) + 1
        k = np.searchsorted(firsts, at + size, "right") - 1
        if k >= 0 and firsts[k] > at:
            return int(firsts[k])
        size *= 2
    return len(raw)


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 2 << 20, most_rows: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that each holds at most most_rows rows and most_bytes of text, or a single row."""
    for batch in batches:
        sizes = np.cumsum(np.diff(text_bytes(batch.column(column))[1]))
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            end = min(start + most_rows, max(start + 1, int(np.searchsorted(sizes, done + most_bytes, "right"))))
            yield batch.slice(start, end - start)
            start = end

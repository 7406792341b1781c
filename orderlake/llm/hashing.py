"""Vectorised hashing of words and word sequences in Arrow text columns.

Texts are handled as the UTF-8 bytes Arrow already holds, many documents at a
time. A word's hash is a polynomial of its bytes taken from one running sum
over the batch, so no word is ever built as a Python object. Hashes are 64 bits
wide and depend on nothing but the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_STEP = 1 << 19  # bytes hashed at a time, which bounds the 8-byte temporaries
_BASE = 0x9E3779B97F4A7C15 | 3
_MASK = (1 << 64) - 1
BATCH_BYTES = 4 << 20


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    out[1:] = base
    return np.multiply.accumulate(out)


_POWER = _powers(_BASE, _STEP)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), _STEP + 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the finaliser of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)


_PRIMES = [
    np.uint64(p)
    for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
]


def _turned(h: np.ndarray, bits: int) -> np.ndarray:
    return h << np.uint64(bits) | h >> np.uint64(64 - bits)


def _with_number(h: np.ndarray, number: np.ndarray) -> np.ndarray:
    p1, p2, _, p4, _ = _PRIMES
    return _turned(h ^ _turned(number * p2, 31) * p1, 27) * p1 + p4


def _finished(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(33))) * _PRIMES[1]
    h = (h ^ (h >> np.uint64(29))) * _PRIMES[2]
    return h ^ (h >> np.uint64(32))


def xxhash_texts(data: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """What Spark's ``xxhash64`` gives for the ``size`` bytes from each position; they must be fewer than 32."""
    p1, p2, p3, _, p5 = _PRIMES
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    numbers = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    h = np.uint64(42) + p5 + size.astype(np.uint64)
    for done in range(0, int(size.max(initial=0)) - 7, 8):
        some = np.flatnonzero(size >= done + 8)
        h[some] = _with_number(h[some], numbers[at[some] + done])
    some = np.flatnonzero(size & 4)
    four = numbers[at[some] + (size[some] & -8)] & np.uint64(0xFFFFFFFF)
    h[some] = _turned(h[some] ^ four * p1, 23) * p2 + p3
    for k in range(3):
        some = np.flatnonzero((size & 3) > k)
        h[some] = _turned(h[some] ^ padded[at[some] + (size[some] & -4) + k] * p5, 11) * p1
    return _finished(h)


def xxhash_numbers(h: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """What Spark's ``xxhash64`` gives if a column of longs follows those that have given ``h``."""
    return _finished(_with_number(h + _PRIMES[4] + np.uint64(8), numbers))


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags that is true for the bytes inside the given closed ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Words between white space: everything but space and the controls tab to carriage return.
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: Words of letters and digits: ASCII ones, and every byte of a character beyond ASCII.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def _folded() -> np.ndarray:
    byte = np.arange(256)
    return _BYTE_VALUE[np.where((byte >= 0x41) & (byte <= 0x5A), byte + 32, byte)]


#: Hash value of each byte with A-Z read as a-z.
LOWER = _folded()


def pieces(batches: Iterator[pa.RecordBatch], text: str, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds about ``most`` bytes of ``text``; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_bytes(batch.column(text))[1]
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[start] + most, "right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (one more entry for the end); NULL is empty."""
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    width = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return held[at[0] : at[-1]], at - at[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each text's first word (one more entry for the end).

    ``data`` and ``offsets`` come from :func:`text_bytes`. A word is a maximal
    run, within one text, of bytes that ``is_word`` flags; case is ignored.
    """
    cut = np.unique(offsets)
    starts, inverse, low, high = [], [], [], []
    total, scale, unscale = np.uint64(0), 1, 1
    step_inverse = int(_INVERSE[_STEP])
    before = False
    for lo in range(0, len(data), _STEP):
        part = data[lo : lo + _STEP]
        flags = is_word[part]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(LOWER[part] * _POWER[: len(part)], out=sums[1:])
        sums = sums * np.uint64(scale) + total
        previous = np.empty_like(flags)
        previous[0], previous[1:] = before, flags[:-1]
        inside = cut[np.searchsorted(cut, lo) : np.searchsorted(cut, lo + len(part))] - lo
        first, last = flags & ~previous, previous & ~flags
        first[inside] = flags[inside]
        last[inside] = previous[inside]
        begin = np.flatnonzero(first)
        starts.append(begin + lo)
        low.append(sums[begin])
        inverse.append(_INVERSE[begin] * np.uint64(unscale))
        high.append(sums[np.flatnonzero(last)])
        total, before = sums[-1], bool(flags[-1])
        scale = scale * int(_POWER[-1]) * _BASE & _MASK
        unscale = unscale * step_inverse & _MASK
    if before:
        high.append(np.array([total]))
    if not starts:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    at = np.concatenate(starts)
    hashes = mix((np.concatenate(high) - np.concatenate(low)) * np.concatenate(inverse))
    return hashes, np.searchsorted(at, offsets)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words that start at each position, as far as so many follow."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.full(n, length, np.uint64)
    for k in range(length):
        out = (out ^ words[k : k + n]) * np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
    return out

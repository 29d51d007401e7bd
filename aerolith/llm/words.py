"""Whole texts as arrays of word fingerprints, without a Python object per word.

A word is a run of bytes other than space and the five ASCII controls tab to
carriage return; A-Z count as a-z. A word's fingerprint is a polynomial over
its bytes modulo 2**64, taken from running sums, so a batch of texts costs a
few passes over its bytes. Equal words have equal fingerprints; two different
words share one with a chance near 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SEGMENT = 1 << 18  # bytes hashed at once; bounds the working arrays
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers.get("up", ())) < n:
        inverse = np.uint64(pow(int(_BASE), -1, 2**64))
        for name, base in (("up", _BASE), ("down", inverse)):
            table = np.full(max(n, _SEGMENT + 1), base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Fingerprint of an ordered pair of fingerprints."""
    return scramble(first * np.uint64(0xD6E8FEB86659FD93) + second)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the n + 1 offsets of the texts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2] if len(texts) else None
    all_bytes = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return all_bytes[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[slice]:
    """Ranges of texts of about ``most_bytes`` together, one text at least.

    Work that needs several numbers for each word goes range by range, which
    bounds its memory whatever the batch holds.
    """
    _, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
        yield slice(at, to)
        at = to


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and past-the-end byte of every word, and the n + 1 word offsets of the texts."""
    filled = ~_SPACE[data]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    before = np.empty(len(data), bool)
    before[:1] = True
    before[1:] = ~filled[:-1]
    starts = np.flatnonzero(filled & (before | breaks[:-1]))
    after = np.empty(len(data), bool)
    after[-1:] = True
    after[:-1] = ~filled[1:]
    ends = np.flatnonzero(filled & (after | breaks[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_fingerprints(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words of all texts in a row, and the n + 1 word offsets.

    Null and empty texts have no words.
    """
    data, offsets = text_bytes(texts)
    starts, ends, bounds = word_spans(data, offsets)
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        # Whole words only; a word longer than a segment is a segment of its own.
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + _SEGMENT, "right")))
        up, down = _power_tables(int(ends[to - 1] - low) + 1)
        piece = data[low:ends[to - 1]]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_VALUE[piece] * up[:len(piece)], out=sums[1:])
        first = starts[at:to] - low
        out[at:to] = (sums[ends[at:to] - low] - sums[first]) * down[first]
        at = to
    return scramble(out), bounds

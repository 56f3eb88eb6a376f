"""Words of many texts at once: splitting and hashing Arrow string arrays with numpy.

Texts are handled as UTF-8 bytes. Every separator that the operators use is ASCII, so
splitting bytes gives the same words as splitting characters, whatever the language.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at a time, which bounds the memory of a task; a longer text goes alone.
CHUNK_BYTES = 2 << 20

# Bytes from which on a word is hashed by itself instead of together with others.
LONG_WORD = 512

# Bytes that belong to words: everything but blanks (space and \t to \r).
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False

# Bytes that belong to words of letters and digits; bytes of non-ASCII characters count as letters.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[0x41:0x5B] += 0x20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FIRST, _SECOND = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_HEAD = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * _FIRST
    x = (x ^ (x >> np.uint64(27))) * _SECOND
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of some texts in order: ``data[start[i]:end[i]]`` is word i, of text ``text[i]``.

    Words ``first[t]`` to ``first[t + 1] - 1`` are those of text t.
    """

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        length = self.end - self.start
        out = mix(eight[self.start] & _HEAD[np.minimum(length, 8)] ^ length.astype(np.uint64) * _MULTIPLIER)
        for i in np.flatnonzero(length > LONG_WORD):
            digest = hashlib.blake2b(self.data[self.start[i] : self.end[i]], digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
        rest, at = np.flatnonzero((length > 8) & (length <= LONG_WORD)), 8
        while len(rest):
            left = length[rest] - at
            out[rest] = mix((out[rest] + _MULTIPLIER) ^ eight[self.start[rest] + at] & _HEAD[np.minimum(left, 8)])
            rest, at = rest[left > 8], at + 8
        return out


def split(texts: pa.Array, word_bytes: np.ndarray, lower: bool = False) -> Words:
    """Split texts without nulls into runs of ``word_bytes``."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    if lower:
        data = ASCII_LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    begins[cuts] = inside[cuts + 1]
    ends[cuts - 1] = inside[cuts]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, bounds)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(data, bounds, start, end, text, first)


def by_chunk(texts: pa.Array, apply: Callable[..., pa.Array], *others: pa.Array) -> pa.Array:
    """``apply`` to parts of the texts (null as empty) with about ``CHUNK_BYTES`` each, and join what it returns."""
    texts = pc.fill_null(texts, "")
    total = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    parts, at = [], 0
    while at < len(texts) or not parts:
        to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + CHUNK_BYTES, "right")))
        parts.append(apply(*(x.slice(at, to - at) for x in (texts, *others))))
        at = to
    return pa.concat_arrays(parts)


def whole(text: np.ndarray, length: int) -> np.ndarray:
    """For each word, whether ``length`` words from it on belong to the same text."""
    out = np.zeros(len(text), bool)
    if len(text) >= length:
        out[: len(text) - length + 1] = text[: len(text) - length + 1] == text[length - 1 :]
    return out


def grams(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` words from each word on; it means nothing where ``whole`` is false."""
    out = np.zeros(len(hashes), np.uint64)
    factors = mix(np.arange(1, length + 1, dtype=np.uint64) * _MULTIPLIER) | np.uint64(1)
    for i, factor in enumerate(factors[: len(hashes)]):
        out[: len(hashes) - i] += hashes[i:] * factor
    return mix(out)


def _sliding(values: np.ndarray, width: int, best: np.ufunc, fill: int) -> np.ndarray:
    """Best of the ``width`` values from each on; beyond the end counts as ``fill``."""
    out, have = np.concatenate([values, np.full(width, fill, values.dtype)]), 1
    while have < width:
        step = min(have, width - have)
        out[:-step] = best(out[:-step], out[step:])
        have += step
    return out[: len(values)]


def lowest(values: np.ndarray, window: np.ndarray, width: int) -> np.ndarray:
    """Lowest of the ``width`` values from each on where ``window`` says that they are one window, else 0."""
    return np.where(window, _sliding(values, width, np.minimum, 2**64 - 1), np.uint64(0))


def winnowed(values: np.ndarray, lows: np.ndarray, width: int) -> np.ndarray:
    """Whether each value is the lowest of some window; ``lows`` comes from ``lowest``."""
    highest = _sliding(lows[::-1], width, np.maximum, 0)[::-1]
    return (highest == values) & (values > 0)


def covered(marks: np.ndarray, length: int) -> np.ndarray:
    """Whether each word lies in a marked window of ``length`` words (marks are at their first words)."""
    edge = np.zeros(len(marks) + length, np.int64)
    at = np.flatnonzero(marks)
    edge[at] += 1
    edge[at + length] -= 1
    return np.cumsum(edge)[: len(marks)] > 0


def lists(values: pa.Array, text: np.ndarray, n_texts: int) -> pa.ListArray:
    """One list per text from values in the order of their texts."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n_texts + 1)), pa.int32()), values)

"""Quality rules: how far zstandard compresses a text, as a whole and in fixed chunks.

Repetitive text compresses much better than prose, encoded or random text much worse.
Both depend on the length, because a short text has little to refer back to, so every
band of lengths has limits of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm import words

# From this many bytes on: least and greatest original size per compressed size.
TEXT_LIMITS = ((0, 0.0, 3.0), (200, 1.1, 3.5), (1000, 1.3, 4.0), (4000, 1.5, 4.5), (20000, 1.6, 5.0))
CHUNK_LIMITS = ((0, 0.0, 3.5), (200, 1.05, 4.5), (1000, 1.2, 5.0))
CHUNK_BYTES = 4096
# Share of a text's chunks that may lie outside their limits.
BAD_CHUNKS = 0.25
LEVEL = 3

MIN_WORDS = 50
# A text fails if more than this percentage of its words lies in repeated three-word windows.
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
BLANKS = b" \t\n\x0b\x0c\r"

FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_TYPE = ", ".join([*(f"{x}: bigint" for x in FEATURES), "ratio: double", "bad_chunks: double", "compresses: boolean"])


def _within(ratio: float, size: int, limits: tuple) -> bool:
    _, least, most = next(x for x in reversed(limits) if size >= x[0])
    return least <= ratio <= most


def compression(text: bytes, packer: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """Ratio of the whole text, share of chunks outside their limits, and whether both are acceptable."""
    if not text:
        return 0.0, 0.0, False
    ratio = len(text) / len(packer.compress(text))
    parts = [text[i : i + CHUNK_BYTES] for i in range(0, len(text), CHUNK_BYTES)]
    if len(parts) > 1:
        bad = sum(not _within(len(x) / len(packer.compress(x)), len(x), CHUNK_LIMITS) for x in parts) / len(parts)
    else:
        bad = 0.0
    return ratio, bad, bad <= BAD_CHUNKS and _within(ratio, len(text), TEXT_LIMITS)


def _repeated_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip(BLANKS)]
    return len(lines) - len(set(lines))


def _repeated_words(found: words.Words) -> np.ndarray:
    """Whether each word lies in a window of three that its text holds twice or more."""
    own = words.mix(found.text.astype(np.uint64) + np.uint64(1))
    at = np.flatnonzero(words.whole(found.text, REPEAT_WINDOW))
    window = words.grams(found.hashes(), REPEAT_WINDOW)[at] ^ own[at]
    order = np.argsort(window)
    same = window[order[1:]] == window[order[:-1]]
    twice = np.zeros(len(found.text), bool)
    twice[at[order[1:][same]]] = True
    twice[at[order[:-1][same]]] = True
    return words.covered(twice, REPEAT_WINDOW)


def _measure(texts: pa.Array) -> pa.Array:
    found = words.split(texts, words.NOT_BLANK)
    n = len(texts)
    per_byte = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[found.bounds])
    n_words = np.diff(found.first)
    characters = words.NOT_BLANK[found.data] & (found.data & 0xC0 != 0x80)
    raw = [found.data[a:b].tobytes() for a, b in zip(found.bounds, found.bounds[1:])]
    packer = zstandard.ZstdCompressor(level=LEVEL)
    ratio, bad, fits = zip(*(compression(x, packer) for x in raw)) if n else ((), (), ())
    columns = [
        n_words, per_byte(characters), per_byte(SYMBOLS[found.data]), [_repeated_lines(x) for x in raw],
        np.bincount(found.text[_repeated_words(found)], minlength=n),
    ]
    arrays = [pa.array(x, pa.int64()) for x in columns]
    arrays += [pa.array(ratio, pa.float64()), pa.array(bad, pa.float64()), pa.array(fits, pa.bool_())]
    return pa.StructArray.from_arrays(arrays, [*FEATURES, "ratio", "bad_chunks", "compresses"])


def judge_compression(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one more column ``quality``: measurements of the text and the verdict ``kept``.

    ``quality`` holds the counts in ``FEATURES``, the compression ``ratio``, the share
    ``bad_chunks``, ``compresses`` (both within limits), ``base_failed`` (too few
    words, or too many in repeated windows) and ``kept`` (compresses and not
    base_failed). A null or empty text has no words and is not kept. Other columns
    pass through untouched, except that an own column ``quality`` is replaced.
    One pass, no shuffle.
    """
    @F.arrow_udf(f"struct<{_TYPE}>")
    def measure(texts: pa.Array) -> pa.Array:
        return words.by_chunk(texts, _measure)

    out = docs.withColumn("quality", measure(F.col(text)))
    q = F.col("quality")
    failed = (q.n_words < MIN_WORDS) | (100 * q.n_repeat_words > MAX_REPEATED_PERCENT * q.n_words)
    return out.withColumn("quality", q.withField("base_failed", failed).withField("kept", ~failed & q.compresses))

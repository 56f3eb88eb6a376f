"""Plain Python statements of what the corpus operators return, for (doc_id, text) rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _covered(n_words: int, starts: list[int], length: int) -> list[bool]:
    marks = [False] * n_words
    for start in starts:
        marks[start : start + length] = [True] * length
    return marks


def repeated_lines(rows):
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    texts, holders = [(i, (text or "").split("\n")) for i, text in rows], defaultdict(list)
    for i, lines in texts:
        for k in {key(x) for x in lines}:
            if len(k) >= 20:
                holders[k].append(i)
    for i, lines in texts:
        kept = [x for x in lines if len(holders.get(key(x), ())) < 3 or max(holders[key(x)]) == i]
        yield i, len(lines), len(lines) - len(kept), sha256("\n".join(kept))


def repeated_passages(rows, window=35):
    texts = [(i, WORD.findall(text or "")) for i, text in rows]
    seen = Counter(tuple(w[k : k + window]) for _, w in texts for k in range(len(w) - window + 1))
    for i, w in texts:
        starts = [k for k in range(len(w) - window + 1) if seen[tuple(w[k : k + window])] > 1]
        gone = _covered(len(w), starts, window)
        yield i, len(w), sum(gone), sha256(" ".join(x for x, g in zip(w, gone) if not g))


def contamination(rows, items):
    windows = defaultdict(set)
    for item, text in items:
        w = ALPHANUMERIC.findall((text or "").translate(LOWER))
        length = min(len(w), 10)
        for k in range(len(w) - length + 1 if length else 0):
            windows[tuple(w[k : k + length])].add(item)
    lengths = {len(x) for x in windows}
    for i, text in rows:
        w, hit, found = ALPHANUMERIC.findall((text or "").translate(LOWER)), set(), set()
        for length in lengths:
            for k in range(len(w) - length + 1):
                if tuple(w[k : k + length]) in windows:
                    found |= windows[tuple(w[k : k + length])]
                    hit.update(range(k, k + length))
        ids = sorted(str(x) for x in found if x is not None)
        yield i, len(w), len(hit), len(ids), sha256(",".join(ids)), bool(hit)


def text_counts(rows):
    for i, text in rows:
        text, seen, repeated = text or "", set(), 0
        w = WORD.findall(text)
        for line in text.split("\n"):
            if WORD.search(line):
                repeated += line in seen
                seen.add(line)
        threes = Counter(zip(w, w[1:], w[2:]))
        n = sum(_covered(len(w), [k for k in range(len(w) - 2) if threes[tuple(w[k : k + 3])] > 1], 3))
        symbols = sum(x in "#*$%&|<>" for x in text)
        yield i, len(w), sum(map(len, w)), symbols, repeated, n, len(w) < 50 or 100 * n > 50 * len(w)


_ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)


def secrets(rows):
    for i, text in rows:
        text = text or ""
        spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        n = Counter(kind for _, kind, _ in spans)
        listed = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(spans))
        yield i, n[0], n[1], n[2], sha256(listed)


def similarity(one: str, other: str) -> float:
    """Weighted Jaccard similarity of five-word shingles."""
    counts = []
    for text in (one, other):
        w = WORD.findall(text)
        size = min(5, len(w))
        counts.append(Counter(tuple(w[k : k + size]) for k in range(len(w) - size + 1 if w else 0)))
    union = sum((counts[0] | counts[1]).values())
    return sum((counts[0] & counts[1]).values()) / union if union else 0.0

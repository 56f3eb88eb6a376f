"""Removal of repeated strings against a plain search for them."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from contrail.llm import jobs, substrings


def removed(rows, length=400):
    texts = [(i, (text or "").encode()) for i, text in rows]
    seen = Counter(hashlib.blake2b(t[k : k + length], digest_size=12).digest() for _, t in texts for k in range(len(t) - length + 1))
    for i, t in texts:
        marks = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - length + 1):
            if seen[hashlib.blake2b(t[k : k + length], digest_size=12).digest()] > 1:
                marks[k : k + length] = True
        kept = np.frombuffer(t, np.uint8)[~marks[:-1]].tobytes()
        yield i, len(t), len(t) - len(kept), int((marks[:-1] & ~np.roll(marks, 1)[:-1]).sum()), hashlib.sha256(kept).hexdigest()


def found(docs, length):
    rows = substrings.remove_substrings(docs, length=length).collect()
    return Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in rows)


def test_every_document(spark, folder, rows):
    assert Counter(map(tuple, jobs.repeated_strings(spark, folder).collect())) == Counter(removed([r[:2] for r in rows]))


def odd_texts(seed):
    """Made-up texts of few letters with shared passages, long runs and periods."""
    rng = random.Random(seed)
    word = lambda letters, n: "".join(rng.choices(letters, k=n))
    shared = [word("abcdefgh", 60) for _ in range(4)]
    texts = [word("ab", 5) + rng.choice(shared)[rng.randint(0, 20) :] + word("abc", rng.randint(0, 60)) + rng.choice(shared) for _ in range(150)]
    return texts + ["x" * 300, "xy" * 200, word("abcdefghijk", 31) * 3, "Ä" * 90 + "é" * 50, "", None, "short"]


@pytest.mark.parametrize("length, most, piece", [(40, 2048, 1 << 20), (40, 2, 1 << 20), (12, 1, 100), (4, 2048, 64)])
def test_odd_texts(spark, make_docs, monkeypatch, length, most, piece):
    monkeypatch.setattr(substrings, "MOST_SITES", most)
    monkeypatch.setattr(substrings, "PIECE", piece)
    rows = [*enumerate(odd_texts(length)), (3, "twice " * 20), (3, "twice " * 20), (None, "no id")]
    assert found(make_docs(rows).repartition(3), length) == Counter(removed(rows, length))


def test_empty_table(make_docs):
    assert not found(make_docs([]), 400)


def test_sites_without_a_common_window():
    which, first, end = substrings.repeated_parts(pa.array([b"abcdX", b"Yabcd"], pa.binary()), 5)
    assert not len(which) and not len(first) and not len(end)


@pytest.mark.parametrize("letters", [1, 2, 5])
def test_long_prefixes_of_neighbouring_suffixes(letters):
    text = np.append(np.random.default_rng(letters).integers(0, letters, 300), 255).astype(np.uint8)
    for length in (1, 3, 8, 20):
        order = substrings.suffix_order(text, length)
        rotations = [np.roll(text, -i)[:length].tobytes() for i in order]
        assert rotations == sorted(rotations)
        assert substrings.long_prefixes(text[order - 1], length).tolist() == [k for k in range(1, len(text)) if rotations[k] == rotations[k - 1]]

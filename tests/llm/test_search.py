"""Ranked search against scores of every document, in whole numbers."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from contrail.llm import search
from tests.llm.brute import ALPHANUMERIC, LOWER


def terms(text):
    return ALPHANUMERIC.findall((text or "").translate(LOWER))


def ranking(docs, items):
    bags = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, size = sum(bool(b) for _, b in bags), sum(sum(b.values()) for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    out = set()
    for item, text in set(items):
        scores = []
        for i, bag in bags:
            m = 25 + 75 * sum(bag.values()) * n_docs // size
            scores.append((sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                               for t in terms(text) if t in bag), i))
        best = sorted((x for x in scores if x[0] > 0), key=lambda x: (-x[0], x[1] is None, x[1] or 0))[:10]
        out |= {(item, k, i, score) for k, (score, i) in enumerate(best, 1)}
    return out


def found(spark, docs, items):
    docs = spark.createDataFrame([(i, t, 0, "own") for i, t in docs], "doc_id bigint, text string, score int, rank string")
    items = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id string, text string, score int")
    return {tuple(r) for r in search.search(docs.repartition(3), items).collect()}


def test_every_rank_and_score(spark, folder, rows):
    docs = [r[:2] for r in rows]
    items = [(str(r.item_id), r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    assert found(spark, docs, items) == ranking(docs, items)


@pytest.mark.parametrize("block", [1, 5, 100])
def test_odd_texts_in_several_blocks_of_queries(spark, monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK_TERMS", block)
    rng, vocabulary = random.Random(block), ["Red", "red", "green", "blue", "Äpfel", "x1", "if", "so"]
    text = lambda n: " ".join(rng.choices(vocabulary, range(1, 9), k=rng.randint(0, n)))
    docs = [(i, text(9)) for i in range(300)] + [(5, "Äpfel"), (None, "Äpfel"), (7, None), (8, ""), (9, "- . -"), (10, "blue " * 50_000)]
    items = [(f"q{i}", text(5)) for i in range(12)] + [("none", None), ("q", "blue blue Äpfel"), ("q", "blue blue Äpfel")]
    assert found(spark, docs, items) == ranking(docs, items)


def test_empty_tables(spark):
    assert found(spark, [], [("q", "a b")]) == set()
    assert found(spark, [(1, "a b")], []) == set()


@pytest.mark.parametrize("leaf", [1, 2, 7, 500])
def test_trees_find_what_a_full_comparison_finds(monkeypatch, leaf):
    monkeypatch.setattr(search, "LEAF_DOCS", leaf)
    rng = np.random.default_rng(leaf)
    for n_rows, n_terms in [(1, 1), (40, 3), (400, 30)]:
        table = rng.integers(0, 10 ** rng.integers(1, 10), (n_rows, n_terms)) * (rng.random((n_rows, n_terms)) < 0.3)
        row, term = np.nonzero(table)
        tree = search.BallTree(term, table[row, term], np.searchsorted(row, np.arange(n_rows + 1)), n_terms)
        for _ in range(20):
            query = rng.integers(0, 3, n_terms)
            terms = np.flatnonzero(query)
            scores = table @ query
            best = [i for i in np.lexsort((np.arange(n_rows), -scores))[:10] if scores[i] > 0]
            rows, values = tree.best(terms, query[terms], 10)
            assert rows.tolist() == best and values.tolist() == scores[best].tolist()
            for (start, end), limit in zip(tree.spans, tree.limits(terms, query[terms])):
                assert limit >= scores[tree.order[start:end]].max()


def test_balls_without_a_match_are_ruled_out():
    group = np.repeat(np.arange(8), 128)
    tree = search.BallTree(group, 1000 + np.arange(1024) % 10, np.arange(1025), 8)
    terms, counts = np.array([3]), np.array([2])
    _, scores = tree.best(terms, counts, 10)
    promising = [leaf for leaf, limit in enumerate(tree.limits(terms, counts)) if not tree.children[leaf] and limit >= scores[-1]]
    assert len(promising) == 1

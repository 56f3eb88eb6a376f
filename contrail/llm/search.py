"""Ranked lexical search: the documents that match each query best, by exact integer scores.

A document is a sparse vector with a whole number for each query term that it holds, and its
score is the inner product with the query's term counts. Each task arranges its documents in
ball trees. The centre and radius of a ball bound what any document inside can score; the
most promising ball is opened first, and a ball that can't beat the best documents so far is
left out unopened. Bounds are rounded up, so no document is lost, and only leaves are scored.

Queries are a stated set that every document meets. They go out in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm import words
from contrail.llm.tables import stored

BEST = 10

# Distinct terms of the queries of one block, counted for each query; a longer query has a block to itself.
BLOCK_TERMS = 1 << 15

# A tree holds documents with about so many entries in all, and a leaf so many documents.
TREE_ENTRIES, LEAF_DOCS = 1 << 22, 128

# Floating-point sums here are off by less than this share of what was added up.
ROUNDING = 1e-10


def _terms(texts: pa.Array, vocabulary: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each text (all, or places in a sorted vocabulary), how often each occurs, its text, and the size of all texts."""
    found = words.split(texts, words.ALPHANUMERIC, lower=True)
    terms, text = found.hashes(), found.text
    if vocabulary is not None:
        place = np.searchsorted(vocabulary, terms)
        known = vocabulary[np.minimum(place, len(vocabulary) - 1)] == terms if len(vocabulary) else np.zeros(len(terms), bool)
        terms, text = place[known].astype(np.uint64), text[known]
    order = np.lexsort((terms, text))
    terms, text = terms[order], text[order]
    starts = np.flatnonzero(np.concatenate([[True], (terms[1:] != terms[:-1]) | (text[1:] != text[:-1])])[: len(terms)])
    return terms[starts], np.diff(np.append(starts, len(terms))), text[starts], np.diff(found.first)


@dataclass
class Queries:
    """A block of queries: ``terms`` are places in ``vocabulary``, those of query i from ``first[i]`` to ``first[i + 1]``."""

    ids: pa.Array
    id_kind: str
    vocabulary: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    first: np.ndarray


def _blocks(queries: DataFrame) -> Iterator[Queries]:
    """Distinct queries in blocks of about ``BLOCK_TERMS`` terms, taken to the driver one after the other."""
    kind = pa.struct([("terms", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])

    def bag(texts: pa.Array) -> pa.Array:
        def part(texts: pa.Array) -> pa.Array:
            terms, counts, text, _ = _terms(texts, None)
            lists = [words.lists(pa.array(x), text, len(texts)) for x in (terms.view(np.int64), counts)]
            return pa.StructArray.from_arrays([x.cast(pa.list_(pa.int64())) for x in lists], fields=list(kind))

        return words.by_chunk(texts, part)

    bags = F.arrow_udf(bag, "struct<terms: array<bigint>, counts: array<bigint>>")
    ids = queries.select("item_id")
    kinds = ids.limit(0).toArrow().schema.field(0).type, ids.schema[0].dataType.simpleString()
    rows, size = [], 0
    for row in queries.distinct().select("item_id", bags("text").alias("bag")).toLocalIterator():
        if rows and size + len(row.bag.terms) > BLOCK_TERMS:
            yield _block(rows, *kinds)
            rows, size = [], 0
        rows.append(row)
        size += len(row.bag.terms)
    if rows:
        yield _block(rows, *kinds)


def _block(rows: list, id_type: pa.DataType, id_kind: str) -> Queries:
    terms = np.array([t for r in rows for t in r.bag.terms], np.int64).view(np.uint64)
    vocabulary, place = np.unique(terms, return_inverse=True)
    return Queries(pa.array([r.item_id for r in rows], id_type), id_kind, vocabulary, place, np.array([c for r in rows for c in r.bag.counts], np.int64),
                   np.cumsum([0, *(len(r.bag.terms) for r in rows)]))


def _vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Number of terms of each document, and how often it holds each of the vocabulary."""
    kind = pa.struct([("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])

    def count(texts: pa.Array) -> pa.Array:
        def part(texts: pa.Array) -> pa.Array:
            terms, counts, text, n = _terms(texts, vocabulary)
            lists = [words.lists(pa.array(x.astype(np.int32)), text, len(texts)) for x in (terms, counts)]
            return pa.StructArray.from_arrays([pa.array(n, pa.int64()), *lists], fields=list(kind))

        return words.by_chunk(texts, part)

    counted = F.arrow_udf(count, "struct<n: bigint, terms: array<int>, counts: array<int>>")
    return docs.select("doc_id", counted("text").alias("v")).select("doc_id", "v.*")


def _flat(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False)


def _totals(vectors: DataFrame, n_terms: int) -> tuple[int, int, np.ndarray]:
    """Documents with terms, terms of all documents, and documents that hold each term of the vocabulary.

    Every task adds up its own documents, so one row per term and task is shuffled.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, docs, size = np.zeros(n_terms, np.int64), 0, 0
        for batch in batches:
            n = batch.column("n").to_numpy()
            docs, size = docs + int(np.count_nonzero(n)), size + int(n.sum())
            held += np.bincount(_flat(batch.column("terms")), minlength=n_terms)
        term = np.concatenate([[-2, -1], np.flatnonzero(held)])
        yield pa.RecordBatch.from_arrays([pa.array(term, pa.int64()), pa.array(np.concatenate([[docs, size], held[held > 0]]), pa.int64())], ["term", "n"])

    sums = {r.term: r.n for r in vectors.select("n", "terms").mapInArrow(add, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    held = np.array([sums.get(t, 0) for t in range(n_terms)], np.int64)
    return sums.get(-2, 0), sums.get(-1, 0), held


class BallTree:
    """Documents as sparse rows of whole numbers, in balls that are halved until they are leaves.

    Row i has ``values[first[i]:first[i + 1]]`` at ``terms``. Rows that come first win ties.
    """

    def __init__(self, terms: np.ndarray, values: np.ndarray, first: np.ndarray, n_terms: int) -> None:
        self.terms, self.values, self.first, self.n_terms = terms, values, first, n_terms
        self.squares = self._sums(np.square(values, dtype=float), np.arange(len(first) - 1))
        self.order, self.spans, self.children, self.radii, centres = np.arange(len(first) - 1), [], [], [], []
        self._grow(0, len(self.order), centres)
        self.centres, self.radii = np.array(centres).T.copy(), np.array(self.radii)
        entries, _ = self._entries(self.order)
        self.terms, self.values = terms[entries], values[entries]
        self.first = np.concatenate([[0], np.cumsum(np.diff(first)[self.order])])

    def _entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the entries of some rows, and where those of each row begin among them."""
        sizes = self.first[rows + 1] - self.first[rows]
        begins = np.cumsum(sizes) - sizes
        return np.repeat(self.first[rows] - begins, sizes) + np.arange(sizes.sum()), np.append(begins, sizes.sum())

    def _sums(self, entries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Sum of the entries of each row."""
        _, begins = self._entries(rows)
        return np.bincount(np.repeat(np.arange(len(rows)), np.diff(begins)), entries, len(rows))

    def _distances(self, rows: np.ndarray, point: np.ndarray) -> np.ndarray:
        """Upper limits of the distances from some rows to a point."""
        at, _ = self._entries(rows)
        squares = self.squares[rows] + point @ point
        return np.sqrt(np.maximum(squares - 2 * self._sums(self.values[at] * point[self.terms[at]], rows), 0) + ROUNDING * squares)

    def _mean(self, rows: np.ndarray) -> np.ndarray:
        at, _ = self._entries(rows)
        return np.bincount(self.terms[at], self.values[at], self.n_terms) / len(rows)

    def _grow(self, start: int, end: int, centres: list[np.ndarray]) -> int:
        rows, node = self.order[start:end], len(self.spans)
        centre = self._mean(rows)
        away = self._distances(rows, centre)
        self.spans.append((start, end))
        self.children.append(())
        self.radii.append(away.max())
        centres.append(centre)
        if end - start > LEAF_DOCS:
            one = self._distances(rows, self._mean(rows[[away.argmax()]]))
            other = self._distances(rows, self._mean(rows[[one.argmax()]]))
            self.order[start:end] = rows[np.argsort(one - other, kind="stable")]
            middle = (start + end) // 2
            self.children[node] = self._grow(start, middle, centres), self._grow(middle, end, centres)
        return node

    def limits(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """For each ball, a number that no score of a row inside exceeds."""
        return (counts @ self.centres[terms] + math.sqrt(counts @ counts) * self.radii) * (1 + ROUNDING) + 1

    def best(self, terms: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``n`` rows with the highest scores above 0, and their scores."""
        query = np.zeros(self.n_terms, np.int64)
        query[terms] = counts
        limits = self.limits(terms, counts)
        rows, scores, open_balls = np.zeros(0, np.int64), np.zeros(0, np.int64), [(-limits[0], 0)]
        while open_balls:
            limit, node = heappop(open_balls)
            if len(scores) == n and -limit < scores[-1]:
                break
            for child in self.children[node]:
                heappush(open_balls, (-limits[child], child))
            if not self.children[node]:
                start, end = self.spans[node]
                a, b = self.first[start], self.first[end]
                sums = np.concatenate([[0], np.cumsum(self.values[a:b] * query[self.terms[a:b]])])
                found = sums[self.first[start + 1 : end + 1] - a] - sums[self.first[start:end] - a]
                good = np.flatnonzero(found >= (scores[-1] if len(scores) == n else 1))
                rows, scores = np.concatenate([rows, self.order[start + good]]), np.concatenate([scores, found[good]])
                top = np.lexsort((rows, -scores))[:n]
                rows, scores = rows[top], scores[top]
        return rows, scores


def _search(vectors: DataFrame, queries: Queries, best: int) -> DataFrame:
    """The best documents for each query of a block among those of each tree."""
    n_docs, size, held = _totals(vectors, len(queries.vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in held], np.int64)
    ids, terms, counts, first = queries.ids, queries.terms, queries.counts, queries.first

    def trees(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, BallTree]]:
        batch = batch.filter(pc.greater(pc.list_value_length(batch.column("terms")), 0))
        batch = batch.take(pc.sort_indices(batch.column("doc_id")))
        ends, at = np.cumsum(pc.list_value_length(batch.column("terms")).to_numpy(), dtype=np.int64), 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + TREE_ENTRIES, "right")))
            docs, at = batch.slice(at, to - at), to
            sizes = pc.list_value_length(docs.column("terms")).to_numpy()
            term, n = _flat(docs.column("terms")), _flat(docs.column("counts")).astype(np.int64)
            length = 25 + 75 * docs.column("n").to_numpy() * n_docs // size
            values = weights[term] * (1_000_000_000 * n // (1000 * n + 8 * np.repeat(length, sizes)))
            yield docs.column("doc_id"), BallTree(term, values, np.concatenate([[0], np.cumsum(sizes)]), len(weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, tree in trees(batch):
                found = [tree.best(terms[a:b], counts[a:b], best) for a, b in zip(first, first[1:])]
                query = np.repeat(np.arange(len(found)), [len(rows) for rows, _ in found])
                rows, scores = (np.concatenate(x).astype(np.int64) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(query), ids.take(pa.array(query)), docs.take(pa.array(rows)), pa.array(scores)],
                                                 ["query", "item_id", "doc_id", "score"])

    kind = {"item_id": queries.id_kind, "doc_id": vectors.schema["doc_id"].dataType.simpleString()}
    found = vectors.mapInArrow(search, f"query bigint, item_id {kind['item_id']}, doc_id {kind['doc_id']}, score bigint")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
           item_text: str = "text", best: int = BEST) -> DataFrame:
    """The ``best`` highest-scoring documents for every query, ``rank`` 1 being the highest.

    Terms are runs of letters and digits; only A-Z are lower-cased, and non-ASCII characters
    count as letters. A term that ``df`` of N documents hold weighs floor(1000 ln((2N+2)/(2df+1))).
    It counts 10^9 tf div (1000 tf + 8m) times for its tf occurrences in a document, where m is
    25 plus 75 times the document's length in shares of the mean, rounded down. Documents without
    terms (null or empty texts) don't count towards N. Scores are sums over the query's terms,
    repeats included, and only scores above 0 are listed. Equal scores go by doc_id, nulls last.
    Repeated documents are ranked each, repeated queries once; a query without terms finds nothing.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    queries = queries.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    found = [_search(stored(_vectors(docs, block.vocabulary), "term-counts"), block, best) for block in _blocks(queries)]
    if not found:
        return queries.join(docs, F.lit(False)).select("item_id", F.lit(0).alias("rank"), "doc_id", F.lit(0).cast("bigint").alias("score"))
    return reduce(DataFrame.unionAll, found)

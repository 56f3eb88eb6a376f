"""Token ids in binary files, with a minimal perfect hash index for access by key.

A shard is two files. ``<name>.ids`` holds nothing but token ids, one document after the
other, as little-endian unsigned integers of two or four bytes. ``<name>.index`` is an
uncompressed numpy archive with the documents' keys and offsets in file order and the
hash index:

- The hash maps n keys to the numbers 0 to n - 1 without gaps. It is a row of bit tables:
  a key takes the first table in which it had a bit for itself, and its number is the
  count of set bits before that bit.
- Under that number stand the key's place in the file and a fingerprint, by which
  foreign keys are told apart.

A lookup so takes constant time, and the index about a dozen bytes a document.
"""

from __future__ import annotations

import io
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail import storage
from contrail.llm import words
from contrail.llm.tables import stored
from contrail.session import scratch_path

# Bits per key in each table, and keys left over that are then simply listed.
SPREAD = 2
MAX_TABLES = 40
# Pieces of text whose ids a task remembers.
CACHE_PIECES = 1_600_000
_LEVEL_SEED = np.uint64(0xA0761D6478BD642F)


class KeyIndex:
    """Minimal perfect hash over distinct 64-bit keys, with the place and fingerprint of each."""

    def __init__(self, tables: np.ndarray, sizes: np.ndarray, ranks: np.ndarray, places: np.ndarray, prints: np.ndarray):
        self.tables, self.sizes, self.ranks, self.places, self.prints = tables, sizes, ranks, places, prints
        self.starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)

    @staticmethod
    def _bit(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (words.mix(keys + np.array([level + 1], np.uint64) * _LEVEL_SEED) % np.uint64(size)).astype(np.int64)

    @staticmethod
    def _print(keys: np.ndarray) -> np.ndarray:
        return (words.mix(keys ^ _LEVEL_SEED) >> np.uint64(32)).astype(np.uint32)

    @classmethod
    def build(cls, keys: np.ndarray, places: np.ndarray) -> KeyIndex:
        left, tables, sizes = keys.view(np.uint64), [], []
        while len(left):
            size = max(64, SPREAD * len(left)) if len(tables) < MAX_TABLES else max(64, len(left) ** 2)
            bit = cls._bit(left, len(tables), size)
            alone = np.bincount(bit, minlength=size) == 1
            tables.append(alone)
            sizes.append(size)
            left = left[~alone[bit]]
        bits = np.concatenate(tables) if tables else np.zeros(0, bool)
        packed = np.packbits(np.concatenate([bits, np.zeros(-len(bits) % 64, bool)]), bitorder="little").view(np.uint64)
        ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)]).astype(np.uint32)
        out = cls(packed, np.array(sizes, np.int64), ranks, np.zeros(0), np.zeros(0))
        number, order = out._numbers(keys.view(np.uint64)), np.zeros(len(keys), np.int64)
        order[number] = np.arange(len(keys))
        out.places, out.prints = places[order].astype(np.uint32), cls._print(keys.view(np.uint64)[order])
        return out

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 if no table has its bit."""
        number, open_ = np.full(len(keys), -1), np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            bit = self.starts[level] + self._bit(keys[open_], level, int(size))
            word, shift = self.tables[bit >> 6], (bit & 63).astype(np.uint64)
            hit = (word >> shift) & np.uint64(1) > 0
            below = np.bitwise_count(word & ((np.uint64(1) << shift) - np.uint64(1)))
            number[open_[hit]] = (self.ranks[bit >> 6] + below)[hit]
            open_ = open_[~hit]
        return number

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key in the file, -1 for keys that it doesn't have."""
        keys = np.asarray(keys, np.int64).view(np.uint64)
        number = self._numbers(keys)
        known = number >= 0
        known[known] = self.prints[number[known]] == self._print(keys[known])
        return np.where(known, self.places[np.where(known, number, 0)].astype(np.int64) if len(self.places) else -1, -1)


class Encoder:
    """Token ids of texts by a byte-level BPE file of the tokenizers library.

    Its pattern always begins a new piece at a space before a letter, digit or mark. The
    text is cut there, and the ids of pieces are remembered, because most come again.
    Texts that contain a special token are encoded whole.
    """

    _CUT = re.compile(" (?=[!-~¡-ɏ])")
    _UNSAFE = re.compile(" [^!-~¡-ɏ]")
    # Marks after a letter are a piece of their own, so ids of the word without them serve too.
    _MARKED = re.compile(r"(.*[A-Za-zÀ-ÖØ-öø-ɏ])([!-&(-/:-@]+)", re.DOTALL)
    _JOINED = 2000

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.width = 2 if max(vocabulary.values()) < 1 << 16 else 4
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_space[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.known: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        kind = f"<u{self.width}"
        return [np.array(x.ids, kind).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> None:
        """Remember the ids of pieces after a space, encoded many at a time and told apart by their first tokens."""
        alone = [x for x in pieces if " " in x]
        self.known.update(zip(alone, self._ids([" " + x for x in alone])))
        plain = [x for x in pieces if " " not in x]
        for at in range(0, len(plain), self._JOINED):
            part = plain[at : at + self._JOINED]
            data = self._ids([" " + " ".join(part)])[0]
            cuts = (np.flatnonzero(self.after_space[np.frombuffer(data, f"<u{self.width}")]) * self.width).tolist()
            if len(cuts) == len(part):
                self.known.update((x, data[i:j]) for x, i, j in zip(part, cuts, [*cuts[1:], len(data)]))
            else:
                self.known.update(zip(part, self._ids([" " + x for x in part])))

    def _remember(self, pieces: set[str]) -> None:
        """Learn the ids of pieces that aren't known yet. If they get too many, those learned first stay: frequent ones come early."""
        if len(self.known) > CACHE_PIECES:
            self.known = dict(islice(self.known.items(), CACHE_PIECES // 2))
        new = pieces.difference(self.known)
        marked = {x: m.groups() for x in new if (m := self._MARKED.fullmatch(x))}
        marks = list({tail for _, tail in marked.values()}.difference(self.marks))
        self.marks.update(zip(marks, self._ids(marks)))
        stems = {stem for stem, _ in marked.values()}
        self._learn(list(new.difference(marked).union(stems.difference(self.known))))
        self.known.update((x, self.known[a] + self.marks[b]) for x, (a, b) in marked.items())

    def _cut(self, text: str) -> list[str]:
        if any(x in text for x in self.special):
            return [text]
        return self._CUT.split(text) if self._UNSAFE.search(text) or text.endswith(" ") else text.split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        pieces = [self._cut(x) for x in texts]
        self._remember(set().union(*(x[1:] for x in pieces)))
        get = self.known.__getitem__
        return [first + b"".join(map(get, x[1:])) for first, x in zip(self._ids([x[0] for x in pieces]), pieces)]


_ENCODERS: dict[str, Encoder] = {}


def _write(path: str, parts: Iterator[bytes]) -> None:
    where, name = fs.FileSystem.from_uri(path)
    with where.open_output_stream(name) as out:
        for part in parts:
            out.write(part)


def write_tokens(docs: DataFrame, tokenizer: str, folder: str | None = None, end_id: int = 0,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the token ids of every text in ascending order of ``doc_id`` and return the list of shards.

    docs: ``doc_id`` is a whole number. Rows with a null id come first and can be read in
    order only; of rows that repeat an id, a lookup finds the first. A null text is
    empty. ``end_id`` follows every document. tokenizer: path of a byte-level BPE file that
    executors can read. folder: a location that all executors can write to, by default
    a new one below ``spark.checkpoint.dir``.
    Every attempt of a task writes files of its own name; the returned table lists those
    of the successful one, so lost executors leave files that nothing refers to.
    Returns ``shard``, ``path`` (without suffix), ``first`` (ids before the shard),
    ``n_documents``, ``n_ids``.
    """
    folder = storage.qualified(docs.sparkSession, folder or scratch_path(docs.sparkSession, "token-files"))
    where, name = fs.FileSystem.from_uri(folder)
    where.create_dir(name, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ENCODERS.get(tokenizer) or _ENCODERS.setdefault(tokenizer, Encoder(tokenizer))
        end = end_id.to_bytes(encoder.width, "little")
        keys, known, sizes, shard = [], [], [], None
        path = f"{folder}/{uuid.uuid4().hex}"

        def encoded() -> Iterator[bytes]:
            nonlocal shard
            for batch in batches:
                shard = batch.column(2)[0].as_py() if shard is None and len(batch) else shard
                known.append(batch.column(0).is_valid().to_numpy(zero_copy_only=False))
                keys.append(batch.column(0).cast(pa.int64()).fill_null(0).to_numpy())
                parts: list[bytes] = []

                def add(texts: pa.Array) -> pa.Array:
                    parts.append(b"".join(lengths(encoder.encode(texts.to_pylist()))))
                    return pa.nulls(0)

                words.by_chunk(batch.column(1), add)
                yield from parts

        def lengths(ids: list[bytes]) -> Iterator[bytes]:
            for x in ids:
                sizes.append(len(x) // encoder.width + 1)
                yield x + end

        _write(f"{path}.ids", encoded())
        if not sizes:
            where, name = fs.FileSystem.from_uri(f"{path}.ids")
            where.delete_file(name)
            return
        key, valid = np.concatenate(keys), np.flatnonzero(np.concatenate(known))
        distinct, first = np.unique(key[valid], return_index=True)
        index = KeyIndex.build(distinct, valid[first])
        out = io.BytesIO()
        np.savez(out, keys=key, valid=np.concatenate(known), sizes=np.array(sizes, np.int64), width=encoder.width,
                 tables=index.tables, table_sizes=index.sizes, ranks=index.ranks, places=index.places, prints=index.prints)
        _write(f"{path}.index", iter([out.getvalue()]))
        yield pa.RecordBatch.from_pydict({"shard": [shard], "path": [path], "n_documents": [len(sizes)], "n_ids": [sum(sizes)]})

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).repartitionByRange(F.col("doc_id").asc_nulls_first())
    rows = rows.sortWithinPartitions(F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
    shards = rows.withColumn("shard", F.spark_partition_id().cast("bigint")).mapInArrow(
        write, "shard bigint, path string, n_documents bigint, n_ids bigint")
    shards = stored(shards, "token-shards")
    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return shards.select("shard", "path", before.alias("first"), "n_documents", "n_ids")


class Shard:
    """A shard opened for reading."""

    def __init__(self, path: str):
        self.files, self.name = fs.FileSystem.from_uri(f"{path}.ids")
        with self.files.open_input_file(self.name[: -len("ids")] + "index") as source:
            held = np.load(io.BytesIO(source.read()))
            self.keys, self.valid, self.width = held["keys"], held["valid"], int(held["width"])
            self.offsets = np.concatenate([[0], np.cumsum(held["sizes"])])
            self.index = KeyIndex(*(held[x] for x in ("tables", "table_sizes", "ranks", "places", "prints")))

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Key, offset and ids of every document, found by its key; only null and repeated keys are taken in order."""
        place, own = self.index.find(self.keys), np.arange(len(self.keys))
        if (place[self.valid] < 0).any():
            raise ValueError(f"the index of {self.name} lacks keys of its documents")
        first = np.zeros(len(own), bool)
        valid = np.flatnonzero(self.valid)
        first[valid[np.unique(self.keys[valid], return_index=True)[1]]] = True
        place = np.where(first, place, own)
        # Neighbours in the file are read together.
        block = self.offsets[place] * self.width // words.CHUNK_BYTES
        cuts = np.flatnonzero((np.diff(place) != 1) | (np.diff(block) != 0)) + 1
        with self.files.open_input_file(self.name) as source:
            for part in np.split(place, cuts):
                start, end = self.offsets[part[0]], self.offsets[part[-1] + 1]
                ids = np.frombuffer(source.read_at(int(end - start) * self.width, int(start) * self.width), f"<u{self.width}")
                for at in part.tolist():
                    yield (self.keys[at].item() if self.valid[at] else None, self.offsets[at].item(),
                           ids[self.offsets[at] - start : self.offsets[at + 1] - start])

    def lookup(self, keys: list[int]) -> list[np.ndarray | None]:
        """Ids of the documents with the given keys, None for keys that the shard doesn't have."""
        with self.files.open_input_file(self.name) as source:
            return [None if at < 0 else np.frombuffer(source.read_at(
                int(self.offsets[at + 1] - self.offsets[at]) * self.width, int(self.offsets[at]) * self.width), f"<u{self.width}")
                for at in self.index.find(np.array(keys, np.int64))]


def read_tokens(shards: DataFrame) -> DataFrame:
    """Per document in the files: ``doc_id``, ``start`` (ids before it in all files), ``n_tokens``, ``ids_crc32``.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = [(key, first + start, len(ids), zlib.crc32(ids.astype("<u4"))) for key, start, ids in Shard(path).documents()]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    tasks = min(shards.count(), max(int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions")), shards.sparkSession.sparkContext.defaultParallelism))
    dealt = shards.select("path", "first").repartitionByRange(max(tasks, 1), "first")
    return dealt.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")

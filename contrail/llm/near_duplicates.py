"""Near-duplicate detection with weighted MinHash signatures made by throwing darts.

A text is the multiset of its five-word shingles. Every unit of weight of a shingle is a
region at which the same endless sequence of darts is thrown in every text: each dart
has an arrival time and hits one coordinate of the signature. A coordinate keeps its
earliest dart. Two texts then agree in a coordinate with the probability of their
weighted Jaccard similarity, and since darts beyond a time that fills all coordinates
need not be thrown, a signature costs little more than reading the text.

Bands of coordinates select candidates. A sketch, one byte of each coordinate, tells most
unlike texts apart; the similarity of the others is computed exactly. Every two texts that
share a band are compared, unless they are known to be in one class; the texts of crowded
bands in blocks, so that no task sees a whole band.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm import words
from contrail.llm.tables import row_key, stored

SHINGLE = 5
SIMILARITY = 0.8
# At a similarity of 0.8 all bands miss a pair with a probability of 3 in 100,000.
BANDS, BAND_ROWS = 20, 4
_COORDINATES = BANDS * BAND_ROWS
# Texts of a crowded band are compared in blocks of about this many.
BLOCK = 256
# Shingles of two blocks that are compared at a time.
_COLUMNS = 4096
# Darts thrown at first per text; they leave a coordinate empty with a probability of 1 in 1600.
_DARTS = _COORDINATES * (np.log(_COORDINATES) + 3)
_EMPTY = np.uint64(2**64 - 1)
_STEP = np.uint64(0xD1342543DE82EF95)


def _shingles(found: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles, equal ones numbered, sorted by text; and the text of each.

    A text of fewer words than a shingle is one shingle of all its words.
    """
    hashes, n_words = found.hashes(), np.diff(found.first)
    ok = words.whole(found.text, SHINGLE)
    hashed, text = words.grams(hashes, SHINGLE)[ok], found.text[ok]
    for length in range(1, SHINGLE):
        at = found.first[:-1][n_words == length]
        hashed = np.concatenate([hashed, words.grams(hashes, length)[at]])
        text = np.concatenate([text, found.text[at]])
    order = np.lexsort((hashed, text))
    hashed, text = hashed[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (hashed[1:] != hashed[:-1]) | (text[1:] != text[:-1])
    number = np.arange(len(text)) - np.maximum.accumulate(np.where(new, np.arange(len(text)), 0))
    return np.where(number > 0, words.mix(hashed + number.astype(np.uint64) * _STEP), hashed), text


def signatures(elements: np.ndarray, text: np.ndarray, n_texts: int, coordinates: int = _COORDINATES,
               darts: float = _DARTS) -> np.ndarray:
    """Earliest dart per text (row) and coordinate (column), for elements of weight one.

    A dart is stored as its arrival time in the upper and part of its hash in the lower half.
    """
    earliest = np.full(n_texts * coordinates, _EMPTY)
    weight = np.bincount(text, minlength=n_texts)
    until = darts / np.maximum(weight, 1)

    def wait(state: np.ndarray) -> np.ndarray:
        return -np.log(((state >> np.uint64(11)) + 0.5) / 2.0**53)

    state = words.mix(elements + _STEP)
    time = wait(state)
    at = np.flatnonzero(time < until[text])
    while True:
        while len(at):
            dart = words.mix(state[at] ^ _STEP)
            hit = text[at] * coordinates + ((dart >> np.uint64(32)) % np.uint64(coordinates)).astype(np.int64)
            stamp = time[at].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
            np.minimum.at(earliest, hit, stamp | dart & np.uint64(0xFFFFFFFF))
            state[at] = words.mix(state[at] + _STEP)
            time[at] += wait(state[at])
            at = at[time[at] < until[text[at]]]
        short = (earliest.reshape(n_texts, coordinates) == _EMPTY).any(axis=1) & (weight > 0)
        if not short.any():
            return earliest.reshape(n_texts, coordinates)
        until[short] *= 2
        at = np.flatnonzero(short[text] & (time < until[text]))


def _signature(text: Column) -> Column:
    """``bands``, one hash per band of the signature, and its ``sketch``; null for a text without words."""
    def sign(texts: pa.Array) -> pa.Array:
        elements, of = _shingles(words.split(texts, words.NOT_BLANK))
        darts = signatures(elements, of, len(texts))
        rows = darts.reshape(len(texts), BANDS, BAND_ROWS)
        joined = np.zeros((len(texts), BANDS), np.uint64)
        for i in range(BAND_ROWS):
            joined = words.mix(joined + _STEP ^ rows[:, :, i])
        joined = words.mix(joined + np.arange(BANDS, dtype=np.uint64))
        ends = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * BANDS)
        bands = pa.ListArray.from_arrays(ends, pa.array(joined.view(np.int64).ravel()))
        sketch = pa.Array.from_buffers(pa.binary(_COORDINATES), len(texts), [None, pa.py_buffer(darts.astype(np.uint8))])
        none = np.bincount(of, minlength=len(texts)) == 0
        return pa.StructArray.from_arrays([bands, sketch.cast(pa.binary())], ["bands", "sketch"], mask=pa.array(none))

    @F.arrow_udf("bands array<bigint>, sketch binary")
    def signature(texts: pa.Array) -> pa.Array:
        return words.by_chunk(texts, sign)

    return signature(text)


def _least_agreement(similarity: float) -> float:
    """Coordinates in which the sketches of alike texts agree at least, but for one pair in 100,000."""
    return _COORDINATES * similarity - 5 * np.sqrt(_COORDINATES * similarity * (1 - similarity))


def _sketch_rows(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(len(sketches), _COORDINATES)


def _perhaps_alike(one: Column, other: Column, similarity: float) -> Column:
    """Whether two sketches agree in as many coordinates as those of alike texts do."""
    least = _least_agreement(similarity)

    @F.arrow_udf("boolean")
    def perhaps(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array((_sketch_rows(left) == _sketch_rows(right)).sum(axis=1) >= least)

    return perhaps(one, other)


def _similarity(one: Column, other: Column) -> Column:
    """Weighted Jaccard similarity of the shingles of two texts."""
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        n = len(left)
        both = [_shingles(words.split(x, words.NOT_BLANK)) for x in (left, right)]
        own = words.mix(np.arange(1, n + 1, dtype=np.uint64))
        keyed = [hashes ^ own[of] for hashes, of in both]
        shared = np.bincount(both[0][1][np.isin(keyed[0], keyed[1])], minlength=n)
        total = sum(np.bincount(of, minlength=n) for _, of in both) - shared
        return pa.array(shared / np.maximum(total, 1))

    @F.arrow_udf("double")
    def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        return words.by_chunk(left, compare, right.fill_null(""))

    return similarity(one, other)


def _shared_bands(texts: DataFrame) -> DataFrame:
    """Members (node, band) of all bands that several texts share, with the ``weight`` of the text: the sizes of its bands."""
    members = texts.select("node", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(shared, "band"), "shared-bands")
    weights = members.groupBy("node").agg(F.sum("n").alias("weight"))
    return stored(members.select("node", "band").join(weights, "node"), "band-members")


def _with_leaders(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of members (node, band, weight): each with the heaviest and the lightest one of its band."""
    one = F.struct("weight", "node")
    leaders = members.groupBy("band").agg(F.array(F.max(one), F.min(one)).alias("leaders"))
    pairs = members.join(leaders, "band").select("node", F.explode("leaders.node").alias("leader")).where("node != leader")
    return pairs.select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()


def _blocks(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Members (node, class, block) of every two blocks (band, low, high) of a band that have to be compared.

    The largest class of a band has blocks of its own, which aren't compared with each other.
    """
    named = members.select("node", "band").join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    named = stored(named, "named-members")
    sizes = named.groupBy("band", "class").agg(F.count("*").alias("n"))
    sizes = sizes.groupBy("band").agg(F.max(F.struct("n", "class")).alias("main"), F.sum("n").alias("n")).where("main.n < n")
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    sizes = sizes.select("band", F.col("main.class").alias("main"), blocks(F.col("n") - F.col("main.n")).alias("others"),
                         blocks(F.col("main.n")).alias("own"))
    number = F.xxhash64("node")
    block = F.when(F.col("class") == F.col("main"), F.col("others") + F.pmod(number, "own")).otherwise(F.pmod(number, "others"))
    placed = named.join(sizes, "band").withColumn("block", block.cast("int"))
    last = F.when(F.col("class") == F.col("main"), F.col("others")).otherwise(F.col("others") + F.col("own")) - 1
    met = placed.withColumn("met", F.explode(F.sequence(F.lit(0), last)))
    return met.select("band", F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high"), "node", "class", "block")


def _sides(members: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the members of either block, which may be the same, and which two of them are of different classes."""
    block, kind = (members.field(x).to_numpy() for x in ("block", "class"))
    left, right = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
    return left, right, kind[left][:, None] != kind[right]


def _perhaps_linked(band: Column, members: Column, similarity: float) -> Column:
    """The members (node, class, block, bands, sketch) whose sketches allow a link to another class.

    Two texts that share several bands count in the first of them only.
    """
    least = _least_agreement(similarity)

    def choose(band: int, members: pa.StructArray) -> pa.Array:
        left, right, apart = _sides(members)
        sketches = _sketch_rows(members.field("sketch"))
        one, other = np.nonzero(apart & ((sketches[left][:, None] == sketches[right]).sum(axis=2) >= least))
        one, other = left[one], right[other]
        bands = members.field("bands").flatten().to_numpy().reshape(len(members), BANDS)
        first = (bands[one] == bands[other]).argmax(axis=1)
        here = bands[one, first] == band
        return pa.array(np.unique(np.concatenate([one[here], other[here]])))

    @F.arrow_udf("array<struct<node: bigint, class: bigint, block: int>>")
    def chosen(bands: pa.Array, groups: pa.Array) -> pa.Array:
        out = []
        for band, group in zip(bands.to_pylist(), groups):
            found = group.values.take(choose(band, group.values))
            out.append(pa.StructArray.from_arrays([found.field(x) for x in ("node", "class", "block")], ["node", "class", "block"]))
        ends = np.cumsum([0, *map(len, out)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.concat_arrays(out))

    return chosen(band, members)


def _linked(members: Column, similarity: float) -> Column:
    """Links (a, b) between alike members (node, class, block, text) of two blocks, as many as join their classes."""
    def link(members: pa.StructArray) -> list[dict[str, int]]:
        left, right, apart = _sides(members)
        hashes, of = _shingles(words.split(members.field("text"), words.NOT_BLANK))
        size = np.bincount(of, minlength=len(members))
        _, column, times = np.unique(hashes, return_inverse=True, return_counts=True)
        again = times > 1
        column, of = (np.cumsum(again) - 1)[column[again[column]]], of[again[column]]
        order = np.argsort(column, kind="stable")
        column, of = column[order], of[order]
        shared = np.zeros(apart.shape)
        for begin in range(0, int(again.sum()), _COLUMNS):
            part = slice(*np.searchsorted(column, [begin, begin + _COLUMNS]))
            has = np.zeros((len(members), min(_COLUMNS, int(again.sum()) - begin)), np.float32)
            has[of[part], column[part] - begin] = 1
            shared += has[left] @ has[right].T
        alike = apart & (shared / np.maximum(size[left][:, None] + size[right] - shared, 1) >= similarity)
        node, kind, links = members.field("node").to_numpy(), members.field("class").to_numpy().copy(), []
        for i in np.flatnonzero(alike.any(axis=1)):
            others = right[alike[i]]
            joined, at = np.unique(kind[others], return_index=True)
            new = joined != kind[left[i]]
            links += [{"a": int(node[left[i]]), "b": int(node[x])} for x in others[at[new]]]
            kind[np.isin(kind, joined[new])] = kind[left[i]]
        return links

    @F.arrow_udf("array<struct<a: bigint, b: bigint>>")
    def linked(groups: pa.Array) -> pa.Array:
        return pa.array([link(group.values) for group in groups], pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return linked(members)


def _links(members: DataFrame, texts: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) that hold the classes of alike texts (node, bands, sketch, text) together, and the classes (node, class).

    A text that many others resemble, say the original of their changed copies, shares bands
    with more texts than they do with each other, so it leads first and gathers them. Then
    all texts of a band that are still in different classes are compared.
    """
    def side(node: str, column: str) -> DataFrame:
        return texts.select(F.col("node").alias(node), F.col(column).alias(f"{column}_{node}"))

    pairs = _with_leaders(members).join(side("a", "sketch"), "a").join(side("b", "sketch"), "b")
    pairs = stored(pairs.where(_perhaps_alike(F.col("sketch_a"), F.col("sketch_b"), similarity)).select("a", "b"), "candidates")
    pairs = pairs.join(side("a", "text"), "a").join(side("b", "text"), "b")
    found = stored(pairs.where(_similarity(F.col("text_a"), F.col("text_b")) >= similarity).select("a", "b"), "alike")
    classes = connected(found)

    key = ["band", "low", "high"]
    crowds = _blocks(members, classes).join(texts.select("node", "bands", "sketch"), "node")
    crowds = crowds.groupBy(*key).agg(F.collect_list(F.struct("node", "class", "block", "bands", "sketch")).alias("members"))
    crowds = crowds.select(*key, F.explode(_perhaps_linked(F.col("band"), F.col("members"), similarity)).alias("m"))
    crowds = stored(crowds.select(*key, "m.*"), "perhaps-linked").join(texts.select("node", "text"), "node")
    crowds = crowds.groupBy(*key).agg(F.collect_list(F.struct("node", "class", "block", "text")).alias("members"))
    links = stored(crowds.select(F.explode(_linked(F.col("members"), similarity)).alias("l")).select("l.*"), "links-in-blocks")
    if links.isEmpty():
        return found, classes
    return found.union(links).distinct(), connected(links.union(classes.select("class", "node")))


def connected(links: DataFrame, name: str = "links") -> DataFrame:
    """Smallest node of the connected component of every node in ``links`` (a, b): columns node, class.

    Links are replaced round by round: first each node's greater neighbours are linked to
    its smallest one, then its smaller neighbours are. Both steps keep the components and
    pull them into stars, in a number of rounds that grows with the logarithm of their size.
    """
    def star(edges: DataFrame, greater: bool) -> DataFrame:
        nearby = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
        if greater:
            nearby = nearby.union(nearby.select("v", "u"))
            low = nearby.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
            moved = nearby.where("v > u").join(low, "u").select(F.col("v").alias("b"), F.col("low").alias("a"))
        else:
            nearby = nearby.select(F.col("v").alias("u"), F.col("u").alias("v"))
            low = nearby.groupBy("u").agg(F.min("v").alias("low"))
            moved = nearby.join(low, "u").select(F.explode(F.array("u", "v")).alias("b"), F.col("low").alias("a"))
        return moved.where("a != b").select("a", "b").distinct()

    def total(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct(), name)
    before = total(links)
    while True:
        links = stored(star(star(links, True), False), name)
        now = total(links)
        if now == before:
            return links.select(F.col("b").alias("node"), F.col("a").alias("class"))
        before = now


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Class of near-duplicates of every row of ``docs``.

    Texts are alike if the weighted Jaccard similarity of their five-word shingles is at
    least ``similarity``; classes are the connected components of such links. Equal texts
    are handled as one, so a passage copied a million times is compared once. Texts that
    share a band are compared with a few leaders first, then with all that are in other classes.
    Texts without words are in a class of their own.
    Returns ``row`` (see ``row_key``), ``doc_id``, ``class_id`` (the smallest doc_id of the
    class), ``n_links`` (links to other texts that hold the class together) and ``kept``, true for one row per class:
    the one with ``class_id``, or for rows that repeat it, all of them.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    node = F.xxhash64("text", F.length("text"))
    signed = docs.select(row_key().alias("row"), "doc_id", node.alias("node"), _signature(F.col("text")).alias("signature"))
    signed = stored(signed, "signatures")

    texts = signed.where("signature is not null").groupBy("node").agg(F.first("signature").alias("signature"), F.min("row").alias("row"))
    texts = stored(texts.select("node", "row", "signature.*"), "distinct-texts")
    members = _shared_bands(texts)
    first = texts.join(members.select("node").distinct(), "node")
    whole = docs.select(row_key().alias("row"), "text").join(first, "row").dropDuplicates(["node"])
    links, classes = _links(members, stored(whole.select("node", "bands", "sketch", "text"), "candidate-texts"), similarity)

    degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n_links"))
    named = classes.union(classes.select("class", "class").distinct()).join(degree, "node", "left")
    lone = F.when(F.col("signature").isNotNull(), F.col("node"))
    rows = signed.select("row", "doc_id", lone.alias("node")).join(named, "node", "left")
    rows = rows.withColumn("class", F.coalesce("class", "node"))
    smallest = rows.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("class_id"))
    out = rows.join(smallest, "class", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
    return out.select("row", "doc_id", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                      F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))


def keep_one_per_class(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that ``near_duplicates`` keeps, repeated rows once."""
    found = stored(near_duplicates(docs, doc_id, text), "classes")
    dropped = found.where("not kept").select("row").distinct()
    packed = docs.select(F.struct("*").alias("doc"), row_key(doc_id, text).alias("row"))
    repeated = stored(found.where("kept").groupBy("row").agg(F.count("*").alias("n")).where("n > 1").select("row"), "repeated-rows")
    if repeated.isEmpty():
        return packed.join(dropped, "row", "left_anti").select("doc.*")
    once = packed.join(repeated, "row").dropDuplicates(["row"]).select("doc.*")
    return packed.join(dropped.union(repeated), "row", "left_anti").select("doc.*").union(once)

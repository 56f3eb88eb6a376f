"""Quality classifier by importance resampling.

Two bag-of-n-grams models over hashed words and word pairs are counted: one of target
text (labelled examples), one of all raw text. A document's log weight is the log of
how much likelier the target model makes it than the raw one. Adding Gumbel noise to the
log weights and taking the k highest draws k documents without replacement, in
proportion to their weights.

A few words that target text never has (insults, say) hardly change the weight of a long
document, so the passage with the lowest weight is judged by itself: if target text has
next to none as bad, its document isn't drawn.

Neither judgement may depend on length alone. The weight of a long text is that of its
average stretch of usual length. The lowest of many passages is lower than that of a few,
so it is compared with what target texts of the same length are expected to have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm import words
from contrail.llm.tables import row_key, stored

BUCKET_BITS = 18
# Labelled target documents that are used at most: one half to count the target model, one to set the levels.
MAX_EXAMPLES = 20_000
# Occurrences added to both counts of an n-gram; more keep rare ones from deciding.
PRIOR, PASSAGE_PRIOR = 30, 2
PASSAGE_WORDS = 5
# Texts of more words get the mean log weight of so many of their words.
USUAL_WORDS = 200
# Shares of the held-out examples that lie above the levels for whole documents and for passages.
TARGET_SHARE, PASSAGE_SHARE = 0.995, 0.998
# Log weights are compared in these steps, so that the k-th highest is found by counting.
STEPS = 1 << 20
SEED = 17


def _features(found: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every word, then of every word pair."""
    hashes, pair = found.hashes(), words.whole(found.text, 2)
    both = np.concatenate([hashes, words.grams(hashes, 2)[pair]])
    return (both >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.concatenate([found.text, found.text[pair]])


def count_ngrams(docs: DataFrame, text: Column, is_target: Column) -> DataFrame:
    """Occurrences of each n-gram bucket in all texts (``raw``) and in target texts (``target``).

    Each task sums its documents into one vector, so at most ``2 ** BUCKET_BITS`` rows per task are shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 1 << BUCKET_BITS), np.int64)

        def add(texts: pa.Array, wanted: pa.Array) -> pa.Array:
            bucket, of = _features(words.split(texts, words.NOT_BLANK))
            sums[0] += np.bincount(bucket, minlength=1 << BUCKET_BITS)
            chosen = wanted.to_numpy(zero_copy_only=False).astype(bool)[of]
            sums[1] += np.bincount(bucket[chosen], minlength=1 << BUCKET_BITS)
            return pa.nulls(0)

        for batch in batches:
            words.by_chunk(batch.column(0), add, batch.column(1))
        at = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (at, sums[0][at], sums[1][at])], ["bucket", "raw", "target"])

    partial = docs.select(text.alias("text"), is_target.alias("wanted")).mapInArrow(count, "bucket: bigint, raw: bigint, target: bigint")
    return partial.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))


def log_ratios(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log of target over raw probability per bucket, for documents and for passages.

    At most ``2 ** BUCKET_BITS`` rows reach the driver.
    """
    rows = counts.toPandas()
    raw, target = np.zeros((2, 1 << BUCKET_BITS))
    raw[rows["bucket"]], target[rows["bucket"]] = rows["raw"], rows["target"]
    raw *= target.sum() / max(raw.sum(), 1)
    return tuple(np.log((target + n) / (raw + n)).astype(np.float32) for n in (PRIOR, PASSAGE_PRIOR))


def _weights(text: Column, ratios: np.ndarray, passage_ratios: np.ndarray) -> Column:
    """Log weight of the text and of its lowest passage, and log of its words; null for a text without words."""
    def weigh(texts: pa.Array) -> pa.Array:
        found = words.split(texts, words.NOT_BLANK)
        bucket, of = _features(found)
        n = len(found.text)
        upto = np.concatenate([[0], np.cumsum(passage_ratios[bucket[:n]], dtype=np.float64)])
        ends = np.minimum(np.arange(n) + PASSAGE_WORDS, found.first[found.text + 1])
        lowest = np.full(len(texts), np.inf)
        np.minimum.at(lowest, found.text, upto[ends] - upto[:-1])
        many = np.maximum(np.diff(found.first), 1)
        total = np.bincount(of, ratios[bucket], minlength=len(texts))
        columns = [total * np.minimum(1, USUAL_WORDS / many), lowest, np.log(many)]
        none = np.diff(found.first) == 0
        return pa.StructArray.from_arrays([pa.array(x, mask=none) for x in columns], ["log_weight", "lowest_passage", "log_words"])

    @F.arrow_udf("struct<log_weight: double, lowest_passage: double, log_words: double>")
    def weights(texts: pa.Array) -> pa.Array:
        return words.by_chunk(texts, weigh)

    return weights(text)


def _gumbel(key: Column) -> Column:
    """Gumbel noise that depends on the row key alone, so that reruns draw the same."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(SEED), key), 12) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def kth_highest(values: DataFrame, column: str, k: int) -> int | None:
    """The k-th highest of a column of whole numbers, found by counting ever finer ranges of values."""
    if k < 1:
        return None
    shift, left = 48, k
    inside = values.select(F.col(column).alias("v"))
    while True:
        ranges = inside.groupBy(F.shiftright("v", shift).alias("r")).count().orderBy(F.desc("r")).collect()
        for r, n in ranges:
            if left <= n:
                break
            left -= n
        else:
            return None
        if not shift:
            return r
        inside, shift = inside.where(F.shiftright("v", shift) == r), shift - 16


def held_out(examples: DataFrame) -> DataFrame:
    """The examples that are used (``example``), and which of them set the levels instead of counting the model (``held_out``)."""
    sample = examples.select(F.col("doc_id").alias("example")).where("example is not null").distinct()
    sample = sample.orderBy(F.xxhash64("example"), "example").limit(MAX_EXAMPLES)
    return sample.withColumn("held_out", F.pmod(F.xxhash64(F.lit(SEED), "example"), F.lit(2)) == 1)


def weigh_documents(docs: DataFrame, examples: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: key, id, log weight, noisy score and whether it was drawn.

    ``examples`` lists ids (column ``doc_id``) of target text; the ``MAX_EXAMPLES`` first by
    hash are used. Half of them count the target model. The others, which it hasn't
    seen, set two levels: documents with a passage below the one are never drawn, and
    of the rest as many are drawn as reach the other. Texts without words have no
    weight and are never drawn; rows with equal scores are drawn or left together, so
    copies of a row share their fate. Without examples every document with words is drawn.
    Returns ``row`` (see ``row_key``), ``doc_id``, ``log_weight``, ``lowest_passage`` (adjusted to length),
    ``score``, ``selected``.
    """
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    marked = plain.join(F.broadcast(held_out(examples)), F.col("doc_id") == F.col("example"), "left")
    counts = count_ngrams(marked, F.col("text"), F.coalesce(~F.col("held_out"), F.lit(False)))
    ratios = log_ratios(counts)

    weighed = marked.select(row_key().alias("row"), "doc_id", "held_out", _weights(F.col("text"), *ratios).alias("w"))
    weighed = weighed.select("row", "doc_id", "held_out", "w.*")
    weighed = weighed.withColumn("score", F.col("log_weight") + _gumbel(F.col("row")))
    weighed = stored(weighed.withColumn("step", F.round(F.col("score") * STEPS).cast("bigint")), "weights")
    # How much lower the lowest passage is for each unit of log length.
    slope = weighed.where("held_out").agg(F.regr_slope("lowest_passage", "log_words")).first()[0]
    weighed = weighed.withColumn("lowest_passage", F.col("lowest_passage") - min(slope or 0.0, 0.0) * F.col("log_words"))
    low = lambda column, share: F.coalesce(F.percentile_approx(column, 1 - share, 10_000), F.lit(float("-inf")))
    level, passage = weighed.where("held_out").agg(low("log_weight", TARGET_SHARE), low("lowest_passage", PASSAGE_SHARE)).first()
    sound = F.coalesce(F.col("lowest_passage") >= passage, F.lit(False))
    k = weighed.where(sound & (F.col("log_weight") >= level)).count()
    bar = kth_highest(weighed.where(sound), "step", k)
    drawn = F.lit(False) if bar is None else sound & (F.col("step") >= bar)
    return weighed.select("row", "doc_id", "log_weight", "lowest_passage", "score", drawn.alias("selected"))


def select_documents(docs: DataFrame, examples: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that ``weigh_documents`` draws."""
    rejected = weigh_documents(docs, examples, doc_id, text).where("not selected").select("row").distinct()
    packed = docs.select(F.struct("*").alias("doc"), row_key(doc_id, text).alias("row"))
    return packed.join(rejected, "row", "left_anti").select("doc.*")

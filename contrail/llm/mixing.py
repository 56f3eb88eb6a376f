"""Mixing sources to target weights with a splitting tree of exact block quotas.

Each source is cut into blocks of documents in a permuted order. Its target size fixes
how many blocks the mix takes, going round the source again where the target exceeds it.
A binary tree then deals these quotas to the output shards: at each node, the left half
gets a multivariate hypergeometric draw of what the node has, as if all blocks had been
shuffled and cut in two. So every shard is a fair sample of the mix and all quotas of
blocks hold exactly, while only counts are handled. Shards take consecutive blocks of the permuted
order, which makes their draws disjoint, and shuffle their documents locally. The few
single documents that make up for what whole blocks can't meet get a shard by hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.tables import row_key, stored

WEIGHTS = (5, 2, 1)
# The mix takes no document more often than this.
MAX_REPEATS = 3
SHARDS = 8
BLOCK_WORDS = 50_000
BLOCK_ROWS = 20_000
# Blocks per source at least, so that small sources can be dealt out too.
MIN_BLOCKS = 64
SEED = 29
_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_REPEATS) -> DataFrame:
    """``sources`` (source, source_size, ...) with ``target``, the size that each contributes.

    Sources in ascending order, null last, weigh ``weights`` in turn and share the total
    size accordingly. None exceeds ``most`` times its own size; what it can't take goes to
    the others by weight. With sources ordered by the share at which they fill up, a
    source is full if the total suffices to bring all to its level.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("full_at", "place").rowsBetween(Window.unboundedPreceding, -1)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sources.withColumn("place", place)
    ranked = ranked.withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.pmod("place", F.lit(len(weights)))).cast("double"))
    ranked = ranked.withColumn("full_at", most * F.col("source_size") / F.col("weight"))
    total = F.sum("source_size").over(everything)
    taken = most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    ranked = ranked.withColumns({"total": total, "full": taken + F.col("full_at") * open_weight <= total})
    left = F.col("total") - F.sum(F.when(F.col("full"), most * F.col("source_size")).otherwise(0)).over(everything)
    shared = F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0.0)).over(everything)
    target = F.when(F.col("full"), most * F.col("source_size").cast("double")).otherwise(left * F.col("weight") / shared)
    return ranked.select(*sources.columns, target.alias("target"))


def _uniform(*key: Column) -> Column:
    return (F.shiftrightunsigned(F.xxhash64(F.lit(SEED), *key), 12) + 0.5) / float(1 << 52)


def _hypergeometric(marked: Column, others: Column, draws: Column, uniform: Column) -> Column:
    """How many of ``draws`` items taken from ``marked + others`` are marked, by inverting the distribution.

    The probabilities come from the ratio of neighbouring ones. They are summed over
    nine standard deviations around the mean, beyond which less than 1e-15 lies.
    """
    population = marked + others
    mean = draws * marked / F.greatest(population, F.lit(1))
    spread = F.sqrt(mean * (others / F.greatest(population, F.lit(1)))) * 9 + 9
    low = F.greatest(F.lit(0), draws - others, F.floor(mean - spread)).cast("bigint")
    high = F.least(marked, draws, F.ceil(mean + spread)).cast("bigint")

    def after(p: Column, k: Column) -> Column:
        return p * ((marked - k) / (k + 1.0)) * ((draws - k) / (others - draws + k + 1.0))

    values = F.sequence(low, high)
    start = F.struct(F.lit(1.0).alias("p"), F.lit(0.0).alias("sum"), low.alias("k"))
    total = F.aggregate(values, start, lambda s, k: F.struct(after(s.p, k).alias("p"), (s.sum + s.p).alias("sum"), k.alias("k")))
    bar = total["sum"] * uniform
    found = F.aggregate(F.array(bar), low, lambda _, b: F.aggregate(
        values, start, lambda s, k: F.struct(after(s.p, k).alias("p"), (s.sum + s.p).alias("sum"),
                                             F.when(s.sum < b, k).otherwise(s.k).alias("k"))).k)
    return found


def split_quotas(quotas: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Deal block quotas (source, blocks) to shards: source, shard, first block, number of blocks.

    Each round halves every node of the tree. Within a node, sources draw one after the
    other from what the left half still has to get.
    """
    quota = F.struct("source", "blocks")
    nodes = quotas.agg(F.sort_array(F.collect_list(quota)).alias("quotas"))
    nodes = nodes.select(F.lit(0).alias("low"), F.lit(shards).alias("high"), "quotas")
    for _ in range((shards - 1).bit_length()):
        half = F.floor((F.col("low") + F.col("high") + 1) / 2).cast("int")
        size = F.aggregate("quotas", F.lit(0).cast("bigint"), lambda n, q: n + q.blocks)
        wanted = F.round(size * (half - F.col("low")) / (F.col("high") - F.col("low"))).cast("bigint")
        nodes = nodes.withColumns({"half": half, "size": size, "wanted": wanted})
        begin = F.struct(F.col("size").alias("size"), F.col("wanted").alias("wanted"),
                         F.array().cast("array<bigint>").alias("drawn"))

        def draw(s: Column, q: Column) -> Column:
            n = _hypergeometric(q.blocks, s["size"] - q.blocks, s.wanted, _uniform(q.source, F.col("low"), F.col("high")))
            return F.aggregate(F.array(n), s, lambda s, n: F.struct(
                (s["size"] - q.blocks).alias("size"), (s.wanted - n).alias("wanted"), F.concat(s.drawn, F.array(n)).alias("drawn")))

        nodes = nodes.withColumn("drawn", F.aggregate("quotas", begin, draw).drawn)
        left = F.zip_with("quotas", "drawn", lambda q, n: F.struct(q.source.alias("source"), n.alias("blocks")))
        right = F.zip_with("quotas", "drawn", lambda q, n: F.struct(q.source.alias("source"), (q.blocks - n).alias("blocks")))
        parts = F.array(F.struct(F.col("low").alias("low"), F.col("half").alias("high"), left.alias("quotas")),
                        F.struct(F.col("half").alias("low"), F.col("high").alias("high"), right.alias("quotas")))
        nodes = nodes.select(F.explode(parts).alias("n")).select("n.*").where("low < high")
    dealt = nodes.select(F.col("low").alias("shard"), F.explode("quotas").alias("q")).select("shard", "q.*")
    before = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("blocks").over(before), F.lit(0))
    return dealt.select("source", "shard", first.alias("first"), "blocks").where("blocks > 0")


def _filled(taken: DataFrame, shards: int) -> DataFrame:
    """Add single copies until no document of a source fits into what its target still lacks.

    All documents are considered, the longest first. Only their sizes matter for that, so
    it is decided on counts per size; ``id`` tells rows apart.
    """
    open_rows = (F.col("size") > 0) & (F.size("turns") < MAX_REPEATS)
    lacks = taken.groupBy("source").agg((F.first("target") - F.sum(F.col("size") * F.size("turns"))).alias("lacks"))
    sizes = taken.where(open_rows).groupBy("source", "size").agg(F.count("*").alias("n"))
    sizes = sizes.join(lacks, "source").where("size <= lacks").groupBy("source").agg(
        F.first("lacks").alias("lacks"), F.sort_array(F.collect_list(F.struct("size", "n")), asc=False).alias("sizes"))
    picked = F.struct(F.lit(0).cast("bigint").alias("size"), F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("many"))
    begin = F.struct(F.col("lacks").alias("lacks"), F.slice(F.array(picked), 1, 0).alias("picked"))

    def pick(s: Column, x: Column) -> Column:
        many = F.least(x.n, F.floor(s.lacks / x["size"]))
        return F.when(many > 0, F.struct(
            (s.lacks - many * x["size"]).alias("lacks"),
            F.concat(s.picked, F.array(F.struct(x["size"].alias("size"), x.n.alias("n"), many.alias("many")))).alias("picked"))).otherwise(s)

    picks = sizes.select("source", F.explode(F.aggregate("sizes", begin, pick).picked).alias("p")).select("source", "p.*")
    # Of many documents of one size, only about as many as needed are ranked.
    chance = _uniform(F.lit("filler"), F.col("row")) * F.col("n")
    near = taken.where(open_rows).join(stored(picks, "fillers"), ["source", "size"])
    near = near.where(chance <= F.col("many") + 8 * F.sqrt("many") + 30)
    rank = F.row_number().over(Window.partitionBy("source", "size").orderBy(F.xxhash64("row"), "row", "id"))
    chosen = near.withColumn("rank", rank).where("rank <= many").select("id", F.lit(True).alias("more"))
    extra = F.struct(F.lit(-1).cast("bigint").alias("turn"), F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard"))
    turns = F.when(F.col("more"), F.concat("turns", F.array(extra))).otherwise(F.col("turns"))
    return taken.join(chosen, "id", "left").withColumn("turns", turns)


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[int, ...] = WEIGHTS, shards: int = SHARDS) -> DataFrame:
    """Per row of ``docs``: how much the mix takes of it, and where the copies go.

    A document's size is its number of words (null: none). Sources get the sizes that
    ``source_targets`` states. Whole documents are taken, up to three times each; where a
    target ends inside a block, documents of that block are taken while they fit, and
    others of the source then fill the rest, so a source stays below its target by less
    than its shortest document that could be taken once more.
    Documents without words take part in every round that the mix makes through their
    block. Rows that repeat id and text share a block and are taken alike unless the
    target ends between them.
    Returns ``row`` (see ``row_key``), ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``
    (words, repeats counted) and ``copies``, an array of (shard, position): sorting a
    shard by position shuffles it.
    """
    sized = docs.select(row_key(doc_id, text).alias("row"), F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                        F.coalesce(F.regexp_count(F.col(text), F.lit(_WORD)), F.lit(0)).cast("bigint").alias("size"))
    sized = stored(sized, "sizes")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")), weights)
    sources = stored(sources.select(F.struct("source").alias("source"), "source_size", "n", "target"), "source-targets")
    cuts = F.greatest(F.lit(MIN_BLOCKS), F.ceil(F.col("source_size") / BLOCK_WORDS), F.ceil(F.col("n") / BLOCK_ROWS))
    block = F.pmod(F.xxhash64(F.lit(SEED), "row"), cuts)
    placed = sized.withColumn("source", F.struct("source")).join(sources, "source")
    placed = placed.withColumn("block", block)

    blocks = placed.groupBy("source", "block").agg(F.sum("size").alias("words"), F.first("target").alias("target"),
                                                  F.first("source_size").alias("source_size"))
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    rank = F.row_number().over(Window.partitionBy("source").orderBy("block")) - 1
    blocks = blocks.withColumns({"begin": F.coalesce(F.sum("words").over(before), F.lit(0)), "number": rank,
                                 "n_blocks": F.count("*").over(Window.partitionBy("source"))})
    left = F.col("target") - F.col("begin")
    rounds = F.when(F.col("source_size") > 0, F.greatest(F.lit(0), F.ceil(left / F.col("source_size")))).otherwise(0)
    blocks = blocks.withColumn("rounds", F.least(F.lit(MAX_REPEATS), rounds).cast("int"))
    # Words of the block that its last round still takes; less than all where the target ends in it.
    blocks = stored(blocks.withColumn("room", left - (F.col("rounds") - 1) * F.col("source_size")), "blocks")

    quotas = blocks.groupBy("source").agg(F.sum("rounds").cast("bigint").alias("blocks")).where("blocks > 0")
    dealt = split_quotas(quotas, shards).withColumnRenamed("blocks", "many")
    turns = blocks.where("rounds > 0").select("source", "block", F.explode(F.transform(
        F.sequence(F.lit(0), F.col("rounds") - 1), lambda i: F.col("number") + i * F.col("n_blocks"))).alias("turn"))
    where = turns.join(dealt, "source").where("turn >= first and turn < first + many")
    where = where.groupBy("source", "block").agg(F.array_sort(F.collect_list(F.struct("turn", "shard"))).alias("turns"))
    plan = blocks.select("source", "block", "words", "rounds", "room").join(where, ["source", "block"], "left")
    plan = stored(plan, "mix-plan")

    earlier = Window.partitionBy("source", "block").orderBy(F.xxhash64("row"), "row").rowsBetween(Window.unboundedPreceding, -1)
    taken = placed.join(plan, ["source", "block"])
    # A document that alone exceeds the room doesn't keep the ones after it from being taken.
    counted = F.when(F.col("size") <= F.col("room"), F.col("size")).otherwise(0)
    taken = taken.withColumn("start", F.coalesce(F.sum(counted).over(earlier), F.lit(0)))
    fits = (F.col("room") >= F.col("words")) | (F.col("start") + F.col("size") <= F.col("room"))
    turns = F.coalesce("turns", F.array().cast("array<struct<turn: bigint, shard: int>>"))
    turns = F.when(fits | (F.size(turns) == 0), turns).otherwise(F.slice(turns, 1, F.greatest(F.size(turns) - 1, F.lit(0))))
    taken = taken.select("row", "doc_id", "source", "size", "source_size", "target", turns.alias("turns"),
                         F.monotonically_increasing_id().alias("id"))
    taken = _filled(stored(taken, "taken"), shards)
    copies = F.transform("turns", lambda t: F.struct(t.shard.alias("shard"), F.xxhash64(F.lit(SEED), t.turn, "row").alias("position")))
    return taken.select("row", "doc_id", "size", "source_size", "target",
                        (F.col("size") * F.size("turns")).alias("taken"), copies.alias("copies"))


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                    weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The mix itself: rows of ``docs``, all columns unchanged, as often as ``mix_sources`` takes them."""
    many = mix_sources(docs, doc_id, text, source, weights).groupBy("row").agg(F.max(F.size("copies")).alias("many"))
    packed = docs.select(F.struct("*").alias("doc"), row_key(doc_id, text).alias("row")).join(many, "row")
    return packed.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("many")))).select("doc.*")

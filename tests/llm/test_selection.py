"""Operators that choose: near-duplicates, importance resampling, mixing, shards and token files."""

import itertools
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from contrail.llm import importance, jobs, mixing, near_duplicates, sharding, token_files
from tests.llm import brute


def _text(draw, n):
    return " ".join("".join(draw.choices("etaoinshrdlu", k=draw.randint(2, 8))) for _ in range(n))


def test_near_duplicates_of_tables(spark, folder, rows):
    """Every pair of alike texts shares a class, and every class is held together by such pairs."""
    classes = {(x.doc_id): x.class_id for x in jobs.near_duplicate_classes(spark, folder).collect() if x.doc_id is not None}
    texts = {i: t for i, t, _ in rows if i is not None and t and brute.WORD.search(t)}
    shingles = defaultdict(set)
    for i, text in texts.items():
        w = brute.WORD.findall(text)
        for k in range(max(1, len(w) - 4)):
            shingles[tuple(w[k : k + 5])].add(i)
    near = Counter(pair for ids in shingles.values() for pair in itertools.combinations(sorted(ids), 2))
    parent = {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in near:
        if brute.similarity(texts[a], texts[b]) >= 0.8:
            parent[root(a)] = root(b)
    groups = defaultdict(set)
    for i in texts:
        groups[root(i)].add(i)
    expected = {i: min(g) for g in groups.values() for i in g}
    assert {i: classes[i] for i in texts} == expected


def test_near_duplicates_of_odd_rows(make_docs):
    draw = random.Random(3)
    base = _text(draw, 200)
    changed = base.replace(base.split()[100], "changed", 1)
    rows = [(5, base), (3, base), (4, changed), (9, _text(draw, 200)), (1, None), (2, ""), (6, "two words"), (7, "two words"),
            (8, "two"), (9, "x" * 5000), (None, base), (10, "again"), (10, "again")]
    found = near_duplicates.near_duplicates(make_docs(rows))
    classes = {(x.doc_id, x.row.hash): x.class_id for x in found.collect()}
    assert sorted(classes.values(), key=str) == sorted([3, 3, 3, 3, 9, 9, 1, 2, 6, 6, 8, 10], key=str)
    docs = make_docs(rows)
    kept = near_duplicates.keep_one_per_class(docs)
    assert kept.columns == docs.columns
    assert sorted(x.doc_id for x in kept.collect()) == [1, 2, 3, 6, 8, 9, 9, 10]
    assert near_duplicates.keep_one_per_class(make_docs([])).count() == 0


def test_changed_copies_meet_through_their_original(make_docs):
    """Copies with four changed words each resemble the original, but not each other."""
    draw = random.Random(8)
    original = _text(draw, 240).split()
    texts = [" ".join(original)]
    for i in range(60):
        changed = list(original)
        for at in draw.sample(range(5, 235), 4):
            changed[at] = f"changed{i}"
        texts.append(" ".join(changed))
    others = [_text(draw, 240) for _ in range(20)]
    assert sum(brute.similarity(texts[1], x) >= 0.8 for x in texts[2:]) < 5
    expected = {i: 0 if brute.similarity(texts[0], x) >= 0.8 else i for i, x in enumerate(texts + others)}
    found = near_duplicates.near_duplicates(make_docs(list(enumerate(texts + others)))).collect()
    assert {x.doc_id: x.class_id for x in found} == expected


def test_few_alike_texts_among_many_of_one_template(make_docs):
    """Texts of one template share bands though they aren't alike; the few pairs among them that are get linked."""
    draw = random.Random(12)
    template, texts = _text(draw, 240).split(), []
    for i in range(612):
        changed = list(template)
        for at in range(10, 235, 40):
            changed[at] = f"changed{i}"
        if i >= 600:
            changed[10] = f"changed{(i - 600) * 50}"
        texts.append(" ".join(changed))
    assert brute.similarity(texts[0], texts[600]) >= 0.8 > brute.similarity(texts[0], texts[1]) > 0.75
    expected = {i: i if i < 600 else (i - 600) * 50 for i in range(len(texts))}
    found = near_duplicates.near_duplicates(make_docs(list(enumerate(texts)))).collect()
    assert {x.doc_id: x.class_id for x in found} == expected


def test_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(5)
    shared, own = draw.integers(0, 2**63, 600).astype(np.uint64), draw.integers(0, 2**63, 400).astype(np.uint64)
    elements = np.concatenate([shared, own[:200], shared, own[200:]])
    rows = near_duplicates.signatures(elements, np.repeat([0, 1], 800), 2, 2000, 2000 * 11)
    assert abs((rows[0] == rows[1]).mean() - 0.6) < 0.05


def test_connected_components(spark):
    draw = random.Random(2)
    chain = [(i, i + 1) for i in range(100, 140)]
    links = chain + [(draw.randrange(60), draw.randrange(60)) for _ in range(40)]
    found = {x.node: x["class"] for x in near_duplicates.connected(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert {found[i] for i in range(101, 141)} == {100}
    assert all(found.get(a, a) == found.get(b, b) for a, b in links)


def test_selection_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = {x.doc_id: x.quality for x in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    chosen = {x.doc_id: x.selected for x in jobs.importance_selection(spark, folder).collect()}
    share = lambda quality: np.mean([chosen[i] for i, q in labels.items() if q == quality and i in chosen])
    assert share(1) > 0.97 and share(0) < 0.3


def test_selection_does_not_depend_on_length(spark, data_root):
    """Good texts joined to long ones are drawn like single ones; the texts of the tables are made up."""
    folder, draw = f"{data_root}/sf0.01", random.Random(6)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    examples = jobs.target_examples(spark.read.parquet(f"{folder}/labels.parquet"))
    good = [x.text for x in docs.join(examples, "doc_id").collect() if x.text]
    many = {10**12 + i: n for i, n in enumerate([5] * 20 + [20] * 10 + [100] * 4)}
    joined = spark.createDataFrame([(i, "\n".join(draw.choices(good, k=n))) for i, n in many.items()], "doc_id bigint, text string")
    found = importance.weigh_documents(docs.unionByName(joined), examples).collect()
    assert sum(x.selected for x in found if x.doc_id in many) >= len(many) - 1


def test_weights_equal_plain_ones(spark, make_docs):
    """Log weights against the same model counted in plain Python."""
    draw = random.Random(9)
    texts = {i: _text(draw, n) for i, n in enumerate([1, 2, 40, 150, 201, 900, 30, 30])}
    chosen = spark.createDataFrame([(i,) for i in texts], "doc_id bigint")
    found = {x.doc_id: x.log_weight for x in importance.weigh_documents(make_docs(list(texts.items())), chosen).collect()}
    held = {x.example for x in importance.held_out(chosen).where("held_out").collect()}

    def grams(text):
        w = text.split()
        return w + list(zip(w, w[1:]))

    raw, target = Counter(), Counter()
    for i, text in texts.items():
        raw.update(grams(text))
        target.update(grams(text) if i not in held else [])
    scale = sum(target.values()) / sum(raw.values())
    for i, text in texts.items():
        weight = sum(np.log((target[g] + importance.PRIOR) / (raw[g] * scale + importance.PRIOR)) for g in grams(text))
        expected = weight * min(1, importance.USUAL_WORDS / len(text.split()))
        # Different n-grams share a bucket now and then.
        assert found[i] == pytest.approx(expected, abs=0.1)


def test_selection_of_odd_rows(spark, make_docs):
    draw = random.Random(4)
    rows = [(i, _text(draw, 80)) for i in range(20)] + [(20, None), (21, ""), (None, _text(draw, 80)), (0, _text(draw, 5)), (22, "y" * 5000)]
    docs, none = make_docs(rows), spark.createDataFrame([], "doc_id bigint")
    left = importance.select_documents(docs, none)
    assert left.columns == docs.columns and left.count() == len(rows) - 2
    assert importance.select_documents(docs, spark.createDataFrame([(1,), (1,), (None,), (99,)], "doc_id bigint")).count() > 0
    assert importance.select_documents(make_docs([]), none).count() == 0


def test_kth_highest(spark):
    values = [5, 5, -3, 2**60, -(2**60), 0, 77]
    table = spark.createDataFrame([(x,) for x in values], "v bigint")
    assert [importance.kth_highest(table, "v", k) for k in range(9)] == [None, *sorted(values, reverse=True), None]


def _targets(sizes):
    """Shares by weight, with full sources taken out one after the other."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, total, full = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, sum(sizes.values()), {}
    while True:
        rest = {s: w for s, w in weight.items() if s not in full}
        left = total - sum(full.values())
        shares = {s: left * w / sum(rest.values()) for s, w in rest.items()}
        over = [s for s in shares if shares[s] > 3 * sizes[s]]
        if not over:
            return full | shares
        full |= {s: 3.0 * sizes[s] for s in over}


def test_mix_of_tables(spark, folder, rows):
    found = mixing.mix_sources(spark.read.parquet(f"{folder}/documents.parquet")).collect()
    sizes, source = Counter(), {}
    for i, text, s in rows:
        sizes[s] += len(brute.WORD.findall(text or ""))
        source[i] = s
    expected, taken = _targets(sizes), Counter()
    for x in found:
        s = source[x.doc_id]
        assert x.source_size == sizes[s] and x.target == pytest.approx(expected[s])
        assert x.taken == x.size * len(x.copies) and len(x.copies) <= 3
        taken[s] += x.taken
    assert all(abs(taken[s] - expected[s]) <= max(0.05 * expected[s], 60) for s in expected)
    again = mixing.mix_sources(spark.read.parquet(f"{folder}/documents.parquet").repartition(5)).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))


def test_mix_with_very_long_texts(make_docs):
    """Texts that are longer than all that a target lacks keep no source from reaching it."""
    draw, rows = random.Random(7), []
    for source in "abc":
        rows += [(len(rows) + i, "w " * draw.randint(20, 80), source) for i in range(1500)]
        rows += [(len(rows) + i, "w " * 15_000, source) for i in range(4)]
    taken, target = Counter(), {}
    sources = {i: s for i, _, s in rows}
    for x in mixing.mix_sources(make_docs(rows)).collect():
        taken[sources[x.doc_id]] += x.taken
        target[sources[x.doc_id]] = x.target
        assert x.taken <= 3 * x.size
    assert all(0 <= target[s] - taken[s] < 20 or taken[s] == target[s] for s in target)


def test_mix_of_odd_rows(make_docs):
    docs = make_docs([(1, "a b c", None), (2, None, "x"), (2, None, "x"), (3, "", ""), (None, "d " * 90, "y"), (4, "z" * 4000, "y")])
    mix = mixing.mixed_documents(docs)
    assert mix.columns == docs.columns and mix.count() > 0
    assert mixing.mix_sources(make_docs([])).count() == 0


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_quotas_are_split_exactly(spark, shards):
    quotas = {"a": 1000, "b": 37, "c": 1, "d": 5000}
    table = spark.createDataFrame(list(quotas.items()), "source string, blocks bigint")
    dealt = mixing.split_quotas(table, shards).collect()
    for source, blocks in quotas.items():
        own = sorted((x["first"], x.blocks) for x in dealt if x.source == source)
        assert [a for a, _ in own] == [0, *itertools.accumulate(n for _, n in own)][:-1] and sum(n for _, n in own) == blocks
    sizes = Counter()
    for x in dealt:
        sizes[x.shard] += x.blocks
    assert max(sizes.values()) - min(sizes.values()) <= 3


def test_shards_of_tables(spark, folder, rows):
    found = jobs.document_shards(spark, folder).collect()
    _check_shards(found, 8)
    data = sorted((str(i), len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    assert sorted((str(x.doc_id), x["size"], x.text_crc32) for x in found) == data
    shards = defaultdict(set)
    for x in found:
        if x["size"] > 1:
            shards[x["size"], x.text_crc32].add(x.shard)
    assert all(len(x) == 1 for x in shards.values())


def _check_shards(found, shards):
    slots = defaultdict(list)
    for x in found:
        slots[x.shard].append(x.slot)
    sizes = [len(slots[s]) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1 and len(slots) <= shards
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


ODD_SHARD_ROWS = [(None, None), (1, None), (2, ""), (3, "z" * 5000), (3, "z" * 5000)]


def test_shards_of_odd_rows(make_docs):
    _check_shards(sharding.assign_shards(make_docs(ODD_SHARD_ROWS)).collect(), 8)
    assert sharding.assign_shards(make_docs([])).count() == 0


def test_large_group_takes_few_shards(make_docs):
    copies = [(i, "a copy") for i in range(270)]
    pairs = [(i, f"pair {i // 2}") for i in range(400, 500)] + [(i, f"single {i}") for i in range(500, 930)]
    found = sharding.assign_shards(make_docs(copies + pairs + ODD_SHARD_ROWS)).collect()
    _check_shards(found, 8)
    assert len({x.shard for x in found if x.size == 7}) <= 4
    texts = defaultdict(set)
    for x in found:
        texts[x.text_crc32].add(x.shard)
    assert sum(len(x) > 1 for x in texts.values()) <= 2


def test_token_files_of_tables(spark, folder, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected, at = [], 0
    for i, text, _ in sorted(rows, key=lambda x: x[0]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected.append((i, at, len(ids), zlib.crc32(ids)))
        at += len(ids)
    assert sorted(map(tuple, jobs.token_documents(spark, folder).collect())) == expected


def test_pieces_are_encoded_like_whole_texts():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, tokenizer = token_files.Encoder(path), Tokenizer.from_file(path)
    texts = ["", " ", "  a", "a  b ", "a \n b\n  c", "it's  ...   x", "  y 　z", "日本 語", "<|endoftext|> a", "b <|endoftext|>c", "tab\t x", "é è",
             "Well, well. Well, (well) x", "well, again."]
    whole = [np.array(x.ids, "<u2").tobytes() for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert encoder.encode(texts) == whole == encoder.encode(texts)


def test_token_lookup(spark, make_docs, tmp_path):
    rows = [(i * 7, f"text {i}") for i in range(200)] + [(7, "zz repeated id"), (None, "no id"), (5000, None)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    shards = token_files.write_tokens(make_docs(rows), path, str(tmp_path)).collect()
    opened = [token_files.Shard(x.path) for x in shards]
    held = [(key, tuple(ids)) for shard in opened for key, _, ids in shard.documents()]
    assert len(held) == len(rows) and held[0][0] is None and [k for k, _ in held[1:]] == sorted(k for k, _ in held[1:])
    first = dict(reversed(held))
    found = {key: [x for shard in opened for x in shard.lookup([key]) if x is not None] for key in [*range(0, 1400), 5000]}
    assert all([tuple(x) for x in ids] == ([first[key]] if key in first else []) for key, ids in found.items())
    assert token_files.read_tokens(token_files.write_tokens(make_docs([]), path)).count() == 0

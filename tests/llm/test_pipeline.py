"""The corpus pipeline from raw documents to shards, on small made-up tables."""

import random
from collections import Counter

import corpus_pipeline


def test_pipeline_keeps_whole_documents(spark, make_docs, tmp_path):
    draw = random.Random(21)
    text = lambda n: " ".join("".join(draw.choices("etaoinshrdlu", k=draw.randint(2, 8))) for _ in range(n))
    texts = {i: text(60) for i in range(60)}
    leaked = text(30)
    rows = [(i, t, "ab"[i % 2]) for i, t in texts.items()]
    rows += [(100, texts[0], "a"), (100, texts[0], "a"), (101, None, "a"), (102, "", None), (103, f"{text(20)} {leaked}", "b"), (None, text(50), None)]
    make_docs(rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q", leaked)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "text", "source", "kept", "row", "size", "shard", "slot"]
    found = result.collect()
    given = {(i, t, s) for i, t, s in rows}
    assert len(found) > 40 and all((x.doc_id, x.text, x.source) in given and (x.kept, x.row, x["size"]) == ("own", "own", 7) for x in found)
    assert not {100, 101, 102, 103} & {x.doc_id for x in found}
    assert max(Counter((x.doc_id, x.text) for x in found).values()) <= 3
    assert len({(x.shard, x.slot) for x in found}) == len(found)

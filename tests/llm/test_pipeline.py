"""The corpus pipeline from documents to training blocks. All texts are made up."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_operators import DOCUMENTS, prose


def test_training_blocks_hold_good_texts_once_and_no_benchmark(spark, scratch):
    good = [" ".join(prose(i, 60)).capitalize() + "." for i in range(150)]
    bad = [" ".join(w.upper() + "!!" for w in prose(1000 + i, 60)) for i in range(150)]
    item, own = prose(5000, 20), [*prose(6000, 30), *prose(6001, 30)]
    leaky = " ".join([*own[:30], *item, *own[30:]]).capitalize() + "."
    texts = [*good, *bad, good[0] + " more", leaky]
    tables = {
        "documents": ([(i, t, "a") for i, t in enumerate(texts)], DOCUMENTS),
        "labels": ([(i, int(i < 150)) for i in range(300)], "doc_id bigint, quality int"),
        "benchmark": ([(1, " ".join(item))], "item_id bigint, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    blocks = corpus_pipeline.run(spark, scratch).collect()
    kept = {i for b in blocks for i in b.doc_ids}
    assert len(kept & set(range(150))) > 140 and len(kept & set(range(150, 300))) < 8
    assert 0 in kept and 300 not in kept and 301 in kept
    words = {w.lower().strip(".") for b in blocks for w in b.text.split()}
    telling = {w for w in item if len(w) > 6}
    assert telling and not telling & words and set(own) <= words

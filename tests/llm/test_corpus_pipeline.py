"""Each stage's decisions take effect in what is packed."""

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from modsift.session import scratch_path


def test_stages_from_documents_to_sequences(spark, documents, tokenizer_file):
    rng = random.Random(11)
    some = lambda n: " ".join(f"word{rng.randrange(3000)}" for _ in range(n))
    clean = {i: some(60) for i in range(1, 20)}
    item = some(13)
    rows = [*clean.items(), (30, clean[1]), (31, clean[2] + " more"), (32, some(30) + " " + item), (33, "short"),
            (34, some(40) + " password=madeup123"), (35, None)]      # the password is made up for the test
    folder = scratch_path(spark, "corpus")
    documents(rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", item)], "item_id STRING, text STRING").write.parquet(f"{folder}/benchmark.parquet")
    found = {}
    for p in corpus_pipeline.run(spark, folder).orderBy("doc_id", "start").collect():
        found[p.doc_id] = found.get(p.doc_id, b"") + p.ids
    assert set(found) == {*clean, 34}
    tokenizer = Tokenizer.from_file(tokenizer_file)
    texts = {i: tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist()) for i, ids in found.items()}
    assert {i: texts[i] for i in clean} == clean
    assert texts[34].endswith(" [SECRET]") and "madeup123" not in texts[34]


def test_copies_from_four_fifths_on_are_removed(spark, documents):
    words = [f"word{k}" for k in range(104)]                       # 100 shingles
    rows = [(1, " ".join(words)), (2, " ".join(words[:-18])),      # 82 of 100 are shared
            (3, " ".join(f"other{k}" for k in range(104))), (4, " ".join(f"other{k}" for k in range(82)))]    # 78
    kept = corpus_pipeline.near_duplicate_removal(spark, documents(rows), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]

"""Corpus jobs on a whole small table."""

import hashlib
import os
from collections import Counter

import corpus_pipeline
import numpy as np
from quayline.llm import queries, repeated_text


def test_repeats_of_a_table_equal_brute_force(spark, sf0001):
    length = repeated_text.LENGTH
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id", "text").collect()
    data = {r.doc_id: (r.text or "").encode() for r in docs}
    seen = Counter(hash(d[i : i + length]) for d in data.values() for i in range(len(d) - length + 1))
    want = {}
    for key, d in data.items():
        gone = np.zeros(len(d) + 2, np.int8)
        for i in range(len(d) - length + 1):
            if seen[hash(d[i : i + length])] > 1:
                gone[i + 1 : i + length + 1] = 1
        kept = bytes(np.frombuffer(d, np.uint8)[gone[1:-1] == 0])
        want[key] = (len(d), int(gone.sum()), int((np.diff(gone) == 1).sum()), hashlib.sha256(kept).hexdigest())
    found = {r.doc_id: tuple(r)[1:] for r in queries.repeats_removed(spark, sf0001).collect()}
    assert found == want and sum(removed > 0 for _, removed, _, _ in want.values()) > 10


def test_pipeline_packs_what_its_stages_keep(spark, sf0001):
    pieces = corpus_pipeline.run(spark, sf0001).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id", "text").collect()}
    kept = {p.doc_id for p in pieces}
    assert 0 < len(kept) < len(texts) and kept <= texts.keys()
    assert len({texts[i] for i in kept}) == len(kept)
    for i in kept:
        own = sorted((p.start, p.length) for p in pieces if p.doc_id == i)
        assert [start for start, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]]
    assert max(Counter(s for p in pieces for s in [p.sequence_id] * p.length).values()) <= 1024

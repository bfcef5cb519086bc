"""How many documents the search for near-duplicates compares in full."""

import random

import numpy as np

from matchframe.llm import near_duplicates


def test_texts_with_a_common_passage_are_not_compared_in_pairs(spark, monkeypatch):
    draw = random.Random(3)  # made-up texts: half of each is its own
    passage = [f"common{k}" for k in range(60)]
    texts = [passage + [f"own{draw.randrange(10**9)}" for _ in range(25)] for _ in range(80)]
    texts.append([*texts[7][:-1], "changed"])
    compared, full = [], near_duplicates.overlapping

    def counted(pairs, sets, similarity):
        compared.append(pairs.count())
        return full(pairs, sets, similarity)

    monkeypatch.setattr(near_duplicates, "overlapping", counted)
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    groups = {r["doc_id"]: r["group_id"] for r in near_duplicates.group_documents(docs).collect()}
    assert groups == {k: 7 if k == 80 else k for k in range(81)}
    assert sum(compared) <= 2 * len(texts)


def test_bit_maps_differ_by_no_more_than_the_items():
    random_items = np.random.default_rng(1).integers(0, 2**63, 500, dtype=np.uint64)
    one, two = random_items[:400], random_items[100:]
    maps = near_duplicates.bit_maps(np.concatenate((one, two)), np.repeat([0, 1], 400), 2).view(np.uint64)
    assert 0 < np.bitwise_count(maps[0] ^ maps[1]).sum() <= 200

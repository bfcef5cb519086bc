"""Collocations against counting every phrase of small texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from matchframe.llm import collocations

SCHEMA = "doc_id long, lang string, text string, word string, n long"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, min_count, top):
    counts, sizes, found = defaultdict(Counter), Counter(), []
    for _, lang, text, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        frequent = [p for p in f if len(p) > 1 and f[p] >= min_count]
        ranked = []
        for p in frequent:
            inside = any(len(q) > len(p) and 100 * f[q] >= 80 * f[p]
                         and any(q[i:i + len(p)] == p for i in range(len(q))) for q in frequent)
            if not inside:
                score, k = min((2000000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score)
                  for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


def test_equals_counting_every_phrase(spark):
    rng = random.Random(3)
    words = ["New", "york", "É", "é", "in", "the", "of", "a\x1cb", "日本", "\\", "1/2"]
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b"]
    text = lambda n: "".join(rng.choice(words[:rng.randrange(2, 12)]) + rng.choice(marks) for _ in range(n))
    rows = [(i, rng.choice(["en", "de", None, "und", ""]), text(rng.randrange(60)), "clash", 1) for i in range(120)]
    rows += [(0, "en", None, "", 0), (0, "en", "", "", 0), (0, "en", " .,\n", "", 0), (1, "en", text(20_000), "", 0)]
    rows += rows[:20]
    rows = [(i, lang or None, t, w, n) for i, lang, t, w, n in rows]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for min_count, top in (5, 20), (30, 2000):
        found = collocations.find_collocations(docs, min_count, top).collect()
        assert sorted(map(tuple, found)) == expected(rows, min_count, top)
    assert collocations.find_collocations(docs.where("false")).count() == 0


def test_full_and_sparse_tiles_count_alike():
    rng = np.random.default_rng(1)
    left = np.concatenate((rng.integers(0, 300, 60_000), rng.integers(0, collocations.RANKED, 500)))
    right = np.concatenate((rng.integers(0, 300, 60_000), rng.integers(0, collocations.RANKED, 500)))
    found = collocations.count_cells(left, right)
    assert {(a, b): n for a, b, n in zip(*map(np.ndarray.tolist, found))} == Counter(zip(left.tolist(), right.tolist()))

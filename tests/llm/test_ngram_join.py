"""The similarity join against a comparison of every pair of a small table."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from fixlens.llm import ngram_join
from fixlens.llm.ngram_join import combinations, similar_groups


def grams(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def by_all_pairs(rows, size, percent):
    sets = [(i, grams(t, size)) for i, t in rows]
    component = {i: i for i, _ in rows}

    def top(i):
        while component[i] != i:
            i = component[i]
        return i

    for k, (i, x) in enumerate(sets):
        for j, y in sets[:k]:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                a, b = sorted((top(i), top(j)))
                component[b] = a
    return {i: (len(x), top(i)) for i, x in sets}


def made_up_texts(seed):
    """Invented texts: near copies by edits, a passage that most share, copies, short and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    some = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, texts = some(60), []
    for _ in range(12):
        base = some(rng.choice([5, 12, 40, 150])) + passage * rng.choice([0, 1])
        for _ in range(rng.choice([1, 2, 14])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "One", "one", "one\ttwo", "ONE two", " ".join(passage), " ".join(passage + ["x"]), texts[0]]
    return list(enumerate(texts))


def test_equals_all_pairs(spark):
    for seed, size, percent in ((1, 3, 90), (2, 5, 80), (3, 2, 60)):
        rows = made_up_texts(seed)
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
        found = {r[0]: (r[1], r[2]) for r in similar_groups(docs, size=size, percent=percent).collect()}
        assert found == by_all_pairs(rows, size, percent)


def family(n, seed):
    """Made-up versions of one text: each with edits of its own, a third with one more passage, none without an edit."""
    rng = random.Random(seed)
    base, passage = ([f"{part}{i}" for i in range(k)] for part, k in (("base", 140), ("inserted-passage", 12)))
    for _ in range(n):
        text = base[:70] + passage * (rng.random() < 0.33) + base[70:]
        for _ in range(rng.choice([1, 2, 3, 5, 8, 9])):
            text[rng.randrange(len(text))] = f"edit{rng.randrange(10 ** 6)}"
        yield " ".join(text)


def test_versions_of_one_text_are_compared_with_few_others(spark, monkeypatch):
    compared, compare = [], ngram_join._compared
    monkeypatch.setattr(ngram_join, "_compared", lambda pairs, *more: compared.append(pairs.count()) or compare(pairs, *more))
    rows = list(enumerate(family(500, 4)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r[0]: (r[1], r[2]) for r in similar_groups(docs, size=5, percent=80).collect()}
    assert found == by_all_pairs(rows, 5, 80)
    assert compared[1] < 2 * len(rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(7, "a b c", "x"), (7, "a b c", None), (None, "a b c", "y"), (9, None, None)], "doc_id long, text string, n long"
        .replace("n long", "component_id string")
    )
    found = sorted((r.doc_id or -1, r.n_shingles, r.component_id) for r in similar_groups(docs).collect())
    assert found == [(-1, 0, None), (7, 1, 7), (7, 1, 7), (9, 0, 9)]
    assert similar_groups(docs.where(F.lit(False))).collect() == []


def test_similar_sets_share_a_combination():
    rng = np.random.default_rng(5)
    for n in (1, 4, 9, 30, 200, 3000):
        for _ in range(30):
            x = np.unique(rng.integers(0, 1 << 62, n).astype(np.uint64))
            change = rng.integers(0, n // 10 + 1)
            y = np.unique(np.concatenate((x[change // 2:], rng.integers(0, 1 << 62, change - change // 2).astype(np.uint64))))
            both = len(np.intersect1d(x, y))
            if 100 * both >= 90 * (len(x) + len(y) - both):
                assert len(np.intersect1d(combinations(x, 90), combinations(y, 90)))

"""Ranked search against scores computed document by document."""

import math
import random
import re
from collections import Counter

from fixlens.llm import ranked_search
from fixlens.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_all_documents(docs, queries, k):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in queries:
        scored = []
        for i, c in counts:
            m = 75 + 25 * sum(c.values()) * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in terms(text) if t in c
            )
            if score and i is not None:
                scored.append((-score, i))
        out += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k])]
    return sorted(out)


def made_up(seed, n):
    rng = random.Random(seed)
    pool = ["the", "of", "Zoë", "straße", "X9", "東京", *(f"w{i}" for i in range(80))]
    some = lambda size: rng.choice([" ", ", ", "\n"]).join(rng.choice(pool[:rng.choice([6, 86])]) for _ in range(size))
    return [some(rng.choice([1, 3, 8, 8, 8, 40, 200])) for _ in range(n)]


def test_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 400)
    texts = made_up(3, 150)
    docs = [*enumerate(texts + texts[:20]), (500, None), (501, ""), (502, "?!"), (503, "the " * 50_000), (None, "the X9")]
    queries = [*enumerate(made_up(4, 12)), (50, "unheard-of"), (51, None), (52, "THE the x9")]
    found = rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(queries, "item_id long, text string"), k=7
    )
    assert sorted(tuple(r) for r in found.collect()) == by_all_documents(docs, queries, 7)


def test_segments_give_the_same_ranking(spark):
    docs = list(enumerate(made_up(5, 120)))
    queries = ranked_search.read_queries(list(enumerate(made_up(6, 5))))
    frame = spark.createDataFrame(docs, "id long, text string").coalesce(1)
    whole = ranked_search._rank_block(frame, queries, 120).collect()
    small = ranked_search.SEGMENT
    try:
        ranked_search.SEGMENT = 50
        assert sorted(ranked_search._rank_block(frame, queries, 120).collect()) == sorted(whole)
    finally:
        ranked_search.SEGMENT = small


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "red fox", 9, 8), (1, "red fox", 9, 8), (2, "blue", 9, 8)], "doc_id long, text string, score int, m int")
    queries = spark.createDataFrame([(7, "fox", 1), (7, "fox", 1), (7, "red", 1)], "item_id int, text string, rank int")
    found = rank_documents(docs, queries)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert [r[:3] for r in sorted(found.collect())] == [(7, 1, 1), (7, 2, 1)]
    assert rank_documents(docs.where("false"), queries).collect() == []
    assert rank_documents(docs, queries.where("false")).collect() == []

"""Digests of texts joined from pieces, against a brute-force join, strip and count.

The pieces are random fragments made up for the test, rich in code-block
markers so that blocks open, close and stay open across pieces.
"""

import random
import re
from collections import Counter

import regex
from pyspark.sql import functions as F

from fixlens.operators import words

BLOCK = re.compile(r"\{code.*?\}.*?\{code\}", re.S)
WORD = regex.compile(r"[\p{L}\p{N}_]+")
FRAGMENTS = ["{code", "}", "{code}", "{code:java}", " ", "\n", "alpha", "beta", "gamma", "x", "delta", "7", "Épée", "_"]


def brute_digest(pieces):
    text = BLOCK.sub("", "\n".join(p.lower() for p in pieces))
    toks = [t for t in WORD.findall(text) if not regex.fullmatch(r"\p{Nd}+", t)]
    counts = Counter(toks)
    first = {}
    for i, t in enumerate(toks):
        first.setdefault(t, i)
    ranked = sorted(counts, key=lambda t: (-counts[t], first[t]))[:1000]
    return " ".join(f"{t}:{counts[t]}" for t in ranked)


def test_random_pieces_match_the_joined_text(spark):
    rnd = random.Random(7)
    groups = {}
    rows = []
    for g in range(120):
        n = rnd.randint(1, 9)
        pieces = ["".join(rnd.choice(FRAGMENTS) for _ in range(rnd.randint(0, 12))) for _ in range(n)]
        groups[g] = pieces
        order = rnd.sample(range(1000), n)
        for piece, o in sorted(zip(pieces, sorted(order)), key=lambda x: rnd.random()):
            rows.append((g, o // 100, o % 100, piece))
    df = spark.createDataFrame(rows, "g int, a int, b long, t string").repartition(5)
    got = {r.g: r.digest for r in words.ordered_pieces_digest(df, ["g"], ["a", "b"], "t").collect()}
    for g, pieces in groups.items():
        want = brute_digest(pieces)
        assert got.get(g, "") == want, (g, pieces)


def test_fusion_across_pieces_and_unclosed_tail(spark):
    cases = {
        1: ["a{code", "}{code}b{code", "}{code}c"],
        2: ["one {code", "two", "three"],
        3: ["x{code:java} y", "} {code}z w"],
    }
    rows = [(g, i, 0, p) for g, ps in cases.items() for i, p in enumerate(ps)]
    df = spark.createDataFrame(rows, "g int, a int, b long, t string")
    got = {r.g: r.digest for r in words.ordered_pieces_digest(df, ["g"], ["a", "b"], "t").collect()}
    assert got == {g: brute_digest(ps) for g, ps in cases.items()}
    assert got[1] == "abc:1" and got[3] == "xz:1 w:1"


def test_groups_that_are_cut_into_ranges(spark):
    """Each group lies in about four ranges, so blocks and fused words cross from one to the next."""
    settings = {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    rnd = random.Random(3)
    weights = [3, 1, 1, 1, 0.3, 0.3, 2, 1, 1, 1, 1, 0.3, 1, 1]
    groups = {g: ["".join(rnd.choices(FRAGMENTS, weights, k=rnd.randint(0, 2))) for _ in range(40)] for g in range(8)}
    rows = [(g, i, 0, p) for g, ps in groups.items() for i, p in enumerate(ps)]
    df = spark.createDataFrame(rows, "g int, a int, b long, t string")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        got = {r.g: r.digest for r in words.ordered_pieces_digest(df, ["g"], ["a", "b"], "t").collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert got == {g: digest for g, ps in groups.items() if (digest := brute_digest(ps))}

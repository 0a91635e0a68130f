"""Removal of repeated strings against a search through all windows of a small table."""

import random

import numpy as np
from pyspark.sql import functions as F

from fixlens.llm.repeated_text import remove_repeats, run_type, sort_by_text


def by_all_windows(rows, length):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        drop = bytearray(len(data))
        for i in range(len(data) - length + 1):
            window = data[i:i + length]
            if window in seen:
                drop[i:i + length] = b"\1" * length
            seen.add(window)
        out[doc] = bytes(b for b, d in zip(data, drop, strict=True) if not d)
    return out


def test_equals_search_of_all_windows(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefé") for _ in range(rng.randint(1, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    passages = [text(n) for n in (6, 9, 14, 40)]  # invented passages that several texts share
    rows = []
    for _ in range(160):
        parts = [text(rng.randint(0, 12)) + rng.choice(passages)[rng.choice([0, 0, 3]):rng.choice([-2, None])] for _ in range(rng.randint(0, 4))]
        rows.append(" ".join(parts))
    rows += [rows[5], rows[6], "a" * 700, "ab" * 90, "x" * 99, "x" * 100, "x" * 101, "", None]
    rng.shuffle(rows)
    rows = [(3 * i - 50, t) for i, t in enumerate(rows)]
    for length, bucket_bytes in ((100, 1 << 20), (100, 400), (30, 2000)):
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
        found = remove_repeats(docs, length=length, bucket_bytes=bucket_bytes).collect()
        assert {r.doc_id: bytes(r.kept) for r in found} == by_all_windows(rows, length)
        for r in found:
            assert sum(s.end - s.start for s in r.removed) + len(r.kept) == len((dict(rows)[r.doc_id] or "").encode())


def test_odd_rows(spark):
    long = "one text with more than one hundred bytes, which stands in several rows of the table as it is, again and again"
    docs = spark.createDataFrame([(1, long, 0), (1, long, 0), (None, long, 0), (2, long, 0), (3, None, 0)], "doc_id long, text string, kept int")
    found = sorted((r.doc_id or -1, len(r.kept)) for r in remove_repeats(docs).collect())
    assert found == [(-1, len(long)), (1, len(long)), (1, len(long)), (2, 0), (3, 0)]
    assert remove_repeats(docs.where(F.lit(False))).collect() == []


def test_sorts_ties_by_the_next_word():
    rng = np.random.default_rng(5)
    runs = np.zeros(3000, run_type(4))
    runs["key"] = rng.integers(0, 4, (3000, 4))
    runs["id"], runs["at"] = rng.integers(0, 9, 3000), rng.integers(0, 50, 3000)
    found, new = sort_by_text(runs)
    assert [(*r["key"], r["id"], r["at"]) for r in found] == sorted((*r["key"], r["id"], r["at"]) for r in runs)
    assert new.sum() == len(np.unique(runs["key"], axis=0))

"""WARC packages, packing, shards, questions and licenses on small invented tables."""

import base64
import hashlib
import os
import random
import zipfile
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fixlens.llm import warc
from fixlens.llm.decontamination import find_leaks
from fixlens.llm.licenses import NOTICES, find_licenses
from fixlens.llm.queries import vocabulary
from fixlens.llm.sharding import assign_shards, cut_atoms, smallest_capacity


def test_reads_zip64_directories(tmp_path, monkeypatch):
    for limit in (zipfile.ZIP64_LIMIT, 100):  # under a low limit, the package gets ZIP64 records and fields
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
        path = tmp_path / f"{limit}.zip"
        with zipfile.ZipFile(path, "w") as package:
            package.writestr("packed", "x" * 500, zipfile.ZIP_DEFLATED)
            package.writestr("a", "first" * 50)
            package.writestr("é/b", "second" * 70)
        data = path.read_bytes()
        found = warc.members(pa.OSFile(os.fspath(path)))
        assert {name: data[at:at + n] for name, (at, n) in found.items()} == {"a": b"first" * 50, "é/b": b"second" * 70}


def test_smallest_capacity_equals_search_of_all_cuts():
    rng = np.random.default_rng(2)
    for _ in range(60):
        sizes, shards = rng.integers(0, 30, rng.integers(1, 12)), int(rng.integers(1, 6))
        best = np.full((shards + 1, len(sizes) + 1), 10**9)
        best[:, 0] = 0
        for k in range(1, shards + 1):
            for end in range(1, len(sizes) + 1):
                best[k, end] = min(max(best[k - 1, a], sizes[a:end].sum()) for a in range(end))
        assert smallest_capacity(sizes, shards) == best[shards, -1]
        cuts = [0, *cut_atoms(sizes, shards)]
        assert len(cuts) == shards + 1 and cuts == sorted(cuts)
        assert max(sizes[a:b].sum() for a, b in zip(cuts, cuts[1:])) == best[shards, -1]


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rows = [(i % 900, f"text {i % 700} " + "x" * (i % 50), "old") for i in range(3000)] + [(5, None, None), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Slot string").repartition(4)
    found = assign_shards(docs, 6)
    assert found.columns == ["doc_id", "text", "size", "shard", "slot"]
    shards, texts = defaultdict(list), defaultdict(set)
    for r in found.collect():
        shards[r.shard].append((r.slot, r.size))
        texts[r.text].add(r.shard)
        assert r.size == 8 + len(r.text or "")
    assert sum(map(len, shards.values())) == len(rows) and all(len(s) == 1 for s in texts.values())
    assert all(sorted(s for s, _ in rows) == list(range(len(rows))) for rows in shards.values())
    sizes = [sum(n for _, n in rows) for rows in shards.values()]
    assert len(sizes) == 6 and max(sizes) - min(sizes) < 0.05 * sum(sizes) / 6
    assert assign_shards(docs.where(F.lit(False)), 6).collect() == []


def test_questions_are_found_with_other_parameters(spark):
    # Invented questions; the second text gives the first other numbers, units and names.
    asked = "A train leaves Paris at 9 and goes 300 km before it meets Anna who left at 9 and walked for 40 minutes to the bridge"
    other = asked.replace("9", "7").replace("300 km", "120 miles").replace("Paris", "Rome").replace("Anna", "Eve").replace("40", "25")
    uneven = asked.replace("at 9 and goes", "at 8 and goes")  # one of two equal values was edited
    docs = [(1, "Before it. " + asked + " and after."), (2, "then " + other), (3, uneven), (4, None), (5, ""), (6, "nothing of that kind stands here at all"), (None, asked), (1, None)]
    questions = spark.createDataFrame([(10, asked), (11, None), (12, "short one"), (10, asked)], "item_id long, text string")
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), questions, percent=80)
    assert sorted((r.doc_id, r.item_id, r.changed > 0) for r in found.collect()) == [(1, 10, False), (2, 10, True), (3, 10, True)]
    assert find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), questions.where(F.lit(False))).collect() == []


def leaks(spark, docs, questions, **options):
    docs = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame(list(enumerate(questions)), "item_id long, text string"), **options)
    return sorted((r.doc_id, r.item_id) for r in found.collect())


def test_questions_are_found_when_values_coincide(spark):
    # Invented questions: different values become equal ones, and equal values become different ones.
    asked = "Someone buys {} apples and {} pears and then gives half of all the fruit to a friend"
    assert leaks(spark, [asked.format(4, 4), asked.format(6, 7)], [asked.format(3, 5), asked.format(2, 2)], percent=100) == [(0, 0), (0, 1), (1, 0), (1, 1)]
    # Of tables of numbers, only those count whose values follow the question's.
    numbers = "the row {} {} {} {} {} {} {} {} {} {} {} {}"
    row = numbers.format(*[1, 2, 3] * 4)
    assert leaks(spark, [numbers.format(*[7, 8, 9] * 4), numbers.format(*range(20, 32)), row], [row]) == [(0, 0), (2, 0)]


def test_questions_are_found_in_any_case(spark):
    # An invented question full of names and nouns with capitals, one of them beyond ASCII.
    asked = "Wenn der Vater von Anna dem Übermut der Kinder im Garten mit Geduld begegnet und 7 Äpfel an Peter und Özlem gibt"
    copies = [asked.lower(), asked.upper(), asked.title(), asked.lower().replace("7", "9")]
    assert leaks(spark, [*copies, "ganz anderer Text " * 9, None], [asked], percent=100) == [(0, 0), (1, 0), (2, 0), (3, 0)]


def test_short_and_long_questions_are_found(spark):
    # Invented questions of two to six words, and one of 450 words of which a document quotes 200.
    asked = ["What is the capital of France?", "Who wrote Faust?", "3 + 5", " ".join(f"word{i}x" for i in range(450))]
    docs = [
        "Somebody asked: what is the capital of france", "Quiz. What is the capital of Spain?", "They know who wrote Faust, of course.", "What is the capital?",
        "4 + 6", "so 3 + 5 is", "before it " + " ".join(f"word{i}x" for i in range(100, 300)), " ".join(f"word{i}x" for i in range(100, 120)),
    ]
    assert leaks(spark, docs, asked) == [(0, 0), (1, 0), (2, 1), (5, 2), (6, 3)]


def test_ordinary_sentences_are_no_short_questions(spark):
    asked = ["What is the capital city of France?", "Yes", "Who is Ann?"]
    docs = ["Madrid is the capital city of Spain, and it is large.", "They said yes and went home.", "Who is Bob?", "So what is the capital city of Spain?"]
    assert leaks(spark, docs, asked) == [(3, 0)]


def test_leaks_equal_a_search_of_all_windows(spark):
    # Made-up lower-case words without numbers, so that a window matches only as it is.
    rng = random.Random(12)
    some = lambda n: [rng.choice("abcdefgh") * 2 for _ in range(n)]
    asked = [some(n) for n in (2, 5, 11, 12, 20, 40)]
    docs = [some(30) + (q[a:a + rng.randint(2, 40)] if rng.random() < 0.8 else []) + some(5) for q in asked * 6 for a in (0, rng.randrange(len(q)))]

    def held(doc, question):
        runs = lambda words, n: [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]
        if len(question) < 12:
            return tuple(question) in runs(doc, len(question))
        own = runs(question, 6)[1:]
        return 2 * sum(w in runs(doc, 6) for w in own) >= len(own)

    expected = [(i, k) for i, doc in enumerate(docs) for k, question in enumerate(asked) if held(doc, question)]
    assert leaks(spark, [" ".join(d) for d in docs], [" ".join(q) for q in asked]) == expected


@pytest.mark.parametrize("name", sorted(NOTICES))
def test_notice_is_found_where_it_stands(spark, name):
    text = NOTICES[name]
    docs = spark.createDataFrame([(1, "é before.\n" + text + " After it."), (2, "license of the MIT"), (3, None), (4, text.upper())], "doc_id long, text string")
    found = find_licenses(docs).collect()
    assert [(r.doc_id, r.license, r.coverage) for r in sorted(found, key=lambda r: r.doc_id)] == [(1, name, 100), (4, name, 100)]
    first = next(r for r in found if r.doc_id == 1)
    assert first.start == 10 and text.startswith(("é before.\n" + text)[first.start:first.end])


def test_notices_of_neighbouring_licenses_are_told_apart(spark):
    gpl = NOTICES["GPL-3.0-header"]
    texts = {
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        gpl.replace("General", "Lesser General"): ["LGPL-3.0-header"], gpl.replace("version 3", "version 2"): ["GPL-2.0-header"],
        "Licensed under CC BY-ND 4.0.": ["CC-BY-ND-4.0"], "Licensed under CC BY 3.0.": ["CC-BY-3.0"], "Licensed under CC BY 7.0.": [],
        "Released under the Other License.": [], "This work is licenced under the GNU General Public License, version 3.": ["GPL-3.0"],
    }
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [[r.license for r in found if r.doc_id == i] for i in range(len(texts))] == list(texts.values())


def test_full_license_texts_are_found_with_edits(spark):
    gpl, mit = NOTICES["GPL-3.0-text"].split(" "), NOTICES["MIT-text"]
    edited = " ".join([*gpl[:2000], *["inserted"] * 30, *gpl[2000:3000], *gpl[3200:]])
    docs = [(1, f"{edited} between {mit} and again {mit}"), (2, " ".join(gpl[:1000])), (3, " ".join(gpl).replace("GENERAL", "AFFERO GENERAL", 1))]
    found = find_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert [(r.license, r.coverage > 95) for r in sorted(found, key=lambda r: r.start) if r.doc_id == 1] == [("GPL-3.0-text", True), *[("MIT-text", True)] * 2]
    assert not any(r.license == "GPL-3.0-text" for r in found if r.doc_id > 1)

"""The byte network on made-up languages: held-out accuracy, odd rows, whole texts."""

import random

import numpy as np
import pytest

from fixlens.llm import language

SOUNDS = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ei"], "cc": ["ção", "ñe", "ría"]}


def made_up(lang, seed):
    rng = random.Random(f"{lang}{seed}")
    word = lambda: "".join(rng.choice(SOUNDS[lang]) for _ in range(rng.randint(1, 4)))
    return " ".join(word() for _ in range(rng.randint(3, 120)))


@pytest.fixture(scope="module")
def network(spark):
    rows = [(i, made_up(lang, i), lang) for lang in SOUNDS for i in range(60)] + [(900, None, "aa"), (901, "?", "dd"), (902, "ka lo", None)]
    return language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_names_held_out_texts(spark, network):
    assert network.languages == ["aa", "bb", "cc"]
    rows = [(i, made_up(lang, i), lang) for lang in SOUNDS for i in range(1000, 1100)]
    found = language.name_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), network).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.98 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in found)


def test_odd_rows_and_clashing_columns(spark, network):
    rows = [(1, None, "x"), (2, "", "x"), (3, "123 ?!", "x"), (None, "ka lo mi ka lo", "x"), (5, "ka lo mi ka lo", "x"), (5, "ka lo mi ka lo", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    found = language.name_languages(docs, network)
    assert found.columns == ["doc_id", "lang_pred", "score"]
    named = [(r[0], r[1]) for r in found.collect()]
    assert named == [(1, "und"), (2, "und"), (3, "und"), (None, "aa"), (5, "aa"), (5, "aa")]
    assert language.name_languages(docs.where("false"), network).collect() == []
    assert language.learn_languages(docs.where("false").withColumnRenamed("score", "lang")) is None
    assert {r["lang_pred"] for r in language.name_languages(docs, None).collect()} == {"und"}


def test_the_whole_text_counts(spark, network):
    text = "ka lo mi " * 30 + made_up("bb", 1) * 40
    found = language.name_languages(spark.createDataFrame([(1, text)], "doc_id long, text string"), network).first()
    assert found["lang_pred"] == "bb"


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    windows = rng.integers(1, 9, (6, language.WINDOW)).astype(np.uint8)
    labels = np.array([0, 1, 2, 0, 1, 2])
    network = language.train(windows, ["a", "b", "c"] * 2, passes=1)
    for value in network.parameters():
        value[...] = rng.standard_normal(value.shape)
    loss = lambda: -np.log(network.probabilities(windows)[np.arange(6), labels].astype(float)).mean()
    for value, gradient in zip(network.parameters()[-3:], language._gradients(network, windows, labels)[-3:]):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        kept = value[at]
        value[at] = kept + 1e-2
        high = loss()
        value[at] = kept - 1e-2
        low = loss()
        value[at] = kept
        assert (high - low) / 2e-2 == pytest.approx(gradient[at], rel=0.05, abs=1e-3)

"""The stages of the corpus pipeline on small documents with odd rows and columns named like the operators' own."""

import pytest

import corpus_pipeline

WORDS = "the quick brown fox jumps over a lazy dog while nobody in this quiet old town looks out of any window to see it run".split()
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, n_words int, personal_data string, component_id string"


def text(shift, n=70):
    """Made-up text without repeated windows of three words."""
    return " ".join(WORDS[(i * (1 + (i + shift) // len(WORDS)) + shift) % len(WORDS)] + "s" * ((i + shift) // len(WORDS)) for i in range(n))


@pytest.fixture
def stage(spark, tmp_path):
    questions = [(1, "Ann walks 3 km to the bridge and then she waits there for 9 minutes")]
    spark.createDataFrame(questions, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    def run(name, rows):
        docs = spark.createDataFrame([(i, t, "en", "web", None if t is None else len(t), -7, "mine", "own") for i, t in rows], COLUMNS)
        found = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
        if name != "packing":
            assert found.columns == docs.columns
            assert all(r[5:] == (-7, "mine", "own") for r in found.collect())
        return sorted(found.collect(), key=lambda r: (r[0] is None, r[0] or 0))

    return run


def test_good_documents(stage):
    good = text(0)
    assert [r[0] for r in stage("quality rules", [(1, good), (2, "too short"), (3, None), (4, ""), (5, "buy now " * 60), (None, good)])] == [1, None]


def test_one_of_each_group(stage):
    first, other = text(0, 80), text(9, 80)
    rows = [(4, first), (2, first + " end"), (9, other), (5, None), (6, None), (None, first), (7, "")]
    assert [r[0] for r in stage("near duplicates", rows)] == [2, 5, 6, 7, 9, None]


def test_without_test_questions(stage):
    leak = "so Bob walks 8 miles to the bridge and then she waits there for 2 hours"
    assert [r[0] for r in stage("benchmark decontamination", [(1, leak), (2, text(3)), (3, None), (None, leak)])] == [2, 3, None]


def test_without_personal_data(stage):
    # The address is made up.
    rows = stage("personal data", [(1, "write to ann@mail.example.com today"), (2, None), (3, "nothing here"), (None, "")])
    assert "ann@" not in rows[0].text and rows[0].text.startswith("write to ") and rows[0].text.endswith(" today")
    assert [r.n_chars for r in rows] == [len(rows[0].text), None, 12, 0]
    assert [r.text for r in rows[1:]] == [None, "nothing here", ""]


def test_training_sequences(stage):
    rows = stage("packing", [(1, text(0, 900)), (2, None), (None, "a b")])
    assert {r.doc_id for r in rows} == {1, 2, None}
    assert sum(r.length for r in rows if r.doc_id == 2) == 1

"""The bug-fix dataset survives as text files of its two halves, also after repeated runs."""

from datetime import datetime

from compare import diff, spark_rows
from fixlens import schemas
from fixlens.sources import snapshots


def _rows(spark, columns, texts):
    """One row for each text, which stands in every text column but the key."""
    kinds = {c: "timestamp" for c in schemas.DATE_COLUMNS} | {c: "long" for c in schemas.COUNT_COLUMNS} | {"HasMergeCommit": "int"}
    values = {"timestamp": datetime(2020, 2, 29, 23, 59, 59, 123456), "long": 7, "int": 1}
    rows = [
        tuple(f"AB-{i}" if c == "Key" else "AB" if c == "Project" else values[kinds[c]] if c in kinds else text for c in columns)
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, ", ".join(f"{c} {kinds.get(c, 'string')}" for c in columns))


def test_odd_texts_come_back_once(spark, tmp_path):
    # Made-up values that text files tend to change.
    texts = [None, "", " ", "a;b", 'say "x"', '"', "two\nlines\n", "007", "2020-01-01", "Key", "\\", " é "]
    summary = [*schemas.COMMIT_SUMMARY_COLUMNS, "Project"]
    written = _rows(spark, schemas.ISSUE_SNAPSHOT_COLUMNS, texts), _rows(spark, summary, texts)
    for _ in range(2):
        snapshots.write_text_datasets(*written, str(tmp_path))
    snapshot, commits = snapshots.read_text_datasets(spark, str(tmp_path))
    assert not diff(spark_rows(snapshot), spark_rows(written[0]))
    assert not diff(spark_rows(commits), spark_rows(written[1].drop("Project")))

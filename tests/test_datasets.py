"""Laws that tie the datasets together, on the sf0.01 tables.

Each bug appears once; the commit log's lines and file counts add up to the
bug's churn; the comment log has NoComments rows per bug, spanning its first
and last comment dates; the input layout does not change any result; writing
twice leaves the stored datasets unchanged.
"""

import pytest
from pyspark.sql import functions as F

from compare import diff, spark_rows
from fixlens import jobs, schemas
from fixlens.plans.datasets import BugFixStudy
from fixlens.sources.tables import Tables


@pytest.fixture(scope="module")
def st(spark, medium_dir):
    return BugFixStudy.from_tables(Tables(spark, medium_dir))


def test_key_is_unique(st):
    d = st.bug_fix_dataset
    assert d.count() == d.select("Key").distinct().count() > 0


def test_commit_log_adds_up_to_the_churn(st):
    log = st.commit_log
    cls = F.when(F.col("IsSrcFile") == 0, "NonSrc").when(F.col("IsTestFile") == 1, "Test").otherwise("Src")
    bucket = F.when(F.col("ChangeType") == "ADD", "Add").when(F.col("ChangeType") == "DELETE", "Del").otherwise("Mod")
    sums = []
    for c in ("NonSrc", "Src", "Test"):
        for b in ("Add", "Del", "Mod"):
            sums.append(F.sum(F.when((cls == c) & (bucket == b), 1).otherwise(0)).cast("long").alias(f"{c}{b}Files"))
        sums.append(F.sum(F.when(cls == c, F.col("AddLines")).otherwise(0)).cast("long").alias(f"{c}AddLines"))
        sums.append(F.sum(F.when(cls == c, F.col("DelLines")).otherwise(0)).cast("long").alias(f"{c}DelLines"))
    from_log = log.groupBy("Key").agg(*sums).select("Key", *schemas.CHURN_COLUMNS)
    stored = st.bug_fix_dataset.join(from_log.select("Key"), "Key", "left_semi").select("Key", *schemas.CHURN_COLUMNS)
    assert not diff(spark_rows(from_log), spark_rows(stored))
    no_log = st.bug_fix_dataset.join(from_log.select("Key"), "Key", "left_anti")
    assert no_log.where(sum(F.col(c) for c in schemas.CHURN_COLUMNS) != 0).count() == 0


def test_comment_log_rows_match_comment_counts(st):
    per_key = st.comment_log.groupBy("Key").agg(
        F.count(F.lit(1)).alias("n"), F.min("CreationDate").alias("first"), F.max("CreationDate").alias("last")
    )
    d = st.bug_fix_dataset.join(per_key, "Key", "left")
    bad = d.where(
        (F.coalesce("n", F.lit(0)) != F.col("NoComments"))
        | ~F.col("first").eqNullSafe(F.col("FirstCommentDate"))
        | ~F.col("last").eqNullSafe(F.col("LastCommentDate"))
    )
    assert bad.count() == 0


def test_input_layout_changes_nothing(spark, medium_dir, st):
    t = Tables(spark, medium_dir)
    shuffled = BugFixStudy(
        projects=t.projects.repartition(3), issues=t.issues.repartition(7, "summary"),
        commit_rows=t.commit_rows.repartition(5), file_change_rows=t.file_change_rows.repartition(9),
        stopwords=t.stopwords, lexicon=t.lexicon, changelogs=t.changelogs.accepted.repartition(2),
    )
    for name in ("bug_fix_dataset", "comment_log", "change_log"):
        assert not diff(spark_rows(getattr(shuffled, name)), spark_rows(getattr(st, name))), name


def test_writing_twice_changes_nothing(spark, medium_dir):
    first = spark_rows(jobs.dataset_sink(spark, medium_dir))
    stored = spark_rows(jobs.bug_fix_dataset(spark, medium_dir))
    second = spark_rows(jobs.dataset_sink(spark, medium_dir))
    assert first == second
    assert stored == spark_rows(jobs.bug_fix_dataset(spark, medium_dir))


def test_snapshot_text_survives_a_double_append(spark, st, tmp_path):
    from fixlens.sources import snapshots

    folder = str(tmp_path / "snapshot")
    snapshots.write_delimited(st.bug_fix_dataset, folder)
    snapshots.write_delimited(st.bug_fix_dataset, folder, mode="append")
    back = snapshots.snapshot_scan(spark, folder)
    assert back.columns == schemas.BUG_FIX_COLUMNS
    assert not diff(spark_rows(back), spark_rows(st.bug_fix_dataset))


def test_refresh_drops_bugs_the_new_period_does_not_select(spark, medium_dir, tmp_path):
    from fixlens.plans import storage

    out = str(tmp_path / "stored")
    broad = BugFixStudy.from_tables(Tables(spark, medium_dir))
    narrow = BugFixStudy.from_tables(Tables(spark, medium_dir), since="2020-06-01")
    storage.write_all_datasets(broad, out)
    storage.write_all_datasets(narrow, out)
    fresh = BugFixStudy.from_tables(Tables(spark, medium_dir), since="2020-06-01")
    emptied = broad.bugs.select("Project").distinct().subtract(fresh.bugs.select("Project").distinct()).count()
    assert emptied > 0
    for name, columns, want in (
        ("bug-fix", schemas.BUG_FIX_COLUMNS, fresh.bug_fix_dataset),
        ("comment-log", schemas.COMMENT_LOG_COLUMNS, fresh.comment_log.select(*schemas.COMMENT_LOG_COLUMNS)),
        ("changelog", schemas.CHANGE_LOG_COLUMNS, fresh.change_log.select(*schemas.CHANGE_LOG_COLUMNS)),
    ):
        stored = storage.read_dataset(spark, out, name, columns)
        assert not diff(spark_rows(stored), spark_rows(want)), name

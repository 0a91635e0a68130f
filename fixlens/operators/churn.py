"""File classification and code churn per commit and per bug."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixlens.functions import files
from fixlens.schemas import CHURN_COLUMNS


def classify_files(file_changes: DataFrame, suffixes=files.SOURCE_SUFFIXES) -> DataFrame:
    """Add ``file_path``, ``file_name``, ``is_src``, ``is_test``, ``class`` and ``bucket``."""
    path = files.file_path(F.col("old_path"), F.col("new_path"))
    name = files.file_name(F.col("old_path"), F.col("new_path"))
    return (
        file_changes.withColumn("file_path", path)
        .withColumn("file_name", name)
        .withColumn("is_src", files.is_source(F.col("file_name"), suffixes))
        .withColumn("is_test", files.is_test(F.col("file_path")))
        .withColumn("class", files.file_class(F.col("is_src"), F.col("is_test")))
        .withColumn("bucket", files.change_bucket(F.col("change_type")))
    )


def _measures():
    out = []
    for cls in (files.NON_SRC, files.SRC, files.TEST):
        in_class = F.col("class") == cls
        for bucket in (files.ADD, files.DEL, files.MOD):
            out.append(F.sum(F.when(in_class & (F.col("bucket") == bucket), 1).otherwise(0)).cast("long"))
        out.append(F.sum(F.when(in_class, F.col("added")).otherwise(0)).cast("long"))
        out.append(F.sum(F.when(in_class, F.col("removed")).otherwise(0)).cast("long"))
    return [m.alias(name) for m, name in zip(out, CHURN_COLUMNS)]


def commit_churn(file_changes: DataFrame, suffixes=files.SOURCE_SUFFIXES) -> DataFrame:
    """The 15 churn measures of each commit (repo, commit_hash).

    ``file_changes`` holds one row per (repo, commit_hash, file_pos). The
    aggregate runs partially in each task before the shuffle, so a commit
    that touches thousands of files sends one row per task, not per file.
    Null line counts (binary files) count as 0.
    """
    rows = classify_files(file_changes, suffixes).select(
        "repo", "commit_hash", "class", "bucket",
        F.coalesce("added", F.lit(0).cast("long")).alias("added"),
        F.coalesce("removed", F.lit(0).cast("long")).alias("removed"),
    )
    return rows.groupBy("repo", "commit_hash").agg(*_measures())


def churn_matrix(link_files: DataFrame) -> DataFrame:
    """Per bug (Key) over its link_file_changes rows: the 15 churn measures."""
    return classify_files(link_files).groupBy("Key").agg(*_measures())

"""Delimited-text snapshots of the bug-fix dataset.

Written as ';'-separated text with a header in each file and one folder per
project; values holding ';', quotes or newlines are quoted, with quotes
doubled. The reader accepts files that were appended to more than once: it
drops embedded header lines and collapses exact repeats, then types the
date, count and flag columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fixlens import schemas

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_CSV_OPTIONS = {
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
}


def write_delimited(df: DataFrame, folder: str, mode: str = "errorifexists", part: Column | None = None) -> None:
    """Write the dataset as ';'-separated text, one folder per project (the
    ``Project`` column stays in the files), or per value of ``part``."""
    (
        df.withColumn("project_part", F.col("Project") if part is None else part)
        .write.mode(mode)
        .options(**_CSV_OPTIONS)
        .option("header", "true")
        .option("emptyValue", '""')
        .option("nullValue", "")
        .partitionBy("project_part")
        .csv(folder)
    )


def snapshot_scan(spark: SparkSession, folder: str, columns=schemas.BUG_FIX_COLUMNS) -> DataFrame:
    """Reload a delimited snapshot: header lines removed, exact repeats collapsed, typed columns."""
    raw_schema = StructType([StructField(c, StringType(), True) for c in columns] + [StructField("project_part", StringType(), True)])
    raw = (
        spark.read.options(**_CSV_OPTIONS)
        .option("header", "false")
        .option("multiLine", "true")
        .option("emptyValue", "")
        .option("nullValue", None)
        .option("mode", "FAILFAST")
        .schema(raw_schema)
        .csv(folder)
        .select(*columns)
    )
    header = None
    for c in columns:
        cond = F.col(c) == F.lit(c)
        header = cond if header is None else header & cond
    rows = raw.where(~F.coalesce(header, F.lit(False)))
    typed = []
    for c in columns:
        if c in schemas.DATE_COLUMNS:
            typed.append(F.to_timestamp(F.col(c), TIMESTAMP_FORMAT).alias(c))
        elif c in schemas.INT_FLAG_COLUMNS:
            typed.append(F.col(c).cast("int").alias(c))
        elif c in schemas.COUNT_COLUMNS:
            typed.append(F.col(c).cast("long").alias(c))
        else:
            typed.append(F.col(c))
    return rows.select(*typed).dropDuplicates()


def write_text_datasets(snapshot: DataFrame, summary: DataFrame, folder: str, mode: str = "append") -> None:
    """Add the issue snapshot and the commit summary to the text files of earlier runs, named by project and dataset.

    ``summary`` has the bug's ``Project`` besides its own columns, to name the files by.
    """
    for df, columns, kind in ((snapshot, schemas.ISSUE_SNAPSHOT_COLUMNS, "jira"), (summary, schemas.COMMIT_SUMMARY_COLUMNS, "git")):
        name = F.concat(F.lower("Project"), F.lit(f"-{kind}-bug-fix-dataset.csv"))
        named = df.select(*columns, name.alias("project_part"))
        write_delimited(named, f"{folder}/{kind}", mode, F.col("project_part"))


def read_text_datasets(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The issue snapshot and the commit summary that :func:`write_text_datasets` left, each row once."""
    return (
        snapshot_scan(spark, f"{folder}/jira", schemas.ISSUE_SNAPSHOT_COLUMNS),
        snapshot_scan(spark, f"{folder}/git", schemas.COMMIT_SUMMARY_COLUMNS),
    )

"""Scans of the exported tables, always with explicit schemas.

Each scan returns exactly the rows a downstream operator may trust. Scans
that can meet unusable records return a :class:`Scan` with an ``accepted``
and a ``rejected`` DataFrame; rejected rows carry a ``reason``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixlens import schemas

#: Size of the files that a stream takes into one batch, if their number isn't given.
BATCH_BYTES = 1 << 30


@dataclass
class Scan:
    accepted: DataFrame
    rejected: DataFrame


def table_path(data_dir: str, name: str) -> str:
    """Location of a table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet table with a declared schema (never inferred)."""
    return spark.read.schema(schema).parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_folder(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Read a Parquet table as a stream of its files, with a declared schema.

    A folder streams the files in it (new files are picked up as they land);
    a single file streams its folder limited to that file's name. A batch takes so many files, or with None
    as many as hold BATCH_BYTES. Each batch has a fixed cost for every shuffle partition, so tables of many files need the latter.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    reader = spark.readStream.schema(schema).option(*limit)
    if is_folder(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def project_scan(spark: SparkSession, path: str) -> DataFrame:
    """The project registry: one row per project, nine typed columns as stored."""
    return read_table(spark, path, schemas.PROJECTS)


def project_scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """The registry as ';'-separated text with the header
    ``Name;Owner;Manager;Category;JiraName;JiraRepository;GitRepository;Released;Site``."""
    raw = spark.read.csv(
        path, sep=";", header=True, schema=_csv_registry_schema(), enforceSchema=True, quote='"', escape='"', multiLine=True,
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, emptyValue="",
    )
    return raw.toDF(*schemas.PROJECTS.fieldNames())


def _csv_registry_schema():
    from pyspark.sql.types import StructField, StructType

    names = ["Name", "Owner", "Manager", "Category", "JiraName", "JiraRepository", "GitRepository", "Released", "Site"]
    return StructType([StructField(n, f.dataType, True) for n, f in zip(names, schemas.PROJECTS.fields)])


def issue_scan(spark: SparkSession, path: str) -> Scan:
    """Exported issue records. Rows without ``issue_id`` or ``issue_key`` are rejected."""
    rows = read_table(spark, path, schemas.ISSUES)
    ok = F.col("issue_id").isNotNull() & F.col("issue_key").isNotNull()
    reason = F.when(F.col("issue_key").isNull(), F.lit("no key")).otherwise(F.lit("no id"))
    return Scan(rows.where(ok), rows.where(~ok).withColumn("reason", reason))


def issue_detail_scan(spark: SparkSession, path: str) -> Scan:
    """Per-issue change-history fetches.

    A fetch without a key or without histories failed; it is rejected with
    the reason 'no key' (also when both are missing) or 'no history'.
    """
    rows = read_table(spark, path, schemas.CHANGELOGS)
    return split_fetches(rows)


def split_fetches(rows: DataFrame) -> Scan:
    ok = F.col("issue_key").isNotNull() & F.col("histories").isNotNull()
    reason = F.when(F.col("issue_key").isNull(), F.lit("no key")).otherwise(F.lit("no history"))
    return Scan(rows.where(ok), rows.where(~ok).withColumn("reason", reason))


def commit_rows(spark: SparkSession, path: str) -> DataFrame:
    """Raw commit rows as exported, repeats included."""
    return read_table(spark, path, schemas.COMMITS)


def commit_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per (repo, commit_hash). Exact repeats collapse; a commit in two
    repositories gives two rows."""
    return dedup_commits(commit_rows(spark, path))


def dedup_commits(commits: DataFrame) -> DataFrame:
    # Rows equal in (repo, commit_hash) are copies, so any one of them will do.
    return commits.dropDuplicates(["repo", "commit_hash"])


def file_change_rows(spark: SparkSession, path: str) -> DataFrame:
    """Raw file-change rows as exported, repeats included."""
    return read_table(spark, path, schemas.FILE_CHANGES)


def file_change_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per (repo, commit_hash, file_pos); binary files get 0 lines and ``is_binary``."""
    return typed_file_changes(file_change_rows(spark, path).dropDuplicates(["repo", "commit_hash", "file_pos"]))


def typed_file_changes(rows: DataFrame) -> DataFrame:
    binary = F.col("added").isNull() | F.col("removed").isNull()
    return (
        rows.withColumn("is_binary", binary)
        .withColumn("added", F.coalesce("added", F.lit(0).cast("long")))
        .withColumn("removed", F.coalesce("removed", F.lit(0).cast("long")))
    )


def word_scan(spark: SparkSession, path: str) -> DataFrame:
    """A word list (stop words or lexicon): one lower-case word per row."""
    return read_table(spark, path, schemas.WORDS)


@dataclass
class Tables:
    """The exported tables of one data folder, read lazily with their schemas."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    @property
    def projects(self) -> DataFrame:
        return project_scan(self.spark, self.path("projects"))

    @property
    def issues(self) -> DataFrame:
        return issue_scan(self.spark, self.path("issues")).accepted

    @property
    def changelogs(self) -> Scan:
        return issue_detail_scan(self.spark, self.path("changelogs"))

    @property
    def commit_rows(self) -> DataFrame:
        return commit_rows(self.spark, self.path("commits"))

    @property
    def file_change_rows(self) -> DataFrame:
        return file_change_rows(self.spark, self.path("file_changes"))

    @property
    def commit_parents(self) -> DataFrame:
        return read_table(self.spark, self.path("commit_parents"), schemas.COMMIT_PARENTS)

    @property
    def worklogs(self) -> DataFrame:
        return read_table(self.spark, self.path("worklogs"), schemas.WORKLOGS)

    @property
    def stopwords(self) -> DataFrame:
        return word_scan(self.spark, self.path("stopwords"))

    @property
    def lexicon(self) -> DataFrame:
        return word_scan(self.spark, self.path("lexicon"))

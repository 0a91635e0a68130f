"""Storing datasets: idempotent partitioned writes, reloads and reports.

Datasets are written as Parquet partitioned by ``Project`` with dynamic
partition overwrite: a run replaces the partitions of the projects it
writes and leaves other projects' files alone, so re-running a job never
duplicates rows. Output folders live under the session's shared work folder.
"""

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fixlens import schemas
from fixlens.session import work_path

DATASETS = ("bug-fix", "changelog", "comment-log", "commit-log")


def output_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """A stable output folder for the datasets built from ``data_dir``."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, "fixlens-out", digest, name)


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run, never reused."""
    return work_path(spark, "fixlens-runs", f"{name}-{uuid.uuid4().hex}")


def _partitioned_schema(df: DataFrame, partition: str) -> StructType:
    fields = [f for f in df.schema.fields if f.name != partition]
    return StructType(fields + [StructField(partition, StringType(), True)])


def write_partitioned(df: DataFrame, path: str, partition: str = "Project") -> None:
    """Replace the partitions ``df`` has rows for; leave the others alone.

    Rows are rebalanced on the partition column first, so each project's
    rows land in few tasks (few files per project), while adaptive execution
    splits a very large project over several tasks instead of one.
    """
    (
        df.hint("rebalance", partition)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: StructType, columns, partition: str = "Project") -> DataFrame:
    """Read a partitioned dataset back with its declared schema and column order."""
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(*columns)


def write_dataset(df: DataFrame, out: str, name: str, scope: DataFrame, partition: str = "Project") -> DataFrame:
    """Write one dataset under ``out/name`` and return the rows of this run as stored.

    ``scope``, one column of partition values, names the partitions that this run recomputes (one value
    per project, so the list is short). Those with rows are replaced. Those that get no row now are overwritten
    with an empty result, so rows of an earlier run cannot outlive a refresh. Partitions outside the
    scope are left alone and not returned.
    """
    spark, path = df.sparkSession, f"{out}/{name}"
    wanted = sorted({r[0] for r in scope.distinct().collect() if r[0] is not None})
    before = _partition_files(spark, path, partition)
    write_partitioned(df, path, partition)
    after = _partition_files(spark, path, partition)
    escape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    for value in wanted:
        if value in before and before[value] == after.get(value):
            empty = df.where(F.lit(False)).drop(partition)
            empty.write.mode("overwrite").parquet(f"{path}/{partition}={escape(value)}")
    stored = read_partitioned(spark, path, _partitioned_schema(df, partition), df.columns, partition)
    return stored.where(F.col(partition).isin(wanted))


def _partition_files(spark: SparkSession, path: str, partition: str) -> dict[str, frozenset[str]]:
    """Names of the data files of each stored partition; a write that replaces a partition gives it new ones."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return {}
    prefix = f"{partition}="
    unescape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    return {
        unescape(folder.getPath().getName()[len(prefix):]): frozenset(f.getPath().getName() for f in fs.listStatus(folder.getPath()))
        for folder in fs.listStatus(root)
        if folder.isDirectory() and folder.getPath().getName().startswith(prefix)
    }


def read_dataset(spark: SparkSession, out: str, name: str, columns, partition: str = "Project") -> DataFrame:
    """A stored dataset with all projects; project keys are text, also if all look like numbers."""
    path = f"{out}/{name}"
    schema = _partitioned_schema(spark.read.option("basePath", path).parquet(path), partition)
    return read_partitioned(spark, path, schema, columns, partition)


def write_rejects(spark: SparkSession, rejected: DataFrame, name: str) -> str:
    """Store rejected input rows with their reason in a new folder; return the folder."""
    folder = fresh_folder(spark, f"rejects-{name}")
    rejected.write.mode("errorifexists").parquet(folder)
    return folder


def write_scan_counts(spark: SparkSession, accepted: DataFrame, rejected: DataFrame, folder: str) -> None:
    """Store how many input rows a scan accepted and rejected, next to the rejects in ``folder``."""
    rows = accepted.select(F.lit("accepted").alias("outcome")).union(rejected.select(F.lit("rejected")))
    rows.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(f"{folder}-counts")


def write_audit(audit: DataFrame, out: str, name: str, study) -> DataFrame:
    return write_dataset(audit, out, name, registered(study))


def registered(study) -> DataFrame:
    return study.projects.select(F.col("jira_name").alias("Project"))


def write_bug_fix(study, out: str) -> DataFrame:
    """Store the issue snapshot, the commit summary and the bug-fix dataset, each
    partitioned by project, and the cleaning audit; return the stored dataset.

    The dataset and the audit are built from the stored snapshot and summary,
    so their digests and aggregates are computed once, and the written
    tables cut the lineage.
    """
    from fixlens.plans import audits

    study.materialize()
    scope = registered(study)
    snapshot = write_dataset(study.issue_snapshot, out, "issue-snapshot", scope=scope)
    summary = write_dataset(study.commit_summary_with_project, out, "commit-summary", scope=scope)
    study.__dict__["issue_snapshot"] = snapshot
    study.__dict__["commit_summary_with_project"] = summary
    study.__dict__["commit_summary"] = summary.select(*schemas.COMMIT_SUMMARY_COLUMNS)
    for name in ("issue_commit_merge", "bug_fix_dataset"):
        study.__dict__.pop(name, None)
    stored = write_dataset(study.bug_fix_dataset, out, "bug-fix", scope=scope)
    study.__dict__["bug_fix_dataset"] = stored
    write_audit(audits.cleaning_audit(study), out, "cleaning-audit", study)
    return stored


def write_all_datasets(study, out: str) -> DataFrame:
    """Store the bug-fix dataset and its three logs; report rows per dataset and project."""
    from fixlens.plans import audits

    study.materialize()
    stored = {
        "bug-fix": write_bug_fix(study, out),
        "changelog": write_dataset(study.change_log.select(*schemas.CHANGE_LOG_COLUMNS), out, "changelog", scope=registered(study)),
        "comment-log": write_dataset(study.comment_log.select(*schemas.COMMENT_LOG_COLUMNS), out, "comment-log", scope=registered(study)),
        "commit-log": write_dataset(study.commit_log.select(*schemas.COMMIT_LOG_COLUMNS), out, "commit-log", scope=registered(study)),
    }
    write_audit(audits.link_audit(study), out, "link-audit", study)
    report = None
    for name in DATASETS:
        counts = stored[name].groupBy("Project").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("dataset"), "Project", "rows"
        )
        report = counts if report is None else report.unionByName(counts)
    return report


def ordered_comment_log(comment_log: DataFrame, buckets: int = 64) -> DataFrame:
    """Number comment-log rows 1.. by issue id, then comment position, without gaps.

    Rows of one issue are numbered by position after the rows of all issues
    with smaller ids. Issue ids are cut into ranges at approximate quantiles
    (a short list of bounds, computed by Spark); per-range totals give each
    range's offset, and ranges are numbered in parallel, so no task sees
    more than one range.
    """
    per_issue = comment_log.groupBy("issue_id").agg(F.count(F.lit(1)).alias("n"))
    bounds = per_issue.approxQuantile("issue_id", [i / buckets for i in range(1, buckets)], 0.001)
    bounds = sorted(set(int(b) for b in bounds))
    bucket = F.lit(0)
    for b in bounds:
        bucket = bucket + F.when(F.col("issue_id") > F.lit(b), 1).otherwise(0)
    per_issue = per_issue.withColumn("bucket", bucket)
    totals = per_issue.groupBy("bucket").agg(F.sum("n").alias("total"))
    offsets = totals.select(
        "bucket",
        (F.sum("total").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("offset"),
    ).select("bucket", F.coalesce("offset", F.lit(0)).cast("long").alias("offset"))
    within = Window.partitionBy("bucket").orderBy("issue_id").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_issue.join(F.broadcast(offsets), "bucket").select(
        "issue_id", (F.col("offset") + F.coalesce(F.sum("n").over(within), F.lit(0))).alias("start")
    )
    return comment_log.join(starts, "issue_id").withColumn(
        "row_no", (F.col("start") + F.col("pos") + 1).cast("long")
    ).drop("start")


def write_ordered_comment_log(numbered: DataFrame, folder: str) -> None:
    """Write the comment log with files and rows in export order."""
    (
        numbered.select("row_no", *schemas.COMMENT_LOG_COLUMNS)
        .repartitionByRange("row_no")
        .sortWithinPartitions("row_no")
        .write.mode("errorifexists")
        .parquet(folder)
    )

"""Linking commits to fixed bugs as commits stream in.

The fixed bugs, fanned out to their projects' repositories, are computed
once and stored; the commit stream is limited to the period, its key
mentions are joined with the stored bugs on (repo, key), and repeated
commit rows are dropped with streaming state keyed by the link (Key, repo,
commit_hash). Rows equal in (repo, commit_hash) are copies, so this drops
every repeat of a linked commit while keeping state only for links, not for
every commit seen. Links go to a Parquet file sink, whose log and the
stream's checkpoint make every link appear exactly once, also across
restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixlens import schemas
from fixlens.functions.common import ts_lit
from fixlens.functions.keys import key_mentions, normalize_key
from fixlens.operators.linking import LINK_COLUMNS, project_repos
from fixlens.session import exists
from fixlens.sources.tables import stream_table


def bug_repositories(study) -> DataFrame:
    """(repo, mention) -> (Project, Key, repo_pos) for the study's fixed bugs."""
    repos = project_repos(study.projects).groupBy("project", "repo").agg(F.min("repo_pos").alias("repo_pos"))
    return study.bugs.select(
        "Project", "Key", normalize_key(F.col("Key")).alias("mention")
    ).join(repos.withColumnRenamed("project", "Project"), "Project", "inner")


def stream_commit_links(spark: SparkSession, study, commits_path: str, folder: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Run the link stream over every available commit file; return the emitted links.

    The first run stores the bugs in ``folder``; later runs with the same folder take them as they are.
    """
    bugs_path = f"{folder}/bugs"
    if not exists(spark, f"{bugs_path}/_SUCCESS"):  # a run that stopped while writing may have left rows
        bug_repositories(study).write.mode("append").parquet(bugs_path)
    bugs = spark.read.parquet(bugs_path).distinct()
    commits = stream_table(spark, commits_path, schemas.COMMITS, max_files_per_trigger).where(
        F.col("committer_ts").between(ts_lit(study.since), ts_lit(study.to))
    )
    mentions = commits.select(
        "repo", "commit_hash", "commit_seq", "is_merge",
        F.explode(F.array_distinct(key_mentions(F.col("message")))).alias("mention"),
    )
    links = (
        mentions.join(bugs, ["repo", "mention"], "inner")
        .select(*LINK_COLUMNS)
        .dropDuplicates(["Key", "repo", "commit_hash"])
    )
    query = (
        links.writeStream.format("parquet")
        .option("path", f"{folder}/links")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/links").select(*LINK_COLUMNS)

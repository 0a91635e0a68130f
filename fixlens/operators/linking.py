"""Linking bugs to the commits that name them.

The link is an equi-join on (repository, normalised key) between the bugs,
fanned out to their projects' repositories, and the key mentions of the
commits in the period. It never compares every bug with every commit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixlens.functions.common import ts_lit
from fixlens.functions.keys import key_mentions, normalize_key

LINK_COLUMNS = ["Project", "Key", "repo", "repo_pos", "commit_hash", "commit_seq", "is_merge"]

COMMIT_FACTS = ["author", "committer", "author_ts", "committer_ts", "author_iso", "committer_iso", "message"]


def project_repos(projects: DataFrame) -> DataFrame:
    """One row per project and piece of its '#'-joined repository list.

    ``repo_pos`` counts every piece; empty pieces are skipped.
    """
    return (
        projects.select(
            F.col("jira_name").alias("project"),
            F.posexplode(F.split(F.col("git_repository"), "#", -1)).alias("repo_pos", "repo"),
        )
        .where(F.col("repo") != "")
    )


def multi_repo_union(projects: DataFrame, commits: DataFrame) -> DataFrame:
    """All commits of each project across its repositories; a commit in two of
    them, or a repository shared by two projects, gives a row for each."""
    return project_repos(projects).join(
        commits.select("repo", "commit_hash", "commit_seq"), "repo", "inner"
    ).select("project", "repo_pos", "repo", "commit_hash", "commit_seq")


def commit_period_filter(commits: DataFrame, since, to) -> DataFrame:
    """Commits with since <= committer_ts <= to; author time plays no part."""
    return commits.where(F.col("committer_ts").between(ts_lit(since), ts_lit(to)))


def issue_key_mentions(commits: DataFrame) -> DataFrame:
    """One row per key-like token of each upper-cased message, with its match number."""
    return commits.select(
        "repo", "commit_hash", F.posexplode(key_mentions(F.col("message"))).alias("pos", "mention")
    )


def link_keys(bugs: DataFrame, projects: DataFrame, commits: DataFrame) -> DataFrame:
    """Links of bugs (``Project``, ``Key``) to the commits that name them, one row per (Key, repo, commit_hash).

    ``commits`` holds the commit rows of the period; rows repeating a
    (repo, commit_hash) are copies. Each link has the bug's ``Project``, the repository's position in the
    project's list and the commit's sequence and merge flag. A repository listed twice for a project
    keeps its first position.

    Only keys are joined: the mentions leave their messages behind.
    """
    repos = project_repos(projects).groupBy("project", "repo").agg(F.min("repo_pos").alias("repo_pos"))
    bug_repos = bugs.select(
        "Project", "Key", normalize_key(F.col("Key")).alias("mention")
    ).join(repos.withColumnRenamed("project", "Project"), "Project", "inner")
    mentions = commits.select(
        "repo", "commit_hash", "commit_seq", "is_merge",
        F.explode(F.array_distinct(key_mentions(F.col("message")))).alias("mention"),
    )
    return bug_repos.join(mentions, ["repo", "mention"], "inner").select(*LINK_COLUMNS).dropDuplicates(["Key", "repo", "commit_hash"])


def with_commit_facts(links: DataFrame, commits: DataFrame) -> DataFrame:
    """Links with their commits' people, times and messages.

    Commits whose message names no key are dropped where they are read, so only possible links are shuffled.
    """
    linked = links.select("repo", "commit_hash").distinct()
    named = commits.where(F.size(key_mentions(F.col("message"))) > 0).select("repo", "commit_hash", *COMMIT_FACTS)
    facts = named.join(linked, ["repo", "commit_hash"], "left_semi").dropDuplicates(["repo", "commit_hash"])
    return links.join(facts, ["repo", "commit_hash"]).select(*LINK_COLUMNS, *COMMIT_FACTS)


def link_file_changes(links: DataFrame, file_changes: DataFrame) -> DataFrame:
    """Each link fanned out to the files its commit changed; a commit without files gives no row."""
    return links.select("Key", "repo", "commit_hash").join(
        file_changes.select("repo", "commit_hash", "file_pos", "change_type", "old_path", "new_path", "added", "removed"),
        ["repo", "commit_hash"],
        "inner",
    ).select("Key", "repo", "commit_hash", "file_pos", "change_type", "old_path", "new_path", "added", "removed")

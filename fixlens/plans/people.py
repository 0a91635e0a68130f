"""People: whose leaving would hurt a repository, who probably fixed a bug, and datasets without their names."""

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixlens import schemas
from fixlens.functions import files
from fixlens.functions.keys import key_mentions, normalize_key
from fixlens.functions.text import strip_code_blocks
from fixlens.operators import linking, words
from fixlens.plans import storage
from fixlens.session import stored
from fixlens.sources.tables import dedup_commits

#: Most days between a bug's resolution and a commit that may have fixed it.
FIX_DAYS = 7

#: Most commits of a person that a bug is compared with at once, about.
COMMITS_PER_ROW = 500

#: Columns with names of people in each dataset.
PEOPLE_COLUMNS = {"bug-fix": ["Reporter", "Assignee"], "changelog": ["Author"], "comment-log": ["Author"], "commit-log": ["Author", "Committer"]}


def truck_factor(commit_rows: DataFrame, file_change_rows: DataFrame) -> DataFrame:
    """Per repository the people who leave, those with most files first, until more than half of the source files have nobody.

    A file keeps its people until they leave, so nobody's number of files depends on who left before. Ranking people by it once gives
    the order in which they leave, and a file is orphaned when the last of its people does.
    """
    commits = dedup_commits(commit_rows.select("repo", "commit_hash", "commit_seq", "author"))
    rows = file_change_rows.select("repo", "commit_hash", "change_type", "old_path", "new_path")
    written = rows.where(F.col("new_path").isNotNull() & files.is_source(files.file_name(F.col("old_path"), F.col("new_path"))))
    gone = F.col("change_type").isin("DELETE", "RENAME") & F.col("old_path").isNotNull()
    touched = written.select("repo", "commit_hash", F.col("new_path").alias("path"), F.lit(True).alias("there")).unionByName(
        rows.where(gone & files.is_source(F.col("old_path"))).select("repo", "commit_hash", F.col("old_path").alias("path"), F.lit(False).alias("there"))
    )
    last = touched.join(commits, ["repo", "commit_hash"]).groupBy("repo", "path", "author").agg(
        F.max(F.when(F.col("there"), F.col("commit_seq"))).alias("there"), F.max(F.when(~F.col("there"), F.col("commit_seq"))).alias("gone")
    )
    living = last.groupBy("repo", "path").agg(F.max("there").alias("last_there"), F.max("gone").alias("last_gone")).where(
        "last_there is not null and coalesce(last_gone <= last_there, true)"
    )
    owned = stored(last.where("there is not null").join(living, ["repo", "path"], "left_semi").select("repo", "path", F.col("author").alias("person")))
    order = Window.partitionBy("repo").orderBy(F.desc("files"), "person")
    people = stored(owned.groupBy("repo", "person").agg(F.count(F.lit(1)).alias("files")).withColumn("leave_order", F.row_number().over(order)))
    left = owned.join(people, ["repo", "person"]).groupBy("repo", "path").agg(F.max("leave_order").alias("leave_order"))
    lost = left.groupBy("repo", "leave_order").agg(F.count(F.lit(1)).alias("lost"))
    so_far = Window.partitionBy("repo").orderBy("leave_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = people.join(lost, ["repo", "leave_order"], "left").withColumn("lost", F.coalesce("lost", F.lit(0)))
    steps = steps.withColumn("orphaned", F.sum("lost").over(so_far)).withColumn("all", F.sum("lost").over(Window.partitionBy("repo")))
    return steps.where("2 * (orphaned - lost) <= all").select("repo", "leave_order", "person", "files", "orphaned")


def missing_fix_links(study) -> DataFrame:
    """For fixed bugs that no commit names, the commit that most likely fixed them.

    Candidates are commits of the bug's repositories that name no issue, by its assignee or someone who commented on it, within FIX_DAYS of
    its resolution. The one whose message shares most words with the report wins. Bugs and commits meet by repository, person and fortnight, so only
    people's own commits of these weeks are looked at, and texts are split into words for candidates only. Each bug is compared with all of a
    person's commits at once and keeps the best, so what is shuffled grows with bugs and commits, not with their pairs.
    """
    most = FIX_DAYS * 86_400_000_000
    span = lambda micros: F.floor(micros / (2 * most))
    group = ["repo", "author", "span"]
    unlinked = study.bug_records.join(study.link_keys.select(F.col("Key").alias("issue_key")), "issue_key", "left_anti")
    people = F.array_compact(F.array_distinct(F.array_append(F.coalesce("comments.author", F.array().cast("array<string>")), F.col("assignee"))))
    asked = unlinked.select(F.col("issue_key").alias("Key"), "project", F.unix_micros("resolved").alias("resolved"), F.explode(people).alias("author"))
    repos = linking.project_repos(study.projects).select("project", "repo").distinct()
    asked = asked.join(repos, "project").withColumn("span", F.explode(F.sequence(span(F.col("resolved") - most), span(F.col("resolved") + most))))
    asked = stored(asked.select("Key", "resolved", *group).distinct())

    commits = study.commits.where(~F.col("is_merge")).select("repo", "commit_hash", "author", F.unix_micros("committer_ts").alias("at"), "message")
    commits = commits.withColumn("span", span(F.col("at"))).join(asked.select(*group).distinct(), group, "left_semi")
    commits = stored(commits.dropDuplicates(["repo", "commit_hash"]))
    keys = study.issues.select(normalize_key(F.col("issue_key")).alias("mention")).distinct()
    named = commits.select("repo", "commit_hash", F.explode(key_mentions(F.col("message"))).alias("mention")).join(keys, "mention", "left_semi")
    commits = stored(commits.join(named, ["repo", "commit_hash"], "left_anti"))
    asked = asked.join(commits.select(*group).distinct(), group, "left_semi")

    def word_sets(texts: DataFrame, id_cols: list[str], text: Column, name: str) -> DataFrame:
        tokens = words.dictionary_tokens(words.tokenize(texts, id_cols, strip_code_blocks(text)), study.stopwords, study.lexicon)
        return tokens.groupBy(*id_cols).agg(F.collect_set(F.xxhash64("token")).alias(name))

    report = F.concat_ws("\n", F.coalesce("summary", F.lit("")), F.coalesce("description", F.lit("")))
    reports = unlinked.withColumnRenamed("issue_key", "Key").join(asked.select("Key").distinct(), "Key", "left_semi")
    asked = asked.join(word_sets(reports, ["Key"], report, "reported"), "Key", "left")
    said = commits.drop("message").join(word_sets(commits, ["repo", "commit_hash"], F.col("message"), "said"), ["repo", "commit_hash"], "left")
    parts = commits.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / COMMITS_PER_ROW).alias("parts"))
    said = said.join(parts, group).groupBy(*group, F.pmod(F.xxhash64("commit_hash"), F.col("parts")).alias("part")).agg(
        F.collect_list(F.struct("at", "commit_hash", _known("said").alias("said"))).alias("commits")
    )

    def scored(commit: Column) -> Column:
        both = F.size(F.array_intersect(commit["said"], "reported"))
        similarity = F.coalesce(F.try_divide(both, F.size(commit["said"]) + F.size("reported") - both), F.lit(0.0))
        return F.struct((-similarity).alias("worst"), F.abs(commit["at"] - F.col("resolved")).alias("apart"), F.col("repo").alias("repo"), commit["commit_hash"].alias("commit_hash"))

    near = F.filter("commits", lambda commit: F.abs(commit["at"] - F.col("resolved")) <= most)
    compared = asked.withColumn("reported", _known("reported")).join(said, group).withColumn("commits", near).where(F.size("commits") > 0)
    best = compared.select("Key", F.size("commits").alias("candidates"), F.array_min(F.transform("commits", scored)).alias("best"))
    return best.groupBy("Key").agg(F.sum("candidates").alias("candidates"), F.min("best").alias("best")).select(
        "Key", "candidates", "best.repo", "best.commit_hash", F.abs("best.worst").alias("similarity")
    )


def _known(word_set: str) -> Column:
    return F.coalesce(word_set, F.array().cast("array<bigint>"))


def pseudonym(name: Column, secret: bytes) -> Column:
    """The HMAC-SHA-256 of a name under ``secret``, as ``person-<hex>``; null stays null."""
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = lambda pad, data: F.sha2(F.concat(pad, data), 256)
    return F.concat(F.lit("person-"), digest(outer, F.unhex(digest(inner, name.cast("binary")))))


def without_names(dataset: DataFrame, name: str, secret: bytes) -> DataFrame:
    """One of the four datasets with pseudonyms in place of people, also where a change log shows who was assignee or reporter."""
    changed = {c: pseudonym(F.col(c), secret) for c in PEOPLE_COLUMNS[name]}
    if name == "changelog":
        shown = F.col("Field").isin("Assignee", "Reporter")
        changed |= {c: F.when(shown, pseudonym(F.col(c), secret)).otherwise(F.col(c)) for c in ("From", "To")}
    return dataset.withColumns(changed)


def write_anonymized(study, out: str, secret: bytes) -> DataFrame:
    """Store the four datasets with pseudonyms under ``out``, partitioned by project; return the change log as stored.

    A name has the same pseudonym everywhere, and in later runs with the same secret. Without the secret, nobody can tell the pseudonym of a name that
    they guess. It isn't written beside the datasets, but it is part of the query plans: guard Spark's event logs of this job like the secret.
    """
    study.materialize()
    datasets = {
        "bug-fix": study.bug_fix_dataset,
        "comment-log": study.comment_log.select(*schemas.COMMENT_LOG_COLUMNS),
        "commit-log": study.commit_log.select(*schemas.COMMIT_LOG_COLUMNS),
        "changelog": study.change_log.select(*schemas.CHANGE_LOG_COLUMNS),
    }
    for name, dataset in datasets.items():
        written = storage.write_dataset(without_names(dataset, name, secret), out, name, storage.registered(study))
    return written

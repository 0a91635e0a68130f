"""Where bugs come from and how their fixes arrive: merges that deliver fixes, and the commits that bugs are traced to."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixlens.functions import files
from fixlens.functions.common import days_between
from fixlens.operators.history import brought_in
from fixlens.session import stored
from fixlens.sources.tables import dedup_commits


def merge_fix_delivery(study, commit_parents: DataFrame) -> DataFrame:
    """Per merge and bug: the number of the bug's fix commits that the merge brings in, and the days that the first of them waited."""
    links = study.link_keys
    times = dedup_commits(study.commit_rows.select("repo", "commit_hash", "committer_ts"))
    arrived = brought_in(commit_parents, links).join(links.select("repo", "commit_hash", "Key"), ["repo", "commit_hash"])
    per_bug = arrived.join(times, ["repo", "commit_hash"]).groupBy("repo", "merge_hash", "Key").agg(
        F.count(F.lit(1)).alias("fix_commits"), F.min("committer_ts").alias("first_fix")
    )
    merges = times.toDF("repo", "merge_hash", "merged")
    return per_bug.join(merges, ["repo", "merge_hash"], "left").select(
        "repo", "merge_hash", "Key", "fix_commits", days_between(F.col("merged"), F.col("first_fix")).alias("wait_days")
    )


def bug_origin_commits(study) -> DataFrame:
    """For each source file that a bug's fix changed, the last commit that touched it before the bug was reported.

    Changes and reports of a file are put in order of time, and a running best passes over them, so a file that every commit changes
    isn't joined with every fix. Commits linked to the bug itself can't be its origin. Where some of them touched the file before the
    report, which is rare, that file's earlier changes are looked through for this bug alone.
    """
    touched = study.file_changes.where(F.col("old_path").isNotNull()).select(
        "repo", "commit_hash", F.col("old_path").alias("path"), files.file_name(F.col("old_path"), F.col("new_path")).alias("name")
    ).where(files.is_source(F.col("name")) & ~files.is_test(F.col("path")))
    created = study.bug_keys.select(F.col("issue_key").alias("Key"), "created")
    asked = stored(
        study.link_keys.select("Key", "repo", "commit_hash").join(touched, ["repo", "commit_hash"]).join(created, "Key").select(
            "Key", "repo", F.col("commit_hash").alias("fix_hash"), "path", "created"
        ).distinct()
    )
    changes = study.file_change_rows.select("repo", "commit_hash", F.col("new_path").alias("path")).join(
        asked.select("repo", "path").distinct(), ["repo", "path"], "left_semi"
    ).distinct()
    commits = dedup_commits(study.commit_rows.select("repo", "commit_hash", "commit_seq", "committer_ts", "author"))
    # The least of these is the change with the greatest sequence number, then the smallest hash.
    change = F.struct((-F.col("commit_seq")).alias("seq"), F.col("commit_hash").alias("hash"), "author", F.col("committer_ts").alias("at"))
    changes = stored(changes.join(commits, ["repo", "commit_hash"]).select("repo", "path", change.alias("change")))

    reports = asked.select("repo", "path", F.col("created").alias("at"), F.lit(None).cast(changes.schema["change"].dataType).alias("change")).distinct()
    timeline = changes.select("repo", "path", "change.at", "change").unionByName(reports)
    earlier = Window.partitionBy("repo", "path").orderBy("at", F.asc("change")).rowsBetween(Window.unboundedPreceding, -1)
    origins = timeline.withColumn("origin", F.min("change").over(earlier)).where("change is null").select(
        "repo", "path", F.col("at").alias("created"), "origin"
    )
    links = study.link_keys.select("Key", "repo", F.col("commit_hash").alias("hash"))
    own = links.join(changes.select("repo", "path", "change.hash", "change.at"), ["repo", "hash"]).join(
        asked.select("Key", "repo", "path", "created").distinct(), ["Key", "repo", "path"]
    ).where("at < created").select("Key", "repo", "path", "created").distinct()
    others = own.join(changes, ["repo", "path"]).where("change.at < created").withColumn("hash", F.col("change.hash")).join(
        links, ["Key", "repo", "hash"], "left_anti"
    ).groupBy("Key", "repo", "path").agg(F.min("change").alias("other"))
    marked = own.select("Key", "repo", "path", F.lit(True).alias("own")).join(others, ["Key", "repo", "path"], "left")
    found = asked.join(origins, ["repo", "path", "created"]).join(marked, ["Key", "repo", "path"], "left")
    origin = F.when(F.col("own"), F.col("other")).otherwise(F.col("origin"))
    return found.withColumn("origin", origin).select(
        "Key", "repo", "fix_hash", "path", F.col("origin.hash").alias("origin_hash"), F.col("origin.author").alias("origin_author"),
        days_between(F.col("created"), F.col("origin.at")).alias("days_hidden"),
    )


def regression_chains(study) -> DataFrame:
    """For each fixed bug the earlier bug whose fix most likely brought it in, and the first bug of that chain.

    The commits that a bug is traced to may be fixes of earlier bugs; the latest of these is its cause.
    """
    created = study.bug_keys.select(F.col("issue_key").alias("Key"), F.unix_micros("created").alias("at"))
    bugs = study.link_keys.select("Key").distinct().join(created, "Key")
    origins = bug_origin_commits(study).where("origin_hash is not null").select("Key", "repo", F.col("origin_hash").alias("commit_hash")).distinct()
    fixes = study.link_keys.select("repo", "commit_hash", F.col("Key").alias("suspect")).join(created.toDF("suspect", "suspect_at"), "suspect")
    suspects = origins.join(fixes, ["repo", "commit_hash"]).join(created, "Key").where("suspect_at < at")
    causes = suspects.groupBy("Key").agg(F.min(F.struct(-F.col("suspect_at"), "suspect"))["suspect"].alias("cause_key"))
    return chains(bugs.select("Key").join(causes, "Key", "left"))


def chains(causes: DataFrame) -> DataFrame:
    """Follow ``cause_key`` from each ``Key`` to its root; no chain may lead back to itself.

    Returns both with ``root_key``, ``generation`` (steps to the root), ``broke`` (keys with this cause) and ``downstream`` (keys whose way to the
    root leads here). Distances double from round to round, so the rounds grow with the logarithm of the longest chain.
    """
    state = stored(causes.select(
        "Key", "cause_key", F.col("cause_key").alias("up"), F.coalesce("cause_key", "Key").alias("root_key"),
        F.col("cause_key").isNotNull().cast("long").alias("generation"), F.lit(1).cast("long").alias("family"),
    ))
    broke = causes.where("cause_key is not null").groupBy(F.col("cause_key").alias("Key")).agg(F.count(F.lit(1)).alias("broke"))
    while not (climbing := state.where("up is not null")).isEmpty():
        below = climbing.groupBy(F.col("up").alias("Key")).agg(F.sum("family").alias("below"))
        above = state.select(F.col("Key").alias("up"), F.col("up").alias("next"), F.col("root_key").alias("root"), F.col("generation").alias("more"))
        state = stored(state.join(below, "Key", "left").join(above, "up", "left").select(
            "Key", "cause_key", F.col("next").alias("up"), F.coalesce("root", "root_key").alias("root_key"),
            (F.col("generation") + F.coalesce("more", F.lit(0))).alias("generation"), (F.col("family") + F.coalesce("below", F.lit(0))).alias("family"),
        ))
    return state.join(broke, "Key", "left").select(
        "Key", "cause_key", "root_key", "generation", F.coalesce("broke", F.lit(0)).alias("broke"), (F.col("family") - 1).alias("downstream")
    )

"""Jobs: one function per query, each taking a session and a data folder.

A data folder holds the exported tables as ``<name>.parquet``: ``projects``,
``issues``, ``changelogs``, ``commits``, ``file_changes``, ``stopwords`` and
``lexicon``. Every job reads whole tables and returns a lazy DataFrame;
jobs whose purpose is to store datasets also write them under the session's
shared work folder (see :mod:`fixlens.session`).

Period-bound jobs take ``since`` and ``to`` (UTC instants; a date means its
midnight); by default the study period is 2016-01-01 to 2021-01-01.
"""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixlens import schemas
from fixlens.functions import files as ff
from fixlens.functions import keys, lists, times
from fixlens.operators import churn, graph, issues, linking, metrics, words
from fixlens.plans import analytics, audits, effort, lifetimes, people, provenance, relations, storage
from fixlens.plans.datasets import DEFAULT_SINCE, DEFAULT_TO, BugFixStudy, digest_changes
from fixlens.session import telling_case_apart
from fixlens.sources import snapshots, tables
from fixlens.sources.tables import Tables


def study(spark: SparkSession, data_dir: str, since=DEFAULT_SINCE, to=DEFAULT_TO) -> BugFixStudy:
    """The bug-fix study of a data folder. Its selected bug records and links,
    which most plans use in several branches, are checkpointed on first use."""
    return BugFixStudy.from_tables(Tables(spark, data_dir), since, to, checkpoint_shared=True)


def _latest(spark, data_dir) -> DataFrame:
    return issues.latest_issue_per_key(Tables(spark, data_dir).issues)


# ---------------------------------------------------------------- sources


def project_scan(spark, data_dir):
    return tables.project_scan(spark, tables.table_path(data_dir, "projects"))


def issue_scan(spark, data_dir):
    scan = tables.issue_scan(spark, tables.table_path(data_dir, "issues"))
    storage.write_rejects(spark, scan.rejected, "issues")
    return scan.accepted


def issue_detail_scan(spark, data_dir):
    scan = tables.issue_detail_scan(spark, tables.table_path(data_dir, "changelogs"))
    folder = storage.write_rejects(spark, scan.rejected, "changelogs")
    storage.write_scan_counts(spark, scan.accepted, scan.rejected, folder)
    return scan.accepted


def commit_scan(spark, data_dir):
    return tables.commit_scan(spark, tables.table_path(data_dir, "commits"))


def file_change_scan(spark, data_dir):
    return tables.file_change_scan(spark, tables.table_path(data_dir, "file_changes"))


def snapshot_scan(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    """Write the bug-fix dataset as ';'-separated text, then reload it typed."""
    folder = storage.fresh_folder(spark, "snapshot-text")
    snapshots.write_delimited(study(spark, data_dir, since, to).bug_fix_dataset, folder)
    return snapshots.snapshot_scan(spark, folder)


def dataset_sink(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    """Write the four datasets partitioned by project and report rows per dataset and project."""
    out = storage.output_folder(spark, data_dir, "datasets")
    return storage.write_all_datasets(study(spark, data_dir, since, to), out)


# ------------------------------------------------------- records and filters


def latest_issue_per_key(spark, data_dir):
    return _latest(spark, data_dir)


def issue_export_upsert(spark, data_dir, folder=None):
    """The current-issues table in ``folder``; a later run with the same folder resumes. A new one by default."""
    from fixlens.streaming.upsert import upsert_issue_batches

    return upsert_issue_batches(spark, tables.table_path(data_dir, "issues"), folder or storage.fresh_folder(spark, "current-issues"))


def row_dedup(spark, data_dir):
    return Tables(spark, data_dir).issues.dropDuplicates()


def valid_key_filter(spark, data_dir):
    return issues.valid_key_filter(Tables(spark, data_dir).issues).select("issue_id", "issue_key", "exported_at")


def fixed_bug_filter(spark, data_dir):
    return issues.fixed_bug_filter(Tables(spark, data_dir).issues).select(
        "issue_id", "issue_key", "exported_at", "issue_type", "status", "resolution"
    )


def issue_period_filter(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    return issues.issue_period_filter(Tables(spark, data_dir).issues, since, to).select(
        "issue_id", "issue_key", "exported_at", "created", "resolved"
    )


def project_filter(spark, data_dir):
    t = Tables(spark, data_dir)
    return issues.project_filter(t.issues, t.projects).select("issue_id", "issue_key", "exported_at", "project")


def _period_commits(spark, data_dir, since, to):
    """Commits of the period, one row per (repo, commit_hash). The time filter
    runs before de-duplication (copies are equal), so it reaches the scan."""
    rows = tables.commit_rows(spark, tables.table_path(data_dir, "commits"))
    return tables.dedup_commits(linking.commit_period_filter(rows, since, to).select("repo", "commit_hash", "committer_ts"))


def commit_period_filter(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    return _period_commits(spark, data_dir, since, to)


def issue_flatten(spark, data_dir):
    return issues.issue_flatten(_latest(spark, data_dir))


def project_enrich(spark, data_dir):
    t = Tables(spark, data_dir)
    latest = issues.latest_issue_per_key(t.issues, ["issue_key", "project", "exported_at"])
    return issues.project_enrich(latest, t.projects).select("issue_key", "project", "name", "owner", "manager", "category")


# ------------------------------------------------------- per-record columns


def comment_stats(spark, data_dir):
    latest = issues.latest_issue_per_key(Tables(spark, data_dir).issues, ["issue_key", "comments", "exported_at"])
    return latest.select("issue_key", *issues.comment_stats_columns())


def attachment_stats(spark, data_dir):
    latest = issues.latest_issue_per_key(Tables(spark, data_dir).issues, ["issue_key", "attachments", "exported_at"])
    return latest.select("issue_key", *issues.attachment_stats_columns())


def patch_stats(spark, data_dir):
    latest = issues.latest_issue_per_key(Tables(spark, data_dir).issues, ["issue_key", "attachments", "exported_at"])
    return latest.select("issue_key", *issues.patch_stats_columns())


def watcher_lookup(spark, data_dir):
    latest = issues.latest_issue_per_key(Tables(spark, data_dir).issues, ["issue_key", "watch_count", "exported_at"])
    return latest.select("issue_key", issues.watchers_column().alias("watchers"))


def component_list(spark, data_dir):
    latest = issues.latest_issue_per_key(Tables(spark, data_dir).issues, ["issue_key", "components", "exported_at"])
    return latest.select("issue_key", lists.space_joined(F.col("components")).alias("Components"))


def version_lists(spark, data_dir):
    latest = issues.latest_issue_per_key(
        Tables(spark, data_dir).issues, ["issue_key", "affects_versions", "fix_versions", "exported_at"]
    )
    return latest.select(
        "issue_key",
        lists.reversed_space_joined(F.col("affects_versions")).alias("AffectsVersions"),
        lists.reversed_space_joined(F.col("fix_versions")).alias("FixVersions"),
    )


def issue_link_lists(spark, data_dir):
    latest = issues.latest_issue_per_key(Tables(spark, data_dir).issues, ["issue_key", "links", "exported_at"])
    return latest.select(
        "issue_key",
        lists.inward_links(F.col("links")).alias("InwardIssueLinks"),
        lists.outward_links(F.col("links")).alias("OutwardIssueLinks"),
    )


def key_normalize(spark, data_dir):
    latest = issues.latest_issue_per_key(Tables(spark, data_dir).issues, ["issue_key", "exported_at"])
    return latest.select("issue_key", keys.normalize_key(F.col("issue_key")).alias("key_norm"))


def comment_unnest(spark, data_dir):
    latest = issues.latest_issue_per_key(Tables(spark, data_dir).issues, ["issue_key", "comments", "exported_at"])
    return issues.comment_unnest(latest)


def history_unnest(spark, data_dir):
    accepted = Tables(spark, data_dir).changelogs.accepted
    return issues.history_unnest(issues.latest_fetch_per_issue(accepted))


def field_name_normalize(spark, data_dir):
    """Field names as stored (``field``) and normalized (``Field``). To read such rows from files, set ``spark.sql.caseSensitive``."""
    items = history_unnest(telling_case_apart(spark), data_dir)
    return items.select("field").distinct().select("field", lists.field_name(F.col("field")).alias("Field"))


def change_value_digest(spark, data_dir):
    t = Tables(spark, data_dir)
    items = history_unnest(spark, data_dir)
    digested = digest_changes(items, ["issue_id", "history_pos", "item_pos"], t.stopwords, t.lexicon)
    return digested.select("issue_id", "history_pos", "item_pos", "field", "From", "To")


def timestamp_normalize(spark, data_dir):
    return commit_scan(spark, data_dir).select(
        "repo", "commit_hash",
        times.parse_iso(F.col("author_iso")).alias("author_parsed"),
        times.parse_iso(F.col("committer_iso")).alias("committer_parsed"),
        times.offset_minutes(F.col("author_iso")).alias("author_offset_min"),
        times.offset_minutes(F.col("committer_iso")).alias("committer_offset_min"),
        times.utc_iso_text(F.col("author_ts")).alias("author_utc_text"),
    )


# ------------------------------------------------------------------- text


def strip_code_blocks(spark, data_dir):
    from fixlens.functions.text import strip_code_blocks as strip

    latest = issues.latest_issue_per_key(Tables(spark, data_dir).issues, ["issue_key", "description", "exported_at"])
    return latest.select("issue_key", strip(F.col("description")).alias("stripped"))


def _summary_tokens(spark, data_dir):
    latest = issues.latest_issue_per_key(Tables(spark, data_dir).issues, ["issue_key", "summary", "exported_at"])
    return words.tokenize(latest, ["issue_key"], F.col("summary"))


def tokenize(spark, data_dir):
    return _summary_tokens(spark, data_dir)


def drop_numeric_tokens(spark, data_dir):
    return words.drop_numeric_tokens(_summary_tokens(spark, data_dir))


def stopword_anti_join(spark, data_dir):
    return words.stopword_anti_join(_summary_tokens(spark, data_dir), Tables(spark, data_dir).stopwords)


def lexicon_semi_join(spark, data_dir):
    return words.lexicon_semi_join(_summary_tokens(spark, data_dir), Tables(spark, data_dir).lexicon)


def term_frequency(spark, data_dir):
    return words.term_frequency(_summary_tokens(spark, data_dir), ["issue_key"])


def _description_counts(spark, data_dir):
    from fixlens.functions.text import strip_code_blocks as strip

    t = Tables(spark, data_dir)
    latest = issues.latest_issue_per_key(t.issues, ["issue_key", "description", "exported_at"])
    toks = words.tokenize(latest, ["issue_key"], strip(F.col("description")))
    return words.term_frequency(words.dictionary_tokens(toks, t.stopwords, t.lexicon), ["issue_key"])


def top_k_terms(spark, data_dir, k=words.TOP_K):
    return words.top_k_terms(_description_counts(spark, data_dir), ["issue_key"], k)


def top_words(spark, data_dir):
    t = Tables(spark, data_dir)
    latest = issues.latest_issue_per_key(t.issues, ["issue_key", "description", "exported_at"])
    return words.top_words(latest, ["issue_key"], F.col("description"), t.stopwords, t.lexicon)


def format_word_counts(spark, data_dir):
    """Render the ranked description terms; texts without terms give '' and null texts null."""
    t = Tables(spark, data_dir)
    latest = issues.latest_issue_per_key(t.issues, ["issue_key", "description", "exported_at"])
    ranked = top_k_terms(spark, data_dir)
    rendered = ranked.groupBy("issue_key").agg(
        words.render_word_counts(
            F.transform(F.sort_array(F.collect_list(F.struct("rank", "word", "n"))), lambda r: F.struct(r["word"].alias("word"), r["n"].alias("n")))
        ).alias("_d")
    )
    return latest.join(rendered, "issue_key", "left").select(
        "issue_key", F.when(F.col("description").isNotNull(), F.coalesce("_d", F.lit(""))).alias("digest")
    )


def ordered_text_concat(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    """Per fixed bug: comment bodies and linked commit messages, each joined by newlines in order."""
    st = study(spark, data_dir, since, to)
    comments = st.bug_records.select(F.col("issue_key").alias("Key"), issues.comments_text().alias("comments_text"))
    pieces = st.message_pieces()
    messages = pieces.groupBy("Key").agg(
        F.array_join(
            F.transform(
                F.sort_array(F.collect_list(F.struct("repo_pos", "commit_seq", "message"))), lambda p: p["message"]
            ),
            "\n",
        ).alias("messages_text")
    )
    return comments.join(messages, "Key", "left").select(
        "Key", "comments_text", F.coalesce("messages_text", F.lit("")).alias("messages_text")
    )


# ------------------------------------------------------------- commits, files


def issue_key_mentions(spark, data_dir):
    return linking.issue_key_mentions(commit_scan(spark, data_dir))


def project_repos(spark, data_dir):
    return linking.project_repos(Tables(spark, data_dir).projects)


def multi_repo_union(spark, data_dir):
    return linking.multi_repo_union(Tables(spark, data_dir).projects, commit_scan(spark, data_dir))


def _resolved_files(spark, data_dir):
    return churn.classify_files(file_change_scan(spark, data_dir))


def file_path_resolve(spark, data_dir):
    return _resolved_files(spark, data_dir).select("repo", "commit_hash", "file_pos", "file_path", "file_name")


def source_file_flag(spark, data_dir):
    return _resolved_files(spark, data_dir).select("repo", "commit_hash", "file_pos", "file_name", "is_src")


def test_path_flag(spark, data_dir):
    return _resolved_files(spark, data_dir).select("repo", "commit_hash", "file_pos", "file_path", "is_test")


def file_classify(spark, data_dir):
    return _resolved_files(spark, data_dir).select("repo", "commit_hash", "file_pos", "class")


def change_type_bucket(spark, data_dir):
    return _resolved_files(spark, data_dir).select("repo", "commit_hash", "file_pos", "change_type", "bucket")


def code_metrics(spark, data_dir):
    return metrics.code_metrics(file_change_scan(spark, data_dir))


def repository_churn(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    return analytics.repository_churn(_period_commits(spark, data_dir, since, to), file_change_scan(spark, data_dir))


def distinct_authors_approx(spark, data_dir):
    return analytics.distinct_authors_approx(commit_scan(spark, data_dir))


# ------------------------------------------------------------ bug-fix study


def issue_snapshot(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    return study(spark, data_dir, since, to).issue_snapshot


def commit_issue_link(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    return study(spark, data_dir, since, to).link_keys


def link_file_changes(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    st = study(spark, data_dir, since, to)
    return linking.link_file_changes(st.link_keys, st.file_changes)


def commit_counts(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    return study(spark, data_dir, since, to).commit_summary.select("Key", "NoCommits", "HasMergeCommit")


def distinct_contributors(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    return study(spark, data_dir, since, to).commit_summary.select("Key", "NoAuthors", "NoCommitters")


def commit_date_span(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    return study(spark, data_dir, since, to).commit_summary.select(
        "Key", "AuthorsFirstCommitDate", "AuthorsLastCommitDate", "CommittersFirstCommitDate", "CommittersLastCommitDate"
    )


def churn_matrix(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    return study(spark, data_dir, since, to).commit_summary.select("Key", *schemas.CHURN_COLUMNS)


def unlinked_bug_fill(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    return study(spark, data_dir, since, to).unlinked_bug_fill


def commit_summary(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    return study(spark, data_dir, since, to).commit_summary


def issue_commit_merge(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    return study(spark, data_dir, since, to).issue_commit_merge


def bug_fix_dataset(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    """Build and store the issue snapshot, commit summary and bug-fix dataset
    (partitioned by project) and the cleaning audit; return the stored dataset."""
    out = storage.output_folder(spark, data_dir, "datasets")
    return storage.write_bug_fix(study(spark, data_dir, since, to), out)


def change_log(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    st = study(spark, data_dir, since, to)
    out = storage.output_folder(spark, data_dir, "datasets")
    storage.write_rejects(spark, Tables(spark, data_dir).changelogs.rejected, "changelogs")
    return storage.write_dataset(st.change_log.select(*schemas.CHANGE_LOG_COLUMNS), out, "changelog", storage.registered(st))


def comment_log(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    st = study(spark, data_dir, since, to)
    out = storage.output_folder(spark, data_dir, "datasets")
    return storage.write_dataset(st.comment_log.select(*schemas.COMMENT_LOG_COLUMNS), out, "comment-log", storage.registered(st))


def commit_log(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    st = study(spark, data_dir, since, to)
    out = storage.output_folder(spark, data_dir, "datasets")
    return storage.write_dataset(st.commit_log.select(*schemas.COMMIT_LOG_COLUMNS), out, "commit-log", storage.registered(st))


def snapshot_key_semi_join(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    latest = issues.latest_issue_per_key(Tables(spark, data_dir).issues, ["issue_key", "comments", "exported_at"])
    keys_ = study(spark, data_dir, since, to).bug_keys.select("issue_key")
    return issues.comment_unnest(latest).join(keys_, "issue_key", "left_semi")


def ordered_export(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    """Number the comment-log rows by issue id then comment position, and write
    the comment log in that order."""
    st = study(spark, data_dir, since, to)
    numbered = storage.ordered_comment_log(st.comment_log)
    storage.write_ordered_comment_log(numbered, storage.fresh_folder(spark, "comment-log-ordered"))
    return numbered.select("row_no", "Key", "pos", "CreationDate")


def cleaning_audit(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    st = study(spark, data_dir, since, to)
    audit = audits.cleaning_audit(st)
    return storage.write_audit(audit, storage.output_folder(spark, data_dir, "datasets"), "cleaning-audit", st)


def link_audit(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    st = study(spark, data_dir, since, to)
    audit = audits.link_audit(st)
    return storage.write_audit(audit, storage.output_folder(spark, data_dir, "datasets"), "link-audit", st)


def bug_fix_refresh(spark, data_dir, first_to="2018-07-01", since=DEFAULT_SINCE, to=DEFAULT_TO):
    """Store the datasets for an earlier period, then refresh them for the full
    period into the same folder; return the stored bug-fix dataset."""
    out = storage.fresh_folder(spark, "refresh")
    storage.write_all_datasets(study(spark, data_dir, since, first_to), out)
    storage.write_all_datasets(study(spark, data_dir, since, to), out)
    return storage.read_dataset(spark, out, "bug-fix", schemas.BUG_FIX_COLUMNS)


# ---------------------------------------------------------------- analyses


def file_hotspots(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    return analytics.file_hotspots(study(spark, data_dir, since, to))


def author_fix_activity(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    return analytics.author_fix_activity(study(spark, data_dir, since, to))


def bug_fix_latency(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    return analytics.bug_fix_latency(study(spark, data_dir, since, to))


def project_bug_summary(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    return analytics.project_bug_summary(study(spark, data_dir, since, to))


def resolution_time_quantiles(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    return analytics.resolution_time_quantiles(study(spark, data_dir, since, to))


def multi_bug_commits(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    return analytics.multi_bug_commits(study(spark, data_dir, since, to))


def status_transitions(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    return analytics.status_transitions(study(spark, data_dir, since, to))


def project_top_words(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    return analytics.project_top_words(study(spark, data_dir, since, to))


def linked_issue_groups(spark, data_dir):
    from fixlens.session import work_root

    work_root(spark)
    latest = issues.latest_issue_per_key(Tables(spark, data_dir).issues, ["issue_key", "links", "exported_at"])
    nodes = latest.select(F.col("issue_key").alias("node"))
    targets = latest.select(
        F.col("issue_key").alias("src"),
        F.explode(F.transform("links", lambda l: F.coalesce(l["inward_key"], l["outward_key"]))).alias("dst"),
    ).where(F.col("dst").isNotNull())
    edges = targets.join(nodes.withColumnRenamed("node", "dst"), "dst", "left_semi")
    groups = graph.connected_components(nodes, edges)
    return groups.select(F.col("node").alias("issue_key"), "group_key", "group_size")


def fix_effort_model(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    from fixlens.plans.model import fix_effort_predictions

    return fix_effort_predictions(study(spark, data_dir, since, to))


def open_issue_counts_stream(spark, data_dir, folder=None):
    """Current issues per project and status; a later run with the same ``folder`` resumes. A new one by default."""
    from fixlens.streaming.issues import open_issue_counts

    return open_issue_counts(spark, tables.table_path(data_dir, "issues"), folder or storage.fresh_folder(spark, "open-issue-counts"), None)


def commit_link_stream(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO, folder=None):
    """Links as commits stream in; a later run with the same ``folder`` resumes. A new one by default."""
    from fixlens.streaming.links import stream_commit_links

    st = study(spark, data_dir, since, to)
    return stream_commit_links(
        spark, st, tables.table_path(data_dir, "commits"), folder or storage.fresh_folder(spark, "commit-link-stream"), None
    )


def reopened_bugs(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    """Per project: fixed bugs, how many were reopened on the way, and how often."""
    return analytics.reopened_bugs(study(spark, data_dir, since, to))


def first_response_time(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    """Per fixed bug: who answered the report first and after how many days."""
    return analytics.first_response_time(study(spark, data_dir, since, to))


def fix_commit_lead_time(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    """Per repository and merge flag: days from fix commits to their bugs' resolution."""
    return analytics.fix_commit_lead_time(study(spark, data_dir, since, to))


def merge_fix_delivery(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    """Per merge and fixed bug: the fix commits that the merge brings in, and how long they waited on their branch."""
    return provenance.merge_fix_delivery(study(spark, data_dir, since, to), Tables(spark, data_dir).commit_parents)


def bug_origin_commits(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    """Per source file that a bug's fix changed: the last commit that touched it before the report."""
    return provenance.bug_origin_commits(study(spark, data_dir, since, to))


def co_changed_files(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    """Pairs of files that at least two commits changed together, and how often bug fixes did."""
    return relations.co_changed_files(study(spark, data_dir, since, to))


def duplicate_report_match(spark, data_dir):
    """Per bug report: the most similar earlier report of its project."""
    t = Tables(spark, data_dir)
    return relations.duplicate_report_match(t.issues, t.stopwords, t.lexicon)


def expert_rank(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    """People by how much the reporters of fixed bugs rely on their comments."""
    return relations.expert_rank(study(spark, data_dir, since, to))


def rule_correction_audit(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    """Fixed bugs whose commit dates or churn change under corrected date and suffix rules."""
    return audits.rule_correction_audit(study(spark, data_dir, since, to))


def work_hours_forecast(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    """Hours that new bugs will take, learnt from the hours logged on those resolved before."""
    return effort.work_hours_forecast(study(spark, data_dir, since, to), Tables(spark, data_dir).worklogs)


def fix_time_survival(spark, data_dir):
    """Per project and age: the share of bugs still unfixed, open bugs counted for as long as they were watched."""
    t = Tables(spark, data_dir)
    return lifetimes.fix_time_survival(t.issues, t.projects)


def backlog_by_month(spark, data_dir):
    """Per project, month and status: the bugs that stood in it at the month's end."""
    t = Tables(spark, data_dir)
    return lifetimes.backlog_by_month(t.issues, t.projects, history_unnest(spark, data_dir))


def truck_factor(spark, data_dir):
    """Per repository: the few people whose leaving would leave more than half of the source files with nobody."""
    t = Tables(spark, data_dir)
    return people.truck_factor(t.commit_rows, t.file_change_rows)


def missing_fix_links(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    """For fixed bugs that no commit names: the commit that most likely fixed them."""
    return people.missing_fix_links(study(spark, data_dir, since, to))


def regression_chains(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO):
    """Per fixed bug: the earlier bug whose fix brought it in, and the first bug of that chain."""
    return provenance.regression_chains(study(spark, data_dir, since, to))


def anonymized_study(spark, data_dir, since=DEFAULT_SINCE, to=DEFAULT_TO, secret=None):
    """Store the four datasets with pseudonyms for people and return the change log. ``secret`` (bytes) is a new random one by default."""
    out = storage.output_folder(spark, data_dir, "anonymized")
    return people.write_anonymized(study(spark, data_dir, since, to), out, secret or secrets.token_bytes(32))

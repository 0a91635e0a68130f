"""Explicit schemas of the input tables and of the output datasets.

Inputs are always read with these schemas, never inferred. Output column
names and their order are part of what the datasets promise their users.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PROJECTS = _s(
    ("name", StringType()),
    ("owner", StringType()),
    ("manager", StringType()),
    ("category", StringType()),
    ("jira_name", StringType()),
    ("jira_repository", StringType()),
    ("git_repository", StringType()),
    ("released", IntegerType()),
    ("site", StringType()),
)

LINK = _s(("type", StringType()), ("inward_key", StringType()), ("outward_key", StringType()))
ATTACHMENT = _s(("filename", StringType()), ("created", TimestampType()))
COMMENT = _s(("author", StringType()), ("created", TimestampType()), ("body", StringType()))

ISSUES = _s(
    ("issue_id", LongType()),
    ("issue_key", StringType()),
    ("project", StringType()),
    ("issue_type", StringType()),
    ("status", StringType()),
    ("resolution", StringType()),
    ("priority", StringType()),
    ("reporter", StringType()),
    ("assignee", StringType()),
    ("summary", StringType()),
    ("description", StringType()),
    ("created", TimestampType()),
    ("resolved", TimestampType()),
    ("updated", TimestampType()),
    ("watch_count", LongType()),
    ("components", ArrayType(StringType())),
    ("affects_versions", ArrayType(StringType())),
    ("fix_versions", ArrayType(StringType())),
    ("links", ArrayType(LINK)),
    ("attachments", ArrayType(ATTACHMENT)),
    ("comments", ArrayType(COMMENT)),
    ("exported_at", TimestampType()),
)

HISTORY_ITEM = _s(("field", StringType()), ("from_value", StringType()), ("to_value", StringType()))
HISTORY = _s(("author", StringType()), ("created", TimestampType()), ("items", ArrayType(HISTORY_ITEM)))

COMMIT_PARENTS = _s(("commit_hash", StringType()), ("repo", StringType()), ("parents", ArrayType(StringType())))

WORKLOGS = _s(
    ("worklog_id", LongType()),
    ("issue_key", StringType()),
    ("author", StringType()),
    ("started", TimestampType()),
    ("seconds_spent", LongType()),
)

CHANGELOGS = _s(
    ("issue_id", LongType()),
    ("issue_key", StringType()),
    ("fetched_at", TimestampType()),
    ("histories", ArrayType(HISTORY)),
)

COMMITS = _s(
    ("commit_hash", StringType()),
    ("repo", StringType()),
    ("commit_seq", LongType()),
    ("is_merge", BooleanType()),
    ("author", StringType()),
    ("committer", StringType()),
    ("author_ts", TimestampType()),
    ("committer_ts", TimestampType()),
    ("author_iso", StringType()),
    ("committer_iso", StringType()),
    ("message", StringType()),
)

FILE_CHANGES = _s(
    ("commit_hash", StringType()),
    ("repo", StringType()),
    ("file_pos", IntegerType()),
    ("change_type", StringType()),
    ("old_path", StringType()),
    ("new_path", StringType()),
    ("added", LongType()),
    ("removed", LongType()),
    ("source", StringType()),
)

WORDS = _s(("word", StringType()))

# Output datasets: column names in their published order.

ISSUE_SNAPSHOT_COLUMNS = [
    "Project", "Owner", "Manager", "Category", "Key", "Priority", "Status", "Reporter",
    "Assignee", "Components", "SummaryTopWords", "DescriptionTopWords", "CommentsTopWords",
    "CreationDate", "ResolutionDate", "LastUpdateDate", "AffectsVersions", "FixVersions",
    "NoComments", "FirstCommentDate", "LastCommentDate", "NoWatchers", "NoAttachments",
    "FirstAttachmentDate", "LastAttachmentDate", "NoAttachedPatches", "FirstAttachedPatchDate",
    "LastAttachedPatchDate", "InwardIssueLinks", "OutwardIssueLinks",
]

CHURN_COLUMNS = [
    f"{cls}{measure}"
    for cls in ("NonSrc", "Src", "Test")
    for measure in ("AddFiles", "DelFiles", "ModFiles", "AddLines", "DelLines")
]

COMMIT_SUMMARY_COLUMNS = [
    "Key", "HasMergeCommit", "CommitsMessagesTopWords", "NoCommits", "NoAuthors",
    "NoCommitters", "AuthorsFirstCommitDate", "AuthorsLastCommitDate",
    "CommittersFirstCommitDate", "CommittersLastCommitDate",
] + CHURN_COLUMNS

BUG_FIX_COLUMNS = ISSUE_SNAPSHOT_COLUMNS + COMMIT_SUMMARY_COLUMNS[1:]

CHANGE_LOG_COLUMNS = [
    "Project", "Manager", "Category", "Key", "Author", "ChangeDate", "Field", "From", "To",
]

COMMENT_LOG_COLUMNS = ["Project", "Manager", "Category", "Key", "Author", "CreationDate", "Content"]

COMMIT_LOG_COLUMNS = [
    "Project", "Manager", "Category", "Key", "CommitHash", "IsMergeCommit", "Author",
    "AuthorDate", "Committer", "CommitterDate", "CommitMessageTopWords", "FileName", "FilePath",
    "ChangeType", "IsSrcFile", "IsTestFile", "AddLines", "DelLines", "NoMethods", "LoC", "CyC",
    "NoTokens",
]

# Typed columns of the bug-fix dataset, used when it is reloaded from text.
DATE_COLUMNS = [c for c in BUG_FIX_COLUMNS if c.endswith("Date")]
INT_FLAG_COLUMNS = ["HasMergeCommit"]
COUNT_COLUMNS = [
    c for c in BUG_FIX_COLUMNS
    if c.startswith("No") or c.endswith("Files") or c.endswith("Lines")
]

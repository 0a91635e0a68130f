"""Operators over exported issue records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixlens.functions import lists
from fixlens.functions.common import strip_ws, ts_lit
from fixlens.functions.keys import is_valid_key

ISSUE_COLUMNS = [
    "issue_id", "issue_key", "project", "issue_type", "status", "resolution", "priority",
    "reporter", "assignee", "summary", "description", "created", "resolved", "updated",
    "watch_count", "components", "affects_versions", "fix_versions", "links", "attachments",
    "comments", "exported_at",
]


def latest_issue_per_key(issues: DataFrame, columns=None) -> DataFrame:
    """One record per issue key: the one exported last, unchanged.

    Records equal in key and export time are copies, so there is no tie. The
    aggregate runs partially before the shuffle, so repeated exports of a
    hot key collapse map-side. ``columns`` limits what the records carry.
    """
    columns = list(columns or issues.columns)
    carried = [c for c in columns if c != "issue_key"]
    latest = issues.groupBy("issue_key").agg(
        F.max_by(F.struct(*carried), "exported_at").alias("_latest")
    )
    return latest.select(*[F.col("issue_key") if c == "issue_key" else F.col(f"_latest.{c}") for c in columns])


def fixed_bug_condition():
    def norm(c):
        return F.lower(strip_ws(F.col(c)))

    return F.coalesce(
        (norm("issue_type") == "bug")
        & norm("status").isin("resolved", "closed")
        & (norm("resolution") == "fixed"),
        F.lit(False),
    )


def period_condition(since, to):
    """Created on or after ``since`` and resolved on or before ``to`` (both inclusive)."""
    return F.coalesce(
        (F.col("created") >= ts_lit(since)) & (F.col("resolved") <= ts_lit(to)), F.lit(False)
    )


def fixed_bug_filter(issues: DataFrame) -> DataFrame:
    """Bugs that are resolved or closed with resolution fixed (case and edge spaces ignored)."""
    return issues.where(fixed_bug_condition())


def issue_period_filter(issues: DataFrame, since, to) -> DataFrame:
    return issues.where(period_condition(since, to))


def valid_key_filter(issues: DataFrame) -> DataFrame:
    return issues.where(is_valid_key(F.col("issue_key")))


def project_filter(issues: DataFrame, projects: DataFrame) -> DataFrame:
    """Records whose project is a registry ``jira_name`` (exact)."""
    registry = projects.select(F.col("jira_name").alias("project")).distinct()
    return issues.join(registry, "project", "left_semi")


def project_enrich(issues: DataFrame, projects: DataFrame) -> DataFrame:
    """Registry facts (name, owner, manager, category) on records of registered projects.

    The registry is one row per project; the planner broadcasts it when its
    size allows and otherwise shuffles.
    """
    registry = projects.select(
        F.col("jira_name").alias("project"), "name", "owner", "manager", "category"
    )
    return issues.join(registry, "project", "inner")


def select_fixed_bugs(issues: DataFrame, projects: DataFrame, since, to, columns=None) -> DataFrame:
    """The latest record of every valid key whose latest record is a bug fixed in the period,
    in a registered project, with registry facts attached.

    Only the latest record decides, so records cannot be dropped before the
    per-key aggregate. To keep the shuffle narrow, every record carries its
    key, export time and pass/fail flag, while the wide columns (texts,
    lists) travel only with records that pass the record-level tests; the
    winner is kept only if it passed.
    """
    columns = [c for c in (columns or ISSUE_COLUMNS) if c not in ("issue_key", "exported_at")]
    passed = fixed_bug_condition() & period_condition(since, to)
    candidates = issues.where(is_valid_key(F.col("issue_key"))).select(
        "issue_key",
        "exported_at",
        passed.alias("_passed"),
        F.when(passed, F.struct(*columns)).alias("_record"),
    )
    latest = (
        candidates.groupBy("issue_key")
        .agg(F.max_by(F.struct("_passed", "exported_at", "_record"), "exported_at").alias("_w"))
        .where(F.col("_w._passed"))
        .select("issue_key", "_w.exported_at", "_w._record.*")
    )
    return project_enrich(latest, projects)


def issue_flatten(latest: DataFrame) -> DataFrame:
    """Flat facts per current record; absent counts become 0."""
    return latest.select(
        "issue_key", "project", "priority", "status", "reporter", "assignee", "summary",
        "description", "created", "resolved", "updated",
        F.coalesce("watch_count", F.lit(0).cast("long")).alias("watchers"),
        F.coalesce(F.size("comments").cast("long"), F.lit(0).cast("long")).alias("n_comments"),
        F.coalesce(F.size("attachments").cast("long"), F.lit(0).cast("long")).alias("n_attachments"),
    )


def comment_stats_columns():
    n, first, last = lists.times_stats(F.col("comments"))
    return [n.alias("NoComments"), first.alias("FirstCommentDate"), last.alias("LastCommentDate")]


def attachment_stats_columns():
    n, first, last = lists.times_stats(F.col("attachments"))
    return [n.alias("NoAttachments"), first.alias("FirstAttachmentDate"), last.alias("LastAttachmentDate")]


def patch_stats_columns():
    # 'patch' anywhere in the name, case-sensitive: 'dispatcher.log' counts, 'fix.PATCH' does not.
    n, first, last = lists.times_stats(
        F.col("attachments"), keep=lambda a: F.coalesce(F.contains(a["filename"], F.lit("patch")), F.lit(False))
    )
    return [n.alias("NoAttachedPatches"), first.alias("FirstAttachedPatchDate"), last.alias("LastAttachedPatchDate")]


def watchers_column():
    return F.coalesce(F.col("watch_count"), F.lit(0).cast("long"))


def list_columns():
    return [
        lists.space_joined(F.col("components")).alias("Components"),
        lists.reversed_space_joined(F.col("affects_versions")).alias("AffectsVersions"),
        lists.reversed_space_joined(F.col("fix_versions")).alias("FixVersions"),
        lists.inward_links(F.col("links")).alias("InwardIssueLinks"),
        lists.outward_links(F.col("links")).alias("OutwardIssueLinks"),
    ]


def comments_text():
    """Non-null comment bodies joined by newlines in list order; null without comments."""
    return F.when(F.size("comments") > 0, F.array_join(F.col("comments.body"), "\n"))


def comment_unnest(latest: DataFrame) -> DataFrame:
    """One row per comment with its 0-based list position."""
    return latest.select("issue_key", F.posexplode("comments").alias("pos", "c")).select(
        "issue_key", "pos", "c.author", "c.created", "c.body"
    )


def latest_fetch_per_issue(accepted_fetches: DataFrame) -> DataFrame:
    """Of several accepted fetches of one issue, the latest; copies collapse."""
    cols = [c for c in accepted_fetches.columns if c != "issue_id"]
    return accepted_fetches.groupBy("issue_id").agg(
        F.max_by(F.struct(*cols), "fetched_at").alias("_f")
    ).select("issue_id", *[F.col(f"_f.{c}") for c in cols])


def history_unnest(fetches: DataFrame, keep=()) -> DataFrame:
    """One row per item of each history: positions, history author and time, item values.

    ``keep`` names further columns of ``fetches`` to carry onto every item.
    """
    keep = list(keep)
    histories = fetches.select(
        "issue_id", "issue_key", *keep, F.posexplode("histories").alias("history_pos", "h")
    )
    return histories.select(
        "issue_id", "issue_key", *keep, "history_pos", "h.author", "h.created",
        F.posexplode("h.items").alias("item_pos", "i"),
    ).select(
        "issue_id", "issue_key", "history_pos", "item_pos", "author", "created",
        "i.field", "i.from_value", "i.to_value", *keep,
    )

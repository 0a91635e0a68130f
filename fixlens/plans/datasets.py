"""The bug-fix study: the issue snapshot, the commit summary, the bug-fix
dataset and the change, comment and commit logs.

:class:`BugFixStudy` holds the inputs and the period and builds every
dataset lazily. Sub-plans shared by several datasets (the selected bug
records, the links, the de-duplicated commits) are built once per study, so
Spark reuses their shuffles within a query.
"""

from dataclasses import dataclass, field, replace
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixlens import schemas
from fixlens.functions import files as ff
from fixlens.functions.common import int_flag
from fixlens.functions.lists import field_name
from fixlens.operators import churn, issues, linking, metrics, words
from fixlens.sources.tables import Tables, split_fetches

DEFAULT_SINCE = datetime(2016, 1, 1, tzinfo=timezone.utc)
DEFAULT_TO = datetime(2021, 1, 1, tzinfo=timezone.utc)

DIGEST_FIELDS = ("summary", "description")


def digest_changes(items: DataFrame, key_cols: list[str], stopwords=None, lexicon=None, top_k: int = words.TOP_K) -> DataFrame:
    """History items with ``From`` and ``To``: digests where the raw field is exactly 'summary' or
    'description', the raw values elsewhere. Only items with texts to digest take part in the digest's joins."""
    has_text = F.coalesce(F.col("field").isin(*DIGEST_FIELDS), F.lit(False))
    texts = {"From": F.col("from_value"), "To": F.col("to_value")}
    digested = words.digest_columns(items.where(has_text), key_cols, texts, stopwords, lexicon, top_k)
    return digested.unionByName(items.where(~has_text).select("*", *(value.alias(name) for name, value in texts.items())))


def joined_dataset(snapshot: DataFrame, summary: DataFrame, projects: DataFrame) -> DataFrame:
    """Snapshot rows of registered projects with their commit summaries."""
    registered = projects.select(F.col("jira_name").alias("Project"))
    return snapshot.join(summary, "Key", "left").join(registered, "Project", "left_semi").select(*schemas.BUG_FIX_COLUMNS)


@dataclass
class BugFixStudy:
    """Inputs, period and rules of one run. ``to`` is an instant: a date means its midnight (UTC).

    First and last commit dates follow the local-clock texts of the log, or the instants if ``dates_by_instant``. Files
    whose names end with one of ``source_suffixes`` are source code.
    """

    projects: DataFrame
    issues: DataFrame
    commit_rows: DataFrame
    file_change_rows: DataFrame
    stopwords: DataFrame = None
    lexicon: DataFrame = None
    changelogs: DataFrame = None
    since: datetime = DEFAULT_SINCE
    to: datetime = DEFAULT_TO
    top_k: int = words.TOP_K
    dates_by_instant: bool = False
    source_suffixes: tuple = ff.SOURCE_SUFFIXES
    checkpoint_shared: bool = False
    extra: dict = field(default_factory=dict)

    @classmethod
    def from_tables(cls, tables: Tables, since=DEFAULT_SINCE, to=DEFAULT_TO, **kw) -> "BugFixStudy":
        return cls(
            projects=tables.projects,
            issues=tables.issues,
            commit_rows=tables.commit_rows,
            file_change_rows=tables.file_change_rows,
            stopwords=tables.stopwords,
            lexicon=tables.lexicon,
            changelogs=tables.changelogs.accepted,
            since=since,
            to=to,
            **kw,
        )

    def materialize(self) -> "BugFixStudy":
        """Checkpoint the sub-plans that several datasets share (the selected
        bug records and the links), so that writing many datasets computes
        them once. Both are small next to the exports they come from.
        Checkpoints go to the session's checkpoint folder, which cuts the
        lineage and survives lost executors."""
        from fixlens.session import work_root

        if not self.extra.get("materialized"):
            work_root(self.issues.sparkSession)
            self.checkpoint_shared = True
            _ = (self.bug_records, self.link_keys, self.links)
            self.extra["materialized"] = True
        return self

    def with_rules(self, **rules) -> "BugFixStudy":
        """The same study under other rules. Bugs, links and file changes don't depend on these, so both share them."""
        other = replace(self, **rules)
        other.__dict__.update({name: getattr(self, name) for name in ("bug_records", "bug_keys", "link_keys", "links", "file_changes")})
        return other

    def _shared(self, df: DataFrame) -> DataFrame:
        """A sub-plan used by several branches: checkpointed when the study asks for it."""
        if not self.checkpoint_shared:
            return df
        from fixlens.session import work_root

        work_root(df.sparkSession)
        return df.checkpoint()

    # ------------------------------------------------------------------ bugs

    @cached_property
    def bug_records(self) -> DataFrame:
        """The latest record of every bug fixed in the period, with registry facts."""
        return self._shared(issues.select_fixed_bugs(self.issues, self.projects, self.since, self.to))

    @cached_property
    def bug_keys(self) -> DataFrame:
        """The selected bugs' keys, dates and registry facts, without texts and lists."""
        dates = ["project", "created", "resolved"]
        if "bug_records" in self.__dict__:
            return self.bug_records.select("issue_key", *dates, "manager", "category")
        return self._shared(issues.select_fixed_bugs(self.issues, self.projects, self.since, self.to, dates))

    @cached_property
    def issue_snapshot(self) -> DataFrame:
        """Tracker facts per fixed bug (30 columns)."""
        r = self.bug_records
        base = r.select(
            F.col("project").alias("Project"),
            F.col("owner").alias("Owner"),
            F.col("manager").alias("Manager"),
            F.col("category").alias("Category"),
            F.col("issue_key").alias("Key"),
            F.col("priority").alias("Priority"),
            F.col("status").alias("Status"),
            F.col("reporter").alias("Reporter"),
            F.col("assignee").alias("Assignee"),
            F.col("created").alias("CreationDate"),
            F.col("resolved").alias("ResolutionDate"),
            F.col("updated").alias("LastUpdateDate"),
            issues.watchers_column().alias("NoWatchers"),
            *issues.comment_stats_columns(),
            *issues.attachment_stats_columns(),
            *issues.patch_stats_columns(),
            *issues.list_columns(),
            F.col("summary").alias("_summary"),
            F.col("description").alias("_description"),
            issues.comments_text().alias("_comments"),
        )
        digested = words.digest_columns(
            base,
            ["Key"],
            {
                "SummaryTopWords": F.col("_summary"),
                "DescriptionTopWords": F.col("_description"),
                "CommentsTopWords": F.col("_comments"),
            },
            self.stopwords,
            self.lexicon,
            self.top_k,
        )
        return digested.select(*schemas.ISSUE_SNAPSHOT_COLUMNS)

    @property
    def bugs(self) -> DataFrame:
        """(Project, Key) of the selected bugs: the snapshot's keys, without its digests."""
        return self.bug_keys.select(F.col("project").alias("Project"), F.col("issue_key").alias("Key"))

    # --------------------------------------------------------------- commits

    @cached_property
    def commits(self) -> DataFrame:
        """Commit rows of the period as exported. Repeated rows are exact copies,
        so they are not removed here: linking removes repeated links instead,
        which never shuffles the whole commit log."""
        return linking.commit_period_filter(self.commit_rows, self.since, self.to)

    @cached_property
    def link_keys(self) -> DataFrame:
        """Bug-commit links, one row per Key, repo and commit, without people, times and messages."""
        return self._shared(linking.link_keys(self.bugs, self.projects, self.commits))

    @cached_property
    def links(self) -> DataFrame:
        """Bug-commit links with the commits' people, times and message."""
        return self._shared(linking.with_commit_facts(self.link_keys, self.commits))

    @cached_property
    def linked_commits(self) -> DataFrame:
        """The distinct (repo, commit_hash) of the links."""
        return self.link_keys.select("repo", "commit_hash").distinct()

    @cached_property
    def file_changes(self) -> DataFrame:
        """File changes of linked commits, one row per (repo, commit_hash, file_pos),
        line counts 0 where null, with their code metrics.

        The export is first limited to the linked commits (a semi-join whose
        small side adaptive execution broadcasts when its measured size
        allows), so de-duplication and classification touch only those rows.
        Code metrics are computed where the rows are read, and source texts aren't shuffled.
        """
        rows = self.file_change_rows.join(self.linked_commits, ["repo", "commit_hash"], "left_semi")
        name = ff.file_name(F.col("old_path"), F.col("new_path"))
        rows = rows.select(
            "repo", "commit_hash", "file_pos", "change_type", "old_path", "new_path",
            F.coalesce("added", F.lit(0).cast("long")).alias("added"),
            F.coalesce("removed", F.lit(0).cast("long")).alias("removed"),
            *metrics.code_metric_columns(name, F.col("source")),
        )
        return rows.dropDuplicates(["repo", "commit_hash", "file_pos"])

    @cached_property
    def commit_churn(self) -> DataFrame:
        """The 15 churn measures of each linked commit that changed files."""
        return churn.commit_churn(self.file_changes, self.source_suffixes)

    def message_pieces(self) -> DataFrame:
        return self.links.select("Key", "repo", "commit_hash", "repo_pos", "commit_seq", "message")

    @cached_property
    def commit_facts(self) -> DataFrame:
        """Per bug with links: counts, people, dates and churn (no message digest)."""
        joined = self.links.join(self.commit_churn, ["repo", "commit_hash"], "left")
        by = lambda person: f"{person}_ts" if self.dates_by_instant else f"{person}_iso"
        return joined.groupBy("Key").agg(
            F.max(F.col("is_merge").cast("int")).alias("HasMergeCommit"),
            F.count(F.lit(1)).alias("NoCommits"),
            F.count_distinct("author").alias("NoAuthors"),
            F.count_distinct("committer").alias("NoCommitters"),
            F.min_by("author_ts", by("author")).alias("AuthorsFirstCommitDate"),
            F.max_by("author_ts", by("author")).alias("AuthorsLastCommitDate"),
            F.min_by("committer_ts", by("committer")).alias("CommittersFirstCommitDate"),
            F.max_by("committer_ts", by("committer")).alias("CommittersLastCommitDate"),
            *[F.sum(F.coalesce(c, F.lit(0))).cast("long").alias(c) for c in schemas.CHURN_COLUMNS],
        )

    @cached_property
    def message_digests(self) -> DataFrame:
        return words.ordered_pieces_digest(
            self.message_pieces(), ["Key"], ["repo_pos", "commit_seq"], "message",
            self.stopwords, self.lexicon, self.top_k,
        ).withColumnRenamed("digest", "CommitsMessagesTopWords")

    @cached_property
    def commit_summary(self) -> DataFrame:
        """Commit facts per fixed bug (25 columns); bugs without links get the defaults."""
        return self.commit_summary_with_project.select(*schemas.COMMIT_SUMMARY_COLUMNS)

    @cached_property
    def commit_summary_with_project(self) -> DataFrame:
        """The commit summary and the bug's ``Project``, by which it is stored."""
        facts = self.commit_facts.join(self.message_digests, "Key", "left")
        joined = self.bugs.join(facts, "Key", "left")
        zero = F.lit(0).cast("long")
        out = []
        for c in schemas.COMMIT_SUMMARY_COLUMNS:
            if c == "Key" or c.endswith("Date"):
                out.append(F.col(c))
            elif c == "HasMergeCommit":
                out.append(F.coalesce(F.col(c), F.lit(0)).alias(c))
            elif c == "CommitsMessagesTopWords":
                out.append(F.coalesce(F.col(c), F.lit("")).alias(c))
            else:
                out.append(F.coalesce(F.col(c), zero).alias(c))
        return joined.select(*out, "Project")

    @property
    def unlinked_bug_fill(self) -> DataFrame:
        """Default commit summaries of the bugs without any link."""
        unlinked = self.bugs.select("Key").join(self.link_keys.select("Key"), "Key", "left_anti")
        zero = F.lit(0).cast("long")
        cols = []
        for c in schemas.COMMIT_SUMMARY_COLUMNS:
            if c == "Key":
                cols.append(F.col("Key"))
            elif c.endswith("Date"):
                cols.append(F.lit(None).cast("timestamp").alias(c))
            elif c == "HasMergeCommit":
                cols.append(F.lit(0).alias(c))
            elif c == "CommitsMessagesTopWords":
                cols.append(F.lit("").alias(c))
            else:
                cols.append(zero.alias(c))
        return unlinked.select(*cols)

    # --------------------------------------------------------------- dataset

    @cached_property
    def issue_commit_merge(self) -> DataFrame:
        """Full outer join of the snapshot and the commit summary on Key, before cleaning."""
        snap = self.issue_snapshot.withColumnRenamed("Key", "_k1")
        summ = self.commit_summary.withColumnRenamed("Key", "_k2")
        joined = snap.join(summ, F.col("_k1") == F.col("_k2"), "full")
        cols = [
            F.coalesce("_k1", "_k2").alias("Key") if c == "Key" else F.col(c)
            for c in schemas.BUG_FIX_COLUMNS
        ]
        return joined.select(*cols)

    @cached_property
    def bug_fix_dataset(self) -> DataFrame:
        """The 54-column dataset: snapshot and commit summary joined on Key and cleaned.

        Cleaning keeps rows of registered projects. Every snapshot row has
        exactly one commit summary and Key is unique, so no row can repeat
        exactly and the merge reduces to a left join on Key.
        """
        return joined_dataset(self.issue_snapshot, self.commit_summary, self.projects)

    @property
    def dataset_bugs(self) -> DataFrame:
        """(Project, Manager, Category, Key) of the bug-fix dataset's bugs.

        Every selected bug has one snapshot row and one commit summary, its
        project is registered and its key unique, so these are the selected
        bug records; the logs need no digest of the dataset to find them.
        """
        return self.bug_keys.select(
            F.col("project").alias("Project"), F.col("manager").alias("Manager"),
            F.col("category").alias("Category"), F.col("issue_key").alias("Key"),
        )

    # ------------------------------------------------------------------ logs

    @cached_property
    def comment_log(self) -> DataFrame:
        """One row per comment of each bug of the dataset, the body reduced to a digest.

        The comments come from the bugs' latest records, which the study has
        already selected, so no second pass over the issue export is needed.
        """
        r = self.bug_records
        rows = r.select(
            F.col("project").alias("Project"), F.col("manager").alias("Manager"),
            F.col("category").alias("Category"), F.col("issue_key").alias("Key"),
            F.col("issue_id"), F.posexplode("comments").alias("pos", "c"),
        ).select(
            "Project", "Manager", "Category", "Key", "issue_id", "pos",
            F.col("c.author").alias("Author"), F.col("c.created").alias("CreationDate"),
            F.col("c.body").alias("_body"),
        )
        digested = words.digest_columns(
            rows, ["Key", "pos"], {"Content": F.col("_body")}, self.stopwords, self.lexicon, self.top_k
        )
        return digested.select(*schemas.COMMENT_LOG_COLUMNS, "issue_id", "pos")

    def comment_log_pieces(self) -> DataFrame:
        """Comments of the dataset's bugs with project, issue id and list position."""
        return self.bug_records.select(
            F.col("project").alias("Project"), "issue_id", F.posexplode("comments").alias("pos", "c")
        ).select("Project", "issue_id", "pos", F.col("c.body").alias("body"))

    @cached_property
    def history_items(self) -> DataFrame:
        """History items of the dataset's bugs, from each key's latest accepted fetch."""
        fetches = split_fetches(self.changelogs).accepted if "issue_key" in self.changelogs.columns else self.changelogs
        bugs = self.dataset_bugs
        matched = fetches.join(bugs.withColumnRenamed("Key", "issue_key"), "issue_key", "inner")
        latest = matched.groupBy("issue_key", "Project", "Manager", "Category").agg(
            F.max_by(F.struct("issue_id", "histories"), "fetched_at").alias("_f")
        ).select("issue_key", "Project", "Manager", "Category", "_f.issue_id", "_f.histories")
        return issues.history_unnest(latest, keep=("Project", "Manager", "Category"))

    @cached_property
    def change_log(self) -> DataFrame:
        """One row per changed field of each bug of the dataset.

        From and To are digested when the raw field is exactly 'summary' or
        'description'; other values stay raw. Field is normalised to
        'First character upper, rest lower'.
        """
        items = digest_changes(
            self.history_items, ["issue_key", "history_pos", "item_pos"], self.stopwords, self.lexicon, self.top_k
        )
        return items.select(
            "Project", "Manager", "Category", F.col("issue_key").alias("Key"),
            F.col("author").alias("Author"), F.col("created").alias("ChangeDate"),
            field_name(F.col("field")).alias("Field"), "From", "To", "history_pos", "item_pos",
        )

    @cached_property
    def commit_message_digests(self) -> DataFrame:
        """The digest of each linked commit's message, computed once per commit."""
        linked = self.links.select("repo", "commit_hash", "message").dropDuplicates(["repo", "commit_hash"])
        return words.top_words(
            linked, ["repo", "commit_hash"], F.col("message"), self.stopwords, self.lexicon, self.top_k,
            name="CommitMessageTopWords",
        )

    @cached_property
    def commit_log(self) -> DataFrame:
        """One row per bug, linked commit and changed file."""
        registry = self.projects.select(
            F.col("jira_name").alias("Project"), F.col("manager").alias("Manager"), F.col("category").alias("Category")
        )
        rows = self.links.join(self.file_changes, ["repo", "commit_hash"], "inner")
        rows = rows.join(self.commit_message_digests, ["repo", "commit_hash"], "left")
        rows = rows.join(registry, "Project", "inner")
        name = ff.file_name(F.col("old_path"), F.col("new_path"))
        path = ff.file_path(F.col("old_path"), F.col("new_path"))
        src = ff.is_source(name, self.source_suffixes)
        return rows.select(
            "Project", "Manager", "Category", "Key",
            F.col("commit_hash").alias("CommitHash"),
            int_flag(F.col("is_merge")).alias("IsMergeCommit"),
            F.col("author").alias("Author"), F.col("author_ts").alias("AuthorDate"),
            F.col("committer").alias("Committer"), F.col("committer_ts").alias("CommitterDate"),
            "CommitMessageTopWords",
            name.alias("FileName"), path.alias("FilePath"),
            F.col("change_type").alias("ChangeType"),
            int_flag(src).alias("IsSrcFile"),
            int_flag(src & ff.is_test(path)).alias("IsTestFile"),
            F.col("added").alias("AddLines"), F.col("removed").alias("DelLines"),
            "NoMethods", "LoC", "CyC", "NoTokens",
            "repo", "repo_pos", "commit_seq", "file_pos",
        )

"""SQL statements that state what each query returns, for DuckDB.

Each constant is one ``SELECT`` over the exported tables registered as views
under their own names (``projects``, ``issues``, ``changelogs``, ``commits``,
``file_changes``, ``stopwords``, ``lexicon``). They are written plainly, as a
second and independent statement of the same rules, so that tests can run a
Spark job and its statement over the same data and compare the rows. They are
not used by the jobs themselves.

The study period of the period-bound statements is 2016-01-01 to 2021-01-01,
UTC midnights, the jobs' default.
"""

SINCE = "TIMESTAMPTZ '2016-01-01 00:00:00+00'"
TO = "TIMESTAMPTZ '2021-01-01 00:00:00+00'"

# A code block: '{code', up to the next '}', then up to the next '{code}'.
CODE_BLOCK_RE = r"(?s)\{code.*?\}.*?\{code\}"
# A word token: letters, numeric characters and '_'.
WORD_RE = r"[\p{L}\p{N}_]+"
# An issue key inside a message (no word boundary needed).
KEY_RE = r"[A-Z0-9]{2,}-\p{Nd}+"
# A valid key only has to start like one.
VALID_KEY_RE = r"^[A-Z0-9]{2,}-\p{Nd}"
EDGE_WS_RE = r"^\s+|\s+$"

SOURCE_SUFFIXES = (
    ".clj", ".scala", ".java", ".py", ".sc", ".js", ".c", ".hpp", ".cpp.rb", ".go",
    ".groovy", ".pl", ".pm", ".t", ".pod", ".sh", ".h", ".php", ".sql_in", ".py_in",
)


def _lower(expr: str) -> str:
    """Full Unicode lower case: capital dotted I becomes 'i' and a combining dot above."""
    return f"lower(replace({expr}, chr(304), 'i' || chr(775)))"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '{EDGE_WS_RE}', '', 'g')"


def _is_src(expr: str) -> str:
    return "(" + " OR ".join(f"coalesce(ends_with({expr}, '{s}'), false)" for s in SOURCE_SUFFIXES) + ")"


def _is_test(expr: str) -> str:
    return f"coalesce(contains({expr}, 'test/') OR contains({expr}, 'tests/') OR contains({expr}, '/test'), false)"


def _digest(name: str, source: str, ids: str, text: str = "text") -> str:
    """CTEs ending in ``name(ids..., digest)``: the word digest of ``text`` per row of ``source``.

    Rows whose text is null, or whose text has no surviving word, get no row.
    """
    return f""",
{name}_s AS (
  SELECT {ids}, regexp_extract_all(regexp_replace({_lower(text)}, '{CODE_BLOCK_RE}', '', 'g'), '{WORD_RE}') AS toks
  FROM {source} WHERE {text} IS NOT NULL),
{name}_t AS (SELECT {ids}, unnest(toks) AS word, generate_subscripts(toks, 1) AS tpos FROM {name}_s),
{name}_c AS (
  SELECT {ids}, word, count(*) AS n, min(tpos) AS first_pos FROM {name}_t
  WHERE NOT regexp_full_match(word, '\\p{{Nd}}+')
    AND word NOT IN (SELECT word FROM stopwords)
    AND word IN (SELECT word FROM lexicon)
  GROUP BY {ids}, word),
{name}_r AS (SELECT *, row_number() OVER (PARTITION BY {ids} ORDER BY n DESC, first_pos) AS rnk FROM {name}_c),
{name} AS (
  SELECT {ids}, string_agg(word || ':' || CAST(n AS VARCHAR), ' ' ORDER BY rnk) AS digest
  FROM {name}_r WHERE rnk <= 1000 GROUP BY {ids})"""


LATEST = """latest AS (
  SELECT * FROM issues WHERE issue_id IS NOT NULL AND issue_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY issue_key ORDER BY exported_at DESC) = 1)"""

COMMIT_SCAN_CTE = """cs AS (SELECT DISTINCT ON (repo, commit_hash) * FROM commits)"""

FILE_SCAN_CTE = """fcs AS (
  SELECT commit_hash, repo, file_pos, change_type, old_path, new_path,
         coalesce(added, 0) AS added, coalesce(removed, 0) AS removed, source,
         (added IS NULL OR removed IS NULL) AS is_binary
  FROM (SELECT DISTINCT ON (repo, commit_hash, file_pos) * FROM file_changes))"""

REPOS_CTE = """repo_pieces AS (
  SELECT jira_name AS project, unnest(string_split(git_repository, '#')) AS repo,
         generate_subscripts(string_split(git_repository, '#'), 1) - 1 AS repo_pos
  FROM projects),
repos AS (SELECT project, repo, repo_pos FROM repo_pieces WHERE repo <> '')"""

# The fixed bugs of the period: latest record decides, valid key, registered project.
BUGS_CTE = f"""bug_rec AS (
  SELECT l.*, p.owner, p.manager, p.category
  FROM latest l JOIN projects p ON l.project = p.jira_name
  WHERE regexp_matches(l.issue_key, '{VALID_KEY_RE}')
    AND lower({_strip('l.issue_type')}) = 'bug'
    AND lower({_strip('l.status')}) IN ('resolved', 'closed')
    AND lower({_strip('l.resolution')}) = 'fixed'
    AND l.created >= {SINCE} AND l.resolved <= {TO})"""

_SNAP_SELECT = """snap_base AS (
  SELECT project AS Project, owner AS Owner, manager AS Manager, category AS Category,
    issue_key AS Key, priority AS Priority, status AS Status, reporter AS Reporter,
    assignee AS Assignee,
    CASE WHEN len(list_filter(components, lambda x: x IS NOT NULL)) > 0
         THEN array_to_string(list_filter(components, lambda x: x IS NOT NULL), ' ') END AS Components,
    summary, description,
    CASE WHEN len(comments) > 0
         THEN array_to_string(list_filter(list_transform(comments, lambda c: c.body), lambda b: b IS NOT NULL), chr(10)) END AS comments_text,
    created AS CreationDate, resolved AS ResolutionDate, updated AS LastUpdateDate,
    CASE WHEN len(list_filter(affects_versions, lambda x: x IS NOT NULL)) > 0
         THEN array_to_string(list_reverse(list_filter(affects_versions, lambda x: x IS NOT NULL)), ' ') END AS AffectsVersions,
    CASE WHEN len(list_filter(fix_versions, lambda x: x IS NOT NULL)) > 0
         THEN array_to_string(list_reverse(list_filter(fix_versions, lambda x: x IS NOT NULL)), ' ') END AS FixVersions,
    coalesce(len(comments), 0) AS NoComments,
    list_min(list_transform(comments, lambda c: c.created)) AS FirstCommentDate,
    list_max(list_transform(comments, lambda c: c.created)) AS LastCommentDate,
    coalesce(watch_count, 0) AS NoWatchers,
    coalesce(len(attachments), 0) AS NoAttachments,
    list_min(list_transform(attachments, lambda a: a.created)) AS FirstAttachmentDate,
    list_max(list_transform(attachments, lambda a: a.created)) AS LastAttachmentDate,
    coalesce(len(list_filter(attachments, lambda a: coalesce(contains(a.filename, 'patch'), false))), 0) AS NoAttachedPatches,
    list_min(list_transform(list_filter(attachments, lambda a: coalesce(contains(a.filename, 'patch'), false)), lambda a: a.created)) AS FirstAttachedPatchDate,
    list_max(list_transform(list_filter(attachments, lambda a: coalesce(contains(a.filename, 'patch'), false)), lambda a: a.created)) AS LastAttachedPatchDate,
    CASE WHEN len(links) > 0 THEN array_to_string(list_transform(list_filter(links, lambda k: k.inward_key IS NOT NULL),
         lambda k: coalesce(k.type, 'None') || ':' || k.inward_key), chr(10)) END AS InwardIssueLinks,
    CASE WHEN len(links) > 0 THEN array_to_string(list_transform(list_filter(links, lambda k: k.outward_key IS NOT NULL),
         lambda k: coalesce(k.type, 'None') || ':' || k.outward_key), chr(10)) END AS OutwardIssueLinks
  FROM bug_rec)"""

SNAPSHOT_COLUMNS = (
    "Project, Owner, Manager, Category, Key, Priority, Status, Reporter, Assignee, Components, "
    "SummaryTopWords, DescriptionTopWords, CommentsTopWords, CreationDate, ResolutionDate, "
    "LastUpdateDate, AffectsVersions, FixVersions, NoComments, FirstCommentDate, LastCommentDate, "
    "NoWatchers, NoAttachments, FirstAttachmentDate, LastAttachmentDate, NoAttachedPatches, "
    "FirstAttachedPatchDate, LastAttachedPatchDate, InwardIssueLinks, OutwardIssueLinks"
)

CHURN = [
    f"{c}{m}" for c in ("NonSrc", "Src", "Test") for m in ("AddFiles", "DelFiles", "ModFiles", "AddLines", "DelLines")
]
SUMMARY_COLUMNS = (
    "Key, HasMergeCommit, CommitsMessagesTopWords, NoCommits, NoAuthors, NoCommitters, "
    "AuthorsFirstCommitDate, AuthorsLastCommitDate, CommittersFirstCommitDate, CommittersLastCommitDate, "
    + ", ".join(CHURN)
)
BUG_FIX_COLUMNS = SNAPSHOT_COLUMNS + ", " + SUMMARY_COLUMNS.replace("Key, ", "", 1)

# issue snapshot as the CTE ``snap``
SNAPSHOT_CTES = (
    f"{LATEST},\n{BUGS_CTE},\n{_SNAP_SELECT}"
    + _digest("d_sum", "snap_base", "Key", "summary")
    + _digest("d_desc", "snap_base", "Key", "description")
    + _digest("d_com", "snap_base", "Key", "comments_text")
    + """,
snap AS (
  SELECT b.*,
    CASE WHEN b.summary IS NOT NULL THEN coalesce(s.digest, '') END AS SummaryTopWords,
    CASE WHEN b.description IS NOT NULL THEN coalesce(d.digest, '') END AS DescriptionTopWords,
    CASE WHEN b.comments_text IS NOT NULL THEN coalesce(c.digest, '') END AS CommentsTopWords
  FROM snap_base b LEFT JOIN d_sum s USING (Key) LEFT JOIN d_desc d USING (Key) LEFT JOIN d_com c USING (Key))"""
)

_CLASSED = """CASE WHEN NOT {src} THEN 'NonSrc' WHEN {test} THEN 'Test' ELSE 'Src' END"""
_BUCKET = "CASE WHEN change_type = 'ADD' THEN 'Add' WHEN change_type = 'DELETE' THEN 'Del' ELSE 'Mod' END"
_NAME = "string_split(coalesce(new_path, old_path), '/')[-1]"
_PATH = "coalesce(old_path, new_path)"

# links as the CTE ``links``; needs ``snap``
LINK_CTES = f""",
{COMMIT_SCAN_CTE},
{REPOS_CTE},
first_repos AS (SELECT project, repo, min(repo_pos) AS repo_pos FROM repos GROUP BY project, repo),
pc AS (SELECT * FROM cs WHERE committer_ts BETWEEN {SINCE} AND {TO}),
mentions AS (
  SELECT DISTINCT repo, commit_hash, mention
  FROM (SELECT repo, commit_hash, unnest(regexp_extract_all(upper(message), '{KEY_RE}')) AS mention FROM pc)),
links AS (
  SELECT s.Project, s.Key, r.repo, r.repo_pos, c.commit_hash, c.commit_seq, c.is_merge,
         c.author, c.committer, c.author_ts, c.committer_ts, c.author_iso, c.committer_iso, c.message
  FROM snap s
  JOIN first_repos r ON r.project = s.Project
  JOIN mentions m ON m.repo = r.repo AND m.mention = upper({_strip('s.Key')})
  JOIN pc c ON c.repo = m.repo AND c.commit_hash = m.commit_hash)"""

# link_file_changes as ``lfc`` with class and bucket; needs ``links``
LFC_CTES = f""",
{FILE_SCAN_CTE},
lfc AS (
  SELECT l.Key, f.repo, f.commit_hash, f.file_pos, f.change_type, f.old_path, f.new_path, f.added, f.removed,
         {_CLASSED.format(src=_is_src(_NAME), test=_is_test(_PATH))} AS cls,
         {_BUCKET} AS bucket
  FROM links l JOIN fcs f ON f.repo = l.repo AND f.commit_hash = l.commit_hash)"""


def _churn_aggs() -> str:
    out = []
    for cls in ("NonSrc", "Src", "Test"):
        for b in ("Add", "Del", "Mod"):
            out.append(f"CAST(count(*) FILTER (WHERE cls = '{cls}' AND bucket = '{b}') AS BIGINT) AS {cls}{b}Files")
        out.append(f"CAST(coalesce(sum(added) FILTER (WHERE cls = '{cls}'), 0) AS BIGINT) AS {cls}AddLines")
        out.append(f"CAST(coalesce(sum(removed) FILTER (WHERE cls = '{cls}'), 0) AS BIGINT) AS {cls}DelLines")
    return ",\n    ".join(out)


SUMMARY_CTES = (
    SNAPSHOT_CTES + LINK_CTES + LFC_CTES
    + """,
churn AS (SELECT Key,
    """ + _churn_aggs() + """
  FROM lfc GROUP BY Key),
facts AS (
  SELECT Key, max(CAST(is_merge AS INT)) AS HasMergeCommit, count(*) AS NoCommits,
    count(DISTINCT author) AS NoAuthors, count(DISTINCT committer) AS NoCommitters,
    arg_min(author_ts, author_iso) AS AuthorsFirstCommitDate, arg_max(author_ts, author_iso) AS AuthorsLastCommitDate,
    arg_min(committer_ts, committer_iso) AS CommittersFirstCommitDate, arg_max(committer_ts, committer_iso) AS CommittersLastCommitDate,
    string_agg(message, chr(10) ORDER BY repo_pos, commit_seq) AS messages_text
  FROM links GROUP BY Key)"""
    + _digest("d_msg", "facts", "Key", "messages_text")
    + """,
summ AS (
  SELECT s.Key, coalesce(f.HasMergeCommit, 0) AS HasMergeCommit,
    coalesce(m.digest, '') AS CommitsMessagesTopWords,
    coalesce(f.NoCommits, 0) AS NoCommits, coalesce(f.NoAuthors, 0) AS NoAuthors,
    coalesce(f.NoCommitters, 0) AS NoCommitters,
    f.AuthorsFirstCommitDate, f.AuthorsLastCommitDate, f.CommittersFirstCommitDate, f.CommittersLastCommitDate,
    """ + ",\n    ".join(f"coalesce(ch.{c}, 0) AS {c}" for c in CHURN) + """
  FROM snap s LEFT JOIN facts f USING (Key) LEFT JOIN churn ch USING (Key) LEFT JOIN d_msg m USING (Key))"""
)

DATASET_CTES = SUMMARY_CTES + f""",
merged AS (
  SELECT {SNAPSHOT_COLUMNS.replace('Key,', 'coalesce(snap.Key, summ.Key) AS Key,')},
         {SUMMARY_COLUMNS.replace('Key, ', '', 1)}
  FROM snap FULL OUTER JOIN summ ON snap.Key = summ.Key),
bfd AS (SELECT DISTINCT * FROM merged WHERE Project IN (SELECT jira_name FROM projects))"""

COMMENT_LOG_CTES = DATASET_CTES + """,
com_rows AS (
  SELECT b.Project, b.Manager, b.Category, b.Key, r.issue_id, c.pos, c.c.author AS Author,
         c.c.created AS CreationDate, c.c.body AS body
  FROM bfd b JOIN latest r ON r.issue_key = b.Key,
  LATERAL (SELECT unnest(r.comments) AS c, generate_subscripts(r.comments, 1) - 1 AS pos) c)""" + _digest(
    "d_cl", "com_rows", "Key, pos", "body"
) + """,
comment_log AS (
  SELECT r.Project, r.Manager, r.Category, r.Key, r.Author, r.CreationDate,
         CASE WHEN r.body IS NOT NULL THEN coalesce(d.digest, '') END AS Content, r.issue_id, r.pos
  FROM com_rows r LEFT JOIN d_cl d USING (Key, pos))"""

CHANGE_LOG_CTES = DATASET_CTES + """,
fetched AS (
  SELECT issue_key, arg_max(histories, fetched_at) AS histories FROM changelogs
  WHERE issue_key IS NOT NULL AND histories IS NOT NULL GROUP BY issue_key),
hist AS (
  SELECT f.issue_key, h.pos AS history_pos, h.h.author AS author, h.h.created AS created, h.h.items AS items
  FROM fetched f, LATERAL (SELECT unnest(f.histories) AS h, generate_subscripts(f.histories, 1) - 1 AS pos) h),
items AS (
  SELECT b.Project, b.Manager, b.Category, b.Key, x.history_pos, i.pos AS item_pos, x.author, x.created,
         i.i.field AS field, i.i.from_value AS from_value, i.i.to_value AS to_value
  FROM bfd b JOIN hist x ON x.issue_key = b.Key,
  LATERAL (SELECT unnest(x.items) AS i, generate_subscripts(x.items, 1) - 1 AS pos) i),
dig_in AS (SELECT Key, history_pos, item_pos, from_value, to_value FROM items WHERE field IN ('summary', 'description'))""" + _digest(
    "d_from", "dig_in", "Key, history_pos, item_pos", "from_value"
) + _digest("d_to", "dig_in", "Key, history_pos, item_pos", "to_value") + """,
change_log AS (
  SELECT i.Project, i.Manager, i.Category, i.Key, i.author AS Author, i.created AS ChangeDate,
    upper(substr(i.field, 1, 1)) || lower(substr(i.field, 2)) AS Field,
    CASE WHEN i.field IN ('summary', 'description')
         THEN CASE WHEN i.from_value IS NOT NULL THEN coalesce(f.digest, '') END ELSE i.from_value END AS "From",
    CASE WHEN i.field IN ('summary', 'description')
         THEN CASE WHEN i.to_value IS NOT NULL THEN coalesce(t.digest, '') END ELSE i.to_value END AS "To"
  FROM items i LEFT JOIN d_from f USING (Key, history_pos, item_pos) LEFT JOIN d_to t USING (Key, history_pos, item_pos))"""

# ------------------------------------------------------------------ scans

PROJECT_SCAN = "SELECT name, owner, manager, category, jira_name, jira_repository, git_repository, released, site FROM projects"

ISSUE_SCAN = "SELECT * FROM issues WHERE issue_id IS NOT NULL AND issue_key IS NOT NULL"

ISSUE_DETAIL_SCAN = "SELECT * FROM changelogs WHERE issue_key IS NOT NULL AND histories IS NOT NULL"

COMMIT_SCAN = f"WITH {COMMIT_SCAN_CTE} SELECT * FROM cs"

FILE_CHANGE_SCAN = f"WITH {FILE_SCAN_CTE} SELECT * FROM fcs"

# ------------------------------------------------------- records and filters

LATEST_ISSUE_PER_KEY = f"WITH {LATEST} SELECT * FROM latest"

ROW_DEDUP = "SELECT DISTINCT * FROM issues"

VALID_KEY_FILTER = f"SELECT issue_id, issue_key, exported_at FROM issues WHERE coalesce(regexp_matches(issue_key, '{VALID_KEY_RE}'), false)"

FIXED_BUG_FILTER = f"""SELECT issue_id, issue_key, exported_at, issue_type, status, resolution FROM issues
WHERE lower({_strip('issue_type')}) = 'bug' AND lower({_strip('status')}) IN ('resolved', 'closed')
  AND lower({_strip('resolution')}) = 'fixed'"""

ISSUE_PERIOD_FILTER = f"""SELECT issue_id, issue_key, exported_at, created, resolved FROM issues
WHERE created >= {SINCE} AND resolved <= {TO}"""

PROJECT_FILTER = """SELECT issue_id, issue_key, exported_at, project FROM issues
WHERE project IN (SELECT jira_name FROM projects)"""

COMMIT_PERIOD_FILTER = f"WITH {COMMIT_SCAN_CTE} SELECT repo, commit_hash, committer_ts FROM cs WHERE committer_ts BETWEEN {SINCE} AND {TO}"

ISSUE_FLATTEN = f"""WITH {LATEST}
SELECT issue_key, project, priority, status, reporter, assignee, summary, description, created, resolved, updated,
  coalesce(watch_count, 0) AS watchers, coalesce(len(comments), 0) AS n_comments,
  coalesce(len(attachments), 0) AS n_attachments
FROM latest"""

PROJECT_ENRICH = f"""WITH {LATEST}
SELECT l.issue_key, l.project, p.name, p.owner, p.manager, p.category
FROM latest l JOIN projects p ON l.project = p.jira_name"""

COMMENT_STATS = f"""WITH {LATEST}
SELECT issue_key, coalesce(len(comments), 0) AS NoComments,
  list_min(list_transform(comments, lambda c: c.created)) AS FirstCommentDate,
  list_max(list_transform(comments, lambda c: c.created)) AS LastCommentDate
FROM latest"""

ATTACHMENT_STATS = f"""WITH {LATEST}
SELECT issue_key, coalesce(len(attachments), 0) AS NoAttachments,
  list_min(list_transform(attachments, lambda a: a.created)) AS FirstAttachmentDate,
  list_max(list_transform(attachments, lambda a: a.created)) AS LastAttachmentDate
FROM latest"""

PATCH_STATS = f"""WITH {LATEST}, p AS (
  SELECT issue_key, list_filter(attachments, lambda a: coalesce(contains(a.filename, 'patch'), false)) AS pa FROM latest)
SELECT issue_key, coalesce(len(pa), 0) AS NoAttachedPatches,
  list_min(list_transform(pa, lambda a: a.created)) AS FirstAttachedPatchDate,
  list_max(list_transform(pa, lambda a: a.created)) AS LastAttachedPatchDate
FROM p"""

WATCHER_LOOKUP = f"WITH {LATEST} SELECT issue_key, coalesce(watch_count, 0) AS watchers FROM latest"

COMPONENT_LIST = f"""WITH {LATEST}
SELECT issue_key, CASE WHEN len(list_filter(components, lambda x: x IS NOT NULL)) > 0
  THEN array_to_string(list_filter(components, lambda x: x IS NOT NULL), ' ') END AS Components
FROM latest"""

VERSION_LISTS = f"""WITH {LATEST}
SELECT issue_key,
  CASE WHEN len(list_filter(affects_versions, lambda x: x IS NOT NULL)) > 0
       THEN array_to_string(list_reverse(list_filter(affects_versions, lambda x: x IS NOT NULL)), ' ') END AS AffectsVersions,
  CASE WHEN len(list_filter(fix_versions, lambda x: x IS NOT NULL)) > 0
       THEN array_to_string(list_reverse(list_filter(fix_versions, lambda x: x IS NOT NULL)), ' ') END AS FixVersions
FROM latest"""

ISSUE_LINK_LISTS = f"""WITH {LATEST}
SELECT issue_key,
  CASE WHEN len(links) > 0 THEN array_to_string(list_transform(list_filter(links, lambda k: k.inward_key IS NOT NULL),
       lambda k: coalesce(k.type, 'None') || ':' || k.inward_key), chr(10)) END AS InwardIssueLinks,
  CASE WHEN len(links) > 0 THEN array_to_string(list_transform(list_filter(links, lambda k: k.outward_key IS NOT NULL),
       lambda k: coalesce(k.type, 'None') || ':' || k.outward_key), chr(10)) END AS OutwardIssueLinks
FROM latest"""

KEY_NORMALIZE = f"WITH {LATEST} SELECT issue_key, upper({_strip('issue_key')}) AS key_norm FROM latest"

COMMENT_UNNEST = f"""WITH {LATEST}
SELECT issue_key, pos, c.author, c.created, c.body
FROM (SELECT issue_key, unnest(comments) AS c, generate_subscripts(comments, 1) - 1 AS pos FROM latest)"""

_HISTORY_ITEMS = """fetched AS (
  SELECT issue_id, arg_max(issue_key, fetched_at) AS issue_key, arg_max(histories, fetched_at) AS histories
  FROM changelogs WHERE issue_key IS NOT NULL AND histories IS NOT NULL GROUP BY issue_id),
hist AS (
  SELECT issue_id, issue_key, unnest(histories) AS h, generate_subscripts(histories, 1) - 1 AS history_pos FROM fetched),
items AS (
  SELECT issue_id, issue_key, history_pos, h.author AS author, h.created AS created,
         unnest(h.items) AS i, generate_subscripts(h.items, 1) - 1 AS item_pos FROM hist)"""

HISTORY_UNNEST = f"""WITH {_HISTORY_ITEMS}
SELECT issue_id, issue_key, history_pos, item_pos, author, created, i.field AS field,
       i.from_value AS from_value, i.to_value AS to_value
FROM items"""

FIELD_NAME_NORMALIZE = f"""WITH {_HISTORY_ITEMS}
SELECT DISTINCT i.field AS field, upper(substr(i.field, 1, 1)) || lower(substr(i.field, 2)) AS "Field" FROM items"""

CHANGE_VALUE_DIGEST = f"""WITH {_HISTORY_ITEMS},
flat AS (SELECT issue_id, history_pos, item_pos, i.field AS field, i.from_value AS fv, i.to_value AS tv FROM items),
dig_in AS (SELECT * FROM flat WHERE field IN ('summary', 'description'))""" + _digest(
    "d_f", "dig_in", "issue_id, history_pos, item_pos", "fv"
) + _digest("d_t", "dig_in", "issue_id, history_pos, item_pos", "tv") + """
SELECT x.issue_id, x.history_pos, x.item_pos, x.field,
  CASE WHEN x.field IN ('summary', 'description') THEN CASE WHEN x.fv IS NOT NULL THEN coalesce(f.digest, '') END ELSE x.fv END AS "From",
  CASE WHEN x.field IN ('summary', 'description') THEN CASE WHEN x.tv IS NOT NULL THEN coalesce(t.digest, '') END ELSE x.tv END AS "To"
FROM flat x LEFT JOIN d_f f USING (issue_id, history_pos, item_pos) LEFT JOIN d_t t USING (issue_id, history_pos, item_pos)"""

TIMESTAMP_NORMALIZE = f"""WITH {COMMIT_SCAN_CTE}
SELECT repo, commit_hash,
  TRY_CAST(author_iso AS TIMESTAMPTZ) AS author_parsed,
  TRY_CAST(committer_iso AS TIMESTAMPTZ) AS committer_parsed,
  CASE WHEN ends_with(author_iso, 'Z') THEN 0 ELSE
    (CASE WHEN regexp_extract(author_iso, '([+-])(\\d{{2}}):?(\\d{{2}})$', 1) = '-' THEN -1 ELSE 1 END)
    * (CAST(regexp_extract(author_iso, '([+-])(\\d{{2}}):?(\\d{{2}})$', 2) AS INT) * 60
       + CAST(regexp_extract(author_iso, '([+-])(\\d{{2}}):?(\\d{{2}})$', 3) AS INT)) END AS author_offset_min,
  CASE WHEN ends_with(committer_iso, 'Z') THEN 0 ELSE
    (CASE WHEN regexp_extract(committer_iso, '([+-])(\\d{{2}}):?(\\d{{2}})$', 1) = '-' THEN -1 ELSE 1 END)
    * (CAST(regexp_extract(committer_iso, '([+-])(\\d{{2}}):?(\\d{{2}})$', 2) AS INT) * 60
       + CAST(regexp_extract(committer_iso, '([+-])(\\d{{2}}):?(\\d{{2}})$', 3) AS INT)) END AS committer_offset_min,
  strftime(timezone('UTC', author_ts), '%Y-%m-%dT%H:%M:%S') || '+00:00' AS author_utc_text
FROM cs"""

# ------------------------------------------------------------------- text

STRIP_CODE_BLOCKS = f"""WITH {LATEST}
SELECT issue_key, regexp_replace({_lower('description')}, '{CODE_BLOCK_RE}', '', 'g') AS stripped FROM latest"""

_SUMMARY_TOKENS = f"""{LATEST},
tok_s AS (SELECT issue_key, regexp_extract_all({_lower('summary')}, '{WORD_RE}') AS toks FROM latest WHERE summary IS NOT NULL),
tokens AS (SELECT issue_key, generate_subscripts(toks, 1) - 1 AS pos, unnest(toks) AS token FROM tok_s)"""

TOKENIZE = f"WITH {_SUMMARY_TOKENS} SELECT issue_key, pos, token FROM tokens"

DROP_NUMERIC_TOKENS = f"WITH {_SUMMARY_TOKENS} SELECT issue_key, pos, token FROM tokens WHERE NOT regexp_full_match(token, '\\p{{Nd}}+')"

STOPWORD_ANTI_JOIN = f"WITH {_SUMMARY_TOKENS} SELECT issue_key, pos, token FROM tokens WHERE token NOT IN (SELECT word FROM stopwords)"

LEXICON_SEMI_JOIN = f"WITH {_SUMMARY_TOKENS} SELECT issue_key, pos, token FROM tokens WHERE token IN (SELECT word FROM lexicon)"

TERM_FREQUENCY = f"""WITH {_SUMMARY_TOKENS}
SELECT issue_key, token AS word, count(*) AS n, CAST(min(pos) AS INT) AS first_pos FROM tokens GROUP BY issue_key, token"""

_DESCRIPTION_DIGEST = f"{LATEST},\nsrc AS (SELECT issue_key, description FROM latest)" + _digest(
    "dd", "src", "issue_key", "description"
)

TOP_K_TERMS = f"""WITH {_DESCRIPTION_DIGEST}
SELECT issue_key, CAST(rnk AS INT) AS rank, word, n FROM dd_r WHERE rnk <= 1000"""

TOP_WORDS = f"""WITH {_DESCRIPTION_DIGEST}
SELECT s.issue_key, CASE WHEN s.description IS NOT NULL THEN coalesce(d.digest, '') END AS digest
FROM src s LEFT JOIN dd d USING (issue_key)"""

FORMAT_WORD_COUNTS = TOP_WORDS

# ------------------------------------------------------------ files, commits

ISSUE_KEY_MENTIONS = f"""WITH {COMMIT_SCAN_CTE},
m AS (SELECT repo, commit_hash, regexp_extract_all(upper(message), '{KEY_RE}') AS ms FROM cs)
SELECT repo, commit_hash, CAST(generate_subscripts(ms, 1) - 1 AS INT) AS pos, unnest(ms) AS mention FROM m"""

PROJECT_REPOS = f"WITH {REPOS_CTE} SELECT project, CAST(repo_pos AS INT) AS repo_pos, repo FROM repos"

MULTI_REPO_UNION = f"""WITH {REPOS_CTE}, {COMMIT_SCAN_CTE}
SELECT r.project, CAST(r.repo_pos AS INT) AS repo_pos, r.repo, c.commit_hash, c.commit_seq
FROM repos r JOIN cs c ON c.repo = r.repo"""

FILE_PATH_RESOLVE = f"""WITH {FILE_SCAN_CTE}
SELECT repo, commit_hash, file_pos, {_PATH} AS file_path, {_NAME} AS file_name FROM fcs"""

SOURCE_FILE_FLAG = f"""WITH {FILE_SCAN_CTE}
SELECT repo, commit_hash, file_pos, {_NAME} AS file_name, {_is_src(_NAME)} AS is_src FROM fcs"""

TEST_PATH_FLAG = f"""WITH {FILE_SCAN_CTE}
SELECT repo, commit_hash, file_pos, {_PATH} AS file_path, {_is_test(_PATH)} AS is_test FROM fcs"""

FILE_CLASSIFY = f"""WITH {FILE_SCAN_CTE}
SELECT repo, commit_hash, file_pos, {_CLASSED.format(src=_is_src(_NAME), test=_is_test(_PATH))} AS class FROM fcs"""

CHANGE_TYPE_BUCKET = f"""WITH {FILE_SCAN_CTE}
SELECT repo, commit_hash, file_pos, change_type, {_BUCKET} AS bucket FROM fcs"""

REPOSITORY_CHURN = f"""WITH {COMMIT_SCAN_CTE}, {FILE_SCAN_CTE},
pc AS (SELECT repo, commit_hash FROM cs WHERE committer_ts BETWEEN {SINCE} AND {TO})
SELECT pc.repo, count(DISTINCT pc.commit_hash) AS commits, count(f.file_pos) AS file_changes,
  CAST(coalesce(sum(f.added), 0) AS BIGINT) AS added_lines, CAST(coalesce(sum(f.removed), 0) AS BIGINT) AS removed_lines
FROM pc LEFT JOIN fcs f ON f.repo = pc.repo AND f.commit_hash = pc.commit_hash
GROUP BY pc.repo"""

# ------------------------------------------------------------ bug-fix study

ISSUE_SNAPSHOT = f"WITH {SNAPSHOT_CTES} SELECT {SNAPSHOT_COLUMNS} FROM snap"

COMMIT_ISSUE_LINK = f"""WITH {SNAPSHOT_CTES}{LINK_CTES}
SELECT Project, Key, repo, CAST(repo_pos AS INT) AS repo_pos, commit_hash, commit_seq, is_merge FROM links"""

LINK_FILE_CHANGES = f"""WITH {SNAPSHOT_CTES}{LINK_CTES}{LFC_CTES}
SELECT Key, repo, commit_hash, file_pos, change_type, old_path, new_path, added, removed FROM lfc"""

COMMIT_SUMMARY = f"WITH {SUMMARY_CTES} SELECT {SUMMARY_COLUMNS} FROM summ"

COMMIT_COUNTS = f"WITH {SUMMARY_CTES} SELECT Key, NoCommits, HasMergeCommit FROM summ"

DISTINCT_CONTRIBUTORS = f"WITH {SUMMARY_CTES} SELECT Key, NoAuthors, NoCommitters FROM summ"

COMMIT_DATE_SPAN = f"""WITH {SUMMARY_CTES}
SELECT Key, AuthorsFirstCommitDate, AuthorsLastCommitDate, CommittersFirstCommitDate, CommittersLastCommitDate FROM summ"""

CHURN_MATRIX = f"WITH {SUMMARY_CTES} SELECT Key, {', '.join(CHURN)} FROM summ"

UNLINKED_BUG_FILL = f"""WITH {SUMMARY_CTES}
SELECT {SUMMARY_COLUMNS} FROM summ WHERE Key NOT IN (SELECT Key FROM links)"""

ISSUE_COMMIT_MERGE = f"WITH {DATASET_CTES} SELECT * FROM merged"

BUG_FIX_DATASET = f"WITH {DATASET_CTES} SELECT {BUG_FIX_COLUMNS} FROM bfd"

SNAPSHOT_SCAN = BUG_FIX_DATASET

BUG_FIX_REFRESH = BUG_FIX_DATASET

ORDERED_TEXT_CONCAT = f"""WITH {SUMMARY_CTES}
SELECT s.Key, s.comments_text, coalesce(f.messages_text, '') AS messages_text
FROM snap s LEFT JOIN facts f USING (Key)"""

COMMENT_LOG = f"""WITH {COMMENT_LOG_CTES}
SELECT Project, Manager, Category, Key, Author, CreationDate, Content FROM comment_log"""

CHANGE_LOG = f"""WITH {CHANGE_LOG_CTES}
SELECT Project, Manager, Category, Key, Author, ChangeDate, Field, "From", "To" FROM change_log"""

SNAPSHOT_KEY_SEMI_JOIN = f"""WITH {DATASET_CTES},
cu AS (SELECT issue_key, unnest(comments) AS c, generate_subscripts(comments, 1) - 1 AS pos FROM latest)
SELECT issue_key, pos, c.author AS author, c.created AS created, c.body AS body FROM cu
WHERE issue_key IN (SELECT Key FROM bfd)"""

ORDERED_EXPORT = f"""WITH {COMMENT_LOG_CTES}
SELECT row_number() OVER (ORDER BY issue_id, pos) AS row_no, Key, CAST(pos AS INT) AS pos, CreationDate FROM comment_log"""

CLEANING_AUDIT = f"""WITH {DATASET_CTES}
SELECT p.jira_name AS Project,
  (SELECT count(Key) FROM merged m WHERE m.Project = p.jira_name) AS keys_before,
  (SELECT count(*) FROM bfd b WHERE b.Project = p.jira_name) AS keys_after
FROM projects p"""

LINK_AUDIT = f"""WITH {SNAPSHOT_CTES}{LINK_CTES}
SELECT p.jira_name AS Project,
  (SELECT count(*) FROM snap s WHERE s.Project = p.jira_name) AS bugs,
  (SELECT count(*) FROM links l WHERE l.Project = p.jira_name) AS links,
  (SELECT count(*) FROM (SELECT DISTINCT repo, commit_hash FROM links l WHERE l.Project = p.jira_name)) AS linked_commits,
  (SELECT count(DISTINCT Key) FROM links l WHERE l.Project = p.jira_name) AS linked_bugs
FROM projects p"""

_COMMIT_LOG_COUNTS = """cl_counts AS (
  SELECT l.Project, count(*) AS n FROM links l JOIN fcs f ON f.repo = l.repo AND f.commit_hash = l.commit_hash
  WHERE l.Key IN (SELECT Key FROM bfd) GROUP BY l.Project)"""

DATASET_SINK = (
    f"WITH {CHANGE_LOG_CTES}"
    + """,
cl_rows AS (
  SELECT b.Project, sum(coalesce(len(r.comments), 0)) AS n FROM bfd b JOIN latest r ON r.issue_key = b.Key
  GROUP BY b.Project HAVING sum(coalesce(len(r.comments), 0)) > 0),
"""
    + _COMMIT_LOG_COUNTS
    + """
SELECT 'bug-fix' AS dataset, Project, count(*) AS rows FROM bfd GROUP BY Project
UNION ALL SELECT 'changelog', Project, count(*) FROM change_log GROUP BY Project
UNION ALL SELECT 'comment-log', Project, n FROM cl_rows
UNION ALL SELECT 'commit-log', Project, n FROM cl_counts"""
)

# ---------------------------------------------------------------- analyses

FILE_HOTSPOTS = f"""WITH {SNAPSHOT_CTES}{LINK_CTES}{LFC_CTES},
per_path AS (
  SELECT repo, coalesce(old_path, new_path) AS file_path, count(DISTINCT Key) AS bugs, count(DISTINCT commit_hash) AS commits
  FROM lfc WHERE coalesce(old_path, new_path) IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY repo ORDER BY bugs DESC, commits DESC, file_path) AS rank FROM per_path)
SELECT repo, CAST(rank AS INT) AS rank, file_path, bugs, commits FROM ranked WHERE rank <= 10"""

AUTHOR_FIX_ACTIVITY = f"""WITH {SNAPSHOT_CTES}{LINK_CTES}
SELECT author, count(DISTINCT Key) AS bugs, count(DISTINCT (repo, commit_hash)) AS commits,
  count(DISTINCT Project) AS projects
FROM links GROUP BY author"""

BUG_FIX_LATENCY = f"""WITH {DATASET_CTES},
span AS (SELECT Key, min(committer_ts) AS first_ts, max(committer_ts) AS last_ts FROM links GROUP BY Key)
SELECT b.Key,
  (epoch_us(s.first_ts) - epoch_us(b.CreationDate)) / 86400000000.0 AS days_to_first_commit,
  (epoch_us(b.ResolutionDate) - epoch_us(s.last_ts)) / 86400000000.0 AS days_commit_to_resolution
FROM bfd b JOIN span s USING (Key) WHERE b.NoCommits > 0"""

PROJECT_BUG_SUMMARY = f"""WITH {DATASET_CTES}
SELECT Project, CAST(year(timezone('UTC', ResolutionDate)) AS INT) AS year, count(*) AS bugs,
  avg((epoch_us(ResolutionDate) - epoch_us(CreationDate)) / 86400000000.0) AS mean_resolution_days,
  count(*) FILTER (WHERE NoCommits > 0) AS linked_bugs,
  CAST(sum(SrcAddLines) AS BIGINT) AS src_add_lines, CAST(sum(TestAddLines) AS BIGINT) AS test_add_lines
FROM bfd GROUP BY ALL"""

MULTI_BUG_COMMITS = f"""WITH {SNAPSHOT_CTES}{LINK_CTES}
SELECT repo, commit_hash, count(DISTINCT Key) AS bugs, list_sort(list(DISTINCT Key)) AS keys
FROM links GROUP BY repo, commit_hash HAVING count(DISTINCT Key) >= 2"""

STATUS_TRANSITIONS = f"""WITH {CHANGE_LOG_CTES}
SELECT "From", "To", count(*) AS changes, count(DISTINCT Key) AS bugs
FROM change_log WHERE Field = 'Status' GROUP BY "From", "To\""""

PROJECT_TOP_WORDS = f"""WITH {COMMENT_LOG_CTES},
proj_text AS (
  SELECT Project, string_agg(body, chr(10) ORDER BY issue_id, pos) FILTER (WHERE body IS NOT NULL) AS text
  FROM com_rows GROUP BY Project)""" + _digest("d_p", "proj_text", "Project", "text") + """
SELECT p.Project, coalesce(d.digest, '') AS digest
FROM (SELECT DISTINCT Project FROM bfd) p LEFT JOIN d_p d USING (Project)"""

LINKED_ISSUE_GROUPS = f"""WITH RECURSIVE {LATEST},
ends AS (
  SELECT l.issue_key AS a, unnest([k.inward_key, k.outward_key]) AS b
  FROM (SELECT issue_key, unnest(links) AS k FROM latest) l(issue_key, k)),
edges AS (
  SELECT a, b FROM ends WHERE b IN (SELECT issue_key FROM latest) AND a <> b
  UNION SELECT b, a FROM ends WHERE b IN (SELECT issue_key FROM latest) AND a <> b),
reach(node, origin) AS (
  SELECT issue_key, issue_key FROM latest
  UNION SELECT e.b, r.origin FROM reach r JOIN edges e ON e.a = r.node),
grp AS (SELECT node AS issue_key, min(origin) AS group_key FROM reach GROUP BY node)
SELECT issue_key, group_key, count(*) OVER (PARTITION BY group_key) AS group_size FROM grp"""

OPEN_ISSUE_COUNTS_STREAM = f"""WITH {LATEST}
SELECT project, status, count(*) AS issues FROM latest GROUP BY project, status"""

ISSUE_EXPORT_UPSERT = LATEST_ISSUE_PER_KEY

COMMIT_LINK_STREAM = COMMIT_ISSUE_LINK

REOPENED_BUGS = f"""WITH {CHANGE_LOG_CTES},
done AS (
  SELECT *, coalesce(lower({_strip('"From"')}) IN ('resolved', 'closed'), false) AS from_done,
            coalesce(lower({_strip('"To"')}) IN ('resolved', 'closed'), false) AS to_done
  FROM change_log WHERE Field = 'Status'),
per AS (SELECT Project, count(*) AS reopens, count(DISTINCT Key) AS reopened_bugs FROM done
        WHERE from_done AND NOT to_done GROUP BY Project),
bugs AS (SELECT Project, count(*) AS bugs FROM bfd GROUP BY Project)
SELECT b.Project, b.bugs, coalesce(p.reopened_bugs, 0) AS reopened_bugs, coalesce(p.reopens, 0) AS reopens,
       coalesce(p.reopened_bugs, 0) / b.bugs AS reopened_share
FROM bugs b LEFT JOIN per p USING (Project)"""

FIRST_RESPONSE_TIME = f"""WITH {DATASET_CTES},
cm AS (
  SELECT b.Key, b.CreationDate, r.reporter, u.c.author AS author, u.c.created AS created, u.pos
  FROM bfd b JOIN latest r ON r.issue_key = b.Key,
  LATERAL (SELECT unnest(r.comments) AS c, generate_subscripts(r.comments, 1) AS pos) u),
firsts AS (
  SELECT * FROM cm WHERE author IS NOT NULL AND created IS NOT NULL AND (reporter IS NULL OR author <> reporter)
  QUALIFY row_number() OVER (PARTITION BY Key ORDER BY created, pos) = 1)
SELECT b.Key, f.author AS responder, f.created AS first_response_at,
       (epoch_us(f.created) - epoch_us(b.CreationDate)) / 86400000000.0 AS days_to_first_response
FROM bfd b LEFT JOIN firsts f USING (Key)"""

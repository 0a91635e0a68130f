"""Small hand-made inputs for rule tests.

Every record here is made up for the tests: project names, people, keys,
messages and paths are invented and stand for no real tracker or repository.
"""

from datetime import datetime, timezone

from fixlens import schemas
from fixlens.plans.datasets import BugFixStudy


def ts(text: str) -> datetime:
    """A naive UTC datetime from 'YYYY-MM-DD[ HH:MM[:SS]]'."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc).replace(tzinfo=None)


def frame(spark, schema, rows):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def project(**kw):
    base = {
        "name": "Demo", "owner": "Owner Org", "manager": "Demo Committee", "category": "library",
        "jira_name": "AB", "jira_repository": "https://tracker.invalid",
        "git_repository": "https://git.invalid/ab.git", "released": 2015, "site": None,
    }
    base.update(kw)
    return base


def issue(key: str, **kw):
    base = {
        "issue_id": abs(hash(key)) % 10_000_000, "issue_key": key, "project": key.split("-")[0].strip(),
        "issue_type": "Bug", "status": "Resolved", "resolution": "Fixed", "priority": "Major",
        "reporter": "rita", "assignee": None, "summary": "crash on start", "description": None,
        "created": ts("2017-01-01"), "resolved": ts("2017-02-01"), "updated": None,
        "watch_count": None, "components": None, "affects_versions": None, "fix_versions": None,
        "links": None, "attachments": None, "comments": None, "exported_at": ts("2021-06-01"),
    }
    base.update(kw)
    return base


def commit(hash_: str, message: str, repo: str = "https://git.invalid/ab.git", **kw):
    base = {
        "commit_hash": hash_, "repo": repo, "commit_seq": 1, "is_merge": False,
        "author": "alice", "committer": "bob", "author_ts": ts("2017-01-10"),
        "committer_ts": ts("2017-01-10"), "author_iso": "2017-01-10T00:00:00+00:00",
        "committer_iso": "2017-01-10T00:00:00+00:00", "message": message,
    }
    base.update(kw)
    return base


def file_change(hash_: str, pos: int, change_type: str, old_path, new_path, added=1, removed=0,
                repo: str = "https://git.invalid/ab.git", source=None):
    return {
        "commit_hash": hash_, "repo": repo, "file_pos": pos, "change_type": change_type,
        "old_path": old_path, "new_path": new_path, "added": added, "removed": removed, "source": source,
    }


def words(spark, values):
    return spark.createDataFrame([(w,) for w in values], schemas.WORDS)


def study(spark, projects=None, issues=(), commits=(), files=(), changelogs=(), stop=("the", "a"),
          lexicon=None, since="2016-01-01", to="2021-01-01") -> BugFixStudy:
    lex = words(spark, lexicon) if lexicon is not None else None
    return BugFixStudy(
        projects=frame(spark, schemas.PROJECTS, projects or [project()]),
        issues=frame(spark, schemas.ISSUES, list(issues)),
        commit_rows=frame(spark, schemas.COMMITS, list(commits)),
        file_change_rows=frame(spark, schemas.FILE_CHANGES, list(files)),
        stopwords=words(spark, stop),
        lexicon=lex,
        changelogs=frame(spark, schemas.CHANGELOGS, list(changelogs)),
        since=ts(since),
        to=ts(to),
    )

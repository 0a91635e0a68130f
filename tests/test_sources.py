"""Readers of raw exports: tracker JSON (pages and JSON Lines) and version-control log text.

All records below are made up for the tests.
"""

import json

from pyspark.sql import functions as F

from builders import frame, ts
from compare import diff
from fixlens import jobs, schemas

ISSUE = {
    "id": "1001", "key": "AB-7",
    "fields": {
        "project": {"key": "AB"}, "issuetype": {"name": "Bug"}, "status": {"name": "Closed"},
        "resolution": {"name": "Fixed"}, "priority": {"name": "Major"}, "reporter": {"name": "rita"},
        "assignee": None, "summary": "Crash on start", "description": "It {code}x{code} fails",
        "created": "2017-01-31T09:15:00.000+0000", "resolutiondate": "2017-02-03T10:00:00.000+0100",
        "updated": "2017-02-04T00:00:00.000+0000", "watches": {"watchCount": 3},
        "components": [{"name": "core"}, {"name": "io"}], "versions": [{"name": "1.0"}], "fixVersions": [],
        "issuelinks": [{"type": {"name": "Blocks"}, "outwardIssue": {"key": "AB-9"}}],
        "attachment": [{"filename": "fix.patch", "created": "2017-02-01T00:00:00.000+0000"}],
        "comment": {"comments": [{"author": {"name": "bob"}, "created": "2017-02-01T12:00:00.000+0000", "body": "ok"},
                                 {"author": None, "created": "2017-02-02T12:00:00.000+0000", "body": None}]},
    },
    "changelog": {"histories": [{"author": {"name": "bob"}, "created": "2017-02-03T09:00:00.000+0000",
                                 "items": [{"field": "status", "fromString": "Open", "toString": "Closed"}]}]},
}


def _as_tracker_json(df):
    """Render issue-table rows in the tracker's JSON shape."""
    def t(c):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")

    def name(c):
        return F.when(c.isNotNull(), F.struct(c.alias("name")))

    fields = F.struct(
        F.struct(F.col("project").alias("key")).alias("project"), name(F.col("issue_type")).alias("issuetype"),
        name(F.col("status")).alias("status"), name(F.col("resolution")).alias("resolution"),
        name(F.col("priority")).alias("priority"), name(F.col("reporter")).alias("reporter"),
        name(F.col("assignee")).alias("assignee"), "summary", "description",
        t(F.col("created")).alias("created"), t(F.col("resolved")).alias("resolutiondate"), t(F.col("updated")).alias("updated"),
        F.when(F.col("watch_count").isNotNull(), F.struct(F.col("watch_count").alias("watchCount"))).alias("watches"),
        F.transform("components", lambda c: F.struct(c.alias("name"))).alias("components"),
        F.transform("affects_versions", lambda c: F.struct(c.alias("name"))).alias("versions"),
        F.transform("fix_versions", lambda c: F.struct(c.alias("name"))).alias("fixVersions"),
        F.transform("links", lambda k: F.struct(
            name(k["type"]).alias("type"),
            F.when(k["inward_key"].isNotNull(), F.struct(k["inward_key"].alias("key"))).alias("inwardIssue"),
            F.when(k["outward_key"].isNotNull(), F.struct(k["outward_key"].alias("key"))).alias("outwardIssue"),
        )).alias("issuelinks"),
        F.transform("attachments", lambda a: F.struct(a["filename"].alias("filename"), t(a["created"]).alias("created"))).alias("attachment"),
        F.when(F.col("comments").isNotNull(), F.struct(F.transform("comments", lambda c: F.struct(
            name(c["author"]).alias("author"), t(c["created"]).alias("created"), c["body"].alias("body"),
        )).alias("comments"))).alias("comment"),
    )
    return df.select(F.to_json(F.struct(
        F.col("issue_id").cast("string").alias("id"), F.col("issue_key").alias("key"),
        t(F.col("exported_at")).alias("exported"), fields.alias("fields"),
    )).alias("value"))


GIT_LOG = (
    "\x1eaaa1\x1f\x1falice\x1f2020-01-02T03:00:00+09:00\x1fbob\x1f2020-01-02T04:00:00+09:00\x1fAB-1 first\n\nbody\n\x1f\n"
    "\n:000000 100644 0000000 1111111 A\tsrc/A.java\n:100644 100644 2222222 3333333 R087\tsrc/test/B.java\tsrc/main/B.java\n"
    ":100644 100644 4444444 5555555 M\tlogo.png\n\n10\t0\tsrc/A.java\n2\t1\tsrc/{test => main}/B.java\n-\t-\tlogo.png\n"
    "\x1ebbb2\x1faaa1 ccc3\x1falice\x1f2020-01-03T00:00:00Z\x1falice\x1f2020-01-03T00:00:00Z\x1fMerge AB-1\n\x1f\n"
)


def test_field_names_can_be_stored(spark, tmp_path):
    items = [("status", "Open", "Closed"), ("Fix VERSION", None, "1.0"), (None, None, None)]
    rows = [{"issue_id": 1, "issue_key": "AB-1", "fetched_at": ts("2021-01-01"), "histories": [("bob", ts("2020-01-01"), items)]}]
    frame(spark, schemas.CHANGELOGS, rows).write.parquet(str(tmp_path / "changelogs.parquet"))
    names = jobs.field_name_normalize(spark, str(tmp_path))
    assert names.columns == ["field", "Field"]
    names.write.parquet(str(tmp_path / "names"))
    stored = names.sparkSession.read.parquet(str(tmp_path / "names"))
    assert {tuple(r) for r in stored.collect()} == {("status", "Status"), ("Fix VERSION", "Fix version"), (None, None)}
    assert stored.where("Field = 'Status'").count() == 1
    assert spark.conf.get("spark.sql.caseSensitive") == "false"

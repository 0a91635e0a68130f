"""Streaming jobs over batches of exports: replays, restarts and repeats change nothing."""

from pyspark.sql import functions as F

from builders import commit, file_change, frame, issue, project
from compare import diff, spark_rows
from fixlens import jobs, schemas
from fixlens.plans.datasets import BugFixStudy
from fixlens.sources.tables import Tables
from fixlens.streaming.issues import open_issue_counts
from fixlens.streaming.links import stream_commit_links
from fixlens.streaming.upsert import IssueTable, run_issue_stream


def write_batches(df, folder: str, column: str, n: int = 4):
    """Append ``df`` to ``folder`` as ``n`` files cut at quantiles of ``column``; return the parts in order."""
    timed = df.withColumn("_t", F.unix_micros(column))
    edges = timed.approxQuantile("_t", [i / n for i in range(1, n)], 0.0) + [None]
    lower, parts = None, []
    for edge in edges:
        part = timed
        if lower is not None:
            part = part.where(F.col("_t") > lower)
        if edge is not None:
            part = part.where(F.col("_t") <= edge)
        part = part.drop("_t")
        part.coalesce(1).write.mode("append").parquet(folder)
        parts.append(part)
        lower = edge
    return parts


def test_upsert_over_batches_equals_latest_record(spark, medium_dir, tmp_path):
    src, work = str(tmp_path / "issues"), str(tmp_path / "current")
    parts = write_batches(Tables(spark, medium_dir).issues, src, "exported_at")
    want = spark_rows(jobs.latest_issue_per_key(spark, medium_dir))
    assert not diff(spark_rows(run_issue_stream(spark, src, work).read()), want)
    # a stop in the middle of the last batch: the restart runs it again
    IssueTable(spark, work).merge(parts[-1], len(parts) - 1)
    assert not diff(spark_rows(IssueTable(spark, work).read()), want)
    # a later file repeating old records changes nothing; a restart picks it up and rewrites no stored file
    stored = {f: f.stat().st_mtime_ns for f in (tmp_path / "current/batches").rglob("*.parquet")}
    parts[0].limit(50).coalesce(1).write.mode("append").parquet(src)
    table = run_issue_stream(spark, src, work)
    assert stored.items() <= {f: f.stat().st_mtime_ns for f in (tmp_path / "current/batches").rglob("*.parquet")}.items()
    assert not diff(spark_rows(table.read()), want)
    table.compact()
    assert len(table.read().inputFiles()) < len(stored)
    assert not diff(spark_rows(table.read()), want)
    latest = jobs.latest_issue_per_key(spark, medium_dir)
    assert spark_rows(table.read_counts()) == spark_rows(latest.groupBy("project", "status").count())


def test_link_stream_emits_each_link_once(spark, medium_dir, tmp_path):
    src = str(tmp_path / "commits")
    parts = write_batches(Tables(spark, medium_dir).commit_rows, src, "committer_ts")
    parts[1].limit(100).coalesce(1).write.mode("append").parquet(src)
    st = BugFixStudy.from_tables(Tables(spark, medium_dir))
    work = str(tmp_path / "links")
    want = spark_rows(jobs.commit_issue_link(spark, medium_dir))
    assert not diff(spark_rows(stream_commit_links(spark, st, src, work)), want)
    assert not diff(spark_rows(stream_commit_links(spark, st, src, work)), want)


def test_compaction_by_the_stream_deletes_what_it_covers(spark, small_dir, tmp_path):
    src, work = str(tmp_path / "issues"), tmp_path / "current"
    write_batches(Tables(spark, small_dir).issues, src, "exported_at")
    table = run_issue_stream(spark, src, str(work), compact_every=2)
    assert [sorted(f.name for f in (work / kind).iterdir()) for kind in ("batches", "compacted")] == [["3"], ["3"]]
    want = spark_rows(jobs.latest_issue_per_key(spark, small_dir))
    assert not diff(spark_rows(table.read()), want)
    # what an earlier run wrote is left in place
    write_batches(Tables(spark, small_dir).issues.limit(40), src, "exported_at", 2)
    again = run_issue_stream(spark, src, str(work), compact_every=2)
    assert (work / "batches/3").exists() and (work / "compacted/5").exists()
    assert not diff(spark_rows(again.read()), want)


def test_counts_follow_issues_from_status_to_status(spark, small_dir, tmp_path):
    src, work = str(tmp_path / "issues"), str(tmp_path / "counts")
    records = Tables(spark, small_dir).issues
    halves = [records.where(F.col("issue_id") % 2 == i) for i in (0, 1)]
    count = lambda df: spark_rows(df.groupBy("project", "status").count())
    # late records first, so that older ones arrive after newer ones
    halves[0].orderBy(F.desc("exported_at")).coalesce(1).write.mode("append").parquet(src)
    halves[0].limit(30).coalesce(1).write.mode("append").parquet(src)
    first = jobs.issues.latest_issue_per_key(halves[0])
    assert spark_rows(open_issue_counts(spark, src, work)) == count(first)
    # a restart goes on from the stored state
    write_batches(halves[1], src, "exported_at", 3)
    both = count(jobs.latest_issue_per_key(spark, small_dir))
    assert spark_rows(open_issue_counts(spark, src, work)) == both
    # a batch that runs again after a stop stores its rows again
    changes = spark.read.parquet(f"{work}/changes")
    changes.where("batch = 1 or batch = 3").write.mode("append").parquet(f"{work}/changes")
    assert spark_rows(open_issue_counts(spark, src, work)) == both


def _in_files(spark, folder, n: int = 5) -> str:
    """Made-up tables; issues and commits lie in ``n`` files each."""
    rows = {
        "projects": (schemas.PROJECTS, [project()]),
        "issues": (schemas.ISSUES, [issue(f"AB-{i}") for i in range(20)]),
        "commits": (schemas.COMMITS, [commit(f"c{i}", f"AB-{i} done") for i in range(20)]),
        "file_changes": (schemas.FILE_CHANGES, [file_change("c1", 0, "ADD", None, "a.py")]),
        "changelogs": (schemas.CHANGELOGS, []),
    }
    rows |= {name: (schemas.WORDS, [{"word": "the"}]) for name in ("stopwords", "lexicon")}
    for name, (schema, records) in rows.items():
        frame(spark, schema, records).repartition(n).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _batches(folder) -> list[str]:
    return sorted(f.name for f in (folder / "checkpoint/commits").iterdir() if f.name.isdigit())


def test_status_counts_take_small_files_together(spark, tmp_path):
    found = jobs.open_issue_counts_stream(spark, _in_files(spark, tmp_path / "in"), str(tmp_path / "run"))
    assert [tuple(r) for r in found.collect()] == [("AB", "Resolved", 20)]
    assert _batches(tmp_path / "run") == ["0"]


def test_links_take_small_files_together(spark, tmp_path):
    found = jobs.commit_link_stream(spark, _in_files(spark, tmp_path / "in"), folder=str(tmp_path / "run"))
    assert {(r.Key, r.commit_hash) for r in found.collect()} == {(f"AB-{i}", f"c{i}") for i in range(20)}
    assert _batches(tmp_path / "run") == ["0"]


def test_upsert_takes_small_files_together(spark, tmp_path):
    found = jobs.issue_export_upsert(spark, _in_files(spark, tmp_path / "in"), str(tmp_path / "run"))
    assert found.count() == 20 and _batches(tmp_path / "run") == ["0"]


def test_compaction_waits_until_batches_have_doubled(spark, tmp_path, monkeypatch):
    compacted, compact = [], IssueTable.compact
    monkeypatch.setattr(IssueTable, "compact", lambda table: (compacted.append(table._numbers("batches")[-1]), compact(table)))
    source = _in_files(spark, tmp_path / "in", 9) + "/issues.parquet"
    assert run_issue_stream(spark, source, str(tmp_path / "run"), compact_every=2).read().count() == 20
    assert compacted == [1, 3, 7]

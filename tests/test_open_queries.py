"""Queries whose results are approximate or not fixed row for row: checked
against brute-force versions, stated error bounds or held-out accuracy; and
plan checks that keep the core jobs on Spark's built-in operators."""

import math
import os

import pytest
from pyspark.sql import functions as F

from compare import duckdb_connection
from fixlens import jobs
from fixlens.operators import metrics
from fixlens.plans.model import baseline_error, held_out_error


def test_distinct_authors_within_five_percent(spark, medium_dir):
    est = {(r.repo, r.year): (r.commits, r.authors_est) for r in jobs.distinct_authors_approx(spark, medium_dir).collect()}
    exact = duckdb_connection(medium_dir).execute(
        "SELECT repo, CAST(year(timezone('UTC', committer_ts)) AS INT), count(*), count(DISTINCT author) "
        "FROM (SELECT DISTINCT ON (repo, commit_hash) * FROM commits) GROUP BY ALL"
    ).fetchall()
    assert len(exact) == len(est)
    for repo, year, commits, authors in exact:
        got_commits, got_authors = est[(repo, year)]
        assert got_commits == commits
        assert abs(got_authors - authors) <= 0.05 * authors


def test_resolution_quantiles_within_rank_error(spark, medium_dir):
    from compare import spark_rows
    from fixlens.plans.datasets import BugFixStudy
    from fixlens.sources.tables import Tables

    d = BugFixStudy.from_tables(Tables(spark, medium_dir)).bug_fix_dataset
    days = (F.unix_micros("ResolutionDate") - F.unix_micros("CreationDate")) / 86_400_000_000.0
    values = {}
    for r in d.select("Project", days.alias("x")).collect():
        values.setdefault(r.Project, []).append(r.x)
    got = jobs.resolution_time_quantiles(spark, medium_dir).collect()
    assert {r.Project for r in got} == set(values)
    for r in got:
        xs = sorted(values[r.Project])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50_days), (0.9, r.p90_days)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if abs(x - v) < 1e-9]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
    assert spark_rows(jobs.resolution_time_quantiles(spark, medium_dir))


def test_effort_model_is_no_worse_than_the_mean_on_held_out_bugs(spark):
    from compare import data_root

    predictions = jobs.fix_effort_model(spark, os.path.join(data_root(), "sf0.1")).cache()
    assert predictions.where(F.col("prediction").isNull() | F.isnan("prediction")).count() == 0
    assert predictions.where(F.col("split") == "held_out").count() > 100
    assert held_out_error(predictions) <= 1.02 * baseline_error(predictions)


# Source texts made up for the test.
JAVA = """// a comment with if
public class A {
    /* block if */
    public int f(int x) {
        if (x > 0 && x < 10) {
            return 1;
        }
        return "if".length();
    }
    void g() {
        for (int i = 0; i < 3; i++) { }
    }
}
"""

PYTHON = '''def f(a, b):
    # note: if this
    if a and b:
        return [x for x in a if x]
    return "if or"


async def g():
    pass
'''


def test_code_metrics_by_hand(spark):
    df = spark.createDataFrame(
        [("A.java", JAVA), ("m.py", PYTHON), ("t.java", "int f(int x) { return x + 1; }"), ("n.txt", "if"), ("B.java", None)],
        "name string, source string",
    )
    rows = {r.name: r for r in df.select("name", *metrics.code_metric_columns(F.col("name"), F.col("source"))).collect()}
    a = rows["A.java"]
    assert (a.NoMethods, a.LoC, a.CyC) == (2, 11, 5)
    m = rows["m.py"]
    assert (m.NoMethods, m.LoC, m.CyC) == (2, 6, 6)
    t = rows["t.java"]
    assert (t.NoMethods, t.LoC, t.CyC, t.NoTokens) == (1, 1, 1, 13)
    for other in ("n.txt", "B.java"):
        assert (rows[other].NoMethods, rows[other].LoC, rows[other].CyC, rows[other].NoTokens) == (0, None, None, None)


def test_code_metrics_cover_files_with_source(spark, small_dir):
    got = jobs.code_metrics(spark, small_dir)
    with_source = jobs.file_change_scan(spark, small_dir).where(F.col("source").isNotNull())
    assert got.count() == with_source.count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["commit_issue_link", "commit_summary", "issue_snapshot", "link_file_changes"])
def test_core_plans_have_no_nested_loops_or_python(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan, f"{name} plan has {node}"


def test_scans_push_filters_and_prune_columns(spark, small_dir):
    plan = _plan(jobs.commit_period_filter(spark, small_dir))
    assert "PushedFilters: [IsNotNull(committer_ts)" in plan
    assert "ReadSchema: struct<commit_hash:string,repo:string,committer_ts:timestamp>" in plan


def test_fix_commit_lead_time_against_exact_ranks(spark, medium_dir):
    from fixlens.plans.datasets import BugFixStudy
    from fixlens.sources.tables import Tables

    st = BugFixStudy.from_tables(Tables(spark, medium_dir))
    resolved = {r.issue_key: r.resolved for r in st.bug_records.select("issue_key", "resolved").collect()}
    values = {}
    for r in st.links.select("Key", "repo", "is_merge", "committer_ts").collect():
        days = (resolved[r.Key] - r.committer_ts).total_seconds() / 86400
        values.setdefault((r.repo, r.is_merge), []).append(days)
    got = jobs.fix_commit_lead_time(spark, medium_dir).collect()
    assert {(r.repo, r.is_merge) for r in got} == set(values)
    for r in got:
        xs = sorted(values[(r.repo, r.is_merge)])
        n = len(xs)
        assert r.commits == n and abs(r.mean_days - sum(xs) / n) < 1e-6
        for q, v in ((0.5, r.p50_days), (0.9, r.p90_days)):
            ranks = [i + 1 for i, x in enumerate(xs) if abs(x - v) < 1e-6]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1

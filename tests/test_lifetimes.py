"""The monthly backlog and the share of unfixed bugs against plain loops over all bugs."""

from collections import Counter, defaultdict
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from fixlens import jobs
from fixlens.operators import issues
from fixlens.sources.tables import Tables


def _bugs(spark, folder):
    t = Tables(spark, folder)
    rows = issues.project_filter(issues.valid_key_filter(issues.latest_issue_per_key(t.issues)), t.projects)
    micros = [F.unix_micros(c).alias(f"{c}_us") for c in ("created", "resolved", "exported_at")]
    found = rows.select("issue_id", "project", "issue_type", "status", "resolution", *micros).collect()
    return [r for r in found if r.issue_type.strip().lower() == "bug"]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_equal_plain_loops(spark, request, folder):
    folder, day = request.getfixturevalue(folder), 86_400_000_000
    bugs = _bugs(spark, folder)
    ages = defaultdict(list)
    for b in bugs:
        closed = b.status.strip().lower() in ("resolved", "closed")
        end = b.resolved_us if closed else b.exported_at_us
        if end is not None and end >= b.created_us:
            ages[b.project].append(((end - b.created_us) // day, closed and (b.resolution or "").strip().lower() == "fixed"))
    want = {}
    for project, found in ages.items():
        share = 1.0
        for age in sorted({a for a, fixed in found if fixed}):
            at_risk, fixed = sum(a >= age for a, _ in found), sum(a == age and f for a, f in found)
            share *= 1 - fixed / at_risk
            want[project, age] = (at_risk, fixed, pytest.approx(share, abs=1e-9))
    assert {(r.project, r.age_days): (r.at_risk, r.fixed, r.unfixed_share) for r in jobs.fix_time_survival(spark, folder).collect()} == want

    history = defaultdict(list)
    for r in jobs.history_unnest(spark, folder).where("lower(field) = 'status' and created is not null").withColumn("us", F.unix_micros("created")).collect():
        history[r.issue_id].append((r.us, r.history_pos, r.item_pos, r.from_value, r.to_value))
    n, age = Counter(), Counter()
    for k in range(60):
        end = datetime(2016 + (k + 1) // 12, (k + 1) % 12 + 1, 1, tzinfo=timezone.utc).timestamp() * 1e6
        for b in bugs:
            if b.created_us < end:
                changes = sorted(history[b.issue_id], key=lambda c: c[:3])
                before = [c for c in changes if c[0] < end]
                status = before[-1][4] if before else changes[0][3] if changes else b.status
                key = b.project, date(2016 + k // 12, k % 12 + 1, 1), status
                n[key] += 1
                age[key] += (end - b.created_us) / day
    found = {(r.project, r.month, r.status): (r.bugs, r.mean_age_days) for r in jobs.backlog_by_month(spark, folder).collect()}
    assert found == {key: (n[key], pytest.approx(age[key] / n[key], abs=1e-6)) for key in n} and found

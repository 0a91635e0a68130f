"""Corrected date and suffix rules, and the forecast of working hours, on made-up bugs."""

import random
from datetime import timedelta

import pytest

from builders import  frame, issue, study, ts
from fixlens import schemas
from fixlens.plans import effort


@pytest.fixture(scope="module")
def worked_bugs():
    """Hours go with priority and the length of the description, with scatter."""
    rng, bugs, logs = random.Random(5), [], []
    for i in range(260):
        created = ts("2017-01-01") + timedelta(days=4 * i)
        priority, length = rng.choice(["Minor", "Major", "Blocker"]), rng.choice([20, 200, 2000])
        bugs.append(issue(f"AB-{i}", priority=priority, description="x" * length, created=created, resolved=created + timedelta(days=9)))
        hours = {"Minor": 1, "Major": 4, "Blocker": 16}[priority] * length ** 0.3 * rng.uniform(0.8, 1.25)
        logs += [(i, f"AB-{i}", None, created, int(3600 * hours))] * 2
    return bugs, logs + [(900, "AB-1", None, None, None), (901, "AB-1", None, None, -5)]


def test_hours_are_forecast_from_reports(spark, worked_bugs):
    bugs, logs = worked_bugs
    run = lambda logs: {r["Key"]: r for r in effort.work_hours_forecast(study(spark, issues=bugs), frame_of(spark, logs)).collect()}
    found = run(logs)
    assert set(found) == {b["issue_key"] for b in bugs if b["created"] >= ts("2019-01-01")}
    ratios = [r["forecast_hours"] / r["actual_hours"] for r in found.values()]
    assert sum(0.6 < r < 1.6 for r in ratios) > 0.9 * len(ratios)
    # Later work changes no forecast.
    later = run([log if log[1] not in found else (*log[:4], 10**6) for log in logs])
    assert {k: r["forecast_hours"] for k, r in later.items()} == pytest.approx({k: r["forecast_hours"] for k, r in found.items()})
    assert {r["forecast_hours"] for r in run([]).values()} == {0.0}


def frame_of(spark, logs):
    return frame(spark, schemas.WORKLOGS, [dict(zip(schemas.WORKLOGS.fieldNames(), log)) for log in logs])

"""Origins of bugs, deliveries, file pairs, duplicate reports and ranks against plain Python on small made-up histories."""

import random
import re
from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from builders import commit, file_change, frame, issue, study, ts, words
from fixlens import schemas
from fixlens.plans import provenance, relations

REPO = "https://git.invalid/ab.git"


@pytest.fixture(scope="module")
def history(spark):
    """Commits that name bugs AB-10 to AB-15, some before their report, and change a few files."""
    rng = random.Random(4)
    bugs = [issue(f"AB-{i}", created=ts("2017-01-01") + timedelta(days=30 * (i - 10)), resolved=ts("2019-01-01")) for i in range(10, 16)]
    commits, changes = [], []
    for i in range(60):
        when = ts("2016-11-01") + timedelta(days=rng.randrange(400))
        named = f"AB-{rng.randrange(10, 16)}" if rng.random() < 0.5 else "tidy up"
        commits.append(commit(f"c{i:02}", named, commit_seq=rng.randrange(30), committer_ts=when, author=f"p{i % 7}"))
        for pos, name in enumerate(rng.sample(["a.py", "b.java", "test/c.py", "d.txt", "e.go"], rng.randint(0, 4))):
            kind = rng.choice(["ADD", "MODIFY", "MODIFY", "DELETE"])
            changes.append(file_change(f"c{i:02}", pos, kind, None if kind == "ADD" else name, None if kind == "DELETE" else name))
    return bugs, commits + commits[:5], changes + changes[:9]


def links(commits):
    return {(c["message"], c["commit_hash"]) for c in commits if c["message"].startswith("AB-")}


def test_origins_equal_a_search_of_all_commits(spark, history):
    bugs, commits, changes = history
    created, by_hash, linked = {b["issue_key"]: b["created"] for b in bugs}, {c["commit_hash"]: c for c in commits}, links(commits)
    expected = set()
    for key, fix in linked:
        for path in {c["old_path"] for c in changes if c["commit_hash"] == fix} & {"a.py", "b.java", "e.go"}:
            earlier = [
                (-by_hash[c["commit_hash"]]["commit_seq"], c["commit_hash"]) for c in changes
                if c["new_path"] == path and by_hash[c["commit_hash"]]["committer_ts"] < created[key] and (key, c["commit_hash"]) not in linked
            ]
            origin = by_hash[min(earlier)[1]] if earlier else None
            days = origin and (created[key] - origin["committer_ts"]) / timedelta(days=1)
            expected.add((key, REPO, fix, path, origin and origin["commit_hash"], origin and origin["author"], days))
    got = [tuple(r) for r in provenance.bug_origin_commits(study(spark, issues=bugs, commits=commits, files=changes)).collect()]
    assert len(got) == len(expected) and set(got) == expected
    assert any(r[4] for r in got) and not all(r[4] for r in got)


def test_deliveries(spark):
    bugs = [issue("AB-1", created=ts("2017-01-01"), resolved=ts("2018-01-01"))]
    commits = [
        commit("1", "start", committer_ts=ts("2017-01-01")), commit("2", "AB-1", committer_ts=ts("2017-02-01")), commit("3", "ab-1 again", committer_ts=ts("2017-02-03")),
        commit("4", "AB-1 on the main line", committer_ts=ts("2017-02-04")), commit("m", "merge", committer_ts=ts("2017-02-11 12:00")),
    ]
    parents = [("1", REPO, []), ("2", REPO, ["1"]), ("3", REPO, ["2"]), ("4", REPO, ["1"]), ("m", REPO, ["4", "3"]), ("late", REPO, ["4", "3"]), ("m", REPO, ["4", "3"])]
    found = provenance.merge_fix_delivery(study(spark, issues=bugs, commits=commits), spark.createDataFrame(parents, schemas.COMMIT_PARENTS))
    assert sorted(tuple(r) for r in found.collect()) == [(REPO, "late", "AB-1", 2, None), (REPO, "m", "AB-1", 2, 10.5)]


def test_file_pairs_equal_a_count_by_commit(spark, history, monkeypatch):
    monkeypatch.setattr(relations, "FILES_PER_TASK", 2)
    bugs, commits, changes = history
    files, together, fixes, own = defaultdict(set), defaultdict(int), defaultdict(int), defaultdict(int)
    for c in changes:
        files[c["commit_hash"]].add(c["old_path"] or c["new_path"])
    for c, paths in files.items():
        for p in paths:
            own[p] += 1
        for pair in combinations(sorted(paths), 2):
            together[pair] += 1
            fixes[pair] += any(h == c for _, h in links(commits))
    expected = {(REPO, *pair, n, fixes[pair], n / min(own[p] for p in pair)) for pair, n in together.items() if n > 1}
    got = [tuple(r) for r in relations.co_changed_files(study(spark, issues=bugs, commits=commits, files=changes)).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_duplicates_equal_a_comparison_of_all_reports(spark):
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(25)]
    bugs, base = [], None
    for i in range(70):
        base = base if base and rng.random() < 0.6 else rng.sample(vocabulary, rng.randint(1, 12))
        chosen = [w for w in base if rng.random() < 0.85] + rng.sample(vocabulary, rng.randint(0, 3))
        text = " ".join(chosen + chosen[:1] + ["12", "the", "unknown"])
        bugs.append(issue(
            f"{rng.choice(['AB', 'CD'])}-{i}", summary=text.upper() if i % 2 else text, description=rng.choice([None, "{code}w1 w2{code} " + chosen[0] if chosen else None]),
            created=ts("2017-01-01") + timedelta(days=rng.randrange(40)), issue_type=rng.choice(["Bug", " bug "]), status="Open", resolution=None,
        ))
    bugs += [issue("AB-900", summary="12 the", status="Open"), issue("x-1", summary="w1"), issue("AB-901", summary="w1 w2", issue_type="Task")]
    sets = []
    for b in bugs[:71]:
        text = re.sub(r"\{code\}.*?\{code\}", "", f"{b['summary']}\n{b['description'] or ''}".lower())
        sets.append((b["created"], b["issue_key"], b["project"], set(text.split()) & set(vocabulary)))
    expected = set()
    for created, key, project, own in sets:
        scored = [(-len(own & o) / len(own | o), c, k) for c, k, p, o in sets if p == project and (c, k) < (created, key) and own & o]
        if scored and -min(scored)[0] >= 0.5:
            expected.add((key, min(scored)[2], -min(scored)[0]))
    records = frame(spark, schemas.ISSUES, bugs)
    got = [tuple(r) for r in relations.duplicate_report_match(records, words(spark, ["the"]), words(spark, vocabulary)).collect()]
    assert len(got) == len(expected) > 20 and set(got) == expected


def test_ranks_solve_their_equation(spark):
    rng = random.Random(2)
    weights = [(f"p{rng.randrange(8)}", f"p{rng.randrange(6, 14)}", rng.randint(1, 4)) for _ in range(25)]
    weights = [w for w in weights if w[0] != w[1]]
    got = {r["person"]: r["rank"] for r in relations.rank_people(spark.createDataFrame(weights, "src string, dst string, w long")).collect()}
    total, given = defaultdict(int), defaultdict(float)
    for src, _, w in weights:
        total[src] += w
    for src, dst, w in weights:
        given[dst] += got[src] * w / total[src]
    idle = sum(rank for p, rank in got.items() if p not in total)
    assert sum(got.values()) == pytest.approx(1, abs=1e-9) and min(got.values()) > 0
    for person, rank in got.items():
        assert rank == pytest.approx(0.15 / len(got) + 0.85 * (given[person] + idle / len(got)), abs=1e-9)
    assert relations.rank_people(spark.createDataFrame([], "src string, dst string, w long")).collect() == []


def test_experts_are_those_who_comment_on_bugs_of_others(spark):
    say = lambda *authors: [{"author": a, "created": ts("2017-01-02"), "body": "x"} for a in authors]
    bugs = [issue("AB-1", comments=say("bo", "bo", "rita", None)), issue("AB-2", comments=say("bo", "cy")), issue("AB-3", reporter=None, comments=say("di"))]
    found = {r["person"]: r for r in relations.expert_rank(study(spark, issues=bugs)).collect()}
    assert {p: r["helped_bugs"] for p, r in found.items()} == {"rita": 0, "bo": 2, "cy": 1}
    assert found["bo"]["rank"] > found["cy"]["rank"] > found["rita"]["rank"]


def test_reports_are_compared_before_they_are_shuffled(spark):
    records = frame(spark, schemas.ISSUES, [issue("AB-1", summary="w1 w2"), issue("AB-2", summary="w1 w2 w3")])
    found = relations.duplicate_report_match(records, words(spark, ["the"]), words(spark, ["w1", "w2", "w3"]))
    dealt_by = re.findall(r"hashpartitioning\(([^)]*)\)", found._jdf.queryExecution().executedPlan().toString())
    assert dealt_by and not any("first_b" in keys for keys in dealt_by)

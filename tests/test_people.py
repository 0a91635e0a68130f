"""People who leave, likely fixes, chains of regressions and pseudonyms against plain Python on small made-up histories."""

import hmac
import random
from collections import Counter, defaultdict
from datetime import timedelta

from builders import commit, file_change, frame, issue, study, ts
from fixlens import schemas
from fixlens.plans import people, provenance

REPO = "https://git.invalid/ab.git"


def _leaving(commits, changes):
    """Remove people one at a time, counting anew each time."""
    info = {c["commit_hash"]: c for c in commits}
    written, gone = defaultdict(set), defaultdict(int)
    for c in changes:
        seq, author = info[c["commit_hash"]]["commit_seq"], info[c["commit_hash"]]["author"]
        if c["new_path"] and c["new_path"].endswith((".py", ".java")):
            written[c["new_path"]].add((seq, author))
        if c["change_type"] in ("DELETE", "RENAME"):
            gone[c["old_path"]] = max(gone[c["old_path"]], seq)
    owners = {path: {a for _, a in by} for path, by in written.items() if gone[path] <= max(by)[0]}
    out = []
    while owners and 2 * sum(not o for o in owners.values()) <= len(owners):
        files = Counter(a for o in owners.values() for a in o)
        person = min(files, key=lambda a: (-files[a], a))
        owners = {path: o - {person} for path, o in owners.items()}
        out.append((REPO, len(out) + 1, person, files[person], sum(not o for o in owners.values())))
    return out


def test_truck_factor_equals_removal_one_by_one(spark):
    for seed in range(3):
        rng = random.Random(seed)
        commits = [commit(f"c{i}", "x", commit_seq=i, author=f"p{min(rng.randrange(9), rng.randrange(9))}") for i in range(1, 60)]
        names = [f"d/{i}{end}" for i in range(14) for end in (".py", ".txt")] + ["CHANGES.java"]
        changes = []
        for c in commits:
            for pos, (old, new) in enumerate(zip(rng.sample(names, 2), rng.sample(names, 2))):
                kind = rng.choice(["ADD", "MODIFY", "MODIFY", "DELETE", "RENAME"])
                changes.append(file_change(c["commit_hash"], pos, kind, {"ADD": None, "MODIFY": new}.get(kind, old), None if kind == "DELETE" else new))
        found = people.truck_factor(frame(spark, schemas.COMMITS, commits + commits[:9]), frame(spark, schemas.FILE_CHANGES, changes + changes[:9]))
        want = _leaving(commits, changes)
        assert [tuple(r) for r in found.orderBy("leave_order").collect()] == want and len(want) > 1


def test_likely_fixes_equal_a_comparison_with_all_commits(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(9)]
    text = lambda: " ".join(rng.sample(vocabulary, rng.randint(0, 5)))
    say = lambda author: {"author": author, "created": ts("2018-01-02"), "body": "x"}
    bugs = [issue(
        f"AB-{i}", created=ts("2018-01-01"), resolved=ts("2018-02-01") + timedelta(hours=rng.randrange(900)), summary=text() + " the 12", description=rng.choice([None, text()]),
        assignee=rng.choice([None, "p1", "p2"]), comments=rng.choice([None, [], [say(None), say("p3"), say("p1"), say("p1")]]),
    ) for i in range(1, 25)]
    commits = [commit(
        f"c{i:03}", text() + rng.choice(["", "", " utf-8", " ab-2", " AB-99"]), author=f"p{rng.randrange(5)}", is_merge=rng.random() < 0.1,
        committer_ts=ts("2018-01-20") + timedelta(hours=rng.randrange(1500)),
    ) for i in range(150)]
    linked, want = any("ab-2" in c["message"] for c in commits), {}
    assert linked
    for b in bugs:
        if b["issue_key"] == "AB-2":
            continue
        wanted = {b["assignee"], *(c["author"] for c in b["comments"] or [])} - {None}
        report = set(f"{b['summary']} {b['description'] or ''}".split()) & set(vocabulary)
        scored = []
        for c in commits:
            apart = abs(c["committer_ts"] - b["resolved"])
            if c["author"] in wanted and not c["is_merge"] and "ab-2" not in c["message"] and apart <= timedelta(days=7):
                said = set(c["message"].split()) & set(vocabulary)
                scored.append((-len(said & report) / max(len(said | report), 1), apart, c["commit_hash"]))
        if scored:
            want[b["issue_key"]] = (len(scored), REPO, min(scored)[2], -min(scored)[0])
    found = people.missing_fix_links(study(spark, issues=bugs, commits=commits + commits[:20], lexicon=vocabulary)).collect()
    assert {r.Key: tuple(r)[1:] for r in found} == want and len(found) == len(want) > 8


def test_chains_equal_a_walk_from_every_bug(spark):
    rng = random.Random(1)
    cause = {f"k{i:02}": f"k{max(0, i - rng.randint(1, 3)):02}" if i and rng.random() < 0.93 else None for i in range(80)}
    generation, down, root = {}, Counter(), {}
    for key in cause:
        way = [key]
        while cause[way[-1]]:
            way.append(cause[way[-1]])
        generation[key], root[key] = len(way) - 1, way[-1]
        down.update(way[1:])
    broke = Counter(cause.values())
    got = {r.Key: tuple(r)[1:] for r in provenance.chains(spark.createDataFrame(list(cause.items()), "Key string, cause_key string")).collect()}
    assert got == {k: (cause[k], root[k], generation[k], broke[k], down[k]) for k in cause} and max(generation.values()) > 8


def test_a_fix_that_breaks_something_is_the_cause(spark):
    bugs = [issue(f"AB-{i}", created=ts(f"2017-0{i}-01"), resolved=ts("2018-01-01")) for i in range(1, 5)]
    commits = [commit(f"c{i}", f"AB-{i}", commit_seq=i, committer_ts=ts(f"2017-0{i}-10")) for i in range(1, 4)]
    changes = [file_change("c1", 0, "ADD", None, "a.py"), file_change("c2", 0, "MODIFY", "a.py", "a.py"), file_change("c3", 0, "MODIFY", "a.py", "a.py")]
    found = provenance.regression_chains(study(spark, issues=bugs, commits=commits, files=changes))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("AB-1", None, "AB-1", 0, 1, 2), ("AB-2", "AB-1", "AB-1", 1, 1, 1), ("AB-3", "AB-2", "AB-1", 2, 0, 0)
    ]


def test_one_pseudonym_for_a_name(spark, tmp_path):
    item = lambda field, a, b: {"field": field, "from_value": a, "to_value": b}
    history = [{"author": "Zoë", "created": ts("2017-01-03"), "items": [item("assignee", None, "rita"), item("labels", "rita", "x")]}]
    fetch = {"issue_id": 1, "issue_key": "AB-1", "fetched_at": ts("2018-01-01"), "histories": history}
    bugs = [issue("AB-1", reporter="rita", comments=[{"author": "Zoë", "created": ts("2017-01-02"), "body": "crash"}])]
    commits = [commit("c1", "AB-1", author="rita", committer="Zoë")]

    def run(secret: bytes, out: str):  # the secrets are made up for the test
        made = study(spark, issues=bugs, commits=commits, files=[file_change("c1", 0, "ADD", None, "a.py")], changelogs=[fetch])
        log = people.write_anonymized(made, f"{tmp_path}/{out}", secret)
        return sorted((r.Field, r.Author, r.From, r.To) for r in log.collect())

    for secret, out in ((b"one", "a"), (b"x" * 100, "b")):
        name = lambda text: "person-" + hmac.new(secret, text.encode(), "sha256").hexdigest()
        assert run(secret, out) == [("Assignee", name("Zoë"), None, name("rita")), ("Labels", name("Zoë"), "rita", "x")]
        read = lambda dataset: spark.read.parquet(f"{tmp_path}/{out}/{dataset}").first()
        assert (read("bug-fix").Reporter, read("bug-fix").Assignee, read("comment-log").Author) == (name("rita"), None, name("Zoë"))
        assert (read("commit-log").Author, read("commit-log").Committer) == (name("rita"), name("Zoë"))


def test_a_busy_person_adds_no_row_for_each_pair_of_bug_and_commit(spark, monkeypatch):
    rows, stored = [], people.stored

    def counted(df):
        kept = stored(df)
        rows.append(kept.count())
        return kept

    monkeypatch.setattr(people, "stored", counted)
    bugs = [issue(f"AB-{i}", assignee="ann", summary="crash") for i in range(60)]
    commits = [commit(f"c{i:02}", "crash", author="ann", committer_ts=ts("2017-02-01")) for i in range(60)]
    found = people.missing_fix_links(study(spark, issues=bugs, commits=commits, lexicon=["crash"])).collect()
    assert {tuple(r)[1:] for r in found} == {(60, REPO, "c00", 1.0)} and len(found) == 60
    assert max(rows) <= 2 * 60

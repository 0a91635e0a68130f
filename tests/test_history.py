"""What merges bring in, against ancestor sets built commit by commit."""

import random

from fixlens.operators.history import brought_in

SCHEMA = "repo string, commit_hash string, parents array<string>"


def by_ancestor_sets(rows, chosen):
    parents = {(repo, c): [p for p in ps if p] for repo, c, ps in rows}
    reach = {}

    def ancestors(repo, c):
        stack, seen = [c], set()
        if (repo, c) not in reach:
            while stack:
                for p in parents.get((repo, stack.pop()), []):
                    if p not in seen:
                        seen.add(p)
                        stack.append(p)
            reach[repo, c] = seen
        return reach[repo, c]

    return {
        (repo, m, c) for (repo, m), ps in parents.items() if len(ps) > 1
        for c in ancestors(repo, m) - ancestors(repo, ps[0]) - {ps[0], m} if (repo, c) in chosen
    }


def found(spark, rows, chosen):
    parents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = [tuple(r) for r in brought_in(parents, spark.createDataFrame(sorted(chosen), "repo string, commit_hash string")).collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_small_histories(spark):
    rows = [
        # Two lines merge each other (criss-cross), then meet again.
        ("a", "1", []), ("a", "2", ["1"]), ("a", "3", ["1"]), ("a", "4", ["2", "3"]), ("a", "5", ["3", "2"]), ("a", "6", ["4"]), ("a", "7", ["5"]), ("a", "8", ["6", "7"]),
        # Three parents, one of them unknown, null and repeated parents, an unconnected history, a repeated row.
        ("b", "1", []), ("b", "2", ["1"]), ("b", "3", ["1"]), ("b", "4", ["gone"]), ("b", "5", ["2", None, "3", "4"]), ("b", "5", ["2", None, "3", "4"]),
        ("b", "6", ["5", "5"]), ("b", "9", [None]), ("b", "10", ["6", "9"]), ("b", "11", [None, "10"]),
    ]
    chosen = {(repo, c) for repo, c, _ in rows} | {("b", "gone"), ("b", "nowhere")}
    got = found(spark, rows, chosen)
    assert {("a", "8", "7"), ("a", "8", "5"), ("a", "4", "3"), ("a", "5", "2"), ("b", "5", "gone"), ("b", "10", "9")} <= got
    assert got == by_ancestor_sets(rows, chosen)


def test_random_histories(spark):
    rng = random.Random(3)
    rows = []
    for repo in "pqrs":
        tips, made = ["c0"], ["c0"]
        rows.append((repo, "c0", []))
        for i in range(1, 90):
            first = rng.choice(tips if rng.random() < 0.85 else made)
            others = rng.sample(tips, min(len(tips), rng.choice([1, 1, 2]))) if rng.random() < 0.35 else []
            rows.append((repo, f"c{i}", [first, *(o for o in others if o != first)]))
            tips = [t for t in tips if t != first or rng.random() < 0.3][-5:] + [f"c{i}"]
            made.append(f"c{i}")
    chosen = {(repo, c) for repo, c, _ in rows if rng.random() < 0.4}
    assert found(spark, rows, chosen) == by_ancestor_sets(rows, chosen)


def test_no_history(spark):
    assert found(spark, [], set()) == set()
    assert found(spark, [("a", "1", [])], {("a", "1")}) == set()

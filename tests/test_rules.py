"""Rules of the bug-fix study on small hand-made inputs.

Expected values follow the rules the datasets are defined by: which files are
source or test code, which keys are valid, how keys are found in messages,
how texts become word digests, and the defaults of bugs without commits.
"""

from pyspark.sql import functions as F

from builders import commit, file_change, frame, issue, project, study, ts, words
from fixlens import schemas
from fixlens.functions import files as ff
from fixlens.functions import keys, lists
from fixlens.functions.text import strip_code_blocks
from fixlens.operators import words as w


def _one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def _map(spark, values, expr):
    rows = _one_col(spark, values).select("v", expr.alias("out")).collect()
    return {r.v: r.out for r in rows}


# ------------------------------------------------------------ files


def test_source_suffixes_are_case_sensitive_and_fused(spark):
    got = _map(spark, ["lock.py", "ring.c", "Quill.java", "Makefile", "notes.md", "a.cpp", "a.rb", "A.JAVA",
                       "a.cpp.rb", "a.hpp", None], ff.is_source(F.col("v")))
    assert [k for k, v in got.items() if v] == ["lock.py", "ring.c", "Quill.java", "a.cpp.rb", "a.hpp"]
    assert got[None] is False


def test_test_paths_are_substring_clues(spark):
    got = _map(spark, ["quill/test/lock.py", "test/ring.c", "quill/lock.py", "latest/a.py", "test_a.py",
                       "src/FooTest.java", "Test/a.py", None], ff.is_test(F.col("v")))
    assert [k for k, v in got.items() if v] == ["quill/test/lock.py", "test/ring.c", "latest/a.py"]


def test_file_class(spark):
    df = spark.createDataFrame([("latest/a.py",), ("test_a.py",), ("src/test/a.xml",)], "p string")
    name = F.substring_index("p", "/", -1)
    rows = df.select("p", ff.file_class(ff.is_source(name), ff.is_test(F.col("p"))).alias("c")).collect()
    assert {r.p: r.c for r in rows} == {"latest/a.py": "Test", "test_a.py": "Src", "src/test/a.xml": "NonSrc"}


def test_change_buckets(spark):
    got = _map(spark, ["ADD", "DELETE", "MODIFY", "RENAME", "COPY", "UNKNOWN", None], ff.change_bucket(F.col("v")))
    assert got == {"ADD": "Add", "DELETE": "Del", "MODIFY": "Mod", "RENAME": "Mod", "COPY": "Mod",
                   "UNKNOWN": "Mod", None: "Mod"}


# ------------------------------------------------------------- keys


def test_valid_keys_only_start_like_a_key(spark):
    good = ["QUILL-7", "R2D-40", "99-1", "AB-1x"]
    bad = ["12-abc", "quill7", "QUILL_7", "A-1", "ab-1", "MY_PROJ-1", " AB-1", None]
    got = _map(spark, good + bad, keys.is_valid_key(F.col("v")))
    assert all(got[k] for k in good) and not any(got[k] for k in bad)


def test_key_mentions_in_order_without_word_boundary(spark):
    msg = "QUILL-31: KEEP THE LOCK (#88), AS IN 2017; UNDOES QUILL-4 AND LOOM-250."
    got = _map(spark, [msg, "xab-1 utf-8 2020-10", None], keys.key_mentions(F.col("v")))
    assert got[msg] == ["QUILL-31", "QUILL-4", "LOOM-250"]
    assert got["xab-1 utf-8 2020-10"] == ["XAB-1", "UTF-8", "2020-10"]
    assert got[None] is None


def test_key_normalize_strips_any_white_space(spark):
    got = _map(spark, [" ab-1\t\n", "AB-1"], keys.normalize_key(F.col("v")))
    assert got == {" ab-1\t\n": "AB-1", "AB-1": "AB-1"}


# ------------------------------------------------------------- text


def test_digest_of_the_pinned_sentence(spark):
    df = spark.createDataFrame(
        [(1, "home sweet home, sweet home alabama, there is no place like home"), (2, None), (3, ""), (4, "the 42")],
        "id int, text string",
    )
    stop = words(spark, ["there", "is", "no", "the"])
    lex = words(spark, ["home", "sweet", "alabama", "place", "like", "there"])
    got = {r.id: r.digest for r in w.top_words(df, ["id"], F.col("text"), stop, lex).collect()}
    assert got == {1: "home:4 sweet:2 alabama:1 place:1 like:1", 2: None, 3: "", 4: ""}


def test_digest_ties_go_to_first_seen_and_limit_holds(spark):
    text = " ".join(f"w{i:04d}" for i in reversed(range(1200)))
    df = spark.createDataFrame([(1, "zeta alpha zeta alpha beta"), (2, text)], "id int, text string")
    got = {r.id: r.digest for r in w.top_words(df, ["id"], F.col("text"), None, None).collect()}
    assert got[1] == "zeta:2 alpha:2 beta:1"
    assert len(got[2].split(" ")) == 1000 and got[2].startswith("w1199:1 w1198:1")


def test_code_blocks_are_removed_once_without_spaces(spark):
    got = _map(spark, ["a{code:java}x{code}b", "a {code} b", "A{CODE}x{code}B"], strip_code_blocks(F.col("v")))
    assert got == {"a{code:java}x{code}b": "ab", "a {code} b": "a {code} b", "A{CODE}x{code}B": "ab"}


def test_tokens_split_on_combining_marks_and_keep_superscripts(spark):
    df = spark.createDataFrame([(1, "école x² Straße v2 3_1 ＡＢ")], "id int, t string")
    toks = [r.token for r in w.tokenize(df, ["id"], F.col("t")).orderBy("pos").collect()]
    assert toks == ["e", "cole", "x²", "straße", "v2", "3_1", "ａｂ"]
    kept = [r.token for r in w.drop_numeric_tokens(
        spark.createDataFrame([(1, 0, "42"), (1, 1, "１２３"), (1, 2, "x²"), (1, 3, "²"), (1, 4, "v2")], "id int, pos int, token string")
    ).collect()]
    assert kept == ["x²", "²", "v2"]


# ------------------------------------------------------------- lists


def test_version_and_link_lists(spark):
    df = spark.createDataFrame(
        [(1, ["1.0", "3.0", None, "2.0"], [{"type": "Blocks", "inward_key": None, "outward_key": "AB-2"}]),
         (2, [], []), (3, None, None)],
        "id int, v array<string>, links array<struct<type:string,inward_key:string,outward_key:string>>",
    )
    rows = {r.id: r for r in df.select(
        "id", lists.reversed_space_joined(F.col("v")).alias("rv"),
        lists.inward_links(F.col("links")).alias("inw"), lists.outward_links(F.col("links")).alias("outw"),
    ).collect()}
    assert rows[1].rv == "2.0 3.0 1.0" and rows[1].inw == "" and rows[1].outw == "Blocks:AB-2"
    assert rows[2].rv is None and rows[2].inw is None and rows[2].outw is None
    assert rows[3].rv is None and rows[3].inw is None


def test_field_names(spark):
    got = _map(spark, ["Fix Version", "fix VERSION", "summary", "", None], lists.field_name(F.col("v")))
    assert got == {"Fix Version": "Fix version", "fix VERSION": "Fix version", "summary": "Summary", "": "", None: None}


# ------------------------------------------------------------- study


def test_bug_without_commits_gets_the_default_summary(spark):
    st = study(spark, issues=[issue("AB-1")])
    row = st.commit_summary.collect()[0]
    assert tuple(row) == ("AB-1", 0, "", 0, 0, 0, None, None, None, None) + (0,) * 15
    assert st.unlinked_bug_fill.collect()[0] == row


def test_snapshot_defaults_for_a_sparse_record(spark):
    st = study(spark, issues=[issue("AB-1", summary=None, reporter=None)])
    row = st.issue_snapshot.collect()[0].asDict()
    assert row["Key"] == "AB-1" and row["Priority"] == "Major" and row["Status"] == "Resolved"
    for c in ("NoComments", "NoWatchers", "NoAttachments", "NoAttachedPatches"):
        assert row[c] == 0
    for c in ("Components", "SummaryTopWords", "CommentsTopWords", "FirstCommentDate", "InwardIssueLinks",
              "AffectsVersions", "LastUpdateDate", "Reporter"):
        assert row[c] is None


def test_key_links_only_whole_keys(spark):
    st = study(spark, issues=[issue("AB-1"), issue("AB-2")], commits=[commit("c1", "ab-1 again AB-1, see AB-23")])
    links = [(r.Key, r.commit_hash) for r in st.links.collect()]
    assert links == [("AB-1", "c1")]


def test_period_end_is_the_start_of_the_day(spark):
    st = study(spark, issues=[issue("AB-1", resolved=ts("2020-01-31 00:00")), issue("AB-2", resolved=ts("2020-01-31 09:00")),
                              issue("AB-3", created=ts("2015-12-31"))], to="2020-01-31")
    assert sorted(r.Key for r in st.bugs.collect()) == ["AB-1"]


def test_latest_export_decides_and_bugs_are_selected_case_insensitively(spark):
    st = study(spark, issues=[
        issue("AB-1", status="Open", resolution=None, exported_at=ts("2021-06-02")),
        issue("AB-1", exported_at=ts("2021-06-01")),
        issue("AB-2", issue_type=" bug ", status="CLOSED", resolution="fixed"),
        issue("AB-3", issue_type="Improvement"),
        issue("Q-12"), issue("ZZ-1"),
    ])
    assert sorted(r.Key for r in st.bugs.collect()) == ["AB-2"]


def test_commit_dates_follow_local_clock_text(spark):
    st = study(spark, issues=[issue("AB-1")], commits=[
        commit("c1", "AB-1 one", author_iso="2020-01-02T03:00:00+09:00", author_ts=ts("2020-01-01 18:00")),
        commit("c2", "AB-1 two", author_iso="2020-01-01T20:00:00+00:00", author_ts=ts("2020-01-01 20:00")),
    ], to="2021-01-01")
    row = st.commit_summary.collect()[0]
    assert row.AuthorsFirstCommitDate == ts("2020-01-01 20:00")
    assert row.AuthorsLastCommitDate == ts("2020-01-01 18:00")
    assert row.NoCommits == 2 and row.NoAuthors == 1


def test_rename_is_tested_on_old_path_and_named_by_new_name(spark):
    st = study(spark, issues=[issue("AB-1")], commits=[commit("c1", "AB-1 move")],
               files=[file_change("c1", 0, "RENAME", "src/test/A.java", "src/main/A.java", 3, 1)])
    row = st.commit_summary.collect()[0]
    assert row.TestModFiles == 1 and row.TestAddLines == 3 and row.SrcModFiles == 0
    log = st.commit_log.collect()[0]
    assert (log.FilePath, log.FileName, log.IsSrcFile, log.IsTestFile) == ("src/test/A.java", "A.java", 1, 1)


def test_merge_commit_without_files_counts_but_has_no_log_rows(spark):
    st = study(spark, issues=[issue("AB-1")], commits=[commit("m1", "Merge AB-1", is_merge=True)])
    row = st.commit_summary.collect()[0]
    assert (row.NoCommits, row.HasMergeCommit) == (1, 1)
    assert st.commit_log.count() == 0


def test_patches_are_a_case_sensitive_substring(spark):
    att = [{"filename": n, "created": ts(f"2017-01-0{i + 1}")}
           for i, n in enumerate(["a.patch", "dispatcher.log", "b.PATCH", "c.diff"])]
    st = study(spark, issues=[issue("AB-1", attachments=att)])
    row = st.issue_snapshot.collect()[0]
    assert (row.NoAttachments, row.NoAttachedPatches) == (4, 2)
    assert (row.FirstAttachedPatchDate, row.LastAttachedPatchDate) == (ts("2017-01-01"), ts("2017-01-02"))


def test_commit_outside_the_projects_repositories_does_not_link(spark):
    st = study(spark, issues=[issue("AB-1")], commits=[commit("c1", "AB-1 fix", repo="https://git.invalid/other.git")])
    assert st.links.count() == 0


def test_commit_in_two_repositories_of_a_project_counts_twice(spark):
    repos = "https://git.invalid/ab.git#https://git.invalid/ab-extra.git"
    st = study(spark, projects=[project(git_repository=repos)], issues=[issue("AB-1")], commits=[
        commit("c1", "AB-1 fix"), commit("c1", "AB-1 fix", repo="https://git.invalid/ab-extra.git"),
        commit("c1", "AB-1 fix"),
    ])
    assert st.commit_summary.collect()[0].NoCommits == 2


def test_change_log_digests_only_exact_summary_and_description(spark):
    items = [{"field": "Fix Version", "from_value": None, "to_value": "2.0"},
             {"field": "summary", "from_value": "The crash", "to_value": "crash crash"},
             {"field": "Summary", "from_value": "x", "to_value": "y"}]
    fetch = {"issue_id": 1, "issue_key": "AB-1", "fetched_at": ts("2021-06-01"),
             "histories": [{"author": None, "created": ts("2017-01-05"), "items": items}]}
    st = study(spark, issues=[issue("AB-1")], changelogs=[fetch])
    rows = [(r.Field, r.From, r.To, r.Author) for r in st.change_log.orderBy("item_pos").collect()]
    assert rows == [("Fix version", None, "2.0", None), ("Summary", "crash:1", "crash:2", None), ("Summary", "x", "y", None)]


def test_comment_log_keeps_null_authors_and_counts_match(spark):
    comments = [{"author": None, "created": ts("2017-01-03"), "body": "works now"},
                {"author": "rita", "created": ts("2017-01-02"), "body": None},
                {"author": "rita", "created": ts("2017-01-02"), "body": None}]
    st = study(spark, issues=[issue("AB-1", comments=comments)])
    rows = st.comment_log.orderBy("pos").collect()
    assert [(r.Author, r.Content) for r in rows] == [(None, "works:1 now:1"), ("rita", None), ("rita", None)]
    snap = st.issue_snapshot.collect()[0]
    assert snap.NoComments == 3 and snap.CommentsTopWords == "works:1 now:1"
    assert (snap.FirstCommentDate, snap.LastCommentDate) == (ts("2017-01-02"), ts("2017-01-03"))


def test_message_digest_joins_pieces_in_repository_then_history_order(spark):
    st = study(spark, issues=[issue("AB-1")], commits=[
        commit("c2", "AB-1 beta {code", commit_seq=2),
        commit("c1", "AB-1 alpha alpha", commit_seq=1),
        commit("c3", "gamma} hidden {code} delta AB-1", commit_seq=3),
    ])
    row = st.commit_summary.collect()[0]
    # joined text: 'ab-1 alpha alpha\nab-1 beta {code\ngamma} hidden {code} delta ab-1'
    assert row.CommitsMessagesTopWords == "ab:3 alpha:2 beta:1 delta:1"


def test_registry_text_reader(spark, tmp_path):
    from fixlens.sources.tables import project_scan_csv

    path = tmp_path / "projects.csv"
    path.write_text(
        "Name;Owner;Manager;Category;JiraName;JiraRepository;GitRepository;Released;Site\n"
        "Demo;Owner Org;Demo Committee;library;AB;https://tracker.invalid;https://git.invalid/ab.git#https://git.invalid/x.git;2015;\n"
    )
    row = project_scan_csv(spark, str(path)).collect()[0]
    assert row.jira_name == "AB" and row.released == 2015 and row.git_repository.count("#") == 1

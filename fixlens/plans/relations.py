"""What belongs together: files that change together, reports of the same bug, and people who rely on each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixlens.functions import files
from fixlens.functions.keys import is_valid_key
from fixlens.functions.text import strip_code_blocks
from fixlens.operators import issues, words
from fixlens.session import stored

#: Files of a commit that one task pairs with all others of the commit.
FILES_PER_TASK = 500

#: Ranks are off by no more than this, summed over all people.
RANK_ERROR = 1e-9
DAMPING = 0.85

#: Rounds of ranking between two stored results.
ROUNDS = 8


def co_changed_files(study) -> DataFrame:
    """Pairs of files of a repository that at least two commits of the period changed together.

    Only files with two commits can be in a pair, so the others go first. A commit of thousands of files has millions of
    pairs; its files are dealt into parts, and each part meets the whole commit in a task of its own.
    """
    commits = study.commits.select("repo", "commit_hash").distinct()
    changed = study.file_change_rows.select("repo", "commit_hash", files.file_path(F.col("old_path"), F.col("new_path")).alias("path"))
    changed = changed.where("path is not null").distinct()
    changed = stored(changed.join(commits, ["repo", "commit_hash"], "left_semi"))
    own = changed.groupBy("repo", "path").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    often = stored(changed.join(own, ["repo", "path"]))
    parts = often.groupBy("repo", "commit_hash").agg(F.ceil(F.count(F.lit(1)) / FILES_PER_TASK).cast("int").alias("parts")).join(
        study.linked_commits.withColumn("fix", F.lit(1)), ["repo", "commit_hash"], "left"
    )
    dealt = often.join(parts, ["repo", "commit_hash"])
    left = dealt.select("repo", "commit_hash", F.pmod(F.xxhash64("path"), F.col("parts")).cast("int").alias("part"), "fix", F.col("path").alias("path_a"), F.col("n").alias("n_a"))
    right = dealt.select("repo", "commit_hash", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("path").alias("path_b"), F.col("n").alias("n_b"))
    pairs = left.join(right, ["repo", "commit_hash", "part"]).where("path_a < path_b")
    return pairs.groupBy("repo", "path_a", "path_b").agg(
        F.count(F.lit(1)).alias("together"), F.count("fix").alias("fixes_together"), F.min(F.least("n_a", "n_b")).alias("fewest")
    ).where("together > 1").select("repo", "path_a", "path_b", "together", "fixes_together", (F.col("together") / F.col("fewest")).alias("confidence"))


def duplicate_report_match(records: DataFrame, stopwords: DataFrame, lexicon: DataFrame) -> DataFrame:
    """For each bug report the most similar earlier one of its project, if they share half of their words or more.

    Reports with the same words match the earliest of them, so only the first of each such group is compared with others. Two sets that share
    half of their words have a word in common among the rarer half of each. That, the sizes of the sets and the place of the word leave few
    pairs. These are compared where they meet and only matches leave the task, so what is shuffled grows with the reports, not with the pairs.
    """
    latest = issues.latest_issue_per_key(records, ["issue_key", "project", "issue_type", "created", "summary", "description", "exported_at"])
    bugs = latest.where(is_valid_key(F.col("issue_key")) & (F.lower(F.btrim("issue_type", F.lit(" \t\n\r\x0b\f"))) == "bug"))
    text = F.when(F.col("description").isNull(), F.col("summary")).otherwise(F.concat("summary", F.lit("\n"), "description"))
    report = F.struct("created", "issue_key")
    tokens = words.tokenize(bugs.withColumn("report", report), ["project", "report"], strip_code_blocks(text))
    tokens = stored(words.dictionary_tokens(tokens, stopwords, lexicon).select("project", "report", "token").distinct())
    order = tokens.groupBy("token").count().select("token", F.struct("count", F.xxhash64("token").alias("word")).alias("word"))
    sets = tokens.join(order, "token").groupBy("project", "report").agg(F.sort_array(F.collect_list("word")).alias("words"))
    sets = sets.select("project", "report", F.transform("words", lambda w: w["word"]).alias("words"))
    groups = stored(sets.groupBy("project", "words").agg(F.min("report").alias("first"), F.size("words").alias("n")))
    same = sets.join(groups, ["project", "words"]).where("report != first").select(
        F.col("report.issue_key").alias("issue_key"), F.col("first.issue_key").alias("match_key"), F.lit(1.0).alias("similarity")
    )

    rarer = groups.select("project", "first", "n", "words", F.posexplode(F.expr("slice(words, 1, n - cast(ceil(n / 2) as int) + 1)")).alias("at", "word"))
    left, right = (rarer.select("project", "word", *(F.col(c).alias(f"{c}_{side}") for c in ("first", "n", "at", "words"))) for side in "ab")
    left_over = F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b"))
    both, all_words = F.size(F.array_intersect("words_a", "words_b")), F.col("n_a") + F.col("n_b")
    compared = left.join(right, ["project", "word"]).where(
        (F.col("first_b") < F.col("first_a")) & (F.col("n_a") <= 2 * F.col("n_b")) & (F.col("n_b") <= 2 * F.col("n_a")) & (3 * left_over >= all_words) & (3 * both >= all_words)
    ).select("first_a", "first_b", (both / (all_words - both)).alias("similarity"))
    best = compared.groupBy("first_a").agg(F.max("similarity").alias("similarity"), F.min(F.struct(-F.col("similarity"), "first_b"))["first_b"].alias("match"))
    return same.unionByName(best.select(F.col("first_a.issue_key").alias("issue_key"), F.col("match.issue_key").alias("match_key"), "similarity"))


def rank_people(weights: DataFrame) -> DataFrame:
    """(``person``, ``rank``) from ``weights`` (``src``, ``dst``, ``w``): how much each is relied on, by people who are relied on themselves.

    A rank follows the links with DAMPING and starts anew from all people alike otherwise, and from people without links always. What starts
    anew is the same for all, so ranks are computed as if it were 1 for each and then scaled to add up to 1.
    """
    weights = weights.groupBy("src", "dst").agg(F.sum("w").alias("w"))
    shares = stored(weights.join(weights.groupBy("src").agg(F.sum("w").alias("total")), "src").select("src", "dst", (F.col("w") / F.col("total")).alias("share")))
    people = stored(shares.select(F.explode(F.array("src", "dst")).alias("person")).distinct())
    ranks, total, error = people.withColumn("rank", F.lit(1.0)), 1.0, 1.0
    shrinks = DAMPING ** ROUNDS
    while total and error > RANK_ERROR * total:
        new = ranks
        for _ in range(ROUNDS):
            passed = new.join(shares, F.col("person") == F.col("src")).groupBy(F.col("dst").alias("person")).agg(F.sum(F.col("rank") * F.col("share")).alias("passed"))
            new = people.join(passed, "person", "left").select("person", (1 + DAMPING * F.coalesce("passed", F.lit(0.0))).alias("rank"))
        both = stored(new.join(ranks.withColumnRenamed("rank", "before"), "person"))
        total, change = both.agg(F.sum("rank"), F.sum(F.abs(F.col("rank") - F.col("before")))).first()
        ranks, error = both.select("person", "rank"), (change or 0) * shrinks / (1 - shrinks)
    return ranks.select("person", (F.col("rank") / F.lit(total or 1.0)).alias("rank"))


def expert_rank(study) -> DataFrame:
    """The people whose comments the reporters of fixed bugs rely on, and on how many bugs of others they commented."""
    comments = study.bug_records.select("issue_key", F.col("reporter").alias("src"), F.explode("comments.author").alias("dst")).where("src != dst")
    counted = stored(comments.groupBy("src", "dst", "issue_key").agg(F.count(F.lit(1)).alias("w")))
    helped = counted.groupBy(F.col("dst").alias("person")).agg(F.count_distinct("issue_key").alias("helped_bugs"))
    return rank_people(counted).join(helped, "person", "left").select("person", F.coalesce("helped_bugs", F.lit(0)).alias("helped_bugs"), "rank")

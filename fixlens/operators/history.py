"""Which commits a merge brings in, for the graph of a version-control history.

Storing the ancestors of every commit would take the square of a history's length. But a commit has all ancestors of its first
parent, so along first parents the set only grows: a commit enters a line of development once and stays. It is enough
to know where it enters.

Following first parents gives a forest. It is cut into lines: each commit is continued by the child with most generations
after it, and other children begin lines of their own. So from any commit, few lines lead to the root. A commit's place is its line
and depth; ``path`` lists the places where its line, the line that this one left, and so on, were at that time.

A merge can only bring in what entered the merged lines after they and the merge's own line parted, or since the last merge between them.
That is a range of depths on each line, so finding what enters is a join on lines.

Distances double from round to round, so the rounds grow with the logarithm of the history's length.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixlens.session import stored


def _numbered(parents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Commits (``id``, ``repo``, ``commit_hash``), parents without a row included, and edges (``child``, ``place``, ``parent``)."""
    rows = parents.dropDuplicates(["repo", "commit_hash"]).select(
        "repo", "commit_hash", F.filter("parents", lambda p: p.isNotNull() & (p != F.col("commit_hash"))).alias("parents")
    )
    named = rows.select("repo", F.explode(F.array_append("parents", F.col("commit_hash"))).alias("commit_hash")).distinct()
    nodes = stored(named.withColumn("id", F.monotonically_increasing_id()))
    edges = rows.select("repo", "commit_hash", F.posexplode("parents").alias("place", "parent_hash"))
    edges = edges.join(nodes.withColumnRenamed("id", "child"), ["repo", "commit_hash"])
    edges = edges.join(nodes.select("repo", F.col("commit_hash").alias("parent_hash"), F.col("id").alias("parent")), ["repo", "parent_hash"])
    return nodes, stored(edges.select("child", "place", "parent"))


def _generations(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Each commit's ``first`` parent, its ``depth`` below the root and the number of generations after it (``height``)."""
    first = edges.where("place = 0").select(F.col("child").alias("id"), F.col("parent").alias("first"))
    zero = F.lit(0).cast("long")
    state = nodes.select("id").join(first, "id", "left").select(
        "id", "first", F.col("first").alias("up"), F.col("first").isNotNull().cast("long").alias("depth"), zero.alias("height")
    )
    distance = 1
    while not (climbing := state.where("up is not null")).isEmpty():
        below = climbing.groupBy(F.col("up").alias("id")).agg((F.max("height") + distance).alias("after"))
        above = state.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("before"))
        state = stored(state.join(below, "id", "left").join(above, "up", "left").select(
            "id", "first", F.col("next").alias("up"), (F.col("depth") + F.coalesce("before", zero)).alias("depth"),
            F.greatest("height", F.coalesce("after", zero)).alias("height"),
        ))
        distance *= 2
    return state.drop("up")


def _lines(generations: DataFrame) -> DataFrame:
    """Each commit's ``line``, named by its first commit, and ``depth``; with ``first`` as it was."""
    heir = generations.where("first is not null").groupBy("first").agg(F.max(F.struct("height", "id"))["id"].alias("heir"))
    state = stored(generations.join(heir, "first", "left").select(
        "id", "first", "depth", F.when(F.col("heir") == F.col("id"), F.col("first")).otherwise(F.col("id")).alias("line")
    ))
    while True:
        above = state.select(F.col("id").alias("line"), F.col("line").alias("next"))
        further = stored(state.join(above, "line").select("id", "first", "depth", F.col("next").alias("line"), (F.col("next") != F.col("line")).alias("moved")))
        state = further.drop("moved")
        if further.where("moved").isEmpty():
            return state


def _paths(points: DataFrame, lines: DataFrame) -> DataFrame:
    """(``id``, ``line``, ``depth``) of each of ``points`` (``id``), and of the places where its line and those before it parted."""
    place = lines.select(F.col("id").alias("first"), F.col("line").alias("from_line"), F.col("depth").alias("from_depth"))
    origins = stored(lines.where("id = line and first is not null").join(place, "first").select("line", "from_line", "from_depth"))
    step = stored(points.join(lines.select("id", "line", "depth"), "id"))
    found = step
    while not (step := stored(step.join(origins, "line").select("id", F.col("from_line").alias("line"), F.col("from_depth").alias("depth")))).isEmpty():
        found = found.unionByName(step)
    return found


def _ranges(merged: DataFrame, paths: DataFrame, lines: DataFrame) -> DataFrame:
    """For each merge the range of depths (``low``, ``high``] on each line from which commits can enter at it."""
    own = paths.select(F.col("id").alias("own"), "line", F.col("depth").alias("low"))
    other = paths.select(F.col("id").alias("other"), "line", F.col("depth").alias("high"))
    reached = merged.join(other, "other").join(own, ["own", "line"], "left").groupBy("merge", "line").agg(
        F.max("high").alias("high"), F.coalesce(F.max("low"), F.lit(-1)).alias("low")
    ).where("high > low")
    at = lines.select(F.col("id").alias("merge"), F.col("line").alias("to_line"), F.col("depth").alias("to_depth"))
    before = Window.partitionBy("to_line", "line").orderBy("to_depth").rowsBetween(Window.unboundedPreceding, -1)
    return reached.join(at, "merge").withColumn("low", F.greatest("low", F.max("high").over(before))).where("high > low")


def brought_in(parents: DataFrame, chosen: DataFrame) -> DataFrame:
    """Which of the ``chosen`` commits each merge brings in: ``repo``, ``merge_hash``, ``commit_hash``.

    ``parents`` has ``repo``, ``commit_hash`` and the array ``parents``; ``chosen`` has ``repo`` and ``commit_hash``. A merge has two or
    more parents. It brings in those of its ancestors that its first parent neither is nor has among its own. Null parents are
    skipped, repeated rows count once, and a parent without a row has no ancestors.
    """
    nodes, edges = _numbered(parents)
    lines = _lines(_generations(nodes, edges))
    firsts = edges.where("place = 0").select("child", F.col("parent").alias("own"))
    merged = stored(edges.where("place > 0").join(firsts, "child").select(F.col("child").alias("merge"), "own", F.col("parent").alias("other")))
    paths = stored(_paths(merged.select(F.explode(F.array("own", "other")).alias("id")).distinct(), lines))
    ranges = stored(_ranges(merged, paths, lines))
    # Where a merge's first parent stands; what had entered there by then doesn't enter again.
    until = stored(merged.select(F.col("merge").alias("at"), "own").distinct().join(paths.withColumnRenamed("id", "own"), "own").select("at", "line", F.col("depth").alias("until")))

    def not_had(met: DataFrame, entered: DataFrame) -> DataFrame:
        places = entered.select("commit", "line", F.col("depth").alias("from"))
        had = met.select("commit", "at").join(until, "at").join(places, ["commit", "line"]).where("from <= until")
        return met.join(had.select("commit", "at").distinct(), ["commit", "at"], "left_anti").select(met.columns)

    wanted = nodes.join(chosen.select("repo", "commit_hash").distinct(), ["repo", "commit_hash"], "left_semi").select("id")
    new = entered = stored(wanted.join(lines, "id").select(F.col("id").alias("commit"), F.col("id").alias("at"), "line", "depth"))
    while not new.isEmpty():
        inside = (F.col("depth") > F.col("low")) & (F.col("depth") <= F.col("high"))
        met = new.join(ranges, "line").where(inside).select("commit", F.col("merge").alias("at"), F.col("to_line").alias("line"), F.col("to_depth").alias("depth"))
        new = stored(not_had(met.distinct().join(entered, ["commit", "at"], "left_anti").select(met.columns), entered))
        entered = stored(entered.unionByName(new))

    # A commit may have reached a first parent after it was found at the merge.
    merges = not_had(entered.where("at != commit"), entered)
    names = nodes.select(F.col("id").alias("commit"), "repo", "commit_hash")
    merge_names = nodes.select(F.col("id").alias("at"), F.col("commit_hash").alias("merge_hash"))
    return merges.join(names, "commit").join(merge_names, "at").select("repo", "merge_hash", "commit_hash")

"""How long bugs live: the backlog at each month's end, and the share of bugs still unfixed at each age."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixlens.functions.common import strip_ws
from fixlens.operators.issues import fixed_bug_condition, latest_issue_per_key, project_filter, valid_key_filter

DAY = 86_400_000_000  # in microseconds


def _current_bugs(issues: DataFrame, projects: DataFrame, columns: list[str]) -> DataFrame:
    """Current records of registered projects' bugs, fixed or not."""
    latest = latest_issue_per_key(issues, ["issue_key", "project", "issue_type", "status", "created", *columns])
    return project_filter(valid_key_filter(latest), projects).where(F.lower(strip_ws(F.col("issue_type"))) == "bug")


def fix_time_survival(issues: DataFrame, projects: DataFrame) -> DataFrame:
    """Per project and age in days at which bugs were fixed: the share of bugs that are still unfixed beyond it.

    A Kaplan-Meier estimate: open bugs, and those closed without a fix, count as at risk for as long as they were
    watched. Bugs are counted per age first, so a project passes through its window as one row a day.
    """
    bugs = _current_bugs(issues, projects, ["resolution", "resolved", "exported_at"])
    closed = F.lower(strip_ws(F.col("status"))).isin("resolved", "closed")
    end = F.when(closed, F.col("resolved")).otherwise(F.col("exported_at"))
    age = F.floor((F.unix_micros(end) - F.unix_micros("created")) / DAY)
    counts = bugs.where(end >= F.col("created")).groupBy("project", age.alias("age_days")).agg(
        F.count(F.lit(1)).alias("bugs"), F.count_if(fixed_bug_condition()).alias("fixed")
    )
    by_age = Window.partitionBy("project").orderBy("age_days")
    older = by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = counts.withColumn("at_risk", F.sum("bugs").over(older)).where("fixed > 0")
    share = F.product(1 - F.col("fixed") / F.col("at_risk")).over(by_age.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return at_risk.select("project", "age_days", "at_risk", "fixed", share.alias("unfixed_share"))


def _month(time: Column) -> Column:
    """First day of the month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(time) / DAY).cast("int")), "month")


def backlog_by_month(
    issues: DataFrame, projects: DataFrame, history: DataFrame, first: str = "2016-01-01", last: str = "2020-12-01"
) -> DataFrame:
    """Per project, month and status: the bugs that stood in it at the month's end, and their mean age.

    ``history`` has a row for each changed item. A status change takes its bug out of one status and puts it into another. These steps are
    summed per month, then over time, so no bug is repeated for the months that it stays.
    """
    bugs = _current_bugs(issues, projects, ["issue_id"]).select("issue_key", "issue_id", "project", "status", F.col("created").alias("reported"))
    changes = history.where((F.lower("field") == "status") & F.col("created").isNotNull()).select(
        "issue_id", "created", "history_pos", "item_pos", "from_value", "to_value"
    )
    in_order = Window.partitionBy("issue_key").orderBy("created", "history_pos", "item_pos")
    moves = bugs.join(changes, "issue_id", "left").select(
        "*", F.row_number().over(in_order).alias("n"), F.lag("to_value").over(in_order).alias("before")
    )
    changed = F.col("created").isNotNull()
    step = lambda time, status, sign: F.struct(_month(time).alias("month"), status.alias("status"), F.lit(sign).alias("sign"))
    before = F.when(F.col("n") == 1, F.col("from_value")).otherwise(F.col("before"))
    at = F.greatest("created", "reported")
    steps = F.concat(
        F.when(F.col("n") == 1, F.array(step(F.col("reported"), F.when(changed, F.col("from_value")).otherwise(F.col("status")), 1))).otherwise(F.array()),
        F.when(changed, F.array(step(at, before, -1), step(at, F.col("to_value"), 1))).otherwise(F.array()),
    )
    steps = moves.select("project", F.unix_micros("reported").cast("decimal(20,0)").alias("reported"), F.explode(steps).alias("s")).select(
        "project", F.greatest("s.month", F.lit(first).cast("date")).alias("month"), "s.status", F.col("s.sign").cast("long").alias("bugs"),
        (F.col("s.sign") * F.col("reported")).alias("reported"),
    ).where(F.col("month") <= F.lit(last).cast("date"))
    sums = [F.sum("bugs").alias("bugs"), F.sum("reported").cast("decimal(38,0)").alias("reported")]
    monthly = steps.groupBy("project", "status", "month").agg(*sums)
    months = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month")))
    grid = monthly.select("project", "status").distinct().select(
        "project", "status", months.alias("month"), F.lit(0).cast("long").alias("bugs"), F.lit(0).cast("decimal(38,0)").alias("reported")
    )
    so_far = Window.partitionBy("project", "status").orderBy("month")
    held = monthly.unionByName(grid).groupBy("project", "status", "month").agg(*sums).select(
        "project", "month", "status", F.sum("bugs").over(so_far).alias("bugs"), F.sum("reported").over(so_far).alias("reported")
    ).where("bugs > 0")
    end = F.datediff(F.add_months("month", 1), F.lit("1970-01-01").cast("date")).cast("double")
    mean = end - (F.col("reported") / F.col("bugs")).cast("double") / DAY
    return held.select("project", "month", "status", "bugs", mean.alias("mean_age_days"))

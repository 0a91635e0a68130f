"""Forecast the hours that a bug will take from its report, learnt from the hours logged on bugs resolved before.

Hours vary by factors, so the learner works on their logarithms: a ridge regression on what the report says when it is made.
Fitting is a distributed Spark ML job; only the coefficients reach the driver.
"""

from datetime import datetime, timezone

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixlens.functions.common import ts_lit

#: Bugs resolved before this instant teach; those created from it on are forecast.
FORECAST_FROM = datetime(2019, 1, 1, tzinfo=timezone.utc)
FACT_BUCKETS = 1 << 10
SIZES = ["summary_size", "description_size", "n_components", "n_versions"]


def logged_hours(worklogs: DataFrame) -> DataFrame:
    """Hours per issue. Repeated entries count once; entries without a time or with a negative one are skipped."""
    entries = worklogs.where("seconds_spent >= 0").dropDuplicates(["worklog_id"])
    return entries.groupBy(F.col("issue_key").alias("Key")).agg((F.sum("seconds_spent") / 3600).alias("actual_hours"))


def report_facts(bugs: DataFrame) -> DataFrame:
    """What a bug's report says: its priority, components and their number, versions, and the sizes of its texts."""
    size = lambda text: F.log1p(F.coalesce(F.char_length(text), F.lit(0)).cast("double"))
    count = lambda items: F.coalesce(F.size(items), F.lit(0)).cast("double")
    named = lambda kind, items: F.transform(F.coalesce(items, F.array().cast("array<string>")), lambda i: F.concat(F.lit(kind), F.coalesce(i, F.lit(""))))
    return bugs.select(
        F.col("issue_key").alias("Key"), "created", "resolved", size("summary").alias("summary_size"), size("description").alias("description_size"),
        count("components").alias("n_components"), count("affects_versions").alias("n_versions"),
        F.concat(named("priority ", F.array("priority")), named("component ", F.col("components"))).alias("facts"),
    )


def work_hours_forecast(study, worklogs: DataFrame, since: datetime = FORECAST_FROM) -> DataFrame:
    """``Key``, ``actual_hours`` (null if none are logged) and ``forecast_hours`` of the bugs created from ``since`` on.

    Only bugs created and resolved before ``since`` are learnt from, so no forecast knows of later work. Without any, forecasts are 0.
    """
    reports = report_facts(study.bug_records).join(logged_hours(worklogs), "Key", "left")
    new, old = F.col("created") >= ts_lit(since), F.col("resolved") < ts_lit(since)
    known = reports.where(~new & old & F.col("actual_hours").isNotNull()).withColumn("label", F.log1p("actual_hours"))
    asked = reports.where(new)
    if known.isEmpty():
        return asked.select("Key", "actual_hours", F.lit(0.0).alias("forecast_hours"))
    learner = Pipeline(stages=[
        HashingTF(inputCol="facts", outputCol="fact_vector", numFeatures=FACT_BUCKETS, binary=True),
        VectorAssembler(inputCols=[*SIZES, "fact_vector"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.05, elasticNetParam=0.0),
    ])
    forecast = learner.fit(known).transform(asked)
    return forecast.select("Key", "actual_hours", F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("forecast_hours"))

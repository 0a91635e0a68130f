"""A model of bug-fix effort: predict days to resolve from tracker facts and
text digests, with Spark ML.

Features are known when a bug is reported or discussed: its priority, the
logarithms of its counts of comments, watchers, attachments, patches,
components and versions, and the words of its summary, description and
comment digests, hashed into a fixed number of buckets. The learner is a
ridge-regularised linear regression whose strength is chosen on a
validation share of the training bugs, so that it falls back towards the
mean when the features carry little signal instead of fitting noise.

Bugs are split into training and held-out sets by a hash of their key, so
the split is stable across runs and data layouts. Fitting is a distributed
Spark ML job; only the coefficients reach the driver.
"""

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import HashingTF, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixlens.functions.common import days_between

COUNT_FEATURES = ["NoComments", "NoWatchers", "NoAttachments", "NoAttachedPatches"]
LIST_FEATURES = {"Components": "n_components", "AffectsVersions": "n_affects", "FixVersions": "n_fix"}
DIGESTS = ["SummaryTopWords", "DescriptionTopWords", "CommentsTopWords"]
HASH_BUCKETS = 1 << 12


def _items(c: str):
    """Number of space-separated entries of a list column rendered as text (0 when null)."""
    return F.coalesce(F.size(F.filter(F.split(F.col(c), " "), lambda w: w != "")), F.lit(0))


def _digest_words():
    """The words of the three digests ('word:count' pairs), each word once per digest."""
    parts = [
        F.transform(
            F.filter(F.split(F.coalesce(F.col(c), F.lit("")), " "), lambda w: w != ""),
            lambda w: F.concat(F.lit(f"{i}:"), F.substring_index(w, ":", 1)),
        )
        for i, c in enumerate(DIGESTS)
    ]
    return F.concat(*parts)


def effort_features(dataset: DataFrame) -> DataFrame:
    """Per bug: the label (days to resolve), raw features and a stable train/held-out split."""
    return dataset.select(
        "Key",
        days_between(F.col("ResolutionDate"), F.col("CreationDate")).alias("label"),
        F.coalesce("Priority", F.lit("None")).alias("priority"),
        *[F.log1p(F.col(c).cast("double")).alias(c) for c in COUNT_FEATURES],
        *[F.log1p(_items(c).cast("double")).alias(name) for c, name in LIST_FEATURES.items()],
        _digest_words().alias("words"),
        F.when(F.pmod(F.xxhash64("Key"), F.lit(5)) == 0, F.lit("held_out")).otherwise(F.lit("train")).alias("split"),
    )


REGULARISATION = [0.1, 1.0, 10.0, 100.0, 1000.0]


def effort_learner(reg: float = 1.0) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="priority", outputCol="priority_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["priority_ix"], outputCols=["priority_vec"], handleInvalid="keep"),
        HashingTF(inputCol="words", outputCol="word_vec", numFeatures=HASH_BUCKETS, binary=True),
        VectorAssembler(
            inputCols=["priority_vec", *COUNT_FEATURES, *LIST_FEATURES.values(), "word_vec"], outputCol="features"
        ),
        LinearRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0, maxIter=50),
    ])


def fix_effort_predictions(study) -> DataFrame:
    """Fit on the training bugs; return every bug's label, prediction and split."""
    features = effort_features(study.bug_fix_dataset).where(F.col("label").isNotNull())
    pipeline = effort_learner()
    ridge = pipeline.getStages()[-1]
    search = TrainValidationSplit(
        estimator=pipeline,
        estimatorParamMaps=ParamGridBuilder().addGrid(ridge.regParam, REGULARISATION).build(),
        evaluator=RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse"),
        trainRatio=0.75,
        seed=11,
    )
    model = search.fit(features.where(F.col("split") == "train")).bestModel
    return model.transform(features).select("Key", "split", "label", "prediction")


def held_out_error(predictions: DataFrame) -> float:
    """Root mean squared error of the held-out predictions."""
    held = predictions.where(F.col("split") == "held_out")
    return RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse").evaluate(held)


def baseline_error(predictions: DataFrame) -> float:
    """Held-out root mean squared error of always predicting the training mean."""
    mean = predictions.where(F.col("split") == "train").agg(F.avg("label")).first()[0]
    held = predictions.where(F.col("split") == "held_out")
    return held.agg(F.sqrt(F.avg((F.col("label") - F.lit(mean)) ** 2))).first()[0]

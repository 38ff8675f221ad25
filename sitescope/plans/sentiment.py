"""Sentiment model queries: training, scoring, evaluation and per-business roll-ups.

The fitted model is kept below the shared checkpoint folder, keyed by the review
input and the split seed, so the queries that need it train it once and load it
afterwards.
"""

from __future__ import annotations

import hashlib
import inspect
from itertools import count

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescope.operators import reviews as rv
from sitescope.operators import sentiment as sm
from sitescope.session import checkpoint_root, fresh_path
from sitescope.sources.models import load_model, save_model
from sitescope.sources.tables import read_table, table_path

_MODELS: dict[str, PipelineModel] = {}


def _reviews(spark, data_dir):
    return read_table(spark, data_dir, "reviews")


def _input_fingerprint(spark: SparkSession, data_dir: str, seed: int) -> str:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, "reviews"))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = sorted(f"{s.getPath()}|{s.getLen()}|{s.getModificationTime()}" for s in fs.listStatus(path))
    parameters = {name: p.default for name, p in inspect.signature(sm.fit_sentiment_model).parameters.items()}
    text = f"{files}|{sorted(parameters.items(), key=str)}|{seed}"
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def default_model_path(spark: SparkSession, data_dir: str, seed: int = rv.DEFAULT_SEED) -> str:
    """Where the models for these reviews, training parameters and seed are kept, numbered from 0.

    A save that was cut off leaves a folder that doesn't load; the next model goes beside it.
    """
    return f"{checkpoint_root(spark)}/sitescope/models/sentiment-{_input_fingerprint(spark, data_dir, seed)}"


def saved_model(spark: SparkSession, data_dir: str, seed: int = rv.DEFAULT_SEED) -> tuple[PipelineModel, str]:
    """The first complete model kept for these reviews and its path; trained and saved if there is none."""
    root, model = default_model_path(spark, data_dir, seed), None
    for number in count():
        path = f"{root}/{number}"
        if _exists(spark, path):
            try:
                return load_model(path), path
            except Exception:  # cut off, or still being written by another job
                continue
        model = model or train_model(spark, data_dir, seed)
        try:
            return model, save_model(model, path)
        except Exception:
            if not _exists(spark, path):
                raise


def _exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def labelled_split(spark: SparkSession, data_dir: str, seed: int = rv.DEFAULT_SEED) -> DataFrame:
    """Usable reviews (raw text, target) with their holdout side."""
    return rv.labelled_reviews(_reviews(spark, data_dir)).withColumn("split", rv.split_side(F.col("review_id"), seed))


def train_model(spark: SparkSession, data_dir: str, seed: int = rv.DEFAULT_SEED) -> PipelineModel:
    """Fit the sentiment model on the train half only."""
    train = labelled_split(spark, data_dir, seed).where(F.col("split") == "train").drop("split")
    return sm.fit_sentiment_model(train)


def trained_model(spark: SparkSession, data_dir: str, seed: int = rv.DEFAULT_SEED) -> PipelineModel:
    """The model for these reviews and seed: loaded when already saved, else trained and saved."""
    key = default_model_path(spark, data_dir, seed)
    if key not in _MODELS:
        _MODELS[key] = saved_model(spark, data_dir, seed)[0]
    return _MODELS[key]


def tune_model(spark: SparkSession, data_dir: str, seed: int = rv.DEFAULT_SEED, ngram_max=(1, 2, 3), reg_param=(0.001, 0.0001, 0.00001)) -> list[tuple]:
    """``(ngram_max, reg_param, validation_auc, best)`` for every setting; the test half is never read.

    The highest AUC is the best, of equal ones the one with the larger penalty and then the shorter n-grams.
    """
    train = labelled_split(spark, data_dir, seed).where(F.col("split") == "train").withColumn("held", rv.is_validation(F.col("review_id"), seed))
    found = sm.compare_settings(train.where("not held"), train.where("held"), list(ngram_max), list(reg_param))
    best = max(found, key=lambda row: (-1.0 if row[2] is None else row[2], row[1], -row[0]))
    return [(*row, row is best) for row in found]


def fit_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero weights of the fitted regression, with their n-grams, plus the intercept."""
    return sm.weights_frame(spark, trained_model(spark, data_dir))


def score_reviews(spark: SparkSession, data_dir: str, seed: int = rv.DEFAULT_SEED) -> DataFrame:
    """The held-out half scored: target, positive probability and predicted class."""
    model = trained_model(spark, data_dir, seed)
    test = labelled_split(spark, data_dir, seed).where(F.col("split") == "test")
    scored = sm.score(model, test, "review_id", "target")
    return scored.withColumn("prediction", (F.col("probability_positive") > 0.5).cast("int"))


def sentiment_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of held-out reviews whose predicted class equals the target."""
    scored = score_reviews(spark, data_dir)
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("prediction") == F.col("target")).cast("double")).alias("accuracy"),
    )


def sentiment_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact held-out ROC AUC of the positive probability, ties counted half."""
    scored = score_reviews(spark, data_dir)
    counts = scored.agg(
        F.count(F.when(F.col("target") == 1, True)).alias("positives"),
        F.count(F.when(F.col("target") == 0, True)).alias("negatives"),
    ).collect()[0]
    auc = None
    if counts["positives"] and counts["negatives"]:
        auc = sm.roc_auc(scored)
    return spark.createDataFrame(
        [(counts["positives"], counts["negatives"], auc)], "positives bigint, negatives bigint, roc_auc double"
    )


def score_all_reviews(spark: SparkSession, data_dir: str, model: PipelineModel) -> DataFrame:
    """Every distinct review scored from its raw text (NULL text as empty), with its business."""
    reviews = rv.distinct_reviews(_reviews(spark, data_dir), "business_id", "text")
    return sm.score(model, reviews, "review_id", "business_id")


def review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review: business and positive probability, from the saved model."""
    return score_all_reviews(spark, data_dir, trained_model(spark, data_dir))


def business_sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business: scored reviews, sum and mean positive probability."""
    return sm.business_rollup(review_scores(spark, data_dir))


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the model, save it again over itself, load it, and compare scores review by review."""
    model = trained_model(spark, data_dir)
    path = fresh_path(spark, "model-round-trip")
    save_model(model, path)
    save_model(model, path, overwrite=True)
    loaded = load_model(path)
    reviews = rv.distinct_reviews(_reviews(spark, data_dir), "text")
    before = sm.score(model, reviews, "review_id").withColumnRenamed("probability_positive", "before")
    after = sm.score(loaded, reviews, "review_id").withColumnRenamed("probability_positive", "after")
    return before.join(after, "review_id", "full_outer").withColumn(
        "equal", F.coalesce(F.col("before") == F.col("after"), F.lit(False))
    )

"""The 1- to 3-gram TF-IDF logistic sentiment model.

Stages, all stock Spark ML so the saved model scores batches and streams alike:
cleaning (an SQL statement), tokenizer, n-grams, term counts over a fixed vocabulary,
IDF, assembler and an L1-regularised logistic regression. The label is the target
itself (1 = positive), so element 1 of the probability vector is the probability of a
positive review whatever the class balance.

Only the train half reaches any fitted stage: the vocabulary, the IDF weights and the
regression all see the train half alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IDF, CountVectorizerModel, IDFModel, NGram, SQLTransformer, Tokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sitescope.functions.grams import TermTree, WordBatch
from sitescope.functions.text import CLEAN_SQL
from sitescope.operators.reviews import NGRAM_ORDERS
from sitescope.operators.vocabulary import MIN_DOC_FREQ, VOCABULARY_SIZE, approx_vocabulary, vocabulary

REG_PARAM = 0.0001
ELASTIC_NET = 1.0
MAX_ITER = 100
TOLERANCE = 1e-6
# Each optimizer step is one pass over the training rows and one aggregation of a
# gradient as long as the feature vector; partitions far below this size only add
# per-step scheduling and gradient traffic.
TRAIN_ROWS_PER_PARTITION = 100_000


def text_stages(orders=NGRAM_ORDERS) -> list:
    """Cleaning, tokenizing and n-gram stages; NULL text is treated as empty text."""
    return [
        SQLTransformer(statement=f"SELECT *, {CLEAN_SQL} AS clean_text FROM __THIS__"),
        Tokenizer(inputCol="clean_text", outputCol="words"),
        *[NGram(n=n, inputCol="words", outputCol=f"grams_{n}") for n in orders],
    ]


def _texts(train: DataFrame) -> DataFrame:
    """``review_id``, ``text`` and ``label``: all that the stages read. N-grams take many times the room, so they are never kept."""
    return train.select("review_id", "text", F.col("target").cast("double").alias("label")).persist(StorageLevel.MEMORY_AND_DISK)


def _fit_counters(texts: DataFrame, orders, vocabulary_size: int, vocabulary_error: float | None) -> list[CountVectorizerModel]:
    """Term counters over the most frequent n-grams of each order."""
    words = _transformed(texts, text_stages(())).select("review_id", F.lit(1).alias("n"), F.col("words").alias("grams"))
    if vocabulary_error is None:
        vocab = vocabulary(words, vocabulary_size, orders)
    else:
        vocab = approx_vocabulary(words, vocabulary_size, vocabulary_error, orders).withColumnRenamed("estimated_count", "occurrences")
    # The vocabulary is bounded by orders x vocabulary_size terms, so it may live on the driver.
    terms = {n: [] for n in orders}
    for row in vocab.orderBy("n", F.col("occurrences").desc(), "term").collect():
        terms[row["n"]].append(row["term"])
    return [CountVectorizerModel.from_vocabulary(terms[n], inputCol=f"grams_{n}", outputCol=f"tf_{n}") for n in orders]


def _counted(texts: DataFrame, counters: list[CountVectorizerModel]) -> DataFrame:
    """``label`` and what the ``counters`` give for each text, without building its n-grams: they are looked up among the terms."""
    names, sizes = [c.getOutputCol() for c in counters], [len(c.vocabulary) for c in counters]
    tree = TermTree({term: number for number, term in enumerate(term for c in counters for term in c.vocabulary)})
    first, total = np.cumsum([0, *sizes]), max(sum(sizes), 1)

    @F.arrow_udf(StructType([StructField(name, VectorUDT()) for name in names]))
    def counts(words: pa.Array) -> pa.Array:
        texts, terms = tree.found(WordBatch(words))
        found, times = np.unique(texts * total + terms, return_counts=True)
        texts, terms = np.divmod(found, total)
        vectors = []
        for k, size in enumerate(sizes):
            here = (terms >= first[k]) & (terms < first[k + 1])
            ends = pa.array(np.cumsum([0, *np.bincount(texts[here], minlength=len(words))]), pa.int32())
            vectors.append(pa.StructArray.from_arrays([
                pa.array(np.zeros(len(words), "int8")), pa.array(np.full(len(words), size, "int32")),  # type 0: a sparse vector
                pa.ListArray.from_arrays(ends, pa.array(terms[here] - first[k], pa.int32())),
                pa.ListArray.from_arrays(ends, pa.array(times[here], pa.float64())),
            ], ["type", "size", "indices", "values"]))
        return pa.StructArray.from_arrays(vectors, names)

    return _transformed(texts, text_stages(())).select("label", counts("words").alias("counts")).select("label", "counts.*")


def _transformed(df: DataFrame, stages: list) -> DataFrame:
    for stage in stages:
        df = stage.transform(df)
    return df


def _fit_regression(weighted: DataFrame, orders, reg_param: float, max_iter: int) -> list:
    """Assembler and regression over the weighted terms of ``orders``.

    The regression keeps its own copy of the rows, in blocks; a second one here would only take room from it.
    """
    assembler = VectorAssembler(inputCols=[f"tfidf_{n}" for n in orders], outputCol="features")
    features = _right_sized(assembler.transform(weighted).select("label", "features"))
    return [assembler, LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param,
        elasticNetParam=ELASTIC_NET, tol=TOLERANCE, standardization=True, fitIntercept=True,
        family="binomial",
    ).fit(features)]


def fit_sentiment_model(
    train: DataFrame,
    vocabulary_size: int = VOCABULARY_SIZE,
    orders=NGRAM_ORDERS,
    min_doc_freq: int = MIN_DOC_FREQ,
    reg_param: float = REG_PARAM,
    max_iter: int = MAX_ITER,
    vocabulary_error: float | None = None,
) -> PipelineModel:
    """Fit the model on ``train`` (columns review_id, text, target).

    With ``vocabulary_error`` the vocabulary is the approximate one (counts within that
    share of all grams), whose shuffle does not grow with the number of distinct grams;
    use it when the train half is too large to count every distinct n-gram exactly.
    """
    texts = _texts(train)
    try:
        counters = _fit_counters(texts, orders, vocabulary_size, vocabulary_error)
        counted = _counted(texts, counters).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            idfs = _fit_idfs(counted, orders, min_doc_freq)
            texts.unpersist()  # the counts are complete
            regression = _fit_regression(_transformed(counted, idfs), orders, reg_param, max_iter)
        finally:
            counted.unpersist()
    finally:
        texts.unpersist()
    return PipelineModel(text_stages(orders) + counters + idfs + regression)


def _fit_idfs(counted: DataFrame, orders, min_doc_freq: int) -> list:
    return [IDF(minDocFreq=min_doc_freq, inputCol=f"tf_{n}", outputCol=f"tfidf_{n}").fit(counted) for n in orders]


def compare_settings(fitting: DataFrame, validation: DataFrame, ngram_max: list[int], reg_param: list[float],
                     vocabulary_size: int = VOCABULARY_SIZE, min_doc_freq: int = MIN_DOC_FREQ, max_iter: int = MAX_ITER) -> list[tuple[int, float, float | None]]:
    """``(ngram_max, reg_param, AUC on validation)`` for every pair of settings, each fitted on ``fitting`` alone.

    Vocabulary and weights of an order don't depend on the settings, so n-grams are counted and weighted once for all of
    them, and a setting only takes the orders it uses. The AUC is None where ``validation`` lacks a class.
    """
    orders = tuple(range(1, max(ngram_max) + 1))
    texts = _texts(fitting)
    counters = _fit_counters(texts, orders, vocabulary_size, None)
    counted = _counted(texts, counters).persist(StorageLevel.MEMORY_AND_DISK)
    idfs = _fit_idfs(counted, orders, min_doc_freq)
    texts.unpersist()
    labelled = validation.select("text", F.col("target").cast("double").alias("label"))
    held = _transformed(labelled, text_stages(orders) + counters + idfs).select("label", *[f"tfidf_{n}" for n in orders]).persist(StorageLevel.MEMORY_AND_DISK)
    both = held.select("label").distinct().count() == 2
    found = []
    for longest in ngram_max:
        for reg in reg_param:
            stages = _fit_regression(_transformed(counted, idfs), orders[:longest], reg, max_iter)
            scored = _transformed(held, stages).select("label", positive_probability().alias("probability_positive"))
            found.append((longest, reg, roc_auc(scored, "label") if both else None))
    counted.unpersist()
    held.unpersist()
    return found


def _right_sized(df: DataFrame) -> DataFrame:
    """Coalesce to one partition for each TRAIN_ROWS_PER_PARTITION rows."""
    target = max(1, -(-df.count() // TRAIN_ROWS_PER_PARTITION))
    return df.coalesce(target) if target < df.rdd.getNumPartitions() else df


def positive_probability(col: str = "probability"):
    """Element 1 of the class probability vector: the probability of a positive review."""
    return vector_to_array(F.col(col))[1]


def term_weights(model: PipelineModel) -> dict[str, tuple[int, float, float]]:
    """Feature number, IDF and coefficient of each term that counts; most coefficients are zero.

    Words have no spaces, so terms of different orders are never equal.
    """
    terms = [term for stage in model.stages if isinstance(stage, CountVectorizerModel) for term in stage.vocabulary]
    idfs = [float(idf) for stage in model.stages if isinstance(stage, IDFModel) for idf in stage.idf.toArray()]
    coefficients = model.stages[-1].coefficients.toArray().tolist()
    return {term: (i, idf, weight) for i, (term, idf, weight) in enumerate(zip(terms, idfs, coefficients)) if idf and weight}


def score(model: PipelineModel, df: DataFrame, *keep: str) -> DataFrame:
    """Score raw ``text`` (NULL as empty); keep ``keep`` columns and add probability_positive.

    The model's own stages clean and split the text. Its n-grams are then only looked up among the terms with a weight, which
    gives the regression's result without building every n-gram column and feature vector.
    """
    weights = term_weights(model)
    tree = TermTree({term: number for number, term in enumerate(weights)})
    idfs, coefficients = np.array([(idf, weight) for _, idf, weight in weights.values()]).reshape(-1, 2).T

    @F.arrow_udf("double")
    def margin(words: pa.Array) -> pa.Array:
        """Sum of count x IDF x coefficient over the n-grams of each text, in the order of the features."""
        texts, terms = tree.found(WordBatch(words))
        found, counts = np.unique(texts * len(idfs) + terms, return_counts=True)
        texts, terms = np.divmod(found, max(len(idfs), 1))
        return pa.array(np.bincount(texts, counts * idfs[terms] * coefficients[terms], len(words)))

    words = _transformed(df, model.stages[:2])
    scored = words.select(*keep, (margin("words") + F.lit(float(model.stages[-1].intercept))).alias("margin"))
    return scored.select(*keep, (1 - 1 / (1 + F.exp("margin"))).alias("probability_positive"))


def business_rollup(scores: DataFrame) -> DataFrame:
    """Roll review scores up per business; the busiest business is one partial aggregate per task."""
    return scores.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.sum("probability_positive").alias("sum_probability"),
    ).withColumn("sentiment", F.col("sum_probability") / F.col("review_count"))


def classifier_weights(model: PipelineModel, orders=NGRAM_ORDERS) -> list[tuple]:
    """(feature, term, n, weight) for non-zero weights, plus (-1, None, None, intercept).

    Reads the fitted stages, whose size is bounded by the vocabulary parameter.
    """
    counters = [s for s in model.stages if isinstance(s, CountVectorizerModel)]
    lr = model.stages[-1]
    names = []
    for n, cv in zip(orders, counters):
        names.extend((term, n) for term in cv.vocabulary)
    coefficients = lr.coefficients.toArray()
    rows = [(int(i), names[i][0], int(names[i][1]), float(w)) for i, w in enumerate(coefficients) if w != 0.0]
    rows.append((-1, None, None, float(lr.intercept)))
    return rows


def weights_frame(spark: SparkSession, model: PipelineModel) -> DataFrame:
    return spark.createDataFrame(classifier_weights(model), "feature int, term string, n int, weight double")


def roc_auc(scored: DataFrame, label: str = "target", score_col: str = "probability_positive") -> float:
    """Exact area under the ROC curve, tied scores counted half (no binning)."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="label", metricName="areaUnderROC", numBins=0
    )
    data = scored.select(F.col(score_col).cast("double").alias("score"), F.col(label).cast("double").alias("label"))
    return evaluator.evaluate(data)

"""Weights of the location measures, learned from which businesses stayed open."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.operators.locations import DIMENSIONS, located_categories
from sitescope.session import cut_lineage

#: Rows of the regression's input in a partition; each step of the fit is a job over all partitions.
ROWS_PER_PARTITION = 100_000


def score_weights(businesses: DataFrame, business_rank: DataFrame, penalty: float = 0.005) -> DataFrame:
    """How much each scaled measure tells open businesses from closed ones: ``measure``, ``coefficient`` and ``weight``.

    Each business counts once for every location it belongs to. A logistic regression predicts from the location's measures, missing ones
    taken as 0.5, whether it is open; ``penalty`` times the sum of the squared coefficients is added to the mean loss. Weights are the shares
    of the positive coefficients, and NULL if there are none. All coefficients are 0 if the businesses are all open or all closed.
    """
    places = located_categories(businesses, "is_open").select("postal_code", "category", F.coalesce(F.col("is_open") == 1, F.lit(False)).cast("double").alias("open"))
    # Businesses of a location differ in nothing but being open, so they are counted before the join.
    counts = places.groupBy("postal_code", "category", "open").agg(F.count(F.lit(1)).cast("double").alias("businesses"))
    measures = business_rank.select("postal_code", F.col("categories").alias("category"), *[F.coalesce(F.col(d), F.lit(0.5)).alias(d) for d in DIMENSIONS])
    examples = cut_lineage(counts.join(measures, ["postal_code", "category"]).groupBy("open", *DIMENSIONS).agg(F.sum("businesses").alias("businesses")))

    rows, least, most = examples.agg(F.count(F.lit(1)), F.min("open"), F.max("open")).first()
    coefficients = [0.0] * len(DIMENSIONS)
    if least != most:
        features = VectorAssembler(inputCols=DIMENSIONS, outputCol="features").transform(examples.coalesce(rows // ROWS_PER_PARTITION + 1))
        # The learner's penalty is half of regParam times the sum of squares.
        learner = LogisticRegression(labelCol="open", weightCol="businesses", regParam=2 * penalty, standardization=False, maxIter=500, tol=1e-12)
        coefficients = [float(c) for c in learner.fit(features).coefficients]
    positive = sum(max(c, 0.0) for c in coefficients)
    weights = [(d, c, max(c, 0.0) / positive if positive > 0 else None) for d, c in zip(DIMENSIONS, coefficients)]
    return businesses.sparkSession.createDataFrame(weights, "measure string, coefficient double, weight double")

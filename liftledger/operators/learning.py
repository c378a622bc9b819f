"""Fitting small models on large tables with MLlib."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftledger.session import run_concurrently
from liftledger.sources.scratch import materialize

# Round coefficients to this many decimals so that floating-point summation order across tasks doesn't affect scores.
_DECIMALS = 6
_RIDGE_PENALTY = 1e-3
_KMEANS_RESTARTS = 3


def fit_probability(
    training_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression and return an expression for the probability that the boolean ``label_col`` is true.

    If the training data doesn't contain both classes, skip fitting and return the Laplace-smoothed positive rate.
    """
    n_total, n_positive = training_df.agg(F.count("*"), F.count_if(label_col)).first()
    if n_positive in (0, n_total):
        return F.lit((n_positive + 1) / (n_total + 2))

    vectors = _assemble_features(training_df, feature_cols).select(
        "features", F.col(label_col).cast("double").alias("label")
    )
    # Iteratively reweighted least squares (IRLS) needs only a few passes over the training data.
    model = GeneralizedLinearRegression(family="binomial", regParam=_RIDGE_PENALTY).fit(
        vectors
    )
    terms = (
        F.col(name) * round(float(weight), _DECIMALS)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(round(model.intercept, _DECIMALS)))))


def cluster_by_category_shares(
    rows: DataFrame, key: str, category_col: str, n_clusters: int, power: float = 1.0
) -> DataFrame:
    """Cluster keys by the share of their rows in each category, returning ``key``, ``n_rows`` and ``cluster``.

    Shares are raised to ``power`` first. The lowest-cost model of several k-means runs is used. The number of
    categories is limited by ``spark.sql.pivotMaxValues``, beyond which Spark fails the job.
    """
    counts = materialize(
        rows.groupBy(key, category_col).agg(F.count("*").alias("n_rows"))
    )
    pivoted = counts.groupBy(key).pivot(category_col).sum("n_rows")
    feature_cols = [f"category_{index}" for index in range(len(pivoted.columns) - 1)]
    if not feature_cols:
        return counts.select(key, "n_rows", F.lit(0).alias("cluster"))

    totals = (
        pivoted.toDF(key, *feature_cols)
        .fillna(0)
        .withColumn("n_rows", sum(map(F.col, feature_cols)))
    )
    shares = totals.withColumns(
        {name: (F.col(name) / F.col("n_rows")) ** power for name in feature_cols}
    )
    vectors = materialize(
        _assemble_features(shares, feature_cols)
        .select(key, "n_rows", "features")
        .orderBy(key)
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=n_clusters,
            seed=seed,
            initSteps=3,
            maxIter=100,
            tol=1e-3,
            predictionCol="cluster",
        ).fit(vectors)

    best_model = min(
        run_concurrently(rows.sparkSession, fit_kmeans, range(_KMEANS_RESTARTS)),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(vectors).drop("features")


def _assemble_features(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(
        rows
    )

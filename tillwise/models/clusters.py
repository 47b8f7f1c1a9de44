"""Cluster customers by recency, frequency and monetary value (RFM) to validate the rule-based segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillwise.functions.literals import collect_as_literals

RFM_MEASURES = ("recency", "frequency", "monetary")
# K-means has converged once no centroid moves more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.02


def standardize_features(features: DataFrame) -> DataFrame:
    """Return z-scores of the log-transformed RFM measures for customers with a non-null recency.

    A measure with zero variance gets a z-score of 0.
    """
    valid_df = features.filter("recency IS NOT NULL")
    mean_exprs = [f"avg(log1p({name})) AS mean_{name}" for name in RFM_MEASURES]
    stddev_exprs = [
        f"stddev_pop(log1p({name})) AS spread_{name}" for name in RFM_MEASURES
    ]
    return valid_df.withColumns(
        collect_as_literals(valid_df.selectExpr(*mean_exprs, *stddev_exprs))
    ).selectExpr(
        "customer_id",
        "segment",
        *[
            f"coalesce(try_divide(log1p({name}) - mean_{name}, spread_{name}), 0) AS z_{name}"
            for name in RFM_MEASURES
        ],
    )


def rfm_clusters(
    features: DataFrame, num_clusters: int = 8, seed: int = 7
) -> DataFrame:
    """Run k-means on the standardized features, numbering clusters from 1. Identical customers form one cluster."""
    standardized = standardize_features(features)
    if standardized.filter(
        " OR ".join(f"z_{name} != 0" for name in RFM_MEASURES)
    ).isEmpty():
        return standardized.withColumn("cluster_no", lit(1))
    vectors = VectorAssembler(
        inputCols=[f"z_{name}" for name in RFM_MEASURES], outputCol="features"
    ).transform(standardized)
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=CONVERGENCE_TOLERANCE
    ).fit(vectors.select("features"))
    return model.transform(vectors).selectExpr(
        *standardized.columns, "prediction + 1 AS cluster_no"
    )

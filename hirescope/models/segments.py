"""Employer segmentation by size, activity and salary transparency."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.vacancy import is_unknown_employer
from hirescope.session import run_in_parallel
from hirescope.sources.scratch import materialize

NUM_SEGMENTS = 5

# K-means can converge to a poor local optimum, so keep the best of several initializations.
_NUM_INITIALIZATIONS = 4


def segment_employers(state: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Cluster known employers with k-means on vacancy count, active share and salary share.

    Many small employers have identical features, so the model is fitted on distinct points
    weighted by employer count. The `segment` labels are numbered in ascending order of
    employer size.
    """
    vacancy_count = F.count("*")
    employers = materialize(
        state.filter(~is_unknown_employer(F.col("employer_key")))
        .groupBy("employer_key")
        .agg(
            vacancy_count.alias("vacancy_count"),
            (F.count_if("is_active") / vacancy_count).alias("active_share"),
            (F.count("salary_mid") / vacancy_count).alias("salary_share"),
        )
    )
    feature_cols = [
        F.log("vacancy_count"),
        F.col("active_share"),
        F.col("salary_share"),
    ]
    stats = employers.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in feature_cols)
    ).first()
    scaled_cols = [
        (col - mean) / sd
        for col, (mean, sd) in zip(feature_cols, stats)
        if sd and sd > 1e-12
    ]
    if not scaled_cols:
        return employers.withColumn("segment", F.lit(0))

    def with_features(df: DataFrame) -> DataFrame:
        return df.withColumn("features", array_to_vector(F.array(*scaled_cols)))

    points = with_features(
        employers.groupBy("vacancy_count", "active_share", "salary_share").count()
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, weightCol="count", seed=seed, tol=0.05).fit(
            points
        )

    models = run_in_parallel(
        state.sparkSession,
        *(partial(fit, seed) for seed in range(_NUM_INITIALIZATIONS))
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = best_model.clusterCenters()
    clusters_by_size = sorted(
        range(len(centroids)), key=lambda cluster: tuple(centroids[cluster])
    )
    segment = F.array_position(F.lit(clusters_by_size), F.col("prediction")) - 1
    segmented = best_model.transform(with_features(employers))
    return segmented.select(*employers.columns, segment.cast("int").alias("segment"))

"""Segment authors by their question and answer counts and the votes their posts receive."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, count, lit, log1p

from tallyhouse.storage.lakehouse import Lakehouse
from tallyhouse.storage.outputs import write_output
from tallyhouse.storage.scratch import materialize, materialize_counted

FEATURE_COLUMNS = ("questions", "answers", "upvotes", "downvotes")


def _with_features(authors: DataFrame) -> DataFrame:
    return authors.withColumn(
        "features", array_to_vector(array(*map(log1p, FEATURE_COLUMNS)))
    )


def segment(
    lake: Lakehouse, activity: DataFrame, k: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster authors with a question or answer into ``k`` segments, using k-means on log1p-transformed features.

    Most authors have the same few small counts, so the model is fitted on the distinct feature vectors, weighted
    by author count. Each segment's centroid and size are written alongside the model.
    """
    authors = materialize(
        activity.filter("questions + answers > 0").select("user_id", *FEATURE_COLUMNS),
        "authors",
    )
    points, point_count = materialize_counted(
        authors.groupBy(*FEATURE_COLUMNS).count(), "points"
    )

    model_dir = lake.models / "author_segments"
    if point_count > 1:
        kmeans = KMeans(
            k=k,
            weightCol="count",
            predictionCol="segment",
            seed=seed,
            maxIter=40,
            tol=1e-3,
        )
        kmeans.fit(_with_features(points)).write().overwrite().save(
            (model_dir / "model").path
        )
        segmented = (
            KMeansModel.load((model_dir / "model").path)
            .transform(_with_features(authors))
            .drop("features")
        )
    else:
        # Spark's k-means fails unless it finds at least two distinct centroids.
        segmented = authors.withColumn("segment", lit(0))

    centroids = [avg(log1p(name)).alias(f"centre_{name}") for name in FEATURE_COLUMNS]
    write_output(
        segmented.groupBy("segment").agg(count("*").alias("authors"), *centroids),
        model_dir / "segments",
    )
    return segmented

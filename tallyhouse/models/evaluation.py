"""Compute and store model evaluation metrics."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, count, count_if, lit, try_divide

from tallyhouse.storage.files import Location
from tallyhouse.storage.outputs import write_output

log = logging.getLogger(__name__)


def write_metrics(model_dir: Location, metrics: DataFrame) -> None:
    """Write a single-row DataFrame of metrics under ``model_dir`` and log it."""
    log.info(
        "quality of %s: %s",
        model_dir.path,
        write_output(metrics, model_dir / "quality").first().asDict(),
    )


def read_metrics(model_dir: Location) -> dict[str, float | None]:
    return model_dir.spark.read.parquet((model_dir / "quality").path).first().asDict()


def hit_share(
    suggestions: DataFrame, ground_truth: DataFrame, key_col: str
) -> DataFrame:
    """Count the keys with suggestions and those with a suggested ``tag`` in ``ground_truth``, and add the hit rate."""
    true_tags = (
        ground_truth.select(key_col, "tag").distinct().withColumn("hit", lit(True))
    )
    hits_by_key = (
        suggestions.join(true_tags, [key_col, "tag"], "left")
        .groupBy(key_col)
        .agg(bool_or("hit").alias("hit"))
    )
    return hits_by_key.agg(
        count("*").alias("scored"),
        count_if("hit").alias("hits"),
        try_divide(count_if("hit"), count("*")).alias("hit_share"),
    )

"""Training, saving, scoring and evaluating a binary classifier."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide, zeroifnull

from tallyhouse.models.evaluation import write_metrics
from tallyhouse.operators.ordered import running_totals
from tallyhouse.storage.files import Location
from tallyhouse.storage.outputs import write_output
from tallyhouse.storage.scratch import materialize


def train_and_score(
    examples: DataFrame, model_dir: Location, id_cols: Sequence[str]
) -> DataFrame:
    """Train on the ``examples`` marked ``is_training`` and return ``id_cols``, ``label`` and ``chance`` for the rest.

    Examples need a boolean ``label`` and a ``features`` vector. The model is a logistic regression with an L1 (lasso)
    penalty on the order of the sampling noise, which eliminates spurious features. If the training set lacks either
    class, no model is fitted and every ``chance`` is the Laplace-smoothed positive rate.
    """
    examples = materialize(
        examples.select(*id_cols, "is_training", "label", "features"), "examples"
    )
    train_df = examples.filter("is_training")
    test_df = examples.filter("NOT is_training")
    train_count, positive_count = train_df.agg(count("*"), count_if("label")).first()

    if 0 < positive_count < train_count:
        estimator = LogisticRegression(
            regParam=1 / math.sqrt(train_count),
            elasticNetParam=1.0,
            maxIter=50,
            tol=1e-4,
        )
        model_path = (model_dir / "model").path
        estimator.fit(
            train_df.withColumn("label", col("label").cast("double"))
        ).write().overwrite().save(model_path)
        predictions = LogisticRegressionModel.load(model_path).transform(test_df)
        scored_df = predictions.withColumn(
            "chance", vector_to_array(col("probability"))[1]
        )
    else:
        scored_df = test_df.withColumn(
            "chance", lit((positive_count + 1) / (train_count + 2))
        )

    scores = write_output(
        scored_df.select(*id_cols, "label", "chance"), model_dir / "scores"
    )
    write_metrics(model_dir, roc_summary(scores))
    return scores


def roc_summary(scores: DataFrame) -> DataFrame:
    """Return the row count and exact ROC AUC of ``scores``. The AUC is null unless both classes are present."""
    label_counts = scores.groupBy("chance").agg(
        count_if("label").alias("yes"), count_if(~col("label")).alias("no")
    )
    # AUC is the fraction of positive-negative pairs that are ranked correctly; ties count as half.
    concordant_pairs = F.sum(col("yes") * (col("running_no") - col("no") / 2))
    return running_totals(label_counts, [], ["chance"], ["no"]).agg(
        zeroifnull(F.sum(col("yes") + col("no"))).alias("scored"),
        try_divide(concordant_pairs, F.sum("yes").cast("double") * F.sum("no")).alias(
            "area_under_roc"
        ),
    )

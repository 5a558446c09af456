"""Predict which new questions are likely to be closed, to prioritize a moderation queue.

Words and tags are target-encoded by their close rate in the training set. The counts are joined as a table, so no
vocabulary is collected or truncated. A logistic regression then combines the summed log-odds with a few other features.
"""

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    concat,
    exp,
    expr,
    isnotnull,
    lit,
    log,
    log1p,
    octet_length,
    transform,
    year,
    zeroifnull,
)

from tallyhouse.functions.posts import has_code, is_question, tag_list, word_set
from tallyhouse.models.classifier import train_and_score
from tallyhouse.operators.skew import salted_join
from tallyhouse.storage.lakehouse import Lakehouse
from tallyhouse.storage.outputs import write_output
from tallyhouse.storage.scratch import materialize


def _expected_log_odds(
    term_count: Column, closed_count: Column, close_rate: float, inclusion_prior: float
) -> Column:
    """Estimate a term's effect on the log-odds of closing. ``inclusion_prior`` is the share of terms that have one."""
    residual = closed_count - term_count * close_rate
    precision = term_count * close_rate * (1 - close_rate) + 1
    inclusion_log_odds = (
        residual**2 / precision / 2
        - log(precision) / 2
        - math.log(1 / inclusion_prior - 1)
    )
    return residual / precision / (1 + exp(-inclusion_log_odds))


def predict_close_risk(
    lake: Lakehouse,
    posts: DataFrame,
    first_scored_year: int,
    inclusion_prior: float = 0.01,
) -> DataFrame:
    """Predict ``close_risk`` for questions asked in or after ``first_scored_year``, using only title, body and tags."""
    words = array_union(word_set(col("title")), word_set(col("body")))
    tags = transform(tag_list(col("tags")), lambda tag: concat(lit("tag:"), tag))
    features = {
        "title_size": log1p(zeroifnull(octet_length("title"))),
        "body_size": log1p(zeroifnull(octet_length("body"))),
        "has_code": has_code(col("body")),
    }
    questions = posts.filter(is_question() & isnotnull("creation_date")).select(
        "id",
        (year("creation_date") < first_scored_year).alias("is_training"),
        isnotnull("closed_date").alias("label"),
        concat(words, tags).alias("terms"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    questions = materialize(questions, "questions")
    row_count, close_rate = questions.selectExpr(
        "count(*)", "zeroifnull(avg(if(is_training, int(label), NULL)))"
    ).first()

    model_dir = lake.models / "question_closing"
    question_terms = questions.selectExpr(
        "id",
        "explode(terms) AS term",
        "int(is_training) AS use",
        "int(is_training AND label) AS closing",
    )
    term_counts = (
        question_terms.filter("use = 1")
        .groupBy("term")
        .agg(F.sum("use").alias("uses"), F.sum("closing").alias("closings"))
    )
    matched_terms = salted_join(
        question_terms,
        write_output(term_counts, model_dir / "terms"),
        "term",
        row_count=row_count,
    )
    # Use leave-one-out counts for training questions; otherwise target leakage would overweight this feature.
    log_odds = _expected_log_odds(
        expr("uses - use"), expr("closings - closing"), close_rate, inclusion_prior
    )
    question_log_odds = matched_terms.groupBy("id").agg(
        F.sum(log_odds).alias("evidence")
    )

    assembler = VectorAssembler(inputCols=[*features, "evidence"], outputCol="features")
    examples = assembler.transform(
        questions.join(question_log_odds, "id", "left").fillna(0, "evidence")
    )
    return train_and_score(examples, model_dir, ["id"]).toDF(
        "question_id", "closed", "close_risk"
    )

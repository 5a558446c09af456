"""Suggest tags for new questions from the words in their title and body.

The model is a table of weights: how much each word raises the probability of each tag. Training and scoring are
joins and aggregations, so neither the vocabulary nor the tag set has to fit on one machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    struct,
    year,
)

from tallyhouse.analytics.tags import get_tagged_questions
from tallyhouse.functions.posts import word_set
from tallyhouse.models.evaluation import hit_share, write_metrics
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.operators.sets import union_all
from tallyhouse.operators.skew import salted_join, salted_lookups
from tallyhouse.storage.lakehouse import Lakehouse
from tallyhouse.storage.outputs import write_output
from tallyhouse.storage.scratch import materialize, materialize_counted


def fit_word_tag_weights(
    train_df: DataFrame, min_cooccurrences: int, min_weight: float, smoothing: int
) -> DataFrame:
    """Compute the weight (``evidence``) of each word-tag pair from questions with ``words`` and ``tags`` arrays."""
    exploded_words = train_df.select("tags", explode("words").alias("word"))
    word_tags = (
        exploded_words.select("word", explode("tags").alias("tag"))
        .groupBy("word", "tag")
        .count()
    )
    word_tags, pair_count = materialize_counted(
        word_tags.filter(col("count") >= min_cooccurrences), "word-tags"
    )
    totals = {
        "word": exploded_words.groupBy("word").agg(count("*").alias("word_uses")),
        "tag": _count_tag_uses(train_df),
    }
    expected_count = col("word_uses") * (
        col("tag_uses") / train_df.select(count("*")).scalar()
    )
    weight = (col("count") - expected_count) / (col("word_uses") + smoothing)
    weights = salted_lookups(word_tags, totals, pair_count).withColumn(
        "evidence", weight.cast("decimal(8,6)")
    )
    return weights.filter(col("evidence") >= min_weight).select(
        "word", "tag", "evidence"
    )


def _count_tag_uses(questions: DataFrame) -> DataFrame:
    return (
        questions.select(explode("tags").alias("tag"))
        .groupBy("tag")
        .agg(count("*").alias("tag_uses"))
    )


def suggest_tags(
    lake: Lakehouse,
    posts: DataFrame,
    first_test_year: int,
    k: int = 3,
    min_cooccurrences: int = 2,
    min_weight: float = 0.05,
    smoothing: int = 10,
) -> DataFrame:
    """Suggest the ``k`` highest-scoring tags for each question from ``first_test_year`` onwards.

    A word contributes to a tag's score if they co-occur in at least ``min_cooccurrences`` questions and it raises
    the tag's probability by at least ``min_weight``. ``smoothing`` is a pseudocount added to each word's frequency
    to down-weight rare words. Questions with fewer than ``k`` scored tags are padded with the most frequent
    training tags.
    """
    words = array_union(word_set(col("title")), word_set(col("body"))).alias("words")
    is_training = (year("creation_date") < first_test_year).alias("is_training")
    questions = materialize(
        get_tagged_questions(posts, words, is_training), "questions"
    )
    train_df = questions.filter("is_training")
    test_df = questions.filter("NOT is_training")

    model_dir = lake.models / "question_tags"
    weights = write_output(
        fit_word_tag_weights(train_df, min_cooccurrences, min_weight, smoothing),
        model_dir / "evidence",
    )
    popular_tags = write_output(
        _count_tag_uses(train_df).orderBy(desc("tag_uses"), "tag").limit(k),
        model_dir / "commonest",
    )

    word_matches = salted_join(
        test_df.select("question_id", explode("words").alias("word")), weights, "word"
    )
    fallback = popular_tags.select(collect_list(struct("tag", "tag_uses"))).scalar()
    fallback_df = test_df.select("question_id", fallback.alias("fallback")).select(
        "question_id", inline("fallback")
    )
    candidates = (
        union_all([word_matches, fallback_df])
        .groupBy("question_id", "tag")
        .agg(F.sum("evidence").alias("evidence"), F.max("tag_uses").alias("tag_uses"))
    )
    top_tags = top_per_group(
        candidates, ["question_id"], [desc("evidence"), desc("tag_uses"), "tag"], k
    )
    suggestions = write_output(
        top_tags.select("question_id", "place", "tag"), model_dir / "scores"
    )

    true_tags = test_df.select("question_id", explode("tags").alias("tag"))
    write_metrics(model_dir, hit_share(suggestions, true_tags, "question_id"))
    return suggestions

"""Recommend new tags to each answerer, for routing questions to users who can answer them.

Users and tags are co-clustered into topics, and each user is recommended the most popular tags in their topic.
Every step is linear in the number of user-tag pairs: no user-user or tag-tag pairs are generated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
    year,
)

from tallyhouse.analytics.tags import get_tagged_questions
from tallyhouse.functions.posts import is_answer
from tallyhouse.functions.votes import is_known_id
from tallyhouse.models.evaluation import hit_share, write_metrics
from tallyhouse.operators.ordered import running_totals
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.operators.skew import salted_join, salted_lookups
from tallyhouse.storage.lakehouse import Lakehouse
from tallyhouse.storage.outputs import write_output
from tallyhouse.storage.scratch import materialize

# Sentinel for the topic containing all users. Topics are named after tags, which are never empty, so it cannot collide.
GLOBAL_TOPIC = ""


def answered_tags(posts: DataFrame) -> DataFrame:
    """Return each ``user_id`` and ``tag`` the user answered in, with the ``first_year`` they did so."""
    answers = posts.filter(
        is_answer() & is_known_id("owner_user_id") & isnotnull("creation_date")
    ).select(
        "id",
        col("parent_id").alias("question_id"),
        col("owner_user_id").alias("user_id"),
        "creation_date",
    )
    return (
        salted_join(answers, get_tagged_questions(posts), "question_id")
        .select("user_id", explode("tags").alias("tag"), "creation_date")
        .groupBy("user_id", "tag")
        .agg(F.min(year("creation_date")).alias("first_year"))
    )


def assign_topics(
    user_tags: DataFrame, pair_count: int, iterations: int = 2
) -> DataFrame:
    """Assign a ``topic`` to each user, given the distinct user-tag pairs in ``user_tags``.

    Each user's topic is initialized to their most popular tag. Each iteration assigns every tag to the topic where
    its user count most exceeds the expected count, then every user to the topic containing most of their tags.
    """
    tag_user_counts = user_tags.groupBy("tag").agg(count("*").alias("reach"))
    with_user_counts = salted_join(
        user_tags, tag_user_counts, "tag", row_count=pair_count
    )
    user_topics = with_user_counts.groupBy("user_id").agg(
        F.max(struct("reach", "tag"))["tag"].alias("topic")
    )
    for _ in range(iterations):
        topic_tag_counts = materialize(
            _count_users_by_topic_tag(user_tags, user_topics, pair_count), "topic-uses"
        )
        totals = {
            "tag": topic_tag_counts.groupBy("tag").agg(F.sum("users").alias("reach")),
            "topic": topic_tag_counts.groupBy("topic").agg(
                F.sum("users").alias("volume")
            ),
        }
        residual = col("users") - col("reach") / max(pair_count, 1) * col("volume")
        best_topic = F.max(struct(residual, "volume", "topic"))
        tag_topics = (
            salted_lookups(topic_tag_counts, totals, pair_count)
            .groupBy("tag")
            .agg(best_topic.alias("best"))
        )
        user_topics = (
            salted_join(
                user_tags,
                tag_topics.select("tag", "best.topic", "best.volume"),
                "tag",
                row_count=pair_count,
            )
            .groupBy("user_id", "topic", "volume")
            .count()
            .groupBy("user_id")
            .agg(F.max(struct("count", "volume", "topic"))["topic"].alias("topic"))
        )
    return user_topics


def _count_users_by_topic_tag(
    user_tags: DataFrame, user_topics: DataFrame, pair_count: int
) -> DataFrame:
    with_topics = salted_join(user_tags, user_topics, "user_id", row_count=pair_count)
    return with_topics.groupBy("topic", "tag").agg(count("*").alias("users"))


def rank_tags(
    user_tags: DataFrame, user_topics: DataFrame, pair_count: int
) -> DataFrame:
    """Rank tags by user count within each topic, including ``GLOBAL_TOPIC``."""
    counts = _count_users_by_topic_tag(
        user_tags, _with_global_topic(user_topics), pair_count
    ).withColumn("tags", lit(1))
    ranked = running_totals(counts, ["topic"], [desc("users"), "tag"], ["tags"])
    return ranked.select("topic", col("running_tags").alias("rank"), "tag")


def _with_global_topic(user_topics: DataFrame) -> DataFrame:
    return user_topics.withColumn("topic", explode(array("topic", lit(GLOBAL_TOPIC))))


def top_unseen_tags(
    user_tags: DataFrame,
    user_topics: DataFrame,
    ranks: DataFrame,
    k: int,
    pair_count: int,
) -> DataFrame:
    """Return each user's top ``k`` unseen tags, from their own topic first and then from ``GLOBAL_TOPIC``."""
    # For a user with n tags, a topic's top n + ``k`` tags include ``k`` unseen ones, if the topic has that many.
    rank_limits = user_tags.groupBy("user_id").agg((count("*") + k).alias("depth"))
    candidate_ranks = _with_global_topic(
        user_topics.join(rank_limits, "user_id")
    ).select("user_id", "topic", explode(sequence(lit(1), "depth")).alias("rank"))
    candidates = (
        salted_join(candidate_ranks, ranks, ["topic", "rank"], row_count=pair_count)
        .join(user_tags, ["user_id", "tag"], "left_anti")
        .groupBy("user_id", "tag")
        .agg(
            F.min(when(col("topic") != GLOBAL_TOPIC, col("rank"))).alias("in_topic"),
            F.min("rank").alias("rank"),
        )
    )
    top_tags = top_per_group(
        candidates, ["user_id"], [asc_nulls_last("in_topic"), "rank"], k
    )
    return top_tags.select("user_id", "place", "tag")


def recommend_tags(
    lake: Lakehouse, posts: DataFrame, first_test_year: int, k: int = 5
) -> DataFrame:
    """Train on the answers before ``first_test_year`` and recommend ``k`` new tags to each of their authors."""
    history = materialize(answered_tags(posts), "answered-tags")
    train_pairs = history.filter(col("first_year") < first_test_year).select(
        "user_id", "tag"
    )
    pair_count = train_pairs.count()

    model_dir = lake.models / "answerer_tags"
    user_topics = write_output(
        assign_topics(train_pairs, pair_count), model_dir / "user_topics"
    )
    ranks = write_output(
        rank_tags(train_pairs, user_topics, pair_count), model_dir / "tag_ranks"
    )
    recommendations = write_output(
        top_unseen_tags(train_pairs, user_topics, ranks, k, pair_count),
        model_dir / "scores",
    )

    test_pairs = history.filter(col("first_year") >= first_test_year)
    write_metrics(model_dir, hit_share(recommendations, test_pairs, "user_id"))
    return recommendations

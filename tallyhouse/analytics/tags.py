"""Per-tag statistics. Answers inherit the tags of their parent question."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    posexplode,
    size,
    sort_array,
    when,
)

from tallyhouse.functions.posts import is_answer, is_question, tag_list
from tallyhouse.functions.times import seconds_between, year_and_month
from tallyhouse.functions.votes import count_votes, is_known_id, sum_vote_counts
from tallyhouse.operators.graph import communities
from tallyhouse.operators.ordered import running_totals
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.operators.skew import salted_join, salted_lookups
from tallyhouse.plans.current import with_vote_totals
from tallyhouse.storage.scratch import materialize_counted


def get_tagged_questions(posts: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return each ``question_id`` with its ``tags`` parsed into an array."""
    question_id = col("id").alias("question_id")
    return posts.filter(is_question()).select(
        question_id, tag_list(col("tags")).alias("tags"), *extra_cols
    )


def explode_question_tags(posts: DataFrame) -> DataFrame:
    """Return one row per question and tag, with the tag's 1-based position."""
    exploded_tags = get_tagged_questions(posts).select(
        "question_id", posexplode("tags").alias("index", "tag")
    )
    return exploded_tags.select(
        "question_id", "tag", (col("index") + 1).alias("tag_position")
    )


def monthly_votes(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Count votes on questions and their answers, and the ``threads`` that received them, per tag and month."""
    question_id = when(is_question(), col("id")).when(is_answer(), col("parent_id"))
    post_to_question = posts.select(
        col("id").alias("post_id"), question_id.alias("question_id")
    )
    return (
        votes.groupBy("post_id", *year_and_month(col("creation_date")))
        .agg(*count_votes())
        .join(post_to_question, "post_id")
        .groupBy("question_id", "year", "month")
        .agg(*sum_vote_counts())
        .join(get_tagged_questions(posts), "question_id")
        .withColumn("tag", explode("tags"))
        .groupBy("tag", "year", "month")
        .agg(*sum_vote_counts(), count("*").alias("threads"))
    )


def compute_answer_times(posts: DataFrame) -> DataFrame:
    """Compute each tag's total and answered question counts and exact median and p90 seconds to first answer.

    Questions without a creation date are excluded.
    """
    questions = get_tagged_questions(
        posts, col("creation_date").alias("asked_at")
    ).filter(isnotnull("asked_at"))
    answers = posts.filter(is_answer()).select(
        "id", col("parent_id").alias("question_id"), "creation_date"
    )
    response_times = (
        salted_join(answers, questions.drop("tags"), "question_id")
        .filter(col("creation_date") >= col("asked_at"))
        .groupBy("question_id")
        .agg(
            F.min(seconds_between(col("asked_at"), col("creation_date"))).alias("wait")
        )
    )
    # Use a cumulative histogram because Spark's exact percentile would hold all of a tag's values in one task.
    histogram = (
        questions.join(response_times, "question_id", "left")
        .select(explode("tags").alias("tag"), "wait")
        .groupBy("tag", "wait")
        .agg(count("*").alias("questions"), count("wait").alias("answered"))
    )
    cumulative_counts = running_totals(histogram, ["tag"], ["wait"], ["answered"])

    def compute_percentile(percent: int) -> Column:
        return F.min(
            when(
                col("running_answered") * 100 >= col("total_answered") * percent,
                col("wait"),
            )
        )

    return cumulative_counts.groupBy("tag").agg(
        F.sum("questions").alias("questions"),
        F.sum("answered").alias("answered"),
        compute_percentile(50).alias("median_seconds"),
        compute_percentile(90).alias("p90_seconds"),
    )


def tag_pairs(posts: DataFrame) -> DataFrame:
    """Count questions per tag pair, where ``tag_a < tag_b``. Pairs are generated per row, avoiding a self-join."""
    return (
        get_tagged_questions(posts)
        .select(sort_array("tags").alias("tags"))
        .select("tags", posexplode("tags").alias("index", "tag_b"))
        .select(explode(F.slice("tags", 1, col("index"))).alias("tag_a"), "tag_b")
        .groupBy("tag_a", "tag_b")
        .agg(count("*").alias("together"))
    )


def compute_tag_cooccurrence(posts: DataFrame) -> DataFrame:
    """Return ``tag_pairs`` with each pair's Jaccard similarity and lift relative to independence."""
    questions = get_tagged_questions(posts)
    tag_counts = questions.select(explode("tags").alias("tag")).groupBy("tag").count()
    tagged_question_count = questions.select(count_if(size("tags") > 0)).scalar()
    count_ab, count_a, count_b = (
        col(name).cast("double") for name in ("together", "uses_a", "uses_b")
    )
    pairs, pair_count = materialize_counted(tag_pairs(posts), "tag-pairs")
    count_lookups = {
        "tag_a": tag_counts.toDF("tag_a", "uses_a"),
        "tag_b": tag_counts.toDF("tag_b", "uses_b"),
    }
    return salted_lookups(pairs, count_lookups, pair_count).select(
        "tag_a",
        "tag_b",
        "together",
        (count_ab / (count_a + count_b - count_ab)).alias("jaccard"),
        (count_ab * tagged_question_count / (count_a * count_b)).alias("lift"),
    )


def detect_tag_communities(posts: DataFrame) -> DataFrame:
    """Return each co-occurring tag's ``community`` (labelled by its smallest tag) and weighted degree."""
    assignments = communities(tag_pairs(posts).toDF("src", "dst", "weight"))
    weighted_degrees = (
        get_tagged_questions(posts)
        .select(explode("tags").alias("tag"), (size("tags") - 1).alias("partners"))
        .groupBy("tag")
        .agg(F.sum("partners").alias("link_weight"))
    )
    return assignments.select(
        col("node").alias("tag"), col("group").alias("community")
    ).join(weighted_degrees, "tag")


def get_top_answerers(posts: DataFrame, votes: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` known authors per tag by net votes on their answers."""
    user_thread_stats = (
        with_vote_totals(
            posts.filter(is_answer() & is_known_id("owner_user_id")), votes
        )
        .groupBy(
            col("parent_id").alias("question_id"), col("owner_user_id").alias("user_id")
        )
        .agg(count("*").alias("answers"), F.sum("net").alias("net_votes"))
    )
    user_tag_stats = (
        salted_join(user_thread_stats, get_tagged_questions(posts), "question_id")
        .withColumn("tag", explode("tags"))
        .groupBy("tag", "user_id")
        .agg(F.sum("answers").alias("answers"), F.sum("net_votes").alias("net_votes"))
    )
    top_answerers = top_per_group(
        user_tag_stats, ["tag"], [desc("net_votes"), desc("answers"), "user_id"], top_n
    )
    return top_answerers.select("tag", "place", "user_id", "answers", "net_votes")

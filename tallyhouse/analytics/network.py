"""Graph analytics on asker-answerer relationships and shared favourites."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, sqrt

from tallyhouse.codes import FAVOURITE
from tallyhouse.functions.posts import is_answer, is_question
from tallyhouse.functions.votes import is_known_id
from tallyhouse.operators.graph import connected_components, page_rank
from tallyhouse.operators.overlap import top_overlaps
from tallyhouse.operators.skew import salted_join


def build_asker_answerer_edges(posts: DataFrame) -> DataFrame:
    """Build directed edges from askers to answerers, weighted by answer count and excluding self-loops."""
    authored_posts = posts.filter(is_known_id("owner_user_id"))
    askers = authored_posts.filter(is_question()).select(
        col("id").alias("parent_id"), col("owner_user_id").alias("src")
    )
    answers = authored_posts.filter(is_answer()).select(
        "id", "parent_id", col("owner_user_id").alias("dst")
    )
    edges = salted_join(answers, askers, "parent_id").filter("src != dst")
    return edges.groupBy("src", "dst").agg(count("*").alias("weight"))


def expertise(posts: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank for users in the asker-answerer graph. Answering highly ranked users carries more weight."""
    return page_rank(build_asker_answerer_edges(posts), iterations).toDF(
        "user_id", "expertise"
    )


def find_user_components(posts: DataFrame) -> DataFrame:
    """Return the connected component (labelled by its lowest user id) and its size for each user in the graph."""
    return connected_components(build_asker_answerer_edges(posts)).toDF(
        "user_id", "component_id", "component_size"
    )


def find_related_posts(votes: DataFrame, top_n: int = 5) -> DataFrame:
    """Find each post's ``top_n`` most co-favourited posts, with the cosine similarity of their user sets."""
    favourites = votes.filter(
        (col("vote_type_id") == FAVOURITE)
        & is_known_id("post_id")
        & is_known_id("user_id")
    )
    related_posts = top_overlaps(
        favourites.select(col("post_id").alias("item"), col("user_id").alias("member")),
        top_n,
    )
    return related_posts.select(
        col("item").alias("post_id"),
        "place",
        col("other").alias("related_id"),
        col("shared").alias("shared_fans"),
        (col("shared") / sqrt(col("size").cast("double") * col("other_size"))).alias(
            "cosine"
        ),
    )

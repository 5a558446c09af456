"""Column expressions for vote type codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, expr, lit

from tallyhouse.codes import DOWN_VOTE_TYPES, UNKNOWN, UP_VOTE_TYPES
from tallyhouse.functions.sql_text import sql_in

VOTE_COUNTS = ("upvotes", "downvotes", "total_votes")


def is_known_id(id_column: str) -> Column:
    """Return a filter predicate matching ids that are neither null nor ``UNKNOWN``."""
    return expr(f"{id_column} != {UNKNOWN}")


def coalesce_to_unknown(id_column: str) -> Column:
    """Replace null ids with ``UNKNOWN``."""
    return coalesce(id_column, lit(UNKNOWN))


def is_upvote(vote_type_column: str = "vote_type_id") -> Column:
    return expr(sql_in(vote_type_column, UP_VOTE_TYPES))


def is_downvote(vote_type_column: str = "vote_type_id") -> Column:
    return expr(sql_in(vote_type_column, DOWN_VOTE_TYPES))


def count_votes(vote_type_column: str = "vote_type_id") -> list[Column]:
    """Return the ``upvotes``, ``downvotes`` and ``total_votes`` aggregates over individual votes."""
    return [
        count_if(is_upvote(vote_type_column)).alias("upvotes"),
        count_if(is_downvote(vote_type_column)).alias("downvotes"),
        count("*").alias("total_votes"),
    ]


def sum_vote_counts() -> list[Column]:
    """Return aggregates that sum the ``VOTE_COUNTS`` columns of pre-aggregated rows."""
    return [F.sum(name).alias(name) for name in VOTE_COUNTS]


def net_votes() -> Column:
    """Return ``upvotes`` minus ``downvotes``. The input must have both columns."""
    return expr("upvotes - downvotes")

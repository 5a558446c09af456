"""Data quality rules for the stored Silver and Gold tables, validated after a run and before downstream use."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct

from tallyhouse.codes import (
    ARTIFICIAL_POST_IDS,
    TYPES_WITH_BOUNTY,
    TYPES_WITH_USER,
    UNKNOWN,
)
from tallyhouse.functions.sql_text import sql_in
from tallyhouse.operators.sets import union_all
from tallyhouse.plans import gold, silver
from tallyhouse.scope import DEFAULT_SCOPE, Scope
from tallyhouse.storage.lakehouse import Lakehouse


def count_violations(
    df: DataFrame, keys: Sequence[str], rules: Mapping[str, str]
) -> DataFrame:
    """Compute ``row_count`` and ``violations`` for the ``unique_key`` rule and each of ``rules`` in a single pass.

    A rule is a SQL predicate that must be true for every row. A key shared by n rows counts as n - 1 violations.
    """
    rule_aggs = [
        expr(f"count_if(({rule}) IS NOT TRUE) AS {name}")
        for name, rule in rules.items()
    ]
    key_counts = df.groupBy(*keys).agg(
        count("*").alias("_rows"), (count("*") - 1).alias("unique_key"), *rule_aggs
    )
    rule_names = ["unique_key", *rules]
    totals = key_counts.agg(
        F.sum("_rows").alias("row_count"),
        *(F.sum(name).alias(name) for name in rule_names),
    ).fillna(0)
    return totals.unpivot("row_count", rule_names, "rule", "violations").select(
        "rule", "row_count", "violations"
    )


def check_posts(silver_posts: DataFrame, scope: Scope) -> DataFrame:
    rules = {
        "real_id": f"NOT {sql_in('Id', ARTIFICIAL_POST_IDS)}",
        "within_months": silver.month_filter_sql("CreationDate", scope),
    }
    return count_violations(silver_posts, ["Id"], rules)


def check_votes(silver_votes: DataFrame, scope: Scope) -> DataFrame:
    rules = {
        "within_months": silver.month_filter_sql("creation_ts", scope),
        "user_fits_type": f"{sql_in('vote_type_id_clean', TYPES_WITH_USER)} OR user_id_clean = {UNKNOWN}",
        "bounty_fits_type": f"({sql_in('vote_type_id_clean', TYPES_WITH_BOUNTY)}) = isnotnull(bounty_amount_clean)",
    }
    return count_violations(silver_votes, ["id"], rules)


def check_vote_stats(stored_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Validate the Gold vote stats. Rows with no identical row in ``expected_df`` violate ``follows_from_silver``."""
    joined_df = stored_df.join(
        expected_df.select(*gold.KEYS, struct("*").alias("fresh")), gold.KEYS, "left"
    )
    rules = {
        "counts_add_up": "total_votes >= greatest(1, upvotes + downvotes)",
        "shares_within_bounds": "upvote_pct BETWEEN 0 AND 1 AND downvote_pct BETWEEN 0 AND 1",
        "follows_from_silver": f"struct({', '.join(expected_df.columns)}) = fresh",
    }
    return count_violations(joined_df, gold.KEYS, rules)


def check_tables(lake: Lakehouse, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Validate the Silver and Gold tables, returning one row per ``table_name`` and ``rule``."""
    reports = {
        "silver.posts": check_posts(lake.silver_posts.read(), scope),
        "silver.votes": check_votes(lake.silver_votes.read(), scope),
        "gold.vote_stats_per_post": check_vote_stats(
            lake.vote_stats.read(), gold.build_vote_stats(lake, scope)
        ),
    }
    return union_all(
        report.select(lit(name).alias("table_name"), "*")
        for name, report in reports.items()
    )

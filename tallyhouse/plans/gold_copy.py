"""A copy of the Gold table built with a single SQL statement, as an analyst-readable cross-check of the Gold job."""

from pyspark.sql import DataFrame

from tallyhouse.codes import DOWN_VOTE_TYPES, UNKNOWN, UP_VOTE_TYPES
from tallyhouse.functions.posts import post_type_name_sql
from tallyhouse.functions.sql_text import sql_in, sql_string
from tallyhouse.operators.sets import reconcile
from tallyhouse.plans.gold import LINEAGE_COLUMNS
from tallyhouse.scope import DEFAULT_SCOPE, Scope
from tallyhouse.storage.lakehouse import Lakehouse

COPY_NAME = "vote_stats_per_post_sql"

CREATE_GOLD_COPY_SQL = """
CREATE TABLE {table} USING parquet LOCATION {location} AS
SELECT tally.post_id, {post_type} AS post_type, tally.year, tally.month,
       post.ViewCount, post.AnswerCount, post.CommentCount, post.FavoriteCount,
       upvotes, downvotes, total_votes,
       try_add(post.Score, upvotes - downvotes) AS score,
       round(upvotes / total_votes, 3) AS upvote_pct,
       round(downvotes / total_votes, 3) AS downvote_pct,
       current_timestamp() AS load_date
FROM (
    SELECT post_id_clean AS post_id, creation_year AS year, month(creation_ts) AS month,
           count_if(vote_type_id_clean IN {up_types}) AS upvotes,
           count_if(vote_type_id_clean IN {down_types}) AS downvotes,
           count(*) AS total_votes
    FROM {votes}
    WHERE {unknown} NOT IN (post_id_clean, vote_type_id_clean) AND {in_years}
    GROUP BY ALL
) AS tally
JOIN {posts} AS post ON post.Id = tally.post_id
"""


def create_copy(lake: Lakehouse, scope: Scope = DEFAULT_SCOPE) -> None:
    """Create the copy by querying the Silver tables by their registered names. Fails if the copy already exists."""
    lake.register_tables()
    years = scope.gold_years
    lake.spark.sql(
        CREATE_GOLD_COPY_SQL.format(
            table=f"{lake.namespace('gold')}.{COPY_NAME}",
            location=sql_string((lake.gold / COPY_NAME).path),
            posts=lake.silver_posts.name,
            votes=lake.silver_votes.name,
            post_type=post_type_name_sql("post.PostTypeId"),
            up_types=UP_VOTE_TYPES,
            down_types=DOWN_VOTE_TYPES,
            unknown=UNKNOWN,
            in_years="true" if years is None else sql_in("creation_year", years),
        )
    )


def has_copy(lake: Lakehouse) -> bool:
    return (lake.gold / COPY_NAME).exists()


def compare_with_copy(lake: Lakehouse) -> DataFrame:
    """Reconcile Gold with its SQL copy, counting each table's rows and how many are missing from the other."""
    tables = {
        "vote_stats_per_post": lake.vote_stats.read(),
        COPY_NAME: lake.spark.read.parquet((lake.gold / COPY_NAME).path),
    }
    return reconcile({name: df.drop(*LINEAGE_COLUMNS) for name, df in tables.items()})

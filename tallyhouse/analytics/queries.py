"""Analytics query entry points. Each takes a session and an input directory, and reads only the columns it needs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from tallyhouse.analytics import (
    authors,
    bounties,
    dashboards,
    estimates,
    network,
    reputation,
    tags,
    threads,
    votes,
)
from tallyhouse.codes import FAVOURITE, TYPES_WITH_BOUNTY
from tallyhouse.plans import silver
from tallyhouse.plans.current import (
    current_votes_of_types,
    read_current_posts,
    read_current_votes,
)
from tallyhouse.plans.queries import gold_vote_stats_all_years
from tallyhouse.scope import DEFAULT_SCOPE
from tallyhouse.sources.deliveries import read_votes
from tallyhouse.storage.lakehouse import Lakehouse
from tallyhouse.storage.outputs import write_output

THREAD_COLUMNS = ("post_type_id", "accepted_answer_id", "creation_date", "parent_id")


def top_posts_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten posts by net votes for each month and post type."""
    return dashboards.get_top_posts(gold_vote_stats_all_years(spark, data_dir))


def post_running_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's cumulative net votes and the change in net votes from its previous month with votes."""
    return dashboards.compute_running_votes(gold_vote_stats_all_years(spark, data_dir))


def gold_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up Gold vote statistics by post type, year and month, with subtotals and a grand total."""
    return dashboards.rollup_vote_stats(gold_vote_stats_all_years(spark, data_dir))


def votes_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly vote counts between 2022 and 2023 for each vote type."""
    silver_votes = silver.clean_vote_facts(read_votes(spark, data_dir))
    return dashboards.compare_year_over_year(silver_votes, *DEFAULT_SCOPE.source_years)


def post_approval_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank voted posts by the Wilson lower bound of their upvote ratio, which accounts for small sample sizes."""
    return votes.rank_posts_by_approval(
        read_current_posts(spark, data_dir), read_current_votes(spark, data_dir)
    )


def daily_vote_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute site-wide daily vote counts with a seven-day moving average and week-over-week change."""
    return votes.compute_daily_trend(read_current_votes(spark, data_dir))


def vote_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of votes on questions and answers by post age."""
    posts = read_current_posts(spark, data_dir, "post_type_id", "creation_date")
    return votes.count_votes_by_post_age(posts, read_current_votes(spark, data_dir))


def vote_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of closely spaced votes on a post, to help moderators investigate vote brigading."""
    return votes.detect_vote_bursts(read_current_votes(spark, data_dir))


def bounty_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bounty's start, close, offered and awarded amounts, and duration."""
    bounty_votes = current_votes_of_types(
        read_votes(spark, data_dir), TYPES_WITH_BOUNTY, "user_id", "bounty_amount"
    )
    return bounties.get_bounty_lifecycles(bounty_votes)


def bounty_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare upvote and answer counts in the week before and the week after each bounty start."""
    posts = read_current_posts(
        spark, data_dir, "post_type_id", "creation_date", "parent_id"
    )
    return bounties.compute_bounty_effects(posts, read_current_votes(spark, data_dir))


def question_thread_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per question with its answer count, response times and net votes across the thread."""
    return threads.summarize_threads(
        read_current_posts(spark, data_dir, *THREAD_COLUMNS),
        read_current_votes(spark, data_dir),
    )


def unanswered_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily backlog of unanswered questions, to track whether answerers keep up."""
    posts = read_current_posts(
        spark, data_dir, "post_type_id", "creation_date", "closed_date", "parent_id"
    )
    return threads.compute_daily_backlog(posts)


def accepted_vs_top_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find questions where another answer has more net votes than the accepted answer."""
    posts = read_current_posts(
        spark, data_dir, "post_type_id", "accepted_answer_id", "parent_id"
    )
    return threads.find_outvoted_accepted_answers(
        posts, read_current_votes(spark, data_dir)
    )


def author_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per author with post counts, accepted answer count and votes received."""
    posts = read_current_posts(spark, data_dir, *THREAD_COLUMNS, "owner_user_id")
    return authors.build_author_scorecards(posts, read_current_votes(spark, data_dir))


def user_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's reputation from votes, accepted answers and bounties, with a daily cap on upvote points."""
    posts = read_current_posts(
        spark,
        data_dir,
        "post_type_id",
        "accepted_answer_id",
        "owner_user_id",
        "parent_id",
    )
    return reputation.reputation(
        posts, read_current_votes(spark, data_dir, "user_id", "bounty_amount")
    )


def author_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly author retention, with cohorts defined by the month of an author's first post."""
    return authors.compute_cohort_retention(
        read_current_posts(spark, data_dir, "creation_date", "owner_user_id")
    )


def question_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a question-tag bridge table for analysts to join on."""
    lakehouse = Lakehouse.scratch(spark)
    table = lakehouse.table(
        "silver", "question_tags", lakehouse.by_post("question_id", "tag")
    )
    table.replace(
        tags.explode_question_tags(
            read_current_posts(spark, data_dir, "post_type_id", "tags")
        )
    )
    return table.read()


def tag_monthly_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count votes on tagged questions and their answers, per tag and month."""
    posts = read_current_posts(spark, data_dir, "post_type_id", "tags", "parent_id")
    return tags.monthly_votes(posts, read_current_votes(spark, data_dir))


def tag_answer_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's answered question count and its median and 90th percentile time to first answer."""
    return tags.compute_answer_times(
        read_current_posts(
            spark, data_dir, "post_type_id", "creation_date", "tags", "parent_id"
        )
    )


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts, Jaccard similarity and lift for tag pairs."""
    return tags.compute_tag_cooccurrence(
        read_current_posts(spark, data_dir, "post_type_id", "tags")
    )


def tag_top_answerers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five authors per tag by net votes on their answers."""
    posts = read_current_posts(
        spark, data_dir, "post_type_id", "owner_user_id", "tags", "parent_id"
    )
    return tags.get_top_answerers(posts, read_current_votes(spark, data_dir))


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tags into topic communities based on co-occurrence."""
    return tags.detect_tag_communities(
        read_current_posts(spark, data_dir, "post_type_id", "tags")
    )


def user_expertise_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score user expertise with PageRank on the asker-answerer graph."""
    return network.expertise(
        read_current_posts(
            spark, data_dir, "post_type_id", "owner_user_id", "parent_id"
        )
    )


def user_answer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the asker-answerer graph, to identify groups isolated from the main community."""
    return network.find_user_components(
        read_current_posts(
            spark, data_dir, "post_type_id", "owner_user_id", "parent_id"
        )
    )


def related_posts_by_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each post, return the five posts most often favourited by the same users."""
    return network.find_related_posts(
        current_votes_of_types(read_votes(spark, data_dir), [FAVOURITE], "user_id")
    )


def approx_voted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct voted posts per day, month, year and overall."""
    sketches = estimates.daily_post_sketches(read_votes(spark, data_dir))
    stored_sketches = write_output(
        sketches, Lakehouse.scratch(spark).gold / "daily_post_sketches"
    )
    return estimates.estimate_voted_posts_by_period(stored_sketches)


def approx_post_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly percentiles of score, views and body size for questions and answers."""
    columns = ("post_type_id", "creation_date", "score", "view_count")
    posts = read_current_posts(
        spark, data_dir, *columns, body_bytes=octet_length("body")
    )
    return estimates.estimate_post_quantiles(
        posts, ["score", "view_count", "body_bytes"]
    )


def approx_hot_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts with a large share of the raw vote rows, to detect viral posts and skewed keys before a load."""
    return estimates.find_hot_posts(read_votes(spark, data_dir))

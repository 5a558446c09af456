"""Detect days on which a post received far more votes than expected for its type and age.

The model is one age curve per post type: the expected daily share of a post's votes at each age. Posts are weighted
equally, so viral or manipulated posts cannot skew the curve. A post's baseline is estimated from its other days
(leave-one-out), so popularity alone is never flagged and a spike cannot inflate its own baseline.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    log,
    percentile_approx,
    sequence,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.functions.posts import is_answer, is_question
from tallyhouse.functions.times import SECONDS_PER_HOUR, time_bucket_start, time_bucket
from tallyhouse.functions.votes import VOTE_COUNTS, count_votes, sum_vote_counts
from tallyhouse.models.evaluation import write_metrics
from tallyhouse.operators.sizing import repartition_by_row_count
from tallyhouse.storage.lakehouse import Lakehouse
from tallyhouse.storage.outputs import write_output
from tallyhouse.storage.scratch import materialize_counted, materialize_with

# Each day is also compared with the post's votes in a rolling window of this many days on either side.
NEIGHBOURHOOD_DAYS = 14

# A post still in its first day has no baseline yet, so it is compared with this quantile of first-day vote counts.
BUSY_DAY_QUANTILE = 0.95

# Minimum share of downvotes to label a flagged day a pile-on, or of upvotes to label it a boost.
ONE_SIDED_SHARE = 0.8


def _age_band(age: Column) -> Column:
    """Bucket an age in days into bands that double in width: 0, 1, 2 to 3, 4 to 7, and so on."""
    return when(age > 0, length(F.bin(age))).otherwise(0)


def _band_start_age(band: Column) -> Column:
    return floor(F.pow(lit(2), band - 1))


def _days_in_band(band: Column, last_age: Column) -> Column:
    """Return the number of days in ``band`` up to and including ``last_age``."""
    return least(_band_start_age(band + 1), last_age + 1) - _band_start_age(band)


def _post_age_days(hour: Column) -> Column:
    """Return a post's age in days at an ``hour`` bucket. Votes that predate the post count toward its first day."""
    return greatest(floor((hour - col("posted_hour")) / 24), lit(0)).cast("int")


def post_days(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Count votes per dated post and ``age_days``, adding the post's ``kind`` and total ``post_votes``.

    Days are measured from the hour the post was created. With calendar days, a post created late in the evening
    would have its first-day votes attributed to its second day.
    """
    hour = time_bucket(col("creation_date"), SECONDS_PER_HOUR)
    kind = (
        when(is_question(), "question").when(is_answer(), "answer").otherwise("other")
    )
    dated_posts = (
        posts.filter(isnotnull("creation_date"))
        .select("id", kind, hour)
        .toDF("post_id", "kind", "posted_hour")
    )
    hourly_votes, row_count = materialize_counted(
        votes.groupBy("post_id", hour.alias("hour")).agg(*count_votes()), "post-hours"
    )
    # A single task joins, aggregates and sorts a post's hourly rows, so it holds several copies of them in memory.
    return (
        repartition_by_row_count(hourly_votes, row_count, "post_id")
        .join(dated_posts, "post_id")
        .groupBy(*dated_posts.columns, _post_age_days(col("hour")).alias("age_days"))
        .agg(*sum_vote_counts(), F.max("hour").alias("last_hour"))
        .withColumn(
            "post_votes", F.sum("total_votes").over(Window.partitionBy("post_id"))
        )
    )


def fit_age_curves(daily_votes: DataFrame) -> DataFrame:
    """Compute, per ``kind`` and age ``band``, the ``daily_share`` of a post's votes, the cumulative ``share_before``
    the band, and the ``busy_day`` vote count quantile.

    There are three kinds and at most 32 bands. A post contributes exposure only for the days up to its ``last_age``.
    """
    vote_share = col("total_votes") / col("post_votes")
    band_shares = daily_votes.groupBy(
        "kind", _age_band(col("age_days")).alias("band")
    ).agg(
        F.sum(vote_share).alias("share"),
        percentile_approx("total_votes", BUSY_DAY_QUANTILE).alias("busy_day"),
    )
    # Each post's shares add up to 1, so their sum is the post count.
    exposure = (
        daily_votes.groupBy("kind", "last_age")
        .agg(F.sum(vote_share).alias("posts"))
        .withColumn("band", explode(sequence(lit(0), _age_band(col("last_age")))))
        .groupBy("kind", "band")
        .agg(
            F.sum(col("posts") * _days_in_band(col("band"), col("last_age"))).alias(
                "days"
            )
        )
    )
    preceding_bands = (
        Window.partitionBy("kind")
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    band_width = _band_start_age(col("band") + 1) - _band_start_age(col("band"))
    share_before = zeroifnull(
        F.sum(col("daily_share") * band_width).over(preceding_bands)
    )
    return (
        exposure.join(band_shares, ["kind", "band"], "left")
        .select(
            "kind",
            "band",
            (zeroifnull("share") / col("days")).alias("daily_share"),
            "busy_day",
        )
        .withColumn("share_before", share_before)
    )


def score_days(daily_votes: DataFrame, curves: DataFrame) -> DataFrame:
    """Add each day's ``expected_votes`` and ``surprise``, an approximate z-score of the votes above that number."""
    last_age_curves = curves.drop("busy_day").toDF(
        "kind", "last_band", "last_daily_share", "last_share_before"
    )
    cumulative_share = col("last_share_before") + col(
        "last_daily_share"
    ) * _days_in_band(col("last_band"), col("last_age"))
    # Vote counts on the other days are usually small, so the baseline uses their upper confidence bound.
    observed = col("total_votes")
    expected = col("expected_votes")
    baseline = try_divide(
        (sqrt(col("post_votes") - observed) + 1) ** 2,
        cumulative_share - col("daily_share"),
    )
    expected_for_age = coalesce(
        when(col("last_age") > 0, baseline * col("daily_share")), "busy_day"
    )

    # Activity sustained over weeks indicates organic interest rather than manipulation.
    post_window = Window.partitionBy("post_id").orderBy("age_days")
    rolling_votes = F.sum("total_votes").over(
        post_window.rangeBetween(-NEIGHBOURHOOD_DAYS, NEIGHBOURHOOD_DAYS)
    )
    rolling_avg = (rolling_votes - observed) / (2 * NEIGHBOURHOOD_DAYS)

    poisson_deviance = 2 * (observed * log(observed / expected) - (observed - expected))
    return (
        daily_votes.withColumns(
            {
                "band": _age_band(col("age_days")),
                "last_band": _age_band(col("last_age")),
            }
        )
        .join(broadcast(curves), ["kind", "band"])
        .join(broadcast(last_age_curves), ["kind", "last_band"])
        .withColumn("expected_votes", greatest(expected_for_age, rolling_avg))
        .withColumn(
            "surprise",
            when(observed > expected, sqrt(F.abs(poisson_deviance))).otherwise(0.0),
        )
    )


def detect_anomalies(
    lake: Lakehouse,
    posts: DataFrame,
    votes: DataFrame,
    min_surprise: float = 5.0,
    min_ratio: float = 4.0,
) -> DataFrame:
    """Return the post days that reach both ``min_surprise`` and ``min_ratio`` times their expected votes.

    ``pattern`` labels each day a ``boost`` (mostly upvotes), ``pile_on`` (mostly downvotes) or ``surge`` (mixed).
    """
    daily_counts, last_hour = materialize_with(
        post_days(posts, votes), "post-days", zeroifnull(F.max("last_hour"))
    )
    day_start = time_bucket_start(
        col("posted_hour") + col("age_days") * 24, SECONDS_PER_HOUR
    )
    daily_votes = daily_counts.withColumns(
        {"day_start": day_start, "last_age": _post_age_days(lit(last_hour))}
    )

    model_dir = lake.models / "vote_anomalies"
    curves = write_output(fit_age_curves(daily_votes), model_dir / "age_curves")
    threshold = col("total_votes") * ONE_SIDED_SHARE
    pattern = when(col("downvotes") >= threshold, "pile_on").when(
        col("upvotes") >= threshold, "boost"
    )
    anomalies = write_output(
        score_days(daily_votes, curves)
        .filter(
            (col("surprise") >= min_surprise)
            & (col("total_votes") >= col("expected_votes") * min_ratio)
        )
        .select(
            "post_id",
            "day_start",
            "kind",
            "age_days",
            *VOTE_COUNTS,
            "expected_votes",
            "surprise"
        )
        .withColumn("pattern", pattern.otherwise("surge")),
        model_dir / "scores",
    )
    scored_count = daily_counts.select(count("*")).scalar()
    write_metrics(
        model_dir,
        anomalies.agg(count("*").alias("flagged")).withColumn("scored", scored_count),
    )
    return anomalies


def with_reversal_counts(
    anomalies: DataFrame, posts: DataFrame, votes: DataFrame, reversals: DataFrame
) -> DataFrame:
    """Add ``reversed_votes``, the number of each flagged day's votes that were later retracted or invalidated.

    A high count confirms the anomaly. A low count means either organic interest or manipulation not yet moderated.
    """
    reversed_votes = votes.join(
        reversals.select(col("vote_id").alias("id")).distinct(), "id"
    )
    counts = post_days(posts, reversed_votes).select(
        "post_id", "age_days", col("total_votes").alias("reversed_votes")
    )
    return anomalies.join(counts, ["post_id", "age_days"], "left").fillna(
        0, "reversed_votes"
    )

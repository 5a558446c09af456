"""Tests evaluating the models on held-out data against simple baselines computed in this module."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.models import classifier, evaluation, queries, tagging
from tallyhouse.plans.current import current_posts
from tests.builders import (
    to_datetime,
    make_dataframe,
    post,
    posts,
    vote,
    write_deliveries,
)
from tests.comparison import reference_rows, collect_sorted

MODELS = [
    queries.predict_question_closing,
    queries.suggest_question_tags,
    queries.predict_answer_acceptance,
    queries.forecast_post_votes,
    queries.segment_authors,
    queries.recommend_answerer_tags,
    queries.detect_vote_anomalies,
    queries.detect_feed_anomalies,
]


def area_under_roc(labels, scores) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def dated_posts(data_dir: str, post_type_id: int) -> dict[int, dict]:
    rows = reference_rows("current_posts", data_dir)
    return {
        row["id"]: row
        for row in rows
        if row["post_type_id"] == post_type_id and row["creation_date"]
    }


def is_new(row: dict) -> bool:
    return row["creation_date"].year >= 2023


def tags_by_question(data_dir: str) -> dict[int, set[str]]:
    tags = defaultdict(set)
    for row in reference_rows("question_tags", data_dir):
        tags[row["question_id"]].add(row["tag"])
    return tags


def ranked_tags(result_df, top_k: int) -> dict[int, set[str]]:
    rankings = defaultdict(dict)
    for entity_id, rank, tag in result_df.collect():
        rankings[entity_id][tag] = rank
    assert all(
        sorted(tag_ranks.values()) == list(range(1, top_k + 1))
        for tag_ranks in rankings.values()
    )
    return {entity_id: set(tag_ranks) for entity_id, tag_ranks in rankings.items()}


@pytest.mark.parametrize(
    ("delivery", "least_area"), [("sample_dir", 0.6), ("large_sample_dir", 0.68)]
)
def test_close_risk_ranks_closed_questions_higher(spark, request, delivery, least_area):
    data_dir = request.getfixturevalue(delivery)
    scores = queries.predict_question_closing(spark, data_dir).toPandas()
    labels = {
        question_id: row["closed_date"] is not None
        for question_id, row in dated_posts(data_dir, 1).items()
        if is_new(row)
    }
    assert sorted(zip(scores.question_id, scores.closed)) == sorted(labels.items())
    assert scores.close_risk.between(0, 1).all()
    assert area_under_roc(scores.closed, scores.close_risk) >= least_area


def test_acceptance_probability_ranks_accepted_answers_higher(spark, sample_dir):
    scores = queries.predict_answer_acceptance(spark, sample_dir).toPandas()
    questions = {
        question_id: row
        for question_id, row in dated_posts(sample_dir, 1).items()
        if is_new(row)
    }
    labels = [
        (
            answer_id,
            row["parent_id"],
            questions[row["parent_id"]]["accepted_answer_id"] == answer_id,
        )
        for answer_id, row in dated_posts(sample_dir, 2).items()
        if row["parent_id"] in questions
    ]
    assert sorted(zip(scores.answer_id, scores.question_id, scores.accepted)) == sorted(
        labels
    )
    assert area_under_roc(scores.accepted, scores.accept_chance) >= 0.6


def test_suggested_tags_beat_most_frequent_baseline(spark, sample_dir):
    questions = dated_posts(sample_dir, 1)
    tags = tags_by_question(sample_dir)
    suggested = ranked_tags(queries.suggest_question_tags(spark, sample_dir), 3)
    train_tag_counts = Counter(
        tag
        for question_id, row in questions.items()
        if not is_new(row)
        for tag in tags[question_id]
    )
    baseline_tags = {tag for tag, _ in train_tag_counts.most_common(3)}

    assert set(suggested) == {
        question_id for question_id, row in questions.items() if is_new(row)
    }
    assert set().union(*suggested.values()) <= set(train_tag_counts)
    hits = sum(
        bool(suggested[question_id] & tags[question_id]) for question_id in suggested
    )
    assert hits >= 1.5 * sum(
        bool(baseline_tags & tags[question_id]) for question_id in suggested
    )


def test_recommended_tags_are_unseen_and_beat_popularity_baseline(
    spark, large_sample_dir
):
    tags = tags_by_question(large_sample_dir)
    train_tags = defaultdict(set)
    holdout_tags = defaultdict(set)
    for answer in dated_posts(large_sample_dir, 2).values():
        if answer["owner_user_id"] not in (None, -1) and tags[answer["parent_id"]]:
            (holdout_tags if is_new(answer) else train_tags)[
                answer["owner_user_id"]
            ] |= tags[answer["parent_id"]]
    popular_tags = [
        tag
        for tag, _ in Counter(
            tag for user_tags in train_tags.values() for tag in user_tags
        ).most_common()
    ]
    recommended = ranked_tags(
        queries.recommend_answerer_tags(spark, large_sample_dir), 5
    )

    assert set(recommended) == set(train_tags)
    assert all(
        recommended[user] <= set(popular_tags) - train_tags[user] for user in train_tags
    )
    baseline_hits = sum(
        bool(
            holdout_tags[user]
            & {*[tag for tag in popular_tags if tag not in train_tags[user]][:5]}
        )
        for user in train_tags
    )
    assert (
        sum(bool(holdout_tags[user] & recommended[user]) for user in train_tags)
        >= 1.15 * baseline_hits
    )


def test_vote_forecast_beats_best_constant_baseline(spark, sample_dir):
    creation_times = {
        row["id"]: row["creation_date"]
        for row in reference_rows("current_posts", sample_dir)
    }
    vote_counts = {
        post_id: [0, 0]
        for post_id, time in creation_times.items()
        if time and to_datetime("2023-01-01") <= time < to_datetime("2023-11-01")
    }
    for row in reference_rows("current_votes", sample_dir):
        if row["post_id"] in vote_counts and (
            age := row["creation_date"] - creation_times[row["post_id"]]
        ) < timedelta(60):
            vote_counts[row["post_id"]][age >= timedelta(7)] += 1

    scores = queries.forecast_post_votes(spark, sample_dir).toPandas()
    assert {
        row.post_id: [row.early_votes, row.later_votes] for row in scores.itertuples()
    } == vote_counts
    assert (scores.forecast >= 0).all()
    actual = np.log1p(scores.later_votes)
    assert math.sqrt(
        ((np.log1p(scores.forecast) - actual) ** 2).mean()
    ) <= 0.8 * actual.std(ddof=0)


@pytest.mark.parametrize("delivery", ["sample_dir", "large_sample_dir"])
def test_author_segments_have_low_within_cluster_variance(spark, request, delivery):
    data_dir = request.getfixturevalue(delivery)
    feature_columns = ["questions", "answers", "upvotes", "downvotes"]
    result_df = queries.segment_authors(spark, data_dir)
    authors = [
        row
        for row in reference_rows("author_scorecard", data_dir)
        if row["questions"] + row["answers"]
    ]
    assert collect_sorted(result_df.drop("segment")) == sorted(
        (row["user_id"], *map(row.get, feature_columns)) for row in authors
    )

    segmented = result_df.toPandas()
    features = np.log1p(segmented[feature_columns])
    within_cluster_sse = (
        ((features - features.groupby(segmented.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(segmented.segment) == set(range(5))
    assert (
        within_cluster_sse
        <= 0.35 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def test_flags_injected_manipulation_but_not_viral_posts(spark, tmp_path):
    rng, start = Random(3), to_datetime("2023-01-01")
    normal_votes = [
        (post_id, 2, rng.expovariate(0.2))
        for post_id in range(300)
        for _ in range(rng.randrange(25))
    ]
    viral_votes = [(7, 2, rng.expovariate(0.2)) for _ in range(3_000)]
    injected_votes = [(1, 2, 90.5)] * 20 + [(2, 3, 45.5)] * 15
    data_dir = write_deliveries(
        tmp_path,
        raw_posts=[post(post_id, created=start) for post_id in range(300)],
        raw_votes=[
            vote(vote_id, post_id, vote_type, start + timedelta(age))
            for vote_id, (post_id, vote_type, age) in enumerate(
                normal_votes + viral_votes + injected_votes
            )
        ],
    )
    anomalies_df = queries.detect_vote_anomalies(spark, data_dir)
    assert collect_sorted(anomalies_df, "post_id", "age_days", "pattern") == [
        (1, 90, "boost"),
        (2, 45, "pile_on"),
    ]


def test_popular_post_created_just_before_midnight_is_not_flagged(spark, tmp_path):
    rng = Random(5)
    creation_times = {
        post_id: to_datetime("2023-01-01") + timedelta(hours=post_id % 12)
        for post_id in range(200)
    }
    creation_times[7] = to_datetime("2023-01-01 23:55")
    voted_post_ids = [
        post_id
        for post_id in creation_times
        for _ in range(500 if post_id == 7 else 10)
    ]
    data_dir = write_deliveries(
        tmp_path,
        raw_posts=[
            post(post_id, created=time) for post_id, time in creation_times.items()
        ],
        raw_votes=[
            *(
                vote(
                    n,
                    post_id,
                    time=creation_times[post_id] + timedelta(rng.expovariate(4)),
                )
                for n, post_id in enumerate(voted_post_ids)
            ),
            *(vote(-n, 3, time="2023-01-31 01:00") for n in range(1, 20)),
        ],
    )
    anomalies_df = queries.detect_vote_anomalies(spark, data_dir)
    assert collect_sorted(anomalies_df, "post_id", "day_start", "age_days") == [
        (3, to_datetime("2023-01-30 03:00"), 29)
    ]


def test_flags_first_day_manipulation_even_if_day_is_incomplete(spark, tmp_path):
    rng, start = Random(4), to_datetime("2023-01-01")
    normal_votes = [
        (post_id, rng.expovariate(0.7))
        for post_id in range(300)
        for _ in range(rng.randrange(25))
    ]
    injected_votes = [(300, 0.5)] * 80 + [(300, 3)] + [(301, 60.2)] * 120
    data_dir = write_deliveries(
        tmp_path,
        raw_posts=[
            *(post(post_id, created=start) for post_id in range(301)),
            post(301, created=start + timedelta(60)),
        ],
        raw_votes=[
            vote(n, post_id, time=start + timedelta(age))
            for n, (post_id, age) in enumerate(normal_votes + injected_votes)
        ],
    )
    assert collect_sorted(
        queries.detect_vote_anomalies(spark, data_dir), "post_id", "age_days"
    ) == [(300, 0), (301, 0)]


def test_flagged_days_have_elevated_vote_reversal_rate(spark, large_sample_dir):
    anomalies = queries.detect_feed_anomalies(spark, large_sample_dir).toPandas()
    feed_metadata, reversals_metadata = (
        pq.read_metadata(f"{large_sample_dir}/vote_{name}.parquet")
        for name in ("feed", "reversals")
    )
    assert (anomalies.reversed_votes <= anomalies.total_votes).all()
    assert (
        anomalies.reversed_votes.sum() / anomalies.total_votes.sum()
        > 5 * reversals_metadata.num_rows / feed_metadata.num_rows
    )


def test_close_risk_learns_all_predictive_words_in_large_vocabulary(spark, tmp_path):
    def make_question(post_id, year, word_id):
        closed_date = to_datetime("2023-05-01") if word_id % 10 == 0 else None
        return post(
            post_id,
            created=f"{year}-03-01",
            title=f"word{word_id}".encode(),
            closed_date=closed_date,
        )

    train_posts = [
        make_question(post_id, 2022, post_id % 6_000) for post_id in range(36_000)
    ]
    holdout_posts = [
        make_question(-1 - word_id, 2023, word_id) for word_id in range(6_000)
    ]
    scores_df = queries.predict_question_closing(
        spark, write_deliveries(tmp_path, raw_posts=train_posts + holdout_posts)
    )
    high_risk_word_ids = {
        -1 - question_id
        for (question_id,) in collect_sorted(
            scores_df.where("close_risk > 0.2"), "question_id"
        )
    }
    assert high_risk_word_ids == set(range(0, 6_000, 10))


@pytest.mark.parametrize("model", MODELS)
def test_model_handles_empty_and_messy_input(spark, empty_dir, messy_dir, model):
    empty_result_df = model(spark, empty_dir)
    messy_result_df = model(spark, messy_dir)
    assert (
        empty_result_df.count() == 0
        and empty_result_df.dtypes == messy_result_df.dtypes
    )
    assert not messy_result_df.toPandas().isna().any(axis=None)


@pytest.mark.parametrize(
    ("model", "hidden", "outputs"),
    [
        (
            queries.predict_question_closing,
            "closed_date",
            ("question_id", "close_risk"),
        ),
        (
            queries.predict_answer_acceptance,
            "accepted_answer_id",
            ("answer_id", "accept_chance"),
        ),
        (queries.suggest_question_tags, "tags", ("question_id", "place", "tag")),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, sample_dir, tmp_path, model, hidden, outputs
):
    post_rows = reference_rows("current_posts", sample_dir)
    masked_rows = [
        row | {hidden: None} if row["creation_date"] and is_new(row) else row
        for row in post_rows
    ]
    predictions = collect_sorted(model(spark, sample_dir), *outputs)
    masked_predictions = collect_sorted(
        model(spark, write_deliveries(tmp_path, raw_posts=masked_rows)), *outputs
    )
    assert masked_predictions == [pytest.approx(row, abs=1e-6) for row in predictions]


def test_scores_are_constant_without_training_data(spark, sample_dir, tmp_path):
    rows = pq.read_table(Path(sample_dir, "raw_posts.parquet")).to_pylist()
    data_dir = write_deliveries(
        tmp_path,
        raw_posts=[row for row in rows if row["creation_date"] and is_new(row)],
    )
    assert set(
        collect_sorted(queries.predict_question_closing(spark, data_dir), "close_risk")
    ) == {(0.5,)}
    assert set(
        collect_sorted(queries.forecast_post_votes(spark, data_dir), "forecast")
    ) == {(0.0,)}


def test_forecast_and_segmentation_handle_single_training_post(spark, tmp_path):
    raw_posts = [post(1, created="2022-03-01", owner_user_id=5), post(2)]
    data_dir = write_deliveries(
        tmp_path, raw_posts=raw_posts, raw_votes=[vote(1, time="2022-03-20")]
    )
    assert collect_sorted(queries.forecast_post_votes(spark, data_dir)) == [
        (2, 0, 0, pytest.approx(1.0))
    ]
    assert collect_sorted(queries.segment_authors(spark, data_dir)) == [
        (5, 1, 0, 1, 0, 0)
    ]


def test_suggests_all_tags_from_small_vocabulary_and_reports_hit_rate(spark, lake):
    raw_df = posts(
        spark,
        post(1, created="2022-01-01", tags=b"|a|b|"),
        post(2, tags=b"|b|c|"),
        post(3, tags=b"|c|"),
    )
    questions_df = current_posts(
        raw_df, "post_type_id", "creation_date", "body", "title", "tags"
    )
    assert collect_sorted(tagging.suggest_tags(lake, questions_df, 2023)) == [
        (2, 1, "a"),
        (2, 2, "b"),
        (3, 1, "a"),
        (3, 2, "b"),
    ]
    assert evaluation.read_metrics(lake.models / "question_tags") == {
        "scored": 2,
        "hits": 1,
        "hit_share": 0.5,
    }


def test_roc_auc_gives_half_credit_to_tied_scores(spark):
    scores_df = make_dataframe(
        spark,
        "label boolean, chance double",
        [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1)],
    )
    assert collect_sorted(classifier.roc_summary(scores_df)) == [(4, 0.875)]

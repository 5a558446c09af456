"""Tests comparing approximate and heuristic results against exact values."""

import math
from collections import Counter

import pytest

from tallyhouse.analytics import queries
from tallyhouse.definitions import load_definition
from tests.comparison import reference_rows, collect_sorted, run_sql


@pytest.fixture(params=["large_sample_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_post_counts_are_within_five_percent(spark, data_dir):
    exact_rows = run_sql(
        """
        SELECT grain, if(grain = 'all', 'all', left(creation_date::VARCHAR, width)) AS label,
               count(*) AS row_count, count(DISTINCT post_id) AS posts
        FROM raw_votes, (VALUES ('day', 10), ('month', 7), ('year', 4), ('all', 0)) AS grains(grain, width)
        WHERE post_id <> -1 AND creation_date NOTNULL
        GROUP BY ALL ORDER BY ALL
        """,
        data_dir,
    ).to_pylist()
    for actual, expected in zip(
        collect_sorted(queries.approx_voted_posts(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert actual[:3] == (
            expected["grain"],
            expected["label"],
            expected["row_count"],
        )
        assert abs(actual[3] - expected["posts"]) <= max(2, 0.05 * expected["posts"])


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact_rows = run_sql(
        f"""
        SELECT post_type_id, year(creation_date) AS year, measure, list(value ORDER BY value) AS sorted
        FROM (SELECT *, octet_length(body) AS body_bytes FROM ({load_definition("current_posts")}))
        UNPIVOT (value FOR measure IN (score, view_count, body_bytes))
        WHERE post_type_id IN (1, 2) AND creation_date NOTNULL
        GROUP BY ALL
        """,
        data_dir,
    ).to_pylist()
    values_by_group = {
        (row["post_type_id"], row["year"], row["measure"]): row["sorted"]
        for row in exact_rows
    }
    actual = collect_sorted(queries.approx_post_quantiles(spark, data_dir))
    assert [row[:4] for row in actual] == [
        (*group, percentile)
        for group in sorted(values_by_group)
        for percentile in (50, 90, 99)
    ]
    for *group, percentile, count, estimate in actual:
        values = values_by_group[tuple(group)]
        min_rank = math.floor((percentile - 0.5) * count / 100)
        max_rank = math.ceil((percentile + 0.5) * count / 100)
        assert (
            count == len(values) and estimate in values[max(min_rank - 1, 0) : max_rank]
        )


def test_hot_posts_match_exact_heavy_hitters(spark, data_dir):
    vote_counts = Counter(
        run_sql("SELECT post_id FROM raw_votes WHERE post_id <> -1", data_dir)[
            "post_id"
        ].to_pylist()
    )
    total = vote_counts.total()
    expected = sorted(
        (post_id, count, total)
        for post_id, count in vote_counts.items()
        if count * 500 >= total
    )
    assert collect_sorted(queries.approx_hot_posts(spark, data_dir)) == expected


def test_tag_communities_cover_linked_tags_and_are_labeled_by_min_tag(spark, data_dir):
    weighted_degrees = Counter()
    for edge in reference_rows("tag_cooccurrence", data_dir):
        weighted_degrees.update(
            {edge["tag_a"]: edge["together"], edge["tag_b"]: edge["together"]}
        )
    actual = collect_sorted(queries.tag_communities(spark, data_dir))
    community_by_tag = {tag: label for tag, label, _ in actual}
    assert [(tag, weight) for tag, _, weight in actual] == sorted(
        weighted_degrees.items()
    )
    assert all(
        label <= tag and community_by_tag[label] == label
        for tag, label in community_by_tag.items()
    )


def test_tag_communities_are_deterministic_and_have_high_modularity(spark, sample_dir):
    actual = collect_sorted(queries.tag_communities(spark, sample_dir))
    assert actual == collect_sorted(queries.tag_communities(spark, sample_dir))

    community_by_tag = {tag: label for tag, label, _ in actual}
    volumes = Counter()
    for _, label, weight in actual:
        volumes[label] += weight
    edges = reference_rows("tag_cooccurrence", sample_dir)
    internal_weight = sum(
        edge["together"]
        for edge in edges
        if community_by_tag[edge["tag_a"]] == community_by_tag[edge["tag_b"]]
    )
    modularity = 2 * internal_weight / volumes.total() - sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )
    assert modularity >= 0.55

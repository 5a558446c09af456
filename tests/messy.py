"""Generate synthetic low-cardinality deliveries with frequent ties, duplicates, nulls and boundary cases."""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tallyhouse.sources.datasets import VOTES
from tests.builders import write_deliveries

POST_IDS = [*range(1, 70), -1, 1000000001, 1000000010, 2**40, None]
USERS = [*range(1, 16), 1, 1, 1, 2, 2, -1, None]
YEARS = [2022, 2022, 2023, 2023, 2023, 2024]

# Month and year boundaries, plus a nonexistent local time in the US daylight saving gap.
BASE_TIMESTAMPS = [
    datetime(2022, 1, 1),
    datetime(2022, 5, 1),
    datetime(2023, 1, 1),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 5, 1),
]
MINUTE_OFFSETS = [
    timedelta(minutes=minutes)
    for minutes in (0, 0, 30, 60, -30, 24 * 60, 168 * 60, -168 * 60)
]
MICROSECOND_OFFSETS = [
    timedelta(microseconds=microseconds) for microseconds in (0, 0, 0, 1, -1)
]

TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "é",
    "é",
    "z",
    "🙂",
    "￮",
    "<p>one</p>\n<code>x</code>",
    "x" * 40,
    "x" * 41,
]
TAGS = [
    None,
    "",
    "||",
    "|a|b|",
    "<B><a>",
    "| c# |A|a|",
    "<É><é><z>",
    "|b|c#|z|",
    "|\ta|",
    "<🙂><￮>",
    "x.y|a",
]

# A mix of valid and deliberately malformed strings.
NUMERIC_STRINGS = [
    *(
        None,
        "",
        "  ",
        "17",
        " 17 ",
        "17.0",
        "-3",
        "-0",
        "0" * 30 + "7",
        "17.00",
        "17.",
        "17.5",
        "+4",
        "1e3",
        "n/a",
    ),
    *(
        "17\n",
        "\t17",
        "٣",
        "2147483647",
        "2147483648",
        "-2147483648",
        "9223372036854775807.0",
        "9223372036854775808",
    ),
]
TIMESTAMP_STRINGS = [
    *(
        None,
        "",
        "2023-02-28",
        " 2023-02-28 ",
        "2023-02-29",
        "2024-02-29",
        "0001-01-01",
        "0000-01-01",
        "1582-10-10",
    ),
    *(
        "2023-2-3",
        "28/02/2023",
        "2023-02-28Z",
        "2023-02-28T",
        "2023-02-28\n",
        "2023-03-12T02:30:00",
        "2023-13-01",
    ),
    *(
        "2023-02-28 23:59:59.999999Z",
        "2023-02-28 23:59:60",
        "2023-02-28 24:00:00",
        "2023-02-28T10:00",
        "2023",
    ),
    *(
        "2023-02-28T10:00:00.5",
        "2023-02-28T10:00:00.1234567",
        "2023-02-28T10:00:00.",
        "2023-02-28T10:00:00+01:00",
    ),
]
OBJECT_PATHS = [
    *(
        "bronze/votes/2022/a.parquet",
        "bronze/votes/_2023/b.parquet",
        "bronze/votes/2022_2023/c.parquet",
    ),
    *(
        "bronze/votes/2022/2022.parquet",
        "bronze/votes/year=2022/d.parquet",
        "bronze/votes/202207/e.parquet",
    ),
    *(
        "bronze/votes/x\\2023\\f.parquet",
        "bronze/votes/2023/g.PARQUET",
        "bronze/votes/2023/h.parquet ",
    ),
    *(
        "bronze/votes/2023/i.parquet/",
        "bronze/votes/a-2022-b.parquet",
        "bronze/votes_old/2022/j.parquet",
    ),
    *(
        "bronze/vacant/",
        "bronze/logs/",
        "bronze/logs/k.log",
        "bronze//l.parquet",
        "bronze/m.parquet",
        "silver/x/n",
    ),
]


def _time(random: Random) -> datetime | None:
    return (
        None
        if random.random() < 0.08
        else random.choice(BASE_TIMESTAMPS)
        + random.choice(MINUTE_OFFSETS)
        + random.choice(MICROSECOND_OFFSETS)
    )


def _random_vote(random: Random) -> dict:
    return {
        "id": None if random.random() < 0.02 else random.randrange(900) * 2**20,
        "post_id": random.choice(POST_IDS + [1] * 25 + [2] * 10 + [99]),
        "vote_type_id": random.choice(
            [2] * 8 + [5] * 6 + [3, 3, 8, 8, 9, 9, 18, 20, 21, 32, 33, 99, -1, None]
        ),
        "creation_date": _time(random),
        "user_id": random.choice(USERS),
        "bounty_amount": random.choice([None, None, 0, 50, 100, 500]),
        "source_year": random.choice(YEARS),
    }


def _random_post(random: Random) -> dict:
    post_id = random.choice(POST_IDS)
    is_question = post_id is not None and post_id <= 20
    row = {
        "id": post_id,
        "post_type_id": random.choice(
            [1 if is_question else 2] * 25 + [1, 2, 5, 11, 16, 17, 2**33, 2**34, None]
        ),
        "accepted_answer_id": (
            random.choice([post_id + 20] * 3 + [post_id + 40, 1, 33, 99, None])
            if is_question
            else None
        ),
        "parent_id": random.choice([(post_id or 0) % 20] * 6 + [1, 1, 30, 99, None]),
        "tags": random.choice(TAGS),
        "source_year": random.choice(YEARS),
    }
    for column in (
        "creation_date",
        "last_edit_date",
        "last_activity_date",
        "community_owned_date",
    ):
        row[column] = _time(random)
    row["closed_date"] = random.choice([None, BASE_TIMESTAMPS[0]])
    for column in ("owner_user_id", "last_editor_user_id"):
        row[column] = random.choice(USERS)
    for column in (
        "score",
        "view_count",
        "answer_count",
        "comment_count",
        "favorite_count",
    ):
        row[column] = random.choice([None, -1, 0, 2, 10])
    for column in (
        "owner_display_name",
        "last_editor_display_name",
        "body",
        "title",
        "content_license",
    ):
        row[column] = random.choice(TEXTS)
    return row


def _generate_rows_with_duplicates(
    random: Random, make_row, count: int, tiebreak_columns: list[str]
) -> list[dict]:
    """Generate ``count`` rows plus duplicates that are either exact or differ in some of ``tiebreak_columns``."""
    rows = []
    for _ in range(count):
        rows.append(make_row(random))
        while random.random() < 0.45:
            other_row = make_row(random)
            rows.append(
                rows[-1]
                | {
                    column: other_row[column]
                    for column in tiebreak_columns
                    if random.random() < 0.4
                }
            )
    random.shuffle(rows)
    return rows


def write_messy_deliveries(output_dir: Path, seed: int) -> str:
    random = Random(seed)
    vote_tiebreak_columns = [
        "post_id",
        "vote_type_id",
        "user_id",
        "bounty_amount",
        "source_year",
    ]
    post_tiebreak_columns = ["body", "title", "tags", "parent_id", "source_year"]
    raw_posts = _generate_rows_with_duplicates(
        random, _random_post, 200, post_tiebreak_columns
    )

    # Load 2 has both datasets, load 5 only one year of votes, and load 7 only posts, some of them unchanged.
    vote_reloads = [
        row | {"load_no": 2}
        for row in _generate_rows_with_duplicates(
            random, _random_vote, 300, vote_tiebreak_columns
        )
    ]
    vote_reloads += [
        _random_vote(random) | {"load_no": 5, "source_year": 2023} for _ in range(200)
    ]
    post_reloads = [
        row | {"load_no": 2}
        for row in _generate_rows_with_duplicates(
            random, _random_post, 40, post_tiebreak_columns
        )
    ]
    post_reloads += [row | {"load_no": 7} for row in random.sample(raw_posts, 60)]
    post_reloads += [
        row | {"load_no": 7, "post_type_id": 2**35}
        for row in random.sample(raw_posts, 15)
    ]

    text_votes = [
        {
            column: random.choice(
                TIMESTAMP_STRINGS if column == "creation_date" else NUMERIC_STRINGS
            )
            for column in VOTES.columns
        }
        | {"source_year": random.choice(YEARS)}
        for _ in range(300)
    ]
    raw_votes = _generate_rows_with_duplicates(
        random, _random_vote, 1200, vote_tiebreak_columns
    )
    arrival_delays = [timedelta(days) for days in (-40, 0, 0, 7, 8, 200)]
    event_times = [row["creation_date"] or datetime(2023, 1, 1) for row in raw_votes]
    vote_feed = [
        row | {"arrived_at": event_time + random.choice(arrival_delays)}
        for row, event_time in zip(raw_votes, event_times)
    ]
    return write_deliveries(
        output_dir,
        raw_votes=raw_votes,
        vote_feed=vote_feed,
        vote_reversals=[
            {"vote_id": row["id"]} for row in random.choices(vote_feed, k=200)
        ],
        raw_posts=raw_posts,
        vote_reloads=vote_reloads,
        post_reloads=post_reloads,
        text_votes=text_votes,
        bronze_objects=[
            {"object_path": path, "size_bytes": size}
            for size, path in enumerate(OBJECT_PATHS)
        ],
    )

"""Small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_dataframe

Document = tuple[int | None, str | None]

# Column names that the operators themselves use.
CLASHING_COLUMNS = (
    *(
        "key_id",
        "key_hash",
        "row",
        "spans",
        "kept",
        "anchor",
        "fingerprint",
        "group",
        "verdict",
        "score",
        "length",
    ),
    *(
        "piece",
        "ids",
        "start",
        "offset",
        "item_id",
        "coverage",
        "tokens",
        "host",
        "block",
        "n_words",
        "a.b",
    ),
)
SYLLABLES = ("ba", "ko", "li", "mu", "ne", "ra", "si", "tö", "vé", "zu", "an", "el")


def generate_text(seed: int, word_count: int) -> str:
    rng = Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(word_count)
    )
    return "".join(
        word + rng.choice([*" " * 12, ", ", ". ", ".\n"]) for word in words
    ).strip()


def edge_case_documents() -> list[Document]:
    """Return rows with null, empty, blank and very long texts, null and extreme IDs, and a duplicate row and ID."""
    return [
        (1, generate_text(1, 80)),
        (2, None),
        (3, ""),
        (4, " \t\r\n\x0b\x0c "),
        (5, generate_text(5, 60_000)),
        (6, generate_text(6, 70)),
        (6, generate_text(6, 70)),
        (7, generate_text(7, 50)),
        (7, generate_text(77, 50)),
        (None, generate_text(8, 60)),
        (None, None),
        (0, "z" * 3_000),
        (
            -(2**63),
            "Ünï\u00a0ΣΑΣ. İ, e\u0301. 漢字、かな。 🙂\x00 it's <|endoftext|>  \n\n\u2003x",
        ),
        (2**63 - 1, "One two"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Document], partitions: int = 3
) -> DataFrame:
    return make_dataframe(spark, "doc_id long, text string", rows).repartition(
        partitions
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as ``collect_sorted``, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])

"""Column expressions for posts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    expr,
    lit,
    lower,
    regexp_extract_all,
)

from tallyhouse.codes import ANSWER, OTHER_POST_TYPE, POST_TYPE_NAMES, QUESTION

# Matches an HTML tag, an entity or a word. Only words are captured, in group 1.
MARKUP_OR_WORD = r"<[^<>]*>|&#?\w+;|([\p{L}\p{M}\p{N}_]+)"

# Matches one tag in a delimited tag string, excluding surrounding spaces.
TAG = "[^<>| ](?:[^<>|]*[^<>| ])?"


def is_question() -> Column:
    return expr(f"post_type_id = {QUESTION}")


def is_answer() -> Column:
    return expr(f"post_type_id = {ANSWER}")


def post_type_name_sql(code_column: str) -> str:
    """Return SQL that maps a post type code to its display name; null and unknown codes map to ``Other``."""
    branches = " ".join(
        f"WHEN {code} THEN '{name}'" for code, name in POST_TYPE_NAMES.items()
    )
    return f"CASE {code_column} {branches} ELSE '{OTHER_POST_TYPE}' END"


def post_type_name(code_column: str) -> Column:
    return expr(post_type_name_sql(code_column))


def has_code(body: Column) -> Column:
    """Return whether an HTML body contains a code sample."""
    return coalesce(body.cast("string").contains("<code"), lit(False))


def word_set(html: Column) -> Column:
    """Extract all distinct lowercase words, ignoring HTML tags and entities. Null input returns an empty array."""
    text = lower(coalesce(html.cast("string"), lit("")))
    return array_remove(
        array_distinct(regexp_extract_all(text, lit(MARKUP_OR_WORD), 1)), ""
    )


def tag_list(tags: Column) -> Column:
    """Parse ``<a><b>`` or ``|a|b|`` into distinct lowercase tags, in order of first appearance."""
    text = lower(coalesce(tags.cast("string"), lit("")))
    return array_distinct(regexp_extract_all(text, lit(TAG), 0))

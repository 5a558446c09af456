"""Allow or block pages by URL using a curated rule list, falling back to mined rules when no listed rule matches."""

import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

from tallyhouse.llm.url_rules import (
    MiningConfig,
    apply_rules,
    mine_rules,
    tokenize_url_part,
)
from tallyhouse.operators.skew import salted_join

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_PART_TAGS = ("host:", "path:", "query:")


class ListedRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase its ASCII letters.

    Returns an empty string if the URL has no ``://``.
    """
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def tokenize_url(url: Column) -> Column:
    return concat(
        *(
            tokenize_url_part(_extract_url_part(url, group), tag)
            for group, tag in enumerate(_PART_TAGS, 1)
        )
    )


def learn_url_rules(
    labelled_urls: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Run ``url_rules.mine_rules`` on rows with a ``url`` and a boolean ``blocked`` label."""
    return mine_rules(
        labelled_urls.select(tokenize_url(col("url")).alias("tokens"), "blocked"),
        config,
    )


def _match_longest_rule(listed_rules: Iterable[ListedRule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest match on ``host`` and ``path``. Block rules win ties."""
    best_match = lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, host, path in sorted(
        listed_rules, key=lambda rule: (len(rule.host + rule.path), rule)
    ):
        is_match = concat(lit("."), "host").endswith(f".{host}") & col(
            "path"
        ).startswith(path)
        rule_struct = struct(
            lit(host + path).alias("rule"), lit(verdict).alias("verdict")
        )
        best_match = coalesce(when(is_match, rule_struct), best_match)
    return best_match


def classify_urls(
    pages: DataFrame, listed_rules: Iterable[ListedRule], mined_rules: DataFrame
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, longest matching listed ``rule`` and ``verdict``.

    If no listed rule matches, a page is blocked when it matches one of ``mined_rules`` and allowed otherwise.
    ``mined_pattern`` and ``mined_confidence`` report the highest-confidence mined match, even if a listed rule applies.
    A URL that is null or has no ``://`` gets an empty host and path and is allowed. Each row is classified by its own
    URL, regardless of its ``page_id``.
    """
    url = coalesce("url", lit(""))
    urls = pages.select(
        "page_id",
        url.alias("url"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    matches = apply_rules(
        urls.select("url", tokenize_url(url).alias("tokens")), mined_rules, "url"
    )
    best_matches = matches.groupBy("url").agg(
        F.max(struct("confidence", "support", "pattern")).alias("mined")
    )
    with_rules = salted_join(urls, best_matches, "url", "left").withColumn(
        "listed", _match_longest_rule(listed_rules)
    )
    return with_rules.select(
        "page_id",
        "host",
        "path",
        "listed.rule",
        coalesce("listed.verdict", when(isnull("mined"), ALLOW).otherwise(BLOCK)).alias(
            "verdict"
        ),
        col("mined.pattern").alias("mined_pattern"),
        col("mined.confidence").alias("mined_confidence"),
    )

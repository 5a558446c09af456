"""Association rules that predict a ``block`` verdict from URL tokens, mined from labelled URLs with FP-growth."""

from dataclasses import dataclass
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    bit_xor,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    forall,
    least,
    length,
    lit,
    lower,
    md5,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.operators.sets import union_all
from tallyhouse.operators.skew import lookup_join
from tallyhouse.storage.scratch import (
    materialize,
    materialize_counted,
    materialize_with,
)

# Longer tokens are replaced with their MD5 digest to bound the size of a rule.
MAX_TOKEN_CHARS = 40
TOKENS_PER_PART = 3


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for rule mining.

    A rule has at most ``max_tokens`` tokens, which must co-occur in at least a ``min_support`` fraction and at least
    ``min_count`` of the blocked examples. At least ``min_confidence`` of the matching examples must be blocked.
    """

    max_tokens: int = 3
    min_support: float = 0.002
    min_count: int = 10
    min_confidence: float = 0.8


def tokenize_url_part(part: Column, tag: str) -> Column:
    """Split a URL component into distinct lowercase alphanumeric tokens, each prefixed with ``tag``."""
    words = array_distinct(regexp_extract_all(lower(part), lit(r"[\p{L}\p{N}]+"), 0))
    return transform(
        words,
        lambda word: concat(
            lit(tag), when(length(word) > MAX_TOKEN_CHARS, md5(word)).otherwise(word)
        ),
    )


def mine_rules(examples: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    """Mine minimal association rules from ``examples`` with ``tokens`` and a boolean ``blocked`` label.

    Each rule has a sorted token ``pattern``, its rarest ``token``, its ``support`` (the number of matching blocked
    examples) and its ``confidence``. Tokens that always co-occur form an equivalence class. The pattern uses the first
    token of each class and ``classes`` lists all members; the rule holds for any combination of one token per class.
    Examples with a null label are ignored. The result is empty if no examples are blocked.
    """
    baskets = examples.groupBy("tokens").agg(
        count_if("blocked").alias("hits"), count("blocked").alias("seen")
    )
    baskets = baskets.withColumn("basket", xxhash64("tokens"))
    baskets, blocked_count = materialize_with(
        baskets, "url-baskets", zeroifnull(F.sum("hits"))
    )
    min_hits = max(config.min_count, ceil(config.min_support * blocked_count), 1)
    aggs = [F.sum("hits").alias("hits"), F.sum("seen").alias("seen")]
    exploded = baskets.withColumn("token", explode("tokens"))
    tokens = (
        exploded.groupBy("token")
        .agg(*aggs, bit_xor("basket").alias("company"))
        .filter(col("hits") >= min_hits)
    )
    classes = tokens.groupBy("company", "hits", "seen").agg(
        sort_array(collect_list("token")).alias("members")
    )
    classes, frequent_count = materialize_counted(
        classes.withColumn("token", col("members")[0]), "url-tokens"
    )
    frequent_tokens = classes.select("hits", "seen", "token")

    itemsets = _mine_frequent_itemsets(
        _build_transactions(baskets, frequent_tokens, frequent_count, config), min_hits
    )
    patterns = itemsets.filter(size("items") <= config.max_tokens).select(
        sort_array("items").alias("pattern")
    )
    by_token = lookup_join(
        patterns.withColumn("token", explode("pattern")),
        frequent_tokens,
        frequent_count,
        "token",
    )
    candidates = by_token.groupBy("pattern").agg(
        F.min(struct("seen", "token")).token.alias("token")
    )

    counts = (
        match_rules(baskets, materialize(candidates, "url-patterns"))
        .groupBy("pattern", "token")
        .agg(*aggs)
    )
    rules = counts.selectExpr(
        "pattern", "token", "hits AS support", "try_divide(hits, seen) AS confidence"
    )
    strong_rules = rules.filter(
        (col("support") >= min_hits) & (col("confidence") >= config.min_confidence)
    )
    strong_rules = materialize(strong_rules, "url-rules")
    redundant = match_rules(
        strong_rules.select(col("pattern").alias("tokens")), strong_rules
    ).filter("tokens != pattern")
    minimal_rules = strong_rules.join(
        redundant.selectExpr("tokens AS pattern"), "pattern", "left_anti"
    )
    members = classes.selectExpr("token AS leader", "members")
    by_class = minimal_rules.withColumn("leader", explode("pattern")).join(
        members, "leader"
    )
    with_classes = by_class.groupBy(*minimal_rules.columns).agg(
        sort_array(collect_list("members")).alias("classes")
    )
    return materialize(with_classes, "url-rules")


def apply_rules(df: DataFrame, rules: DataFrame, key: str) -> DataFrame:
    """Match each ``key`` to every mined rule for which its ``tokens`` include a member of each equivalence class.

    The returned ``pattern`` holds the row's own matching tokens. Rows with the same key must have the same tokens.
    """
    classes = rules.selectExpr("explode(classes) AS members").distinct()
    class_lookup = classes.selectExpr(
        "members[0] AS leader", "explode(members) AS token"
    )
    class_lookup, token_count = materialize_counted(class_lookup, "url-classes")
    known_tokens = lookup_join(
        df.select(key, explode("tokens").alias("token")),
        class_lookup,
        token_count,
        "token",
    )
    tokens_by_key = known_tokens.groupBy(key).agg(
        sort_array(collect_set(struct("leader", "token"))).alias("found")
    )
    matches = match_rules(
        tokens_by_key.withColumn("tokens", col("found.leader")), rules.drop("classes")
    )
    matched_tokens = transform(
        "pattern",
        lambda leader: F.filter("found", lambda x: x.leader == leader)[0].token,
    )
    return matches.select(
        key, sort_array(matched_tokens).alias("pattern"), "support", "confidence"
    )


def match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the materialized ``rules`` whose pattern is a subset of its ``tokens``.

    The rules form an inverted index with their rarest token as the join key, so rows only join to likely matches.
    """
    candidates = lookup_join(
        df.withColumn("token", explode("tokens")), rules, rules.count(), "token"
    )
    return candidates.filter(
        forall("pattern", lambda token: array_contains("tokens", token))
    )


def _build_transactions(
    baskets: DataFrame,
    frequent_tokens: DataFrame,
    frequent_count: int,
    config: MiningConfig,
) -> DataFrame:
    """Build transactions (``items``) from the blocked examples such that every minimal rule's pattern is frequent.

    FP-growth enumerates all subsets of a frequent itemset, which is intractable for a long, repeated URL. To avoid
    this, tokens that are rules on their own become single-item transactions. The rest are split into parts, and each
    combination of ``max_tokens`` parts forms a transaction. This can only overcount, and support is recomputed later.
    """
    flags = frequent_tokens.select(
        "token", (col("hits") / col("seen") >= config.min_confidence).alias("is_rule")
    )
    blocked_tokens = baskets.filter("hits > 0").selectExpr(
        "basket", "hits", "explode(tokens) AS token"
    )
    flagged = lookup_join(blocked_tokens, flags, frequent_count, "token")
    remaining = (
        flagged.filter("NOT is_rule")
        .groupBy("basket", "hits")
        .agg(sort_array(collect_list("token")).alias("rest"))
    )
    combinations = remaining.selectExpr(
        "*",
        f"int(ceil(size(rest) / {TOKENS_PER_PART})) AS parts",
        "-1 AS part",
        "slice(rest, 1, 0) AS items",
    )
    for parts_left in reversed(range(config.max_tokens)):
        next_part_expr = (
            f"explode(sequence(part + 1, greatest(part + 1, parts - 1 - {parts_left})))"
        )
        items_expr = f"concat(items, slice(rest, part * {TOKENS_PER_PART} + 1, {TOKENS_PER_PART}))"
        combinations = combinations.withColumn("part", expr(next_part_expr)).withColumn(
            "items", expr(items_expr)
        )
    singletons = flagged.filter("is_rule").select("hits", array("token").alias("items"))
    return _replicate_rows(
        union_all([singletons, combinations.select("hits", "items")]), "hits"
    ).select("items")


def _replicate_rows(
    df: DataFrame, count_col: str, block_size: int = 10_000
) -> DataFrame:
    """Repeat each row by the count in ``count_col``, spreading large counts across tasks to avoid skew."""
    blocks = df.withColumn(
        "done", explode(sequence(lit(0), col(count_col) - 1, lit(block_size)))
    )
    copies = explode(
        sequence(lit(1), least(col(count_col) - col("done"), lit(block_size)))
    )
    return (
        blocks.repartition(*blocks.columns)
        .withColumn("copy", copies)
        .select(df.columns)
    )


def _mine_frequent_itemsets(transactions: DataFrame, min_count: int) -> DataFrame:
    transactions, transaction_count = materialize_counted(
        transactions, "url-transactions"
    )
    if transaction_count < min_count:
        return transactions.limit(0)
    return (
        FPGrowth(minSupport=(min_count - 0.5) / transaction_count)
        .fit(transactions)
        .freqItemsets
    )

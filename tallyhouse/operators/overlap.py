"""Exact top-k set overlap join that avoids generating all item pairs for high-degree members.

A member *dominates* an item if its degree (the number of items it belongs to) exceeds both ``BUSY_MEMBER_ITEMS``
and the item's member count. The members shared by two items fall into two classes:

* Members that do not dominate both items. These are counted by enumerating item-member-item paths. Each path
  is expanded only through the lower-degree endpoint of a membership (Chiba and Nishizeki, 1985), so there are few.
* Members that dominate both items. These are counted by intersecting the items' dominator lists, whose length is
  bounded by the square root of the number of memberships.

Path enumeration misses pairs that share only dominators. Sampling a few items per dominator gives each item a
threshold, its k-th highest overlap so far, and prefix filtering (Bayardo, Ma and Srikant, 2007) then searches only
for candidates that can reach it. If many high-degree members overlap at random, this search is still quadratic in
their items, like any exact method, but it compares fewer pairs than a self-join and retains only the top ones.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)

from tallyhouse.functions.hashing import digest
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.operators.sets import union_all
from tallyhouse.operators.skew import salted_join, salted_lookups
from tallyhouse.storage.scratch import (
    materialize,
    materialize_counted,
    materialize_with,
)

BUSY_MEMBER_ITEMS = 16

_BLOCK_KEYS = ["first", "second"]


def top_overlaps(memberships: DataFrame, count: int) -> DataFrame:
    """Return each item's top ``count`` ``other`` items by number of ``shared`` members.

    ``memberships`` has the columns ``item`` and ``member``. Ties are broken by the smaller item ID. The result also
    includes the rank (``place``) and both items' member counts (``size`` and ``other_size``).
    """
    memberships, membership_count = materialize_counted(
        memberships.select("item", "member").distinct(), "memberships"
    )
    degrees = {
        "item": memberships.groupBy("item").agg(F.count("*").alias("size")),
        "member": memberships.groupBy("member")
        .agg(F.count("*").alias("reach"))
        .filter("reach > 1"),
    }
    dominates = col("reach") > greatest("size", lit(BUSY_MEMBER_ITEMS))
    with_degrees = salted_lookups(memberships, degrees, membership_count)
    edges = materialize(with_degrees.withColumn("dominates", dominates), "links")

    dominators_by_degree = sort_array(
        collect_list(when(col("dominates"), struct("reach", "member")))
    )
    items = edges.groupBy("item", "size").agg(
        dominators_by_degree["member"].alias("dominators")
    )
    items, max_dominators = materialize_with(
        items, "items", zeroifnull(F.max(size("dominators")))
    )
    pairs = materialize(
        _cooccurrence_pairs(edges, membership_count)
        .withColumn("walks", lit(1))
        .unionByName(
            _sampled_pairs(items, count, membership_count).withColumn("walks", lit(0))
        )
        .groupBy("item", "other")
        .agg(F.sum("walks").alias("walks")),
        "pairs",
    )

    def select_top_pairs(scored: DataFrame) -> DataFrame:
        projected = scored.select("item", "other", "shared", "size", "other_size")
        return top_per_group(projected, ["item"], [desc("shared"), "other"], count)

    with_items = salted_lookups(
        pairs, {"item": items, "other": _alias_as_other(items)}, membership_count
    )
    common_dominators = array_intersect("dominators", "other_dominators")
    top_pairs = select_top_pairs(
        with_items.withColumn("shared", col("walks") + size(common_dominators))
    )
    if max_dominators < 2:
        return top_pairs

    top_pairs = materialize(top_pairs, "best-pairs")
    thresholds = top_pairs.filter(col("place") == count).select("item", "shared")
    probe_items = (
        items.join(thresholds, "item", "left")
        .withColumn("bar", greatest("shared", lit(2)))
        .drop("shared")
    )
    candidates = _candidates(probe_items, items, count, membership_count).withColumn(
        "common", common_dominators
    )
    in_first_block = candidates.filter(
        "size(common) >= bar AND common[0] = first AND second IN (first, get(common, 1))"
    )
    combined = top_pairs.unionByName(
        select_top_pairs(in_first_block.withColumn("shared", size("common")))
    )
    return select_top_pairs(
        combined.groupBy("item", "other", "size", "other_size").agg(
            F.max("shared").alias("shared")
        )
    )


def _alias_as_other(items: DataFrame) -> DataFrame:
    return items.toDF("other", "other_size", "other_dominators")


def _cooccurrence_pairs(edges: DataFrame, membership_count: int) -> DataFrame:
    """Return one (``item``, ``other``) row per shared member that does not dominate both items."""
    sources = edges.filter("NOT dominates").select("member", "item")
    targets = edges.select("member", col("item").alias("other"), "dominates")
    forward = struct("item", "other")
    backward = struct(col("other").alias("item"), col("item").alias("other"))
    # No path through this member starts at an item it dominates, so emit both directions for paths that end there.
    directions = when(col("dominates"), array(forward, backward)).otherwise(
        array(forward)
    )
    paths = salted_join(targets, sources, "member", row_count=membership_count)
    return paths.filter("item != other").select(inline(directions))


def _sampled_pairs(items: DataFrame, count: int, membership_count: int) -> DataFrame:
    """Pair each item with a small sample of other items from each of its dominators.

    The smallest item IDs cover every top match that shares no other member, because ties are broken by the smaller
    ID. The items with the most dominators are likely to have a high overlap, which raises the pruning threshold.
    """
    entries = items.select(
        "item",
        size("dominators").alias("length"),
        explode("dominators").alias("member"),
    )
    sort_orders = [["item"], [desc("length"), "item"]]
    samples = union_all(
        top_per_group(entries, ["member"], order_by, count + 1)
        for order_by in sort_orders
    )
    pairs = salted_join(
        entries,
        samples.selectExpr("member", "item AS other"),
        "member",
        row_count=membership_count,
    )
    return pairs.filter("item != other").select("item", "other")


def _assign_blocks(items: DataFrame) -> DataFrame:
    """Explode items into blocking keys: dominator pairs with ``first`` at or before ``second`` in degree order.

    ``room`` is an upper bound on the dominators shared with another item if these are the first they have in common.
    """
    return (
        items.select("*", posexplode("dominators").alias("position", "second"))
        .withColumn("first", explode(F.slice("dominators", 1, col("position") + 1)))
        .withColumn("room", expr("size(dominators) - position + int(first != second)"))
    )


def _candidates(
    probe_items: DataFrame, items: DataFrame, count: int, membership_count: int
) -> DataFrame:
    """Generate candidate pairs for ``probe_items``, including every top match sharing at least ``bar`` dominators.

    Such a pair appears in the block of its lowest-degree shared member and in the block of its two lowest-degree
    ones. Each item probes whichever block type yields fewer candidates. Items in a block with the same remaining
    dominators are equivalent there, so only the ``count`` + 1 smallest IDs are indexed; one may be the probe item.
    """
    suffix = F.slice("dominators", col("position") + 2, size("dominators"))
    suffix_hash = digest(to_json(suffix).cast("binary")).alias("kind")
    entries = (
        _assign_blocks(items)
        .filter("room > 1")
        .select(*_BLOCK_KEYS, suffix_hash, col("item").alias("other"), "room")
    )
    index = top_per_group(entries, [*_BLOCK_KEYS, "kind"], ["other"], count + 1)
    index = materialize(
        index.selectExpr(*_BLOCK_KEYS, "other", "room AS other_room"), "offers"
    )

    probe_blocks = (
        _assign_blocks(probe_items).filter("room >= bar").select("item", *_BLOCK_KEYS)
    )
    with_sizes = salted_join(
        probe_blocks,
        index.groupBy(*_BLOCK_KEYS).count(),
        _BLOCK_KEYS,
        row_count=membership_count,
    )
    pair_block_savings = F.sum(expr("if(first = second, count, -count)")).over(
        Window.partitionBy("item")
    )
    probes = with_sizes.withColumn("by_pairs", pair_block_savings > 0).filter(
        "by_pairs = (first != second)"
    )
    probes = materialize(
        probes.select("item", *_BLOCK_KEYS).join(probe_items, "item"), "searches"
    )

    pruned_index = salted_join(
        index,
        probes.select(*_BLOCK_KEYS).distinct(),
        _BLOCK_KEYS,
        "left_semi",
        membership_count,
    )
    pairs = salted_join(
        probes,
        pruned_index.join(_alias_as_other(items), "other"),
        _BLOCK_KEYS,
        row_count=membership_count,
    )
    return pairs.filter("item != other AND other_room >= bar")

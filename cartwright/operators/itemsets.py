"""Exact frequent pair and itemset mining, without collecting a basket into one row or task.

Both functions take ``basket_items``: distinct rows of ``basket`` and ``item``. They scan it several
times, so pass a materialized table.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_remove,
    ceil,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cartwright.operators.joins import lookup, salted_lookup
from cartwright.operators.ranking import top_k
from cartwright.sources.scratch import materialize, release

ITEMS_PER_BLOCK = 256
MAX_BASKETS_PER_BULK_ITEM = 512
MIN_BULK_BASKET_SIZE = 32
MAX_PREFIX_GROUP_SIZE = 8


def frequent_pairs(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return pairs ``item_a`` < ``item_b`` in at least ``min_support`` baskets, with ``n_baskets``.

    A bulk item is one whose mean basket size exceeds its basket count. Two bulk items become a
    candidate pair only if they share enough baskets to rule out most other items. All other pairs
    go through a prefix filter.
    """
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    items_with_size = materialize(salted_lookup(basket_items, basket_sizes, "basket"))
    rank = col("rank")
    n_baskets = count("*")
    sort_key = struct("size", "basket")
    mean_size = F.sum(when(rank >= min_support, col("size"))) / n_baskets
    is_large = mean_size > greatest(n_baskets, lit(MIN_BULK_BASKET_SIZE))
    is_bulk = is_large & (n_baskets <= MAX_BASKETS_PER_BULK_ITEM)
    n_ranked = max(MAX_BASKETS_PER_BULK_ITEM + 1, min_support)
    items = materialize(
        top_k(
            items_with_size, ["item"], [desc("size"), desc("basket")], n_ranked, "rank"
        )
        .groupBy("item")
        .agg(
            F.max(when(rank == min_support, sort_key)).alias("limit"),
            collect_list(when(rank < min_support, col("basket"))).alias("aside"),
            when(is_bulk, sort_array(collect_list(sort_key))["basket"]).alias(
                "baskets"
            ),
            is_bulk.alias("is_bulk"),
        )
        .filter(col("limit").isNotNull())
    )
    pairs = _pairs_by_prefix_filter(items_with_size, items, min_support)
    bulk_items = items.filter("is_bulk").select("item", "baskets")
    return (
        pairs
        if bulk_items.isEmpty()
        else pairs.unionByName(_pairs_by_prefix_growth(bulk_items, min_support))
    )


def frequent_itemsets(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Find all itemsets of two or more items that occur in at least ``min_support`` baskets.

    Returns the sorted ``items``, ``n_baskets`` and ``is_maximal``, which is true if the itemset has
    no frequent superset.

    Itemsets grow one item per pass (Agrawal and Srikant's AprioriTid, 1994). Items are added in
    ascending order of support, so a very frequent item is only looked up and causes no join fan-out.
    """
    pairs = frequent_pairs(basket_items, min_support)
    supports = basket_items.groupBy("item").count()
    for side in ("a", "b"):
        pairs = lookup(
            pairs, supports.toDF(f"item_{side}", f"support_{side}"), f"item_{side}"
        )
    items_by_support = when(
        col("support_a") <= col("support_b"), array("item_a", "item_b")
    ).otherwise(array("item_b", "item_a"))
    levels = [materialize(pairs.select(items_by_support.alias("items"), "n_baskets"))]

    singletons = basket_items.select("basket", array("item").alias("items"))
    supporting_baskets = _find_supporting_baskets(singletons, levels[0], basket_items)
    while not (
        candidates := materialize(_generate_candidate_itemsets(levels[-1], levels[0]))
    ).isEmpty():
        supporting_baskets = materialize(
            _find_supporting_baskets(supporting_baskets, candidates, basket_items)
        )
        counts = supporting_baskets.groupBy("items").agg(count("*").alias("n_baskets"))
        levels.append(counts.filter(col("n_baskets") >= min_support))

    itemsets = reduce(DataFrame.unionByName, levels).withColumn(
        "items", sort_array("items")
    )
    subsets = transform("items", lambda item: array_remove("items", item))
    non_maximal = itemsets.select(
        explode(subsets).alias("items"), lit(False).alias("is_maximal")
    )
    return itemsets.join(non_maximal.distinct(), "items", "left").fillna(
        True, "is_maximal"
    )


def _pairs_by_prefix_growth(bulk_items: DataFrame, min_support: int) -> DataFrame:
    """Find the frequent pairs among items whose ``baskets`` are listed smallest first.

    A prefix (``venue``) is a list of baskets, and groups the items that occur in all of them. A
    frequent pair shares the prefix of its first common basket, that of its first two, and so on. An
    oversized group can therefore be replaced by all its one-basket extensions, which is done if
    they produce fewer candidate pairs.
    """
    empty_prefixes = bulk_items.select("item", F.slice("baskets", 1, 0).alias("venue"))
    empty_prefixes = empty_prefixes.withColumns({"at": lit(0), "size": lit(0)})
    prefixes = _extend_prefixes(empty_prefixes, bulk_items, min_support)
    size, finalized = col("size"), []
    is_oversized = (size > MAX_PREFIX_GROUP_SIZE) & (
        col("n_onward") < size * (size - 1)
    )
    for n_remaining in range(min_support - 1, 0, -1):
        oversized = prefixes.filter(is_oversized)
        if oversized.isEmpty():
            break
        extended = _extend_prefixes(oversized, bulk_items, n_remaining)
        unimproved_parents = materialize(
            extended.groupBy("parent", "parent_size")
            .agg(F.sum(size - 1).alias("n_meetings"))
            .filter("n_meetings >= parent_size * (parent_size - 1)")
            .select("parent")
        )
        unsplit = lookup(oversized, unimproved_parents.toDF("venue"), "venue", "semi")
        finalized += [prefixes.filter(~is_oversized), unsplit]
        prefixes = lookup(extended, unimproved_parents, "parent", "anti")

    prefixes = reduce(DataFrame.unionByName, finalized, prefixes).withColumn(
        "limit", lit(0)
    )
    candidates = lookup(_count_meetings(prefixes, prefixes), bulk_items, "item")
    n_baskets = (
        F.size(array_intersect("baskets", "others")).cast("long").alias("n_baskets")
    )
    return (
        lookup(candidates, bulk_items.toDF("other", "others"), "other")
        .select(*_ordered_pair_columns(), n_baskets)
        .filter(col("n_baskets") >= min_support)
    )


def _extend_prefixes(
    prefixes: DataFrame, bulk_items: DataFrame, n_remaining: int
) -> DataFrame:
    """Extend each prefix by every basket after index ``at`` that can be first of ``n_remaining``.

    Only prefixes shared by several items are kept, each with its group ``size`` and ``n_onward``,
    the number of rows that extending it again would produce.
    """
    last_index = F.size("baskets") - (n_remaining - 1)
    extended = materialize(
        prefixes.join(bulk_items, "item")
        .withColumn("at", explode(sequence(col("at") + 1, last_index)))
        .select(
            "item",
            "at",
            array_append("venue", element_at("baskets", col("at"))).alias("venue"),
            col("venue").alias("parent"),
            col("size").alias("parent_size"),
            (last_index + 1 - col("at")).alias("n_later"),
        )
    )
    group_sizes = extended.groupBy("venue").agg(
        count("*").alias("size"), F.sum("n_later").alias("n_onward")
    )
    shared = materialize(
        salted_lookup(extended, group_sizes.filter("size > 1"), "venue", "inner")
    )
    release(extended)
    return shared


def _pairs_by_prefix_filter(
    items_with_size: DataFrame, items: DataFrame, min_support: int
) -> DataFrame:
    """Find the frequent pairs that contain at most one bulk item.

    See Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data
    cleaning", 2006. Each item's prefix excludes its ``min_support - 1`` largest baskets. A frequent
    pair still co-occurs in a basket in both prefixes, and the rest of its support is then looked
    up. The largest baskets overall therefore generate no candidate pairs.
    """
    with_limits = salted_lookup(
        items_with_size, items.select("item", "limit", "is_bulk"), "item", "inner"
    )
    prefixes = materialize(with_limits.filter(struct("size", "basket") <= col("limit")))
    # Bulk leaders get a separate join key per basket, which only non-bulk followers match.
    join_key = array(
        "basket", col("is_bulk").cast(items_with_size.schema["basket"].dataType)
    )
    leader_bulk_flags = when(col("is_bulk"), lit([False])).otherwise(lit([False, True]))
    followers = prefixes.withColumn("is_bulk", explode(leader_bulk_flags)).withColumn(
        "venue", join_key
    )
    candidates = _count_meetings(prefixes.withColumn("venue", join_key), followers)

    # The leading item has the lower limit, so its excluded baskets cover all uncounted common ones.
    probes = lookup(candidates, items.select("item", "aside"), "item").withColumn(
        "basket", explode_outer("aside")
    )
    memberships = items_with_size.select(
        "basket", col("item").alias("other"), lit(True).alias("found")
    )
    return (
        lookup(probes, memberships, ["basket", "other"])
        .groupBy(*_ordered_pair_columns())
        .agg((F.max("n_meetings") + count("found")).alias("n_baskets"))
        .filter(col("n_baskets") >= min_support)
    )


def _ordered_pair_columns() -> tuple[Column, Column]:
    return least("item", "other").alias("item_a"), greatest("item", "other").alias(
        "item_b"
    )


def _count_meetings(leaders: DataFrame, followers: DataFrame) -> DataFrame:
    """Count the ``venue`` groups where an ``item`` co-occurs with an ``other`` that sorts after it.

    Large groups are split into blocks.
    """
    n_blocks = ceil(col("size") / ITEMS_PER_BLOCK)
    sort_key = struct("limit", "item")
    leaders = leaders.select(
        "venue",
        explode(sequence(lit(0), n_blocks - 1)).alias("block"),
        sort_key.alias("leader"),
    )
    followers = followers.select(
        "venue",
        pmod(xxhash64("item"), n_blocks).alias("block"),
        sort_key.alias("follower"),
    )
    return (
        leaders.join(followers, ["venue", "block"])
        .filter(col("leader") < col("follower"))
        .groupBy(col("leader.item").alias("item"), col("follower.item").alias("other"))
        .agg(count("*").alias("n_meetings"))
    )


def _generate_candidate_itemsets(itemsets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Generate candidate itemsets that are one item larger.

    Removing either the first or the last item must leave a frequent itemset, and those two items
    must form a frequent pair.
    """
    size = F.size("items")
    prefixes = itemsets.select(F.slice("items", 2, size - 1).alias("middle"), "items")
    suffixes = itemsets.select(
        F.slice("items", 1, size - 1).alias("middle"),
        element_at("items", -1).alias("last"),
    )
    joined = lookup(prefixes, suffixes, "middle", "inner").select(
        array_append("items", col("last")).alias("items"),
        array(element_at("items", 1), "last").alias("ends"),
    )
    frequent_endpoints = pairs.select(col("items").alias("ends"))
    return lookup(joined, frequent_endpoints, "ends", "left_semi").select("items")


def _find_supporting_baskets(
    prefix_baskets: DataFrame, itemsets: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Find the baskets containing each itemset, among those containing all but its last item."""
    extensions = itemsets.select(
        F.slice("items", 1, F.size("items") - 1).alias("items"),
        element_at("items", -1).alias("item"),
    )
    probes = salted_lookup(prefix_baskets, extensions, "items", "inner")
    matched = lookup(probes, basket_items, ["basket", "item"], "left_semi")
    return matched.select("basket", array_append("items", col("item")).alias("items"))

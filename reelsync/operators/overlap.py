"""Exact top-k set overlap search that avoids enumerating every pair of sets with a common element.

Sets are given as distinct ``(item, element)`` rows of numeric ids, and item ids must be disjoint from element ids.
Two sets are related if they share at least two elements. Four optimizations keep the cost near-linear in the input:

* Identical sets are deduplicated and represented by their smallest item id.
* Two shared elements form a 4-cycle item-element-item-element. Each cycle is enumerated only from its
  highest-degree node (Chiba and Nishizeki, "Arboricity and subgraph listing algorithms", 1985), which avoids
  a quadratic self-join on the links of a very large set or a very frequent element.
* Of the sets that share a given element pair, only the first few can be top matches on that pair alone.
* Sets that may also share a third element are trimmed to their frequent elements, which makes many of them identical,
  and are passed to ``dense_overlap``, which compares them as bitsets and returns only each set's top matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsync.operators.copies import DuplicateGroups, top_matches_excluding_self
from reelsync.operators.dense_overlap import BLOCK_SIZE, compute_top_overlaps
from reelsync.operators.frames import semi_join, union_all
from reelsync.operators.keyed import top_n_per_key
from reelsync.operators.sieves import apply_bloom_filter
from reelsync.operators.skew import join_salted
from reelsync.scratch import stage, stage_with_metrics


def find_top_overlapping_items(
    sets: DataFrame, k: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each item's top ``k`` related items as ``(item, other, shared, rank)``, ranked by overlap, then by id.

    ``block_size`` controls how the work is partitioned and does not affect the result.
    """
    top_matches = top_matches_excluding_self(
        _top_overlaps_including_self(sets, k + 1, block_size), k
    )
    return top_matches.toDF("item", "other", "shared", "rank")


def _top_overlaps_including_self(sets: DataFrame, k: int, block_size: int) -> DataFrame:
    """Return each item's largest overlaps as ``(id, other, score)``, treating the item itself as a candidate."""
    shared_elements = (
        sets.groupBy("element").agg(F.count("*").alias("holders")).filter("holders > 1")
    )
    sets = join_salted(sets, stage(shared_elements), "element")
    items = stage(_summarize_sets(sets).filter("size > 1"))
    duplicate_groups = DuplicateGroups(items.withColumnRenamed("item", "id"), k)
    representatives = semi_join(items, "item", duplicate_groups.leaders).drop(
        "fingerprint"
    )
    links = stage(sets.join(representatives, "item"))

    self_matches = representatives.selectExpr(
        "item AS a", "item AS b", "size AS shared"
    )
    candidates = self_matches.unionByName(
        _compute_candidate_overlaps(links, items.select("item", "size"), k, block_size)
    )
    return duplicate_groups.best_matches(
        candidates.groupBy("a", "b").agg(F.max("shared").alias("score"))
    )


def _summarize_sets(sets: DataFrame) -> DataFrame:
    """Compute each item's ``size``, 128-bit set ``fingerprint`` and most frequent element (``busiest``)."""
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(half), "element")).alias(half)
        for half in ("high", "low")
    )
    return sets.groupBy("item").agg(
        F.count("*").alias("size"),
        F.struct(*hashes).alias("fingerprint"),
        F.max(_element_node())["node"].alias("busiest"),
    )


def _compute_candidate_overlaps(
    links: DataFrame, sizes: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Return overlap lower bounds as ``(a, b, shared)``. The bounds are exact for each item's top matches."""
    # Cycles whose highest-degree node is an item: two paths between the same two items.
    item_paths = _build_two_hop_paths(
        links.select(_element_node().alias("middle"), _item_node().alias("end"))
    )
    pairs = [item_paths.groupBy("a", "b").count().filter("count > 1").select("a", "b")]

    # Cycles whose highest-degree node is an element: items on paths between the same two elements form a group.
    members, max_candidate_count = _group_by_element_pairs(links)
    top_members = top_n_per_key(members, ["a", "b"], ["item"], k).selectExpr(
        "a", "b", "item AS fellow"
    )
    member_pairs = members.join(stage(top_members), ["a", "b"]).selectExpr(
        "item AS a", "fellow AS b", "2L AS shared"
    )
    # Ties are broken by lowest id, so only the first k matches across all of an item's groups are needed.
    ranked = member_pairs.withColumn(
        "place", F.dense_rank().over(Window.partitionBy("a").orderBy("b"))
    )
    two_element_matches = ranked.filter(F.col("place") <= k).drop("place")

    if max_candidate_count > 1:
        dense_matches = compute_top_overlaps(
            _trim_to_frequent_suffix(links, members.filter("crowd > 1")), k, block_size
        )
        pairs.append(
            dense_matches.filter("id != other AND score > 1").selectExpr(
                "id AS a", "other AS b"
            )
        )

    exact_overlaps = _count_shared_elements(union_all(pairs), links, sizes)
    return two_element_matches.unionByName(
        exact_overlaps.selectExpr("stack(2, a, b, b, a) AS (a, b)", "shared")
    )


def _group_by_element_pairs(links: DataFrame) -> tuple[DataFrame, int]:
    """Return ``(a, b, item, crowd)`` for items containing elements ``a`` and ``b``, and the maximum ``crowd``.

    Sets that share three or more elements share two that are not the most frequent element of either. ``crowd``
    counts the group's items that are therefore candidates for a larger overlap, and is null for the other items.
    """
    paths = _build_two_hop_paths(
        links.select(
            _item_node().alias("middle"), _element_node().alias("end"), "busiest"
        )
    )
    is_candidate = F.col("a") != F.col("busiest")
    groups = paths.groupBy("a", "b").agg(
        F.count("*").alias("items"), F.count_if(is_candidate).alias("crowd")
    )
    groups, metrics = stage_with_metrics(
        groups.filter("items > 1"), largest=F.max("crowd")
    )
    candidate_count = F.when(is_candidate, F.col("crowd")).alias("crowd")
    filtered_paths = apply_bloom_filter(paths, ["a", "b"], groups.select("a", "b"))
    members = filtered_paths.join(groups, ["a", "b"]).select(
        "a", "b", F.col("via").alias("item"), candidate_count
    )
    return stage(members), metrics["largest"] or 0


def _trim_to_frequent_suffix(links: DataFrame, candidates: DataFrame) -> DataFrame:
    """Trim each candidate's frequency-sorted set to start at its rarest element in ``candidates``.

    Item pairs that have not been found yet share no rarer element.
    """
    candidate_links = links.join(
        candidates.selectExpr("item", "b AS element"), ["item", "element"], "left_semi"
    )
    cutoffs = stage(
        candidate_links.groupBy("item").agg(F.min(_element_node()).alias("cut"))
    )
    suffixes = (
        links.join(cutoffs, "item")
        .filter(_element_node() >= F.col("cut"))
        .groupBy(F.col("item").alias("id"))
    )
    return stage(
        suffixes.agg(
            F.sort_array(F.collect_list(_element_node()))["node"].alias("elements")
        )
    )


def _build_two_hop_paths(links: DataFrame) -> DataFrame:
    """Self-join ``(middle, end)`` links into paths ``a - via - b`` on which ``a`` has the highest degree."""
    links = links.withColumn("via", F.col("middle.node"))
    first_hops = links.filter(F.col("end") > F.col("middle")).selectExpr(
        "via", "end AS top"
    )
    paths = first_hops.join(links, "via").filter(F.col("end") < F.col("top"))
    return paths.withColumns({"a": F.col("top.node"), "b": F.col("end.node")}).drop(
        "top", "middle", "end"
    )


def _count_shared_elements(
    pairs: DataFrame, links: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Compute ``(a, b, shared)`` for each distinct pair by looking up the smaller set's elements in the larger set."""
    unique_pairs = pairs.selectExpr(
        "least(a, b) AS x", "greatest(a, b) AS y"
    ).distinct()
    with_sizes = unique_pairs.join(sizes.toDF("x", "x_size"), "x").join(
        sizes.toDF("y", "y_size"), "y"
    )
    oriented = with_sizes.selectExpr(
        "if(x_size <= y_size, x, y) AS a", "if(x_size <= y_size, y, x) AS b"
    )
    elements = links.select("item", "element")
    probes = apply_bloom_filter(
        oriented.join(elements.toDF("a", "element"), "a"), ["b", "element"], elements
    )
    intersections = probes.join(elements.toDF("b", "element"), ["b", "element"])
    return intersections.groupBy("a", "b").agg(F.count("*").alias("shared"))


def _item_node() -> Column:
    """Represent an item as a node struct that sorts by degree, then by id."""
    return F.struct(F.col("size").alias("links"), F.col("item").alias("node"))


def _element_node() -> Column:
    return F.struct(F.col("holders").alias("links"), F.col("element").alias("node"))

"""Cluster similar sets from candidate buckets without enumerating all pairs in a large bucket.

Nodes that share a bucket are linked if their sets meet a Jaccard threshold. Only the connected components are needed,
so nodes already in the same component do not have to be compared:

1. Compare each bucket member with the bucket's centre, the member with the most candidates across all its buckets.
   This merges a cluster of near-duplicates of any size with one comparison per member.
2. Members with the same centre may also be similar to each other, so re-bucket them by their rarest items that are not
   in the centre. Sets that only share boilerplate, such as a licence text, do not end up in the same bucket.
3. In each new bucket, compare the members outside the largest component with their remaining candidates.

None of these steps introduces false negatives.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_intersect,
    bit_xor,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from folioguard.llm.components import union_find, with_component
from folioguard.llm.steps import hash_join, prefiltered_join, store, store_counting
from folioguard.operators.relational import lookup_join
from folioguard.session import session_settings, get_shuffle_partitions

# Buckets up to this size use their centre's own best centre, which reduces the number of distinct centres.
MAX_SMALL_BUCKET_SIZE = 16
# Pivots per bucket in the first pass of the final step, and the growth factor for each later pass.
FIRST_PIVOTS, PIVOT_GROWTH = 512, 8
# Buckets are salted into cells of about this many members to spread a large bucket's comparisons across tasks.
NODES_PER_CELL = 64
_DRAWS = 1 << 53
# Lets a join reuse the partitioning by cell. On any other join it would stop Spark from splitting a skewed bucket.
_COPARTITION_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def to_fraction(threshold: float) -> Fraction:
    """Convert a threshold to the fraction its decimal form represents, so comparisons can use integer arithmetic."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def is_similar(left: Column, right: Column, threshold: float) -> Column:
    """Check whether two arrays of distinct items meet a Jaccard threshold, short-circuiting on incompatible sizes."""
    ratio = to_fraction(threshold)
    sizes = size(left).cast("long"), size(right).cast("long")
    size_filter = _meets_threshold(least(*sizes), greatest(*sizes), threshold)
    overlap = size(array_intersect(left, right)).cast("long")
    return size_filter & (
        overlap * (ratio.denominator + ratio.numerator)
        >= (sizes[0] + sizes[1]) * ratio.numerator
    )


def link_buckets(
    members: DataFrame,
    fetch: Callable[[DataFrame], DataFrame],
    threshold: float,
    items: Callable[[Column], Column] = lambda content: content,
) -> DataFrame:
    """Link similar nodes that share a bucket and return the resulting ``union_find`` forest.

    Args:
        members: ``bucket`` and ``node``, one row per node and bucket.
        fetch: Returns ``node`` and ``content`` for a materialized DataFrame of nodes, which may contain duplicates.
            Called once, with the nodes that have a candidate.
        items: Converts a content column to an array of distinct items.
    """
    shared, shared_count = store_counting(_shared_buckets(members), "true")
    if not shared_count:
        return members.limit(0).select("node", col("node").alias("parent"))
    candidate_count = F.sum("company").over(Window.partitionBy("node"))
    members = store(
        prefiltered_join(members, shared, "bucket").withColumn(
            "company", candidate_count
        )
    )
    contents = store(fetch(members.select("node")).select("node", "content"))
    return _link_components(
        members, lambda pairs: _compare(pairs, contents, threshold, items), threshold
    )


def cluster_documents(
    summaries: DataFrame, sketch_col: str, link: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add ``component_id`` and ``kept`` to a materialized DataFrame of ``doc_id``, ``digest`` and ``sketch_col``.

    Rows with the same digest are exact duplicates; rows with a null digest or id are never linked. ``link`` receives
    one materialized row per digest, with the sketch and the smallest id as ``node``, and returns the forest of
    similar nodes.
    """
    is_eligible = col("digest").isNotNull() & col("doc_id").isNotNull()
    eligible = summaries.where(is_eligible)
    unique_docs = store(
        eligible.groupBy("digest").agg(
            F.min("doc_id").alias("node"), first(sketch_col).alias(sketch_col)
        )
    )
    components = with_component(
        unique_docs, link(unique_docs.select("node", sketch_col))
    ).selectExpr("digest", "component component_id")
    singletons = summaries.where(~is_eligible).withColumn("component_id", col("doc_id"))
    clustered = hash_join(eligible, components, "digest").unionByName(singletons)
    return clustered.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def prefix_filter_buckets(sets: DataFrame, threshold: float) -> DataFrame:
    """Bucket materialized sets by prefix filtering, so any two similar sets in the same ``scope`` share a bucket.

    Each set has a ``node``, a ``size`` and ``items``. Unlisted items are assumed to be common to the whole scope. With
    items ordered rarest first, two sets share the bucket of their first common item. Their overlap is bounded by the
    items from that position on, which gives ``room``, the maximum size of a matching set. A set is therefore only
    assigned to the buckets of its first few items, skipping any where all sets containing the item are too large.

    Returns one row per set and ``bucket``, with its ``room`` and all input columns except ``items``.
    """
    ratio = to_fraction(threshold)
    n_unlisted = col("size") - size("items")
    # A null item is a placeholder for all unlisted items.
    item = explode(
        when(n_unlisted > 0, array_append("items", lit(None).cast("long"))).otherwise(
            col("items")
        )
    )
    postings = sets.select(
        *sets.drop("items").columns, n_unlisted.alias("unlisted"), item.alias("item")
    )
    postings = postings.withColumn("bucket", xxhash64("scope", "item"))
    bucket_stats = postings.groupBy("bucket").agg(
        count("*").alias("uses"), F.min("size").alias("smallest")
    )
    shared = prefiltered_join(postings, store(bucket_stats.where("uses > 1")), "bucket")

    frequency_window = Window.partitionBy("node", "scope", "size").orderBy(
        isnotnull("item"), desc("uses"), "item"
    )
    shared = shared.withColumn(
        "remaining", col("unlisted") + count("item").over(frequency_window)
    )
    max_size = expr(
        f"remaining * {ratio.numerator + ratio.denominator} div {ratio.numerator} - size"
    )
    can_match = (
        f"room >= smallest AND room * {ratio.denominator} >= size * {ratio.numerator}"
    )
    return (
        shared.withColumn("room", max_size)
        .where(can_match)
        .select(*sets.drop("items").columns, "bucket", "room")
    )


def _link_components(
    members: DataFrame,
    compare: Callable[[DataFrame], tuple[DataFrame, int]],
    threshold: float,
) -> DataFrame:
    centre_pairs, _ = compare(_pair_with_centres(members))
    forest = union_find(centre_pairs.where("is_similar").select("node", "parent"))

    differences = centre_pairs.where("has_rivals").selectExpr(
        "node", "cell", "size", "items", "xxhash64(parent) AS scope"
    )
    pending = store(prefix_filter_buckets(differences, threshold))
    n_pivots = FIRST_PIVOTS
    while True:
        candidates, n_candidates, n_oversized = store_counting(
            _assign_pivots(with_component(pending, forest), n_pivots),
            "true",
            "is_crowded",
        )
        if n_candidates:
            compared, n_matches = compare(_pivot_pairs(candidates))
            if n_matches:
                forest = union_find(
                    forest.union(compared.where("is_similar").select("node", "parent"))
                )
        if not n_oversized:
            return forest
        pending = candidates.where("is_crowded AND NOT is_pivot")
        n_pivots = n_pivots * PIVOT_GROWTH


def _shared_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets with a member ``count`` above one, deduplicating those with identical members."""
    fingerprint = bit_xor(xxhash64("node")).alias("roll")
    shared = (
        members.groupBy("bucket")
        .agg(count("*").alias("count"), fingerprint)
        .where("count > 1")
    )
    deduped = shared.groupBy("count", "roll").agg(
        F.min("bucket").alias("bucket"), F.sum("count").alias("company")
    )
    return deduped.drop("roll")


def _pair_with_centres(members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's centre as ``pivot``, assign a ``cell``, and flag if a third node is involved."""
    centres = members.groupBy("bucket").agg(
        F.min(struct(-col("company"), "node")).alias("centre")
    )
    joined = hash_join(members, centres, "bucket").withColumn(
        "best", F.min("centre").over(Window.partitionBy("node"))
    )
    is_small = col("count") <= MAX_SMALL_BUCKET_SIZE
    small_bucket_window = Window.partitionBy("bucket", when(~is_small, col("node")))
    inherited_centre = F.min(when(col("node") == col("centre.node"), col("best"))).over(
        small_bucket_window
    )
    pairs = joined.withColumn(
        "pivot", when(is_small, inherited_centre).otherwise(col("centre"))["node"]
    )
    cell = xxhash64(
        "centre.node", pmod(xxhash64("node"), ceil(col("count") / NODES_PER_CELL))
    )
    has_other_candidates = expr("count > 2 OR pivot != centre.node AS has_rivals")
    return pairs.where("node != pivot").select(
        "node", "pivot", cell.alias("cell"), has_other_candidates
    )


def _assign_pivots(members: DataFrame, n_pivots: int) -> DataFrame:
    """Return the members of buckets that span multiple components, with pivots flagged.

    Every member outside its bucket's largest component is flagged ``is_pivot``. If there are more than ``n_pivots``
    of them, the bucket is flagged ``is_crowded`` and about ``n_pivots`` are sampled instead.
    """
    sizes = members.groupBy("bucket", xxhash64("component").alias("host")).count()
    n_outside_largest = (F.sum("count") - F.max("count")).alias("guests")
    bucket_stats = sizes.groupBy("bucket").agg(
        F.max(struct("count", "host"))["host"].alias("host"), n_outside_largest
    )
    rand = pmod(xxhash64("node", lit(str(n_pivots))), lit(_DRAWS)) / _DRAWS
    return hash_join(members, bucket_stats.where("guests > 0"), "bucket").select(
        *("bucket", "node", "component", "cell", "size", "room"),
        (
            (xxhash64("component") != col("host"))
            & (rand * col("guests") <= float(n_pivots))
        ).alias("is_pivot"),
        (col("guests") > float(n_pivots)).alias("is_crowded"),
    )


def _pivot_pairs(candidates: DataFrame) -> DataFrame:
    pivots = candidates.where("is_pivot").select(
        "bucket", struct("node", "component", "size", "room").alias("other")
    )
    pairs = lookup_join(candidates, pivots, ["bucket"]).where(
        """component != other.component AND size <= other.room AND other.size <= room
           AND (NOT is_pivot OR other.node < node)"""
    )
    return pairs.selectExpr(
        "node", "other.node AS pivot", "cell", "false AS has_rivals"
    )


def _compare(
    pairs: DataFrame,
    contents: DataFrame,
    threshold: float,
    items: Callable[[Column], Column],
) -> tuple[DataFrame, int]:
    """Verify each distinct ``node`` and ``pivot`` pair on the full sets, and return the results and the match count.

    The materialized results contain the pivot as ``parent``, ``is_similar``, the node's ``size`` and, if ``has_rivals``
    is set, the node's ``items`` that are not in the pivot. Content is shuffled to the ``cell`` of its pairs and
    converted to a set once per cell rather than once per pair.
    """

    def with_sets(node_cells: DataFrame) -> DataFrame:
        partitioned = hash_join(contents, node_cells, "node").repartition(
            get_shuffle_partitions(pairs.sparkSession), "cell"
        )
        return partitioned.withColumn("content", items(col("content")))

    aggs = (
        "min(cell) AS cell",
        "bool_or(has_rivals) AS has_rivals",
        "collect_set(pivot) AS pivots",
    )
    pairs_by_node = store(
        pairs.repartition("node").groupBy("node").agg(*map(expr, aggs))
    )
    pivot_cells = pairs_by_node.select(
        explode("pivots").alias("node"), "cell"
    ).distinct()
    nodes = (
        with_sets(pairs_by_node).withColumn("parent", explode("pivots")).drop("pivots")
    )
    pivots = with_sets(pivot_cells).selectExpr(
        "cell", "node AS parent", "content AS other"
    )
    joined = nodes.join(pivots.hint("shuffle_hash"), ["cell", "parent"])
    joined = joined.withColumns(
        {
            "size": size("content").cast("long"),
            "items": array_except("content", "other"),
        }
    )
    overlap = col("size") - size("items")
    union_size = size("other").cast("long") + size("items")
    result_cols = {
        "is_similar": _meets_threshold(overlap, union_size, threshold),
        "items": when(col("has_rivals"), col("items")),
    }
    with session_settings(pairs.sparkSession, _COPARTITION_JOIN_CONF):
        return store_counting(
            joined.withColumns(result_cols).drop("content", "other"), "is_similar"
        )


def _meets_threshold(overlap: Column, union_size: Column, threshold: float) -> Column:
    ratio = to_fraction(threshold)
    return overlap * ratio.denominator >= union_size * ratio.numerator

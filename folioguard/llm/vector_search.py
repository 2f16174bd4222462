"""Exact maximum inner product search (MIPS)."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
)
from pyspark.sql.types import IntegralType

from folioguard.llm.cover_tree import CoverTree, DualTreeSearch
from folioguard.session import get_shuffle_partitions

_MIN_BLOCK_ROWS = 1024
_DOUBLE_PRECISION_LIMIT = 2.0**52
_INT64_INFO = np.iinfo(np.int64)
_RESULT_COLUMNS = ["query_id", "vec_id", "score"]


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 32_768
) -> DataFrame:
    """Return up to ``k`` candidates per query, ranked by descending inner product with ties broken by ascending id.

    Both inputs need ``vec_id`` and ``embedding`` columns. Self-matches (same id) are excluded. Returns ``query_id``,
    ``rank`` (1-based), ``vec_id`` and ``score``. If both embeddings have an integral type, the score is an exact
    long, clamped on overflow; otherwise it is a double.

    Both inputs are hash-partitioned into blocks of at most roughly ``block_rows`` rows. Each tile (a query block and
    a candidate block) runs a dual-tree search, and only its top ``k`` per query are shuffled for the final merge.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the first vector in sort order.
    Other columns are ignored.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    inputs = queries, candidates
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in inputs
    )
    num_partitions = get_shuffle_partitions(queries.sparkSession)
    num_candidates = candidates.count()
    query_blocks = max(math.ceil(queries.count() / block_rows), 1)
    blocks_for_parallelism = min(
        num_partitions // query_blocks, num_candidates // _MIN_BLOCK_ROWS
    )
    candidate_blocks = max(
        math.ceil(num_candidates / block_rows), blocks_for_parallelism, 1
    )

    query_rows = _replicate_to_tiles(
        queries, query_blocks, candidate_blocks
    ).withColumn("is_query", lit(True))
    candidate_rows = _replicate_to_tiles(
        candidates, candidate_blocks, query_blocks
    ).withColumn("is_query", lit(False))
    tiles = query_rows.unionByName(
        candidate_rows.withColumns({"own": col("other"), "other": col("own")})
    )
    # Tiles are compute-heavy for their size, so set an explicit partition count to prevent AQE coalescing.
    tiles = tiles.repartition(
        min(num_partitions, 2 * query_blocks * candidate_blocks), "own", "other"
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k, is_integral)

    schema = (
        f"query_id bigint, vec_id bigint, score {'bigint' if is_integral else 'double'}"
    )
    matches = tiles.groupBy("own", "other").applyInArrow(search, schema)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _replicate_to_tiles(
    vectors: DataFrame, own_blocks: int, other_blocks: int
) -> DataFrame:
    """Deduplicate valid vectors by id, hash each to its ``own`` block and replicate it for every ``other`` block."""
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda component: F.abs(component) < math.inf)
    valid = vectors.where(col("vec_id").isNotNull() & is_finite)
    deduped = valid.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(vector).alias("embedding")
    )
    other_block = explode(sequence(lit(0), lit(other_blocks - 1)))
    return deduped.select(
        "*",
        pmod(F.hash("vec_id"), lit(own_blocks)).alias("own"),
        other_block.alias("other"),
    )


def _search_tile(tile: pa.Table, k: int, is_integral: bool) -> pa.Table:
    ids = tile["vec_id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    score_type = np.int64 if is_integral else np.float64
    if is_query.all() or not is_query.any():
        return pa.table([ids[:0], ids[:0], np.zeros(0, score_type)], _RESULT_COLUMNS)
    sizes = pc.list_value_length(tile["embedding"]).to_numpy()
    vectors = np.zeros((len(tile), sizes.max()))
    vectors[np.arange(sizes.max()) < sizes[:, None]] = pc.list_flatten(
        tile["embedding"]
    ).to_numpy()
    if (
        is_integral
        and np.einsum("ij,ij->i", vectors, vectors).max() >= _DOUBLE_PRECISION_LIMIT
    ):
        vectors = vectors.astype(np.longdouble)

    query_tree = CoverTree(ids[is_query], vectors[is_query])
    top_k = DualTreeSearch(query_tree, CoverTree(ids[~is_query], vectors[~is_query]), k)
    rows, cols = np.nonzero(top_k.scores > -np.inf)
    scores = (
        top_k.scores[rows, cols].clip(_INT64_INFO.min, _INT64_INFO.max)
        if is_integral
        else top_k.scores[rows, cols]
    )
    return pa.table(
        [query_tree.ids[rows], top_k.ids[rows, cols], scores.astype(score_type)],
        _RESULT_COLUMNS,
    )

"""Joins and aggregations that are robust to key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

MAX_BROADCAST_BYTES = 32 << 20
# Size of the key bitmap in 64-bit words, independent of the number of keys.
KEY_BITMAP_WORDS = 1 << 20


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return one row with no columns, for selecting literals. Unlike a local list, this starts no Python worker."""
    return spark.range(0, 1, 1, 1).select()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to the ``order_by`` columns, with nulls sorting lowest.

    Uses an aggregation instead of a window so that each task partially aggregates before the shuffle.
    """
    values = struct(*(column for column in df.columns if column not in keys))
    latest_df = df.groupBy(*keys).agg(
        max_by(values, struct(*order_by)).alias("_latest")
    )
    return latest_df.select(
        *(column if column in keys else f"_latest.{column}" for column in df.columns)
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table of any size.

    Spark broadcasts a small lookup and otherwise splits skewed partitions. Splitting applies only if both
    sides are shuffled for this join alone, which is not the case when an adjacent step groups by the same keys.
    Adding the key hash to the join keys forces a dedicated shuffle.
    """
    key_hash = xxhash64(*keys).alias("_key_hash")
    joined_df = df.select("*", key_hash).join(
        lookup_df.select("*", key_hash), [*keys, "_key_hash"], how
    )
    return joined_df.drop("_key_hash")


def split_by_key_bitmap(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches and definite non-matches against ``keys_df``.

    Only a bitmap of the key hashes is broadcast, so the broadcast size is bounded. The false positive rate is about
    1.5% per million keys in ``keys_df``, so an exact join must follow.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(KEY_BITMAP_WORDS)).alias("_word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, lit(64)).cast("int")
    )
    bitmap_df = keys_df.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    joined_df = df.select("*", word_index).join(broadcast(bitmap_df), "_word", "left")
    may_match = zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return joined_df.where(may_match).drop(*bitmap_df.columns), joined_df.where(
        ~may_match
    ).drop(*bitmap_df.columns)


def filter_to_batch_range(
    history_df: DataFrame, batch_df: DataFrame, column: str
) -> DataFrame:
    """Filter ``history_df`` to the batch's min/max range of a timestamp or id column.

    The batch is compared only with these rows, and Parquet statistics let the scan skip the rest.
    """
    min_value, max_value = (
        batch_df.agg(agg_fn(column)).scalar() for agg_fn in (F.min, F.max)
    )
    return history_df.where((col(column) >= min_value) & (col(column) <= max_value))


def generate_ids_after(log_df: DataFrame, column: str, start: int = 0) -> Column:
    """Generate unique ids above the maximum of ``column`` in the log. Gaps are allowed, which avoids a shuffle."""
    return (
        log_df.agg(coalesce(F.max(column), lit(start)) + 1).scalar()
        + monotonically_increasing_id()
    )


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Eagerly estimate the size of ``df`` and add a broadcast hint if it fits in ``max_bytes``.

    Useful for a small subset of a large table, whose size the planner would overestimate.
    """
    return broadcast(df) if _estimate_size_bytes(df) <= max_bytes else df


def broadcast_or_dedup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``df`` to a lookup table when duplicate rows are irrelevant. The result may still contain duplicates.

    A lookup estimated to fit in ``max_bytes`` is broadcast. Otherwise ``df`` is deduplicated first: identical rows
    compress so well that Spark would not detect their partition as skewed, and so would not split it.
    """
    if _estimate_size_bytes(lookup_df) <= max_bytes:
        return df.join(broadcast(lookup_df), list(keys))
    return lookup_join(df.distinct(), lookup_df, keys)


def _estimate_size_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0

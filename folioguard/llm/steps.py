"""Shared helpers for corpus operators: materialization, joins on wide tables and prefix sums."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, spark_partition_id, zeroifnull

from folioguard.operators.relational import lookup_join, split_by_key_bitmap
from folioguard.session import materialize, session_settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to the shared directory and let Spark clean up the upstream shuffle files."""
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


def store_counting(
    rows: DataFrame, *conditions: str
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Return the result of ``store`` followed by the row count for each SQL condition, computed in the same job."""
    observation = Observation()
    count_exprs = [
        count_if(F.expr(condition)).alias(condition) for condition in conditions
    ]
    materialized_df = store(rows.observe(observation, *count_exprs))
    return materialized_df, *(
        observation.get.get(condition, 0) for condition in conditions
    )


def hash_join(
    probe_df: DataFrame, build_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join with a shuffle hash hint so that a large or wide ``probe_df`` is streamed without sorting.

    ``build_df`` should have only a few narrow rows per key.
    """
    return lookup_join(probe_df, build_df.hint("shuffle_hash"), [join_key], how)


def prefiltered_join(
    probe_df: DataFrame, build_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or semi ``hash_join`` against a materialized table that contains few of the join keys.

    A bitmap prefilter drops most unmatched rows before the shuffle.
    """
    candidates_df, _ = split_by_key_bitmap(probe_df, build_df, [join_key])
    return hash_join(candidates_df, build_df, join_key, how)


def with_prefix_sums(
    rows: DataFrame,
    order_by: Sequence[str | Column],
    value_exprs: Mapping[str, Column],
    by: str | None = None,
) -> DataFrame:
    """Add an exclusive prefix sum column for each named expression in ``value_exprs``, ordered by ``order_by``.

    If ``by`` is given, sums are computed per group; that column must not contain nulls. Rows are range-partitioned and
    only the per-partition subtotals are accumulated in a single task, so a group of any size can span many tasks.
    """
    group_cols = [by] if by else []
    partition_cols = [*group_cols, "_range"]
    partitioned_df = store(
        rows.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    preceding_ranges = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    subtotals_df = partitioned_df.groupBy(*partition_cols).agg(
        *(F.sum(expr).alias(name) for name, expr in value_exprs.items())
    )
    offsets_df = subtotals_df.withColumns(
        {name: zeroifnull(F.sum(name).over(preceding_ranges)) for name in value_exprs}
    )
    prefix_sums = {
        name: col(name) + zeroifnull(F.sum(expr).over(preceding_rows))
        for name, expr in value_exprs.items()
    }
    return (
        partitioned_df.join(offsets_df, partition_cols)
        .withColumns(prefix_sums)
        .drop("_range")
    )

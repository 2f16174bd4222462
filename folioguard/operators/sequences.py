"""Row numbers, lag/lead values and as-of joins within ordered groups of any size.

A regular window processes a whole group in one task. Here, large groups are range-partitioned into slices that
are processed independently, and one aggregate row per slice propagates results across slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from folioguard.session import materialize, get_shuffle_partitions

# Spark config key for the maximum number of rows of one group that a single task may scan.
SLICE_ROWS_SETTING = "spark.folioguard.sliceRows"
DEFAULT_SLICE_ROWS = 200_000

_SLICE_COLUMN = "_slice"
_FORWARD_FILL_COLUMN = "_carried"


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by non-null ``keys`` and totally ordered by ``order`` within each group."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Sequences":
        """Eagerly compute group sizes, and range-partition into slices if any group is too large for one task."""
        max_slice_rows = int(
            df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
        )
        max_group_rows, total_rows = (
            df.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
        )
        if (max_group_rows or 0) <= max_slice_rows:
            return cls(df, keys, order_by)
        num_slices = max(
            ceil(total_rows / max_slice_rows), get_shuffle_partitions(df.sparkSession)
        )
        partitioned_df = df.repartitionByRange(num_slices, *keys, *order_by)
        # Range boundaries are sampled, so materialize to keep them stable for downstream steps.
        return cls(
            materialize(partitioned_df.withColumn(_SLICE_COLUMN, spark_partition_id())),
            keys,
            order_by,
        )

    def numbered(self, output_column: str) -> "Sequences":
        """Add a 1-based row number within each group."""
        row_number = F.row_number().over(self._window(asc)).cast("long")
        if not self._is_sliced:
            return replace(self, rows=self.rows.withColumn(output_column, row_number))
        df = self._with_carried(count("*"), F.sum, asc)
        return replace(
            self,
            rows=df.withColumn(
                output_column, row_number + zeroifnull(_FORWARD_FILL_COLUMN)
            ).drop(_FORWARD_FILL_COLUMN),
        )

    def with_previous(self, column: str, output_column: str) -> "Sequences":
        """Add the nearest non-null value of ``column`` before each row in its group."""
        return self._with_nearest(column, output_column, asc, max_by)

    def with_next(self, column: str, output_column: str) -> "Sequences":
        """Add the nearest non-null value of ``column`` after each row in its group."""
        return self._with_nearest(column, output_column, desc, min_by)

    def where(self, condition: Column) -> "Sequences":
        """Filter rows by ``condition``. Subsequent steps operate only on the matching rows."""
        return replace(self, rows=self.rows.where(condition))

    def result(self) -> DataFrame:
        """Return the DataFrame with the added columns."""
        return self.rows.drop(_SLICE_COLUMN)

    @property
    def _is_sliced(self) -> bool:
        return _SLICE_COLUMN in self.rows.columns

    def _window(self, direction: Callable) -> WindowSpec:
        partition_columns = (
            [*self.keys, _SLICE_COLUMN] if self._is_sliced else self.keys
        )
        return Window.partitionBy(*partition_columns).orderBy(
            *map(direction, self.order)
        )

    def _with_nearest(
        self, column: str, output_column: str, direction: Callable, agg_fn: Callable
    ) -> "Sequences":
        def last_non_null(value_column: str) -> Column:
            return last(value_column, ignorenulls=True)

        nearest = last_non_null(column).over(
            self._window(direction).rowsBetween(Window.unboundedPreceding, -1)
        )
        if not self._is_sliced:
            return replace(self, rows=self.rows.withColumn(output_column, nearest))
        boundary_value = agg_fn(column, when(isnotnull(column), struct(*self.order)))
        df = self._with_carried(boundary_value, last_non_null, direction)
        return replace(
            self,
            rows=df.withColumn(
                output_column, coalesce(nearest, _FORWARD_FILL_COLUMN)
            ).drop(_FORWARD_FILL_COLUMN),
        )

    def _with_carried(
        self, slice_agg: Column, combine_fn: Callable, direction: Callable
    ) -> DataFrame:
        """Add to each row the cumulative aggregate of the preceding slices in its group."""
        slice_window = Window.partitionBy(*self.keys).orderBy(direction(_SLICE_COLUMN))
        cumulative_df = (
            self.rows.groupBy(*self.keys, _SLICE_COLUMN)
            .agg(slice_agg.alias(_FORWARD_FILL_COLUMN))
            .withColumn(
                _FORWARD_FILL_COLUMN,
                combine_fn(_FORWARD_FILL_COLUMN).over(
                    slice_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
            )
            .where(isnotnull(_FORWARD_FILL_COLUMN))
        )
        # Safe to broadcast: only one group can span each slice boundary, so there are fewer rows than slices.
        return self.rows.join(
            broadcast(cumulative_df), [*self.keys, _SLICE_COLUMN], "left"
        )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a 1-based global row number using a single distributed sort.

    Each sorted partition is numbered independently, then offset by the row count of the preceding partitions.
    """
    id_columns = {
        _SLICE_COLUMN: spark_partition_id(),
        output_column: monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(id_columns))
    slice_stats_df = sorted_df.groupBy(_SLICE_COLUMN).agg(
        count("*").alias("size"), F.max(output_column).alias("last")
    )
    # The unpartitioned window and the broadcast handle only one row per slice.
    offsets_df = slice_stats_df.select(
        _SLICE_COLUMN,
        (F.sum("size").over(Window.orderBy(_SLICE_COLUMN)) - col("last")).alias(
            _FORWARD_FILL_COLUMN
        ),
    )
    joined_df = sorted_df.join(broadcast(offsets_df), _SLICE_COLUMN)
    return joined_df.select(
        *df.columns,
        (col(output_column) + col(_FORWARD_FILL_COLUMN)).alias(output_column),
    )


def as_of_join(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    event_order: Sequence[str],
    value_column: str,
) -> DataFrame:
    """Add ``value_column`` from the latest event with the same key at or before each row's ``time_column``, or null.

    ``event_order`` lists the event time column, then any tie-breakers. Rows and events are unioned into one
    timeline instead of joined pairwise, so the cost stays linear even when a key has many of both.
    """
    # Events sort first on equal timestamps. The hash is a salt that lets tied rows spread across slices.
    left_df = df.withColumns(
        {
            "_at": col(time_column),
            "_is_row": lit(True),
            "_spread": xxhash64(*df.columns),
        }
    )
    right_df = events_df.select(
        *keys,
        col(event_order[0]).alias("_at"),
        lit(False).alias("_is_row"),
        struct(*event_order).alias("_tie"),
        col(value_column).alias("_value"),
    )
    combined_df = left_df.unionByName(right_df, allowMissingColumns=True)
    timeline = Sequences.of(
        combined_df, keys, ["_at", "_is_row", "_tie", "_spread"]
    ).with_previous("_value", value_column)
    return timeline.result().where("_is_row").select(*df.columns, value_column)

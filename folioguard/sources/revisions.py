"""In-place updates of stored tables that rewrite only the affected partitions."""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, pmod, xxhash64

from folioguard.operators.relational import latest_per_key
from folioguard.session import materialize
from folioguard.sources.folders import read_text_file, write_text_file
from folioguard.sources.tenant import TenantSchema

# Spark config key for the maximum average number of rows per bucket in a keyed table.
BUCKET_ROWS_SETTING = "spark.folioguard.bucketRows"
DEFAULT_BUCKET_ROWS = 250_000
_PARTITION_COLUMN = "part"


def rewrite_partitions(
    schema: TenantSchema, table: str, column: str, values: Iterable, rows: DataFrame
) -> None:
    """Overwrite the partitions listed in ``values`` with ``rows``, which may be derived from the table itself.

    The rows are staged first, so that ``finish_rewrite`` can complete the overwrite if this run fails partway.
    """
    staging_path = _staging_path(schema, table)
    rows.write.parquet(f"{staging_path}/rows", mode="overwrite")
    write_text_file(
        schema.spark,
        f"{staging_path}/pending",
        json.dumps([column, sorted(map(str, values))]),
    )
    finish_rewrite(schema, table)


def finish_rewrite(schema: TenantSchema, table: str) -> None:
    """Commit the pending staged rewrite, if any. Call this before reading a table in order to update it."""
    staging_path = _staging_path(schema, table)
    if not (pending := read_text_file(schema.spark, f"{staging_path}/pending")):
        return
    (column, values), staged_df = json.loads(pending), schema.spark.read.parquet(
        f"{staging_path}/rows"
    )
    schema.replace_partitions(table, staged_df, column)
    for empty_partition in set(values) - {
        str(value) for (value,) in staged_df.select(column).distinct().collect()
    }:
        schema.replace_partition(
            table, column, empty_partition, staged_df.drop(column).limit(0)
        )
    write_text_file(schema.spark, f"{staging_path}/pending", "")


@dataclass(frozen=True)
class KeyedTable:
    """A table that is updated by key. An update rewrites only the partitions that contain the changed keys.

    Rows are hashed into buckets. The bucket count doubles as the table grows, so the cost per key stays constant.

    Attributes:
        home: A non-numeric partition value derived from the key. Only rows without one are hashed into buckets.
    """

    schema: TenantSchema
    name: str
    keys: Sequence[str]
    home: Column | None = None

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table with ``rows``."""
        partitioned_df = rows.withColumn(
            _PARTITION_COLUMN, self._part(self._buckets_for(self._count_hashed(rows)))
        )
        self.schema.replace(
            self.name,
            partitioned_df.hint("rebalance", _PARTITION_COLUMN),
            _PARTITION_COLUMN,
        )

    def upsert(self, rows: DataFrame, order_by: Sequence[str]) -> None:
        """Upsert rows, keeping the latest per key by ``order_by``. Calls are idempotent and order-independent."""
        finish_rewrite(self.schema, self.name)
        updates_df = materialize(latest_per_key(rows, self.keys, order_by))
        if self.schema.exists(self.name):
            self.revise(
                updates_df,
                lambda existing_df: latest_per_key(
                    existing_df.unionByName(updates_df), self.keys, order_by
                ),
            )
        else:
            self.replace(updates_df)

    def revise(
        self, updates_df: DataFrame, merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions that the keys in ``updates_df`` map to by applying ``merge`` to their rows."""
        finish_rewrite(self.schema, self.name)
        existing_df = self.schema.read(
            self.name, updates_df.withColumn(_PARTITION_COLUMN, lit("")).schema
        )
        buckets = [
            partition
            for partition in self.schema.partitions(self.name)
            if partition.isdigit()
        ]
        old_num_buckets = 1 << max(map(int, buckets), default=0).bit_length()
        num_rows = existing_df.where(
            col(_PARTITION_COLUMN).isin(buckets)
        ).count() + self._count_hashed(updates_df)
        new_num_buckets = max(old_num_buckets, self._buckets_for(num_rows))
        affected = [
            partition
            for (partition,) in updates_df.select(self._part(new_num_buckets))
            .distinct()
            .collect()
        ]
        if affected := (
            affected + buckets if new_num_buckets > old_num_buckets else affected
        ):
            merged_df = merge(
                existing_df.where(col(_PARTITION_COLUMN).isin(affected)).drop(
                    _PARTITION_COLUMN
                )
            )
            rewrite_partitions(
                self.schema,
                self.name,
                _PARTITION_COLUMN,
                affected,
                merged_df.withColumn(_PARTITION_COLUMN, self._part(new_num_buckets)),
            )

    def _count_hashed(self, rows: DataFrame) -> int:
        return (rows if self.home is None else rows.where(isnull(self.home))).count()

    def _buckets_for(self, num_rows: int) -> int:
        rows_per_bucket = int(
            self.schema.spark.conf.get(BUCKET_ROWS_SETTING, str(DEFAULT_BUCKET_ROWS))
        )
        return 1 << (num_rows // rows_per_bucket).bit_length()

    def _part(self, num_buckets: int) -> Column:
        bucket = pmod(xxhash64(*self.keys), lit(num_buckets)).cast("string")
        return bucket if self.home is None else coalesce(self.home, bucket)


def _staging_path(schema: TenantSchema, table: str) -> str:
    return f"{schema.location}/staged/{table}"

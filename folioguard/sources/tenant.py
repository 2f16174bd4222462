"""A tenant's schema: the Parquet tables that the jobs write for it, and its views in the SQL catalog."""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from folioguard.functions.columns import quoted, sql_text
from folioguard.operators.relational import broadcast_if_small, filter_to_batch_range
from folioguard.session import new_scratch_path
from folioguard.sources.folders import iter_entries, has_entries, path_exists
from folioguard.sources.tables import (
    CATALOG,
    TABLE_SCHEMAS,
    read_table,
    repartition_if_few_files,
    stream_table,
    table_path,
)


@dataclass(frozen=True)
class TenantSchema:
    """Read and write access to one tenant's tables, passed to every job. Assumes one writer per table at a time.

    Attributes:
        name: The schema's name in the SQL catalog.
        location: The shared directory for the jobs' output tables.
        inputs: The read-only directory of input tables, if different from ``location``.
    """

    spark: SparkSession
    name: str
    location: str
    inputs: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, inputs: str | None = None) -> "TenantSchema":
        """Return a new, empty schema in the cluster's shared scratch directory, for an isolated run."""
        return cls(
            spark, f"scratch_{uuid.uuid4().hex}", new_scratch_path(spark), inputs
        )

    def source(self, table: str, spread: bool = False) -> DataFrame:
        """Read an input table."""
        return read_table(self.spark, self.inputs or self.location, table, spread)

    def optional_source(self, table: str) -> DataFrame:
        """Read an input table, treating a missing one as empty. If ``inputs`` is set, that directory must exist."""
        allow_missing = self.inputs is None or path_exists(self.spark, self.inputs)
        if allow_missing and not has_entries(self.spark, self.source_path(table)):
            return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet()
        return self.source(table)

    def source_stream(
        self, table: str, max_files: int | None = None, spread: bool = False
    ) -> DataFrame:
        """Read an input table as a stream."""
        stream_df = stream_table(
            self.spark, self.inputs or self.location, table, max_files
        )
        return (
            repartition_if_few_files(stream_df, self.source_path(table))
            if spread
            else stream_df
        )

    def source_path(self, table: str) -> str:
        """Return the path of an input table."""
        return table_path(self.inputs or self.location, table)

    def path(self, table: str) -> str:
        """Return the path of a stored table."""
        return table_path(self.location, table)

    def exists(self, table: str) -> bool:
        """Return whether the table has been written."""
        return has_entries(self.spark, self.path(table))

    def tables(self) -> list[str]:
        """List the names of the stored tables."""
        table_names = {
            name.removesuffix(".parquet")
            for name, _ in iter_entries(self.spark, self.location)
        }
        return sorted(filter(self.exists, table_names))

    def partitions(self, table: str) -> list[str]:
        """List a stored table's partition values."""
        return [
            name.partition("=")[2]
            for name, _ in iter_entries(self.spark, self.path(table))
        ]

    def read(
        self, table: str, table_schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a stored table. With ``table_schema``, inference is skipped and a missing table reads as empty."""
        if table_schema is None:
            return self.spark.read.parquet(self.path(table))
        paths = [self.path(table)] if self.exists(table) else []
        return self.spark.read.schema(table_schema).parquet(*paths)

    def read_span(self, table: str, rows: DataFrame, column: str) -> DataFrame:
        """Read a stored table, filtered to the range that ``rows`` covers in a time or ID column."""
        return filter_to_batch_range(self.read(table), rows, column)

    def unstored(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        range_column: str,
        wide: bool = False,
    ) -> DataFrame:
        """Return the rows whose key is not in the table. Equal keys must have the same time or ID in ``range_column``.

        For ``wide`` rows, a semi join finds the existing keys first. These are usually few enough to broadcast,
        which avoids shuffling the rows.
        """
        if not self.exists(table):
            return rows
        existing_keys_df = self.read_span(table, rows, range_column).select(*keys)
        if wide:
            existing_keys_df = broadcast_if_small(
                existing_keys_df.join(rows, list(keys), "left_semi")
            )
        return rows.join(existing_keys_df, list(keys), "left_anti").select(
            *rows.columns
        )

    def log(self, table: str, like: str | None = None) -> DataFrame:
        """Read a log's input rows, if any, plus those appended by jobs. ``like`` selects another table's schema."""
        paths = {
            path
            for path in (self.source_path(table), self.path(table))
            if has_entries(self.spark, path)
        }
        return self.spark.read.schema(TABLE_SCHEMAS[like or table]).parquet(
            *sorted(paths)
        )

    def replace(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table's data and schema, and return the written table."""
        writer = rows.write.option("partitionOverwriteMode", "static")
        writer.parquet(self.path(table), mode="overwrite", partitionBy=partition_by)
        return self.spark.read.schema(rows.schema).parquet(self.path(table))

    def append(self, table: str, rows: DataFrame, keep_partial: bool = False) -> None:
        """Append rows to the table, creating it if needed.

        With ``keep_partial``, the output of each committed task is kept even if the overall write fails.
        """
        options = (
            {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
            if keep_partial
            else {}
        )
        rows.write.options(**options).parquet(self.path(table), mode="append")

    def append_new(
        self, table: str, rows: DataFrame, keys: Sequence[str], range_column: str
    ) -> None:
        """Idempotently append the rows whose key is not yet in the table. See ``unstored``."""
        self.append(table, self.unstored(table, rows, keys, range_column))

    def replace_partition(
        self, table: str, column: str, value: str | int, rows: DataFrame
    ) -> DataFrame:
        """Overwrite one partition of the table, and return the written partition."""
        if not re.fullmatch(r"[\w.-]+", str(value)):
            raise ValueError(
                f"{column} may hold only letters, digits, '_', '.' and '-', not {value!r}"
            )
        path = f"{self.path(table)}/{column}={value}"
        rows.write.parquet(path, mode="overwrite")
        return self.spark.read.schema(rows.schema).parquet(path)

    def replace_partitions(self, table: str, rows: DataFrame, column: str) -> None:
        """Overwrite only the partitions present in ``rows``, using dynamic partition overwrite."""
        writer = rows.hint("rebalance", column).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path(table), mode="overwrite", partitionBy=column)

    def create(self) -> None:
        """Create the schema in the SQL catalog if it does not exist."""
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quoted(self.name)} LOCATION {sql_text(self.location)}"
        )

    def full_name(self, table: str) -> str:
        """Return the fully qualified table name used in the access log and lineage."""
        return f"{CATALOG}.{self.name}.{table}"

    def sql_name(self, table: str) -> str:
        """Return the quoted, schema-qualified SQL identifier of a table or view."""
        return f"{quoted(self.name)}.{quoted(table)}"

    def publish(self, view: str, query: str) -> None:
        """Create or replace a view in this schema from a SQL query."""
        self.create()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name(view)} AS {query}")

    def register(self, table: str) -> None:
        """Expose a stored table as an unfiltered SQL view. An existing policy view of the same name is preserved."""
        relation = f"parquet.{quoted(self.path(table))}"
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.sql_name(table)} AS SELECT * FROM {relation}"
        )

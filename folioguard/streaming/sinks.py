"""Streaming sinks that write to a tenant's tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from folioguard.session import session_settings
from folioguard.sources.folders import iter_entries
from folioguard.sources.tenant import TenantSchema


@dataclass(frozen=True)
class Flow:
    """A checkpointed streaming write to one table.

    Attributes:
        checkpoint: The checkpoint directory that tracks the stream's progress.
        settings: Spark config overrides that apply only to this stream.
    """

    schema: TenantSchema
    table: str
    checkpoint: str
    settings: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def into(
        cls, schema: TenantSchema, table: str, full_refresh: bool = False
    ) -> "Flow":
        """Return a flow that resumes from the table's latest checkpoint. A full refresh starts over with a new one."""
        checkpoint_root = f"{schema.location}/checkpoints/{table}"
        generations = [
            int(name)
            for name, _ in iter_entries(schema.spark, checkpoint_root)
            if name.isdigit()
        ]
        generation = max(generations) + full_refresh if generations else 0
        return cls(schema, table, f"{checkpoint_root}/{generation}")

    def append(self, stream_df: DataFrame) -> DataFrame:
        """Append the stream's new rows through Spark's exactly-once file sink, and return the table."""
        self._run(
            stream_df.writeStream.format("parquet").option(
                "path", self.schema.path(self.table)
            )
        )
        return self.schema.read(self.table, stream_df.schema)

    def each_batch(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Call ``handler`` with each new micro-batch and its ID. The last micro-batch is replayed after a failure."""
        self._run(stream_df.writeStream.outputMode(mode).foreachBatch(handler))

    def _run(self, writer: DataStreamWriter) -> None:
        # A streaming query copies the session config at startup, so the overrides only need to cover start().
        with session_settings(self.schema.spark, self.settings):
            query = (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(availableNow=True)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

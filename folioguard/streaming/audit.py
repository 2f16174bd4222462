"""Compliance tables maintained incrementally from the access log.

Events are deduplicated against stored data for the same time range rather than in streaming state, which
would have to retain every event ID indefinitely.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    timestamp_micros,
    unix_micros,
)

from folioguard.functions.times import to_microseconds, utc_date
from folioguard.operators.audit import (
    MAX_BURST_GAP,
    MIN_BURST_EVENTS,
    detect_bursts,
    flatten_audit_events,
    get_denied_requests,
)
from folioguard.session import materialize
from folioguard.sources.folders import has_entries
from folioguard.sources.revisions import finish_rewrite, rewrite_partitions
from folioguard.sources.tenant import TenantSchema
from folioguard.streaming.sinks import Flow

DENIED_REQUESTS_TABLE = "refused_requests"
BURSTS_TABLE = "denied_access_bursts"
EXPORT_NAME = "audit_export"
EXPORT_INDEX_TABLE = "exported_event_ids"

BURST_SCHEMA = """
    user_email string, burst_start timestamp, burst_end timestamp, denied_count bigint, distinct_tables bigint"""
EXPORT_SCHEMA = """
    event_id bigint, event_day date, event_time timestamp, user_email string, action_name string,
    table_accessed string, source_table string, status_code int"""
_JSON_LINES_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def track_denied_bursts(
    schema: TenantSchema,
    gap: timedelta = MAX_BURST_GAP,
    min_events: int = MIN_BURST_EVENTS,
    max_files: int | None = None,
) -> DataFrame:
    """Update and return the table of denied-request bursts per user, including bursts that are still open.

    Each micro-batch recomputes only the bursts near its time range and rewrites only their daily partitions. A late
    event may merge two bursts into one.
    """

    def process_batch(denied_df: DataFrame, batch_id: int) -> None:
        finish_rewrite(schema, BURSTS_TABLE)
        schema.append_new(
            DENIED_REQUESTS_TABLE, denied_df.distinct(), ["event_id"], "event_time"
        )
        events_df = schema.read(DENIED_REQUESTS_TABLE, denied_df.schema)
        if batch_id == 0:
            schema.replace_partitions(
                BURSTS_TABLE,
                _with_burst_day(detect_bursts(events_df, gap, min_events)),
                "burst_day",
            )
        elif not denied_df.isEmpty():
            _update_bursts(schema, events_df, denied_df, gap, min_events)

    Flow.into(schema, BURSTS_TABLE).each_batch(
        get_denied_requests(schema.source_stream("access_audit", max_files)),
        process_batch,
    )
    return schema.read(BURSTS_TABLE, BURST_SCHEMA).drop("burst_day")


def export_audit_trail(schema: TenantSchema, max_files: int | None = None) -> DataFrame:
    """Flatten new events, append them to the JSON Lines export partitioned by day, and return the full export.

    Events are deduplicated against an index of each micro-batch's IDs. Only a micro-batch that is replayed after a
    restart also checks the exported files.
    """
    export_path = export_folder(schema)
    events_df = flatten_audit_events(schema.source_stream("access_audit", max_files))

    def read_export() -> DataFrame:
        paths = [export_path] if has_entries(schema.spark, export_path) else []
        return (
            schema.spark.read.schema(EXPORT_SCHEMA)
            .options(**_JSON_LINES_OPTIONS)
            .json(paths)
            .select(*events_df.columns)
        )

    def export_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_replay = str(batch_id) in schema.partitions(EXPORT_INDEX_TABLE)
        ids_df = schema.replace_partition(
            EXPORT_INDEX_TABLE,
            "batch_id",
            batch_id,
            batch_df.select("event_id", "event_day"),
        )
        new_events_df = batch_df.distinct()
        if batch_id > 0:
            seen_ids_df = schema.read_span(
                EXPORT_INDEX_TABLE, ids_df, "event_day"
            ).where(col("batch_id") < batch_id)
            new_events_df = new_events_df.join(
                seen_ids_df.select("event_id").distinct(), "event_id", "left_anti"
            )
        if is_replay:
            days = [
                row.event_day for row in ids_df.select("event_day").distinct().collect()
            ]
            new_events_df = new_events_df.join(
                read_export().where(col("event_day").isin(days)),
                "event_id",
                "left_anti",
            )
        writer = new_events_df.hint("rebalance", "event_day").write.options(
            **_JSON_LINES_OPTIONS
        )
        writer.partitionBy("event_day").json(export_path, mode="append")

    Flow.into(schema, EXPORT_NAME).each_batch(events_df, export_batch)
    return read_export()


def export_folder(schema: TenantSchema) -> str:
    """Return the export directory that the external compliance tool reads."""
    return f"{schema.location}/{EXPORT_NAME}"


def _with_burst_day(bursts_df: DataFrame) -> DataFrame:
    return bursts_df.withColumn("burst_day", utc_date(col("burst_start")))


def _update_bursts(
    schema: TenantSchema,
    events_df: DataFrame,
    batch_df: DataFrame,
    gap: timedelta,
    min_events: int,
) -> None:
    """Update the stored bursts for a micro-batch. ``events_df`` must already include the events in ``batch_df``."""
    existing_df = schema.read(BURSTS_TABLE, f"{BURST_SCHEMA}, burst_day date")
    event_time, burst_start, burst_end = (
        unix_micros(name) for name in ("event_time", "burst_start", "burst_end")
    )
    range_start, range_end = batch_df.agg(
        F.min(event_time) - to_microseconds(gap),
        F.max(event_time) + to_microseconds(gap),
    ).first()
    overlaps_range = (burst_end >= range_start) & (burst_start <= range_end)
    # An event sequence overlapping the range is either a stored burst or too short to be one, which bounds its length.
    padding_micros = to_microseconds(gap) * min_events
    scan_bounds = least(
        F.min(burst_start), lit(range_start - padding_micros)
    ), greatest(F.max(burst_end), lit(range_end + padding_micros))
    scan_start, scan_end = (
        timestamp_micros(lit(bound))
        for bound in existing_df.where(overlaps_range).agg(*scan_bounds).first()
    )
    candidates_df = detect_bursts(
        events_df.where(col("event_time").between(scan_start, scan_end)),
        gap,
        min_events,
    )
    recomputed_df = materialize(_with_burst_day(candidates_df.where(overlaps_range)))
    affected_days = [
        day
        for (day,) in recomputed_df.unionByName(existing_df.where(overlaps_range))
        .select("burst_day")
        .distinct()
        .collect()
    ]
    unchanged_df = existing_df.where(
        col("burst_day").isin(affected_days) & ~overlaps_range
    )
    rewrite_partitions(
        schema,
        BURSTS_TABLE,
        "burst_day",
        affected_days,
        unchanged_df.unionByName(recomputed_df),
    )

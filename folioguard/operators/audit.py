"""Audit log reports on table access, new access patterns and anomalies.

The log may contain duplicate events. Reports that count distinct events rather than rows document this.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lag,
    lit,
    lower,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)

from folioguard.functions.ratios import Ratio
from folioguard.functions.times import (
    DAY,
    HOUR,
    resolve_as_of,
    to_microseconds,
    period_start,
    utc_date,
    within_last,
)
from folioguard.operators.relational import broadcast_or_dedup_join, lookup_join
from folioguard.session import materialize

# The actions that read a table.
READ_ACTIONS = ("commandSubmit", "getTable", "selectFromTable")
STATUS_OK = 200
STATUS_FORBIDDEN = 403
MAX_BURST_GAP = timedelta(minutes=10)
MIN_BURST_EVENTS = 5
# A HyperLogLog sketch with 2**14 buckets has a standard error of 0.8%.
_SKETCH_BITS = 14


def flatten_audit_events(audit_log: DataFrame) -> DataFrame:
    """Flatten the log's nested fields into top-level columns and add the UTC ``event_day``."""
    return audit_log.select(
        "event_id",
        utc_date(col("event_time")).alias("event_day"),
        "event_time",
        expr("user_identity.email AS user_email"),
        "action_name",
        expr("request_params.full_name_arg AS table_accessed"),
        "request_params.source_table",
        "response.status_code",
    )


def get_read_events(audit_log: DataFrame, namespace: str | None = None) -> DataFrame:
    """Return flattened table read requests of any status, optionally filtered to a ``catalog.schema`` namespace."""
    reads = flatten_audit_events(audit_log).where(
        col("action_name").isin(*READ_ACTIONS)
    )
    return reads if namespace is None else reads.where(_in_namespace(namespace))


def is_successful_event() -> Column:
    """Return whether a flattened event succeeded."""
    return col("status_code") == STATUS_OK


def get_recent_access(
    audit_log: DataFrame, namespace: str, as_of: datetime | None = None, limit: int = 20
) -> DataFrame:
    """Return the latest requests on a namespace's tables within the last hour, newest first."""
    recent = flatten_audit_events(audit_log).where(
        _in_namespace(namespace) & within_last(col("event_time"), HOUR, as_of)
    )
    latest = recent.orderBy(desc("event_time"), desc("event_id")).limit(limit)
    return latest.select(
        "event_time", "user_email", "action_name", "table_accessed", "status_code"
    )


def access_summary(
    audit_log: DataFrame, namespace: str, as_of: datetime | None = None
) -> DataFrame:
    """Summarize the last day's reads in a namespace by user, action and table, ordered by descending count."""
    return (
        get_read_events(audit_log, namespace)
        .where(within_last(col("event_time"), DAY, as_of))
        .groupBy("user_email", "action_name", "table_accessed")
        .agg(
            count("*").alias("access_count"),
            F.min("event_time").alias("first_access"),
            F.max("event_time").alias("last_access"),
        )
        .orderBy(desc("access_count"), "user_email", "action_name", "table_accessed")
    )


def new_users(
    audit_log: DataFrame, namespace: str, as_of: datetime | None = None
) -> DataFrame:
    """Return users whose first read in a namespace was within the last day, with their ``first_access`` time."""
    now = resolve_as_of(as_of)
    first_accesses = (
        _get_user_reads_until(audit_log, namespace, now)
        .groupBy("user_email")
        .agg(_first_access())
    )
    return first_accesses.where(col("first_access") > lit(now - DAY))


def new_access_patterns(
    audit_log: DataFrame, namespace: str, as_of: datetime | None = None
) -> DataFrame:
    """Return (user, action, table) combinations first seen in the last day, with their distinct event counts.

    A single scan of the log finds the first access per combination and per user. Only the small set of new
    combinations and users is materialized and joined.
    """
    now = resolve_as_of(as_of)
    keys = ["user_email", "action_name", "table_accessed"]
    cutoff = lit(now - DAY)
    # Only the last day's events need deduplication; older events reduce to one timestamp per combination.
    recent_event_id = when(col("event_time") > cutoff, col("event_id"))
    first_accesses = (
        _get_user_reads_until(audit_log, namespace, now)
        .groupingSets([keys, ["user_email"]], *keys)
        .agg(_first_access(), count_distinct(recent_event_id).alias("access_count"))
    )
    new_accesses = materialize(first_accesses.where(col("first_access") > cutoff))
    users = new_accesses.where("action_name IS NULL").select(
        "user_email", lit(True).alias("is_new_user")
    )
    patterns = lookup_join(
        new_accesses.where("action_name IS NOT NULL"), users, ["user_email"], "left"
    )
    return patterns.fillna(False, "is_new_user")


def build_recertification_report(
    grants: DataFrame, audit_log: DataFrame, namespace: str
) -> DataFrame:
    """Report grant count, distinct successful reads and usage status per user. Emails are case-insensitive."""
    user = lower("user_email").alias("user_email")
    user_grants = (
        grants.select(user, "persona", "jurisdiction").distinct().select("user_email")
    )
    events = (
        get_read_events(audit_log, namespace)
        .where(is_successful_event())
        .select("event_id", user, "event_time")
        .distinct()
    )
    totals = (
        events.unionByName(user_grants, allowMissingColumns=True)
        .where("user_email IS NOT NULL")
        .groupBy("user_email")
        .agg(
            expr("count_if(event_id IS NULL) AS grant_count"),
            count("event_id").alias("read_count"),
            F.max("event_time").alias("last_read"),
        )
    )
    return totals.selectExpr(
        "*",
        "CASE WHEN grant_count = 0 THEN 'no_grant' WHEN read_count = 0 THEN 'unused' ELSE 'active' END AS status",
    )


def detect_volume_anomalies(
    audit_log: DataFrame, min_reads: int = 20, factor: int = 3, baseline_days: int = 7
) -> DataFrame:
    """Return days on which a user's distinct read events exceed ``factor`` times their trailing daily mean."""
    user_reads = get_read_events(audit_log).where("user_email IS NOT NULL")
    # Prefilter on raw row counts so that most users' events skip the deduplication shuffle.
    candidates = (
        user_reads.groupBy("user_email", "event_day")
        .count()
        .where(col("count") >= min_reads)
        .select("user_email")
    )
    events = user_reads.select("event_id", "event_day", "user_email", "table_accessed")
    daily_counts = (
        broadcast_or_dedup_join(
            events, materialize(candidates.distinct()), ["user_email"]
        )
        .groupBy("user_email", col("event_day").alias("access_day"), "table_accessed")
        .agg(count_distinct("event_id").alias("events"))
        .groupBy("user_email", "access_day")
        .agg(
            F.sum("events").alias("read_count"),
            count("table_accessed").alias("distinct_tables"),
        )
    )
    # Each window partition has one row per day, regardless of the user's read volume.
    baseline = (
        Window.partitionBy("user_email")
        .orderBy(unix_date("access_day"))
        .rangeBetween(-baseline_days, -1)
    )
    first_day = audit_log.agg(utc_date(F.min("event_time"))).scalar()
    read_count = col("read_count")
    return (
        daily_counts.withColumn(
            "previous_reads", coalesce(F.sum(read_count).over(baseline), lit(0))
        )
        .where(
            (read_count >= min_reads)
            & (read_count * baseline_days > col("previous_reads") * factor)
        )
        .where(datediff("access_day", first_day) >= baseline_days)
        .select(
            "user_email",
            "access_day",
            "read_count",
            "previous_reads",
            "distinct_tables",
        )
    )


def get_denied_requests(audit_log: DataFrame) -> DataFrame:
    """Return denied requests that have a non-null user email."""
    denied = flatten_audit_events(audit_log).where(
        (col("status_code") == STATUS_FORBIDDEN) & isnotnull("user_email")
    )
    return denied.select("event_id", "event_time", "user_email", "table_accessed")


def detect_bursts(
    events: DataFrame,
    gap: timedelta = MAX_BURST_GAP,
    min_events: int = MIN_BURST_EVENTS,
) -> DataFrame:
    """Sessionize each user's distinct events into bursts of at least ``min_events``, spaced at most ``gap`` apart.

    Events in the same ``gap``-sized time slot always belong to the same burst, so slots are sessionized instead of
    events. This bounds each window partition by the time range, even for the most active user.
    """
    slot_key = ["user_email", "slot"]
    accesses = events.groupBy(
        "user_email",
        period_start(col("event_time"), gap).alias("slot"),
        "table_accessed",
    ).agg(
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        count("*").alias("events"),
    )
    slot_window = Window.partitionBy("user_email").orderBy("slot")
    idle_micros = unix_micros("first") - unix_micros(lag("last").over(slot_window))
    slots = (
        accesses.groupBy(*slot_key)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("events").alias("events"),
        )
        .withColumn(
            "burst", count_if(idle_micros > to_microseconds(gap)).over(slot_window)
        )
        .withColumn(
            "size", F.sum("events").over(Window.partitionBy("user_email", "burst"))
        )
        .where(col("size") >= min_events)
    )
    return (
        lookup_join(accesses, slots.select(*slot_key, "burst"), slot_key)
        .groupBy("user_email", "burst")
        .agg(
            F.min("first").alias("burst_start"),
            F.max("last").alias("burst_end"),
            F.sum("events").alias("denied_count"),
            count_distinct("table_accessed").alias("distinct_tables"),
        )
        .drop("burst")
    )


def estimate_distinct_readers(audit_log: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct readers per table and day, both for that day and over the trailing ``days``."""
    # Hash the email because the sketch ignores empty strings.
    daily_sketches = (
        get_read_events(audit_log)
        .dropna(subset=["user_email", "table_accessed"])
        .groupBy(
            col("table_accessed").alias("table_name"),
            col("event_day").alias("access_day"),
        )
        .agg(hll_sketch_agg(xxhash64("user_email"), _SKETCH_BITS).alias("readers"))
    )
    trailing_window = (
        Window.partitionBy("table_name")
        .orderBy(unix_date("access_day"))
        .rangeBetween(1 - days, 0)
    )
    return daily_sketches.select(
        "table_name",
        "access_day",
        hll_sketch_estimate("readers").alias("day_readers"),
        hll_sketch_estimate(hll_union_agg("readers").over(trailing_window)).alias(
            "week_readers"
        ),
    )


def find_heavy_hitters(audit_log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return users and tables that account for at least ``min_share`` of the non-null rows in their dimension.

    Partial aggregation before the shuffle gives exact counts and costs no more than a sketch.
    """
    dimensions = flatten_audit_events(audit_log).selectExpr(
        "user_email AS user", "table_accessed AS table"
    )
    unpivoted = dimensions.unpivot([], dimensions.columns, "dimension", "item")
    counts = (
        unpivoted.dropna()
        .groupBy("dimension", "item")
        .agg(count("*").alias("estimated_count"))
    )
    # Broadcast the totals, which have only one row per dimension.
    totals = broadcast(
        counts.groupBy("dimension").agg(F.sum("estimated_count").alias("total_rows"))
    )
    return counts.join(totals, "dimension").where(
        ~Ratio.of("estimated_count", "total_rows").below(min_share)
    )


def _get_user_reads_until(
    audit_log: DataFrame, namespace: str, end: datetime
) -> DataFrame:
    return get_read_events(audit_log, namespace).where(
        isnotnull("user_email") & (col("event_time") <= lit(end))
    )


def _first_access() -> Column:
    return F.min("event_time").alias("first_access")


def _in_namespace(namespace: str) -> Column:
    return col("table_accessed").startswith(f"{namespace}.")

"""Rank user-days by their deviation from each user's baseline behavior.

The baseline is leave-one-out (the user's other days), so an anomalous day cannot skew its own baseline. Signals
are measured in standard deviations, and only positive deviations count:

- ``volume_signal``: more requests than usual.
- ``hour_signal``: requests at hours when the user is rarely active.
- ``table_signal``: requests on tables that the user rarely accesses.
- ``denied_signal``: more denied requests than the user's baseline denial rate predicts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    log1p,
    sqrt,
    try_divide,
)

from folioguard.operators.audit import STATUS_FORBIDDEN, flatten_audit_events
from folioguard.operators.sequences import with_global_row_number
from folioguard.session import bounded_task_settings, session_settings

SIGNALS = ("volume", "hour", "table", "denied")
# An event takes a few bytes on disk or in a shuffle, but several hundred in a task's hash tables.
EVENTS_PER_TASK = 250_000
_HABIT_SIGNALS = ("hour", "table")
_USER_DAY_KEY = ["user_email", "access_day"]


def anomaly_scores(audit_log: DataFrame) -> DataFrame:
    """Return one row per user and active day with the signals, their L2 norm ``anomaly_score`` and its rank.

    A user with only one active day has no baseline and scores 0. The task count scales with the log, so task
    size stays bounded.
    """
    signals = _aggregate_user_days(audit_log).select(
        *_USER_DAY_KEY,
        "event_count",
        "denied_count",
        "distinct_tables",
        _sum_other_days(lit(1)).alias("baseline_days"),
        *(
            F.round(greatest(signal, lit(0.0)), 4).alias(f"{name}_signal")
            for name, signal in _signal_columns().items()
        ),
    )
    signal_structs = ", ".join(
        f"named_struct('size', {name}_signal, 'name', '{name}')" for name in SIGNALS
    )
    scored = signals.selectExpr(
        "*",
        f"round(sqrt({' + '.join(f'pow({name}_signal, 2)' for name in SIGNALS)}), 4) AS anomaly_score",
        f"IF(anomaly_score > 0, greatest({signal_structs}).name, NULL) AS top_signal",
    )
    with session_settings(
        audit_log.sparkSession, bounded_task_settings(audit_log, EVENTS_PER_TASK)
    ):
        return with_global_row_number(
            scored, [desc("anomaly_score"), *_USER_DAY_KEY], "anomaly_rank"
        )


def _aggregate_user_days(audit_log: DataFrame) -> DataFrame:
    """Aggregate counts per user and day, plus the sum and sum of squares of hour and table familiarity."""
    events = (
        flatten_audit_events(audit_log)
        .where("user_email IS NOT NULL")
        .selectExpr(
            "event_id",
            "user_email",
            "event_day AS access_day",
            "pmod(unix_seconds(event_time), 86400) div 3600 AS hour",
            "IF(table_accessed IS NULL, NULL, xxhash64(table_accessed)) AS table",
            f"status_code <=> {STATUS_FORBIDDEN} AS denied",
        )
    )
    habit_counts = (
        events.distinct()
        .selectExpr(
            *_USER_DAY_KEY,
            "denied",
            "stack(2, 'hour', hour, 'table', table) AS (habit, value)",
        )
        .where("value IS NOT NULL")
        .groupBy(*_USER_DAY_KEY, "habit", "value")
        .agg(F.count("*").alias("events"), count_if("denied").alias("denied"))
    )
    # Every window partition in this module has at most one row per day, regardless of the user's event volume.
    baseline_events = F.sum("events").over(
        Window.partitionBy("user_email", "habit", "value")
    ) - col("events")
    moments = (
        expr(
            f"sum(IF(habit = '{habit}', events * pow(familiarity, {power}), 0)) AS {habit}_{name}"
        )
        for habit in _HABIT_SIGNALS
        for power, name in enumerate(("events", "sum", "squares"))
    )
    return (
        habit_counts.withColumn("familiarity", log1p(baseline_events))
        .groupBy(*_USER_DAY_KEY)
        .agg(
            expr("sum(IF(habit = 'hour', events, 0)) AS event_count"),
            expr("sum(IF(habit = 'hour', denied, 0)) AS denied_count"),
            expr("count_if(habit = 'table') AS distinct_tables"),
            *moments,
        )
    )


def _signal_columns() -> dict[str, Column]:
    events = col("event_count")
    denied = col("denied_count")
    # Variance-stabilizing transform: 2 * sqrt(count) has a variance of about 1 at any request rate.
    stabilized_count = 2 * sqrt(events)
    expected_denied = events * try_divide(
        _sum_other_days(denied), _sum_other_days(events)
    )
    return {
        "volume": _z_score(
            lit(1), stabilized_count, stabilized_count * stabilized_count
        ),
        "hour": -_z_score(col("hour_events"), col("hour_sum"), col("hour_squares")),
        "table": -_z_score(col("table_events"), col("table_sum"), col("table_squares")),
        "denied": (denied - expected_denied) / sqrt(expected_denied + 1),
    }


def _z_score(count: Column, total: Column, sum_squares: Column) -> Column:
    """Return the z-score of a day's ``total`` of ``count`` values against the user's other days."""
    baseline_count = _sum_other_days(count)
    mean = try_divide(_sum_other_days(total), baseline_count)
    variance = try_divide(_sum_other_days(sum_squares), baseline_count) - mean * mean
    # Floor the variance and account for uncertainty in the mean to avoid false positives on small baselines.
    stddev = sqrt(
        count * greatest(variance, lit(1.0)) * (1 + try_divide(count, baseline_count))
    )
    return try_divide(total - count * mean, stddev)


def _sum_other_days(value: Column) -> Column:
    return F.sum(value).over(Window.partitionBy("user_email")) - value

"""Monitoring metrics maintained by streaming aggregations instead of polling.

The state holds one row per hourly or half-hourly window, regardless of input volume. It needs no watermark, so
late rows always count toward their own window. Each micro-batch writes the metrics from the complete state, so
replaying a micro-batch is idempotent.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trunc

from folioguard.functions.times import utc_date
from folioguard.operators.monitoring import (
    AlertThresholds,
    hourly_quality,
    parse_failure_checks,
    count_parse_failures_by_window,
)
from folioguard.sources.tenant import TenantSchema
from folioguard.streaming.sinks import Flow

HOURLY_QUALITY_TABLE = "hourly_quality"
PARSE_FAILURE_CHECKS_TABLE = "parse_failure_checks"

# Rows are partially aggregated before the shuffle, so two state partitions are enough for any cluster size.
_SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "2"}


def track_quality_drift(
    schema: TenantSchema,
    thresholds: AlertThresholds = AlertThresholds(),
    max_files: int | None = None,
) -> DataFrame:
    """Update the hourly quality table from new gate results, and return it."""
    hourly_df = hourly_quality(
        schema.source_stream("quality_gate_history", max_files), thresholds
    )
    return _maintain_period_report(schema, HOURLY_QUALITY_TABLE, hourly_df, "eval_hour")


def track_parse_failures(
    schema: TenantSchema,
    thresholds: AlertThresholds = AlertThresholds(),
    max_files: int | None = None,
) -> DataFrame:
    """Update the half-hourly checks of the trailing failure rate from new parser replies, and return them."""
    window_counts_df = count_parse_failures_by_window(
        schema.source_stream("service_replies", max_files)
    )
    build_checks = partial(parse_failure_checks, thresholds=thresholds)
    return _maintain_period_report(
        schema, PARSE_FAILURE_CHECKS_TABLE, window_counts_df, "check_time", build_checks
    )


def _maintain_period_report(
    schema: TenantSchema,
    table: str,
    aggregates_df: DataFrame,
    period_column: str,
    build_report: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Write a report built from streaming aggregates to a table partitioned by the month of ``period_column``."""

    def write_report(state_df: DataFrame, _: int) -> None:
        report_df = build_report(state_df).withColumn(
            "month", trunc(utc_date(col(period_column)), "month")
        )
        schema.replace_partitions(table, report_df, "month")

    replace(Flow.into(schema, table), settings=_SMALL_STATE_SETTINGS).each_batch(
        aggregates_df, write_report, mode="complete"
    )
    report_schema = build_report(aggregates_df).schema
    return schema.read(table, report_schema).select(*report_schema.names)

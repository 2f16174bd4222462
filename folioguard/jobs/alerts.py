"""Evaluate production alerts and record their history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from folioguard.functions.times import resolve_as_of
from folioguard.operators.monitoring import AlertThresholds, evaluate_alerts
from folioguard.session import materialize
from folioguard.sources.tables import SILVER_TABLE
from folioguard.sources.tenant import TenantSchema

HISTORY_TABLE = "alert_history"


def run_alerts(
    schema: TenantSchema,
    namespace: str,
    as_of: datetime | None = None,
    thresholds: AlertThresholds = AlertThresholds(),
) -> DataFrame:
    """Evaluate the four alerts, log them once per ``as_of`` timestamp, and return them.

    ``namespace`` is the ``catalog.schema`` to monitor for new readers. Parse failures are counted from
    the schema's silver table if it exists, otherwise from the hosted parser's replies.
    """
    now = resolve_as_of(as_of)
    alerts = evaluate_alerts(
        gate_history=schema.log("quality_gate_history"),
        replies=(
            schema.read(SILVER_TABLE)
            if schema.exists(SILVER_TABLE)
            else schema.source("service_replies")
        ),
        release_audit=schema.log("prompt_cicd_audit"),
        audit_log=schema.source("access_audit"),
        namespace=namespace,
        as_of=now,
        thresholds=thresholds,
    )
    results_df = materialize(
        alerts.select(
            lit(now).alias("checked_at"), lit(namespace).alias("namespace"), "*"
        )
    )
    schema.append_new(
        HISTORY_TABLE,
        results_df,
        ["checked_at", "namespace", "alert_name"],
        "checked_at",
    )
    return results_df.select(*alerts.columns)

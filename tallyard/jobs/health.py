"""A quick health check that a warehouse is readable and has plausible contents."""

from tallyard.concurrency import run_concurrently
from tallyard.reports.usage import overview_metrics
from tallyard.sources.warehouse import Warehouse


def check_health(warehouse: Warehouse) -> dict[str, dict]:
    """Return each table's row count under ``tables`` and overview metrics under ``overview``."""
    checks = {
        "tables": lambda: dict(warehouse.table_stats().collect()),
        "overview": lambda: overview_metrics(warehouse.read("api_requests"))
        .first()
        .asDict(),
    }
    return run_concurrently(warehouse.spark, checks)

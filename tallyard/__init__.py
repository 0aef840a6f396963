"""Load coding-assistant usage logs into a Parquet warehouse and report on them with Spark."""

from tallyard.session import build_session
from tallyard.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]

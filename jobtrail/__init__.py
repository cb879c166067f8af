"""Status, log and workflow processing for container jobs, on Spark."""

from jobtrail.session import build_session
from jobtrail.sources.telemetry import Telemetry
from jobtrail.sources.warehouse import Warehouse

__all__ = ["Telemetry", "Warehouse", "build_session"]

"""Patent analytics on Spark: from raw grant files to a warehouse, reports and models."""

from grantloom.session import build_session
from grantloom.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]

"""Marketplace analytics on Spark: from raw exports to fact tables, reports, maps and forecasts."""

from stallwise.session import build_session
from stallwise.sources.marketplace import Marketplace
from stallwise.sources.store import StoredTable, Warehouse

__all__ = ["Marketplace", "StoredTable", "Warehouse", "build_session"]

"""Spark jobs for sales reporting, loading and analytics on a music store's star-schema warehouse."""

from starledger.session import build_session
from starledger.sources.schema import SchemaError
from starledger.sources.warehouse import Warehouse, open_warehouse

__all__ = ["SchemaError", "Warehouse", "build_session", "open_warehouse"]

"""Warehouse readers and output storage."""

"""Batch jobs grouped by subject area. Each job is a function taking ``(spark, source, ...)``."""

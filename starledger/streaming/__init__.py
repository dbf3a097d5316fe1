"""Structured Streaming jobs that incrementally update output tables."""

from starledger.streaming.deliveries import stream_invoice_revisions, stream_sales_feed
from starledger.streaming.sales import (
    stream_artist_leaderboard,
    stream_daily_billing_country_sales,
    stream_sales_by_customer,
)

__all__ = [
    "stream_artist_leaderboard",
    "stream_daily_billing_country_sales",
    "stream_invoice_revisions",
    "stream_sales_by_customer",
    "stream_sales_feed",
]

"""Row-level extracts and control totals for ad hoc analysis and report reconciliation."""

from starledger.plans.extracts.control_totals import (
    amount_per_billing_location,
    amount_per_day,
    invoices_per_day,
    lines_per_customer,
    lines_per_genre,
    payable_per_invoice,
    tracks_by_amount,
    units_per_track,
)
from starledger.plans.extracts.period_spend import (
    customer_report_with_period_spend,
    customers_by_period_spend,
    period_spend_per_customer,
)
from starledger.plans.extracts.rows import (
    all_billing_locations,
    all_customers,
    all_days,
    all_lines,
    all_tracks,
    dated_lines_with_track,
    lines_in_range,
    lines_in_year,
    lines_with_countries,
    lines_with_track,
    sold_tracks,
)

__all__ = [
    "all_billing_locations",
    "all_customers",
    "all_days",
    "all_lines",
    "all_tracks",
    "amount_per_billing_location",
    "amount_per_day",
    "customer_report_with_period_spend",
    "customers_by_period_spend",
    "dated_lines_with_track",
    "invoices_per_day",
    "lines_in_range",
    "lines_in_year",
    "lines_per_customer",
    "lines_per_genre",
    "lines_with_countries",
    "lines_with_track",
    "payable_per_invoice",
    "period_spend_per_customer",
    "sold_tracks",
    "tracks_by_amount",
    "units_per_track",
]

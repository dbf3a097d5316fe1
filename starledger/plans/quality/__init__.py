"""Data quality audits that identify the causes of incorrect reports."""

from starledger.plans.quality.anomalies import daily_sales_anomalies
from starledger.plans.quality.artist_names import (
    artist_name_near_matches,
    sales_by_artist_case_insensitive,
)
from starledger.plans.quality.feed_files import feed_file_audit
from starledger.plans.quality.keys import (
    dimension_key_conflicts,
    orphan_key_audit,
    report_reconciliation,
)
from starledger.plans.quality.lines import (
    duplicate_fact_lines,
    invoice_totals,
    match_refunds_to_sales,
    unit_price_outliers,
)
from starledger.plans.quality.profile import warehouse_load_check
from starledger.plans.quality.spellings import sales_report_case_insensitive

__all__ = [
    "artist_name_near_matches",
    "daily_sales_anomalies",
    "dimension_key_conflicts",
    "duplicate_fact_lines",
    "feed_file_audit",
    "invoice_totals",
    "match_refunds_to_sales",
    "orphan_key_audit",
    "report_reconciliation",
    "sales_by_artist_case_insensitive",
    "sales_report_case_insensitive",
    "unit_price_outliers",
    "warehouse_load_check",
]

"""Jobs that load incoming data into the star schema and write summaries and exports."""

from starledger.plans.loading.calendar import extend_calendar
from starledger.plans.loading.customer_edits import customer_history, upsert_customers
from starledger.plans.loading.daily_summary import (
    build_daily_summary,
    period_reports_from_summary,
)
from starledger.plans.loading.deliveries import sales_report_after_deliveries
from starledger.plans.loading.export import export_customer_report
from starledger.plans.loading.feed import ingest_sales_feed
from starledger.plans.loading.revisions import (
    apply_invoice_revisions,
    refresh_customer_report,
    revision_impact_by_year,
)
from starledger.plans.loading.tracks import repair_track_dimension
from starledger.plans.loading.yearly_fact import store_fact_by_year

__all__ = [
    "apply_invoice_revisions",
    "build_daily_summary",
    "customer_history",
    "export_customer_report",
    "extend_calendar",
    "ingest_sales_feed",
    "period_reports_from_summary",
    "refresh_customer_report",
    "repair_track_dimension",
    "revision_impact_by_year",
    "sales_report_after_deliveries",
    "store_fact_by_year",
    "upsert_customers",
]

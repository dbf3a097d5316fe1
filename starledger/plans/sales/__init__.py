"""Sales by market, over time and across the catalogue."""

from starledger.plans.sales.catalogue import artist_pareto, catalogue_sell_through
from starledger.plans.sales.countries import (
    cross_border_sales,
    invoice_value_percentiles,
    sales_by_country_at_sale_time,
    top_artists_by_country_year,
)
from starledger.plans.sales.cube import sales_cube
from starledger.plans.sales.trends import (
    daily_sales_trend,
    genre_year_over_year,
    weekly_track_chart,
)

__all__ = [
    "artist_pareto",
    "catalogue_sell_through",
    "cross_border_sales",
    "daily_sales_trend",
    "genre_year_over_year",
    "invoice_value_percentiles",
    "sales_by_country_at_sale_time",
    "sales_cube",
    "top_artists_by_country_year",
    "weekly_track_chart",
]

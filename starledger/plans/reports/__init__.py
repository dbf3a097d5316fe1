"""Sales by customer, genre, artist and country: all-time, ranked, per period and as views."""

from starledger.plans.reports.active_customers import (
    customers_active_in_period,
    unambiguous_active_customers,
)
from starledger.plans.reports.all_time import (
    sales_by_artist,
    sales_by_billing_country,
    sales_by_customer,
    sales_by_customer_country,
    sales_by_genre,
    sales_report_run,
)
from starledger.plans.reports.customer_ids import (
    customer_key_matches,
    lookup_customer_key,
)
from starledger.plans.reports.periods import (
    artist_sales_in_year,
    billing_country_sales_in_range,
    genre_sales_in_year,
    sales_detail_in_range,
    sales_in_period,
)
from starledger.plans.reports.ranked import (
    artists_ranked,
    billing_countries_ranked,
    customer_countries_ranked,
    customers_ranked,
    genres_ranked,
)
from starledger.plans.reports.views import publish_report_views, read_report_view

__all__ = [
    "artist_sales_in_year",
    "artists_ranked",
    "billing_countries_ranked",
    "billing_country_sales_in_range",
    "customer_countries_ranked",
    "customer_key_matches",
    "customers_active_in_period",
    "customers_ranked",
    "genre_sales_in_year",
    "genres_ranked",
    "lookup_customer_key",
    "publish_report_views",
    "read_report_view",
    "sales_by_artist",
    "sales_by_billing_country",
    "sales_by_customer",
    "sales_by_customer_country",
    "sales_by_genre",
    "sales_detail_in_range",
    "sales_in_period",
    "sales_report_run",
    "unambiguous_active_customers",
]

"""Customer profiles and retention."""

from starledger.plans.customers.profiles import customer_favorite_genre, customer_rfm
from starledger.plans.customers.retention import (
    cohort_retention,
    customer_revenue_bridge,
    rolling_active_customers,
)

__all__ = [
    "cohort_retention",
    "customer_favorite_genre",
    "customer_revenue_bridge",
    "customer_rfm",
    "rolling_active_customers",
]

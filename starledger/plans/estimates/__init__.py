"""Fast approximate aggregations with known error bounds."""

from starledger.plans.estimates.sampling import sampled_genre_sales
from starledger.plans.estimates.sketches import (
    approx_best_selling_tracks,
    approx_buyers_rollup,
    approx_invoice_quantiles,
)

__all__ = [
    "approx_best_selling_tracks",
    "approx_buyers_rollup",
    "approx_invoice_quantiles",
    "sampled_genre_sales",
]

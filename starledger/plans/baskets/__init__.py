"""Market basket analysis of artists and genres, and customer household grouping."""

from starledger.plans.baskets.genres import frequent_genre_sets
from starledger.plans.baskets.households import billing_households

__all__ = [
    "billing_households",
    "frequent_genre_sets",
]

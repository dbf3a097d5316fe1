"""Prediction, recommendation, clustering and entity resolution models."""

from starledger.plans.models.forecast import genre_sales_forecast
from starledger.plans.models.identities import resolve_customer_identities
from starledger.plans.models.missing_genres import infer_missing_genre
from starledger.plans.models.recommendations import recommend_artists
from starledger.plans.models.repeat_purchase import repeat_purchase_model
from starledger.plans.models.segments import customer_taste_segments

__all__ = [
    "customer_taste_segments",
    "genre_sales_forecast",
    "infer_missing_genre",
    "recommend_artists",
    "repeat_purchase_model",
    "resolve_customer_identities",
]

"""Store a model's predictions together with its evaluation metrics."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from starledger.sources.tables import store_table

logger = logging.getLogger(__name__)


def store_with_metrics(
    predictions: DataFrame,
    compute_metrics: Callable[[DataFrame], DataFrame],
    folder: str,
) -> DataFrame:
    """Store and return ``predictions``, also storing and logging a one-row ``quality`` table."""
    stored_predictions = store_table(predictions, f"{folder}/predictions")
    metrics = store_table(compute_metrics(stored_predictions), f"{folder}/quality")
    logger.info("quality of %s: %s", folder, metrics.first().asDict())
    return stored_predictions

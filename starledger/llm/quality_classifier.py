"""Score document quality with an additive model over text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.additive_model import AdditiveModel, fit_additive_model
from starledger.llm.corpus import (
    MAX_EXAMPLES,
    collect_training_examples,
    unique_column_name,
)
from starledger.llm.tasks import with_text_columns
from starledger.llm.text_statistics import feature_matrix

# Decision threshold: the score at which a document becomes more likely high than low quality.
QUALITY_THRESHOLD = 0.5


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    num_interactions: int = 8,
) -> AdditiveModel:
    """Fit a classifier to the 0/1 ``label_col`` of ``labels``, joined to documents on ``doc_id``.

    The model is fitted on the text statistics of at most ``max_examples`` labelled documents and
    has ``num_interactions`` pairwise interaction tables. With no labels, it scores every text 0.5.
    """
    return fit_additive_model(
        *collect_training_examples(documents, labels, label_col, max_examples),
        num_interactions,
    )


def score_quality(
    documents: DataFrame,
    model: AdditiveModel,
    text_col: str = "text",
    output: str = "score",
) -> DataFrame:
    """Add the probability that each text is high quality, in one pass without a shuffle.

    The score depends only on the full text, so duplicate rows get equal scores. A null text is
    scored as an empty string. Input columns are preserved unless they are named ``output``.
    """

    def score_texts(texts: pa.Array) -> list[np.ndarray]:
        return [model.probability(feature_matrix(texts))]

    return with_text_columns(documents, text_col, score_texts, f"{output} double")


def drop_low_quality_documents(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Keep the rows that score at least ``QUALITY_THRESHOLD``, preserving the input columns."""
    score_col = unique_column_name(documents, "score")
    scored = score_quality(documents, model, output=score_col)
    return scored.filter(F.col(score_col) >= QUALITY_THRESHOLD).drop(score_col)

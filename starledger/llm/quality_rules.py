"""Rule-based text quality filtering: two fixed heuristics plus a learned decision list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.corpus import MAX_EXAMPLES, collect_training_examples
from starledger.llm.decision_list import DecisionList, fit_decision_list
from starledger.llm.text_statistics import FEATURES, with_statistics


def fit_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
) -> DecisionList:
    """Fit rules that reject documents whose ``label`` is 0 in ``labels``, matched on ``doc_id``.

    Training uses the text statistics of at most ``max_examples`` labelled documents. Print the
    result to inspect the rules. The decision list is empty unless both classes are present.
    """
    features, is_good = collect_training_examples(
        documents, labels, label, max_examples
    )
    return fit_decision_list(dict(zip(FEATURES, features.T.copy())), is_good)


def apply_quality_rules(
    documents: DataFrame,
    rules: DecisionList,
    text: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add full-text statistics and filter results in a single pass, without a shuffle.

    ``base_failed`` flags texts with fewer than ``min_words`` words, or with more than
    ``max_repeat_percent`` of their words in repeated trigrams. ``rejected_by`` is the first
    matching learned rule, and ``kept`` is true if the text passes both checks.

    A null text has zero words and therefore fails. Rows are evaluated independently, including
    duplicates. Input columns are preserved unless an added column has the same name.
    """
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    return (
        with_statistics(documents, text)
        .withColumns({"base_failed": base_failed, "rejected_by": rules.first_match()})
        .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())
    )

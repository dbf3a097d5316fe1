"""Predict which customers will make a repeat purchase."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.measures import is_purchase
from starledger.functions.periods import Day, date_literal
from starledger.operators.windows import SlicedWindow, running_sum
from starledger.plans.models.results import store_with_metrics
from starledger.sources.scratch import Target, materialize, resolve_output_folder
from starledger.sources.warehouse import Source, open_warehouse

# Number of consecutive horizons before the cutoff used for training. Two six-month horizons cover
# a full year of seasonality.
_TRAINING_HORIZONS = 2
_RECENT_SPANS = (90, 365)


def _build_customer_snapshots(
    purchase_days: DataFrame, cutoff: Day, horizon_months: int
) -> DataFrame:
    """Build customer features and labels as of the cutoff and ``horizons_back`` before it."""

    def shift_cutoff(horizons: Column) -> Column:
        day_after = F.date_add(date_literal(cutoff), 1)
        return F.date_sub(F.add_months(day_after, horizons * horizon_months), 1)

    offset = F.col("horizons_back")
    date = F.col("date")
    age_days = F.when(
        date <= shift_cutoff(-offset), F.datediff(shift_cutoff(-offset), date)
    )
    features = [
        F.min("age"),
        F.max("age"),
        F.count("age"),
        *(F.count_if(F.col("age") < lookback_days) for lookback_days in _RECENT_SPANS),
    ]
    recency_years = F.min("age") / 365
    return (
        purchase_days.withColumn(
            "horizons_back", F.explode(F.lit(list(range(_TRAINING_HORIZONS + 1))))
        )
        .filter(date <= shift_cutoff(1 - offset))
        .withColumn("age", age_days)
        .groupBy("customer_key", offset)
        .agg(
            F.min("age").alias("recency_days"),
            F.bool_or(F.col("age").isNull()).alias("bought_again"),
            F.array(recency_years, *(F.log1p(feature) for feature in features)).alias(
                "history"
            ),
        )
        .filter(F.col("recency_days").isNotNull())
    )


def _predict(training_set: DataFrame, scoring_set: DataFrame) -> DataFrame:
    """Fit a logistic regression on the training set and add ``probability`` to the scoring set."""
    num_examples, num_positives = training_set.agg(
        F.count("*"), F.count_if("bought_again")
    ).first()
    if num_positives in (0, num_examples):
        return scoring_set.withColumn(
            "probability", F.lit((num_positives + 1) / (num_examples + 2))
        )
    inputs = {
        "features": array_to_vector("history"),
        "label": F.col("bought_again").cast("double"),
    }
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(
        training_set.withColumns(inputs)
    )
    scored = model.transform(scoring_set.withColumn("features", inputs["features"]))
    return scored.withColumn("probability", vector_to_array("probability")[1])


def prediction_quality(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC and mean squared error, along with a baseline for each.

    The baselines are a recency-only ranking and the best constant prediction. AUC is exact, with
    tied pairs counting as 0.5.
    """
    label = F.col("bought_again").cast("double")
    rankings = {
        "auc": F.col("probability"),
        "recency_auc": -F.col("recency_days").cast("double"),
    }
    label_counts = (
        predictions.withColumns(rankings)
        .unpivot("bought_again", list(rankings), "ranking", "score")
        .groupBy("ranking", "score")
        .agg(F.sum(label).alias("returned"), F.sum(1 - label).alias("lost"))
    )
    window = SlicedWindow(["ranking"], ["score"])
    concordant_pairs = F.col("returned") * (F.col("lost_so_far") - F.col("lost") / 2)
    auc_by_ranking = (
        window.apply(window.slice(label_counts), lost_so_far=running_sum("lost"))
        .groupBy("ranking")
        .agg(
            F.try_divide(
                F.sum(concordant_pairs), F.sum("returned") * F.sum("lost")
            ).alias("area")
        )
        .agg(F.map_from_entries(F.collect_list(F.struct("ranking", "area"))))
    )
    error_metrics = predictions.agg(
        F.count("*").alias("customers"),
        F.avg((F.col("probability") - label) ** 2).alias("squared_error"),
        F.var_pop(label).alias("constant_squared_error"),
    )
    return error_metrics.withColumn("areas", auc_by_ranking.scalar()).select(
        *error_metrics.columns, *(F.col("areas")[name].alias(name) for name in rankings)
    )


def repeat_purchase_model(
    spark: SparkSession,
    source: Source,
    cutoff: Day = "2011-12-31",
    horizon_months: int = 6,
    target: Target = None,
) -> DataFrame:
    """Predict each customer's probability of buying within ``horizon_months`` after ``cutoff``.

    To avoid data leakage, the model is trained on earlier snapshots whose labels were known by the
    cutoff. ``bought_again`` is the actual outcome, and the ``quality`` table under ``target``
    evaluates the predictions against it.
    """
    purchases = open_warehouse(spark, source).dated_lines().filter(is_purchase())
    purchase_days = purchases.select("customer_key", "date").distinct()
    snapshots = materialize(
        _build_customer_snapshots(purchase_days, cutoff, horizon_months)
    )
    at_cutoff = F.col("horizons_back") == 0
    predictions = _predict(snapshots.filter(~at_cutoff), snapshots.filter(at_cutoff))
    return store_with_metrics(
        predictions.select(
            "customer_key", "recency_days", "bought_again", "probability"
        ),
        prediction_quality,
        resolve_output_folder(spark, target, "repeat-purchase"),
    )

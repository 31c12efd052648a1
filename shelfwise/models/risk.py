"""Model of the probability that an in-stock store item is labelled out of stock the next day.

This requires both no sale the next day and a sales gap that crosses a threshold with one more day.
The features capture both conditions using only data available on the prediction day.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.availability.classify import stock_status
from shelfwise.availability.parameters import (
    FACT_KEY,
    IN_STOCK,
    OUT_OF_STOCK,
    STORE_ITEM,
    Rules,
)
from shelfwise.models.linear import LinearScore, fit_score
from shelfwise.sources.scratch import Scratch


def predict_risk(
    labelled_df: DataFrame, rules: Rules, last_training_day: int, scratch: Scratch
) -> DataFrame:
    """Train on days through ``last_training_day`` and predict ``risk`` for later examples.

    An example is an in-stock row from ``label_snapshot`` that is also rated the next day, with
    ``went_out`` as its outcome. Features are discretised, so the training data aggregates to a few
    hundred weighted rows and the cost per optimizer iteration is independent of fact table size.
    """
    features = _build_features(rules)
    examples = scratch.keep(
        _build_examples(labelled_df, rules)
        .withColumns(features)
        .select(*FACT_KEY, "went_out", *features)
    )
    is_training = F.col("day_key") <= last_training_day
    label = F.col("went_out").cast("double").alias("label")
    train_df, count = scratch.keep_counting(
        examples.filter(is_training).groupBy(label, *features).count()
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=1e-4, maxIter=30, tol=1e-4
    )
    model = (
        fit_score(estimator, train_df.coalesce(1), list(features))
        if count
        else LinearScore(0.0, {})
    )
    risk = 1 / (1 + F.exp(-model.column()))
    return examples.filter(~is_training).select(
        *FACT_KEY, "went_out", risk.alias("risk")
    )


def _build_examples(labelled_df: DataFrame, rules: Rules) -> DataFrame:
    """Build examples with gap, spike ages and status projected one day ahead, assuming no sale."""
    window = Window.partitionBy(*STORE_ITEM).orderBy("day_key")
    has_next_day = F.lead("day_key").over(window) == F.col("day_key") + 1
    # Spike age only increments after the spike has been reset.
    next_spike_ages = {
        f"{level}_spike_age": F.expr(
            f"{level}_spike_age + int({level}_reset_day IS NOT NULL)"
        )
        for level in ("item", "subcategory")
    }
    return (
        labelled_df.withColumn(
            "next_status", F.when(has_next_day, F.lead("status").over(window))
        )
        .filter(
            (F.col("status") == IN_STOCK)
            & F.col("next_status").isin(IN_STOCK, OUT_OF_STOCK)
        )
        .withColumn("went_out", F.col("next_status") == OUT_OF_STOCK)
        .withColumns({"sales_gap": F.col("sales_gap") + 1, **next_spike_ages})
        .withColumn("status", stock_status(rules))
    )


def _build_features(rules: Rules) -> dict[str, Column]:
    gap = F.greatest("sales_gap", F.lit(1))
    threshold = F.greatest("threshold", F.lit(1.0))
    projected_oos = (F.col("status") == OUT_OF_STOCK).cast("double")
    possible_oos = (gap >= rules.min_gap).cast("double") - projected_oos
    log_threshold = F.round(F.log(threshold), 1)
    gap_ratio = F.round(F.least(gap / threshold, F.lit(1.0)), 1)
    # New thresholds take effect on Saturdays, whose day keys are multiples of 7.
    before_new_version = (F.pmod(F.col("day_key") + 1, F.lit(7)) == 0).cast("double")
    return {
        "would_tip": projected_oos,
        "would_tip_and_slow": projected_oos * log_threshold,
        "could_tip": possible_oos,
        "could_tip_and_close": possible_oos * gap_ratio,
        "could_tip_by_new_version": possible_oos * gap_ratio * before_new_version,
        "before_new_version": before_new_version,
    }

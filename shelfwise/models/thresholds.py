"""Imputation of missing item gap thresholds from store-level sales gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.availability.parameters import FACT_KEY
from shelfwise.models.linear import LinearScore, fit_ridge, smoothed_mean
from shelfwise.operators.combine import look_up
from shelfwise.plans.concurrent import parallel_map
from shelfwise.sources.scratch import Scratch
from shelfwise.sources.tables import Tables

_PAIR_KEYS = ["item_key", "retailer_key"]
_FEATURES = [
    f"{level}_{measure}"
    for level in ("pair", "item")
    for measure in ("log_gap", "wait")
]

# Clip scores to this magnitude so that exp(score) neither overflows nor underflows a double.
_MAX_EXPONENT = 700.0

# With Poisson arrivals, the 95th-percentile gap is three times the mean gap, and ln 3 is 1.1.
_PRIOR = LinearScore(1.1, dict.fromkeys(_FEATURES, 0.0) | {"pair_wait": 1.0})


def impute_thresholds(
    tables: Tables, end_day: int, scratch: Scratch, num_folds: int = 4
) -> DataFrame:
    """Return ``known_p95``, if any, and an estimate for each item-retailer pair in ``last_sold``.

    Estimates are out-of-fold: each fold is scored by a model trained on the other folds. This
    avoids target leakage, so pairs with a known threshold show the out-of-sample error.
    """
    known_thresholds = (
        tables["gap_thresholds"]
        .filter(F.col("end_day") == end_day)
        .groupBy(*_PAIR_KEYS)
        .agg(F.max("gap_p95").alias("known_p95"))
    )
    pairs = scratch.keep(
        _build_pair_features(tables, scratch)
        .join(known_thresholds, _PAIR_KEYS, "left")
        .withColumn(
            "fold", F.pmod(F.xxhash64(*_PAIR_KEYS), F.lit(num_folds)).cast("int")
        )
    )
    examples = pairs.filter(F.col("known_p95") > 0).withColumn(
        "label", F.log("known_p95")
    )

    def fit_excluding_fold(fold: int) -> LinearScore:
        return fit_ridge(examples.filter(F.col("fold") != fold), _PRIOR)

    models = parallel_map(tables.spark, fit_excluding_fold, range(num_folds))
    log_estimate = F.get(F.array(*(model.column() for model in models)), "fold")
    estimate = F.exp(
        F.signum(log_estimate) * F.least(F.abs(log_estimate), F.lit(_MAX_EXPONENT))
    )
    return pairs.select(*_PAIR_KEYS, "known_p95", estimate.alias("estimated_p95"))


def _build_pair_features(tables: Tables, scratch: Scratch) -> DataFrame:
    """Compute the mean log gap and log days per sale at the item-retailer and item levels.

    Sparse pairs are smoothed towards the item mean, and sparse items towards the subcategory mean.
    """
    gap = F.when(F.col("days_not_sold") >= 0, F.col("days_not_sold"))
    pair_totals = scratch.keep(
        tables["last_sold"]
        .filter(F.col("item_key") > 0)
        .dropDuplicates(list(FACT_KEY))
        .groupBy(*_PAIR_KEYS)
        .agg(
            F.count(gap).alias("rows"),
            F.sum(F.log1p(gap)).alias("log_gaps"),
            F.count_if(gap == 0).alias("sales"),
        )
        .join(
            tables["item_dim"].select("item_key", "subcategory_key"), "item_key", "left"
        )
    )
    row_count = F.sum("rows")
    subcategory_means = pair_totals.groupBy("subcategory_key").agg(
        smoothed_mean(F.sum("log_gaps"), row_count, F.lit(1.0), 1).alias(
            "usual_log_gaps"
        ),
        smoothed_mean(F.sum("sales"), row_count, F.lit(0.3), 1).alias("usual_sales"),
    )
    # Each item has one row per retailer here, which bounds the window partition size.
    window = Window.partitionBy("item_key")
    means = {}
    for name, default in (("log_gaps", 1.0), ("sales", 0.3)):
        prior = F.coalesce(f"usual_{name}", F.lit(default))
        means["item", name] = smoothed_mean(
            F.sum(name).over(window), row_count.over(window), prior, 10
        )
        means["pair", name] = smoothed_mean(
            F.col(name), F.col("rows"), means["item", name], 20
        )
    return look_up(pair_totals, subcategory_means, ["subcategory_key"]).select(
        *_PAIR_KEYS,
        *(
            means[level, "log_gaps"].alias(f"{level}_log_gap")
            for level in ("pair", "item")
        ),
        *(
            (-F.log(means[level, "sales"])).alias(f"{level}_wait")
            for level in ("pair", "item")
        ),
    )

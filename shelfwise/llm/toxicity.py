"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

Training is cross-fitted to prevent data leakage: each fold's features use the lexicon learned from
the other folds, and calibration uses only out-of-fold tree scores.
Scoring is one pass over the texts, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrays import limit_batch_sizes, build_list_array
from shelfwise.llm.columns import (
    column,
    restore_input_columns,
    nest_input_columns,
    text_or_empty,
)
from shelfwise.llm.lexicon import LearnedTerms, Lexicon, learn_lexicons
from shelfwise.llm.toxicity_features import FEATURES, INSULTS, extract_features
from shelfwise.operators.combine import union_all
from shelfwise.plans.concurrent import parallel_map
from shelfwise.sources.literals import literal_table
from shelfwise.sources.scratch import Scratch


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. At most ``max_examples`` labelled documents are sampled, by id hash."""

    max_examples: int = 10_000
    listed: Lexicon = INSULTS
    candidate_terms: int = 5_000
    folds: int = 3
    trees: int = 12
    depth: int = 3
    learning_rate: float = 0.3
    min_leaf: int = 4
    seed: int = 1


@dataclass(frozen=True)
class ToxicityModel:
    listed: Lexicon
    learned: LearnedTerms
    boosters: tuple[GBTClassificationModel, ...]
    calibration: IsotonicRegressionModel

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score``, the probability (0 to 1) that a document is toxic, based only on its text.

        Long texts are not truncated, and null is scored as empty text. No rows are dropped, and
        identical texts get identical scores. An input column named ``score`` is replaced.
        """
        features_df = nest_input_columns(
            docs, features=_build_features(column(text), self.listed, [self.learned])
        )
        limit_batch_sizes(docs.sparkSession)
        scored = self.calibration.transform(
            _with_tree_score(features_df, self.boosters)
        )
        return restore_input_columns(scored, "score")

    def drop_toxic(
        self, docs: DataFrame, limit: float = 0.5, text: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``limit``, with their columns unchanged."""
        scored = self.score(nest_input_columns(docs, text=column(text)))
        return restore_input_columns(scored.filter(F.col("score") < limit))


def train(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text: str = "text",
    doc_id: str = "doc_id",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels``.

    Other labels and null ids are ignored. Texts are deduplicated and count as toxic if any copy is.
    Without labels the model falls back to its prior, where two listed insults make a text toxic.
    """
    spark = docs.sparkSession
    limit_batch_sizes(spark)
    with Scratch(spark) as scratch:
        examples = scratch.keep(
            _sample_examples(
                docs.select(
                    column(doc_id).alias("id"), text_or_empty(text).alias("text")
                ),
                labels.select(
                    column(doc_id).alias("id"), column(label).cast("int").alias("label")
                ),
                config,
            )
        )
        learned_terms, fold_lexicons = learn_lexicons(
            examples, config.folds, config.candidate_terms
        )
        features = _build_features(
            F.col("text"), config.listed, fold_lexicons, F.col("fold")
        )
        features_df = examples.select(features.alias("features"), "label", "fold")
        # The features are small enough for one partition, and sorting makes training reproducible.
        features_df = features_df.union(
            _build_prior_examples(examples, config)
        ).repartition(1)
        features_df = scratch.keep(
            features_df.sortWithinPartitions(*features_df.columns)
        )

        folds = range(config.folds)
        boosters = parallel_map(
            spark, lambda fold: _fit_booster(features_df, fold, config), folds
        )
        calibration = _calibrate(features_df, boosters)
    return ToxicityModel(config.listed, learned_terms, tuple(boosters), calibration)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    sampled_labels = (
        labels.filter(F.col("id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("id", F.lit(config.seed)), "id")
        .limit(config.max_examples)
    )
    fold = F.pmod(F.xxhash64("text", F.lit(config.seed)), F.lit(config.folds))
    return (
        docs.join(F.broadcast(sampled_labels), "id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumn("fold", fold.cast("int"))
    )


def _build_features(
    text: Column,
    static_lexicon: Lexicon,
    learned_lexicons: list[LearnedTerms],
    lexicon_index: Column | None = None,
) -> Column:
    """Extract text features using the learned lexicon at ``lexicon_index`` (the first by default)."""

    @F.arrow_udf("array<double>")
    def dense_features(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, lexicon_indexes in batches:
            values = np.zeros((len(texts), len(FEATURES)))
            for index, lexicon in enumerate(learned_lexicons):
                mask = lexicon_indexes.to_numpy() == index
                values[mask] = extract_features(
                    texts.filter(mask), static_lexicon, lexicon
                )
            yield build_list_array(
                np.arange(len(texts) + 1) * len(FEATURES), values.ravel()
            )

    return dense_features(text, F.lit(0) if lexicon_index is None else lexicon_index)


def _build_prior_examples(examples: DataFrame, config: TrainingConfig) -> DataFrame:
    """Build ``min_leaf`` synthetic examples per class that differ only in listed insult counts."""
    rows = [
        (
            [2.0 * label * (name in ("listed_hits", "all_hits")) for name in FEATURES],
            label,
            -1,
        )
        for label in (0, 1) * config.min_leaf
    ]
    return literal_table(
        examples.sparkSession, rows, "features array<double>, label int, fold int"
    )


def _fit_booster(
    features_df: DataFrame, fold: int, config: TrainingConfig
) -> GBTClassificationModel:
    booster = GBTClassifier(
        featuresCol="vector",
        maxIter=config.trees,
        maxDepth=config.depth,
        stepSize=config.learning_rate,
        minInstancesPerNode=config.min_leaf,
        maxBins=255,
        seed=config.seed,
    )
    train_df = features_df.filter(F.col("fold") != fold)
    return booster.fit(train_df.withColumn("vector", array_to_vector("features")))


def _with_tree_score(
    rows: DataFrame, boosters: tuple[GBTClassificationModel, ...]
) -> DataFrame:
    """Add ``tree_score``, the boosters' mean predicted probability for ``features``."""
    rows = rows.withColumns(
        {"vector": array_to_vector("features"), "tree_score": F.lit(0.0)}
    )
    for booster in boosters:
        contribution = vector_to_array("probability")[1] / len(boosters)
        scored = booster.transform(rows).withColumn(
            "tree_score", F.col("tree_score") + contribution
        )
        rows = scored.select(*rows.columns)
    return rows


def _calibrate(
    features_df: DataFrame, boosters: list[GBTClassificationModel]
) -> IsotonicRegressionModel:
    out_of_fold = [
        _with_tree_score(features_df.filter(F.col("fold") == fold), (booster,))
        for fold, booster in enumerate(boosters)
    ]
    # Anchor both endpoints so the curve still rises from 0 to 1 when a class lacks examples.
    endpoints = literal_table(
        features_df.sparkSession, [(0.0, 0), (1.0, 1)], "tree_score double, label int"
    )
    points = union_all(
        df.select(*endpoints.columns) for df in (*out_of_fold, endpoints)
    )
    return IsotonicRegression(featuresCol="tree_score", predictionCol="score").fit(
        points
    )

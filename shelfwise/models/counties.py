"""Clustering of counties by availability, to suggest candidate geographic clusters."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.availability.adjustment import filter_rated_rows
from shelfwise.availability.geography import Geography
from shelfwise.availability.parameters import IN_STOCK
from shelfwise.sources.scratch import Scratch


def cluster_counties(
    fact_df: DataFrame,
    geography: Geography,
    num_clusters: int,
    scratch: Scratch,
    seed: int = 1,
) -> DataFrame:
    """Cluster counties with k-means on their standardised ``in_stock_rate`` and ``mean_gap``."""
    profiles = (
        geography.in_counties(filter_rated_rows(fact_df))
        .groupBy("county_key")
        .agg(
            (F.count_if(F.col("status") == IN_STOCK) / F.count("*")).alias(
                "in_stock_rate"
            ),
            F.avg("sales_gap").alias("mean_gap"),
        )
    )
    # The county count does not grow with the fact table, so a single partition is safe.
    # Sorting makes the seeded initialisation deterministic.
    counties, county_count = scratch.keep_counting(
        profiles.repartition(1).sortWithinPartitions("county_key")
    )
    if county_count < 2:
        return counties.withColumn("learned_cluster", F.lit(0))
    stages = [
        VectorAssembler(inputCols=["in_stock_rate", "mean_gap"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=30,
            tol=0.01,
            predictionCol="learned_cluster",
        ),
    ]
    clustered = Pipeline(stages=stages).fit(counties).transform(counties)
    return clustered.select(*counties.columns, "learned_cluster")

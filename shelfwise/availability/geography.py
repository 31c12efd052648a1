"""Map venues to their county and geographic cluster."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.tables import Tables


@dataclass(frozen=True)
class Geography:
    """The venue and county dimensions.

    Each dimension is joined separately so Spark knows its size and can broadcast it if it is small.
    Pre-joining them would make the size estimate unreliable and cause a shuffle join instead.
    """

    venues: DataFrame
    counties: DataFrame

    @classmethod
    def of(cls, tables: Tables) -> Self:
        return cls(
            tables["venue_dim"].select("venue_key", "county_key"),
            tables["counties"].select("county_key", "cluster_id"),
        )

    def locate(self, df: DataFrame) -> DataFrame:
        """Add ``county_key`` and ``cluster_id`` to every row, null where they are unknown."""
        return df.join(self.venues, "venue_key", "left").join(
            self.counties, "county_key", "left"
        )

    def in_counties(self, df: DataFrame) -> DataFrame:
        """Like ``locate``, but keep only rows with a known county."""
        return df.join(self.venues, "venue_key").join(self.counties, "county_key")

    def in_clusters(self, df: DataFrame) -> DataFrame:
        """Like ``locate``, but keep only rows with a non-null ``cluster_id``."""
        return self.in_counties(df).filter(F.col("cluster_id").isNotNull())

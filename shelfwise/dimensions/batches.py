"""Batch selection for loads. Every source row stores its batch id in ``file_id``."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MIN_BATCH_ID = -(2**63)


@dataclass(frozen=True)
class BatchRange:
    """An inclusive range of batch ids."""

    first: int
    last: int

    @classmethod
    def latest(cls, source_df: DataFrame) -> Self:
        """Return the batch with the highest id, or the empty batch 0 if the source is empty."""
        batch_id = source_df.agg(F.max("file_id")).first()[0] or 0
        return cls(batch_id, batch_id)

    @classmethod
    def released(cls, control_df: DataFrame) -> Self:
        """Return the latest complete batch in the control table; later ones may be partial."""
        batch_id = control_df.agg(F.max("file_id")).first()[0]
        if batch_id is None:
            raise FileNotFoundError("the control table names no batch")
        return cls(batch_id, batch_id)

    @classmethod
    def through(cls, batch_id: int) -> Self:
        """Return the range of batches up to and including ``batch_id``, for an initial load."""
        return cls(_MIN_BATCH_ID, batch_id)

    def earlier(self) -> Self:
        """Return the range of all batches before this range."""
        return self.through(self.first - 1)

    def rows_of(self, source_df: DataFrame) -> DataFrame:
        return source_df.filter(F.col("file_id").between(self.first, self.last))

"""Load order batches released by a control table, and withdraw bad batches."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.dimensions.batches import BatchRange
from shelfwise.dimensions.order_dimension import OrderDimension
from shelfwise.sources.catalog import Database
from shelfwise.sources.literals import literal_table
from shelfwise.sources.schemas import PO_ATTRIBUTES

_BATCH_LOG_SCHEMA = "file_id bigint, is_withdrawn boolean"


class OrderReleases:
    """Manages an order dimension and a log with one row per batch load or withdrawal.

    An interrupted run or withdrawal is completed by the next run.
    """

    def __init__(self, database: Database, attributes: Sequence[str] = PO_ATTRIBUTES):
        self.dimension = OrderDimension(database, attributes)
        self._log = database.table("po_batch_log").create_if_absent(_BATCH_LOG_SCHEMA)

    def run(self, lines: DataFrame, control: DataFrame, run_no: int) -> list[int]:
        """Load and publish all released batches that are not yet loaded, and return their IDs.

        Missed batches are backfilled together and get the same keys as if loaded sequentially.
        """
        released = BatchRange.through(BatchRange.released(control).last)
        dimension = self.dimension
        logged_ids = [row.file_id for row in self._log.read().collect()]
        dimension.stage(lines.filter(~F.col("file_id").isin(logged_ids)), released)
        staged_ids_df = dimension.staging.read().select("file_id").distinct()
        pending_ids = sorted(row.file_id for row in staged_ids_df.collect())
        if pending_ids:
            dimension.append_keyed_rows(
                dimension.extend_attributes(run_no, batch_by_batch=True)
            )
            self._record(pending_ids, is_withdrawn=False)
        self._publish()
        return pending_ids

    def withdraw(self, batch_id: int) -> None:
        """Permanently remove a batch's rows, retaining the surrogate keys of its values."""
        self._record([batch_id], is_withdrawn=True)
        self._publish()

    def _record(self, batch_ids: Iterable[int], *, is_withdrawn: bool) -> None:
        entries = ((batch_id, is_withdrawn) for batch_id in batch_ids)
        self._log.append(
            literal_table(self._log.spark, entries, _BATCH_LOG_SCHEMA).coalesce(1)
        )

    def _publish(self) -> None:
        withdrawn = {
            str(row.file_id)
            for row in self._log.read().filter("is_withdrawn").collect()
        }
        wide_table = self.dimension.wide
        wide_table.drop_partitions("file_id", withdrawn & wide_table.partition_values())
        self.dimension.publish()

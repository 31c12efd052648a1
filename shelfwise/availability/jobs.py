"""The five out-of-stock jobs and the daily pipeline that runs them in order.

Each job reads the output of its upstream jobs and overwrites only the partitions for the requested
days and retailers. Jobs are therefore idempotent: they can be rerun after a failure, or to restate
some retailers with corrected parameters, without duplicating rows or affecting other partitions.
"""

import math
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, fields
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.availability import adjustment
from shelfwise.availability.classify import label_snapshot
from shelfwise.availability.geography import Geography
from shelfwise.availability.parameters import (
    OUT_OF_STOCK,
    Hierarchy,
    LookupDays,
    Retailers,
    Rules,
    Schedule,
)
from shelfwise.operators.key_ranges import KeyRanges
from shelfwise.plans.steps import run_steps
from shelfwise.session import (
    SMALL_SHUFFLE_PARTITIONS,
    SMALL_SPLITS,
    UNSORTED_WRITE,
    job_settings,
    min_shuffle_partitions,
)
from shelfwise.sources.partitioned import (
    PartitionedLayout,
    Selection,
    rebalance_for_write,
    select_rows,
)
from shelfwise.sources.scratch import Scratch
from shelfwise.sources.tables import Tables

_BY_DAY_AND_RETAILER = ("day_key", "retailer_key")

_COMPRESSION_OPTIONS = {"compression": "zstd"}
# Dictionary encoding gets more expensive as venue cardinality grows and values repeat less per file.
_NO_VENUE_DICTIONARY_OPTIONS = {"parquet.enable.dictionary#venue_key": "false"}

FACT_ROWS_PER_TASK = 1_500_000
ROWS_PER_SHUFFLE_PARTITION = 750_000

FACT = PartitionedLayout(
    """
    venue_key bigint, item_key bigint, retailer_key bigint, day_key int, sales_gap int,
    item_quantity double, item_net_amount decimal(18,2), status int, threshold double,
    base_threshold double, velocity_ratio double, item_spike_day int, item_reset_day int,
    subcategory_spike_day int, subcategory_reset_day int
    """,
    _BY_DAY_AND_RETAILER,
    _COMPRESSION_OPTIONS | _NO_VENUE_DICTIONARY_OPTIONS,
)
RATES = PartitionedLayout(
    """
    item_key bigint, retailer_key bigint, day_key int, cluster_id bigint, in_stock_count bigint,
    observed_count bigint, in_stock_rate double, adjusted_rate double, weight double
    """,
    _BY_DAY_AND_RETAILER,
    _COMPRESSION_OPTIONS,
)
BUDGETS = PartitionedLayout(
    """
    item_key bigint, retailer_key bigint, day_key int, total_in_stock bigint,
    total_observed bigint, budget bigint, total_weight double
    """,
    _BY_DAY_AND_RETAILER,
    _COMPRESSION_OPTIONS,
)
ADJUSTMENTS = PartitionedLayout(
    "venue_key bigint, item_key bigint, retailer_key bigint, day_key int, status int",
    _BY_DAY_AND_RETAILER,
)
ADJUSTED_FACT = PartitionedLayout(f"{FACT.schema}, original_status int", ("day_key",))


@dataclass(frozen=True)
class OutputPaths:
    """Output paths of the five jobs."""

    fact: str
    rates: str
    budgets: str
    adjustments: str
    adjusted_fact: str

    @classmethod
    def under(cls, output: str) -> Self:
        """Build one path per table under ``output``, using the field name as the subdirectory."""
        return cls(*(f"{output}/{field.name}" for field in fields(cls)))


def fact_ranges(*tables: DataFrame) -> KeyRanges:
    """Return key ranges in the fact table's sort order, sized for the row count of ``tables``."""
    keys = (*_BY_DAY_AND_RETAILER, "item_key", "venue_key")
    return KeyRanges.fitting(keys, FACT_ROWS_PER_TASK, *tables)


def load_fact(
    tables: Tables, days: LookupDays, rules: Rules, retailers: Retailers, output: str
) -> None:
    """Label one day using the current item hierarchy and write the fact table to ``output``."""
    _write_labels(tables, [days], rules, Hierarchy.CURRENT, retailers, output)


def load_history(
    tables: Tables,
    days: Collection[int],
    rules: Rules,
    retailers: Retailers,
    output: str,
    schedule: Schedule = Schedule(),
) -> None:
    """Backfill or restate the fact table in ``output`` using the historical item hierarchy.

    Lookup versions are resolved per day from ``schedule``, but all days are labelled in one pass.
    """
    _write_labels(
        tables,
        list(map(schedule.on, days)),
        rules,
        Hierarchy.HISTORY,
        retailers,
        output,
    )


def load_rates(
    tables: Tables, days: Collection[int], retailers: Retailers, folders: OutputPaths
) -> None:
    """Write cluster stock rates from the fact table, for items still in the item dimension."""
    partitions = _partitions(days, retailers)
    fact = FACT.read(tables.spark, folders.fact, partitions)
    ranges = KeyRanges.fitting(
        (*RATES.partition_by, "item_key"), ROWS_PER_SHUFFLE_PARTITION, fact
    )
    with _scale_shuffle_partitions(fact):
        rates = adjustment.cluster_stock_rates(
            fact, Geography.of(tables), items=tables["item_dim"], ranges=ranges
        )
        RATES.replace(rates, folders.rates, partitions, arranged=True)


def load_budgets(
    spark: SparkSession,
    days: Collection[int],
    retailers: Retailers,
    folders: OutputPaths,
) -> None:
    """Write adjustment budgets from the rates table. Aggregation and write share one shuffle."""
    partitions = _partitions(days, retailers)
    rates = RATES.read(spark, folders.rates, partitions)
    ranges = KeyRanges.fitting(
        (*BUDGETS.partition_by, "item_key"), ROWS_PER_SHUFFLE_PARTITION, rates
    )
    budgets = adjustment.adjustment_budgets(ranges.deal(rates)).sortWithinPartitions(
        *ranges.keys
    )
    BUDGETS.replace(budgets, folders.budgets, partitions, arranged=True)


def load_adjustments(
    tables: Tables, days: Collection[int], retailers: Retailers, folders: OutputPaths
) -> None:
    """Select and write the rows to relabel, based on the fact, rates and budgets tables."""
    spark = tables.spark
    partitions = _partitions(days, retailers)
    quotas = adjustment.allocate_quotas(
        RATES.read(spark, folders.rates, partitions),
        BUDGETS.read(spark, folders.budgets, partitions),
    )
    fact = FACT.read(spark, folders.fact, partitions)
    with Scratch(spark) as scratch, _scale_shuffle_partitions(fact):
        adjustments = adjustment.select_adjustments(
            fact, Geography.of(tables), quotas, scratch=scratch
        )
        ADJUSTMENTS.replace(adjustments, folders.adjustments, partitions)


def load_adjusted_fact(
    spark: SparkSession, days: Collection[int], folders: OutputPaths
) -> None:
    """Apply the stored adjustments to the fact table and stage full day partitions for publishing.

    Only out-of-stock rows can be relabelled, so all other rows are copied without a shuffle.
    """
    partitions = {"day_key": days}
    fact = FACT.read(spark, folders.fact, partitions)
    is_out_of_stock = F.col("status").eqNullSafe(OUT_OF_STOCK)
    adjusted = adjustment.apply_adjustments(
        fact.filter(is_out_of_stock),
        ADJUSTMENTS.read(spark, folders.adjustments, partitions),
    )
    unchanged = fact.filter(~is_out_of_stock).withColumn(
        "original_status", F.col("status")
    )
    result = unchanged.unionByName(
        rebalance_for_write(adjusted, *ADJUSTED_FACT.partition_by)
    )
    result = result.coalesce(fact_ranges(fact).tasks)
    with job_settings(spark, UNSORTED_WRITE):
        ADJUSTED_FACT.replace(result, folders.adjusted_fact, partitions, arranged=True)


def run_day(
    tables: Tables,
    days: LookupDays,
    rules: Rules,
    retailers: Retailers,
    output: str,
    *,
    run_id: str,
    stop_after: str | None = None,
) -> list[str]:
    """Run the five jobs for one day into ``OutputPaths.under(output)``; return the executed steps.

    Rerunning with the same ``run_id`` skips completed steps, and fails if the parameters differ.
    A new ID recomputes the day. Steps are named after their output tables; ``stop_after`` is the
    last step to run.
    """
    spark = tables.spark
    folders = OutputPaths.under(output)
    day_keys = [days.day]
    steps = {
        "fact": lambda: load_fact(tables, days, rules, retailers, folders.fact),
        "rates": lambda: load_rates(tables, day_keys, retailers, folders),
        "budgets": lambda: load_budgets(spark, day_keys, retailers, folders),
        "adjustments": lambda: load_adjustments(tables, day_keys, retailers, folders),
        "adjusted_fact": lambda: load_adjusted_fact(spark, day_keys, folders),
    }
    selected_retailers = "all" if retailers is None else sorted(set(retailers))
    parameters = {**asdict(days), **asdict(rules), "retailers": selected_retailers}
    return run_steps(
        spark, steps, f"{output}/runs/{days.day}/{run_id}", stop_after, parameters
    )


def _write_labels(
    tables: Tables,
    schedule: Sequence[LookupDays],
    rules: Rules,
    hierarchy: Hierarchy,
    retailers: Retailers,
    output: str,
) -> None:
    """Write the days' labels. Deduplication, threshold lookup and write share one shuffle."""
    partitions = _partitions([days.day for days in schedule], retailers)
    snapshot = select_rows(tables["last_sold"], partitions)
    fact = label_snapshot(
        tables, schedule, rules, hierarchy, retailers, rows_per_task=FACT_ROWS_PER_TASK
    )
    with _scale_shuffle_partitions(snapshot), job_settings(
        tables.spark, UNSORTED_WRITE
    ):
        FACT.replace(fact, output, partitions, arranged=True)


@contextmanager
def _scale_shuffle_partitions(rows: DataFrame) -> Iterator[None]:
    """Temporarily scale the number of shuffle partitions with the row count to avoid spills."""
    spark = rows.sparkSession
    num_partitions = math.ceil(rows.count() / ROWS_PER_SHUFFLE_PARTITION)
    small_task_settings = SMALL_SPLITS | SMALL_SHUFFLE_PARTITIONS
    with min_shuffle_partitions(spark, num_partitions), job_settings(
        spark, small_task_settings
    ):
        yield


def _partitions(days: Collection[int], retailers: Retailers) -> Selection:
    return {"day_key": days, "retailer_key": retailers}

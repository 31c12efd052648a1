"""Sales gap thresholds per item, retailer and day."""

from collections.abc import Sequence
from dataclasses import astuple, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.availability.parameters import (
    ITEM_DAY,
    Hierarchy,
    LookupDays,
    Retailers,
    Rules,
)
from shelfwise.operators.combine import look_up, union_all
from shelfwise.operators.lanes import look_up_distinct
from shelfwise.sources.literals import literal_table
from shelfwise.sources.partitioned import select_rows
from shelfwise.sources.tables import Tables

_LEVELS = ("item", "subcategory")
_SIGNAL_MAPS = [f"{level}_{kind}" for level in _LEVELS for kind in ("spikes", "resets")]
_ITEM_PERIOD = ["item_key", "retailer_key", "period"]
_SUBCATEGORY_PERIOD = ["subcategory_key", "retailer_key", "period"]


def velocity_threshold(base_threshold: Column, velocity_ratio: Column) -> Column:
    """Scale down the gap threshold when sales velocity rises; slower sales never increase it."""
    return F.when(velocity_ratio > 1, base_threshold / velocity_ratio).otherwise(
        base_threshold
    )


def spike_limit(
    days_since_reset: Column, spike_duration: int, min_gap: Column | int
) -> Column:
    """Return the out-of-stock gap limit for an item with a demand spike, or null without one.

    While the spike is active the limit is -1, so any gap qualifies. Afterwards it starts at the
    minimum gap and increases by one each day, until the regular threshold applies.
    """
    days_since_expiry = days_since_reset - spike_duration
    return F.when(days_since_expiry < 0, -1).otherwise(days_since_expiry + min_gap)


class Thresholds:
    """Combined lookup table for out-of-stock detection on the scheduled days.

    Days in the same week with the same threshold and velocity versions form a *period*. The table
    has one row per item, retailer and period, and stores the sparse daily signals as maps keyed by
    day. This makes it a seventh the size of a daily table, and the snapshot needs only one join.
    Only items present in both the gap thresholds and the item dimension are included.
    """

    def __init__(
        self,
        tables: Tables,
        schedule: Sequence[LookupDays],
        hierarchy: Hierarchy,
        retailers: Retailers = None,
    ):
        if len({days.day for days in schedule}) < len(set(schedule)):
            raise ValueError(
                "a day is scheduled with two different sets of lookup versions"
            )
        self._tables = tables
        self._schedule = set(schedule)
        self._retailers = retailers
        # The calendar has one row per day. Each period uses one of its day keys as its ID.
        period_ids = {_get_period_key(days): days.day for days in schedule}
        self._calendar = literal_table(
            tables.spark,
            sorted(
                (*astuple(days), period_ids[_get_period_key(days)])
                for days in self._schedule
            ),
            ", ".join(f"{field.name} int" for field in fields(LookupDays))
            + ", period int",
        ).withColumnRenamed("day", "day_key")
        self._periods = self._calendar.filter("day_key = period")
        items = tables["item_dim"].selectExpr(
            "item_key", f"{hierarchy.value} AS subcategory_key"
        )
        gaps = self._gaps()
        velocities = self._velocities()
        signals = self._signals("item")
        subcategory_signals = (
            self._signals("subcategory")
            .groupBy(*_SUBCATEGORY_PERIOD)
            .agg(*_signal_aggregates("subcategory"))
        )
        # Join only the narrow gap rows. The other lookups are shuffled once, during the merge.
        enriched_gaps = gaps.join(items, "item_key").join(
            subcategory_signals, _SUBCATEGORY_PERIOD, "left"
        )
        self._parts = union_all(
            [enriched_gaps.withColumn("listed", F.lit(True)), velocities, signals]
        )
        self._keys = union_all(
            df.select(*_ITEM_PERIOD) for df in (gaps, velocities, signals)
        )
        self._table = _merge_by_key(self._parts, _ITEM_PERIOD)

    def attach_to(self, df: DataFrame, rows_per_task: int | None = None) -> DataFrame:
        """Join thresholds and signal days onto rows for the scheduled days, by item and retailer.

        ``item_spike_age`` and ``subcategory_spike_age`` are the days since a spike's reset: 0 if
        it has not been reset, and null if there is no spike. With ``rows_per_task``, the same
        shuffle also deduplicates rows and limits each task to roughly that many rows, covering
        only a few days and retailers.
        """
        with_period = df.join(
            F.broadcast(self._calendar.select("day_key", "period")), "day_key"
        )
        if rows_per_task is None:
            return _extract_daily_signals(
                look_up(with_period, self._table, _ITEM_PERIOD)
            )
        enriched = look_up_distinct(
            with_period,
            self._parts,
            self._keys,
            group=["retailer_key", "period"],
            key=_ITEM_PERIOD,
            within_key=["day_key", "venue_key"],
            rows_per_task=rows_per_task,
            combine=_merge_by_key,
        )
        return _extract_daily_signals(enriched)

    def in_force(self, rules: Rules) -> DataFrame:
        """Return each item's daily threshold, plus the spike limits omitted from the fact table."""
        calendar = F.broadcast(self._calendar.select("day_key", "period"))
        spike_ages = {
            f"{level}_limit": F.col(f"{level}_spike_age") for level in _LEVELS
        }
        return _extract_daily_signals(self._table.join(calendar, "period")).select(
            *ITEM_DAY,
            "subcategory_key",
            "base_threshold",
            "velocity_ratio",
            "threshold",
            *(
                spike_limit(age, rules.spike_duration, rules.min_gap).alias(name)
                for name, age in spike_ages.items()
            ),
        )

    def _gaps(self) -> DataFrame:
        gaps = self._versions("gap_thresholds", self._periods, end_day="threshold_day")
        return gaps.select(*_ITEM_PERIOD, F.col("gap_p95").alias("base_threshold"))

    def _velocities(self) -> DataFrame:
        velocities = self._versions(
            "velocity_ratios",
            self._periods,
            base_day="velocity_base_day",
            curr_day="velocity_current_day",
        )
        return velocities.select(*_ITEM_PERIOD, "velocity_ratio")

    def _signals(self, level: str) -> DataFrame:
        """Return one level's signals as ``spike`` or ``reset`` structs of day and signal day."""
        signals = union_all(
            self._versions("demand_signals", self._calendar, exec_day=f"{kind}_day")
            .filter(F.col("signal_kind") == f"{level}_{kind}")
            .withColumn(kind, F.struct("day_key", "signal_day"))
            for kind in ("spike", "reset")
        )
        return signals.select(
            f"{level}_key", "retailer_key", "period", "spike", "reset"
        )

    def _versions(
        self, table_name: str, calendar: DataFrame, **version_fields: str
    ) -> DataFrame:
        """Join a lookup table to the calendar on its version columns.

        ``version_fields`` maps the table's version columns to the fields of ``LookupDays``.
        """
        version_filter = {
            column: [getattr(days, field) for days in self._schedule]
            for column, field in version_fields.items()
        }
        lookup = select_rows(
            self._tables[table_name],
            {**version_filter, "retailer_key": self._retailers},
        )
        version_exprs = (
            f"{field} AS {column}" for column, field in version_fields.items()
        )
        calendar_versions = calendar.selectExpr("day_key", "period", *version_exprs)
        return lookup.join(F.broadcast(calendar_versions), list(version_fields))


def _get_period_key(days: LookupDays) -> tuple[int, ...]:
    return days.day // 7, *days.weekly_versions


def _signal_aggregates(level: str) -> list[Column]:
    """Build aggregates that collect a period's spikes and resets as sets of (day, signal day)."""
    return [
        F.collect_set(kind).alias(f"{level}_{kind}s") for kind in ("spike", "reset")
    ]


def _merge_by_key(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial, possibly duplicated rows into one row per key, keeping ``listed`` keys."""
    aggregates = (
        F.max(name).alias(name) for name in parts.drop(*keys, "spike", "reset").columns
    )
    merged = (
        parts.groupBy(*keys)
        .agg(*aggregates, *_signal_aggregates("item"))
        .filter("listed")
        .drop("listed")
    )
    return merged.withColumns({name: F.map_from_entries(name) for name in _SIGNAL_MAPS})


def _extract_daily_signals(df: DataFrame) -> DataFrame:
    """Look up each row's day in the signal maps, ignoring resets that have no spike."""
    day = F.col("day_key")
    columns = {
        "threshold": velocity_threshold(
            F.col("base_threshold"), F.col("velocity_ratio")
        )
    }
    for level in _LEVELS:
        has_spike = F.map_contains_key(f"{level}_spikes", day)
        reset_day = F.try_element_at(f"{level}_resets", day)
        columns[f"{level}_spike_day"] = F.try_element_at(f"{level}_spikes", day)
        columns[f"{level}_reset_day"] = F.when(has_spike, reset_day)
        columns[f"{level}_spike_age"] = F.when(
            has_spike, day - F.coalesce(reset_day, day)
        )
    return df.withColumns(columns).drop("period", *_SIGNAL_MAPS)

"""Reports on the output tables of the out-of-stock jobs."""

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.availability import adjustment, audits, jobs, reports
from shelfwise.availability.geography import Geography
from shelfwise.availability.parameters import Retailers
from shelfwise.sources.partitioned import PartitionedLayout
from shelfwise.sources.scratch import Scratch
from shelfwise.sources.tables import Tables


@dataclass(frozen=True)
class StoredReports:
    """Reports for selected days and retailers. Each reads only the matching partitions of its
    input tables, plus any surrounding days that the result depends on.

    Reports on what customers see use adjusted labels; root-cause reports use raw labels.
    """

    tables: Tables
    folders: jobs.OutputPaths
    days: Collection[int]
    retailers: Retailers
    scratch: Scratch

    def rollup(self) -> DataFrame:
        geography = Geography.of(self.tables)
        return reports.availability_rollup(
            self._adjusted(), geography, self.tables["item_dim"]
        )

    def scorecard(self) -> DataFrame:
        return reports.venue_scorecard(self._adjusted(), self.scratch)

    def worst_items(self, count: int = 10) -> DataFrame:
        return reports.worst_items(self._rates(), count)

    def episodes(self) -> DataFrame:
        """Return episodes overlapping ``days``, widening the read range until none is truncated."""
        start = F.col("start_day")
        end = F.col("end_day")
        margin_days = 28
        overlaps_days = F.exists(
            F.lit(list(self.days)), lambda day: day.between(start, end)
        )
        while True:
            first_day = min(self.days) - margin_days
            last_day = max(self.days) + margin_days
            episodes = reports.out_of_stock_episodes(
                self._fact_of(range(first_day, last_day + 1))
            )
            overlapping_episodes, truncated_count = self.scratch.keep_counting(
                episodes.filter(overlaps_days), (start == first_day) | (end == last_day)
            )
            if not truncated_count:
                return overlapping_episodes
            margin_days *= 4

    def daily_changes(self) -> DataFrame:
        stored_days = jobs.FACT.stored_values(self.tables.spark, self.folders.fact)
        days = [
            day
            for day in self.days
            if stored_days and stored_days[0] < day <= stored_days[-1]
        ]
        return reports.daily_status_changes(
            self._fact_looking_back(1), self.scratch, days
        )

    def reach(self, window_days: int = 7) -> DataFrame:
        fact = self._fact_looking_back(window_days - 1)
        return reports.out_of_stock_reach(fact, list(self.days), window_days)

    def lost_sales(self) -> DataFrame:
        return reports.lost_sales(self._fact())

    def audit_sample(self, per_stratum: int = 20) -> DataFrame:
        geography = Geography.of(self.tables)
        return audits.audit_sample(self._fact(), geography, per_stratum, self.scratch)

    def budget_audit(self) -> DataFrame:
        budgets = self._budgets()
        quotas = adjustment.allocate_quotas(self._rates(), budgets)
        adjustments = self._read(jobs.ADJUSTMENTS, self.folders.adjustments)
        return audits.budget_audit(budgets, quotas, adjustments)

    def exact_quotas(self) -> DataFrame:
        return adjustment.redistribute_quotas(self._rates(), self._budgets())

    def _fact(self) -> DataFrame:
        return self._read(jobs.FACT, self.folders.fact)

    def _fact_of(self, days: Collection[int]) -> DataFrame:
        return replace(self, days=days)._fact()

    def _fact_looking_back(self, lookback_days: int) -> DataFrame:
        return self._fact_of(
            {day - lag for day in self.days for lag in range(lookback_days + 1)}
        )

    def _rates(self) -> DataFrame:
        return self._read(jobs.RATES, self.folders.rates)

    def _budgets(self) -> DataFrame:
        return self._read(jobs.BUDGETS, self.folders.budgets)

    def _adjusted(self) -> DataFrame:
        return self._read(jobs.ADJUSTED_FACT, self.folders.adjusted_fact)

    def _read(self, layout: PartitionedLayout, path: str) -> DataFrame:
        selection = {"day_key": self.days, "retailer_key": self.retailers}
        return layout.read(self.tables.spark, path, selection)


REPORTS: dict[str, Callable[[StoredReports], DataFrame]] = {
    "rollup": StoredReports.rollup,
    "scorecard": StoredReports.scorecard,
    "worst-items": StoredReports.worst_items,
    "episodes": StoredReports.episodes,
    "daily-changes": StoredReports.daily_changes,
    "reach": StoredReports.reach,
    "lost-sales": StoredReports.lost_sales,
    "audit-sample": StoredReports.audit_sample,
    "budget-audit": StoredReports.budget_audit,
    "exact-quotas": StoredReports.exact_quotas,
}

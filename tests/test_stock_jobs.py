"""Tests for out-of-stock job partitioning, reruns, restatements and restarts."""

from dataclasses import replace

import pytest
from pyspark.sql.types import StructType

from shelfwise.availability import jobs, reports
from shelfwise.availability.parameters import (
    STANDARD_RULES,
    LookupDays,
    Schedule,
    day_range,
)
from shelfwise.availability.stored import REPORTS, StoredReports
from shelfwise.sources.literals import literal_table
from tests.support import list_data_files, rows_of, create_tables

LOOKUP_DAYS = LookupDays.weekly(71)


@pytest.fixture
def tables(spark):
    """Create inputs for two retailers and two days, with ten stores in stock and two out."""
    return create_tables(
        spark,
        last_sold=[
            (venue, 1, retailer, day, 1 if venue <= 10 else 20 + venue, None, None)
            for venue in range(1, 13)
            for retailer in (1, 2)
            for day in (70, 71)
        ],
        gap_thresholds=[(1, 1, 70, 8.0), (1, 2, 70, 8.0)],
        item_dim=[(1, 1, 1, None)],
        venue_dim=[(venue, 1, None) for venue in range(1, 13)],
        counties=[(1, None, 1)],
    )


def list_partitions(table_path):
    return [
        str(path.parent.relative_to(table_path)) for path in list_data_files(table_path)
    ]


def test_rerun_overwrites_only_target_partitions(spark, tables, tmp_path):
    jobs.load_history(tables, day_range(70, 71), STANDARD_RULES, None, str(tmp_path))
    before = list_data_files(tmp_path)
    jobs.load_fact(tables, LOOKUP_DAYS, STANDARD_RULES, [2], str(tmp_path))
    assert list_partitions(tmp_path) == [
        f"day_key={d}/retailer_key={r}" for d in (70, 71) for r in (1, 2)
    ]
    assert [old == new for old, new in zip(before, list_data_files(tmp_path))] == [
        True
    ] * 3 + [False]
    assert jobs.FACT.read(spark, str(tmp_path)).count() == 48


def test_empty_restatement_clears_target_partition(spark, tables, tmp_path):
    jobs.load_history(tables, [70, 71], STANDARD_RULES, None, str(tmp_path))
    jobs.load_history(
        tables, [71], replace(STANDARD_RULES, history_limit=0), [1], str(tmp_path)
    )
    counts_df = (
        jobs.FACT.read(spark, str(tmp_path)).groupBy("day_key", "retailer_key").count()
    )
    assert rows_of(counts_df) == [(70, 1, 12), (70, 2, 12), (71, 2, 12)]


def test_two_year_backfill_matches_daily_loads(spark, tables, tmp_path):
    backfill_path = str(tmp_path / "at once")
    daily_path = str(tmp_path / "one by one")
    jobs.load_history(tables, day_range(1, 730), STANDARD_RULES, None, backfill_path)
    for day in (70, 71):
        jobs.load_history(tables, [day], STANDARD_RULES, None, daily_path)
    assert rows_of(jobs.FACT.read(spark, backfill_path)) == rows_of(
        jobs.FACT.read(spark, daily_path)
    )


def test_job_fails_when_upstream_output_is_missing(tables, tmp_path):
    with pytest.raises(FileNotFoundError, match="fact"):
        jobs.load_rates(tables, [71], None, jobs.OutputPaths.under(str(tmp_path)))


def test_restart_resumes_from_failed_step(spark, tables, tmp_path, monkeypatch):
    def run():
        return jobs.run_day(
            tables, LOOKUP_DAYS, STANDARD_RULES, None, str(tmp_path), run_id="night"
        )

    def fail_after_write(*args, original_load=jobs.load_budgets):
        original_load(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(jobs, "load_budgets", fail_after_write)
        run()
    assert not (tmp_path / "adjustments").exists()

    assert run() == ["budgets", "adjustments", "adjusted_fact"]
    assert run() == []
    assert list_partitions(tmp_path / "adjusted_fact") == ["day_key=71"]
    adjusted_df = jobs.ADJUSTED_FACT.read(spark, str(tmp_path / "adjusted_fact"))
    changed_df = adjusted_df.filter("status <> original_status")
    assert (adjusted_df.count(), rows_of(changed_df, "retailer_key", "venue_key")) == (
        24,
        [(1, 11), (2, 11)],
    )


def test_resume_rejects_changed_parameters(tables, tmp_path):
    def run(rules, retailers):
        output = str(tmp_path)
        return jobs.run_day(
            tables, LOOKUP_DAYS, rules, retailers, output, run_id="a", stop_after="fact"
        )

    assert run(STANDARD_RULES, [1]) == ["fact"]
    for changed_args in [
        (STANDARD_RULES, [2]),
        (replace(STANDARD_RULES, min_gap=9), [1]),
    ]:
        with pytest.raises(ValueError, match="other parameters"):
            run(*changed_args)
    assert run(STANDARD_RULES, (1, 1)) == []


def test_backfill_resolves_lookup_versions_from_schedule(spark, tables, tmp_path):
    tables = tables.replacing(
        velocity_ratios=create_tables(spark, velocity_ratios=[(1, 1, 42, 70, 2.0)])[
            "velocity_ratios"
        ]
    )
    for schedule in (
        Schedule(velocity_base_lag=28),
        Schedule(pinned={"velocity_base_day": 42}),
    ):
        jobs.load_history(
            tables, [70, 71], STANDARD_RULES, [1], str(tmp_path), schedule
        )
        assert set(rows_of(jobs.FACT.read(spark, str(tmp_path)), "threshold")) == {
            (4.0,)
        }


def test_single_day_stored_report_matches_filtered_full_report(
    spark, scratch, tmp_path
):
    labels = [(1, day, 2 if 5 <= day <= 60 else 1) for day in range(3, 63)] + [
        (2, 49, 2)
    ]
    fact_df = literal_table(spark, labels, "venue_key long, day_key int, status int")
    fact_df = fact_df.selectExpr(
        "*", "1L AS item_key", "1L AS retailer_key", "9 AS sales_gap"
    )
    paths = jobs.OutputPaths.under(str(tmp_path))
    jobs.FACT.append(fact_df.to(StructType.fromDDL(jobs.FACT.schema)), paths.fact)

    stored_reports = StoredReports(create_tables(spark), paths, [50], None, scratch)
    assert rows_of(stored_reports.reach()) == [(1, 50, 8, 2)]
    assert rows_of(stored_reports.episodes()) == [(1, 1, 1, 5, 60, 56, 9, "recovered")]
    changes = rows_of(
        reports.daily_status_changes(fact_df, scratch).filter("day_key = 50")
    )
    assert (
        rows_of(stored_reports.daily_changes())
        == changes
        == [(50, 1, 2, 0, 1), (50, 1, 2, 2, 1)]
    )


def test_stored_reports_filter_by_day_and_retailer(tables, scratch, tmp_path):
    output = str(tmp_path)
    for day in (70, 71):
        jobs.run_day(
            tables, LookupDays.weekly(day), STANDARD_RULES, None, output, run_id="night"
        )
    stored_reports = StoredReports(
        tables, jobs.OutputPaths.under(output), [71], [2], scratch
    )
    assert {
        name: report(stored_reports).count() for name, report in REPORTS.items()
    } == {
        "rollup": 4,
        "scorecard": 12,
        "worst-items": 1,
        "episodes": 2,
        "daily-changes": 2,
        "reach": 1,
        "lost-sales": 1,
        "audit-sample": 12,
        "budget-audit": 1,
        "exact-quotas": 1,
    }
    assert rows_of(stored_reports.budget_audit()) == [(1, 2, 71, 1, 1, 1, 0, "met")]


def test_run_day_handles_empty_input(spark, tables, tmp_path):
    jobs.run_day(
        tables,
        LookupDays.weekly(99),
        STANDARD_RULES,
        None,
        str(tmp_path),
        run_id="night",
    )
    assert jobs.ADJUSTED_FACT.read(spark, str(tmp_path / "adjusted_fact")).isEmpty()

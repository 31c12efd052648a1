"""Tests for SQL templates, restartable steps and concurrent Spark actions."""

import pytest

from shelfwise.plans.concurrent import parallel_map
from shelfwise.plans.steps import run_steps
from shelfwise.plans.templates import append_extract, run_template
from tests.support import list_data_files, rows_of


def test_run_steps_stops_on_failure_and_skips_completed_steps_on_restart(
    spark, tmp_path
):
    calls = []

    def fail_once():
        calls.append("b")
        if calls.count("b") == 1:
            raise RuntimeError("stopped")

    steps = {
        "a": lambda: calls.append("a"),
        "b": fail_once,
        "c": lambda: calls.append("c"),
    }
    with pytest.raises(RuntimeError):
        run_steps(spark, steps, str(tmp_path))
    assert run_steps(spark, steps, str(tmp_path), stop_after="b") == ["b"]
    assert run_steps(spark, steps, str(tmp_path)) == ["c"]
    assert calls == ["a", "b", "b", "c"]
    with pytest.raises(ValueError, match="no step"):
        run_steps(spark, steps, str(tmp_path), stop_after="d")


def test_parameter_binding_prevents_sql_injection(spark, tmp_path):
    query = tmp_path / "query.sql"
    query.write_text("SELECT :note AS note FROM {numbers} WHERE id < :below")
    # Synthetic SQL injection payload for this test.
    parameters = {"note": "x' OR '1'='1", "below": 1}
    result = run_template(spark, str(query), parameters, {"numbers": spark.range(5)})
    assert rows_of(result) == [(parameters["note"],)]


def test_append_extract_writes_one_file_per_date_and_returns_row_count(spark, tmp_path):
    query = tmp_path / "query.sql"
    output = tmp_path / "extract"
    query.write_text(
        "SELECT id, id % 3 AS process_date FROM range(100) WHERE id BETWEEN ? AND ?"
    )
    assert append_extract(spark, str(query), [10, 39], str(output)) == 30
    assert len(list_data_files(output)) == 3
    assert append_extract(spark, str(query), [40, 40], str(output)) == 1
    assert append_extract(spark, str(query), [500, 600], str(output)) == 0
    assert spark.read.parquet(str(output)).count() == 31


def test_parallel_map_preserves_order_and_propagates_exceptions(spark):
    assert parallel_map(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        parallel_map(spark, lambda n: 1 / n, [1, 0])

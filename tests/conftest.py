"""Shared test fixtures, including the Spark session and sample tables."""

import os

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrameWriter

from shelfwise.session import build_session, temporary_settings
from shelfwise.sources.catalog import Database
from shelfwise.sources.scratch import Scratch
from tests.support import get_data_folder, get_sample_names

# Each Hypothesis example runs Spark jobs, so use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "shelfwise tests",
        {
            "spark.master": f"local[{os.environ.get('TEST_CORES', '*')}]",
            "spark.driver.memory": "4g",
            # Generated code that is too large to compile should fail a test, not just slow it.
            "spark.sql.codegen.fallback": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=get_sample_names())
def sample(request):
    return get_data_folder(request.param)


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_dir:
        yield scratch_dir


@pytest.fixture
def database(spark):
    return Database.fresh(spark)


@pytest.fixture
def as_if_large(spark):
    """Simulate large tables by disabling auto-broadcast and lowering AQE size and skew limits."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with temporary_settings(spark, overrides):
        yield


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every subsequent DataFrame write, in order."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans

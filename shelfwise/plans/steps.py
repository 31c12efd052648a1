"""Resumable execution of sequential pipeline steps."""

import json
import logging
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from shelfwise.sources.filesystem import FileSystem

log = logging.getLogger(__name__)


def run_steps(
    spark: SparkSession,
    steps: Mapping[str, Callable[[], None]],
    state_dir: str,
    stop_after: str | None = None,
    params: Mapping[str, object] | None = None,
) -> list[str]:
    """Run the steps in order, skipping those with a completion marker in ``state_dir``.

    A failure aborts the remaining steps. A step may run twice if the process dies just before its
    marker is written, so each must be idempotent. Returns the names of the executed steps.

    The run's ``params`` are saved in ``state_dir``; resuming with different ones raises an error.
    """
    if stop_after is not None and stop_after not in steps:
        raise ValueError(
            f"no step is named {stop_after!r}; there are {', '.join(steps)}"
        )
    fs = FileSystem(spark)
    completed_steps = fs.names(state_dir)
    params_json = json.dumps(params, sort_keys=True)
    params_path = f"{state_dir}/_parameters.json"
    if not completed_steps:
        fs.write_text(params_path, params_json)
    elif (
        fs.exists(params_path)
        and (saved_json := fs.read_text(params_path)) != params_json
    ):
        raise ValueError(
            f"the run in {state_dir} began with other parameters: {saved_json}"
        )
    executed_steps = []
    for name, step in steps.items():
        if name in completed_steps:
            log.info("step %s is already done", name)
        else:
            log.info("running step %s", name)
            step()
            fs.write_text(f"{state_dir}/{name}", "")
            executed_steps.append(name)
        if name == stop_after:
            break
    return executed_steps

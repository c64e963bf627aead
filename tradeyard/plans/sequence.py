"""Run named jobs sequentially, resuming an interrupted run after its last completed step."""

from __future__ import annotations

import difflib
import hashlib
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from tradeyard.errors import InvalidRequest
from tradeyard.plans.parameters import resolve_parameters
from tradeyard.plans.timings import run_timed
from tradeyard.runtime.journal import Journal

log = logging.getLogger(__name__)

# Maps job names to callables that take a SparkSession followed by keyword arguments.
Jobs = Mapping[str, Callable[..., Any]]


def find_job(jobs: Jobs, name: str) -> Callable[..., Any]:
    """Look up a job by name, raising ``InvalidRequest`` if it is unknown."""
    if name not in jobs:
        similar = difflib.get_close_matches(name, jobs)
        raise InvalidRequest(
            f"unknown job {name!r}" + (f"; similar: {similar}" if similar else "")
        )
    return jobs[name]


@dataclass(frozen=True)
class Step:
    """A job's name and its parameters, as plain JSON values."""

    job: str
    parameters: Mapping[str, Any] = field(default_factory=dict)

    def check(self, jobs: Jobs) -> None:
        """Validate that the job exists and that no parameters are missing or unknown."""
        signature = inspect.signature(find_job(jobs, self.job))
        try:
            signature.bind(None, **self.parameters)
        except TypeError as error:
            raise InvalidRequest(f"{self.job}: {error}") from None

    def run(self, spark: SparkSession, jobs: Jobs) -> Any:
        """Run the job and return its result."""
        self.check(jobs)
        job = jobs[self.job]
        parameters = resolve_parameters(spark, job, self.parameters)
        result, seconds = run_timed(lambda: job(spark, **parameters))
        log.info("%s finished in %.1f s", self.job, seconds)
        return result

    def fingerprint(self) -> str:
        """Return an identifier for the step, hashing the parameters to avoid exposing them."""
        serialized = json.dumps(dict(self.parameters), sort_keys=True)
        return f"{self.job}:{hashlib.sha256(serialized.encode()).hexdigest()}"


def run_sequence(
    spark: SparkSession,
    jobs: Jobs,
    steps: Sequence[Step],
    state_dir: str,
    stop_after: str | None = None,
) -> list[str]:
    """Run the steps not recorded as finished in ``state_dir`` and return their job names.

    All steps are validated before the first one starts. A step is recorded only after its job
    returns, so an interrupted step is rerun and must be able to overwrite its own output. A step
    whose parameters changed is also rerun, along with all subsequent steps.
    """
    for step in steps:
        step.check(jobs)
    job_names = [step.job for step in steps]
    if stop_after is not None:
        if stop_after not in job_names:
            raise InvalidRequest(
                f"cannot stop after {stop_after!r}; the steps are {job_names}"
            )
        steps = steps[: job_names.index(stop_after) + 1]

    journal = Journal(spark, state_dir)
    finished = (journal.latest() or {}).get("finished", [])
    fingerprints = [step.fingerprint() for step in steps]
    executed_jobs = []
    for step_number, step in enumerate(steps, start=1):
        if finished[:step_number] == fingerprints[:step_number]:
            log.info("%s is already finished", step.job)
            continue
        if len(finished) >= step_number:
            # Mark this step and later ones as unfinished before overwriting their output.
            journal.append({"finished": fingerprints[: step_number - 1]})
        step.run(spark, jobs)
        finished = fingerprints[:step_number]
        journal.append({"finished": finished})
        executed_jobs.append(step.job)
    return executed_jobs

"""Pipeline runs, audit logging of stage attempts, and resuming from the audit log."""

import hashlib
import re
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime
from itertools import count

from pyspark.sql import functions as F

from pricelake.functions.clock import timestamp_ntz_literal, utc_now
from pricelake.operators.run_log import FAILED, MAX_ATTEMPTS, SUCCESS
from pricelake.storage.lake import Lake

# The workflow and task names under which stages appear in the audit log.
WORKFLOW = "daily_prices"
TASKS = {
    "bronze": "extract_to_bronze",
    "silver": "transform_to_silver",
    "gold": "aggregate_to_gold",
}


class RetriesExhausted(RuntimeError):
    """Raised when a stage has reached the maximum number of failed attempts for a run."""


@dataclass(frozen=True)
class Run:
    """A pipeline run for one delivery. Reusing a `run_id` resumes that run.

    The trend lookback is measured from `run_date`, or from the latest date in silver if unset.
    """

    run_id: str = field(default_factory=lambda: f"manual-{uuid.uuid4().hex}")
    run_date: date | None = None
    workflow: str = WORKFLOW

    @property
    def entry(self) -> str:
        """The filesystem-safe entry name for this run's rows in the lake's log tables."""
        slug = re.sub(r"[^A-Za-z0-9]+", "-", self.run_id)[:100]
        digest = hashlib.sha256(f"{self.workflow}\n{self.run_id}".encode()).hexdigest()
        return f"run-{slug}-{digest[:16]}"


@dataclass
class Attempt:
    """A single stage attempt. Rows that it writes are timestamped with `started_at`."""

    started_at: datetime
    processed: int = 0
    rejected: int = 0


@contextmanager
def audited(lake: Lake, run: Run, layer: str) -> Iterator[Attempt]:
    """Append an audit row with the wrapped block's row counts or error. Errors are re-raised."""
    attempt = Attempt(utc_now())
    try:
        yield attempt
    except Exception as error:
        attempt.processed = 0
        _log_attempt(lake, run, layer, attempt, f"{type(error).__name__}: {error}")
        raise
    _log_attempt(lake, run, layer, attempt, None)


def _log_attempt(
    lake: Lake, run: Run, layer: str, attempt: Attempt, error: str | None
) -> None:
    attempt_number = next(
        n for n in count(1) if not lake.run_log.has(f"{run.entry}/{layer}-{n}")
    )
    audit_columns = {
        # A microsecond timestamp keeps ids increasing without scanning the log for the maximum id.
        "id": F.lit(time.time_ns() // 1000),
        "run_id": F.lit(run.run_id),
        "dag_id": F.lit(run.workflow),
        "task_id": F.lit(TASKS[layer]),
        "layer": F.lit(layer),
        "records_processed": F.lit(attempt.processed),
        "records_failed": F.lit(attempt.rejected),
        "start_time": timestamp_ntz_literal(attempt.started_at),
        "end_time": timestamp_ntz_literal(utc_now()),
        "status": F.lit(FAILED if error else SUCCESS),
        "error_message": F.lit(error),
        "attempt": F.lit(attempt_number),
    }
    single_row_df = lake.spark.range(1, numPartitions=1)
    lake.run_log.append(
        single_row_df.withColumns(audit_columns),
        f"{run.entry}/{layer}-{attempt_number}",
    )


def run_pending_stages(
    lake: Lake,
    run: Run,
    stages: Mapping[str, Callable[[], object]],
    max_attempts: int | None = MAX_ATTEMPTS,
) -> None:
    """Attempt each of the run's incomplete stages once, in order, stopping at the first failure."""
    previous_attempts = lake.run_log.read(run.entry).select("layer", "status").collect()
    for layer, stage in stages.items():
        statuses = [row.status for row in previous_attempts if row.layer == layer]
        if SUCCESS in statuses:
            continue
        if max_attempts is not None and len(statuses) >= max_attempts:
            raise RetriesExhausted(
                f"{layer} of run {run.run_id} has failed {len(statuses)} times"
            )
        stage()

"""Job results: the main output table and a report of summary metrics."""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation

log = logging.getLogger("quillgauge")


@dataclass(frozen=True)
class Outcome:
    table: DataFrame
    report: dict[str, Any] = field(default_factory=dict)


def finish_job(job_name: str, table: DataFrame, **metrics: Any) -> Outcome:
    """Log a job's metrics and return them with its output table."""
    log.info("%s: %s", job_name, json.dumps(metrics, ensure_ascii=False))
    return Outcome(table, metrics)


def format_numbered_lines(ranked_df: DataFrame, column: str) -> list[str]:
    """Collect a small top-N table and format its rows as numbered lines, such as `1. Ana Qel`."""
    return [
        f"{rank}. {name}"
        for rank, name in sorted(ranked_df.select("place", column).collect())
    ]


def write_with_counts(
    df: DataFrame, write_fn: Callable[[DataFrame], object], **count_exprs: Column
) -> dict[str, int]:
    """Write `df` with `write_fn` and compute the given counts in the same pass."""
    observation = Observation()
    write_fn(
        df.observe(
            observation, *(expr.alias(name) for name, expr in count_exprs.items())
        )
    )
    return dict.fromkeys(count_exprs, 0) | observation.get

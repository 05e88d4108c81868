"""Row accounting through a cleaning job, counted while the job runs.

Each checkpoint is a `DataFrame.observe` on the lazy plan; the counts fill in
when the job's action (its write) executes, so nothing is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


class RowAudit:
    """Named row counts at successive points of one job's plan."""

    def __init__(self, table: str):
        self.table = table
        self._points: list[tuple[str, Observation]] = []

    def count(self, df: DataFrame, point: str) -> DataFrame:
        obs = Observation(f"{self.table}_{point}")
        self._points.append((point, obs))
        return df.observe(obs, F.count(F.lit(1)).alias("rows"))

    def counts(self) -> dict[str, int]:
        """Counts per point; call after the job's action has run."""
        return {point: int(obs.get["rows"]) for point, obs in self._points}

"""Structured Streaming jobs that keep silver, gold and quality tables current.

Each job reads a raw source folder as a file stream and applies every
micro-batch with `foreachBatch` through the same idempotent merges the batch
jobs use (`panelworks.plans.incremental`).  Progress is saved in the
stream's checkpoint folder; because applying a micro-batch twice changes
nothing, a batch replayed after a failure or restart is neither lost nor
counted twice.  No watermark is set: late rows are merged like any other.
"""

from panelworks.streaming.jobs import (
    StreamTables,
    run_cases_stream,
    run_indicator_stream,
    run_vaccination_stream,
)

__all__ = ["StreamTables", "run_cases_stream", "run_indicator_stream", "run_vaccination_stream"]

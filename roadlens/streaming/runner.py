"""Keeping several endless streams running, and stopping them together."""

from __future__ import annotations

import threading

from pyspark.sql.streaming import StreamingQuery


class StreamsFailed(RuntimeError):
    """One of the supervised streams ended on its own; the others were stopped."""


def supervise(queries: list[StreamingQuery], stop: threading.Event, poll_seconds: float = 1.0) -> None:
    """Keep ``queries`` running until ``stop`` is set, then stop them all.

    If one of them ends before that, the others are stopped too and ``StreamsFailed`` is
    raised from its error: reports that belong together never drift apart unnoticed. Their
    checkpoints stay, so a new start goes on where each of them was.
    """
    try:
        while not stop.wait(poll_seconds):
            for query in queries:
                if not query.isActive:
                    raise StreamsFailed(f"stream {query.name or query.id} ended") from query.exception()
    finally:
        for query in queries:
            query.stop()

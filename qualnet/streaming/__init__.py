"""Structured Streaming versions of the fact counts and their seasonal heuristic."""

from qualnet.streaming.fot_stream import monthly_counts_stream, newest_result, start_heuristic, start_monthly_counts

__all__ = ["monthly_counts_stream", "newest_result", "start_heuristic", "start_monthly_counts"]

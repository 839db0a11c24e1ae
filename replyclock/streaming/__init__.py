"""Structured Streaming forms of the batch jobs."""

from replyclock.streaming.dump_stream import stream_dump, streamed_quarantine, streamed_rows

__all__ = ["stream_dump", "streamed_quarantine", "streamed_rows"]

"""Structured Streaming: the sighting topic as a stream, streaming analyses and the result-table jobs."""

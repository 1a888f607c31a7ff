"""Structured Streaming sources, exactly-once sinks and the post-stream jobs."""

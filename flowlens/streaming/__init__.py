"""Structured Streaming jobs (see ``flowlens.streaming.jobs``)."""

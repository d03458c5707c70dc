"""Structured Streaming versions of the analyses: jobs, per-key state, sinks, replay."""

"""Structured Streaming versions of the revenue and case-intake reports, with exactly-once table sinks."""

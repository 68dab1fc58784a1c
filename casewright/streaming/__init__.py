"""Structured Streaming versions of loading, profiling, scoring and evaluation."""

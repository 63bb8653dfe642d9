"""Structured Streaming versions of the reports, with one checkpoint per query."""

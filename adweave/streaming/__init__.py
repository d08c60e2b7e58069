"""Structured Streaming versions of the feeds, joins, reports and checks."""

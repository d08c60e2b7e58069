"""Composable DataFrame operators: cleaning, joins, aggregates, quality checks."""

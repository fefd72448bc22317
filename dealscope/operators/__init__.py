"""Operators: page parsing, extraction, table shaping, joins, windows and ranking."""

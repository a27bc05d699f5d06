"""Reusable DataFrame operators: dedupe, row-level changes, partition writes, history, profiling."""

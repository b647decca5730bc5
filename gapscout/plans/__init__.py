"""Batch jobs that read source tables, chain operators and write warehouse tables."""

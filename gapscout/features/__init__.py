"""The planning grid and the per-cell features that make up a snapshot."""

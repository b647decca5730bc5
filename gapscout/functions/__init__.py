"""Column expressions for cell ids, geometry, UTC time and text parsing."""

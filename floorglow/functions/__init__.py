"""Column expressions for date/time arithmetic, 2D geometry and colour scales."""
